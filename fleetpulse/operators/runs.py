"""Run-length episodes and gaps between consecutive values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def label_runs(
    df: DataFrame,
    partition_col: str,
    order_col: str,
    label_col: str,
    step: int | None = None,
) -> DataFrame:
    """Number maximal runs of equal non-NULL labels per partition.

    Rows follow each other in ``order_col`` order. A run ends at a NULL, a
    different label, or, when ``step`` is given, a jump in ``order_col``
    other than ``step``. Adds ``_run`` (run number within the partition);
    rows with a NULL label get a run of their own and should be filtered.
    """
    w = Window.partitionBy(partition_col).orderBy(order_col)
    prev_label = F.lag(label_col).over(w)
    starts = prev_label.isNull() | (prev_label != F.col(label_col)) | F.col(label_col).isNull()
    if step is not None:
        prev_order = F.lag(order_col).over(w)
        starts = starts | (F.col(order_col) - prev_order != F.lit(step))
    flagged = df.withColumn("_start", F.when(starts, 1).otherwise(0))
    return flagged.withColumn("_run", F.sum("_start").over(w)).drop("_start")


def consecutive_gaps(
    df: DataFrame,
    partition_cols: list[str],
    value_col: str,
    min_gap_exclusive: int,
) -> DataFrame:
    """Pairs of consecutive distinct values further apart than a bound.

    ``df`` should already hold distinct values per partition. Returns the
    partition columns with ``gap_from``, ``gap_to`` and ``gap``.
    """
    w = Window.partitionBy(*partition_cols).orderBy(value_col)
    nxt = df.withColumn("_next", F.lead(value_col).over(w))
    return nxt.where(F.col("_next") - F.col(value_col) > min_gap_exclusive).select(
        *partition_cols,
        F.col(value_col).alias("gap_from"),
        F.col("_next").alias("gap_to"),
        (F.col("_next") - F.col(value_col)).alias("gap"),
    )


def blocked_gaps(
    df: DataFrame,
    partition_cols: list[str],
    value_col: str,
    block_size: int = 1 << 20,
) -> DataFrame:
    """Holes between consecutive present integers, for unbounded partitions.

    A window over a whole partition (say, every offset of a topic partition)
    would sort it in one task. Instead values are split into fixed blocks:
    holes inside a block come from a window over the block, holes across
    blocks from a window over per-block minima and maxima, which is
    ``block_size`` times smaller. Returns ``gap_from`` and ``gap_to`` (the
    first and last missing value) per hole.
    """
    keyed = df.select(*partition_cols, F.col(value_col).alias("_v")).withColumn(
        "_block", F.floor(F.col("_v") / block_size)
    )
    inner_w = Window.partitionBy(*partition_cols, "_block").orderBy("_v")
    inner = (
        keyed.withColumn("_next", F.lead("_v").over(inner_w))
        .where(F.col("_next") > F.col("_v") + 1)
        .select(*partition_cols, (F.col("_v") + 1).alias("gap_from"), (F.col("_next") - 1).alias("gap_to"))
    )
    bounds = keyed.groupBy(*partition_cols, "_block").agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    outer_w = Window.partitionBy(*partition_cols).orderBy("_block")
    outer = (
        bounds.withColumn("_next_lo", F.lead("_lo").over(outer_w))
        .where(F.col("_next_lo") > F.col("_hi") + 1)
        .select(*partition_cols, (F.col("_hi") + 1).alias("gap_from"), (F.col("_next_lo") - 1).alias("gap_to"))
    )
    return inner.unionByName(outer)
