"""Ranking operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def drop_leading(df: DataFrame, partition_col: str, order_col: str, n: int) -> DataFrame:
    """Drop the first ``n`` rows of each partition in ``order_col`` order.

    Meant for already aggregated rows (a server's windows), so each
    partition is small however skewed the raw input was.
    """
    w = Window.partitionBy(partition_col).orderBy(F.col(order_col))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") > n).drop("_rank")


def first_of_each(df: DataFrame, partition_col: str, order_col: str, n: int) -> DataFrame:
    """The first ``n`` rows of each partition in ``order_col`` order."""
    w = Window.partitionBy(partition_col).orderBy(F.col(order_col))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")


def top_n(df: DataFrame, n: int, order: list, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based rank.

    ``limit`` after ``orderBy`` plans as a distributed top-k
    (``TakeOrderedAndProject``); ranks are then numbered on at most ``n``
    rows.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    ranked = top.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked


def running_totals(df: DataFrame, order: list[str], weight: str, total_col: str) -> DataFrame:
    """Add the sum of ``weight`` over all rows up to each one, in ``order``, which must be unique.

    The order is cut into ranges, one a partition. Only the totals of the
    ranges are added up in one task; the rows of a range stay together. The
    ranges are written down first, as a partition that is computed again after
    a lost executor could be cut elsewhere.
    """
    ranges = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.groupBy("_range").agg(F.sum(weight).alias("_sum")).select("_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranges.withColumn("_within", F.sum(weight).over(within)).join(before, "_range")
    return summed.select(*df.columns, (F.col("_before") + F.col("_within")).alias(total_col))
