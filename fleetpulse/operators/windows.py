"""Sliding time windows over integer seconds.

A window ``[start, start + size)`` starts on a multiple of ``slide``. With a
size that is a multiple of the slide, every sample lies in ``size / slide``
windows. Assigning windows is a generator (``explode`` of a short array),
not a range join, so the aggregation that follows is a plain equi-key
``groupBy`` that Spark pre-aggregates map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW_SIZE = 30
WINDOW_SLIDE = 10


def window_starts(t: Column, size: int = WINDOW_SIZE, slide: int = WINDOW_SLIDE) -> Column:
    """Array of the starts of every window holding second ``t``, latest first."""
    if size % slide != 0:
        raise ValueError("window size must be a multiple of the slide")
    base = t.cast("bigint") - F.pmod(t.cast("bigint"), F.lit(slide))
    return F.array(*[base - k * slide for k in range(size // slide)])


def assign_windows(
    df: DataFrame,
    t_col: str = "t",
    size: int = WINDOW_SIZE,
    slide: int = WINDOW_SLIDE,
    start_col: str = "window_start_sec",
) -> DataFrame:
    """Copy each row into every window holding it (negative starts kept)."""
    return df.withColumn(start_col, F.explode(window_starts(F.col(t_col), size, slide)))


def fill_windows(
    df: DataFrame,
    first: Column,
    last: Column,
    slide: int = WINDOW_SLIDE,
    key_col: str = "server_id",
    start_col: str = "window_start_sec",
) -> DataFrame:
    """Every window of each key from ``first`` up to ``last``; columns of windows that ``df`` lacks are NULL.

    Each row also stands for the empty windows up to the next one of its key,
    so only windows that exist are shuffled, and none is joined.
    """
    ordered = Window.partitionBy(key_col).orderBy(start_col)
    begin = F.when(F.lag(start_col).over(ordered).isNull(), first).otherwise(F.col(start_col))
    end = F.coalesce(F.lead(start_col).over(ordered) - slide, last)
    rows = df.select(key_col, F.struct(*[c for c in df.columns if c != key_col]).alias("_row"), begin.alias("_begin"), end.alias("_end"))
    starts = F.explode(F.sequence("_begin", "_end", F.lit(slide).cast("bigint")))
    filled = rows.select(key_col, "_row", starts.alias(start_col))
    is_own = F.col("_row")[start_col] == F.col(start_col)
    return filled.select(*[F.col(c) if c in (key_col, start_col) else F.when(is_own, F.col("_row")[c]).alias(c) for c in df.columns])
