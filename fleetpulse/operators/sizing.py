"""Partitions sized by rows.

Adaptive execution sizes partitions by their compressed bytes. Windows and
clock times compress so well that one partition of that size can hold tens of
millions of them, and sorts and hash tables need memory for each row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_A_TASK = 250_000


def partitions_for(n_rows: int) -> int:
    """Partitions that ``n_rows`` rows need for about ``ROWS_A_TASK`` in each."""
    return max(1, -(-n_rows // ROWS_A_TASK))


def deal_out(df: DataFrame, *key: str, n_rows: int | None = None) -> DataFrame:
    """Rows dealt out by ``key`` into as many partitions as they need; without a key, evenly.

    Without ``n_rows`` the rows are counted first, which suits tables read from
    Parquet: their files say how many rows they hold.
    """
    return df.repartition(partitions_for(df.count() if n_rows is None else n_rows), *key)
