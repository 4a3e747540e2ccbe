"""Locating and reading the raw tables of a data folder.

A data folder holds one Parquet table per raw input: ``server_samples``
(the wide sample file), ``topic_log`` (the broker log of the metric topics)
and the four landed family tables ``cpu_data``, ``mem_data``, ``net_data``
and ``disk_data``. All measure and clock columns are text as written by the
source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES: tuple[str, ...] = (
    "server_samples",
    "topic_log",
    "cpu_data",
    "mem_data",
    "net_data",
    "disk_data",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table; Catalyst prunes unused columns at the scan."""
    return spark.read.parquet(table_path(data_dir, name))
