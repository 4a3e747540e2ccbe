"""Typed reads of the landed family tables and the wide sample file.

The CPU and memory report types clocks by the strict rule and measures as
32-bit floats; the network and disk report keeps clocks as text and
measures as doubles. Reads never fail on bad text: an unusable field
becomes NULL and later steps decide what to do with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.functions.clock import strict_clock_timestamp
from fleetpulse.functions.numbers import parse_number, to_float32
from fleetpulse.sources.families import FAMILY_BY_NAME, MEASURES, SAMPLE_COLUMNS, Family


def family_text_schema(family: Family) -> T.StructType:
    """All-text schema of a landed family file: ts, server_id, measures."""
    return T.StructType(
        [T.StructField(c, T.StringType(), True) for c in ("ts", "server_id", *family.measures)]
    )


def read_family_csv(spark: SparkSession, path: str, family: str) -> DataFrame:
    """Read a headerless landed CSV by position, every field as text.

    White space is kept, since ``" s1"`` and ``"s1"`` are different ids. An
    empty field reads as NULL. Files are read line by line so that large
    files split across tasks; fields with line breaks inside are not
    supported.
    """
    fam = FAMILY_BY_NAME[family]
    return (
        spark.read.schema(family_text_schema(fam))
        .option("header", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_samples_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the wide sample CSV by header name, every column as text."""
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return df.select(*[F.col(c).cast("string").alias(c) for c in SAMPLE_COLUMNS])


def _float_measure(text: Column) -> Column:
    return to_float32(parse_number(text))


def scan_float_family(df: DataFrame, measure: str) -> DataFrame:
    """Landed CPU or memory rows as the CPU and memory report types them."""
    return df.select(
        strict_clock_timestamp(F.col("ts")).alias("ts"),
        F.col("server_id"),
        _float_measure(F.col(measure)).alias(measure),
    )


def scan_cpu_data(df: DataFrame) -> DataFrame:
    return scan_float_family(df, "cpu_pct")


def scan_mem_data(df: DataFrame) -> DataFrame:
    return scan_float_family(df, "mem_pct")


def scan_double_family(df: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    """Landed rows with clock and id as text and measures as doubles."""
    return df.select(
        F.col("ts"),
        F.col("server_id"),
        *[parse_number(F.col(m)).alias(m) for m in measures],
    )


def scan_net_data(df: DataFrame) -> DataFrame:
    return scan_double_family(df, ("net_in", "net_out"))


def scan_disk_data(df: DataFrame) -> DataFrame:
    return scan_double_family(df, ("disk_io",))


def cast_samples(samples: DataFrame) -> DataFrame:
    """Wide samples with the five measures typed as finite doubles or NULL."""
    return samples.select(
        F.col("ts"),
        F.col("server_id"),
        *[parse_number(F.col(m)).alias(m) for m in MEASURES],
    )


__all__ = [
    "MEASURES",
    "SAMPLE_COLUMNS",
    "cast_samples",
    "family_text_schema",
    "read_family_csv",
    "read_samples_csv",
    "scan_cpu_data",
    "scan_disk_data",
    "scan_double_family",
    "scan_float_family",
    "scan_mem_data",
    "scan_net_data",
]
