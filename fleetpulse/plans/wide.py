"""The wide sample table rebuilt from the four landed families."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.plans import sql_rules as sql
from fleetpulse.plans.windows import usable_family
from fleetpulse.session import run_folder
from fleetpulse.sources.families import FAMILIES, MEASURES
from fleetpulse.sources.tables import read_table


def rebuild_wide_samples(tables: dict[str, DataFrame]) -> DataFrame:
    """All five measures of a normalised server and second in one row.

    A measure with several distinct values there gets their mean. Values are
    made distinct by a shuffle on the value itself, so rows that were landed
    again change nothing and no server's rows meet in one task.
    """
    parts = []
    for i, fam in enumerate(FAMILIES):
        values = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in fam.measures]))
        rows = usable_family(tables[fam.name], fam).select("server_id", "t", F.lit(1 << i).alias("family"), values.alias("v"))
        parts.append(rows.select("server_id", "t", "family", "v.measure", "v.value"))
    distinct = reduce(DataFrame.union, parts).distinct()
    return distinct.groupBy("server_id", "t").agg(
        *[F.avg(F.when(F.col("measure") == m, F.col("value"))).alias(m) for m in MEASURES],
        F.bit_count(F.bit_or("family")).cast("int").alias("n_families"),
    )


def rebuild_wide_samples_from(spark: SparkSession, data_dir: str) -> DataFrame:
    path = run_folder(spark, "wide_samples")
    rebuild_wide_samples({f.name: read_table(spark, data_dir, f.table) for f in FAMILIES}).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB dialect).
_VALUES = " UNION ALL ".join(
    f"SELECT {sql.normalized('server_id')} AS server_id, {sql.lenient_seconds('ts')} AS t, '{f.name}' AS family, '{m}' AS measure, {sql.number(m)} AS v "
    f"FROM {f.table} WHERE server_id IS NOT NULL"
    for f in FAMILIES
    for m in f.measures
)

REBUILD_WIDE_SAMPLES_SQL = f"""
WITH vals AS ({_VALUES})
SELECT server_id, t, {", ".join(f"avg(DISTINCT v) FILTER (WHERE measure = '{m}') AS {m}" for m in MEASURES)},
       CAST(count(DISTINCT family) AS INTEGER) AS n_families
FROM vals WHERE t IS NOT NULL GROUP BY server_id, t
"""
