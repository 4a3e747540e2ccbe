"""Per-family sliding-window statistics keyed by normalised server.

Rows are cleaned the way the network and disk report cleans them: the
server id is normalised, rows with a NULL id are unused, and the clock
follows the lenient rule (rows with unusable clock text are set aside as
rejects). Each row then falls in the three 30-second windows, sliding by 10
seconds, that hold it; windows with negative starts are kept.

Aggregation runs on ``(server_id, window_start_sec)``, so even a server
holding a large share of all rows spreads over many groups and Spark
pre-aggregates map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.clock import lenient_clock_seconds, strict_clock_seconds
from fleetpulse.functions.ids import normalize_server_id
from fleetpulse.functions.numbers import measure_value
from fleetpulse.plans import sql_rules as sql
from fleetpulse.operators.windows import WINDOW_SIZE, WINDOW_SLIDE, assign_windows
from fleetpulse.sources.families import FAMILIES, FAMILY_BY_NAME, Family
from fleetpulse.sources.tables import read_table

KEY = ["server_id", "window_start_sec"]


def clean_family(raw: DataFrame, family: Family) -> DataFrame:
    """Normalised id, lenient clock seconds ``t`` and measures as doubles.

    Keeps rows with a non-NULL id; ``t`` is NULL for unusable clock text.
    """
    return raw.select(
        F.col("ts"),
        normalize_server_id(F.col("server_id")).alias("server_id"),
        lenient_clock_seconds(F.col("ts")).alias("t"),
        *[measure_value(F.col(m), raw.schema[m].dataType).alias(m) for m in family.measures],
    ).where(F.col("server_id").isNotNull())


def usable_family(raw: DataFrame, family: Family) -> DataFrame:
    """Cleaned rows with a usable clock."""
    return clean_family(raw, family).where(F.col("t").isNotNull())


def clock_rejects(raw: DataFrame, family: Family) -> DataFrame:
    """Rows with an id but unusable clock text, kept as they came, with a reason."""
    return (
        raw.where(F.col("server_id").isNotNull() & lenient_clock_seconds(F.col("ts")).isNull())
        .select(F.lit(family.name).alias("family"), *[F.col(c) for c in ("ts", "server_id", *family.measures)])
        .withColumn("reason", F.lit("bad_clock"))
    )


def window_membership(raw: DataFrame, family: Family, size: int = WINDOW_SIZE, slide: int = WINDOW_SLIDE) -> DataFrame:
    """Each usable row once per window holding it."""
    rows = usable_family(raw, family)
    windowed = assign_windows(rows, "t", size, slide)
    return windowed.select(
        "server_id",
        "t",
        "window_start_sec",
        (F.col("window_start_sec") + size).alias("window_end_sec"),
        *family.measures,
    )


def family_window_stats(
    raw: DataFrame,
    family: Family,
    size: int = WINDOW_SIZE,
    slide: int = WINDOW_SLIDE,
    stats: tuple[str, ...] = ("max", "avg"),
) -> DataFrame:
    """Max and mean of each measure and row count per server and window."""
    rows = assign_windows(usable_family(raw, family), "t", size, slide)
    aggs = []
    for m in family.measures:
        short = m.replace("_pct", "")
        for stat in stats:
            fn = {"max": F.max, "avg": F.avg}[stat]
            aggs.append(fn(m).alias(f"{stat}_{short}"))
    aggs.append(F.count(F.lit(1)).alias("n_rows"))
    out = rows.groupBy(*KEY).agg(*aggs)
    return out.withColumn("window_end_sec", F.col("window_start_sec") + size)


def window_net_stats(net_raw: DataFrame) -> DataFrame:
    s = family_window_stats(net_raw, FAMILY_BY_NAME["net"])
    return s.select(*KEY, "window_end_sec", "max_net_in", "avg_net_in", "max_net_out", "avg_net_out", "n_rows")


def window_disk_stats(disk_raw: DataFrame) -> DataFrame:
    s = family_window_stats(disk_raw, FAMILY_BY_NAME["disk"])
    return s.select(*KEY, "window_end_sec", "max_disk_io", "avg_disk_io", "n_rows")


def window_cpu_stats(cpu_raw: DataFrame) -> DataFrame:
    s = family_window_stats(cpu_raw, FAMILY_BY_NAME["cpu"])
    return s.select(*KEY, "window_end_sec", "max_cpu", "avg_cpu", "n_rows")


def window_mem_stats(mem_raw: DataFrame) -> DataFrame:
    s = family_window_stats(mem_raw, FAMILY_BY_NAME["mem"])
    return s.select(*KEY, "window_end_sec", "max_mem", "avg_mem", "n_rows")


def net_window_membership(net_raw: DataFrame) -> DataFrame:
    return window_membership(net_raw, FAMILY_BY_NAME["net"])


def unmatched_net_disk_windows(net_raw: DataFrame, disk_raw: DataFrame) -> DataFrame:
    """Server windows present in exactly one of the network and disk families."""
    net = family_window_stats(net_raw, FAMILY_BY_NAME["net"], stats=()).select(*KEY, F.col("n_rows").alias("n_net"))
    disk = family_window_stats(disk_raw, FAMILY_BY_NAME["disk"], stats=()).select(*KEY, F.col("n_rows").alias("n_disk"))
    both = net.join(disk, KEY, "full_outer").where(F.col("n_net").isNull() | F.col("n_disk").isNull())
    return both.select(
        *KEY,
        F.when(F.col("n_disk").isNull(), F.lit("net")).otherwise(F.lit("disk")).alias("family"),
        F.coalesce(F.col("n_net"), F.col("n_disk")).alias("n_rows"),
    )


def all_metric_window_stats(tables: dict[str, DataFrame], size: int = WINDOW_SIZE, slide: int = WINDOW_SLIDE) -> DataFrame:
    """Means of every measure per server and window where any family has rows.

    The four families are unioned into one wide row layout and aggregated in
    a single shuffle; ``n_families`` counts the families present per window.
    """
    measures = [m for f in FAMILIES for m in f.measures]
    parts = []
    for fam in FAMILIES:
        rows = usable_family(tables[fam.name], fam)
        cols = [F.col("server_id"), F.col("t")]
        for m in measures:
            cols.append(F.col(m) if m in fam.measures else F.lit(None).cast("double").alias(m))
        for f2 in FAMILIES:
            cols.append(F.lit(1 if f2 is fam else 0).alias(f"has_{f2.name}"))
        parts.append(rows.select(*cols))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    windowed = assign_windows(union, "t", size, slide)
    out = windowed.groupBy(*KEY).agg(
        *[F.avg(m).alias("avg_" + m.replace("_pct", "")) for m in measures],
        *[F.max(f"has_{f.name}").alias(f"has_{f.name}") for f in FAMILIES],
    )
    n_families = sum((F.col(f"has_{f.name}") for f in FAMILIES), F.lit(0)).cast("int")
    return out.select(*KEY, "avg_cpu", "avg_mem", "avg_net_in", "avg_net_out", "avg_disk_io", n_families.alias("n_families"))


def window_net_stats_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_net_stats(read_table(spark, data_dir, "net_data"))


def window_disk_stats_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_disk_stats(read_table(spark, data_dir, "disk_data"))


def window_cpu_stats_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_cpu_stats(read_table(spark, data_dir, "cpu_data"))


def window_mem_stats_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_mem_stats(read_table(spark, data_dir, "mem_data"))


def net_window_membership_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return net_window_membership(read_table(spark, data_dir, "net_data"))


def unmatched_net_disk_windows_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmatched_net_disk_windows(read_table(spark, data_dir, "net_data"), read_table(spark, data_dir, "disk_data"))


def all_metric_window_stats_from(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = {f.name: read_table(spark, data_dir, f.table) for f in FAMILIES}
    return all_metric_window_stats(tables)


def approx_net_in_quantiles_hourly(net_raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Fleet-wide sketch quantiles (50th, 95th, 99th) of inbound rate per clock hour.

    Uses the strict clock; server ids play no part. ``percentile_approx``
    merges per-partition sketches, so an hour is never gathered in one task.
    """
    rows = net_raw.select(
        strict_clock_seconds(F.col("ts")).alias("t"),
        measure_value(F.col("net_in"), net_raw.schema["net_in"].dataType).alias("net_in"),
    ).where(F.col("t").isNotNull() & F.col("net_in").isNotNull())
    agg = rows.groupBy(F.floor(F.col("t") / 3600).cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("net_in", [0.5, 0.95, 0.99], accuracy).alias("_q"),
    )
    return agg.select("hour", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p95", "p99"))])


def approx_net_in_quantiles_hourly_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_net_in_quantiles_hourly(read_table(spark, data_dir, "net_data"))


# Reference SQL (DuckDB dialect).
NET_WINDOW_MEMBERSHIP_SQL = f"""
WITH clean AS (
  SELECT {sql.normalized('server_id')} AS server_id, {sql.lenient_seconds('ts')} AS t,
         {sql.number('net_in')} AS net_in, {sql.number('net_out')} AS net_out
  FROM net_data WHERE server_id IS NOT NULL
)
SELECT server_id, t, w AS window_start_sec, w + 30 AS window_end_sec, net_in, net_out
FROM clean, unnest({sql.windows('t')}) AS u(w)
WHERE t IS NOT NULL
"""

UNMATCHED_NET_DISK_WINDOWS_SQL = f"""
WITH rows AS (
  SELECT 'net' AS family, ts, server_id FROM net_data UNION ALL SELECT 'disk', ts, server_id FROM disk_data
),
clean AS (
  SELECT family, {sql.normalized('server_id')} AS server_id, {sql.lenient_seconds('ts')} AS t
  FROM rows WHERE server_id IS NOT NULL
),
win AS (
  SELECT server_id, w AS s, count(*) FILTER (WHERE family = 'net') AS n_net, count(*) FILTER (WHERE family = 'disk') AS n_disk
  FROM clean, unnest({sql.windows('t')}) AS u(w) WHERE t IS NOT NULL GROUP BY server_id, w
)
SELECT server_id, s AS window_start_sec, CASE WHEN n_disk = 0 THEN 'net' ELSE 'disk' END AS family,
       CASE WHEN n_disk = 0 THEN n_net ELSE n_disk END AS n_rows
FROM win WHERE n_net = 0 OR n_disk = 0
"""
