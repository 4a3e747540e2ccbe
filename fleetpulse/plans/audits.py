"""Audits of the landed family tables and the raw inputs.

These queries explain what the reports silently drop or multiply: repeated
keys, variant id spellings, unusable clocks, silences in reporting and
count mismatches between the three raw forms of the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.clock import clock_label, lenient_clock_seconds
from fleetpulse.functions.ids import normalize_server_id
from fleetpulse.functions.numbers import parse_number
from fleetpulse.operators.runs import consecutive_gaps
from fleetpulse.operators.sizing import deal_out
from fleetpulse.plans import sql_rules as sql
from fleetpulse.plans.samples import usable_samples
from fleetpulse.plans.topics import checked_messages
from fleetpulse.plans.windows import clean_family
from fleetpulse.sources.families import FAMILIES, FAMILY_BY_NAME
from fleetpulse.sources.tables import RAW_TABLES, read_table


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def landed_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and NULL key counts of every raw table.

    Distinct rows come from a ``groupBy`` on all columns (NULL equal to
    NULL), which Spark pre-aggregates map side, so heavy repetition shrinks
    before the shuffle. A message is told by its place in the log, so the
    payloads of the topic log are not shuffled.
    """
    parts = []
    for name in RAW_TABLES:
        df = tables[name]
        has_keys = "ts" in df.columns and "server_id" in df.columns
        identity = ["topic", "partition", "offset"] if name == "topic_log" else df.columns
        per_row = df.groupBy(*identity).agg(
            F.count(F.lit(1)).alias("_c"),
            *(
                [
                    F.max(F.col("ts").isNull().cast("int")).alias("_nt"),
                    F.max(F.col("server_id").isNull().cast("int")).alias("_ns"),
                ]
                if has_keys
                else []
            ),
        )
        null_ts = F.coalesce(F.sum(F.col("_c") * F.col("_nt")), F.lit(0)) if has_keys else F.lit(None)
        null_srv = F.coalesce(F.sum(F.col("_c") * F.col("_ns")), F.lit(0)) if has_keys else F.lit(None)
        parts.append(
            per_row.agg(
                F.lit(name).alias("table_name"),
                F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("n_rows"),
                F.count(F.lit(1)).cast("bigint").alias("n_distinct"),
                null_ts.cast("bigint").alias("n_null_ts"),
                null_srv.cast("bigint").alias("n_null_server"),
            )
        )
    return _union_all(parts)


def duplicate_sample_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Raw ``(ts, server_id)`` keys carried by two or more rows of a landed table.

    Nearly all keys are unique, so the rows of all tables are dealt out by key
    once, for both aggregations, instead of being combined before a shuffle.
    """
    rows = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        [tables[f.name].where("ts IS NOT NULL AND server_id IS NOT NULL").withColumn("family", F.lit(f.name)) for f in FAMILIES],
    )
    key = ["family", "ts", "server_id"]
    per_row = deal_out(rows, *key, n_rows=sum(tables[f.name].count() for f in FAMILIES)).groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_c"))
    per_key = per_row.groupBy(*key).agg(F.sum("_c").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
    return per_key.where("n_rows >= 2")


def server_id_variants(tables: dict[str, DataFrame]) -> DataFrame:
    """Raw spellings and rows per normalised server id across the landed tables."""
    ids = _union_all([tables[f.name].select("server_id") for f in FAMILIES]).where(F.col("server_id").isNotNull())
    per_raw = ids.groupBy("server_id").agg(F.count(F.lit(1)).alias("_c"))
    return per_raw.groupBy(normalize_server_id(F.col("server_id")).alias("server_id")).agg(
        F.count(F.lit(1)).alias("n_spellings"), F.sum("_c").alias("n_rows")
    )


def parse_clock_text(net_raw: DataFrame, disk_raw: DataFrame) -> DataFrame:
    """Every distinct clock text of the network and disk tables with its reading."""
    texts = net_raw.select("ts").unionByName(disk_raw.select("ts"))
    per_text = texts.groupBy("ts").agg(F.count(F.lit(1)).alias("n_rows"))
    secs = lenient_clock_seconds(F.col("ts"))
    return per_text.select(
        "ts",
        secs.isNotNull().alias("valid"),
        secs.alias("seconds"),
        F.when(secs.isNotNull(), clock_label(secs)).alias("label"),
        "n_rows",
    )


def server_activity(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, unusable clocks and first and last usable second per server and family."""
    parts = []
    for fam in FAMILIES:
        rows = clean_family(tables[fam.name], fam)
        parts.append(
            rows.groupBy("server_id").agg(
                F.lit(fam.name).alias("family"),
                F.count(F.lit(1)).alias("n_rows"),
                F.count(F.when(F.col("t").isNull(), 1)).alias("n_bad_clock"),
                F.min("t").alias("first_sec"),
                F.max("t").alias("last_sec"),
            )
        )
    return _union_all(parts).select("server_id", "family", "n_rows", "n_bad_clock", "first_sec", "last_sec")


def sample_gaps(cpu_raw: DataFrame, max_silence: int = 30) -> DataFrame:
    """Silences longer than ``max_silence`` seconds between a server's CPU samples.

    Rows are reduced to distinct ``(server, second)`` first, which a one-day
    clock bounds per server, so the per-server window stays small even for
    a server sending a large share of all rows.
    """
    rows = clean_family(cpu_raw, FAMILY_BY_NAME["cpu"]).where(F.col("t").isNotNull())
    times = rows.select("server_id", "t").distinct()
    gaps = consecutive_gaps(times, ["server_id"], "t", max_silence)
    return gaps.select("server_id", "gap_from", "gap_to", F.col("gap").alias("gap_sec"))


def ingest_reconciliation(tables: dict[str, DataFrame]) -> DataFrame:
    """Per family: usable wide rows, valid and rejected messages, landed rows."""
    n_usable = usable_samples(tables["server_samples"]).agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    checked = checked_messages(tables["topic_log"]).select("topic", "reason")
    topic_to_family = F.create_map(*[x for f in FAMILIES for x in (F.lit(f.topic), F.lit(f.name))])
    msgs = checked.groupBy(topic_to_family[F.col("topic")].alias("family")).agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("n_valid_messages"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("n_rejected_messages"),
    )
    landed = _union_all(
        [tables[f.name].agg(F.count(F.lit(1)).alias("n_landed_rows")).select(F.lit(f.name).alias("family"), "n_landed_rows") for f in FAMILIES]
    )
    out = landed.join(msgs, "family", "left")
    return out.select(
        "family",
        n_usable.cast("bigint").alias("n_usable_samples"),
        F.coalesce(F.col("n_valid_messages"), F.lit(0)).cast("bigint").alias("n_valid_messages"),
        F.coalesce(F.col("n_rejected_messages"), F.lit(0)).cast("bigint").alias("n_rejected_messages"),
        "n_landed_rows",
    )


def cpu_baseline_anomalies(cpu_raw: DataFrame, z_limit: float = 3.0) -> DataFrame:
    """CPU samples more than ``z_limit`` population deviations from the server's mean.

    Per-server mean and deviation come from a grouped aggregate (partial,
    so a hot server is combined map side) joined back on the server.
    """
    rows = cpu_raw.select(
        normalize_server_id(F.col("server_id")).alias("server_id"),
        F.col("ts"),
        parse_number(F.col("cpu_pct")).alias("cpu_pct"),
    ).where(F.col("server_id").isNotNull() & F.col("cpu_pct").isNotNull())
    stats = rows.groupBy("server_id").agg(F.avg("cpu_pct").alias("_mean"), F.stddev_pop("cpu_pct").alias("_sd"))
    joined = rows.join(stats, "server_id")
    z = (F.col("cpu_pct") - F.col("_mean")) / F.col("_sd")
    return joined.where((F.col("_sd") > 0) & (F.abs(F.col("cpu_pct") - F.col("_mean")) > z_limit * F.col("_sd"))).select(
        "server_id", "ts", "cpu_pct", z.alias("z")
    )


def _landed(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {f.name: read_table(spark, data_dir, f.table) for f in FAMILIES}


def _raw(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    out = {name: read_table(spark, data_dir, name) for name in RAW_TABLES}
    out.update({f.name: out[f.table] for f in FAMILIES})
    return out


def landed_row_counts_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed_row_counts(_raw(spark, data_dir))


def duplicate_sample_keys_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_sample_keys(_landed(spark, data_dir))


def server_id_variants_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return server_id_variants(_landed(spark, data_dir))


def parse_clock_text_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_clock_text(read_table(spark, data_dir, "net_data"), read_table(spark, data_dir, "disk_data"))


def server_activity_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return server_activity(_landed(spark, data_dir))


def sample_gaps_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_gaps(read_table(spark, data_dir, "cpu_data"))


def ingest_reconciliation_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_reconciliation(_raw(spark, data_dir))


def cpu_baseline_anomalies_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return cpu_baseline_anomalies(read_table(spark, data_dir, "cpu_data"))


# Reference SQL (DuckDB dialect) over tables named as in a data folder.
_FAMILY_ROWS = """
  SELECT 'cpu' AS family, ts, server_id FROM cpu_data UNION ALL
  SELECT 'mem', ts, server_id FROM mem_data UNION ALL
  SELECT 'net', ts, server_id FROM net_data UNION ALL
  SELECT 'disk', ts, server_id FROM disk_data
"""

SERVER_ID_VARIANTS_SQL = f"""
WITH ids AS ({_FAMILY_ROWS})
SELECT {sql.normalized('server_id')} AS server_id,
       count(DISTINCT server_id) AS n_spellings,
       count(*) AS n_rows
FROM ids WHERE server_id IS NOT NULL
GROUP BY 1
"""

PARSE_CLOCK_TEXT_SQL = f"""
WITH texts AS (SELECT ts FROM net_data UNION ALL SELECT ts FROM disk_data),
per AS (SELECT ts, count(*) AS n_rows FROM texts GROUP BY ts)
SELECT ts,
       {sql.lenient_seconds('ts')} IS NOT NULL AS valid,
       {sql.lenient_seconds('ts')} AS seconds,
       {sql.label(sql.lenient_seconds('ts'))} AS label,
       n_rows
FROM per
"""

LANDED_ROW_COUNTS_SQL = """
SELECT 'server_samples' AS table_name, (SELECT count(*) FROM server_samples) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM server_samples)) AS n_distinct,
       (SELECT count(*) FROM server_samples WHERE ts IS NULL) AS n_null_ts,
       (SELECT count(*) FROM server_samples WHERE server_id IS NULL) AS n_null_server
UNION ALL
SELECT 'topic_log', (SELECT count(*) FROM topic_log),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM topic_log)), NULL, NULL
UNION ALL
SELECT 'cpu_data', (SELECT count(*) FROM cpu_data), (SELECT count(*) FROM (SELECT DISTINCT * FROM cpu_data)),
       (SELECT count(*) FROM cpu_data WHERE ts IS NULL), (SELECT count(*) FROM cpu_data WHERE server_id IS NULL)
UNION ALL
SELECT 'mem_data', (SELECT count(*) FROM mem_data), (SELECT count(*) FROM (SELECT DISTINCT * FROM mem_data)),
       (SELECT count(*) FROM mem_data WHERE ts IS NULL), (SELECT count(*) FROM mem_data WHERE server_id IS NULL)
UNION ALL
SELECT 'net_data', (SELECT count(*) FROM net_data), (SELECT count(*) FROM (SELECT DISTINCT * FROM net_data)),
       (SELECT count(*) FROM net_data WHERE ts IS NULL), (SELECT count(*) FROM net_data WHERE server_id IS NULL)
UNION ALL
SELECT 'disk_data', (SELECT count(*) FROM disk_data), (SELECT count(*) FROM (SELECT DISTINCT * FROM disk_data)),
       (SELECT count(*) FROM disk_data WHERE ts IS NULL), (SELECT count(*) FROM disk_data WHERE server_id IS NULL)
"""

DUPLICATE_SAMPLE_KEYS_SQL = """
WITH per_row AS (
  SELECT 'cpu' AS family, ts, server_id, count(*) AS c FROM cpu_data
  WHERE ts IS NOT NULL AND server_id IS NOT NULL GROUP BY ts, server_id, cpu_pct
  UNION ALL
  SELECT 'mem', ts, server_id, count(*) FROM mem_data
  WHERE ts IS NOT NULL AND server_id IS NOT NULL GROUP BY ts, server_id, mem_pct
  UNION ALL
  SELECT 'net', ts, server_id, count(*) FROM net_data
  WHERE ts IS NOT NULL AND server_id IS NOT NULL GROUP BY ts, server_id, net_in, net_out
  UNION ALL
  SELECT 'disk', ts, server_id, count(*) FROM disk_data
  WHERE ts IS NOT NULL AND server_id IS NOT NULL GROUP BY ts, server_id, disk_io
)
SELECT family, ts, server_id, sum(c) AS n_rows, count(*) AS n_distinct
FROM per_row GROUP BY family, ts, server_id HAVING sum(c) >= 2
"""

SAMPLE_GAPS_SQL = f"""
WITH times AS (
  SELECT DISTINCT {sql.normalized('server_id')} AS server_id, {sql.lenient_seconds('ts')} AS t
  FROM cpu_data WHERE server_id IS NOT NULL AND {sql.lenient_seconds('ts')} IS NOT NULL
),
nxt AS (SELECT server_id, t, lead(t) OVER (PARTITION BY server_id ORDER BY t) AS t2 FROM times)
SELECT server_id, t AS gap_from, t2 AS gap_to, t2 - t AS gap_sec FROM nxt WHERE t2 - t > 30
"""

SERVER_ACTIVITY_SQL = f"""
WITH rows AS ({_FAMILY_ROWS}),
clean AS (
  SELECT family, {sql.normalized('server_id')} AS server_id, {sql.lenient_seconds('ts')} AS t
  FROM rows WHERE server_id IS NOT NULL
)
SELECT server_id, family, count(*) AS n_rows, count(*) FILTER (WHERE t IS NULL) AS n_bad_clock,
       min(t) AS first_sec, max(t) AS last_sec
FROM clean GROUP BY server_id, family
"""
