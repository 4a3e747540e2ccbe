"""Batch queries over the broker log of the metric topics.

The log has one row per message: topic, partition, offset, broker
timestamp and the binary JSON payload. Decoding and validation run on Spark
(JSON reader into VARIANT fields); nothing is parsed row by row in Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.clock import strict_clock_seconds
from fleetpulse.functions.ids import normalize_server_id
from fleetpulse.functions.messages import finite, parse_payload, payload_fields, reject_reason, value_text
from fleetpulse.operators.runs import blocked_gaps
from fleetpulse.session import run_folder
from fleetpulse.sources.families import FAMILIES, MEASURES
from fleetpulse.sources.sinks import written_rejects
from fleetpulse.sources.tables import read_table

METRIC_TOPICS = tuple(f.topic for f in FAMILIES)

DECODED_COLUMNS = ("topic", "partition", "offset", "timestamp", "ts", "server_id", *MEASURES)


def checked_messages(log: DataFrame, topics: tuple[str, ...] = METRIC_TOPICS) -> DataFrame:
    """Messages of ``topics`` with the typed fields of their payload, ``_typed``, and reject ``reason``.

    The payload is parsed once, and its fields are taken out together: once as
    VARIANT for the checks and once with the types that they should have.
    """
    msgs = log.where(F.col("topic").isin(*topics))
    parsed = msgs.withColumn("_p", parse_payload(F.col("value")))
    fields = parsed.withColumns({"_fields": payload_fields(F.col("_p")), "_typed": payload_fields(F.col("_p"), "string", "double")})
    return fields.withColumn("reason", reject_reason(F.col("topic"), F.col("value"), F.col("_p"), F.col("_fields")))


def decoded_columns() -> list:
    """Typed columns of a checked message: the topic's own measures, others NULL."""
    cols = [F.col(c) for c in ("topic", "partition", "offset", "timestamp", "_typed.ts", "_typed.server_id")]
    for m in MEASURES:
        owners = [f.topic for f in FAMILIES if m in f.measures]
        cols.append(F.when(F.col("topic").isin(*owners), finite(F.col(f"_typed.{m}"))).alias(m))
    return cols


def classified_messages(log: DataFrame, topics: tuple[str, ...] = METRIC_TOPICS) -> DataFrame:
    """Every message of ``topics`` decoded once: typed columns, raw text and ``reason``.

    The row is produced by a generator (``inline``), which filters cannot be
    pushed through, so a later split into valid rows and rejects does not
    re-parse the payload or move the parsing ahead of the repartition.
    """
    checked = checked_messages(log, topics)
    row = F.struct(*decoded_columns(), value_text(F.col("value")).alias("value"), F.col("reason"))
    return checked.select(F.inline(F.array(row)))


def decode_messages(log: DataFrame, topics: tuple[str, ...] = METRIC_TOPICS) -> DataFrame:
    """One typed row per valid message on the metric topics."""
    return classified_messages(log, topics).where(F.col("reason").isNull()).select(*DECODED_COLUMNS)


def quarantine_messages(log: DataFrame, topics: tuple[str, ...] = METRIC_TOPICS) -> DataFrame:
    """Every message of the metric topics that cannot be landed, with the reason."""
    rows = classified_messages(log, topics).where(F.col("reason").isNotNull())
    return rows.select("topic", "partition", "offset", "value", "reason")


def topic_message_counts(log: DataFrame) -> DataFrame:
    return log.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("bigint").alias("n_bytes"),
    )


def topic_offset_gaps(log: DataFrame) -> DataFrame:
    """Missing offset ranges between present offsets of each topic partition.

    A topic partition can hold billions of offsets, so the scan for holes
    runs per fixed block of offsets rather than over a whole partition.
    """
    gaps = blocked_gaps(log.select("topic", "partition", "offset"), ["topic", "partition"], "offset")
    return gaps.select(
        "topic",
        "partition",
        "gap_from",
        "gap_to",
        (F.col("gap_to") - F.col("gap_from") + 1).alias("n_missing"),
    )


def topic_throughput(log: DataFrame) -> DataFrame:
    # Truncated on epoch seconds, so the minute is a UTC minute whatever the
    # session time zone.
    minute = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("timestamp")) / 60) * 60)
    return log.groupBy("topic", minute.alias("minute")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("bigint").alias("n_bytes"),
    )


def event_time(ts_text, broker_time):
    """Clock text placed on the broker's UTC date, or the day before when that
    would put it more than 12 hours after the broker time."""
    secs = strict_clock_seconds(ts_text)
    # UTC day of the broker time, independent of the session time zone.
    day_start = F.floor(F.unix_seconds(broker_time) / 86400) * 86400
    same_day = day_start + secs
    broker = F.unix_micros(broker_time) / F.lit(1_000_000.0)
    return F.when(same_day - broker > 12 * 3600, same_day - 86400).otherwise(same_day)


def late_messages(log: DataFrame, min_lateness_sec: float = 60.0) -> DataFrame:
    """Valid messages reaching the broker more than a minute after their clock time."""
    msgs = decode_messages(log)
    et = event_time(F.col("ts"), F.col("timestamp"))
    broker = F.unix_micros(F.col("timestamp")) / F.lit(1_000_000.0)
    with_lateness = msgs.withColumn("lateness_sec", broker - et)
    return with_lateness.where(F.col("lateness_sec") > min_lateness_sec).select(
        "topic", "partition", "offset", "ts", "server_id", "lateness_sec"
    )


def resent_messages(log: DataFrame, topics: tuple[str, ...] = METRIC_TOPICS) -> DataFrame:
    """Payloads held by two or more messages of one topic.

    Grouping by the payload bytes is an ordinary aggregation: even a payload
    repeated across a large share of the log is combined map side.
    """
    msgs = log.where(F.col("topic").isin(*topics) & F.col("value").isNotNull())
    grouped = msgs.groupBy("topic", "value").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.min(F.struct("timestamp", "partition", "offset")).alias("_first"),
        F.max("timestamp").alias("last_time"),
    )
    return grouped.where(F.col("n_copies") >= 2).select(
        "topic",
        value_text(F.col("value")).alias("value"),
        "n_copies",
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
        "last_time",
    )


def server_heartbeat(decoded: DataFrame) -> DataFrame:
    """Per normalised server: message count, latest broker time and its clock text.

    Ties on the latest time go to the greatest topic, partition and offset.
    A ``max`` over a struct is a plain aggregate, so this also runs as a
    streaming aggregation.
    """
    rows = decoded.select(
        normalize_server_id(F.col("server_id")).alias("server_id"),
        F.struct("timestamp", "topic", "partition", "offset", "ts").alias("_k"),
    ).where(F.col("server_id").isNotNull())
    agg = rows.groupBy("server_id").agg(F.count(F.lit(1)).alias("n_messages"), F.max("_k").alias("_last"))
    return agg.select(
        "server_id",
        "n_messages",
        F.col("_last.timestamp").alias("last_time"),
        F.col("_last.ts").alias("last_ts"),
    )


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_log")


def decode_messages_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_messages(_log(spark, data_dir))


def quarantine_messages_from(spark: SparkSession, data_dir: str, rejects_path: str | None = None) -> DataFrame:
    """The rejects, written as a new table at ``rejects_path`` or in a folder of this run."""
    return written_rejects(quarantine_messages(_log(spark, data_dir)), rejects_path or f"{run_folder(spark, 'quarantine_messages')}/rejects")


def topic_message_counts_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic_message_counts(_log(spark, data_dir))


def topic_offset_gaps_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic_offset_gaps(_log(spark, data_dir))


def topic_throughput_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic_throughput(_log(spark, data_dir))


def late_messages_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_messages(_log(spark, data_dir))


def resent_messages_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return resent_messages(_log(spark, data_dir))


# Reference SQL (DuckDB dialect).
TOPIC_OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_log),
n AS (SELECT topic, "partition", "offset" AS a, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS b FROM o)
SELECT topic, "partition" AS partition, a + 1 AS gap_from, b - 1 AS gap_to, b - a - 1 AS n_missing FROM n WHERE b > a + 1
"""
