"""Live reports straight from the message topics.

- The CPU and memory and the network and disk reports merge each micro-batch of
  decoded messages into a report table (:mod:`fleetpulse.plans.merge`). The work
  grows with the server windows that the batch touches.
- The network window statistics and the server heartbeat are streaming
  aggregations in update mode. Spark keeps their state in its checkpointed state
  store, and their changed rows are appended to a table whose latest row counts.

A micro-batch becomes visible with one commit and is skipped when it comes again,
so a restart neither loses nor repeats messages.

``live_cpu_mem_alerts`` is the event-time variant: with a watermark, two
chained aggregations emit each server window once, when event time has
passed it, and drop its state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.functions.alerts import CPU_MEM_RULE, classify
from fleetpulse.functions.clock import lenient_clock_seconds, strict_clock_seconds
from fleetpulse.functions.ids import normalize_server_id
from fleetpulse.functions.numbers import round_half_up, to_float32
from fleetpulse.operators.windows import WINDOW_SIZE, assign_windows
from fleetpulse.plans import merge
from fleetpulse.plans.cpu_mem import REPORT_COLUMNS as CPU_MEM_COLUMNS
from fleetpulse.plans.net_disk import REPORT_COLUMNS as NET_DISK_COLUMNS
from fleetpulse.plans.topics import classified_messages, event_time, server_heartbeat
from fleetpulse.sources.families import MEASURES
from fleetpulse.session import run_folder
from fleetpulse.sources.parts import commit, current_version, latest_rows, merge_parts, read_parts, write_part
from fleetpulse.sources.tables import table_path
from fleetpulse.sources.topics import subscribe
from fleetpulse.streaming.landing import CPU_MEM_TOPICS, NET_DISK_TOPICS

ALL_TOPICS = CPU_MEM_TOPICS + NET_DISK_TOPICS
# Files of a file-backed log that one micro-batch takes, so that a backlog is worked off in steps.
FILES_AT_ONCE = 256


def valid_messages(spark: SparkSession, source, topics: tuple[str, ...], max_files_per_trigger: int = FILES_AT_ONCE) -> DataFrame:
    """Stream of valid decoded messages of ``topics``."""
    stream = subscribe(spark, source, topics, max_files_per_trigger)
    return classified_messages(stream, topics).where(F.col("reason").isNull())


def _run(query_df: DataFrame, on_batch, checkpoint: str, mode: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = query_df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(on_batch)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# -- reports -----------------------------------------------------------------------


def start_cpu_mem_alerts(spark: SparkSession, source, out_root: str, checkpoint: str, available_now: bool = True,
                         processing_time: str | None = None, max_files_per_trigger: int = FILES_AT_ONCE) -> StreamingQuery:
    """Keep the CPU and memory report table under ``out_root`` current from the topics."""
    messages = valid_messages(spark, source, CPU_MEM_TOPICS, max_files_per_trigger)
    rows = messages.select((F.col("topic") == "topic-cpu").alias("is_cpu"), "ts", "server_id", "cpu_pct", "mem_pct")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        merge.apply_cpu_mem_batch(batch.sparkSession, out_root, batch_id, batch)

    return _run(rows, on_batch, checkpoint, "append", available_now, processing_time)


def start_net_disk_alerts(spark: SparkSession, source, out_root: str, checkpoint: str, available_now: bool = True,
                          processing_time: str | None = None, max_files_per_trigger: int = FILES_AT_ONCE) -> StreamingQuery:
    """Keep the uncapped network and disk report table under ``out_root`` current from the topics."""
    messages = valid_messages(spark, source, NET_DISK_TOPICS, max_files_per_trigger)
    rows = messages.select((F.col("topic") == "topic-net").alias("is_net"), "ts", "server_id", "net_in", "disk_io")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        merge.apply_net_disk_batch(batch.sparkSession, out_root, batch_id, batch)

    return _run(rows, on_batch, checkpoint, "append", available_now, processing_time)


def start_rejects(spark: SparkSession, source, topics: tuple[str, ...], out_path: str, checkpoint: str) -> StreamingQuery:
    """Append the messages a live report cannot use, with a reason.

    Invalid payloads keep the reason of the message checks (``not_json``,
    ``missing_field``, ``bad_type``) and their raw text; valid messages whose
    clock text the report fed by their topic cannot use get ``bad_clock``.
    """
    stream = subscribe(spark, source, topics)
    rows = classified_messages(stream, topics)
    clock = F.when(F.col("topic").isin(*CPU_MEM_TOPICS), strict_clock_seconds(F.col("ts"))).otherwise(lenient_clock_seconds(F.col("ts")))
    bad_clock = F.col("reason").isNull() & clock.isNull()
    rejects = rows.where(F.col("reason").isNotNull() | bad_clock).select(
        "topic", "partition", "offset", "ts", "server_id", *MEASURES, "value",
        F.coalesce(F.col("reason"), F.lit("bad_clock")).alias("reason"),
    )
    return (
        rejects.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )


# -- network window statistics and heartbeat -------------------------------------


def net_window_state(messages: DataFrame) -> DataFrame:
    rows = messages.where(F.col("topic") == F.lit("topic-net")).select(
        normalize_server_id(F.col("server_id")).alias("server_id"),
        lenient_clock_seconds(F.col("ts")).alias("t"),
        "net_in",
        "net_out",
    ).where(F.col("server_id").isNotNull() & F.col("t").isNotNull())
    windowed = assign_windows(rows, "t")
    return windowed.groupBy("server_id", "window_start_sec").agg(
        F.max("net_in").alias("max_net_in"),
        F.avg("net_in").alias("avg_net_in"),
        F.max("net_out").alias("max_net_out"),
        F.avg("net_out").alias("avg_net_out"),
        F.count(F.lit(1)).alias("n_rows"),
    ).withColumn("window_end_sec", F.col("window_start_sec") + WINDOW_SIZE)


def start_upsert_query(state: DataFrame, root: str, key: list[str], checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run a streaming aggregation in update mode and append its changed rows to the table under ``root``."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = current_version(spark, root)
        if version.batch < batch_id:
            version.batch = batch_id
            rows = batch.withColumns({"batch": F.lit(batch_id), "hour": F.lit(0)})
            version.parts.setdefault("rows", []).append(write_part(rows, root, "rows"))
            commit(spark, root, version)
            merge_parts(spark, root, version, {"rows": lambda rows: latest_rows(rows, key)})

    return _run(state, on_batch, checkpoint, "update", available_now, None)


def read_upserted(spark: SparkSession, root: str, key: list[str]) -> DataFrame:
    """Latest row of each key of a table kept by :func:`start_upsert_query`."""
    return latest_rows(read_parts(spark, root, "rows", current_version(spark, root).parts["rows"]), key)


# -- event-time alerts -------------------------------------------------------------


def live_cpu_mem_alerts(messages: DataFrame, watermark: str = "2 minutes") -> DataFrame:
    """CPU and memory alerts emitted once per server window as event time passes.

    Event time is the clock text placed on the broker's date. Per exact key
    the two sides are aggregated first (pairs by arithmetic), then per
    sliding window; both stages drop state behind the watermark. Messages
    later than the watermark are left out, which is what bounds the state.
    """
    is_cpu = F.col("topic") == F.lit("topic-cpu")
    measure = F.when(is_cpu, F.col("cpu_pct")).otherwise(F.col("mem_pct"))
    rows = messages.select(
        F.timestamp_seconds(event_time(F.col("ts"), F.col("timestamp"))).alias("event_time"),
        F.col("server_id"),
        is_cpu.alias("is_cpu"),
        F.round(to_float32(measure), 2).alias("v"),
    ).where(F.col("event_time").isNotNull() & F.col("server_id").isNotNull())
    keys = rows.withWatermark("event_time", watermark).groupBy("event_time", "server_id").agg(
        F.count(F.when(F.col("is_cpu"), 1)).alias("c_rows"),
        F.count(F.when(F.col("is_cpu"), F.col("v"))).alias("c_vals"),
        F.sum(F.when(F.col("is_cpu"), F.col("v"))).alias("c_sum"),
        F.count(F.when(~F.col("is_cpu"), 1)).alias("m_rows"),
        F.count(F.when(~F.col("is_cpu"), F.col("v"))).alias("m_vals"),
        F.sum(F.when(~F.col("is_cpu"), F.col("v"))).alias("m_sum"),
    )
    paired = keys.where((F.col("c_rows") > 0) & (F.col("m_rows") > 0))
    win = paired.groupBy(F.window("event_time", "30 seconds", "10 seconds").alias("w"), "server_id").agg(
        F.sum(F.col("c_vals") * F.col("m_rows")).alias("n_cpu"),
        F.sum(F.col("c_sum") * F.col("m_rows")).alias("sum_cpu"),
        F.sum(F.col("m_vals") * F.col("c_rows")).alias("n_mem"),
        F.sum(F.col("m_sum") * F.col("c_rows")).alias("sum_mem"),
    )
    avg_cpu = round_half_up(F.when(F.col("n_cpu") > 0, F.col("sum_cpu") / F.col("n_cpu")), 2)
    avg_mem = round_half_up(F.when(F.col("n_mem") > 0, F.col("sum_mem") / F.col("n_mem")), 2)
    return win.select(
        "server_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        avg_cpu.alias("avg_cpu"),
        avg_mem.alias("avg_mem"),
    ).withColumn("alert", classify(F.col("avg_cpu"), F.col("avg_mem"), CPU_MEM_RULE))


def start_live_cpu_mem_alerts(spark: SparkSession, source, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    alerts = live_cpu_mem_alerts(valid_messages(spark, source, CPU_MEM_TOPICS))
    writer = (
        alerts.writeStream.format("parquet").outputMode("append")
        .option("path", out_path).option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# -- queries over a data folder ------------------------------------------------------


def _source(data_dir: str) -> str:
    return table_path(data_dir, "topic_log")


def stream_cpu_mem_alerts_from(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "stream_cpu_mem_alerts")
    start_cpu_mem_alerts(spark, _source(data_dir), root, f"{root}/checkpoint").awaitTermination()
    return merge.read_report_table(spark, root, CPU_MEM_COLUMNS)


def stream_net_disk_alerts_from(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "stream_net_disk_alerts")
    start_net_disk_alerts(spark, _source(data_dir), root, f"{root}/checkpoint").awaitTermination()
    start_rejects(spark, _source(data_dir), NET_DISK_TOPICS, f"{root}/rejects", f"{root}/checkpoint_rejects").awaitTermination()
    return merge.read_report_table(spark, root, NET_DISK_COLUMNS)


def stream_rejects_from(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "stream_rejects")
    start_rejects(spark, _source(data_dir), ALL_TOPICS, f"{root}/rejects", f"{root}/checkpoint").awaitTermination()
    return spark.read.schema("topic string, partition int, offset bigint, value string, reason string").parquet(f"{root}/rejects")


def stream_window_net_stats_from(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "stream_window_net_stats")
    state = net_window_state(valid_messages(spark, _source(data_dir), ("topic-net",)))
    key = ["server_id", "window_start_sec"]
    start_upsert_query(state, root, key, f"{root}/checkpoint").awaitTermination()
    out = read_upserted(spark, root, key)
    return out.select("server_id", "window_start_sec", "window_end_sec", "max_net_in", "avg_net_in", "max_net_out", "avg_net_out", "n_rows")


def stream_server_heartbeat_from(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "stream_server_heartbeat")
    state = server_heartbeat(valid_messages(spark, _source(data_dir), ALL_TOPICS))
    start_upsert_query(state, root, ["server_id"], f"{root}/checkpoint").awaitTermination()
    return read_upserted(spark, root, ["server_id"]).select("server_id", "n_messages", "last_time", "last_ts")


def live_cpu_mem_alerts_watermarked_from(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "live_cpu_mem_alerts")
    start_live_cpu_mem_alerts(spark, _source(data_dir), f"{root}/alerts", f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/alerts")
