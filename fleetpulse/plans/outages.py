"""Why windows of the CPU and memory report are empty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions.clock import wrapped_clock_label
from fleetpulse.functions.ids import normalize_server_id
from fleetpulse.operators.sizing import deal_out
from fleetpulse.plans.cpu_mem import counted_window_cells, pair_key_stats, rounded_side
from fleetpulse.plans.windows import usable_family
from fleetpulse.sources.families import FAMILY_BY_NAME
from fleetpulse.sources.tables import read_table


def server_outage_windows(cpu_raw: DataFrame, mem_raw: DataFrame) -> DataFrame:
    """Each empty window of the report with its cause.

    ``silence``: the host's CPU samples stop before the window and go on after
    it, at ``gap_from`` and ``gap_to``. ``not_started`` and ``ended``: all its
    samples come later or earlier. ``unpaired``: it has a sample in the window,
    but none that the report could pair under this server id.

    Empty windows and sample times of a host are merged into one timeline, in
    which running extremes give each window the samples next to it. A host has
    at most one sample time a second there, however many rows it sent.
    """
    cells, n_cells = counted_window_cells(pair_key_stats(rounded_side(cpu_raw, "cpu_pct"), rounded_side(mem_raw, "mem_pct")))
    empty = cells.where("n_pairs = 0").select(
        normalize_server_id(F.col("server_id")).alias("host"), F.col("window_start_sec").alias("at"), "server_id", "window_start_sec", "window_end_sec"
    )
    samples = usable_family(cpu_raw, FAMILY_BY_NAME["cpu"]).select(F.col("server_id").alias("host"), F.col("t").alias("at")).distinct()
    timeline = deal_out(empty.unionByName(samples.withColumn("sample", F.col("at")), allowMissingColumns=True), "host", n_rows=n_cells + cpu_raw.count())
    # A sample at the very start of a window lies in it, so it comes after the window.
    is_sample = F.col("sample").isNotNull()
    before = F.max("sample").over(Window.partitionBy("host").orderBy("at", is_sample))
    after = F.min("sample").over(Window.partitionBy("host").orderBy(F.desc("at"), is_sample.desc()))
    cause = (
        F.when(F.col("after") < F.col("window_end_sec"), "unpaired")
        .when(F.col("before").isNull(), "not_started")
        .when(F.col("after").isNull(), "ended")
        .otherwise("silence")
    )
    windows = timeline.select("*", before.alias("before"), after.alias("after")).where(~is_sample).withColumn("cause", cause)
    return windows.select(
        "server_id",
        wrapped_clock_label(F.col("window_start_sec")).alias("window_start"),
        wrapped_clock_label(F.col("window_end_sec")).alias("window_end"),
        "cause",
        F.when(F.col("cause") == "silence", F.col("before")).alias("gap_from"),
        F.when(F.col("cause") == "silence", F.col("after")).alias("gap_to"),
    )


def server_outage_windows_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return server_outage_windows(read_table(spark, data_dir, "cpu_data"), read_table(spark, data_dir, "mem_data"))
