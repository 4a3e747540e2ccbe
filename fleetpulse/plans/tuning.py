"""Choosing the settings of the two reports: window length and slide, and alert thresholds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions.alerts import CPU_MEM_RULE, NET_DISK_RULE, classify
from fleetpulse.operators.ranking import drop_leading, running_totals
from fleetpulse.operators.windows import window_starts
from fleetpulse.plans.cpu_mem import cpu_mem_report, pair_key_stats, rounded_averages, rounded_side, sum_pairs
from fleetpulse.plans.net_disk import WARMUP_WINDOWS, net_disk_window_stats
from fleetpulse.plans.windows import usable_family
from fleetpulse.session import materialize
from fleetpulse.sources.families import FAMILY_BY_NAME
from fleetpulse.sources.tables import read_table

PANE = 10
WINDOW_SETTINGS = ((30, 10), (60, 10), (60, 30), (300, 60))
SETTING = ["window_sec", "slide_sec"]
WINDOW = [*SETTING, "server_id", "window_start_sec"]
PERCENTILES = (50, 90, 95, 99)


# -- window settings ---------------------------------------------------------------


def _pane(t: str) -> Column:
    return (F.col(t) - F.pmod(F.col(t), F.lit(PANE))).alias("pane")


def _floored(seconds: Column, slide: int | Column) -> Column:
    return seconds - F.pmod(seconds, F.lit(slide) if isinstance(slide, int) else slide)


def in_windows(panes: DataFrame, settings: tuple[tuple[int, int], ...]) -> DataFrame:
    """Each pane once for every window that holds it, under every setting.

    Lengths and slides must be multiples of a pane.
    """
    if any(size % PANE or slide % PANE for size, slide in settings):
        raise ValueError(f"window length and slide must be multiples of {PANE} seconds")
    windows = [
        F.transform(window_starts(F.col("pane"), size, slide), lambda start: F.struct(F.lit(size).alias("window_sec"), F.lit(slide).alias("slide_sec"), start.alias("window_start_sec")))
        for size, slide in settings
    ]
    return panes.select("*", F.inline(F.concat(*windows)))


def _tally(rows: DataFrame) -> DataFrame:
    """Rows, alerts, alerting servers and runs of alerts under each setting."""
    alert_start = F.when(F.col("alert").isNotNull(), F.col("window_start_sec"))
    previous = F.lag(alert_start).over(Window.partitionBy(*SETTING, "server_id").orderBy("window_start_sec"))
    goes_on = F.coalesce(previous == F.col("window_start_sec") - F.col("slide_sec"), F.lit(False))
    servers = rows.withColumn("begins", F.col("alert").isNotNull() & ~goes_on).groupBy(*SETTING, "server_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("alert").alias("n_alerts"), F.count_if("begins").alias("n_runs")
    )
    return servers.groupBy(*SETTING).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_alerts").alias("n_alerts"), F.count_if(F.col("n_alerts") > 0).alias("n_servers"), F.sum("n_runs").alias("n_runs")
    )


def _cpu_mem_tally(cpu_raw: DataFrame, mem_raw: DataFrame, settings) -> DataFrame:
    """The CPU and memory report's tally. Its empty windows, which carry no alert, are counted without being made."""
    keys = pair_key_stats(rounded_side(cpu_raw, "cpu_pct"), rounded_side(mem_raw, "mem_pct"))
    panes = materialize(sum_pairs(keys, "server_id", _pane("t")), "panes")
    first, last, servers = (panes.select(f).scalar() for f in (F.min("pane"), F.max("pane"), F.count_distinct("server_id")))
    windows = sum_pairs(in_windows(panes, settings), *WINDOW).where(F.col("window_start_sec") >= _floored(first, F.col("slide_sec")))
    n_starts = F.call_function("div", _floored(last, F.col("slide_sec")) - _floored(first, F.col("slide_sec")), F.col("slide_sec")) + 1
    return _tally(windows.withColumn("alert", classify(*rounded_averages(), CPU_MEM_RULE))).withColumn("n_rows", servers * n_starts)


def _net_disk_tally(net_raw: DataFrame, disk_raw: DataFrame, settings) -> DataFrame:
    net = usable_family(net_raw, FAMILY_BY_NAME["net"]).select("server_id", _pane("t"), F.lit(1).alias("of_net"), "net_in")
    disk = usable_family(disk_raw, FAMILY_BY_NAME["disk"]).select("server_id", _pane("t"), F.lit(1).alias("of_disk"), "disk_io")
    largest = [F.max(c).alias(c) for c in ("of_net", "net_in", "of_disk", "disk_io")]
    panes = net.unionByName(disk, allowMissingColumns=True).groupBy("server_id", "pane").agg(*largest)
    shared = in_windows(panes, settings).groupBy(*WINDOW).agg(*largest).where("of_net = 1 AND of_disk = 1")
    rank = F.row_number().over(Window.partitionBy(*SETTING, "server_id").orderBy("window_start_sec"))
    rows = shared.withColumn("rank", rank).where(F.col("rank") > WARMUP_WINDOWS)
    return _tally(rows.withColumn("alert", classify(F.col("net_in"), F.col("disk_io"), NET_DISK_RULE)))


def compare_window_settings(
    cpu_raw: DataFrame, mem_raw: DataFrame, net_raw: DataFrame, disk_raw: DataFrame, settings: tuple[tuple[int, int], ...] = WINDOW_SETTINGS
) -> DataFrame:
    """Rows, alerts, alerting servers and separate alert runs of both reports under each window length and slide.

    Samples are added up once, in panes of ten seconds. Windows of any setting
    are put together from panes, so further settings cost no further pass over
    the samples.
    """
    counts = ("n_rows", "n_alerts", "n_servers", "n_runs")
    every = cpu_raw.sparkSession.createDataFrame([(r, *s) for r in ("cpu_mem", "net_disk") for s in settings], "report string, window_sec int, slide_sec int")
    tallies = [_cpu_mem_tally(cpu_raw, mem_raw, settings).withColumn("report", F.lit("cpu_mem")), _net_disk_tally(net_raw, disk_raw, settings).withColumn("report", F.lit("net_disk"))]
    return every.join(tallies[0].unionByName(tallies[1]), ["report", *SETTING], "left").select("report", *SETTING, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])


# -- thresholds --------------------------------------------------------------------


def exact_percentiles(counts: DataFrame, percentiles: tuple[int, ...] = PERCENTILES) -> DataFrame:
    """Number of values and exact percentiles of each signal, from ``signal, value, n`` with each value once.

    A percentile ``p`` is the value at rank ``ceil(p * n / 100)``. Ranks come
    from running counts over ranges of values, so no task sorts a whole signal.
    """
    ranked = running_totals(counts, ["signal", "value"], "n", "last_rank")
    sizes = ranked.groupBy("signal").agg(F.sum("n").alias("n_windows"), F.max("last_rank").alias("_end"))
    rank = F.col("last_rank") - F.col("_end") + F.col("n_windows")
    reached = [(f"p{p}", 100 * rank >= p * F.col("n_windows")) for p in percentiles]
    return ranked.join(sizes, "signal").groupBy("signal").agg(F.first("n_windows").alias("n_windows"), *[F.min(F.when(r, F.col("value"))).alias(name) for name, r in reached])


def _signals(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.select(F.inline(F.array(*[F.struct(F.lit(c).alias("signal"), F.col(c).cast("double").alias("value")) for c in columns])))


def calibrate_alert_thresholds(cpu_raw: DataFrame, mem_raw: DataFrame, net_raw: DataFrame, disk_raw: DataFrame) -> DataFrame:
    """How often each signal of the reports exceeds its threshold, and its exact percentiles.

    Averages count as reported, maxima unrounded, as their alerts compare them.
    """
    thresholds = {
        "avg_cpu": CPU_MEM_RULE.first_threshold, "avg_mem": CPU_MEM_RULE.second_threshold,
        "max_net_in": NET_DISK_RULE.first_threshold, "max_disk_io": NET_DISK_RULE.second_threshold,
    }
    stats = drop_leading(net_disk_window_stats(net_raw, disk_raw), "server_id", "window_start_sec", WARMUP_WINDOWS)
    signals = _signals(cpu_mem_report(cpu_raw, mem_raw), "avg_cpu", "avg_mem").unionByName(_signals(stats, "max_net_in", "max_disk_io"))
    counts = materialize(signals.where("value IS NOT NULL").groupBy("signal", "value").agg(F.count(F.lit(1)).alias("n")), "signal values")
    is_above = reduce(lambda a, b: a | b, [(F.col("signal") == name) & (F.col("value") > limit) for name, limit in thresholds.items()])
    above = counts.groupBy("signal").agg(F.sum(F.when(is_above, F.col("n"))).alias("n_above"))
    every = cpu_raw.sparkSession.createDataFrame(list(thresholds.items()), "signal string, threshold double")
    out = every.join(above, "signal", "left").join(exact_percentiles(counts), "signal", "left")
    return out.select("signal", "threshold", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_windows", "n_above")], *[f"p{p}" for p in PERCENTILES])


def _tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in ("cpu_data", "mem_data", "net_data", "disk_data")]


def compare_window_settings_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare_window_settings(*_tables(spark, data_dir))


def calibrate_alert_thresholds_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return calibrate_alert_thresholds(*_tables(spark, data_dir))
