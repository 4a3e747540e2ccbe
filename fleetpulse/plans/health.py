"""Summaries built on the two stress reports.

Each query takes the report rows (computed once per call) and tallies,
ranks or merges them. Report rows are already one per server window, so
per-server windows here are bounded by the windows of one day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions.alerts import CPU_MEM_RULE, NET_DISK_RULE
from fleetpulse.functions.clock import clock_label, wrapped_clock_label
from fleetpulse.functions.ids import normalize_server_id
from fleetpulse.operators.ranking import top_n
from fleetpulse.operators.runs import label_runs
from fleetpulse.plans import sql_rules as sql
from fleetpulse.operators.windows import WINDOW_SIZE, WINDOW_SLIDE
from fleetpulse.plans.cpu_mem import CPU_MEM_ALERTS_SQL, cpu_mem_report
from fleetpulse.plans.net_disk import NET_DISK_ALERTS_UNCAPPED_SQL, net_disk_report
from fleetpulse.plans.windows import window_net_stats
from fleetpulse.sources.tables import read_table


def _count_label(label: str) -> F.Column:
    return F.count(F.when(F.col("alert") == F.lit(label), 1))


def _cpu_mem_tallies() -> list:
    complete = F.col("avg_cpu").isNotNull() & F.col("avg_mem").isNotNull()
    return [
        _count_label(CPU_MEM_RULE.both_label).alias("n_both"),
        _count_label(CPU_MEM_RULE.first_label).alias("n_cpu_spike"),
        _count_label(CPU_MEM_RULE.second_label).alias("n_mem_saturation"),
        F.count(F.when(complete & F.col("alert").isNull(), 1)).alias("n_quiet"),
        F.count(F.when(~complete, 1)).alias("n_incomplete"),
    ]


def _net_disk_tallies() -> list:
    return [
        _count_label(NET_DISK_RULE.both_label).alias("n_both"),
        _count_label(NET_DISK_RULE.first_label).alias("n_ddos"),
        _count_label(NET_DISK_RULE.second_label).alias("n_disk_thrash"),
        F.count(F.when(F.col("alert").isNull(), 1)).alias("n_none"),
    ]


def server_alert_summary_cpu_mem(report: DataFrame) -> DataFrame:
    return report.groupBy("server_id").agg(F.count(F.lit(1)).alias("n_windows"), *_cpu_mem_tallies())


def server_alert_summary_net_disk(report: DataFrame) -> DataFrame:
    return report.groupBy("server_id").agg(F.count(F.lit(1)).alias("n_windows"), *_net_disk_tallies())


def fleet_cpu_mem_timeline(report: DataFrame) -> DataFrame:
    return report.groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("n_servers"), *_cpu_mem_tallies())


def fleet_net_disk_timeline(report: DataFrame) -> DataFrame:
    return report.groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("n_servers"), *_net_disk_tallies())


def alert_episodes(report: DataFrame, wrap: bool, step: int | None) -> DataFrame:
    """Runs of consecutive windows of one server with the same alert label."""
    runs = label_runs(report, "server_id", "window_start_sec", "alert", step=step)
    eps = runs.where(F.col("alert").isNotNull()).groupBy("server_id", "_run").agg(
        F.first("alert").alias("alert"),
        F.min("window_start_sec").alias("_first"),
        F.max("window_start_sec").alias("_last"),
        F.count(F.lit(1)).alias("n_windows"),
    )
    label = wrapped_clock_label if wrap else clock_label
    return eps.select(
        "server_id",
        "alert",
        label(F.col("_first")).alias("first_start"),
        label(F.col("_last") + WINDOW_SIZE).alias("last_end"),
        "n_windows",
    )


def alert_episodes_cpu_mem(report: DataFrame) -> DataFrame:
    # The report grid has every window of a server, so consecutive rows are
    # consecutive windows.
    return alert_episodes(report, wrap=True, step=None)


def alert_episodes_net_disk(report: DataFrame) -> DataFrame:
    # Windows missing from one family leave holes; a hole ends an episode.
    return alert_episodes(report, wrap=False, step=WINDOW_SLIDE)


def top_alerting_servers(report: DataFrame, n: int = 10) -> DataFrame:
    per = report.groupBy("server_id").agg(
        F.count(F.col("alert")).alias("n_alerts"),
        _count_label(CPU_MEM_RULE.both_label).alias("n_both"),
    ).where(F.col("n_alerts") > 0)
    ranked = top_n(per, n, [F.col("n_alerts").desc(), F.col("n_both").desc(), F.col("server_id").asc()])
    return ranked.select("rank", "server_id", "n_alerts", "n_both")


def threshold_exceedance_rates(report: DataFrame) -> DataFrame:
    agg = report.groupBy("server_id").agg(
        F.count("avg_cpu").alias("n_cpu_windows"),
        F.count(F.when(F.col("avg_cpu") > CPU_MEM_RULE.first_threshold, 1)).alias("_cpu_hi"),
        F.count("avg_mem").alias("n_mem_windows"),
        F.count(F.when(F.col("avg_mem") > CPU_MEM_RULE.second_threshold, 1)).alias("_mem_hi"),
    )
    return agg.select(
        "server_id",
        "n_cpu_windows",
        F.when(F.col("n_cpu_windows") > 0, F.col("_cpu_hi") / F.col("n_cpu_windows")).alias("cpu_share"),
        "n_mem_windows",
        F.when(F.col("n_mem_windows") > 0, F.col("_mem_hi") / F.col("n_mem_windows")).alias("mem_share"),
    )


def server_peak_cpu_window(report: DataFrame) -> DataFrame:
    """The window with the highest rounded average CPU per server (earliest on ties).

    A ``max`` over a struct ordered by (avg_cpu, -start) picks the row in one
    partial aggregate, with no per-server sort.
    """
    rows = report.where(F.col("avg_cpu").isNotNull())
    best = rows.groupBy("server_id").agg(
        F.max(
            F.struct(
                F.col("avg_cpu"),
                (-F.col("window_start_sec")).alias("_neg_start"),
                F.col("window_start"),
                F.col("avg_mem"),
                F.col("alert"),
            )
        ).alias("_b")
    )
    return best.select(
        "server_id",
        F.col("_b.window_start").alias("window_start"),
        F.col("_b.avg_cpu").alias("avg_cpu"),
        F.col("_b.avg_mem").alias("avg_mem"),
        F.col("_b.alert").alias("alert"),
    )


def combined_server_health(cpu_mem: DataFrame, net_disk: DataFrame) -> DataFrame:
    """Each CPU and memory report row beside the network and disk alert of its window."""
    left = cpu_mem.select(
        "server_id",
        "window_start",
        F.col("alert").alias("cpu_mem_alert"),
        normalize_server_id(F.col("server_id")).alias("_norm"),
    )
    right = net_disk.select(
        F.col("server_id").alias("_norm"),
        F.col("window_start"),
        F.col("alert").alias("net_disk_alert"),
        F.lit(True).alias("_hit"),
    )
    joined = left.join(right, ["_norm", "window_start"], "left")
    return joined.select(
        "server_id",
        "window_start",
        "cpu_mem_alert",
        "net_disk_alert",
        F.coalesce(F.col("_hit"), F.lit(False)).alias("has_net_disk"),
    )


def server_incidents(cpu_mem: DataFrame, net_disk: DataFrame) -> DataFrame:
    """Alert windows of both reports merged per normalised server into incidents.

    Windows that overlap or touch belong together. Rows are first reduced to
    one per server and window start, which bounds a server's rows by the
    windows of its clock.
    """
    rows = cpu_mem.select("server_id", "window_start_sec", "alert", F.lit(1).alias("cpu_mem"), F.lit(0).alias("net_disk")).union(
        net_disk.select("server_id", "window_start_sec", "alert", F.lit(0), F.lit(1))
    )
    starts = rows.where(F.col("alert").isNotNull()).groupBy(normalize_server_id(F.col("server_id")).alias("server_id"), "window_start_sec").agg(
        F.sum("cpu_mem").alias("cpu_mem"), F.sum("net_disk").alias("net_disk"), F.collect_set("alert").alias("labels")
    )
    in_order = Window.partitionBy("server_id").orderBy("window_start_sec")
    apart = F.col("window_start_sec") - F.lag("window_start_sec").over(in_order) > WINDOW_SIZE
    numbered = starts.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("incident", F.sum("apart").over(in_order))
    return numbered.groupBy("server_id", "incident").agg(
        F.min("window_start_sec").alias("start_sec"),
        (F.max("window_start_sec") + WINDOW_SIZE).alias("end_sec"),
        F.sum("cpu_mem").alias("n_cpu_mem"),
        F.sum("net_disk").alias("n_net_disk"),
        F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_set("labels")))), "; ").alias("alerts"),
    ).drop("incident")


def busiest_net_windows(net_raw: DataFrame, n: int = 10) -> DataFrame:
    stats = window_net_stats(net_raw).where(F.col("max_net_in").isNotNull())
    ranked = top_n(
        stats, n, [F.col("max_net_in").desc(), F.col("server_id").asc(), F.col("window_start_sec").asc()]
    )
    return ranked.select("rank", "server_id", "window_start_sec", "max_net_in")


def _cpu_mem(spark: SparkSession, data_dir: str) -> DataFrame:
    return cpu_mem_report(read_table(spark, data_dir, "cpu_data"), read_table(spark, data_dir, "mem_data"))


def _net_disk(spark: SparkSession, data_dir: str) -> DataFrame:
    return net_disk_report(read_table(spark, data_dir, "net_data"), read_table(spark, data_dir, "disk_data"))


def server_alert_summary_cpu_mem_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return server_alert_summary_cpu_mem(_cpu_mem(spark, data_dir))


def server_alert_summary_net_disk_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return server_alert_summary_net_disk(_net_disk(spark, data_dir))


def alert_episodes_cpu_mem_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return alert_episodes_cpu_mem(_cpu_mem(spark, data_dir))


def alert_episodes_net_disk_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return alert_episodes_net_disk(_net_disk(spark, data_dir))


def fleet_cpu_mem_timeline_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet_cpu_mem_timeline(_cpu_mem(spark, data_dir))


def fleet_net_disk_timeline_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet_net_disk_timeline(_net_disk(spark, data_dir))


def top_alerting_servers_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_alerting_servers(_cpu_mem(spark, data_dir))


def threshold_exceedance_rates_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return threshold_exceedance_rates(_cpu_mem(spark, data_dir))


def server_peak_cpu_window_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return server_peak_cpu_window(_cpu_mem(spark, data_dir))


def combined_server_health_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return combined_server_health(_cpu_mem(spark, data_dir), _net_disk(spark, data_dir))


def server_incidents_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return server_incidents(_cpu_mem(spark, data_dir), _net_disk(spark, data_dir))


def busiest_net_windows_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return busiest_net_windows(read_table(spark, data_dir, "net_data"))


# Reference SQL (DuckDB dialect), each over the report's own reference SQL.
def _over_cpu_mem(body: str) -> str:
    return f"WITH report AS ({CPU_MEM_ALERTS_SQL}) {body}"


def _over_net_disk(body: str) -> str:
    return f"WITH report AS ({NET_DISK_ALERTS_UNCAPPED_SQL}) {body}"


_CPU_MEM_TALLIES = """
  count(*) FILTER (WHERE alert = 'High CPU + Memory stress') AS n_both,
  count(*) FILTER (WHERE alert = 'CPU spike suspected') AS n_cpu_spike,
  count(*) FILTER (WHERE alert = 'Memory saturation suspected') AS n_mem_saturation,
  count(*) FILTER (WHERE avg_cpu IS NOT NULL AND avg_mem IS NOT NULL AND alert IS NULL) AS n_quiet,
  count(*) FILTER (WHERE avg_cpu IS NULL OR avg_mem IS NULL) AS n_incomplete
"""

_NET_DISK_TALLIES = """
  count(*) FILTER (WHERE alert = 'Network flood + Disk thrash suspected') AS n_both,
  count(*) FILTER (WHERE alert = 'Possible DDoS') AS n_ddos,
  count(*) FILTER (WHERE alert = 'Disk thrash suspected') AS n_disk_thrash,
  count(*) FILTER (WHERE alert IS NULL) AS n_none
"""

SERVER_ALERT_SUMMARY_CPU_MEM_SQL = _over_cpu_mem(
    f"SELECT server_id, count(*) AS n_windows, {_CPU_MEM_TALLIES} FROM report GROUP BY server_id"
)

SERVER_ALERT_SUMMARY_NET_DISK_SQL = _over_net_disk(
    f"SELECT server_id, count(*) AS n_windows, {_NET_DISK_TALLIES} FROM report GROUP BY server_id"
)

FLEET_CPU_MEM_TIMELINE_SQL = _over_cpu_mem(
    f"SELECT window_start, window_end, count(*) AS n_servers, {_CPU_MEM_TALLIES} FROM report GROUP BY window_start, window_end"
)

FLEET_NET_DISK_TIMELINE_SQL = _over_net_disk(
    f"SELECT window_start, window_end, count(*) AS n_servers, {_NET_DISK_TALLIES} FROM report GROUP BY window_start, window_end"
)

TOP_ALERTING_SERVERS_SQL = _over_cpu_mem(
    """
    , per AS (
      SELECT server_id, count(alert) AS n_alerts,
             count(*) FILTER (WHERE alert = 'High CPU + Memory stress') AS n_both
      FROM report GROUP BY server_id HAVING count(alert) > 0
    )
    SELECT CAST(row_number() OVER (ORDER BY n_alerts DESC, n_both DESC, server_id) AS INTEGER) AS rank,
           server_id, n_alerts, n_both
    FROM per ORDER BY rank LIMIT 10
    """
)

THRESHOLD_EXCEEDANCE_RATES_SQL = _over_cpu_mem(
    """
    SELECT server_id,
           count(avg_cpu) AS n_cpu_windows,
           CASE WHEN count(avg_cpu) > 0 THEN count(*) FILTER (WHERE avg_cpu > 81.73) / count(avg_cpu) END AS cpu_share,
           count(avg_mem) AS n_mem_windows,
           CASE WHEN count(avg_mem) > 0 THEN count(*) FILTER (WHERE avg_mem > 78.31) / count(avg_mem) END AS mem_share
    FROM report GROUP BY server_id
    """
)

SERVER_PEAK_CPU_WINDOW_SQL = _over_cpu_mem(
    """
    , ranked AS (
      SELECT *, row_number() OVER (PARTITION BY server_id ORDER BY avg_cpu DESC, window_start) AS rn
      FROM report WHERE avg_cpu IS NOT NULL
    )
    SELECT server_id, window_start, avg_cpu, avg_mem, alert FROM ranked WHERE rn = 1
    """
)

ALERT_EPISODES_CPU_MEM_SQL = _over_cpu_mem(
    """
    , flagged AS (
      SELECT *, CASE WHEN alert IS NOT DISTINCT FROM lag(alert) OVER w AND alert IS NOT NULL THEN 0 ELSE 1 END AS new_run
      FROM report WINDOW w AS (PARTITION BY server_id ORDER BY window_start)
    ),
    runs AS (
      SELECT *, sum(new_run) OVER (PARTITION BY server_id ORDER BY window_start) AS run FROM flagged
    )
    SELECT server_id, any_value(alert) AS alert, min(window_start) AS first_start,
           arg_max(window_end, window_start) AS last_end, count(*) AS n_windows
    FROM runs WHERE alert IS NOT NULL GROUP BY server_id, run
    """
)

BUSIEST_NET_WINDOWS_SQL = f"""
WITH clean AS (
  SELECT {sql.normalized('server_id')} AS server_id, {sql.lenient_seconds('ts')} AS t, {sql.number('net_in')} AS v
  FROM net_data WHERE server_id IS NOT NULL
),
win AS (
  SELECT server_id, w AS s, max(v) AS m
  FROM clean, unnest({sql.windows('t')}) AS u(w) WHERE t IS NOT NULL GROUP BY server_id, w
)
SELECT CAST(row_number() OVER (ORDER BY m DESC, server_id, s) AS INTEGER) AS rank,
       server_id, s AS window_start_sec, m AS max_net_in
FROM win WHERE m IS NOT NULL ORDER BY rank LIMIT 10
"""


def _combined_sql() -> str:
    return f"""
WITH cm AS ({CPU_MEM_ALERTS_SQL}), nd AS ({NET_DISK_ALERTS_UNCAPPED_SQL})
SELECT cm.server_id, cm.window_start, cm.alert AS cpu_mem_alert, nd.alert AS net_disk_alert,
       nd.server_id IS NOT NULL AS has_net_disk
FROM cm LEFT JOIN nd ON nd.server_id = {sql.normalized('cm.server_id')} AND nd.window_start = cm.window_start
"""


COMBINED_SERVER_HEALTH_SQL = _combined_sql()

SERVER_INCIDENTS_SQL = f"""
WITH cm AS ({CPU_MEM_ALERTS_SQL}), nd AS ({NET_DISK_ALERTS_UNCAPPED_SQL}),
w AS (
  SELECT {sql.normalized('server_id')} AS server_id, {sql.lenient_seconds('window_start')} AS s, 'cm' AS report, alert FROM cm WHERE alert IS NOT NULL
  UNION ALL
  SELECT server_id, {sql.lenient_seconds('window_start')}, 'nd', alert FROM nd WHERE alert IS NOT NULL
),
flagged AS (SELECT *, CASE WHEN s - lag(s) OVER (PARTITION BY server_id ORDER BY s) <= 30 THEN 0 ELSE 1 END AS first FROM w),
numbered AS (SELECT server_id, s, report, alert, sum(first) OVER (PARTITION BY server_id ORDER BY s) AS incident FROM flagged)
SELECT server_id, min(s) AS start_sec, max(s) + 30 AS end_sec, count(*) FILTER (WHERE report = 'cm') AS n_cpu_mem,
       count(*) FILTER (WHERE report = 'nd') AS n_net_disk, string_agg(DISTINCT alert, '; ' ORDER BY alert) AS alerts
FROM numbered GROUP BY server_id, incident
"""

ALERT_EPISODES_NET_DISK_SQL = _over_net_disk(
    """
    , secs AS (
      SELECT *, CAST(split_part(window_start, ':', 1) AS BIGINT) * 3600 + CAST(split_part(window_start, ':', 2) AS BIGINT) * 60
                + CAST(split_part(window_start, ':', 3) AS BIGINT) AS s
      FROM report
    ),
    flagged AS (
      SELECT *, CASE WHEN alert IS NOT NULL AND alert IS NOT DISTINCT FROM lag(alert) OVER w
                      AND s - lag(s) OVER w = 10 THEN 0 ELSE 1 END AS new_run
      FROM secs WINDOW w AS (PARTITION BY server_id ORDER BY s)
    ),
    runs AS (SELECT *, sum(new_run) OVER (PARTITION BY server_id ORDER BY s) AS run FROM flagged)
    SELECT server_id, any_value(alert) AS alert, arg_min(window_start, s) AS first_start,
           arg_max(window_end, s) AS last_end, count(*) AS n_windows
    FROM runs WHERE alert IS NOT NULL GROUP BY server_id, run
    """
)
