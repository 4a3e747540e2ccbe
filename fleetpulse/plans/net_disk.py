"""Network and disk stress report.

Each family is windowed and aggregated on its own, the two are joined on
``(server_id, window_start_sec)`` (aggregate first, join second, so the
join sees one row per server window), each server's two earliest shared
windows are dropped as warm-up, and the unrounded maxima are labelled.
The capped report keeps the first 14,400 rows by server and window label,
planned as a distributed top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.alerts import NET_DISK_RULE, AlertRule, classify
from fleetpulse.functions.clock import clock_label
from fleetpulse.functions.numbers import round_half_up
from fleetpulse.operators.ranking import drop_leading
from fleetpulse.operators.windows import WINDOW_SIZE
from fleetpulse.plans import sql_rules as sql
from fleetpulse.plans.windows import KEY, clock_rejects, family_window_stats
from fleetpulse.session import run_folder
from fleetpulse.sources.families import FAMILY_BY_NAME
from fleetpulse.sources.landed import scan_disk_data, scan_net_data
from fleetpulse.sources.sinks import written_rejects, written_report
from fleetpulse.sources.tables import read_table

REPORT_COLUMNS = ("server_id", "window_start", "window_end", "max_net_in", "max_disk_io", "alert")
REPORT_CAP = 14400
WARMUP_WINDOWS = 2


def net_disk_window_stats(net_raw: DataFrame, disk_raw: DataFrame) -> DataFrame:
    """All six statistics for server windows both families have."""
    net = family_window_stats(net_raw, FAMILY_BY_NAME["net"]).drop("n_rows", "window_end_sec")
    disk = family_window_stats(disk_raw, FAMILY_BY_NAME["disk"]).drop("n_rows", "window_end_sec")
    joined = net.join(disk, KEY, "inner")
    return joined.select(
        *KEY,
        (F.col("window_start_sec") + WINDOW_SIZE).alias("window_end_sec"),
        "max_net_in",
        "avg_net_in",
        "max_net_out",
        "avg_net_out",
        "max_disk_io",
        "avg_disk_io",
    )


def stats_to_report(stats: DataFrame, rule: AlertRule = NET_DISK_RULE, warmup: int = WARMUP_WINDOWS) -> DataFrame:
    """Trim warm-up windows, label unrounded maxima, round for display.

    Keeps ``window_start_sec`` as a helper column.
    """
    return label_stats(drop_leading(stats, "server_id", "window_start_sec", warmup), rule)


def label_stats(stats: DataFrame, rule: AlertRule = NET_DISK_RULE) -> DataFrame:
    """Report rows of window maxima, with ``window_start_sec``."""
    return stats.select(
        "server_id",
        clock_label(F.col("window_start_sec")).alias("window_start"),
        clock_label(F.col("window_end_sec")).alias("window_end"),
        round_half_up(F.col("max_net_in"), 2).alias("max_net_in"),
        round_half_up(F.col("max_disk_io"), 2).alias("max_disk_io"),
        classify(F.col("max_net_in"), F.col("max_disk_io"), rule).alias("alert"),
        "window_start_sec",
    )


def net_disk_report(net_raw: DataFrame, disk_raw: DataFrame, rule: AlertRule = NET_DISK_RULE) -> DataFrame:
    """The uncapped report with helper ``window_start_sec``, in no order."""
    return stats_to_report(net_disk_window_stats(net_raw, disk_raw), rule)


def net_disk_alerts_uncapped(net_raw: DataFrame, disk_raw: DataFrame) -> DataFrame:
    return net_disk_report(net_raw, disk_raw).select(*REPORT_COLUMNS)


def net_disk_alerts(net_raw: DataFrame, disk_raw: DataFrame, cap: int = REPORT_CAP) -> DataFrame:
    """The report ordered by server and window label, first ``cap`` rows."""
    report = net_disk_report(net_raw, disk_raw).select(*REPORT_COLUMNS)
    return report.orderBy("server_id", "window_start").limit(cap)


def net_disk_rejects(net_raw: DataFrame, disk_raw: DataFrame) -> DataFrame:
    """Rows of either family whose clock text is unusable."""
    net = clock_rejects(net_raw, FAMILY_BY_NAME["net"])
    disk = clock_rejects(disk_raw, FAMILY_BY_NAME["disk"])
    return net.unionByName(disk, allowMissingColumns=True)


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "net_data"), read_table(spark, data_dir, "disk_data")


def net_disk_alerts_from(spark: SparkSession, data_dir: str, report_path: str | None = None, rejects_path: str | None = None) -> DataFrame:
    """The capped report, also written as CSV: in place of the one at ``report_path``, or to a new folder.

    Rows of unusable clock text become a new table at ``rejects_path``.
    """
    root, tables = run_folder(spark, "net_disk_alerts"), _tables(spark, data_dir)
    written_rejects(net_disk_rejects(*tables), rejects_path or f"{root}/rejects")
    return written_report(net_disk_alerts(*tables), report_path or f"{root}/report")


def net_disk_alerts_uncapped_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return net_disk_alerts_uncapped(*_tables(spark, data_dir))


def net_disk_window_stats_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return net_disk_window_stats(*_tables(spark, data_dir))


def scan_net_data_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_net_data(read_table(spark, data_dir, "net_data"))


def scan_disk_data_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_disk_data(read_table(spark, data_dir, "disk_data"))


# Reference SQL (DuckDB dialect) for the uncapped report over tables named
# net_data and disk_data. Rounding goes through the shortest decimal text of
# each double, as the report does.
_NET_DISK_FAMILIES = r"""
  SELECT 'net' AS family, ts, server_id, net_in AS a, net_out AS b FROM net_data
  UNION ALL
  SELECT 'disk', ts, server_id, disk_io, NULL FROM disk_data
"""

_NET_DISK_REPORT_BODY = r"""
clean AS (
  SELECT family,
         lower(regexp_replace(server_id, '[ \t\n\x0B\f\r]', '', 'g')) AS server_id,
         CASE WHEN regexp_full_match(ts, '[0-9]+:[0-9]+:[0-9]+')
              THEN CAST(split_part(ts, ':', 1) AS BIGINT) * 3600
                 + CAST(split_part(ts, ':', 2) AS BIGINT) * 60
                 + CAST(split_part(ts, ':', 3) AS BIGINT) END AS t,
         CASE WHEN regexp_full_match(a, '[ \t\n\x0B\f\r]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*')
              THEN TRY_CAST(trim(a, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS v
  FROM fam WHERE server_id IS NOT NULL
),
win AS (
  SELECT family, server_id, w AS s, CASE WHEN isfinite(v) THEN v END AS v
  FROM clean, unnest([(t // 10) * 10, (t // 10) * 10 - 10, (t // 10) * 10 - 20]) AS u(w)
  WHERE t IS NOT NULL
),
agg AS (
  SELECT server_id, s,
         max(v) FILTER (WHERE family = 'net') AS mn,
         max(v) FILTER (WHERE family = 'disk') AS md,
         count(*) FILTER (WHERE family = 'net') AS cn,
         count(*) FILTER (WHERE family = 'disk') AS cd
  FROM win GROUP BY server_id, s
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY server_id ORDER BY s) AS rn
  FROM agg WHERE cn > 0 AND cd > 0
),
lab AS (
  SELECT server_id, s, mn, md,
         CASE WHEN mn > 5534.73 AND md > 1737.83 THEN 'Network flood + Disk thrash suspected'
              WHEN mn > 5534.73 AND md <= 1737.83 THEN 'Possible DDoS'
              WHEN md > 1737.83 AND mn <= 5534.73 THEN 'Disk thrash suspected' END AS alert
  FROM ranked WHERE rn > 2
)
SELECT server_id,
       lpad(CAST(s // 3600 AS VARCHAR), 2, '0') || ':' || lpad(CAST((s % 3600) // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(s % 60 AS VARCHAR), 2, '0') AS window_start,
       lpad(CAST((s + 30) // 3600 AS VARCHAR), 2, '0') || ':' || lpad(CAST(((s + 30) % 3600) // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST((s + 30) % 60 AS VARCHAR), 2, '0') AS window_end,
       coalesce(CAST(round(TRY_CAST(CAST(mn AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE), round(mn, 2)) AS max_net_in,
       coalesce(CAST(round(TRY_CAST(CAST(md AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE), round(md, 2)) AS max_disk_io,
       alert
FROM lab
"""


def net_disk_alerts_uncapped_sql(families: str = _NET_DISK_FAMILIES) -> str:
    """The uncapped report SQL over ``families``: rows (family, ts, server_id, a, b) with text measures."""
    return f"WITH fam AS ({families}),\n" + _NET_DISK_REPORT_BODY


NET_DISK_ALERTS_UNCAPPED_SQL = net_disk_alerts_uncapped_sql()

SCAN_NET_DATA_SQL = f"""
SELECT ts, server_id, {sql.number('net_in')} AS net_in, {sql.number('net_out')} AS net_out FROM net_data
"""

SCAN_DISK_DATA_SQL = f"""
SELECT ts, server_id, {sql.number('disk_io')} AS disk_io FROM disk_data
"""

NET_DISK_ALERTS_SQL = f"""
SELECT * FROM ({NET_DISK_ALERTS_UNCAPPED_SQL}) r ORDER BY server_id, window_start LIMIT 14400
"""
