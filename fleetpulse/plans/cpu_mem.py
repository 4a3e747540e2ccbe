"""CPU and memory stress report and the queries built on its pairing.

The report pairs every CPU row with every memory row of the same clock time
and server (compared exactly), averages the pairs over 30-second windows
sliding by 10 seconds on a grid shared by all servers, and labels each
server window.

How it runs at scale:

- Pairs are never materialised. Each side is first aggregated per exact key
  ``(t, server_id)`` (row count, non-NULL count, sum), so a hot key with
  ``a`` CPU and ``b`` memory rows contributes ``a * b`` pairs by arithmetic
  instead of by a join blow-up. The key join is then one-to-one.
- Sums of 32-bit floats are exact in double precision, so the averages
  equal those of the explicit pairs whatever the summation order.
- Windows are assigned by ``explode`` and aggregated on
  ``(server_id, window_start_sec)``. Only windows with data are shuffled; the
  empty ones of the grid are filled in between them afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.alerts import CPU_MEM_RULE, AlertRule, classify
from fleetpulse.functions.clock import strict_clock_seconds, wrapped_clock_label
from fleetpulse.functions.numbers import measure_value, round_half_up, to_float32
from fleetpulse.plans import sql_rules as sql
from fleetpulse.session import materialize, run_folder
from fleetpulse.operators.sizing import deal_out, partitions_for
from fleetpulse.operators.windows import WINDOW_SIZE, WINDOW_SLIDE, assign_windows, fill_windows
from fleetpulse.sources.landed import scan_cpu_data, scan_mem_data
from fleetpulse.sources.sinks import written_report
from fleetpulse.sources.tables import read_table

REPORT_COLUMNS = ("server_id", "window_start", "window_end", "avg_cpu", "avg_mem", "alert")
PAIR_SUMS = ("n_pairs", "n_cpu", "sum_cpu", "n_mem", "sum_mem")


def rounded_side(raw: DataFrame, measure: str) -> DataFrame:
    """One landed family as the report pairs it: ``t`` seconds, id, rounded float.

    The clock follows the strict rule; the measure is the nearest 32-bit
    float, rounded half up to 2 decimals and kept as a float. Rows with a
    NULL clock or id can never pair and are dropped here.
    """
    value = F.round(to_float32(measure_value(F.col(measure), raw.schema[measure].dataType)), 2)
    return raw.select(
        strict_clock_seconds(F.col("ts")).alias("t"),
        F.col("server_id"),
        value.alias(measure),
    ).where(F.col("t").isNotNull() & F.col("server_id").isNotNull())


def align_pairs(cpu_raw: DataFrame, mem_raw: DataFrame) -> DataFrame:
    """Every pairing of a CPU row with a memory row of equal clock and id."""
    cpu = rounded_side(cpu_raw, "cpu_pct")
    mem = rounded_side(mem_raw, "mem_pct")
    return cpu.join(mem, ["t", "server_id"], "inner")


def pair_key_stats(cpu_side: DataFrame, mem_side: DataFrame) -> DataFrame:
    """Per paired key: pair count and the CPU and memory sums and counts over its pairs.

    Both sides are dealt out by key and added up together, without a join.
    """
    cpu = cpu_side.select("t", "server_id", F.lit(True).alias("is_cpu"), "cpu_pct")
    rows = cpu.unionByName(mem_side.select("t", "server_id", F.lit(False).alias("is_cpu"), "mem_pct"), allowMissingColumns=True)
    return pairs_from_state(side_totals(deal_out(rows, "t", "server_id")))


def side_totals(rows: DataFrame) -> DataFrame:
    """Rows, values and sum of each side per exact clock time and server."""
    return rows.groupBy("t", "server_id").agg(
        F.count_if("is_cpu").alias("c_rows"), F.count("cpu_pct").alias("c_vals"), F.sum("cpu_pct").alias("c_sum"),
        F.count_if(~F.col("is_cpu")).alias("m_rows"), F.count("mem_pct").alias("m_vals"), F.sum("mem_pct").alias("m_sum"),
    )


def sum_pairs(rows: DataFrame, *key: str | Column) -> DataFrame:
    """Pair counts and sums added up per key."""
    return rows.groupBy(*key).agg(*[F.sum(c).alias(c) for c in PAIR_SUMS])


def _window_sums(keys: DataFrame, size: int, slide: int) -> DataFrame:
    return sum_pairs(assign_windows(keys, "t", size, slide), "server_id", "window_start_sec")


def _as_cells(sums: DataFrame, size: int) -> DataFrame:
    return sums.select(
        "server_id",
        "window_start_sec",
        (F.col("window_start_sec") + size).alias("window_end_sec"),
        F.coalesce(F.col("n_pairs"), F.lit(0)).alias("n_pairs"),
        F.coalesce(F.col("n_cpu"), F.lit(0)).alias("n_cpu"),
        "sum_cpu",
        F.coalesce(F.col("n_mem"), F.lit(0)).alias("n_mem"),
        "sum_mem",
    )


def window_cells(keys: DataFrame, size: int = WINDOW_SIZE, slide: int = WINDOW_SLIDE) -> DataFrame:
    """Every grid cell (paired server x window) with its pair sums and counts.

    Cells of empty windows have ``n_pairs`` 0 and NULL sums.
    """
    return counted_window_cells(keys, size, slide)[0]


def counted_window_cells(keys: DataFrame, size: int = WINDOW_SIZE, slide: int = WINDOW_SLIDE) -> tuple[DataFrame, int]:
    """The cells of :func:`window_cells` and their number.

    The window sums feed the grid's bounds as well as its cells, so they are
    materialised once.
    """
    sums = materialize(_window_sums(keys, size, slide), "window_sums")
    low, last, n_servers = sums.agg(F.min("window_start_sec"), F.max("window_start_sec"), F.count_distinct("server_id")).first()
    # The earliest window that holds the earliest pair starts before the grid does.
    first = None if low is None else low + size - slide
    n_cells = 0 if low is None else n_servers * ((last - first) // slide + 1)
    inside = _in_server_order(sums.where(F.col("window_start_sec") >= F.lit(first)), partitions_for(n_cells))
    return _as_cells(fill_windows(inside, *[F.lit(n).cast("bigint") for n in (first, last)], slide), size), n_cells


def _in_server_order(sums: DataFrame, n_partitions: int) -> DataFrame:
    """Window sums dealt out by ranges of servers, with about as many servers in each partition.

    All servers have the same number of cells, so they are dealt out whole, not
    by the windows that they have yet. As Spark knows the ranges, a report
    in the order of the servers is sorted without dealing out its cells again.
    """
    servers = sums.groupBy("server_id").agg(F.collect_list(F.struct(*[c for c in sums.columns if c != "server_id"])).alias("_windows"))
    return servers.repartitionByRange(n_partitions, "server_id").select("server_id", F.inline("_windows"))


def pairs_from_state(state: DataFrame) -> DataFrame:
    """Paired keys from per-key side totals (rows, non-NULL values, sums)."""
    return state.where((F.col("c_rows") > 0) & (F.col("m_rows") > 0)).select(
        "t",
        "server_id",
        (F.col("c_rows") * F.col("m_rows")).alias("n_pairs"),
        (F.col("c_vals") * F.col("m_rows")).alias("n_cpu"),
        (F.col("c_sum") * F.col("m_rows")).alias("sum_cpu"),
        (F.col("m_vals") * F.col("c_rows")).alias("n_mem"),
        (F.col("m_sum") * F.col("c_rows")).alias("sum_mem"),
    )


def cells_from_pairs(pairs: DataFrame, cells: DataFrame, n_rows: int, size: int = WINDOW_SIZE, slide: int = WINDOW_SLIDE) -> DataFrame:
    """Pair sums and counts of the given cells; ``pairs`` must hold every pair in them.

    Cells and pairs are added up together, ``n_rows`` rows or less, so that
    neither is sorted for a join.
    """
    rows = assign_windows(pairs, "t", size, slide).drop("t").unionByName(cells.withColumn("n_cells", F.lit(1)), allowMissingColumns=True)
    sums = deal_out(rows, "server_id", "window_start_sec", n_rows=n_rows).groupBy("server_id", "window_start_sec")
    return _as_cells(sums.agg(*[F.sum(c).alias(c) for c in (*PAIR_SUMS, "n_cells")]).where("n_cells > 0"), size)


def rounded_averages() -> tuple[Column, Column]:
    """Average CPU and memory of a row of pair sums, as reported."""
    return tuple(round_half_up(F.when(F.col(f"n_{side}") > 0, F.col(f"sum_{side}") / F.col(f"n_{side}")), 2) for side in ("cpu", "mem"))


def cells_to_report(cells: DataFrame, rule: AlertRule = CPU_MEM_RULE) -> DataFrame:
    """Rounded averages, alert label and wrapped clock labels per cell."""
    avg_cpu, avg_mem = rounded_averages()
    return (
        cells.select("server_id", "window_start_sec", "window_end_sec", avg_cpu.alias("avg_cpu"), avg_mem.alias("avg_mem"))
        .withColumn("alert", classify(F.col("avg_cpu"), F.col("avg_mem"), rule))
        .select(
            "server_id",
            wrapped_clock_label(F.col("window_start_sec")).alias("window_start"),
            wrapped_clock_label(F.col("window_end_sec")).alias("window_end"),
            "avg_cpu",
            "avg_mem",
            "alert",
            "window_start_sec",
        )
    )


def cpu_mem_report(cpu_raw: DataFrame, mem_raw: DataFrame, rule: AlertRule = CPU_MEM_RULE) -> DataFrame:
    """The report with a helper ``window_start_sec`` column, in no order."""
    keys = pair_key_stats(rounded_side(cpu_raw, "cpu_pct"), rounded_side(mem_raw, "mem_pct"))
    return cells_to_report(window_cells(keys), rule)


def cpu_mem_alerts(cpu_raw: DataFrame, mem_raw: DataFrame, rule: AlertRule = CPU_MEM_RULE) -> DataFrame:
    """CPU and memory stress report ordered by server, then window start."""
    report = cpu_mem_report(cpu_raw, mem_raw, rule)
    return report.orderBy("server_id", "window_start_sec").select(*REPORT_COLUMNS)


def align_cpu_mem(cpu_raw: DataFrame, mem_raw: DataFrame) -> DataFrame:
    """Exact-time pairs of CPU and memory samples (repeats multiply)."""
    pairs = align_pairs(cpu_raw, mem_raw)
    return pairs.select(
        F.timestamp_seconds(F.col("t")).alias("ts"), "server_id", "cpu_pct", "mem_pct"
    )


def cpu_mem_time_bounds(cpu_raw: DataFrame, mem_raw: DataFrame) -> DataFrame:
    """Earliest and latest paired clock, pair count and paired server count."""
    keys = pair_key_stats(rounded_side(cpu_raw, "cpu_pct"), rounded_side(mem_raw, "mem_pct"))
    return keys.agg(
        F.min("t").alias("lo"),
        F.max("t").alias("hi"),
        F.coalesce(F.sum("n_pairs"), F.lit(0)).cast("bigint").alias("n_pairs"),
        F.count_distinct("server_id").alias("n_servers"),
    ).select(
        wrapped_clock_label(F.col("lo")).alias("min_ts"),
        wrapped_clock_label(F.col("hi")).alias("max_ts"),
        "n_pairs",
        "n_servers",
    )


def cpu_mem_window_counts(cpu_raw: DataFrame, mem_raw: DataFrame) -> DataFrame:
    """Pairs and non-NULL values feeding each cell of the report grid."""
    keys = pair_key_stats(rounded_side(cpu_raw, "cpu_pct"), rounded_side(mem_raw, "mem_pct"))
    cells = window_cells(keys)
    return cells.select(
        "server_id",
        wrapped_clock_label(F.col("window_start_sec")).alias("window_start"),
        wrapped_clock_label(F.col("window_end_sec")).alias("window_end"),
        F.col("n_pairs").cast("bigint").alias("n_pairs"),
        F.col("n_cpu").cast("bigint").alias("n_cpu"),
        F.col("n_mem").cast("bigint").alias("n_mem"),
    )


def unmatched_cpu_mem(cpu_raw: DataFrame, mem_raw: DataFrame) -> DataFrame:
    """Keys present in one of the CPU and memory tables but not the other."""
    cpu = rounded_side(cpu_raw, "cpu_pct").groupBy("t", "server_id").agg(F.count(F.lit(1)).alias("c"))
    mem = rounded_side(mem_raw, "mem_pct").groupBy("t", "server_id").agg(F.count(F.lit(1)).alias("m"))
    both = cpu.join(mem, ["t", "server_id"], "full_outer").where(F.col("c").isNull() | F.col("m").isNull())
    return both.select(
        F.when(F.col("m").isNull(), F.lit("cpu")).otherwise(F.lit("mem")).alias("family"),
        wrapped_clock_label(F.col("t")).alias("ts"),
        "server_id",
        F.coalesce(F.col("c"), F.col("m")).alias("n_rows"),
    )


def cpu_mem_correlation(cpu_raw: DataFrame, mem_raw: DataFrame) -> DataFrame:
    """Sample Pearson correlation of CPU against memory per server over aligned pairs.

    Each side is reduced per key to its count, mean and sum of squared
    deviations. A key with ``a`` CPU and ``b`` memory rows stands for
    ``a * b`` pairs, whose deviations from the server's means follow from
    those, so repeats multiply without a join blow-up and no large sums are
    subtracted from each other.
    """
    keys = _moments(cpu_raw, "cpu_pct", "x").join(_moments(mem_raw, "mem_pct", "y"), ["t", "server_id"])
    pairs = F.col("n_x") * F.col("n_y")
    means = keys.groupBy("server_id").agg(
        F.sum(pairs).alias("n_pairs"),
        (F.sum(pairs * F.col("mean_x")) / F.sum(pairs)).alias("all_x"),
        (F.sum(pairs * F.col("mean_y")) / F.sum(pairs)).alias("all_y"),
        (F.min("low_x") < F.max("high_x")).alias("x_varies"),
        (F.min("low_y") < F.max("high_y")).alias("y_varies"),
    )
    off_x, off_y = F.col("mean_x") - F.col("all_x"), F.col("mean_y") - F.col("all_y")
    sums = keys.join(means, "server_id").groupBy("server_id").agg(
        F.first("n_pairs").alias("n_pairs"),
        F.sum(pairs * off_x * off_y).alias("cov"),
        F.sum(F.col("n_y") * (F.col("apart_x") + F.col("n_x") * off_x * off_x)).alias("var_x"),
        F.sum(F.col("n_x") * (F.col("apart_y") + F.col("n_y") * off_y * off_y)).alias("var_y"),
        F.first(F.col("x_varies") & F.col("y_varies")).alias("varies"),
    )
    r = F.col("cov") / (F.sqrt("var_x") * F.sqrt("var_y"))
    pearson = F.when((F.col("n_pairs") >= 2) & F.col("varies"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    return sums.select("server_id", "n_pairs", pearson.alias("pearson"))


def _moments(raw: DataFrame, measure: str, side: str) -> DataFrame:
    """Count, mean, range and sum of squared deviations of a measure per clock and server."""
    value = F.col(measure).cast("double")
    return rounded_side(raw, measure).where(F.col(measure).isNotNull()).groupBy("t", "server_id").agg(
        F.count(F.lit(1)).alias(f"n_{side}"), F.avg(value).alias(f"mean_{side}"), (F.var_pop(value) * F.count(F.lit(1))).alias(f"apart_{side}"),
        F.min(value).alias(f"low_{side}"), F.max(value).alias(f"high_{side}"),
    )


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "cpu_data"), read_table(spark, data_dir, "mem_data")


def cpu_mem_alerts_from(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """The report, also written as CSV: in place of the one at ``report_path``, or to a new folder."""
    return written_report(cpu_mem_alerts(*_tables(spark, data_dir)), report_path or f"{run_folder(spark, 'cpu_mem_alerts')}/report")


def align_cpu_mem_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return align_cpu_mem(*_tables(spark, data_dir))


def cpu_mem_time_bounds_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return cpu_mem_time_bounds(*_tables(spark, data_dir))


def cpu_mem_window_counts_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return cpu_mem_window_counts(*_tables(spark, data_dir))


def unmatched_cpu_mem_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmatched_cpu_mem(*_tables(spark, data_dir))


def cpu_mem_correlation_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return cpu_mem_correlation(*_tables(spark, data_dir))


def scan_cpu_data_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_cpu_data(read_table(spark, data_dir, "cpu_data"))


def scan_mem_data_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_mem_data(read_table(spark, data_dir, "mem_data"))


# Reference SQL (DuckDB dialect) for the report over tables named cpu_data and
# mem_data, pairing rows explicitly and joining them to the grid by range.
# Rounding goes through the shortest decimal text of each double.
_CPU_MEM_SIDE = r"""
  SELECT 'cpu' AS family, ts, server_id, cpu_pct AS x FROM cpu_data
  UNION ALL
  SELECT 'mem', ts, server_id, mem_pct FROM mem_data
"""

_CPU_MEM_REPORT_BODY = r"""
typed AS (
  SELECT family, server_id,
         CASE WHEN regexp_full_match(ts, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN CAST(substr(ts, 1, 2) AS BIGINT) * 3600 + CAST(substr(ts, 4, 2) AS BIGINT) * 60
                 + CAST(substr(ts, 7, 2) AS BIGINT) END AS t,
         CASE WHEN regexp_full_match(x, '[ \t\n\x0B\f\r]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*')
              THEN TRY_CAST(trim(x, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS d
  FROM side
),
f32 AS (
  SELECT family, server_id, t,
         CASE WHEN isfinite(CAST(d AS FLOAT)) THEN CAST(CAST(d AS FLOAT) AS DOUBLE) END AS e
  FROM typed WHERE t IS NOT NULL AND server_id IS NOT NULL AND (d IS NULL OR isfinite(d))
),
r AS (
  SELECT family, server_id, t,
         CAST(CAST(round(TRY_CAST(CAST(e AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS FLOAT) AS v
  FROM f32
),
pairs AS (
  SELECT c.t, c.server_id, CAST(c.v AS DOUBLE) AS cpu, CAST(m.v AS DOUBLE) AS mem
  FROM (SELECT * FROM r WHERE family = 'cpu') c
  JOIN (SELECT * FROM r WHERE family = 'mem') m ON c.t = m.t AND c.server_id = m.server_id
),
bounds AS (SELECT (min(t) // 10) * 10 AS lo, max(t) AS hi FROM pairs),
grid AS (
  SELECT s.server_id, g.s
  FROM (SELECT DISTINCT server_id FROM pairs) s, bounds,
       LATERAL (SELECT unnest(range(bounds.lo, bounds.hi + 1, 10)) AS s) g
),
agg AS (
  SELECT g.server_id, g.s, avg(p.cpu) AS ac, avg(p.mem) AS am
  FROM grid g LEFT JOIN pairs p ON p.server_id = g.server_id AND p.t >= g.s AND p.t < g.s + 30
  GROUP BY g.server_id, g.s
),
rounded AS (
  SELECT server_id, s,
         CAST(round(TRY_CAST(CAST(ac AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS avg_cpu,
         CAST(round(TRY_CAST(CAST(am AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS avg_mem
  FROM agg
)
SELECT server_id,
       strftime(TIMESTAMP '1970-01-01' + to_seconds(s % 86400), '%H:%M:%S') AS window_start,
       strftime(TIMESTAMP '1970-01-01' + to_seconds((s + 30) % 86400), '%H:%M:%S') AS window_end,
       avg_cpu, avg_mem,
       CASE WHEN avg_cpu > 81.73 AND avg_mem > 78.31 THEN 'High CPU + Memory stress'
            WHEN avg_cpu > 81.73 AND avg_mem <= 78.31 THEN 'CPU spike suspected'
            WHEN avg_mem > 78.31 AND avg_cpu <= 81.73 THEN 'Memory saturation suspected' END AS alert
FROM rounded
"""


def cpu_mem_alerts_sql(side: str = _CPU_MEM_SIDE) -> str:
    """The report SQL over ``side``: rows (family, ts, server_id, x) with x as text."""
    return f"WITH side AS ({side}),\n" + _CPU_MEM_REPORT_BODY


CPU_MEM_ALERTS_SQL = cpu_mem_alerts_sql()

_TYPED_SIDES = f"""
typed AS (
  SELECT 'cpu' AS family, {sql.strict_seconds('ts')} AS t, server_id FROM cpu_data
  UNION ALL
  SELECT 'mem', {sql.strict_seconds('ts')}, server_id FROM mem_data
),
keys AS (
  SELECT t, server_id, count(*) FILTER (WHERE family = 'cpu') AS c, count(*) FILTER (WHERE family = 'mem') AS m
  FROM typed WHERE t IS NOT NULL AND server_id IS NOT NULL GROUP BY t, server_id
)
"""

UNMATCHED_CPU_MEM_SQL = f"""
WITH {_TYPED_SIDES}
SELECT CASE WHEN m = 0 THEN 'cpu' ELSE 'mem' END AS family, {sql.wrapped_label('t')} AS ts, server_id,
       CASE WHEN m = 0 THEN c ELSE m END AS n_rows
FROM keys WHERE c = 0 OR m = 0
"""

CPU_MEM_TIME_BOUNDS_SQL = f"""
WITH {_TYPED_SIDES}
SELECT {sql.wrapped_label('min(t)')} AS min_ts, {sql.wrapped_label('max(t)')} AS max_ts,
       coalesce(sum(c * m), 0) AS n_pairs, count(DISTINCT server_id) AS n_servers
FROM keys WHERE c > 0 AND m > 0
"""

_SIDE_VALUES = f"""
vals AS (
  SELECT 'cpu' AS family, {sql.strict_seconds('ts')} AS t, server_id, {sql.number('cpu_pct')} AS d FROM cpu_data
  UNION ALL
  SELECT 'mem', {sql.strict_seconds('ts')}, server_id, {sql.number('mem_pct')} FROM mem_data
),
f32 AS (
  SELECT family, t, server_id, CASE WHEN isfinite(CAST(d AS FLOAT)) THEN 1 END AS has_value
  FROM vals WHERE t IS NOT NULL AND server_id IS NOT NULL
),
pairs AS (
  SELECT c.t, c.server_id, c.has_value AS hc, m.has_value AS hm
  FROM (SELECT * FROM f32 WHERE family = 'cpu') c
  JOIN (SELECT * FROM f32 WHERE family = 'mem') m ON c.t = m.t AND c.server_id = m.server_id
)
"""

CPU_MEM_WINDOW_COUNTS_SQL = f"""
WITH {_SIDE_VALUES},
bounds AS (SELECT (min(t) // 10) * 10 AS lo, max(t) AS hi FROM pairs),
grid AS (
  SELECT s.server_id, g.s
  FROM (SELECT DISTINCT server_id FROM pairs) s, bounds,
       LATERAL (SELECT unnest(range(bounds.lo, bounds.hi + 1, 10)) AS s) g
)
SELECT g.server_id, {sql.wrapped_label('g.s')} AS window_start, {sql.wrapped_label('g.s + 30')} AS window_end,
       count(p.t) AS n_pairs, count(p.hc) AS n_cpu, count(p.hm) AS n_mem
FROM grid g LEFT JOIN pairs p ON p.server_id = g.server_id AND p.t >= g.s AND p.t < g.s + 30
GROUP BY g.server_id, g.s
"""
