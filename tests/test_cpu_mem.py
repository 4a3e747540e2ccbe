import duckdb
import pandas as pd
from pyspark.sql import functions as F

from fleetpulse.plans import cpu_mem, health
from fleetpulse.sources.tables import table_path
from tests.conftest import text_frame

CPU_A = [
    ("10:00:05", "s1", "90"),
    ("10:00:15", "s1", "80"),
    ("10:00:25", "s1", "70"),
    ("10:01:00", "s1", "95"),
    ("10:00:15", "s2", "81.73"),
]
MEM_A = [
    ("10:00:05", "s1", "80"),
    ("10:00:15", "s1", "79"),
    ("10:01:00", "s1", "50"),
    ("10:00:15", "s2", "78.31"),
    ("10:00:20", "s3", "99"),
]
EXPECTED_A = [
    ("s1", "10:00:00", "10:00:30", 85.0, 79.5, "High CPU + Memory stress"),
    ("s1", "10:00:10", "10:00:40", 80.0, 79.0, "Memory saturation suspected"),
    ("s1", "10:00:20", "10:00:50", None, None, None),
    ("s1", "10:00:30", "10:01:00", None, None, None),
    ("s1", "10:00:40", "10:01:10", 95.0, 50.0, "CPU spike suspected"),
    ("s1", "10:00:50", "10:01:20", 95.0, 50.0, "CPU spike suspected"),
    ("s1", "10:01:00", "10:01:30", 95.0, 50.0, "CPU spike suspected"),
    ("s2", "10:00:00", "10:00:30", 81.73, 78.31, None),
    ("s2", "10:00:10", "10:00:40", 81.73, 78.31, None),
    ("s2", "10:00:20", "10:00:50", None, None, None),
    ("s2", "10:00:30", "10:01:00", None, None, None),
    ("s2", "10:00:40", "10:01:10", None, None, None),
    ("s2", "10:00:50", "10:01:20", None, None, None),
    ("s2", "10:01:00", "10:01:30", None, None, None),
]


def _frames(spark, cpu, mem):
    return text_frame(spark, cpu, ["ts", "server_id", "cpu_pct"]), text_frame(spark, mem, ["ts", "server_id", "mem_pct"])


def test_golden_report(spark):
    got = [tuple(r) for r in cpu_mem.cpu_mem_alerts(*_frames(spark, CPU_A, MEM_A)).collect()]
    assert got == EXPECTED_A


def test_float32_average_and_null_suppression(spark):
    cpu = [("00:00:01", "a", "99"), ("00:00:02", "a", "99"), ("00:00:05", "b", "99")]
    mem = [("00:00:01", "a", "78.31"), ("00:00:02", "a", "78.32"), ("00:00:05", "b", "abc")]
    rows = cpu_mem.cpu_mem_alerts(*_frames(spark, cpu, mem)).where(F.col("window_start") == "00:00:00").collect()
    by = {r["server_id"]: r for r in rows}
    assert by["a"]["avg_mem"] == 78.31 and by["a"]["alert"] == "CPU spike suspected"
    assert by["b"]["avg_mem"] is None and by["b"]["alert"] is None


def test_repeats_multiply_and_case_counts(spark):
    cpu = [("00:00:01", "s1", "10"), ("00:00:01", "s1", "30"), ("00:00:01", "S1", "50")]
    mem = [("00:00:01", "s1", "1"), ("00:00:01", "s1", "3")]
    pairs = cpu_mem.align_cpu_mem(*_frames(spark, cpu, mem))
    assert pairs.count() == 4
    row = cpu_mem.cpu_mem_alerts(*_frames(spark, cpu, mem)).where(F.col("window_start") == "00:00:00").first()
    assert (row["avg_cpu"], row["avg_mem"]) == (20.0, 2.0)


def test_midnight_wraps_and_empty_input(spark):
    cpu = [("23:59:55", "s1", "1")]
    mem = [("23:59:55", "s1", "1")]
    rows = cpu_mem.cpu_mem_alerts(*_frames(spark, cpu, mem)).collect()
    assert [(r.window_start, r.window_end) for r in rows] == [("23:59:50", "00:00:20")]
    empty = cpu_mem.cpu_mem_alerts(*_frames(spark, [], []))
    assert empty.count() == 0 and empty.columns == list(cpu_mem.REPORT_COLUMNS)


def _duck(data_dir, sql):
    con = duckdb.connect()
    for t in ["cpu_data", "mem_data", "net_data", "disk_data"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(data_dir, t)}')")
    return con.execute(sql).fetchdf()


def _same(got: pd.DataFrame, exp: pd.DataFrame, key):
    assert len(got) == len(exp)
    merged = got.merge(exp, on=key, suffixes=("_g", "_e"))
    assert len(merged) == len(got)
    for c in got.columns:
        if c in key:
            continue
        g, e = merged[c + "_g"], merged[c + "_e"]
        assert ((g == e) | (g.isna() & e.isna())).all(), c


def test_report_matches_reference_sql(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        got = cpu_mem.cpu_mem_alerts_from(spark, d).toPandas()
        _same(got, _duck(d, cpu_mem.CPU_MEM_ALERTS_SQL), ["server_id", "window_start"])


def test_window_counts_match_brute_force(spark, odd_dir):
    cells = cpu_mem.cpu_mem_window_counts_from(spark, odd_dir).toPandas()
    pairs = cpu_mem.align_cpu_mem_from(spark, odd_dir).toPandas()
    pairs["t"] = (pairs["ts"] - pd.Timestamp("1970-01-01")).dt.total_seconds().astype(int)
    report = cpu_mem.cpu_mem_alerts_from(spark, odd_dir).toPandas()
    assert len(cells) == len(report)
    sample = cells[cells["n_pairs"] > 0].head(200)
    for r in sample.itertuples():
        h, m, s = map(int, r.window_start.split(":"))
        start = h * 3600 + m * 60 + s
        inside = pairs[(pairs.server_id == r.server_id) & (pairs.t >= start) & (pairs.t < start + 30)]
        assert len(inside) == r.n_pairs
        assert inside["cpu_pct"].notna().sum() == r.n_cpu


def test_summaries_add_up(spark, small_dir):
    summary = health.server_alert_summary_cpu_mem_from(spark, small_dir).toPandas()
    parts = summary[["n_both", "n_cpu_spike", "n_mem_saturation", "n_quiet", "n_incomplete"]].sum(axis=1)
    assert (parts == summary["n_windows"]).all()
    assert summary["n_windows"].nunique() == 1
    episodes = health.alert_episodes_cpu_mem_from(spark, small_dir).toPandas()
    report = cpu_mem.cpu_mem_alerts_from(spark, small_dir).toPandas()
    assert episodes["n_windows"].sum() == report["alert"].notna().sum()
    top = health.top_alerting_servers_from(spark, small_dir).toPandas()
    assert list(top["rank"]) == list(range(1, len(top) + 1))
