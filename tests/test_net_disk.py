import duckdb
import pandas as pd

from fleetpulse.plans import health, net_disk, windows
from fleetpulse.sources.families import FAMILY_BY_NAME
from fleetpulse.sources.tables import table_path
from tests.conftest import text_frame

NET_B = [
    ("00:00:05", "S 1", "6000", "10"),
    ("00:00:15", "s1", "100", "20"),
    ("00:00:25", "s1", "5534.73", "30"),
    ("00:00:55", "s1", "5534.734", "40"),
    ("23:59:55", "s2", "1", "1"),
    ("00:00:05", "s3", "9000", "1"),
]
DISK_B = [
    ("00:00:05", "s1", "2000"),
    ("00:00:16", "s1", "1800"),
    ("00:00:26", "s1", "1737.83"),
    ("00:00:56", "s1", "10"),
    ("23:59:55", "s2", "1"),
]
EXPECTED_B = [
    ("s1", "00:00:00", "00:00:30", 6000.0, 2000.0, "Network flood + Disk thrash suspected"),
    ("s1", "00:00:10", "00:00:40", 5534.73, 1800.0, "Disk thrash suspected"),
    ("s1", "00:00:20", "00:00:50", 5534.73, 1737.83, None),
    ("s1", "00:00:30", "00:01:00", 5534.73, 10.0, "Possible DDoS"),
    ("s1", "00:00:40", "00:01:10", 5534.73, 10.0, "Possible DDoS"),
    ("s1", "00:00:50", "00:01:20", 5534.73, 10.0, "Possible DDoS"),
    ("s2", "23:59:50", "24:00:20", 1.0, 1.0, None),
]


def _frames(spark, net, disk):
    return (
        text_frame(spark, net, ["ts", "server_id", "net_in", "net_out"]),
        text_frame(spark, disk, ["ts", "server_id", "disk_io"]),
    )


def test_golden_report(spark):
    got = [tuple(r) for r in net_disk.net_disk_alerts(*_frames(spark, NET_B, DISK_B)).collect()]
    assert got == EXPECTED_B


def test_bad_clocks_are_rejects_not_failures(spark):
    net = NET_B + [("10:00", "s1", "1", "1"), (None, "s1", "1", "1"), ("10:00:00.5", "s1", "1", "1")]
    frames = _frames(spark, net, DISK_B)
    assert [tuple(r) for r in net_disk.net_disk_alerts(*frames).collect()] == EXPECTED_B
    rejects = net_disk.net_disk_rejects(*frames).collect()
    assert sorted((r.ts or "") for r in rejects) == ["", "10:00", "10:00:00.5"]


def test_cap_keeps_first_rows_in_order(spark, small_dir):
    full = net_disk.net_disk_alerts_uncapped_from(spark, small_dir).toPandas()
    ordered = full.sort_values(["server_id", "window_start"]).reset_index(drop=True)
    net = spark.read.parquet(table_path(small_dir, "net_data"))
    disk = spark.read.parquet(table_path(small_dir, "disk_data"))
    capped = net_disk.net_disk_alerts(net, disk, cap=100).toPandas()
    pd.testing.assert_frame_equal(capped, ordered.head(100), check_dtype=False)


def test_report_matches_reference_sql(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        con = duckdb.connect()
        for t in ["net_data", "disk_data"]:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(d, t)}')")
        exp = con.execute(net_disk.NET_DISK_ALERTS_UNCAPPED_SQL).fetchdf()
        got = net_disk.net_disk_alerts_uncapped_from(spark, d).toPandas()
        m = got.merge(exp, on=["server_id", "window_start"], suffixes=("_g", "_e"))
        assert len(m) == len(got) == len(exp)
        for c in ["window_end", "max_net_in", "max_disk_io", "alert"]:
            g, e = m[c + "_g"], m[c + "_e"]
            assert ((g == e) | (g.isna() & e.isna())).all(), c


def test_window_stats_match_brute_force(spark, odd_dir):
    raw = spark.read.parquet(table_path(odd_dir, "net_data"))
    members = windows.window_membership(raw, FAMILY_BY_NAME["net"]).toPandas()
    usable = windows.usable_family(raw, FAMILY_BY_NAME["net"]).count()
    assert len(members) == 3 * usable
    assert ((members.window_start_sec <= members.t) & (members.t < members.window_end_sec)).all()
    stats = windows.window_net_stats(raw).toPandas().set_index(["server_id", "window_start_sec"]).sort_index()
    brute = members.groupby(["server_id", "window_start_sec"]).agg(
        max_net_in=("net_in", "max"), n_rows=("t", "size")
    ).sort_index()
    assert (stats["n_rows"] == brute["n_rows"]).all()
    s, b = stats["max_net_in"], brute["max_net_in"]
    assert ((s == b) | (s.isna() & b.isna())).all()


def test_episode_and_timeline_laws(spark, small_dir):
    report = net_disk.net_disk_alerts_uncapped_from(spark, small_dir).toPandas()
    episodes = health.alert_episodes_net_disk_from(spark, small_dir).toPandas()
    per_label = episodes.groupby("alert")["n_windows"].sum().to_dict()
    assert per_label == report["alert"].value_counts().to_dict()
    timeline = health.fleet_net_disk_timeline_from(spark, small_dir).toPandas()
    assert (timeline[["n_both", "n_ddos", "n_disk_thrash", "n_none"]].sum(axis=1) == timeline["n_servers"]).all()
    assert timeline["n_servers"].sum() == len(report)
