"""Settings of the reports against the reports themselves and plain-Python counts."""

import math

import pytest

from fleetpulse.operators.ranking import running_totals
from fleetpulse.plans import cpu_mem, net_disk, tuning
from fleetpulse.plans.windows import usable_family
from fleetpulse.sources.families import FAMILY_BY_NAME
from fleetpulse.sources.tables import read_table


def tally(alerts, slide):
    """Alerts, alerting servers and runs of ``server, start`` pairs."""
    return len(alerts), len({server for server, _ in alerts}), sum((server, start - slide) not in alerts for server, start in alerts)


def tables(spark, folder):
    return [read_table(spark, folder, name) for name in ("cpu_data", "mem_data", "net_data", "disk_data")]


def test_settings_match_reports_and_brute_force(spark, odd_dir):
    cpu, mem, net, disk = tables(spark, odd_dir)
    got = {(r.report, r.window_sec, r.slide_sec): tuple(r)[3:] for r in tuning.compare_window_settings(cpu, mem, net, disk).collect()}
    assert len(got) == 8

    reports = {"cpu_mem": cpu_mem.cpu_mem_report(cpu, mem), "net_disk": net_disk.net_disk_report(net, disk)}
    for name, report in reports.items():
        rows = report.select("server_id", "window_start_sec", "alert").collect()
        alerts = {(r.server_id, r.window_start_sec) for r in rows if r.alert}
        assert got[name, 30, 10] == (len(rows), *tally(alerts, 10))

    samples = [[(r.server_id, r.t, r[m]) for r in usable_family(raw, FAMILY_BY_NAME[f]).collect()] for f, raw, m in (("net", net, "net_in"), ("disk", disk, "disk_io"))]
    for size, slide in tuning.WINDOW_SETTINGS[1:]:
        peaks = []
        for rows in samples:
            peak = {}
            for server, t, value in rows:
                for start in range(t - t % slide, t - size, -slide):
                    peak[server, start] = max(peak.get((server, start), -math.inf), -math.inf if value is None else value)
            peaks.append(peak)
        shared = sorted(peaks[0].keys() & peaks[1].keys())
        kept = [key for i, key in enumerate(shared) if i >= 2 and shared[i - 2][0] == key[0]]
        alerts = {key for key in kept if -math.inf < min(peaks[0][key], peaks[1][key]) and (peaks[0][key] > 5534.73 or peaks[1][key] > 1737.83)}
        assert got["net_disk", size, slide] == (len(kept), *tally(alerts, slide))


@pytest.mark.parametrize("size, slide", tuning.WINDOW_SETTINGS[1:])
def test_cpu_mem_settings_match_the_report_with_such_windows(spark, odd_dir, size, slide):
    cpu, mem, *_ = tables(spark, odd_dir)
    keys = cpu_mem.pair_key_stats(cpu_mem.rounded_side(cpu, "cpu_pct"), cpu_mem.rounded_side(mem, "mem_pct"))
    rows = cpu_mem.cells_to_report(cpu_mem.window_cells(keys, size, slide)).select("server_id", "window_start_sec", "alert").collect()
    got = tuning._cpu_mem_tally(cpu, mem, ((size, slide),)).select("n_rows", "n_alerts", "n_servers", "n_runs").first()
    assert tuple(got) == (len(rows), *tally({(r.server_id, r.window_start_sec) for r in rows if r.alert}, slide))


def test_percentiles_are_values_at_their_rank(spark, odd_dir):
    cpu, mem, net, disk = tables(spark, odd_dir)
    got = {r.signal: r for r in tuning.calibrate_alert_thresholds(cpu, mem, net, disk).collect()}
    averages = cpu_mem.cpu_mem_alerts(cpu, mem).collect()
    stats = {}
    for r in net_disk.net_disk_window_stats(net, disk).orderBy("window_start_sec").collect():
        stats.setdefault(r.server_id, []).append(r)
    peaks = [r for rows in stats.values() for r in rows[2:]]
    for signal, rows, threshold in (("avg_cpu", averages, 81.73), ("avg_mem", averages, 78.31), ("max_net_in", peaks, 5534.73), ("max_disk_io", peaks, 1737.83)):
        values = sorted(r[signal] for r in rows if r[signal] is not None)
        ranks = [-(-p * len(values) // 100) for p in (50, 90, 95, 99)]
        assert tuple(got[signal]) == (signal, threshold, len(values), sum(v > threshold for v in values), *[values[rank - 1] for rank in ranks])


def test_empty_tables_give_zeros(spark, odd_dir):
    empty = [table.limit(0) for table in tables(spark, odd_dir)]
    assert {tuple(r)[3:] for r in tuning.compare_window_settings(*empty).collect()} == {(0, 0, 0, 0)}
    rows = tuning.calibrate_alert_thresholds(*empty).collect()
    assert len(rows) == 4 and {tuple(r)[2:] for r in rows} == {(0, 0, None, None, None, None)}


def test_running_totals_cross_ranges(spark):
    df = spark.range(1000, numPartitions=7).selectExpr("(id * 37) % 1000 AS k", "id % 5 AS w")
    rows = running_totals(df, ["k"], "w", "total").orderBy("k").collect()
    total = 0
    for row in rows:
        total += row.w
        assert row.total == total
    assert len(rows) == 1000
