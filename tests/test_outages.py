"""Causes of empty report windows against a search through all samples of the host."""

import re
from collections import defaultdict

from fleetpulse.plans.audits import sample_gaps
from fleetpulse.plans.cpu_mem import cpu_mem_window_counts_from
from fleetpulse.plans.outages import server_outage_windows, server_outage_windows_from
from fleetpulse.plans.windows import usable_family
from fleetpulse.sources.families import FAMILY_BY_NAME
from fleetpulse.sources.tables import read_table
from tests.conftest import text_frame


def seconds(label):
    h, m, s = map(int, label.split(":"))
    return h * 3600 + m * 60 + s


def test_each_empty_window_has_the_cause_that_its_samples_show(spark, odd_dir):
    cpu = read_table(spark, odd_dir, "cpu_data")
    times = defaultdict(set)
    for row in usable_family(cpu, FAMILY_BY_NAME["cpu"]).select("server_id", "t").collect():
        times[row.server_id].add(row.t)
    gaps = defaultdict(list)
    for row in sample_gaps(cpu).collect():
        gaps[row.server_id].append((row.gap_from, row.gap_to))
    want = {}
    for row in cpu_mem_window_counts_from(spark, odd_dir).where("n_pairs = 0").collect():
        host, start = re.sub(r"[ \t\n\x0B\f\r]", "", row.server_id).lower(), seconds(row.window_start)
        spanning = [gap for gap in gaps[host] if gap[0] < start and gap[1] >= start + 30]
        if spanning:
            cause = ("silence", *spanning[0])
        elif min(times[host]) >= start + 30:
            cause = ("not_started", None, None)
        else:
            cause = ("ended" if max(times[host]) < start else "unpaired", None, None)
        want[row.server_id, row.window_start] = cause
    got = server_outage_windows_from(spark, odd_dir).collect()
    assert {(r.server_id, r.window_start): (r.cause, r.gap_from, r.gap_to) for r in got} == want and len(got) == len(want)


def test_causes_and_empty_tables(spark):
    cpu = text_frame(spark, [("10:00:00", "a", "1"), ("10:00:50", "a", "1"), ("10:01:00", "A ", "1"), ("10:01:40", "b", "1")], ["ts", "server_id", "cpu_pct"])
    mem = text_frame(spark, [("10:00:00", "a", "1"), ("10:01:40", "b", "1")], ["ts", "server_id", "mem_pct"])
    rows = server_outage_windows(cpu, mem).where("server_id = 'a'").orderBy("window_start").collect()
    assert [(r.window_start[3:], r.cause) for r in rows] == [
        ("00:10", "silence"), ("00:20", "silence"), *[(f"00:{s}", "unpaired") for s in (30, 40, 50)],
        ("01:00", "unpaired"), *[(f"01:{s}", "ended") for s in (10, 20, 30, 40)],
    ]
    assert server_outage_windows(cpu.limit(0), mem).isEmpty()
