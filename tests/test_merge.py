"""Reports kept current batch by batch against reports over all rows received."""

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators import sizing
from fleetpulse.plans import cpu_mem, merge, net_disk
from fleetpulse.sources import parts
from fleetpulse.sources.tables import read_table
from tests.conftest import text_frame

CPU_MEM = (merge.apply_cpu_mem_batch, merge.cpu_mem_rows, cpu_mem.cpu_mem_alerts, cpu_mem.REPORT_COLUMNS)
NET_DISK = (merge.apply_net_disk_batch, merge.net_disk_rows, net_disk.net_disk_alerts_uncapped, net_disk.REPORT_COLUMNS)


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def samples(spark, rows):
    """CPU and memory tables of ``clock, server, cpu, mem`` rows; a None leaves the sample out of a table."""
    cpu = text_frame(spark, [(ts, server, cpu) for ts, server, cpu, _ in rows if cpu], ["ts", "server_id", "cpu_pct"])
    return cpu, text_frame(spark, [(ts, server, mem) for ts, server, _, mem in rows if mem], ["ts", "server_id", "mem_pct"])


@pytest.mark.parametrize("report, names, batches", [(CPU_MEM, ("cpu_data", "mem_data"), merge.cpu_mem_stand_in_batches),
                                                    (NET_DISK, ("net_data", "disk_data"), merge.net_disk_stand_in_batches)])
def test_table_equals_recomputation_whatever_order_batches_come_in(spark, odd_dir, scratch, report, names, batches):
    apply, shape, whole, columns = report
    early, late = batches(*[read_table(spark, odd_dir, name) for name in names])
    seen = None
    for number, tables in enumerate([late, early]):
        apply(spark, scratch, number, shape(*tables))
        seen = tables if seen is None else [a.unionByName(b) for a, b in zip(seen, tables)]
        assert same(merge.read_report_table(spark, scratch, columns), whole(*seen))


def test_cells_of_other_servers_enter_with_an_earlier_sample(spark, scratch):
    first = [("10:00:05", "a", "90", "90"), ("10:00:15", "b", "10", None)]
    second = [("09:59:40", "c", "50", "50"), ("10:00:15", "b", None, "20")]
    for number, rows in enumerate([first, second]):
        merge.apply_cpu_mem_batch(spark, scratch, number, merge.cpu_mem_rows(*samples(spark, rows)))
    table = merge.read_report_table(spark, scratch, cpu_mem.REPORT_COLUMNS)
    assert same(table, cpu_mem.cpu_mem_alerts(*samples(spark, first + second)))
    # The window from 09:59:40 holds the sample of server a, which is not in the second batch.
    assert table.where("server_id = 'a' AND window_start = '09:59:40'").first()["avg_cpu"] == 90


@pytest.mark.parametrize("report", [CPU_MEM, NET_DISK])
def test_large_batches_are_shared_out_among_tasks(spark, scratch, monkeypatch, report):
    monkeypatch.setattr(sizing, "ROWS_A_TASK", 500)
    apply, shape, whole, columns = report
    measures = (("cpu_pct", "mem_pct") if report is CPU_MEM else ("net_in", "disk_io"))
    halves = []
    for number, minutes in enumerate([range(0, 20, 2), range(1, 20, 2)]):
        rows = [(f"10:{m:02d}:{s}", f"s{i}", f"{i + m}") for i in range(15) for m in minutes for s in ("05", "35")]
        halves.append([text_frame(spark, rows, ["ts", "server_id", measure]) for measure in measures])
        apply(spark, scratch, number, shape(*halves[-1]))
        for table in ("totals", "report"):
            part = parts.current_version(spark, scratch).parts[table][-1]
            written = parts.read_parts(spark, scratch, table, [part]).groupBy(F.input_file_name()).count()
            assert written.count() > 1 and written.agg(F.max("count")).first()[0] <= 1000
    everything = [a.union(b).withColumns({c: F.lit("1") for c in ("net_out",) if "net_in" in a.columns}) for a, b in zip(*halves)]
    assert same(merge.read_report_table(spark, scratch, columns), whole(*everything))


def test_small_batch_changes_only_its_own_windows(spark, scratch):
    rows = [(f"10:{minute:02d}:00", server, "50", "50") for minute in range(30) for server in ("a", "b", "c")]
    merge.apply_cpu_mem_batch(spark, scratch, 0, merge.cpu_mem_rows(*samples(spark, rows)))
    merge.apply_cpu_mem_batch(spark, scratch, 1, merge.cpu_mem_rows(*samples(spark, [("10:05:05", "b", "99", "99")])))
    changes = merge.read_change_log(spark, scratch).where("batch = 1").collect()
    assert {(c["server_id"], c["window_start"], c["change"]) for c in changes} == {("b", f"10:04:{s}", "update") for s in (40, 50)} | {("b", "10:05:00", "update")}


def test_failed_batch_leaves_the_table_and_can_be_run_again(spark, scratch, monkeypatch):
    first, second = [("10:00:00", "a", "90", "90")], [("10:00:10", "a", "10", "10"), ("10:01:00", "b", "10", "10")]
    merge.apply_cpu_mem_batch(spark, scratch, 0, merge.cpu_mem_rows(*samples(spark, first)))

    def fail(*_):
        raise OSError("lost")

    for step in ("write_part", "_add_report_changes", "commit"):
        with monkeypatch.context() as patch:
            patch.setattr(merge, step, fail)
            with pytest.raises(OSError):
                merge.apply_cpu_mem_batch(spark, scratch, 1, merge.cpu_mem_rows(*samples(spark, second)))
        assert same(merge.read_report_table(spark, scratch, cpu_mem.REPORT_COLUMNS), cpu_mem.cpu_mem_alerts(*samples(spark, first)))
    assert parts.unused_parts(spark, scratch)
    for _ in range(2):
        merge.apply_cpu_mem_batch(spark, scratch, 1, merge.cpu_mem_rows(*samples(spark, second)))
        assert same(merge.read_report_table(spark, scratch, cpu_mem.REPORT_COLUMNS), cpu_mem.cpu_mem_alerts(*samples(spark, first + second)))


def test_parts_are_merged(spark, scratch, monkeypatch):
    monkeypatch.setattr(parts, "PARTS_TO_MERGE", 2)
    rows = [(f"10:00:{10 * i:02d}", "a", str(20 * i), str(20 * i)) for i in range(5)]
    for number, row in enumerate(rows):
        merge.apply_cpu_mem_batch(spark, scratch, number, merge.cpu_mem_rows(*samples(spark, [row])))
    assert len(parts.current_version(spark, scratch).parts["totals"]) == 2
    assert same(merge.read_report_table(spark, scratch, cpu_mem.REPORT_COLUMNS), cpu_mem.cpu_mem_alerts(*samples(spark, rows)))
    log = merge.read_change_log(spark, scratch)
    assert log.groupBy("batch").agg(F.count_if(F.col("change") == "insert").alias("n")).orderBy("batch").collect()[0]["n"] == 1


def test_change_log_names_every_window_once(spark, small_dir):
    log = merge.merge_change_log_from(spark, small_dir)
    inserts = log.where("change = 'insert'").select("report", "server_id", "window_start")
    reports = [
        merge_report.select(F.lit(name).alias("report"), "server_id", "window_start")
        for name, merge_report in (("cpu_mem", cpu_mem.cpu_mem_alerts_from(spark, small_dir)), ("net_disk", net_disk.net_disk_alerts_uncapped_from(spark, small_dir)))
    ]
    assert same(inserts, reports[0].union(reports[1]))
    assert log.where("batch = 1 AND change != 'insert' OR change = 'delete'").isEmpty()
