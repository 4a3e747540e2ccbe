from fleetpulse.plans import cpu_mem
from tests.conftest import text_frame

SCHEMA = "server_id string, window_start string, window_end string, avg_cpu double, avg_mem double, alert string"


def test_time_bounds_of_no_pairs(spark):
    cpu = text_frame(spark, [("00:00:01", "a", "1")], ["ts", "server_id", "cpu_pct"])
    mem = text_frame(spark, [("00:00:01", "b", "1")], ["ts", "server_id", "mem_pct"])
    rows = cpu_mem.cpu_mem_time_bounds(cpu, mem).collect()
    assert [tuple(r) for r in rows] == [(None, None, 0, 0)]
