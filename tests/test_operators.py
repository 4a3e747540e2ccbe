import random

from pyspark.sql import functions as F

from fleetpulse.operators.runs import blocked_gaps, consecutive_gaps, label_runs
from fleetpulse.operators.windows import assign_windows


def test_blocked_gaps_match_brute_force_across_blocks(spark):
    rng = random.Random(7)
    present = sorted(rng.sample(range(5000), 3000))
    df = spark.createDataFrame([("t", 0, v) for v in present], "topic string, partition int, offset long")
    got = sorted((r.gap_from, r.gap_to) for r in blocked_gaps(df, ["topic", "partition"], "offset", block_size=64).collect())
    want = [(a + 1, b - 1) for a, b in zip(present, present[1:]) if b > a + 1]
    assert got == want


def test_consecutive_gaps(spark):
    df = spark.createDataFrame([("a", 0), ("a", 10), ("a", 50), ("b", 5)], "server_id string, t long")
    got = [tuple(r) for r in consecutive_gaps(df, ["server_id"], "t", 30).collect()]
    assert got == [("a", 10, 50, 40)]


def test_windows_hold_their_rows(spark):
    df = spark.createDataFrame([(t,) for t in (0, 9, 10, 29, 86399)], "t long")
    rows = assign_windows(df, "t").collect()
    assert len(rows) == 15
    assert all(r.window_start_sec <= r.t < r.window_start_sec + 30 for r in rows)


def test_runs_split_on_label_and_holes(spark):
    df = spark.createDataFrame(
        [("s", 0, "A"), ("s", 10, "A"), ("s", 20, None), ("s", 30, "A"), ("s", 50, "A"), ("s", 60, "B")],
        "server_id string, window_start_sec long, alert string",
    )
    runs = label_runs(df, "server_id", "window_start_sec", "alert", step=10).where(F.col("alert").isNotNull())
    sizes = sorted(r["count"] for r in runs.groupBy("_run").count().collect())
    assert sizes == [1, 1, 1, 2]
