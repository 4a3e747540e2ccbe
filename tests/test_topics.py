from pyspark.sql import functions as F
from fleetpulse.plans import topics

# Payloads below are made up for the test.
CASES = [
    (b'{"ts": "10:00:05", "server_id": "a", "cpu_pct": 81.73}', None),
    (b'{"ts": "10:00:05", "server_id": "a", "cpu_pct": 81.7', "not_json"),
    (b"[1, 2]", "not_json"),
    (b"\xff\xfe{}", "not_json"),
    (b"", "not_json"),
    (None, "not_json"),
    (b'{"ts": "10:00:05", "cpu_pct": 81.73}', "missing_field"),
    (b'{"ts": "10:00:05", "server_id": "a"}', "missing_field"),
    (b'{"ts": "10:00:05", "server_id": "a", "cpu_pct": "high"}', "bad_type"),
    (b'{"ts": "10:00:05", "server_id": "a", "cpu_pct": "81.73"}', "bad_type"),
    (b'{"ts": 5, "server_id": "a", "cpu_pct": 1}', "bad_type"),
    (b'{"ts": null, "server_id": null, "cpu_pct": null}', None),
    (b'{"ts": "1", "server_id": "a", "cpu_pct": NaN, "agent": "x"}', None),
    (b'{"ts": "1", "server_id": "a", "cpu_pct": Infinity}', None),
    (b'{"ts": "1", "server_id": "a", "cpu_pct": 1} trailing', "not_json"),
    (b' \n{"ts": "1", "server_id": "a", "cpu_pct": 1}\t', None),
    (b'{"ts": "1", "server_id": "a", "cpu_pct": true}', "bad_type"),
    (b'{"ts": "1", "server_id": {"x": 1}, "cpu_pct": 1}', "bad_type"),
]


def _log(spark, values, topic="topic-cpu"):
    rows = [(topic, 0, i, i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, sec long, value binary")
    return df.select(
        "topic", "partition", "offset", F.timestamp_seconds("sec").alias("timestamp"),
        F.lit(0).alias("timestamp_type"), F.lit(None).cast("binary").alias("key"), "value",
    )


def test_message_checks(spark):
    log = _log(spark, [v for v, _ in CASES])
    rejects = {r.offset: r.reason for r in topics.quarantine_messages(log).collect()}
    decoded = {r.offset: r for r in topics.decode_messages(log).collect()}
    for i, (_, reason) in enumerate(CASES):
        assert rejects.get(i) == reason, CASES[i]
        assert (i in decoded) == (reason is None)
    assert decoded[12].cpu_pct is None and decoded[13].cpu_pct is None
    assert decoded[0].cpu_pct == 81.73 and decoded[0].mem_pct is None


def test_other_topics_are_ignored(spark):
    log = _log(spark, [b"{", b'{"ts": "1", "server_id": "a", "gpu_pct": 5}'], topic="topic-gpu")
    assert topics.quarantine_messages(log).count() == 0
    assert topics.decode_messages(log).count() == 0


def test_offset_gaps_find_holes(spark):
    log = _log(spark, [b"{}"] * 6)
    holes = log.where(~F.col("offset").isin(2, 3))
    gaps = topics.topic_offset_gaps(holes).collect()
    assert [(g.gap_from, g.gap_to, g.n_missing) for g in gaps] == [(2, 3, 2)]
