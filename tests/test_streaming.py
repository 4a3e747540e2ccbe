import os

from pyspark.sql import functions as F

from fleetpulse.plans import merge, topics
from fleetpulse.sources.tables import table_path
from fleetpulse.streaming import live


def _split_log(spark, small_dir, folder, parts=3):
    """Copy the sample log into ``parts`` files, in offset order."""
    log = spark.read.parquet(table_path(small_dir, "topic_log"))
    bounds = log.approxQuantile("offset", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    paths = []
    for i in range(parts):
        part = log
        if edges[i] is not None:
            part = part.where(F.col("offset") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("offset") <= edges[i + 1])
        path = os.path.join(folder, f"part{i}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return log, paths


def _stage(spark, paths, source):
    for p in paths:
        spark.read.parquet(p).coalesce(1).write.mode("append").parquet(source)


def test_live_window_stats_and_heartbeat_equal_batch(spark, small_dir, scratch):
    log = spark.read.parquet(table_path(small_dir, "topic_log"))
    stats = live.stream_window_net_stats_from(spark, small_dir)
    msgs = topics.decode_messages(log, ("topic-net",)).select("ts", "server_id", "net_in", "net_out")
    from fleetpulse.plans import windows

    want = windows.window_net_stats(msgs).select(*stats.columns)
    key = ["server_id", "window_start_sec"]
    got_p = stats.toPandas().sort_values(key).reset_index(drop=True)
    want_p = want.toPandas().sort_values(key).reset_index(drop=True)
    assert len(got_p) == len(want_p)
    assert (got_p[key] == want_p[key]).all().all()
    for c in ["max_net_in", "max_net_out", "n_rows"]:
        assert ((got_p[c] == want_p[c]) | (got_p[c].isna() & want_p[c].isna())).all(), c
    for c in ["avg_net_in", "avg_net_out"]:
        assert ((got_p[c] - want_p[c]).abs().fillna(0) <= 1e-9 * want_p[c].abs().fillna(1)).all(), c

    beat = live.stream_server_heartbeat_from(spark, small_dir)
    assert _equal(beat, topics.server_heartbeat(topics.decode_messages(log)))


def _equal(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_watermarked_alerts_emit_each_window_once_with_consistent_labels(spark, small_dir, scratch):
    from fleetpulse.functions.alerts import CPU_MEM_RULE

    live.start_live_cpu_mem_alerts(spark, table_path(small_dir, "topic_log"), f"{scratch}/a", f"{scratch}/c").awaitTermination()
    alerts = spark.read.parquet(f"{scratch}/a").toPandas()
    assert len(alerts) > 0
    assert not alerts.duplicated(["server_id", "window_start"]).any()
    assert ((alerts.window_end - alerts.window_start).dt.total_seconds() == 30).all()
    assert (alerts.window_start.dt.second % 10 == 0).all()
    for r in alerts.itertuples():
        cpu_hi = r.avg_cpu is not None and r.avg_cpu == r.avg_cpu and r.avg_cpu > CPU_MEM_RULE.first_threshold
        mem_hi = r.avg_mem is not None and r.avg_mem == r.avg_mem and r.avg_mem > CPU_MEM_RULE.second_threshold
        if r.alert == CPU_MEM_RULE.both_label:
            assert cpu_hi and mem_hi
        elif r.alert == CPU_MEM_RULE.first_label:
            assert cpu_hi and not mem_hi
        elif r.alert == CPU_MEM_RULE.second_label:
            assert mem_hi and not cpu_hi
