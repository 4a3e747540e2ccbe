import math
import re

import pandas as pd
from pyspark.sql import functions as F

from fleetpulse.plans import cpu_mem, net_disk, topics, windows
from fleetpulse.sources.tables import table_path


def _rank_ok(values, q, got):
    """``got`` is one of ``values`` whose rank lies within 1% of n (at least 1) of ceil(q*n)."""
    xs = sorted(values)
    n = len(xs)
    target = math.ceil(q * n)
    slack = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(xs) if v == got]
    return bool(ranks) and any(abs(r - target) <= slack for r in ranks)


def test_net_in_quantiles_within_rank_band(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = windows.approx_net_in_quantiles_hourly_from(spark, d).toPandas().set_index("hour")
    raw = spark.read.parquet(table_path(d, "net_data"))
    from fleetpulse.functions.clock import strict_clock_seconds
    from fleetpulse.functions.numbers import parse_number

    rows = raw.select(
        F.floor(strict_clock_seconds(F.col("ts")) / 3600).alias("hour"), parse_number(F.col("net_in")).alias("v")
    ).where(F.col("hour").isNotNull() & F.col("v").isNotNull()).toPandas()
    for hour, grp in rows.groupby("hour"):
        row = got.loc[hour]
        assert row["n"] == len(grp)
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            assert _rank_ok(grp["v"].tolist(), q, row[col]), (hour, col)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm_and_avoid_range_joins(spark, small_dir):
    for df in (cpu_mem.cpu_mem_alerts(*cpu_mem._tables(spark, small_dir)), net_disk.net_disk_alerts(*net_disk._tables(spark, small_dir))):
        plan = _plan(df)
        for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert node not in plan


def test_report_in_server_order_deals_out_its_cells_once(spark, small_dir):
    plan = _plan(cpu_mem.cpu_mem_alerts(*cpu_mem._tables(spark, small_dir)))
    assert not re.search(r"rangepartitioning\(server_id[^,)]*, window_start_sec", plan)


def test_servers_are_dealt_out_whole_and_evenly(spark):
    windows = spark.range(3000).select(F.when(F.col("id") < 2961, "s00").otherwise(F.format_string("s%02d", F.col("id") - 2960)).alias("server_id"), F.col("id").alias("window_start_sec"))
    dealt = cpu_mem._in_server_order(windows, 4).withColumn("part", F.spark_partition_id())
    servers = dealt.groupBy("part").agg(F.count_distinct("server_id").alias("n"), F.count("*").alias("rows")).collect()
    assert sum(r["n"] for r in servers) == 40 and sum(r["rows"] for r in servers) == 3000
    assert max(r["n"] for r in servers) <= 20


def test_fields_of_a_message_are_taken_out_together(spark, small_dir):
    log = spark.read.parquet(table_path(small_dir, "topic_log"))
    assert 1 <= _plan(topics.decode_messages(log)).count("variant_get(") <= 2


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = cpu_mem.cpu_mem_alerts_from(spark, odd_dir).toPandas()
        nd_one = net_disk.net_disk_alerts_uncapped_from(spark, odd_dir).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = cpu_mem.cpu_mem_alerts_from(spark, odd_dir).toPandas()
        nd_many = net_disk.net_disk_alerts_uncapped_from(spark, odd_dir).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    pd.testing.assert_frame_equal(one, many)
    key = ["server_id", "window_start"]
    pd.testing.assert_frame_equal(
        nd_one.sort_values(key).reset_index(drop=True), nd_many.sort_values(key).reset_index(drop=True)
    )
