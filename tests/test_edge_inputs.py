import pytest
from pyspark.sql import functions as F

from fleetpulse.functions.clock import clock_label, lenient_clock_seconds
from fleetpulse.functions.messages import parse_payload, reject_reason
from fleetpulse.plans import audits, cpu_mem, merge, net_disk
from fleetpulse.sources.tables import RAW_TABLES, read_table
from fleetpulse.plans.topics import quarantine_messages_from
from fleetpulse.streaming import live

from .conftest import text_frame

GOOD = '{"ts": "10:00:05", "server_id": "a", "cpu_pct": 1.5}'


@pytest.mark.parametrize(
    "payload, reason",
    [
        (GOOD, None),
        (f" {GOOD}\n", None),
        ('{"ts": "10:00:05", "server_id": "a", "cpu_pct": NaN}', None),
        ("{'ts': '10:00:05', 'server_id': 'a', 'cpu_pct': 1.5}", "not_json"),
        (GOOD + GOOD, "not_json"),
        (GOOD + "," + GOOD, "not_json"),
        (GOOD + " junk }", "not_json"),
        ("[1]", "not_json"),
        ("", "not_json"),
    ],
)
def test_only_one_whole_json_object_is_a_message(spark, payload, reason):
    value = F.col("v").cast("binary")
    row = text_frame(spark, [(payload,)], ["v"]).select(reject_reason(F.lit("topic-cpu"), value, parse_payload(value)).alias("r")).first()
    assert row.r == reason


def test_labels_of_very_large_clocks_parse_back(spark):
    seconds = lenient_clock_seconds(F.lit("9999999999999:59:59"))
    row = spark.range(1).select(clock_label(seconds).alias("label"), seconds.alias("s"), lenient_clock_seconds(clock_label(seconds)).alias("again")).first()
    assert row.label == "9999999999999:59:59" and row.s == row.again


def test_correlation_of_a_mostly_steady_server(spark):
    cpu = text_frame(spark, [("10:00:00", "a", "50.0")] * 300 + [("10:00:01", "a", "50.01")], ["ts", "server_id", "cpu_pct"])
    mem = text_frame(spark, [("10:00:00", "a", "60.0")] * 300 + [("10:00:01", "a", "59.99")], ["ts", "server_id", "mem_pct"])
    row = cpu_mem.cpu_mem_correlation(cpu, mem).first()
    assert row.n_pairs == 90001 and row.pearson == pytest.approx(-1, abs=1e-9)


def test_empty_tables_have_zero_counts(spark, small_dir):
    tables = {name: read_table(spark, small_dir, name).limit(0) for name in RAW_TABLES}
    for row in audits.landed_row_counts(tables).collect():
        assert (row.n_rows, row.n_distinct) == (0, 0)
        assert (row.n_null_ts, row.n_null_server) == ((None, None) if row.table_name == "topic_log" else (0, 0))


def test_reports_without_a_merged_batch_are_empty(spark, scratch):
    assert merge.read_report_table(spark, scratch, cpu_mem.REPORT_COLUMNS).count() == 0
    assert merge.read_report_table(spark, scratch, net_disk.REPORT_COLUMNS).count() == 0


def test_stream_rejects_are_the_quarantined_messages_and_bad_clocks(spark, small_dir):
    rejects = live.stream_rejects_from(spark, small_dir)
    invalid = rejects.where("reason != 'bad_clock'")
    expected = quarantine_messages_from(spark, small_dir)
    assert invalid.exceptAll(expected).isEmpty() and expected.exceptAll(invalid).isEmpty()
    clocks = rejects.where("reason = 'bad_clock'").select("topic", F.get_json_object("value", "$.ts").alias("ts"))
    unpadded = clocks.where(r"ts rlike '^[0-9]:[0-9]+:[0-9]+$'")
    assert {r.topic for r in unpadded.distinct().collect()} <= {"topic-cpu", "topic-mem"}
    assert clocks.where("ts rlike '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$'").isEmpty()
