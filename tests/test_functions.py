import math
import struct

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetpulse.functions import (
    CPU_MEM_RULE,
    classify,
    clock_label,
    lenient_clock_seconds,
    normalize_server_id,
    parse_number,
    strict_clock_seconds,
    to_float32,
    wrapped_clock_label,
)


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x")).alias("y")).first()["y"]


def test_parse_number_accepts_decimal_forms(spark):
    cases = {"81.73": 81.73, " 80.0\t": 80.0, "8.1730e+01": 81.73, "+5": 5.0, "-.5": -0.5, "5.": 5.0, "1E3": 1000.0}
    for text, expected in cases.items():
        assert _one(spark, parse_number, text) == expected, text


def test_parse_number_rejects_junk(spark):
    for text in ["abc", "N/A", "nan", "NaN", "inf", "-inf", "Infinity", "-", "null", "81,73", "", "1 000", "1.5d", "0x10", "1e400", None]:
        assert _one(spark, parse_number, text) is None, text


@settings(max_examples=40, deadline=None)
@given(st.floats(allow_nan=False, allow_infinity=False))
def test_parse_number_round_trips_printed_doubles(spark, x):
    assert _one(spark, parse_number, repr(x)) == x


def test_float32_is_nearest_and_bounded(spark):
    assert _one(spark, to_float32, 81.73, "double") == struct.unpack("f", struct.pack("f", 81.73))[0]
    assert _one(spark, to_float32, 1e39, "double") is None


def test_strict_clock(spark):
    assert _one(spark, strict_clock_seconds, "23:59:59") == 86399
    for bad in ["7:5:9", "24:00:00", "12:61:05", "12:07", "12:07:33.250", "7h05m", "--:--:--", "", None, "12:00:00\n"]:
        assert _one(spark, strict_clock_seconds, bad) is None, bad


def test_lenient_clock(spark):
    assert _one(spark, lenient_clock_seconds, "9:5:3") == 32703
    assert _one(spark, lenient_clock_seconds, "25:61:61") == 93721
    for bad in ["10:00", "1:2:3:4", "10:00:00.5", " 1:2:3", "+1:2:3", None]:
        assert _one(spark, lenient_clock_seconds, bad) is None, bad


def test_labels(spark):
    assert _one(spark, clock_label, 86420, "bigint") == "24:00:20"
    assert _one(spark, clock_label, 360000, "bigint") == "100:00:00"
    assert _one(spark, wrapped_clock_label, 86420, "bigint") == "00:00:20"
    assert _one(spark, clock_label, 32703, "bigint") == "09:05:03"


def test_normalize_server_id(spark):
    assert _one(spark, normalize_server_id, " Web -EUW1-000099\t") == "web-euw1-000099"
    assert _one(spark, normalize_server_id, "db-apse1-000000 ") == "db-apse1-000000 "
    def twice(c):
        return normalize_server_id(normalize_server_id(c))

    assert _one(spark, twice, "A B\tC") == _one(spark, normalize_server_id, "A B\tC")


def test_classify_needs_both_signals(spark):
    df = spark.createDataFrame(
        [(90.0, 80.0), (90.0, 78.31), (81.73, 79.0), (81.73, 78.31), (99.0, None)], "a double, b double"
    )
    got = [r[0] for r in df.select(classify(F.col("a"), F.col("b"), CPU_MEM_RULE)).collect()]
    assert got == ["High CPU + Memory stress", "CPU spike suspected", "Memory saturation suspected", None, None]
    assert not math.isnan(81.73)


def test_labels_of_null_are_null(spark):
    assert _one(spark, clock_label, None, "bigint") is None
    assert _one(spark, wrapped_clock_label, None, "bigint") is None


def test_lenient_clock_overflow_is_null_not_an_error(spark):
    assert _one(spark, lenient_clock_seconds, "99999999999999999:0:0") is None
    assert _one(spark, lenient_clock_seconds, "999999999999999999999:0:0") is None
