"""CSV sources: landed family files and the wide sample file read back unchanged."""

from pyspark.sql import functions as F

from fleetpulse.sources.landed import read_family_csv, read_samples_csv
from fleetpulse.sources.tables import table_path


def _as_csv_would_hold(df):
    # A CSV field cannot tell an empty text from a missing one; both read as NULL.
    return df.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) for c in df.columns])


def _write_csv(df, path, header):
    (
        df.write.option("header", header)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def test_family_csv_round_trip_keeps_white_space(spark, odd_dir, scratch):
    for family, table in (("cpu", "cpu_data"), ("net", "net_data")):
        original = spark.read.parquet(table_path(odd_dir, table))
        _write_csv(original, f"{scratch}/{family}", header=False)
        back = read_family_csv(spark, f"{scratch}/{family}", family)
        want = _as_csv_would_hold(original)
        assert back.columns == original.columns
        assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
        assert back.where(F.col("server_id").rlike(r"^\s|\s$")).count() == want.where(F.col("server_id").rlike(r"^\s|\s$")).count()


def test_samples_csv_round_trip_by_header(spark, odd_dir, scratch):
    original = spark.read.parquet(table_path(odd_dir, "server_samples"))
    shuffled = original.select("server_id", "disk_io", "ts", "net_out", "cpu_pct", "net_in", "mem_pct")
    _write_csv(shuffled, f"{scratch}/samples", header=True)
    back = read_samples_csv(spark, f"{scratch}/samples")
    want = _as_csv_would_hold(original)
    assert back.columns == original.columns
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
