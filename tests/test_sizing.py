"""Results that compress well are shared out among tasks by their number of rows."""

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators import sizing
from fleetpulse.plans.audits import duplicate_sample_keys
from fleetpulse.plans.outages import server_outage_windows
from fleetpulse.sources.families import FAMILIES
from tests.conftest import text_frame


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_A_TASK", 200)


def most_rows_of_a_task(spark, result, path):
    result.write.parquet(path)
    return spark.read.parquet(path).groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]


def test_repeated_keys(spark, scratch):
    rows = [(f"10:{m:02d}:{s:02d}", f"s{m}", "1", str(copy)) for m in range(20) for s in range(25) for copy in (1, 2)]
    tables = {f.name: text_frame(spark, [row[: 2 + len(f.measures)] for row in rows], ["ts", "server_id", *f.measures]) for f in FAMILIES}
    keys = duplicate_sample_keys(tables)
    assert keys.groupBy("family", "n_rows", "n_distinct").count().orderBy("family").collect() == [
        ("cpu", 2, 1, 500), ("disk", 2, 1, 500), ("mem", 2, 1, 500), ("net", 2, 2, 500),
    ]
    assert most_rows_of_a_task(spark, keys, f"{scratch}/keys") <= 250


def test_empty_windows(spark, scratch):
    rows = [(ts, f"s{i}", "1") for ts in ("10:00:00", "10:20:00") for i in range(30)]
    windows = server_outage_windows(text_frame(spark, rows, ["ts", "server_id", "cpu_pct"]), text_frame(spark, rows, ["ts", "server_id", "mem_pct"]))
    assert windows.where("cause = 'silence'").count() == windows.count() > 30 * 100
    assert most_rows_of_a_task(spark, windows, f"{scratch}/windows") <= 1000
