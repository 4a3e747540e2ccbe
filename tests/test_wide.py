import duckdb
import pytest

from fleetpulse.plans import wide
from fleetpulse.sources.families import FAMILIES
from fleetpulse.sources.tables import table_path


def test_rebuilt_samples_match_the_reference_sql(spark, small_dir, odd_dir):
    """Keys and counts are equal; means may differ in the last bit, as sums run in any order."""
    for folder in (small_dir, odd_dir):
        con = duckdb.connect()
        for f in FAMILIES:
            con.execute(f"CREATE VIEW {f.table} AS SELECT * FROM read_parquet('{table_path(folder, f.table)}')")
        expected = {(r[0], r[1]): r[2:] for r in con.execute(wide.REBUILD_WIDE_SAMPLES_SQL).fetchall()}
        rows = wide.rebuild_wide_samples_from(spark, folder).collect()
        assert len(rows) == len(expected)
        for row in rows:
            for got, want in zip(row[2:], expected[row.server_id, row.t]):
                assert got == want or got == pytest.approx(want, rel=1e-12)
