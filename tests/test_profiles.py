"""Numeric summaries against pandas computations over explicit rows."""

import numpy as np
import pandas as pd

from fleetpulse.plans import audits, cpu_mem, windows
from fleetpulse.sources.tables import table_path


def _close(a, b, rel=1e-9):
    a, b = pd.Series(a, dtype="float64"), pd.Series(b, dtype="float64")
    both_nan = a.isna() & b.isna()
    return bool((both_nan | ((a - b).abs() <= rel * np.maximum(1.0, b.abs()))).all())


def test_correlation_matches_explicit_pairs(spark, odd_dir):
    pairs = cpu_mem.align_cpu_mem_from(spark, odd_dir).toPandas().dropna(subset=["cpu_pct", "mem_pct"])
    got = cpu_mem.cpu_mem_correlation_from(spark, odd_dir).toPandas().set_index("server_id")
    assert set(got.index) == set(pairs.server_id)
    for server, grp in pairs.groupby("server_id"):
        x, y = grp.cpu_pct.astype("float64"), grp.mem_pct.astype("float64")
        assert got.loc[server, "n_pairs"] == len(grp)
        want = np.nan if len(grp) < 2 or x.nunique() < 2 or y.nunique() < 2 else float(np.corrcoef(x, y)[0, 1])
        assert _close([got.loc[server, "pearson"]], [want], rel=1e-7), server


def test_baseline_anomalies_match_pandas(spark, odd_dir):
    raw = spark.read.parquet(table_path(odd_dir, "cpu_data"))
    from fleetpulse.functions.ids import normalize_server_id
    from fleetpulse.functions.numbers import parse_number
    from pyspark.sql import functions as F

    rows = raw.select(
        normalize_server_id(F.col("server_id")).alias("server_id"), "ts", parse_number(F.col("cpu_pct")).alias("cpu_pct")
    ).where(F.col("server_id").isNotNull() & F.col("cpu_pct").isNotNull()).toPandas()
    stats = rows.groupby("server_id").cpu_pct.agg(["mean", lambda s: s.std(ddof=0)])
    stats.columns = ["mean", "sd"]
    merged = rows.join(stats, on="server_id")
    want = merged[(merged.sd > 0) & ((merged.cpu_pct - merged["mean"]).abs() > 3 * merged.sd)]
    got = audits.cpu_baseline_anomalies_from(spark, odd_dir).toPandas()
    assert len(got) == len(want)
    key = ["server_id", "ts", "cpu_pct"]
    g = got.sort_values(key).reset_index(drop=True)
    w = want.assign(z=(want.cpu_pct - want["mean"]) / want.sd).sort_values(key).reset_index(drop=True)
    assert (g[key] == w[key]).all().all()
    assert _close(g.z, w.z, rel=1e-7)


def test_all_metric_means_match_membership(spark, odd_dir):
    from fleetpulse.sources.families import FAMILIES

    frames = []
    for fam in FAMILIES:
        raw = spark.read.parquet(table_path(odd_dir, fam.table))
        m = windows.window_membership(raw, fam).toPandas()
        m["family"] = fam.name
        frames.append(m)
    members = pd.concat(frames, ignore_index=True)
    got = windows.all_metric_window_stats_from(spark, odd_dir).toPandas().set_index(["server_id", "window_start_sec"]).sort_index()
    want = members.groupby(["server_id", "window_start_sec"]).agg(
        avg_cpu=("cpu_pct", "mean"), avg_disk_io=("disk_io", "mean"), n_families=("family", "nunique")
    ).sort_index()
    assert len(got) == len(want)
    assert (got.n_families.values == want.n_families.values).all()
    assert _close(got.avg_cpu.values, want.avg_cpu.values) and _close(got.avg_disk_io.values, want.avg_disk_io.values)
