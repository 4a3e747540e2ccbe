"""Topic-log audits against plain-Python computations over the same log."""

import datetime as dt
import json
import math

import pandas as pd
import pytest

from fleetpulse.plans import topics
from fleetpulse.sources.tables import table_path


def _log(small_dir):
    return pd.read_parquet(table_path(small_dir, "topic_log"))


def _utc(ts):
    t = pd.Timestamp(ts)
    return t.tz_convert("UTC").tz_localize(None) if t.tzinfo else t


def test_message_counts_by_hand(spark, small_dir):
    log = _log(small_dir)
    got = topics.topic_message_counts_from(spark, small_dir).toPandas().set_index(["topic", "partition"])
    for (topic, part), grp in log.groupby(["topic", "partition"]):
        row = got.loc[(topic, part)]
        assert row.n_messages == len(grp)
        assert row.min_offset == grp["offset"].min() and row.max_offset == grp["offset"].max()
        assert row.n_bytes == sum(len(v) for v in grp["value"] if v is not None)
        assert _utc(row.first_time) == _utc(grp["timestamp"].min())


@pytest.mark.parametrize("which", ["small", "odd"])
def test_resent_messages_by_hand(spark, small_dir, odd_dir, which):
    small_dir = small_dir if which == "small" else odd_dir
    log = _log(small_dir)
    log = log[log.topic.isin(["topic-cpu", "topic-mem", "topic-net", "topic-disk"]) & log.value.notna()]
    want = {}
    for (topic, value), grp in log.groupby(["topic", "value"]):
        if len(grp) < 2:
            continue
        first = grp.sort_values(["timestamp", "partition", "offset"]).iloc[0]
        want[(topic, value.decode("utf-8", "replace"))] = (len(grp), first.partition, first.offset)
    got = {
        (r.topic, r.value): (r.n_copies, r.first_partition, r.first_offset)
        for r in topics.resent_messages_from(spark, small_dir).collect()
    }
    assert got == want


def _valid(topic, raw):
    """The landing checks written out in Python for the test."""
    measures = {"topic-cpu": ["cpu_pct"], "topic-mem": ["mem_pct"], "topic-net": ["net_in", "net_out"], "topic-disk": ["disk_io"]}
    if raw is None:
        return None
    try:
        text = raw.decode("utf-8")
        obj = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None
    for k in ["ts", "server_id", *measures[topic]]:
        if k not in obj:
            return None
    for k in ["ts", "server_id"]:
        if obj[k] is not None and not isinstance(obj[k], str):
            return None
    for k in measures[topic]:
        v = obj[k]
        if v is not None and (isinstance(v, bool) or not isinstance(v, (int, float))):
            return None
    return obj


@pytest.mark.parametrize("which", ["small", "odd"])
def test_late_messages_by_hand(spark, small_dir, odd_dir, which):
    small_dir = small_dir if which == "small" else odd_dir
    import re

    log = _log(small_dir)
    log = log[log.topic.isin(["topic-cpu", "topic-mem", "topic-net", "topic-disk"])]
    want = {}
    for r in log.itertuples():
        obj = _valid(r.topic, r.value)
        if obj is None or obj["ts"] is None or not re.fullmatch(r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]", obj["ts"]):
            continue
        h, m, s = map(int, obj["ts"].split(":"))
        broker = _utc(r.timestamp)
        day = dt.datetime(broker.year, broker.month, broker.day)
        event = day + dt.timedelta(seconds=h * 3600 + m * 60 + s)
        if (event - broker).total_seconds() > 12 * 3600:
            event -= dt.timedelta(days=1)
        late = (broker - event).total_seconds()
        if late > 60:
            want[(r.topic, r.partition, r.offset)] = late
    got = {(r.topic, r.partition, r.offset): r.lateness_sec for r in topics.late_messages_from(spark, small_dir).collect()}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], abs_tol=1e-6) for k in got)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_valid_messages_by_hand(spark, small_dir, odd_dir, which):
    small_dir = small_dir if which == "small" else odd_dir
    log = _log(small_dir)
    log = log[log.topic.isin(["topic-cpu", "topic-mem", "topic-net", "topic-disk"])]
    want = {(r.topic, r.partition, r.offset) for r in log.itertuples() if _valid(r.topic, r.value) is not None}
    got = {(r.topic, r.partition, r.offset) for r in topics.decode_messages_from(spark, small_dir).collect()}
    assert got == want


def test_heartbeat_by_hand(spark, small_dir):
    decoded = topics.decode_messages_from(spark, small_dir).toPandas()
    decoded = decoded[decoded.server_id.notna()]
    decoded["norm"] = decoded.server_id.str.replace(r"[ \t\n\x0b\f\r]", "", regex=True).str.lower()
    got = topics.server_heartbeat(topics.decode_messages_from(spark, small_dir)).toPandas().set_index("server_id")
    for server, grp in decoded.groupby("norm"):
        last = grp.sort_values(["timestamp", "topic", "partition", "offset"]).iloc[-1]
        assert got.loc[server, "n_messages"] == len(grp)
        assert got.loc[server, "last_ts"] == last.ts
