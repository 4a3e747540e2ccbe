"""The four metric families and their topics and measures."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Family:
    name: str
    topic: str
    table: str
    measures: tuple[str, ...]


CPU = Family("cpu", "topic-cpu", "cpu_data", ("cpu_pct",))
MEM = Family("mem", "topic-mem", "mem_data", ("mem_pct",))
NET = Family("net", "topic-net", "net_data", ("net_in", "net_out"))
DISK = Family("disk", "topic-disk", "disk_data", ("disk_io",))

FAMILIES: tuple[Family, ...] = (CPU, MEM, NET, DISK)
FAMILY_BY_NAME = {f.name: f for f in FAMILIES}
FAMILY_BY_TOPIC = {f.topic: f for f in FAMILIES}

# Every measure of the wide sample, in file order.
MEASURES: tuple[str, ...] = ("cpu_pct", "mem_pct", "net_in", "net_out", "disk_io")

# Columns of the wide sample file.
SAMPLE_COLUMNS: tuple[str, ...] = ("ts", "server_id") + MEASURES
