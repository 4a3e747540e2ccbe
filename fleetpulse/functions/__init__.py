"""Column expressions shared by every query."""

from fleetpulse.functions.alerts import AlertRule, CPU_MEM_RULE, NET_DISK_RULE, classify
from fleetpulse.functions.clock import (
    clock_label,
    lenient_clock_seconds,
    strict_clock_seconds,
    strict_clock_timestamp,
    wrapped_clock_label,
)
from fleetpulse.functions.ids import normalize_server_id
from fleetpulse.functions.numbers import parse_number, round_half_up, to_float32

__all__ = [
    "AlertRule",
    "CPU_MEM_RULE",
    "NET_DISK_RULE",
    "classify",
    "clock_label",
    "lenient_clock_seconds",
    "normalize_server_id",
    "parse_number",
    "round_half_up",
    "strict_clock_seconds",
    "strict_clock_timestamp",
    "to_float32",
    "wrapped_clock_label",
]
