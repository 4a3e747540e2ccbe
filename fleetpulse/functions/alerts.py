"""Alert labels from two signals and two thresholds.

Each report labels a row from two signals compared strictly against a
threshold each. Every branch tests both signals, so a NULL in either one
suppresses the label even when the other is far over its threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class AlertRule:
    first_threshold: float
    second_threshold: float
    both_label: str
    first_label: str
    second_label: str


# CPU and memory report: thresholds on the rounded averages.
CPU_MEM_RULE = AlertRule(
    first_threshold=81.73,
    second_threshold=78.31,
    both_label="High CPU + Memory stress",
    first_label="CPU spike suspected",
    second_label="Memory saturation suspected",
)

# Network and disk report: thresholds on the unrounded maxima.
NET_DISK_RULE = AlertRule(
    first_threshold=5534.73,
    second_threshold=1737.83,
    both_label="Network flood + Disk thrash suspected",
    first_label="Possible DDoS",
    second_label="Disk thrash suspected",
)


def classify(first: Column, second: Column, rule: AlertRule) -> Column:
    """The rule's label for a pair of signals; NULL when neither or any is NULL."""
    a_high = first > F.lit(rule.first_threshold)
    b_high = second > F.lit(rule.second_threshold)
    a_low = first <= F.lit(rule.first_threshold)
    b_low = second <= F.lit(rule.second_threshold)
    return (
        F.when(a_high & b_high, F.lit(rule.both_label))
        .when(a_high & b_low, F.lit(rule.first_label))
        .when(b_high & a_low, F.lit(rule.second_label))
    )
