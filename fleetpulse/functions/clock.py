"""Clock text ``HH:MM:SS`` to seconds and back.

Two rules exist because the two reports read clocks differently:

- the strict rule (CPU and memory report): exactly two-digit hour 00-23,
  minute 00-59 and second 00-59; anything else is no clock at all;
- the lenient rule (network and disk report): three colon-separated runs of
  ASCII digits, no range check, so ``9:5:3`` is 32703 and ``25:61:61`` is
  93721.

Labels turn seconds back into text. The network and disk report lets hours
run past 24 (``24:00:20``); the CPU and memory report wraps at midnight.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_CLOCK_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
LENIENT_CLOCK_PATTERN = r"\A[0-9]+:[0-9]+:[0-9]+\z"

SECONDS_PER_DAY = 86400


def _hms_seconds(text: Column) -> Column:
    """h*3600 + m*60 + s; NULL (not an error) if a part or the sum overflows."""
    parts = F.split(text, ":")
    h = parts.getItem(0).try_cast("bigint")
    m = parts.getItem(1).try_cast("bigint")
    s = parts.getItem(2).try_cast("bigint")
    hours = F.try_multiply(h, F.lit(3600))
    minutes = F.try_multiply(m, F.lit(60))
    return F.try_add(F.try_add(hours, minutes), s)


def strict_clock_seconds(text: Column) -> Column:
    """Seconds since midnight by the strict rule, else NULL."""
    return F.when(text.rlike(STRICT_CLOCK_PATTERN), _hms_seconds(text))


def strict_clock_timestamp(text: Column) -> Column:
    """The strict clock as a timestamp on 1970-01-01 UTC, else NULL."""
    return F.timestamp_seconds(strict_clock_seconds(text))


def lenient_clock_seconds(text: Column) -> Column:
    """Seconds since midnight by the lenient rule, else NULL."""
    return F.when(text.rlike(LENIENT_CLOCK_PATTERN), _hms_seconds(text))


def _two_digits(n: Column) -> Column:
    """At least two digits: zero-padded below 10, unchanged above 99."""
    text = n.cast("string")
    return F.when(n < 10, F.concat(F.lit("0"), text)).otherwise(text)


def clock_label(seconds: Column) -> Column:
    """Seconds as ``HH:MM:SS``, each part at least two digits, hours unwrapped.

    Built from integer arithmetic and string concatenation, which stay in
    generated code (``format_string`` would call a formatter per row).
    """
    in_hour = F.pmod(seconds, F.lit(3600))
    hours = F.call_function("div", seconds - in_hour, F.lit(3600))
    minutes = F.call_function("div", in_hour, F.lit(60))
    secs = F.pmod(seconds, F.lit(60))
    label = F.concat_ws(":", _two_digits(hours), _two_digits(minutes), _two_digits(secs))
    return F.when(seconds.isNotNull(), label)


def wrapped_clock_label(seconds: Column) -> Column:
    """Seconds as ``HH:MM:SS`` on a 24-hour clock (wrapping at midnight)."""
    return clock_label(F.pmod(seconds, F.lit(SECONDS_PER_DAY)))
