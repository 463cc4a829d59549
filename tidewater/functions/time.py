"""Time expressions: strict local date-time parsing, epoch-aligned buckets, rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-M-d HH:mm:ss.SSS: month and day with one or two digits, the rest fixed.
# \A and \z anchor the whole text, so a trailing carriage return never matches.
LOCAL_TIME_PATTERN = r"\A(\d{4})-(\d{1,2})-(\d{1,2}) (\d{2}):(\d{2}):(\d{2})\.(\d{3})\z"

MICROS_PER_MS = 1_000
MICROS_PER_SECOND = 1_000_000


def parse_local_millis(text: Column, zone: str = "+08:00") -> Column:
    """Parse ``yyyy-M-d HH:mm:ss.SSS`` written in ``zone`` into a UTC instant.

    Returns null for anything that is not exactly that layout (checked by a
    whole-text pattern, so a trailing carriage return fails) or not a real
    calendar time (month 13, 30 February, hour 24, second 60, ...).  The
    session time zone must be UTC (``tidewater.session.prepare_session``).
    """
    wall = F.try_to_timestamp(text, F.lit("yyyy-M-d HH:mm:ss.SSS"))
    return F.when(text.rlike(LOCAL_TIME_PATTERN), F.to_utc_timestamp(wall, zone))


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def floor_to(ts: Column, size_us: int) -> Column:
    """Start of the epoch-aligned bucket of ``size_us`` microseconds holding ``ts``."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(size_us)))


def plus_micros(ts: Column, delta_us: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(delta_us))


def format_local(ts: Column, zone: str = "+08:00", pattern: str = "yyyy-MM-dd HH:mm:ss.SSS") -> Column:
    """Render an instant as local wall-clock text in ``zone`` (session time zone is UTC)."""
    return F.date_format(F.from_utc_timestamp(ts, zone), pattern)


_UNITS = {
    "millisecond": 1_000, "milliseconds": 1_000,
    "second": 1_000_000, "seconds": 1_000_000,
    "minute": 60_000_000, "minutes": 60_000_000,
    "hour": 3_600_000_000, "hours": 3_600_000_000,
    "day": 86_400_000_000, "days": 86_400_000_000,
}


def interval_us(text: str) -> int:
    """Parse a duration such as ``"10 seconds"`` or ``"1 hour"`` into microseconds."""
    amount, unit = text.split()
    if unit.lower() not in _UNITS:
        raise ValueError(f"unknown duration unit in {text!r}")
    return int(float(amount) * _UNITS[unit.lower()])
