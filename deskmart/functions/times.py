"""Arithmetic on timestamp_ntz that is independent of the session time zone.

`date_trunc`, `unix_micros` and datetime literals all convert through the session time zone, which
shifts timestamps that fall in a daylight saving gap. These functions use wall-clock time only.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Durations in microseconds, the unit returned by `to_micros`.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND_INTERVAL = "INTERVAL '0.000001' SECOND"


def timestamp_literal(dt: datetime) -> Column:
    """Convert a naive datetime to a timestamp_ntz literal."""
    return expr(f"TIMESTAMP_NTZ '{dt.isoformat(' ')}'")


def to_micros(ts: str) -> Column:
    """Convert a timestamp_ntz to microseconds since the Unix epoch."""
    return expr(f"({ts} - {_EPOCH}) div {_MICROSECOND_INTERVAL}")


def from_micros(epoch_micros: str) -> Column:
    """Convert epoch microseconds to a timestamp_ntz. Inverse of `to_micros`."""
    return expr(f"{_EPOCH} + ({epoch_micros}) * {_MICROSECOND_INTERVAL}")


def to_utc_ntz(ts: str) -> Column:
    """Convert a time-zone-aware timestamp to a timestamp_ntz in UTC."""
    return from_micros(f"unix_micros({ts})")


def seconds_between(start: str, end: str) -> Column:
    """Return `end` minus `start` in fractional seconds."""
    return expr(f"(({end} - {start}) div {_MICROSECOND_INTERVAL}) / {SECOND}D")


def hour_start(ts: str) -> Column:
    """Truncate a timestamp to the hour."""
    return expr(f"CAST(date({ts}) AS timestamp_ntz) + make_dt_interval(0, hour({ts}))")


def month_start(ts: str) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return expr(f"trunc(date({ts}), 'month')")
