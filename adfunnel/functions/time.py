"""UTC time buckets and look-back bounds as Column expressions.

Buckets are computed from epoch microseconds, so they are UTC whatever the
session time zone is, and they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

UTC = dt.timezone.utc


def to_utc(value: dt.datetime | str) -> dt.datetime:
    """A timezone-aware UTC datetime; naive values and text are read as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def floor_hour(value: dt.datetime | str) -> dt.datetime:
    """Python-side hour floor of a parameter (never of data)."""
    return to_utc(value).replace(minute=0, second=0, microsecond=0)


def ts_lit(value: dt.datetime | str) -> Column:
    """A timestamp literal for an instant, independent of the session zone."""
    v = to_utc(value)
    epoch = dt.datetime(1970, 1, 1, tzinfo=UTC)
    micros = (v - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def date_lit(value: dt.date | str) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def utc_hour(ts: Column | str) -> Column:
    """The start of the UTC hour holding ``ts``."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_minute(ts: Column | str) -> Column:
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_MINUTE)))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of ``ts``."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    days = F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def date_start(day: Column | str) -> Column:
    """Midnight UTC at the start of a date."""
    d = F.col(day) if isinstance(day, str) else day
    return F.timestamp_micros(F.unix_date(d).cast("long") * F.lit(MICROS_PER_DAY))


def plus_minutes(ts: Column, minutes: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(minutes * MICROS_PER_MINUTE))


def plus_hours(ts: Column, hours: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(hours * MICROS_PER_HOUR))


def seconds_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in seconds, microseconds as the fraction."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1e6)


def clamp(value: int, low: int, high: int) -> int:
    return max(low, min(high, int(value)))
