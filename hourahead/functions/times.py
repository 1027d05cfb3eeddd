"""Timestamp arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourahead.settings import MARKET_UTC_OFFSET_HOURS

# Durations in microseconds, the resolution of Spark's timestamps.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
MARKET_OFFSET = MARKET_UTC_OFFSET_HOURS * HOUR


def add_hours(ts: str, hours: str | int) -> Column:
    return F.expr(f"timestamp_micros(unix_micros({ts}) + ({hours}) * {HOUR})")


def elapsed_micros(start: str, end: str) -> Column:
    return F.expr(f"unix_micros({end}) - unix_micros({start})")


def period_index(ts: str, duration: int) -> Column:
    """Return the number of whole periods of ``duration`` from the Unix epoch to ``ts``."""
    return F.expr(_period_index_sql(ts, duration))


def hour_start(ts: str = "ts") -> Column:
    return F.expr(
        f"timestamp_micros({_period_index_sql(ts, HOUR)} * {HOUR}) as hour_start"
    )


def week_start(ts: str = "ts") -> Column:
    """Return the Monday of the UTC week."""
    return F.expr(
        f"trunc(date_from_unix_date({_period_index_sql(ts, DAY)}), 'week') as week_start"
    )


def month_start(ts: str = "ts") -> Column:
    """Return the first day of the UTC month as an ISO date string."""
    return F.expr(f"string({_month_start_sql(ts)})")


def month_boundary(ts: str = "ts", month_offset: int = 0) -> Column:
    """Return the timestamp at the start of the UTC month, shifted by ``month_offset`` months."""
    return F.expr(
        f"timestamp_micros(unix_date(add_months({_month_start_sql(ts)}, {month_offset})) * {DAY})"
    )


def local_date(ts: str = "ts") -> Column:
    """Return the date in market time."""
    return F.expr(
        f"date_from_unix_date({_period_index_sql(ts, DAY, MARKET_OFFSET)}) as local_date"
    )


def local_hour(ts: str = "ts") -> Column:
    """Return the hour of the day (0 to 23) in market time."""
    return F.expr(
        f"int(pmod({_period_index_sql(ts, HOUR, MARKET_OFFSET)}, 24)) as local_hour"
    )


def _month_start_sql(ts: str) -> str:
    return f"trunc(date_from_unix_date({_period_index_sql(ts, DAY)}), 'month')"


def _period_index_sql(ts: str, duration: int, offset: int = 0) -> str:
    return f"floor((unix_seconds({ts}) + {offset // SECOND}) / {duration // SECOND})"
