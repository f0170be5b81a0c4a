"""Convert epoch seconds to calendar periods, independently of the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    month,
    timestamp_seconds,
    unix_seconds,
    when,
    year,
)

SECONDS_PER_DAY = 86_400
ALL_TIME = 0
_EPOCH = date(1970, 1, 1)


def epoch_seconds(day: date) -> int:
    """Return the start of ``day`` in UTC as epoch seconds."""
    return (day - _EPOCH).days * SECONDS_PER_DAY


# Ingested timestamps can be any 64-bit integer. Those outside the years 1 to 9999 map to a null date.
MIN_EPOCH_SECONDS = epoch_seconds(date.min)
MAX_EPOCH_SECONDS = epoch_seconds(date.max) + SECONDS_PER_DAY - 1


def previous_yearmonth(day: date) -> int:
    """Return the month before the one containing ``day``, as ``yyyyMM``."""
    last_day = day.replace(day=1) - timedelta(days=1)
    return last_day.year * 100 + last_day.month


def to_local_date(ts: Column | str, time_zone: str = "UTC") -> Column:
    """Convert ``ts`` to a date in ``time_zone``, accounting for daylight saving time."""
    seconds = (col(ts) if isinstance(ts, str) else ts).cast("long")
    local_seconds = seconds
    if time_zone != "UTC":
        local_seconds = unix_seconds(
            from_utc_timestamp(timestamp_seconds(seconds), time_zone)
        )
    day = date_from_unix_date(floor(local_seconds / SECONDS_PER_DAY).cast("int"))
    return when(seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), day)


def year_month(ts: Column | str, time_zone: str = "UTC") -> Column:
    """Return the month of ``ts`` as a ``yyyyMM`` integer."""
    day = to_local_date(ts, time_zone)
    return year(day) * 100 + month(day)


def extract_year(yearmonth: str) -> Column:
    return floor(col(yearmonth) / 100).cast("int")


def month_number(yearmonth: str) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return extract_year(yearmonth) * 12 + col(yearmonth) % 100 - 1


def enclosing_periods(yearmonth: str) -> Column:
    """Return a month's three reporting periods: the month (``yyyyMM``), its year (``yyyy``) and all time (0)."""
    return array(col(yearmonth), extract_year(yearmonth), lit(ALL_TIME))
