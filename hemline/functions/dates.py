"""Helpers for feed dates, UTC days and pricing weeks, all independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    datediff,
    floor,
    lit,
    next_day,
    regexp_extract,
    timestamp_seconds,
    unix_seconds,
)

_EPOCH = date(1970, 1, 1)
_SECONDS_PER_DAY = 86_400


def leading_date(text: Column) -> Column:
    """Parse the ``yyyy-MM-dd`` prefix of ``text``, returning null if it is missing or invalid."""
    return regexp_extract(text, r"^(?!0000)\d{4}-\d\d-\d\d", 0).try_cast("date")


def weeks_between(start: Column, end: Column) -> Column:
    """Return fractional weeks from ``start`` to ``end``, negative if ``end`` is earlier."""
    return datediff(end, start) / 7.0


def utc_day(moment: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(moment) / _SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: date) -> Column:
    """Return the start of ``day`` in UTC as a constant timestamp, allowing predicate pushdown."""
    return timestamp_seconds(lit((day - _EPOCH).days * _SECONDS_PER_DAY))


def pricing_week(moment: Column) -> Column:
    """Return the start date (a Tuesday) of the UTC pricing week containing a timestamp."""
    return date_sub(next_day(utc_day(moment), "Tuesday"), 7)
