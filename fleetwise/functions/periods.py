"""Whole-day periods: booking ends, hire lengths and overlap tests.

A booking covers sdate .. sdate + days - 1, both ends included; a hire covers
fromdate .. todate. Two periods overlap when they share at least one day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_date(value) -> Column:
    if isinstance(value, Column):
        return value
    if value is None:
        return F.lit(None).cast("date")
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def booking_end(sdate: str | Column = "sdate", days: str | Column = "days") -> Column:
    """Last rental day of a booking: sdate + days - 1."""
    sdate = F.col(sdate) if isinstance(sdate, str) else sdate
    days = F.col(days) if isinstance(days, str) else days
    return F.date_add(sdate, days - 1)


def hire_days(fromdate: str = "fromdate", todate: str = "todate") -> Column:
    """Number of hired days, both ends included."""
    return F.datediff(F.col(todate), F.col(fromdate)) + 1


def periods_overlap(s1: Column, e1: Column, s2: Column, e2: Column) -> Column:
    """Closed periods that touch or cross: s1 <= e2 and s2 <= e1."""
    return (s1 <= e2) & (s2 <= e1)


def overlapping(df: DataFrame, lo, hi, start: str = "sdate", end: Column | None = None) -> DataFrame:
    """Rows whose period overlaps the window lo .. hi, counted whole.

    For bookings the end is sdate + days - 1 whatever days is; a null start or
    null window bound never overlaps.
    """
    end = booking_end() if end is None else end
    return df.where((F.col(start) <= as_date(hi)) & (end >= as_date(lo)))


def active_on(df: DataFrame, day, start: str = "sdate", end: Column | None = None) -> DataFrame:
    """Rows whose period contains the given day."""
    end = booking_end() if end is None else end
    d = as_date(day)
    return df.where((F.col(start) <= d) & (end >= d))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))
