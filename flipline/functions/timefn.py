"""Time helpers for zone-less local timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Default "now" of the jobs.
AS_OF = dt.datetime(2024, 6, 1, 0, 0, 0)


def ntz(value) -> Column:
    """A ``timestamp_ntz`` literal from a datetime or ``yyyy-MM-dd HH:mm:ss`` text."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(value).cast("timestamp_ntz")


def date_lit(value) -> Column:
    """A ``date`` literal from a date, datetime or text."""
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def _parts(col: Column, minute: Column | None = None, second: Column | None = None) -> Column:
    # Built from the calendar fields, so no session time zone is ever involved.
    return F.make_timestamp_ntz(F.year(col), F.month(col), F.dayofmonth(col), F.hour(col),
                                F.minute(col) if minute is None else minute,
                                F.second(col) if second is None else second)


def floor_second(col: Column) -> Column:
    """Drop the fraction of a second."""
    return _parts(col)


def floor_minute(col: Column) -> Column:
    """Drop seconds and their fraction."""
    return _parts(col, second=F.lit(0))


def floor_hour(col: Column) -> Column:
    """Drop minutes and seconds."""
    return _parts(col, minute=F.lit(0), second=F.lit(0))


def floor_minutes(col: Column, width: int) -> Column:
    """Floor to a multiple of ``width`` minutes within the hour."""
    return _parts(col, minute=(F.floor(F.minute(col) / width) * width).cast("int"), second=F.lit(0))


def older_than(stamp: Column, as_of: Column, interval: str) -> Column:
    """``as_of - stamp`` is more than ``interval`` (null stamps give null)."""
    return stamp < as_of - F.expr(f"INTERVAL {interval}")


def newer_than(stamp: Column, as_of: Column, interval: str) -> Column:
    """``as_of - stamp`` is less than ``interval``."""
    return stamp > as_of - F.expr(f"INTERVAL {interval}")
