"""Clock readings, local timestamps and durations as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NaN is a missing reading, not a number larger than every other."""
    return F.nanvl(c, F.lit(None).cast("double"))


def truncate_int(c: Column) -> Column:
    """Whole-number reading as INT, truncated toward zero; NULL and NaN stay missing."""
    return nan_to_null(c.cast("double")).try_cast("int")


def clock_minute(c: Column) -> Column:
    """Minute of day of an hhmm clock reading.

    The reading is truncated toward zero and split into hh = x div 100 and
    mm = x mod 100.  It is valid when x >= 0, hh <= 24 and mm <= 59; 2400 is
    00:00 of the same date and 0 is midnight.  Anything else, or a missing
    reading, gives NULL.
    """
    x = truncate_int(c)
    hh = F.floor(x / 100).cast("int")
    mm = x % 100
    valid = (x >= 0) & (hh <= 24) & (mm <= 59)
    return F.when(valid, (hh % 24) * 60 + mm).cast("int")


def valid_clock(c: Column) -> Column:
    """True for a reading in the recorded range 1 to 2400, NULL when missing."""
    x = nan_to_null(c.cast("double"))
    return x.between(1, 2400)


def flight_date(year: Column, month: Column, day: Column) -> Column:
    """Calendar date of a flight from its date parts; an impossible date raises under ANSI."""
    return F.make_date(year.cast("int"), month.cast("int"), day.cast("int"))


def local_timestamp(date: Column, minute: Column) -> Column:
    """Wall-clock timestamp: the date at midnight plus a minute of day (NULL if either is)."""
    return F.timestamp_add("MINUTE", minute, date.cast("timestamp_ntz"))


def roll_overnight(dep: Column, arr: Column) -> Column:
    """Arrival moved to the next day when it is strictly earlier than the departure."""
    return F.when(arr < dep, F.timestamp_add("DAY", F.lit(1), arr)).otherwise(arr)


def minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from start to end."""
    return F.timestamp_diff("MINUTE", start, end).cast("int")
