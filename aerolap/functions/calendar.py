"""Calendar attributes of a date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June", "July", "August",
    "September", "October", "November", "December",
]
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def iso_week(d: Column) -> Column:
    """ISO 8601 week number (weeks start on Monday; week 1 holds the first Thursday)."""
    return F.weekofyear(d).cast("int")


def sunday_week(d: Column) -> Column:
    """Week of the year where 1 January is in week 1 and each Sunday starts a new week (1-54).

    This is the week number of SQL Server's DATEPART(WEEK) under the US default.
    """
    first_weekday = F.dayofweek(F.trunc(d, "year"))  # Sunday = 1
    return (F.floor((F.dayofyear(d) + first_weekday - 2) / 7) + 1).cast("int")


def iso_weekday(d: Column) -> Column:
    """1 = Monday to 7 = Sunday."""
    return (F.weekday(d) + 1).cast("int")


def day_name(d: Column) -> Column:
    """Full English day name, e.g. 'Thursday'."""
    return F.date_format(d, "EEEE")


def month_name(d: Column) -> Column:
    """Full English month name, e.g. 'December'."""
    return F.date_format(d, "MMMM")


def year_month(d: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(d, "month")


def calendar_columns(d: Column) -> dict[str, Column]:
    """All calendar attributes of a date, keyed by output column name."""
    return {
        "iso_week": iso_week(d),
        "sunday_week": sunday_week(d),
        "quarter": F.quarter(d).cast("int"),
        "day_of_year": F.dayofyear(d).cast("int"),
        "weekday": iso_weekday(d),
        "day_name": day_name(d),
        "month_name": month_name(d),
        "year_month": year_month(d),
    }
