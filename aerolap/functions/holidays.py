"""Holiday calendars as column expressions, so tagging a flight needs no join."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# US federal holidays on a fixed date: (month, day, name, first year observed).
US_FIXED_HOLIDAYS = [
    (1, 1, "New Year's Day", None),
    (6, 19, "Juneteenth", 2021),
    (7, 4, "Independence Day", None),
    (11, 11, "Veterans Day", None),
    (12, 25, "Christmas Day", None),
]

# US federal holidays on a weekday of a month: (month, weekday with Monday = 1,
# first and last day of month the holiday can fall on, name).
US_FLOATING_HOLIDAYS = [
    (1, 1, 15, 21, "Martin Luther King Jr. Day"),   # third Monday of January
    (2, 1, 15, 21, "Washington's Birthday"),        # third Monday of February
    (5, 1, 25, 31, "Memorial Day"),                 # last Monday of May
    (9, 1, 1, 7, "Labor Day"),                      # first Monday of September
    (10, 1, 8, 14, "Columbus Day"),                 # second Monday of October
    (11, 4, 22, 28, "Thanksgiving"),                # fourth Thursday of November
]

OBSERVED_SUFFIX = " (observed)"

# The warehouse's nine recurring holidays, matched on month and day in any
# year; festivo_id is the position in this list.  They are stored with year 2024.
RECURRING_HOLIDAYS = [
    (1, 1, "Año Nuevo"),
    (5, 1, "Día del Trabajo"),
    (6, 30, "Día del Ejército"),
    (9, 15, "Día de la Independencia"),
    (10, 20, "Revolución"),
    (11, 1, "Día de Todos los Santos"),
    (12, 24, "Nochebuena"),
    (12, 25, "Navidad"),
    (12, 31, "Año Viejo"),
]
RECURRING_HOLIDAY_YEAR = 2024


def _on(d: Column, month: int, day: int, from_year: int | None) -> Column:
    cond = (F.month(d) == month) & (F.dayofmonth(d) == day)
    if from_year is not None:
        cond = cond & (F.year(d) >= from_year)
    return cond


def us_holiday_name(d: Column) -> Column:
    """Name of the US federal holiday on date ``d``, or NULL.

    A fixed-date holiday on a Saturday is also observed on the Friday before,
    and one on a Sunday on the Monday after; those days carry the name with
    ' (observed)'.  An observed day can fall in the previous year.
    """
    expr = None
    branches: list[tuple[Column, str]] = []
    for month, day, name, from_year in US_FIXED_HOLIDAYS:
        branches.append((_on(d, month, day, from_year), name))
    for month, weekday, first, last, name in US_FLOATING_HOLIDAYS:
        cond = (F.month(d) == month) & (F.weekday(d) + 1 == weekday) & F.dayofmonth(d).between(first, last)
        branches.append((cond, name))
    for month, day, name, from_year in US_FIXED_HOLIDAYS:
        nxt, prv = F.date_add(d, 1), F.date_sub(d, 1)
        on_saturday = _on(nxt, month, day, from_year) & (F.dayofweek(nxt) == 7)
        on_sunday = _on(prv, month, day, from_year) & (F.dayofweek(prv) == 1)
        branches.append((on_saturday | on_sunday, name + OBSERVED_SUFFIX))
    for cond, name in branches:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def is_us_holiday(d: Column) -> Column:
    """True on a US federal holiday or observed day; NULL only for a NULL date."""
    return F.when(d.isNull(), None).otherwise(us_holiday_name(d).isNotNull())


def recurring_holiday_id(d: Column) -> Column:
    """festivo_id 1-9 of the recurring holiday on ``d``'s month and day, else NULL."""
    ids = F.create_map(
        *[x for i, (m, dd, _) in enumerate(RECURRING_HOLIDAYS, start=1)
          for x in (F.lit(f"{m:02d}-{dd:02d}"), F.lit(i))]
    )
    return F.try_element_at(ids, F.date_format(d, "MM-dd")).cast("int")


def recurring_holidays_frame(spark: SparkSession) -> DataFrame:
    """The nine-row holiday dimension: festivo_id, fecha, mes, dia, descripcion."""
    rows = [
        (i, m, dd, unicodedata.normalize("NFC", name))
        for i, (m, dd, name) in enumerate(RECURRING_HOLIDAYS, start=1)
    ]
    schema = T.StructType([
        T.StructField("festivo_id", T.IntegerType(), False),
        T.StructField("mes", T.IntegerType(), False),
        T.StructField("dia", T.IntegerType(), False),
        T.StructField("descripcion", T.StringType(), False),
    ])
    df = spark.createDataFrame(rows, schema)
    return df.select(
        "festivo_id",
        F.make_date(F.lit(RECURRING_HOLIDAY_YEAR), F.col("mes"), F.col("dia")).alias("fecha"),
        "mes", "dia", "descripcion",
    )
