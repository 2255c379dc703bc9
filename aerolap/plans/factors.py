"""What makes flights late when all else is equal, and how likely a planned flight is to run late."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolap import schemas
from aerolap.functions import clock_minute, flight_date, is_us_holiday, iso_weekday, total_delay
from aerolap.operators.cleaning import distinct_rows, filter_operated
from aerolap.operators.effects import BASE, estimate, moments
from aerolap.sources.tables import flight_records

LATE_MINUTES = 15
PLANNED_YEAR = schemas.LAST_ANALYSIS_YEAR + 1
# How strongly effects are drawn to 0; the best on the last year of training is used.
PENALTIES = [1.0, 10.0, 100.0, 1_000.0, 10_000.0, 1e12]


def _date() -> Column:
    return flight_date(F.col("YEAR"), F.col("MONTH"), F.col("DAY_OF_MONTH"))


def _hour(clock: str) -> Column:
    return F.coalesce(F.floor(clock_minute(F.col(clock)) / 60).cast("string"), F.lit("unknown"))


def calendar_factors(date: Column) -> dict[str, Column]:
    return {"month": F.month(date).cast("string"), "weekday": iso_weekday(date).cast("string"),
            "us_holiday": is_us_holiday(date).cast("string")}


def factor_effects(flights: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Minutes that each airline, airport, year, month, weekday, hour and holiday adds to total delay.

    ``flights`` are raw rows, each counted.  The base is the estimate before any
    effect; ``flights`` of a value are the rows that have it.  ``repeated`` are the
    same flights before repeats were removed, if they were: the values are listed from
    them, so that the repeats are removed only once.
    """
    factors = {"airline": F.col("OP_UNIQUE_CARRIER"), "origin": F.col("ORIGIN"), "dest": F.col("DEST"),
               "year": F.col("YEAR").cast("int").cast("string"), "hour": _hour("CRS_DEP_TIME")} | calendar_factors(_date())
    named = [c.alias(name) for name, c in factors.items()]
    rows = flights.select(total_delay(F.col("DEP_DELAY"), F.col("ARR_DELAY")).alias("total_delay"), *named)
    listing = None if repeated is None else repeated.select(*named)
    found = moments(rows, list(factors), "total_delay", listing=listing).get(0)
    out = []
    if found is not None:
        counts = found.together[BASE].astype(int).tolist()
        out = [(*name, n, e) for name, n, e in zip([("base", None), *found.values], counts, found.solve(1.0).tolist())]
    return flights.sparkSession.createDataFrame(out, "factor string, value string, flights bigint, effect double")


def delay_factor_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effects of eight factors on the delay of operated 2011-2021 flights, repeated rows counted once."""
    flights = flight_records(spark, tables_dir)
    operated = filter_operated(flights)
    return factor_effects(distinct_rows(operated, flights), operated)


def late_probability(past: DataFrame, planned: DataFrame) -> DataFrame:
    """Adds ``late_probability`` to planned flights, learned from past ones; both have the same plan columns.

    The plan is full_date, OP_UNIQUE_CARRIER, ORIGIN, DEST, CRS_DEP_TIME and
    CRS_ARR_TIME; ``past`` also has ``late`` (0 or 1).  The effects are fitted to all
    years but the last with several penalties.  The one that errs least on the last
    year, where none at all is among the choices, then serves for a fit to all years.
    """
    factors = {"airline": F.col("OP_UNIQUE_CARRIER"), "origin": F.col("ORIGIN"), "dest": F.col("DEST"),
               "dep_hour": _hour("CRS_DEP_TIME"), "arr_hour": _hour("CRS_ARR_TIME")} | calendar_factors(F.col("full_date"))

    def with_factors(flights: DataFrame) -> DataFrame:
        return flights.select(F.struct("*").alias("plan"), *[F.coalesce(c, F.lit("unknown")).alias(n) for n, c in factors.items()])

    last = past.agg(F.max(F.year("full_date"))).first()[0]
    held = moments(with_factors(past).withColumn("late", F.col("plan.late")), list(factors), "late",
                   F.coalesce(F.year("plan.full_date") == F.lit(last), F.lit(False)).cast("int"))
    values, effects = [], np.array([0.5])
    if held:
        earlier, latest = held.get(0, held.get(1)), held.get(1, held.get(0))
        penalty = min(PENALTIES, key=lambda p: latest.error(earlier.solve(p)))
        everything = earlier + latest if len(held) == 2 else latest
        values, effects = everything.values, everything.solve(penalty)
    scored = estimate(with_factors(planned), values, effects)
    return scored.select("plan.*", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "estimate")).alias("late_probability"))


def flight_delay_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each flight of 2022 runs more than 15 minutes late in all, from its plan alone."""
    flights = flight_records(spark, tables_dir)
    plan = [_date().alias("full_date"), "OP_UNIQUE_CARRIER", "ORIGIN", "DEST", "CRS_DEP_TIME", "CRS_ARR_TIME"]
    late = (total_delay(F.col("DEP_DELAY"), F.col("ARR_DELAY")) > LATE_MINUTES).cast("int").alias("late")
    return late_probability(filter_operated(flights).select(*plan, late), flights.where(F.col("YEAR") == PLANNED_YEAR).select(*plan))
