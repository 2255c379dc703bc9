"""Airports' daily departures: what season, weekday and holidays do to them, and what to expect next year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolap import schemas
from aerolap.functions import flight_date, iso_weekday, us_holiday_name
from aerolap.operators.cleaning import analysis_flights, distinct_rows, filter_years
from aerolap.operators.stats import materialize
from aerolap.plans.reports import ANALYSIS_CTE, _us_holiday_sql
from aerolap.sources.tables import flight_records

TREND_DAYS = 182
FORECAST_YEAR = schemas.LAST_ANALYSIS_YEAR + 1
# A factor counts as much as its flights against this many that show no effect.
PRIOR_FLIGHTS = 500


def _departures(flights: DataFrame) -> DataFrame:
    """Flights per ORIGIN and date, for dates that have some."""
    date = flight_date(F.col("YEAR"), F.col("MONTH"), F.col("DAY_OF_MONTH"))
    return flights.groupBy("ORIGIN", date.alias("full_date")).agg(F.count(F.lit(1)).alias("flights"))


def traffic_seasons(departures: DataFrame) -> DataFrame:
    """Splits each airport's series (ORIGIN, full_date, flights) into parts that sum to its flights.

    The series runs from the first to the last date with flights; dates between
    them without any are filled in as 0.  The trend is the mean of about a year
    around each date.  Month, weekday and holiday effects are means of what the
    parts before them leave, and the remainder is what no part explains.  A series
    has one row per date, so the windows over it stay small however many flights
    there are, and one shuffle by airport serves them all.
    """
    date = F.col("full_date")
    after = F.lead("full_date").over(Window.partitionBy("ORIGIN").orderBy("full_date"))
    until = F.coalesce(F.date_sub(after, 1), date)
    series = departures.select("ORIGIN", F.col("full_date").alias("_first"), "flights", until.alias("_until")).select(
        "ORIGIN", F.explode(F.sequence("_first", "_until")).alias("full_date"),
        F.when(F.col("full_date") == F.col("_first"), F.col("flights")).otherwise(0).alias("flights"))
    by_date = Window.partitionBy("ORIGIN").orderBy(F.unix_date(date))
    # Sums from the start on are kept up row by row; a frame that moves would be added up anew for every date.
    upto, before = (by_date.rangeBetween(Window.unboundedPreceding, end) for end in (TREND_DAYS, -TREND_DAYS - 1))
    near, dates = (F.sum(c).over(upto) - F.coalesce(F.sum(c).over(before), F.lit(0)) for c in (F.col("flights"), F.lit(1)))
    parts = series.withColumn("trend", near / dates).withColumn("remainder", F.col("flights") - F.col("trend"))
    for name, value in (("month", F.month(date)), ("weekday", iso_weekday(date)), ("holiday", us_holiday_name(date))):
        parts = parts.withColumn("_value", value)
        mean = F.avg("remainder").over(Window.partitionBy("ORIGIN", "_value"))
        parts = (parts.withColumn(f"{name}_effect", F.when(F.col("_value").isNull(), 0.0).otherwise(mean))
                 .withColumn("remainder", F.col("remainder") - F.col(f"{name}_effect")))
    return parts.select("ORIGIN", "full_date", F.col("flights").cast("long").alias("flights"), "trend", "month_effect",
                        "weekday_effect", "holiday_effect", "remainder")


def airport_traffic_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend, season, weekday and holiday effects in each airport's daily departures of 2011-2021."""
    return traffic_seasons(_departures(analysis_flights(flight_records(spark, tables_dir))))


AIRPORT_TRAFFIC_SEASONS_SQL = ANALYSIS_CTE + f"""
, n AS (SELECT ORIGIN, fecha, count(*) AS flights FROM t GROUP BY ALL)
, s AS (SELECT ORIGIN, CAST(unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 DAY)) AS DATE) AS full_date FROM n GROUP BY ORIGIN)
, d AS (SELECT s.ORIGIN, full_date, coalesce(flights, 0) AS flights, {_us_holiday_sql('full_date')} AS holiday
        FROM s LEFT JOIN n ON n.ORIGIN = s.ORIGIN AND n.fecha = s.full_date)
, tr AS (SELECT *, avg(flights) OVER (PARTITION BY ORIGIN ORDER BY full_date
        RANGE BETWEEN INTERVAL {TREND_DAYS} DAY PRECEDING AND INTERVAL {TREND_DAYS} DAY FOLLOWING) AS trend FROM d)
, m AS (SELECT *, avg(flights - trend) OVER (PARTITION BY ORIGIN, month(full_date)) AS month_effect FROM tr)
, w AS (SELECT *, avg(flights - trend - month_effect) OVER (PARTITION BY ORIGIN, isodow(full_date)) AS weekday_effect FROM m)
, h AS (SELECT *, CASE WHEN holiday IS NULL THEN 0 ELSE avg(flights - trend - month_effect - weekday_effect)
        OVER (PARTITION BY ORIGIN, holiday) END AS holiday_effect FROM w)
SELECT ORIGIN, full_date, flights, trend, month_effect, weekday_effect, holiday_effect,
       flights - trend - month_effect - weekday_effect - holiday_effect AS remainder
FROM h
"""


def _adjusted(days: DataFrame, *keys: Column) -> DataFrame:
    """Scales ``expected`` by how far the known ``flights`` of each group exceed or miss it.

    Groups with few flights are drawn to no change.  Dates to forecast have NULL
    flights: they take their group's factor and add nothing to it.
    """
    group = Window.partitionBy(*keys)
    known = F.when(F.col("flights").isNotNull(), F.col("expected"))
    seen, due = (F.coalesce(F.sum(c).over(group), F.lit(0)) + PRIOR_FLIGHTS for c in (F.col("flights"), known))
    return days.withColumn("_factor", seen / due).withColumn("expected", F.col("expected") * F.col("_factor")).drop("_factor")


def expected_traffic(departures: DataFrame, first_year: int, year: int) -> DataFrame:
    """Expected flights per ORIGIN and date of ``year``, from ``departures`` of ``first_year`` to the year before.

    All airports together show how the years' levels, months, weekdays and holidays
    differ: one row per date.  Each airport takes its share of that, corrected by its own
    latest level and its own months as far as it has the flights to show them.
    """
    departures = materialize(departures)
    date, latest = F.col("full_date"), F.least(F.year("full_date"), F.lit(year - 1))
    past = F.year(date) < year
    dates = F.explode(F.sequence(F.make_date(F.lit(first_year), F.lit(1), F.lit(1)), F.make_date(F.lit(year), F.lit(12), F.lit(31))))

    def filled(days: DataFrame) -> DataFrame:
        return days.withColumn("flights", F.when(past, F.coalesce("flights", F.lit(0))))

    together = departures.groupBy("full_date").agg(F.sum("flights").alias("flights"))
    calendar = filled(departures.sparkSession.range(1).select(dates.alias("full_date")).join(together, "full_date", "left"))
    network = calendar.withColumn("expected", F.coalesce(F.avg("flights").over(Window.partitionBy(F.lit(1))), F.lit(0.0)))
    for key in (latest, F.month(date), iso_weekday(date), us_holiday_name(date)):
        network = _adjusted(network, key)
    # One row per date of a dozen years.
    network = F.broadcast(network.select("full_date", F.col("expected").alias("_network")))

    airports = departures.groupBy("ORIGIN").agg(F.sum("flights").alias("_own")).select("ORIGIN", "_own", dates.alias("full_date"))
    days = filled(airports.join(departures, ["ORIGIN", "full_date"], "left")).join(network, "full_date")
    whole = F.sum(F.when(past, F.col("_network"))).over(Window.partitionBy("ORIGIN"))
    days = days.withColumn("expected", F.col("_network") * F.col("_own") / whole)
    for key in (latest, F.month(date)):
        days = _adjusted(days, F.col("ORIGIN"), key)
    return days.where(F.year(date) == year).select("ORIGIN", "full_date", F.col("expected").alias("expected_flights"))


def airport_traffic_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected departures of each airport on every day of 2022, from the flights planned in 2011-2021."""
    flights = flight_records(spark, tables_dir)
    past = distinct_rows(filter_years(flights), flights)
    return expected_traffic(_departures(past), schemas.FIRST_ANALYSIS_YEAR, FORECAST_YEAR)
