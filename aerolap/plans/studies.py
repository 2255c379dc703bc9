"""Studies of what makes flights late: shared report set, long delays, congestion and disruption days."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolap.functions import clock_minute, delay_band, flight_date, is_us_holiday, iso_week, iso_weekday
from aerolap.operators.cleaning import distinct_rows, filter_years
from aerolap.operators.joins import bounded_broadcast
from aerolap.operators.stats import materialize
from aerolap.plans.reports import (
    _BAND_NAMES_SQL, _BAND_SQL, ANALYSIS_CTE, _clock_sql, _scheduled_analysis_rows, _us_holiday_sql, analysis,
)
from aerolap.sources.sinks import default_output_root, write_snapshot
from aerolap.sources.tables import flight_records

LONG_DELAY = 180  # minutes


def _text(c: Column) -> Column:
    return c.cast("string")


def study_reports(flights: DataFrame) -> DataFrame:
    """Flights and mean total delay per item of every report, from prepared analysis flights.

    ``flights`` has total_delay and fecha.  Each flight counts once in every
    report.  Flights are counted per airline, origin, delay band and date; the
    calendar reports add up the dates, so that weeks and holidays are worked out
    once per date instead of once per flight.
    """
    date, no_date, no_item = F.col("fecha"), F.lit(None).cast("date"), F.lit(None).cast("string")
    items = {"airline": F.col("OP_UNIQUE_CARRIER"), "origin": F.col("ORIGIN"), "delay_band": delay_band(F.col("total_delay"))}
    rows = flights.select("total_delay", F.inline(F.array(
        *[F.struct(F.lit(report).alias("report"), item.alias("item"), no_date.alias("fecha")) for report, item in items.items()],
        F.struct(F.lit("date").alias("report"), no_item.alias("item"), date.alias("fecha")))))
    counted = rows.groupBy("report", "item", "fecha").agg(
        F.count(F.lit(1)).alias("flights"), F.sum("total_delay").alias("_minutes"))
    calendar = {
        "year": F.year(date), "quarter": F.quarter(date), "month": F.month(date), "iso_week": iso_week(date),
        "weekday": iso_weekday(date), "us_holiday": is_us_holiday(date),
    }
    own = F.array(F.struct("report", "item"))
    of_date = F.array(*[F.struct(F.lit(report).alias("report"), _text(item).alias("item")) for report, item in calendar.items()])
    return counted.select("flights", "_minutes", F.inline(F.when(F.col("report") == "date", of_date).otherwise(own))).groupBy(
        "report", "item").agg(
        F.sum("flights").alias("flights"), (F.sum("_minutes") / F.sum("flights")).alias("mean_total_delay"))


def delay_study_reports(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Writes the prepared analysis flights once and takes all delay reports from that table."""
    root = out_root or default_output_root(spark)
    return study_reports(spark.read.parquet(write_snapshot(analysis(spark, tables_dir), f"{root}/prepared_flights")))


_HOLIDAY_TEXT_SQL = f"CAST(({_us_holiday_sql('fecha')}) IS NOT NULL AS VARCHAR)"
DELAY_STUDY_REPORTS_SQL = ANALYSIS_CTE + f"""
, b AS ({_BAND_NAMES_SQL}),
x AS (SELECT t.*, b.delay_band FROM t JOIN b ON b.band_order = {_BAND_SQL.format(x='total_delay')}),
i AS (
""" + " UNION ALL ".join(f"SELECT '{report}' AS report, CAST({item} AS VARCHAR) AS item, total_delay FROM x" for report, item in (
    ("airline", "OP_UNIQUE_CARRIER"), ("origin", "ORIGIN"), ("year", "YEAR"), ("quarter", "quarter(fecha)"),
    ("month", "MONTH"), ("iso_week", "weekofyear(fecha)"), ("weekday", "isodow(fecha)"),
    ("us_holiday", _HOLIDAY_TEXT_SQL), ("delay_band", "delay_band"))) + """
)
SELECT report, item, count(*) AS flights, avg(total_delay) AS mean_total_delay FROM i GROUP BY 1, 2
"""


def long_delay_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of delays over three hours under each condition and each pair of conditions.

    Flights are first counted per combination of all six conditions.  Their
    number is bounded by airlines, routes and calendar, so the 21 rows made of
    each combination do not multiply the flights.
    """
    date = F.col("fecha")
    conditions = {
        "airline": F.col("OP_UNIQUE_CARRIER"), "origin": F.col("ORIGIN"), "dest": F.col("DEST"),
        "month": _text(F.month(date)), "weekday": _text(iso_weekday(date)), "us_holiday": _text(is_us_holiday(date)),
    }
    combined = materialize(
        analysis(spark, tables_dir).groupBy(*[c.alias(name) for name, c in conditions.items()]).agg(
            F.count(F.lit(1)).alias("flights"), F.count_if(F.col("total_delay") > LONG_DELAY).alias("long_delays")))
    overall = combined.agg(F.try_divide(F.sum("long_delays"), F.sum("flights"))).first()[0]

    def met(first: str, second: str | None) -> Column:
        return F.struct(
            F.lit(first).alias("factor_1"), F.col(first).alias("value_1"),
            F.lit(second).cast("string").alias("factor_2"),
            (F.col(second) if second else F.lit(None).cast("string")).alias("value_2"))

    pairs = [(name, None) for name in conditions] + list(combinations(conditions, 2))
    counted = combined.select("flights", "long_delays", F.inline(F.array(*[met(*p) for p in pairs]))).groupBy(
        "factor_1", "value_1", "factor_2", "value_2").agg(
        F.sum("flights").alias("flights"), F.sum("long_delays").alias("long_delays"))
    share = F.col("long_delays") / F.col("flights")
    return counted.withColumns({
        "long_share": share, "lift": share / F.lit(overall or None).cast("double")})


_CONDITIONS_SQL = {"airline": "OP_UNIQUE_CARRIER", "origin": "ORIGIN", "dest": "DEST", "month": "CAST(MONTH AS VARCHAR)",
                   "weekday": "CAST(isodow(fecha) AS VARCHAR)", "us_holiday": _HOLIDAY_TEXT_SQL}
LONG_DELAY_PATTERNS_SQL = ANALYSIS_CTE + f"""
, x AS (SELECT {', '.join(f'{c} AS {name}' for name, c in _CONDITIONS_SQL.items())}, total_delay > {LONG_DELAY} AS long FROM t),
p AS (
""" + " UNION ALL ".join(
    [f"SELECT '{a}' AS factor_1, {a} AS value_1, CAST(NULL AS VARCHAR) AS factor_2, CAST(NULL AS VARCHAR) AS value_2, long FROM x"
     for a in _CONDITIONS_SQL]
    + [f"SELECT '{a}', {a}, '{b}', {b}, long FROM x" for a, b in combinations(_CONDITIONS_SQL, 2)]) + """
)
SELECT factor_1, value_1, factor_2, value_2, count(*) AS flights, count_if(long) AS long_delays,
       count_if(long) / count(*) AS long_share,
       count_if(long) / count(*) / nullif((SELECT count_if(long) / count(*) FROM x), 0) AS lift
FROM p GROUP BY 1, 2, 3, 4
"""


def airport_congestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure delay and cancellations per airport and number of departures scheduled in the same hour."""
    table = flight_records(spark, tables_dir)
    flights = distinct_rows(filter_years(table), table)
    hour = F.floor(clock_minute(F.col("CRS_DEP_TIME")) / 60)
    delay = F.when(F.col("CANCELLED") == 0, F.col("DEP_DELAY"))
    hours = (flights.withColumn("_hour", hour).where(F.col("_hour").isNotNull())
             .groupBy("ORIGIN", "YEAR", "MONTH", "DAY_OF_MONTH", "_hour")
             .agg(F.count(F.lit(1)).cast("int").alias("load"), F.count_if(F.col("CANCELLED") == 1).alias("cancelled"),
                  F.sum(delay).alias("_minutes"), F.count(delay).alias("_delays")))
    return hours.groupBy("ORIGIN", "load").agg(
        F.count(F.lit(1)).alias("hours"), F.sum("load").alias("flights"), F.sum("cancelled").alias("cancelled"),
        F.try_divide(F.sum("_minutes"), F.sum("_delays")).alias("mean_dep_delay"))


AIRPORT_CONGESTION_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM flight_records WHERE YEAR BETWEEN 2011 AND 2021),
h AS (SELECT *, ({_clock_sql('CRS_DEP_TIME')}) // 60 AS hour FROM r),
l AS (SELECT *, count(*) OVER (PARTITION BY ORIGIN, YEAR, MONTH, DAY_OF_MONTH, hour) AS load FROM h WHERE hour IS NOT NULL)
SELECT ORIGIN, CAST(load AS INTEGER) AS load, count(DISTINCT (YEAR, MONTH, DAY_OF_MONTH, hour)) AS hours,
       count(*) AS flights, count_if(CANCELLED = 1) AS cancelled,
       avg(CASE WHEN CANCELLED = 0 THEN DEP_DELAY END) AS mean_dep_delay
FROM l GROUP BY 1, 2
"""


def disruption_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which an airport's mean total delay lies above its upper box-plot fence of all its days."""
    operated = F.col("CANCELLED") == 0
    days = materialize(
        _scheduled_analysis_rows(spark, tables_dir)
        .groupBy("ORIGIN", flight_date(F.col("YEAR"), F.col("MONTH"), F.col("DAY_OF_MONTH")).alias("full_date"))
        .agg(F.count_if(operated).alias("flights"), F.count_if(F.col("CANCELLED") == 1).alias("cancelled"),
             F.avg(F.when(operated, F.col("total_delay"))).alias("mean_total_delay"))
        .where(F.col("flights") > 0))
    low, high = (F.percentile("mean_total_delay", F.lit(p)) for p in (0.25, 0.75))
    fences = days.groupBy("ORIGIN").agg((high + 1.5 * (high - low)).alias("upper_fence"))
    above = F.round("mean_total_delay", 6) > F.round("upper_fence", 6)
    return days.join(bounded_broadcast(fences), "ORIGIN").where(above).select(
        "ORIGIN", "full_date", "flights", "cancelled", "mean_total_delay", "upper_fence")


DISRUPTION_DAYS_SQL = ANALYSIS_CTE + """
, d AS (SELECT ORIGIN, fecha AS full_date, count(*) AS flights, avg(total_delay) AS mean_total_delay FROM t GROUP BY 1, 2),
c AS (
  SELECT ORIGIN, make_date(YEAR, MONTH, DAY_OF_MONTH) AS full_date, count(*) AS cancelled
  FROM (SELECT DISTINCT {columns} FROM flight_records WHERE CANCELLED = 1) GROUP BY 1, 2
), f AS (
  SELECT ORIGIN, quantile_cont(mean_total_delay, 0.75) * 2.5 - quantile_cont(mean_total_delay, 0.25) * 1.5 AS upper_fence
  FROM d GROUP BY 1
)
SELECT ORIGIN, full_date, flights, coalesce(cancelled, 0) AS cancelled, mean_total_delay, upper_fence
FROM d JOIN f USING (ORIGIN) LEFT JOIN c USING (ORIGIN, full_date)
WHERE round(mean_total_delay, 6) > round(upper_fence, 6)
""".replace("{columns}", ANALYSIS_CTE.split("DISTINCT ")[1].split(" FROM")[0])
