"""Punctuality reports over the analysis flights.

Analysis flights are the operated flights of 2011-2021 in the 13 analysis
columns with repeated rows counted once; total delay is departure plus arrival
delay with a missing part taken as 0.  Each report is one de-duplicating
shuffle (keyed by all 13 columns, so skew-free) followed by a grouped
aggregate whose partial aggregation runs map-side; fixed label orders and
lookups join only tables whose size is bounded by their label lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolap import schemas
from aerolap.functions import (
    BAND_NAMES, DAY_NAMES, MONTH_NAMES, RECURRING_HOLIDAYS, band_order, flight_date,
    is_us_holiday, iso_weekday, recurring_holiday_id, total_delay,
)
from aerolap.operators.cleaning import analysis_flights, distinct_rows, filter_years, with_total_delay
from aerolap.operators.joins import bounded_broadcast, lookup_zones
from aerolap.operators.reports import mean_by, rank_by, top_k_by_count
from aerolap.operators.stats import _quartiles
from aerolap.operators.timezones import lookup_offsets
from aerolap.sources.tables import airline_codes, airport_zones, flight_records


def analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analysis flights with total_delay and fecha (the flight date)."""
    a = with_total_delay(analysis_flights(flight_records(spark, tables_dir)))
    return a.withColumn("fecha", flight_date(F.col("YEAR"), F.col("MONTH"), F.col("DAY_OF_MONTH")))


# DuckDB statement of the analysis flights that the report checks build on.
ANALYSIS_CTE = f"""
WITH a AS (
  SELECT DISTINCT {', '.join(schemas.ANALYSIS_COLUMNS)} FROM flight_records
  WHERE CANCELLED = 0 AND YEAR BETWEEN 2011 AND 2021
), t AS (
  SELECT *, coalesce(DEP_DELAY, 0) + coalesce(ARR_DELAY, 0) AS total_delay,
         make_date(YEAR, MONTH, DAY_OF_MONTH) AS fecha FROM a
)
"""


def _ordered(spark: SparkSession, agg: DataFrame, key: str, labels: list[str], order_name: str,
             label_name: str, fill: dict) -> DataFrame:
    """Joins an aggregate keyed by 1..len(labels) to its label list, filling absent labels."""
    frame = spark.createDataFrame(
        list(enumerate(labels, start=1)),
        T.StructType([T.StructField(order_name, T.IntegerType(), False),
                      T.StructField(label_name, T.StringType(), False)]))
    small = agg.where(F.col(key).between(1, len(labels))).withColumnRenamed(key, order_name)
    return frame.join(F.broadcast(small), order_name, "left").na.fill(fill)


def carrier_mean_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airlines ranked by mean total delay of their analysis flights, worst first."""
    agg = mean_by(analysis(spark, tables_dir), ["OP_UNIQUE_CARRIER"])
    return rank_by(agg, "mean_total_delay", "OP_UNIQUE_CARRIER")


CARRIER_MEAN_DELAY_SQL = ANALYSIS_CTE + """
SELECT OP_UNIQUE_CARRIER, count(*) AS flights, avg(total_delay) AS mean_total_delay,
       CAST(row_number() OVER (ORDER BY avg(total_delay) DESC, OP_UNIQUE_CARRIER) AS INTEGER) AS rank
FROM t GROUP BY OP_UNIQUE_CARRIER
"""


def month_mean_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean total delay per calendar month pooled over years, January to December."""
    agg = mean_by(analysis(spark, tables_dir), [F.col("MONTH").cast("int").alias("m")])
    return _ordered(spark, agg, "m", MONTH_NAMES, "month_order", "month_name", {"flights": 0})


MONTH_MEAN_DELAY_SQL = ANALYSIS_CTE + """
, m AS (SELECT CAST(MONTH AS INTEGER) AS month_order, count(*) AS flights, avg(total_delay) AS mean_total_delay
        FROM t GROUP BY 1)
SELECT g.i AS month_order, monthname(make_date(2000, g.i, 1)) AS month_name,
       coalesce(m.flights, 0) AS flights, m.mean_total_delay
FROM (SELECT CAST(range AS INTEGER) AS i FROM range(1, 13)) g LEFT JOIN m ON m.month_order = g.i
"""


def weekday_mean_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean total delay per weekday of the flight date, Monday first."""
    agg = mean_by(analysis(spark, tables_dir), [iso_weekday(F.col("fecha")).alias("d")])
    return _ordered(spark, agg, "d", DAY_NAMES, "day_order", "day_name", {"flights": 0})


WEEKDAY_MEAN_DELAY_SQL = ANALYSIS_CTE + """
, m AS (SELECT CAST(isodow(fecha) AS INTEGER) AS day_order, count(*) AS flights, avg(total_delay) AS mean_total_delay
        FROM t GROUP BY 1)
SELECT g.i AS day_order, dayname(make_date(2024, 1, g.i)) AS day_name,
       coalesce(m.flights, 0) AS flights, m.mean_total_delay
FROM (SELECT CAST(range AS INTEGER) AS i FROM range(1, 8)) g LEFT JOIN m ON m.day_order = g.i
"""


def year_mean_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean total delay and flight count per year."""
    return mean_by(analysis(spark, tables_dir), [F.col("YEAR").cast("int").alias("YEAR")])


YEAR_MEAN_DELAY_SQL = ANALYSIS_CTE + """
SELECT CAST(YEAR AS INTEGER) AS YEAR, count(*) AS flights, avg(total_delay) AS mean_total_delay FROM t GROUP BY 1
"""


def holiday_mean_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean total delay on US federal holidays (observed days included) against other days."""
    agg = mean_by(analysis(spark, tables_dir), [is_us_holiday(F.col("fecha")).alias("is_holiday")])
    frame = spark.createDataFrame([(True,), (False,)], "is_holiday boolean")
    return frame.join(F.broadcast(agg.where(F.col("is_holiday").isNotNull())), "is_holiday", "left").na.fill(
        {"flights": 0})


def delay_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analysis flights per delay band in severity order, with each band's share."""
    a = analysis(spark, tables_dir)
    agg = a.groupBy(band_order(F.col("total_delay")).alias("b")).agg(F.count(F.lit(1)).alias("flights"))
    out = _ordered(spark, agg, "b", BAND_NAMES, "band_order", "delay_band", {"flights": 0})
    total = F.sum("flights").over(Window.partitionBy())  # five rows
    return out.withColumn("share", F.try_divide(F.col("flights"), F.when(total > 0, total)).cast("double"))


_BAND_SQL = ("CASE WHEN {x} <= 0 THEN 1 WHEN {x} <= 15 THEN 2 WHEN {x} <= 60 THEN 3 "
             "WHEN {x} <= 180 THEN 4 WHEN {x} IS NOT NULL THEN 5 END")
_BAND_NAMES_SQL = ("SELECT * FROM (VALUES (1, 'A tiempo'), (2, 'Leve'), (3, 'Moderado'), (4, 'Fuerte'), "
                   "(5, 'Crítico')) v(band_order, delay_band)")

DELAY_BAND_COUNTS_SQL = ANALYSIS_CTE + f"""
, m AS (SELECT {_BAND_SQL.format(x='total_delay')} AS band_order, count(*) AS flights FROM t GROUP BY 1),
b AS ({_BAND_NAMES_SQL})
SELECT CAST(b.band_order AS INTEGER) AS band_order, b.delay_band, coalesce(m.flights, 0) AS flights,
       coalesce(m.flights, 0) / nullif((SELECT count(*) FROM t), 0) AS share
FROM b LEFT JOIN m USING (band_order)
"""


def elapsed_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay bands applied to UTC elapsed flight time of analysis flights, unknowns as a sixth row."""
    from aerolap.plans.flights import with_utc_times

    a = analysis(spark, tables_dir)
    z = with_utc_times(lookup_zones(a, airport_zones(spark, tables_dir)))
    agg = z.groupBy(F.coalesce(band_order(F.col("elapsed_minutes")), F.lit(6)).alias("b")).agg(
        F.count(F.lit(1)).alias("flights"))
    frame = spark.createDataFrame(
        [(i, name) for i, name in enumerate(BAND_NAMES, start=1)] + [(6, None)],
        "band_order int, delay_band string")
    return frame.join(F.broadcast(agg.withColumnRenamed("b", "band_order")), "band_order", "left").na.fill(
        {"flights": 0})


def _clock_sql(c: str) -> str:
    x = f"CAST(trunc({c}) AS BIGINT)"
    return f"CASE WHEN {x} >= 0 AND {x} // 100 <= 24 AND {x} % 100 <= 59 THEN ({x} // 100) % 24 * 60 + {x} % 100 END"


ELAPSED_BAND_COUNTS_SQL = ANALYSIS_CTE + """
, z AS (
  SELECT t.*, o.zone AS origin_zone, d.zone AS dest_zone
  FROM t LEFT JOIN airport_zones o ON o.code = t.ORIGIN LEFT JOIN airport_zones d ON d.code = t.DEST
), e AS (
  SELECT list_min([x FOR x IN [date_diff('minute',
      timezone('UTC', timezone(origin_zone, CAST(fecha AS TIMESTAMP) + to_minutes(DEP_TIME_M))),
      timezone('UTC', timezone(dest_zone, CAST(fecha + k AS TIMESTAMP) + to_minutes(ARR_TIME_M))))
    FOR k IN [-1, 0, 1]] IF x >= 0]) AS elapsed
  FROM (SELECT *, {dm} AS DEP_TIME_M, {am} AS ARR_TIME_M FROM z)
), c AS (SELECT coalesce({band}, 6) AS band_order, count(*) AS flights FROM e GROUP BY 1),
b AS (SELECT * FROM (VALUES (1, 'A tiempo'), (2, 'Leve'), (3, 'Moderado'), (4, 'Fuerte'), (5, 'Crítico'),
                            (6, NULL)) v(band_order, delay_band))
SELECT CAST(b.band_order AS INTEGER) AS band_order, b.delay_band, coalesce(c.flights, 0) AS flights
FROM b LEFT JOIN c USING (band_order)
""".format(dm=_clock_sql("DEP_TIME"), am=_clock_sql("ARR_TIME"), band=_BAND_SQL.format(x="elapsed"))


def top_origins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten origin airports with the most analysis flights, ties by code."""
    top = top_k_by_count(analysis(spark, tables_dir), "ORIGIN", 10)
    return top.select("rank", "ORIGIN", "flights")


TOP_ORIGINS_SQL = ANALYSIS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, ORIGIN) AS INTEGER) AS rank, ORIGIN, count(*) AS flights
FROM t GROUP BY ORIGIN ORDER BY flights DESC, ORIGIN LIMIT 10
"""


def flights_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analysis flights per flight date; dates without flights are absent."""
    return analysis(spark, tables_dir).groupBy(F.col("fecha").alias("full_date")).agg(
        F.count(F.lit(1)).alias("flights"))


FLIGHTS_PER_DAY_SQL = ANALYSIS_CTE + "SELECT fecha AS full_date, count(*) AS flights FROM t GROUP BY 1"


def flights_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analysis flights per year and month, keyed by the month's first day."""
    return analysis(spark, tables_dir).groupBy(F.trunc("fecha", "month").alias("year_month")).agg(
        F.count(F.lit(1)).alias("flights"))


FLIGHTS_PER_MONTH_SQL = ANALYSIS_CTE + """
SELECT CAST(date_trunc('month', fecha) AS DATE) AS year_month, count(*) AS flights FROM t GROUP BY 1
"""


def carrier_month_delay_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean total delay per airline and calendar month, pooled over years."""
    return mean_by(analysis(spark, tables_dir), ["OP_UNIQUE_CARRIER", F.col("MONTH").cast("int").alias("MONTH")])


CARRIER_MONTH_DELAY_MATRIX_SQL = ANALYSIS_CTE + """
SELECT OP_UNIQUE_CARRIER, CAST(MONTH AS INTEGER) AS MONTH, count(*) AS flights, avg(total_delay) AS mean_total_delay
FROM t GROUP BY 1, 2
"""


def daily_carrier_punctuality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and airline: flights, on-time flights (total delay <= 0) and mean total delay."""
    return analysis(spark, tables_dir).groupBy(F.col("fecha").alias("full_date"), "OP_UNIQUE_CARRIER").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("total_delay") <= 0).alias("on_time"),
        F.avg("total_delay").alias("mean_total_delay"),
    )


DAILY_CARRIER_PUNCTUALITY_SQL = ANALYSIS_CTE + """
SELECT fecha AS full_date, OP_UNIQUE_CARRIER, count(*) AS flights, count_if(total_delay <= 0) AS on_time,
       avg(total_delay) AS mean_total_delay
FROM t GROUP BY 1, 2
"""


def recurring_holiday_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights and mean total delay on each of the nine recurring holidays, any year."""
    a = analysis(spark, tables_dir).withColumn("festivo_id", recurring_holiday_id(F.col("fecha")))
    agg = mean_by(a.where(F.col("festivo_id").isNotNull()), ["festivo_id"])
    frame = spark.range(1, len(RECURRING_HOLIDAYS) + 1).select(F.col("id").cast("int").alias("festivo_id"))
    return frame.join(F.broadcast(agg), "festivo_id", "left").na.fill({"flights": 0})


_RECURRING_SQL = ", ".join(f"('{m:02d}-{d:02d}', {i})" for i, (m, d, _) in enumerate(RECURRING_HOLIDAYS, start=1))
RECURRING_HOLIDAY_TRAFFIC_SQL = ANALYSIS_CTE + f"""
, h AS (SELECT * FROM (VALUES {_RECURRING_SQL}) v(md, festivo_id)),
m AS (SELECT h.festivo_id, count(*) AS flights, avg(total_delay) AS mean_total_delay
      FROM t JOIN h ON strftime(t.fecha, '%m-%d') = h.md GROUP BY 1)
SELECT CAST(h.festivo_id AS INTEGER) AS festivo_id, coalesce(m.flights, 0) AS flights, m.mean_total_delay
FROM h LEFT JOIN m USING (festivo_id)
"""


def route_delay_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights, mean total and arrival delay and diversions per directed route."""
    return analysis(spark, tables_dir).groupBy("ORIGIN", "DEST").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("total_delay").alias("mean_total_delay"),
        F.avg("ARR_DELAY").alias("mean_arr_delay"),
        F.count_if(F.col("DIVERTED") == 1).alias("diverted"),
    )


ROUTE_DELAY_SUMMARY_SQL = ANALYSIS_CTE + """
SELECT ORIGIN, DEST, count(*) AS flights, avg(total_delay) AS mean_total_delay, avg(ARR_DELAY) AS mean_arr_delay,
       count_if(DIVERTED = 1) AS diverted
FROM t GROUP BY 1, 2
"""


def _scheduled_analysis_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2011-2021 rows in the 13 columns, repeats removed, cancelled flights kept."""
    flights = flight_records(spark, tables_dir)
    f = distinct_rows(filter_years(flights).select(*schemas.ANALYSIS_COLUMNS), flights)
    return f.withColumn("total_delay", total_delay(F.col("DEP_DELAY"), F.col("ARR_DELAY")))


def _punctuality(df: DataFrame, key: str) -> list:
    """Aggregates shared by the airline and airport punctuality reports.

    One de-duplication serves both the operated-flight measures and the
    cancellation share: operated-only measures are conditional aggregates.
    """
    op = F.col("CANCELLED") == 0
    td = F.when(op, F.col("total_delay"))
    return [
        F.count_if(op).alias("flights"),
        F.avg(td).alias("mean_total_delay"),
        F.try_divide(F.count_if(op & (F.col("total_delay") <= 0)), F.count_if(op)).cast("double").alias("on_time_share"),
        F.try_divide(F.count_if(op & (F.col("total_delay") > 180)), F.count_if(op)).cast("double").alias("critical_share"),
        F.try_divide(F.count_if(F.col("CANCELLED") == 1), F.count(F.lit(1))).cast("double").alias("cancelled_share"),
    ]


def airline_punctuality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per airline: volume, mean and median total delay, on-time, critical and cancelled shares, name."""
    from aerolap.plans.warehouse import dim_airline

    rows = _scheduled_analysis_rows(spark, tables_dir)
    agg = rows.groupBy("OP_UNIQUE_CARRIER").agg(
        *_punctuality(rows, "OP_UNIQUE_CARRIER"),
        _quartiles(F.when(F.col("CANCELLED") == 0, F.col("total_delay")), False).getItem(1).alias("median_total_delay"),
    ).where(F.col("flights") > 0)
    names = bounded_broadcast(dim_airline(airline_codes(spark, tables_dir)).select(
        F.col("code").alias("OP_UNIQUE_CARRIER"), F.col("description").alias("airline_name")))
    return agg.join(names, "OP_UNIQUE_CARRIER", "left").select(
        "OP_UNIQUE_CARRIER", "airline_name", "flights", "mean_total_delay", "median_total_delay",
        "on_time_share", "critical_share", "cancelled_share")


AIRLINE_PUNCTUALITY_REPORT_SQL = f"""
WITH r AS (
  SELECT DISTINCT {', '.join(schemas.ANALYSIS_COLUMNS)} FROM flight_records WHERE YEAR BETWEEN 2011 AND 2021
), t AS (SELECT *, coalesce(DEP_DELAY, 0) + coalesce(ARR_DELAY, 0) AS total_delay FROM r),
names AS (
  SELECT left(regexp_replace(Code, '^\\s+|\\s+$', '', 'g'), 10) AS code,
         min(left(regexp_replace(Description, '^\\s+|\\s+$', '', 'g'), 100)) AS airline_name
  FROM airline_codes GROUP BY 1
), m AS (
  SELECT OP_UNIQUE_CARRIER, count_if(CANCELLED = 0) AS flights,
         avg(CASE WHEN CANCELLED = 0 THEN total_delay END) AS mean_total_delay,
         quantile_cont(CASE WHEN CANCELLED = 0 THEN total_delay END, 0.5) AS median_total_delay,
         count_if(CANCELLED = 0 AND total_delay <= 0) / count_if(CANCELLED = 0) AS on_time_share,
         count_if(CANCELLED = 0 AND total_delay > 180) / count_if(CANCELLED = 0) AS critical_share,
         count_if(CANCELLED = 1) / count(*) AS cancelled_share
  FROM t GROUP BY 1 HAVING count_if(CANCELLED = 0) > 0
)
SELECT m.OP_UNIQUE_CARRIER, names.airline_name, flights, mean_total_delay, median_total_delay,
       on_time_share, critical_share, cancelled_share
FROM m LEFT JOIN names ON names.code = m.OP_UNIQUE_CARRIER
"""


def airport_punctuality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per origin airport: departures, mean total delay, late-departure and cancelled shares, zone."""
    rows = _scheduled_analysis_rows(spark, tables_dir)
    op = F.col("CANCELLED") == 0
    agg = rows.groupBy("ORIGIN").agg(
        F.count_if(op).alias("departures"),
        F.avg(F.when(op, F.col("total_delay"))).alias("mean_total_delay"),
        F.try_divide(F.count_if(op & (F.coalesce(F.col("DEP_DELAY"), F.lit(0.0)) > 15)), F.count_if(op))
        .cast("double").alias("late_departure_share"),
        F.try_divide(F.count_if(F.col("CANCELLED") == 1), F.count(F.lit(1))).cast("double").alias("cancelled_share"),
    ).where(F.col("departures") > 0)
    zones = bounded_broadcast(airport_zones(spark, tables_dir).select(F.col("code").alias("ORIGIN"), "zone"),
                              materialize=False)
    return agg.join(zones, "ORIGIN", "left").select(
        "ORIGIN", "zone", "departures", "mean_total_delay", "late_departure_share", "cancelled_share")


AIRPORT_PUNCTUALITY_REPORT_SQL = f"""
WITH r AS (
  SELECT DISTINCT {', '.join(schemas.ANALYSIS_COLUMNS)} FROM flight_records WHERE YEAR BETWEEN 2011 AND 2021
), m AS (
  SELECT ORIGIN, count_if(CANCELLED = 0) AS departures,
         avg(CASE WHEN CANCELLED = 0 THEN coalesce(DEP_DELAY, 0) + coalesce(ARR_DELAY, 0) END) AS mean_total_delay,
         count_if(CANCELLED = 0 AND coalesce(DEP_DELAY, 0) > 15) / count_if(CANCELLED = 0) AS late_departure_share,
         count_if(CANCELLED = 1) / count(*) AS cancelled_share
  FROM r GROUP BY ORIGIN HAVING count_if(CANCELLED = 0) > 0
)
SELECT m.ORIGIN, z.zone, departures, mean_total_delay, late_departure_share, cancelled_share
FROM m LEFT JOIN airport_zones z ON z.code = m.ORIGIN
"""


def _distinct_rows(spark: SparkSession, tables_dir: str, years: bool = True) -> DataFrame:
    f = flight_records(spark, tables_dir)
    return distinct_rows(filter_years(f) if years else f, f)


def seasonal_traffic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of 2011-2021: scheduled, cancelled and operated flights, mean delay, holiday flights."""
    rows = _distinct_rows(spark, tables_dir)
    d = flight_date(F.col("YEAR"), F.col("MONTH"), F.col("DAY_OF_MONTH"))
    op = F.col("CANCELLED") == 0
    return rows.groupBy(F.trunc(d, "month").alias("year_month")).agg(
        F.count(F.lit(1)).alias("scheduled"),
        F.count_if(F.col("CANCELLED") == 1).alias("cancelled"),
        F.count_if(op).alias("operated"),
        F.avg(F.when(op, total_delay(F.col("DEP_DELAY"), F.col("ARR_DELAY")))).alias("mean_total_delay"),
        F.count_if(op & is_us_holiday(d)).alias("holiday_flights"),
    )


def _us_holiday_sql(d: str) -> str:
    """DuckDB CASE naming the US federal holiday (or observed day) on date expression ``d``."""
    from aerolap.functions.holidays import OBSERVED_SUFFIX, US_FIXED_HOLIDAYS, US_FLOATING_HOLIDAYS

    def on(x: str, m: int, dd: int, first: int | None) -> str:
        cond = f"(month({x}) = {m} AND day({x}) = {dd}"
        return cond + (f" AND year({x}) >= {first})" if first else ")")

    parts = [f"WHEN {on(d, m, dd, first)} THEN '{name.replace(chr(39), chr(39) * 2)}'"
             for m, dd, name, first in US_FIXED_HOLIDAYS]
    parts += [f"WHEN month({d}) = {m} AND isodow({d}) = {wd} AND day({d}) BETWEEN {lo} AND {hi} "
              f"THEN '{name.replace(chr(39), chr(39) * 2)}'" for m, wd, lo, hi, name in US_FLOATING_HOLIDAYS]
    for m, dd, name, first in US_FIXED_HOLIDAYS:
        nxt, prv = f"({d} + 1)", f"({d} - 1)"
        label = (name + OBSERVED_SUFFIX).replace("'", "''")
        parts.append(f"WHEN ({on(nxt, m, dd, first)} AND isodow({nxt}) = 6) OR ({on(prv, m, dd, first)} "
                     f"AND isodow({prv}) = 7) THEN '{label}'")
    return "CASE " + " ".join(parts) + " END"


SEASONAL_TRAFFIC_REPORT_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM flight_records WHERE YEAR BETWEEN 2011 AND 2021),
t AS (SELECT *, make_date(YEAR, MONTH, DAY_OF_MONTH) AS d FROM r)
SELECT CAST(date_trunc('month', d) AS DATE) AS year_month, count(*) AS scheduled,
       count_if(CANCELLED = 1) AS cancelled, count_if(CANCELLED = 0) AS operated,
       avg(CASE WHEN CANCELLED = 0 THEN coalesce(DEP_DELAY, 0) + coalesce(ARR_DELAY, 0) END) AS mean_total_delay,
       count_if(CANCELLED = 0 AND ({_us_holiday_sql('d')}) IS NOT NULL) AS holiday_flights
FROM t GROUP BY 1
"""

HOLIDAY_MEAN_DELAY_SQL = ANALYSIS_CTE + f"""
, m AS (SELECT ({_us_holiday_sql('fecha')}) IS NOT NULL AS is_holiday, count(*) AS flights,
               avg(total_delay) AS mean_total_delay FROM t GROUP BY 1)
SELECT g.is_holiday, coalesce(m.flights, 0) AS flights, m.mean_total_delay
FROM (VALUES (true), (false)) g(is_holiday) LEFT JOIN m USING (is_holiday)
"""


def delay_cause_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival-delay minutes per airline and cause, with reported flights and share of the airline's minutes."""
    rows = _distinct_rows(spark, tables_dir).where(F.col("CANCELLED") == 0)
    aggs = []
    for i, (_, col) in enumerate(schemas.CAUSE_COLUMNS):
        aggs += [F.sum(F.coalesce(F.col(col), F.lit(0.0))).alias(f"_m{i}"), F.count(F.col(col)).alias(f"_r{i}")]
    agg = rows.groupBy("OP_UNIQUE_CARRIER").agg(*aggs)
    long = agg.select("OP_UNIQUE_CARRIER", F.inline(F.array(*[
        F.struct(F.lit(cause).alias("cause"), F.col(f"_m{i}").cast("double").alias("minutes"),
                 F.col(f"_r{i}").cast("long").alias("reported_flights"))
        for i, (cause, _) in enumerate(schemas.CAUSE_COLUMNS)
    ])))
    carrier_total = F.sum("minutes").over(Window.partitionBy("OP_UNIQUE_CARRIER"))  # five rows per carrier
    return long.withColumn("share", F.try_divide(F.col("minutes"), F.when(carrier_total != 0, carrier_total)))


_CAUSES_SQL = " UNION ALL ".join(
    f"SELECT OP_UNIQUE_CARRIER, '{cause}' AS cause, sum(coalesce({col}, 0)) AS minutes, count({col}) AS reported_flights "
    f"FROM r GROUP BY 1" for cause, col in schemas.CAUSE_COLUMNS)
DELAY_CAUSE_BREAKDOWN_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM flight_records WHERE YEAR BETWEEN 2011 AND 2021 AND CANCELLED = 0),
c AS ({_CAUSES_SQL})
SELECT *, minutes / nullif(sum(minutes) OVER (PARTITION BY OP_UNIQUE_CARRIER), 0) AS share FROM c
"""


def cancellation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancelled flights per year and cancellation code, with their share of the year's flights."""
    rows = _distinct_rows(spark, tables_dir, years=False)
    agg = rows.groupBy(F.col("YEAR").cast("int").alias("YEAR"), "CANCELLATION_CODE").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("CANCELLED") == 1).alias("cancelled"))
    year_rows = F.sum("_rows").over(Window.partitionBy("YEAR"))  # a handful of codes per year
    return (agg.withColumn("share", F.col("cancelled") / year_rows)
            .where(F.col("cancelled") > 0).select("YEAR", "CANCELLATION_CODE", "cancelled", "share"))


CANCELLATION_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT * FROM flight_records),
y AS (SELECT YEAR, count(*) AS n FROM r GROUP BY 1)
SELECT CAST(r.YEAR AS INTEGER) AS YEAR, CANCELLATION_CODE, count(*) AS cancelled, count(*) / any_value(y.n) AS share
FROM r JOIN y USING (YEAR) WHERE CANCELLED = 1 GROUP BY 1, 2
"""


def departure_hour_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights, mean total delay and on-time share by scheduled departure hour, 0 to 23.

    Over operated 2011-2021 flights with repeated rows (all 31 columns)
    counted once; the hour comes from the scheduled departure clock (2400 is
    hour 0) and flights with an impossible scheduled clock are left out.
    Every hour has a row; an hour without flights has 0 flights and NULL means.
    """
    from aerolap.functions import clock_minute

    rows = _distinct_rows(spark, tables_dir).where(F.col("CANCELLED") == 0)
    hour = F.floor(clock_minute(F.col("CRS_DEP_TIME")) / 60).cast("int")
    td = total_delay(F.col("DEP_DELAY"), F.col("ARR_DELAY"))
    agg = rows.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("flights"), F.avg(td).alias("mean_total_delay"),
        F.avg((td <= 0).cast("double")).alias("on_time_share"),
    ).where(F.col("hour").isNotNull())
    hours = spark.range(0, 24).select(F.col("id").cast("int").alias("hour"))
    return hours.join(F.broadcast(agg), "hour", "left").na.fill({"flights": 0})


DEPARTURE_HOUR_DELAY_SQL = """
WITH r AS (SELECT DISTINCT * FROM flight_records WHERE YEAR BETWEEN 2011 AND 2021 AND CANCELLED = 0),
t AS (
  SELECT CAST(CASE WHEN CAST(trunc(CRS_DEP_TIME) AS BIGINT) >= 0 AND CAST(trunc(CRS_DEP_TIME) AS BIGINT) // 100 <= 24
                    AND CAST(trunc(CRS_DEP_TIME) AS BIGINT) % 100 <= 59
               THEN (CAST(trunc(CRS_DEP_TIME) AS BIGINT) // 100) % 24 END AS INTEGER) AS hour,
         coalesce(DEP_DELAY, 0) + coalesce(ARR_DELAY, 0) AS total_delay
  FROM r
), m AS (SELECT hour, count(*) AS flights, avg(total_delay) AS mean_total_delay,
                avg(CAST(total_delay <= 0 AS DOUBLE)) AS on_time_share FROM t WHERE hour IS NOT NULL GROUP BY hour)
SELECT g.hour, coalesce(m.flights, 0) AS flights, m.mean_total_delay, m.on_time_share
FROM (SELECT CAST(range AS INTEGER) AS hour FROM range(0, 24)) g LEFT JOIN m USING (hour)
"""


def carrier_year_delay_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airline and year: flights, mean total delay, on-time and critical shares, change from the prior year.

    The change compares with the airline's previous year that has flights
    (NULL for its first year).  The window runs over the aggregated rows, at
    most one per airline and year.
    """
    a = analysis(spark, tables_dir)
    agg = a.groupBy("OP_UNIQUE_CARRIER", F.col("YEAR").cast("int").alias("YEAR")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("total_delay").alias("mean_total_delay"),
        F.avg((F.col("total_delay") <= 0).cast("double")).alias("on_time_share"),
        F.avg((F.col("total_delay") > 180).cast("double")).alias("critical_share"),
    )
    prior = F.lag("mean_total_delay").over(Window.partitionBy("OP_UNIQUE_CARRIER").orderBy("YEAR"))
    return agg.withColumn("change_from_prior_year", F.col("mean_total_delay") - prior)


CARRIER_YEAR_DELAY_TREND_SQL = ANALYSIS_CTE + """
, m AS (
  SELECT OP_UNIQUE_CARRIER, CAST(YEAR AS INTEGER) AS YEAR, count(*) AS flights, avg(total_delay) AS mean_total_delay,
         avg(CAST(total_delay <= 0 AS DOUBLE)) AS on_time_share, avg(CAST(total_delay > 180 AS DOUBLE)) AS critical_share
  FROM t GROUP BY 1, 2
)
SELECT *, mean_total_delay - lag(mean_total_delay) OVER (PARTITION BY OP_UNIQUE_CARRIER ORDER BY YEAR)
          AS change_from_prior_year
FROM m
"""


def route_block_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual against scheduled block times per directed route, from UTC elapsed minutes.

    Over operated 2011-2021 flights with repeated rows (all 31 columns)
    counted once, and only flights whose elapsed time is known (both zones
    known, valid clocks).  Per route: flights, mean and exact median elapsed
    minutes, mean scheduled minutes and mean overrun (actual minus scheduled,
    over flights where both are known).
    """
    from aerolap.plans.flights import with_utc_times

    rows = _distinct_rows(spark, tables_dir).where(F.col("CANCELLED") == 0).select(
        "YEAR", "MONTH", "DAY_OF_MONTH", "ORIGIN", "DEST", *schemas.CLOCK_COLUMNS)  # keeps generated code small
    zones = airport_zones(spark, tables_dir)
    z = lookup_zones(rows, zones).withColumn("fecha", flight_date(F.col("YEAR"), F.col("MONTH"), F.col("DAY_OF_MONTH")))
    z = with_utc_times(lookup_offsets(z, zones), "DEP_TIME", "ARR_TIME", offsets=True)
    z = with_utc_times(z, "CRS_DEP_TIME", "CRS_ARR_TIME", prefix="crs_", offsets=True)
    e, sch = F.col("elapsed_minutes").cast("double"), F.col("crs_elapsed_minutes").cast("double")
    # Aggregates skip unknown times by themselves; a filter on them would work out every elapsed time twice.
    return z.groupBy("ORIGIN", "DEST").agg(
        F.count(e).alias("flights"),
        F.avg(e).alias("mean_elapsed_minutes"),
        F.percentile(e, F.lit(0.5)).alias("median_elapsed_minutes"),
        F.avg(F.when(e.isNotNull(), sch)).alias("mean_scheduled_minutes"),
        F.avg(e - sch).alias("mean_overrun_minutes"),
    ).where(F.col("flights") > 0)


def late_aircraft_share_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of attributed arrival-delay minutes caused by late aircraft, per scheduled departure hour.

    Over operated 2011-2021 flights with repeated rows (all 31 columns)
    counted once; the hour comes from the scheduled departure clock (2400 is
    hour 0, impossible clocks are left out).  Every hour has a row;
    late_aircraft_share is NULL when no minutes are attributed in that hour.
    A share that rises through the day shows delays propagating from earlier
    legs of the same aircraft.
    """
    from aerolap.functions import clock_minute

    rows = _distinct_rows(spark, tables_dir).where(F.col("CANCELLED") == 0)
    hour = F.floor(clock_minute(F.col("CRS_DEP_TIME")) / 60).cast("int")
    causes = sum((F.coalesce(F.col(c), F.lit(0.0)) for _, c in schemas.CAUSE_COLUMNS), F.lit(0.0))
    agg = rows.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum(causes).alias("attributed_minutes"),
        F.sum(F.coalesce(F.col("LATE_AIRCRAFT_DELAY"), F.lit(0.0))).alias("late_aircraft_minutes"),
    ).where(F.col("hour").isNotNull())
    hours = spark.range(0, 24).select(F.col("id").cast("int").alias("hour"))
    out = hours.join(F.broadcast(agg), "hour", "left").na.fill(
        {"flights": 0, "attributed_minutes": 0.0, "late_aircraft_minutes": 0.0})
    return out.withColumn("late_aircraft_share", F.try_divide(
        F.col("late_aircraft_minutes"), F.when(F.col("attributed_minutes") != 0, F.col("attributed_minutes"))))


_HOUR_SQL = ("CAST(CASE WHEN CAST(trunc(CRS_DEP_TIME) AS BIGINT) >= 0 AND CAST(trunc(CRS_DEP_TIME) AS BIGINT) // 100 <= 24 "
             "AND CAST(trunc(CRS_DEP_TIME) AS BIGINT) % 100 <= 59 THEN (CAST(trunc(CRS_DEP_TIME) AS BIGINT) // 100) % 24 END "
             "AS INTEGER)")
_CAUSES_SUM_SQL = " + ".join(f"coalesce({c}, 0)" for _, c in schemas.CAUSE_COLUMNS)
LATE_AIRCRAFT_SHARE_BY_HOUR_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM flight_records WHERE YEAR BETWEEN 2011 AND 2021 AND CANCELLED = 0),
m AS (SELECT {_HOUR_SQL} AS hour, count(*) AS flights, sum({_CAUSES_SUM_SQL}) AS attributed_minutes,
             sum(coalesce(LATE_AIRCRAFT_DELAY, 0)) AS late_aircraft_minutes FROM r GROUP BY 1)
SELECT g.hour, coalesce(m.flights, 0) AS flights, coalesce(m.attributed_minutes, 0) AS attributed_minutes,
       coalesce(m.late_aircraft_minutes, 0) AS late_aircraft_minutes,
       coalesce(m.late_aircraft_minutes, 0) / nullif(coalesce(m.attributed_minutes, 0), 0) AS late_aircraft_share
FROM (SELECT CAST(range AS INTEGER) AS hour FROM range(0, 24)) g LEFT JOIN m ON m.hour = g.hour
"""


def _elapsed_sql(dep: str, arr: str) -> str:
    def clock(c: str) -> str:
        x = f"CAST(trunc({c}) AS BIGINT)"
        return f"CASE WHEN {x} >= 0 AND {x} // 100 <= 24 AND {x} % 100 <= 59 THEN ({x} // 100) % 24 * 60 + {x} % 100 END"
    return f"""list_min([d FOR d IN [date_diff('minute',
      timezone('UTC', timezone(origin_zone, CAST(fecha AS TIMESTAMP) + to_minutes({clock(dep)}))),
      timezone('UTC', timezone(dest_zone, CAST(fecha + k AS TIMESTAMP) + to_minutes({clock(arr)}))))
    FOR k IN [-1, 0, 1]] IF d >= 0])"""


ROUTE_BLOCK_TIMES_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM flight_records WHERE YEAR BETWEEN 2011 AND 2021 AND CANCELLED = 0),
z AS (
  SELECT r.*, make_date(YEAR, MONTH, DAY_OF_MONTH) AS fecha, o.zone AS origin_zone, d.zone AS dest_zone
  FROM r LEFT JOIN airport_zones o ON o.code = r.ORIGIN LEFT JOIN airport_zones d ON d.code = r.DEST
),
e AS (SELECT ORIGIN, DEST, CAST({_elapsed_sql('DEP_TIME', 'ARR_TIME')} AS DOUBLE) AS el,
             CAST({_elapsed_sql('CRS_DEP_TIME', 'CRS_ARR_TIME')} AS DOUBLE) AS sch FROM z)
SELECT ORIGIN, DEST, count(*) AS flights, avg(el) AS mean_elapsed_minutes,
       quantile_cont(el, 0.5) AS median_elapsed_minutes, avg(sch) AS mean_scheduled_minutes,
       avg(el - sch) AS mean_overrun_minutes
FROM e WHERE el IS NOT NULL GROUP BY 1, 2
"""
