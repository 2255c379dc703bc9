"""Row-level flight jobs: selections, clock parsing, local and UTC times, calendars.

All of them are narrow transformations of one scan (plus a broadcast of the
35-row zone lookup where zones are needed), so they stream through whole-stage
code generation without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolap import schemas
from aerolap.functions import (
    band_order, calendar_columns, clock_minute, delay_band, flight_date, is_us_holiday,
    local_timestamp, minutes_between, roll_overnight, total_delay_int, us_holiday_name,
)
from aerolap.operators.cleaning import (
    dedupe_with_counts, drop_invalid_clocks as keep_valid_clocks, filter_operated,
    invalid_clock_rows as rows_with_invalid_clocks,
)
from aerolap.operators.partitioning import spread
from aerolap.operators.joins import lookup_zones
from aerolap.operators.reports import head_tail
from aerolap.operators.timezones import with_utc_flight_times
from aerolap.sources.tables import airport_zones, flight_records


def operated_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights of 2011-2021 that operated; diverted flights and repeats stay, all 31 columns."""
    return filter_operated(flight_records(spark, tables_dir))


OPERATED_FLIGHTS_SQL = """
SELECT * FROM flight_records WHERE CANCELLED = 0 AND YEAR BETWEEN 2011 AND 2021
"""


def parse_flight_clocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four hhmm clocks of every flight with their minute of day (NULL if impossible)."""
    f = flight_records(spark, tables_dir)
    return f.select(
        *schemas.CLOCK_COLUMNS,
        *[clock_minute(F.col(c)).alias(name) for c, name in zip(
            schemas.CLOCK_COLUMNS, ["crs_dep_minute", "dep_minute", "crs_arr_minute", "arr_minute"])],
    )


def _clock_minute_sql(c: str) -> str:
    x = f"CAST(trunc({c}) AS BIGINT)"
    return (f"CAST(CASE WHEN {x} >= 0 AND {x} // 100 <= 24 AND {x} % 100 <= 59 "
            f"THEN ({x} // 100) % 24 * 60 + {x} % 100 END AS INTEGER)")


PARSE_FLIGHT_CLOCKS_SQL = f"""
SELECT CRS_DEP_TIME, DEP_TIME, CRS_ARR_TIME, ARR_TIME,
       {_clock_minute_sql('CRS_DEP_TIME')} AS crs_dep_minute,
       {_clock_minute_sql('DEP_TIME')} AS dep_minute,
       {_clock_minute_sql('CRS_ARR_TIME')} AS crs_arr_minute,
       {_clock_minute_sql('ARR_TIME')} AS arr_minute
FROM flight_records
"""


def _operated_all_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_operated(flight_records(spark, tables_dir), None, None)


def _fecha() -> F.Column:
    return flight_date(F.col("YEAR"), F.col("MONTH"), F.col("DAY_OF_MONTH"))


def with_local_times(df: DataFrame, dep_clock: str = "DEP_TIME", arr_clock: str = "ARR_TIME",
                     prefix: str = "") -> DataFrame:
    """Adds fecha, local departure and arrival (rolled past midnight) and wall-clock minutes."""
    dep = local_timestamp(F.col("fecha"), clock_minute(F.col(dep_clock)))
    arr = local_timestamp(F.col("fecha"), clock_minute(F.col(arr_clock)))
    out = df if "fecha" in df.columns else df.withColumn("fecha", _fecha())
    out = out.withColumn(f"{prefix}dep_local", dep)
    out = out.withColumn(f"{prefix}arr_local", roll_overnight(F.col(f"{prefix}dep_local"), arr))
    return out.withColumn(f"{prefix}duracion_real",
                          minutes_between(F.col(f"{prefix}dep_local"), F.col(f"{prefix}arr_local")))


def local_flight_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local departure and arrival timestamps of each operated flight (any year) and its duration."""
    df = with_local_times(_operated_all_years(spark, tables_dir))
    return df.select("fecha", "ORIGIN", "DEST", "DEP_TIME", "ARR_TIME", "dep_local", "arr_local", "duracion_real")


LOCAL_FLIGHT_TIMES_SQL = f"""
WITH t AS (
  SELECT make_date(YEAR, MONTH, DAY_OF_MONTH) AS fecha, ORIGIN, DEST, DEP_TIME, ARR_TIME,
         {_clock_minute_sql('DEP_TIME')} AS dm, {_clock_minute_sql('ARR_TIME')} AS am
  FROM flight_records WHERE CANCELLED = 0
), u AS (
  SELECT *, CAST(fecha AS TIMESTAMP) + to_minutes(dm) AS dep_local,
         CAST(fecha AS TIMESTAMP) + to_minutes(am) AS arr0 FROM t
), v AS (
  SELECT *, CASE WHEN arr0 < dep_local THEN arr0 + INTERVAL 1 DAY ELSE arr0 END AS arr_local FROM u
)
SELECT fecha, ORIGIN, DEST, DEP_TIME, ARR_TIME, dep_local, arr_local,
       CAST(date_diff('minute', dep_local, arr_local) AS INTEGER) AS duracion_real
FROM v
"""


def with_utc_times(df: DataFrame, dep_clock: str = "DEP_TIME", arr_clock: str = "ARR_TIME",
                   prefix: str = "", offsets: bool = False) -> DataFrame:
    """Adds UTC departure, arrival and elapsed minutes; needs fecha, origin_zone and dest_zone."""
    return with_utc_flight_times(df, dep_clock, arr_clock, prefix, offsets=offsets)


def flight_utc_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC departure, arrival and elapsed minutes of each operated flight, by airport zone."""
    df = lookup_zones(spread(_operated_all_years(spark, tables_dir)), airport_zones(spark, tables_dir))
    df = with_utc_times(df.withColumn("fecha", _fecha()))
    return df.select("fecha", "ORIGIN", "DEST", "DEP_TIME", "ARR_TIME", "origin_zone", "dest_zone",
                     "dep_utc", "arr_utc", "elapsed_minutes")


def _utc_sql(dep: str, arr: str, name: str) -> str:
    """DuckDB: UTC departure, arrival and elapsed minutes of clocks ``dep`` and ``arr``."""
    return f"""
  timezone('UTC', timezone(origin_zone, CAST(fecha AS TIMESTAMP) + to_minutes({_clock_minute_sql(dep)}))) AS {name}dep_utc,
  list_min([d FOR d IN [date_diff('minute',
      timezone('UTC', timezone(origin_zone, CAST(fecha AS TIMESTAMP) + to_minutes({_clock_minute_sql(dep)}))),
      timezone('UTC', timezone(dest_zone, CAST(fecha + k AS TIMESTAMP) + to_minutes({_clock_minute_sql(arr)}))))
    FOR k IN [-1, 0, 1]] IF d >= 0]) AS {name}elapsed"""


_ZONED_CTE = """
WITH f AS (
  SELECT make_date(YEAR, MONTH, DAY_OF_MONTH) AS fecha, r.*, o.zone AS origin_zone, d.zone AS dest_zone
  FROM flight_records r LEFT JOIN airport_zones o ON o.code = r.ORIGIN LEFT JOIN airport_zones d ON d.code = r.DEST
  WHERE r.CANCELLED = 0
)"""

FLIGHT_UTC_TIMES_SQL = _ZONED_CTE + f""", u AS (SELECT *, {_utc_sql('DEP_TIME', 'ARR_TIME', '')} FROM f)
SELECT fecha, ORIGIN, DEST, DEP_TIME, ARR_TIME, origin_zone, dest_zone, dep_utc,
       dep_utc + to_minutes(elapsed) AS arr_utc, CAST(elapsed AS INTEGER) AS elapsed_minutes
FROM u
"""

SCHEDULE_OVERRUN_SQL = _ZONED_CTE + f""", u AS (
  SELECT *, {_utc_sql('DEP_TIME', 'ARR_TIME', '')}, {_utc_sql('CRS_DEP_TIME', 'CRS_ARR_TIME', 'crs_')} FROM f)
SELECT fecha, ORIGIN, DEST, CRS_DEP_TIME, CRS_ARR_TIME, DEP_TIME, ARR_TIME,
       CAST(crs_elapsed AS INTEGER) AS scheduled_minutes, CAST(elapsed AS INTEGER) AS elapsed_minutes,
       CAST(elapsed - crs_elapsed AS INTEGER) AS overrun_minutes
FROM u
"""


def schedule_overrun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual against scheduled UTC elapsed minutes of each operated flight."""
    df = lookup_zones(spread(_operated_all_years(spark, tables_dir)), airport_zones(spark, tables_dir))
    df = df.withColumn("fecha", _fecha())
    df = with_utc_times(df, "DEP_TIME", "ARR_TIME")
    df = with_utc_times(df, "CRS_DEP_TIME", "CRS_ARR_TIME", prefix="crs_")
    return df.select(
        "fecha", "ORIGIN", "DEST", "CRS_DEP_TIME", "CRS_ARR_TIME", "DEP_TIME", "ARR_TIME",
        F.col("crs_elapsed_minutes").alias("scheduled_minutes"), "elapsed_minutes",
        (F.col("elapsed_minutes") - F.col("crs_elapsed_minutes")).cast("int").alias("overrun_minutes"),
    )


def delay_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total delay (departure plus arrival, truncated, NULL as 0) and its band for operated flights."""
    df = _operated_all_years(spark, tables_dir)
    td = total_delay_int(F.col("DEP_DELAY"), F.col("ARR_DELAY"))
    return df.select("DEP_DELAY", "ARR_DELAY", td.alias("total_delay")).select(
        "DEP_DELAY", "ARR_DELAY", "total_delay",
        delay_band(F.col("total_delay")).alias("delay_band"),
        band_order(F.col("total_delay")).alias("band_order"),
    )


DELAY_BANDS_SQL = """
WITH t AS (
  SELECT DEP_DELAY, ARR_DELAY,
         CAST(coalesce(CAST(trunc(DEP_DELAY) AS INTEGER), 0) + coalesce(CAST(trunc(ARR_DELAY) AS INTEGER), 0) AS INTEGER) AS total_delay
  FROM flight_records WHERE CANCELLED = 0
)
SELECT *, CASE WHEN total_delay <= 0 THEN 'A tiempo' WHEN total_delay <= 15 THEN 'Leve'
               WHEN total_delay <= 60 THEN 'Moderado' WHEN total_delay <= 180 THEN 'Fuerte' ELSE 'Crítico' END AS delay_band,
       CAST(CASE WHEN total_delay <= 0 THEN 1 WHEN total_delay <= 15 THEN 2 WHEN total_delay <= 60 THEN 3
                 WHEN total_delay <= 180 THEN 4 ELSE 5 END AS INTEGER) AS band_order
FROM t
"""


def flight_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct flight dates as full_date; the shuffle carries one row per date."""
    f = flight_records(spark, tables_dir)
    return f.select("YEAR", "MONTH", "DAY_OF_MONTH").distinct().select(_fecha().alias("full_date"))


def calendar_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar attributes of every flight date: ISO and Sunday weeks, quarter, names, month."""
    d = flight_dates(spark, tables_dir)
    return d.withColumns(calendar_columns(F.col("full_date")))


CALENDAR_ATTRIBUTES_SQL = """
WITH d AS (SELECT DISTINCT make_date(YEAR, MONTH, DAY_OF_MONTH) AS full_date FROM flight_records)
SELECT full_date, CAST(weekofyear(full_date) AS INTEGER) AS iso_week,
       CAST(floor((dayofyear(full_date) + dayofweek(date_trunc('year', full_date)) + 1 - 2) / 7) + 1 AS INTEGER) AS sunday_week,
       CAST(quarter(full_date) AS INTEGER) AS quarter, CAST(dayofyear(full_date) AS INTEGER) AS day_of_year,
       CAST(isodow(full_date) AS INTEGER) AS weekday, dayname(full_date) AS day_name,
       monthname(full_date) AS month_name, CAST(date_trunc('month', full_date) AS DATE) AS year_month
FROM d
"""


def us_holiday_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each flight date is a US federal holiday or observed day, and its name."""
    d = flight_dates(spark, tables_dir)
    return d.select("full_date", is_us_holiday(F.col("full_date")).alias("is_holiday"),
                    us_holiday_name(F.col("full_date")).alias("holiday_name"))


def flight_features(spark: SparkSession, tables_dir: str, parity: bool = False) -> DataFrame:
    """The per-flight feature set of the analysis on operated flights of 2011-2021.

    Adds FECHA, local clocks as minutes, local timestamps with overnight roll,
    DURACION_REAL, zones, UTC times, RETRASO_TOTAL (departure plus arrival
    delay), elapsed minutes, CATEGORIA_RETRASO, ISO week, quarter, day of year,
    day and month names, the US holiday flag and name, and AÑO_MES.

    ``parity=True`` is a compatibility mode: missing arrival clocks and delays
    count as 0, arrivals roll over by local clocks across zones, and a
    missing elapsed time is banded ``Crítico``.  The band then follows the
    UTC elapsed minutes instead of the total delay.
    """
    f = spread(filter_operated(flight_records(spark, tables_dir)))
    if parity:
        f = f.withColumns({"ARR_TIME": F.coalesce("ARR_TIME", F.lit(0.0)),
                           "ARR_DELAY": F.coalesce("ARR_DELAY", F.lit(0.0))})
    df = lookup_zones(f, airport_zones(spark, tables_dir)).withColumn("fecha", _fecha())
    df = with_local_times(df)
    df = with_utc_flight_times(df, parity=parity)
    td = total_delay_int(F.col("DEP_DELAY"), F.col("ARR_DELAY"))
    band = delay_band(F.col("elapsed_minutes"), parity=True) if parity else delay_band(td)
    cal = calendar_columns(F.col("fecha"))
    return df.select(
        *f.columns,
        F.col("fecha").alias("FECHA"),
        clock_minute(F.col("DEP_TIME")).alias("DEP_TIME_LOCAL"),
        clock_minute(F.col("ARR_TIME")).alias("ARR_TIME_LOCAL"),
        F.col("dep_local").alias("DEP_DATETIME_LOCAL"),
        F.col("arr_local").alias("ARR_DATETIME_LOCAL"),
        F.col("duracion_real").alias("DURACION_REAL"),
        F.col("origin_zone").alias("ORIGIN_TZ"),
        F.col("dest_zone").alias("DEST_TZ"),
        F.col("dep_utc").alias("DEP_UTC"),
        F.col("arr_utc").alias("ARR_UTC"),
        td.alias("RETRASO_TOTAL"),
        F.col("elapsed_minutes").alias("ELAPSED_UTC_MINUTES"),
        band.alias("CATEGORIA_RETRASO"),
        cal["iso_week"].alias("SEMANA"),
        cal["quarter"].alias("TRIMESTRE"),
        cal["day_of_year"].alias("DIA_ANIO"),
        cal["day_name"].alias("NOMBRE_DIA"),
        cal["month_name"].alias("NOMBRE_MES"),
        us_holiday_name(F.col("fecha")).alias("NOMBRE_FERIADO"),
        cal["year_month"].alias("AÑO_MES"),
    ).withColumn("ES_FERIADO", F.col("NOMBRE_FERIADO").isNotNull() & F.col("FECHA").isNotNull())


HEAD_TAIL_ORDER = ["YEAR", "MONTH", "DAY_OF_MONTH", "CRS_DEP_TIME", "OP_UNIQUE_CARRIER", "ORIGIN", "DEST"]


def head_tail_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last ten raw flights by date, scheduled departure, carrier and route."""
    f = flight_records(spark, tables_dir)
    order = HEAD_TAIL_ORDER + [c for c in f.columns if c not in HEAD_TAIL_ORDER]
    return head_tail(f, order, 10)


HEAD_TAIL_FLIGHTS_SQL = f"""
WITH h AS (SELECT 'head' AS "end", CAST(row_number() OVER (ORDER BY {{a}}) AS INTEGER) AS position, *
           FROM flight_records ORDER BY {{a}} LIMIT 10),
t AS (SELECT 'tail' AS "end", CAST(row_number() OVER (ORDER BY {{d}}) AS INTEGER) AS position, *
      FROM flight_records ORDER BY {{d}} LIMIT 10)
SELECT * FROM h UNION ALL SELECT * FROM t
""".format(
    a=", ".join(f"{c} ASC NULLS FIRST" for c in HEAD_TAIL_ORDER + [c for c in schemas.FLIGHT_COLUMNS if c not in HEAD_TAIL_ORDER]),
    d=", ".join(f"{c} DESC NULLS LAST" for c in HEAD_TAIL_ORDER + [c for c in schemas.FLIGHT_COLUMNS if c not in HEAD_TAIL_ORDER]))


def invalid_clock_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw flights with a clock outside 1 to 2400, naming the offending clock columns."""
    return rows_with_invalid_clocks(flight_records(spark, tables_dir))


_BAD = " || ".join(
    f"CASE WHEN {c} IS NOT NULL AND NOT ({c} BETWEEN 1 AND 2400) THEN ',{c}' ELSE '' END"
    for c in schemas.CLOCK_COLUMNS
)
INVALID_CLOCK_ROWS_SQL = f"""
WITH t AS (SELECT ltrim({_BAD}, ',') AS bad_columns, * FROM flight_records)
SELECT * FROM t WHERE bad_columns <> ''
"""


def drop_invalid_clocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw flights whose four clocks are each missing or within 1 to 2400."""
    return keep_valid_clocks(flight_records(spark, tables_dir))


DROP_INVALID_CLOCKS_SQL = "SELECT * FROM flight_records WHERE " + " AND ".join(
    f"({c} IS NULL OR {c} BETWEEN 1 AND 2400)" for c in schemas.CLOCK_COLUMNS
)


def dedupe_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct flights on the 13 analysis columns with how many copies each had."""
    return dedupe_with_counts(flight_records(spark, tables_dir), schemas.ANALYSIS_COLUMNS)


DEDUPE_FLIGHTS_SQL = f"""
SELECT {', '.join(schemas.ANALYSIS_COLUMNS)}, count(*) AS copies
FROM flight_records GROUP BY ALL
"""


def zone_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, operated flights whose origin and destination zones are known."""
    f = _operated_all_years(spark, tables_dir).select("YEAR", "ORIGIN", "DEST")
    df = lookup_zones(f, airport_zones(spark, tables_dir))
    o, d = F.col("origin_zone").isNotNull(), F.col("dest_zone").isNotNull()
    return df.groupBy(F.col("YEAR").cast("int").alias("YEAR")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(o & d).alias("both_known"),
        F.count_if(o & ~d).alias("origin_only"),
        F.count_if(~o & d).alias("dest_only"),
        F.count_if(~o & ~d).alias("neither"),
    ).withColumn("both_share", F.col("both_known") / F.col("flights"))


ZONE_COVERAGE_REPORT_SQL = """
WITH t AS (
  SELECT f.YEAR, o.zone IS NOT NULL AS o, d.zone IS NOT NULL AS d
  FROM flight_records f LEFT JOIN airport_zones o ON f.ORIGIN = o.code LEFT JOIN airport_zones d ON f.DEST = d.code
  WHERE f.CANCELLED = 0
)
SELECT CAST(YEAR AS INTEGER) AS YEAR, count(*) AS flights, count_if(o AND d) AS both_known,
       count_if(o AND NOT d) AS origin_only, count_if(NOT o AND d) AS dest_only,
       count_if(NOT o AND NOT d) AS neither, count_if(o AND d) / count(*) AS both_share
FROM t GROUP BY 1
"""


def airport_ends(flights: DataFrame) -> DataFrame:
    """Both ends of every flight as (airport_id, city_name, state_name), from one scan."""
    return flights.select(F.inline(F.array(
        F.struct(F.col("ORIGIN_AIRPORT_ID").alias("airport_id"), F.col("ORIGIN_CITY_NAME").alias("city_name"),
                 F.col("ORIGIN_STATE_NM").alias("state_name")),
        F.struct(F.col("DEST_AIRPORT_ID").alias("airport_id"), F.col("DEST_CITY_NAME").alias("city_name"),
                 F.col("DEST_STATE_NM").alias("state_name")),
    )))


def distinct_member_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load pre-check: rows, distinct dates, airport ids, airport spellings, carriers and routes.

    One scan: each flight is expanded into its two ends and every count is an
    aggregate over that, the per-flight ones counting only the origin end.
    """
    f = flight_records(spark, tables_dir)
    ends = f.select(
        "YEAR", "MONTH", "DAY_OF_MONTH", "OP_UNIQUE_CARRIER", "ORIGIN", "DEST",
        F.inline(F.array(
            F.struct(F.lit(1).alias("end_no"), F.col("ORIGIN_AIRPORT_ID").alias("airport_id"),
                     F.col("ORIGIN_CITY_NAME").alias("city_name"), F.col("ORIGIN_STATE_NM").alias("state_name")),
            F.struct(F.lit(2).alias("end_no"), F.col("DEST_AIRPORT_ID").alias("airport_id"),
                     F.col("DEST_CITY_NAME").alias("city_name"), F.col("DEST_STATE_NM").alias("state_name")),
        )),
    )
    return ends.agg(
        F.count_if(F.col("end_no") == 1).alias("rows"),
        F.count_distinct(F.struct("YEAR", "MONTH", "DAY_OF_MONTH")).alias("dates"),
        F.count_distinct(F.struct("airport_id")).alias("airport_ids"),
        F.count_distinct(F.struct("airport_id", "city_name", "state_name")).alias("airport_tuples"),
        F.count_distinct(F.struct("OP_UNIQUE_CARRIER")).alias("carriers"),
        F.count_distinct(F.struct("ORIGIN", "DEST")).alias("routes"),
    )


DISTINCT_MEMBER_COUNTS_SQL = """
WITH ends AS (
  SELECT ORIGIN_AIRPORT_ID AS id, ORIGIN_CITY_NAME AS c, ORIGIN_STATE_NM AS s FROM flight_records
  UNION ALL SELECT DEST_AIRPORT_ID, DEST_CITY_NAME, DEST_STATE_NM FROM flight_records
)
SELECT (SELECT count(*) FROM flight_records) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT YEAR, MONTH, DAY_OF_MONTH FROM flight_records)) AS dates,
       (SELECT count(DISTINCT id) FROM ends) AS airport_ids,
       (SELECT count(*) FROM (SELECT DISTINCT id, c, s FROM ends)) AS airport_tuples,
       (SELECT count(DISTINCT OP_UNIQUE_CARRIER) FROM flight_records) AS carriers,
       (SELECT count(*) FROM (SELECT DISTINCT ORIGIN, DEST FROM flight_records)) AS routes
"""


def airport_member_tuples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct airport (id, city, state) tuples with their flight ends and sibling spellings.

    The spelling count is a window over the few tuples of each airport id,
    after the ends have been aggregated, so a busy airport adds no skew.
    """
    ends = airport_ends(flight_records(spark, tables_dir))
    tuples = ends.groupBy("airport_id", "city_name", "state_name").agg(F.count(F.lit(1)).alias("ends"))
    return tuples.withColumn("spellings", F.count(F.lit(1)).over(Window.partitionBy("airport_id")))


AIRPORT_MEMBER_TUPLES_SQL = """
WITH ends AS (
  SELECT ORIGIN_AIRPORT_ID AS airport_id, ORIGIN_CITY_NAME AS city_name, ORIGIN_STATE_NM AS state_name FROM flight_records
  UNION ALL SELECT DEST_AIRPORT_ID, DEST_CITY_NAME, DEST_STATE_NM FROM flight_records
), t AS (SELECT airport_id, city_name, state_name, count(*) AS ends FROM ends GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY airport_id) AS spellings FROM t
"""
