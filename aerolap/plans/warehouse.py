"""Star schema: airline, date, airport and holiday dimensions and the flight fact.

Dimensions are small aggregates of the flights (one row per carrier code,
date or airport id), so their surrogate keys come from a global
``row_number`` over a bounded number of rows, ordered by the natural key so
they are reproducible.  The fact resolves its keys with broadcast hash joins
against those dimensions after their size has been checked, so the large side
is never shuffled; the whole fact is one scan-join-write stage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolap.functions import (
    city_name, clean_truncate, delay_band, flight_date, recurring_holiday_id,
    recurring_holidays_frame, strip_whitespace, sunday_week, truncate_int,
)
from aerolap.operators.joins import bounded_broadcast
from aerolap.operators.stats import materialize
from aerolap.plans.flights import airport_ends
from aerolap.sources.sinks import default_output_root, write_snapshot
from aerolap.sources.tables import airline_codes, flight_records

CODE_LENGTH = 10
DESCRIPTION_LENGTH = 100
NAME_LENGTH = 100


def _cleaned_codes(codes: DataFrame) -> DataFrame:
    """Lookup rows with cleaned code and description; empty codes dropped."""
    return codes.select(
        clean_truncate(F.col("Code"), CODE_LENGTH).alias("code"),
        clean_truncate(F.col("Description"), DESCRIPTION_LENGTH).alias("description"),
        strip_whitespace(F.col("Description")).alias("_full_description"),
    ).where(F.col("code").isNotNull() & (F.col("code") != ""))


def dim_airline(codes: DataFrame) -> DataFrame:
    """One member per cleaned carrier code with the smallest cleaned description.

    airline_id ranks the codes in binary order.  A code such as ``NA`` is a code.
    """
    members = _cleaned_codes(codes).groupBy("code").agg(F.min("description").alias("description"))
    return members.select(
        F.row_number().over(Window.orderBy("code")).cast("int").alias("airline_id"), "code", "description")


def dim_date(flights: DataFrame) -> DataFrame:
    """One member per flight date (cancelled flights included), keyed by date order."""
    members = flights.groupBy("YEAR", "MONTH", "DAY_OF_MONTH").agg(F.min("DAY_OF_WEEK").alias("day_of_week"))
    members = members.select(
        F.col("YEAR").cast("int").alias("year"), F.col("MONTH").cast("int").alias("month"),
        F.col("DAY_OF_MONTH").cast("int").alias("day_of_month"), F.col("day_of_week").cast("int").alias("day_of_week"),
        flight_date(F.col("YEAR"), F.col("MONTH"), F.col("DAY_OF_MONTH")).alias("full_date"))
    return members.select(F.row_number().over(Window.orderBy("full_date")).cast("int").alias("date_id"),
                          "year", "month", "day_of_month", "day_of_week", "full_date")


def dim_airport(flights: DataFrame) -> DataFrame:
    """One member per numeric airport id from both ends of every flight.

    City is the text before the first comma; when an id has several
    (city, state) spellings the smallest pair wins, so a renamed city can never
    multiply fact rows.
    """
    ends = airport_ends(flights).select("airport_id", city_name(F.col("city_name")).alias("city_name"), "state_name")
    members = ends.groupBy(F.col("airport_id").alias("_id")).agg(
        F.min(F.struct("city_name", "state_name")).alias("_m"))
    return members.select(
        F.row_number().over(Window.orderBy("_id")).cast("int").alias("airport_id"),
        F.col("_id").cast("string").alias("code"),
        F.col("_m.city_name").alias("city_name"), F.col("_m.state_name").alias("state_name"))


def fact_flights(flights: DataFrame, airlines: DataFrame, airports: DataFrame, dates: DataFrame,
                 materialize: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """One fact row per flight: four resolved keys (0 when unmatched) and nine zero-filled measures.

    Cancelled and repeated flights stay.  flight_id is unique but not dense.
    Pass ``materialize=False`` when the dimensions are stored or already
    materialised tables, so they are only counted before broadcasting.  Columns
    of the flights named in ``keep`` follow the measures.
    """
    def side(df: DataFrame) -> DataFrame:
        return bounded_broadcast(df, materialize=materialize)

    al = side(airlines.select(F.col("code").alias("_carrier"), F.col("airline_id").alias("_airline_id")))
    ap = side(airports.select(F.col("code").alias("_ap_code"), F.col("airport_id").alias("_ap_id")))
    dt = side(dates.select(F.col("full_date").alias("_date"), F.col("date_id").alias("_date_id")))
    o = ap.select(F.col("_ap_code").alias("_o_code"), F.col("_ap_id").alias("_o_id"))
    d = ap.select(F.col("_ap_code").alias("_d_code"), F.col("_ap_id").alias("_d_id"))
    f = flights.withColumns({
        "_date_key": flight_date(F.col("YEAR"), F.col("MONTH"), F.col("DAY_OF_MONTH")),
        "_o_key": F.col("ORIGIN_AIRPORT_ID").cast("string"),
        "_d_key": F.col("DEST_AIRPORT_ID").cast("string"),
    })
    j = (f.join(al, f["OP_UNIQUE_CARRIER"] == al["_carrier"], "left")
         .join(o, F.col("_o_key") == o["_o_code"], "left")
         .join(d, F.col("_d_key") == d["_d_code"], "left")
         .join(dt, F.col("_date_key") == dt["_date"], "left"))

    def zero(c: str) -> F.Column:
        return F.coalesce(truncate_int(F.col(c)), F.lit(0))

    return j.select(
        (F.monotonically_increasing_id() + 1).alias("flight_id"),
        F.coalesce(F.col("_airline_id"), F.lit(0)).cast("int").alias("airline_id"),
        F.coalesce(F.col("_o_id"), F.lit(0)).cast("int").alias("origin_airport_id"),
        F.coalesce(F.col("_d_id"), F.lit(0)).cast("int").alias("destination_airport_id"),
        F.coalesce(F.col("_date_id"), F.lit(0)).cast("int").alias("fecha_id"),
        zero("DEP_DELAY").alias("retraso_salida"),
        zero("ARR_DELAY").alias("retraso_llegada"),
        (F.coalesce(F.col("CANCELLED"), F.lit(0)) == 1).alias("cancelado"),
        (F.coalesce(F.col("DIVERTED"), F.lit(0)) == 1).alias("desviado"),
        zero("CARRIER_DELAY").alias("carrier_delay"),
        zero("WEATHER_DELAY").alias("weather_delay"),
        zero("NAS_DELAY").alias("NAS_delay"),
        zero("SECURITY_DELAY").alias("security_delay"),
        zero("LATE_AIRCRAFT_DELAY").alias("aircraft_delay"),
        *keep,
    )


def enriched_fact(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Fact rows with total delay, its band, Sunday-based week, quarter and recurring holiday id."""
    dt = bounded_broadcast(dates.select(F.col("date_id").alias("fecha_id"), "full_date"))
    j = fact.join(dt, "fecha_id", "left")
    total = (F.col("retraso_salida") + F.col("retraso_llegada")).cast("int")
    return j.select(
        "flight_id", "fecha_id", "full_date",
        total.alias("retraso_total"),
        delay_band(total).alias("categoria_de_retraso"),
        sunday_week(F.col("full_date")).alias("semana"),
        F.quarter("full_date").cast("int").alias("trimestre"),
        recurring_holiday_id(F.col("full_date")).alias("dia_festivo"),
    )


def constraint_violations(flights: DataFrame, codes: DataFrame) -> DataFrame:
    """Rules that loading these flights and this lookup into the star schema would break.

    One row per (rule, subject) with its offending row count: orphan carriers,
    codes with several descriptions, NULL descriptions, airports with several
    spellings, city names and descriptions over 100 characters.
    """
    cleaned = _cleaned_codes(codes)
    known = cleaned.select(F.col("code").alias("OP_UNIQUE_CARRIER")).distinct()
    orphan = (flights.groupBy("OP_UNIQUE_CARRIER").agg(F.count(F.lit(1)).alias("rows"))
              .join(bounded_broadcast(known), "OP_UNIQUE_CARRIER", "left_anti")
              .select(F.lit("orphan_carrier").alias("rule"), F.col("OP_UNIQUE_CARRIER").alias("subject"), "rows"))
    per_code = cleaned.groupBy("code").agg(
        F.count(F.lit(1)).alias("_rows"),
        (F.count_distinct("description") + F.max(F.col("description").isNull().cast("int"))).alias("_values"),
        F.count_if(F.col("description").isNull()).alias("_nulls"),
        F.count_if(F.length("_full_description") > DESCRIPTION_LENGTH).alias("_long"),
    )
    dup = per_code.where(F.col("_values") > 1).select(
        F.lit("duplicate_code").alias("rule"), F.col("code").alias("subject"), F.col("_rows").alias("rows"))
    nul = per_code.where(F.col("_nulls") > 0).select(
        F.lit("null_description").alias("rule"), F.col("code").alias("subject"), F.col("_nulls").alias("rows"))
    lng = per_code.where(F.col("_long") > 0).select(
        F.lit("long_description").alias("rule"), F.col("code").alias("subject"), F.col("_long").alias("rows"))
    ends = airport_ends(flights).select(
        F.col("airport_id").cast("string").alias("subject"), city_name(F.col("city_name")).alias("city_name"),
        "state_name")
    spell = ends.groupBy("subject", "city_name", "state_name").agg(F.count(F.lit(1)).alias("_ends"))
    per_airport = spell.groupBy("subject").agg(
        F.sum("_ends").alias("_ends"), F.count(F.lit(1)).alias("_pairs"),
        F.sum(F.when(F.length("city_name") > NAME_LENGTH, F.col("_ends")).otherwise(0)).alias("_long"))
    conflict = per_airport.where(F.col("_pairs") > 1).select(
        F.lit("airport_conflict").alias("rule"), "subject", F.col("_ends").alias("rows"))
    long_city = per_airport.where(F.col("_long") > 0).select(
        F.lit("long_city").alias("rule"), "subject", F.col("_long").alias("rows"))
    out = orphan
    for part in (dup, nul, lng, conflict, long_city):
        out = out.unionByName(part)
    return out.withColumn("rows", F.col("rows").cast("long"))


def build_dim_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airline dimension from the carrier lookup."""
    return dim_airline(airline_codes(spark, tables_dir))


def build_dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date dimension from the dates on which flights are recorded."""
    return dim_date(flight_records(spark, tables_dir))


def build_dim_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport dimension from both ends of every flight."""
    return dim_airport(flight_records(spark, tables_dir))


def build_fact_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight fact rows resolved against freshly built dimensions."""
    f = flight_records(spark, tables_dir)
    return fact_flights(f, dim_airline(airline_codes(spark, tables_dir)), dim_airport(f), dim_date(f))


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, uniqueness, length and NULL rules the raw data would break in the star schema."""
    return constraint_violations(flight_records(spark, tables_dir), airline_codes(spark, tables_dir))


# DuckDB statements of the dimensions and the constraint report.
_STRIP = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
_CODES_SQL = f"""
codes AS (
  SELECT left({_STRIP.format(c='Code')}, 10) AS code, left({_STRIP.format(c='Description')}, 100) AS description,
         {_STRIP.format(c='Description')} AS full_description
  FROM airline_codes WHERE {_STRIP.format(c='Code')} <> ''
)"""

BUILD_DIM_AIRLINE_SQL = f"""
WITH {_CODES_SQL}
SELECT CAST(row_number() OVER (ORDER BY code) AS INTEGER) AS airline_id, code, min(description) AS description
FROM codes GROUP BY code
"""

BUILD_DIM_DATE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY make_date(YEAR, MONTH, DAY_OF_MONTH)) AS INTEGER) AS date_id,
       CAST(YEAR AS INTEGER) AS year, CAST(MONTH AS INTEGER) AS month, CAST(DAY_OF_MONTH AS INTEGER) AS day_of_month,
       CAST(min(DAY_OF_WEEK) AS INTEGER) AS day_of_week, make_date(YEAR, MONTH, DAY_OF_MONTH) AS full_date
FROM flight_records GROUP BY YEAR, MONTH, DAY_OF_MONTH
"""

_ENDS_SQL = """
ends AS (
  SELECT ORIGIN_AIRPORT_ID AS id, split_part(ORIGIN_CITY_NAME, ',', 1) AS city_name, ORIGIN_STATE_NM AS state_name
  FROM flight_records
  UNION ALL SELECT DEST_AIRPORT_ID, split_part(DEST_CITY_NAME, ',', 1), DEST_STATE_NM FROM flight_records
)"""

BUILD_DIM_AIRPORT_SQL = f"""
WITH {_ENDS_SQL},
m AS (SELECT id, min((city_name, state_name)) AS p FROM ends GROUP BY id)
SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS airport_id, CAST(id AS VARCHAR) AS code,
       p[1] AS city_name, p[2] AS state_name
FROM m
"""

CHECK_CONSTRAINTS_SQL = f"""
WITH {_CODES_SQL}, {_ENDS_SQL},
per_code AS (
  SELECT code, count(*) AS n, count(DISTINCT description) + max(CAST(description IS NULL AS INTEGER)) AS vals,
         count_if(description IS NULL) AS nulls, count_if(length(full_description) > 100) AS long
  FROM codes GROUP BY code
),
spell AS (SELECT CAST(id AS VARCHAR) AS subject, city_name, state_name, count(*) AS n FROM ends GROUP BY ALL),
per_airport AS (
  SELECT subject, sum(n) AS n, count(*) AS pairs, sum(CASE WHEN length(city_name) > 100 THEN n ELSE 0 END) AS long
  FROM spell GROUP BY subject
)
SELECT 'orphan_carrier' AS rule, OP_UNIQUE_CARRIER AS subject, count(*) AS rows FROM flight_records
  WHERE OP_UNIQUE_CARRIER NOT IN (SELECT code FROM codes) GROUP BY 2
UNION ALL SELECT 'duplicate_code', code, n FROM per_code WHERE vals > 1
UNION ALL SELECT 'null_description', code, nulls FROM per_code WHERE nulls > 0
UNION ALL SELECT 'long_description', code, long FROM per_code WHERE long > 0
UNION ALL SELECT 'airport_conflict', subject, n FROM per_airport WHERE pairs > 1
UNION ALL SELECT 'long_city', subject, long FROM per_airport WHERE long > 0
"""


LOAD_WAREHOUSE_SQL = f"""
WITH {_CODES_SQL}
SELECT 'dim_airline' AS table_name, count(DISTINCT code) AS rows, 0 AS orphan_rows FROM codes
UNION ALL SELECT 'dim_date', count(*), 0 FROM (SELECT DISTINCT YEAR, MONTH, DAY_OF_MONTH FROM flight_records)
UNION ALL SELECT 'dim_airport', count(*), 0 FROM (
  SELECT ORIGIN_AIRPORT_ID FROM flight_records UNION SELECT DEST_AIRPORT_ID FROM flight_records)
UNION ALL SELECT 'fact_flights', count(*), count_if(OP_UNIQUE_CARRIER NOT IN (SELECT code FROM codes))
FROM flight_records
"""


class OrphanKeysError(RuntimeError):
    """Raised before any write when fact rows would reference a missing dimension member."""


# One row per stored part of a table.  A warehouse is what its newest release names,
# so readers see a load or an addition as a whole or not at all.
RELEASE = "table_name string, path string, rows long, orphan_rows long, last_id long"


def warehouse_for(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> str:
    """The warehouse that belongs to one source folder."""
    key = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{out_root or default_output_root(spark)}/warehouse/{key}"


def write_warehouse(spark: SparkSession, flights: DataFrame, codes: DataFrame, out_root: str,
                    allow_orphans: bool = False) -> tuple[dict[str, str], DataFrame]:
    """Builds and writes the star schema; returns table paths and a (table_name, rows, orphan_rows) summary.

    The dimensions are computed once (checkpointed).  The constraint report runs
    on every load and is stored beside the tables; it also counts the orphan
    keys, and without ``allow_orphans`` the load stops if there are any, before it
    writes a table.  Dimensions are written first and the fact is resolved against
    the written dimensions, so the ids in the fact always match the stored members.
    Each table is a new snapshot and the release that names them comes last, so a
    rerun replaces the warehouse and never appends twice.
    """
    airlines, airports, dates = (materialize(dim_airline(codes)), materialize(dim_airport(flights)),
                                 materialize(dim_date(flights)))
    report = materialize(constraint_violations(flights, codes))
    # Airports and dates come from the flights themselves, so only carriers can be orphans.
    broken = report.where(F.col("rule") == "orphan_carrier")
    orphan_rows = broken.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    if orphan_rows and not allow_orphans:
        detail = ", ".join(f"{r['subject']} ({r['rows']} rows)" for r in broken.orderBy(F.desc("rows")).limit(10).collect())
        raise OrphanKeysError(f"{orphan_rows} fact rows would reference a missing dimension member; "
                              f"carriers without a lookup entry: {detail}")
    write_snapshot(report, f"{out_root}/constraint_report")
    paths = {}
    for name, df in (("dim_airline", airlines), ("dim_date", dates), ("dim_airport", airports)):
        paths[name] = write_snapshot(df, f"{out_root}/{name}")
    stored = {n: spark.read.parquet(p) for n, p in paths.items()}
    fact = fact_flights(flights, stored["dim_airline"], stored["dim_airport"], stored["dim_date"], materialize=False)
    paths["fact_flights"] = write_snapshot(fact, f"{out_root}/fact_flights")
    rows = []
    for name, key in (("dim_airline", "airline_id"), ("dim_date", "date_id"), ("dim_airport", "airport_id"), ("fact_flights", "flight_id")):
        held, last = spark.read.parquet(paths[name]).agg(F.count(F.lit(1)), F.coalesce(F.max(key), F.lit(0))).first()
        rows.append((name, paths[name], held, orphan_rows if name == "fact_flights" else 0, last))
    release = spark.createDataFrame(rows, RELEASE)
    write_snapshot(release.coalesce(1), f"{out_root}/release")
    return paths, release.select("table_name", "rows", "orphan_rows")


def load_warehouse(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                   allow_orphans: bool = True) -> DataFrame:
    """Writes dim_airline, dim_date, dim_airport and fact_flights; returns rows and orphan rows per table."""
    _, summary = write_warehouse(spark, flight_records(spark, tables_dir), airline_codes(spark, tables_dir),
                                 warehouse_for(spark, tables_dir, out_root), allow_orphans=allow_orphans)
    return summary


def enrich_fact(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Writes the holiday dimension and the enriched fact as a new table; returns the enriched rows.

    The enriched fact is written to its own table, never over the fact it reads.
    """
    root = warehouse_for(spark, tables_dir, out_root)
    f = flight_records(spark, tables_dir)
    dates = materialize(dim_date(f))
    fact = fact_flights(f, dim_airline(airline_codes(spark, tables_dir)), dim_airport(f), dates)
    write_snapshot(recurring_holidays_frame(spark), f"{root}/dim_dias_festivos")
    path = write_snapshot(enriched_fact(fact, dates), f"{root}/fact_flights_enriched")
    return spark.read.parquet(path)


__all__ = [
    "OrphanKeysError", "build_dim_airline", "build_dim_airport", "build_dim_date", "build_fact_flights",
    "check_constraints", "constraint_violations", "dim_airline", "dim_airport", "dim_date", "enrich_fact",
    "enriched_fact", "fact_flights", "load_warehouse", "warehouse_for", "write_warehouse",
]
