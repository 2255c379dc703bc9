"""Table-building jobs: the analysis table, the Parquet copy and the yearly samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolap import schemas
from aerolap.operators.cleaning import (
    analysis_columns, fill_missing, filter_operated, to_analysis_types, to_stable_types,
)
from aerolap.operators.sampling import stratified_sample
from aerolap.sources.sinks import default_output_root, publish, write_snapshot
from aerolap.sources.tables import flight_records

SAMPLE_PER_YEAR = 250_000
SAMPLE_SEED = 20_110_101


def analysis_table(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Loads the 13-column analysis table (every row, declared types) and returns it.

    The table is registered in the catalog with its declared schema; a rerun
    writes a new snapshot and repoints the table, so rows never appear twice.
    """
    root = out_root or default_output_root(spark)
    rows = to_analysis_types(flight_records(spark, tables_dir))
    path = write_snapshot(rows, f"{root}/analysis_table")
    return publish(spark, "analysis_table", path, schemas.ANALYSIS_SCHEMA)


def _int_sql(c: str) -> str:
    return f"CAST(trunc({c}) AS INTEGER) AS {c}" if c in schemas.MEASURE_COLUMNS else f"CAST({c} AS INTEGER) AS {c}"


ANALYSIS_TABLE_SQL = "SELECT " + ", ".join(
    c if c in schemas.STRING_COLUMNS or c in ("DEP_DELAY", "ARR_DELAY") else _int_sql(c)
    for c in schemas.ANALYSIS_COLUMNS) + " FROM flight_records"


def convert_flights_to_parquet(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Copies the raw flights to a YEAR-partitioned Parquet table with stable INT types.

    Partitioning by year lets later jobs prune to the analysis years.  Rows
    are not shuffled by year (that would put a whole year in one task); each
    task writes the years it holds, sorted locally by Spark's partitioned
    writer.  The copy replaces the previous one by becoming the newest
    snapshot.
    """
    root = out_root or default_output_root(spark)
    typed = to_stable_types(flight_records(spark, tables_dir))
    path = write_snapshot(typed, f"{root}/flights_parquet", partition_by=["YEAR"])
    return spark.read.parquet(path).select(*schemas.FLIGHT_COLUMNS)


CONVERT_FLIGHTS_TO_PARQUET_SQL = "SELECT " + ", ".join(
    c if c in schemas.STRING_COLUMNS else _int_sql(c) for c in schemas.FLIGHT_COLUMNS) + " FROM flight_records"


def yearly_sample(spark: SparkSession, tables_dir: str, n: int = SAMPLE_PER_YEAR,
                  seed: int = SAMPLE_SEED) -> DataFrame:
    """Exactly min(n, candidates) operated flights per year 2011-2021, reproducible from the seed."""
    candidates = to_analysis_types(analysis_columns(filter_operated(flight_records(spark, tables_dir))))
    return stratified_sample(candidates, "YEAR", n, seed)


def clean_sample(spark: SparkSession, tables_dir: str, n: int = SAMPLE_PER_YEAR,
                 seed: int = SAMPLE_SEED) -> DataFrame:
    """The yearly sample with repeated rows removed and missing arrival clock and delay set to 0."""
    sample = yearly_sample(spark, tables_dir, n, seed).distinct()
    return fill_missing(sample, ["ARR_TIME", "ARR_DELAY"], 0).select(*schemas.ANALYSIS_COLUMNS)


def operated_analysis_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the yearly sample draws from, for checks of its laws."""
    return to_analysis_types(analysis_columns(filter_operated(flight_records(spark, tables_dir)))).withColumn(
        "YEAR", F.col("YEAR").cast("int"))
