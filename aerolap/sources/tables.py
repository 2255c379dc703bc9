"""Readers for the flight tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazy scan of ``<tables_dir>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def flight_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw flights: 31 columns, one row per flight leg, no key."""
    return read_table(spark, tables_dir, "flight_records")


def flight_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw CSV lines of delivered monthly files, one row per physical line."""
    return read_table(spark, tables_dir, "flight_lines")


def airline_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier lookup: Code and Description, with stray white space."""
    return read_table(spark, tables_dir, "airline_codes")


def airport_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IANA time zone per three-letter airport code."""
    return read_table(spark, tables_dir, "airport_zones")


def read_parquet_flights(spark: SparkSession, path: str) -> DataFrame:
    """Scan a Parquet flights folder (for example the year-partitioned copy)."""
    return spark.read.parquet(path)


def read_catalog(spark: SparkSession, table_or_query: str) -> DataFrame:
    """A catalog table by name, or the result of a SQL query (any text with a space)."""
    text = table_or_query.strip()
    return spark.sql(text) if " " in text else spark.table(text)
