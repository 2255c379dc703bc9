"""Flight and airline CSV files: readers that set malformed rows aside, and the conversion to Parquet.

Only empty fields are missing: tokens such as ``NA`` (a carrier code) stay
text.  Flight files are read line by line, so Spark splits a large file over
many tasks and an unbalanced quote never swallows the lines after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolap import schemas
from aerolap.operators.cleaning import to_stable_types
from aerolap.sources.delivered_files import classify_lines
from aerolap.sources.sinks import write_snapshot

AIRLINE_SCHEMA = T.StructType([T.StructField("Code", T.StringType()), T.StructField("Description", T.StringType())])

_OPTIONS = {"header": "true", "enforceSchema": "false", "quote": '"', "escape": '"', "nullValue": "",
            "emptyValue": "", "mode": "PERMISSIVE"}


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads CSV files with a header, quoted commas and an explicit schema; for text columns only.

    A field that does not fit a number column would become NULL: read flights with ``read_flights_csv``.
    """
    return spark.read.options(**_OPTIONS).schema(schema).csv(path)


def classified_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every physical line of flight CSV files with its file_name, kind, reason if rejected, and typed columns."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return classify_lines(lines.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line")))


def rejected_csv_lines(classified: DataFrame) -> DataFrame:
    """Lines that are no flight although they should be, with their file and the reason."""
    return classified.where(F.col("kind") == "rejected").select("file_name", "line", "reason")


def read_flights_csv(spark: SparkSession, path: str) -> DataFrame:
    """Flights of the well-formed lines, typed as the raw Parquet copy (BIGINT, DOUBLE, STRING)."""
    valid = classified_csv_lines(spark, path).where(F.col("kind") == "valid")
    return valid.select(*[F.col(f.name).cast(f.dataType) for f in schemas.RAW_FLIGHT_SCHEMA.fields])


def read_airlines_csv(spark: SparkSession, path: str) -> DataFrame:
    """The carrier lookup (Code, Description) from CSV."""
    return read_csv(spark, path, AIRLINE_SCHEMA)


def read_csv_columns(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Named flight columns of the well-formed lines."""
    return read_flights_csv(spark, path).select(*columns)


def load_flights_csv(spark: SparkSession, path: str, out_root: str) -> DataFrame:
    """Analysis columns of the flights in CSV files, with their file_name.

    A value is missing only where its field is empty.  Lines with a malformed
    field, a wrong number of fields or an impossible date go to the quarantine
    table ``csv_quarantine`` under ``out_root``.
    """
    classified = classified_csv_lines(spark, path)
    write_snapshot(rejected_csv_lines(classified), f"{out_root}/csv_quarantine")
    return classified.where(F.col("kind") == "valid").select(
        "file_name", *[F.col(f.name).cast(f.dataType) for f in schemas.ANALYSIS_SCHEMA.fields])


def csv_to_parquet(spark: SparkSession, src: str, table_root: str) -> str:
    """Converts flight CSV files to a YEAR-partitioned Parquet snapshot with stable INT types.

    Malformed lines go to a table of their own, ``<table_root>_quarantine``.
    """
    write_snapshot(rejected_csv_lines(classified_csv_lines(spark, src)), f"{table_root.rstrip('/')}_quarantine")
    return write_snapshot(to_stable_types(read_flights_csv(spark, src)), table_root, partition_by=["YEAR"])
