"""Table profiles, missing-value counts and data-quality shares, each in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolap.functions.clocks import valid_clock
from aerolap.operators.cleaning import clocks_valid


def is_missing(df: DataFrame, column: str) -> Column:
    """NULL, or NaN for floating-point columns."""
    c = F.col(column)
    if dict(df.dtypes)[column] in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, Spark SQL type, non-NULL count, rows and columns."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(df.columns)
    ]
    ncols = len(df.columns)
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"), F.lit(i + 1).cast("int").alias("position"),
            F.lit(f.dataType.simpleString().upper()).alias("data_type"),
            F.col(f"_nn{i}").cast("long").alias("non_null"), F.col("_rows").cast("long").alias("rows"),
            F.lit(ncols).cast("int").alias("columns"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column (NaN counts as missing) and their share of all rows."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(is_missing(df, c)).alias(f"_n{i}") for i, c in enumerate(df.columns)
    ]
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").cast("long").alias("nulls"),
                 F.try_divide(F.col(f"_n{i}"), F.col("_rows")).cast("double").alias("null_share"))
        for i, c in enumerate(df.columns)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def quality_report(df: DataFrame, clock_columns: Sequence[str]) -> DataFrame:
    """Quality shares as (metric, value) rows.

    * ``missing:<column>`` -- share of rows where the column is missing;
    * ``invalid_clock_values`` -- clock readings outside 1 to 2400 among the
      non-missing readings of ``clock_columns``;
    * ``consistent_rows`` -- rows whose clocks are each missing or valid;
    * ``duplicate_rows`` -- rows equal in every column to an earlier row.

    The first three come from one aggregation pass; duplicates need one
    shuffle keyed by every column.
    """
    rows = F.count(F.lit(1))
    aggs = [rows.alias("_rows")]
    aggs += [F.count_if(is_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(df.columns)]
    present = sum((F.count_if(~is_missing(df, c)) for c in clock_columns), F.lit(0))
    bad = sum((F.count_if(~is_missing(df, c) & ~valid_clock(F.col(c))) for c in clock_columns), F.lit(0))
    aggs += [present.alias("_present"), bad.alias("_bad"),
             F.count_if(clocks_valid(clock_columns)).alias("_consistent")]
    metrics = [
        F.struct(F.lit(f"missing:{c}").alias("metric"),
                 F.try_divide(F.col(f"_m{i}"), F.col("_rows")).cast("double").alias("value"))
        for i, c in enumerate(df.columns)
    ] + [
        F.struct(F.lit("invalid_clock_values").alias("metric"),
                 F.try_divide(F.col("_bad"), F.col("_present")).cast("double").alias("value")),
        F.struct(F.lit("consistent_rows").alias("metric"),
                 F.try_divide(F.col("_consistent"), F.col("_rows")).cast("double").alias("value")),
    ]
    shares = df.agg(*aggs).select(F.inline(F.array(*metrics)))
    dups = (
        df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
        .agg(F.try_divide(F.sum(F.col("_c") - 1), F.sum("_c")).cast("double").alias("value"))
        .select(F.lit("duplicate_rows").alias("metric"), "value")
    )
    return shares.unionByName(dups)
