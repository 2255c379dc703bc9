"""Filters, projections, de-duplication and type cleaning of flight rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolap import schemas
from aerolap.functions.bands import total_delay
from aerolap.functions.clocks import nan_to_null, truncate_int, valid_clock
from aerolap.operators.partitioning import gather


def filter_years(df: DataFrame, first_year: int = schemas.FIRST_ANALYSIS_YEAR,
                 last_year: int = schemas.LAST_ANALYSIS_YEAR) -> DataFrame:
    """Rows of the analysis years; the predicate reaches the Parquet scan."""
    return df.where(F.col("YEAR").between(first_year, last_year))


def filter_operated(df: DataFrame, first_year: int | None = schemas.FIRST_ANALYSIS_YEAR,
                    last_year: int | None = schemas.LAST_ANALYSIS_YEAR) -> DataFrame:
    """Flights that operated (CANCELLED = 0), optionally of the analysis years; diverted ones stay."""
    out = df.where(F.col("CANCELLED") == 0)
    if first_year is not None and last_year is not None:
        out = filter_years(out, first_year, last_year)
    return out


def analysis_columns(df: DataFrame) -> DataFrame:
    """The 13 analysis columns, raw types."""
    return df.select(*schemas.ANALYSIS_COLUMNS)


def distinct_rows(df: DataFrame, table: DataFrame) -> DataFrame:
    """Rows of ``df`` with repeats removed (NULLs equal); ``df`` selects from the stored ``table``.

    The table is counted, which reads no rows of it, to give every task a bounded share.
    """
    return gather(df, df.columns, table.count()).distinct()


def analysis_flights(flights: DataFrame, first_year: int = schemas.FIRST_ANALYSIS_YEAR,
                     last_year: int = schemas.LAST_ANALYSIS_YEAR) -> DataFrame:
    """Operated flights of the analysis years in the 13 analysis columns, repeats removed.

    Rows equal in all 13 columns (NULLs equal) count once.  The shuffle is keyed
    by all 13 columns, so a busy airport or carrier never lands in one task.
    ``flights`` is a stored table.
    """
    return distinct_rows(analysis_columns(filter_operated(flights, first_year, last_year)), flights)


def with_total_delay(df: DataFrame, name: str = "total_delay") -> DataFrame:
    """Adds departure plus arrival delay, a missing part taken as 0."""
    return df.withColumn(name, total_delay(F.col("DEP_DELAY"), F.col("ARR_DELAY")))


def fill_missing(df: DataFrame, columns: Sequence[str], value: int = 0) -> DataFrame:
    """Replaces NULL (and NaN) in ``columns`` with ``value``."""
    return df.withColumns({
        c: F.coalesce(nan_to_null(F.col(c)) if dict(df.dtypes)[c] == "double" else F.col(c),
                      F.lit(value).cast(dict(df.dtypes)[c]))
        for c in columns
    })


def to_analysis_types(df: DataFrame) -> DataFrame:
    """The 13 analysis columns with the analysis table's declared types.

    Integer columns are truncated toward zero; the two delays stay DOUBLE.
    """
    cols = []
    for field in schemas.ANALYSIS_SCHEMA.fields:
        c = F.col(field.name)
        if field.dataType.typeName() == "integer":
            c = truncate_int(c)
        elif field.dataType.typeName() == "double":
            c = nan_to_null(c.cast("double"))
        cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def to_stable_types(df: DataFrame) -> DataFrame:
    """All 31 flight columns with stable types: text unchanged, everything else INT.

    Clock, delay and flag readings are truncated toward zero; NULL and NaN become NULL.
    """
    cols = []
    for field in schemas.TYPED_FLIGHT_SCHEMA.fields:
        c = F.col(field.name)
        c = c if field.name in schemas.STRING_COLUMNS else truncate_int(c)
        cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def clocks_valid(columns: Sequence[str] = schemas.CLOCK_COLUMNS) -> Column:
    """True when every clock is missing or within 1 to 2400."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.coalesce(valid_clock(F.col(c)), F.lit(True))
    return cond


def drop_invalid_clocks(df: DataFrame, columns: Sequence[str] = schemas.CLOCK_COLUMNS) -> DataFrame:
    """Keeps rows whose clocks are each missing or within 1 to 2400."""
    return df.where(clocks_valid(columns))


def bad_clock_columns(columns: Sequence[str] = schemas.CLOCK_COLUMNS) -> Column:
    """Comma-separated names of the clocks outside 1 to 2400, or NULL when none is."""
    names = [F.when(~valid_clock(F.col(c)), F.lit(c)) for c in columns]
    joined = F.concat_ws(",", *names)
    return F.when(joined != "", joined)


def invalid_clock_rows(df: DataFrame, columns: Sequence[str] = schemas.CLOCK_COLUMNS) -> DataFrame:
    """Rows with at least one clock outside 1 to 2400, naming the offending columns first."""
    return (
        df.select(bad_clock_columns(columns).alias("bad_columns"), *df.columns)
        .where(F.col("bad_columns").isNotNull())
    )


def dedupe_with_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per distinct combination of ``columns`` with its number of copies; ``df`` is a stored table."""
    return gather(df.select(*columns), columns, df.count()).groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenates frames by column name, keeping repeats."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def distinct_members(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct tuples of ``columns`` (NULLs equal), one shuffle keyed by them."""
    return df.select(*columns).distinct()
