"""Report shapes: grouped means, fixed label orders, top-k and head/tail."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def mean_by(df: DataFrame, keys: Sequence[str | Column], measure: str = "total_delay",
            count_name: str = "flights", mean_name: str = "mean_total_delay") -> DataFrame:
    """Row count and mean of ``measure`` per key; partial aggregation runs map-side."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name), F.avg(measure).alias(mean_name)
    )


def label_frame(spark: SparkSession, labels: Sequence, order_name: str, label_name: str,
                label_type: T.DataType = T.StringType()) -> DataFrame:
    """A small (ordinal, label) table giving a fixed report order."""
    schema = T.StructType([T.StructField(order_name, T.IntegerType(), False),
                           T.StructField(label_name, label_type)])
    return spark.createDataFrame(list(enumerate(labels, start=1)), schema)


def reindex(agg: DataFrame, key: str, labels: Sequence, order_name: str, label_name: str,
            fill: dict[str, object] | None = None,
            label_type: T.DataType = T.StringType()) -> DataFrame:
    """Puts an aggregate in a fixed label order, with an ordinal column.

    Every label gets a row (filled from ``fill`` when absent) and keys outside
    the label list are dropped.  The aggregate is first cut to the label set, so
    the broadcast side is bounded by the number of labels.
    """
    frame = label_frame(agg.sparkSession, labels, order_name, label_name, label_type)
    small = agg.where(F.col(key).isin(list(labels)))
    out = frame.join(F.broadcast(small), frame[label_name] == small[key], "left").drop(small[key])
    if fill:
        out = out.na.fill(fill)
    return out


def rank_by(df: DataFrame, measure: str, key: str, rank_name: str = "rank") -> DataFrame:
    """Ranks rows of an aggregate by ``measure`` descending (missing last), ties by key.

    Meant for aggregates with one row per group; the ranking window sees the
    whole aggregate, so it must be small (carriers, airports, months).
    """
    w = Window.orderBy(F.desc_nulls_last(measure), F.asc(key))
    return df.withColumn(rank_name, F.row_number().over(w).cast("int"))


def top_k_by_count(df: DataFrame, key: str, k: int = 10, count_name: str = "flights") -> DataFrame:
    """The ``k`` most frequent keys, ties broken by key ascending, with rank 1..k.

    Planned as a partial/final aggregate followed by TakeOrderedAndProject, so
    only ``k`` rows per partition ever reach the final sort.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    top = counts.orderBy(F.desc(count_name), F.asc(key)).limit(k)
    w = Window.orderBy(F.desc(count_name), F.asc(key))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def head_tail(df: DataFrame, order: Sequence[str], n: int = 10) -> DataFrame:
    """First and last ``n`` rows in an explicit order (ascending, NULLs first).

    Each end is a top-n (TakeOrderedAndProject), never a full sort.
    """
    asc = [F.col(c).asc_nulls_first() for c in order]
    desc = [F.col(c).desc_nulls_last() for c in order]
    head = df.orderBy(*asc).limit(n)
    tail = df.orderBy(*desc).limit(n)
    wh = Window.orderBy(*asc)
    wt = Window.orderBy(*desc)
    return (
        head.select(F.lit("head").alias("end"), F.row_number().over(wh).cast("int").alias("position"), *df.columns)
        .unionByName(
            tail.select(F.lit("tail").alias("end"), F.row_number().over(wt).cast("int").alias("position"), *df.columns)
        )
    )
