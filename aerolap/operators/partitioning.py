"""Partitioning helpers for CPU-heavy row-level work and for comparing whole rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

PARTITION_ROWS = 50_000
# Up to this many partitions, by default, Spark writes rows straight to them instead of sorting them in memory first.
DIRECT_PARTITIONS = 200
MOST_PARTITION_ROWS = 1_500_000


def gather(df: DataFrame, columns: Sequence[str], rows: int) -> DataFrame:
    """Brings rows that are equal in ``columns`` (NULLs equal) into the same partition.

    Grouping by the columns then needs no other shuffle.  Where nearly every row is
    a group of its own, this takes far less memory than grouping at once: that first
    groups each piece of the input, which saves nothing and keeps the whole piece in
    memory.  The number of partitions follows from ``rows``, about how many ``df``
    has, so that none outgrows the memory of a task.
    """
    partitions = max(1, min(rows // PARTITION_ROWS, DIRECT_PARTITIONS), rows // MOST_PARTITION_ROWS)
    return df.repartition(partitions, *columns)


def spread(df: DataFrame) -> DataFrame:
    """Spreads a frame over the cluster's cores when it arrives in fewer partitions.

    Parquet splits no finer than a row group, so a small table can arrive as
    one or two partitions and CPU-bound expressions (text parsing, time-zone
    conversion) would run in one or two tasks.  Inputs that already have at
    least as many partitions as cores, as any large input does, are left
    untouched, so this adds no shuffle at scale.  Call it on a scan, before any
    aggregate or join: counting the partitions of those would run them.
    """
    if df.isStreaming:
        return df  # micro-batches are partitioned by the source
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect) keep the source's split
        return df
    if partitions < cores:
        return df.repartition(cores)
    return df
