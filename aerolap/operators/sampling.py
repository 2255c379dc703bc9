"""Exact, reproducible stratified sampling without replacement."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolap.operators.stats import materialize


def uniform_key(seed: int, columns: Sequence[str]) -> Column:
    """A uniform number in [0, 1) from a seeded 64-bit hash of the row's values.

    It depends only on the seed and the row, never on partitioning or order.
    """
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in columns])
    return F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53)


def stratified_sample(df: DataFrame, stratum: str, n: int, seed: int,
                      columns: Sequence[str] | None = None) -> DataFrame:
    """Exactly min(n, size) rows per stratum, each candidate with the same chance.

    Rows are ranked by a seeded hash within their stratum and the first ``n``
    kept.  Ranking a whole stratum would put it in one task, so each stratum is
    first cut to rows whose hash lies under a threshold that keeps about
    n + 10 sqrt(n) + 100 rows; where that falls short, the threshold rises step
    by step.  Equal rows share their hash, so they are ranked as one row with a
    count and spread out again afterwards: no task ever ranks many more than
    ``n`` rows, however large the input is and however often its rows repeat.
    """
    columns = list(columns or df.columns)
    keyed = df.withColumn("_u", uniform_key(seed, columns))
    sizes = {r[0]: r[1] for r in df.groupBy(stratum).count().collect() if r[0] is not None}
    margin = n + 10 * math.sqrt(n) + 100
    limits = {k: margin / m for k, m in sizes.items()}

    def cut(limit_by_stratum: dict) -> DataFrame:
        m = F.create_map(*[x for k, v in limit_by_stratum.items() for x in (F.lit(k), F.lit(float(v)))])
        return materialize(keyed.where(F.col("_u") < F.try_element_at(m, F.col(stratum)))
                           .groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("_copies")))

    if not limits:
        return df.limit(0)
    candidates = cut(limits)
    while True:
        kept = {r[0]: r[1] for r in candidates.groupBy(stratum).agg(F.sum("_copies")).collect()}
        short = [k for k, m in sizes.items() if kept.get(k, 0) < min(n, m)]
        if not short:
            break
        limits.update({k: limits[k] * 4 for k in short})
        candidates = candidates.where(~F.col(stratum).isin(short)).unionByName(cut({k: limits[k] for k in short}))
    w = (Window.partitionBy(stratum).orderBy(F.col("_u"), *[F.col(c).asc_nulls_first() for c in columns])
         .rowsBetween(Window.unboundedPreceding, -1))
    taken = F.least(F.col("_copies"), n - F.coalesce(F.sum("_copies").over(w), F.lit(0)))
    return (
        candidates.withColumn("_taken", taken.cast("int"))
        .where(F.col("_taken") > 0)
        .select(*df.columns, F.explode(F.sequence(F.lit(1), F.col("_taken"))).alias("_copy"))
        .drop("_copy")
    )
