"""Joins of many rows with one row per key, where a few keys may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key with more than this fraction of all rows is spread over several tasks.
# At most its inverse of keys can be that frequent, so their list is small.
SHARE = 0.001


def look_up(rows: DataFrame, table: DataFrame, key: str, spread_by: Column, share: float = SHARE) -> DataFrame:
    """Inner join that adds the columns of ``table`` to ``rows`` by ``key``.

    ``table`` is stored, has one row per key, and counts in its column ``rows`` how
    many of the rows have the key.  The rows of a frequent key are dealt over tasks by the hash of
    ``spread_by``, and the key's row is copied to each of these tasks.
    """
    total = table.agg(F.sum("rows")).first()[0] or 0
    frequent = F.broadcast(table.where(F.col("rows") > total * share).select(
        key, F.ceil(F.col("rows") / (total * share)).cast("int").alias("_copies")))
    copies = F.coalesce("_copies", F.lit(1))
    dealt = rows.join(frequent, key, "left").withColumn("_copy", F.pmod(F.xxhash64(spread_by), copies).cast("int"))
    copied = table.drop("rows").join(frequent, key, "left").withColumn("_copy", F.explode(F.sequence(F.lit(0), copies - 1)))
    return dealt.drop("_copies").join(copied.drop("_copies"), [key, "_copy"]).drop("_copy")
