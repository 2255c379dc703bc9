"""How airlines' networks change: routes and airports kept, gained and lost between any two months."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolap.operators.cleaning import filter_operated
from aerolap.sources.tables import flight_records


def common_members(served: DataFrame) -> DataFrame:
    """Members that two months have in common, per kind and airline, for every pair of months that has some.

    ``served`` has one row per kind, airline and member, with the ``months`` that have
    it.  Every task adds up one small matrix of months by months for each kind and
    airline, so no task lists pairs of months member by member.
    """
    months = [r[0] for r in served.select(F.explode("months").alias("month")).distinct().orderBy("month").collect()]
    place, n = {m: i for i, m in enumerate(months)}, len(months)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both: dict[tuple, np.ndarray] = {}
        for batch in batches:
            rows = batch.to_pandas()
            for key, own in rows.groupby(["kind", "OP_UNIQUE_CARRIER"], dropna=False):
                has = np.zeros((len(own), n))
                at = np.repeat(np.arange(len(own)), own.months.str.len())
                has[at, [place[m] for served_in in own.months for m in served_in]] = 1
                both[key] = both.get(key, 0) + has.T @ has
        for (kind, carrier), counts in both.items():
            a, b = np.nonzero(np.triu(counts))
            yield pa.RecordBatch.from_pandas(pd.DataFrame({
                "kind": kind, "OP_UNIQUE_CARRIER": pd.Series([carrier if isinstance(carrier, str) else None] * len(a), dtype=object),
                "month_from": [months[i] for i in a], "month_to": [months[i] for i in b],
                "common": counts[a, b].astype(np.int64)}), schema=schema, preserve_index=False)

    schema = pa.schema([("kind", pa.string()), ("OP_UNIQUE_CARRIER", pa.string()), ("month_from", pa.date32()),
                        ("month_to", pa.date32()), ("common", pa.int64())])
    keys = ["kind", "OP_UNIQUE_CARRIER", "month_from", "month_to"]
    parts = served.select("kind", "OP_UNIQUE_CARRIER", "months").mapInArrow(
        add, "kind string, OP_UNIQUE_CARRIER string, month_from date, month_to date, common bigint")
    return parts.groupBy(*keys).agg(F.sum("common").alias("common"))


def network_changes(flights: DataFrame) -> DataFrame:
    """Routes and airports kept, new and lost per airline and pair of months, and for all airlines as one (NULL).

    A month pairs with every later one in which the airline flies.
    """
    month = F.make_date(F.col("YEAR").cast("int"), F.col("MONTH").cast("int"), F.lit(1))
    route, ends = F.struct("ORIGIN", "DEST"), (F.struct(F.col("ORIGIN"), F.lit("").alias("DEST")), F.struct(F.col("DEST").alias("ORIGIN"), F.lit("").alias("DEST")))
    flown = flights.select("OP_UNIQUE_CARRIER", "ORIGIN", "DEST", month.alias("month")).distinct()
    members = flown.select("OP_UNIQUE_CARRIER", "month", F.inline(F.array(
        *[F.struct(F.lit(kind).alias("kind"), member.alias("member")) for kind, member in (("routes", route), *(("airports", e) for e in ends))])))
    everyone = members.withColumn("OP_UNIQUE_CARRIER", F.lit(None).cast("string"))
    served = members.unionByName(everyone).groupBy("kind", "OP_UNIQUE_CARRIER", "member").agg(F.collect_set("month").alias("months"))
    common = common_members(served).groupBy("OP_UNIQUE_CARRIER", "month_from", "month_to").agg(
        *[F.sum(F.when(F.col("kind") == kind, F.col("common")).otherwise(0)).alias(kind) for kind in ("routes", "airports")])
    # A month's own row in the matrix holds the size of its network.
    sizes = common.where("month_from = month_to").select("OP_UNIQUE_CARRIER", F.col("month_from").alias("month"), "routes", "airports")
    a, b = (sizes.select(F.coalesce("OP_UNIQUE_CARRIER", F.lit("")).alias("key"), F.col("OP_UNIQUE_CARRIER").isNull().alias("whole"),
                         F.col("month").alias(f"month_{end}"), F.col("routes").alias(f"routes_{end}"),
                         F.col("airports").alias(f"airports_{end}")) for end in ("from", "to"))
    pairs = a.join(b, ["key", "whole"]).where("month_from < month_to")
    kept = common.select(F.coalesce("OP_UNIQUE_CARRIER", F.lit("")).alias("key"), F.col("OP_UNIQUE_CARRIER").isNull().alias("whole"),
                         "month_from", "month_to", F.col("routes").alias("routes_kept"), F.col("airports").alias("airports_kept"))
    joined = pairs.join(kept, ["key", "whole", "month_from", "month_to"], "left").na.fill(0, ["routes_kept", "airports_kept"])
    counts = [c for what in ("routes", "airports") for c in (
        F.col(f"{what}_kept"), (F.col(f"{what}_to") - F.col(f"{what}_kept")).alias(f"{what}_new"),
        (F.col(f"{what}_from") - F.col(f"{what}_kept")).alias(f"{what}_lost"))]
    return joined.select(F.when(~F.col("whole"), F.col("key")).alias("OP_UNIQUE_CARRIER"), "month_from", "month_to", *counts)


def route_network_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of every airline's network between any two months of 2011 to 2021, from flights that operated."""
    return network_changes(filter_operated(flight_records(spark, tables_dir)))


# DuckDB statement of the same table.
ROUTE_NETWORK_CHANGES_SQL = """
WITH f AS (
  SELECT DISTINCT OP_UNIQUE_CARRIER AS c, ORIGIN, DEST, make_date(YEAR, MONTH, 1) AS m FROM flight_records
  WHERE CANCELLED = 0 AND YEAR BETWEEN 2011 AND 2021
), g AS (SELECT *, FALSE AS whole FROM f UNION SELECT '', ORIGIN, DEST, m, TRUE FROM f),
s AS (
  SELECT c, whole, m, 'routes' AS kind, ORIGIN || '>' || DEST AS x FROM g
  UNION SELECT c, whole, m, 'airports', ORIGIN FROM g UNION SELECT c, whole, m, 'airports', DEST FROM g
), sizes AS (SELECT c, whole, m, count_if(kind = 'routes') AS routes, count_if(kind = 'airports') AS airports FROM s GROUP BY ALL),
kept AS (
  SELECT a.c, a.whole, a.m AS m1, b.m AS m2, count_if(a.kind = 'routes') AS routes, count_if(a.kind = 'airports') AS airports
  FROM s a JOIN s b ON a.c = b.c AND a.whole = b.whole AND a.kind = b.kind AND a.x = b.x AND a.m < b.m GROUP BY ALL
)
SELECT CASE WHEN NOT a.whole THEN a.c END AS OP_UNIQUE_CARRIER, a.m AS month_from, b.m AS month_to,
       coalesce(k.routes, 0) AS routes_kept, b.routes - coalesce(k.routes, 0) AS routes_new, a.routes - coalesce(k.routes, 0) AS routes_lost,
       coalesce(k.airports, 0) AS airports_kept, b.airports - coalesce(k.airports, 0) AS airports_new,
       a.airports - coalesce(k.airports, 0) AS airports_lost
FROM sizes a JOIN sizes b ON a.c = b.c AND a.whole = b.whole AND a.m < b.m
LEFT JOIN kept k ON k.c = a.c AND k.whole = a.whole AND k.m1 = a.m AND k.m2 = b.m
"""
