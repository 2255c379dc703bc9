"""Where delays and cancellations break connections between two flights of an airline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolap.functions import flight_date
from aerolap.operators.cleaning import distinct_rows, filter_years
from aerolap.operators.joins import lookup_zones
from aerolap.operators.stats import materialize
from aerolap.operators.timezones import with_utc_flight_times
from aerolap.plans.flights import _utc_sql
from aerolap.sources.tables import airport_zones, flight_records

SHORTEST, LONGEST, STEP = 30, 240, 30  # minutes of transfer time: from, below, and per group


def broken_connections(flights: DataFrame) -> DataFrame:
    """Connections and missed ones per airline, airport and planned transfer time.

    ``flights`` have scheduled ``dep_utc`` and ``arr_utc`` beside the recorded columns.
    Every flight arrives at one airport and leaves another.  Arrivals meet departures
    of the same airline, airport and stretch of four hours, so a hub is spread over as
    many groups as there are stretches.  Flights alike in all that matters here are
    counted first and met once.
    """
    broken = F.col("CANCELLED") == 1
    minute = {c: F.timestamp_diff("MINUTE", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(c)) for c in ("dep_utc", "arr_utc")}

    def end(leaves: bool, airport: str, other: str, at: str, delay: str, lost: Column) -> Column:
        return F.struct(F.lit(leaves).alias("leaves"), F.col(airport).alias("airport"), F.col(other).alias("other"), minute[at].alias("at"),
                        F.coalesce(F.col(delay).cast("double"), F.lit(0.0)).alias("delay"), F.coalesce(lost, F.lit(False)).alias("lost"))

    ends = flights.select("OP_UNIQUE_CARRIER", F.inline(F.array(
        end(False, "DEST", "ORIGIN", "arr_utc", "ARR_DELAY", broken | (F.col("DIVERTED") == 1)),
        end(True, "ORIGIN", "DEST", "dep_utc", "DEP_DELAY", broken)))).where(F.col("at").isNotNull())
    ends = materialize(ends.groupBy(*ends.columns).agg(F.count(F.lit(1)).alias("n")))

    def stretch(minutes: int) -> Column:
        return F.floor((F.col("at") + minutes) / LONGEST)

    keys, rest = ["OP_UNIQUE_CARRIER", "airport", "stretch"], ["other", "at", "delay", "lost", "n"]
    inbound = ends.where(~F.col("leaves")).withColumn(
        "stretch", F.explode(F.array_distinct(F.array(stretch(SHORTEST), stretch(LONGEST - 1)))))
    onward = ends.where("leaves").withColumn("stretch", stretch(0))
    met = inbound.select(*keys, *[F.col(c).alias(f"in_{c}") for c in rest]).join(
        onward.select(*keys, *[F.col(c).alias(f"on_{c}") for c in rest]), keys)
    transfer = F.col("on_at") - F.col("in_at")
    late = transfer + F.col("on_delay") - F.col("in_delay") < SHORTEST
    pairs = F.col("in_n") * F.col("on_n")
    return (met.where((transfer >= SHORTEST) & (transfer < LONGEST) & (F.col("in_other") != F.col("on_other")))
            .groupBy("OP_UNIQUE_CARRIER", "airport", (F.floor(transfer / STEP) * STEP).cast("int").alias("transfer_from"))
            .agg(F.sum(pairs).alias("connections"),
                 F.sum(F.when(F.col("in_lost") | F.col("on_lost") | late, pairs).otherwise(0)).alias("missed"))
            .withColumn("missed_share", F.col("missed") / F.col("connections")))


def missed_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of connections that the flights of 2011-2021 would have missed, repeated rows counted once."""
    table = flight_records(spark, tables_dir)
    flights = lookup_zones(distinct_rows(filter_years(table), table), airport_zones(spark, tables_dir))
    flights = flights.withColumn("fecha", flight_date(F.col("YEAR"), F.col("MONTH"), F.col("DAY_OF_MONTH")))
    return broken_connections(with_utc_flight_times(flights, "CRS_DEP_TIME", "CRS_ARR_TIME"))


MISSED_CONNECTIONS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM flight_records WHERE YEAR BETWEEN 2011 AND 2021)
, f AS (SELECT make_date(YEAR, MONTH, DAY_OF_MONTH) AS fecha, r.*, o.zone AS origin_zone, d.zone AS dest_zone
        FROM r LEFT JOIN airport_zones o ON o.code = r.ORIGIN LEFT JOIN airport_zones d ON d.code = r.DEST)
, u AS (SELECT *, {_utc_sql('CRS_DEP_TIME', 'CRS_ARR_TIME', '')} FROM f)
, p AS (
  SELECT i.OP_UNIQUE_CARRIER, i.DEST AS airport, date_diff('minute', i.dep_utc + to_minutes(i.elapsed), n.dep_utc) AS transfer,
         i.CANCELLED = 1 OR i.DIVERTED = 1 OR n.CANCELLED = 1 AS lost, coalesce(n.DEP_DELAY, 0) - coalesce(i.ARR_DELAY, 0) AS gained
  FROM u i JOIN u n ON i.OP_UNIQUE_CARRIER = n.OP_UNIQUE_CARRIER AND i.DEST = n.ORIGIN AND i.ORIGIN <> n.DEST
   AND n.fecha BETWEEN i.fecha - 2 AND i.fecha + 3
)
SELECT OP_UNIQUE_CARRIER, airport, CAST(transfer // 30 * 30 AS INTEGER) AS transfer_from, count(*) AS connections,
       count_if(lost OR transfer + gained < 30) AS missed, count_if(lost OR transfer + gained < 30) / count(*) AS missed_share
FROM p WHERE transfer >= 30 AND transfer < 240 GROUP BY ALL
"""
