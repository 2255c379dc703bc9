"""Delay quantiles of any period, from small summaries that are stored per day and airline.

A summary is a quantile sketch.  Sketches of days merge into those of months, and so
on, so a longer period costs no second look at the flights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolap import schemas
from aerolap.operators.stats import materialize
from aerolap.plans.reports import analysis
from aerolap.sources.sinks import default_output_root, new_snapshot_id

ACCURACY = 2000  # size of a sketch: ranks are off by about 0.2 %
QUANTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75, "q95": 0.95}


def store_summaries(flights: DataFrame, root: str) -> None:
    """Stores a summary of total_delay for each day (fecha) and airline of ``flights``; a day stored again is replaced."""
    days = flights.groupBy(F.col("fecha").alias("day"), "OP_UNIQUE_CARRIER").agg(
        F.count(F.lit(1)).alias("flights"), F.kll_sketch_agg_double("total_delay", ACCURACY).alias("sketch"))
    days.write.mode("errorifexists").parquet(f"{root}/load={new_snapshot_id()}")


def read_summaries(spark: SparkSession, root: str) -> DataFrame:
    """The summaries of each day's newest load."""
    stored = spark.read.parquet(root).withColumn("load", F.col("load").cast("string"))
    newest = stored.groupBy("day").agg(F.max("load").alias("load"))  # one row per day
    return stored.join(newest, ["day", "load"]).drop("load")


def _merged(summaries: DataFrame, period_start: Column, *keys: str) -> DataFrame:
    return materialize(summaries.groupBy(period_start.alias("period_start"), *keys).agg(
        F.sum("flights").alias("flights"), F.kll_merge_agg_double("sketch").alias("sketch")))


def period_quantiles(summaries: DataFrame, first_day: str) -> DataFrame:
    """Flights and delay quantiles per period and airline, and for all airlines together (NULL).

    Periods are days, months, quarters, years and, from ``first_day`` on, the whole
    time.  Each level is merged from the one below it.
    """
    days = summaries.withColumnRenamed("day", "period_start")
    whole = _merged(days, F.col("period_start")).withColumn("OP_UNIQUE_CARRIER", F.lit(None).cast("string"))
    level, out = days.unionByName(whole), None
    for period in ("day", "month", "quarter", "year", "all"):
        if period != "day":
            start = F.to_date(F.lit(first_day)) if period == "all" else F.trunc("period_start", period)
            level = _merged(level, start, "OP_UNIQUE_CARRIER")
        own = level.withColumn("period", F.lit(period))
        out = own if out is None else out.unionByName(own)
    found = F.kll_sketch_get_quantile_double("sketch", F.array(*[F.lit(q) for q in QUANTILES.values()]))
    return out.select("period", "period_start", "OP_UNIQUE_CARRIER", "flights", found.alias("found")).select(
        "period", "period_start", "OP_UNIQUE_CARRIER", "flights", *[F.col("found")[i].alias(name) for i, name in enumerate(QUANTILES)])


def delay_quantiles_by_period(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Stores daily summaries of the 2011-2021 analysis flights and takes all periods' quantiles from them."""
    root = f"{out_root or default_output_root(spark)}/delay_summaries/{new_snapshot_id()}"
    store_summaries(analysis(spark, tables_dir), root)
    return period_quantiles(read_summaries(spark, root), f"{schemas.FIRST_ANALYSIS_YEAR}-01-01")
