"""Compaction of the delivery store: many small pieces become few, while readers see the same flights.

Every load adds its own folders, and re-delivered files leave rows that no reader
wants.  Compaction copies the rows that count into one new load and then enters it in
the ledger.  Readers follow the ledger's newest load of each file version, so they
switch to the new pieces at once; before that entry exists, a copy that was cut short
is invisible.  Replaced pieces stay on disk, unread, until an operator removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolap import schemas
from aerolap.operators.joins import bounded_broadcast
from aerolap.operators.stats import materialize
from aerolap.plans.deliveries import applied_versions, current_quarantine, read_ledger, stored_flights, version_counts
from aerolap.sources.delivered_files import classify_lines, rejected_lines
from aerolap.sources.sinks import default_output_root, new_snapshot_id
from aerolap.sources.tables import flight_lines

ROW_COLUMNS = ["file_name", "delivered_at", "line_no", *schemas.FLIGHT_COLUMNS]


def load_each_version(lines: DataFrame, store_root: str) -> None:
    """Fills an empty store with every file version in ``lines``, each as a load of its own in order of delivery.

    All loads are written by the same jobs, so their number costs no jobs.
    """
    order = Window.orderBy("delivered_at", "file_name")  # one row per file version
    versions = lines.select("file_name", "delivered_at").distinct().withColumn(
        "load", F.concat(F.lit(f"{new_snapshot_id()}-"), F.lpad(F.row_number().over(order).cast("string"), 9, "0")))
    versions = bounded_broadcast(versions)
    classified = classify_lines(lines)

    def write(rows: DataFrame, table: str, *partitions: str) -> None:
        loaded = rows.join(versions, ["file_name", "delivered_at"])
        loaded.write.mode("errorifexists").partitionBy("load", *partitions).parquet(f"{store_root}/{table}")

    write(classified.where(F.col("kind") == "valid").select(*ROW_COLUMNS), "flights", "YEAR")
    write(rejected_lines(classified), "quarantine")
    write(version_counts(classified), "ledger")


def compact(spark: SparkSession, store_root: str) -> bool:
    """Rewrites the store's current flights and rejected lines into few files; False if they lie in one load already."""
    current = materialize(applied_versions(spark, store_root))
    ledger = materialize(read_ledger(spark, store_root).join(current, ["file_name", "delivered_at", "load"], "left_semi"))
    if ledger.select("load").distinct().count() <= 1:
        return False
    load = new_snapshot_id()
    # Rebalancing gathers each year's rows and splits years that are too large for one file.
    rows = stored_flights(spark, store_root, current).select(*ROW_COLUMNS).hint("rebalance", "YEAR")
    rows.write.mode("errorifexists").partitionBy("YEAR").parquet(f"{store_root}/flights/load={load}")
    current_quarantine(spark, store_root).write.mode("errorifexists").parquet(f"{store_root}/quarantine/load={load}")
    ledger.drop("load").coalesce(1).write.mode("errorifexists").parquet(f"{store_root}/ledger/load={load}")
    return True


def _years(spark: SparkSession, store_root: str) -> DataFrame:
    """Flights, their arrival delay and the data files that hold them, per year as readers see the store now."""
    rows = stored_flights(spark, store_root, materialize(applied_versions(spark, store_root)), data_file=True)
    return materialize(rows.groupBy("YEAR", "data_file").agg(
        F.count(F.lit(1)).alias("flights"), F.sum(F.coalesce("ARR_DELAY", F.lit(0))).alias("total_arr_delay"))
        .groupBy("YEAR").agg(F.sum("flights").alias("flights"), F.sum("total_arr_delay").alias("total_arr_delay"),
                             F.count(F.lit(1)).alias("files")))


def compact_delivered_flights(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Loads every delivered file version on its own, compacts the store, and compares its files per year."""
    store = f"{out_root or default_output_root(spark)}/compacted/{new_snapshot_id()}"
    load_each_version(flight_lines(spark, tables_dir), store)
    before = _years(spark, store).select("YEAR", F.col("files").alias("files_before"))
    compact(spark, store)
    return _years(spark, store).join(before, "YEAR").select(
        "YEAR", "flights", "total_arr_delay", "files_before", F.col("files").alias("files_after"))
