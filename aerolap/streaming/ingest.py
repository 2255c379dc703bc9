"""Structured Streaming ingestion of delivered file lines.

The stream reads line rows as they land and hands each micro-batch to the
same ledgered store as the batch ingestion (see ``aerolap.plans.deliveries``):

* the lines of every version are stored, however micro-batches split them, and
  readers choose each file's newest version;
* a micro-batch is committed by its ledger rows, written last, under the id of
  the streaming query and its batch number; a batch that is run again writes
  under a new attempt id and readers drop repeated lines by
  (file_name, delivered_at, line_no), so neither a restart nor a new checkpoint
  over an existing store loses lines or counts them twice;
* per-day counts are maintained incrementally: each batch recomputes only the
  dates it touched (new rows and rows of superseded versions) and appends
  them, and readers take each date's latest row.

Progress lives in the query's checkpoint under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolap import schemas
from aerolap.operators.joins import bounded_broadcast
from aerolap.plans.deliveries import (
    STORE_FLIGHT_SCHEMA, _read_or_empty, read_ledger, version_counts,
)
from aerolap.session import checkpoint_dir
from aerolap.sources.delivered_files import classify_lines, rejected_lines
from aerolap.sources.sinks import default_output_root

DAILY_SCHEMA = T.StructType([
    T.StructField("full_date", T.DateType()),
    T.StructField("flights", T.LongType()),
    T.StructField("cancelled", T.LongType()),
    T.StructField("mean_arr_delay", T.DoubleType()),
    T.StructField("seq", T.LongType()),
])


def read_line_stream(spark: SparkSession, source_glob: str, base_path: str,
                     files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of Parquet line files (file_name, delivered_at, line_no, line) as they land."""
    reader = spark.readStream.schema(schemas.FLIGHT_LINES_SCHEMA).option("basePath", base_path)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_glob)


def _current_triples(spark: SparkSession, store_root: str, pending: DataFrame | None = None,
                     complete_only: bool = False) -> DataFrame:
    """(file_name, delivered_at, load) of every committed load of each file's newest version.

    ``pending`` adds ledger rows of a load that is being written.  With
    ``complete_only`` only versions known to be complete count: lines arrive
    in delivered_at order, so a version is complete once a later delivery
    time has been committed; versions at the latest committed time may still
    be arriving, and their files keep showing the previous version.
    """
    ledger = read_ledger(spark, store_root).select("file_name", "delivered_at", "load")
    if pending is not None:
        ledger = ledger.unionByName(pending.select("file_name", "delivered_at", "load"))
    if complete_only:
        high_water = ledger.agg(F.max("delivered_at")).first()[0]
        if high_water is not None:
            ledger = ledger.where(F.col("delivered_at") < F.lit(high_water))
    newest = F.max("delivered_at").over(Window.partitionBy("file_name"))  # a few loads per file
    return (ledger.withColumn("_newest", newest).where(F.col("delivered_at") == F.col("_newest"))
            .select("file_name", "delivered_at", "load"))


def stream_current_flights(spark: SparkSession, store_root: str, years: list[int] | None = None,
                           pending: DataFrame | None = None, complete_only: bool = False,
                           dates: DataFrame | None = None) -> DataFrame:
    """Typed flights of each file's newest version, replayed lines counted once.

    ``years`` and ``dates`` (full_date) limit the rows that are read and shuffled.

    While a stream is running, ``complete_only=True`` shows each file's newest
    complete version, so a newer version replaces the older one only once it
    has fully arrived.  After the stream has drained every version is complete
    and the default view is the final result.
    """
    rows = _read_or_empty(spark, f"{store_root}/flights", STORE_FLIGHT_SCHEMA)
    if years is not None:
        rows = rows.where(F.col("YEAR").isin(years))  # partition pruning
    if dates is not None:
        rows = rows.join(dates, F.make_date("YEAR", "MONTH", "DAY_OF_MONTH") == dates["full_date"], "left_semi")
    current = bounded_broadcast(_current_triples(spark, store_root, pending, complete_only), materialize=pending is not None)
    rows = rows.join(current, ["file_name", "delivered_at", "load"], "left_semi")
    rows = rows.dropDuplicates(["file_name", "delivered_at", "line_no"])
    return rows.select("file_name", "line_no", *[F.col(f.name).cast(f.dataType)
                                                 for f in schemas.TYPED_FLIGHT_SCHEMA.fields])


def _daily_counts(flights: DataFrame) -> DataFrame:
    d = F.make_date("YEAR", "MONTH", "DAY_OF_MONTH")
    return flights.groupBy(d.alias("full_date")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("CANCELLED") == 1).alias("cancelled"),
        F.avg("ARR_DELAY").alias("mean_arr_delay"),
    )


def _load_prefix(spark: SparkSession, batch_id: int) -> str:
    """Names a batch by its streaming query too: batch numbers start again with a new checkpoint."""
    query = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "direct"
    return f"{query}-b{batch_id:012d}-"


def apply_stream_batch(batch: DataFrame, batch_id: int, store_root: str, daily: bool = False) -> None:
    """Applies one micro-batch of lines to the store; safe to call again for the same batch."""
    spark = batch.sparkSession
    prefix = _load_prefix(spark, batch_id)
    ledger = read_ledger(spark, store_root)
    if ledger.where(F.col("load").startswith(prefix)).limit(1).count():
        return  # already committed by an earlier attempt
    if batch.isEmpty():
        return
    load = prefix + uuid.uuid4().hex[:8]
    classified = classify_lines(batch).persist()
    classified.where(F.col("kind") == "valid").select(
        "file_name", "delivered_at", "line_no", *schemas.FLIGHT_COLUMNS
    ).write.mode("errorifexists").partitionBy("YEAR").parquet(f"{store_root}/flights/load={load}")
    rejected_lines(classified).write.mode("errorifexists").parquet(f"{store_root}/quarantine/load={load}")
    counts = version_counts(classified).persist()
    if daily:
        applied = ledger.groupBy("file_name").agg(F.max("delivered_at").alias("_applied_at"))
        offered = batch.groupBy("file_name").agg(F.max("delivered_at").alias("delivered_at"))
        superseded = offered.join(applied, "file_name").where(F.col("delivered_at") > F.col("_applied_at"))
        old_rows = _read_or_empty(spark, f"{store_root}/flights", STORE_FLIGHT_SCHEMA).join(
            bounded_broadcast(superseded.select("file_name", F.col("_applied_at").alias("delivered_at"))),
            ["file_name", "delivered_at"], "left_semi")
        touched = (classified.where(F.col("kind") == "valid").select("YEAR", "MONTH", "DAY_OF_MONTH")
                   .unionByName(old_rows.select("YEAR", "MONTH", "DAY_OF_MONTH")).distinct()
                   .select(F.make_date("YEAR", "MONTH", "DAY_OF_MONTH").alias("full_date"),
                           F.col("YEAR").cast("int").alias("YEAR")))
        touched = bounded_broadcast(touched)
        years = [r[0] for r in touched.select("YEAR").distinct().collect()]
        current = stream_current_flights(spark, store_root, years, counts.withColumn("load", F.lit(load)),
                                         dates=touched.select("full_date"))
        daily_rows = _daily_counts(current).join(touched.select("full_date"), "full_date", "right").select(
            "full_date", F.coalesce("flights", F.lit(0)).cast("long").alias("flights"),
            F.coalesce("cancelled", F.lit(0)).cast("long").alias("cancelled"), "mean_arr_delay",
            F.lit(time.time_ns()).cast("long").alias("seq"))
        daily_rows.write.mode("errorifexists").parquet(f"{store_root}/daily/attempt={load}")
    counts.write.mode("errorifexists").parquet(f"{store_root}/ledger/load={load}")  # commit
    counts.unpersist()
    classified.unpersist()


def read_daily_counts(spark: SparkSession, store_root: str) -> DataFrame:
    """Latest counts of every date with flights, from committed batches only."""
    rows = _read_or_empty(spark, f"{store_root}/daily", T.StructType(DAILY_SCHEMA.fields + [T.StructField("attempt", T.StringType())]))
    loads = bounded_broadcast(read_ledger(spark, store_root).select(F.col("load").alias("attempt")).distinct(),
                              materialize=False)
    rows = rows.join(loads, "attempt", "left_semi")
    w = Window.partitionBy("full_date").orderBy(F.desc("seq"))  # one row per batch that touched the date
    latest = rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return latest.where(F.col("flights") > 0).select("full_date", "flights", "cancelled", "mean_arr_delay")


def _stream_paths(spark: SparkSession, tables_dir: str, name: str, out_root: str | None) -> tuple[str, str]:
    """Store and checkpoint of one stream; the checkpoint is keyed by the store so they never part."""
    key = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    store = f"{out_root or default_output_root(spark)}/streams/{name}/{key}"
    store_key = hashlib.sha1(store.encode()).hexdigest()[:12]
    return store, f"{checkpoint_dir(spark)}/aerolap/{name}/{key}-{store_key}"


def run_ingest_stream(spark: SparkSession, lines: DataFrame, store_root: str, checkpoint: str,
                      daily: bool = False) -> None:
    """Processes every available line into the store and stops (restartable from ``checkpoint``)."""
    query = (lines.writeStream
             .foreachBatch(lambda df, bid: apply_stream_batch(df, bid, store_root, daily))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def stream_ingest_flight_files(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Streams ``flight_lines`` into the store; returns the typed flights of each file's newest version."""
    store, ckpt = _stream_paths(spark, tables_dir, "ingest", out_root)
    lines = read_line_stream(spark, f"{tables_dir.rstrip('/')}/flight_lines*.parquet", tables_dir)
    run_ingest_stream(spark, lines, store, ckpt, daily=False)
    return stream_current_flights(spark, store)


def stream_daily_flight_counts(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Streams ``flight_lines`` and returns per-day flights, cancellations and mean arrival delay."""
    store, ckpt = _stream_paths(spark, tables_dir, "daily", out_root)
    lines = read_line_stream(spark, f"{tables_dir.rstrip('/')}/flight_lines*.parquet", tables_dir)
    run_ingest_stream(spark, lines, store, ckpt, daily=True)
    return read_daily_counts(spark, store)


def version_monitor(lines: DataFrame) -> DataFrame:
    """Streaming aggregate: lines, headers, empty, valid and rejected lines per file version."""
    return version_counts(classify_lines(lines))


def stream_rejected_line_counts(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Valid and rejected line counts per file version, kept by a stateful streaming aggregation."""
    store, ckpt = _stream_paths(spark, tables_dir, "monitor", out_root)
    lines = read_line_stream(spark, f"{tables_dir.rstrip('/')}/flight_lines*.parquet", tables_dir)

    def write(df: DataFrame, batch_id: int) -> None:
        df.withColumn("seq", F.lit(time.time_ns()).cast("long")).write.mode("append").parquet(
            f"{store}/updates/attempt={batch_id:012d}-{uuid.uuid4().hex[:8]}")

    query = (version_monitor(lines).writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    query.awaitTermination()
    schema = T.StructType([T.StructField("file_name", T.StringType()),
                           T.StructField("delivered_at", T.TimestampNTZType())]
                          + [T.StructField(c, T.LongType()) for c in ("lines", "headers", "empty", "valid", "rejected")]
                          + [T.StructField("seq", T.LongType())])
    rows = _read_or_empty(spark, f"{store}/updates", schema)
    w = Window.partitionBy("file_name", "delivered_at").orderBy(F.desc("seq"))
    return (rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select("file_name", "delivered_at", "lines", "headers", "empty", "valid", "rejected"))
