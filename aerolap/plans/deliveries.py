"""Delivered monthly files: ingestion, quarantine, upserts and delivery lag.

Store layout (all under one root, written only by appending new folders):

* ``flights/load=<id>/YEAR=<y>/``  typed rows of valid lines, with file_name,
  delivered_at and line_no;
* ``quarantine/load=<id>/``        rejected lines with a reason;
* ``ledger/load=<id>/``            one row per file version applied by that load,
  with its line counts.  It is written last: a load is committed once its
  ledger folder exists.

Readers see committed loads only and, per file, only the newest applied
version, so a newer delivery replaces all rows of the older one atomically
from a reader's point of view.  A load interrupted before its ledger commit is
invisible and its versions are loaded again on restart, so each version is
applied exactly once.  Nothing is ever deleted.
"""

from __future__ import annotations

import hashlib
import io
import itertools
import re
import zipfile
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolap import schemas
from aerolap.operators.joins import bounded_broadcast
from aerolap.operators.stats import materialize
from aerolap.sources.delivered_files import (
    classify_lines, newest_version_lines, rejected_lines, typed_flights,
)
from aerolap.sources.sinks import default_output_root, new_snapshot_id
from aerolap.sources.tables import flight_lines

LEDGER_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("delivered_at", T.TimestampNTZType()),
    T.StructField("lines", T.LongType()),
    T.StructField("headers", T.LongType()),
    T.StructField("empty", T.LongType()),
    T.StructField("valid", T.LongType()),
    T.StructField("rejected", T.LongType()),
    T.StructField("load", T.StringType()),
])

STORE_FLIGHT_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("delivered_at", T.TimestampNTZType()),
     T.StructField("line_no", T.LongType())]
    + list(schemas.TYPED_FLIGHT_SCHEMA.fields) + [T.StructField("load", T.StringType())]
)


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except Exception as exc:  # nothing written there yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def read_ledger(spark: SparkSession, store_root: str) -> DataFrame:
    """Every committed (file_name, delivered_at) version with its line counts and load id."""
    return _read_or_empty(spark, f"{store_root}/ledger", LEDGER_SCHEMA)


def applied_versions(spark: SparkSession, store_root: str) -> DataFrame:
    """Newest committed version of each file and the newest load that holds it: (file_name, delivered_at, load)."""
    ledger = read_ledger(spark, store_root)
    w = Window.partitionBy("file_name").orderBy(F.desc("delivered_at"), F.desc("load"))  # a few versions per file
    return (ledger.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select("file_name", "delivered_at", "load"))


def stored_flights(spark: SparkSession, store_root: str, versions: DataFrame, data_file: bool = False) -> DataFrame:
    """Typed flights of the given (file_name, delivered_at, load), with the three and line_no.

    ``versions`` is a stored table.  Its loads prune the scan.  ``data_file`` adds the
    name of the stored file that holds each row.
    """
    rows = _read_or_empty(spark, f"{store_root}/flights", STORE_FLIGHT_SCHEMA)
    columns = ["data_file"] if data_file else []
    if data_file:
        rows = rows.withColumn("data_file", F.input_file_name())
    chosen = bounded_broadcast(versions, materialize=False)
    return rows.join(chosen, ["file_name", "delivered_at", "load"], "left_semi").select(
        "file_name", "delivered_at", "load", "line_no", *columns,
        *[F.col(f.name).cast(f.dataType) for f in schemas.TYPED_FLIGHT_SCHEMA.fields])


def current_flights(spark: SparkSession, store_root: str) -> DataFrame:
    """Typed flights of the newest committed version of each file, with file_name and line_no."""
    return stored_flights(spark, store_root, applied_versions(spark, store_root)).drop("delivered_at", "load")


def current_quarantine(spark: SparkSession, store_root: str) -> DataFrame:
    """Rejected lines of the newest committed version of each file."""
    rows = _read_or_empty(spark, f"{store_root}/quarantine", T.StructType([
        T.StructField("file_name", T.StringType()), T.StructField("delivered_at", T.TimestampNTZType()),
        T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()), T.StructField("load", T.StringType())]))
    current = bounded_broadcast(applied_versions(spark, store_root), materialize=False)
    return rows.join(current, ["file_name", "delivered_at", "load"], "left_semi").drop("load")


def version_counts(classified: DataFrame) -> DataFrame:
    """Per file version: lines, headers, empty, valid and rejected lines."""
    k = F.col("kind")
    return classified.groupBy("file_name", "delivered_at").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(k == "header").alias("headers"),
        F.count_if(k == "empty").alias("empty"),
        F.count_if(k == "valid").alias("valid"),
        F.count_if(k == "rejected").alias("rejected"),
    )


def apply_deliveries(lines: DataFrame, store_root: str) -> int:
    """Loads, for each file in ``lines``, its newest version if newer than the one applied.

    Older or already applied versions are ignored, so re-applying is a no-op.
    Returns the number of file versions loaded.
    """
    spark = lines.sparkSession
    offered = lines.groupBy("file_name").agg(F.max("delivered_at").alias("delivered_at"))
    applied = applied_versions(spark, store_root).select(
        "file_name", F.col("delivered_at").alias("_applied_at"))
    todo = (offered.join(applied, "file_name", "left")
            .where(F.col("_applied_at").isNull() | (F.col("delivered_at") > F.col("_applied_at")))
            .select("file_name", "delivered_at"))
    todo = bounded_broadcast(todo)
    n_versions = todo.count()
    if n_versions == 0:
        return 0
    load = new_snapshot_id()
    classified = classify_lines(lines.join(todo, ["file_name", "delivered_at"], "left_semi"))
    classified = classified.persist()
    flights = classified.where(F.col("kind") == "valid").select(
        "file_name", "delivered_at", "line_no", *schemas.FLIGHT_COLUMNS)
    flights.write.mode("errorifexists").partitionBy("YEAR").parquet(f"{store_root}/flights/load={load}")
    rejected_lines(classified).write.mode("errorifexists").parquet(f"{store_root}/quarantine/load={load}")
    version_counts(classified).write.mode("errorifexists").parquet(f"{store_root}/ledger/load={load}")
    classified.unpersist()
    return n_versions


def store_for(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> str:
    """The ingestion store that belongs to one source folder."""
    key = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{out_root or default_output_root(spark)}/deliveries/{key}"


def ingest_flight_files(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Loads new file versions from ``flight_lines`` and returns the current typed flights.

    Only the newest version of each file is loaded; valid lines become typed
    rows partitioned by YEAR and rejected lines go to the quarantine table.
    Running again after a stop loads only versions not yet committed.
    """
    store = store_for(spark, tables_dir, out_root)
    apply_deliveries(flight_lines(spark, tables_dir), store)
    return current_flights(spark, store)


def quarantine_flight_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the newest version of each file that cannot be parsed into a flight, with a reason."""
    return rejected_lines(classify_lines(newest_version_lines(flight_lines(spark, tables_dir))))


def merge_flight_deliveries(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Applies every delivered version in delivered_at order to an empty store; summarises each file.

    Versions are applied in rounds: round k loads the k-th delivery of every
    file, so the number of Spark jobs follows the most re-deliveries of any
    file, not the number of files.
    """
    lines = flight_lines(spark, tables_dir)
    store = f"{out_root or default_output_root(spark)}/merges/{new_snapshot_id()}"
    versions = lines.select("file_name", "delivered_at").distinct()
    ranked = versions.withColumn(
        "_k", F.dense_rank().over(Window.partitionBy("file_name").orderBy("delivered_at")))  # few per file
    ranked = bounded_broadcast(ranked)
    rounds = ranked.agg(F.max("_k")).first()[0] or 0
    for k in range(1, rounds + 1):
        batch = lines.join(ranked.where(F.col("_k") == k).drop("_k"), ["file_name", "delivered_at"], "left_semi")
        apply_deliveries(batch, store)
    ledger = read_ledger(spark, store)
    current = applied_versions(spark, store)
    counts = ranked.groupBy("file_name").agg(F.count(F.lit(1)).alias("versions"))
    return (current.join(ledger, ["file_name", "delivered_at", "load"])
            .join(counts, "file_name")
            .select("file_name", "delivered_at", F.col("versions").cast("long"),
                    F.col("valid").cast("long").alias("data_rows"),
                    F.col("rejected").cast("long").alias("rejected_rows")))


def delivery_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late each monthly file first arrived after its month ended, and how often it was re-delivered."""
    lines = flight_lines(spark, tables_dir)
    per_file = lines.groupBy("file_name").agg(
        F.min("delivered_at").alias("first_delivered_at"),
        F.max("delivered_at").alias("last_delivered_at"),
        F.count_distinct("delivered_at").alias("versions"),
    )
    y = F.regexp_extract("file_name", r"^ontime_(\d{4})_(\d{2})_", 1).try_cast("int")
    m = F.regexp_extract("file_name", r"^ontime_(\d{4})_(\d{2})_", 2).try_cast("int")
    data_month = F.make_date(y, m, F.lit(1))
    out = per_file.withColumn("data_month", data_month)
    lag = F.datediff(F.to_date("first_delivered_at"), F.add_months("data_month", 1)).cast("int")
    return out.select("file_name", "data_month", "first_delivered_at", "last_delivered_at",
                      F.col("versions").cast("long"), lag.alias("lag_days"), (lag > 90).alias("late"))


DELIVERY_LAG_REPORT_SQL = """
WITH f AS (
  SELECT file_name, min(delivered_at) AS first_delivered_at, max(delivered_at) AS last_delivered_at,
         count(DISTINCT delivered_at) AS versions FROM flight_lines GROUP BY file_name
), g AS (
  SELECT *, make_date(CAST(regexp_extract(file_name, '^ontime_(\\d{4})_(\\d{2})_', 1) AS INTEGER),
                      CAST(regexp_extract(file_name, '^ontime_(\\d{4})_(\\d{2})_', 2) AS INTEGER), 1) AS data_month
  FROM f
)
SELECT file_name, data_month, first_delivered_at, last_delivered_at, versions,
       CAST(date_diff('day', data_month + INTERVAL 1 MONTH, CAST(first_delivered_at AS DATE)) AS INTEGER) AS lag_days,
       date_diff('day', data_month + INTERVAL 1 MONTH, CAST(first_delivered_at AS DATE)) > 90 AS late
FROM g
"""


def corrections(lines: DataFrame) -> DataFrame:
    """What each re-delivered file version kept, corrected, removed and added against the one before it.

    Every flight counts as new in its own version and as old in the next one.
    Equal flights of both are kept; among the rest, those that differ in their
    arrival delay only are corrected; what then remains was removed or added.
    """
    by_time = Window.partitionBy("file_name").orderBy("delivered_at")  # a few versions per file
    versions = materialize(lines.select("file_name", "delivered_at").distinct().withColumns({
        "previous_delivered_at": F.lag("delivered_at").over(by_time), "_next": F.lead("delivered_at").over(by_time)}))
    flights = classify_lines(lines).where(F.col("kind") == "valid").join(
        bounded_broadcast(versions, materialize=False), ["file_name", "delivered_at"])

    def role(version: str, old: int) -> Column:
        return F.struct(F.col(version).alias("version"), F.lit(old).alias("old"), F.lit(1 - old).alias("new"))

    compared = F.filter(
        F.array(F.when(F.col("previous_delivered_at").isNotNull(), role("delivered_at", 0)),
                F.when(F.col("_next").isNotNull(), role("_next", 1))), lambda r: r.isNotNull())
    rows = flights.select("file_name", *schemas.FLIGHT_COLUMNS, F.inline(compared))
    delay, known = F.col("ARR_DELAY"), F.col("ARR_DELAY").isNotNull()
    equal = rows.groupBy("file_name", "version", *schemas.FLIGHT_COLUMNS).agg(
        F.sum("old").alias("old"), F.sum("new").alias("new")).withColumn("kept", F.least("old", "new"))
    others = [c for c in schemas.FLIGHT_COLUMNS if c != "ARR_DELAY"]
    sums = {"_before": delay * F.col("old"), "_after": delay * F.col("new"),
            "_n_before": F.when(known, F.col("old")), "_n_after": F.when(known, F.col("new"))}
    alike = equal.groupBy("file_name", "version", *others).agg(
        F.sum("kept").alias("kept"), F.sum(F.col("old") - F.col("kept")).alias("old"),
        F.sum(F.col("new") - F.col("kept")).alias("new"), *[F.sum(c).alias(name) for name, c in sums.items()])
    paired = F.least("old", "new")
    totals = alike.groupBy("file_name", F.col("version").alias("delivered_at")).agg(
        F.sum("kept").alias("kept"), F.sum(paired).alias("corrected"), F.sum(F.col("old") - paired).alias("removed"),
        F.sum(F.col("new") - paired).alias("added"),
        F.try_divide(F.sum("_before"), F.sum("_n_before")).alias("mean_arr_delay_before"),
        F.try_divide(F.sum("_after"), F.sum("_n_after")).alias("mean_arr_delay_after"))
    counts = ["kept", "corrected", "removed", "added"]
    return (versions.where(F.col("previous_delivered_at").isNotNull()).drop("_next")
            .join(totals, ["file_name", "delivered_at"], "left").na.fill(0, counts))


def delivery_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of re-delivered monthly files: one row per version that replaced another."""
    return corrections(flight_lines(spark, tables_dir))


def figures_history(lines: DataFrame) -> DataFrame:
    """Each month's flights, cancellations and mean arrival delay after every delivery that touched it.

    A version adds its rows when it arrives and takes them away when the next version
    of its file does, so a running sum over these changes gives what was known at any
    moment.  The lines are read once and added up per version and month before anything
    is ordered.
    """
    valid, delay = F.col("kind") == "valid", F.col("ARR_DELAY")
    counts = {"flights": F.lit(1), "cancelled": (F.col("CANCELLED") == 1).cast("int"), "_delay": delay, "_known": delay.isNotNull().cast("int")}
    month = F.when(valid, F.make_date("YEAR", "MONTH", F.lit(1)))
    months = classify_lines(lines).groupBy("file_name", "delivered_at", month.alias("flight_month")).agg(
        *[F.coalesce(F.sum(c.cast("long")), F.lit(0)).alias(name) for name, c in counts.items()])
    # A version without valid rows still replaces the one before it.
    versions = months.groupBy("file_name", "delivered_at").agg(
        F.collect_list(F.when(F.col("flight_month").isNotNull(), F.struct("flight_month", *counts))).alias("months"))
    replaced = F.lead("delivered_at").over(Window.partitionBy("file_name").orderBy("delivered_at"))  # a few versions per file
    steps = versions.withColumn("_replaced", replaced).select("delivered_at", "_replaced", F.inline("months")).select(
        "flight_month", *counts, F.inline(F.array(F.struct(F.col("delivered_at").alias("at"), F.lit(1).alias("sign")),
                                                  F.struct(F.col("_replaced").alias("at"), F.lit(-1).alias("sign")))))
    changes = steps.where(F.col("at").isNotNull()).groupBy("flight_month", F.col("at").alias("delivered_at")).agg(
        *[F.sum(F.col(c) * F.col("sign")).alias(c) for c in counts])
    by_time = Window.partitionBy("flight_month").orderBy("delivered_at")  # one row per delivery of the month
    known = changes.select("flight_month", "delivered_at", F.row_number().over(by_time).alias("revision"),
                           *[F.sum(c).over(by_time).alias(c) for c in counts])
    return known.select("flight_month", "delivered_at", "revision", "flights", "cancelled",
                        F.try_divide("_delay", "_known").alias("mean_arr_delay"))


def published_figures_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each month's figures changed as its files were delivered and corrected."""
    return figures_history(flight_lines(spark, tables_dir))


def _open_archives(paths: Iterable[str]) -> Iterator[tuple[str, zipfile.ZipFile]]:
    import pyarrow.fs as pafs

    for path in paths:
        fs, inner = pafs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", path))
        with fs.open_input_file(inner) as raw, zipfile.ZipFile(raw) as archive:
            yield path, archive


def _list_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(archive, member) of every CSV member, from the archives' indexes alone."""
    for batch in batches:
        for path, archive in _open_archives(batch["path"]):
            names = [name for name in archive.namelist() if name.lower().endswith(".csv")]
            yield pd.DataFrame({"archive": path, "member": names}, columns=["archive", "member"])


def _read_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(archive, member, line_no, line) of the given members, in blocks of lines."""
    for batch in batches:
        for wanted, (path, archive) in zip(batch["member"], _open_archives(batch["archive"])):
            with archive.open(wanted) as handle:
                lines = enumerate(io.TextIOWrapper(handle, encoding="utf-8", newline=""), start=1)
                while block := list(itertools.islice(lines, 50_000)):
                    yield pd.DataFrame({"archive": path, "member": wanted, "line_no": [n for n, _ in block],
                                        "line": [line.rstrip("\n") for _, line in block]})


def archive_lines(spark: SparkSession, archive_glob: str) -> DataFrame:
    """Lines (archive, member, line_no, line) of all CSV members of ZIP archives, one member per task.

    Only the paths of the archives are listed, never their bytes.  One task per archive
    reads its index, which stands at its end; then every member is unpacked by a
    task of its own, which seeks to its place.  A single archive of many months is thus
    read by as many tasks as it has members.
    """
    paths = spark.read.format("binaryFile").load(archive_glob).select("path")
    members = materialize(paths.repartitionByRange(max(1, paths.count()), "path").mapInPandas(
        _list_members, "archive string, member string"))
    alone = members.repartitionByRange(max(1, members.count()), "archive", "member")
    return alone.mapInPandas(_read_members, "archive string, member string, line_no long, line string")


def read_zipped_csv(spark: SparkSession, archive_glob: str) -> DataFrame:
    """Flights from CSV members inside ZIP archives, parsed and validated like delivered files."""
    lines = archive_lines(spark, archive_glob).select(
        F.concat_ws("!", "archive", "member").alias("file_name"),
        F.lit(None).cast("timestamp_ntz").alias("delivered_at"), "line_no", "line")
    return typed_flights(classify_lines(lines))
