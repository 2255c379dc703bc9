"""Table sinks that replace outputs without deleting earlier files.

Every write goes to a new ``snapshot=<id>`` folder under the table's root and
only becomes visible once Spark's output committer has moved its files into
place, so a failed job leaves nothing readable behind.  Readers take the newest
snapshot, so a rerun replaces the table's contents and never appends twice.
Old snapshots stay until an operator removes them, as with any table format
that keeps history.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolap.session import warehouse_dir

SNAPSHOT_COLUMN = "snapshot"


def new_snapshot_id() -> str:
    """Sortable, unique id: UTC time to the microsecond plus a random suffix."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def default_output_root(spark: SparkSession) -> str:
    """Output root of the jobs: a folder in the session's warehouse."""
    return f"{warehouse_dir(spark)}/aerolap"


def write_snapshot(df: DataFrame, table_root: str, partition_by: Sequence[str] = ()) -> str:
    """Writes ``df`` as a new snapshot of the table at ``table_root``; returns its path."""
    path = f"{table_root.rstrip('/')}/{SNAPSHOT_COLUMN}={new_snapshot_id()}"
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def latest_snapshot_path(spark: SparkSession, table_root: str) -> str | None:
    """Path of the newest committed snapshot, or None when the table has none.

    Only the partition column is read, so this touches file listings and
    Parquet footers, never row data.
    """
    root = table_root.rstrip("/")
    try:
        listing = spark.read.format("parquet").load(root)
    except Exception as exc:  # a table that was never written
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    if SNAPSHOT_COLUMN not in listing.columns:
        return None
    latest = listing.select(F.col(SNAPSHOT_COLUMN).cast("string")).distinct().agg(F.max(SNAPSHOT_COLUMN)).first()[0]
    return None if latest is None else f"{root}/{SNAPSHOT_COLUMN}={latest}"


def read_current(spark: SparkSession, table_root: str, schema: T.StructType | None = None) -> DataFrame:
    """The newest snapshot of a table; an empty frame of ``schema`` if none exists."""
    path = latest_snapshot_path(spark, table_root)
    if path is None:
        if schema is None:
            raise FileNotFoundError(f"no snapshot under {table_root}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def publish(spark: SparkSession, name: str, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Points catalog table ``name`` at ``path`` (an external Parquet table) and returns it.

    Dropping an external table removes only its catalog entry, never files;
    a managed table of the same name is left alone and reported, since
    dropping it would delete its data.
    """
    if spark.catalog.tableExists(name):
        kind = spark.catalog.getTable(name).tableType
        if kind != "EXTERNAL":
            raise ValueError(f"{name} exists as a {kind.lower()} table; refusing to replace it")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    if schema is not None:
        spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
    else:
        spark.catalog.createTable(name, path=path, source="parquet")
    spark.catalog.refreshTable(name)
    return spark.table(name)
