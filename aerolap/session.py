"""Session helpers: settings the jobs rely on, and shared-storage locations."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job expects.  Timestamps are TIMESTAMP_NTZ throughout, so the
# session zone only matters for display; UTC keeps it out of the way.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "aerolap",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    On a cluster, leave ``master`` unset so spark-submit decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and staged tables.

    Jobs never invent a machine-local folder: without ``spark.checkpoint.dir``
    they refuse to run rather than write where other executors cannot read.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job state")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Points ``DataFrame.checkpoint`` at the session's shared checkpoint folder."""
    path = checkpoint_dir(spark)
    try:
        context = spark.sparkContext
    except Exception:  # Spark Connect reads spark.checkpoint.dir on the server
        return path
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(path)
    return path


def warehouse_dir(spark: SparkSession) -> str:
    """Where jobs write their output tables unless told otherwise."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
