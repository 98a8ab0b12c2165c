"""Session helpers: time zone, adaptive execution and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Times in the sources carry no zone and mean UTC; days and hours are UTC days.
SESSION_TIME_ZONE = "UTC"


def build_session(app_name: str = "tierlake", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  hadoop_options: dict[str, str] | None = None) -> SparkSession:
    """Create or return a session configured for the pipeline.

    ``hadoop_options`` are file-system settings without the ``spark.hadoop.``
    prefix, for example ``{"fs.s3a.endpoint": ..., "fs.s3a.path.style.access": "true"}``
    to keep the lake's layers in an object store (``s3a://<layer>/<table>``).
    """
    builder = SparkSession.builder.appName(app_name)
    for key, value in (hadoop_options or {}).items():
        builder = builder.config(f"spark.hadoop.{key}", value)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", SESSION_TIME_ZONE)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    conform_session(spark)
    return spark


def conform_session(spark: SparkSession) -> SparkSession:
    """Pin the settings the pipeline's semantics depend on.

    Event times are parsed as UTC and calendar days are UTC days, so the
    session time zone must be UTC.  Adaptive execution (with skew-join
    splitting) is left on because the busiest account holds a large share of
    all transactions.
    """
    spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for lineage cuts and job output.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only a local-mode session without that setting gets a fresh
    folder of its own, because a machine-local folder is not visible to the
    executors of a real cluster.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors")
        folder = tempfile.mkdtemp(prefix="tierlake-")
        spark.sparkContext.setCheckpointDir(folder)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, label: str = "run") -> str:
    """A fresh, never reused folder under the shared folder for one job run."""
    return f"{shared_folder(spark)}/tierlake/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to the new folder ``path`` and read back, so that several readers compute it only once."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def table_path(folder: str, name: str) -> str:
    """Path of a source table stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")
