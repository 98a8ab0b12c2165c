"""Small metadata files through Hadoop's FileSystem API (local, HDFS or object stores).

Table commit records are a few hundred bytes; reading and writing them from
the driver avoids running a Spark job per commit.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def replace_folder(df: DataFrame, path: str) -> DataFrame:
    """Make ``df`` the whole content of the plain Parquet folder ``path``, and read it back.

    The rows are written beside the folder and moved into place when complete.
    What the folder held before is kept under ``_superseded`` next to it, which
    readers of ``path`` don't see; the library deletes nothing.
    """
    spark = df.sparkSession
    finish_replacement(spark, path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    token = uuid.uuid4().hex[:12]
    written = f"{parent}/_writing/{name}-{token}"
    df.write.mode("errorifexists").parquet(written)
    if path_exists(spark, path):
        move(spark, path, f"{parent}/_superseded/{name}-{token}")
    move(spark, written, path)
    return spark.read.schema(df.schema).parquet(path)


def finish_replacement(spark: SparkSession, path: str) -> None:
    """Put the new folder in place if an earlier ``replace_folder`` stopped after moving the old one away."""
    parent, name = path.rstrip("/").rsplit("/", 1)
    fs, writing = _fs(spark, f"{parent}/_writing")
    if path_exists(spark, path) or not fs.exists(writing):
        return
    complete = [(status.getModificationTime(), status.getPath().toString()) for status in fs.listStatus(writing)
                if status.getPath().getName().rsplit("-", 1)[0] == name
                and path_exists(spark, f"{status.getPath().toString()}/_SUCCESS")]
    if complete:
        move(spark, max(complete)[1], path)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or folder, making the folder it goes into."""
    fs, target = _fs(spark, destination)
    fs.mkdirs(target.getParent())
    if not fs.rename(_fs(spark, source)[1], target):
        raise OSError(f"can't move {source} to {destination}")


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder`` (empty when it does not exist)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return [status.getPath().getName() for status in fs.listStatus(p)]


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create ``path`` with ``text``; fails when the file already exists."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
