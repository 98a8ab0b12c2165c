"""Exchange jobs: extracts as CSV files and transactions as JSON messages, both round-tripped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierlake.jobs.inputs import silver_transactions
from tierlake.plans.lake import Lake
from tierlake.schemas import CLIENT_EXTRACT
from tierlake.session import conform_session
from tierlake.sources.extracts import client_extract, read_extract_csv, write_extract_csv
from tierlake.sources.messages import as_messages, decode_transactions, publish_messages


def export_extract_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write every client extract row as CSV with a header, then read the files back."""
    conform_session(spark)
    path = Lake.fresh(spark, "export").staging("client_extract_csv")
    write_extract_csv(client_extract(spark, folder), path)
    return read_extract_csv(spark, path, CLIENT_EXTRACT)


def tx_json_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Publish silver transactions as JSON messages, then parse them back without loss."""
    path = Lake.fresh(spark, "messages").staging("transactions_topic")
    publish_messages(as_messages(silver_transactions(spark, folder)), path)
    return decode_transactions(spark.read.parquet(path))
