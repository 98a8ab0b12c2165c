"""Encoding rows as transaction messages, and publishing them to a topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.functions.parsing import event_time
from tierlake.schemas import SILVER_TX_COLUMNS, TX_EVENT

# Event times are written as ISO text with six fraction digits and no zone.
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def encode_transaction(ts: str = "ts") -> Column:
    """One JSON object per row with every event field; NULL written as JSON null."""
    fields = [F.col(c) for c in SILVER_TX_COLUMNS if c != ts]
    fields.append(F.date_format(F.col(ts), EVENT_TIME_FORMAT).alias(ts))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def as_messages(transactions: DataFrame, topic: str = "transactions") -> DataFrame:
    """Kafka-shaped records: key = account id as text, value = the JSON payload bytes."""
    return transactions.select(
        F.lit(topic).alias("topic"),
        F.col("account_id").cast("string").cast("binary").alias("key"),
        encode_transaction().cast("binary").alias("value"))


def publish_messages(messages: DataFrame, path: str, kafka_servers: str | None = None) -> None:
    """Write records to Kafka when brokers are given, else as Parquet records into a new folder."""
    if kafka_servers:
        (messages.select("topic", "key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", kafka_servers).save())
    else:
        messages.write.mode("errorifexists").parquet(path)


def decode_transactions(messages: DataFrame) -> DataFrame:
    """Parse published payloads back into typed transaction columns (plus ``value`` text)."""
    text = F.col("value").cast("string")
    parsed = messages.select(text.alias("value"), F.from_json(text, TX_EVENT).alias("_e"))
    return parsed.select("value", *[F.col(f"_e.{c}").alias(c) for c in SILVER_TX_COLUMNS if c != "ts"],
                         event_time(F.col("_e.ts")).alias("ts"))
