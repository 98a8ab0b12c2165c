"""Silver cleaning: required keys, typed values and one row per key.

Filtering always precedes de-duplication, so a valid row of a key beats an
invalid one.  The survivor of a key is chosen by a total order on the row's
values, never by arrival order, so it is the same under any partitioning.
De-duplication is an aggregate (``min``/``max`` of a struct) rather than a
window: the partial aggregate collapses exact copies before the shuffle, so a
key with very many copies never lands whole in one task.
"""

from __future__ import annotations

import uuid

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.functions.parsing import (decode_event, event_fields, event_time, strict_date,
                                        trim_spaces)
from tierlake.schemas import (BRONZE_TX, SILVER_ACCOUNT_COLUMNS, SILVER_CLIENT_COLUMNS,
                              SILVER_TX_COLUMNS, TX_EVENT)

DEFAULT_EXTRACT_DATE = dt.date(2026, 12, 15)


def _on_date(df: DataFrame, extract_date) -> DataFrame:
    if extract_date is None:
        return df
    return df.filter(F.col("extract_date") == F.lit(extract_date).cast("date"))


def keep_smallest(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row smallest by ``order`` (NULL first, text by UTF-8 bytes)."""
    best = F.min(F.struct(*order)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order])


def keep_latest(df: DataFrame, key: str, order: list[str], payload: list[str]) -> DataFrame:
    """One row per key: the row largest by ``order``, projected to ``payload``."""
    best = F.max(F.struct(*order, *payload)).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in payload])


def clean_clients(extract: DataFrame, extract_date=DEFAULT_EXTRACT_DATE) -> DataFrame:
    """Silver clients from one client extract.

    Rows without client_id are dropped; city loses leading and trailing
    spaces (two spaces become ""); reg_date becomes a date when it is a real
    date written yyyy-MM-dd, else NULL.  One row per client: the smallest by
    (full_name, city, segment, reg_date).
    """
    return _clean_clients(_on_date(extract, extract_date), ["client_id"])


def clean_clients_by_date(extracts: DataFrame) -> DataFrame:
    """The silver clients of every extract, each cleaned for itself, with its ``extract_date``."""
    return _clean_clients(extracts.filter(F.col("extract_date").isNotNull()), ["extract_date", "client_id"])


def _clean_clients(extract: DataFrame, keys: list[str]) -> DataFrame:
    rows = (extract.filter(F.col("client_id").isNotNull())
            .select(*keys, "full_name", trim_spaces("city").alias("city"), "segment",
                    strict_date("reg_date").alias("reg_date")))
    return keep_smallest(rows, keys, SILVER_CLIENT_COLUMNS[1:])


def clean_accounts(extract: DataFrame, extract_date=DEFAULT_EXTRACT_DATE) -> DataFrame:
    """Silver accounts from one account extract.

    Both ids must be present and the balance at least 0.  One row per
    account: the smallest by (client_id, acc_type, balance, open_date, status).
    """
    return _clean_accounts(_on_date(extract, extract_date), ["account_id"])


def clean_accounts_by_date(extracts: DataFrame) -> DataFrame:
    """The silver accounts of every extract, each cleaned for itself, with its ``extract_date``."""
    return _clean_accounts(extracts.filter(F.col("extract_date").isNotNull()), ["extract_date", "account_id"])


def _clean_accounts(extract: DataFrame, keys: list[str]) -> DataFrame:
    rows = extract.filter(F.col("account_id").isNotNull() & F.col("client_id").isNotNull()
                          & (F.col("balance") >= 0))
    return keep_smallest(rows, keys, SILVER_ACCOUNT_COLUMNS[1:])


def parse_messages(messages: DataFrame, *others: str) -> DataFrame:
    """Topic records with their payload parsed into the seven event fields.

    Keeps partition, offset, the arrival timestamp and, if named, ``value`` next to the fields.
    The payload is parsed once: the metrics node (a count of parsed
    messages) stops the optimizer from pushing later filters below the parse,
    which would re-parse the JSON once per filtered field.
    """
    event = decode_event("value").alias("_e")
    parsed = (messages.select("partition", "offset", "timestamp", "value", event)
              .observe(f"parsed_messages_{uuid.uuid4().hex[:8]}", F.count(F.lit(1)).alias("messages")))
    return parsed.select("partition", "offset", "timestamp", *others, *event_fields("_e"))


def bronze_transactions(messages: DataFrame) -> DataFrame:
    """One bronze row per message: the seven parsed fields (ts still text) and the
    record's partition, offset and arrival timestamp, which silver needs to pick
    each transaction's latest message."""
    return parse_messages(messages).select(*TX_EVENT.names, "partition", "offset", "timestamp")


def landed_transactions(messages: DataFrame) -> DataFrame:
    """Bronze rows with one more column, ``value``: the raw payload of messages that silver rejects."""
    return parse_messages(messages, "value").select(
        *BRONZE_TX.names, F.when(~is_valid(), F.col("value")).alias("value"))


def is_valid() -> Column:
    """Whether silver accepts a parsed message; never NULL."""
    return F.col("tx_id").isNotNull() & F.col("account_id").isNotNull() & F.coalesce(F.col("amount") > 0, F.lit(False))


def valid_transactions(parsed: DataFrame) -> DataFrame:
    """Parsed messages that silver accepts, with ts typed as a UTC timestamp."""
    return parsed.filter(is_valid()).withColumn("ts", event_time("ts"))


def latest_per_transaction(valid: DataFrame) -> DataFrame:
    """One row per tx_id: the latest message by (arrival timestamp, partition, offset)."""
    return keep_latest(valid, "tx_id", ["timestamp", "partition", "offset"],
                       SILVER_TX_COLUMNS[1:]).select(*SILVER_TX_COLUMNS)


def clean_bronze_transactions(bronze: DataFrame) -> DataFrame:
    """Silver transactions from bronze rows (parsed fields plus record metadata)."""
    return latest_per_transaction(valid_transactions(bronze))


def clean_transactions(messages: DataFrame) -> DataFrame:
    """Silver transactions from the topic.

    A message counts when tx_id and account_id are present and amount is
    above 0; ts becomes a UTC timestamp when well formed, else NULL.  Each
    tx_id keeps its latest valid message, so a status update replaces the
    pending row and a valid message beats a later invalid one.
    """
    return latest_per_transaction(valid_transactions(parse_messages(messages)))
