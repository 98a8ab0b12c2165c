"""Silver inputs built from the source folder, shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.operators.clean import (DEFAULT_EXTRACT_DATE, clean_accounts, clean_clients,
                                      clean_transactions)
from tierlake.operators.skew import heavy_keys
from tierlake.session import conform_session
from tierlake.sources.extracts import account_extract, client_extract
from tierlake.sources.topic import read_messages

EXTRACT_DATES = [dt.date(2026, 12, 1), dt.date(2026, 12, 5), dt.date(2026, 12, 10),
                 dt.date(2026, 12, 15)]


def silver_clients(spark: SparkSession, folder: str, extract_date=DEFAULT_EXTRACT_DATE) -> DataFrame:
    conform_session(spark)
    return clean_clients(client_extract(spark, folder), extract_date)


def silver_accounts(spark: SparkSession, folder: str, extract_date=DEFAULT_EXTRACT_DATE) -> DataFrame:
    conform_session(spark)
    return clean_accounts(account_extract(spark, folder), extract_date)


def silver_transactions(spark: SparkSession, folder: str) -> DataFrame:
    conform_session(spark)
    return clean_transactions(read_messages(spark, folder, spread=True))


_HOT_ACCOUNTS: dict[tuple[str, str, float], list[int]] = {}


def hot_accounts(spark: SparkSession, folder: str, support: float = 0.01) -> list[int]:
    """Accounts carrying at least ``support`` of the topic's messages.

    Read from the record key (the account id as text), a cheap one-column
    scan, once per application and folder.  The answer only steers salting,
    never the results, so an answer from earlier in the application is safe.
    """
    cache_key = (spark.sparkContext.applicationId, folder, support)
    if cache_key not in _HOT_ACCOUNTS:
        keys = read_messages(spark, folder).select(
            F.col("key").cast("string").try_cast("long").alias("account_id"))
        _HOT_ACCOUNTS[cache_key] = [int(k) for k in heavy_keys(keys, "account_id", support)]
    return _HOT_ACCOUNTS[cache_key]
