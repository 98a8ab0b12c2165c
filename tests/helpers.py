"""Builders of small made-up inputs for tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.schemas import ACCOUNT_EXTRACT, CLIENT_EXTRACT, TOPIC_MESSAGE

BASE = dt.datetime(2026, 12, 1, 10, 0, 0)


def messages(spark: SparkSession, payloads, partition: int = 0) -> DataFrame:
    """Topic records from payloads (dicts become JSON, strings are taken verbatim).

    Each payload may be a (payload, seconds_after_base) pair; offsets follow list order.
    """
    rows = []
    for i, item in enumerate(payloads):
        payload, seconds = item if isinstance(item, tuple) else (item, i)
        text = payload if isinstance(payload, str) else json.dumps(payload, ensure_ascii=False)
        rows.append(("transactions", partition, i, BASE + dt.timedelta(seconds=seconds), None,
                     bytearray(text.encode("utf-8"))))
    return spark.createDataFrame(rows, TOPIC_MESSAGE)


def tx(tx_id, account_id=1, amount=10.0, status="completed", ts="2026-12-01T10:00:00.000001",
       tx_type="purchase", merchant="M") -> dict:
    return {"tx_id": tx_id, "account_id": account_id, "amount": amount, "tx_type": tx_type,
            "merchant": merchant, "status": status, "ts": ts}


def clients(spark: SparkSession, rows, day=dt.date(2026, 12, 15)) -> DataFrame:
    """Client extract rows: (client_id, full_name, city, segment, reg_date)."""
    return spark.createDataFrame([(day, *r) for r in rows], CLIENT_EXTRACT)


def accounts(spark: SparkSession, rows, day=dt.date(2026, 12, 15)) -> DataFrame:
    """Account extract rows: (account_id, client_id, acc_type, balance, open_date, status)."""
    return spark.createDataFrame([(day, *r) for r in rows], ACCOUNT_EXTRACT)


def sorted_rows(df: DataFrame, *order) -> list:
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def col_values(df: DataFrame, c: str) -> list:
    return [r[0] for r in df.select(F.col(c)).collect()]
