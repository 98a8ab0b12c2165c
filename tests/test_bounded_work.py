"""Inputs are computed once however many passes read them, and large batches are cut into more tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tests.helpers import messages, tx
from tierlake.functions.parsing import decode_event
from tierlake.plans.colocated import store_colocated
from tierlake.plans.lake import Lake
from tierlake.session import new_run_folder
from tierlake.sources.topic import message_file_stream
from tierlake.streaming import monitors


@pytest.fixture()
def counted(spark):
    """A function that passes a column on, and how many values it has been asked for."""
    calls = spark.sparkContext.accumulator(0)

    def same(value):
        calls.add(1)
        return value

    return F.udf(same, "long").asNondeterministic(), calls


def test_storing_by_account_computes_the_transactions_once(spark, counted):
    same, calls = counted
    transactions = spark.range(200).select(F.col("id").alias("tx_id"), same(F.col("id") % 150).alias("account_id"))
    accounts = spark.range(150).select(F.col("id").alias("account_id"), F.lit("open").alias("status"))
    store_colocated(transactions, accounts, new_run_folder(spark), "computed_once_test", buckets=2)
    assert calls.value == 200


def test_a_payload_is_read_once(spark, capsys):
    messages(spark, [tx(1)]).select(decode_event("value").alias("event")).explain()
    assert capsys.readouterr().out.count("from_json(") == 1


def test_dedupe_cuts_a_large_backlog_into_more_tasks(spark, monkeypatch):
    lake = Lake.fresh(spark, "backlog-test")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    messages(spark, [tx(i) for i in range(400)]).coalesce(1).write.parquet(lake.staging("topic"))
    monkeypatch.setattr(monitors, "TASK_BYTES", 2000)
    used, first_deliveries = [], monitors.first_deliveries

    def spied(rows):
        used.append(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        return first_deliveries(rows)

    monkeypatch.setattr(monitors, "first_deliveries", spied)
    sink = lake.table("bronze", "first")
    monitors.dedupe_messages(message_file_stream(spark, lake.staging("topic")), sink, lake.checkpoint("first"))
    assert sink.read().count() == 400
    assert used[0] > 20
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
