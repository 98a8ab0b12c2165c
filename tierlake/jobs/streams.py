"""Streaming jobs over the transaction topic, each run to the end of the backlog.

Every job streams ``tx_messages`` from the source folder with an
``availableNow`` trigger and a checkpoint, so rerunning it reads only new
messages, and returns the table its stream maintains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierlake.plans.lake import Lake
from tierlake.schemas import TX_EVENT
from tierlake.session import conform_session
from tierlake.sources.topic import table_message_stream
from tierlake.streaming import monitors
from tierlake.streaming.ingest import StreamTarget, ingest_messages, read_bronze
from tierlake.streaming.state import TransactionState


def _setup(spark: SparkSession, label: str) -> Lake:
    conform_session(spark)
    return Lake.fresh(spark, label)


def bronze_target(lake: Lake) -> StreamTarget:
    return StreamTarget(lake.path("bronze", "transactions"), lake.checkpoint("bronze_transactions"))


def ingest_tx_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every message of the topic and append it to bronze, then stop."""
    lake = _setup(spark, "bronze-stream")
    target = bronze_target(lake)
    ingest_messages(table_message_stream(spark, folder), target)
    return read_bronze(spark, target).select(*TX_EVENT.names)


def tx_silver_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Silver transactions kept current from the stream, merged per batch by tx_id."""
    lake = _setup(spark, "silver-stream")
    state = TransactionState(lake.table("silver", "transactions_state"))
    monitors.incremental_silver(table_message_stream(spark, folder), state,
                                lake.checkpoint("silver_transactions"))
    return state.silver()


def stream_dedupe_messages(spark: SparkSession, folder: str) -> DataFrame:
    """First delivery of every distinct payload on the stream."""
    lake = _setup(spark, "dedupe-stream")
    sink = lake.table("bronze", "tx_first_deliveries")
    monitors.dedupe_messages(table_message_stream(spark, folder), sink, lake.checkpoint("dedupe"))
    return monitors.first_deliveries(sink.read())


def stream_hourly_merchant_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid transactions and amounts per event hour and merchant."""
    lake = _setup(spark, "hourly-stream")
    sink = lake.table("gold", "hourly_merchant_counts")
    monitors.hourly_merchant_counts(table_message_stream(spark, folder),
                                    lake.table("silver", "hourly_counted"), sink,
                                    lake.checkpoint("hourly_merchant_counts"))
    return monitors.hourly_merchant_result(sink)


def stream_late_arrival_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, late messages and largest lag per arrival hour."""
    lake = _setup(spark, "late-stream")
    sink = lake.table("gold", "late_arrivals")
    monitors.late_arrival_monitor(table_message_stream(spark, folder), sink,
                                  lake.checkpoint("late_arrivals"))
    return sink.read()


def stream_daily_completed_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Daily completed totals kept current as transactions change status."""
    lake = _setup(spark, "daily-stream")
    state = TransactionState(lake.table("silver", "transactions_state"))
    totals = lake.table("gold", "daily_completed_totals")
    monitors.daily_completed_totals(table_message_stream(spark, folder), state, totals,
                                    lake.checkpoint("daily_completed_totals"))
    return monitors.daily_totals_result(totals)


def stream_account_spend_alerts(spark: SparkSession, folder: str,
                                limit: float = 50_000.00) -> DataFrame:
    """Accounts whose completed spend on one event day exceeds the limit."""
    lake = _setup(spark, "alerts-stream")
    state = TransactionState(lake.table("silver", "transactions_state"))
    totals = lake.table("gold", "account_day_spend")
    alerts = lake.table("gold", "spend_alerts")
    monitors.account_spend_alerts(table_message_stream(spark, folder), state, totals, alerts,
                                  lake.checkpoint("account_day_spend"), limit)
    return monitors.spend_alert_result(totals, limit)
