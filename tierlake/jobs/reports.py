"""Report jobs over silver data: analytics, quality and stand-in dirty data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tierlake.jobs.history import replayed_history
from tierlake.jobs.inputs import (hot_accounts, silver_accounts, silver_clients,
                                  silver_transactions)
from tierlake.operators import analytics, dirty, features, marts, oversight, quality
from tierlake.plans.lake import Lake
from tierlake.session import conform_session
from tierlake.sources.extracts import account_extract, client_extract
from tierlake.sources.topic import read_messages


def _silver(spark: SparkSession, folder: str):
    return (silver_transactions(spark, folder), silver_accounts(spark, folder),
            silver_clients(spark, folder))


def merchant_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Completed revenue and count per merchant and UTC day."""
    return analytics.merchant_daily_revenue(*_silver(spark, folder))


def account_daily_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Completed turnover per account and UTC day."""
    return analytics.account_daily_turnover(silver_transactions(spark, folder))


def running_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative completed revenue and seven-day moving average per day."""
    tx, acc, cli = _silver(spark, folder)
    daily = marts.daily_transactions(marts.enriched_facts(tx, acc, cli, marts.day_of("ts")))
    return analytics.running_daily_revenue(daily)


def tx_type_mix_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Completed revenue per segment, one column per transaction type."""
    return analytics.tx_type_mix_by_segment(*_silver(spark, folder))


def client_360(spark: SparkSession, folder: str) -> DataFrame:
    """One profile row per silver client."""
    tx, acc, cli = _silver(spark, folder)
    return analytics.client_360(cli, acc, tx)


def inactive_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Silver accounts without any completed transaction."""
    return analytics.inactive_accounts(silver_accounts(spark, folder), silver_transactions(spark, folder))


def hourly_tx_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction counts and amounts by UTC hour of day and status."""
    return analytics.hourly_tx_profile(silver_transactions(spark, folder))


def status_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Final status counts per event day."""
    return analytics.status_by_day(silver_transactions(spark, folder))


def amount_outliers_per_account(spark: SparkSession, folder: str) -> DataFrame:
    """Completed transactions far above their account's usual amount."""
    return analytics.amount_outliers_per_account(silver_transactions(spark, folder),
                                                 hot_accounts=hot_accounts(spark, folder))


def top_merchants_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """The three merchants with the highest completed revenue in each city."""
    return analytics.top_merchants_per_city(*_silver(spark, folder))


def top_accounts_by_activity(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty accounts with the most completed transactions."""
    return analytics.top_accounts_by_activity(silver_transactions(spark, folder))


def segment_city_revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Completed revenue by segment and city with subtotals and a grand total."""
    return analytics.segment_city_revenue_rollup(*_silver(spark, folder))


def orphan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Silver transactions that drop out of the gold join, with the reason."""
    tx, acc, cli = _silver(spark, folder)
    return analytics.orphan_transactions(tx, acc, cli, hot_accounts=hot_accounts(spark, folder))


def revenue_by_segment_point_in_time(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by the segment valid on each transaction's day, from the client history."""
    return analytics.revenue_by_segment_point_in_time(
        silver_transactions(spark, folder), silver_accounts(spark, folder),
        replayed_history(spark, folder))


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages with raw payloads, written to a quarantine table."""
    table = Lake.fresh(spark, "quarantine").table("bronze", "tx_quarantine")
    table.overwrite(quality.quarantine_messages(read_messages(spark, folder, spread=True)), operation="write")
    return table.read()


def tx_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Defect, redelivery, update and lateness counts of the topic."""
    return quality.tx_quality_report(read_messages(spark, folder, spread=True))


def extract_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Defect, copy and conflict counts per extract."""
    return quality.extract_quality_report(client_extract(spark, folder), account_extract(spark, folder))


def client_extract_diff(spark: SparkSession, folder: str, before=dt.date(2026, 12, 10),
                        after=dt.date(2026, 12, 15)) -> DataFrame:
    """Clients new, gone, changed or renamed between two extracts."""
    return quality.client_extract_diff(silver_clients(spark, folder, before),
                                       silver_clients(spark, folder, after))


def inject_defects(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in dirty account rows made from silver accounts."""
    return dirty.inject_defects(silver_accounts(spark, folder))


def replay_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in redeliveries: silver accounts with one key bucket repeated."""
    return dirty.replay_duplicates(silver_accounts(spark, folder))


def merchant_status_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Final status counts and failed share per merchant, to see where payments fail."""
    return analytics.merchant_status_mix(silver_transactions(spark, folder))


def account_extract_diff(spark: SparkSession, folder: str, before=dt.date(2026, 12, 10),
                         after=dt.date(2026, 12, 15)) -> DataFrame:
    """Accounts new, gone or changed between two account extracts."""
    return quality.account_extract_diff(silver_accounts(spark, folder, before),
                                        silver_accounts(spark, folder, after))


def partition_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, share, late arrivals and largest lag per topic partition."""
    return quality.partition_lag_report(read_messages(spark, folder, spread=True))


def client_churn_report(spark: SparkSession, folder: str) -> DataFrame:
    """Clients gone from one extract to the next, by segment and city."""
    conform_session(spark)
    return oversight.client_churn(client_extract(spark, folder))


def blocked_account_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts with transactions completed while they were blocked."""
    return oversight.blocked_account_activity(silver_transactions(spark, folder),
                                              account_extract(spark, folder))


def daily_revenue_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's completed revenue as known at the end of every later day."""
    conform_session(spark)
    return oversight.daily_revenue_as_known(read_messages(spark, folder, spread=True))


def pending_settlement_report(spark: SparkSession, folder: str) -> DataFrame:
    """Waits and outcomes of pending transactions per day."""
    conform_session(spark)
    return oversight.pending_settlements(read_messages(spark, folder, spread=True))


def topic_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Fields and value types in the topic's messages, and whether the schema expects them."""
    conform_session(spark)
    return oversight.message_fields(read_messages(spark, folder, spread=True))


def client_feature_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Every client of every extract with features as known that day, to learn which ones leave."""
    conform_session(spark)
    return features.client_feature_snapshots(client_extract(spark, folder), account_extract(spark, folder),
                                             read_messages(spark, folder, spread=True))
