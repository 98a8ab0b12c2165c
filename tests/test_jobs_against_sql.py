"""Every deterministic job gives the same rows as its plain-SQL restatement.

Each job runs on Spark over the sample tables; the SQL runs on DuckDB over
the same files.  Ordered reports are compared in order.
"""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck_over
from tierlake.jobs import exchange, gold, history, reports, silver, streams
from tierlake.jobs import sql_equivalents as q

CASES = [
    (silver.clean_clients, q.CLEAN_CLIENTS_SQL, False),
    (silver.clean_accounts_job, q.CLEAN_ACCOUNTS_SQL, False),
    (silver.clean_transactions_job, q.CLEAN_TRANSACTIONS_SQL, False),
    (silver.table_preview, q.TABLE_PREVIEW_SQL, True),
    (gold.enrich_completed_transactions, q.ENRICH_COMPLETED_TRANSACTIONS_SQL, False),
    (gold.revenue_by_segment, q.REVENUE_BY_SEGMENT_SQL, True),
    (gold.client_revenue, q.CLIENT_REVENUE_SQL, False),
    (gold.top_clients_per_city, q.TOP_CLIENTS_PER_CITY_SQL, False),
    (gold.top_clients_kept_current, q.TOP_CLIENTS_PER_CITY_SQL, False),
    (gold.revenue_by_account_type, q.REVENUE_BY_ACCOUNT_TYPE_SQL, False),
    (gold.city_leaderboard, q.CITY_LEADERBOARD_SQL, True),
    (gold.daily_transactions, q.DAILY_TRANSACTIONS_SQL, True),
    (gold.gold_totals_check, q.GOLD_TOTALS_CHECK_SQL, False),
    (reports.merchant_daily_revenue, q.MERCHANT_DAILY_REVENUE_SQL, False),
    (reports.account_daily_turnover, q.ACCOUNT_DAILY_TURNOVER_SQL, False),
    (reports.running_daily_revenue, q.RUNNING_DAILY_REVENUE_SQL, True),
    (reports.tx_type_mix_by_segment, q.TX_TYPE_MIX_BY_SEGMENT_SQL, False),
    (reports.client_360, q.CLIENT_360_SQL, False),
    (reports.inactive_accounts, q.INACTIVE_ACCOUNTS_SQL, False),
    (reports.hourly_tx_profile, q.HOURLY_TX_PROFILE_SQL, False),
    (reports.status_by_day, q.STATUS_BY_DAY_SQL, False),
    (reports.amount_outliers_per_account, q.AMOUNT_OUTLIERS_PER_ACCOUNT_SQL, False),
    (reports.top_merchants_per_city, q.TOP_MERCHANTS_PER_CITY_SQL, False),
    (reports.top_accounts_by_activity, q.TOP_ACCOUNTS_BY_ACTIVITY_SQL, True),
    (reports.segment_city_revenue_rollup, q.SEGMENT_CITY_REVENUE_ROLLUP_SQL, False),
    (reports.orphan_transactions, q.ORPHAN_TRANSACTIONS_SQL, False),
    (reports.quarantine_bad_messages, q.QUARANTINE_BAD_MESSAGES_SQL, False),
    (reports.tx_quality_report, q.TX_QUALITY_REPORT_SQL, False),
    (reports.extract_quality_report, q.EXTRACT_QUALITY_REPORT_SQL, False),
    (reports.client_extract_diff, q.CLIENT_EXTRACT_DIFF_SQL, False),
    (reports.inject_defects, q.INJECT_DEFECTS_SQL, False),
    (reports.replay_duplicates, q.REPLAY_DUPLICATES_SQL, False),
    (reports.merchant_status_mix, q.MERCHANT_STATUS_MIX_SQL, False),
    (reports.account_extract_diff, q.ACCOUNT_EXTRACT_DIFF_SQL, False),
    (reports.partition_lag_report, q.PARTITION_LAG_REPORT_SQL, False),
    (reports.client_churn_report, q.CLIENT_CHURN_REPORT_SQL, False),
    (reports.blocked_account_activity, q.BLOCKED_ACCOUNT_ACTIVITY_SQL, False),
    (reports.daily_revenue_as_known, q.DAILY_REVENUE_AS_KNOWN_SQL, False),
    (reports.pending_settlement_report, q.PENDING_SETTLEMENT_REPORT_SQL, False),
    (reports.topic_schema_drift, q.TOPIC_SCHEMA_DRIFT_SQL, False),
    (reports.revenue_by_segment_point_in_time, q.REVENUE_BY_SEGMENT_POINT_IN_TIME_SQL, True),
    (history.scd2_hash_diff, q.SCD2_HASH_DIFF_SQL, False),
    (history.scd2_init, q.SCD2_INIT_SQL, False),
    (history.scd2_change_snapshot, q.SCD2_CHANGE_SNAPSHOT_SQL, False),
    (history.scd2_close, q.SCD2_CLOSE_SQL, False),
    (history.scd2_open, q.SCD2_OPEN_SQL, False),
    (history.scd2_apply, q.SCD2_APPLY_SQL, False),
    (history.scd2_apply_with_inserts, q.SCD2_APPLY_WITH_INSERTS_SQL, False),
    (history.scd2_replay_extracts, q.SCD2_REPLAY_EXTRACTS_SQL, False),
    (history.scd2_current, q.SCD2_CURRENT_SQL, False),
    (history.scd2_client_history, q.SCD2_CLIENT_HISTORY_SQL, True),
    (history.scd2_summary, q.SCD2_SUMMARY_SQL, False),
    (history.scd2_as_of_lookup, q.SCD2_AS_OF_LOOKUP_SQL, False),
    (history.scd2_integrity_check, q.SCD2_INTEGRITY_CHECK_SQL, False),
    (history.scd2_segment_transitions, q.SCD2_SEGMENT_TRANSITIONS_SQL, False),
    (history.scd2_late_extract, q.SCD2_LATE_EXTRACT_SQL, False),
    (reports.client_feature_snapshots, q.CLIENT_FEATURE_SNAPSHOTS_SQL, False),
    (silver.replay_repaired_messages, q.REPLAY_REPAIRED_MESSAGES_SQL, False),
    (silver.silver_time_travel, q.SILVER_TIME_TRAVEL_SQL, False),
    (silver.accounts_upsert_from_extracts, q.ACCOUNTS_UPSERT_FROM_EXTRACTS_SQL, False),
    (exchange.export_extract_csv, q.EXPORT_EXTRACT_CSV_SQL, False),
    (streams.ingest_tx_stream, q.INGEST_TX_STREAM_SQL, False),
    (streams.tx_silver_incremental_merge, q.TX_SILVER_INCREMENTAL_MERGE_SQL, False),
    (streams.stream_dedupe_messages, q.STREAM_DEDUPE_MESSAGES_SQL, False),
    (streams.stream_hourly_merchant_counts, q.STREAM_HOURLY_MERCHANT_COUNTS_SQL, False),
    (streams.stream_late_arrival_monitor, q.STREAM_LATE_ARRIVAL_MONITOR_SQL, False),
    (streams.stream_daily_completed_totals, q.STREAM_DAILY_COMPLETED_TOTALS_SQL, False),
    (streams.stream_account_spend_alerts, q.STREAM_ACCOUNT_SPEND_ALERTS_SQL, False),
    (gold.gold_marts_build, q.GOLD_MARTS_BUILD_SQL, False),
    (gold.publish_top_clients, q.PUBLISH_MART_SQL, False),
    (gold.serving_report, q.SERVING_REPORT_SQL, True),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=IDS)
def test_job_matches_sql(spark, sf001, job, sql, ordered):
    got = job(spark, sf001).collect()
    want = duck_over(sf001).execute(sql).fetchall()
    assert_same_rows(got, want, ordered)
