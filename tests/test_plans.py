"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import pytest

from tierlake.jobs import gold, history, reports, silver
from tierlake.jobs.inputs import silver_accounts, silver_clients, silver_transactions
from tierlake.operators import marts
from tierlake.plans.colocated import store_colocated, transactions_with_accounts
from tierlake.session import new_run_folder


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [gold.enrich_completed_transactions, reports.client_360, reports.amount_outliers_per_account,
        reports.orphan_transactions, reports.revenue_by_segment_point_in_time,
        reports.tx_quality_report, history.scd2_replay_extracts, silver.table_preview]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation_and_no_cartesian_product(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def mart_plan(spark, folder, mart) -> str:
    """The plan of a mart as it is computed from silver, after it has run."""
    facts = gold.enriched_facts(spark, folder, marts.day_of())
    df = mart(facts)
    df.collect()
    return plan_of(df)


MARTS = {"revenue_by_segment": marts.revenue_by_segment, "daily_transactions": marts.daily_transactions,
         "top_clients": lambda facts: marts.top_clients_per_city(marts.client_revenue(facts))}


@pytest.mark.parametrize("name", MARTS)
def test_marts_run_without_python_or_cartesian_products(spark, sf0001, name):
    plan = mart_plan(spark, sf0001, MARTS[name])
    assert "FileScan parquet" in plan
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_top_n_limits_groups_before_the_shuffle(spark, sf0001):
    plan = mart_plan(spark, sf0001, MARTS["top_clients"])
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_transactions_stored_by_account_join_without_a_shuffle(spark, sf0001):
    transactions, accounts = silver_transactions(spark, sf0001), silver_accounts(spark, sf0001)
    store_colocated(transactions, accounts, new_run_folder(spark), "colocated_test", buckets=6)
    joined = transactions_with_accounts(spark, "colocated_test")
    want = transactions.join(accounts.withColumnRenamed("status", "account_status"), "account_id").select(joined.columns)
    assert joined.count() > 0 and joined.exceptAll(want).count() == want.exceptAll(joined).count() == 0
    joined.collect()
    plan = plan_of(joined)
    assert "SortMergeJoin" in plan and "Bucketed: true" in plan and "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan and "Exchange Round" not in plan


def test_extract_date_filter_reaches_the_scan(spark, sf0001):
    plan = plan_of(silver_clients(spark, sf0001))
    assert "PushedFilters: [IsNotNull(extract_date), EqualTo(extract_date" in plan


def test_marts_pre_aggregate_before_joining_accounts(spark, sf0001):
    facts = marts.enriched_facts(silver_transactions(spark, sf0001), silver_accounts(spark, sf0001),
                                 silver_clients(spark, sf0001))
    logical = facts._jdf.queryExecution().optimizedPlan().toString()
    join_at = logical.find("Join Inner")
    assert join_at >= 0 and "Aggregate [account_id" in logical[join_at:]


def test_running_revenue_window_reads_only_the_daily_mart(spark, sf0001):
    df = reports.running_daily_revenue(spark, sf0001)
    logical = df._jdf.queryExecution().optimizedPlan().toString()
    window_at = logical.find("Window [")
    assert window_at >= 0 and "Aggregate [dt" in logical[window_at:]
