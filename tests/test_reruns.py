"""Jobs that commit tables resume after a stop and change nothing when rerun."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tierlake.jobs import silver
from tierlake.operators.clean import clean_accounts
from tierlake.operators.upsert import upsert_latest
from tierlake.plans.history import replay_extracts
from tierlake.plans.lake import Lake
from tierlake.sources.extracts import account_extract, client_extract


def test_history_replay_resumes_after_a_stop(spark, sf001):
    extract = client_extract(spark, sf001)
    whole = replay_extracts(extract, Lake.fresh(spark, "replay-whole"))
    lake = Lake.fresh(spark, "replay-stopped")
    replay_extracts(extract.filter(F.col("extract_date") <= dt.date(2026, 12, 5)), lake)
    resumed = replay_extracts(extract, lake)
    assert [c.operation for c in resumed.commits()] == ["init", "merge", "merge", "merge"]
    assert_same_rows(resumed.read().collect(), whole.read().collect())
    again = replay_extracts(extract, lake)
    assert len(again.commits()) == 4


def test_silver_versions_list_every_rebuild(spark, sf001):
    rows = silver.silver_clients_versions(spark, sf001).collect()
    assert [r.version for r in rows] == [0, 1, 2, 3]
    assert {r.operation for r in rows} == {"overwrite"}
    counts = [client_extract(spark, sf001).filter(F.col("extract_date") == d)
              .filter("client_id IS NOT NULL").select("client_id").distinct().count()
              for d in (dt.date(2026, 12, 1), dt.date(2026, 12, 5), dt.date(2026, 12, 10),
                        dt.date(2026, 12, 15))]
    assert [r.row_count for r in rows] == counts
    assert [r.committed_at for r in rows] == sorted(r.committed_at for r in rows)


def test_reapplying_account_extracts_changes_nothing(spark, sf001):
    merged = silver.accounts_upsert_from_extracts(spark, sf001)
    extract = account_extract(spark, sf001)
    again = merged
    for day in (dt.date(2026, 12, 5), dt.date(2026, 12, 15), dt.date(2026, 12, 1)):
        source = clean_accounts(extract, day).withColumn("last_extract_date", F.lit(day).cast("date"))
        again = upsert_latest(again, source, "account_id", "last_extract_date")
    assert_same_rows(again.collect(), merged.collect())
