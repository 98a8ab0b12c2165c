"""Stream jobs give the batch answer whatever the split into portions, runs and batches."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck_over
from tierlake.jobs import sql_equivalents as q
from tierlake.plans.lake import Lake
from tierlake.sources.topic import message_file_stream, read_messages
from tierlake.streaming import monitors
from tierlake.streaming.batches import add_batch
from tierlake.streaming.state import TransactionState

CUTS = ["2026-12-05 00:00:00", "2026-12-10 00:00:00"]


def land_portions(spark, folder, topic):
    """Yield after landing each arrival-time portion of the topic into ``topic``."""
    m = read_messages(spark, folder)
    bounds = [None, *CUTS, None]
    for lo, hi in zip(bounds, bounds[1:]):
        part = m
        if lo:
            part = part.filter(F.col("timestamp") >= F.lit(lo).cast("timestamp"))
        if hi:
            part = part.filter(F.col("timestamp") < F.lit(hi).cast("timestamp"))
        part.repartition(2).write.mode("append").parquet(topic)
        yield


@pytest.fixture()
def lake(spark):
    return Lake.fresh(spark, f"stream-test-{uuid.uuid4().hex[:6]}")


def _stream(spark, topic):
    return message_file_stream(spark, topic, max_files_per_trigger=1)


def test_incremental_silver_equals_batch_cleaning(spark, sf0001, lake):
    topic = lake.staging("topic")
    state = TransactionState(lake.table("silver", "tx_state"), compact_every=3)
    for _ in land_portions(spark, sf0001, topic):
        monitors.incremental_silver(_stream(spark, topic), state, lake.checkpoint("silver"))
    assert_same_rows(state.silver().collect(),
                     duck_over(sf0001).execute(q.CLEAN_TRANSACTIONS_SQL).fetchall())


def test_daily_totals_and_alerts_follow_status_changes(spark, sf0001, lake):
    topic = lake.staging("topic")
    daily_state = TransactionState(lake.table("silver", "daily_state"))
    alert_state = TransactionState(lake.table("silver", "alert_state"))
    totals = lake.table("gold", "daily")
    spend, alerts = lake.table("gold", "spend"), lake.table("gold", "alerts")
    for _ in land_portions(spark, sf0001, topic):
        monitors.daily_completed_totals(_stream(spark, topic), daily_state, totals, lake.checkpoint("d"))
        monitors.account_spend_alerts(_stream(spark, topic), alert_state, spend, alerts,
                                      lake.checkpoint("a"), limit=5_000.0)
    duck = duck_over(sf0001)
    assert_same_rows(monitors.daily_totals_result(totals).collect(),
                     duck.execute(q.STREAM_DAILY_COMPLETED_TOTALS_SQL).fetchall())
    assert_same_rows(monitors.spend_alert_result(spend, 5_000.0).collect(),
                     duck.execute(q.STREAM_ACCOUNT_SPEND_ALERTS_SQL.replace("50000", "5000")).fetchall())
    alerted = {(r.account_id, r.dt) for r in alerts.read().collect()}
    assert {(r.account_id, r.dt) for r in monitors.spend_alert_result(spend, 5_000.0).collect()} <= alerted


def test_windows_dedupe_and_lateness_match_batch(spark, sf0001, lake):
    topic = lake.staging("topic")
    hourly, late, first = (lake.table("gold", "hourly"), lake.table("gold", "late"),
                           lake.table("bronze", "first"))
    for _ in land_portions(spark, sf0001, topic):
        monitors.hourly_merchant_counts(_stream(spark, topic), lake.table("silver", "counted"), hourly,
                                        lake.checkpoint("h"), compact_every=3)
        monitors.late_arrival_monitor(_stream(spark, topic), late, lake.checkpoint("l"))
        monitors.dedupe_messages(_stream(spark, topic), first, lake.checkpoint("f"), compact_every=3)
    duck = duck_over(sf0001)
    assert_same_rows(monitors.hourly_merchant_result(hourly).collect(),
                     duck.execute(q.STREAM_HOURLY_MERCHANT_COUNTS_SQL).fetchall())
    assert_same_rows(late.read().collect(), duck.execute(q.STREAM_LATE_ARRIVAL_MONITOR_SQL).fetchall())
    assert_same_rows(monitors.first_deliveries(first.read()).collect(),
                     duck.execute(q.STREAM_DEDUPE_MESSAGES_SQL).fetchall())


def test_replayed_batch_is_applied_once(spark, lake):
    table = lake.table("gold", "replay")
    deltas = spark.createDataFrame([("a", 1, 2)], "k string, n long, v long")
    assert add_batch(table, deltas, ["k"], ["n", "v"], batch_id=0)
    assert not add_batch(table, deltas, ["k"], ["n", "v"], batch_id=0)
    assert table.read().collect()[0]["v"] == 2
    assert os.path.basename(table.root) == "replay"


def test_updates_that_move_or_lose_the_event_time_count_once(spark, lake):
    # Made-up transactions: the second message of 1 has no readable time, that of 2 another day,
    # and that of 3 arrives a month late.
    def event(tx_id, ts, status="completed"):
        return (f'{{"tx_id": {tx_id}, "account_id": 7, "amount": 10.5, "tx_type": "purchase", '
                f'"merchant": "Shop", "status": "{status}", "ts": "{ts}"}}').encode()

    batches = [[event(1, "2026-12-01T10:00:00"), event(2, "2026-12-01T11:00:00")],
               [event(1, "x"), event(2, "2026-12-02T11:00:00"), event(4, "2027-01-05T09:00:00")],
               [event(3, "2026-12-01T10:30:00")]]
    topic, offset = lake.staging("topic"), 0
    state, totals = TransactionState(lake.table("silver", "s"), compact_every=2), lake.table("gold", "t")
    seen, hourly = lake.table("silver", "seen"), lake.table("gold", "hourly")
    for values in batches:
        rows = [("transactions", 0, offset + i, dt.datetime(2027, 1, 6, 0, offset + i), None, v)
                for i, v in enumerate(values)]
        offset += len(rows)
        spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, "
                                    "key binary, value binary").write.mode("append").parquet(topic)
        monitors.daily_completed_totals(_stream(spark, topic), state, totals, lake.checkpoint("d"))
        monitors.hourly_merchant_counts(_stream(spark, topic), seen, hourly, lake.checkpoint("h"))
    daily = {r["dt"]: (r["tx_count"], r["revenue"]) for r in monitors.daily_totals_result(totals).collect()}
    assert daily == {None: (1, 10.5), dt.date(2026, 12, 1): (1, 10.5), dt.date(2026, 12, 2): (1, 10.5),
                     dt.date(2027, 1, 5): (1, 10.5)}
    counts = {r["window_start"].strftime("%m-%d %H"): r["tx_count"]
              for r in monitors.hourly_merchant_result(hourly).collect()}
    assert sum(counts.values()) == 5 and max(counts.values()) == 2
