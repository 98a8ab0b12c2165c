"""Hand-built cases for the cleaning, history, mart and serving rules.

All names, ids and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import accounts, clients, messages, sorted_rows, tx
from tierlake.functions.money import money, to_cents_decimal
from tierlake.jobs import streams
from tierlake.operators import marts, scd2
from tierlake.operators.clean import (bronze_transactions, clean_accounts, clean_clients,
                                      clean_transactions)
from tierlake.operators.upsert import DuplicateKeyError, assert_unique
from tierlake.plans.fs import replace_folder
from tierlake.plans.lake import Lake
from tierlake.sources.topic import read_messages

AS_OF = dt.date(2026, 12, 5)


def test_bad_registration_date_keeps_client_with_null_dates(spark):
    c = clean_clients(clients(spark, [(1, "Ann", "X", "mass", "31-02-2026"),
                                      (2, "Bo", "X", "mass", "01.02.2026"),
                                      (3, "Cy", "X", "mass", "2026-02-03")]))
    got = dict(sorted_rows(c.select("client_id", "reg_date")))
    assert got == {1: None, 2: None, 3: dt.date(2026, 2, 3)}
    hist = scd2.scd2_init(c)
    assert dict(sorted_rows(hist.select("client_id", "valid_from")))[1] is None


def test_blank_city_becomes_empty_and_ranks_on_its_own(spark):
    c = clean_clients(clients(spark, [(1, "Ann", "  ", "mass", None), (2, "Bo", " X ", "mass", None),
                                      (3, "Cy", "\tX", "mass", None)]))
    assert dict(sorted_rows(c.select("client_id", "city"))) == {1: "", 2: "X", 3: "\tX"}
    rev = spark.createDataFrame([(1, "Ann", "", 5.0), (2, "Bo", "X", 7.0)],
                                "client_id long, full_name string, city string, revenue double")
    top = marts.top_clients_per_city(rev)
    assert sorted_rows(top.select("city", "rank_in_city"), "city") == [("", 1), ("X", 1)]


def test_zero_balance_passes_zero_amount_fails(spark):
    a = clean_accounts(accounts(spark, [(1, 1, "debit", 0.0, None, "active"),
                                        (2, 1, "debit", -0.01, None, "active"),
                                        (3, 1, "debit", None, None, "active")]))
    assert [r[0] for r in sorted_rows(a.select("account_id"))] == [1]
    t = clean_transactions(messages(spark, [tx(1, amount=0.0), tx(2, amount=0.01), tx(3, amount=-1.0)]))
    assert [r[0] for r in sorted_rows(t.select("tx_id"))] == [2]


def test_valid_message_beats_later_invalid_one(spark):
    t = clean_transactions(messages(spark, [tx(7, amount=5.0), tx(7, amount=-5.0)]))
    assert sorted_rows(t.select("tx_id", "amount")) == [(7, 5.0)]


def test_latest_message_wins_under_any_partitioning(spark):
    m = messages(spark, [(tx(9, status="pending"), 0), (tx(9, status="completed"), 60),
                         (tx(9, status="failed"), 30)])
    for parts in (1, 3, 7):
        t = clean_transactions(m.repartition(parts))
        assert sorted_rows(t.select("status")) == [("completed",)]


def test_event_time_forms(spark):
    t = clean_transactions(messages(spark, [
        tx(1, ts="2026-12-01T10:00:00.5"), tx(2, ts="2026-12-01 10:00:00"), tx(3, ts="x"),
        tx(4, ts=None), tx(5, ts="2026-12-01T10:00:00.1234567"), tx(6, ts="2026-02-31T10:00:00")]))
    got = dict(sorted_rows(t.select("tx_id", "ts")))
    assert got[1] == dt.datetime(2026, 12, 1, 10, 0, 0, 500000)
    assert got[2] == dt.datetime(2026, 12, 1, 10, 0, 0)
    assert got[3] is None and got[4] is None and got[5] is None and got[6] is None


def test_malformed_messages_land_in_bronze_not_silver(spark):
    # Made-up corrupt payloads.
    m = messages(spark, ['{oops', '{"tx_id": "x", "account_id": 3, "amount": 2.5}',
                         '{"tx_id": 4, "account_id": 3, "amount": "2,50"}', '[1, 2]'])
    bronze = bronze_transactions(m)
    assert bronze.count() == 4
    rows = sorted_rows(bronze.select("tx_id", "account_id", "amount"), "offset")
    assert rows[0] == (None, None, None) and rows[1] == (None, 3, 2.5)
    assert rows[2] == (4, 3, None) and rows[3] == (None, None, None)
    assert clean_transactions(m).count() == 0


def _gold_inputs(spark):
    cl = clean_clients(clients(spark, [(1, "Ann", "X", "mass", None), (2, "Bo", "Y", "private", None)]))
    ac = clean_accounts(accounts(spark, [(10, 1, "debit", 5.0, None, "blocked"),
                                         (11, 2, "debit", -3.0, None, "active")]))
    tr = clean_transactions(messages(spark, [
        tx(1, 10, 20.0, tx_type="refund"), tx(2, 11, 30.0), tx(3, 10, 1.0, status="Completed"),
        tx(4, 10, 2.5, ts="2026-12-03T09:00:00")]))
    return tr, ac, cl


def test_gold_keeps_refunds_on_blocked_accounts_and_drops_bad_accounts(spark):
    tr, ac, cl = _gold_inputs(spark)
    assert tr.count() == 4
    enriched = marts.enrich_transactions(tr, ac, cl)
    assert sorted(r[0] for r in enriched.select("tx_id").collect()) == [1, 4]
    seg = marts.revenue_by_segment(marts.enriched_facts(tr, ac, cl))
    assert sorted_rows(seg) == [("mass", 22.5, 2, 11.25)]


def test_days_without_transactions_have_no_row(spark):
    tr, ac, cl = _gold_inputs(spark)
    daily = marts.daily_transactions(marts.enriched_facts(tr, ac, cl, marts.day_of("ts")))
    assert [r.dt for r in daily.collect()] == [dt.date(2026, 12, 1), dt.date(2026, 12, 3)]


def test_ties_go_to_lowest_ids(spark):
    rev = spark.createDataFrame([(i, f"c{i}", "X", 100.0) for i in (6, 2, 5, 1, 4, 3)],
                                "client_id long, full_name string, city string, revenue double")
    top = marts.top_clients_per_city(rev)
    assert [r.client_id for r in top.orderBy("rank_in_city").collect()] == [1, 2, 3, 4, 5]


def test_mean_is_rounded_half_up_exactly(spark):
    facts = spark.createDataFrame([("s", 0.01), ("s", 0.02), ("t", 0.05), ("t", 0.0)],
                                  "segment string, amount double")
    out = marts.revenue_by_segment(marts.as_facts(facts))
    got = {r.segment: r.avg_amount for r in out.collect()}
    assert got == {"s": 0.02, "t": 0.03}


def test_hash_diff_values(spark):
    df = spark.createDataFrame([("Сочи", "private"), (None, "a"), ("a", None), (None, None), ("", "a")],
                               "city string, segment string")
    h = [r[0] for r in scd2.with_hash_diff(df).select("hash_diff").collect()]
    assert h[0] == "2086f345250772f19db6fbbc64bc5ed7"
    assert h[1] == h[2] and h[3] == "d41d8cd98f00b204e9800998ecf8427e" and h[4] != h[1]


def _history(spark):
    return scd2.scd2_init(clean_clients(clients(spark, [
        (1, "Ann", "X", "mass", "2020-01-01"), (2, "Bo", "Y", "mass", "2020-01-01")])))


def _snap(spark, rows):
    return scd2.with_hash_diff(clean_clients(clients(spark, rows)))


def test_name_change_alone_opens_no_version(spark):
    out = scd2.scd2_apply(_history(spark), _snap(spark, [(1, "Anna", "X", "mass", None)]), AS_OF)
    assert out.count() == 2 and out.filter("valid_to = date'5999-12-31'").count() == 2


def test_unseen_and_missing_keys_change_nothing_by_default(spark):
    h = _history(spark)
    out = scd2.scd2_apply(h, _snap(spark, [(1, "Ann", "X", "mass", None), (3, "Cy", "Z", "mass", None)]),
                          AS_OF)
    assert sorted_rows(out, "client_id") == sorted_rows(h, "client_id")
    with_new = scd2.scd2_apply(h, _snap(spark, [(3, "Cy", "Z", "mass", None)]), AS_OF, insert_new=True)
    assert with_new.count() == 3


def test_reapplying_a_snapshot_changes_nothing(spark, tmp_path):
    snap = _snap(spark, [(1, "Ann", "Q", "mass", None)])
    once = scd2.scd2_apply(_history(spark), snap, AS_OF)
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = scd2.scd2_apply(once, snap, AS_OF)
    assert sorted_rows(twice, "client_id", "valid_to") == sorted_rows(once, "client_id", "valid_to")
    assert twice.filter("client_id = 1 AND is_current").count() == 1
    assert twice.filter("client_id = 1").count() == 2


def test_two_changes_on_one_day_leave_an_empty_interval(spark):
    first = scd2.scd2_apply(_history(spark), _snap(spark, [(1, "Ann", "Q", "mass", None)]), AS_OF)
    first = spark.createDataFrame(first.collect(), first.schema)
    second = scd2.scd2_apply(first, _snap(spark, [(1, "Ann", "R", "mass", None)]), AS_OF)
    rows = second.filter("client_id = 1").orderBy("valid_to").collect()
    assert [(r.valid_from, r.valid_to, r.is_current) for r in rows][1] == (AS_OF, AS_OF, False)
    assert sum(r.is_current for r in rows) == 1
    # Two versions now end on the same day, which the integrity check reports.
    assert sorted_rows(scd2.scd2_integrity_violations(second)) == [(1, "overlap")]


def test_repeated_snapshot_key_is_rejected(spark):
    snap = _snap(spark, [(1, "Ann", "Q", "mass", None)]).unionByName(
        _snap(spark, [(1, "Ann", "R", "mass", None)]))
    with pytest.raises(DuplicateKeyError):
        assert_unique(snap, ["client_id"])


def test_rejected_snapshot_leaves_history_unchanged(spark):
    from tierlake.plans.history import apply_snapshot, init_history

    lake = Lake.fresh(spark, "history-reject")
    table = init_history(clients(spark, [(1, "Ann", "X", "mass", "2020-01-01")],
                                 dt.date(2026, 12, 1)), lake, dt.date(2026, 12, 1))
    before = table.latest().version
    snap = _snap(spark, [(1, "Ann", "Q", "mass", None)]).unionByName(
        _snap(spark, [(1, "Ann", "R", "mass", None)]))
    with pytest.raises(DuplicateKeyError):
        apply_snapshot(table, snap, AS_OF, insert_new=False)
    assert table.latest().version == before and table.read().count() == 1


def test_gold_uses_silver_city_not_history(spark):
    tr, ac, cl = _gold_inputs(spark)
    moved = scd2.scd2_apply(scd2.scd2_init(cl), _snap(spark, [(1, "Ann", "Moved", "mass", None)]), AS_OF)
    assert moved.filter("client_id = 1 AND is_current").first().city == "Moved"
    cities = {r.city for r in marts.enrich_transactions(tr, ac, cl).collect()}
    assert cities == {"X"}


def test_unconvertible_numbers_clear_only_their_field(spark):
    # Made-up payloads with a fraction and an out-of-range integer where a long is due.
    m = messages(spark, ['{"tx_id": 1.0, "account_id": 3, "amount": 2.5, "status": "completed"}',
                         '{"tx_id": 5, "account_id": 12345678901234567890, "amount": 4}',
                         '{}'])
    rows = sorted_rows(bronze_transactions(m).select("tx_id", "account_id", "amount", "status"), "offset")
    assert rows == [(None, 3, 2.5, "completed"), (5, None, 4.0, None), (None, None, None, None)]


def test_payloads_are_one_strict_json_object(spark):
    # Made-up payloads, each broken in one way; the first and the last are whole.
    good = '{"tx_id": 1, "account_id": 2, "amount": 3.5, "merchant": "M"}'
    broken = [good.replace('"', "'"), good + " x", good + good, good + " x }", f"{good},{good}", f"{good}],[{good}",
              good[:-1], good.replace("3.5", "NaN"), f"[{good}]", "null", "", None]
    got = bronze_transactions(messages(spark, [good, *broken, f" {good}\n"])).orderBy("offset") \
        .select("tx_id", "account_id", "amount", "merchant").collect()
    assert [tuple(r) for r in got] == [(1, 2, 3.5, "M"), *[(None,) * 4] * len(broken), (1, 2, 3.5, "M")]


def test_a_field_of_the_wrong_json_type_is_null_alone(spark):
    # Made-up payloads.
    payloads = ['{"tx_id": "1", "account_id": 2, "amount": "3", "merchant": 123, "status": "new"}',
                '{"tx_id": true, "account_id": 2, "amount": true, "merchant": {"a": "b"}, "status": "new"}',
                '{"tx_id": [1], "account_id": 2, "amount": null, "merchant": ["x"], "status": "new"}']
    got = bronze_transactions(messages(spark, payloads)).select(
        "tx_id", "account_id", "amount", "merchant", "status").collect()
    assert [tuple(r) for r in got] == [(None, 2, None, None, "new")] * 3


def test_a_mart_folder_is_replaced_whole(spark):
    path = Lake.fresh(spark, "folder").path("gold", "mart")
    replace_folder(spark.range(5), path)
    assert replace_folder(spark.range(2), path).count() == 2
    assert spark.read.parquet(path).count() == 2


def test_a_topic_in_part_files_streams_like_a_single_file(spark, sf0001):
    folder = Lake.fresh(spark, "topic").root
    read_messages(spark, sf0001).repartition(3).write.parquet(f"{folder}/tx_messages.parquet")
    assert streams.ingest_tx_stream(spark, folder).count() == streams.ingest_tx_stream(spark, sf0001).count() > 0


def test_very_large_amounts_have_a_total(spark):
    assert spark.sql("SELECT 1e17D AS amount").select(money(F.sum(to_cents_decimal("amount")))).first()[0] == 1e17
