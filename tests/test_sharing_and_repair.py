"""Shared copies without identity, repaired messages and extracts that arrive late."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck_over
from tests.helpers import messages, tx
from tierlake.jobs import silver
from tierlake.jobs import sql_equivalents as q
from tierlake.operators import repair
from tierlake.operators.clean import parse_messages, valid_transactions
from tierlake.plans.history import apply_late_extract, history_table, replay_extracts
from tierlake.plans.lake import Lake
from tierlake.plans.sharing import keyed_digest
from tierlake.schemas import CLIENT_EXTRACT

SECRET = "made up for this test"  # no real credential


def test_shared_copies_join_as_the_originals_do(spark, sf0001):
    got = silver.pseudonymised_lake_copy(spark, sf0001, SECRET).collect()
    want = duck_over(sf0001).execute(q.SHARED_TRANSACTIONS_SQL).fetchall()
    assert_same_rows([(*r[:1], *r[3:]) for r in got], [r[:8] for r in want])
    ids = {r[0]: r[8:] for r in want}
    for kind in (0, 1):  # accounts, then clients
        pairs = {(ids[r.tx_id][kind], r[1 + kind]) for r in got}
        assert len({i for i, _ in pairs}) == len({key for _, key in pairs}) == len(pairs)


def test_keys_are_standard_digests(spark):
    row = spark.range(1).select(keyed_digest(F.lit("account:7"), SECRET), keyed_digest(F.lit(None), SECRET)).first()
    assert tuple(row) == (hmac.new(SECRET.encode(), b"account:7", hashlib.sha256).hexdigest(), None)
    with pytest.raises(ValueError):
        keyed_digest(F.lit("account:7"), "short")


def test_only_wrongly_written_ids_and_amounts_are_repaired(spark):
    # Deliberately corrupted payloads, made up for this test.
    payloads = [(tx("x12"), 0), (tx("13", amount="20,5"), 1), (tx("X14"), 2), (tx("x9999999999999999999"), 3),
                (tx(15, amount="1.234"), 4), (tx(16, amount="-3"), 5), (tx(17, amount="0"), 6), ('{"tx_id": "x18"', 7),
                (tx(19, status="failed"), 9), (tx("x19", status="completed"), 8), (tx("x13", amount="20,5"), 10)]
    sent = messages(spark, payloads)
    repaired = repair.repair_messages(sent)
    assert {(r.tx_id, r.amount) for r in valid_transactions(repaired).collect()} == {(12, 10.0), (13, 20.5), (19, 10.0)}
    before = repair.latest_with_arrival(valid_transactions(parse_messages(sent)))
    after = repair.merge_repaired(before, repaired)
    changed = repair.changed_transactions(before, after)
    assert {(r.tx_id, r.amount, r.status, r.change) for r in changed.collect()} == {
        (12, 10.0, "completed", "new"), (13, 20.5, "completed", "new")}
    assert repair.changed_transactions(after, repair.merge_repaired(after, repaired)).isEmpty()


def test_late_extracts_in_any_order_give_the_ordered_history(spark):
    days = [dt.date(2026, 12, day) for day in (1, 5, 10, 12, 15)]
    cities = {1: "AABBA", 2: "ABABA", 3: "-AABB", 4: "A-BB-", 5: "--A--", 6: "AAAAA"}
    rows = [(day, client, "N", city, "mass", "2020-01-01") for client, moves in cities.items()
            for day, city in zip(days, moves, strict=True) if city != "-"]
    extract = spark.createDataFrame(rows, CLIENT_EXTRACT)
    want = {tuple(r) for r in replay_extracts(extract, Lake.fresh(spark, "ordered")).read().collect()}
    for late in ([days[1], days[3]], [days[3], days[1]], [days[0], days[2]]):
        lake = Lake.fresh(spark, "late")
        table = replay_extracts(extract.filter(~F.col("extract_date").isin(late)), lake)
        for day in late:
            apply_late_extract(extract, lake, day)
        assert {tuple(r) for r in table.read().collect()} == want
        version = history_table(lake).latest().version
        apply_late_extract(extract, lake, late[0])
        assert history_table(lake).latest().version == version
