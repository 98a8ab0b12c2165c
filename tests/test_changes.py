"""Merges, change feeds and the incremental ranking against row-by-row versions and full rebuilds."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.helpers import sorted_rows
from tierlake.operators.merge import Delete, DeleteUnmatched, Insert, Update, UpdateUnmatched, merge
from tierlake.operators.upsert import DuplicateKeyError
from tierlake.plans.change_feed import apply_change_batch, changes_between
from tierlake.plans.lake import Lake
from tierlake.plans.ranking import TopClients
from tierlake.session import shared_folder

CLAUSES = [Delete("source.v < 0"), Update("source.v > target.v", {"v": "source.v", "note": "concat(target.note, '+')"}),
           Update("source.v IS NULL"), Insert("source.v > 3"), Insert("source.v = 0", {"k": "source.k", "note": "'zero'"}),
           DeleteUnmatched("target.v = 1"), UpdateUnmatched({"note": "'stale'"}, "target.v = 2")]


def merged_row_by_row(target: list[tuple], source: list[tuple]) -> list[tuple]:
    """The clauses above applied by hand to rows (k, v, note)."""
    out, by_key = [], {k: row for row in source if (k := row[0]) is not None}
    for k, v, note in target:
        if k not in by_key:
            if v != 1:
                out.append((k, v, "stale" if v == 2 else note))
            continue
        _, new, new_note = by_key[k]
        if new is None:
            out.append((k, new, new_note))
        elif new >= 0:
            out.append((k, new, f"{note}+") if v is not None and new > v else (k, v, note))
    for k, v, note in source:
        if k is None or k not in {row[0] for row in target}:
            if v is not None and v > 3:
                out.append((k, v, note))
            elif v == 0:
                out.append((k, None, "zero"))
    return sorted(out, key=str)


@pytest.mark.parametrize("seed", range(4))
def test_merge_equals_a_row_by_row_version(spark, seed):
    rng = random.Random(seed)

    def rows(keys):
        return [(k, rng.choice([None, -1, 0, 1, 2, 3, 4, 5]), f"n{i}") for i, k in enumerate(keys)]

    target = rows([*rng.choices(range(40), k=40), None])           # repeated and NULL keys
    source = rows([*rng.sample(range(60), 40), None, None])
    schema = "k int, v int, note string"
    got = merge(spark.createDataFrame(target, schema), spark.createDataFrame(source, schema), ["k"], CLAUSES)
    assert sorted(map(tuple, got.collect()), key=str) == merged_row_by_row(target, source)
    assert got.schema == spark.createDataFrame([], schema).schema


def test_merge_refuses_two_matches_and_takes_empty_tables(spark):
    one, two = (spark.createDataFrame([(1, "a")] * n, "k int, v string") for n in (1, 2))
    with pytest.raises(PySparkException, match="several source rows match"):
        merge(one, two, ["k"], [Update()]).collect()
    assert merge(one, two, ["k"], [Insert()]).count() == 1         # no clause applies to the match
    assert merge(two, one, ["k"], [Delete()]).count() == 0
    assert merge(one.limit(0), two, ["k"], [Insert()]).count() == 2
    assert merge(one, two.limit(0), ["k"], [Update(), Insert()]).count() == 1


def test_the_feed_keeps_the_latest_change_in_any_order(spark):
    days = [dt.date(2026, 12, d) for d in (1, 5, 10)]
    schema = "client_id long, full_name string, city string, segment string, reg_date date"
    states = [[(1, "A", "X", "mass", None), (2, "B", None, "mass", None)],
              [(1, "A", "Y", "mass", None), (3, "C", "X", "mass", days[0])],
              [(1, "A", "Y", "mass", None), (2, "B", None, "mass", None)]]
    frames = [spark.createDataFrame(rows, schema) for rows in ([], *states)]
    batches = [changes_between(a, b).withColumn("extract_date", F.lit(day))
               for a, b, day in zip(frames[:-1], frames[1:], days, strict=True)]
    assert [sorted((r.op, r.client_id) for r in batch.collect()) for batch in batches] == [
        [("insert", 1), ("insert", 2)], [("delete", 2), ("insert", 3), ("update", 1)], [("delete", 3), ("insert", 2)]]
    want = [(1, "A", "Y", "mass", None, days[1], False), (2, "B", None, "mass", None, days[2], False),
            (3, "C", "X", "mass", days[0], days[2], True)]
    for order in ([0, 1, 2], [2, 0, 1, 1], [1, 2, 2, 0]):
        table = Lake.fresh(spark, "feed").table("silver", "clients")
        for i in order:
            apply_change_batch(table, batches[i].unionAll(batches[i]))
        assert sorted_rows(table.read(), "client_id") == want
    with pytest.raises(DuplicateKeyError, match="client 1"):
        apply_change_batch(table, batches[0].unionAll(batches[0].withColumn("city", F.lit("Z"))))
    assert sorted_rows(table.read(), "client_id") == want


def test_the_ranking_equals_a_rebuild_after_random_updates(spark):
    shared_folder(spark)
    rng = random.Random(8)
    cities = ["X", "Y", "", None]
    clients = {i: [f"Client {i}", rng.choice(cities), "mass"] for i in range(30)}
    accounts = {i: rng.randrange(30) for i in range(50)}
    transactions = {i: [rng.randrange(50), float(rng.randint(1, 100)), "completed"] for i in range(200)}

    def frames():
        return (spark.createDataFrame([(i, *t) for i, t in transactions.items()],
                                      "tx_id long, account_id long, amount double, status string"),
                spark.createDataFrame(list(accounts.items()), "account_id long, client_id long"),
                spark.createDataFrame([(i, *c) for i, c in clients.items()],
                                      "client_id long, full_name string, city string, segment string"))

    kept, rebuilt = (TopClients(Lake.fresh(spark, name), n=2) for name in ("kept", "rebuilt"))
    kept.rebuild(*frames())
    for _ in range(4):
        changed = set()
        for i in rng.sample(sorted(transactions), 8):              # turnover mostly falls
            changed.add(transactions[i][0])
            if rng.random() < 0.5:
                transactions[i][2] = "failed"
            else:
                transactions[i][1] = float(rng.randint(1, 300))
        moved = rng.randrange(30)
        clients[moved][1] = rng.choice(cities)
        changed |= {i for i, owner in accounts.items() if owner == moved}
        closed = rng.choice(sorted(accounts))
        changed.add(closed)
        del accounts[closed]
        kept.update(spark.createDataFrame([(i,) for i in [*changed, None]], "account_id long"), *frames())
        rebuilt.rebuild(*frames())
        assert sorted(map(str, kept.read().collect())) == sorted(map(str, rebuilt.read().collect()))
    versions = len(kept.ranking.commits())
    kept.update(spark.createDataFrame([], "account_id long"), *frames())
    assert len(kept.ranking.commits()) == versions
