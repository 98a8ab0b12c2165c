"""Properties over generated inputs: cleaning and the client history keep their invariants.

The generated names, cities and ids are made up by the test.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.helpers import clients
from tierlake.operators import scd2
from tierlake.operators.clean import clean_clients

CITIES = st.sampled_from(["X", " X", "  ", "Y", None, "Сочи"])
SEGMENTS = st.sampled_from(["mass", "private", None])
ROW = st.tuples(st.integers(1, 6) | st.none(), st.sampled_from(["A", "B"]), CITIES, SEGMENTS,
                st.sampled_from(["2024-01-02", "31-02-2026", None]))
SNAPSHOT = st.lists(st.tuples(st.integers(1, 6), st.sampled_from(["A", "B"]), CITIES, SEGMENTS),
                    min_size=0, max_size=6, unique_by=lambda r: r[0])
SLOW = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


def rows_of(df) -> list:
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


@SLOW
@given(rows=st.lists(ROW, max_size=12))
def test_cleaning_is_idempotent_and_keys_are_unique(spark, rows):
    day = dt.date(2026, 12, 15)
    once = clean_clients(clients(spark, rows, day), day)
    ids = [r.client_id for r in once.collect()]
    assert len(ids) == len(set(ids)) and None not in ids
    again_input = once.selectExpr("DATE'2026-12-15' AS extract_date", "client_id", "full_name", "city",
                                  "segment", "CAST(reg_date AS STRING) AS reg_date")
    twice = clean_clients(again_input, day)
    assert rows_of(twice) == rows_of(once)


@SLOW
@given(first=SNAPSHOT, changes=st.lists(SNAPSHOT, min_size=1, max_size=3))
def test_history_keeps_one_current_version_and_adjacent_intervals(spark, first, changes):
    def snap(rows):
        df = clients(spark, [(*r, None) for r in rows])
        return scd2.with_hash_diff(clean_clients(df))

    history = scd2.scd2_init(clean_clients(clients(spark, [(*r, "2024-01-02") for r in first])))
    history = spark.createDataFrame(history.collect(), history.schema)
    for i, rows in enumerate(changes):
        as_of = dt.date(2026, 12, 2 + 3 * i)
        history = scd2.scd2_apply(history, snap(rows), as_of, insert_new=True)
        history = spark.createDataFrame(history.collect(), history.schema)
        reapplied = scd2.scd2_apply(history, snap(rows), as_of, insert_new=True)
        assert rows_of(reapplied) == rows_of(history)
    assert scd2.scd2_integrity_violations(history).count() == 0
    seen = {r[0] for rows in [first, *changes] for r in rows}
    assert {r.client_id for r in scd2.scd2_current(history).collect()} == seen
