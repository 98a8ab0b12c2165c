"""The client history table: first load, snapshot applies and the replay of all extracts.

The table is partitioned by ``is_current``.  Closed versions never change, so
an apply reads and rewrites only the current partition and appends the
versions it closes; the closed partition's files carry over unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.operators import scd2
from tierlake.operators.clean import clean_clients
from tierlake.operators.upsert import assert_unique
from tierlake.plans.lake import Lake
from tierlake.plans.tables import VersionedTable

INIT_DATE = dt.date(2026, 12, 1)
CHANGE_DATE = dt.date(2026, 12, 5)
TABLE = "clients_scd2"


def history_table(lake: Lake) -> VersionedTable:
    return lake.table("silver", TABLE)


def snapshot(extract: DataFrame, day) -> DataFrame:
    """Clients of one extract, cleaned, with their change fingerprint."""
    return scd2.with_hash_diff(clean_clients(extract, day))


def init_history(extract: DataFrame, lake: Lake, day=INIT_DATE) -> VersionedTable:
    """First load from one extract's clients, replacing content and schema."""
    table = history_table(lake)
    table.overwrite(scd2.scd2_init(clean_clients(extract, day)), operation="init",
                    params={"extract_date": day}, replace_schema=True,
                    partition_by=["is_current"])
    return table


def apply_snapshot(table: VersionedTable, snap: DataFrame, as_of, insert_new: bool) -> None:
    """Apply one snapshot as one commit; a repeated key fails before anything is written."""
    assert_unique(snap, [scd2.KEY], "client snapshot")
    history = table.read()
    current = history.filter(F.col("is_current"))
    changed = scd2.scd2_apply_to_current(current, snap, as_of, history.select(scd2.KEY).distinct(),
                                         insert_new=insert_new)
    table.replace_partitions(changed, "is_current", "false", current.count(), operation="merge",
                             params={"extract_date": as_of, "insert_new": insert_new})


def replay_extracts(extract: DataFrame, lake: Lake) -> VersionedTable:
    """Build the history by applying every extract in date order, one commit each.

    Each commit records its extract date, so a rerun after a stop resumes
    after the last applied extract and a full rerun changes nothing.
    """
    days = sorted(r[0] for r in extract.select("extract_date").distinct().collect())
    table = history_table(lake)
    if not table.exists():
        init_history(extract, lake, days[0])
    last = dt.date.fromisoformat(str(table.latest().params["extract_date"]))
    for day in days:
        if day > last:
            apply_snapshot(table, snapshot(extract, day), day, insert_new=True)
    return table


def _extracts_by_version(table: VersionedTable) -> dict[int, set[str]]:
    """The dates of the extracts that each version of the history has taken in."""
    taken, by_version = set(), {}
    for commit in table.commits():
        taken = taken | {str(commit.params[name]) for name in ("extract_date", "late_extract_date")
                         if name in commit.params}
        by_version[commit.version] = taken
    return by_version


def apply_late_extract(extract: DataFrame, lake: Lake, late: dt.date) -> None:
    """Correct the history as if the extract of ``late`` had come in its turn, in one commit.

    The history is rebuilt from the newest version that has all earlier extracts and no
    later one.  Each step is written apart from the table, so that readers keep the old
    history until the commit and long series don't pile up in one plan.  An extract that
    the history has already changes nothing.
    """
    table = history_table(lake)
    by_version = _extracts_by_version(table)
    taken = by_version[table.latest().version]
    if str(late) in taken:
        return
    earlier = {day for day in taken if day < str(late)}
    base = max((version for version, days in by_version.items() if days == earlier), default=None)
    start = earlier if base is not None else set()
    days = sorted((taken | {str(late)}) - start)
    rebuilt = VersionedTable(table.spark, f"{lake.staging(TABLE)}/{late}-{table.latest().version}")
    if base is None:
        rebuilt.overwrite(scd2.scd2_init(clean_clients(extract, days.pop(0))), operation="init")
    for day in days:
        history = rebuilt.read() if rebuilt.exists() else table.read(base)
        snap = snapshot(extract, day)
        assert_unique(snap, [scd2.KEY], "client snapshot")
        rebuilt.overwrite(scd2.scd2_apply(history, snap, day, insert_new=True))
    table.replace(rebuilt.read(), operation="late extract",
                  params={"extract_date": max(taken), "late_extract_date": late})


def version_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that only one of two histories has: ``action`` is added or removed."""
    return after.exceptAll(before).select(F.lit("added").alias("action"), "*").unionByName(
        before.exceptAll(after).select(F.lit("removed").alias("action"), "*"))
