"""Client history (SCD2) jobs over the versioned ``silver/clients_scd2`` table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.operators import scd2
from tierlake.operators.upsert import assert_unique
from tierlake.plans.history import (CHANGE_DATE, apply_late_extract, apply_snapshot, history_table, init_history,
                                    replay_extracts, snapshot, version_changes)
from tierlake.plans.lake import Lake
from tierlake.plans.tables import VersionedTable
from tierlake.session import conform_session
from tierlake.sources.extracts import client_extract


def _extract(spark: SparkSession, folder: str) -> DataFrame:
    conform_session(spark)
    return client_extract(spark, folder)


def scd2_hash_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each client's city and segment (2026-12-15 extract)."""
    return snapshot(_extract(spark, folder), dt.date(2026, 12, 15)).select("client_id", "hash_diff")


def scd2_init(spark: SparkSession, folder: str) -> DataFrame:
    """The history table after its first load."""
    return init_history(_extract(spark, folder), Lake.fresh(spark, "scd2")).read()


def scd2_change_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """A stand-in change extract: clients up to 500 move to Сочи and become private.

    It is staged as its own files, detached from the history table it will change.
    """
    lake = Lake.fresh(spark, "scd2")
    history = init_history(_extract(spark, folder), lake).read()
    changes = scd2.change_snapshot(history, F.col("client_id") <= 500,
                                   {"city": "Сочи", "segment": "private"})
    staged = VersionedTable(spark, lake.staging("client_changes"))
    staged.overwrite(changes, operation="stage")
    return staged.read()


def _closed(spark: SparkSession, folder: str) -> tuple[VersionedTable, DataFrame]:
    extract = _extract(spark, folder)
    table = init_history(extract, Lake.fresh(spark, "scd2"))
    snap = snapshot(extract, CHANGE_DATE)
    assert_unique(snap, [scd2.KEY], "client snapshot")
    table.replace(scd2.scd2_close(table.read(), snap, CHANGE_DATE), operation="update")
    return table, snap


def scd2_close(spark: SparkSession, folder: str) -> DataFrame:
    """The history after closing the versions changed in the 2026-12-05 extract."""
    return _closed(spark, folder)[0].read()


def scd2_open(spark: SparkSession, folder: str) -> DataFrame:
    """The versions opened after the close step, appended by column name."""
    table, snap = _closed(spark, folder)
    commit = table.append(scd2.scd2_open(table.read(), snap, CHANGE_DATE))
    return table.rows_written_by(commit.version)


def _applied(spark: SparkSession, folder: str, insert_new: bool) -> DataFrame:
    extract = _extract(spark, folder)
    table = init_history(extract, Lake.fresh(spark, "scd2"))
    apply_snapshot(table, snapshot(extract, CHANGE_DATE), CHANGE_DATE, insert_new)
    return table.read()


def scd2_apply(spark: SparkSession, folder: str) -> DataFrame:
    """The history after applying the 2026-12-05 extract in one commit."""
    return _applied(spark, folder, insert_new=False)


def scd2_apply_with_inserts(spark: SparkSession, folder: str) -> DataFrame:
    """As scd2_apply, also opening a first version for clients new to the history."""
    return _applied(spark, folder, insert_new=True)


def replayed_history(spark: SparkSession, folder: str) -> DataFrame:
    """The client history after replaying every extract, read from its table."""
    return replay_extracts(_extract(spark, folder), Lake.fresh(spark, "scd2")).read()


def scd2_replay_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """The full client history after replaying all daily extracts."""
    return replayed_history(spark, folder)


def scd2_current(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every client after replaying all extracts."""
    return scd2.scd2_current(replayed_history(spark, folder))


def scd2_client_history(spark: SparkSession, folder: str, client_id: int = 1) -> DataFrame:
    """All versions of one client in time order."""
    return scd2.scd2_history(replayed_history(spark, folder), client_id)


def scd2_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of all, current and closed versions."""
    return scd2.scd2_summary(replayed_history(spark, folder))


def scd2_as_of_lookup(spark: SparkSession, folder: str, day=dt.date(2026, 12, 7)) -> DataFrame:
    """The client dimension as it stood on ``day``."""
    return scd2.scd2_as_of(replayed_history(spark, folder), day)


def scd2_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the history's rules; a sound history gives no rows."""
    return scd2.scd2_integrity_violations(replayed_history(spark, folder))


def scd2_segment_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Moves between segments, counted from consecutive versions."""
    return scd2.scd2_segment_transitions(replayed_history(spark, folder))


def scd2_late_extract(spark: SparkSession, folder: str, late=CHANGE_DATE) -> DataFrame:
    """What an extract that arrives after all others adds to the history and removes from it."""
    extract, lake = _extract(spark, folder), Lake.fresh(spark, "scd2-late")
    table = replay_extracts(extract.filter(F.col("extract_date") != F.lit(late)), lake)
    before = table.latest().version
    apply_late_extract(extract, lake, late)
    return version_changes(table.read(before), table.read())
