"""Erasing clients from a lake: no version keeps them, nothing else changes, and the stream goes on."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.helpers import clients
from tierlake.plans.fs import list_names, move
from tierlake.plans.lake import Lake

DAYS = [dt.date(2026, 12, 1), dt.date(2026, 12, 15)]


def files_with(spark, lake: Lake, name: str) -> set[str]:
    """The layers whose Parquet files, of whatever version, have a full_name."""
    found = set()
    for layer in ("bronze", "silver", "gold", "serving"):
        rows = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet") \
            .option("mergeSchema", "true").schema("full_name string").parquet(f"{lake.root}/{layer}")
        if rows.filter(rows.full_name == name).count():
            found.add(layer)
    return found


def test_an_interrupted_rewrite_is_finished(spark):
    table = Lake.fresh(spark, "interrupted").table("silver", "t")
    table.overwrite(spark.range(10).selectExpr("id", "id % 2 AS part"), partition_by=["part"])
    table.overwrite(spark.range(4).selectExpr("id", "id % 2 AS part"))
    # As after a stop between the two moves: the old folder is gone and the new one not yet in place.
    name = list_names(spark, f"{table.root}/data")[0]
    move(spark, f"{table.root}/data/{name}", f"{table.root}/_writing/{name}~stopped")
    assert table.rewrite_history(lambda rows: rows.filter("part = 1"), f"{table.root}/_aside") == 7
    assert [table.read(version).count() for version in (0, 1, 2)] == [5, 2, 2]
    assert table.latest().operation == "erase" and table.latest().table_rows == 2
    assert table.rewrite_history(lambda rows: rows.filter("part = 1"), f"{table.root}/_aside") == 0
