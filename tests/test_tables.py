"""Versioned Parquet tables: time travel, failed writes, appends by name."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tierlake.plans.lake import Lake
from tierlake.plans.tables import VersionMissing


@pytest.fixture()
def table(spark):
    return Lake.fresh(spark, "table-test").table("silver", "t")


def test_every_version_stays_readable(spark, table):
    for n in (1, 2, 3):
        table.overwrite(spark.range(n).withColumnRenamed("id", "k"), params={"n": n})
    assert [table.read(v).count() for v in (0, 1, 2)] == [1, 2, 3]
    assert table.read().count() == 3
    hist = table.history().collect()
    assert [(r.version, r.operation, r.row_count) for r in hist] == [
        (0, "overwrite", 1), (1, "overwrite", 2), (2, "overwrite", 3)]
    assert [r.committed_at for r in hist] == sorted(r.committed_at for r in hist)
    with pytest.raises(VersionMissing):
        table.read(7)


def test_failed_write_leaves_no_version(spark, table):
    table.overwrite(spark.range(2).withColumnRenamed("id", "k"))
    bad = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("boom")))
                                .otherwise(F.col("id")).alias("k"))
    with pytest.raises(Exception):
        table.overwrite(bad)
    assert table.latest().version == 0 and table.read().count() == 2
    table.overwrite(spark.range(5).withColumnRenamed("id", "k"))
    assert table.latest().version == 1


def test_append_matches_columns_by_name(spark, table):
    table.overwrite(spark.createDataFrame([(1, "a")], "k long, v string"))
    table.append(spark.createDataFrame([("b", 2)], "v string, k long"))
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "a"), (2, "b")]
    assert table.latest().table_rows == 2


def test_a_version_commits_only_once(spark, table):
    table.overwrite(spark.range(1))
    commit = table.latest()
    with pytest.raises(Exception):
        table._commit(commit.version, "overwrite", commit.paths, 1, 1, commit.schema, None)
