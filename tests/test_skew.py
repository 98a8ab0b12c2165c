"""Skew handling: hot keys are found, spread over tasks, and results stay exact."""

from __future__ import annotations

from pyspark.sql import functions as F

from tierlake.operators.skew import heavy_keys, salted_join


def _skewed(spark, rows: int = 30_000):
    # Made-up facts: key 1 holds a third of all rows, keys 2..1000 share the rest.
    facts = spark.range(rows).select(
        F.col("id").alias("tx_id"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 999 + 2).alias("account_id"),
        (F.col("id") % 7).alias("amount"))
    dims = spark.range(1, 1002).select(F.col("id").alias("account_id"),
                                       (F.col("id") * 10).alias("client_id"))
    return facts, dims


def test_heavy_keys_finds_only_the_hot_key(spark):
    facts, _ = _skewed(spark)
    assert heavy_keys(facts, "account_id", 0.01) == [1]


def test_salted_join_equals_plain_join(spark):
    facts, dims = _skewed(spark)
    plain = facts.join(dims, "account_id")
    for how in ("inner", "left"):
        salted = salted_join(facts, dims, "account_id", [1], ["tx_id"], how=how)
        assert salted.exceptAll(facts.join(dims, "account_id", how)).count() == 0
        assert salted.count() == facts.join(dims, "account_id", how).count()
    assert plain.count() == facts.count()


def test_hot_key_rows_are_spread_over_many_tasks(spark):
    facts, dims = _skewed(spark)
    # Small test data would be coalesced into one task; keep the shuffle as planned.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = salted_join(facts, dims, "account_id", [1], ["tx_id"])
        per_task = (joined.filter(F.col("account_id") == 1)
                    .groupBy(F.spark_partition_id().alias("task")).count().collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    hot_rows = facts.filter(F.col("account_id") == 1).count()
    assert len(per_task) > 1
    assert max(r["count"] for r in per_task) < hot_rows
