"""Keyed merges computed as DataFrames (update matched keys, insert unseen ones)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """A merge source holds a key more than once."""


def assert_unique(df: DataFrame, keys: list[str], what: str = "source") -> None:
    """Raise when a key occurs twice; one aggregate job, at most one row returned."""
    dup = df.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"{what} repeats key {[dup[0][k] for k in keys]}")


def upsert_latest(target: DataFrame, source: DataFrame, key: str, order: str) -> DataFrame:
    """Rows of ``target`` replaced by ``source`` rows of the same key, unseen keys added.

    A source row replaces the stored one only when its ``order`` value is not
    smaller, so re-applying an older source changes nothing.  Computed as one
    aggregate over the union, which combines map-side before the shuffle.
    """
    columns = [c for c in target.columns if c not in (key,)]
    tagged = (target.withColumn("_src", F.lit(0))
              .unionByName(source.select(*target.columns).withColumn("_src", F.lit(1))))
    best = F.max(F.struct(F.col(order).alias("_o"), F.col("_src"),
                          *[F.col(c) for c in columns])).alias("_b")
    return tagged.groupBy(key).agg(best).select(key, *[F.col(f"_b.{c}").alias(c) for c in columns])
