"""Joins that stay balanced when a few keys carry a large share of the rows.

The busiest account alone carries about a tenth of all transactions.  A
plain shuffle join sends every row of a key to one task, so such a key would
make one task as large as a tenth of the job.  Here the rows of the heavy
keys are spread over ``buckets`` salt values derived from a row id (so a
retried task salts the same way), and the few matching rows of the other
side are repeated once per salt value.  Only the heavy keys are repeated:
their number is at most ``1 / support``, so the extra rows are bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SUPPORT = 0.01
DEFAULT_BUCKETS = 32


def heavy_keys(df: DataFrame, key: str, support: float = DEFAULT_SUPPORT) -> list:
    """Keys holding at least ``support`` of the rows (at most ``1 / support`` of them).

    Spark's bounded-memory frequent-items sketch proposes candidates at half
    the support (it misses none at or above it); the candidates alone are
    then counted exactly, so lighter keys proposed by the sketch drop out.
    """
    keyed = df.select(key).filter(F.col(key).isNotNull())
    row = keyed.stat.freqItems([key], support / 2).first()
    candidates = [v for v in (row[0] or []) if v is not None] if row else []
    if not candidates:
        return []
    # One pass: a count per candidate plus one count for all other rows.
    bucket = F.when(F.col(key).isin(candidates), F.col(key)).alias("_k")
    counts = {r["_k"]: r["count"] for r in keyed.groupBy(bucket).count().collect()}
    total = sum(counts.values())
    return sorted(k for k, n in counts.items() if k is not None and n >= total * support)


def salted_join(big: DataFrame, small: DataFrame, key: str, hot_keys: Sequence,
                salt_from: Sequence[str], how: str = "inner",
                buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Join ``big`` to ``small`` on ``key``, spreading the rows of hot keys over tasks.

    ``small`` must have at most a few rows per hot key (a dimension keyed by
    ``key``).  Works for inner and left joins; the result equals the plain join.
    """
    if not hot_keys:
        return big.join(small, key, how)
    hot_big = F.col(key).isin(list(hot_keys))
    salted_big = big.withColumn(
        "_salt", F.when(hot_big, F.pmod(F.xxhash64(*salt_from), F.lit(buckets))).otherwise(F.lit(0)))
    all_salts = F.sequence(F.lit(0), F.lit(buckets - 1))
    salted_small = small.withColumn(
        "_salt", F.explode(F.when(F.col(key).isin(list(hot_keys)), all_salts)
                           .otherwise(F.array(F.lit(0)))))
    return salted_big.join(salted_small, [key, "_salt"], how).drop("_salt")
