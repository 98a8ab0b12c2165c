"""Stand-in dirty data: deterministic defects and redeliveries from clean rows.

Defects and copies hit fixed buckets of the key (``key mod modulus``), so the
same rows are hit on every run and a plain SQL query can name them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFECT_MODULUS = 61
COPY_MODULUS = 33


def inject_defects(accounts: DataFrame, key: str = "account_id",
                   modulus: int = DEFECT_MODULUS) -> DataFrame:
    """Corrupt one key bucket per defect: bucket 1 loses account_id, bucket 2 gets a
    negated balance, bucket 3 loses client_id; all other rows stay as they are."""
    bucket = F.pmod(F.col(key), F.lit(modulus))
    return accounts.withColumns({
        "account_id": F.when(bucket == 1, F.lit(None).cast("long")).otherwise(F.col("account_id")),
        "balance": F.when(bucket == 2, -F.col("balance")).otherwise(F.col("balance")),
        "client_id": F.when(bucket == 3, F.lit(None).cast("long")).otherwise(F.col("client_id")),
    }).select(*accounts.columns)


def replay_duplicates(rows: DataFrame, key: str = "account_id",
                      modulus: int = COPY_MODULUS) -> DataFrame:
    """Every row once, plus an exact second copy of the rows whose key is in bucket 0."""
    return rows.unionByName(rows.filter(F.pmod(F.col(key), F.lit(modulus)) == 0))
