"""Silver transactions and accounts stored so that joining them moves no transaction.

Both are bucketed tables: rows of one account lie in the bucket of the same number on
both sides, so Spark joins bucket by bucket without a shuffle.  The rows of the
few busiest accounts would make their buckets too large for one task.  They lie in a
table of their own, in no order, and are joined to a copy of those accounts, which
are at most ``1 / support`` rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.operators.skew import DEFAULT_SUPPORT, heavy_keys
from tierlake.plans.serving import ensure_namespace, point_view
from tierlake.session import stored

KEY = "account_id"


def store_colocated(transactions: DataFrame, accounts: DataFrame, root: str, namespace: str, buckets: int,
                    support: float = DEFAULT_SUPPORT) -> None:
    """Store both tables under ``root`` and point the views of ``namespace`` at them.

    Choose ``buckets`` so that one holds 128 to 256 MB of transactions, and keep the
    number, or joins between old and new tables need a shuffle again.  Rows without
    an account are kept too; no join finds them.  Both are first stored as they come, as
    finding and parting the busiest accounts reads them several times.
    """
    spark = transactions.sparkSession
    ensure_namespace(spark, namespace, root)
    token = uuid.uuid4().hex[:12]
    location = f"{root}/{namespace}/{token}"
    transactions = stored(transactions, f"{location}/arrived/transactions")
    accounts = stored(accounts, f"{location}/arrived/accounts")
    busy = F.col(KEY).isin(heavy_keys(transactions, KEY, support))
    for name, rows in (("transactions", transactions.filter(~busy | F.col(KEY).isNull())), ("accounts", accounts)):
        table = f"`{namespace}`.`{name}_{token}`"
        (rows.repartition(buckets, KEY).write.mode("errorifexists").bucketBy(buckets, KEY).sortBy(KEY)
         .option("path", f"{location}/{name}").saveAsTable(table))
        point_view(spark, f"`{namespace}`.`{name}`", table)
    for name, rows in (("busy_transactions", transactions), ("busy_accounts", accounts)):
        rows.filter(busy).write.mode("errorifexists").parquet(f"{location}/{name}")
        point_view(spark, f"`{namespace}`.`{name}`", f"parquet.`{location}/{name}`")


def transactions_with_accounts(spark: SparkSession, namespace: str) -> DataFrame:
    """Every stored transaction that has a stored account, with the account's columns.

    A column that both have, such as ``status``, is the transaction's; the
    account's is called ``account_status``.
    """
    def joined(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
        shared = {c: f"account_{c}" for c in accounts.columns if c in transactions.columns and c != KEY}
        return transactions.join(accounts.withColumnsRenamed(shared), KEY)

    tables = {name: spark.table(f"`{namespace}`.`{name}`")
              for name in ("transactions", "accounts", "busy_transactions", "busy_accounts")}
    return joined(tables["transactions"].hint("merge"), tables["accounts"]).unionByName(
        joined(tables["busy_transactions"], F.broadcast(tables["busy_accounts"])))
