"""Keeping a clients table current from a source database's feed of changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.operators.merge import Insert, Update, merge
from tierlake.operators.upsert import DuplicateKeyError
from tierlake.plans.tables import VersionedTable
from tierlake.schemas import SILVER_CLIENT_COLUMNS

OPERATIONS = ("insert", "update", "delete")


def changes_between(old: DataFrame, new: DataFrame, key: str = "client_id") -> DataFrame:
    """What turns ``old`` into ``new``: one row per key that is new, gone or differs, with ``op``.

    NULL equals NULL.  A deleted row has its last values.
    """
    values = [c for c in new.columns if c != key]
    pairs = old.select(key, F.struct(*values).alias("was")).join(new.select(key, F.struct(*values).alias("now")),
                                                                 key, "full_outer")
    op = F.when(F.col("was").isNull(), "insert").when(F.col("now").isNull(), "delete").otherwise("update")
    return pairs.filter(~F.col("was").eqNullSafe(F.col("now"))).select(
        op.alias("op"), key, *[F.coalesce("now", "was")[c].alias(c) for c in values])


def apply_change_batch(table: VersionedTable, batch: DataFrame) -> None:
    """Apply one batch of client changes (op, extract_date and the client's values) as one commit.

    Batches may arrive repeatedly and in any order: a client keeps the change with the
    latest date.  A deleted client stays as a row marked ``deleted``, so that an older
    insert or update arriving later can't bring it back.  Two different changes of one client
    on one date, or an unknown ``op``, raise an error and nothing is applied.
    """
    changes = batch.distinct()
    if changes.filter(~F.col("op").isin(*OPERATIONS) | F.col("op").isNull()).limit(1).count():
        raise ValueError(f"op must be one of {', '.join(OPERATIONS)}")
    if double := changes.groupBy("client_id", "extract_date").count().filter("count > 1").first():
        raise DuplicateKeyError(f"client {double.client_id} has several changes on {double.extract_date}")
    latest = changes.groupBy("client_id").agg(F.max_by(F.struct(*changes.columns), "extract_date").alias("c")).select(
        *[f"c.{name}" for name in SILVER_CLIENT_COLUMNS], F.col("c.extract_date").alias("changed_on"),
        (F.col("c.op") == "delete").alias("deleted"))
    if not table.exists():
        table.overwrite(latest, operation="merge")
        return
    table.replace(merge(table.read(), latest, ["client_id"],
                        [Update("source.changed_on > target.changed_on"), Insert()]), operation="merge")
