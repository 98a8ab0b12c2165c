"""Versioned tables written once per micro-batch, from ``foreachBatch``.

Each commit records the batch id.  A batch that is replayed after a failure
(its commit landed, the checkpoint did not) is recognised and skipped, so
the table is exactly-once even though ``foreachBatch`` is at-least-once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.plans.fs import list_names
from tierlake.plans.tables import VersionedTable


def last_batch(table: VersionedTable) -> int:
    latest = table.latest()
    return -1 if latest is None else int(latest.params.get("batch", -1))


def null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def upsert_batch(table: VersionedTable, updates: DataFrame, keys: list[str], batch_id: int) -> bool:
    """Replace rows by key (NULL keys match NULL) with ``updates``; insert new keys."""
    if batch_id <= last_batch(table):
        return False
    if not table.exists():
        table.overwrite(updates, operation="upsert", params={"batch": batch_id})
        return True
    current = table.read()
    kept = current.join(updates.select(*keys), null_safe_on(current, updates, keys), "left_anti")
    table.replace(kept.unionByName(updates.select(*current.columns)), operation="upsert",
                  params={"batch": batch_id})
    return True


# Folder name Spark gives the partition of NULL values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partitions_of(rows: DataFrame, column: str) -> list:
    """The partitions of ``column`` that ``rows`` fall into; NULL is one of its own."""
    return [r[0] for r in rows.select(column).distinct().collect()]


def in_partitions(column: str, values: list) -> Column:
    """A filter that reads only the given partitions."""
    found = F.col(column).isin([v for v in values if v is not None])
    return found | F.col(column).isNull() if None in values else found


def add_batch(table: VersionedTable, deltas: DataFrame, keys: list[str], measures: list[str],
              batch_id: int, keep=None, partition_by: str | None = None) -> bool:
    """Add measure deltas by key (an aggregate over old rows and deltas).

    ``keep`` filters the resulting rows (for example, drop keys whose count
    fell to zero).  With ``partition_by`` (a date key column) the table is
    partitioned by it and only the partitions the deltas touch are read and
    rewritten.
    """
    if batch_id <= last_batch(table):
        return False

    def total(rows: DataFrame) -> DataFrame:
        summed = rows.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])
        return summed.filter(keep) if keep is not None else summed

    if not table.exists():
        table.overwrite(total(deltas), operation="add", params={"batch": batch_id},
                        partition_by=[partition_by] if partition_by else None)
        return True
    if not partition_by:
        table.overwrite(total(table.read().unionByName(deltas)), operation="add",
                        params={"batch": batch_id})
        return True
    touched = partitions_of(deltas, partition_by)
    names = {NULL_PARTITION if v is None else str(v) for v in touched}
    old = table.read().filter(in_partitions(partition_by, touched))
    table.replace_partitions(total(old.unionByName(deltas)), partition_by,
                             lambda value: value not in names, old.count(), operation="add",
                             params={"batch": batch_id})
    return True


def append_batch(table: VersionedTable, rows: DataFrame, batch_id: int,
                 partition_by: list[str] | None = None) -> bool:
    if batch_id <= last_batch(table):
        return False
    if table.exists():
        commit = table.append(rows, params={"batch": batch_id})
    else:
        commit = table.overwrite(rows, operation="append", params={"batch": batch_id},
                                 partition_by=partition_by)
    return commit is not None


def compact_partitions(table: VersionedTable, reduced: Callable[[DataFrame], DataFrame],
                       batch_id: int, every: int) -> None:
    """After ``every`` appends, rewrite the partitions that they touched, and no others.

    ``reduced`` folds the stored rows of a partition; it must keep what readers
    of the table would fold them to.
    """
    added = []
    for commit in reversed(table.commits()):
        if commit.operation == "compact":
            break
        added.append(commit.paths[-1])
    if len(added) < every:
        return
    column = table.latest().partition_by[0]
    prefix = f"{column}="
    names = {name.removeprefix(prefix) for path in added for name in list_names(table.spark, path)
             if name.startswith(prefix)}
    folder = F.coalesce(F.col(column).cast("string"), F.lit(NULL_PARTITION))
    stored = table.read().filter(folder.isin(sorted(names)))
    table.replace_partitions(reduced(stored), column, lambda value: value not in names,
                             stored.count(), operation="compact", params={"batch": batch_id})
