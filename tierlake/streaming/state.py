"""The latest valid message of every transaction, kept across micro-batches.

Each batch appends, per transaction, its latest valid message together with
the message's (arrival timestamp, partition, offset).  "Latest" is a maximum
over that triple, which is associative and idempotent, so the stored rows
can be reduced in any order and a replayed batch changes nothing: the
current state is the maximum per tx_id over everything stored.  Appends cost
only the batch; a periodic compaction leaves one row per transaction.

The stored rows are partitioned by ranges of tx_id.  A transaction is found in
its range whatever its messages say about the event time, and as ids are given
out in order, a batch reads and compacts only the few ranges that it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.operators.clean import parse_messages, valid_transactions
from tierlake.plans.tables import VersionedTable
from tierlake.schemas import SILVER_TX_COLUMNS
from tierlake.streaming.batches import (append_batch, compact_partitions, in_partitions,
                                        partitions_of)

ORDER = ["_arrived", "_partition", "_offset"]
RANGE = "_range"
PAYLOAD = SILVER_TX_COLUMNS[1:]


def latest_by_order(rows: DataFrame) -> DataFrame:
    """One row per tx_id: the row with the largest (arrival, partition, offset)."""
    best = F.max(F.struct(*ORDER, *PAYLOAD)).alias("_b")
    return rows.groupBy("tx_id").agg(best).select(
        "tx_id", *[F.col(f"_b.{c}").alias(c) for c in PAYLOAD], *[F.col(f"_b.{c}").alias(c) for c in ORDER])


def latest_valid_messages(messages: DataFrame) -> DataFrame:
    """Per tx_id, the latest valid message of a batch, with its ordering triple."""
    valid = valid_transactions(parse_messages(messages)).select(
        *SILVER_TX_COLUMNS, F.col("timestamp").alias("_arrived"),
        F.col("partition").alias("_partition"), F.col("offset").alias("_offset"))
    return latest_by_order(valid)


class TransactionState:
    """Silver transactions maintained incrementally, merge-on-read.

    ``range_ids`` is the number of ids in a stored range; choose it so that a
    range makes files of a few hundred megabytes.
    """

    def __init__(self, table: VersionedTable, compact_every: int = 20, range_ids: int = 10_000_000):
        self.table = table
        self.compact_every = compact_every
        self.range_ids = range_ids

    def current(self) -> DataFrame:
        """One row per tx_id (with the ordering triple)."""
        return latest_by_order(self.table.read())

    def silver(self) -> DataFrame:
        return self.current().select(*SILVER_TX_COLUMNS)

    def _in_ranges(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(RANGE, F.expr(f"tx_id DIV {self.range_ids}"))

    def changes(self, batch_latest: DataFrame) -> DataFrame:
        """Transactions whose winning message changes with this batch: old and new rows.

        Columns: tx_id, ``o_*`` (stored row, NULL when unseen) and ``n_*`` (batch row).
        """
        cols = PAYLOAD + ORDER
        new = batch_latest.select("tx_id", *[F.col(c).alias(f"n_{c}") for c in cols])
        if not self.table.exists():
            return new.select("*", *[F.lit(None).cast(new.schema[f"n_{c}"].dataType).alias(f"o_{c}")
                                     for c in cols])
        # Read only the batch's ranges, then only the batch's transactions, before reducing them.
        ranges = partitions_of(self._in_ranges(batch_latest), RANGE)
        stored = (self.table.read().filter(in_partitions(RANGE, ranges))
                  .join(batch_latest.select("tx_id"), "tx_id", "left_semi"))
        old = latest_by_order(stored).select("tx_id", *[F.col(c).alias(f"o_{c}") for c in cols])
        joined = new.join(old, "tx_id", "left")
        newer = (F.col("o__arrived").isNull()
                 | (F.struct(*[F.col(f"n_{c}") for c in ORDER])
                    > F.struct(*[F.col(f"o_{c}") for c in ORDER])))
        return joined.filter(newer)

    def append(self, batch_latest: DataFrame, batch_id: int) -> None:
        if append_batch(self.table, self._in_ranges(batch_latest), batch_id, partition_by=[RANGE]):
            compact_partitions(self.table, lambda rows: self._in_ranges(latest_by_order(rows)),
                               batch_id, self.compact_every)
