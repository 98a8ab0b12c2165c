"""Stateful stream jobs over the topic: dedupe, windows, totals and alerts.

Three styles are used.  Arrivals per hour are a Structured Streaming
aggregation whose small state lives in the checkpoint; its updated rows are
upserted into a table after each micro-batch.  Where every key counts once
(payloads, transactions per event hour), the keys seen so far are a table
partitioned by event day, and a batch reads only its own days.  Figures that
follow each transaction's
*latest* status (daily completed totals, spend alerts) can go down as well
as up, so each micro-batch is merged with ``foreachBatch``: the batch's
changes of winning message become signed deltas that are added to a totals
table, and the transaction state is advanced afterwards.  Totals are
committed before the state, so a batch replayed after a failure is applied
exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.functions.money import money, to_cents_decimal
from tierlake.functions.parsing import event_time, strict_date, trim_spaces
from tierlake.operators.clean import parse_messages, valid_transactions
from tierlake.operators.quality import checked_messages
from tierlake.plans.tables import VersionedTable
from tierlake.streaming.batches import (add_batch, append_batch, compact_partitions, in_partitions,
                                        last_batch, null_safe_on, partitions_of, upsert_batch)
from tierlake.streaming.state import TransactionState, latest_valid_messages

COMPLETED = "completed"
TASK_BYTES = 64 << 20


def _run(stream: DataFrame, checkpoint: str, handler=None, mode: str = "update",
         state_partitions: int | None = None) -> None:
    """Run a checkpointed ``availableNow`` query to the end of the backlog.

    Adaptive execution does not resize shuffles inside streaming queries, so
    the query's shuffle and state-store partitions are set explicitly for the
    run (the cluster's parallelism by default; a restarted query keeps the
    number recorded in its checkpoint) and the session's setting is restored.
    """
    spark = stream.sparkSession
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions or spark.sparkContext.defaultParallelism))
    try:
        writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
        query = writer.foreachBatch(handler).trigger(availableNow=True).start()
        query.awaitTermination()
    finally:
        spark.conf.set(key, previous)


def size_shuffles(*payloads: DataFrame) -> None:
    """Let the next shuffles of these rows deal about ``TASK_BYTES`` of their ``value``s to each task.

    A batch may be a whole backlog, which the cluster's parallelism alone would cut into
    parts that grow with it.
    """
    total = sum(rows.agg(F.sum(F.octet_length("value"))).first()[0] or 0 for rows in payloads)
    for rows in payloads:
        spark = rows.sparkSession
        partitions = max(spark.sparkContext.defaultParallelism, -(-total // TASK_BYTES))
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))


# -- dedupe -----------------------------------------------------------------
FIRST = ["timestamp", "partition", "offset"]


def first_deliveries(rows: DataFrame) -> DataFrame:
    """One row per payload: its earliest delivery by (timestamp, partition, offset)."""
    return (rows.groupBy("value").agg(F.min(F.struct(*FIRST)).alias("_f"))
            .select(F.col("_f.partition").alias("partition"), F.col("_f.offset").alias("offset"),
                    F.col("_f.timestamp").alias("timestamp"), "value"))


def payload_day() -> Column:
    """The event day written in the payload, NULL if unreadable; equal payloads have equal days."""
    written = F.get_json_object(F.col("value").cast("string"), "$.ts")
    return strict_date(F.substring(written, 1, 10))


def dedupe_messages(stream: DataFrame, sink: VersionedTable, checkpoint: str,
                    compact_every: int = 20) -> None:
    """Keep the first delivery of every distinct payload in ``sink``.

    Each batch appends its earliest copy of every payload unless the sink
    already holds an earlier one.  A first delivery read in a later batch
    than its redelivery (partitions are read in any order) supersedes it, so
    ``first_deliveries(sink.read())`` is the same whatever the batch split.
    The sink is partitioned by the payload's event day, so a batch reads only
    its own days, and every ``compact_every`` appends only the days they
    touched are rewritten with one row per payload.
    """
    def by_day(rows: DataFrame) -> DataFrame:
        return rows.withColumn("event_day", payload_day())

    def compacted(rows: DataFrame) -> DataFrame:
        size_shuffles(rows)
        return by_day(first_deliveries(rows))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= last_batch(sink):
            return
        size_shuffles(batch)
        first = by_day(first_deliveries(batch)).persist()
        new = first
        if sink.exists():
            stored = sink.read().filter(in_partitions("event_day", partitions_of(first, "event_day")))
            size_shuffles(first, stored)
            stored = stored.join(first.select("value"), "value", "left_semi")
            held = first_deliveries(stored).select("value", F.struct(*FIRST).alias("_held"))
            new = (first.join(held, "value", "left")
                   .filter(F.col("_held").isNull() | (F.struct(*FIRST) < F.col("_held")))
                   .drop("_held"))
        append_batch(sink, new.select("partition", "offset", "timestamp", "value", "event_day"), batch_id,
                     partition_by=["event_day"])
        compact_partitions(sink, compacted, batch_id, compact_every)
        first.unpersist()

    _run(stream.select("partition", "offset", "timestamp", "value"), checkpoint, handle)


# -- windows ----------------------------------------------------------------
def hourly_merchant_counts(stream: DataFrame, seen: VersionedTable, counts: VersionedTable,
                           checkpoint: str, compact_every: int = 20) -> None:
    """Distinct valid transactions and their amounts per event-time hour and merchant.

    A transaction counts once per (hour, merchant) however many of its messages
    arrive and however late.  ``seen`` holds what has been counted, by event
    day; a batch reads and rewrites only its own days.  Counts are committed
    before ``seen``, so a replayed batch finds the same new transactions.
    """
    hour = ["dt", "window_start", "merchant"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = valid_transactions(parse_messages(batch)).filter(F.col("ts").isNotNull()).select(
            F.to_date("ts").alias("dt"), F.window("ts", "1 hour").start.alias("window_start"),
            trim_spaces("merchant").alias("merchant"), "tx_id",
            to_cents_decimal("amount").cast("decimal(38,2)").alias("amount"))
        found = valid.groupBy(*hour, "tx_id").agg(F.min("amount").alias("amount")).persist()
        new = found
        if seen.exists():
            counted = seen.read().filter(in_partitions("dt", partitions_of(found, "dt")))
            new = found.join(counted, null_safe_on(found, counted, [*hour, "tx_id"]), "left_anti")
        sums = new.groupBy(*hour).agg(F.count(F.lit(1)).alias("tx_count"), F.sum("amount").alias("amount_sum"))
        add_batch(counts, sums, hour, ["tx_count", "amount_sum"], batch_id, partition_by="dt")
        append_batch(seen, new.select(*hour, "tx_id"), batch_id, partition_by=["dt"])
        compact_partitions(seen, lambda rows: rows, batch_id, compact_every)
        found.unpersist()

    _run(stream, checkpoint, handle)


def hourly_merchant_result(sink: VersionedTable) -> DataFrame:
    return sink.read().select("window_start", "merchant", F.col("tx_count").cast("long"),
                              money(F.col("amount_sum")).alias("amount_sum"))


def late_arrival_monitor(stream: DataFrame, sink: VersionedTable, checkpoint: str,
                         late_after: str = "INTERVAL 24 HOURS") -> None:
    """Per arrival hour: messages, those over a day behind their event time, largest lag.

    The state is one small row per arrival hour, so no watermark is needed and
    no message is ever dropped as late.
    """
    m = checked_messages(stream).withColumn("_ts", event_time("ts"))
    lag = (F.unix_micros("timestamp") - F.unix_micros("_ts")) / F.lit(1_000_000.0)
    hourly = (m.groupBy(F.window("timestamp", "1 hour").start.alias("arrival_hour"))
              .agg(F.count(F.lit(1)).alias("messages"),
                   F.count_if(F.col("_ts").isNotNull()
                              & (F.col("timestamp") > F.col("_ts") + F.expr(late_after)))
                   .alias("late_messages"),
                   F.max(lag).alias("max_lag_seconds")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(sink, batch, ["arrival_hour"], batch_id)

    _run(hourly, checkpoint, handle)


# -- latest-status totals -----------------------------------------------------
def _signed(changes: DataFrame, side: str, sign: int, keys: dict[str, Column]) -> DataFrame:
    done = changes.filter(F.col(f"{side}_status") == F.lit(COMPLETED))
    return done.select(*[expr.alias(name) for name, expr in keys.items()],
                       F.lit(sign).cast("long").alias("tx_count"),
                       (to_cents_decimal(F.col(f"{side}_amount")) * sign)
                       .cast("decimal(38,2)").alias("amount_sum"))


def completed_deltas(changes: DataFrame, keys) -> DataFrame:
    """Signed count and amount changes per key when transactions change winning message.

    ``keys`` maps output key names to functions of a side prefix ("o" or "n").
    """
    old = _signed(changes, "o", -1, {k: f("o") for k, f in keys.items()})
    new = _signed(changes, "n", 1, {k: f("n") for k, f in keys.items()})
    return (old.unionByName(new).groupBy(*keys)
            .agg(F.sum("tx_count").alias("tx_count"), F.sum("amount_sum").alias("amount_sum")))


def maintain_completed_totals(stream: DataFrame, state: TransactionState, totals: VersionedTable,
                              checkpoint: str, keys, on_change=None) -> None:
    """Keep completed count and amount per key current as transactions change status."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = latest_valid_messages(batch).persist()
        try:
            deltas = completed_deltas(state.changes(latest), keys).persist()
            if on_change is not None and batch_id > last_batch(totals):
                on_change(deltas, batch_id)
            add_batch(totals, deltas, list(keys), ["tx_count", "amount_sum"], batch_id,
                      keep=F.col("tx_count") != 0, partition_by="dt")
            state.append(latest, batch_id)
            deltas.unpersist()
        finally:
            latest.unpersist()

    _run(stream, checkpoint, handle)


def day_key(side: str) -> Column:
    return F.to_date(F.col(f"{side}_ts"))


def daily_completed_totals(stream: DataFrame, state: TransactionState, totals: VersionedTable,
                           checkpoint: str) -> None:
    """Daily completed count and revenue (NULL ts is its own day), kept current."""
    maintain_completed_totals(stream, state, totals, checkpoint, {"dt": day_key})


def daily_totals_result(totals: VersionedTable) -> DataFrame:
    return totals.read().select("dt", F.col("tx_count").cast("long"),
                                money(F.col("amount_sum")).alias("revenue"))


def account_spend_alerts(stream: DataFrame, state: TransactionState, totals: VersionedTable,
                         alerts: VersionedTable, checkpoint: str, limit: float = 50_000.00) -> None:
    """Completed spend per (account, event day); an alert row when a day first crosses ``limit``."""
    cap = F.lit(limit).cast("decimal(38,2)")

    def record_crossings(deltas: DataFrame, batch_id: int) -> None:
        days = [r[0] for r in deltas.select("dt").distinct().collect() if r[0] is not None]
        before = (totals.read().filter(F.col("dt").isin(days) if days else F.lit(False))
                  .select("account_id", "dt", F.col("amount_sum").alias("_before"))
                  if totals.exists() else None)
        after = deltas.select("account_id", "dt", F.col("amount_sum").alias("_delta"))
        if before is not None:
            after = after.join(before, ["account_id", "dt"], "left")
        else:
            after = after.withColumn("_before", F.lit(None).cast("decimal(38,2)"))
        prior = F.coalesce(F.col("_before"), F.lit(0).cast("decimal(38,2)"))
        crossed = after.filter((prior <= cap) & (prior + F.col("_delta") > cap)).select(
            "account_id", "dt", (prior + F.col("_delta")).cast("decimal(38,2)").alias("total"),
            F.lit(batch_id).cast("long").alias("batch"))
        append_batch(alerts, crossed, batch_id)

    keys = {"account_id": lambda s: F.col(f"{s}_account_id"), "dt": day_key}
    maintain_completed_totals(stream, state, totals, checkpoint, keys, on_change=record_crossings)


def spend_alert_result(totals: VersionedTable, limit: float = 50_000.00) -> DataFrame:
    cap = F.lit(limit).cast("decimal(38,2)")
    return (totals.read().filter(F.col("dt").isNotNull() & (F.col("amount_sum") > cap))
            .select("account_id", "dt", money(F.col("amount_sum")).alias("total"),
                    F.col("tx_count").cast("long")))


def incremental_silver(stream: DataFrame, state: TransactionState, checkpoint: str) -> None:
    """Merge each batch of new messages into silver transactions by tx_id."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        state.append(latest_valid_messages(batch), batch_id)

    _run(stream, checkpoint, handle)
