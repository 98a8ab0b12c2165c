"""Training rows for models that predict which clients leave."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlake.functions.money import money, to_cents_decimal
from tierlake.operators.clean import (clean_accounts_by_date, clean_clients_by_date, parse_messages,
                                      valid_transactions)
from tierlake.operators.marts import day_of

DAYS = 7


def activity_as_known(messages: DataFrame, days: DataFrame, span: int = DAYS) -> DataFrame:
    """Each account's transactions of the ``span`` days up to each of ``days``, as known at its end.

    A message tells a transaction's state from its arrival to that of the next one,
    so a status update that arrives later changes no earlier row.
    """
    of_transaction = Window.partitionBy("tx_id").orderBy("timestamp", "partition", "offset")
    known = (valid_transactions(parse_messages(messages))
             .withColumn("until", F.lead("timestamp").over(of_transaction))
             .filter(F.col("status").isin("completed", "failed"))
             .select("account_id", "amount", "status", "timestamp", "until", day_of("ts")))
    reported = F.explode(F.sequence("dt", F.date_add("dt", span - 1))).alias("extract_date")
    end = F.date_add("extract_date", 1).cast("timestamp")
    done = F.col("status") == "completed"
    return (known.select("*", reported).join(days, "extract_date")
            .filter((F.col("timestamp") < end) & (F.col("until").isNull() | (F.col("until") >= end)))
            .groupBy("extract_date", "account_id")
            .agg(F.count_if(done).alias("completed_tx"), F.count_if(~done).alias("failed_tx"),
                 F.sum(F.when(done, to_cents_decimal("amount"))).alias("completed_amount")))


def client_feature_snapshots(client_extracts: DataFrame, account_extracts: DataFrame,
                             messages: DataFrame) -> DataFrame:
    """Every client of every extract, with accounts and recent activity as known on that day.

    ``left_next`` is the label: whether the next extract lacks the client (NULL in the
    latest extract).  No other column depends on anything that arrived later.
    """
    dates = client_extracts.select("extract_date").filter("extract_date IS NOT NULL").distinct()
    # One row per extract reaches this window, so it stays small.
    dates = dates.withColumn("next_date", F.lead("extract_date").over(Window.orderBy("extract_date")))
    seen_next = F.lead("extract_date").over(Window.partitionBy("client_id").orderBy("extract_date"))
    clients = (clean_clients_by_date(client_extracts).withColumn("seen_next", seen_next)
               .join(dates, "extract_date")
               .withColumn("left_next", F.when(F.col("next_date").isNotNull(),
                                               ~F.col("seen_next").eqNullSafe(F.col("next_date")))))
    activity = activity_as_known(messages, dates.select("extract_date"))
    owned = (clean_accounts_by_date(account_extracts).join(activity, ["extract_date", "account_id"], "left")
             .groupBy("extract_date", "client_id")
             .agg(F.count(F.lit(1)).alias("accounts"), F.sum(to_cents_decimal("balance")).alias("total_balance"),
                  *[F.sum(name).alias(name) for name in ("completed_tx", "failed_tx", "completed_amount")]))

    def count(name: str) -> F.Column:
        return F.coalesce(name, F.lit(0)).cast("long").alias(name)

    def total(name: str) -> F.Column:
        return F.coalesce(money(F.col(name)), F.lit(0.0)).alias(name)

    return clients.join(owned, ["extract_date", "client_id"], "left").select(
        "extract_date", "client_id", "city", "segment", count("accounts"), total("total_balance"),
        count("completed_tx"), count("failed_tx"), total("completed_amount"), "left_next")
