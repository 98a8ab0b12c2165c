"""Reports for those who watch accounts, settlement and the sources themselves.

They look at how things stood on an earlier day or change from one delivery to
the next, so they read all extracts, or all messages of a transaction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierlake.functions.money import money, to_cents_decimal
from tierlake.functions.parsing import json_object
from tierlake.operators.clean import (clean_accounts_by_date, clean_clients_by_date, parse_messages,
                                      valid_transactions)
from tierlake.operators.marts import completed, day_of
from tierlake.schemas import TX_EVENT


def client_churn(extracts: DataFrame) -> DataFrame:
    """Clients of each extract, and how many of them are gone from the next, by segment and city.

    ``returned`` counts those of the gone that a later extract has again: a row
    that lost its client_id makes a client look gone for one extract.
    """
    dates = extracts.select("extract_date").filter("extract_date IS NOT NULL").distinct()
    # One row per extract reaches this window, so it stays small.
    dates = dates.withColumn("next_extract_date", F.lead("extract_date").over(Window.orderBy("extract_date")))
    of_client = Window.partitionBy("client_id").orderBy("extract_date")
    clients = clean_clients_by_date(extracts).select(
        "extract_date", "segment", "city", F.lead("extract_date").over(of_client).alias("seen_next"))
    gone = ~F.col("seen_next").eqNullSafe(F.col("next_extract_date"))
    return (clients.join(dates.filter("next_extract_date IS NOT NULL"), "extract_date")
            .groupBy("extract_date", "next_extract_date", "segment", "city")
            .agg(F.count(F.lit(1)).alias("clients"), F.count_if(gone).alias("gone"),
                 F.count_if(gone & F.col("seen_next").isNotNull()).alias("returned")))


def blocked_account_activity(transactions: DataFrame, account_extracts: DataFrame) -> DataFrame:
    """Accounts with transactions completed on days on which they were blocked.

    An account's state on a day is that of the latest extract up to then that
    has the account.  Transactions are summed per account and day first, so the
    busiest account joins as a few rows.
    """
    of_account = Window.partitionBy("account_id").orderBy("extract_date")
    blocked = (clean_accounts_by_date(account_extracts)
               .withColumn("until", F.lead("extract_date").over(of_account))
               .filter(F.col("status") == "blocked")
               .select("account_id", "client_id", "extract_date", "until"))
    daily = (completed(transactions).filter(F.col("ts").isNotNull())
             .groupBy("account_id", day_of("ts"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum(to_cents_decimal("amount")).alias("amount_sum"),
                  F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    in_force = (F.col("dt") >= F.col("extract_date")) & (F.col("until").isNull() | (F.col("dt") < F.col("until")))
    return (daily.join(blocked, "account_id").filter(in_force).groupBy("account_id")
            .agg(F.max_by("client_id", "last_ts").alias("client_id"), F.sum("n").alias("tx_count"),
                 money(F.sum("amount_sum")).alias("total_amount"),
                 F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")))


def daily_revenue_as_known(messages: DataFrame) -> DataFrame:
    """Each event day's completed revenue as it was known at the end of every day with arrivals.

    A transaction's last message of an arrival day holds until its next arrival
    day.  It is added to its event day on the first and taken off on the second;
    running sums of these changes are the figures known on each day.
    """
    arrival = F.to_date("timestamp")
    last = F.max(F.struct("timestamp", "partition", "offset", "status", "amount", "ts"))
    of_tx = Window.partitionBy("tx_id").orderBy("since")
    standing = (valid_transactions(parse_messages(messages))
                .groupBy("tx_id", arrival.alias("since")).agg(last.alias("m"))
                .withColumn("until", F.lead("since").over(of_tx))
                .filter((F.col("m.status") == "completed") & F.col("m.ts").isNotNull()))
    amount = to_cents_decimal(F.col("m.amount")).cast("decimal(38,2)")
    changes = standing.select(
        F.to_date("m.ts").alias("dt"),
        F.inline(F.array(F.struct(F.col("since").alias("day"), F.lit(1).alias("n"), amount.alias("amount")),
                         F.struct(F.col("until").alias("day"), F.lit(-1).alias("n"), (-amount).alias("amount")))))
    so_far = Window.partitionBy("dt").orderBy("day")
    known = (changes.filter("day IS NOT NULL").groupBy("dt", "day")
             .agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
             .select("dt", "day", F.sum("n").over(so_far).alias("tx_count"),
                     F.sum("amount").over(so_far).alias("amount"), F.lead("day").over(so_far).alias("next_day")))
    arrivals = messages.select(arrival.alias("known_on")).distinct()
    last_day = arrivals.select(F.max("known_on")).scalar()
    unchanged = F.sequence("day", F.coalesce(F.date_sub("next_day", 1), last_day))
    return (known.filter("tx_count > 0").withColumn("known_on", F.explode(unchanged))
            .join(arrivals, "known_on", "left_semi")
            .select("dt", "known_on", "tx_count", money(F.col("amount")).alias("revenue")))


def pending_settlements(messages: DataFrame) -> DataFrame:
    """How long pending transactions take to complete or fail, by the day they became pending.

    The wait runs from a transaction's first pending message to the first later
    one that completes or fails it; without one the outcome is ``open``.
    """
    pending, closed = F.col("status") == "pending", F.col("status").isin("completed", "failed")
    valid = valid_transactions(parse_messages(messages)).select(
        "tx_id", "status", "amount", F.struct("timestamp", "partition", "offset").alias("at"))
    start = F.min(F.when(pending, F.struct("at", "amount"))).over(Window.partitionBy("tx_id"))
    end = F.min(F.when(closed & (F.col("at") > F.col("start.at")), F.struct("at", "status")))
    waits = (valid.withColumn("start", start).filter("start IS NOT NULL")
             .groupBy("tx_id").agg(F.min("start").alias("start"), end.alias("end")))
    wait = F.unix_micros("end.at.timestamp") - F.unix_micros("start.at.timestamp")
    return (waits.groupBy(F.to_date("start.at.timestamp").alias("pending_date"),
                          F.coalesce("end.status", F.lit("open")).alias("outcome"))
            .agg(F.count(F.lit(1)).alias("tx_count"),
                 money(F.sum(to_cents_decimal(F.col("start.amount")))).alias("amount_sum"),
                 (F.avg(wait) / 1_000_000).alias("avg_wait_seconds"),
                 (F.max(wait) / 1_000_000).alias("max_wait_seconds")))


def _json_type(value: Column) -> Column:
    name = F.schema_of_variant(value)
    return (F.when(name.isNull() | (name == "VOID"), "null").when(name == "STRING", "string")
            .when(name == "BOOLEAN", "boolean").when(name.startswith("OBJECT"), "object")
            .when(name.startswith("ARRAY"), "array").otherwise("number"))


def message_fields(messages: DataFrame) -> DataFrame:
    """Every top-level field of the topic's messages with the JSON types it comes in.

    ``expected`` is false for what the fixed schema turns into NULL or ignores.
    """
    fields = F.map_entries(json_object(F.col("value").cast("string"), "map<string, variant>"))
    pairs = F.array_distinct(F.transform(fields, lambda e: F.struct(
        e["key"].alias("field"), _json_type(e["value"]).alias("json_type"))))
    texts = [f.name for f in TX_EVENT if isinstance(f.dataType, T.StringType)]
    numbers = [n for n in TX_EVENT.names if n not in texts]
    expected = (F.col("field").isin(texts) & F.col("json_type").isin("string", "null")
                | F.col("field").isin(numbers) & F.col("json_type").isin("number", "null"))
    return (messages.select("timestamp", F.inline(pairs))
            .groupBy("field", "json_type")
            .agg(F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"),
                 F.max("timestamp").alias("last_seen"))
            .withColumn("expected", expected))
