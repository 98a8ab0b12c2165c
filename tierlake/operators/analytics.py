"""Reports over silver transactions, accounts and clients.

Per-account pre-aggregation comes first wherever the report is a sum or a
count, so joins to the account dimension stay account-sized and the busiest
account collapses map-side.  Row-level joins that cannot be pre-aggregated
salt the rows of heavy accounts (see ``skew``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlake.functions.money import money, money_mean, to_cents_decimal
from tierlake.functions.parsing import trim_spaces
from tierlake.operators.marts import (account_dimension, account_facts, completed, day_of,
                                      top_n_per_group)
from tierlake.operators.skew import salted_join

TX_TYPES = ("purchase", "withdrawal", "transfer", "refund")


def merchant_daily_revenue(transactions: DataFrame, accounts: DataFrame,
                           clients: DataFrame) -> DataFrame:
    """Completed revenue and count per (UTC day, merchant without outer spaces)."""
    facts = account_facts(transactions, day_of("ts"),
                          trim_spaces("merchant").alias("merchant"))
    joined = facts.join(account_dimension(accounts, clients).select("account_id"), "account_id")
    return (joined.groupBy("dt", "merchant")
            .agg(F.sum("tx_count").cast("long").alias("tx_count"),
                 money(F.sum("amount_sum")).alias("revenue")))


def account_daily_turnover(transactions: DataFrame) -> DataFrame:
    """Completed turnover, count and largest amount per (account, UTC day); no join."""
    return (completed(transactions)
            .groupBy("account_id", day_of("ts"))
            .agg(F.count(F.lit(1)).alias("tx_count"),
                 money(F.sum(to_cents_decimal("amount"))).alias("turnover"),
                 F.max("amount").alias("max_amount")))


def running_daily_revenue(daily: DataFrame) -> DataFrame:
    """Cumulative revenue and a seven-calendar-day moving average per day.

    The input is the daily mart (one row per day), small enough for one
    ordered window; days without a row count as 0 in the average because the
    frame is a range of calendar days, not of rows.
    """
    days = (daily.filter(F.col("dt").isNotNull())
            .withColumn("_rev", to_cents_decimal("daily_revenue"))
            .withColumn("_day", F.unix_date("dt")))
    to_date_frame = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    week = Window.orderBy("_day").rangeBetween(-6, 0)
    return days.select(
        "dt", "daily_revenue",
        money(F.sum("_rev").over(to_date_frame)).alias("cumulative_revenue"),
        money_mean(F.sum("_rev").over(week), F.lit(7)).alias("avg_7d")).orderBy("dt")


def tx_type_mix_by_segment(transactions: DataFrame, accounts: DataFrame,
                           clients: DataFrame) -> DataFrame:
    """Completed revenue per segment split by transaction type, one column per type."""
    facts = account_facts(transactions, "tx_type").join(
        account_dimension(accounts, clients).select("account_id", "segment"), "account_id")
    zero = F.lit(0).cast("decimal(38,2)")
    known = F.col("tx_type").isin(*TX_TYPES)
    sums = [money(F.coalesce(F.sum(F.when(F.col("tx_type") == t, F.col("amount_sum"))), zero))
            .alias(f"{t}_revenue") for t in TX_TYPES]
    other = money(F.coalesce(F.sum(F.when(~known | F.col("tx_type").isNull(),
                                          F.col("amount_sum"))), zero)).alias("other_revenue")
    return facts.groupBy("segment").agg(*sums, other)


def client_360(clients: DataFrame, accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """One profile row per silver client: accounts, balances and completed activity."""
    holdings = accounts.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum(to_cents_decimal("balance")).alias("_balance"))
    per_account = (completed(transactions).groupBy("account_id")
                   .agg(F.count(F.lit(1)).alias("_n"),
                        F.sum(to_cents_decimal("amount")).alias("_s"),
                        F.max("ts").alias("_last")))
    activity = (per_account.join(account_dimension(accounts, clients).select("account_id", "client_id"),
                                 "account_id")
                .groupBy("client_id").agg(F.sum("_n").alias("_n"), F.sum("_s").alias("_s"),
                                          F.max("_last").alias("_last")))
    zero = F.lit(0).cast("decimal(38,2)")
    return (clients.select("client_id", "full_name", "city", "segment")
            .join(holdings, "client_id", "left").join(activity, "client_id", "left")
            .select("client_id", "full_name", "city", "segment",
                    F.coalesce("accounts", F.lit(0)).cast("long").alias("accounts"),
                    money(F.coalesce("_balance", zero)).alias("total_balance"),
                    F.coalesce("_n", F.lit(0)).cast("long").alias("completed_tx"),
                    money(F.coalesce("_s", zero)).alias("revenue"),
                    F.col("_last").alias("last_tx_ts")))


def inactive_accounts(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Silver accounts with no completed transaction at all."""
    active = completed(transactions).select("account_id").distinct()
    return (accounts.join(active, "account_id", "left_anti")
            .select("account_id", "client_id", "acc_type", "balance", "status"))


def hourly_tx_profile(transactions: DataFrame) -> DataFrame:
    """Transaction count and amount per (UTC hour of day, status), every status."""
    return (transactions.filter(F.col("ts").isNotNull())
            .groupBy(F.hour("ts").alias("hour"), "status")
            .agg(F.count(F.lit(1)).alias("tx_count"),
                 money(F.sum(to_cents_decimal("amount"))).alias("amount_sum")))


def status_by_day(transactions: DataFrame) -> DataFrame:
    """Final status counts per UTC day of the event."""
    st = F.col("status")
    agg = transactions.groupBy(day_of("ts")).agg(
        F.count_if(st == "completed").alias("completed"),
        F.count_if(st == "pending").alias("pending"),
        F.count_if(st == "failed").alias("failed"),
        F.count(F.lit(1)).alias("total"))
    return agg.select("dt", "completed", "pending", "failed",
                      (F.col("total") - F.col("completed") - F.col("pending") - F.col("failed"))
                      .alias("other"), "total")


def amount_outliers_per_account(transactions: DataFrame, min_count: int = 10,
                                hot_accounts=()) -> DataFrame:
    """Completed transactions more than three population deviations above their account mean.

    The test amount > mean + 3 * std is decided exactly in integer cents:
    with n transactions of sum S and square sum Q, it holds when
    d = n * amount - S > 0 and d^2 > 9 * (n * Q - S^2).
    """
    tx = completed(transactions).withColumn("_c", (to_cents_decimal("amount") * 100)
                                            .cast("decimal(38,0)"))
    stats = (tx.groupBy("account_id")
             .agg(F.count(F.lit(1)).alias("_n"), F.sum("_c").alias("_s"),
                  F.sum(F.col("_c") * F.col("_c")).alias("_q"))
             .filter(F.col("_n") >= min_count))
    joined = salted_join(tx, stats, "account_id", hot_accounts, ["tx_id"])
    n = F.col("_n").cast("decimal(38,0)")
    d = n * F.col("_c") - F.col("_s")
    spread = n * F.col("_q") - F.col("_s") * F.col("_s")
    mean = F.col("_s").cast("double") / F.col("_n").cast("double") / 100
    std = F.sqrt(spread.cast("double")) / n.cast("double") / 100
    return (joined.filter((d > 0) & (d * d > spread * 9))
            .select("tx_id", "account_id", "amount", mean.cast("double").alias("account_mean"),
                    std.alias("account_std")))


def top_merchants_per_city(transactions: DataFrame, accounts: DataFrame, clients: DataFrame,
                           n: int = 3) -> DataFrame:
    """The n merchants with the highest completed revenue in each client city."""
    facts = account_facts(transactions, trim_spaces("merchant").alias("merchant")).join(
        account_dimension(accounts, clients).select("account_id", "city"), "account_id")
    per_city = facts.groupBy("city", "merchant").agg(
        money(F.sum("amount_sum")).alias("revenue"),
        F.sum("tx_count").cast("long").alias("tx_count"))
    return top_n_per_group(per_city, ["city"], [F.col("revenue").desc(), F.col("merchant").asc()],
                           n, "merchant_rank").select("city", "merchant_rank", "merchant",
                                                      "revenue", "tx_count")


def top_accounts_by_activity(transactions: DataFrame, n: int = 20) -> DataFrame:
    """The n accounts with the most completed transactions (ties: smaller account_id)."""
    per_account = (completed(transactions).groupBy("account_id")
                   .agg(F.count(F.lit(1)).alias("tx_count"),
                        money(F.sum(to_cents_decimal("amount"))).alias("revenue")))
    order = [F.col("tx_count").desc(), F.col("account_id").asc()]
    top = per_account.orderBy(*order).limit(n)
    return (top.withColumn("activity_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("activity_rank", "account_id", "tx_count", "revenue"))


def segment_city_revenue_rollup(transactions: DataFrame, accounts: DataFrame,
                                clients: DataFrame) -> DataFrame:
    """Revenue by (segment, city) with segment subtotals and a grand total."""
    facts = account_facts(transactions).join(
        account_dimension(accounts, clients).select("account_id", "segment", "city"), "account_id")
    rolled = facts.rollup("segment", "city").agg(
        F.grouping_id().alias("_g"), money(F.sum("amount_sum")).alias("total_revenue"),
        F.sum("tx_count").cast("long").alias("tx_count"))
    level = (F.when(F.col("_g") == 0, "segment_city").when(F.col("_g") == 1, "segment")
             .otherwise("all"))
    return rolled.select(level.alias("level"), "segment", "city", "total_revenue", "tx_count")


def orphan_transactions(transactions: DataFrame, accounts: DataFrame, clients: DataFrame,
                        hot_accounts=()) -> DataFrame:
    """Silver transactions that reach no silver account, or an account without a silver client."""
    reach = (accounts.select("account_id", "client_id")
             .join(clients.select("client_id", F.lit(True).alias("_has_client")), "client_id", "left")
             .withColumn("_has_account", F.lit(True)))
    joined = salted_join(transactions.select("tx_id", "account_id"), reach, "account_id",
                         hot_accounts, ["tx_id"], how="left")
    reason = (F.when(F.col("_has_account").isNull(), "no_account")
              .when(F.col("_has_client").isNull(), "no_client"))
    return (joined.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("tx_id", "account_id",
                    F.when(F.col("reason") == "no_client", F.col("client_id")).alias("client_id"),
                    "reason"))


def revenue_by_segment_point_in_time(transactions: DataFrame, accounts: DataFrame,
                                     history: DataFrame) -> DataFrame:
    """Revenue by the segment each client had on the transaction's day.

    Transactions are pre-aggregated per (account, day) before the range join
    to the client history, so the join sees one row per account and day and
    at most a handful of versions per client.
    """
    facts = account_facts(transactions, day_of("ts")).join(
        accounts.select("account_id", "client_id"), "account_id")
    versions = history.select(F.col("client_id").alias("_cid"), "valid_from", "valid_to", "segment")
    on = ((facts["client_id"] == versions["_cid"]) & facts["dt"].isNotNull()
          & (versions["valid_from"].isNull() | (versions["valid_from"] <= facts["dt"]))
          & (facts["dt"] < versions["valid_to"]))
    dated = facts.join(versions, on, "left")
    agg = dated.groupBy("segment").agg(F.sum("amount_sum").alias("_s"),
                                       F.sum("tx_count").alias("tx_count"))
    return (agg.select("segment", money(F.col("_s")).alias("total_revenue"),
                       F.col("tx_count").cast("long").alias("tx_count"),
                       money_mean(F.col("_s"), F.col("tx_count")).alias("avg_amount"))
            .orderBy(F.col("total_revenue").desc()))


def merchant_status_mix(transactions: DataFrame) -> DataFrame:
    """Final status counts and the failed share per merchant (outer spaces removed)."""
    st = F.col("status")
    agg = transactions.groupBy(trim_spaces("merchant").alias("merchant")).agg(
        F.count_if(st == "completed").alias("completed"),
        F.count_if(st == "pending").alias("pending"),
        F.count_if(st == "failed").alias("failed"),
        F.count(F.lit(1)).alias("total"))
    return agg.select("merchant", "completed", "pending", "failed",
                      (F.col("total") - F.col("completed") - F.col("pending") - F.col("failed"))
                      .alias("other"), "total",
                      (F.col("failed") / F.col("total")).alias("failed_share"))
