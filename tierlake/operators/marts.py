"""Gold marts over completed transactions joined to accounts and clients.

The marts are sums and counts, so they are computed from *facts*: rows of
(dimensions..., amount_sum, tx_count).  A fact row is either one enriched
transaction or a pre-aggregate of many.  Pre-aggregating transactions per
account before joining them to the account dimension keeps the join
account-sized and collapses the busiest account map-side, so neither the
join nor the final aggregate sees a hot key.  Amount sums are exact DECIMAL
cents, so every grouping order gives the same totals.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlake.functions.money import money, money_mean, to_cents_decimal
from tierlake.operators.skew import salted_join

COMPLETED = "completed"
ENRICHED_COLUMNS = ["tx_id", "account_id", "client_id", "amount", "tx_type", "merchant", "ts",
                    "full_name", "city", "segment"]


def completed(transactions: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Transactions whose final status is exactly ``status`` (case-sensitive)."""
    return transactions.filter(F.col("status") == F.lit(status))


def account_dimension(accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """One row per silver account that reaches a silver client, with client attributes."""
    return (accounts.select("account_id", "client_id")
            .join(clients.select("client_id", "full_name", "city", "segment"), "client_id")
            .select("account_id", "client_id", "full_name", "city", "segment"))


def enrich_transactions(transactions: DataFrame, accounts: DataFrame, clients: DataFrame,
                        status: str = COMPLETED, hot_accounts=()) -> DataFrame:
    """Transactions of one status with their account's client name, city and segment.

    A transaction without a silver account, or whose account has no silver
    client, is dropped.  The account's own status is ignored.  ``hot_accounts``
    lists accounts carrying a large share of rows; their rows are salted
    across tasks in the join.
    """
    facts = completed(transactions, status).drop("status")
    dims = account_dimension(accounts, clients)
    return salted_join(facts, dims, "account_id", hot_accounts, ["tx_id"]).select(*ENRICHED_COLUMNS)


def as_facts(enriched: DataFrame) -> DataFrame:
    """Enriched rows as facts: each row carries its amount and a count of one."""
    return (enriched.withColumn("amount_sum", to_cents_decimal("amount"))
            .withColumn("tx_count", F.lit(1).cast("long")))


def account_facts(transactions: DataFrame, *by: str | F.Column, status: str = COMPLETED) -> DataFrame:
    """Completed transactions pre-aggregated per account (and ``by`` columns)."""
    return (completed(transactions, status)
            .groupBy("account_id", *by)
            .agg(F.sum(to_cents_decimal("amount")).alias("amount_sum"),
                 F.count(F.lit(1)).alias("tx_count")))


def enriched_facts(transactions: DataFrame, accounts: DataFrame, clients: DataFrame,
                   *by: str | F.Column, status: str = COMPLETED) -> DataFrame:
    """Per-account pre-aggregates joined to the account dimension.

    Equivalent, for sums and counts, to aggregating the enriched rows.
    """
    return account_facts(transactions, *by, status=status).join(
        account_dimension(accounts, clients), "account_id")


def day_of(ts: str = "ts") -> F.Column:
    """UTC calendar date of a timestamp (the session time zone is UTC)."""
    return F.to_date(F.col(ts)).alias("dt")


def revenue_by_segment(facts: DataFrame) -> DataFrame:
    """Total, count and mean amount per segment, largest revenue first."""
    agg = facts.groupBy("segment").agg(F.sum("amount_sum").alias("_s"),
                                       F.sum("tx_count").alias("tx_count"))
    return (agg.select("segment", money(F.col("_s")).alias("total_revenue"),
                       F.col("tx_count").cast("long").alias("tx_count"),
                       money_mean(F.col("_s"), F.col("tx_count")).alias("avg_amount"))
            .orderBy(F.col("total_revenue").desc(), F.col("segment").asc_nulls_first()))


def client_revenue(facts: DataFrame) -> DataFrame:
    """Completed turnover per client."""
    return (facts.groupBy("client_id", "full_name", "city")
            .agg(money(F.sum("amount_sum")).alias("revenue")))


def top_n_per_group(df: DataFrame, group: list[str], order: list[F.Column], n: int,
                    rank_name: str) -> DataFrame:
    """Rows ranked 1..n (no gaps, no shared ranks) within each group.

    The rank filter sits right on the window, so Spark applies a group limit
    before the shuffle: each task forwards at most n rows per group, which
    keeps a group holding a third of the rows from landing in one task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w).cast("int"))
            .filter(F.col(rank_name) <= n))


def top_clients_per_city(client_rev: DataFrame, n: int = 5) -> DataFrame:
    """The n highest-turnover clients of each city; ties go to the smaller client_id."""
    return top_n_per_group(client_rev, ["city"],
                           [F.col("revenue").desc(), F.col("client_id").asc()], n,
                           "rank_in_city").select("client_id", "full_name", "city", "revenue",
                                                  "rank_in_city")


def city_leaderboard(top: DataFrame, city: str = "Тихоречье") -> DataFrame:
    """One city's ranking in rank order; the city is matched exactly."""
    return top.filter(F.col("city") == F.lit(city)).orderBy("rank_in_city")


def daily_transactions(facts: DataFrame) -> DataFrame:
    """Count and revenue per UTC day; NULL ts gives one NULL day; ascending, NULL first."""
    agg = facts.groupBy("dt").agg(F.sum("tx_count").alias("tx_count"),
                                  F.sum("amount_sum").alias("_s"))
    return (agg.select("dt", F.col("tx_count").cast("long").alias("tx_count"),
                       money(F.col("_s")).alias("daily_revenue"))
            .orderBy(F.col("dt").asc_nulls_first()))


def totals_check(enriched_facts_df: DataFrame, segment_mart: DataFrame, client_mart: DataFrame,
                 daily_mart: DataFrame) -> DataFrame:
    """One row comparing the marts' totals with the enriched transactions.

    Each input is reduced to one partial row; the partial rows are stacked
    and folded into the report row by one more tiny aggregate.
    """
    parts = [
        enriched_facts_df.agg(F.sum("amount_sum").alias("e_s"),
                              F.sum("tx_count").alias("e_n")),
        segment_mart.agg(F.sum(to_cents_decimal("total_revenue")).alias("s_s"),
                         F.sum("tx_count").alias("s_n")),
        client_mart.agg(F.sum(to_cents_decimal("revenue")).alias("c_s")),
        daily_mart.agg(F.sum(to_cents_decimal("daily_revenue")).alias("d_s"),
                       F.sum("tx_count").alias("d_n")),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    zero = F.lit(0).cast("decimal(38,2)")
    folded = stacked.agg(*[F.coalesce(F.max(c).cast("decimal(38,2)"), zero).alias(c)
                           for c in ("e_s", "s_s", "c_s", "d_s")],
                         *[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c)
                           for c in ("e_n", "s_n", "d_n")])
    e, s, c, d = (F.col(x) for x in ("e_s", "s_s", "c_s", "d_s"))
    return folded.select(
        money(e).alias("enriched_revenue"), money(s).alias("segment_revenue"),
        money(c).alias("client_revenue_total"), money(d).alias("daily_revenue"),
        F.col("e_n").alias("enriched_count"), F.col("s_n").alias("segment_count"),
        F.col("d_n").alias("daily_count"),
        ((e == s) & (e == c) & (e == d) & (F.col("e_n") == F.col("s_n"))
         & (F.col("e_n") == F.col("d_n"))).alias("agree"))
