"""Gold jobs: enrichment, the three marts and their reports."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions.money import money, to_cents_decimal
from tierlake.jobs.inputs import (EXTRACT_DATES, hot_accounts, silver_accounts, silver_clients,
                                  silver_transactions)
from tierlake.operators import marts
from tierlake.operators.clean import bronze_transactions, clean_bronze_transactions
from tierlake.plans.colocated import store_colocated, transactions_with_accounts
from tierlake.plans.fs import replace_folder
from tierlake.plans.lake import Lake
from tierlake.plans.pipeline import MART_KEYS, build_gold, gold_row_counts
from tierlake.plans.ranking import TopClients
from tierlake.plans.serving import SEGMENT_REPORT, publish_mart, query_mart
from tierlake.session import shared_folder
from tierlake.sources.topic import read_messages

log = logging.getLogger(__name__)


def enriched_facts(spark: SparkSession, folder: str, *by) -> DataFrame:
    """Completed transactions pre-aggregated per account (and ``by``) with client attributes."""
    return marts.enriched_facts(silver_transactions(spark, folder), silver_accounts(spark, folder),
                                silver_clients(spark, folder), *by)


def enrich_completed_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Completed silver transactions with the client's name, city and segment."""
    return marts.enrich_transactions(silver_transactions(spark, folder),
                                     silver_accounts(spark, folder),
                                     silver_clients(spark, folder),
                                     hot_accounts=hot_accounts(spark, folder))


def revenue_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Total, count and mean completed amount per client segment."""
    mart = _written(marts.revenue_by_segment(enriched_facts(spark, folder)), "revenue_by_segment")
    return mart.orderBy(F.col("total_revenue").desc(), F.col("segment").asc_nulls_first())


def client_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Completed turnover per client."""
    return marts.client_revenue(enriched_facts(spark, folder))


def top_clients_per_city(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The n highest-turnover clients in each city."""
    return _written(marts.top_clients_per_city(client_revenue(spark, folder), n), "top_clients")


def city_leaderboard(spark: SparkSession, folder: str, city: str = "Тихоречье") -> DataFrame:
    """One city's top-client ranking in rank order."""
    return marts.city_leaderboard(top_clients_per_city(spark, folder), city)


def daily_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Number and revenue of completed transactions per UTC day."""
    mart = marts.daily_transactions(enriched_facts(spark, folder, marts.day_of("ts")))
    return _written(mart, "daily_transactions").orderBy(F.col("dt").asc_nulls_first())


def _written(mart: DataFrame, name: str) -> DataFrame:
    """``mart`` read back from its plain Parquet folder in a new lake."""
    return replace_folder(mart, Lake.fresh(mart.sparkSession, "marts").path("gold", name))


def gold_totals_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the segment, client and daily marts agree with the enriched rows."""
    facts = _checkpointed(enriched_facts(spark, folder, marts.day_of("ts")))
    return marts.totals_check(facts, marts.revenue_by_segment(facts), marts.client_revenue(facts),
                              marts.daily_transactions(facts))


def _checkpointed(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame that several branches read, in the shared checkpoint folder.

    The facts are small (one row per account and day) and reliably stored,
    so a lost executor does not recompute the whole enrichment.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def _silver_lake(spark: SparkSession, folder: str, label: str) -> Lake:
    """A fresh lake holding silver tables built from the source folder."""
    lake = Lake.fresh(spark, label)
    lake.table("silver", "clients").overwrite(silver_clients(spark, folder))
    lake.table("silver", "accounts").overwrite(silver_accounts(spark, folder))
    lake.table("silver", "transactions").overwrite(silver_transactions(spark, folder))
    return lake


def gold_marts_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the three marts from one enrichment; their row counts read back."""
    lake = _silver_lake(spark, folder, "gold")
    return gold_row_counts(build_gold(lake), spark)


def publish_top_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the top-clients mart as a serving table keyed by (city, rank_in_city)."""
    lake = _silver_lake(spark, folder, "serving")
    build_gold(lake)
    rows = publish_mart(spark, spark.read.parquet(lake.path("gold", "top_clients")), "top_clients",
                        MART_KEYS["top_clients"], f"{lake.root}/serving")
    log.info("serving.top_clients: %d rows", rows)
    return spark.table("serving.top_clients")


def serving_report(spark: SparkSession, folder: str) -> DataFrame:
    """The segment revenue report, run as SQL over the published serving table."""
    lake = _silver_lake(spark, folder, "serving")
    build_gold(lake)
    publish_mart(spark, spark.read.parquet(lake.path("gold", "revenue_by_segment")), "revenue_by_segment",
                 MART_KEYS["revenue_by_segment"], f"{lake.root}/serving")
    return query_mart(spark, SEGMENT_REPORT.format(namespace="serving"))


def revenue_by_account_type(spark: SparkSession, folder: str) -> DataFrame:
    """Completed revenue and count by type and status of the account, from silver tables stored by account.

    The join of every transaction with its account needs no shuffle.
    """
    root, namespace = Lake.fresh(spark, "by-account").root, f"by_account_{uuid.uuid4().hex[:12]}"
    store_colocated(silver_transactions(spark, folder), silver_accounts(spark, folder), root, namespace,
                    buckets=int(spark.conf.get("spark.sql.shuffle.partitions")))
    return (marts.completed(transactions_with_accounts(spark, namespace))
            .groupBy("acc_type", "account_status")
            .agg(money(F.sum(to_cents_decimal("amount"))).alias("total_revenue"), F.count(F.lit(1)).alias("tx_count")))


def top_clients_kept_current(spark: SparkSession, folder: str) -> DataFrame:
    """The five top clients of each city, built from the first days and then kept current.

    Messages are taken in by the days on which extracts arrive.  After the first, only
    accounts with new messages are aggregated again.
    """
    lake = Lake.fresh(spark, "ranking")
    shared_folder(spark)
    _, *cuts = EXTRACT_DATES
    bronze, accounts, clients = (lake.table("bronze", "transactions"), silver_accounts(spark, folder).checkpoint(),
                                 silver_clients(spark, folder).checkpoint())
    bronze.overwrite(bronze_transactions(read_messages(spark, folder, spread=True)))
    arrived = F.to_date("timestamp")
    ranking, before = TopClients(lake), None
    for cut in [*cuts, None]:
        rows = bronze.read() if cut is None else bronze.read().filter(arrived < F.lit(cut))
        transactions = clean_bronze_transactions(rows)
        if before is None:
            ranking.rebuild(transactions, accounts, clients)
        else:
            ranking.update(rows.filter(arrived >= F.lit(before)), transactions, accounts, clients)
        before = cut
    return ranking.read()
