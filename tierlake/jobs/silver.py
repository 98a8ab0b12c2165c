"""Silver jobs: cleaned, versioned tables of clients, accounts and transactions."""

from __future__ import annotations

import logging
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.jobs.inputs import (EXTRACT_DATES, silver_accounts, silver_clients,
                                  silver_transactions)
from tierlake.operators import repair
from tierlake.operators.clean import clean_accounts, parse_messages, valid_transactions
from tierlake.operators.quality import quarantine_messages
from tierlake.operators.upsert import assert_unique, upsert_latest
from tierlake.plans.lake import Lake
from tierlake.plans.sharing import write_shared_copies
from tierlake.session import conform_session
from tierlake.sources.extracts import account_extract
from tierlake.sources.topic import read_messages

log = logging.getLogger(__name__)


def _write_and_read(lake: Lake, name: str, df: DataFrame, **params) -> DataFrame:
    table = lake.table("silver", name)
    commit = table.overwrite(df, params=params)
    log.info("silver %s: version %d, %d rows written", name, commit.version, commit.rows_written)
    return table.read()


def clean_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver clients for the 2026-12-15 extract as a new table version."""
    return _write_and_read(Lake.fresh(spark, "silver"), "clients", silver_clients(spark, folder))


def clean_accounts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver accounts for the 2026-12-15 extract as a new table version."""
    return _write_and_read(Lake.fresh(spark, "silver"), "accounts", silver_accounts(spark, folder))


def clean_transactions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver transactions from the whole topic as a new table version."""
    return _write_and_read(Lake.fresh(spark, "silver"), "transactions",
                           silver_transactions(spark, folder))


def _versioned_clients(spark: SparkSession, folder: str) -> Lake:
    lake = Lake.fresh(spark, "silver-versions")
    table = lake.table("silver", "clients")
    for day in EXTRACT_DATES:
        table.overwrite(silver_clients(spark, folder, day), params={"extract_date": day})
    return lake


def silver_clients_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild silver clients once per extract date; list the table's commits."""
    return _versioned_clients(spark, folder).table("silver", "clients").history()


def silver_time_travel(spark: SparkSession, folder: str, version: int = 0) -> DataFrame:
    """Read an earlier version of silver clients after later overwrites."""
    return _versioned_clients(spark, folder).table("silver", "clients").read(version)


def accounts_upsert_from_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every daily account extract, in date order, into one silver accounts table.

    Each extract is one commit: known accounts are updated when the extract
    is not older than the stored row, unseen accounts inserted, none deleted.
    """
    lake = Lake.fresh(spark, "silver-upsert")
    table = lake.table("silver", "accounts")
    extract = account_extract(spark, folder)
    days = sorted(r[0] for r in extract.select("extract_date").distinct().collect())
    for day in days:
        source = clean_accounts(extract, day).withColumn("last_extract_date", F.lit(day).cast("date"))
        assert_unique(source, ["account_id"])
        if not table.exists():
            table.overwrite(source, operation="merge", params={"extract_date": day})
        else:
            merged = upsert_latest(table.read(), source, "account_id", "last_extract_date")
            table.replace(merged, operation="merge", params={"extract_date": day})
    return table.read()


def table_preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The n smallest tx_id rows of silver transactions, in key order (a top-n, not a scan)."""
    return silver_transactions(spark, folder).orderBy("tx_id").limit(n)


def replay_repaired_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Repair rejected messages and merge them into silver; the transactions that this changes.

    Messages that can't be repaired stay in the quarantine.
    """
    conform_session(spark)
    lake, messages = Lake.fresh(spark, "repair"), read_messages(spark, folder, spread=True)
    silver, quarantine = lake.table("silver", "transactions"), lake.table("bronze", "tx_quarantine")
    silver.overwrite(repair.latest_with_arrival(valid_transactions(parse_messages(messages))))
    quarantine.overwrite(quarantine_messages(messages))
    repaired = repair.repair_messages(quarantine.read())
    before = silver.read()
    silver.replace(repair.merge_repaired(before, repaired), operation="merge")
    accepted = valid_transactions(repaired).select("partition", "offset").distinct()
    quarantine.replace(quarantine.read().join(accepted, ["partition", "offset"], "left_anti"), operation="repair")
    return repair.changed_transactions(before, silver.read())


def pseudonymised_lake_copy(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """Silver tables copied without names and ids, joined by their keys.

    Without ``secret`` a new one is drawn and forgotten, so no later copy has the same keys.
    """
    copies = write_shared_copies(
        {"transactions": silver_transactions(spark, folder), "accounts": silver_accounts(spark, folder),
         "clients": silver_clients(spark, folder)}, Lake.fresh(spark, "shared"), secret or secrets.token_hex(32))
    return copies["transactions"].join(copies["accounts"].select("account_key", "client_key"), "account_key", "left") \
        .join(copies["clients"].select("client_key", "city", "segment"), "client_key", "left") \
        .select("tx_id", "account_key", "client_key", "amount", "tx_type", "merchant", "status", "ts",
                "city", "segment")
