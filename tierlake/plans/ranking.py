"""The top clients of each city, kept right from changed accounts alone.

A full rebuild aggregates every transaction.  Here the turnover of each account is
kept in a table, and an update computes it anew only for accounts that changed.
A ranking can't be corrected from the ranking itself: when a client's turnover falls
or a client moves away, someone below the last place moves up.  So the cities of all
changed accounts, before and after the change, are ranked again from the kept turnover.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.operators import marts
from tierlake.plans.lake import Lake

CITY_GROUPS = 256


def city_group() -> Column:
    """A number for the storage folder of a city's accounts; folder names can't tell "" from NULL."""
    return F.pmod(F.xxhash64("city"), F.lit(CITY_GROUPS)).cast("int")


class TopClients:
    """The first ``n`` clients by completed turnover in each city."""

    def __init__(self, lake: Lake, n: int = 5) -> None:
        self.turnover = lake.table("gold", "account_turnover")
        self.ranking = lake.table("gold", "top_clients_current")
        self.n = n

    def rebuild(self, transactions: DataFrame, accounts: DataFrame, clients: DataFrame) -> None:
        """Start from all silver transactions, accounts and clients."""
        facts = self._facts(transactions, accounts, clients)
        self.turnover.overwrite(facts, partition_by=["city_group"])
        self.ranking.overwrite(self._ranked(self.turnover.read()))

    def update(self, changed: DataFrame, transactions: DataFrame, accounts: DataFrame, clients: DataFrame) -> None:
        """Bring turnover and ranking up to date, given the ``account_id`` of every changed account.

        An account has changed if a transaction of it, the account itself or its client was
        added, removed or altered.  The other arguments are the silver tables as they are now.
        """
        changed = changed.select("account_id").filter("account_id IS NOT NULL").distinct()
        before = self.turnover.read()
        facts = self._facts(transactions.join(changed, "account_id", "left_semi"),
                            accounts.join(changed, "account_id", "left_semi"), clients).checkpoint()
        cities = before.join(changed, "account_id", "left_semi").select("city_group", "city") \
            .unionByName(facts.select("city_group", "city")).distinct().checkpoint()
        groups = [row[0] for row in cities.select("city_group").distinct().collect()]  # at most CITY_GROUPS
        if not groups:
            return
        touched = before.filter(F.col("city_group").isin(groups))
        names = {str(group) for group in groups}
        self.turnover.replace_partitions(
            touched.join(changed, "account_id", "left_anti").unionByName(facts), "city_group",
            lambda value: value not in names, touched.count(), operation="update")
        again = cities.select(F.col("city").alias("again"))
        now = self.turnover.read().filter(F.col("city_group").isin(groups))
        same_city = F.col("city").eqNullSafe(F.col("again"))
        self.ranking.replace(self.ranking.read().join(again, same_city, "left_anti")
                             .unionByName(self._ranked(now.join(again, same_city, "left_semi"))), operation="update")

    def read(self) -> DataFrame:
        return self.ranking.read()

    def _facts(self, transactions: DataFrame, accounts: DataFrame, clients: DataFrame) -> DataFrame:
        return marts.enriched_facts(transactions, accounts, clients) \
            .select("account_id", "client_id", "full_name", "city", "amount_sum", city_group().alias("city_group"))

    def _ranked(self, facts: DataFrame) -> DataFrame:
        return marts.top_clients_per_city(marts.client_revenue(facts), self.n)
