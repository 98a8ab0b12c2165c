"""Repair of rejected transaction messages whose id or amount is only written wrongly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.functions.parsing import decode_event, event_fields
from tierlake.operators.clean import keep_latest, valid_transactions
from tierlake.operators.merge import Insert, Update, merge
from tierlake.schemas import SILVER_TX_COLUMNS, TX_EVENT

ID_TEXT = r"^x?[0-9]+\z"
AMOUNT_TEXT = r"^[0-9]+([.,][0-9]{1,2})?\z"
ARRIVAL = ["timestamp", "partition", "offset"]


def _text(field: str) -> Column:
    """A field's text if it was sent as text, else NULL."""
    value = F.col("_e")[field]
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def repair_messages(rejected: DataFrame) -> DataFrame:
    """Parsed fields of rejected messages, with two repairs; the raw ``value`` stays beside them.

    An id sent as text, digits after an optional ``x``, becomes that number if it fits 64 bits.
    An amount sent as text, with up to two decimals after a comma or dot, becomes that number.
    Nothing else is repaired.
    """
    tx_id, amount = _text("tx_id"), _text("amount")
    repaired = {
        "tx_id": F.when(tx_id.rlike(ID_TEXT), F.ltrim(tx_id, F.lit("x")).try_cast("long")),
        "amount": F.when(amount.rlike(AMOUNT_TEXT), F.translate(amount, ",", ".").try_cast("double"))}
    fields = [F.coalesce(column, repaired[name]).alias(name) if name in repaired else column.alias(name)
              for name, column in zip(TX_EVENT.names, event_fields("_e"), strict=True)]
    return rejected.withColumn("_e", decode_event("value")).select(*ARRIVAL, "value", *fields)


def latest_with_arrival(valid: DataFrame) -> DataFrame:
    """The latest message of each transaction, with where and when it arrived."""
    return keep_latest(valid, "tx_id", [], [*ARRIVAL, *SILVER_TX_COLUMNS[1:]])


def merge_repaired(silver: DataFrame, repaired: DataFrame) -> DataFrame:
    """``silver`` (with arrivals) after repaired messages took the places due to them.

    A repaired message that arrived before the stored one changes nothing, nor does a second replay.
    """
    def arrival(side: str) -> Column:
        return F.struct(*[F.col(f"{side}.{name}") for name in ARRIVAL])

    newest = latest_with_arrival(valid_transactions(repaired))
    return merge(silver, newest, ["tx_id"], [Update(arrival("source") > arrival("target")), Insert()])


def changed_transactions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Transactions that are new in ``after`` or differ from ``before``, with ``change``."""
    old = before.select("tx_id", F.struct(*SILVER_TX_COLUMNS).alias("old"))
    both = after.select(*SILVER_TX_COLUMNS, F.struct(*SILVER_TX_COLUMNS).alias("now")).join(old, "tx_id", "left")
    return both.filter(~F.col("now").eqNullSafe(F.col("old"))).select(
        *SILVER_TX_COLUMNS, F.when(F.col("old").isNull(), "new").otherwise("changed").alias("change"))
