"""Copies of silver tables for people who may not learn who the clients are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.plans.lake import Lake

BLOCK_BYTES = 64  # of SHA-256


def keyed_digest(text: Column, secret: str) -> Column:
    """HMAC-SHA-256 of ``text`` in lowercase hex, from built-in functions; NULL stays NULL."""
    key = secret.encode()
    if not 16 <= len(key) <= BLOCK_BYTES:
        raise ValueError(f"the secret must have 16 to {BLOCK_BYTES} bytes")
    inner, outer = (F.lit(bytearray(byte ^ pad for byte in key.ljust(BLOCK_BYTES, b"\0"))) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def without_identity(df: DataFrame, secret: str) -> DataFrame:
    """``df`` without names, and with keys in place of account and client ids.

    Equal ids of a kind have equal keys in every table.  An account and a client of the
    same number have different ones.  Without the secret, no key can be computed from an id.
    """
    keys = {f"{kind}_id": keyed_digest(F.concat(F.lit(f"{kind}:"), F.col(f"{kind}_id").cast("string")), secret)
            .alias(f"{kind}_key") for kind in ("account", "client")}
    return df.select(*[keys.get(name, F.col(name)) for name in df.columns if name != "full_name"])


def write_shared_copies(tables: dict[str, DataFrame], lake: Lake, secret: str) -> dict[str, DataFrame]:
    """The tables without identity, written to ``lake`` and read back; the secret is stored nowhere."""
    copies = {}
    for name, df in tables.items():
        table = lake.table("silver", name)
        table.overwrite(without_identity(df, secret), operation="share")
        copies[name] = table.read()
    return copies
