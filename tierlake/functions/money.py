"""Exact money arithmetic.

Amounts carry at most two decimals.  Summing them as DECIMAL keeps every sum
exact in cents whatever the summation order, so results do not depend on
partitioning; rounding half up happens once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(24,2)"


def to_cents_decimal(amount: str | Column) -> Column:
    """An amount as an exact two-decimal value (rounded half up from its double)."""
    c = F.col(amount) if isinstance(amount, str) else amount
    return c.cast(CENTS)


def money(total: Column) -> Column:
    """A DECIMAL total rounded half up to 2 decimals, as a double."""
    return F.round(total, 2).cast("double")


def money_mean(total: Column, count: Column) -> Column:
    """total / count rounded half up to cents, computed exactly in integers.

    With S the total in cents and n the count, the mean in cents is
    floor((2|S| + n) / 2n) with the sign of S.
    """
    cents = F.abs(total * 100).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    numerator = cents * 2 + n
    denominator = n * 2
    # Exact floor division: subtract the remainder before dividing.
    whole = ((numerator - numerator % denominator) / denominator).cast("decimal(38,0)")
    signed = F.when(total < 0, -whole).otherwise(whole)
    return F.when(count > 0, (signed / 100).cast("decimal(38,2)").cast("double"))
