"""Column types of landed text that nobody declared."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.functions.parsing import strict_date

WHOLE_NUMBER = r"^-?[0-9]+\z"
NUMBER = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\z"


@dataclass(frozen=True)
class ColumnProfile:
    """How many values of a text column there are, and how many fit each type."""

    column_name: str
    filled: int
    whole_numbers: int
    numbers: int
    dates: int

    @property
    def inferred_type(self) -> str:
        """The narrowest type that fits every value, so that none is lost; text if there are none."""
        fitting = {"bigint": self.whole_numbers, "double": self.numbers, "date": self.dates}
        return next((name for name, fit in fitting.items() if fit == self.filled > 0), "string")


def as_whole_number(text: Column) -> Column:
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("bigint"))


def as_number(text: Column) -> Column:
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


CONVERSIONS = {"bigint": as_whole_number, "double": as_number, "date": strict_date, "string": lambda text: text}


def profile_columns(texts: DataFrame) -> list[ColumnProfile]:
    """Profile every column of ``texts`` in one pass over all rows.

    Whole numbers are digits with an optional minus that fit 64 bits, and dates
    are real days written yyyy-MM-dd.  Values with spaces around them are text.
    """
    measures = []
    for name in texts.columns:
        text = F.col(f"`{name}`")
        measures += [F.count(value) for value in (text, as_whole_number(text), as_number(text), strict_date(text))]
    counts = texts.agg(*[measure.alias(f"m{i}") for i, measure in enumerate(measures)]).first() if measures else ()
    return [ColumnProfile(name, *counts[4 * i:4 * i + 4]) for i, name in enumerate(texts.columns)]


def with_inferred_types(texts: DataFrame, profiles: list[ColumnProfile]) -> DataFrame:
    """``texts`` with every column in the type its profile found."""
    return texts.select(*[CONVERSIONS[p.inferred_type](F.col(f"`{p.column_name}`")).alias(p.column_name)
                          for p in profiles])
