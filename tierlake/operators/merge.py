"""Merging a table with changes: updates, deletes and inserts decided by ordered clauses.

The target is joined once with the source.  For each row the first clause that
applies decides, and rows without one stay as they are (or aren't inserted).
Conditions and values are SQL text or columns that call the two rows ``target``
and ``source``, such as ``"source.changed_on > target.changed_on"``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Update:
    """Set columns of rows in both; without ``values``, every column that the source has."""

    when: str | Column = "true"
    values: dict[str, str | Column] | None = None


@dataclass(frozen=True)
class Delete:
    """Remove rows in both."""

    when: str | Column = "true"


@dataclass(frozen=True)
class Insert:
    """Add rows that only the source has; columns without a value are NULL."""

    when: str | Column = "true"
    values: dict[str, str | Column] | None = None


@dataclass(frozen=True)
class UpdateUnmatched:
    """Set columns of rows that only the target has."""

    values: dict[str, str | Column]
    when: str | Column = "true"


@dataclass(frozen=True)
class DeleteUnmatched:
    """Remove rows that only the target has."""

    when: str | Column = "true"


Clause = Update | Delete | Insert | UpdateUnmatched | DeleteUnmatched


def merge(target: DataFrame, source: DataFrame, keys: Sequence[str], clauses: Sequence[Clause]) -> DataFrame:
    """``target`` after applying ``source``, with the columns and types of ``target``.

    Rows match if all ``keys`` are equal; NULL equals nothing.  If several source rows
    match a target row and a clause applies to one of them, it isn't clear which of them
    counts, and reading the result raises an error.  Repeated target rows are each changed,
    and source rows that match nothing are each inserted.
    """
    same_key = Window.partitionBy(*keys)  # leaves the source dealt out as the join needs it
    theirs = source.select(_row(source).alias("source"), F.count(F.lit(1)).over(same_key).alias("copies"),
                           F.row_number().over(same_key.orderBy(*keys)).alias("copy"))
    mine = target.select(_row(target).alias("target"))
    same = reduce(and_, [F.col(f"target.`{key}`") == F.col(f"source.`{key}`") for key in keys])
    both = mine.join(theirs, same, "full_outer")
    both = both.withColumn("clause", _first_clause(clauses))
    deletes = [i for i, clause in enumerate(clauses) if isinstance(clause, Delete | DeleteUnmatched)]
    kept = both.filter(F.when(F.col("target").isNull(), F.col("clause").isNotNull())
                       .when(F.col("clause").isNull(), F.coalesce("copy", F.lit(1)) == 1)
                       .otherwise(~F.col("clause").isin(deletes)))
    return kept.select(*[_merged_value(field, source.columns, clauses).alias(field.name) for field in target.schema])


def _row(df: DataFrame) -> Column:
    return F.struct(*[F.col(f"`{name}`") for name in df.columns])


def _column(value: str | Column) -> Column:
    return F.expr(value) if isinstance(value, str) else value


def _first_clause(clauses: Sequence[Clause]) -> Column:
    """The number of the clause that decides a joined row, or NULL."""
    in_target, in_source = F.col("target").isNotNull(), F.col("source").isNotNull()
    rows = {Update: in_target & in_source, Delete: in_target & in_source, Insert: ~in_target,
            UpdateUnmatched: ~in_source, DeleteUnmatched: ~in_source}
    first = F.coalesce(*[F.when(rows[type(clause)] & _column(clause.when), F.lit(i))
                         for i, clause in enumerate(clauses)], F.lit(None).cast("int"))
    ambiguous = in_target & (F.col("copies") > 1) & first.isNotNull()
    return F.when(ambiguous, F.raise_error(F.lit("several source rows match one target row")).cast("int")) \
        .otherwise(first)


def _merged_value(field: T.StructField, source_columns: list[str], clauses: Sequence[Clause]) -> Column:
    """What a column holds after the clause that decides the row."""
    old = F.col(f"target.`{field.name}`")  # NULL in an inserted row
    value = old
    for i, clause in enumerate(clauses):
        if isinstance(clause, Delete | DeleteUnmatched):
            continue
        given = clause.values
        if given is None:
            given = {name: F.col(f"source.`{name}`") for name in source_columns}
        if field.name in given:
            value = F.when(F.col("clause") == i, _column(given[field.name]).cast(field.dataType)).otherwise(value)
    return value
