"""One Python function per row, inside tasks that Spark schedules."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_BATCH = 2000


def map_rows(df: DataFrame, columns: list[str | Column], start: Callable[[], Callable[..., tuple]],
             schema: str) -> DataFrame:
    """One output row of ``schema`` per row of ``df``.

    ``start`` runs once per task and returns the function that gets the values
    of ``columns`` and returns the output row.  Only one row's values are held
    as Python objects at a time, so a task's memory follows its longest text.
    """
    def many() -> Callable[..., Iterable[tuple]]:
        one = start()
        return lambda *values: (one(*values),)

    return flat_map_rows(df, columns, many, schema)


def flat_map_rows(df: DataFrame, columns: list[str | Column],
                  start: Callable[[], Callable[..., Iterable[tuple]]], schema: str) -> DataFrame:
    """As ``map_rows``, with any number of output rows for each input row."""
    fields = arrow_fields(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        out: list[tuple] = []
        for batch in batches:
            for i in range(batch.num_rows):
                out.extend(function(*(column[i].as_py() for column in batch.columns)))
                if len(out) >= ROWS_PER_BATCH:
                    yield to_batch(out, fields)
                    out = []
        if out:
            yield to_batch(out, fields)

    return df.select(*columns).mapInArrow(run, schema)


def arrow_fields(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def to_batch(rows: list[tuple], fields: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(values, type=field.type) for values, field in zip(columns, fields, strict=True)],
        schema=fields)
