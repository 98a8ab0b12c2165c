"""Landing extract files whose types, dates or completeness can't be taken for granted."""

from __future__ import annotations

import datetime as dt
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierlake.operators.upsert import assert_unique
from tierlake.plans.lake import Lake
from tierlake.plans.tables import VersionedTable
from tierlake.sources.extracts import read_csv_text, read_extract_csv
from tierlake.sources.inference import profile_columns, with_inferred_types

PROFILE_SCHEMA = ("source string, column_name string, inferred_type string, filled bigint, "
                  "whole_numbers bigint, numbers bigint, dates bigint")


def land_with_inferred_types(lake: Lake, csv_paths: dict[str, str], line_breaks: bool = True) -> DataFrame:
    """Land each source's CSV files in the bronze table of its name, in the types found for its columns.

    Returns one row per source and column: the type, and how many values would
    fit the other types.  A column with one bad date is text, and ``filled`` minus
    ``dates`` tells that there is one.
    """
    rows = []
    for source, path in csv_paths.items():
        texts = read_csv_text(lake.spark, path, line_breaks)
        profiles = profile_columns(texts)
        lake.table("bronze", source).overwrite(with_inferred_types(texts, profiles), replace_schema=True)
        for profile in profiles:
            name, *counts = astuple(profile)
            rows.append((source, name, profile.inferred_type, *counts))
    return lake.spark.createDataFrame(rows, PROFILE_SCHEMA)


def land_undated_files(table: VersionedTable, files: dict[dt.date, str], schema: T.StructType,
                       line_breaks: bool = True) -> dict[dt.date, int]:
    """Land CSV files that don't carry their ``extract_date``; return the rows landed per date.

    ``files`` gives the date of each path.  Columns are matched by header name, so
    their order doesn't matter.  All headers are checked first: one that lacks a
    column of ``schema`` raises ``MissingColumns``, and nothing is landed.  Landing a
    date again replaces that date's rows; the files of all other dates stay as
    they are, as the table is partitioned by date.
    """
    landed = {day: read_extract_csv(table.spark, path, schema, day, line_breaks) for day, path in files.items()}
    counts = {}
    for day, rows in sorted(landed.items()):
        if not table.exists():
            commit = table.overwrite(rows, operation="land", params={"extract_date": day},
                                     partition_by=["extract_date"])
        else:
            before = table.read().filter(F.col("extract_date") == F.lit(day)).count()
            commit = table.replace_partitions(rows, "extract_date", lambda value, day=day: value != str(day), before,
                                              operation="land", params={"extract_date": day})
        counts[day] = commit.rows_written
    return counts


@dataclass(frozen=True)
class LoadResult:
    """What became of a delivery: its rows, the keys it lacks, and the table's rows afterwards."""

    rows: int
    missing: int
    accepted: bool
    table_rows: int


def guarded_load(table: VersionedTable, delivery: DataFrame, key: str, limit_percent: int = 10,
                 params: dict | None = None) -> LoadResult:
    """Replace ``table`` by a full ``delivery``, unless too many of the table's keys are missing from it.

    The delivery is written first, where readers don't see it, and checked as it was
    written.  If it lacks more than ``limit_percent`` of the table's rows, it is
    refused: the table stays as it was, and ``table.refused()`` lists the delivery
    for inspection.  Otherwise it becomes the next version without another
    write.  The first delivery is always accepted.  A key that is NULL or repeated in
    the delivery raises an error.
    """
    written = table.stage(delivery)
    staged = table.read_staged(written)
    assert_unique(staged, [key], "delivery")
    if staged.filter(F.col(key).isNull()).limit(1).count():
        raise ValueError(f"the delivery has a row without {key}")
    current = table.latest()
    missing = 0 if current is None else table.read().join(staged, key, "left_anti").count()
    accepted = current is None or missing * 100 <= limit_percent * current.table_rows
    if accepted:
        current = table.publish(written, "guarded load", params)
    else:
        table.refuse(written, f"{missing} of {current.table_rows} keys are missing", params)
    return LoadResult(written.rows, missing, accepted, current.table_rows)
