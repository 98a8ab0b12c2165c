"""Landed client and account extracts, as Parquet rows or as CSV files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierlake.schemas import ACCOUNT_EXTRACT, CLIENT_EXTRACT
from tierlake.session import table_path


def read_source_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def client_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Client rows of every daily extract, one row per landed CSV line."""
    return read_source_table(spark, folder, "client_extract").select(*CLIENT_EXTRACT.names)


def account_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Account rows of every daily extract, one row per landed CSV line."""
    return read_source_table(spark, folder, "account_extract").select(*ACCOUNT_EXTRACT.names)


# CSV options that keep a landed line exactly: header, UTF-8, NULL as an empty
# unquoted field, leading and trailing spaces preserved.
CSV_READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "escape": '"',
}
CSV_WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "quoteAll": "false",
    "nullValue": "",
    "emptyValue": '""',
}


# The reader returns this marker for a quoted empty field ("") so that it can be
# told apart from an unquoted empty field (NULL); it is mapped back to "".
QUOTED_EMPTY = "\u0000"


class MissingColumns(ValueError):
    """A landed file's header lacks a declared column."""


def read_csv_text(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Landed CSV files with every column as text, named by the header.

    An empty unquoted field reads as NULL; a quoted empty field stays "".  All
    files under ``path`` must have the same header; reading another one fails.
    Pass ``line_breaks=False`` for files without line breaks inside fields, so that
    large files are read by many tasks.
    """
    options = CSV_READ_OPTIONS | {"multiLine": str(line_breaks).lower()}
    header = spark.read.options(**options).csv(path).columns
    raw = (spark.read.options(**options).option("nullValue", "").option("emptyValue", QUOTED_EMPTY)
           .option("enforceSchema", "false")
           .schema(T.StructType([T.StructField(name, T.StringType()) for name in header])).csv(path))
    return raw.select(*[F.when(raw[f"`{name}`"] == QUOTED_EMPTY, F.lit("")).otherwise(raw[f"`{name}`"]).alias(name)
                        for name in header])


def read_extract_csv(spark: SparkSession, path: str, schema: T.StructType, extract_date: dt.date | None = None,
                     line_breaks: bool = True) -> DataFrame:
    """Read landed CSV extract files, matching the declared columns by header name.

    A value of the wrong type is NULL.  Files without an ``extract_date`` get the
    given one.  See ``read_csv_text`` for the rest.
    """
    raw = read_csv_text(spark, path, line_breaks)
    given = {} if extract_date is None else {"extract_date": F.lit(extract_date)}
    missing = [name for name in schema.names if name not in raw.columns and name not in given]
    if missing:
        raise MissingColumns(f"{path} has no column {', '.join(missing)}")

    def value(field: T.StructField) -> Column:
        if field.name in given:
            return given[field.name]
        text = F.col(f"`{field.name}`")
        return text if isinstance(field.dataType, T.StringType) else text.try_cast(field.dataType)

    return raw.select(*[value(field).alias(field.name) for field in schema])


def write_extract_csv(df: DataFrame, path: str, rows_per_file: int = 5_000_000) -> None:
    """Write extract rows as UTF-8 CSV files with a header into a new folder.

    NULL becomes an empty unquoted field, an empty string a quoted one, and
    leading or trailing spaces are kept, so reading back gives the same rows.
    No file has more than ``rows_per_file`` rows, as a file with line breaks
    inside fields is read by one task.
    """
    (df.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file)
     .options(**CSV_WRITE_OPTIONS).csv(path))
