"""CSV export and JSON messages round-trip without loss."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.helpers import clients
from tierlake.jobs import exchange
from tierlake.jobs.inputs import silver_transactions
from tierlake.plans.lake import Lake
from tierlake.schemas import CLIENT_EXTRACT, SILVER_TX_COLUMNS
from tierlake.sources.extracts import MissingColumns, read_extract_csv, write_extract_csv
from tierlake.sources.messages import as_messages, decode_transactions, encode_transaction


def test_csv_keeps_awkward_values(spark):
    # Made-up names and cities with separators, quotes, line breaks and padding.
    rows = [(1, 'Ann "Q", Jr.', "  ", "mass", "31-02-2026"), (2, "Line\nbreak", " Сочи ", None, None),
            (None, "", "a,b", "private", "2026-01-01"), (4, "  lead", "trail  ", "x", "")]
    df = clients(spark, rows)
    path = Lake.fresh(spark, "csv-test").staging("clients")
    write_extract_csv(df, path)
    back = read_extract_csv(spark, path, CLIENT_EXTRACT)
    def key(r):
        return tuple((x is None, str(x)) for x in r)
    assert sorted(map(tuple, back.collect()), key=key) == sorted(map(tuple, df.collect()), key=key)


def test_csv_columns_are_matched_by_header(spark):
    day = dt.date(2026, 12, 15)
    df = clients(spark, [(1, "Ann", "Сочи", "mass", "2026-01-01"), (2, "Bob", "", None, None)], day)
    folder = Lake.fresh(spark, "csv-header-test")
    undated = df.select("reg_date", "segment", "city", "full_name", "client_id")
    write_extract_csv(undated, folder.staging("undated"))
    back = read_extract_csv(spark, folder.staging("undated"), CLIENT_EXTRACT, day)
    assert sorted(back.collect()) == sorted(df.collect())
    write_extract_csv(undated.drop("city"), folder.staging("short"))
    with pytest.raises(MissingColumns, match="city"):
        read_extract_csv(spark, folder.staging("short"), CLIENT_EXTRACT, day)


def test_extract_csv_job_round_trips_every_row(spark, sf001):
    got = exchange.export_extract_csv(spark, sf001)
    src = spark.read.parquet(f"{sf001}/client_extract.parquet")
    assert got.count() == src.count()
    assert got.exceptAll(src.select(*CLIENT_EXTRACT.names)).count() == 0
    assert src.select(*CLIENT_EXTRACT.names).exceptAll(got).count() == 0


def test_json_messages_keep_every_field_and_nulls(spark):
    rows = [(1, 2, 12.5, None, "M ", "completed", dt.datetime(2026, 12, 1, 10, 0, 0, 1)),
            (3, 4, 1e7, "refund", None, None, None)]
    df = spark.createDataFrame(rows, "tx_id long, account_id long, amount double, tx_type string, "
                                     "merchant string, status string, ts timestamp")
    text = df.select(encode_transaction().alias("v")).collect()
    assert '"tx_type":null' in text[0].v and '"ts":"2026-12-01T10:00:00.000001"' in text[0].v
    back = decode_transactions(as_messages(df)).select(*SILVER_TX_COLUMNS)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_json_roundtrip_job_is_lossless(spark, sf001):
    got = exchange.tx_json_roundtrip(spark, sf001).select(*SILVER_TX_COLUMNS)
    src = silver_transactions(spark, sf001)
    assert got.count() == src.count()
    assert got.exceptAll(src).count() == 0 and src.exceptAll(got).count() == 0
