"""Landing files of unknown types, without dates or cut short, and reading the topic from a broker."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql.streaming import DataStreamReader

from tests.helpers import clients, sorted_rows
from tierlake.__main__ import main
from tierlake.operators.clean import clean_clients
from tierlake.operators.upsert import DuplicateKeyError
from tierlake.plans.lake import Lake
from tierlake.plans.landing import guarded_load, land_undated_files, land_with_inferred_types
from tierlake.schemas import ACCOUNT_EXTRACT, CLIENT_EXTRACT
from tierlake.sources.extracts import MissingColumns, write_extract_csv
from tierlake.sources.topic import KafkaTopic

FIRST, SECOND = dt.date(2026, 12, 1), dt.date(2026, 12, 5)


def test_types_are_the_narrowest_that_fit_every_value(spark):
    lake = Lake.fresh(spark, "inferred")
    rows = [("1", "1", "2026-12-01", "2026-12-01", "a\nb", None, " 1", "1e3"),
            ("-20", "2.5", "2026-12-02", "31-02-2026", "", None, "2", ".5"),
            (None, "9223372036854775808", None, "2026-02-30", 'say "x", y', None, "3", "-7")]
    names = ["id", "amount", "day", "bad_day", "note", "nothing", "padded", "number"]
    texts = spark.createDataFrame(rows, ", ".join(f"{name} string" for name in names))
    write_extract_csv(texts, lake.staging("files"))
    profile = land_with_inferred_types(lake, {"files": lake.staging("files")})
    assert [tuple(r) for r in profile.collect()] == [
        ("files", "id", "bigint", 2, 2, 2, 0), ("files", "amount", "double", 3, 1, 3, 0),
        ("files", "day", "date", 2, 0, 0, 2), ("files", "bad_day", "string", 3, 0, 0, 1),
        ("files", "note", "string", 3, 0, 0, 0), ("files", "nothing", "string", 0, 0, 0, 0),
        ("files", "padded", "string", 3, 2, 2, 0), ("files", "number", "double", 3, 1, 3, 0)]
    landed = lake.table("bronze", "files").read()
    assert [t for _, t in landed.dtypes] == [r.inferred_type for r in profile.collect()]
    assert sorted_rows(landed.select("id", "day", "note", "number"), "number") == [
        (None, None, 'say "x", y', -7.0), (-20, dt.date(2026, 12, 2), "", 0.5), (1, dt.date(2026, 12, 1), "a\nb", 1000.0)]


def test_undated_files_replace_only_their_own_date(spark):
    lake = Lake.fresh(spark, "undated")
    table = lake.table("bronze", "clients")
    rows = clients(spark, [(1, "Ann\nLee", "  ", "mass", "31-02-2026"), (1, "Ann\nLee", "  ", "mass", "31-02-2026"),
                           (None, "", None, "mass", None)]).drop("extract_date")
    write_extract_csv(rows, lake.staging("first"))
    write_extract_csv(rows.select(*reversed(rows.columns)), lake.staging("reversed"))
    write_extract_csv(rows.limit(1), lake.staging("again"))
    write_extract_csv(rows.limit(0).coalesce(1), lake.staging("empty"))
    write_extract_csv(rows.drop("city"), lake.staging("no-city"))

    files = {FIRST: lake.staging("first"), SECOND: lake.staging("reversed")}
    assert land_undated_files(table, files, CLIENT_EXTRACT) == {FIRST: 3, SECOND: 3}
    order = ["extract_date", "client_id"]
    want = [(None, "", None, "mass", None), *[(1, "Ann\nLee", "  ", "mass", "31-02-2026")] * 2]
    assert sorted_rows(table.read(), *order) == [(day, *row) for day in (FIRST, SECOND) for row in want]

    with pytest.raises(MissingColumns, match="city"):
        land_undated_files(table, {FIRST: lake.staging("again"), SECOND: lake.staging("no-city")}, CLIENT_EXTRACT)
    assert table.read().count() == 6
    land_undated_files(table, {SECOND: lake.staging("again")}, CLIENT_EXTRACT)
    assert sorted_rows(table.read(), *order) == [*[(FIRST, *row) for row in want], (SECOND, *want[1])]
    land_undated_files(table, {FIRST: lake.staging("empty")}, CLIENT_EXTRACT)
    assert sorted_rows(table.read(), *order) == [(SECOND, *want[1])] and table.latest().table_rows == 1


def test_a_delivery_cut_short_is_refused_and_kept(spark):
    table = Lake.fresh(spark, "guarded").table("silver", "clients")

    def delivery(ids):
        return clean_clients(clients(spark, [(i, "Ann", "X", "mass", None) for i in ids]))

    results = [guarded_load(table, delivery(ids), "client_id", params={"ids": str(ids)})
               for ids in (range(20), range(10, 20), range(2, 30), range(2, 26), [])]
    assert [(r.rows, r.missing, r.accepted, r.table_rows) for r in results] == [
        (20, 0, True, 20), (10, 10, False, 20), (28, 2, True, 28), (24, 4, False, 28), (0, 28, False, 28)]
    assert [c.version for c in table.commits()] == [0, 1]
    assert sorted(r[0] for r in table.read().select("client_id").collect()) == list(range(2, 30))
    refused = {r.params["ids"]: r for r in table.refused()}
    assert sorted(refused) == ["[]", "range(10, 20)", "range(2, 26)"]
    assert table.read_staged(refused["range(10, 20)"].staged).count() == 10
    assert refused["range(10, 20)"].reason == "10 of 20 keys are missing"
    with pytest.raises(DuplicateKeyError):
        guarded_load(table, delivery([1]).unionAll(delivery([1])), "client_id")


def test_the_run_command_reads_the_topic_from_a_broker(spark, sf0001, monkeypatch):
    """No broker is needed: the reader's options are noted, and landed records stand in for the topic."""
    lake = Lake.fresh(spark, "broker")
    clients_csv, accounts_csv = lake.staging("clients"), lake.staging("accounts")
    for schema, name, path in ((CLIENT_EXTRACT, "client_extract", clients_csv),
                               (ACCOUNT_EXTRACT, "account_extract", accounts_csv)):
        write_extract_csv(spark.read.parquet(f"{sf0001}/{name}.parquet").select(*schema.names), path)
    messages = spark.read.parquet(f"{sf0001}/tx_messages.parquet")
    messages.write.parquet(lake.staging("topic"))
    seen, formats = {}, []
    load, options, format_ = DataStreamReader.load, DataStreamReader.options, DataStreamReader.format

    def stand_in(self, *args, **kwargs):
        if formats[-1:] != ["kafka"]:
            return load(self, *args, **kwargs)
        formats.append("parquet")
        return spark.readStream.schema(messages.schema).parquet(lake.staging("topic"))

    monkeypatch.setattr(DataStreamReader, "format", lambda self, name: formats.append(name) or format_(self, name))
    monkeypatch.setattr(DataStreamReader, "options", lambda self, **given: seen.update(given) or options(self, **given))
    monkeypatch.setattr(DataStreamReader, "load", stand_in)
    main(["run", "--lake", f"{lake.root}/lake", "--clients-csv", clients_csv, "--accounts-csv", accounts_csv,
          "--topic", "transactions", "--kafka-servers", "one:9092,two:9092", "--kafka-option",
          "maxOffsetsPerTrigger=100000", "--kafka-option", "kafka.security.protocol=SSL",
          "--one-line-rows", "--namespace", "broker_serving"])
    assert "kafka" in formats
    assert seen == {"kafka.bootstrap.servers": "one:9092,two:9092", "subscribe": "transactions",
                    "startingOffsets": "earliest", "maxOffsetsPerTrigger": "100000", "kafka.security.protocol": "SSL"}
    assert spark.read.parquet(f"{lake.root}/lake/bronze/transactions").count() == messages.count()


def test_an_option_cannot_replace_a_named_setting():
    with pytest.raises(ValueError, match="subscribe"):
        KafkaTopic("one:9092", "transactions", options={"subscribe": "other"}).reader_options()
    assert KafkaTopic("one:9092", "t", "latest").reader_options()["startingOffsets"] == "latest"
