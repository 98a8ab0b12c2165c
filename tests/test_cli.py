"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

from tierlake.__main__ import main
from tierlake.plans.lake import Lake


def test_runs_a_job_into_a_new_folder(spark, sf0001):
    out = Lake.fresh(spark, "cli-test").staging("revenue")
    main(["gold.revenue_by_segment", sf0001, "--output", out])
    written = spark.read.parquet(out)
    assert written.columns == ["segment", "total_revenue", "tx_count", "avg_amount"]
    assert written.count() >= 1


def test_runs_the_whole_pipeline(spark, sf0001):
    from tierlake.schemas import ACCOUNT_EXTRACT, CLIENT_EXTRACT
    from tierlake.sources.extracts import write_extract_csv

    lake = Lake.fresh(spark, "cli-run")
    clients, accounts, topic = (lake.staging(n) for n in ("clients", "accounts", "topic"))
    write_extract_csv(spark.read.parquet(f"{sf0001}/client_extract.parquet")
                      .select(*CLIENT_EXTRACT.names), clients)
    write_extract_csv(spark.read.parquet(f"{sf0001}/account_extract.parquet")
                      .select(*ACCOUNT_EXTRACT.names), accounts)
    spark.read.parquet(f"{sf0001}/tx_messages.parquet").write.parquet(topic)
    main(["run", "--lake", f"{lake.root}/lake", "--clients-csv", clients, "--accounts-csv", accounts,
          "--topic", topic, "--namespace", "cli_serving"])
    assert spark.table("cli_serving.revenue_by_segment").count() >= 1
    assert Lake(spark, f"{lake.root}/lake").table("silver", "clients_scd2").exists()
