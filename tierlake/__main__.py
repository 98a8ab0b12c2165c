"""Run one job, or the whole pipeline, from the command line.

    python -m tierlake gold.revenue_by_segment /data/bank
    python -m tierlake history.scd2_replay_extracts /data/bank --output /data/out/history
    python -m tierlake --list
    python -m tierlake run --lake /lake --clients-csv /landing/clients \
        --accounts-csv /landing/accounts --topic /landing/topic
    python -m tierlake run --lake /lake --clients-csv /landing/clients \
        --accounts-csv /landing/accounts --topic transactions --kafka-servers broker:9092

The job is ``<module>.<function>`` of ``tierlake.jobs``; the folder holds the
source tables.  The result is shown, or written as Parquet to ``--output``
(a new folder).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

from pyspark.sql import DataFrame

import tierlake.jobs
from tierlake.session import build_session


def available_jobs() -> list[str]:
    names = []
    for info in pkgutil.iter_modules(tierlake.jobs.__path__):
        module = importlib.import_module(f"tierlake.jobs.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") \
                    and params[:2] == ["spark", "folder"]:
                names.append(f"{info.name}.{name}")
    return sorted(names)


def run_pipeline_command(argv: list[str]) -> None:
    """Land, clean, historise, aggregate and publish, from landing folders into a lake."""
    from tierlake.plans.lake import Lake
    from tierlake.plans.pipeline import Landing, run_pipeline
    from tierlake.sources.topic import KafkaTopic, message_file_stream

    parser = argparse.ArgumentParser(prog="tierlake run", description=run_pipeline_command.__doc__)
    parser.add_argument("--lake", required=True, help="root folder of the bronze/silver/gold layers")
    parser.add_argument("--clients-csv", required=True, help="folder of client extract CSV files")
    parser.add_argument("--accounts-csv", required=True, help="folder of account extract CSV files")
    parser.add_argument("--one-line-rows", action="store_true",
                        help="no CSV field has a line break, so many tasks can read one file")
    parser.add_argument("--topic", required=True,
                        help="folder of Parquet message records, or with --kafka-servers the topic's name")
    parser.add_argument("--kafka-servers", help="brokers to read the topic from, host:port,host:port")
    parser.add_argument("--starting-offsets", default="earliest",
                        help="where the first run starts: earliest, latest or JSON; later runs resume")
    parser.add_argument("--kafka-option", action="append", default=[], metavar="NAME=VALUE",
                        help="a further option of the Kafka reader, may be repeated")
    parser.add_argument("--namespace", default="serving", help="catalog namespace to publish to")
    args = parser.parse_args(argv)
    if malformed := [option for option in args.kafka_option if "=" not in option]:
        parser.error(f"--kafka-option needs NAME=VALUE, not {malformed[0]}")
    spark = build_session("tierlake-run")

    def topic() -> DataFrame:
        if not args.kafka_servers:
            return message_file_stream(spark, args.topic)
        options = dict(option.split("=", 1) for option in args.kafka_option)
        return KafkaTopic(args.kafka_servers, args.topic, args.starting_offsets, options).stream(spark)

    landing = Landing(args.clients_csv, args.accounts_csv, topic, line_breaks=not args.one_line_rows)
    run_pipeline(spark, Lake(spark, args.lake), landing, namespace=args.namespace).show(50, False)


def main(argv: list[str] | None = None) -> None:
    argv = list(sys.argv[1:] if argv is None else argv)
    if argv[:1] == ["run"]:
        run_pipeline_command(argv[1:])
        return
    parser = argparse.ArgumentParser(prog="tierlake", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="<module>.<function> of tierlake.jobs")
    parser.add_argument("folder", nargs="?", help="folder holding the source tables")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(available_jobs()))
        return
    module_name, function_name = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"tierlake.jobs.{module_name}"), function_name)
    spark = build_session(f"tierlake-{function_name}")
    result = job(spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
