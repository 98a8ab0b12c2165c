"""The operators applied to whole source tables: ``job(spark, folder)``, with production parameters.

``folder`` holds ``documents``, ``pages``, ``benchmark`` and ``embeddings`` as ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm.decontamination import find_leaks
from tierlake.llm.fingerprints import group_by_fingerprint
from tierlake.llm.html_text import extract_text
from tierlake.llm.line_quality import line_statistics
from tierlake.llm.near_duplicates import group_near_duplicates
from tierlake.llm.personal_data import find_personal_data
from tierlake.llm.piece_codec import round_trip_digests
from tierlake.llm.pieces import default_model_path
from tierlake.llm.repeated_text import count_repeats
from tierlake.llm.text_search import search
from tierlake.llm.token_counts import count_tokens
from tierlake.llm.vector_codes import code_vectors
from tierlake.llm.warc import archive_index, write_archives
from tierlake.session import new_run_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 4096-token context."""
    return count_tokens(read_table(spark, folder, "documents"), default_model_path())


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Line statistics and the keep-or-reject verdict of every document."""
    return line_statistics(read_table(spark, folder, "documents"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of what they decode to."""
    return round_trip_digests(read_table(spark, folder, "documents"), default_model_path())


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as WARC files and read back."""
    archive = new_run_folder(spark, "warc")
    write_archives(read_table(spark, folder, "pages"), f"{archive}/files", f"{archive}/work")
    return archive_index(spark, f"{archive}/files")


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, folder, "pages"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"),
                      new_run_folder(spark, "leaks")).drop("text_md5")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: rule matches by kind, and all spans as one text."""
    found = find_personal_data(read_table(spark, folder, "documents"), new_run_folder(spark, "personal-data"))
    spans = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.withColumn("spans", spans).drop("text_md5")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return group_near_duplicates(read_table(spark, folder, "documents"),
                                 new_run_folder(spark, "near-duplicates")).drop("text_md5", "label")


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its repeated 200-byte strings."""
    return count_repeats(read_table(spark, folder, "documents"), new_run_folder(spark, "repeats"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"),
                  new_run_folder(spark, "search"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A 16-byte code for every embedding, with what it loses."""
    return code_vectors(read_table(spark, folder, "embeddings"), new_run_folder(spark, "vector-codes"))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and the group of documents that it links to."""
    return group_by_fingerprint(read_table(spark, folder, "documents"), new_run_folder(spark, "fingerprints"))
