"""Web archives: a deterministic sharded WARC writer and its reader.

Records are sorted by page and dealt to shards by ranges of their key.  The
ranges, the order of the records and every header follow from the data alone,
so the same pages give the same files, whatever the cluster and its retries.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import math
import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm.rows import arrow_fields, flat_map_rows, map_rows, to_batch

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SAMPLES_PER_SHARD = 16
MANIFEST = "file string, first_page long, last_page long, records long, bytes long"


@dataclass(frozen=True)
class ArchiveLayout:
    """How records are spread over files; it doesn't change what is stored."""

    shard_bytes: int = 32 << 20    # payload bytes that a shard should hold
    max_shards: int = 10_000       # beyond it, shards grow and roll more files
    file_bytes: int = 256 << 20    # compressed size at which a shard starts its next file
    date: str = "1970-01-01T00:00:00Z"  # WARC-Date of every record; pages carry no fetch time
    level: int = 6                 # of gzip


def record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{digest}>"


def build_record(page_id: int | None, url: str | None, digest: str, payload: bytes | None,
                 payload_bytes: int, response_id: int | None, layout: ArchiveLayout) -> bytes:
    """One gzip member: a response with its payload, or without payload a revisit of ``response_id``."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {payload_bytes}\r\n\r\n").encode()
    block = http + (payload or b"")
    address = "".join((url or "about:blank").split())
    headers = ["WARC/1.1", f"WARC-Type: {'revisit' if payload is None else 'response'}",
               f"WARC-Record-ID: {record_id(page_id, digest)}", f"WARC-Date: {layout.date}",
               f"WARC-Target-URI: {address}", f"WARC-Payload-Digest: sha1:{digest}",
               f"WARC-Block-Digest: sha1:{_base32_sha1(block)}",
               "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if payload is None:
        headers += [f"WARC-Profile: {REVISIT_PROFILE}",
                    f"WARC-Refers-To: {record_id(response_id, digest)}"]
    record = "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    return gzip.compress(record, layout.level, mtime=0)


def write_archives(pages: DataFrame, folder: str, work_folder: str, revisit_from: int = 0,
                   layout: ArchiveLayout = ArchiveLayout()) -> DataFrame:
    """Write a record per row of ``pages`` to WARC files in ``folder``; returns their manifest.

    Among rows with equal payloads of at least ``revisit_from`` bytes, those of
    the smallest ``page_id`` are responses and the others revisits of it (a NULL
    id counts as larger than any other).  A NULL html is an empty payload, and
    white space in a URL is left out.  An empty table writes no file.

    A file is written under a temporary name and renamed when it is complete;
    the manifest, written last, is what makes it part of the archive.  So a task
    that is lost or run twice leaves nothing that a reader sees.  ``folder`` and
    ``work_folder`` must be reachable from all executors.
    """
    spark = pages.sparkSession
    html = F.coalesce("html", F.lit(""))
    pages.select("page_id", F.sha1(html.cast("binary")).alias("sha1"), F.octet_length(html).alias("bytes")) \
        .write.parquet(f"{work_folder}/payloads")
    payloads = spark.read.parquet(f"{work_folder}/payloads")
    bounds = shard_bounds(payloads, layout)
    responses = payloads.filter(F.col("bytes") >= revisit_from).groupBy("sha1").agg(
        F.min("page_id").alias("response_id"), F.count("*").alias("copies")).filter("copies > 1")

    def compress():
        def record(page_id: int | None, url: str | None, text: str | None) -> tuple:
            payload = (text or "").encode()
            sha1 = hashlib.sha1(payload)
            digest = base64.b32encode(sha1.digest()).decode()
            shard = bisect_right(bounds, (_order(page_id), sha1.hexdigest()))
            return (page_id, url, sha1.hexdigest(), digest, len(payload), shard,
                    build_record(page_id, url, digest, payload, len(payload), None, layout))
        return record

    records = map_rows(pages, ["page_id", "url", "html"], compress,
                       "page_id long, url string, sha1 string, digest string, payload_bytes long, "
                       "shard int, record binary")
    revisit = F.col("copies").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("response_id"))
    records = records.join(responses, "sha1", "left").select(
        "shard", "page_id", "digest", "url", "payload_bytes", "response_id", revisit.alias("revisit"),
        F.when(~revisit, F.col("record")).alias("record"))
    shards = max(1, min(len(bounds) + 1, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    fields = arrow_fields(MANIFEST)
    manifest = records.repartition(shards, "shard") \
        .sortWithinPartitions("shard", "page_id", "digest", "url") \
        .mapInArrow(lambda batches: _write_files(batches, folder, layout, fields), MANIFEST)
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def shard_bounds(payloads: DataFrame, layout: ArchiveLayout) -> list[tuple[int, str]]:
    """Keys at which one shard ends and the next begins.

    They are taken from the keys with the lowest hashes: a sample that depends
    on nothing but the data, and of at most 16 keys for each shard.
    """
    total = payloads.agg(F.sum("bytes")).first()[0] or 0
    shards = min(layout.max_shards, math.ceil(total / layout.shard_bytes))
    if shards < 2:
        return []
    sample = payloads.select("page_id", "sha1").orderBy(F.xxhash64("page_id", "sha1"), "page_id", "sha1") \
        .limit(shards * SAMPLES_PER_SHARD).collect()
    keys = sorted((_order(row.page_id), row.sha1) for row in sample)
    return sorted({keys[i * len(keys) // shards] for i in range(1, shards)})


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """A row per record of the archive's files, with payloads checked against their digests.

    A revisit has no payload (``payload`` is NULL); its length and digest are
    those of the payload it refers to.
    """
    return _read(spark, folder, lambda record: record,
                 "page_id long, url string, payload_bytes long, payload_digest string, "
                 "record_type string, refers_to long, payload binary")


def archive_index(spark: SparkSession, folder: str) -> DataFrame:
    """As ``read_archives``, without URLs and payloads."""
    return _read(spark, folder, lambda record: (record[0], *record[2:6]),
                 "page_id long, payload_bytes long, payload_digest string, record_type string, "
                 "refers_to long")


def _read(spark: SparkSession, folder: str, choose, schema: str) -> DataFrame:
    files = spark.read.parquet(f"{folder}/manifest").select("file")
    files = files.repartition(spark.sparkContext.defaultParallelism * 4, "file")

    def start():
        def records(file: str) -> Iterator[tuple]:
            system, path = FileSystem.from_uri(f"{folder}/{file}")
            with system.open_input_stream(path, compression=None, buffer_size=1 << 20) as stream:
                yield from map(choose, parse_records(gzip.GzipFile(fileobj=stream)))
        return records

    return flat_map_rows(files, ["file"], start, schema)


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple]:
    """(page_id, url, payload bytes, digest, type, refers to, payload) of each record."""
    while line := stream.readline():
        if not line.strip():
            continue
        head = _headers(stream)
        block = stream.read(int(head["content-length"]))
        http, _, payload = block.partition(b"\r\n\r\n")
        digest = head["warc-payload-digest"].removeprefix("sha1:")
        kind = head["warc-type"]
        if kind == "response" and _base32_sha1(payload) != digest:
            raise ValueError(f"payload of {head['warc-record-id']} doesn't match its digest")
        length = int(_headers(io.BytesIO(http))["content-length"])
        refers_to = _page_of(head["warc-refers-to"]) if kind == "revisit" else None
        yield (_page_of(head["warc-record-id"]), head["warc-target-uri"], length, digest, kind,
               refers_to, payload if kind == "response" else None)


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while line := stream.readline().strip():
        name, separator, value = line.decode().partition(":")
        if separator:
            found[name.lower()] = value.strip()
    return found


def _page_of(identifier: str) -> int | None:
    page = identifier.split(":")[2]
    return int(page) if page else None


def _order(page_id: int | None) -> int:
    """Spark sorts NULL before all numbers."""
    return -(1 << 63) - 1 if page_id is None else page_id


def _base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _write_files(batches: Iterable[pa.RecordBatch], folder: str, layout: ArchiveLayout,
                 fields: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Write the sorted records of one task, rolling files by shard and compressed size."""
    system, root = FileSystem.from_uri(folder)
    system.create_dir(root, recursive=True)
    stream, done = None, []
    shard, number, temporary, first, last, count, size = -1, 0, "", None, None, 0, 0

    def close() -> None:
        stream.close()
        name = f"pages-{shard:05d}-{number:05d}.warc.gz"
        if system.get_file_info(f"{root}/{name}").type == FileType.NotFound:
            system.move(temporary, f"{root}/{name}")
        else:  # another attempt at this task has written the same bytes
            system.delete_file(temporary)
        done.append((name, first, last, count, size))

    for batch in batches:
        for i in range(batch.num_rows):
            at, page_id, digest, url, length, response_id, revisit, record = (
                column[i].as_py() for column in batch.columns)
            if revisit:
                record = build_record(page_id, url, digest, None, length, response_id, layout)
            if at != shard or size + len(record) > layout.file_bytes:
                if stream:
                    close()
                number = number + 1 if at == shard else 0
                shard, first, count, size = at, page_id, 0, 0
                temporary = f"{root}/.writing-{uuid.uuid4().hex}"
                stream = system.open_output_stream(temporary, compression=None)
            stream.write(record)
            last, count, size = page_id, count + 1, size + len(record)
    if stream:
        close()
    if done:
        yield to_batch(done, fields)
