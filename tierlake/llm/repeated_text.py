"""Removal of long byte strings that occur more than once in a corpus.

The method follows prefix-free parsing.  A rolling hash over short windows
triggers the cuts: each string of the searched length belongs to the phrase of
its trigger, the window with the least hash inside it.  Equal strings have
equal triggers, wherever they stand, so only phrases with a common trigger need
to be compared.  Equal phrases are one entry of the dictionary, and everything
in them is repeated.  Phrases that share a trigger but differ are where a
repeated passage begins or ends.  A suffix array of these entries brings their
strings into order, byte by byte, so that equal ones are neighbours.  As each
string lies whole in one phrase, this order and the number of times that the
parse has an entry give the order of all strings in the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm.near_duplicates import mixed
from tierlake.llm.rows import flat_map_rows, map_rows

LENGTH = 200     # bytes of a string that may not occur twice
TRIGGER = 32     # bytes of a trigger
TOGETHER = 8 << 20  # bytes of phrases with a common trigger that one task sorts, in some 50 times as much memory
SMALL_GROUPS = 1 << 18  # bytes of several such groups that are sorted at once
STRINGS_PER_BATCH = 1 << 16
BASE = 0x9E3779B97F4A7C15


class RollingHash:
    """Hashes of all substrings of a text in constant time each, modulo 2**64."""

    bytes_as = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
    powers = inverses = np.ones(1, np.uint64)

    def __init__(self, data: bytes) -> None:
        size = len(data) + 1
        if size > len(self.powers):
            grown = max(size, 1 << 16)
            RollingHash.powers, RollingHash.inverses = (
                np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(grown, factor, np.uint64))))
                for factor in (BASE, pow(BASE, -1, 1 << 64)))
        values = self.bytes_as[np.frombuffer(data, np.uint8)] * self.powers[:size - 1]
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values)))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sums = (self.sums[ends] - self.sums[starts]) * self.inverses[starts]
        return mixed(sums + (ends - starts).astype(np.uint64))

    def all(self, length: int) -> np.ndarray:
        """Of every substring of ``length`` bytes."""
        count = len(self.sums) - length
        return mixed((self.sums[length:] - self.sums[:count]) * self.inverses[:count] + np.uint64(length))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.uint64(2**64 - 1))
    padded[:len(values)] = values
    padded = padded.reshape(blocks, width)
    up_to = np.minimum.accumulate(padded, axis=1).ravel()
    onward = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(onward[:count], up_to[width - 1:width - 1 + count])


def phrases_of(data: bytes) -> Iterator[tuple[int, int, int, int, bool]]:
    """(trigger, hash, first, last, repeats inside) of each phrase.

    ``first`` and ``last`` are where its first and last string start.  A phrase
    that holds its trigger twice may also repeat strings within itself.
    """
    if len(data) < LENGTH:
        return
    rolling = RollingHash(data)
    windows = rolling.all(TRIGGER)
    width = LENGTH - TRIGGER + 1
    least = sliding_min(windows, width)
    first = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
    last = np.concatenate((first[1:], [len(least)])) - 1
    triggers = least[first]
    known, number = np.unique(triggers, return_inverse=True)
    at = np.minimum(np.searchsorted(known, windows), len(known) - 1)
    places = np.flatnonzero(known[at] == windows)
    span = len(windows) + 1
    order = np.sort(at[places] * span + places)
    following = np.searchsorted(order, number * span + first) + 1
    inside = (following < len(order)) & \
        (order[np.minimum(following, len(order) - 1)] <= number * span + last + width - 1)
    hashes = rolling.of(first, last + LENGTH)
    yield from zip(triggers.view(np.int64).tolist(), hashes.view(np.int64).tolist(),
                   first.tolist(), last.tolist(), inside.tolist(), strict=True)


def covered(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Maximal runs of bytes that the strings starting from ``first`` to ``last`` cover."""
    runs: list[list[int]] = []
    for first, last in sorted(spans):
        if runs and first <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], last + LENGTH)
        else:
            runs.append([first, last + LENGTH])
    return [(start, end) for start, end in runs]


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


PARSED = ("doc_id long, text_md5 string, n_bytes long, sha256 string, phrases array<struct<"
          "trigger: long, hash: long, first: int, last: int, inside: boolean>>")


def parse_text(doc_id: int | None, text: str | None) -> tuple:
    data = (text or "").encode()
    return (doc_id, hashlib.md5(data).hexdigest(), len(data), hashlib.sha256(data).hexdigest(),
            list(phrases_of(data)))


def text_without_repeats(documents: DataFrame, work_folder: str, together: int = TOGETHER) -> DataFrame:
    """``doc_id`` and the remaining bytes (``kept``) of each different text that has repeated strings.

    All occurrences of a repeated string go, the first one too; see ``count_repeats``.
    """
    _, texts = _find_repeats(documents, work_folder, together)
    return map_rows(texts, ["doc_id", "text", "phrases", "edges"],
                    lambda: lambda doc_id, *found: (doc_id, _cut(*found)[2]), "doc_id long, kept binary")


def count_repeats(documents: DataFrame, work_folder: str, together: int = TOGETHER) -> DataFrame:
    """What is left of each text without the bytes that a repeated string covers.

    A string of 200 bytes is repeated if it also starts anywhere else, in the
    same document or another; strings never cross documents, and all are judged
    on the texts as they came.  Gives the bytes and maximal runs removed, and
    the digest of the remaining bytes.  Texts are taken as UTF-8 and a NULL text
    is empty; repeated rows repeat each other; further columns are ignored.
    ``work_folder`` must be new and reachable from all executors.
    """
    parsed, texts = _find_repeats(documents, work_folder, together)

    def start():
        def digest(doc_id, text_md5, *found) -> tuple:
            removed, runs, kept = _cut(*found)
            return doc_id, text_md5, removed, runs, hashlib.sha256(kept).hexdigest()
        return digest

    cut = map_rows(texts, ["doc_id", "text_md5", "text", "phrases", "edges"], start,
                   "id long, md5 string, n_removed long, n_spans long, kept_sha256 string")
    same = parsed["doc_id"].eqNullSafe(cut["id"]) & (parsed["text_md5"] == cut["md5"])
    return parsed.join(cut, same, "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"), F.coalesce("kept_sha256", "sha256").alias("kept_sha256"))


def _cut(text: str, phrases: list[dict], edges: list[dict] | None) -> tuple[int, int, bytes]:
    """Bytes removed, runs removed and the bytes that stay."""
    data = text.encode()
    runs = covered([(p["first"], p["last"]) for p in (*phrases, *(edges or ())) if p["repeated"]])
    at, kept = 0, []
    for first, last in runs:
        kept.append(data[at:first])
        at = last
    return sum(last - first for first, last in runs), len(runs), b"".join((*kept, data[at:]))


def _find_repeats(documents: DataFrame, work_folder: str, together: int) -> tuple[DataFrame, DataFrame]:
    """All rows as parsed, and the different texts that may have repeats, with what repeats in them."""
    parsed = _stored(map_rows(documents, ["doc_id", "text"], lambda: parse_text, PARSED)
                     .withColumn("row", F.monotonically_increasing_id()), f"{work_folder}/parsed")
    phrases = parsed.select("row", F.explode("phrases").alias("p")).select("row", "p.*")
    triggers = phrases.groupBy("trigger").agg(
        F.sum(F.when(F.col("inside"), 2).otherwise(1)).alias("n"),
        ((F.min("hash") != F.max("hash")) | F.max("inside")).alias("differ")).filter("n > 1").drop("n")
    common = _stored(phrases.join(triggers, "trigger").select("row", "trigger", "hash", "first", "last", "differ"),
                     f"{work_folder}/common")
    entries = common.groupBy("hash").agg(F.count("*").alias("n"), F.min("row").alias("one"))
    # A dictionary entry's strings are compared once, for the first row that has it.
    phrase = F.struct("trigger", "first", "last", (F.col("n") > 1).alias("repeated"),
                      (F.col("differ") & (F.col("one") == F.col("row"))).alias("compare"))
    affected = common.join(entries, "hash").groupBy("row").agg(F.collect_list(phrase).alias("phrases")) \
        .join(parsed.select("row", "doc_id", "text_md5"), "row") \
        .groupBy("doc_id", "text_md5").agg(F.min(F.struct("row", "phrases")).alias("first")) \
        .select("doc_id", "text_md5", "first.*")
    keyed = documents.select(F.col("doc_id").alias("id"), "text",
                             F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("md5"))
    texts = keyed.join(affected, keyed["id"].eqNullSafe(affected["doc_id"])
                       & (keyed["md5"] == affected["text_md5"])).dropDuplicates(["id", "md5"])
    texts = _stored(texts.select("row", "doc_id", "text_md5", "text", "phrases"), f"{work_folder}/texts")
    return parsed, texts.join(_repeated_strings(texts, work_folder, together), "row", "left")


def sort_strings(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of ``data`` by the first ``LENGTH`` bytes, and the rank of each suffix.

    Suffixes with the same first bytes have the same rank.  Ranks of the first 8 bytes
    give those of 16, and so on; only suffixes that are still level are sorted again.
    """
    count = len(data)
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    keys = np.zeros(count, np.uint64)
    for i in range(8):
        keys = keys << np.uint64(8) | padded[i:count + i]
    order = np.argsort(keys)
    keys = keys[order]
    leads = np.concatenate(([True], keys[1:] != keys[:-1]))
    ranks = np.zeros(count + LENGTH, np.int64)  # what lies behind the end comes first
    ranks[order] = np.maximum.accumulate(np.where(leads, np.arange(count), 0)) + 1
    known = 8
    while known < LENGTH:
        step = min(known, LENGTH - known)
        level = np.flatnonzero(~leads | ~np.append(leads[1:], True))
        if not len(level):
            break
        at = order[level]
        keys = ranks[at] << 32 | ranks[at + step]
        inner = np.argsort(keys)
        order[level], keys = at[inner], keys[inner]
        leads[level] = np.concatenate(([True], keys[1:] != keys[:-1]))
        ranks[order[level]] = np.maximum.accumulate(np.where(leads[level], level, 0)) + 1
        known += step
    return order, ranks[:count]


def _repeated_strings(texts: DataFrame, work_folder: str, together: int) -> DataFrame:
    """(row, edges) of repeated strings in phrases that differ from others with their trigger.

    The phrases of a trigger are sorted together.  Where they have more than
    ``together`` bytes, their strings are dealt out by trigger and hash and counted
    instead, so that no task gets a group that grows with the corpus.
    """
    def cut():
        def pieces(row: int, text: str, phrases: list[dict]) -> Iterator[tuple]:
            data = text.encode()
            for p in phrases:
                if p["compare"]:  # nothing is asked about phrases that are known to be repeated
                    yield (p["trigger"], None if p["repeated"] else row, p["first"],
                           data[p["first"]:p["last"] + LENGTH])
        return pieces

    pieces = _stored(flat_map_rows(texts, ["row", "text", "phrases"], cut,
                                   "trigger long, row long, first int, data binary"), f"{work_folder}/pieces")
    sizes = pieces.groupBy("trigger").agg(F.sum(F.octet_length("data")).alias("n"))
    few = pieces.join(sizes.filter(F.col("n") <= together), "trigger", "left_semi")
    groups = few.groupBy("trigger").agg(F.collect_list(F.struct("row", "first", "data")).alias("pieces"))
    edges = groups.select("pieces").mapInArrow(_repeated_in_groups, "row long, first int, last int")

    many = pieces.join(sizes.filter(F.col("n") > together), "trigger", "left_semi")
    strings = _stored(many.select("trigger", "row", "first", "data").mapInArrow(
        _hashed_strings, "trigger long, hash long, row long, at int, part int"), f"{work_folder}/strings")
    twice = strings.groupBy("trigger", "hash").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    dealt = strings.filter("row IS NOT NULL").join(twice, ["trigger", "hash"], "left_semi").groupBy("row", "part") \
        .agg(F.min("at").alias("first"), F.max("at").alias("last")).select("row", "first", "last")
    return edges.unionByName(dealt).groupBy("row").agg(
        F.collect_list(F.struct("first", "last", F.lit(True).alias("repeated"))).alias("edges"))


def _repeated_in_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, first, last) of strings that occur twice in a group, without gaps in what they cover.

    Equal strings have equal triggers, so small groups can be sorted together.
    """
    for batch in batches:
        groups, at = batch.column(0), 0
        ends = np.cumsum(pc.binary_length(groups.flatten().field("data")).to_numpy())[
            np.cumsum(pc.list_value_length(groups).to_numpy()) - 1]
        while at < len(groups):
            done = ends[at - 1] if at else 0
            until = max(at + 1, int(np.searchsorted(ends, done + SMALL_GROUPS, "right")))
            yield _repeated_within(groups.slice(at, until - at).flatten())
            at = until


def _repeated_within(pieces: pa.StructArray) -> pa.RecordBatch:
    data = np.frombuffer(b"".join(pieces.field("data").to_pylist()), np.uint8)
    ends = np.cumsum(pc.binary_length(pieces.field("data")).to_numpy())
    starts = np.concatenate(([0], ends[:-1]))
    _, ranks = sort_strings(data)
    piece = np.repeat(np.arange(len(pieces)), ends - starts)
    whole = np.arange(len(data)) + LENGTH <= ends[piece]
    times = np.bincount(ranks[whole])
    asked = pc.is_valid(pieces.field("row")).to_numpy(zero_copy_only=False)
    at = np.flatnonzero(whole & asked[piece])
    at = at[times[ranks[at]] > 1]
    piece = piece[at]
    apart = np.flatnonzero((np.diff(at) > LENGTH) | (np.diff(piece) > 0)) + 1
    heads = np.concatenate(([0], apart))[:len(at)]
    tails = np.concatenate((apart, [len(at)]))[:len(at)] - 1
    rows = pieces.field("row").take(pa.array(piece[heads]))
    offsets = pieces.field("first").to_numpy()[piece[heads]] - starts[piece[heads]]
    return pa.RecordBatch.from_arrays(
        [rows, pa.array(at[heads] + offsets, pa.int32()), pa.array(at[tails] + offsets, pa.int32())],
        names=["row", "first", "last"])


def _hashed_strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(trigger, hash, row, start, start of its part) of each string; those of a part overlap each other."""
    for batch in batches:
        for trigger, row, first, data in zip(*batch.columns, strict=True):
            hashes = RollingHash(data.as_py()).all(LENGTH).view(np.int64)
            for start in range(0, len(hashes), STRINGS_PER_BATCH):
                some = hashes[start:start + STRINGS_PER_BATCH]
                own = np.arange(start, start + len(some))
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(trigger, len(some)), pa.array(some), pa.repeat(row, len(some)),
                     pa.array(first.as_py() + own, pa.int32()),
                     pa.array(first.as_py() + own - own % LENGTH, pa.int32())],
                    names=["trigger", "hash", "row", "at", "part"])
