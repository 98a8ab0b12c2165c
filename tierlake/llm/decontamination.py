"""Benchmark decontamination: substitution-tolerant search with spaced seeds.

A seed is the hash of some words of a window, at fixed positions; the words between
them may differ.  Seeds of documents and benchmark are joined, and each place where
one hits is then checked word by word.  Only documents with a seed that the benchmark
may have take part in the join: tasks know this from a bit filter of fixed size.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm.rows import flat_map_rows

WINDOW = 13          # words of an overlap that counts as a leak
TOLERATED = 2        # of them that may differ
SHORTEST = 3         # items with fewer words are too common to tell
ONE_TOLERATED = 8    # words from which on a shorter item may differ in one
#: Positions that a seed compares; the others may hold any word.  Of any 13
#: words with two substitutions, at least one of these masks meets none.
MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 3, 6, 7, 8))
FILTER_BITS = 24

# In scripts written without spaces, each character counts as a word: Thai, Lao, Khmer, Burmese, kana and Han.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
WORD = re.compile(rf"[{UNSPACED}]|[^\W{UNSPACED}]+").findall
FACTORS = np.array([pow(0x9E3779B97F4A7C15, i + 1, 1 << 64) for i in range(WINDOW)], np.uint64)


def tolerated(length: int) -> int:
    """Words that may differ in an overlap with an item of ``length`` words."""
    return TOLERATED if length >= WINDOW else int(length >= ONE_TOLERATED)


def masks_of(length: int) -> tuple[tuple[int, ...], ...]:
    """The masks that find an item of ``length`` words despite its tolerated substitutions."""
    if length >= WINDOW:
        return MASKS
    if not tolerated(length):
        return (tuple(range(length)),)
    return tuple(tuple(at for at in range(length) if at % 3 != left_out) for left_out in range(3))


def words_of(text: str | None) -> np.ndarray:
    """Hashes of the lower-case words without punctuation; of single characters where a script has no spaces."""
    words = WORD((text or "").lower())
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def seed_hashes(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """The seed at each place where the mask fits, as a signed number; each mask has its own seeds."""
    places = max(0, len(words) - mask[-1])
    hashes = np.full(places, int.from_bytes(bytes(mask[:8])), np.uint64)
    for i in mask:
        hashes += words[i:i + places] * FACTORS[i]
    return ((hashes ^ (hashes >> np.uint64(29))) * FACTORS[0]).view(np.int64)


def agreeing(words: np.ndarray, other: np.ndarray, shift: int) -> int:
    """Words on which text and item agree when laid side by side; 0 if no window agrees enough."""
    first, last = max(0, -shift), min(len(other), len(words) - shift)
    window = min(WINDOW, len(other))
    if last - first < window:
        return 0
    sums = np.concatenate(([0], np.cumsum(words[first + shift:last + shift] == other[first:last])))
    enough = (sums[window:] - sums[:-window]).max() >= window - tolerated(len(other))
    return int(sums[-1]) if enough else 0


def find_leaks(documents: DataFrame, benchmark: DataFrame, work_folder: str) -> DataFrame:
    """The (document, benchmark item) pairs of which the document holds a passage.

    A leak is ``WINDOW`` words in a row of which at most ``TOLERATED`` differ.
    Of items with fewer words all must be there, but for one if they have at
    least ``ONE_TOLERATED``; items with fewer than ``SHORTEST`` words never match.
    NULL and empty texts match nothing, repeated documents are reported as often
    as they occur, and repeated items once.  ``text_md5`` tells texts apart.
    ``work_folder`` must be new and reachable from all executors.
    """
    items = _stored(benchmark.select("item_id", F.col("text").alias("item_text")).distinct()
                    .withColumn("item", F.monotonically_increasing_id()), f"{work_folder}/items")
    seeds = _stored(flat_map_rows(items, ["item", "item_text"], lambda: _item_seeds,
                                  "item long, length int, place int, seed long"), f"{work_folder}/seeds")
    masks = sorted({mask for row in seeds.select("length").distinct().collect() for mask in masks_of(row.length)})
    hits = _stored(flat_map_rows(documents, ["doc_id", "text"], _document_seeds(masks, _seed_filter(seeds)),
                                 "doc_id long, text string, text_md5 string, hits array<struct<start: int, seed: long>>")
                   .withColumn("row", F.monotonically_increasing_id()), f"{work_folder}/hits")
    found = hits.select("row", F.inline("hits")).join(seeds, "seed") \
        .select("row", "item", (F.col("start") - F.col("place")).alias("shift")).distinct() \
        .groupBy("row", "item").agg(F.collect_list("shift").alias("shifts")).join(items, "item") \
        .groupBy("row").agg(F.collect_list(F.struct("item_id", "item_text", "shifts")).alias("found"))
    return flat_map_rows(hits.join(found, "row"), ["doc_id", "text", "text_md5", "found"], lambda: _overlaps,
                         "doc_id long, item_id long, same_words long, item_words long, first_word long, text_md5 string")


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _item_seeds(item: int, text: str | None) -> Iterable[tuple]:
    words = words_of(text)
    if len(words) >= SHORTEST:
        length = min(len(words), WINDOW)
        for mask in masks_of(length):
            yield from ((item, length, place, seed) for place, seed in enumerate(seed_hashes(words, mask).tolist()))


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """Two bits for each seed of the benchmark: two megabytes, however many there are."""
    halves = F.array(*[F.shiftrightunsigned("seed", shift).bitwiseAND((1 << FILTER_BITS) - 1) + 1
                       for shift in (0, FILTER_BITS)])
    rows = seeds.select(F.explode(halves).alias("n")).groupBy(F.bitmap_bucket_number("n").alias("bucket")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("n")).alias("bits")).collect()
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for bucket, part in rows:
        bits[(bucket - 1) * len(part):bucket * len(part)] = np.frombuffer(part, np.uint8)
    return bits


def _document_seeds(masks: list[tuple[int, ...]], seed_filter: np.ndarray):
    """Documents with seeds that the benchmark may have, and these seeds."""
    def possible(seeds: np.ndarray) -> np.ndarray:
        at = np.arange(len(seeds))
        for shift in (0, FILTER_BITS):
            number = (seeds[at].view(np.uint64) >> np.uint64(shift)) & np.uint64((1 << FILTER_BITS) - 1)
            at = at[seed_filter[number >> np.uint64(3)] >> (number & np.uint64(7)).astype(np.uint8) & 1 == 1]
        return at

    def scan(doc_id: int | None, text: str | None) -> Iterable[tuple]:
        words = words_of(text)
        hits = []
        for mask in masks:
            seeds = seed_hashes(words, mask)
            at = possible(seeds)
            hits += zip(at.tolist(), seeds[at].tolist(), strict=True)
        if hits:
            yield doc_id, text, hashlib.md5(text.encode()).hexdigest(), hits
    return lambda: scan


def _overlaps(doc_id: int | None, text: str, text_md5: str, found: list[dict]) -> Iterable[tuple]:
    """The items that the text really holds, each where most of its words agree."""
    words = words_of(text)
    for item in found:
        other = words_of(item["item_text"])
        same, first = max((agreeing(words, other, shift), -shift) for shift in item["shifts"])
        if same:
            yield doc_id, item["item_id"], same, len(other), max(0, -first), text_md5


def drop_leaking(documents: DataFrame, benchmark: DataFrame, work_folder: str) -> DataFrame:
    """``documents`` without those that hold a benchmark passage (see ``find_leaks``)."""
    leaks = _stored(find_leaks(documents, benchmark, work_folder).select("text_md5").distinct(), f"{work_folder}/leaks")
    text_md5 = F.md5(F.coalesce(documents["text"], F.lit("")).cast("binary"))
    return documents.join(leaks, text_md5 == leaks["text_md5"], "left_anti")
