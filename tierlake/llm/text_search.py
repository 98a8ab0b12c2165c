"""Ranked search: the documents that match each of many queries best.

The documents are indexed in shards.  A shard holds, for each term that some
query has, the documents with the term and how often they have it.  Every query
is ranked in every shard, and Spark merges the best of each.

Within a shard, a query's short lists are added up first: the sums are kept as
one list, with the highest sum as its bound.  This list and the long ones are then
read together in document order.  As soon as enough documents are found, lists
whose bounds together stay below the worst of them name no new documents; they
are only looked up for documents that other lists name and that can still get in.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlake.llm.rows import arrow_fields, flat_map_rows

# Terms are runs of digits, letters and all characters outside ASCII; A-Z count as a-z.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
HASH_SEED = 42              # that of Spark's xxhash64
FILTER_BITS = 22
SHARD_DOCUMENTS = 1 << 14
SHARD_POSTINGS = 1 << 20
WINDOW_DOCUMENTS = 1 << 12
BLOCK_TERMS = 1 << 16
NO_ID = np.iinfo(np.int64).max

SHARD = ("doc_ids array<long>, lengths array<long>, n_terms long, terms array<string>, sizes array<int>, "
         "places binary, counts binary")
HIT = "item long, item_id long, doc_id long, score long"


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


def search(documents: DataFrame, items: DataFrame, work_folder: str, best: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``best`` documents (doc_id, text) for each item (item_id, text).

    The score adds up, over the item's terms with repeats, the term's rarity times
    a share that grows with its count in the document and shrinks with the
    document's length.  Equal scores rank by ascending ``doc_id``, NULL last.  Only
    documents with a score above zero are ranked.  Texts that are NULL or have no
    terms match nothing.  Repeated rows of ``documents`` are ranked one by one, and
    repeated rows of ``items`` each get their own ranking.  ``work_folder`` must be
    new and reachable from all executors.
    """
    wanted = _stored(items.select("item_id", "text").withColumn("item", F.monotonically_increasing_id()),
                     f"{work_folder}/items")
    wanted = _stored(flat_map_rows(wanted, ["item", "item_id", "text"], lambda: _item_terms,
                                   "item long, item_id long, term string, repeats long"), f"{work_folder}/terms")
    shards = _stored(documents.select("doc_id", "text").mapInArrow(_index(_term_filter(wanted)), SHARD),
                     f"{work_folder}/index")
    n_documents, n_terms = shards.agg(F.coalesce(F.sum(F.size("doc_ids")), F.lit(0)),
                                      F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    n_blocks = wanted.count() // BLOCK_TERMS + 1
    queries = _stored(_query_blocks(wanted, shards, n_documents, n_blocks), f"{work_folder}/queries")
    hits = shards.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))).join(queries, "block") \
        .mapInArrow(_rank_shards(n_documents, n_terms, best), HIT)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best) \
        .select("item_id", "rank", "doc_id", "score")


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _item_terms(item: int, item_id: int | None, text: str | None) -> Iterable[tuple]:
    return ((item, item_id, term.decode(), repeats) for term, repeats in Counter(terms_of(text)).items())


def _term_filter(wanted: DataFrame) -> np.ndarray:
    """A bit for each hash that some query term has: half a megabyte, however many terms there are.

    Other terms with such a hash enter the index too, but no query looks them up.
    """
    number = F.xxhash64("term").bitwiseAND((1 << FILTER_BITS) - 1) + 1
    rows = wanted.select(number.alias("n")).groupBy(F.bitmap_bucket_number("n").alias("bucket")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("n")).alias("bits")).collect()
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for bucket, part in rows:
        bits[(bucket - 1) * len(part):bucket * len(part)] = np.frombuffer(part, np.uint8)
    return bits


def _index(term_filter: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Shards of consecutive documents, limited by documents and by postings."""
    fields = arrow_fields(SHARD)
    mask = (1 << FILTER_BITS) - 1

    def is_wanted(term: bytes) -> bool:
        number = xxhash.xxh64_intdigest(term, HASH_SEED) & mask
        return bool(term_filter[number >> 3] >> (number & 7) & 1)

    def shard(documents: list[tuple], postings: dict[bytes, tuple[list, list] | None]) -> pa.RecordBatch:
        found = {term: lists for term, lists in postings.items() if lists}
        doc_ids, lengths = zip(*documents, strict=True)
        places, counts = (np.array([n for lists in found.values() for n in lists[k]], np.int32) for k in (0, 1))
        row = (doc_ids, lengths, sum(lengths), [term.decode() for term in found],
               [len(lists[0]) for lists in found.values()], places.tobytes(), counts.tobytes())
        return pa.RecordBatch.from_arrays(
            [pa.array([value], type=field.type) for value, field in zip(row, fields, strict=True)], schema=fields)

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, postings, size = [], {}, 0
        for batch in batches:
            for i in range(batch.num_rows):
                terms = terms_of(batch.column(1)[i].as_py())
                if not terms:
                    continue
                for term, count in Counter(terms).items():
                    if term not in postings:
                        postings[term] = ([], []) if is_wanted(term) else None
                    if lists := postings[term]:
                        lists[0].append(len(documents))
                        lists[1].append(count)
                        size += 1
                documents.append((batch.column(0)[i].as_py(), len(terms)))
                if len(documents) == SHARD_DOCUMENTS or size >= SHARD_POSTINGS:
                    yield shard(documents, postings)
                    documents, postings, size = [], {}, 0
        if documents:
            yield shard(documents, postings)
    return build


def _query_blocks(wanted: DataFrame, shards: DataFrame, n_documents: int, n_blocks: int) -> DataFrame:
    """(block, queries): the items with the weights of their terms, about ``BLOCK_TERMS`` terms in a block."""
    found = shards.select(F.explode(F.arrays_zip("terms", "sizes")).alias("t")) \
        .groupBy(F.col("t.terms").alias("term")).agg(F.sum("t.sizes").alias("df"))
    rarity = F.floor(1000 * F.log((2.0 * n_documents + 2) / (2.0 * F.col("df") + 1)))
    return wanted.join(found, "term").withColumn("weight", rarity * F.col("repeats")).filter("weight > 0") \
        .groupBy("item", "item_id").agg(F.collect_list("term").alias("terms"), F.collect_list("weight").alias("weights")) \
        .groupBy(F.pmod(F.xxhash64("item"), F.lit(n_blocks)).cast("int").alias("block")) \
        .agg(F.collect_list(F.struct("item", "item_id", "terms", "weights")).alias("queries"))


@dataclass(frozen=True)
class Postings:
    """Documents of one list in ascending order, their shares of the score, and the highest score."""

    places: np.ndarray
    shares: np.ndarray
    weight: int
    bound: int


class Shard:
    """The index of some documents, with the share of each posting computed for the whole collection."""

    def __init__(self, row: dict, n_documents: int, n_terms: int) -> None:
        lengths = np.array(row["lengths"], np.int64)
        self.doc_ids = np.array([NO_ID if i is None else i for i in row["doc_ids"]], np.int64)
        places = np.frombuffer(row["places"], np.int32)
        counts = np.frombuffer(row["counts"], np.int32).astype(np.int64)
        norm = 75 + 25 * lengths * n_documents // n_terms
        shares = 1_000_000_000 * counts // (1000 * counts + 12 * norm[places])
        ends = np.cumsum(row["sizes"], dtype=np.int64)
        self.lists = {term: (places[start:end], shares[start:end], int(shares[start:end].max()))
                      for term, start, end in zip(row["terms"], ends - row["sizes"], ends, strict=True)}

    def rank(self, terms: list[str], weights: list[int], best: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``best`` documents for one query."""
        lists = [Postings(places, shares, weight, weight * highest)
                 for term, weight in zip(terms, weights, strict=True) if term in self.lists
                 for places, shares, highest in [self.lists[term]]]
        lists.sort(key=lambda postings: len(postings.places))
        total = np.cumsum([len(postings.places) for postings in lists])
        n_short = int(np.searchsorted(total, len(self.doc_ids) // 2, "right"))
        summed, long_lists = _summed(lists[:n_short], len(self.doc_ids)), lists[n_short:]
        lowest = _lowest_of_best(summed.shares, best)
        return self._read_together(sorted([summed, *long_lists], key=lambda p: p.bound), lowest, best)

    def _read_together(self, lists: list[Postings], lowest: int, best: int) -> tuple[np.ndarray, np.ndarray]:
        reach = np.cumsum([postings.bound for postings in lists])
        found, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        for start in range(0, len(self.doc_ids), WINDOW_DOCUMENTS):
            naming = int(np.searchsorted(reach, lowest, "left"))  # the lists before it can't reach the best alone
            if naming == len(lists):
                break
            sums = np.zeros(WINDOW_DOCUMENTS, np.int64)
            for postings in lists[naming:]:
                low, high = np.searchsorted(postings.places, (start, start + WINDOW_DOCUMENTS))
                sums[postings.places[low:high] - start] += postings.weight * postings.shares[low:high]
            named = np.flatnonzero(sums)
            for k in range(naming - 1, -1, -1):
                named = named[sums[named] + reach[k] >= lowest]
                at = np.searchsorted(lists[k].places, named + start)
                held = at < len(lists[k].places)
                held[held] = lists[k].places[at[held]] == named[held] + start
                sums[named[held]] += lists[k].weight * lists[k].shares[at[held]]
            named = named[sums[named] >= lowest]
            found, scores = np.concatenate([found, named + start]), np.concatenate([scores, sums[named]])
            if len(found) > best:
                order = np.lexsort((self.doc_ids[found], -scores))[:best]
                found, scores = found[order], scores[order]
                lowest = max(lowest, int(scores[-1]))
        return found, scores


def _summed(lists: list[Postings], n_documents: int) -> Postings:
    """Several lists added up to one."""
    sums = np.zeros(n_documents, np.int64)
    for postings in lists:
        sums[postings.places] += postings.weight * postings.shares
    places = np.flatnonzero(sums)
    return Postings(places, sums[places], 1, int(sums.max(initial=0)))


def _lowest_of_best(scores: np.ndarray, best: int) -> int:
    """A score that the ``best`` documents reach at least, going by a part of their terms; 1 if they are fewer."""
    return max(1, int(np.partition(scores, -best)[-best])) if len(scores) >= best else 1


def _rank_shards(n_documents: int, n_terms: int, best: int):
    fields = arrow_fields(HIT)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, queries = None, []
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                if held != row["block"].as_py():
                    held, queries = row["block"].as_py(), row["queries"].as_py()
                shard = Shard({name: row[name].as_py() for name in row if name != "queries"}, n_documents, n_terms)
                for query in queries:
                    places, scores = shard.rank(query["terms"], query["weights"], best)
                    doc_ids = shard.doc_ids[places]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(places), query["item"])),
                         pa.array([query["item_id"]] * len(places), type=pa.int64()),
                         pa.array(doc_ids, mask=doc_ids == NO_ID), pa.array(scores)], schema=fields)
    return run
