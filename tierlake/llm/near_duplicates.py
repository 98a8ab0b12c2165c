"""Near-duplicate documents: one-permutation MinHash, banded buckets and exact confirmation.

Documents with the same set of word shingles form one node.  Nodes that share
a band of their signatures meet in a bucket.  A bucket's members aren't paired
with each other but with a hub, so a bucket of n members gives n - 1 pairs.
Pairs are confirmed on the full shingle sets and joined to components.  Buckets
whose members are then still in different components are compared in blocks:
outlines of the sets rule out most pairs, and the others are confirmed as well.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm.components import connected_components
from tierlake.llm.rows import arrow_fields, map_rows

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
OUTLINE_BITS = 11
BLOCK = 256
NO_VALUE = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class Similarity:
    """What counts as similar, and how candidates are found.

    With 60 bands of 6 values, two sets of similarity 0.75 miss each other with
    a probability of about one in a hundred thousand.
    """

    shingle_words: int = 5
    percent: int = 75          # least intersection size, as a percentage of the union's
    bands: int = 60
    band_values: int = 6


def mixed(values: np.ndarray) -> np.ndarray:
    """A fixed pseudo-random permutation of 64-bit numbers."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(33))


def shingles_of(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words (of all words, if there are fewer).

    Words are separated by ASCII blanks and A-Z count as a-z.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    ids = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(size, len(ids))
    hashes = np.full(len(ids) - size + 1, size, np.uint64)
    for i in range(size):
        hashes = mixed(hashes * MULTIPLIER + ids[i:len(ids) - size + 1 + i])
    return np.unique(hashes)


class Signer:
    """One-permutation MinHash with optimal densification.

    The hash range is cut into bins and a bin's value is the least hash in it.
    An empty bin takes the value of the first filled bin in an order of its own,
    the same for all documents, so that bins agree as often as the sets do.
    """

    def __init__(self, rules: Similarity) -> None:
        self.rules = rules
        self.bins = rules.bands * rules.band_values
        orders = np.random.default_rng(20).random((self.bins, self.bins))
        self.orders = orders.argsort(axis=1)

    def bands(self, shingles: np.ndarray) -> list[int]:
        """One key for each band of the signature."""
        at = (shingles >> np.uint64(32)) * np.uint64(self.bins) >> np.uint64(32)
        filled, first = np.unique(at, return_index=True)  # shingles are sorted, so the first is the least
        values = np.full(self.bins, NO_VALUE)
        values[filled.astype(np.int64)] = shingles[first]
        empty = np.flatnonzero(values == NO_VALUE)
        if len(empty):
            orders = self.orders[empty]
            source = (values != NO_VALUE)[orders].argmax(axis=1)
            values[empty] = values[orders[np.arange(len(empty)), source]]
        keys = np.arange(self.rules.bands, dtype=np.uint64)
        for column in values.reshape(self.rules.bands, -1).T:
            keys = mixed(keys * MULTIPLIER + column)
        return keys.view(np.int64).tolist()


def _stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to and read from the shared folder, so that nothing before it is repeated."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def group_near_duplicates(documents: DataFrame, work_folder: str,
                          rules: Similarity = Similarity()) -> DataFrame:
    """The component of similar documents that each document belongs to.

    ``component_id`` is the smallest ``doc_id`` that links lead to, and ``kept``
    tells whether it is the document's own.  A NULL text, or one without words,
    has no shingles and no links.  A document without ``doc_id`` takes part,
    but only gives its component an id (NULL) if it is alone.  Repeated rows give
    a row each.  ``text_md5`` tells different texts of the same id apart, and
    ``label`` is the same for all of a component, with or without ``doc_id``.
    ``work_folder`` must be new and reachable from all executors.
    """
    def start():
        signer = Signer(rules)

        def sign(doc_id: int | None, text: str | None) -> tuple:
            shingles = shingles_of(text, rules.shingle_words)
            text_md5 = hashlib.md5((text or "").encode()).hexdigest()
            if not len(shingles):
                return doc_id, text_md5, 0, None, None
            return (doc_id, text_md5, len(shingles), hashlib.md5(shingles.tobytes()).digest(),
                    signer.bands(shingles))
        return sign

    signed = map_rows(documents, ["doc_id", "text"], start,
                      "doc_id long, text_md5 string, n_shingles long, set_key binary, bands array<long>")
    signed = _stored(signed.withColumn("node", F.monotonically_increasing_id()), f"{work_folder}/signed")
    sets = _stored(signed.filter("n_shingles > 0").groupBy("set_key").agg(
        F.min("node").alias("node"), F.min("doc_id").alias("first_doc")), f"{work_folder}/sets")

    members = signed.select("node", "n_shingles", "bands").join(sets.select("node"), "node", "left_semi") \
        .select(F.explode("bands").alias("bucket"), "node", "n_shingles")
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").select("bucket")
    members = _stored(members.join(shared, "bucket"), f"{work_folder}/members")
    labels = _link(documents, signed, members, work_folder, rules)

    components = sets.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    first = components.groupBy("label").agg(F.min("first_doc").alias("component_id"))
    by_set = components.join(first, "label").select("set_key", "component_id", "label")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return signed.join(by_set, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"), "text_md5", "label")


def _link(documents: DataFrame, signed: DataFrame, members: DataFrame, work_folder: str,
          rules: Similarity) -> DataFrame:
    """(node, label) of all nodes in ``members``; linked nodes have equal labels."""
    labels = _stored(members.select("node").distinct().withColumn("label", F.col("node")),
                     f"{work_folder}/labels")
    texts = signed.join(labels.select("node"), "node", "left_semi").select("node", "doc_id", "text_md5")
    shingles = _stored(_shingle_sets(documents, texts, rules), f"{work_folder}/shingles")
    hubs = members.groupBy("bucket").agg(F.min(F.struct("node", "n_shingles")).alias("hub"))
    smaller = F.least("n_shingles", F.col("hub.n_shingles"))
    larger = F.greatest("n_shingles", F.col("hub.n_shingles"))
    stars = members.join(hubs, "bucket").filter(
        (F.col("node") != F.col("hub.node")) & (smaller * 100 >= larger * rules.percent))
    labels = _linked(stars.select("node", F.col("hub.node").alias("hub")), labels, shingles,
                     f"{work_folder}/stars", rules)

    located = members.join(labels, "node")
    unsettled = located.groupBy("bucket").agg(
        F.count("*").alias("n"), F.min("label").alias("low"), F.max("label").alias("high")) \
        .filter("n > 2 AND low < high").select("bucket", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    blocks = _stored(
        located.join(unsettled, "bucket").join(shingles.select("node", "outline"), "node")
        .groupBy("bucket", block.alias("block"))
        .agg(F.collect_list(F.struct("node", "label", "n_shingles", "outline")).alias("nodes")),
        f"{work_folder}/blocks")
    others = blocks.select("bucket", F.col("block").alias("other_block"), F.col("nodes").alias("others"))
    pairs = blocks.join(others, "bucket").filter("block <= other_block").select("nodes", "others") \
        .mapInArrow(_possible_pairs(rules.percent), "node long, hub long")
    return _linked(pairs, labels, shingles, f"{work_folder}/rest", rules)


def _linked(pairs: DataFrame, labels: DataFrame, shingles: DataFrame, folder: str,
            rules: Similarity) -> DataFrame:
    """``labels`` after confirming ``pairs`` and joining the components of those that hold."""
    pairs = _stored(pairs.distinct(), f"{folder}/pairs")
    links = _stored(_confirmed(pairs, shingles, rules), f"{folder}/links")
    return labels if links.isEmpty() else _stored(_merged(labels, links, folder), f"{folder}/labels")


def _possible_pairs(percent: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs between two blocks whose labels differ and whose outlines allow enough similarity.

    Each bit that only one outline has stands for at least one shingle that only
    that set has.  This bounds the intersection from above, so no link is lost.
    """
    fields = arrow_fields("node long, hub long")

    def arrays(block: pa.StructArray) -> tuple[np.ndarray, ...]:
        node, label, size, outline = block.flatten()
        return *(x.to_numpy() for x in (node, label, size)), \
            outline.flatten().to_numpy().reshape(len(node), -1).view(np.uint64)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, hubs = [], []
            for i in range(batch.num_rows):
                node, label, size, outline = arrays(batch.column(0)[i].values)
                other, other_label, other_size, other_outline = arrays(batch.column(1)[i].values)
                for k in range(len(node)):
                    common = size[k] - np.bitwise_count(outline[k] & ~other_outline).sum(axis=1, dtype=np.int64)
                    common = np.minimum(common, other_size)
                    possible = (common * (100 + percent) >= (size[k] + other_size) * percent) \
                        & (other_label != label[k])
                    hubs.append(other[possible])
                    nodes.append(np.full(len(hubs[-1]), node[k]))
            pairs = np.array([np.concatenate(nodes or [[]]), np.concatenate(hubs or [[]])], np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.min(axis=0)), pa.array(pairs.max(axis=0))],
                                             schema=fields)
    return compare


def _merged(labels: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """``labels`` after joining the components that ``links`` connect."""
    edges = links.join(labels, "node").select("hub", F.col("label").alias("a")) \
        .join(labels.withColumnRenamed("node", "hub"), "hub").select("a", F.col("label").alias("b"))
    merged = connected_components(edges, f"{folder}/components").withColumnRenamed("node", "label")
    return labels.join(merged, "label", "left").select("node", F.coalesce("component", "label").alias("label"))


def _shingle_sets(documents: DataFrame, texts: DataFrame, rules: Similarity) -> DataFrame:
    """Each node's full shingle set, as packed 64-bit numbers, and its outline.

    The outline has a bit set for each value that the shingles' first bits take.
    """
    keyed = documents.select("doc_id", "text",
                             F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("text_md5"))
    match = keyed["doc_id"].eqNullSafe(texts["doc_id"]) & (keyed["text_md5"] == texts["text_md5"])
    wanted = keyed.join(texts, match).select("node", "text")

    def pack(node: int, text: str) -> tuple:
        shingles = shingles_of(text, rules.shingle_words)
        outline = np.zeros(1 << OUTLINE_BITS, bool)
        outline[(shingles >> np.uint64(64 - OUTLINE_BITS)).astype(np.int64)] = True
        return node, shingles.tobytes(), np.packbits(outline).view(np.int64).tolist()

    return map_rows(wanted, ["node", "text"], lambda: pack,
                    "node long, shingles binary, outline array<long>").dropDuplicates(["node"])


def _confirmed(pairs: DataFrame, shingles: DataFrame, rules: Similarity) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    fields = arrow_fields("node long, hub long")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for i in range(batch.num_rows):
                one, other = (np.frombuffer(batch.column(k)[i].as_buffer(), np.uint64) for k in (2, 3))
                common = np.count_nonzero(np.isin(one, other, assume_unique=True))
                similar.append(common * 100 >= rules.percent * (len(one) + len(other) - common))
            yield pa.RecordBatch.from_arrays(batch.filter(pa.array(similar)).columns[:2], schema=fields)

    return pairs.join(shingles.select("node", F.col("shingles").alias("one")), "node") \
        .join(shingles.select(F.col("node").alias("hub"), F.col("shingles").alias("other")), "hub") \
        .select("node", "hub", "one", "other").mapInArrow(compare, "node long, hub long")


def drop_near_duplicates(documents: DataFrame, work_folder: str,
                         rules: Similarity = Similarity()) -> DataFrame:
    """``documents`` with one row of each group of near-duplicates, the one of the smallest ``doc_id``.

    Documents without words are in no group and stay, but for repeated rows.
    """
    found = group_near_duplicates(documents, work_folder, rules)
    least = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_md5")
    grouped = found.filter("n_shingles > 0").groupBy("label") \
        .agg(F.min(least).alias("one")).select("one.doc_id", "one.text_md5")
    alone = found.filter("n_shingles = 0").select("doc_id", "text_md5").distinct()
    kept = grouped.unionByName(alone)
    rows = documents.select("doc_id", F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("text_md5"),
                            F.struct(*[F.col(f"`{name}`") for name in documents.columns]).alias("document"))
    same = rows["doc_id"].eqNullSafe(kept["doc_id"]) & (rows["text_md5"] == kept["text_md5"])
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text_md5"]) \
        .select(*[F.col("document")[name].alias(name) for name in documents.columns])
