"""Near-duplicate documents by SimHash fingerprints, found through a Gray-ordered index.

A fingerprint has a bit set where more than half of a text's shingle hashes have
it.  Documents link if their fingerprints differ in few bits.

Distinct fingerprints are sorted by their rank in the Gray code, so neighbours
share most of their leading bits.  Groups of neighbours form the nodes of a tree,
and each node holds the bits that all of its fingerprints have in common.  Two
nodes are compared by these bits alone: once the differences add up to more than
the limit, none of their fingerprints can link, and both groups are left out.
Spark joins the upper nodes level by level, down to blocks of fingerprints; tasks
then follow the lower nodes of the pairs of blocks that are left.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.llm.components import connected_components
from tierlake.llm.rows import arrow_fields, map_rows

HASH_SEED = 42
FAN_OUT = 4                 # children of a node inside a block
LEVEL_BITS = 4              # a node above the blocks has up to 2**4 children
BLOCK = 1 << 14             # fingerprints in a block
PAIRS_AT_ONCE = 1 << 16
HASHES_AT_ONCE = 1 << 16
LEADING = np.uint64(0xFFFFFFFF00000000)


def fingerprint_of(text: str | None, shingle_words: int = 4) -> int:
    """The SimHash of a text's word shingles as an unsigned number; zero without words.

    Words are separated by ASCII blanks, A-Z count as a-z, and repeated shingles
    count each time.  A text with fewer words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - size + 1], ends[size - 1:]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), HASHES_AT_ONCE):
        part = slice(at, at + HASHES_AT_ONCE)
        hashes = np.array([digest(joined[i:j], HASH_SEED)
                           for i, j in zip(starts[part].tolist(), ends[part].tolist(), strict=True)], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(starts)).tobytes())


def group_by_fingerprint(documents: DataFrame, work_folder: str, most_differences: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``documents`` (doc_id, text).

    ``fingerprint`` is 16 lowercase hex digits.  ``component_id`` is the smallest
    ``doc_id`` that links lead to, the document's own included.  Texts that are NULL
    or have no words have fingerprint zero and link like any other.  Repeated rows
    give a row each.  A row without ``doc_id`` takes part in links, but its id is
    never a component's, which is NULL if no row of it has one.  ``work_folder``
    must be new and reachable from all executors.
    """
    def start():
        return lambda doc_id, text: (doc_id, int(np.uint64(fingerprint_of(text)).view(np.int64)))

    signed = _stored(map_rows(documents, ["doc_id", "text"], start, "doc_id long, bits long"),
                     f"{work_folder}/signed")
    distinct = _stored(signed.groupBy("bits").agg(F.min("doc_id").alias("first_doc")),
                       f"{work_folder}/distinct")
    links = linked_fingerprints(distinct.select("bits"), f"{work_folder}/links", most_differences)
    labels = connected_components(links, f"{work_folder}/components")
    labelled = _stored(distinct.join(labels.withColumnRenamed("node", "bits"), "bits", "left")
                       .withColumn("component", F.coalesce("component", "bits")), f"{work_folder}/labelled")
    first = labelled.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    by_bits = labelled.join(first, "component").select("bits", "component_id")
    return signed.join(by_bits, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def linked_fingerprints(distinct: DataFrame, work_folder: str, most_differences: int = 4) -> DataFrame:
    """Edges (a, b) that connect all fingerprints (``bits``) with at most ``most_differences`` between them.

    Edges lead along links but not every link has one: a group of n linked
    fingerprints gives about n edges in each pair of blocks.  If two fingerprints differ in few
    bits, one half of them differs in at most half as many.  So the index is built
    twice, with either half leading, and each time only nodes that agree that well
    in the leading half are followed.
    """
    edges = []
    for turn, turned in enumerate((F.col("bits"), _halves_swapped(F.col("bits")))):
        folder = f"{work_folder}/{turn}"
        blocks = _blocks(distinct.select(turned.alias("bits")), f"{folder}/blocks")
        pairs = _close_blocks(blocks, folder, most_differences)
        found = pairs.mapInArrow(_links_between(most_differences), "a long, b long")
        edges.append(found if turn == 0 else found.select(*(_halves_swapped(F.col(c)).alias(c) for c in "ab")))
    return edges[0].unionByName(edges[1])


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _halves_swapped(bits: Column) -> Column:
    return F.shiftleft(bits, 32).bitwiseOR(F.shiftrightunsigned(bits, 32))


def gray_rank(bits: Column) -> Column:
    """Position of a 64-bit pattern in the Gray code, as an unsigned number."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits


def _blocks(fingerprints: DataFrame, path: str) -> DataFrame:
    """Runs of fingerprints in Gray order: (block, rank, ones, zeros, members).

    ``ones`` and ``zeros`` are the bits that all members have set, or not set.
    """
    fields = arrow_fields("rank long, ones long, zeros long, members binary")

    def row(ranks: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
        values = (ranks[0], np.bitwise_and.reduce(bits), np.bitwise_and.reduce(~bits), bits.tobytes())
        return pa.RecordBatch.from_arrays(
            [pa.array([v], type=f.type) for v, f in zip(values, fields, strict=True)], schema=fields)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((2, 0), np.int64)
        for batch in batches:
            held = np.hstack([held, [column.to_numpy() for column in batch.columns]])
            while held.shape[1] >= BLOCK:
                yield row(*held[:, :BLOCK])
                held = held[:, BLOCK:]
        if held.shape[1]:
            yield row(*held)

    unsigned_order = F.col("rank").bitwiseXOR(F.lit(-2**63))
    ranked = fingerprints.select(gray_rank(F.col("bits")).alias("rank"), "bits") \
        .repartitionByRange(unsigned_order).sortWithinPartitions(unsigned_order)
    blocks = ranked.mapInArrow(cut, "rank long, ones long, zeros long, members binary")
    return _stored(blocks.withColumn("block", F.monotonically_increasing_id()), path)


def _close_blocks(blocks: DataFrame, folder: str, most_differences: int) -> DataFrame:
    """Pairs of blocks (one, other) that the nodes above them don't rule out."""
    count, levels = blocks.count(), 1
    while 1 << (LEVEL_BITS * levels) < count and levels < 8:
        levels += 1
    pairs = blocks.sparkSession.range(1).select(F.col("id").alias("one_node"), F.col("id").alias("other_node"))
    for level in range(1, levels + 1):
        node = F.shiftrightunsigned("rank", 64 - LEVEL_BITS * level)
        nodes = blocks.groupBy(node.alias("node")).agg(F.bit_and("ones").alias("ones"),
                                                       F.bit_and("zeros").alias("zeros")) \
            .withColumn("parent", F.shiftrightunsigned("node", LEVEL_BITS))
        pairs = _stored(_children(pairs, nodes, most_differences).select("one_node", "other_node"),
                        f"{folder}/level-{level}")
    leaves = blocks.select(F.col("block").alias("node"), "ones", "zeros",
                           F.shiftrightunsigned("rank", 64 - LEVEL_BITS * levels).alias("parent"))
    pairs = _stored(_children(pairs, leaves, most_differences).select("one_node", "other_node"),
                    f"{folder}/pairs")
    return pairs.join(blocks.select(F.col("block").alias("one_node"), F.col("members").alias("one")), "one_node") \
        .join(blocks.select(F.col("block").alias("other_node"), F.col("members").alias("other")), "other_node") \
        .select("one", "other")


def _children(pairs: DataFrame, nodes: DataFrame, most_differences: int) -> DataFrame:
    """Pairs of the children of ``pairs`` whose common bits differ little enough."""
    one, other = (nodes.select(*(F.col(c).alias(f"{side}_{c}") for c in nodes.columns)) for side in ("one", "other"))
    differ = F.col("one_ones").bitwiseAND(F.col("other_zeros")) \
        .bitwiseOR(F.col("one_zeros").bitwiseAND(F.col("other_ones")))
    return pairs.withColumnsRenamed({"one_node": "one_parent", "other_node": "other_parent"}) \
        .join(one, "one_parent").join(other, "other_parent") \
        .filter((F.col("one_node") <= F.col("other_node")) & (F.bit_count(differ) <= most_differences)
                & (F.bit_count(F.shiftrightunsigned(differ, 32)) <= most_differences // 2))


def _tree(bits: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Levels of nodes over ``bits``, leaves first, as the bits that are set and not set in all of a node."""
    levels = [(bits, ~bits)]
    while len(levels[-1][0]) > FAN_OUT:
        starts = np.arange(0, len(levels[-1][0]), FAN_OUT)
        levels.append(tuple(np.bitwise_and.reduceat(common, starts) for common in levels[-1]))
    return levels


def close_pairs(one: np.ndarray, other: np.ndarray, most_differences: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in ``one`` and ``other`` of all fingerprints that link, some at a time.

    Both are in Gray order.  Pairs whose leading halves differ in more than half
    of ``most_differences`` may be missing.
    """
    trees = _tree(one), _tree(other)
    height = max(map(len, trees)) - 1
    for tree in trees:
        while len(tree) <= height:
            tree.append(tuple(np.bitwise_and.reduce(common, keepdims=True) for common in tree[-1]))
    tops = (np.arange(len(tree[height][0])) for tree in trees)
    steps = np.arange(FAN_OUT)
    waiting = [(height, *(grid.ravel() for grid in np.meshgrid(*tops)))]
    while waiting:
        level, i, j = waiting.pop()
        (ones, zeros), (other_ones, other_zeros) = trees[0][level], trees[1][level]
        differ = (ones[i] & other_zeros[j]) | (zeros[i] & other_ones[j])
        near = (np.bitwise_count(differ) <= most_differences) \
            & (np.bitwise_count(differ & LEADING) <= most_differences // 2)
        i, j = i[near], j[near]
        if level == 0:
            yield i, j
            continue
        for at in range(0, len(i), PAIRS_AT_ONCE):
            some_i, some_j = i[at:at + PAIRS_AT_ONCE], j[at:at + PAIRS_AT_ONCE]
            below_i = np.repeat(some_i[:, None] * FAN_OUT + steps, FAN_OUT, axis=1).ravel()
            below_j = np.tile(some_j[:, None] * FAN_OUT + steps, (1, FAN_OUT)).ravel()
            real = (below_i < len(trees[0][level - 1][0])) & (below_j < len(trees[1][level - 1][0]))
            waiting.append((level - 1, below_i[real], below_j[real]))


def _join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give both ends of each link, and all that share their labels, the smaller label."""
    while True:
        label_a, label_b = labels[a], labels[b]
        apart = label_a != label_b
        if not apart.any():
            return
        a, b, label_a, label_b = a[apart], b[apart], label_a[apart], label_b[apart]
        np.minimum.at(labels, np.maximum(label_a, label_b), np.minimum(label_a, label_b))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def _links_between(most_differences: int):
    fields = arrow_fields("a long, b long")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                one, other = (np.frombuffer(column[k].as_buffer(), np.uint64) for column in batch.columns)
                members = np.concatenate([one, other])
                labels = np.arange(len(members))
                for i, j in close_pairs(one, other, most_differences):
                    _join_labels(labels, i, j + len(one))
                joined = members != members[labels]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(members[joined].view(np.int64)), pa.array(members[labels][joined].view(np.int64))],
                    schema=fields)
    return compare
