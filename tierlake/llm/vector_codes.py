"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

The nearest entry is found by slicing and intersecting.  For each dimension the
entries' coordinates are sorted, and every position has a 64-bit mask of the
entries before it.  A radius around a value gives a range of positions, and the
difference of the masks at both ends is the set of entries within it.  ANDed
over the dimensions, these sets leave the few entries in a box around the
vector, and only their distances are computed.  A vector whose box holds no entry, or
whose best entry may be beaten from outside, is looked up again with a larger radius.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm.rows import arrow_fields

SCALE = 256
LARGEST = 1 << 26           # keeps sums of squares within 64 bits


@dataclass(frozen=True)
class Codes:
    """How vectors are coded; a codebook has at most 64 entries, one for each bit of a mask."""

    parts: int = 16
    entries: int = 64
    rounds: int = 2


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the entry nearest to each point; ties go to the lower index."""
    slices = []
    for coordinates in entries.T:
        order = np.argsort(coordinates, kind="stable")
        before = np.bitwise_or.accumulate(np.uint64(1) << order.astype(np.uint64))
        slices.append((coordinates[order], np.concatenate([[np.uint64(0)], before])))
    index = np.zeros(len(points), np.int64)
    error = np.full(len(points), np.iinfo(np.int64).max)
    open_points, radius = np.arange(len(points)), np.full(len(points), _first_radius(entries))
    while len(open_points):
        inside = np.full(len(open_points), ~np.uint64(0))
        for values, (sorted_values, before) in zip(points[open_points].T, slices, strict=True):
            low = np.searchsorted(sorted_values, values - radius, "left")
            high = np.searchsorted(sorted_values, values + radius, "right")
            inside &= before[high] ^ before[low]
        _take_nearest(points, entries, open_points, inside, index, error)
        best = error[open_points]
        unsettled = best > radius * radius
        found = best < np.iinfo(np.int64).max
        radius = np.where(found, np.ceil(np.sqrt(np.where(found, best, 0))).astype(np.int64) + 1,
                          radius * 2)[unsettled]
        open_points = open_points[unsettled]
    return index, error


def _first_radius(entries: np.ndarray) -> int:
    """A typical distance between neighbouring entries: half of them have another one nearer than this."""
    apart = ((entries[:, None] - entries) ** 2).sum(axis=2).astype(float)
    apart[apart == 0] = np.inf
    nearest = apart.min(axis=1)
    nearest = nearest[np.isfinite(nearest)]
    return 1 + int(np.sqrt(np.median(nearest))) if len(nearest) else 1


def _take_nearest(points: np.ndarray, entries: np.ndarray, at: np.ndarray, inside: np.ndarray,
                  index: np.ndarray, error: np.ndarray) -> None:
    """Improve ``index`` and ``error`` of the points ``at`` by the entries in the masks ``inside``."""
    while True:
        left = inside != 0
        at, inside = at[left], inside[left]
        if not len(at):
            return
        lowest = inside & (~inside + np.uint64(1))
        candidate = np.bitwise_count(lowest - np.uint64(1)).astype(np.int64)
        distance = ((points[at] - entries[candidate]) ** 2).sum(axis=1)
        better = (distance < error[at]) | ((distance == error[at]) & (candidate < index[at]))
        index[at[better]], error[at[better]] = candidate[better], distance[better]
        inside ^= lowest


def code_vectors(vectors: DataFrame, work_folder: str, rules: Codes = Codes()) -> DataFrame:
    """(vec_id, label, code, error, label_error, codebooks_sha256) of ``vectors`` (vec_id, embedding, label).

    Components count in steps of 1/256, rounded down.  ``code`` has two hex digits
    per part, ``error`` is the squared distance to the coded vector in those steps, and
    ``label_error`` is its sum over all rows of the label (NULL is one label).

    Rows are left out if their vector is NULL, has a component that is NULL or not
    finite, or has another length than the vector of the smallest ``vec_id``.  That
    length must be a multiple of ``rules.parts``.  Components beyond 262144 count as that.
    Repeated rows give a row each, and each counts in the codebooks.  Rows without
    ``vec_id`` come last when the first entries are chosen.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.select("vec_id", "label", "embedding").filter(F.col("embedding").isNotNull() & finite)
    first = whole.select("vec_id", "embedding").orderBy(F.col("vec_id").asc_nulls_last(), "embedding") \
        .limit(rules.entries).collect()
    length = len(first[0].embedding) if first else 0
    if length % rules.parts:
        raise ValueError(f"vectors of {length} numbers can't be cut into {rules.parts} equal parts")
    whole = whole.filter(F.size("embedding") == length)
    entries = _steps(np.array([row.embedding for row in first if len(row.embedding) == length], float))
    books = entries.reshape(len(entries), rules.parts, -1).swapaxes(0, 1) if first else np.empty((0, 0, 0), int)
    for _ in range(rules.rounds if first else 0):
        books = _moved(whole, books)

    label = vectors.schema["label"].dataType.simpleString()
    schema = f"vec_id long, label {label}, code string, error long"
    coded = whole.mapInArrow(_coder(books, schema), schema)
    coded.write.parquet(f"{work_folder}/coded")
    coded = vectors.sparkSession.read.parquet(f"{work_folder}/coded")
    totals = coded.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(totals, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", "label", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def _steps(numbers: np.ndarray) -> np.ndarray:
    return np.floor(np.clip(numbers * SCALE, -LARGEST, LARGEST)).astype(np.int64)


def _parts(embeddings: pa.ListArray, parts: int) -> np.ndarray:
    """The vectors of a batch in steps, by part, row and position."""
    numbers = embeddings.flatten().to_numpy().astype(float)
    return _steps(numbers).reshape(len(embeddings), parts, -1).swapaxes(0, 1)


def _moved(whole: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose used entries are the means of the parts nearest to them, rounded down.

    Each task returns one sum per number in the codebooks, and Spark adds them up.
    """
    parts, entries, width = books.shape
    fields = arrow_fields("cell int, total long")

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for part, points in enumerate(_parts(batch.column("embedding"), parts)):
                index, _ = nearest_entries(points, books[part])
                np.add.at(totals[part], index, np.pad(points, ((0, 0), (0, 1)), constant_values=1))
        cells = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(cells, type=pa.int32()), pa.array(totals.ravel()[cells])],
                                         schema=fields)

    totals = np.zeros((parts, entries, width + 1), np.int64)
    for cell, total in whole.select("embedding").mapInArrow(add_up, "cell int, total long") \
            .groupBy("cell").agg(F.sum("total")).collect():
        totals.flat[cell] = total
    count = totals[..., -1:]
    return np.where(count > 0, totals[..., :-1] // np.maximum(count, 1), books)


def _coder(books: np.ndarray, schema: str):
    fields = arrow_fields(schema)

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest_entries(points, book)
                     for points, book in zip(_parts(batch.column("embedding"), len(books)), books, strict=True)]
            indexes = np.array([index for index, _ in found], np.uint8).T
            codes = [row.tobytes().hex() for row in indexes]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(codes, type=pa.string()),
                 pa.array(sum(error for _, error in found))], schema=fields)
    return code
