"""Ranked search, vector codes and fingerprint groups against brute-force versions.

All rows are made up for the tests, with odd ones among them.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from tierlake.llm import fingerprints, text_search, vector_codes
from tierlake.session import new_run_folder

WORDS = [a + b for a in ("ba", "Ke", "ло", "日", "x9", "É") for b in "aeioustr"]


def prose(rng: random.Random, words: int) -> str:
    # Few common words and many rare ones, with punctuation and repeats.
    return "".join(WORDS[int(len(WORDS) * rng.random() ** 3)] + rng.choice([" ", ", ", "\n", "-"]) for _ in range(words))


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def ranked_by_hand(documents: list[tuple], items: list[tuple], best: int) -> list[tuple]:
    def terms(text):
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text)))
    counts = [(doc_id, terms(text)) for doc_id, text in documents if terms(text)]
    length = sum(c.total() for _, c in counts)
    held = Counter(term for _, c in counts for term in c)
    rows = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            norm = 75 + 25 * c.total() * len(counts) // length
            score = sum(repeats * math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held[term] + 1)))
                        * (10**9 * c[term] // (1000 * c[term] + 12 * norm))
                        for term, repeats in terms(text).items() if term in c)
            scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        scores = sorted(s for s in scores if s[0] < 0)[:best]
        rows += [(item_id, rank, doc_id, -score) for rank, (score, *_, doc_id) in enumerate(scores, 1)]
    return rows


@pytest.mark.parametrize("shard_documents, window", [(1 << 14, 1 << 12), (50, 16)])
def test_search_equals_brute_force(spark, monkeypatch, shard_documents, window):
    monkeypatch.setattr(text_search, "SHARD_DOCUMENTS", shard_documents)
    monkeypatch.setattr(text_search, "WINDOW_DOCUMENTS", window)
    rng = random.Random(1)
    texts = [prose(rng, rng.choice([1, 5, 40, 300])) for _ in range(400)] + [None, "", " ?! ", "a" * 5000, "KEA kea"]
    documents = [(i, text) for i, text in enumerate(texts)] + [(3, texts[3]), (None, texts[5])]
    items = [(i, prose(rng, rng.randint(1, 30))) for i in range(20)] + [(20, None), (21, "unseen"), (22, "Kea, kea")]
    found = text_search.search(
        spark.createDataFrame([(*row, 0, "") for row in documents], "doc_id long, text string, score int, item string"),
        spark.createDataFrame(items, "item_id long, text string"), new_run_folder(spark), best=7)
    assert sorted(found.collect(), key=lambda r: (r.item_id, r.rank)) == ranked_by_hand(documents, items, 7)


def test_search_of_empty_tables(spark):
    documents = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "words")], "item_id long, text string")
    assert text_search.search(documents.limit(0), items, new_run_folder(spark)).count() == 0
    assert text_search.search(documents, items.limit(0), new_run_folder(spark)).count() == 0


def test_nearest_entries_equal_brute_force():
    rng = np.random.default_rng(2)
    for spread, entries, width in ((3, 64, 2), (80, 64, 4), (10**6, 7, 3), (1, 1, 1)):
        book = rng.integers(-spread, spread + 1, (entries, width))
        points = rng.integers(-2 * spread, 2 * spread + 1, (500, width))
        distances = ((points[:, None] - book) ** 2).sum(axis=2)
        index, error = vector_codes.nearest_entries(points, book)
        assert (index == distances.argmin(axis=1)).all() and (error == distances.min(axis=1)).all()


def test_vector_codes_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(0, 0.2, (90, 8)).astype(np.float32).tolist()
    vectors[7] = vectors[8]                                     # two equal vectors
    rows = [(i, v, i % 3 or None) for i, v in zip(rng.permutation(90).tolist(), vectors, strict=True)]
    odd = [None, [], [math.nan] * 8, [math.inf] * 8, [None] * 8, [0.5] * 4]
    table = spark.createDataFrame(rows + [(100 + i, v, 1) for i, v in enumerate(odd)],
                                  "vec_id long, embedding array<float>, label int")
    rules = vector_codes.Codes(parts=2, entries=20)
    got = {r.vec_id: r for r in vector_codes.code_vectors(table, new_run_folder(spark), rules).collect()}

    rows.sort()
    parts = np.floor(np.array([v for _, v, _ in rows], float) * 256).astype(int).reshape(90, 2, 4)
    books = parts[:20].copy()
    for turn in range(3):
        nearest = ((parts[:, None] - books) ** 2).sum(axis=3)
        index = nearest.argmin(axis=1)
        for part in range(2) if turn < 2 else ():
            for entry in set(index[:, part]):
                books[entry, part] = np.floor(parts[index[:, part] == entry, part].mean(axis=0))
    error = nearest.min(axis=1).sum(axis=1)
    digest = hashlib.sha256(",".join(map(str, books.swapaxes(0, 1).ravel())).encode()).hexdigest()
    assert len(got) == 90
    for i, (vec_id, _, label) in enumerate(rows):
        row = got[vec_id]
        assert (row.code, row.error, row.codebooks_sha256) == (bytes(index[i].tolist()).hex(), error[i], digest)
        assert row.label_error == sum(e for e, (*_, other) in zip(error, rows, strict=True) if other == label)
    assert vector_codes.code_vectors(table.limit(0), new_run_folder(spark)).count() == 0


def simhash_by_hand(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components_by_hand(values: list[int], limit: int) -> list[int]:
    label = list(range(len(values)))
    for i, one in enumerate(values):
        for j in range(i):
            if (one ^ values[j]).bit_count() <= limit and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def test_fingerprint_groups_equal_brute_force(spark):
    rng = random.Random(4)
    texts = [None, "", "\t", "one", "One", "é\x0b日 \x1cb", "a" * 9000]
    for _ in range(60):
        text = prose(rng, rng.randint(1, 400))
        texts += [text, text, text + " end", text.replace("ba", "BA", 1)]
    fingerprint = [simhash_by_hand(text) for text in texts]
    component = components_by_hand(fingerprint, 4)
    table = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(texts)],
                                  "doc_id long, text string, bits int, component int")
    got = fingerprints.group_by_fingerprint(table, new_run_folder(spark)).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == \
        {(i, f"{f:016x}", component[i]) for i, f in enumerate(fingerprint)}
    assert fingerprints.group_by_fingerprint(table.limit(0), new_run_folder(spark)).count() == 0


def test_links_are_found_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "BLOCK", 8)
    rng = random.Random(5)
    values = [0, 2**64 - 1, 1 << 63]
    for _ in range(150):
        value = rng.getrandbits(64)
        values += [value, value ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6)))]
    values = sorted(set(values))
    signed = [value - (value >> 63 << 64) for value in values]
    table = spark.createDataFrame([(value,) for value in signed], "bits long")
    edges = fingerprints.linked_fingerprints(table, new_run_folder(spark)).collect()
    place = {value: i for i, value in enumerate(signed)}
    label = list(range(len(values)))
    for a, b in edges:
        low, high = sorted((label[place[a]], label[place[b]]))
        label = [low if x == high else x for x in label]
    assert label == components_by_hand(values, 4)
