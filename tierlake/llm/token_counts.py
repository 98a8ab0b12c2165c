"""Token counts of texts by byte-pair merging, without producing token ids."""

from __future__ import annotations

import re
from heapq import heapify, heappop, heappush
from itertools import pairwise

from pyspark.sql import DataFrame

from tierlake.llm.pieces import SPACE, load, pieces_of, read_model, spaces_only_lead
from tierlake.llm.rows import map_rows

WORDS_KEPT = 1_000_000


def count_merges(word: str, ranks: dict[str, int]) -> int:
    """How many merges byte-pair encoding makes in ``word``.

    The symbols form a linked list: ``end`` holds where each symbol ends and
    the next one starts.  The adjacent pairs form a heap; each entry packs the
    pair's rank, start and end into one number.  The pair of lowest rank
    (leftmost among equals) is merged until none is left; an entry whose
    symbols have changed meanwhile is skipped.
    """
    size = len(word)
    rank_of = ranks.get
    heap = [rank << 64 | i << 32 | i + 2 for i in range(size - 1)
            if (rank := rank_of(word[i:i + 2])) is not None]
    if not heap:
        return 0
    heapify(heap)
    end = list(range(1, size + 1))
    before = list(range(-1, size))
    merges = 0
    while heap:
        entry = heappop(heap)
        left, stop = entry >> 32 & 0xFFFFFFFF, entry & 0xFFFFFFFF
        right = end[left]
        if right >= size or end[right] != stop:
            continue
        merges += 1
        end[left], end[right] = stop, size
        if stop < size:
            before[stop] = left
            if (rank := rank_of(word[left:end[stop]])) is not None:
                heappush(heap, rank << 64 | left << 32 | end[stop])
        previous = before[left]
        if previous >= 0 and (rank := rank_of(word[previous:stop])) is not None:
            heappush(heap, rank << 64 | previous << 32 | stop)
    return merges


class TokenCounts(dict):
    """Word → number of tokens, filled as words are first asked for.

    It is emptied when it holds ``WORDS_KEPT`` words, so its size is bounded
    while frequent words are still merged only rarely.
    """

    def __init__(self, model: bytes) -> None:
        super().__init__()
        processor = load(model)
        pieces = pieces_of(processor)
        order = {score: rank for rank, score in enumerate(sorted(set(pieces.values()), reverse=True))}
        self.normalize = processor.normalize
        self.ranks = {piece: order[score] for piece, score in pieces.items() if len(piece) > 1}
        self.single = {piece for piece in pieces if len(piece) == 1}
        #: Two characters that no piece has side by side never end up in one token.
        self.joined = {piece[i:i + 2] for piece in self.ranks for i in range(len(piece) - 1)}
        apart = spaces_only_lead(pieces)
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart else "(?s).+").findall

    def __missing__(self, word: str) -> int:
        cuts = [i for i in range(1, len(word)) if word[i - 1:i + 1] not in self.joined]
        if cuts:
            tokens = sum(self[word[a:b]] for a, b in pairwise([0, *cuts, len(word)]))
        else:  # a character that is no piece is spelled in its UTF-8 bytes
            symbols = len(word) if word in self.ranks else sum(
                1 if c in self.single else len(c.encode()) for c in word)
            tokens = symbols - count_merges(word, self.ranks)
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[word] = tokens
        return tokens

    def of(self, text: str) -> int:
        return sum(map(self.__getitem__, self.words(self.normalize(text))))


def count_tokens(documents: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Length of each text in bytes and tokens, and whether it has over ``limit`` tokens.

    The counts equal those of the SentencePiece library for a BPE model with
    byte fallback.  A NULL text counts as empty (0 bytes, 0 tokens); repeated
    rows and NULL ids give a row each; further columns are ignored.
    """
    model = read_model(model_path)

    def start():
        counts = TokenCounts(model)

        def count(doc_id: int | None, text: str | None) -> tuple:
            n_tokens = counts.of(text or "")
            return doc_id, len((text or "").encode()), n_tokens, n_tokens > limit

        return count

    return map_rows(documents, ["doc_id", "text"], start,
                    "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
