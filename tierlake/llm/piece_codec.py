"""SentencePiece encoding and decoding through a table of distinct words."""

from __future__ import annotations

import hashlib
import re
from itertools import chain

from pyspark.sql import DataFrame

from tierlake.llm.pieces import SPACE, load, pieces_of, read_model, spaces_only_lead
from tierlake.llm.rows import map_rows

WORDS_KEPT = 500_000


class PieceCodec:
    """Encodes texts exactly as the library does, segmenting each distinct word once.

    A word is a run of space marks with the characters up to the next mark.  As
    no piece crosses from a word into the next mark, the ids of a text are those
    of its words, put back by position.  The table of words lives as long as
    the task and is emptied at ``WORDS_KEPT`` words.  A table for the whole
    corpus would need every word position shuffled, many times the input.
    """

    def __init__(self, model: bytes) -> None:
        self.processor = load(model)
        pieces = pieces_of(self.processor)
        self.apart = (SPACE in pieces and spaces_only_lead(pieces)
                      and self.processor.normalize("a  b") == f"{SPACE}a{SPACE}{SPACE}b")
        self.words = re.compile(f"{SPACE}+[^{SPACE}]*").findall
        self.lone_space = [self.processor.piece_to_id(SPACE)]
        self.table: dict[str, list[int]] = {}

    def encode(self, text: str) -> list[int]:
        if not self.apart:
            return self.processor.encode(text)
        words = self.words(self.processor.normalize(text))
        new = [word for word in set(words) if word not in self.table]
        if new:
            if len(self.table) + len(new) > WORDS_KEPT:
                self.table.clear()
                new = list(set(words))
            # The library puts one space mark before what it encodes.
            ids = self.processor.encode([word[1:] for word in new], num_threads=1)
            self.table.update(zip(new, ids, strict=True))
            self.table[SPACE] = self.lone_space  # what is left of it above is empty
        return list(chain.from_iterable(map(self.table.__getitem__, words)))

    def decode(self, ids: list[int]) -> str:
        return self.processor.decode(ids)


def encode_pieces(documents: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and the ids of each text, without begin or end ids.

    A NULL or empty text has no ids; repeated rows give a row each; further
    columns are ignored.
    """
    model = read_model(model_path)

    def start():
        codec = PieceCodec(model)
        return lambda doc_id, text: (doc_id, codec.encode(text or ""))

    return map_rows(documents, ["doc_id", "text"], start, "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and the text of each list of ``ids``; NULL ids give an empty text."""
    model = read_model(model_path)

    def start():
        codec = PieceCodec(model)
        return lambda doc_id, ids: (doc_id, codec.decode(ids or []))

    return map_rows(encoded, ["doc_id", "ids"], start, "doc_id long, text string")


def round_trip_digests(documents: DataFrame, model_path: str) -> DataFrame:
    """Number and digest of each text's ids, and the digest of what they decode to.

    Encoding and decoding happen in one pass, so that ids, which take more room
    than the text, aren't stored.  NULL texts count as empty.
    """
    model = read_model(model_path)

    def start():
        codec = PieceCodec(model)

        def digests(doc_id: int | None, text: str | None) -> tuple:
            ids = codec.encode(text or "")
            return (doc_id, len(ids), _sha256(",".join(map(str, ids))), _sha256(codec.decode(ids)))

        return digests

    return map_rows(documents, ["doc_id", "text"], start,
                    "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
