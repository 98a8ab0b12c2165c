"""What both SentencePiece operators need to know of a model file."""

from __future__ import annotations

import os
import re

import sentencepiece

SPACE = "▁"  # how SentencePiece writes a space
DEFAULT_MODEL = "piece_bpe_32k.model"


def default_model_path() -> str:
    """The BPE model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def read_model(path: str) -> bytes:
    """The model file's bytes, read where the job is submitted and shipped with its tasks."""
    with open(path, "rb") as file:
        return file.read()


def load(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def pieces_of(processor: sentencepiece.SentencePieceProcessor) -> dict[str, float]:
    """Piece → score of the pieces that text can turn into (no control, byte or unknown pieces)."""
    return {processor.id_to_piece(i): processor.get_score(i)
            for i in range(processor.get_piece_size())
            if not (processor.is_control(i) or processor.is_byte(i) or processor.is_unknown(i)
                    or processor.is_unused(i))}


def spaces_only_lead(pieces) -> bool:
    """Whether no piece has a space mark after another character.

    Then no merge crosses from a word to the next space mark, and a text's
    words can be segmented apart from each other.
    """
    inner = re.compile(f"[^{SPACE}]{SPACE}")
    return not any(inner.search(piece) for piece in pieces)
