"""Line-first cleaning: drop bad lines, then reject documents that lose too much text."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm.rows import map_rows

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"

MARKS = re.compile(r"[!-/:-@\[-`{-~¡¿…«»“”„·•›]")
SENTENCE_END = re.compile(r"[.!?…:;。！？।؟]")
SEPARATORS = re.compile(r"\s[|»›·•>]\s")
#: Notices that sites repeat on every page; each is looked for in short lines only.
BOILERPLATE = re.compile(
    r"all rights reserved|terms (?:of (?:use|service)|and conditions)|privacy policy|cookie policy"
    r"|(?:uses?|accept) (?:all )?cookies|(?:enable|requires) javascript|sign up for our newsletter"
    r"|subscribe to our|skip to (?:main )?content|back to top|click here to|share on (?:facebook|twitter)",
    re.IGNORECASE)


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules and of the document's verdict."""

    max_marks: float = 0.15        # share of punctuation marks among the line's non-blank characters
    min_marks: int = 6             # marks from which that share counts
    min_unpunctuated: int = 60     # words from which a line without any sentence mark is no prose
    min_separators: int = 3        # separators such as " | " from which a line may be a menu
    max_item_words: float = 3.0    # mean words between separators up to which it is one
    max_notice_words: int = 30     # length up to which a line with a boilerplate phrase is a notice
    max_lost: float = 0.4          # share of word characters a document may lose with its bad lines
    min_words: int = 20            # fewer words fail a document at once
    max_repeated: float = 0.3      # share of words in repeated windows that fails it at once
    window: int = 8                # words in such a window


def line_fault(line: str, rules: LineRules = LineRules()) -> str | None:
    """The rule that ``line`` breaks (punctuation, navigation or boilerplate), or None."""
    words = line.split()
    if not words:
        return None
    separators = len(SEPARATORS.findall(line))
    if separators >= rules.min_separators and \
            len(words) - separators <= rules.max_item_words * (separators + 1):
        return "navigation"
    if len(words) <= rules.max_notice_words and BOILERPLATE.search(line):
        return "boilerplate"
    marks = len(MARKS.findall(line))
    if marks >= rules.min_marks and marks > rules.max_marks * sum(map(len, words)):
        return "punctuation"
    if len(words) >= rules.min_unpunctuated and not SENTENCE_END.search(line):
        return "punctuation"
    return None


def repeated_window_words(words: list, window: int) -> int:
    """Words that lie in a window of ``window`` words found at least twice, the first one included.

    Windows are numbered exactly, by doubling: a window of 2n words is the pair
    of the numbers of its halves.
    """
    if len(words) <= window:
        return 0
    numbers: dict = {}
    ids = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
    if len(numbers) == len(words):
        return 0
    size, parts = 1, ids
    while size < window:
        step = min(size, window - size)
        pairs = parts[:-step] * (int(parts.max()) + 1) + parts[step:]
        _, parts = np.unique(pairs, return_inverse=True)
        size += step
    counts = np.bincount(parts)
    if counts.max() < 2:
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(counts[parts] > 1)
    edges[starts] += 1
    edges[starts + window] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def clean_text(text: str, rules: LineRules = LineRules()) -> tuple:
    """Statistics, verdict and remaining text of one document (see ``clean_lines``)."""
    words = text.encode().split()
    word_chars = len(text) - sum(text.count(blank) for blank in BLANKS)
    n_repeat = repeated_window_words(words, rules.window)
    seen: set[str] = set()
    lines, n_dup, n_bad, lost = [], 0, 0, 0
    for line in text.split("\n"):
        if line.strip(BLANKS):
            if line in seen:
                n_dup += 1
            seen.add(line)
            if line_fault(line, rules):
                n_bad += 1
                lost += len(line) - sum(line.count(blank) for blank in BLANKS)
                continue
        lines.append(line)
    failed = len(words) < rules.min_words or n_repeat > rules.max_repeated * len(words)
    kept = not failed and lost <= rules.max_lost * word_chars
    return (len(words), word_chars, sum(map(text.count, SYMBOLS)), n_dup, n_repeat, failed, kept,
            n_bad, lost, "\n".join(lines))


KEPT = 6  # where the verdict stands in the result above
STATISTICS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "base_failed boolean, kept boolean, n_bad_lines long, lost_chars long")


def clean_lines(documents: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Each document's statistics, verdict (``kept``) and text without its bad lines (``cleaned``).

    Words are runs of characters other than ASCII blanks.  ``base_failed``
    marks documents with too few words or too many repeated windows; others are
    kept unless the removed lines hold over ``rules.max_lost`` of their
    characters.  A NULL or empty text has no words and fails; repeated rows
    give a row each; further columns are ignored.
    """
    def start():
        return lambda doc_id, text: (doc_id, *clean_text(text or "", rules))

    return map_rows(documents, ["doc_id", "text"], start, f"doc_id long, {STATISTICS}, cleaned string")


def line_statistics(documents: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """As ``clean_lines``, without the text."""
    def start():
        return lambda doc_id, text: (doc_id, *clean_text(text or "", rules)[:-1])

    return map_rows(documents, ["doc_id", "text"], start, f"doc_id long, {STATISTICS}")


def keep_good_text(documents: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """``documents`` that pass the rules, without their bad lines.

    All columns stay; ``n_chars``, if there is one, becomes the new length.
    NULL texts and texts without words fail the rules, and repeated rows are
    each judged.
    """
    @F.pandas_udf("string")
    def cleaned(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: result[-1] if (result := clean_text(text or "", rules))[KEPT] else None)

    # Non-deterministic only so that Spark doesn't call it once more for the filter.
    once = cleaned.asNondeterministic()
    kept = documents.withColumn("text", once("text")).filter("text IS NOT NULL")
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in kept.columns else kept
