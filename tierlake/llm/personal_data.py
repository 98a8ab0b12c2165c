"""Personal data: rule matches, and identifiers found through the contexts the matches stand in.

Rule matches are seeds.  The words before a seed form a lexical pattern, and
patterns and the identifiers seen after them form a graph.  Spark scores it in
rounds: a pattern is as good as the share of its identifiers that are known,
and what good patterns extract counts as known in the next round.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm.rows import map_rows

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
# A number is only looked at from its first digit on, which keeps long ones linear.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
DIGITS = re.compile(r"[0-9]+")
# Numbers are often written in groups: a word of groups, a label before it, and what may stand between two words.
GROUPS = re.compile(r"[0-9]++(?:[().-]{1,2}[0-9]++)*+")
LABEL = re.compile(r".*[^\W\d_][:=]\W*", re.DOTALL)
JOINT = re.compile(r"\)? *-? *\(?")

LONGEST_NUMBER = 19      # digits of the longest card number; more groups in a row are several numbers
KEY_CHARS = 64           # longer patterns and identifiers are told apart by a digest
SETTLED = 0.001          # a smaller rise of a score counts as none


@dataclass(frozen=True)
class PatternRules:
    """When a context pattern is trusted."""

    min_known: float = 5.0         # distinct known identifiers (by score) that a pattern must extract
    min_confidence: float = 0.8    # their share among all distinct identifiers after the pattern


def emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        start = at
        if domain:
            while start > end and text[start - 1] in LOCAL:
                start -= 1
        if start < at:
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def rule_spans(text: str) -> list[Span]:
    """Matches of each kind's rule, in the order of ``KINDS`` and then of the text."""
    spans = [("email", *span) for span in emails(text)]
    if not DIGIT.search(text):
        return spans
    for match in IP.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            spans.append(("ip", *match.span()))
    for match in CARD.finditer(text):
        digits = "".join(DIGITS.findall(match[0]))
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *match.span()))
    for match in PHONE.finditer(text):
        if 8 <= sum(map(len, DIGITS.findall(match[0]))) <= 15:
            spans.append(("phone", *match.span()))
    return spans


def words_with_digits(text: str) -> Iterator[tuple[int, int]]:
    """Words that hold a digit, without punctuation around them."""
    at = 0
    while digit := DIGIT.search(text, at):
        start = end = digit.start()
        while start > at and not text[start - 1].isspace():
            start -= 1
        while end < len(text) and not text[end].isspace():
            end += 1
        at = end
        while end > start and not text[end - 1].isalnum():
            end -= 1
        while start < end and not text[start].isalnum():
            start += 1
        yield start, end


def other_identifiers(text: str, spans: list[Span]) -> Iterator[tuple[int, int]]:
    """Words and grouped numbers with at least four digits that no rule match touches.

    Neighbouring groups of digits, as in ``(555) 010-1008``, are one number of
    up to ``LONGEST_NUMBER`` digits.  A label such as ``tel:`` isn't part of it.
    """
    taken = sorted((start, end) for _, start, end in spans)
    i = 0
    number = None    # start, end and digits of the number that the next group may continue
    for start, end in words_with_digits(text):
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        free = i == len(taken) or taken[i][0] >= end
        if free and (label := LABEL.match(text, start, end)) and GROUPS.fullmatch(text, label.end(), end):
            start = label.end()
        digits = len(DIGIT.findall(text, start, end)) if free else 0
        grouped = free and GROUPS.fullmatch(text, start, end)
        if number and grouped and number[2] + digits <= LONGEST_NUMBER \
                and JOINT.fullmatch(text, number[1], start):
            number = number[0], end, number[2] + digits
            continue
        if number and number[2] >= 4:
            yield with_brackets(text, *number[:2])
        number = (start, end, digits) if grouped else None
        if not grouped and digits >= 4:
            yield start, end
    if number and number[2] >= 4:
        yield with_brackets(text, *number[:2])


def with_brackets(text: str, start: int, end: int) -> tuple[int, int]:
    """The span with the bracket before or after it whose partner is inside."""
    missing = text.count(")", start, end) - text.count("(", start, end)
    return start - (missing > 0 and text[start - 1:start] == "("), end + (missing < 0 and text[end:end + 1] == ")")


def pattern_before(text: str, start: int) -> str | None:
    """The two words before ``start`` in lower case with digits as 0, or None without two words.

    An opening bracket or plus sign right before ``start`` is no word.
    """
    while start and text[start - 1] in "(+":
        start -= 1
    words, end = [], start
    for _ in range(2):
        while end and text[end - 1].isspace():
            end -= 1
        begin = end
        while begin and not text[begin - 1].isspace():
            begin -= 1
        words.append(text[begin:end])
        end = begin
    return key_of(DIGIT.sub("0", " ".join(reversed(words)).lower())) if all(words) else None


def key_of(text: str) -> str:
    return text if len(text) <= KEY_CHARS else hashlib.md5(text.encode()).hexdigest()


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


SCANNED = ("doc_id long, text_md5 string, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
           "found array<struct<kind: string, start: int, end: int>>, "
           "seen array<struct<pattern: string, identifier: string, kind: string, start: int, end: int>>")


def scan_text(doc_id: int | None, text: str | None) -> tuple:
    """A document's rule matches (``found``) and all identifiers after a pattern (``seen``)."""
    text = text or ""
    spans = rule_spans(text)
    counts = [sum(kind == other for other, _, _ in spans) for kind in KINDS]
    seen = [(pattern, key_of(text[start:end].lower()), kind, start, end)
            for kind, start, end in (*spans, *((None, *span) for span in other_identifiers(text, spans)))
            if (pattern := pattern_before(text, start))]
    return (doc_id, hashlib.md5(text.encode()).hexdigest(), *counts, hashlib.sha256(joined(spans).encode()).hexdigest(), spans, seen)


def trusted_patterns(edges: DataFrame, work_folder: str, rules: PatternRules) -> DataFrame:
    """(pattern, kind, confidence) of the patterns that extract identifiers of one kind.

    ``edges`` has the distinct (pattern, identifier, kind) triples, with a NULL
    kind where no rule matched.  Rounds go on until none adds a known identifier
    or raises the score of one by more than ``SETTLED``.  Known identifiers of
    every round are written to ``work_folder``, so a lost executor doesn't
    repeat earlier rounds.
    """
    spark = edges.sparkSession
    sizes = edges.groupBy("pattern").agg(F.count_distinct("identifier").alias("identifiers"))
    known = edges.filter("kind IS NOT NULL").select("identifier", "kind", F.lit(1.0).alias("score")).distinct() \
        .withColumn("rise", F.col("score"))
    pairs = edges.select("pattern", "identifier").distinct()
    for turn in count():
        known.write.parquet(f"{work_folder}/known-{turn}")
        known = spark.read.parquet(f"{work_folder}/known-{turn}")
        if turn and known.filter(F.col("rise") > SETTLED).isEmpty():
            break
        scores = pairs.join(known, "identifier").groupBy("pattern", "kind").agg(F.sum("score").alias("known"))
        patterns = scores.filter(F.col("known") >= rules.min_known).join(sizes, "pattern") \
            .withColumn("confidence", F.col("known") / F.col("identifiers")) \
            .filter(F.col("confidence") >= rules.min_confidence).select("pattern", "kind", "confidence")
        extracted = pairs.join(patterns, "pattern").select(
            "identifier", "kind", F.col("confidence").alias("score"), F.lit(0.0).alias("before"))
        known = known.select("identifier", "kind", "score", F.col("score").alias("before")).unionByName(extracted) \
            .groupBy("identifier", "kind").agg(F.max("score").alias("score"), F.max("before").alias("before")) \
            .select("identifier", "kind", "score", (F.col("score") - F.col("before")).alias("rise"))
    patterns.write.parquet(f"{work_folder}/patterns")
    return spark.read.parquet(f"{work_folder}/patterns")


def find_personal_data(documents: DataFrame, work_folder: str,
                       rules: PatternRules = PatternRules()) -> DataFrame:
    """Counts and digest of each text's rule matches, and all ``spans`` with those found by context.

    ``spans`` is an array of (kind, start, end) in code points, end exclusive,
    ordered by kind as in ``KINDS`` and then by start.  A NULL or empty text has
    no spans; repeated rows give a row each.  ``work_folder`` must be new and
    reachable from all executors.
    """
    spark = documents.sparkSession
    map_rows(documents, ["doc_id", "text"], lambda: scan_text, SCANNED) \
        .withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{work_folder}/scanned")
    scanned = spark.read.parquet(f"{work_folder}/scanned")
    seen = scanned.select("row", F.explode("seen").alias("one")).select("row", "one.*")
    seen.select("pattern", "identifier", "kind").distinct().write.parquet(f"{work_folder}/edges")
    patterns = trusted_patterns(spark.read.parquet(f"{work_folder}/edges"), work_folder, rules)
    best = patterns.groupBy("pattern").agg(F.max_by("kind", F.struct("confidence", "kind")).alias("kind"))
    added = seen.filter("kind IS NULL").drop("kind").join(best, "pattern").groupBy("row") \
        .agg(F.collect_list(F.struct("kind", "start", "end")).alias("added"))
    order = F.create_map(*(F.lit(x) for i, kind in enumerate(KINDS) for x in (kind, i)))
    everything = F.concat("found", F.coalesce("added", F.array().cast(scanned.schema["found"].dataType)))
    ranked = F.sort_array(F.transform(everything, lambda s: F.struct(
        order[s["kind"]].alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    spans = F.transform(ranked, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"),
                                                   s["end"].alias("end")))
    return scanned.join(added, "row", "left").select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256",
        spans.alias("spans"), "text_md5")


def mask_personal_data(documents: DataFrame, work_folder: str,
                       rules: PatternRules = PatternRules()) -> DataFrame:
    """``documents`` with each span replaced by its kind, such as ``<EMAIL>``.

    Spans that overlap are masked together, as the kind of the longest.  All
    columns and rows stay, and texts without personal data don't change.
    """
    spans = find_personal_data(documents, work_folder, rules).filter(F.size("spans") > 0) \
        .groupBy("text_md5").agg(F.first("spans").alias("spans"))  # equal texts have equal spans
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    masked = F.pandas_udf(lambda texts, spans: texts.combine(spans, masked_text), "string")
    key = F.md5(F.col("text").cast("binary"))
    others = [documents[name] for name in documents.columns]
    joined_rows = documents.select(F.struct(*others).alias("document"), F.col("text"), key.alias("text_md5")) \
        .join(spans.select("text_md5", listed.alias("spans")), "text_md5", "left")
    return joined_rows.select(*(masked("text", "spans").alias(name) if name == "text"
                                else F.col("document")[name].alias(name) for name in documents.columns))


def masked_text(text: str | None, spans: str | None) -> str | None:
    """``text`` with the spans, listed as kind:start:end, replaced in one pass."""
    if not spans:
        return text
    parsed = sorted((int(start), int(end), kind) for kind, start, end in (s.split(":") for s in spans.split(",")))
    parts, done = [], 0
    run_start, run_end, size, label = 0, 0, 0, ""          # overlapping spans, named after the longest
    for start, end, kind in [*parsed, (len(text), len(text), "")]:
        if start < run_end:
            if end - start > size:
                size, label = end - start, kind
            run_end = max(run_end, end)
            continue
        if label:
            parts += [text[done:run_start], f"<{label.upper()}>"]
            done = run_end
        run_start, run_end, size, label = start, end, end - start, kind
    return "".join([*parts, text[done:]])
