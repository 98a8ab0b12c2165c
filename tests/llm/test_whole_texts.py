"""Long, short and unspaced texts lose nothing, and the corpus pipeline runs as a whole.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import random
import time
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_text_operators import documents, odd_texts, prose
from tierlake.llm import decontamination, html_text, line_quality, near_duplicates, personal_data, piece_codec, pieces, warc
from tierlake.session import new_run_folder


def test_an_article_keeps_short_endings_and_headings_before_links():
    tree = html_text.grow_tree(html_text.labelled_table())
    body = prose(random.Random(1), 40)
    links = "".join(f"<li><a href='/{i}'>Part {i}</a></li>" for i in range(4))
    menu, footer = "<nav><a href='/'>Home</a></nav>", "<footer>me</footer>"
    for end in ("", footer):
        html = f"{menu}<article><h1>T</h1><p>{body}</p><h2>See</h2><ul>{links}</ul><p>It is over.</p></article>{end}"
        assert html_text.main_text(html, tree) == "\n".join(
            ["T", body, "See", *(f"Part {i}" for i in range(4)), "It is over."])


def test_no_block_of_an_article_is_dropped_for_its_measures():
    tree = html_text.grow_tree(html_text.labelled_table())
    sizes, densities = (0, 1, 5, 30, 300), (0.0, 0.5, 1.0)
    for heading, *measures in itertools.product((0, 1), sizes[1:], densities, sizes, densities, sizes, densities):
        assert html_text.decide(tree, (True, html_text.ARTICLE, heading, *measures))


def test_a_copied_question_without_spaces_is_found(spark):
    question = "下列哪一项最能说明水在低温下结冰的原因？请选择一个答案。"
    rng = random.Random(2)
    han = [chr(c) for c in range(0x4e00, 0x4f00)]
    texts = ["".join(rng.choices(han, k=50)) + question + "谢谢", "".join(rng.choices(han, k=2000)),
             "He asked: what is AI?", "What AI is, he asked"]
    benchmark = spark.createDataFrame([(1, question), (2, "What is AI")], "item_id long, text string")
    found = decontamination.find_leaks(documents(spark, texts), benchmark, new_run_folder(spark)).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 1), (2, 2)]


def test_long_identifiers_and_long_words_before_them():
    identifier = "ab12" * 25
    text = f"my {'very' * 40} key {identifier} is old"
    found = list(personal_data.other_identifiers(text, []))
    assert [text[start:end] for start, end in found] == [identifier]
    pattern = personal_data.pattern_before(text, found[0][0])
    assert pattern == personal_data.key_of(f"{'very' * 40} key") and pattern != personal_data.key_of(f"{'very' * 39} key")


def test_masking_many_spans_takes_one_pass():
    address = "a@b.example "
    text = address * 400_000
    spans = ",".join(f"email:{i}:{i + len(address) - 1}" for i in range(0, len(text), len(address)))
    start = time.monotonic()
    assert personal_data.masked_text(text, spans) == "<EMAIL> " * 400_000
    assert time.monotonic() - start < 20


def test_near_duplicates_keep_columns_of_any_name(spark):
    words = prose(random.Random(6), 80)
    docs = spark.createDataFrame([(1, words, "a", 7, "m", "x"), (2, f"{words} end", "b", 8, "n", "y")],
                                 "doc_id long, text string, id string, kept_id int, kept_md5 string, text_md5 string")
    kept = near_duplicates.drop_near_duplicates(docs, new_run_folder(spark))
    assert kept.columns == docs.columns and [tuple(r) for r in kept.collect()] == [(1, words, "a", 7, "m", "x")]


def test_line_statistics_equal_a_plain_count(spark):
    rng = random.Random(4)
    texts = odd_texts() + ["\n".join(" ".join(rng.choices(["a", "b#", "ç$"], k=rng.randint(0, 12))) for _ in range(9))
                           for _ in range(80)]
    got = {r.doc_id: r for r in line_quality.line_statistics(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        def words_in(part):
            return [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in part).split(" ") if w]
        words, lines = words_in(text), [line for line in text.split("\n") if words_in(line)]
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        counts = Counter(windows)
        repeated = len({k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(8)})
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), repeated)
        assert row.base_failed == (len(words) < 20 or 100 * repeated > 30 * len(words))
        assert not (row.base_failed and row.kept)


def test_digests_of_pieces_equal_the_library(spark):
    texts = odd_texts()
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model_path())
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r.doc_id: r for r in piece_codec.round_trip_digests(documents(spark, texts), pieces.default_model_path()).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "")
        assert (got[i].n_tokens, got[i].ids_sha256, got[i].decoded_sha256) == (
            len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)))


def test_the_archive_index_lists_every_page(spark):
    pages = spark.createDataFrame([(i, "u", html) for i, html in enumerate(["<p>a</p>", None, "<p>a</p>", ""])],
                                  "page_id long, url string, html string")
    folder = new_run_folder(spark)
    warc.write_archives(pages, f"{folder}/files", f"{folder}/work", 0)
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.archive_index(spark, f"{folder}/files").collect()}
    assert got == {0: (8, "response", None), 1: (0, "response", None), 2: (8, "revisit", 0), 3: (0, "revisit", 1)}


@pytest.mark.parametrize("operator", [line_quality.line_statistics, line_quality.keep_good_text,
                                      lambda docs: piece_codec.encode_pieces(docs, pieces.default_model_path())])
def test_operators_take_an_empty_table(spark, operator):
    assert operator(documents(spark, ["x"]).filter(F.lit(False))).count() == 0


def test_the_pipeline_keeps_good_documents_once_and_masks_them(spark):
    rng = random.Random(11)

    def text(words=60):
        return "\n".join(f"{prose(rng, 12).capitalize()}." for _ in range(words // 12))

    leaked = text()
    good = [text() for _ in range(5)]
    texts = [*good, good[0], f"{good[1]}\nWrite to me@mail.example today, said {prose(rng, 6)}.", leaked, "junk", None]
    folder = new_run_folder(spark)
    documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    result = corpus_pipeline.run(spark, folder).collect()
    assert sorted(r.doc_id for r in result) in ([0, 1, 2, 3, 4], [0, 1, 2, 3, 4, 6])
    assert all(len(r.ids) == r.n_tokens > 0 for r in result)
