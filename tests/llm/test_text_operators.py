"""Each text operator against a brute-force version, a round trip or the library it must equal.

All rows are made up for the tests, with odd ones among them: NULLs, empty
texts, repeated rows and a further column of a clashing name.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tierlake.llm import (chat_template, decontamination, html_text, line_quality, near_duplicates,
                          personal_data, piece_codec, pieces, repeated_text, token_counts, warc)
from tierlake.session import new_run_folder

WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("n", "r", "st", "lo")]


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(words))


def documents(spark, texts, first_id=0):
    rows = [(first_id + i, text, -1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, row int")


def odd_texts() -> list[str | None]:
    rng = random.Random(3)
    texts: list[str | None] = [None, "", " ", "a", "a\n\n  b ", "x" * 3000, "日本語 é\x00 🙂", "</s><0x0A>", "▁x ▁▁", " " * 40]
    return texts + ["".join(rng.choice(" ▁\n\tabthe.é日,1") for _ in range(rng.randint(1, 60))) for _ in range(300)]


def test_tokens_and_ids_equal_the_library(spark):
    texts = odd_texts()
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model_path())
    docs = documents(spark, texts)
    want = {i: library.encode(text or "") for i, text in enumerate(texts)}
    counted = {r.doc_id: r for r in token_counts.count_tokens(docs, pieces.default_model_path(), 50).collect()}
    assert {i: r.n_tokens for i, r in counted.items()} == {i: len(ids) for i, ids in want.items()}
    assert all(r.over_limit == (r.n_tokens > 50) for r in counted.values())
    encoded = piece_codec.encode_pieces(docs, pieces.default_model_path())
    assert {r.doc_id: r.ids for r in encoded.collect()} == want
    decoded = piece_codec.decode_pieces(encoded, pieces.default_model_path())
    assert {r.doc_id: r.text for r in decoded.collect()} == {i: library.decode(ids) for i, ids in want.items()}


def test_repeated_windows_equal_brute_force():
    rng = random.Random(5)
    for _ in range(500):
        words = rng.choices("abc", k=rng.randint(0, 40))
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        counts = Counter(windows)
        covered = {i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(8)}
        assert line_quality.repeated_window_words(words, 8) == len(covered)


def test_lines_are_dropped_before_documents(spark):
    good = "\n".join(prose(random.Random(i), 12) + "." for i in range(6))
    menu = "Home | News | Sport | Weather | Contact"
    texts = [good, f"{good}\n{menu}", "\n".join([menu] * 9 + [prose(random.Random(9), 9)]), None, "too short"]
    got = {r.doc_id: r for r in line_quality.clean_lines(documents(spark, texts)).collect()}
    assert [got[i].kept for i in range(5)] == [True, True, False, False, False]
    assert got[1].cleaned == good and got[1].n_bad_lines == 1
    kept = line_quality.keep_good_text(documents(spark, texts)).collect()
    assert [(r.doc_id, r.text, r.row) for r in kept] == [(0, good, -1), (1, good, -1)]


def test_context_patterns_find_identifiers_without_a_rule(spark):
    # Made-up phone numbers; the last has no country code, so no rule matches it.
    texts = [f"{prose(random.Random(i), 8)} call me +1 (555) 010-{1000 + i} soon" for i in range(8)]
    texts += ["please call me 0155-501099 soon", "order number 20260101 shipped", None, "mail a.b@c.example now"]
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in personal_data.find_personal_data(docs, new_run_folder(spark)).collect()}
    assert [tuple(s) for s in got[8].spans] == [("phone", 15, 26)] and got[8].n_phone == 0
    assert got[9].spans == [] and got[10].spans == []
    assert got[11].base_sha256 == hashlib.sha256(b"email:5:18").hexdigest()
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs, new_run_folder(spark)).collect()}
    assert masked[8] == "please call me <PHONE> soon" and masked[11] == "mail <EMAIL> now"
    assert masked[10] is None and masked[9] == texts[9] and len(masked) == len(texts)


def test_numbers_in_groups_are_one_identifier():
    # Made-up numbers that no rule matches, each with the identifiers and contexts to find.
    for text, want in {
            "please call me (555) 010-1008 soon": [("(555) 010-1008", "call me")],
            "my card is 4111 1111 1111 1112.": [("4111 1111 1111 1112", "card is")],
            "cards are 4111 1111 1111 1112 5500-0000-0000-0005": [
                ("4111 1111 1111 1112", "cards are"), ("5500-0000-0000-0005", "0000 0000")],
            "just call me (555.010 1008)": [("555.010 1008", "call me")],
            "or by tel:(555) 010 - 1008, 12 3": [("(555) 010 - 1008", "by tel:")],
            "we call 555 (1008). 2020 was it": [("555 (1008)", "we call"), ("2020", "000 (0000).")],
            "from 10.0.0.1 5550 1008 and ab-12345 in 19 2nd": [("5550 1008", "from 00.0.0.0"), ("ab-12345", "0000 and")],
    }.items():
        found = personal_data.other_identifiers(text, personal_data.rule_spans(text))
        assert [(text[start:end], personal_data.pattern_before(text, start)) for start, end in found] == \
            want


def test_grouped_numbers_are_masked_after_a_trusted_context(spark):
    # Made-up phone numbers; the last has no country code, so no rule matches it.
    texts = [f"{prose(random.Random(i), 8)} call me +1 (555) 010-{1000 + i} soon" for i in range(8)]
    docs = documents(spark, [*texts, "please call me (555) 010-1008 soon"])
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs, new_run_folder(spark)).collect()}
    assert masked[8] == "please call me <PHONE> soon"


def test_patterns_are_trusted_along_a_chain(spark):
    # Only the first pattern sees rule matches; five of six numbers after each other one stand after the one before it.
    sizes = (3750, 750, 150, 30, 6)
    edges = [(f"p{k}", f"{level}-{i}", None if level else "phone")
             for k in range(4) for level in (k, k + 1) for i in range(sizes[level])]
    table = spark.createDataFrame(edges, "pattern string, identifier string, kind string")
    trusted = personal_data.trusted_patterns(table, new_run_folder(spark), personal_data.PatternRules())
    assert {r.pattern for r in trusted.collect()} == {f"p{k}" for k in range(4)}


def test_overlapping_personal_data_is_masked_whole(spark):
    # Made-up numbers and addresses.
    texts = ["dial +33.1.42.68.53.00 now", "+33.1.42.68.53.00@mail.example, 10.0.0.1 and a@b.example", "é 10.0.0.1"]
    masked = personal_data.mask_personal_data(documents(spark, texts), new_run_folder(spark)).collect()
    assert {r.doc_id: r.text for r in masked} == {0: "dial <PHONE> now", 1: "<EMAIL>, <IP> and <EMAIL>", 2: "é <IP>"}


def test_rule_matches_equal_the_plain_patterns():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
             "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    rng = random.Random(8)
    for _ in range(3000):
        text = "".join(rng.choices("a1.@ -", k=rng.randint(1, 30)))
        want = [("email", *m.span()) for m in re.finditer(plain["email"], text)]
        want += [("ip", *m.span()) for m in re.finditer(plain["ip"], text) if max(map(int, m[0].split("."))) < 256]
        assert [s for s in personal_data.rule_spans(text) if s[0] in plain] == want


def test_chat_text_reads_back_and_folds(spark):
    rows = [(1, 1, "assistant", "[INST]<\\s> </s>"), (1, 0, "user", "hi"), (2, 0, None, None), (2, 0, None, None),
            (None, 0, "assistant", "")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_template.format_conversations(table).collect()}
    assert [(chat_template.unescape(a), chat_template.unescape(b)) for a, b in chat_template.TURN.findall(got[1].text)] \
        == [("user", "hi"), ("assistant", "[INST]<\\s> </s>")]
    (start, end), = got[1].loss
    assert chat_template.unescape(got[1].text[start:end]) == "[INST]<\\s> </s>"
    digests = {r.conv_id: r for r in chat_template.formatted_digests(table).collect()}
    assert digests[2].n_turns == 2 and digests[1].loss_sha256 == hashlib.sha256(b"[INST]<\\s> </s>").hexdigest()
    tree = chat_template.parse_template("{% if mode == 'a' %}x{{ 'y' + 'z' }}{% else %}{{ q }}{% endif %}!", {"mode": "a"})
    assert tree == [chat_template.Output(chat_template.Value("xyz!"))]
    with pytest.raises(ValueError):
        chat_template.parse_template("{{ turn.text.upper() }}")


def near_copies(rng: random.Random) -> list[str | None]:
    texts: list[str | None] = [None, "", "one two", "ONE two", prose(rng, 50)]
    for _ in range(12):
        words = prose(rng, 80).split()
        for edits in (0, 0, 1, 2, 3, 4):
            copy = list(words)
            for at in rng.sample(range(80), edits):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    return texts


def test_near_duplicates_equal_brute_force(spark):
    texts = near_copies(random.Random(4))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    docs = documents(spark, texts)
    got = near_duplicates.group_near_duplicates(docs, new_run_folder(spark)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == \
        {i: (len(sets[i]), c, c == i) for i, c in enumerate(component)}
    kept = near_duplicates.drop_near_duplicates(docs.unionByName(docs), new_run_folder(spark)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(component))


def test_one_of_a_group_without_ids_is_kept(spark):
    words = prose(random.Random(6), 80)
    rows = [(None, words), (None, f"{words} one"), (None, f"{words} two"), (None, prose(random.Random(7), 80)), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [r.text for r in near_duplicates.drop_near_duplicates(docs, new_run_folder(spark)).collect()]
    assert len(kept) == 3 and {rows[3][1], ""} < set(kept)


def test_repeated_strings_equal_brute_force(spark):
    rng = random.Random(6)
    shared = [prose(rng, n) for n in (30, 36, 45, 80)]
    texts = [None, "", "é" * 500, "ab" * 150, prose(rng, 300)]
    texts += [" ".join((prose(rng, rng.randint(0, 40)), rng.choice(shared), prose(rng, 20), rng.choice(shared)))
              for _ in range(20)] + [shared[0]] * 2
    data = [(text or "").encode() for text in texts]
    places = defaultdict(list)
    for i, one in enumerate(data):
        for at in range(len(one) - 199):
            places[one[at:at + 200]].append((i, at))
    gone = [set() for _ in data]
    for found in places.values():
        if len(found) > 1:
            for i, at in found:
                gone[i].update(range(at, at + 200))
    want = {}
    for i, one in enumerate(data):
        left = bytes(b for at, b in enumerate(one) if at not in gone[i])
        spans = sum(at - 1 not in gone[i] for at in gone[i])
        want[i] = (len(gone[i]), spans, hashlib.sha256(left).hexdigest())
    for together in (0, 5000, repeated_text.TOGETHER):
        counted = repeated_text.count_repeats(documents(spark, texts), new_run_folder(spark), together)
        assert {r.doc_id: (r.n_removed, r.n_spans, r.kept_sha256) for r in counted.collect()} == want


def test_strings_are_ordered_byte_by_byte():
    rng = random.Random(12)
    data = b"".join(rng.choice([b"\0" * 250, b"ab" * 120, rng.randbytes(90), b"xyz" * 80]) for _ in range(20))
    order, ranks = repeated_text.sort_strings(np.frombuffer(data, np.uint8))
    strings = [data[at:at + 200] for at in order.tolist()]
    whole = [len(string) == 200 for string in strings]
    assert all(one <= other for one, other, both in zip(strings, strings[1:], whole[1:], strict=False) if both)
    for i in range(1, len(order)):
        if whole[i - 1] and whole[i]:
            assert (strings[i - 1] == strings[i]) == (ranks[order[i - 1]] == ranks[order[i]])


def test_masks_meet_every_pair_of_substitutions():
    for changed in itertools.combinations(range(decontamination.WINDOW), decontamination.TOLERATED):
        assert any(not {start + at for at in mask} & set(changed) for mask in decontamination.MASKS
                   for start in range(decontamination.WINDOW - mask[-1]))


def test_short_items_are_found_despite_a_substitution(spark):
    rng = random.Random(9)
    items, texts, want = [], [], set()
    for length in range(5, 13):
        item = prose(rng, length).split()
        items.append((length, " ".join(item)))
        for at in range(length):
            if length >= 8:
                want.add((len(texts), length, length - 1, length, 1))
            texts.append(" ".join(["before", *item[:at], "other", *item[at + 1:], "after"]))
        want.add((len(texts), length, length, length, 0))
        texts.append(" ".join(item))
    benchmark = spark.createDataFrame([*items, (99, prose(rng, 40))], "item_id long, text string")
    found = decontamination.find_leaks(documents(spark, texts), benchmark, new_run_folder(spark))
    assert {tuple(r) for r in found.drop("text_md5").collect()} == want


def test_leaks_are_found_despite_substitutions(spark):
    rng = random.Random(7)
    items = [prose(rng, 30), prose(rng, 8), "too short", None]
    changed = items[0].upper().split()
    changed[5] = changed[17] = "other"
    texts = [f"{prose(rng, 20)} {' '.join(changed)}! {prose(rng, 9)}", f"{prose(rng, 9)} {items[1]}", prose(rng, 200),
             "too short", None, ""]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = documents(spark, texts)
    found = decontamination.find_leaks(docs, benchmark, new_run_folder(spark)).collect()
    assert sorted((r.doc_id, r.item_id, r.same_words) for r in found) == [(0, 0, 28), (1, 1, 8)]
    assert [r.doc_id for r in decontamination.drop_leaking(docs, benchmark, new_run_folder(spark)).collect()] == [2, 3, 4, 5]
    assert decontamination.find_leaks(docs, benchmark.limit(0), new_run_folder(spark)).count() == 0
    assert decontamination.find_leaks(docs.limit(0), benchmark, new_run_folder(spark)).count() == 0


def test_leaks_equal_brute_force(spark):
    """Every alignment of every text with every item, compared word by word."""
    rng = random.Random(12)
    letters = "abcdefgh"
    items = [" ".join(rng.choices(letters, k=rng.choice([3, 6, 9, 12, 13, 20]))) for _ in range(12)]
    texts = []
    for _ in range(60):
        words = rng.choice(items).split()
        for at in rng.sample(range(len(words)), min(len(words), rng.randint(0, 4))):
            words[at] = rng.choice(letters)
        texts.append(" ".join([*rng.choices("uvwxyz", k=rng.randint(0, 9)), *words, *rng.choices("uvwxyz", k=3)]))
    want = set()
    for (i, text), (k, item) in itertools.product(enumerate(texts), enumerate(items)):
        text, item = text.split(), item.split()
        window = min(13, len(item))
        allowed = 2 if len(item) >= 13 else int(len(item) >= 8)
        for at, start in itertools.product(range(len(text) - window + 1), range(len(item) - window + 1)):
            if sum(a != b for a, b in zip(text[at:at + window], item[start:start + window])) <= allowed:
                want.add((i, k))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_leaks(documents(spark, texts), benchmark, new_run_folder(spark)).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want and len(found) == len(want) > 20


def test_main_text_of_unseen_pages(spark):
    body = [prose(random.Random(i), 30) for i in range(3)]
    plain = "".join(f"<p>{text}</p>" for text in body)
    html = [f"<header><a href='/'>Home</a></header><article><h1>T &amp; t</h1>{plain}<div class='comment-list'>"
            f"{body[0]}</div></article><script>x='</p>'</script><footer>&copy; me</footer>",
            f"<div><a href='/a'>One</a></div><div><a href='/b'>Two</a></div>{plain}<form>Name <input></form>", None, "<b>"]
    pages = spark.createDataFrame([(i, None, one) for i, one in enumerate(html)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert got == {0: "\n".join(["T & t", *body]), 1: "\n".join(body), 2: "", 3: ""}


def test_main_text_inside_wrappers_named_like_furniture():
    menu, body = "<nav><a href='/'>Home</a></nav>", [prose(random.Random(i), 30) for i in range(3)]
    plain = "".join(f"<p>{text}</p>" for text in body)
    tree = html_text.grow_tree(html_text.labelled_table())
    for html in (f"<div class='has-sidebar'>{menu}<article>{plain}</article></div>",
                 f"{menu}<article class='post comments-open'>{plain}</article><aside>{body[0]}</aside>",
                 f"<form id='page'>{menu}<article>{plain}</article><footer>me</footer></form>",
                 f"<form>{menu}<div>{plain}</div><footer>me</footer></form>",
                 f"<div class='sidebar-layout'><main>{plain}</main><div class='sidebar'>{body[0]}</div></div>",
                 f"<article>{plain}</article><div class='comments'>{plain * 4}</div>",
                 f"<div>{plain}</div><div class='comments'>{plain * 4}</div>"):
        assert html_text.main_text(html, tree) == "\n".join(body), html


def test_archives_read_back_and_are_the_same_each_time(spark):
    html = ["<p>a</p>", None, "é" * 900, "<p>a</p>", "", "<p>b</p>"]
    pages = spark.createDataFrame([(i - 1 if i else None, "http://x/ y" if i else None, one)
                                   for i, one in enumerate(html)], "page_id long, url string, html string")
    layout = warc.ArchiveLayout(shard_bytes=500, file_bytes=700)
    manifests = []
    for order in ("page_id", "html"):
        folder = new_run_folder(spark)
        warc.write_archives(pages.orderBy(order), f"{folder}/files", f"{folder}/work", 0, layout)
        manifests.append(sorted(map(tuple, spark.read.parquet(f"{folder}/files/manifest").collect())))
    assert manifests[0] == manifests[1] and len(manifests[0]) > 1
    got = {r.page_id: r for r in warc.read_archives(spark, f"{folder}/files").collect()}
    assert got[1].payload.decode() == html[2] and got[None].refers_to == 2 and got[3].refers_to == 0
    assert all(r.payload_digest == base64.b32encode(hashlib.sha1((html[(i if i is not None else -1) + 1] or "")
               .encode()).digest()).decode() for i, r in got.items())
    assert Counter(r.record_type for r in got.values()) == {"response": 4, "revisit": 2}


def test_empty_tables(spark):
    docs = documents(spark, ["x"]).filter(F.lit(False))
    folder = new_run_folder(spark)
    assert near_duplicates.group_near_duplicates(docs, f"{folder}/a").count() == 0
    assert repeated_text.count_repeats(docs, f"{folder}/b").count() == 0
    assert personal_data.find_personal_data(docs, f"{folder}/c").count() == 0
    assert token_counts.count_tokens(docs, pieces.default_model_path()).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(pages, f"{folder}/files", f"{folder}/work")
    assert warc.read_archives(spark, f"{folder}/files").count() == 0
