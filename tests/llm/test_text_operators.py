"""Operators that learn nothing, against plain Python on small odd tables."""

import hashlib
import os
import re
import tracemalloc
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from usagecast.llm import (chunk_encoding, decontamination, entropy_coding, near_duplicates, page_text,
                           quality_rules, token_files, tokenizer, tool_calls)
from usagecast.llm import texts as texts_module
from usagecast.llm.storage import Workspace
from usagecast.llm.tokenizer import FILE_NAME, tokenizer_text

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, kept int"


def numbered(first, last):
    return " ".join(f"w{i}" for i in range(first, last))


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up texts: null, empty, blank, one word, copies, near copies, a repeated row, one long text."""
    texts = [None, "", " \n\t", "Word", "word", numbered(0, 100), numbered(0, 100).upper(), numbered(0, 95) + " x y",
             numbered(50, 150), "İstanbul'ун 12½ café é <|endoftext|>   it's ~~ ...,a.b " * 3,
             "same line here\n" * 9, numbered(0, 60_000), "a b c", "a b c d"]
    rows = [(i, t, None if i % 3 else "en", "s", "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text):
    return re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def test_measuring_texts_takes_little_memory():
    batch = pa.RecordBatch.from_arrays([pa.array([numbered(0, 500)] * 1600)], names=["text"])
    tracemalloc.start()
    measured = sum(len(quality_rules.text_measures(texts)[0]) for _, texts in texts_module.slices(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert measured == 1600 and peak < 25 << 20


def test_near_duplicates_equal_brute_force(odd, empty):
    sets = {}
    for row in odd.collect():
        w = split(row.text)
        sets[row.doc_id] = {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sorted(sets), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.duplicate_groups(odd, width=4).collect()
    assert len(found) == odd.count()
    for row in found:
        assert (row.n_shingles, row.component_id, row.kept) == (len(sets[row.doc_id]), group[row.doc_id], group[row.doc_id] == row.doc_id)
    kept = near_duplicates.keep_one_of_each_group(odd)
    assert kept.columns == odd.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and 5 in ids and 6 not in ids
    assert near_duplicates.duplicate_groups(empty).count() == 0


def test_near_duplicates_among_texts_that_are_almost_similar_enough(spark):
    # Made-up texts with one long passage in common: any two are 0.796 similar, 40 pairs and the two shortest more than 0.8.
    def text(i):
        own = [f"own{i}-{k}" for k in range({398: 48, 399: 49}.get(i, 50))]
        if i < 80:
            own[:3] = [f"pair{i // 2}-{k}" for k in range(3)]
        return " ".join([numbered(0, 394), *own])

    docs = spark.createDataFrame([(i, text(i)) for i in range(400)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.duplicate_groups(docs).collect()}
    assert found == {i: i - i % 2 if i < 80 or i > 397 else i for i in range(400)}


def test_near_duplicates_compare_few_texts_of_a_crowded_group(spark, monkeypatch):
    # Made-up texts: 300 near copies of one text, and 40 that share two more changes and are 0.76 similar to it at most.
    def text(i):
        words = [f"w{k}" for k in range(150)]
        for k in range(3 if i >= 300 else 2 if i else 0):
            words[10 + 40 * k + 4 * ((i // 9, i, i // 9 + i)[k] % 9)] = f"own{i}-{k}"
        if i >= 300:
            words[4], words[140] = "both", "changed"
        return " ".join(words)

    compared, confirmed = [], near_duplicates._confirmed
    monkeypatch.setattr(near_duplicates, "_confirmed", lambda pairs, *rest: compared.append(pairs.count()) or confirmed(pairs, *rest))
    docs = spark.createDataFrame([(i, text(i)) for i in range(340)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.duplicate_groups(docs, width=4).collect()}
    assert found == {i: i if i >= 300 else 0 for i in range(340)}
    assert sum(compared[1:]) <= 8 * 340


def test_encoding_equals_the_library(odd, empty):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], FILE_NAME))
    rows, name = chunk_encoding.encode_documents(odd, tokenizer_text())
    found = rows.select("doc_id", "text", name).collect()
    assert len(found) == odd.count()
    for row in found:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row[name].ids, "<u4").tolist() == ids
        assert row[name].decoded == library.decode(ids, skip_special_tokens=False)
    assert chunk_encoding.token_id_table(empty, tokenizer_text()).count() == 0


def test_latin_letters_encode_like_the_library():
    encoder = chunk_encoding.shared_encoder(tokenizer_text())
    words = [f"{a}{chr(c)}{b}" for c in range(0x21, 0x250) if chr(c).strip() for a, b in (("", ""), ("x", "Y"), ("", ","))]
    # Made-up words: punctuation behind letters, contractions, a special token inside a word.
    words += ["Wort,***", "a'", "it's", "x<|endoftext|>", "ΑΣ", "a-b", "12a.", "\u0085", "q\u0338"]
    assert encoder.encode([w.encode() for w in words]) == encoder.library_ids(words)


def test_capitals_and_punctuation_need_no_new_encoding(monkeypatch):
    encoder = tokenizer.WordEncoder(tokenizer_text())
    learned, learn = [], encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda words: learned.extend(words) or learn(words))
    # Made-up texts; in the last ones, an accent joins the small letter only, and added tokens stand inside words.
    texts = ["Wort wort, WORT.", "wort. Wort, , .", "H\u0331a h\u0331a", "a<|endoftext|>b", "A<|ENDOFTEXT|>", ""]
    assert encoder.encode([x.encode() for x in texts[:1]]) == encoder.library_ids(texts[:1])
    assert encoder.encode([x.encode() for x in texts[1:2]]) == encoder.library_ids(texts[1:2])
    assert sorted(learned) == [b",", b".", b"wort"]
    assert encoder.encode([x.encode() for x in texts]) == encoder.library_ids(texts)


def test_texts_handled_together_look_each_piece_up_once():
    looked_up = []

    class Remembered(dict):
        def get(self, piece, default=None):
            looked_up.append(piece)
            return super().get(piece, default)

    encoder, library = tokenizer.WordEncoder(tokenizer_text()), Tokenizer.from_str(tokenizer_text())
    encoder._pieces = Remembered()
    # Made-up texts: some end or start with punctuation, or have no words.
    texts = ["Over and over, and over. " * 50, "", "over", ".and,", " \n", "AND\u00a0over\x1cand"]
    expected = [np.array(library.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert encoder.encode([t.encode() for t in texts]) == expected
    assert b"over" in looked_up and len(looked_up) == len(set(looked_up))
    assert encoder.encode([b"", b" "]) == [b"", b""] and encoder.encode([]) == []


def test_token_files_round_trip(spark, odd):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], FILE_NAME))
    path, start = Workspace(spark).path, 0
    token_files.write_token_files(odd, path, tokenizer_text())
    found = token_files.read_token_files(spark, path).orderBy("start").collect()
    for row, doc in zip(found, odd.orderBy("doc_id").collect(), strict=True):
        ids = [*library.encode(doc.text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start) == (doc.doc_id, start)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_entropy_blocks_decode_from_checkpoints_and_detect_damage():
    ids = (np.random.default_rng(1).zipf(1.3, 1_100_001) % 40_000).astype(np.uint32)
    table = entropy_coding.FrequencyTable(*np.unique(ids, return_counts=True))
    block = entropy_coding.encode_block(ids, table)
    assert (entropy_coding.decode_block(block, table) == ids).all()
    assert (entropy_coding.decode_block(block, table, 900_000, 900_100) == ids[900_000:900_100]).all()
    middle = len(block) // 2
    damaged = block[:middle] + bytes(400) + block[middle + 400:]
    with pytest.raises((ValueError, IndexError)):
        entropy_coding.decode_block(damaged, table)


def test_quality_counts_equal_brute_force(odd, empty):
    rows, m = quality_rules.judge_documents(odd)
    found = rows.select("doc_id", "text", m).collect()
    assert rows.columns[:-1] == odd.columns and len(found) == odd.count()
    for row in found:
        text, got = row.text or "", row[m]
        words = re.findall("[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        twice = {w for w in set(windows) if windows.count(w) > 1} if len(words) < 1000 else set()
        covered = {i + k for i, w in enumerate(windows) if w in twice for k in range(8)}
        assert (got.n_words, got.word_chars, got.n_dup_lines, got.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert got.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert got.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (got.kept and got.base_failed)
    assert quality_rules.keep_good_documents(empty).count() == 0


def test_quality_limits_hold_in_sources_full_of_junk(spark):
    # Made-up sources with 0, 40 and 60 % of texts whose words end in symbols.
    rows = [(i, " ".join(f"w{k}{'#$*' if i % 10 < junk else ''}" for k in range(i, i + 40)), "en", f"s{junk}")
            for junk, n in ((0, 400), (4, 300), (6, 250)) for i in range(n)]
    judged, m = quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    found = judged.select("text", f"{m}.kept").collect()
    assert len(found) == len(rows) and all(r.kept == ("#" not in r.text) for r in found)


def test_decontamination_tolerates_two_substitutions(spark, odd, empty):
    item = numbered(1000, 1020).split()
    changed, three = item[:13], item[:13]
    for i in (3, 9):
        changed[i] = "other"
    for i in (2, 6, 10):
        three[i] = "other"
    docs = spark.createDataFrame([(1, "before " + " ".join(changed) + " after"), (2, " ".join(three)), (3, None), (4, " ".join(item).upper()),
                                  (5, "unrelated words only")], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    assert {tuple(r) for r in decontamination.contaminated_passages(docs, items).collect()} == {(1, 7), (4, 7)}
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()) == [2, 3, 5]
    none = items.where("false")
    assert decontamination.drop_contaminated(odd, none).count() == odd.count()
    assert decontamination.contaminated_passages(empty, items).count() == 0


def test_every_two_substitutions_leave_a_seed_readable():
    for lost in combinations(range(decontamination.OVERLAP), decontamination.SUBSTITUTIONS):
        assert any(not any(seed[i - at] == "1" for i in lost if at <= i < at + len(seed))
                   for seed in decontamination.SEEDS for at in range(decontamination.OVERLAP - len(seed) + 1))


def test_page_text_leaves_the_template_out(spark):
    # Made-up pages of one template, with missing end tags and one broken page.
    page = ("<html><head><title>t</title><style>p{{}}</style><script>var a='</p>'</script></head><body><nav><a href=x>Home</a></nav>"
            "<div class='cookie notice'>We use cookies</div><article><h1>Title {0}</h1><p>First&nbsp;&amp; {0}\n  line<br>goes on"
            "<p>Second <b>bold {0}<form>Mail <input></form></article><section id=comments><p>Nice!</p></section><footer>End</footer>")
    rows = [(i, f"http://a.example.org/{i}", page.format(f"text number {i}")) for i in range(6)]
    pages = spark.createDataFrame([*rows, rows[0], (7, None, None), (8, "", ""), (9, "x", "<p>Only <i>this")], "page_id long, url string, html string")
    found = page_text.main_texts(pages).collect()
    assert len(found) == 10
    texts = {r.page_id: r.text for r in found}
    for i in range(6):
        n = f"text number {i}"
        assert texts[i] == f"Title {n}\nFirst & {n} line goes on\nSecond bold {n}"
    assert (texts[7], texts[8], texts[9]) == ("", "", "Only this")


@pytest.fixture(scope="module")
def neutral_pages(spark):
    """Made-up pages of one host with two templates, no article tag and neutral class names; the text each should have."""
    words = lambda i, k: " ".join(f"w{i}x{k}y{j}" for j in range(30))
    rows, want = [], {}
    for i in range(24):
        body = [words(i, k) for k in range(1 + i % 4)]
        inner = "".join(f"<p>{b}</p>" for b in body)
        if i % 2:
            html = (f"<body><div class=q1>Home News <b>Contact us today</b></div><div class=q2><h2>Title {i}</h2>{inner}"
                    "<p>Read more of this every day</p></div><div class=q3>All rights reserved by the owner of this site</div></body>")
        else:
            html = (f"<body><div class=z9><div class=z1>Weather and traffic for the whole region</div><div class=z2><h1>Title {i}</h1>{inner}"
                    "<div class='related-work'><p>Earlier work " + words(i, 9) + "</p></div><p>Before<span class='ad'>Buy " + str(i)
                    + "</span> after " + words(i, 8) + "</p></div></div><div class=z3>Write to the editors about anything at all</div></body>")
            body += ["Earlier work " + words(i, 9), "Before after " + words(i, 8)]
        rows.append((i, f"http://n.example.org/{i}", html, "x"))
        want[i] = "\n".join([f"Title {i}", *body])
    return spark.createDataFrame(rows, "page_id long, url string, html string, host string"), want


def test_each_template_gets_a_wrapper_that_decides(neutral_pages):
    pages, want = neutral_pages
    assert {r.page_id: r.text for r in page_text.main_texts(pages).collect()} == want
    alone = {r.page_id: page_text.extract(r.html, "?", frozenset()) for r in pages.collect()}
    assert all("Read more" in alone[i] for i in want if i % 2)


def test_odd_markup_never_fails(spark):
    # Made-up markup: unknown marked sections, very deep and very wide pages.
    wide = "".join(f"<p>line {i}</p>" for i in range(20_000))
    pages = [("<p>a</p><![foo[ x > y ]]><p>b</p>", "a\nb"), ("<![if !IE]><p>c</p><![endif]>", "c"), ("<p>d</p><![", "d"),
             ("<div>" * 30_000 + "deep", "deep"), (wide, "\n".join(f"line {i}" for i in range(20_000)))]
    rows = spark.createDataFrame([(i, "http://o.example.org/", html) for i, (html, _) in enumerate(pages)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in page_text.main_texts(rows).collect()} == {i: text for i, (_, text) in enumerate(pages)}


def test_tool_calls_are_linked_ordered_and_validated(spark):
    # Made-up calls: a chain, a circle, malformed arguments, an unknown tool and a repeated call.
    calls = spark.createDataFrame([
        (1, 2, "b", "find", '{"n": 2, "q": "x"}', ["a"]), (1, 1, "a", "find", '{"q":"y"}', []), (1, 1, "a", "find", '{"q":"y"}', []),
        (1, 3, "c", "find", '{"n":"2","z":1}', ["d"]), (1, 4, "d", "find", "{oops", ["c"]), (1, 5, "e", "other", None, None), (2, 1, None, "find", "{}", [])],
        "conv_id long, turn long, call_id string, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, 9, "a", "late"), (1, 2, "a", "early")], "conv_id long, turn long, call_id string, content string")
    tools = spark.createDataFrame([("find", "q", "string", True), ("find", "n", "integer", False)], "name string, parameter string, type string, required boolean")
    found = {r.call_id: r for r in tool_calls.format_tool_calls(calls, results, tools).collect()}
    assert {k: r.valid for k, r in found.items()} == {"a": True, "b": True, "c": False, "d": False, "e": False}
    assert found["a"].order < found["b"].order and found["a"].answered and not found["b"].answered
    assert found["a"].json == '{"arguments":{"q":"y"},"errors":[],"id":"a","name":"find","needs":[],"result":"early"}'
    assert found["b"].json.startswith('{"arguments":{"n":2,"q":"x"},')
    assert all(x in found["c"].json for x in ("missing q", "n is not of type integer", "unexpected z", "circular needs"))
