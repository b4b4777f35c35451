"""Identifiers of standard form against plain patterns, and those learnt from their context."""

import random
import re
from hashlib import sha256

from usagecast.llm import identifiers

# Plain, slower forms of the patterns.
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_version(text):
    found = []
    for kind, pattern in PLAIN.items():
        for match in re.finditer(pattern, text):
            digits = [int(c) for c in match[0] if c in "0123456789"]
            luhn = sum(d if i % 2 == 0 else (2 * d if d < 5 else 2 * d - 9) for i, d in enumerate(reversed(digits)))
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in match[0].split("."))
                    or kind == "card" and 13 <= len(digits) <= 19 and luhn % 10 == 0 or kind == "phone" and 9 <= len(digits) <= 15):
                found.append((kind, *match.span()))
    return found


def test_standard_forms_equal_plain_patterns():
    # Made-up texts of characters that matter to the patterns.
    rng = random.Random(5)
    pieces = ["@", ".", "a", "b-c", " ", "-", "+", "(", ")", "0", "1", "12", "255", "256", "007", "4111 1111 1111 1111", "é", "\n",
              "x@y.z", "10.0.0.1", "+49 (30) 1234567", "4111-1111-1111-1112", "٣"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 14)))
        assert identifiers.standard_identifiers(text) == plain_version(text), text


def test_long_words_take_linear_time():
    for text in ("a" * 2_000_000, "1" * 2_000_000, "1 " * 1_000_000 + "x", "1." * 1_000_000, "+1" * 1_000_000, "a@" * 1_000_000):
        known = identifiers.standard_identifiers(text)
        assert len(list(identifiers._candidates(text, known))) < 3 and len(known) < 250_001


def test_patterns_find_other_forms(spark):
    # Made-up texts and numbers.
    texts = [f"Hello, please call me on +49 30 555 {1000 + i} today" for i in range(8)]
    texts += [f"Write to user{i}@mail.example.com or ring my cell +1 (201) 555-{1000 + i} soon" for i in range(8)]
    texts += [f"{c} was charged" for c in ("4111111111111111", "5500000000000004", "4012888888881881", "5105105105105100")]
    hidden = ["the number 4111111111111112 has a mistyped digit", "Hello, please call me on 030 555 77 81 today", "or ring my cell 201-555-4321 soon", "write to jörg@intern or leave"]
    clean = ["The meeting has 12345 items", "part number 99887766 is sold out", None, "", "no digits"]
    rows = [(i, t, "x") for i, t in enumerate([*texts, *hidden, *clean, texts[0], texts[0]])]
    docs = spark.createDataFrame([*rows, rows[0], (None, hidden[1], "x")], "doc_id long, text string, identifiers string")
    found, name = identifiers.find_identifiers(docs)
    assert found.columns == [*docs.columns, name] and name == "identifiers_"
    result = found.collect()
    assert len(result) == docs.count()
    learned = {(r.text[s.start:s.end], s.kind) for r in result for s in r[name] if s.learned}
    assert learned == {("4111111111111112", "card"), ("030 555 77 81", "phone"), ("201-555-4321", "phone"),
                       ("jörg@intern", "email")}
    for row in result:
        assert [(s.kind, s.start, s.end) for s in row[name] if not s.learned] == plain_version(row.text or "")


def test_report_equals_plain_patterns(spark, tmp_path):
    # Made-up text.
    text = "ask a.b@mail.example.com, 10.0.0.1 or +1 (201) 555-1234, card 4111 1111 1111 1111, then c@d.example 10.0.0.2"
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: tuple(r)[1:] for r in identifiers.identifier_report(spark, str(tmp_path)).collect()}
    spans = ",".join(f"{k}:{a}:{b}" for k, a, b in plain_version(text))
    assert rows == {1: (2, 2, 1, 1, sha256(spans.encode()).hexdigest(), spans), 2: (0, 0, 0, 0, sha256(b"").hexdigest(), "")}


def test_empty_table(spark):
    found, _ = identifiers.find_identifiers(spark.createDataFrame([], "doc_id long, text string"))
    assert found.count() == 0
