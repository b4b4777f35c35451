"""Fill-in-the-middle samples against a plain Python version."""

import hashlib
import re

from pyspark.sql import functions as F

from usagecast.llm import fill_in_middle

SPACE = "\x20\x09-\x0D"


def plain_version(doc_id, text):
    text = text or ""
    units = re.findall(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+", text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * k:8 * k + 8], 16) for k in range(4))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted([h1 % (len(units) + 1), h2 % (len(units) + 1)])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h4 % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_samples_equal_plain_version_and_restore_the_text(spark):
    # Made-up texts: blank, markers, half markers at cuts, control characters, other scripts, one long text.
    texts = [None, "", " ", "\n\n", "a", " a", "a ", "a b", "half <P or >S> here", "x <M> y", "\x00 \x01\x1f   b",
             "wörter 漢字  é\t\tİ \r\n end", "one two three four five six\n" * 3, "<", "< P>", "w " * 300_000]
    rows = [(i, t, "x") for i, t in enumerate(texts * 12)] + [(None, "no id here at all", "x"), (7, "same id again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sample string")
    found, name = fill_in_middle.fill_in_middle(docs)
    assert name == "sample_" and found.columns == [*docs.columns, name]
    restored = fill_in_middle.original_text(F.col(f"{name}.output"), F.col(f"{name}.form"))
    result = found.withColumn("restored", restored).collect()
    assert len(result) == len(rows)
    for row in result:
        assert tuple(row[name]) == plain_version(row.doc_id, row.text)
        assert row.restored == (row.text or "")
    assert {row[name].form for row in result} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    found, name = fill_in_middle.fill_in_middle(spark.createDataFrame([], "doc_id long, text string"))
    assert found.count() == 0 and found.columns == ["doc_id", "text", name]
