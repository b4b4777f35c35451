"""Merkle manifest against a plain Python version of the trees."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from usagecast.llm import merkle_manifest
from usagecast.llm.storage import Workspace


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root, and per leaf the siblings' digests with the side they are on."""
    paths, nodes, below = [[] for _ in leaves], list(leaves), [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        for i, members in enumerate(below):
            pair = i ^ 1
            step = (nodes[pair] if pair < i else "", nodes[pair] if i < pair < len(nodes) else "")
            for m in members:
                paths[m].append(step)
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        below = [sum(below[i:i + 2], []) for i in range(0, len(below), 2)]
    return nodes[0], paths


def leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


@pytest.fixture(scope="module")
def documents(spark, tmp_path_factory):
    """Made-up documents: trees of 1, 2, 3, 5 and 600 rows, a null language, null and wide values."""
    sizes = {None: 3, "": 1, "de": 600, "en": 5, "zß": 2, "z": 1}
    rows, number = [], 0
    for lang, n in sizes.items():
        for _ in range(n):
            text = [None, "", "añb\n漢", "plain"][number % 4]
            rows.append((number * 37 % 1009, text, lang, None if number % 5 else "s", None if number % 3 else number, "x"))
            number += 1
    path = tmp_path_factory.mktemp("documents")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, leaf string").write.parquet(
        f"{path}/documents.parquet")
    return str(path), rows


def test_manifest_equals_plain_trees(spark, documents):
    from zlib import crc32

    path, rows = documents
    trees, want = {}, {}
    for doc_id, text, lang, source, n_chars, _ in sorted(rows):
        trees.setdefault(lang, []).append((doc_id, source, lang, n_chars, text))
    order = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    built = {lang: plain_tree([leaf(*d) for d in trees[lang]]) for lang in order}
    root, upper = plain_tree([built[lang][0] for lang in order])
    for lang, above in zip(order, upper):
        for doc, steps in zip(trees[lang], built[lang][1]):
            altered = crc32(str(doc[0]).encode()) % 7 == 0 and doc[3] is not None
            seen = leaf(*doc[:3], doc[3] + 1, doc[4]) if altered else leaf(*doc)
            for before, after in [*steps, *above]:
                seen = digest(before, seen, after)
            want[doc[0]] = (leaf(*doc), built[lang][0], root, digest(*(a + b for a, b in [*steps, *above])), seen, not altered)
    found = merkle_manifest.manifest_report(spark, path).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: tuple(r)[1:] for r in found} == want
    assert {r.verified for r in found} == {True, False}


def test_one_row_repeated_rows_and_empty_table(spark):
    schema = "tree string, position long, digest string, item string"
    one = merkle_manifest.with_proofs(spark.createDataFrame([("a", None, "d", None)], schema), Workspace(spark)).collect()
    assert [tuple(r) for r in one] == [(None, "d", "d", "d", [])]
    same = merkle_manifest.with_proofs(spark.createDataFrame([("a", 1, "d", "x")] * 3, schema), Workspace(spark))
    root = digest(digest("d", "d"), digest("d"))
    assert [(r.item, r.root) for r in same.collect()] == [("x", root)] * 3
    assert same.where(merkle_manifest.folded_root(F.col("leaf"), F.col("path")) == F.col("root")).count() == 3
    assert merkle_manifest.with_proofs(spark.createDataFrame([], schema), Workspace(spark)).count() == 0
