"""Operators that learn from the corpus: exact statistics, normalisation and held-out accuracy."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.conftest import data_dir
from usagecast.llm import language_model, quality_classifier, toxicity
from usagecast.llm import texts as tx


def of(texts):
    return tx.of_column(pa.array(texts, pa.string()))


def test_language_model_statistics_and_gain(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").collect()
    tokens = {r.doc_id: [*(r.text or "").encode().lower().split(), None] for r in docs}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in tokens}
    count = Counter(w for i, t in tokens.items() if not held[i] for w in t)
    total, distinct = sum(count.values()), len(count)
    found = language_model.language_model_report(spark, data_dir("sf0.001")).collect()
    assert len(found) == len(docs)
    for row in found:
        words = tokens[row.doc_id]
        base = sum(math.log10((count[w] + 1) / (total + distinct + 1)) for w in words)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held[row.doc_id], len(words), sum(count[w] > 0 for w in words), total)
        assert abs(row.base_score - base) < 1e-6 * abs(base) and row.score < 0
    assert sum(r.score for r in found if r.held_out) > sum(r.base_score for r in found if r.held_out)


def test_every_history_sums_to_one(spark):
    rows = [(1, "a b a c a b"), (2, "a a b"), (3, None), (4, "z y x w v a b"), (5, "")] * 9 + [(6, "once only")]
    model = language_model.train(spark.createDataFrame(rows, "doc_id long, text string"))
    u, counts = model.unigrams, {}
    for r in model.pairs.collect():
        pair = np.cumsum(language_model._unpack(r.pairs, "<i8", r.n))
        counts.update(zip(pair.tolist(), language_model._unpack(r["values"], "<u4", r.n).tolist()))
    assert abs(u.probability.sum() - 1) < 1e-12 and 0 < model._unseen_share() < 1
    for h in range(len(u.count)):
        seen = [counts.get(h << 20 | w, 0) for w in range(len(u.count))]
        p = [language_model._gain(model.factor, np.array([n]))[0] / (u.count[h] + model.backoff[1][h]) if n
             else model.backoff[0][h] * u.probability[w] for w, n in enumerate(seen)]
        assert abs(sum(p) - 1) < 1e-9


def test_language_model_without_training_text(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    scored = language_model.train(none).score(spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known) for r in scored) == [(1, 3, 0), (2, 1, 0)]


def test_toxicity_generalises_and_ignores_group_names():
    # Made-up sentences: the word "vile" is the insult, and "women" comes with it more often than "men".
    random = np.random.default_rng(3)
    texts, labels = [], []
    for i in range(600):
        words = [f"w{k}" for k in random.integers(0, 300, 20)]
        bad = i % 4 == 0
        if bad:
            words[3] = "Vile,"
        if bad or i % 12 == 1:
            words[7] = "women"
        elif i % 12 == 2:
            words[7] = "men"
        texts.append(" ".join(words))
        labels.append(float(bad))
    model = toxicity.train(texts[:500], np.array(labels[:500]))
    assert ((model.score(of(texts[500:])) >= toxicity.THRESHOLD) == np.array(labels[500:])).mean() > 0.95
    neutral = model.score(of(["a meeting of women", "a meeting of men", None, ""]))
    assert (neutral < toxicity.THRESHOLD).all()
    assert toxicity.swap_identities("Women and jews") == "men and hindus"
    assert (toxicity.train([], np.array([])).score(of(["x"])) < 0.3).all()


def test_byte_network_finds_junk_anywhere_in_a_text():
    # Made-up prose and symbol junk; the junk stands at the end of otherwise normal texts.
    random = np.random.default_rng(5)

    def prose(n):
        return " ".join("".join(random.choice(list("aeionrstl"), random.integers(2, 8))) for _ in range(n))

    texts = [prose(random.integers(5, 200)) + (" ###$$ %%&* " * 20 if i % 2 else "") for i in range(400)]
    labels = np.array([1.0, 0.0] * 200)
    model = quality_classifier.train(texts[:300], labels[:300])
    alone = np.concatenate([model.score(of([t])) for t in texts[300:]])
    assert ((alone >= 0.5) == labels[300:]).mean() > 0.95
    assert np.allclose(alone, model.score(of(texts[300:])), atol=1e-4)
    assert np.isfinite(model.score(of([None, "", "x"]))).all()


def test_rare_words_are_discounted_alike_for_any_vocabulary(spark):
    # Made-up words: 400 seen once, 130 twice and so on.
    seen = [0, 400, 130, 60, 35, 22, 15, 9]
    text = " ".join(f"w{r}-{i}" for r, n in enumerate(seen) for i in range(n) for _ in range(r))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    for vocabulary in (1000, 5):
        factor = language_model.train(docs, vocabulary).unigrams.factor
        assert factor[1:] == pytest.approx([0.5484, 0.6030, 0.7133, 0.7235, 0.7654], abs=1e-3)
