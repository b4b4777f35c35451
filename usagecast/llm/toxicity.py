"""Toxicity scores from a classifier trained against counterfactuals.

Each labelled text has a twin in which identity terms are swapped for others
of their kind. Training adds the squared difference between the two scores to
the loss, so the model can't lower its error by blaming a group's name, and
neutral mentions keep a low score.

Features are hashed words and word beginnings, which also catch inflected and
compounded forms. A text's score depends on its most telling features, not on
its length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagecast.llm import texts as tx
from usagecast.llm.labelled import labelled_sample, with_scores

#: Sets of terms that can stand for each other, by language and kind.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino"), ("gay", "straight", "lesbian", "bisexual"),
    ("immigrants", "refugees", "foreigners", "natives"), ("disabled", "deaf", "blind"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("ausländer", "flüchtlinge", "einheimische"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"), ("étrangers", "réfugiés"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"), ("extranjeros", "refugiados"))

FEATURE_BITS = 18
PREFIXES = (5, 6, 7)
#: Labelled rows that training uses at most, chosen by a hash of doc_id.
SAMPLE_ROWS = 16_000
EPOCHS, RATE, DECAY, FAIRNESS = 200, 0.5, 1e-4, 1.0
#: A feature is learnt if toxic texts hold it this many deviations more often than chance.
EVIDENCE = 4.0
#: The label is positive from this score on.
THRESHOLD = 0.3

_SWAP = {a: b for group in IDENTITY_TERMS for a, b in zip(group, group[1:] + group[:1])}
_TERM = re.compile(r"\b(" + "|".join(sorted(_SWAP, key=len, reverse=True)) + r")\b", re.IGNORECASE)
_EDGE = np.isin(np.arange(256), [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)])


def swap_identities(text: str) -> str:
    """The text with every identity term replaced by the next of its kind."""
    return _TERM.sub(lambda m: _SWAP[m[0].lower()], text)


def features(texts: tx.Texts, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed features of each text, only the wanted ones if given, and the text's index.

    Punctuation around a word is left out; a beginning longer than its word
    counts as the word, once.
    """
    low = tx.lower_ascii(texts)
    owner, start, end = tx.words(low)
    for _ in range(3):
        start = start + (_EDGE[low.data[start]] & (end - start > 1))
        end = end - (_EDGE[low.data[end - 1]] & (end - start > 1))
    whole, found = tx.hashes(low.data, start, end), []
    for length in (0, *PREFIXES):
        longer = np.flatnonzero(end - start > length) if length else slice(None)
        value = whole if not length else tx.hashes(low.data, start[longer], start[longer] + length) + np.uint64(length)
        index, of = (value >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), owner[longer]
        if wanted is not None:
            keep = wanted[index]
            index, of = index[keep], of[keep]
        found.append((of << FEATURE_BITS) | index)
    key = np.unique(np.concatenate(found))
    return key & ((1 << FEATURE_BITS) - 1), key >> FEATURE_BITS


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class ToxicityModel:
    """A linear score per feature; a text adds up its positive evidence."""

    def __init__(self, weight: np.ndarray, bias: float):
        self.weight, self.bias = weight, bias

    def score(self, texts: tx.Texts) -> np.ndarray:
        index, owner = features(texts, self.weight > 0)
        return _sigmoid(self.bias + np.bincount(owner, self.weight[index], len(texts.offsets) - 1))


def _sliced_features(texts: list[str], wanted: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features of a few hundred texts at a time, only the wanted ones if given."""
    for first in range(0, len(texts), 500):
        index, owner = features(tx.of_column(pa.array(texts[first:first + 500], pa.string())), wanted)
        yield index, owner + first


def train(texts: list[str], labels: np.ndarray) -> ToxicityModel:
    """Fit by gradient steps on log loss plus the counterfactual penalty.

    Weights start and stay at or above zero: a harmless word never excuses an
    insult, and long texts don't drift towards either class. Without labels of
    both kinds every text gets the score of the only one.
    """
    size = 1 << FEATURE_BITS
    if not len(texts) or labels.min() == labels.max():
        return ToxicityModel(np.zeros(size, np.float32), 3.0 if len(texts) and labels[0] else -3.0)
    seen, toxic, base = np.zeros(size), np.zeros(size), labels.mean()
    for index, owner in _sliced_features(texts):
        seen += np.bincount(index, minlength=size)
        toxic += np.bincount(index, labels[owner], size)
    wanted = toxic - seen * base > EVIDENCE * np.sqrt(seen * base * (1 - base)) + 1
    swapped = [i for i, t in enumerate(texts) if _TERM.search(t)]

    def gathered(of: list[str]) -> tuple[np.ndarray, np.ndarray]:
        parts = [*_sliced_features(of, wanted)] or [(np.empty(0, np.int64), np.empty(0, np.int64))]
        return tuple(np.concatenate(x) for x in zip(*parts))

    index, owner = gathered(texts)
    twin_index, twin_owner = gathered([swap_identities(texts[i]) for i in swapped])
    n, twins = len(texts), np.array(swapped, np.int64)
    weight, bias = np.zeros(size), -2.0
    squares, bias_square = np.full(size, 1e-8), 1e-8
    for _ in range(EPOCHS):
        p = _sigmoid(bias + np.bincount(owner, weight[index], n))
        error = p - labels
        if len(twins):
            q = _sigmoid(bias + np.bincount(twin_owner, weight[twin_index], len(twins)))
            gap = 2 * FAIRNESS * (p[twins] - q)
            np.add.at(error, twins, gap * p[twins] * (1 - p[twins]))
        gradient = np.bincount(index, error[owner], size)
        if len(twins):
            gradient -= np.bincount(twin_index, (gap * q * (1 - q))[twin_owner], size)
        gradient = gradient / n + DECAY * (weight > 0)
        squares += gradient ** 2
        weight = np.maximum(weight - RATE * gradient / np.sqrt(squares), 0)
        bias_square += error.mean() ** 2
        bias -= RATE * error.mean() / np.sqrt(bias_square)
    return ToxicityModel(weight.astype(np.float32), float(bias))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the ids is held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(*labelled_sample(docs, labels.where(~held_out), "toxic", SAMPLE_ROWS))
    rows, score = with_scores(docs, model)
    return rows.select("doc_id", held_out.alias("held_out"), F.col(score).alias("score"),
                       (F.col(score) >= THRESHOLD).cast("int").alias("predicted"))
