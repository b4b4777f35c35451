"""Document quality from a small convolutional network over bytes, in NumPy.

Learned filters read the text's bytes; their responses are averaged over
overlapping chunks that cover the whole document, a hidden layer judges each
chunk, and the strongest judgement of every kind over all chunks makes up one
probability. A junk passage therefore counts wherever it stands, and no part
of a long document is left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagecast.llm import texts as tx
from usagecast.llm.labelled import labelled_sample, with_scores

#: A filter reads two strides; half a chunk is HALF strides.
STRIDE, HALF = 4, 32
EMBEDDING, FILTERS, JUDGES = 4, 16, 16
#: Labelled rows that training uses at most, chosen by a hash of doc_id.
SAMPLE_ROWS = 2_500
EPOCHS, BATCH, RATE = 8, 32, 0.006
#: Small samples are read more often, until training took this many steps.
MIN_STEPS = 500
#: A document is kept in a corpus from this score on.
KEEP_FROM = 0.5


def _padded(texts: tx.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of each text padded to whole half chunks, two at least; first half and length of each."""
    size = np.diff(texts.offsets)
    halves = np.maximum(-(-(size + STRIDE) // (STRIDE * HALF)), 2)
    first = np.append(0, np.cumsum(halves))
    out = np.zeros(first[-1] * STRIDE * HALF, np.uint8)
    shift = np.repeat(first[:-1] * STRIDE * HALF - texts.offsets[:-1], size)
    out[np.arange(len(texts.data)) + shift] = texts.data
    return out, first, size


class ByteNetwork:
    """Weights and passes of the network."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed).normal
        scale = 1 / np.sqrt(2 * STRIDE * EMBEDDING)
        self.weights = {k: v.astype(np.float32) for k, v in {
            "embedding": draw(0, 1, (256, EMBEDDING)), "near": draw(0, scale, (STRIDE * EMBEDDING, FILTERS)),
            "far": draw(0, scale, (STRIDE * EMBEDDING, FILTERS)), "filter_bias": np.zeros(FILTERS),
            "judge": draw(0, 1.5 / np.sqrt(FILTERS), (FILTERS, JUDGES)), "judge_bias": np.zeros(JUDGES),
            "out": draw(0, 0.3, JUDGES), "out_bias": np.zeros(1)}.items()}

    def forward(self, texts: tx.Texts) -> tuple[np.ndarray, tuple]:
        """Probability of each text, and what the backward pass needs."""
        w = self.weights
        data, first, size = _padded(texts)
        n = len(size)
        rows = w["embedding"][data].reshape(-1, STRIDE * EMBEDDING)
        response = rows @ w["near"] + w["filter_bias"]
        response[:-1] += (rows @ w["far"])[1:]
        used = np.zeros(len(rows), np.float32)
        start = first[:-1] * HALF
        filled = np.maximum(-(-size // STRIDE), 1)
        used[np.arange(filled.sum()) + np.repeat(start - np.append(0, np.cumsum(filled)[:-1]), filled)] = 1
        active = np.maximum(response, 0) * used[:, None]
        half, count = active.reshape(-1, HALF, FILTERS).sum(1), used.reshape(-1, HALF).sum(1)
        inside = np.ones(len(half), bool)
        inside[first[1:] - 1] = False
        chunk = np.flatnonzero(inside)
        total = np.maximum(count[chunk] + count[chunk + 1], 1)[:, None]
        mean = (half[chunk] + half[chunk + 1]) / total
        judged = np.tanh(mean @ w["judge"] + w["judge_bias"])
        begin = first[:-1] - np.arange(n)
        top = np.maximum.reduceat(judged, begin) if n else np.empty((0, JUDGES), np.float32)
        p = 1 / (1 + np.exp(-np.clip(top @ w["out"] + w["out_bias"], -30, 30)))
        return p, (data, rows, active, chunk, total, mean, judged, begin, top)

    def gradient(self, texts: tx.Texts, labels: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        p, (data, rows, active, chunk, total, mean, judged, begin, top) = self.forward(texts)
        error = ((p - labels) / len(labels)).astype(np.float32)
        owner = np.repeat(np.arange(len(begin)), np.diff(np.append(begin, len(judged))))
        best = judged == top[owner]
        d_judged = best * (error[:, None] * w["out"])[owner] * (1 - judged ** 2)
        d_mean = d_judged @ w["judge"].T / total
        d_half = np.zeros((len(rows) // HALF, FILTERS), np.float32)
        d_half[chunk] += d_mean
        d_half[chunk + 1] += d_mean
        d_response = np.repeat(d_half, HALF, axis=0) * (active > 0)
        d_rows = d_response @ w["near"].T
        d_rows[1:] += d_response[:-1] @ w["far"].T
        d_bytes = d_rows.reshape(-1, EMBEDDING)
        return {"embedding": np.stack([np.bincount(data, d_bytes[:, k], 256) for k in range(EMBEDDING)], 1),
                "near": rows.T @ d_response, "far": rows[1:].T @ d_response[:-1], "filter_bias": d_response.sum(0),
                "judge": mean.T @ d_judged, "judge_bias": d_judged.sum(0), "out": top.T @ error,
                "out_bias": np.array([error.sum()])}

    def score(self, texts: tx.Texts) -> np.ndarray:
        """Probabilities of a slice of texts, computed a few at a time to bound memory."""
        out, row, n = [], 0, len(texts.offsets) - 1
        while row < n:
            end = int(np.searchsorted(texts.offsets, texts.offsets[row] + (1 << 18), side="right")) - 1
            end = min(max(end, row + 1), row + 1000, n)
            edge = texts.offsets[row:end + 1]
            out.append(self.forward(tx.Texts(texts.data[edge[0]:edge[-1]], edge - edge[0]))[0])
            row = end
        return np.concatenate(out) if out else np.empty(0)


def train(texts: list[str], labels: np.ndarray) -> ByteNetwork:
    """Fit with Adam on mini-batches of whole texts; the result depends on the data alone."""
    net, random = ByteNetwork(), np.random.default_rng(1)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.weights.items()}
    batches = max(-(-len(texts) // BATCH), 1)
    epochs = max(EPOCHS, -(-MIN_STEPS // batches)) if len(texts) else 0
    step, steps = 0, epochs * batches
    for _ in range(epochs):
        order = random.permutation(len(texts))
        for first in range(0, len(order), BATCH):
            chosen = order[first:first + BATCH]
            found = net.gradient(tx.of_column(pa.array([texts[i] for i in chosen], pa.string())), labels[chosen])
            step += 1
            rate = RATE * min(step / 20, 1) * (1 - 0.95 * step / steps)
            for k, g in found.items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                net.weights[k] -= (rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)).astype(np.float32)
    return net


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> ByteNetwork:
    """A network trained on a bounded sample of the documents that `labels` covers."""
    return train(*labelled_sample(docs, labels, "quality", SAMPLE_ROWS))


def quality_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_quality_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out))
    rows, score = with_scores(docs, model)
    return rows.select("doc_id", held_out.alias("held_out"), F.col(score).alias("score"),
                       (F.col(score) >= 0.5).cast("int").alias("predicted"))


def keep_high_quality(docs: DataFrame, labels: DataFrame, labelled_docs: DataFrame | None = None) -> DataFrame:
    """The rows the network finds good, columns unchanged.

    It learns from `labelled_docs` (the table itself by default); give the
    unfiltered documents when rejects are gone from `docs` already.
    """
    rows, score = with_scores(docs, fit_quality_model(docs if labelled_docs is None else labelled_docs, labels))
    return rows.where(F.col(score) >= KEEP_FROM).select(*(F.col(f"`{c}`") for c in docs.columns))
