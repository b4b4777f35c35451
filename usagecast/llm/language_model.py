"""Katz backoff language model over words, trained and applied as Spark jobs.

Level 2 is the bigram model: Good-Turing discounted counts of word pairs, with
the mass that discounting frees handed to the unigram level by a weight that
makes every history's distribution sum to one. Level 1 covers frequent words
and one class of rare words, and level 0 divides that class among its words and
the unseen word. A token is evaluated recursively, from pairs downwards.

Words of the frequent vocabulary have small numbers, and everything held per
number (counts, backoff weights) has a size fixed by `VOCABULARY`. Counts of all
words and pairs cover all training text and stay in tables partitioned by hash.
Scoring sends each partition's pairs there as packed, sorted blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagecast.llm import texts as tx
from usagecast.llm.storage import Workspace

#: Words above the Good-Turing cut that get a number of their own, at most.
VOCABULARY = 1 << 18
#: Counts up to this one are discounted.
CUT = 5
#: Training tokens per partition of the pair table.
PART_TOKENS = 4_000_000
#: Tokens gathered before a block of pairs is sent.
BLOCK_TOKENS = 4_000_000
RARE, END = 0, 1


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Factor for each count 0..CUT; counts_of_counts[r] items were seen r times.

    Good-Turing estimates with Katz's renormalisation; where the counts are too
    few for valid factors, half an occurrence is taken off instead.
    """
    r = np.arange(CUT + 1)
    plain = np.where(r > 0, (r - 0.5) / np.maximum(r, 1), 1.0)
    n = np.asarray(counts_of_counts, float)
    if (n[1:CUT + 2] <= 0).any():
        return plain
    common = (CUT + 1) * n[CUT + 1] / n[1]
    if common >= 1:
        return plain
    factor = np.ones(CUT + 1)
    factor[1:] = ((r[1:] + 1) * n[2:CUT + 2] / (n[1:CUT + 1] * r[1:]) - common) / (1 - common)
    return factor if ((factor[1:] > 0) & (factor[1:] < 1)).all() else plain


def _gain(factor: np.ndarray, count: np.ndarray) -> np.ndarray:
    return np.where(count <= CUT, factor[np.minimum(count, CUT)], 1.0) * count


class Unigrams:
    """Levels 1 and 0: frequent words, the rare class, and words within it."""

    def __init__(self, frequent: np.ndarray, counts: np.ndarray, ends: int, total: int, distinct: int, counts_of_counts: np.ndarray):
        """`frequent` are word hashes in ascending order; `counts_of_counts[r]` of all words were seen r times."""
        self.frequent, self.total, self.distinct = frequent, total, distinct
        self.rare_total = total - ends - int(counts.sum())
        self.count = np.concatenate([[self.rare_total], [ends], counts]).astype(np.int64)
        self.probability = (self.count + (np.arange(len(self.count)) == RARE)) / (total + 1)
        self.factor = discounts(counts_of_counts)

    def number(self, word: np.ndarray) -> np.ndarray:
        """Number of each word; RARE for words without one."""
        if not len(self.frequent):
            return np.full(len(word), RARE)
        place = np.minimum(np.searchsorted(self.frequent, word), len(self.frequent) - 1)
        return np.where(self.frequent[place] == word, place + 2, RARE)


def _numbered(texts: tx.Texts, unigrams: Unigrams) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of all tokens with their text, and hashes of rare words with theirs."""
    low = tx.lower_ascii(texts)
    span = tx.words(low)
    word = tx.hashes(low.data, span.start, span.end)
    number = unigrams.number(word)
    n = len(texts.offsets) - 1
    place = np.arange(len(word)) + span.text
    tokens = np.full(len(word) + n, END)
    tokens[place] = number
    owner = np.repeat(np.arange(n), tx.per_text(span.text, n) + 1)
    rare = number == RARE
    return tokens, owner, word[rare], span.text[rare]


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """History and token of every position; a text starts after an end."""
    return (np.append(END, tokens[:-1]) << 20) | tokens


def _part(pair: np.ndarray, parts: int) -> np.ndarray:
    return (tx.mix(pair) % np.uint64(parts)).astype(np.int64)


def _pack(values: np.ndarray, kind: str) -> bytes:
    return pa.compress(np.ascontiguousarray(values, kind).tobytes(), "zstd", asbytes=True)


def _unpack(block: bytes, kind: str, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(block, n * np.dtype(kind).itemsize, "zstd", asbytes=True), kind)


class KatzModel:
    """A trained model: unigram levels, backoff weights, and the tables that hold counts."""

    def __init__(self, unigrams: Unigrams, factor: np.ndarray, backoff: np.ndarray, words: DataFrame, pairs: DataFrame, parts: int):
        self.unigrams, self.factor, self.backoff = unigrams, factor, backoff
        self.words, self.pairs, self.parts = words, pairs, parts

    def score(self, docs: DataFrame) -> DataFrame:
        """Rows (doc_id, n_tokens, n_known, train_tokens, score, base_score).

        `score` is the log10 probability of the whole text and its end, and
        `base_score` that of a unigram model with one added to every count. A
        null or empty text is one end token. Rows of one doc_id are added up.
        """
        u, spark = self.unigrams, docs.sparkSession
        shared = spark.sparkContext.broadcast((u, self.factor, self.backoff))
        parts, slots = self.parts, u.total + u.distinct + 1

        # Rare words look up their own counts; a word's rows are joined once per document.
        def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            u = shared.value[0]
            for part, texts in tx.slices(batches):
                tokens, owner, word, text = _numbered(texts, u)
                ids = part.column("doc_id")
                known = np.where(tokens == RARE, 0, np.log10((u.count[tokens] + 1) / slots))
                n = part.num_rows
                base = np.bincount(owner, known, n)
                size, sure = tx.per_text(owner, n), tx.per_text(owner[(tokens != RARE) & (u.count[tokens] > 0)], n)
                yield _rows(ids, np.zeros(n, np.int64), size, sure, base)
                # The number of times a text holds the word, by text and word.
                order = np.lexsort((word, text))
                word, text = word[order], text[order]
                first = np.flatnonzero(np.append(True, (word[1:] != word[:-1]) | (text[1:] != text[:-1]))[:len(word)])
                times = np.diff(np.append(first, len(word)))
                yield _rows(ids.take(pa.array(text[first])), word[first].view(np.int64), times, np.zeros(len(first), np.int64), np.zeros(len(first)))

        found = docs.select("doc_id", "text").mapInArrow(rare, "doc_id long, word long, n long, known long, base double")
        factor = F.element_at(F.array(*map(F.lit, u.factor.tolist())), F.least(F.coalesce("count", F.lit(0)), F.lit(CUT)).cast("int") + 1)
        inside = F.when(F.col("count") > CUT, 1.0).otherwise(factor) * F.col("count") / (u.rare_total + 1)
        unseen = self._unseen_share()
        looked_up = found.where("word <> 0").join(self.words, "word", "left").groupBy("doc_id").agg(
            F.sum(F.when(F.col("count") > 0, F.col("n")).otherwise(0)).alias("known"),
            F.sum(F.col("n") * F.log10((F.coalesce("count", F.lit(0)) + 1) / F.lit(float(slots)))).alias("base"),
            F.sum(F.col("n") * F.log10(F.coalesce(inside, F.lit(unseen)))).alias("score"))
        plain = found.where("word = 0").select("doc_id", F.col("n").alias("n_tokens"), "known", "base", F.lit(0.0).alias("score"))
        levels = plain.unionByName(looked_up.withColumn("n_tokens", F.lit(0).cast("long"))).unionByName(
            self._pair_scores(docs, shared).select("doc_id", F.lit(0).cast("long").alias("n_tokens"), F.lit(0).cast("long").alias("known"),
                                                   F.lit(0.0).alias("base"), "score"))
        return levels.groupBy("doc_id").agg(
            F.sum("n_tokens").alias("n_tokens"), F.sum("known").alias("n_known"), F.lit(u.total).cast("long").alias("train_tokens"),
            F.sum("base").alias("base_score"), F.sum("score").alias("score"))

    def _unseen_share(self) -> float:
        """Probability of the unseen word within the rare class: what its discounted words leave."""
        taken = self.words.where("rare").agg(F.sum(F.when(F.col("count") > CUT, F.col("count")).otherwise(
            F.element_at(F.array(*map(F.lit, self.unigrams.factor.tolist())), F.least("count", F.lit(CUT)).cast("int") + 1) * F.col("count")))).first()[0]
        return 1 - (taken or 0.0) / (self.unigrams.rare_total + 1)

    def _pair_scores(self, docs: DataFrame, shared) -> DataFrame:
        """Partial scores of levels 2 and 1, a row or a few per document.

        The pairs of many documents ask each partition of the pair table
        together, and the answers to one such request are added up in one task.
        """
        parts = self.parts

        def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            u, task = shared.value[0], TaskContext.get().partitionId()
            for number, (ids, pair, owner) in enumerate(_gathered(batches, u)):
                request = pa.array([(task << 32) + number])
                part = _part(pair, parts)
                order = np.lexsort((owner, pair, part))
                pair, owner, edge = pair[order], owner[order], np.searchsorted(part[order], np.arange(parts + 1))
                for p in np.flatnonzero(np.diff(edge)):
                    a, b = edge[p], edge[p + 1]
                    used, local = np.unique(owner[a:b], return_inverse=True)
                    block = _block(int(p), 1, b - a, _pack(np.diff(pair[a:b], prepend=0), "<i8"), _pack(local, "<u4"), ids[used])
                    yield block.append_column("request", request)

        def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            u, factor, backoff = shared.value
            at, keys, counts = None, np.empty(0, np.int64), np.empty(0, np.int64)
            for batch in batches:
                for i in range(batch.num_rows):
                    part, kind, n, one, two, ids, request = (batch.column(c)[i] for c in range(7))
                    part, n = part.as_py(), n.as_py()
                    pair = np.cumsum(_unpack(one.as_py(), "<i8", n))
                    if kind.as_py() == 0:
                        at, keys, counts = part, pair, _unpack(two.as_py(), "<u4", n).astype(np.int64)
                        continue
                    if at != part:
                        at, keys, counts = part, np.empty(0, np.int64), np.empty(0, np.int64)
                    count = np.zeros(n, np.int64)
                    if len(keys):
                        place = np.minimum(np.searchsorted(keys, pair), len(keys) - 1)
                        count = np.where(keys[place] == pair, counts[place], 0)
                    history, token = pair >> 20, pair & ((1 << 20) - 1)
                    seen = _gain(factor, count) / np.maximum(u.count[history] + backoff[1][history], 1)
                    p = np.where(count > 0, seen, backoff[0][history] * u.probability[token])
                    ids = ids.values
                    total = np.bincount(_unpack(two.as_py(), "<u4", n), np.log10(p), len(ids))
                    edge = pa.array([0, len(ids)], pa.int32())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([request.as_py()]), pa.ListArray.from_arrays(edge, ids), pa.ListArray.from_arrays(edge, pa.array(total))],
                        names=["request", "doc_id", "score"])

        def added(answers: pa.Table) -> pa.Table:
            flat = pa.table({c: answers.column(c).combine_chunks().flatten() for c in ("doc_id", "score")})
            return flat.group_by("doc_id").aggregate([("score", "sum")]).rename_columns(["doc_id", "score"])

        asked = docs.select("doc_id", "text").mapInArrow(ask, f"{_BLOCK}, request long")
        return (self.pairs.withColumn("request", F.lit(None).cast("long")).unionByName(asked)
                .repartition(parts, "part").sortWithinPartitions("part", "kind")
                .mapInArrow(answer, "request long, doc_id array<long>, score array<double>")
                .groupBy("request").applyInArrow(added, "doc_id long, score double"))


_BLOCK = "part int, kind int, n long, pairs binary, values binary, ids array<long>"


def _block(part: int, kind: int, n: int, pairs: bytes, values: bytes, ids: np.ndarray) -> pa.RecordBatch:
    ids = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), pa.array(ids, pa.int64()))
    return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([kind], pa.int32()), pa.array([n], pa.int64()),
                                       pa.array([pairs], pa.binary()), pa.array([values], pa.binary()), ids],
                                      names=["part", "kind", "n", "pairs", "values", "ids"])


def _rows(ids, word, n, known, base) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([ids, *(pa.array(x) for x in (word, n, known, base))],
                                      names=["doc_id", "word", "n", "known", "base"])


def _gathered(batches: Iterator[pa.RecordBatch], u: Unigrams) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of many slices together: document ids, pairs and the index of each pair's document."""
    ids, pairs, owners, size, docs = [], [], [], 0, 0
    for part, texts in tx.slices(batches):
        tokens, owner, _, _ = _numbered(texts, u)
        ids.append(np.array(part.column("doc_id").to_pylist(), object))
        pairs.append(_pairs(tokens))
        owners.append(owner + docs)
        size, docs = size + len(tokens), docs + part.num_rows
        if size >= BLOCK_TOKENS:
            yield np.concatenate(ids), np.concatenate(pairs), np.concatenate(owners)
            ids, pairs, owners, size, docs = [], [], [], 0, 0
    if docs:
        yield np.concatenate(ids), np.concatenate(pairs), np.concatenate(owners)


def _count_words(docs: DataFrame) -> DataFrame:
    """Counts of all words; each task adds up its own first. Hash 0 stands for the end."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in tx.slices(batches):
            low = tx.lower_ascii(texts)
            span = tx.words(low)
            word, n = np.unique(tx.hashes(low.data, span.start, span.end).view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(word, 0)), pa.array(np.append(n, part.num_rows))], names=["word", "count"])

    return docs.select("text").mapInArrow(run, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def train(docs: DataFrame, vocabulary: int = VOCABULARY) -> KatzModel:
    """Fit on every row's whole text; an empty table gives a model of the unseen word alone."""
    spark, work = docs.sparkSession, Workspace(docs.sparkSession)
    counts = work.store(_count_words(docs), "counts")
    level = F.floor(F.log2("count") * 16)
    known = counts.where("word <> 0")
    size, taken, low = known.where(F.col("count") > CUT).groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect(), 0, None
    for row in size:
        if taken + row[1] > vocabulary:
            break
        taken, low = taken + row[1], row[0]
    rare = F.lit(True) if low is None else (F.col("count") <= CUT) | (level < low)
    words = counts.withColumn("rare", rare & (F.col("word") != 0))
    frequent = words.where("word <> 0 and not rare").select("word", "count").toArrow()
    order = np.argsort(frequent.column("word").to_numpy().view(np.uint64))
    hashes = frequent.column("word").to_numpy().view(np.uint64)[order]
    total, distinct, ends = counts.agg(F.sum("count"), F.sum(F.when(F.col("count") > 0, 1)), F.sum(F.when(F.col("word") == 0, F.col("count")))).first()
    few = dict(words.where(f"word <> 0 and count <= {CUT + 1}").groupBy("count").agg(F.count("*")).collect())
    unigrams = Unigrams(hashes, frequent.column("count").to_numpy()[order], ends or 0, total or 0, distinct or 0,
                        np.array([few.get(r, 0) for r in range(CUT + 2)]))
    parts = max(8, (total or 0) // PART_TOKENS)
    pairs = work.store(_count_pairs(docs, unigrams, parts), "pairs")
    factor = discounts(_few_counts(pairs))
    return KatzModel(unigrams, factor, _backoff(pairs, unigrams, factor), words, pairs, parts)


def _count_pairs(docs: DataFrame, unigrams: Unigrams, parts: int) -> DataFrame:
    """One sorted block of distinct pairs with counts per partition."""
    shared = docs.sparkSession.sparkContext.broadcast(unigrams)

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, pair, _ in _gathered(batches, shared.value):
            pair, n = np.unique(pair, return_counts=True)
            part = _part(pair, parts)
            order = np.argsort(part, kind="stable")
            pair, n, edge = pair[order], n[order], np.searchsorted(part[order], np.arange(parts + 1))
            for p in np.flatnonzero(np.diff(edge)):
                a, b = edge[p], edge[p + 1]
                yield _block(int(p), 0, b - a, _pack(np.diff(pair[a:b], prepend=0), "<i8"), _pack(n[a:b], "<u4"), np.empty(0, np.int64))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, waiting, size = None, [], 0

        def added() -> tuple[np.ndarray, np.ndarray]:
            pair, where = np.unique(np.concatenate([x for x, _ in waiting]), return_inverse=True)
            return pair, np.bincount(where, np.concatenate([n for _, n in waiting])).astype(np.int64)

        def row() -> pa.RecordBatch:
            pair, n = added()
            return _block(at, 0, len(pair), _pack(np.diff(pair, prepend=0), "<i8"), _pack(n, "<u4"), np.empty(0, np.int64))

        for batch in batches:
            for i in range(batch.num_rows):
                part, n = batch.column("part")[i].as_py(), batch.column("n")[i].as_py()
                if at is not None and part != at:
                    yield row()
                    waiting, size = [], 0
                at = part
                waiting.append((np.cumsum(_unpack(batch.column("pairs")[i].as_py(), "<i8", n)), _unpack(batch.column("values")[i].as_py(), "<u4", n)))
                size += n
                if size > 2 * PART_TOKENS:
                    waiting = [added()]
                    size = 0
        if waiting:
            yield row()

    rows = docs.select(F.lit(0).cast("long").alias("doc_id"), "text").mapInArrow(local, _BLOCK)
    return rows.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(merged, _BLOCK)


def _few_counts(pairs: DataFrame) -> np.ndarray:
    """How many pairs were seen 0..CUT + 1 times."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                n = _unpack(batch.column("values")[i].as_py(), "<u4", batch.column("n")[i].as_py())
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(CUT + 2)), pa.array(np.bincount(n[n <= CUT + 1], minlength=CUT + 2))], names=["r", "n"])

    found = dict(pairs.mapInArrow(run, "r long, n long").groupBy("r").agg(F.sum("n")).collect())
    return np.array([found.get(r, 0) for r in range(CUT + 2)])


def _backoff(pairs: DataFrame, unigrams: Unigrams, factor: np.ndarray) -> np.ndarray:
    """Per history, the weight of level 1 for unseen successors, and 1 where no discount frees any mass.

    Such a history gives one extra count to the successors it has not seen.
    """
    shared = pairs.sparkSession.sparkContext.broadcast((unigrams, factor))
    size = len(unigrams.count)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        u, factor = shared.value
        total = np.zeros((3, len(u.count)))
        for batch in batches:
            for i in range(batch.num_rows):
                n = batch.column("n")[i].as_py()
                pair = np.cumsum(_unpack(batch.column("pairs")[i].as_py(), "<i8", n))
                count, history = _unpack(batch.column("values")[i].as_py(), "<u4", n).astype(np.int64), pair >> 20
                for row, weight in zip(total, (_gain(factor, count), u.probability[pair & ((1 << 20) - 1)], None)):
                    row += np.bincount(history, weight, len(u.count))
        # The history's number in ranges keeps the rows few: one array per range and task.
        step = 4096
        for first in range(0, len(u.count), step):
            piece = total[:, first:first + step]
            if piece.any():
                found = np.flatnonzero(piece[2])
                yield pa.RecordBatch.from_arrays([pa.array(found + first), *(pa.array(x[found]) for x in piece)], names=["history", "gain", "level", "n"])

    rows = pairs.mapInArrow(run, "history long, gain double, level double, n double").groupBy("history").agg(
        F.sum("gain").alias("gain"), F.sum("level").alias("level"), F.sum("n").alias("n")).toArrow()
    gain, level, n = np.zeros(size), np.zeros(size), np.zeros(size)
    for out, name in ((gain, "gain"), (level, "level"), (n, "n")):
        out[rows.column("history").to_numpy()] = rows.column(name).to_numpy()
    # Without unseen successors the history keeps all of its mass to itself.
    count = np.maximum(unigrams.count, 1)
    extra = ((n > 0) & (count - gain < 1e-6) & (n < size)).astype(float)
    left, rest = 1 - gain / (count + extra), np.maximum(1 - level, 1e-12)
    return np.stack([np.where(n > 0, left / rest, 1.0), np.where(n == size, gain - count, extra)])


def language_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document under a model trained on six sevenths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = train(docs.where(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
