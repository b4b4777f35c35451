"""Quality rules whose thresholds follow the data of each language and source.

Every document gets counts of its words, symbols, repeated lines and repeated
passages, and shares such as words that repeat the one before. Instead of one fixed cutoff for the whole corpus, mergeable quantile
sketches describe how each measure is spread within a (language, source)
group; a document fails when it lies far outside its group. Sketches of groups
with few documents are merged up to the language, then the corpus, so a small
source borrows the thresholds of its surroundings. No source gets looser
thresholds than both its language and the corpus, however much junk it holds.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagecast.llm import texts as tx
from usagecast.llm.frames import free_name, with_text_columns
from usagecast.llm.storage import Workspace

#: Documents with fewer words, or a larger repeated share, fail everywhere.
MIN_WORDS = 20
MAX_REPEATED = 0.3
WINDOW = 8
#: Groups with fewer documents use the thresholds of their language.
MIN_GROUP = 200
#: Distance from the median, in spreads between the quantile and the median.
#: Junk has high values, so the spread is taken below the median.
FENCE = 6.0
SPREAD_QUANTILE = 0.3
#: Measure -> smallest distance from the median that can reject a document.
MEASURES = {"symbol_share": 0.05, "capital_share": 0.25, "stop_share": 0.25, "stutter_share": 0.2,
            "line_share": 0.5}

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITAL = np.isin(np.arange(256), np.arange(65, 91))
_STOP = np.isin(np.arange(256), list(b"!?;:=+~^_@/\\{}[]()"))
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SCHEMA = ", ".join([*(f"{c} long" for c in _COUNTS), *(f"{m} double" for m in MEASURES)])


def text_measures(texts: tx.Texts) -> list[np.ndarray]:
    """Counts and shares of each text, in the order of the schema."""
    n, data = len(texts.offsets) - 1, texts.data
    words = tx.words(texts)
    n_words = tx.per_text(words.text, n)
    character = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=character[1:])
    word_chars = tx.per_text(words.text, n, character[words.end] - character[words.start]).astype(np.int64)

    def bytes_in(table: np.ndarray) -> np.ndarray:
        total = np.zeros(len(data) + 1, np.int64)
        np.cumsum(table[data], out=total[1:])
        return total[texts.offsets[1:]] - total[texts.offsets[:-1]]

    symbols = bytes_in(_SYMBOL)
    lines = tx.lines(texts)
    first_word = np.searchsorted(words.start, lines.start)
    filled = np.append(words.start, len(data) + 1)[first_word] < lines.end
    owner, start, end = (x[filled] for x in lines)
    distinct = tx.distinct_in_text(tx.hashes(data, start, end), owner)[1]
    n_lines = tx.per_text(owner, n)
    repeated_lines = n_lines - tx.per_text(distinct, n)

    word = tx.hashes(data, words.start, words.end)
    again = np.flatnonzero((word[1:] == word[:-1]) & (words.text[1:] == words.text[:-1])) + 1
    stutters = tx.per_text(words.text[again], n)
    value, at = tx.windows(word, words.text, WINDOW)
    value = value ^ tx.mix(words.text[at] + 1)
    order = np.argsort(value)
    same = value[order][1:] == value[order][:-1]
    twice = np.zeros(len(value) + 1, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    cover = np.zeros(len(words.text) + 1, np.int64)
    np.add.at(cover, at[twice[:-1]], 1)
    np.add.at(cover, at[twice[:-1]] + WINDOW, -1)
    repeated = tx.per_text(words.text[np.cumsum(cover)[:-1] > 0], n)

    def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return part / np.maximum(whole, 1)

    return [n_words, word_chars, symbols, repeated_lines, repeated, share(symbols, word_chars),
            share(bytes_in(_CAPITAL), word_chars), share(bytes_in(_STOP), word_chars),
            share(stutters, n_words), share(repeated_lines, n_lines)]


def _base_failed(m: str) -> F.Column:
    return ((F.col(f"{m}.n_words") < MIN_WORDS)
            | (F.col(f"{m}.n_repeat_words") > MAX_REPEATED * F.col(f"{m}.n_words")))


def thresholds(measured: DataFrame, m: str) -> DataFrame:
    """Upper limit of each measure per (lang, source) as one struct `limits`.

    Sketches are built map-side and merged, so a source that holds a third of
    all rows costs no more than any other.
    """
    sketch = [F.kll_sketch_agg_double(F.col(f"{m}.{x}")).alias(x) for x in MEASURES]
    merged = [F.kll_merge_agg_double(F.col(x)).alias(x) for x in MEASURES]
    size = F.sum("size").alias("size")
    groups = (measured.where(~_base_failed(m)).groupBy("lang", "source")
              .agg(F.count("*").alias("size"), *sketch))
    languages = groups.groupBy("lang").agg(size, *merged)
    corpus = groups.agg(size, *merged)

    def limits(df: DataFrame, name: str) -> DataFrame:
        def limit(x: str) -> F.Column:
            middle = F.kll_sketch_get_quantile_double(F.col(x), F.lit(0.5))
            low = F.kll_sketch_get_quantile_double(F.col(x), F.lit(SPREAD_QUANTILE))
            return (middle + F.greatest(FENCE * (middle - low), F.lit(MEASURES[x]))).alias(x)
        keys = [c for c in ("lang", "source") if c in df.columns]
        return df.where("size > 0").select(*keys, F.col("size").alias(f"{name}_size"),
                                           F.struct(*map(limit, MEASURES)).alias(name))

    g, l, c = limits(groups, "own"), limits(languages, "language"), limits(corpus, "corpus")
    l = l.withColumnRenamed("lang", "language_key")
    bounded = F.struct(*(F.least(f"own.{x}", F.greatest(f"language.{x}", f"corpus.{x}")).alias(x) for x in MEASURES))
    return (g.join(l, F.col("lang").eqNullSafe(F.col("language_key"))).crossJoin(c)
            .select("lang", "source",
                    F.when(F.col("own_size") >= MIN_GROUP, bounded)
                    .when(F.col("language_size") >= MIN_GROUP, F.col("language"))
                    .otherwise(F.col("corpus")).alias("limits")))


def judge_documents(docs: DataFrame) -> tuple[DataFrame, str]:
    """Every row with a struct of counts, measures, `base_failed` and `kept`.

    Returns the rows and the struct's name, which avoids the names already in
    use. A null or empty text has no words and fails. Null languages and
    sources form groups of their own; equal rows get equal verdicts. An empty
    table stays empty.
    """
    m = free_name(docs, "quality_measures")
    names = [*_COUNTS, *MEASURES]

    def measured(keep: list[str] | None) -> DataFrame:
        df = with_text_columns(docs, text_measures, ", ".join(
            f"{m}_{x} {'long' if x in _COUNTS else 'double'}" for x in names), keep)
        kept = docs.columns if keep is None else keep
        return df.select(*(F.col(f"`{c}`") for c in kept),
                         F.struct(*(F.col(f"{m}_{x}").alias(x) for x in names)).alias(m))

    # A few numbers per group: written so that the join sees their true size.
    limits = Workspace(docs.sparkSession).store(thresholds(measured(["lang", "source"]), m), "limits")
    limits = limits.select(F.col("lang").alias(f"{m}_lang"), F.col("source").alias(f"{m}_source"),
                           F.col("limits").alias(f"{m}_limits"))
    rows = measured(None).join(limits, F.col("lang").eqNullSafe(F.col(f"{m}_lang"))
                               & F.col("source").eqNullSafe(F.col(f"{m}_source")), "left")
    within = reduce(lambda a, b: a & b, (F.col(f"{m}.{x}") <= F.col(f"{m}_limits.{x}") for x in MEASURES))
    verdict = F.col(m).withField("base_failed", _base_failed(m)).withField(
        "kept", ~_base_failed(m) & F.coalesce(within, F.lit(True)))
    return rows.select(*(F.col(f"`{c}`") for c in docs.columns), verdict.alias(m)), m


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows that pass the rules, with their columns unchanged."""
    rows, m = judge_documents(docs)
    return rows.where(F.col(f"{m}.kept")).select(*(F.col(f"`{c}`") for c in docs.columns))


def document_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    rows, m = judge_documents(docs)
    return rows.select("doc_id", *(f"{m}.{c}" for c in [*_COUNTS, "base_failed", "kept"]))
