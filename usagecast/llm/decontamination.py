"""Benchmark passages in training documents, found by spaced-seed hashing.

A seed is a mask over consecutive words that ignores some positions, so a
passage still matches where a few words were replaced. Hashes of all masked
windows of the benchmark and of the documents meet in a join; around every hit
the aligned words are compared one by one, and a document is contaminated when
some stretch of `OVERLAP` aligned words has at most `SUBSTITUTIONS` differences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagecast.llm import texts as tx
from usagecast.llm.frames import free_name
from usagecast.llm.storage import Workspace

OVERLAP = 13
SUBSTITUTIONS = 2
#: 1 reads a word, 0 ignores it. Any 13 words with two replaced ones contain a
#: placement of at least one mask that reads none of them.
SEEDS = ("111111", "11101011", "110010111", "1101000111")
#: Hashes pass a bit table of fixed size before the join: 2**27 bits, 16 MiB.
FILTER_BITS = 27


def masked_windows(word: np.ndarray, owner: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per seed, hashes of the words it reads and the first position of each window."""
    for number, seed in enumerate(SEEDS, 1):
        n = len(word) - len(seed) + 1
        if n <= 0:
            continue
        total = np.full(n, number, np.uint64)
        for k, read in enumerate(seed):
            if read == "1":
                total = total * np.uint64(0x9E3779B97F4A7C15) + word[k:k + n]
        at = np.flatnonzero(owner[:n] == owner[len(seed) - 1:])
        yield tx.mix(total[at]), at


def _word_hashes(texts: tx.Texts) -> tuple[np.ndarray, np.ndarray]:
    low = tx.lower_ascii(texts)
    span = tx.words(low)
    return tx.hashes(low.data, span.start, span.end), span.text


def _benchmark_seeds(benchmark: DataFrame) -> DataFrame:
    """Every masked window of every item, with the item's word hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in tx.slices(batches):
            word, owner = _word_hashes(texts)
            first = np.searchsorted(owner, np.arange(part.num_rows + 1))
            body = [word[a:b].tobytes() for a, b in zip(first, first[1:])]
            for value, at in masked_windows(word, owner):
                of = owner[at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(value.view(np.int64)), part.column("item_id").take(pa.array(of)),
                     pa.array(at - first[of]), pa.array(body, pa.binary()).take(pa.array(of))],
                    names=["seed", "item_id", "item_at", "item"])

    return benchmark.select("item_id", "text").mapInArrow(run, "seed long, item_id long, item_at long, item binary")


def _filter_table(seeds: DataFrame) -> np.ndarray:
    """Bits set at the top bits of every benchmark hash; its size doesn't depend on the data."""
    place = F.shiftrightunsigned("seed", 64 - FILTER_BITS) + 1
    rows = seeds.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toArrow()
    width = 4096
    table = np.zeros((1 << FILTER_BITS) // 8 + 2 * width, np.uint8)
    for bucket, bits in zip(rows.column("bucket").to_pylist(), rows.column("bits").to_pylist()):
        table[bucket * width:bucket * width + len(bits)] = np.frombuffer(bits, np.uint8)
    return table


def contaminated_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Distinct pairs (doc_id, item_id) of documents and the items they contain.

    An item shorter than OVERLAP words must occur whole, with at most
    SUBSTITUTIONS differences and at least two thirds of its words equal; one
    shorter than the shortest seed can't be told from chance and is never
    reported. Null and empty texts match nothing. Repeated rows give one pair.
    """
    spark = docs.sparkSession
    seeds = Workspace(spark).store(_benchmark_seeds(benchmark), "seeds")
    table = spark.sparkContext.broadcast(_filter_table(seeds))
    reach = OVERLAP + max(map(len, SEEDS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shift = np.uint64(64 - FILTER_BITS)
        for part, texts in tx.slices(batches):
            word, owner = _word_hashes(texts)
            first = np.searchsorted(owner, np.arange(part.num_rows + 1))
            for value, at in masked_windows(word, owner):
                place = value >> shift
                # Spark's bitmap functions count from 1 and leave bucket 0 to others.
                bit = place.astype(np.int64) + 32768
                hit = (table.value[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
                value, at = value[hit], at[hit]
                if not len(at):
                    continue
                of = owner[at]
                low, high = np.maximum(at - reach, first[of]), np.minimum(at + reach, first[of + 1])
                around = [word[a:b].tobytes() for a, b in zip(low, high)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(value.view(np.int64)), part.column("doc_id").take(pa.array(of)),
                     pa.array(at - low), pa.array(around, pa.binary())], names=["seed", "doc_id", "doc_at", "around"])

    hits = docs.select("doc_id", "text").mapInArrow(run, "seed long, doc_id long, doc_at long, around binary")
    return (hits.join(seeds, "seed").select("doc_id", "item_id", "doc_at", "around", "item_at", "item")
            .mapInArrow(_verified, "doc_id long, item_id long").distinct())


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hits around which enough aligned words agree."""
    for batch in batches:
        keep = []
        for _, _, doc_at, around, item_at, item in zip(*(c.to_pylist() for c in batch.columns)):
            doc, item = np.frombuffer(around, np.uint64), np.frombuffer(item, np.uint64)
            before = min(doc_at, item_at)
            a, b = doc_at - before, item_at - before
            n = min(len(doc) - a, len(item) - b)
            need = min(OVERLAP, len(item))
            equal = np.append(0, np.cumsum(doc[a:a + n] == item[b:b + n]))
            best = (equal[need:] - equal[:-need]).max() if n >= need else 0
            keep.append(bool(best >= max(need - SUBSTITUTIONS, -(-2 * need // 3))))
        yield batch.select(["doc_id", "item_id"]).filter(pa.array(keep, pa.bool_()))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows that contain no benchmark passage, columns unchanged; rows without doc_id stay."""
    name = free_name(docs, "leaking")
    leaking = contaminated_passages(docs, benchmark).where("doc_id is not null").select(F.col("doc_id").alias(name)).distinct()
    # Few documents leak: written so that the join sees their true number.
    leaking = Workspace(docs.sparkSession).store(leaking, "leaking")
    return docs.join(leaking, F.col("doc_id") == F.col(name), "left_anti")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with the benchmark items they contain."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return contaminated_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
