"""Near-duplicate documents by one-permutation MinHash.

One hash pass fills all signature bins; empty bins borrow from filled ones by
an optimal densification, so short texts get full signatures. Bins are banded
into buckets, and a bucket proposes a star of pairs (one centre, every other
member) instead of all pairs. Each proposed pair is confirmed on the full
shingle sets. Buckets that still hold several groups are then searched in full: small
rests pair by pair, crowded buckets by the shingles they share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagecast.llm import texts as tx
from usagecast.llm.components import connected_components
from usagecast.llm.frames import free_name, with_text_columns
from usagecast.llm.storage import Workspace

SIMILARITY = 0.8
SHINGLE_WORDS = 5
#: At similarity 0.8, fifty bands of five bins miss a pair once in 10**8.
BANDS, ROWS = 50, 5
BINS = BANDS * ROWS
#: Buckets with more texts outside their largest group are searched by shingles.
STRAYS = 8
#: A shingle in more of the searched texts is common: no pair is proposed for it.
COMMON = 32


def signatures(value: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Densified one-permutation signature of each set; all zero when empty.

    A shingle's upper bits choose its bin, its lower bits compete for the
    minimum. An empty bin follows a fixed random sequence of bins and copies
    the first filled one, the same sequence for every document.
    """
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    table = np.full(n * BINS, empty)
    place = ((value >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
    np.minimum.at(table, owner * BINS + place.astype(np.int64), tx.mix(value))
    table = table.reshape(n, BINS)
    filled = table != empty
    row, column = np.nonzero(~filled & filled.any(axis=1)[:, None])
    out, attempt = table.copy(), 1
    while len(row):
        source = (tx.mix(column * 1_000_003 + attempt) % np.uint64(BINS)).astype(np.int64)
        hit = filled[row, source]
        out[row[hit], column[hit]] = table[row[hit], source[hit]]
        row, column, attempt = row[~hit], column[~hit], attempt + 1
    out[~filled.any(axis=1)] = 0
    return out


def _describe(width: int):
    def compute(texts: tx.Texts) -> list:
        n = len(texts.offsets) - 1
        value, owner = tx.shingles(texts, width)
        size = tx.per_text(owner, n)
        edge = np.append(0, np.cumsum(size))
        digest = []
        for salt in (1, 2):
            total = np.zeros(len(value) + 1, np.uint64)
            np.cumsum(tx.mix(value + np.uint64(salt)), out=total[1:])
            digest.append((total[edge[1:]] - total[edge[:-1]]).view(np.int64))
        rows = signatures(value, owner, n).reshape(n, BANDS, ROWS)
        band = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (n, BANDS))
        for k in range(ROWS):
            band = tx.mix(band * np.uint64(31) + rows[:, :, k])
        bands = pa.ListArray.from_arrays(np.arange(0, (n + 1) * BANDS, BANDS, dtype=np.int32),
                                         band.reshape(-1).view(np.int64))
        return [size, *digest, bands]
    return compute


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, similarity: float) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    left = pairs.join(texts.select(F.col("id").alias("a"), F.col("body").alias("body_a")), "a")
    both = left.join(texts.select(F.col("id").alias("b"), F.col("body").alias("body_b")), "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, one in tx.slices(batches, "body_a"):
            sets = [tx.shingles(x, width) for x in (one, tx.of_column(part.column("body_b")))]
            value, owner = (np.concatenate(x) for x in zip(*sets))
            union = tx.per_text(tx.distinct_in_text(value, owner)[1], part.num_rows)
            common = tx.per_text(owner, part.num_rows) - union
            linked = pa.array(common >= similarity * union - 1e-9)
            yield part.select(["a", "b"]).filter(linked)

    return both.select("a", "b", "body_a", "body_b").mapInArrow(run, "a long, b long")


def duplicate_groups(docs: DataFrame, width: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents are linked when the Jaccard similarity of their distinct word
    shingles reaches `similarity`; component_id is the smallest doc_id that
    links lead to. Null, empty and wordless texts are linked with nothing, as
    is a row without doc_id, which is kept. Repeated rows share one verdict.
    """
    work = Workspace(docs.sparkSession)
    described = work.store(with_text_columns(docs, _describe(width), "n_shingles long, d1 long, d2 long, bands array<long>",
                                             ["doc_id"]), "signatures")
    usable = described.where("n_shingles > 0 and doc_id is not null")
    # Equal sets are one node: thousands of exact copies cost one candidate.
    nodes = work.store(usable.groupBy("d1", "d2").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"),
                                                           F.first("n_shingles").alias("size")), "nodes")
    members = nodes.select(F.col("node").alias("id"), "size", F.explode("bands").alias("key"))
    shared = members.groupBy("key").agg(F.count("*").alias("size"), F.min("id").alias("centre")).where("size > 1")
    members = work.store(members.join(shared.select("key", "centre"), "key"), "members")
    texts = work.store(docs.select(F.col("doc_id").alias("id"), F.col("text").alias("body"))
                       .join(members.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]), "texts")

    tested = work.store(members.where("centre <> id").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct(), "pairs-0")
    links = work.store(_confirmed(tested, texts, width, similarity), "links-0")
    groups = connected_components(links, work, "groups-0")
    rest = _remaining_pairs(members, groups, texts, work, width, similarity).join(tested, ["a", "b"], "left_anti")
    found = work.store(_confirmed(work.store(rest, "pairs-rest"), texts, width, similarity), "links-rest")
    if not found.isEmpty():
        groups = connected_components(links.union(found), work, "groups-rest")

    groups = work.store(groups.select(F.col("id").alias("node"), F.col("component").alias("group")), "components")
    named = work.store(nodes.select("d1", "d2", "node").join(groups, "node", "left")
                       .select("d1", "d2", F.coalesce("group", "node").alias("group")), "named")
    work.drop("members", "texts")
    result = described.select("doc_id", "n_shingles", "d1", "d2").join(named, ["d1", "d2"], "left")
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("group")).otherwise(F.col("doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def _remaining_pairs(members: DataFrame, groups: DataFrame, texts: DataFrame, work: Workspace, width: int,
                     similarity: float) -> DataFrame:
    """Pairs (a, b) whose links complete the groups of every bucket.

    A pair is left out only when its sizes or shared shingles rule a link out,
    or when other pairs link the same two texts.
    """
    rows = members.join(groups, "id", "left").select("id", "size", "key", F.coalesce("component", "id").alias("component"))
    rows = work.store(_mixed(rows, "key"), "mixed")
    few, crowded = rows.where(F.col("strays") <= STRAYS), rows.where(F.col("strays") > STRAYS)
    pairs = _across(few.where("stray"), few, "key", F.least("x.size", "y.size"), similarity).select("a", "b").distinct()
    if crowded.isEmpty():
        return pairs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, one in tx.slices(batches, "body"):
            value, owner = tx.shingles(one, width)
            columns = [part.column(c).take(pa.array(owner)) for c in ("id", "size", "component")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(value.view(np.int64))], ["id", "size", "component", "shingle"])

    searched = crowded.select("id", "size", "component").distinct()
    shingles = work.store(searched.join(texts, "id").select("id", "size", "component", "body")
                          .mapInArrow(run, "id long, size long, component long, shingle long"), "shingles")
    seen = shingles.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    shingles = work.store(shingles.join(seen, "shingle"), "shared-shingles")
    common = work.store(shingles.where(F.col("n") > COMMON).groupBy("id").agg(
        F.count("*").alias("common"), *(F.bit_xor(F.xxhash64("shingle", F.lit(k))).alias(f"set{k}") for k in (1, 2))), "common")

    # Texts that share a rare shingle: all others they can share are common ones.
    rare = shingles.where(F.col("n") <= COMMON)
    alike = (_across(rare, rare, "shingle", F.least("x.size", "y.size"), similarity)
             .groupBy("a", "b", "total").agg((F.count("*") / 2).alias("shared")))
    for side in "ab":
        alike = alike.join(common.select(F.col("id").alias(side), F.col("common").alias(f"common_{side}")), side, "left")
    most = F.col("shared") + F.least(F.coalesce("common_a", F.lit(0)), F.coalesce("common_b", F.lit(0)))
    alike = alike.where(most * (1 + similarity) >= similarity * F.col("total") - 1e-6).select("a", "b")

    # Texts that share common shingles only: with the rarest first, similar texts share one so early that
    # enough follow it in both. Of all texts with one set of common shingles, the one with the fewest others
    # is linked to whatever any is.
    likely = searched.join(common, "id").where(F.col("common") >= similarity * F.col("size") - 1e-6)
    rest = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("n"), "shingle"))
    early = (shingles.where(F.col("n") > COMMON).select("id", "shingle", "n").join(likely, "id").withColumn("rest", rest)
             .where(F.col("rest") >= similarity * F.col("size") - 1e-6))
    early = work.store(_mixed(early.select("id", "size", "component", "set1", "set2", "shingle", "rest"), "shingle"), "early")
    best = early.groupBy("shingle", "set1", "set2").agg(F.min(F.struct("size", "id", "component", "rest", "stray")).alias("best"))
    best, bound = best.select("shingle", "best.*"), F.least("x.rest", "y.rest")
    for left, right in ((early.where("stray"), best), (early.where("not stray"), best.where("stray"))):
        alike = alike.union(_across(left, right, "shingle", bound, similarity).select("a", "b"))
    return pairs.union(alike).distinct()


def _mixed(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose `key` occurs in several groups; `stray` marks those outside its largest group, `strays` counts them."""
    groups = (rows.groupBy(key, "component").agg(F.count("*").alias("n")).groupBy(key)
              .agg(F.sum("n").alias("total"), F.max(F.struct("n", "component")).alias("main")).where("total > main.n")
              .select(key, F.col("main.component").alias("main"), (F.col("total") - F.col("main.n")).alias("strays")))
    return rows.join(groups, key).withColumn("stray", F.col("component") != F.col("main")).drop("main")


def _across(x: DataFrame, y: DataFrame, key: str, shared: F.Column, similarity: float) -> DataFrame:
    """Pairs of different groups with equal `key` that can be similar when they share `shared` shingles."""
    total = F.col("x.size") + F.col("y.size")
    on = ((F.col(f"x.{key}") == F.col(f"y.{key}")) & (F.col("x.component") != F.col("y.component"))
          & (shared * (1 + similarity) >= similarity * total - 1e-6))
    return x.alias("x").join(y.alias("y"), on).select(
        F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"), total.alias("total"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows without near copies of an earlier document, columns unchanged.

    Of repeated rows with one doc_id, one stays; rows without doc_id all stay.
    """
    verdict, keeper = duplicate_groups(docs), free_name(docs, "keeper")
    kept = verdict.where("kept and doc_id is not null").select(F.col("doc_id").alias(keeper)).distinct()
    rows = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    rows = rows.join(kept, F.col("doc_id") == F.col(keeper), "left_semi")
    return rows.union(docs.where("doc_id is null"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on shingles of four words."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return duplicate_groups(docs, width=4)
