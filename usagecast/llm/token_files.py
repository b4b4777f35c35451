"""Token-id files: documents in doc_id order as entropy-coded blocks.

A token file set is a Parquet folder `blocks`, one row per block, beside the
shared frequency table in `frequencies`. Blocks follow each other by (segment,
block); each lists its documents and holds their ids as one payload that can
be decoded alone, or from any of its checkpoints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagecast.llm import texts as tx
from usagecast.llm.entropy_coding import FrequencyTable, decode_block, encode_block
from usagecast.llm.storage import Workspace
from usagecast.llm.tokenizer import shared_encoder, tokenizer_text

#: Ids after which a block is closed; a longer document forms its own block.
BLOCK_IDS = 1 << 20
END_ID = 2
#: Distinct pieces of words that a worker remembers; it holds little else.
CACHE_WORDS = 300_000
#: Bytes of text encoded together: the more, the fewer pieces are looked up again.
ENCODE_BYTES = 1 << 20
_RAW = "segment int, block int, n_ids long, doc_ids array<long>, lengths array<long>, {}"


def _token_blocks(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Ids of consecutive documents, gathered into blocks of plain integers.

    `tokens` lists the distinct ids of a block and `counts` how often each occurs.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    schema = _RAW.format("tokens array<long>, counts array<long>, ids binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, segment = shared_encoder(shared.value, CACHE_WORDS), TaskContext.get().partitionId()
        end, block = np.array([end_id], "<u4").tobytes(), 0
        docs_in, ids_in, size = [], [], 0

        def row() -> pa.RecordBatch:
            lengths = [len(x) // 4 for x in ids_in]
            ids, longs = b"".join(ids_in), pa.list_(pa.int64())
            counts = np.bincount(np.frombuffer(ids, "<u4"))
            tokens = np.flatnonzero(counts)
            values = [[segment], [block], [sum(lengths)], [docs_in], [lengths], [tokens], [counts[tokens]], [ids]]
            types = [pa.int32(), pa.int32(), pa.int64(), longs, longs, longs, longs, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], names=[
                "segment", "block", "n_ids", "doc_ids", "lengths", "tokens", "counts", "ids"])

        for part, texts in tx.slices(batches, size=ENCODE_BYTES):
            data, edge = texts.data.tobytes(), texts.offsets.tolist()
            encoded = encoder.encode([data[a:b] for a, b in zip(edge, edge[1:])])
            for doc, ids in zip(part.column("doc_id").to_pylist(), encoded):
                ids += end
                if size and size + len(ids) > 4 * BLOCK_IDS:
                    yield row()
                    docs_in, ids_in, size, block = [], [], 0, block + 1
                docs_in.append(doc)
                ids_in.append(ids)
                size += len(ids)
        if docs_in:
            yield row()

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _token_counts(blocks: DataFrame) -> DataFrame:
    """How often each token id occurs in all blocks."""
    each = blocks.select(F.explode(F.arrays_zip("tokens", "counts")).alias("x"))
    return each.groupBy(F.col("x.tokens").alias("token")).agg(F.sum("x.counts").alias("n"))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode all documents in ascending doc_id order and write them below `path`.

    Each document's ids end with `end_id`; a null or empty text has that id
    alone. Rows without doc_id come first; repeated rows stay and follow each
    other. An empty table gives an empty file set.
    """
    spark = docs.sparkSession
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    work = Workspace(spark)
    blocks = work.store(_token_blocks(ordered, tokenizer, end_id), "ids")
    counts = work.store(_token_counts(blocks), "frequencies")
    counts.write.parquet(f"{path}/frequencies")
    table = spark.sparkContext.broadcast(_read_table(counts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part = batch.slice(row, 1)
                payload = encode_block(np.frombuffer(part.column("ids")[0].as_py(), "<u4"), table.value)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array([payload], pa.binary())],
                                                 names=[*part.schema.names[:-1], "payload"])

    blocks.drop("tokens", "counts").mapInArrow(run, _RAW.format("payload binary")).write.parquet(f"{path}/blocks")
    work.drop("ids")


def _read_table(counts: DataFrame) -> FrequencyTable:
    """The frequency table; it has one row per token of the vocabulary at most."""
    rows = counts.orderBy("token").toArrow()
    return FrequencyTable(rows.column("token").to_numpy(), rows.column("n").to_numpy())


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows (doc_id, start, ids) of a file set: ids as little-endian unsigned
    32-bit integers, `start` the number of ids in all documents before."""
    table = spark.sparkContext.broadcast(_read_table(spark.read.parquet(f"{path}/frequencies")))
    blocks = spark.read.parquet(f"{path}/blocks")
    # Offsets: blocks within their segment, and segments (one per partition written) in order.
    index = blocks.select("segment", "block", "n_ids")
    segments = index.groupBy("segment").agg(F.sum("n_ids").alias("n")).select(
        F.col("segment").alias("of"), (F.sum("n").over(Window.orderBy("segment")) - F.col("n")).alias("before"))
    within = Window.partitionBy("segment").orderBy("block")
    starts = index.withColumn("inner", F.sum("n_ids").over(within) - F.col("n_ids")).join(
        segments, F.col("segment") == F.col("of")).select("segment", "block", (F.col("before") + F.col("inner")).alias("start"))
    # One small row per block: written so that the join sees its true size.
    placed = blocks.join(Workspace(spark).store(starts, "starts"), ["segment", "block"]).select(
        "start", "doc_ids", "lengths", "payload")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode_block(row["payload"], table.value).astype("<u4").tobytes()
                edge = np.append(0, np.cumsum(row["lengths"]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(edge[:-1] + row["start"]),
                     pa.array([ids[4 * a:4 * b] for a, b in zip(edge, edge[1:])], pa.binary())],
                    names=["doc_id", "start", "ids"])

    return placed.mapInArrow(run, "doc_id long, start long, ids binary")


def token_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, length and checksum of every document, read back from written token files."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    path = Workspace(spark).path
    write_token_files(docs, path, tokenizer_text())
    return read_token_files(spark, path).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                                                F.crc32("ids").alias("ids_crc32"))
