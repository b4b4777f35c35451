"""Encoding documents to token ids by reusing content-defined chunks.

A rolling hash over words ends a chunk wherever the last few words hash to a
given pattern, so a passage shared by many documents yields the same chunks in
each, whatever surrounds it. Documents travel to the task that owns their
smallest chunk hash, which brings copies and near copies together; a task
encodes each distinct chunk once. Where two chunks meet, the words around the
join are encoded again as one text, and chunks are merged until both readings
agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagecast.llm import texts as tx
from usagecast.llm.frames import free_name, with_text_columns
from usagecast.llm.tokenizer import WordEncoder, shared_encoder, tokenizer_text

#: A chunk ends after a word in about this many; its hash covers the last words.
CHUNK_WORDS = 128
HASH_WORDS = 3
#: Bytes of chunk text a worker remembers before it starts anew.
CACHE_BYTES = 12 << 20


def cut(texts: tx.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, start and end of every chunk; chunks start at words and cover all of them."""
    word = tx.words(texts)
    value, at = tx.windows(tx.hashes(texts.data, word.start, word.end), word.text, HASH_WORDS)
    last = np.zeros(len(word.text), bool)
    last[at[value % np.uint64(CHUNK_WORDS) == 0] + HASH_WORDS - 1] = True
    last[:-1] |= word.text[1:] != word.text[:-1]
    last[-1:] = True
    end = np.flatnonzero(last)
    start = np.append(0, end[:-1] + 1)[:len(end)]
    return word.text[start], word.start[start], word.end[end]


def _join(left: bytes, right: bytes) -> bytes:
    """The last word of one chunk and the first of the next, as they meet in the text."""
    return left.rsplit(None, 1)[-1] + b" " + right.split(None, 1)[0]


class ChunkEncoder:
    """Encodes texts from remembered chunks and checks every join."""

    def __init__(self, encoder: WordEncoder):
        self.encoder = encoder
        self._chunks: dict[bytes, bytes] = {}
        self._joins: dict[bytes, bool] = {}
        self._size = 0

    def encode(self, texts: list[list[bytes]]) -> list[bytes]:
        """Ids of each text, given as its chunks."""
        if self._size > CACHE_BYTES:
            self._chunks.clear()
            self._joins.clear()
            self._size = 0
        new = list({c for chunks in texts for c in chunks}.difference(self._chunks))
        joins = list({_join(a, b) for chunks in texts for a, b in zip(chunks, chunks[1:])}.difference(self._joins))
        ids = self.encoder.encode(new + joins)
        self._chunks.update(zip(new, ids))
        self._size += sum(map(len, new)) + sum(map(len, ids[:len(new)]))
        together = self.encoder.library_ids([j.decode("utf-8") for j in joins])
        self._joins.update((j, a == b) for j, a, b in zip(joins, together, ids[len(new):]))
        return [self._repaired(chunks) for chunks in texts]

    def _repaired(self, chunks: list[bytes]) -> bytes:
        """Joined ids; chunks that encode differently side by side are merged and encoded as one."""
        ids: list[bytes] = []
        merged = b""
        for i, chunk in enumerate(chunks):
            if i and not self._joins[_join(chunks[i - 1], chunk)]:
                merged = (merged or chunks[i - 1]) + b" " + chunk
                ids[-1] = self.encoder.library_ids([merged.decode("utf-8")])[0]
            else:
                merged = b""
                ids.append(self._chunks[chunk])
        return b"".join(ids)


def encode_documents(docs: DataFrame, tokenizer: str) -> tuple[DataFrame, str]:
    """Every row with a struct of `ids` and `decoded`, and the struct's name.

    `ids` holds little-endian unsigned 32-bit token ids and `decoded` the text
    they decode to. Null, empty and blank texts have no ids and decode to an
    empty text. `tokenizer` is the text of a tokenizer file.
    """
    route, name = free_name(docs, "chunk_route"), free_name(docs, "encoded")

    def smallest(texts: tx.Texts) -> list[np.ndarray]:
        owner, start, end = cut(texts)
        out = np.full(len(texts.offsets) - 1, np.iinfo(np.int64).max)
        np.minimum.at(out, owner, tx.hashes(texts.data, start, end).view(np.int64))
        return [out]

    rows = with_text_columns(docs, smallest, f"{route} long").hint("rebalance", route).drop(route)
    source, shared = free_name(rows, "whole_text"), docs.sparkSession.sparkContext.broadcast(tokenizer)
    schema = T.StructType([*docs.schema.fields, T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(shared.value)
        chunks = ChunkEncoder(encoder)
        for part, texts in tx.slices(batches, source):
            data = texts.data.tobytes()
            pieces: list[list[bytes]] = [[] for _ in range(part.num_rows)]
            for owner, start, end in zip(*(x.tolist() for x in cut(texts))):
                pieces[owner].append(data[start:end])
            ids = chunks.encode(pieces)
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:-1], pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.string())],
                names=schema.names)

    encoded = rows.select(*(F.col(f"`{c}`") for c in docs.columns), F.col("text").alias(source)).mapInArrow(run, schema)
    encoded = encoded.toDF(*docs.columns, f"{name}_ids", f"{name}_text")
    return encoded.select(*(F.col(f"`{c}`") for c in docs.columns), F.struct(
        F.col(f"{name}_ids").alias("ids"), F.col(f"{name}_text").alias("decoded")).alias(name)), name


def token_id_table(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Documents with their token ids in place of the text, ready for training."""
    rows, name = encode_documents(docs, tokenizer)
    kept = [c for c in docs.columns if c not in ("text", "n_tokens", "token_ids")]
    return rows.select(*(F.col(f"`{c}`") for c in kept), (F.length(f"{name}.ids") / 4).cast("long").alias("n_tokens"),
                       F.col(f"{name}.ids").alias("token_ids"))


def encoding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    rows, name = encode_documents(docs, tokenizer_text())
    return rows.select("doc_id", (F.length(f"{name}.ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2(f"{name}.ids", 256).alias("ids_sha256"),
                       F.sha2(F.col(f"{name}.decoded").cast("binary"), 256).alias("decoded_sha256"))
