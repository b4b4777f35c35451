"""Fill-in-the-middle samples: a text cut in three, with the middle moved last.

Texts are cut between units, a word with the white space before it, so no
word is split. Where a text is cut and which form it takes follow from a hash
of its doc_id, so every run gives the same samples. The work is one pass of
Arrow kernels per batch without a Python loop over rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagecast.llm import texts as tx
from usagecast.llm.frames import free_name

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percentage of texts that are rearranged, and of those, of texts that start with their suffix.
REARRANGED, SUFFIX_FIRST = 50, 80
SEED = 42

#: The end of a unit: a word's last byte, and the white space that starts the next unit.
_EDGE = rb"([^\x20\x09-\x0D])([\x20\x09-\x0D])"
#: A byte that UTF-8 never holds.
_CUT = b"\xff"
_RESULT = (T.StructType().add("n", "long").add("form", "string").add("prefix_chars", "long")
           .add("middle_chars", "long").add("output", "string"))


def _hash_numbers(doc_id: Column, seed: int) -> list[Column]:
    """Four unsigned 32-bit numbers from the SHA-256 of seed and doc_id; a null doc_id counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]


def _remainder(a: pa.Array, b) -> pa.Array:
    return pc.subtract(a, pc.multiply(pc.divide(a, b), b))


def _rearrange(text: pa.Array, h1: pa.Array, h2: pa.Array, h3: pa.Array, h4: pa.Array,
               rearranged: int, suffix_first: int) -> pa.StructArray:
    """One sample per text; the columns of _RESULT."""
    text = pc.fill_null(text.cast(pa.large_string()), "")
    raw = text.cast(pa.large_binary())
    units = pc.split_pattern(pc.replace_substring_regex(raw, _EDGE, rb"\1" + _CUT + rb"\2"), _CUT)
    empty = pc.equal(pc.binary_length(raw), 0)
    n = pc.if_else(empty, 0, pc.list_value_length(units).cast(pa.int64()))
    cut = pc.add(n, 1)
    one, two = _remainder(h1, cut), _remainder(h2, cut)
    first, second = pc.min_element_wise(one, two), pc.max_element_wise(one, two)

    unit, parent = pc.list_flatten(units), pc.list_parent_indices(units)
    starts = pc.take(units.offsets.cast(pa.int64()), parent)
    ordinal = pc.subtract(pa.array(np.arange(len(unit))), starts)

    def piece(low: pa.Array, high: pa.Array) -> pa.Array:
        """Units low to high of each text, joined."""
        chosen = pc.and_(pc.greater_equal(ordinal, pc.take(low, parent)), pc.less(ordinal, pc.take(high, parent)))
        ends = pc.cumulative_sum(pc.subtract(high, low)).cast(pa.int32())
        lists = pa.ListArray.from_arrays(pa.concat_arrays([pa.array([0], pa.int32()), ends]), unit.filter(chosen))
        return pc.binary_join(lists, pa.scalar(b"", pa.large_binary())).cast(pa.large_string())

    prefix, middle, suffix = piece(pc.multiply(n, 0), first), piece(first, second), piece(second, n)
    marked = pc.match_substring_regex(text, "|".join([PREFIX, SUFFIX, MIDDLE]))
    plain = pc.or_(pc.or_(empty, marked), pc.greater_equal(_remainder(h3, 100), rearranged))
    form = pc.if_else(plain, "plain", pc.if_else(pc.less(_remainder(h4, 100), suffix_first), "spm", "psm"))
    p, s, m, nothing = (pa.scalar(x, pa.large_string()) for x in (PREFIX, SUFFIX, MIDDLE, ""))
    output = pc.if_else(plain, text, pc.if_else(
        pc.equal(form, "spm"), pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, nothing),
        pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, nothing)))
    missing = pa.scalar(None, pa.int64())
    columns = [n, form, pc.if_else(plain, missing, pc.utf8_length(prefix).cast(pa.int64())),
               pc.if_else(plain, missing, pc.utf8_length(middle).cast(pa.int64())), output.cast(pa.string())]
    return pa.StructArray.from_arrays(columns, names=_RESULT.names)


def fill_in_middle(docs: DataFrame, keep: list[str] | None = None, seed: int = SEED, rearranged: int = REARRANGED,
                   suffix_first: int = SUFFIX_FIRST) -> tuple[DataFrame, str]:
    """The columns in `keep` (all by default) with a sample per row, and the name of the new column.

    The column is a struct: n units, form (plain, psm or spm), characters of
    prefix and middle (null if plain) and the output text. Texts that are
    null, empty or hold one of the three markers stay plain. Rows with equal
    doc_id are cut by the same numbers; an empty table gives an empty one.
    """
    keep = docs.columns if keep is None else keep
    name = free_name(docs, "sample")
    schema = T.StructType([*(docs.schema[c] for c in keep), T.StructField(name, _RESULT)])
    rows = docs.select(*(F.col(f"`{c}`").alias(f"kept{i}") for i, c in enumerate(keep)), "text",
                       *(h.alias(f"h{k}") for k, h in enumerate(_hash_numbers(F.col("doc_id"), seed), 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _ in tx.slices(batches):
            *kept, text, h1, h2, h3, h4 = part.columns
            yield pa.RecordBatch.from_arrays([*kept, _rearrange(text, h1, h2, h3, h4, rearranged, suffix_first)],
                                             names=schema.names)

    return rows.mapInArrow(run, schema), name


def original_text(output: Column, form: Column) -> Column:
    """The text that a sample was made from; texts with markers are always plain, so the split is exact."""
    pieces = F.split(output, "|".join([PREFIX, SUFFIX, MIDDLE]), -1)
    return (F.when(form == "plain", output)
            .when(form == "spm", F.concat(pieces[2], pieces[3], pieces[1]))
            .otherwise(F.concat(pieces[1], pieces[3], pieces[2])))


def fill_in_middle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut, form and checksums of every document's sample, and of the text rebuilt from it."""
    rows, name = fill_in_middle(spark.read.parquet(f"{data_dir}/documents.parquet"), keep=["doc_id"])
    sample = F.col(name)
    return rows.select("doc_id", sample.n.alias("n"), sample.form.alias("form"), sample.prefix_chars.alias("prefix_chars"),
                       sample.middle_chars.alias("middle_chars"), F.sha2(sample.output, 256).alias("output_sha256"),
                       F.sha2(original_text(sample.output, sample.form), 256).alias("restored_sha256"))
