"""Adding columns computed from whole texts to a table of any shape."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagecast.llm import texts as tx


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores appended until no column of df has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_text_columns(df: DataFrame, compute: Callable[[tx.Texts], list], added: str,
                      keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """The columns in `keep` (all by default) and those `compute` derives.

    `compute` gets a slice of whole texts and returns one array per column of
    the DDL string `added`. Rows stay in their partitions.
    """
    keep = df.columns if keep is None else keep
    new = T._parse_datatype_string(added)
    schema = T.StructType([*(df.schema[c] for c in keep), *new.fields])
    source = free_name(df, "whole_text")
    rows = df.select(*(F.col(f"`{c}`") for c in keep), F.col(text).alias(source))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in tx.slices(batches, source):
            columns = [*part.columns[:-1], *(pa.array(x) for x in compute(texts))]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return rows.mapInArrow(run, schema)
