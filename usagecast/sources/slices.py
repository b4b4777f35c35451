"""Namespace slices: the fact table stored partitioned by raw namespace.

Slices are keyed by the raw namespace value, so two namespaces that differ
only by '-' and '_' (and so share a legacy view name) stay apart. Spark
escapes special characters in partition folder names and reads them back
unchanged; partition type inference is switched off on read so a namespace
such as ``007`` stays text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagecast.functions.expressions import slice_name
from usagecast.sources.sinks import replace_table


def write_slices(usage: DataFrame, path: str) -> None:
    """Replace the sliced table at ``path`` with the rows of ``usage``.

    Rows are brought together by namespace before the write, so a task writes
    few partition folders. Spark cuts a namespace into as many tasks as its
    measured size asks for (``spark.sql.adaptive.advisoryPartitionSizeInBytes``
    each).
    """
    replace_table(usage.hint("rebalance", "namespace"), path, ["namespace"])


def read_slices(spark: SparkSession, path: str) -> DataFrame:
    """Read the sliced table with namespaces as text."""
    return _read(spark, path)


def _read(spark: SparkSession, path: str) -> DataFrame:
    previous = spark.conf.get("spark.sql.sources.partitionColumnTypeInference.enabled")
    spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", "false")
    try:
        df = spark.read.parquet(path)
        df.schema  # resolve the schema while inference is off
    finally:
        spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", previous)
    return df


def slice_catalog(slices: DataFrame) -> DataFrame:
    """One row per stored slice: ``namespace, slice_name, rows``."""
    return (slices.groupBy("namespace").agg(F.count(F.lit(1)).alias("rows"))
            .select("namespace", slice_name("namespace").alias("slice_name"), "rows"))


def read_slice(spark: SparkSession, path: str, namespace: str) -> DataFrame:
    """The rows of one namespace; the filter prunes to its partition folder."""
    return _read(spark, path).where(F.col("namespace") == namespace)
