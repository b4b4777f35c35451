"""Shared inputs of the query jobs."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagecast import __version__
from usagecast.constants import MEMORY, MODELLED_METRICS
from usagecast.operators import profile
from usagecast.session import dataset_store
from usagecast.sources.sinks import path_exists
from usagecast.sources.tables import clean_samples, sample_results, usage_samples


def store_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{dataset_store(spark, data_dir)}/{name}"


def input_version(spark: SparkSession, data_dir: str, table: str = "usage_samples") -> str:
    """A name for the present content of an input table: it changes with the
    names, lengths and times of the table's files, which are not read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{data_dir.rstrip('/')}/{table}.parquet")
             .select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("file")))
    row = files.agg(F.count("*").alias("n"), F.coalesce(F.sum("file"), F.lit(0)).alias("sum")).first()
    return hashlib.sha1(f"{__version__}|{row.n}|{row.sum}".encode()).hexdigest()[:16]


def stored(spark: SparkSession, data_dir: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The stored table ``name`` derived from the fact table; it is built again
    only where none is stored for the fact table's present files."""
    path = store_path(spark, data_dir, f"{name}/{input_version(spark, data_dir)}")
    if not path_exists(spark, f"{path}/_SUCCESS"):
        return write_table(build(), path)
    return spark.read.parquet(path)


def overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored overview table that every ranking reads."""
    return stored(spark, data_dir, "overview", lambda: profile.overview_stats(sample_results(usage_samples(spark, data_dir))))


def volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.namespace_volume(overview(spark, data_dir))


def top_namespaces(spark: SparkSession, data_dir: str, first: int = 1, last: int = 20) -> DataFrame:
    return profile.rank_by_volume(volume(spark, data_dir), first, last)


def among_top(spark: SparkSession, data_dir: str, first: int = 1, last: int = 20) -> Column:
    """Whether a row's namespace has such a rank by volume. The names are few
    by construction and stand in the filter itself, so it reaches the scan."""
    return F.col("namespace").isin([r.namespace for r in top_namespaces(spark, data_dir, first, last).collect()])


def clean(spark: SparkSession, data_dir: str, metrics=MODELLED_METRICS, extra=None) -> DataFrame:
    return clean_samples(usage_samples(spark, data_dir), metrics, extra)


def november_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Memory rows of month 11 of any year with a named namespace, one per
    sample; NULL and NaN results still count."""
    cond = ((F.col("query") == MEMORY) & F.col("namespace").isNotNull()
            & (F.month("sampled_at") == 11))
    return sample_results(usage_samples(spark, data_dir), cond)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` (a table this library owns) and read it back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
