"""Loading the input tables and the cleaned telemetry rows.

``usage_samples`` is the fact table: one row per scraped sample, with no key
constraint, so a re-imported sample repeats the whole row. Every job that
counts or averages samples keeps one row per ``sample_id``; filters and
projections are applied *before* that de-duplication, which is safe because
copies are identical, so the de-duplication shuffle carries only the needed
columns of the needed rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagecast.constants import MODELLED_METRICS
from usagecast.functions.expressions import nan_to_null


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def usage_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "usage_samples")


def one_per_sample(df: DataFrame) -> DataFrame:
    """Keep one row per ``sample_id`` (copies of a sample are equal rows)."""
    return df.dropDuplicates(["sample_id"])


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per value of ``key`` for tables whose copies are equal rows."""
    return df.dropDuplicates([key])


def clean_condition(metrics: Iterable[str] = MODELLED_METRICS) -> Column:
    """Predicate of a clean sample: named namespace and time, an exactly
    spelled modelled metric, and a numeric result."""
    return (F.col("namespace").isNotNull()
            & F.col("sampled_at").isNotNull()
            & F.col("query").isin(list(metrics))
            & F.col("result").isNotNull()
            & ~F.isnan(F.col("result")))


def clean_samples(usage: DataFrame, metrics: Iterable[str] = MODELLED_METRICS,
                  extra: Column | None = None) -> DataFrame:
    """Clean rows, one per sample: ``sample_id, namespace, query, sampled_at, result``.

    ``extra`` is an additional row predicate applied before de-duplication
    (for example a namespace or month filter), so it reaches the Parquet scan.
    """
    cond = clean_condition(metrics)
    if extra is not None:
        cond = cond & extra
    return one_per_sample(usage.where(cond)
                          .select("sample_id", "namespace", "query", "sampled_at", "result"))


def sample_results(usage: DataFrame, extra: Column | None = None) -> DataFrame:
    """All rows, one per sample, with NaN results turned into NULL:
    ``sample_id, query, namespace, sampled_at, result``."""
    df = usage if extra is None else usage.where(extra)
    return one_per_sample(df.select("sample_id", "query", "namespace", "sampled_at",
                                    nan_to_null(F.col("result")).alias("result")))
