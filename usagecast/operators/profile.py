"""Profiling aggregates and rankings of the telemetry fact table.

All aggregates are hash aggregates with a map-side partial step, so the
shuffle after them carries one partial row per key and task, whatever the
skew of the raw rows. Rankings are top-k sorts (``TakeOrderedAndProject``):
each task keeps its own k best rows and only those reach the final merge, so
no global window is ever formed.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagecast.constants import MEMORY


def overview_stats(samples: DataFrame) -> DataFrame:
    """Max, min, mean, sample stddev and row count of ``result`` per series.

    ``samples`` holds one row per sample with NaN already NULL (see
    ``sources.tables.sample_results``). NULL is a key value of its own in
    ``query`` and ``namespace``; the count includes rows whose result is NULL.
    """
    return (samples.groupBy("query", "namespace")
            .agg(F.max("result").alias("max_result"),
                 F.min("result").alias("min_result"),
                 F.avg("result").alias("avg_result"),
                 F.stddev_samp("result").alias("stddev_result"),
                 F.count(F.lit(1)).alias("count_result")))


def namespace_volume(overview: DataFrame) -> DataFrame:
    """Samples per named namespace over every metric, summed from the overview."""
    return (overview.where(F.col("namespace").isNotNull())
            .groupBy("namespace")
            .agg(F.sum("count_result").cast("long").alias("total_count")))


def ranked(df: DataFrame, order: list, first: int, last: int, columns: list[str]) -> DataFrame:
    """Rows ranked ``first`` .. ``last`` (1-based) under ``order``.

    ``order`` must be a total order (end it with a unique column). Only the
    ``last`` best rows survive the top-k sort; the rank is numbered over those.
    """
    top = df.orderBy(*order).limit(last)
    w = Window.orderBy(*order)
    return (top.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") >= first)
            .select("rank", *columns))


def rank_by_volume(volume: DataFrame, first: int = 1, last: int = 20) -> DataFrame:
    """Namespaces ranked by sample count, most first, ties by name ascending."""
    order = [F.col("total_count").desc(), F.col("namespace").asc()]
    return ranked(volume, order, first, last, ["namespace", "total_count"])


def top_by_mean(overview: DataFrame, metric: str = MEMORY, k: int = 50) -> DataFrame:
    """Namespaces with the highest mean of ``metric``; a NULL mean sorts first."""
    rows = overview.where((F.col("query") == metric) & F.col("namespace").isNotNull())
    order = [F.col("avg_result").desc_nulls_first(), F.col("namespace").asc()]
    return ranked(rows, order, 1, k, ["namespace", "avg_result"])


def top_by_stddev(overview: DataFrame, metric: str = MEMORY, k: int = 50) -> DataFrame:
    """Namespaces whose ``metric`` varies most, by sample stddev (NULLs dropped)."""
    rows = overview.where((F.col("query") == metric) & F.col("namespace").isNotNull()
                          & F.col("stddev_result").isNotNull())
    order = [F.col("stddev_result").desc(), F.col("namespace").asc()]
    return ranked(rows, order, 1, k, ["namespace", "stddev_result"])


def daily_sample_counts(samples: DataFrame) -> DataFrame:
    """Samples per namespace and day of month; days without samples have no row.

    ``samples`` is already restricted to the metric and month of interest;
    days of different years merge, as the monthly reports expect.
    """
    return (samples.groupBy("namespace", F.dayofmonth("sampled_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("total")))


def daily_sample_mean(daily: DataFrame) -> DataFrame:
    """Days with samples and the mean daily count over those days only."""
    return (daily.groupBy("namespace")
            .agg(F.count(F.lit(1)).alias("days"), F.avg("total").alias("mean_total")))


def season_period(daily: DataFrame, day: int = 16) -> DataFrame:
    """Samples on day ``day`` of the month per namespace; 0 when none."""
    return (daily.groupBy("namespace")
            .agg(F.coalesce(F.sum(F.when(F.col("day") == day, F.col("total"))),
                            F.lit(0)).cast("long").alias("period")))


def profile_overview(volume: DataFrame, overview: DataFrame, daily_mean: DataFrame,
                     period: DataFrame, metric: str = MEMORY) -> DataFrame:
    """One profile row per namespace: volume, level and spread of ``metric``,
    sampling density of the month and the seasonal period.

    Every input has one row per namespace, so the joins are one-to-one.
    """
    level = (overview.where((F.col("query") == metric) & F.col("namespace").isNotNull())
             .select("namespace", F.col("avg_result").alias("memory_mean"),
                     F.col("stddev_result").alias("memory_stddev")))
    density = daily_mean.select("namespace", F.col("days").alias("november_days"),
                                F.col("mean_total").alias("mean_daily_samples"))
    return (volume.join(level, "namespace", "left")
            .join(density, "namespace", "left")
            .join(period, "namespace", "left")
            .select("namespace", "total_count", "memory_mean", "memory_stddev",
                    F.coalesce("november_days", F.lit(0)).cast("long").alias("november_days"),
                    "mean_daily_samples", "period"))


def sample_outcomes(samples: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """``namespace, outcome, samples``: the first reason that keeps a sample
    from the models, or ``usable``.

    A query is misspelt when dropping outer spaces and upper-casing a-z makes
    it one of ``metrics``; letters outside ASCII are left as they are.
    """
    upper = F.translate(F.trim("query"), string.ascii_lowercase, string.ascii_uppercase)
    modelled = F.col("query").isin(list(metrics))
    outcome = (F.when(F.col("namespace").isNull(), "no_namespace")
               .when(F.col("query").isNull(), "no_query")
               .when(~modelled & upper.isin(list(metrics)), "misspelt_query")
               .when(~modelled, "other_query")
               .when(F.col("sampled_at").isNull(), "no_time")
               .when(F.col("result").isNull() | F.isnan("result"), "no_result")
               .otherwise("usable"))
    return (samples.groupBy("namespace", outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("samples")))
