"""Forecast scores and score-table reports.

Scores are native aggregates over the long forecast table
``(run, series, origin, step, actual, predicted)``: partial aggregates run
before the shuffle, and no forecast array is ever gathered in one place.
R² uses ``var_pop`` (a numerically stable merge of partial moments) for the
total sum of squares instead of ``sum(y²) - n·mean²``, which loses all
precision on byte-sized memory values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagecast.constants import ALL, CPU, DISK, MEMORY
from usagecast.functions.expressions import ape_term, r2_from_sums, smape_term, usable

# Short metric labels the multivariate score files use, and the metric each means.
SHORT_LABELS = {"memory_usage": MEMORY, "cpu_usage": CPU, "disk_percent": DISK}


def usable_pairs(points: DataFrame) -> DataFrame:
    """Forecast rows, one per ``point_id``, whose actual and forecast are both numbers."""
    return (points.where(usable("actual") & usable("predicted"))
            .dropDuplicates(["point_id"]))


def smape_agg(y: str = "actual", p: str = "predicted") -> Column:
    """Symmetric percentage error in percent (0..200), the score files' 'MAPE'."""
    return F.lit(100.0) * F.avg(smape_term(y, p))


def mape_agg(y: str = "actual", p: str = "predicted") -> Column:
    """Plain mean absolute percentage error as a fraction."""
    return F.avg(ape_term(y, p))


def r2_agg(y: str = "actual", p: str = "predicted") -> Column:
    """R² of all pairs of the group (1 or 0 for a constant actual)."""
    sse = F.avg(F.pow(F.col(y) - F.col(p), 2))
    sst = F.var_pop(F.col(y))
    return r2_from_sums(sse, sst)


def mae_scaled_agg(y: str = "actual", p: str = "predicted", scale: str = "y_scale") -> Column:
    """Mean absolute error in standardised units of the target scaler."""
    return F.avg(F.try_divide(F.abs(F.col(y) - F.col(p)), F.col(scale)))


def r2_by_horizon(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """R² per forecast step, then the unweighted mean over steps: ``keys, r2``."""
    per_step = pairs.groupBy(*keys, "step").agg(r2_agg().alias("_r2"))
    return per_step.groupBy(*keys).agg(F.avg("_r2").alias("r2"))


def scores_per_column(pairs: DataFrame, keys: Sequence[str] = ("run_id", "namespace"),
                      metric: str = "query") -> DataFrame:
    """Per metric with steps pooled: smape, pooled R², mae_scaled; plus a
    metric 'ALL' row with their unweighted means."""
    per = pairs.groupBy(*keys, metric).agg(smape_agg().alias("smape"), r2_agg().alias("r2"),
                                           mae_scaled_agg().alias("mae_scaled"))
    summary = per.groupBy(*keys).agg(F.lit(ALL).alias(metric), F.avg("smape").alias("smape"),
                                     F.avg("r2").alias("r2"),
                                     F.avg("mae_scaled").alias("mae_scaled"))
    return per.unionByName(summary)


# ---------------------------------------------------------------- score tables

def not_all(c: str) -> Column:
    """True unless the column is exactly 'ALL'; NULL counts as not 'ALL'."""
    return ~F.coalesce(F.col(c) == ALL, F.lit(False))


def normalise_metric(c: str = "query") -> Column:
    """Read short metric labels as full metric names."""
    expr = F.col(c)
    for short, full in SHORT_LABELS.items():
        expr = F.when(F.col(c) == short, F.lit(full)).otherwise(expr)
    return expr


def detail_scores(scores: DataFrame, normalise: bool = False) -> DataFrame:
    """Detail rows of score tables: no 'ALL' key, equal rows counted once."""
    detail = (scores.where(not_all("namespace") & not_all("query"))
              .select("model", "namespace", "query", "mape", "r2", "mae")
              .dropDuplicates(["model", "namespace", "query", "mape", "r2", "mae"]))
    if normalise:
        detail = detail.withColumn("query", normalise_metric("query"))
    return detail


def _means() -> list[Column]:
    return [F.avg("mape").alias("mape"), F.avg("r2").alias("r2"), F.avg("mae").alias("mae")]


def scores_cube(detail: DataFrame) -> DataFrame:
    """Detail rows plus fresh summary rows per model: per metric (namespace
    'ALL'), per namespace (query 'ALL') and overall ('ALL', 'ALL').

    One grouping-sets aggregate computes all three summaries in one shuffle.
    Stale summary rows never enter, so the job is idempotent.
    """
    summary = (detail.groupingSets([["model", "query"], ["model", "namespace"], ["model"]],
                                   "model", "query", "namespace")
               .agg(*_means(), F.grouping("query").alias("_gq"),
                    F.grouping("namespace").alias("_gn")))
    summary = summary.select(
        "model",
        F.when(F.col("_gn") == 1, F.lit(ALL)).otherwise(F.col("namespace")).alias("namespace"),
        F.when(F.col("_gq") == 1, F.lit(ALL)).otherwise(F.col("query")).alias("query"),
        "mape", "r2", "mae")
    return detail.select("model", "namespace", "query", "mape", "r2", "mae").unionByName(summary)


def scores_by_namespace(detail: DataFrame, metric: str = MEMORY) -> DataFrame:
    """Mean scores per model and namespace for one metric (labels normalised)."""
    return (detail.where(F.col("query") == metric)
            .groupBy("model", "namespace").agg(*_means()))


def compare_models(detail: DataFrame, first: str = "series_lstm",
                   second: str = "global_lstm") -> DataFrame:
    """Mean mape per namespace of two models side by side, and whether the
    second is worse. One conditional aggregate replaces a full outer join."""
    pair = detail.where(F.col("model").isin(first, second))
    out = pair.groupBy("namespace").agg(
        F.avg(F.when(F.col("model") == first, F.col("mape"))).alias("mape_series"),
        F.avg(F.when(F.col("model") == second, F.col("mape"))).alias("mape_global"))
    worse = F.coalesce(F.col("mape_global") > F.col("mape_series"), F.lit(False))
    return out.withColumn("global_worse", worse)


def model_leaderboard(detail: DataFrame) -> DataFrame:
    """Per model and metric, plus per model over all metrics: namespaces
    covered and mean scores."""
    per_metric = detail.groupBy("model", "query").agg(
        F.count_distinct("namespace").alias("n"), *_means())
    overall = detail.groupBy("model").agg(
        F.lit(ALL).alias("query"), F.count_distinct("namespace").alias("n"), *_means())
    return per_metric.unionByName(overall)


def best_runs(scored: DataFrame, keys: Sequence[str] = ("namespace", "query")) -> DataFrame:
    """The row with the lowest ``smape`` per series, with the number of
    ``candidates``; ties go to the latest ``started_at``, then ``run_id``.

    An aggregate, so runs are compared before the shuffle as well as after.
    """
    rank = F.struct((-F.col("smape")).alias("merit"), "started_at", "run_id")
    row = F.struct(*[c for c in scored.columns if c not in keys])
    return (scored.groupBy(*keys).agg(F.max_by(row, rank).alias("_best"), F.count(F.lit(1)).alias("candidates"))
            .select(*keys, "_best.*", "candidates"))
