"""Boosted-tree forecasting of raw November memory samples for the busiest
namespaces: one-step forecasts, the tree run with its lag search, and a
per-series grid search.

Rows are numbered in time order and kept as packed blocks, from which every
model of a job reads its lags and its training rows; see
``operators.boosting`` for how the trees grow.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagecast.constants import MEMORY
from usagecast.learners import gbt
from usagecast.operators import boosting
from usagecast.operators.boosting import CALENDAR, Fit
from usagecast.operators.sequence import lag_rows, sequence_rows
from usagecast.plans import common
from usagecast.plans.series import calendar_columns, holdout_label
from usagecast.sources.model_store import save_models

SEED = 42
TREES, DEPTH = 50, 3
GRID_TREES, GRID_DEPTHS, FOLDS = (50, 100, 200), (3, 4, 6), 5
MAX_LAGS = 48


class Series(NamedTuple):
    """The November rows of the busiest namespaces, as blocks for fitting."""

    rows: DataFrame
    blocks: DataFrame
    lengths: dict[str, int]
    edges: dict[str, np.ndarray]
    path: str

    def fit(self, fits: Sequence[Fit], task_rows: int = boosting.TASK_ROWS) -> dict[int, gbt.Booster]:
        return boosting.fit_all(self.blocks, self.lengths, self.edges, fits, f"{self.path}/predictions", task_rows)


def tree_series(spark: SparkSession, data_dir: str, job: str, max_lag: int, top: int = 3) -> Series:
    """November memory rows of the ``top`` busiest namespaces, numbered in time order and stored."""
    busiest = common.among_top(spark, data_dir, 1, top)
    rows = common.clean(spark, data_dir, metrics=[MEMORY], extra=(F.month("sampled_at") == 11) & busiest)
    path = common.store_path(spark, data_dir, f"tree_work/{job}")
    numbered = common.write_table(sequence_rows(rows, ["namespace", "query"], ["sampled_at", "sample_id"], "sampled_at"),
                                  f"{path}/rows")
    ready = numbered.select(F.col("namespace").alias("series"), "seq", F.col("result").alias("value"), *calendar_columns())
    blocks = common.write_table(boosting.series_blocks(ready, max_lag), f"{path}/blocks")
    lengths = {r.namespace: r.n for r in numbered.groupBy("namespace").agg(F.max("n").alias("n")).collect()}
    return Series(numbered, blocks, lengths, boosting.value_edges(ready), path)


def _test_rows(n: int) -> int:
    """The last fifth of n rows, as ``holdout_label`` cuts it."""
    return math.ceil(n * 0.2)


def holdout_fit(key: int, series: str, n: int, lags: int) -> Fit:
    """A model of a series of n rows that leaves out the last fifth of the rows with all lags."""
    test = _test_rows(n - lags)
    return Fit(key, series, lags, lags + 1, n, n - test + 1, n, TREES, DEPTH)


def gbt_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-step boosted-tree forecasts of every lagged row, fitted on train rows."""
    series = tree_series(spark, data_dir, "forecast", 1)
    fits = [holdout_fit(k, name, n, 1) for k, (name, n) in enumerate(series.lengths.items()) if n > 1]
    models = series.fit(fits)
    shared = spark.sparkContext.broadcast({f.series: models[f.key] for f in fits})
    kept = ["namespace", "sample_id", "sampled_at", "split", "actual"]
    rows = lag_rows(series.rows, ["namespace", "query"], "result", 1).where("seq > 1").select(
        "namespace", "sample_id", "sampled_at", holdout_label(F.col("seq") - 1, F.col("n") - 1).alias("split"),
        F.col("result").alias("actual"), *calendar_columns(), "lag_1")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.column_stack([batch.column(c).to_numpy().astype(float) for c in [*CALENDAR, "lag_1"]])
            name, out = np.array(batch.column("namespace").to_pylist()), np.empty(len(x))
            for series in np.unique(name):
                out[name == series] = shared.value[series].predict(x[name == series])
            yield batch.select(kept).append_column("predicted", pa.array(out))

    return rows.mapInArrow(run, "namespace string, sample_id string, sampled_at timestamp_ntz, split string, "
                                "actual double, predicted double")


def _scored(series: Series, fits: Sequence[Fit], models: dict[int, gbt.Booster]) -> DataFrame:
    """Row counts and test scores of each model."""
    rows = [(f.key, f.series, f.lags, f.held - f.first, f.held_last - f.held + 1) for f in fits]
    table = series.rows.sparkSession.createDataFrame(rows, "key int, namespace string, lags int, train_rows long, test_rows long")
    return table.join(F.broadcast(boosting.score_all(series.blocks, models, fits)), "key").select(*table.columns[1:], "r2", "mape")


def _lag_search(series: Series, max_lags: int) -> DataFrame:
    """Scores of a model per series and lag count, for the series that have a test row left."""
    pairs = [(name, n, k) for name, n in series.lengths.items() for k in range(max_lags + 1) if n > k]
    fits = [holdout_fit(key, name, n, k) for key, (name, n, k) in enumerate(pairs)]
    return _scored(series, fits, series.fit(fits))


def lag_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test R² and MAPE of the tree forecaster for 0 to 48 lags."""
    return _lag_search(tree_series(spark, data_dir, "lags", MAX_LAGS), MAX_LAGS)


def _model_rows(spark: SparkSession, family: str, fits: Sequence[Fit], models: dict[int, gbt.Booster]) -> DataFrame:
    """Rows of the model store; a model is a few hundred kilobytes at most."""
    rows = [(family, f.series, MEMORY, json.dumps({"trees": f.trees, "depth": f.depth, "eta": gbt.ETA, "seed": SEED}),
             json.dumps({"lags": list(range(1, f.lags + 1)), "features": [*CALENDAR, *(f"lag_{k}" for k in range(1, f.lags + 1))],
                         "booster": models[f.key].to_arrays()})) for f in fits]
    return spark.createDataFrame(rows, "family string, namespace string, query string, params string, state string")


def train_tree_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree run: fit per namespace, store each model with its lag set,
    run and store the lag search, and report test scores."""
    series = tree_series(spark, data_dir, "models", MAX_LAGS)
    fits = [holdout_fit(k, name, n, 1) for k, (name, n) in enumerate(series.lengths.items()) if n > 1]
    models = series.fit(fits)
    save_models(_model_rows(spark, "gbt", fits, models), common.store_path(spark, data_dir, "models"))
    common.write_table(_lag_search(series, MAX_LAGS), common.store_path(spark, data_dir, "lag_search"))
    scores = _scored(series, fits, models).select("namespace", "train_rows", "test_rows", "mape", "r2")
    return common.write_table(scores, common.store_path(spark, data_dir, "tree_scores"))


def folds(n: int, count: int = FOLDS) -> list[tuple[int, int]]:
    """First and last of each of `count` contiguous folds of n rows, counted from 1; the first (n mod count) are one longer."""
    size, longer = divmod(n, count)
    ends = [size * k + min(k, longer) for k in range(count + 1)]
    return [(a + 1, b) for a, b in zip(ends, ends[1:])]


def gbt_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree count and depth per namespace by mean R² over five contiguous
    folds of the training rows; the best setting is refitted and stored.

    A model is fitted once with the most trees; its first trees are the models
    with fewer.
    """
    series = tree_series(spark, data_dir, "grid", 1)
    last = {name: n - _test_rows(n - 1) for name, n in series.lengths.items()}
    cells = [(name, depth, a, b) for name, end in last.items() for depth in GRID_DEPTHS for a, b in folds(end - 1)]
    fits = [Fit(key, name, 1, 2, last[name], a + 1, b + 1, max(GRID_TREES), depth)
            for key, (name, depth, a, b) in enumerate(cells) if a <= b < last[name] - 1 + (a > 1)]
    scores = boosting.score_all(series.blocks, series.fit(fits), fits, counts=GRID_TREES)
    keys = spark.createDataFrame([(f.key, f.series, f.depth) for f in fits], "key int, namespace string, depth int")
    means = keys.join(scores, "key").groupBy("namespace", "trees", "depth").agg(F.avg("r2").alias("mean_r2"))
    grid = spark.createDataFrame([(name, t, d) for name, end in last.items() if end > 1 for t in GRID_TREES for d in GRID_DEPTHS],
                                 "namespace string, trees int, depth int")
    order = Window.partitionBy("namespace").orderBy(F.col("mean_r2").desc_nulls_last(), "trees", "depth")
    result = common.write_table(grid.join(means, ["namespace", "trees", "depth"], "left").withColumn(
        "best", F.row_number().over(order) == 1), common.store_path(spark, data_dir, "grid_search"))
    best = [Fit(key, r.namespace, 1, 2, last[r.namespace], 0, -1, r.trees, r.depth)
            for key, r in enumerate(result.where("best").collect())]
    save_models(_model_rows(spark, "gbt_tuned", best, series.fit(best)), common.store_path(spark, data_dir, "models"))
    return result.select("namespace", "trees", "depth", "mean_r2", "best")
