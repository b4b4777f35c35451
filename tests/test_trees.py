"""Tree jobs on made-up series: every way of fitting gives the same models."""

import datetime
import math

import numpy as np
import pandas as pd
import pytest

from usagecast.learners import gbt
from usagecast.operators import boosting
from usagecast.plans import common, trees
from usagecast.sources.model_store import load_models

CALENDAR = list(boosting.CALENDAR)


@pytest.fixture(scope="module")
def series():
    """Two made-up series of 700 and 90 rows; one value repeats, one row's lag is far outside the rest."""
    rng = np.random.default_rng(3)
    parts = []
    for name, n in (("a", 700), ("b", 90)):
        at = pd.date_range("2026-11-02", periods=n, freq="47min")
        value = 50 + 20 * np.sin(at.hour / 4) + 5 * (at.weekday > 4) + rng.normal(size=n)
        value = np.where(np.arange(n) % 11 == 0, 40.0, value)
        parts.append(pd.DataFrame({"series": name, "seq": np.arange(1, n + 1), "value": value, "month": at.month, "day": at.day,
                                   "weekday": at.weekday, "hour": at.hour, "minute": at.minute, "second": at.second}))
    return pd.concat(parts, ignore_index=True)


def test_blocks_and_single_tasks_grow_the_same_trees(spark, series, tmp_path):
    rows = spark.createDataFrame(series)
    blocks = boosting.series_blocks(rows, 5, block_rows=64).persist()
    assert blocks.count() == math.ceil(700 / 64) + math.ceil(90 / 64)
    lengths, edges = {"a": 700, "b": 90}, boosting.value_edges(rows)
    fits = [boosting.Fit(0, "a", 1, 2, 700, 561, 700, 12, 3), boosting.Fit(1, "a", 5, 6, 560, 200, 300, 11, 2),
            boosting.Fit(2, "b", 0, 1, 90, 73, 90, 4, 3), boosting.Fit(3, "b", 2, 3, 90, 3, 90, 4, 3)]
    single = boosting.fit_all(blocks, lengths, edges, fits, str(tmp_path))
    spread = boosting.fit_all(blocks, lengths, edges, fits, str(tmp_path), task_rows=0)
    scores = {(r.key, r.trees): r for r in boosting.score_all(blocks, spread, fits, counts=[3]).collect()}
    for fit in fits:
        own = series[series.series == fit.series].copy()
        for k in range(1, fit.lags + 1):
            own[f"lag_{k}"] = own.value.shift(k)
        held = own.seq.between(fit.held, fit.held_last)
        used = own[own.seq.between(fit.first, fit.last) & ~held]
        columns = CALENDAR + [f"lag_{k}" for k in range(1, fit.lags + 1)]
        plain = gbt.fit(used[columns], used.value, fit.trees, fit.depth, boosting._edges(edges[fit.series], fit.lags))
        x, y = own[held][columns].to_numpy(float), own[held].value.to_numpy()
        for count in {3, len(plain.trees)} if plain.trees else {0}:
            want = gbt.Booster(plain.base, trees=plain.trees[:count]).predict(x)
            assert np.allclose(gbt.Booster(spread[fit.key].base, trees=spread[fit.key].trees[:count]).predict(x), want)
            assert np.allclose(gbt.Booster(single[fit.key].base, trees=single[fit.key].trees[:count]).predict(x), want)
            found = scores[fit.key, count]
            assert found.rows == len(y) and np.allclose([found.r2, found.mape], [gbt.r2(y, want), gbt.mape(y, want)])


@pytest.fixture(scope="module")
def telemetry(spark, tmp_path_factory):
    """Made-up November samples: 61 of one namespace, three of another, one of a third."""
    start = datetime.datetime(2026, 11, 1)
    rows = [(f"{name}-{i}", "NAMESPACE_MEMORY_USAGE", start + datetime.timedelta(minutes=7 * i), name, 10.0 + i % 5)
            for name, n in (("busy", 61), ("calm", 3), ("once", 1)) for i in range(n)]
    folder = str(tmp_path_factory.mktemp("telemetry"))
    spark.createDataFrame(rows, "sample_id string, query string, sampled_at timestamp_ntz, namespace string, result double"
                          ).write.parquet(f"{folder}/usage_samples.parquet")
    return folder


def test_tree_run_counts_and_stored_models(spark, telemetry):
    found = {r.namespace: (r.train_rows, r.test_rows) for r in trees.train_tree_models(spark, telemetry).collect()}
    assert found == {"busy": (48, 12), "calm": (1, 1)}
    search = {(r.namespace, r.lags): (r.train_rows, r.test_rows)
              for r in spark.read.parquet(common.store_path(spark, telemetry, "lag_search")).collect()}
    want = {(name, k): (n - k - math.ceil((n - k) / 5), math.ceil((n - k) / 5))
            for name, n in (("busy", 61), ("calm", 3), ("once", 1)) for k in range(49) if n > k}
    assert search == want
    assert load_models(spark, common.store_path(spark, telemetry, "models"), "gbt").count() == 2


def test_grid_search_has_one_best_setting_each(spark, telemetry):
    found = trees.gbt_grid_search(spark, telemetry).toPandas()
    assert found.groupby("namespace").size().to_dict() == {"busy": 9, "calm": 9}
    assert found.groupby("namespace").best.sum().to_dict() == {"busy": 1, "calm": 1}
    busy = found[found.namespace == "busy"]
    assert busy[busy.best].mean_r2.iloc[0] == busy.mean_r2.max()
    assert load_models(spark, common.store_path(spark, telemetry, "models"), "gbt_tuned").count() == 2
