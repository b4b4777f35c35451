"""Global models, unseen namespaces and forecasts from stored models, on made-up series."""

import datetime
import math

import numpy as np
import pytest

from usagecast.plans import common, global_models, networks, pooled
from usagecast.sources.model_store import load_models

START = datetime.datetime(2026, 10, 1)
METRICS = ("NAMESPACE_MEMORY_USAGE", "NAMESPACE_CPU_USAGE", "NAMESPACE_DISK_PERCENT")


@pytest.fixture(scope="module")
def telemetry(spark, tmp_path_factory):
    """23 made-up namespaces; the busier, the longer their series. One is constant."""
    rows = []
    for n in range(23):
        for m, metric in enumerate(METRICS):
            for i in range(230 - 3 * n):
                value = 0.1 if n == 4 else 50.0 + n + 10 * m + 20 * math.sin(i / 9)
                rows.append((f"{n}-{m}-{i}", metric, START + datetime.timedelta(minutes=5 * i), f"ns-{n:02d}", value))
    folder = str(tmp_path_factory.mktemp("telemetry"))
    spark.createDataFrame(rows, "sample_id string, query string, sampled_at timestamp_ntz, namespace string, result double"
                          ).write.parquet(f"{folder}/usage_samples.parquet")
    return folder


def test_global_models_and_unseen_namespaces(spark, telemetry):
    train = lambda: {(r.query, r.namespace): tuple(r)[2:] for r in
                     global_models.train_global_models(spark, telemetry, epochs=4).collect()}
    scores = train()
    for metric in METRICS:
        n = pooled.interleaved_pool(spark, telemetry, metric).count()
        assert sum(v[0] for k, v in scores.items() if k[0] == metric) == n - math.floor(n * 0.9)
    assert train() == scores
    store = common.store_path(spark, telemetry, "models")
    before = sorted(load_models(spark, store, "global_lstm").collect(), key=str)
    unseen = global_models.score_unseen_namespaces(spark, telemetry).collect()
    series = {(m, f"ns-{n}"): 230 - 3 * n - 18 for m in METRICS for n in (20, 21, 22)}
    covered = {(q, n): [k for k in series if q in (k[0], "ALL") and n in (k[1], "ALL")]
               for q in (*METRICS, "ALL") for n in ("ns-20", "ns-21", "ns-22", "ALL")}
    assert len(unseen) == len(covered)
    assert {(r.query, r.namespace): r.windows for r in unseen} == {k: sum(map(series.get, v)) for k, v in covered.items()}
    found = {(r.query, r.namespace): (r.smape, r.r2) for r in unseen}
    assert all(np.allclose(found[k], np.mean([found[c] for c in v], axis=0)) for k, v in covered.items())
    assert sorted(load_models(spark, store, "global_lstm").collect(), key=str) == before and len(before) == 3
    summary = spark.read.parquet(common.store_path(spark, telemetry, "unseen_score_file"))
    assert summary.where("namespace = 'ALL' and query = 'ALL'").count() == 1


def test_forecasts_after_the_newest_data(spark, telemetry):
    got = networks.forecast_ahead(spark, telemetry).toPandas()
    assert len(got) == 20 * 3 * 6 and np.isfinite(got.predicted).all()
    busiest = got[(got.namespace == "ns-00") & (got["query"] == METRICS[0])].sort_values("step")
    assert set(busiest.origin_ts) == {START + datetime.timedelta(minutes=5 * 229)}
    assert list(busiest.target_ts) == [START + datetime.timedelta(minutes=5 * (230 + k)) for k in range(1, 7)]
    truth = [50.0 + 20 * math.sin((230 + k) / 9) for k in range(1, 7)]
    assert np.abs(busiest.predicted - truth).max() < 20


def test_namespace_forecasts_stand_beside_actual_values(spark, telemetry):
    got = networks.forecast_namespace_metrics(spark, telemetry).toPandas()
    for name, rows in got.groupby("namespace"):
        assert len(rows) == 3 * (230 - 3 * int(name[3:]) - 1 - 17)
    assert got.namespace.nunique() == 20 and np.isfinite(got.predicted).all()
    cpu = got[(got.namespace == "ns-00") & (got["query"] == METRICS[1])]
    i = (cpu.target_ts - START).dt.total_seconds() / 300
    assert i.min() == 13 and np.allclose(cpu.actual, 60 + 20 * np.sin(i / 9))


def test_averaged_weights_do_not_depend_on_how_many_shards_are_added_at_once(spark, telemetry, monkeypatch):
    monkeypatch.setattr(global_models, "SHARD_SAMPLES", 300)
    samples = global_models.scaled_pool(spark, telemetry, pooled.DEFAULT_SEED)
    shards = global_models.stored_shards(samples, common.store_path(spark, telemetry, "small_shards"))
    assert shards.count() > 12
    weights = []
    for together in (3, 1000):
        monkeypatch.setattr(global_models, "SHARDS_ADDED", together)
        fitted, _ = global_models.fit_global(shards, 21, (4, 4), 2, 1)
        weights.append(np.concatenate([global_models._flat(fitted[m][0]) for m in METRICS]))
    assert np.allclose(*weights, rtol=1e-5, atol=1e-6)
