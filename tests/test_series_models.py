"""Stored series models: kept while their data stay the same, also after a stopped run."""

import datetime
import math

import pytest

from usagecast.plans import common, networks
from usagecast.sources.sinks import replace_partitions

SCHEMA = "sample_id string, query string, sampled_at timestamp_ntz, namespace string, result double"


def samples(changed=None):
    """Six made-up memory series of 190 buckets; one value of `changed` differs."""
    start = datetime.datetime(2026, 10, 1)
    return [(f"{n}-{i}", "NAMESPACE_MEMORY_USAGE", start + datetime.timedelta(minutes=5 * i), f"ns-{n}",
             math.sin(i / 5 + n) + 3 + (n == changed and i == 20)) for n in range(6) for i in range(190)]


@pytest.fixture
def telemetry(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(networks, "SERIES_EPOCHS", 2)
    monkeypatch.setattr(networks, "WAVE_SERIES", 4)
    spark.createDataFrame(samples(), SCHEMA).write.parquet(f"{tmp_path}/usage_samples.parquet")
    return str(tmp_path)


def states(spark, folder):
    stored = spark.read.parquet(common.store_path(spark, folder, "trained_series"))
    return {r.namespace: r.state for r in stored.collect()}


def test_a_stopped_run_keeps_finished_series_and_goes_on(spark, telemetry, monkeypatch):
    waves = []

    def stop_after_one(df, path, keys):
        if path.endswith("trained_series"):
            if waves:
                raise KeyboardInterrupt
            waves.append(path)
        replace_partitions(df, path, keys)

    monkeypatch.setattr(networks, "replace_partitions", stop_after_one)
    with pytest.raises(KeyboardInterrupt):
        networks.train_series_models(spark, telemetry)
    finished = states(spark, telemetry)
    assert 0 < len(finished) < 6
    monkeypatch.setattr(networks, "replace_partitions", replace_partitions)
    assert networks.train_series_models(spark, telemetry).count() == 6
    left = spark.read.parquet(common.store_path(spark, telemetry, "series_to_train"))
    assert {r.namespace for r in left.select("namespace").distinct().collect()}.isdisjoint(finished)
    assert finished.items() <= states(spark, telemetry).items()


def test_changed_data_train_again(spark, telemetry):
    first = sorted(networks.train_series_models(spark, telemetry).collect())
    before = states(spark, telemetry)
    spark.createDataFrame(samples(changed=4), SCHEMA).write.mode("overwrite").parquet(f"{telemetry}/usage_samples.parquet")
    second = sorted(networks.train_series_models(spark, telemetry).collect())
    after = states(spark, telemetry)
    assert {n for n in before if before[n] != after[n]} == {"ns-4"}
    assert [r for r in second if r.namespace != "ns-4"] == [r for r in first if r.namespace != "ns-4"]


def test_training_a_new_metric_keeps_the_other_models(spark, telemetry):
    first = sorted(networks.train_series_models(spark, telemetry).collect())
    store = common.store_path(spark, telemetry, "trained_series")
    stored = spark.read.parquet(store)
    before = {(r.namespace, r.query): r.state for r in stored.collect()}
    # A made-up metric of a namespace that has models already.
    row = spark.createDataFrame(stored.where("namespace = 'ns-1'").collect(), stored.schema)
    replace_partitions(row.selectExpr("* except (query)", "'MADE_UP' AS query"), store, networks.KEYS)
    after = {(r.namespace, r.query): r.state for r in spark.read.parquet(store).collect()}
    assert after.keys() == before.keys() | {("ns-1", "MADE_UP")}
    assert all(after[k] == before[k] for k in before)
    again = networks.train_series_models(spark, telemetry).where("query <> 'MADE_UP'").collect()
    assert sorted(again) == first
