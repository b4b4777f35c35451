import math

import numpy as np
import pytest

from tests.conftest import data_dir
from usagecast.learners import gbt
from usagecast.plans import trees


def test_gbt_beats_mean_and_is_deterministic():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(800, 4))
    y = 3 * x[:, 0] + np.where(x[:, 1] > 0, 2.0, -1.0) + rng.normal(scale=0.05, size=800)
    a = gbt.fit(x[:600], y[:600], 50, 3)
    b = gbt.fit(x[:600], y[:600], 50, 3)
    assert np.array_equal(a.predict(x[600:]), b.predict(x[600:]))
    assert gbt.r2(y[600:], a.predict(x[600:])) > 0.9
    again = gbt.Booster.from_arrays(a.to_arrays())
    assert np.allclose(again.predict(x), a.predict(x))


def test_metrics_hand_cases():
    assert math.isclose(gbt.r2(np.array([1.0, 2, 3]), np.array([1.0, 2, 4])), 0.5)
    assert math.isclose(gbt.mape(np.array([100.0, 200]), np.array([110.0, 180])), 0.1)
    assert gbt.r2(np.array([7.0, 7.0]), np.array([7.0, 7.0])) == 1.0


def test_folds_are_contiguous_first_longer():
    assert trees.folds(12) == [(1, 3), (4, 6), (7, 8), (9, 10), (11, 12)]
    assert [b - a + 1 for a, b in trees.folds(3)] == [1, 1, 1, 0, 0]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_gbt_forecast_rows_and_split(spark, folder):
    out = trees.gbt_forecast(spark, data_dir(folder)).toPandas()
    for _, g in out.groupby("namespace"):
        n = len(g)
        assert (g.split == "test").sum() == math.ceil(0.2 * n)
        assert g.sort_values(["sampled_at", "sample_id"]).split.iloc[-1] == "test"


def test_lstm_gradients_match_finite_differences():
    from usagecast.learners import lstm
    rng = np.random.default_rng(0)
    cfg = lstm.Config(n_features=2, n_outputs=3, units=(4, 3), embed_vocab=5, embed_dim=2, seed=1)
    p = lstm.init_params(cfg)
    x, y, ids = rng.normal(size=(6, 5, 2)), rng.normal(size=(6, 3)), rng.integers(0, 5, 6)
    _, g = lstm._grads(p, cfg, x, y, ids)
    for k in p:
        idx = tuple(int(rng.integers(0, s)) for s in p[k].shape)
        old = p[k][idx]
        p[k][idx] = old + 1e-6
        up = lstm.loss(p, cfg, x, y, ids)
        p[k][idx] = old - 1e-6
        down = lstm.loss(p, cfg, x, y, ids)
        p[k][idx] = old
        num = (up - down) / 2e-6
        assert abs(num - g[k][idx]) <= 1e-5 * max(1.0, abs(num))


def test_lstm_beats_last_value_on_a_seasonal_series():
    from usagecast.learners import lstm
    t = np.arange(2600)
    v = np.sin(2 * np.pi * t / 50)
    x = np.stack([v[i:i + 12] for i in range(2500)])[:, :, None]
    y = np.stack([v[i + 13:i + 19] for i in range(2500)])
    cfg = lstm.Config(n_features=1, n_outputs=6, units=(16, 8), epochs=4, seed=3)
    params, history = lstm.fit(cfg, x[:1800], y[:1800], x[1800:2200], y[1800:2200])
    mse = np.mean((lstm.predict(params, cfg, x[2200:]) - y[2200:]) ** 2)
    last = np.mean((np.repeat(x[2200:, -1, :], 6, axis=1) - y[2200:]) ** 2)
    assert mse < last / 5 and len(history) >= 1
    again, _ = lstm.fit(cfg, x[:1800], y[:1800], x[1800:2200], y[1800:2200])
    assert all(np.array_equal(params[k], again[k]) for k in params)
