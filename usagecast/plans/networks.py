"""Network forecasters: one LSTM per series, one three-metric LSTM per
namespace, batch forecasts from stored models and the model-store round trip.

Spark builds the grid, lags, splits, scalers and windows; one grouped task
per series (or namespace) fits its network on that group's windows, which
are bounded by the series' time span on the 5-minute grid. Fitted models,
scalers, scores and per-epoch validation history are stored, and a rerun
trains only the series that have no stored model yet.
"""

from __future__ import annotations

import json
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagecast.constants import INPUT_WIDTH, MODELLED_METRICS, WIDE_COLUMNS
from usagecast.learners import lstm
from usagecast.operators import grid, scaling, scoring
from usagecast.plans import common
from usagecast.plans.series import WIDE, _pivot, multivariate_rows
from usagecast.sources.model_store import load_models, save_models
from usagecast.sources.sinks import path_exists, replace_partitions

# Layer sizes, and the epochs after which a fit ends if it has not stopped by itself.
SERIES_UNITS, SERIES_EPOCHS = (16, 8), 50
MULTI_UNITS, MULTI_EPOCHS = (16, 16), 100
#: Series that are trained together and then stored.
WAVE_SERIES = 16
KEYS = ["namespace", "query"]
SCALER_COLS = ["x_mean", "x_scale", "y_mean", "y_scale"]


def _empty(schema: str) -> pd.DataFrame:
    """An empty result frame with the column names of a DDL schema."""
    return pd.DataFrame(columns=[c.strip().split(" ")[0] for c in schema.split(",")])


def _seed(*parts: str) -> int:
    return zlib.crc32("|".join(parts).encode("utf-8")) & 0x7FFFFFFF


def _smape(y, p):
    return float(100.0 * np.mean(np.abs(y - p) / np.maximum((np.abs(y) + np.abs(p)) / 2, 1e-6)))


def _r2(y, p):
    sse = float(np.sum((y - p) ** 2))
    sst = float(np.sum((y - y.mean()) ** 2))
    if y.min() == y.max():  # the rounded mean may differ from equal values
        return 1.0 if sse == 0 else 0.0
    return 1.0 - sse / sst


def _r2_by_step(y, p):
    return float(np.mean([_r2(y[:, k], p[:, k]) for k in range(y.shape[1])]))


# ------------------------------------------------------------ per series

def series_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled training windows of every top-20 series, built inside each split:
    x = x_z of rows j..j+11, y = y_z of rows j+12..j+17 (m-17 per split).

    ``version`` is a digest of the series' whole grid.
    """
    rows = common.clean(spark, data_dir, extra=common.among_top(spark, data_dir))
    split = grid.chrono_split(grid.lag_one(grid.gap_fill_linear(grid.resample_mean(rows))))
    scaled = scaling.standard_scale(split)
    content = F.sum(F.xxhash64("bucket", "value", "lag_1").cast("decimal(38,0)")).over(Window.partitionBy(*KEYS))
    return grid.windows(scaled.withColumn("version", content.cast("string")), [*KEYS, "split", *SCALER_COLS, "version"],
                        "bucket", "x_z", "y_z", y_offset=12, origin_offset=11)


def _arrays(pdf: pd.DataFrame):
    x = np.stack(pdf["x"].to_numpy()).astype(float) if len(pdf) else np.zeros((0, 12))
    y = np.stack(pdf["y"].to_numpy()).astype(float) if len(pdf) else np.zeros((0, 6))
    return x[:, :, None], y


def _train_series(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(["split", "origin_ts"])
    ns, q = pdf["namespace"].iloc[0], pdf["query"].iloc[0]
    parts = {s: pdf[pdf["split"] == s] for s in ("train", "val", "test")}
    if len(parts["test"]) == 0 or len(parts["train"]) == 0:
        return _empty(SERIES_OUT)
    xt, yt = _arrays(parts["train"])
    xv, yv = _arrays(parts["val"])
    xs, ys = _arrays(parts["test"])
    cfg = lstm.Config(n_features=1, n_outputs=6, units=SERIES_UNITS, epochs=SERIES_EPOCHS,
                      batch=lstm.batch_size(len(xt)), seed=_seed(ns, q))
    params, history = lstm.fit(cfg, xt, yt, xv, yv)
    pz = lstm.predict(params, cfg, xs)
    mean, scale = float(pdf["y_mean"].iloc[0]), float(pdf["y_scale"].iloc[0])
    y_orig, p_orig = ys * scale + mean, pz * scale + mean
    scaler = {c: float(pdf[c].iloc[0]) for c in SCALER_COLS}
    return pd.DataFrame({
        "namespace": [ns], "query": [q], "test_windows": [len(xs)],
        "smape": [_smape(y_orig, p_orig)], "r2": [_r2_by_step(y_orig, p_orig)],
        "mae_scaled": [float(np.mean(np.abs(ys - pz)))],
        "state": [lstm.dumps(params, cfg, {"scaler": scaler})],
        "history": [json.dumps(history)], "test_checksum": [float(np.sum(p_orig))],
        "version": [pdf["version"].iloc[0]]})


SERIES_OUT = ("namespace string, query string, test_windows long, smape double, r2 double, mae_scaled double, "
              "state string, history string, test_checksum double, version string")


def _history_rows(fitted: DataFrame, keys: list[str]) -> DataFrame:
    schema = "array<struct<epoch:int, loss:double, val_loss:double, val_mae:double, lr:double>>"
    return fitted.select(*keys, F.explode(F.from_json("history", schema)).alias("h")).select(
        *keys, "h.*")


def train_series_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """One LSTM per top-20 series: fit, score on test windows, store the model,
    scalers, scores (with summary rows) and validation history; report series
    too short to score.

    Series train in waves, the longest first, and each wave is stored when it
    ends: a run that is stopped and started again goes on with the series that
    are left. Series
    that have a model for their present data are skipped.
    """
    store = common.store_path(spark, data_dir, "trained_series")
    windows = series_windows(spark, data_dir)
    if path_exists(spark, store):
        done = spark.read.schema(SERIES_OUT).parquet(store).select(*KEYS, "version")
        windows = windows.join(F.broadcast(done), [*KEYS, "version"], "left_anti")  # one row per trained series
    left = common.write_table(windows, common.store_path(spark, data_dir, "series_to_train"))
    # At most 60 series: like lengths train side by side, each in a task of its own.
    longest = [(r.namespace, r.query) for r in left.groupBy(*KEYS).count().orderBy(F.desc("count"), *KEYS).collect()]
    for start in range(0, max(len(longest), 1), WAVE_SERIES):
        wave = [(slot, *key) for slot, key in enumerate(longest[start:start + WAVE_SERIES])]
        slots = spark.createDataFrame(wave, "slot int, namespace string, query string")
        ready = left.join(F.broadcast(slots), KEYS).repartitionByRange(max(len(wave), 1), "slot")
        # One partition per series: its other metrics and other namespaces keep their models.
        replace_partitions(ready.groupBy("slot", *KEYS).applyInPandas(_train_series, SERIES_OUT), store, KEYS)
    stored = spark.read.schema(SERIES_OUT).parquet(store)
    save_models(stored.select(F.lit("series_lstm").alias("family"), *KEYS,
                              F.lit(json.dumps({"units": list(SERIES_UNITS)})).alias("params"),
                              "state"), common.store_path(spark, data_dir, "models"))
    common.write_table(_history_rows(stored, KEYS), common.store_path(spark, data_dir, "series_history"))
    # Series that have left the top keep their models but are no longer reported.
    stored = stored.where(common.among_top(spark, data_dir))
    scores = stored.select(F.lit("series_lstm").alias("model"), *KEYS,
                           F.col("smape").alias("mape"), "r2", F.col("mae_scaled").alias("mae"))
    common.write_table(scoring.scores_cube(scores), common.store_path(spark, data_dir, "series_score_file"))
    from usagecast.plans.series import series_readiness
    common.write_table(series_readiness(spark, data_dir).where(F.col("status") == "too_short"),
                       common.store_path(spark, data_dir, "series_too_short"))
    return stored.select("namespace", "query", "test_windows", "smape", "r2", "mae_scaled")


# ------------------------------------------------------------ stored models

def _forecast_series(pdf: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
    if len(pdf) == 0 or len(model) == 0:
        return _empty(FORECAST_OUT)
    params, cfg, body = lstm.loads(model["state"].iloc[0])
    sc = body["scaler"]
    pdf = pdf.sort_values("origin_ts")
    x = (np.stack(pdf["x"].to_numpy()).astype(float) - sc["x_mean"]) / sc["x_scale"]
    y = np.stack(pdf["y"].to_numpy()).astype(float)
    p = lstm.predict(params, cfg, x[:, :, None]) * sc["y_scale"] + sc["y_mean"]
    steps = y.shape[1]
    origin = np.repeat(pdf["origin_ts"].to_numpy(), steps)
    step = np.tile(np.arange(1, steps + 1), len(pdf))
    return pd.DataFrame({"namespace": pdf["namespace"].iloc[0], "query": pdf["query"].iloc[0],
                         "origin_ts": origin, "step": step, "actual": y.ravel(),
                         "predicted": p.ravel()})


FORECAST_OUT = ("namespace string, query string, origin_ts timestamp_ntz, step int, "
                "actual double, predicted double")


def batch_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every complete window of each modelled series with its stored
    model and scalers: predicted and actual value per step, original units."""
    train_series_models(spark, data_dir)
    models = load_models(spark, common.store_path(spark, data_dir, "models"), "series_lstm")
    filled = grid.gap_fill_linear(grid.resample_mean(common.clean(spark, data_dir)))
    out = grid.sliding_windows(filled).groupBy(*KEYS).cogroup(models.groupBy(*KEYS)).applyInPandas(
        _forecast_series, FORECAST_OUT)
    target = F.timestamp_add("MINUTE", (F.col("step") + 1) * 5, F.col("origin_ts"))
    return out.select(*KEYS, "origin_ts", "step", target.alias("target_ts"), "actual", "predicted")


def _forecast_latest(batches):
    for pdf in batches:
        forecasts = []
        for x, state in zip(pdf["x"], pdf["state"]):
            params, cfg, body = lstm.loads(state)
            sc = body["scaler"]
            scaled = (np.asarray(x, dtype=float) - sc["x_mean"]) / sc["x_scale"]
            forecasts.append(lstm.predict(params, cfg, scaled[None, :, None])[0] * sc["y_scale"] + sc["y_mean"])
        yield pdf[[*KEYS, "origin_ts"]].assign(predicted=forecasts)


def forecast_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """What follows the newest data of each modelled series: six forecasts from
    its last twelve buckets. As in training, the next bucket is skipped."""
    modelled = train_series_models(spark, data_dir).select(*KEYS)
    models = load_models(spark, common.store_path(spark, data_dir, "models"), "series_lstm").join(modelled, KEYS, "left_semi")
    filled = grid.gap_fill_linear(grid.resample_mean(common.clean(spark, data_dir)))
    newest = Window.partitionBy(*KEYS).orderBy(F.desc("bucket"))
    last = (filled.withColumn("age", F.row_number().over(newest)).where(F.col("age") <= INPUT_WIDTH)
            .groupBy(*KEYS).agg(F.max("ts").alias("origin_ts"), F.array_sort(F.collect_list(F.struct("bucket", "value"))).alias("b"))
            .select(*KEYS, "origin_ts", F.col("b.value").alias("x")))
    out = last.join(models.select(*KEYS, "state"), KEYS).mapInPandas(
        _forecast_latest, "namespace string, query string, origin_ts timestamp_ntz, predicted array<double>")
    steps = out.select(*KEYS, "origin_ts", F.posexplode("predicted").alias("k", "predicted"))
    return steps.select(*KEYS, (F.col("k") + 1).alias("step"), "origin_ts",
                        F.timestamp_add("MINUTE", (F.col("k") + 2) * 5, F.col("origin_ts")).alias("target_ts"), "predicted")


def _reload_check(pdf: pd.DataFrame) -> pd.DataFrame:
    params, cfg, body = lstm.loads(pdf["state"].iloc[0])
    sc = body["scaler"]
    test = pdf[pdf["split"] == "test"].sort_values("origin_ts")
    x, _ = _arrays(test)
    p = lstm.predict(params, cfg, x) * sc["y_scale"] + sc["y_mean"]
    reloaded = float(np.sum(p))
    original = float(pdf["test_checksum"].iloc[0])
    return pd.DataFrame({"namespace": [pdf["namespace"].iloc[0]], "query": [pdf["query"].iloc[0]],
                         "windows": [len(test)], "original_sum": [original],
                         "reloaded_sum": [reloaded],
                         "matches": [bool(np.isclose(original, reloaded, rtol=1e-9, atol=1e-9))]})


def model_store_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload every stored series model and re-forecast its test windows; the
    sums of forecasts must equal those taken right after training."""
    train_series_models(spark, data_dir)
    stored = spark.read.parquet(common.store_path(spark, data_dir, "trained_series"))
    models = load_models(spark, common.store_path(spark, data_dir, "models"), "series_lstm")
    joined = (series_windows(spark, data_dir).where(F.col("split") == "test")
              .join(models.select(*KEYS, "state"), KEYS)
              .join(stored.select(*KEYS, "test_checksum"), KEYS))
    return joined.groupBy(*KEYS).applyInPandas(
        _reload_check, "namespace string, query string, windows long, original_sum double, "
                       "reloaded_sum double, matches boolean")


# ------------------------------------------------------------ per namespace

def _windows_np(inp, tgt, split, label):
    rows = np.nonzero(split == label)[0]
    m = len(rows)
    if m < 18:
        return np.zeros((0, 12, 3)), np.zeros((0, 6, 3))
    xs = np.stack([inp[rows[j:j + 12]] for j in range(m - 17)])
    ys = np.stack([tgt[rows[j + 12:j + 18]] for j in range(m - 17)])
    return xs, ys


def _train_namespace(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("bucket")
    ns = pdf["namespace"].iloc[0]
    inp = np.stack(pdf["inp"].to_numpy()).astype(float)
    tgt = np.stack(pdf["tgt"].to_numpy()).astype(float)
    split = pdf["split"].to_numpy()
    train = split == "train"
    if not train.any():
        return _empty(NAMESPACE_OUT)
    xm, xsd = inp[train].mean(axis=0), inp[train].std(axis=0)
    ym, ysd = tgt[train].mean(axis=0), tgt[train].std(axis=0)
    xsd = np.where(np.ptp(inp[train], axis=0) == 0, 1.0, xsd)
    ysd = np.where(np.ptp(tgt[train], axis=0) == 0, 1.0, ysd)
    inp_z, tgt_z = (inp - xm) / xsd, (tgt - ym) / ysd
    xt, yt = _windows_np(inp_z, tgt_z, split, "train")
    xv, yv = _windows_np(inp_z, tgt_z, split, "val")
    xs, ys = _windows_np(inp_z, tgt_z, split, "test")
    if len(xs) == 0 or len(xt) == 0:
        return _empty(NAMESPACE_OUT)
    cfg = lstm.Config(n_features=3, n_outputs=18, units=MULTI_UNITS, epochs=MULTI_EPOCHS,
                      batch=lstm.batch_size(len(xt)), seed=_seed(ns))
    flat = lambda a: a.reshape(len(a), -1)
    params, history = lstm.fit(cfg, xt, flat(yt), xv, flat(yv))
    pz = lstm.predict(params, cfg, xs).reshape(ys.shape)
    rows = []
    for c, name in enumerate(WIDE):
        y_o, p_o = ys[:, :, c] * ysd[c] + ym[c], pz[:, :, c] * ysd[c] + ym[c]
        rows.append((name, _smape(y_o, p_o), _r2(y_o.ravel(), p_o.ravel()),
                     float(np.mean(np.abs(ys[:, :, c] - pz[:, :, c])))))
    metric = {WIDE_COLUMNS[m]: m for m in MODELLED_METRICS}
    out = pd.DataFrame({"namespace": ns, "query": [metric[r[0]] for r in rows],
                        "test_windows": len(xs), "smape": [r[1] for r in rows],
                        "r2": [r[2] for r in rows], "mae_scaled": [r[3] for r in rows]})
    summary = pd.DataFrame({"namespace": [ns], "query": ["ALL"], "test_windows": [len(xs)],
                            "smape": [out.smape.mean()], "r2": [out.r2.mean()],
                            "mae_scaled": [out.mae_scaled.mean()]})
    out = pd.concat([out, summary], ignore_index=True)
    scaler = {"x_mean": xm.tolist(), "x_scale": xsd.tolist(), "y_mean": ym.tolist(),
              "y_scale": ysd.tolist()}
    out["state"] = lstm.dumps(params, cfg, {"scaler": scaler})
    out["history"] = json.dumps(history)
    return out


NAMESPACE_OUT = ("namespace string, query string, test_windows long, smape double, r2 double, "
                 "mae_scaled double, state string, history string")


def _top_multivariate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    wide = grid.gap_fill_columns(_pivot(spark, data_dir).where(common.among_top(spark, data_dir)), WIDE)
    return multivariate_rows(wide)


def _forecast_namespace(pdf: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
    if len(pdf) == 0 or len(model) == 0:
        return _empty(NAMESPACE_FORECASTS)
    params, cfg, body = lstm.loads(model["state"].iloc[0])
    x_mean, x_scale, y_mean, y_scale = (np.asarray(body["scaler"][c]) for c in SCALER_COLS)
    cube = lambda column: np.stack([np.stack(v) for v in pdf[column]]).astype(float)
    first = lstm.predict(params, cfg, (cube("x") - x_mean) / x_scale)[:, :len(WIDE)] * y_scale + y_mean
    return pd.DataFrame({"namespace": pdf["namespace"].iloc[0], "query": np.tile(MODELLED_METRICS, len(pdf)),
                         "target_ts": np.repeat(pdf["origin_ts"].to_numpy(), len(WIDE)),
                         "actual": cube("y")[:, 0].ravel(), "predicted": first.ravel()})


NAMESPACE_FORECASTS = "namespace string, query string, target_ts timestamp_ntz, actual double, predicted double"


def forecast_namespace_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-step forecasts of all three metrics over the whole history of each
    top namespace, from its stored model, beside the actual values. Models are
    trained first where none are stored, and stay as they are otherwise."""
    store = common.store_path(spark, data_dir, "models")
    if not path_exists(spark, f"{store}/family=multivariate_lstm"):
        train_namespace_models(spark, data_dir)
    models = load_models(spark, store, "multivariate_lstm")
    # The time of a window is that of its first target.
    windows = grid.windows(_top_multivariate_rows(spark, data_dir), ["namespace"], "bucket", "inp", "tgt", origin_offset=INPUT_WIDTH)
    return (windows.groupBy("namespace").cogroup(models.groupBy("namespace"))
            .applyInPandas(_forecast_namespace, NAMESPACE_FORECASTS))


def train_namespace_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """One three-metric LSTM per top namespace on its wide gap-filled series,
    scored per metric and overall on test windows; models, scalers, scores
    and validation history are stored."""
    rows = _top_multivariate_rows(spark, data_dir).select("namespace", "bucket", "split", "inp", "tgt")
    fitted = common.write_table(rows.groupBy("namespace").applyInPandas(_train_namespace, NAMESPACE_OUT),
                                common.store_path(spark, data_dir, "namespace_models"))
    first = fitted.where(F.col("query") == "ALL")
    save_models(first.select(F.lit("multivariate_lstm").alias("family"), "namespace",
                             F.lit(None).cast("string").alias("query"),
                             F.lit(json.dumps({"units": list(MULTI_UNITS)})).alias("params"), "state"),
                common.store_path(spark, data_dir, "models"))
    common.write_table(_history_rows(first, ["namespace"]),
                       common.store_path(spark, data_dir, "namespace_history"))
    detail = fitted.where(F.col("query") != "ALL").select(
        F.lit("multivariate_lstm").alias("model"), *KEYS, F.col("smape").alias("mape"), "r2", F.col("mae_scaled").alias("mae"))
    common.write_table(scoring.scores_cube(detail), common.store_path(spark, data_dir, "namespace_score_file"))
    return fitted.select("namespace", "query", "test_windows", "smape", "r2", "mae_scaled")
