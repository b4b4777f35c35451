"""Global forecasters: one LSTM per metric over all top namespaces.

The pooled training and validation samples of every metric are dealt to
shards of a bounded size by a fixed hash and stored once, each as two packed
number arrays. Each round, every shard trains a few epochs from the common
weights and the weights are averaged by sample count (McMahan et al., 2017), so no task holds more
than its shard and only one set of weights per metric reaches the driver.
Weights are added in the order of the shards: the same seed gives the same
models.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagecast.constants import ALL, HORIZON, INPUT_WIDTH, MODELLED_METRICS, UNKNOWN_LABEL
from usagecast.learners import lstm
from usagecast.operators import grid, pooling, scoring
from usagecast.plans import common, pooled
from usagecast.sources.model_store import load_models, save_models
from usagecast.sources.sinks import path_exists

FAMILY = "global_lstm"
SHARD_SAMPLES = 10_000
#: Epochs that each shard trains before weights are averaged.
LOCAL_EPOCHS = 2
#: Weights that are added up together.
PART = 1 << 14
#: Shards whose weights one task adds up before the sums are added in turn.
SHARDS_ADDED = 64
SUMS = "query string, part int, shard int, samples long, totals array<double>"
#: Windows forecast at once.
FORECAST_WINDOWS = 1024
FORECASTS = "query string, namespace string, step int, actual double, predicted double, y_scale double"


def scaled_pool(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    """The interleaved, labelled and scaled samples of every metric."""
    pool = pooled.interleaved_pools(spark, data_dir, seed)
    stats = common.write_table(pooling.position_stats(pool.where("split = 'train'"), ["query"]),
                               common.store_path(spark, data_dir, "global_scalers"))
    return pooling.apply_positional_scale(pool, F.broadcast(stats), ["query"])  # one row per metric


def stored_shards(samples: DataFrame, path: str) -> DataFrame:
    """Packed samples: ``query, shard, train, val``, a row and a file per shard.

    The arrays hold 32-bit numbers, a line per sample: inputs, targets and
    namespace id.
    """
    used = samples.where("split <> 'test'")
    sizes = used.groupBy("query").agg(F.ceil(F.count("*") / SHARD_SAMPLES).alias("shards"))
    line = F.concat("x_z", "y_z", F.array(F.col("namespace_id").cast("double"))).cast("array<float>")
    dealt = used.join(F.broadcast(sizes), "query").select(
        "query", F.pmod(F.xxhash64("namespace", "origin_ts"), "shards").cast("int").alias("shard"), "split", "pos", line.alias("line"))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("pos")
        packed = {split: table.filter(pc.field("split") == split).column("line").combine_chunks().flatten().to_numpy().tobytes()
                  for split in ("train", "val")}
        return table.slice(0, 1).select(["query", "shard"]).append_column("train", [[packed["train"]]]).append_column("val", [[packed["val"]]])

    shards = dealt.groupBy("query", "shard").applyInArrow(pack, "query string, shard int, train binary, val binary")
    shards.write.mode("overwrite").option("maxRecordsPerFile", 1).parquet(path)
    return samples.sparkSession.read.parquet(path)


def _unpacked(data: bytes):
    lines = np.frombuffer(data, np.float32).reshape(-1, INPUT_WIDTH + HORIZON + 1)
    return lines[:, :INPUT_WIDTH, None], lines[:, INPUT_WIDTH:-1], lines[:, -1].astype(int)


def _arrays(pdf: pd.DataFrame):
    stack = lambda c, width: np.stack(pdf[c].to_numpy()).astype(float) if len(pdf) else np.zeros((0, width))
    return stack("x_z", 12)[:, :, None], stack("y_z", HORIZON), pdf["namespace_id"].to_numpy()


def _flat(params: dict) -> np.ndarray:
    return np.concatenate([params[k].ravel() for k in sorted(params)])


def _shaped(values: np.ndarray, like: dict) -> dict:
    ends = np.cumsum([like[k].size for k in sorted(like)])[:-1]
    return {k: v.reshape(like[k].shape) for k, v in zip(sorted(like), np.split(values, ends))}


def _round(shards: DataFrame, models: dict, number: int) -> dict:
    """``LOCAL_EPOCHS`` epochs in every shard: per metric the averaged weights and the
    validation loss of the weights that the round began with."""
    shared = shards.sparkSession.sparkContext.broadcast(models)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                cfg, params, lr = shared.value[row["query"]]
                (x, y, ids), (xv, yv, idv) = _unpacked(row["train"]), _unpacked(row["val"])
                error = float(np.sum((lstm.predict(params, cfg, xv, idv) - yv) ** 2, dtype=float))
                params = dict(params)
                rng = np.random.default_rng(zlib.crc32(f"{cfg.seed}|{row['query']}|{row['shard']}|{number}".encode()))
                adam = lstm.Adam(params, lr)
                for _ in range(LOCAL_EPOCHS):
                    lstm.run_epoch(params, cfg, adam, x, y, ids, rng)
                totals = _flat(params).astype(float) * len(x)
                parts = [[error], *np.split(totals, range(PART, len(totals), PART))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["query"]] * len(parts)), pa.array(range(len(parts)), pa.int32()),
                     pa.array([row["shard"]] * len(parts), pa.int32()), pa.array([yv.size, *[len(x)] * (len(parts) - 1)]),
                     pa.array(parts, pa.list_(pa.float64()))], names=["query", "part", "shard", "samples", "totals"])

    def add_up(table: pa.Table) -> pa.Table:
        table = table.sort_by("shard")
        total = sum(np.array(v.values) for v in table.column("totals"))
        samples = sum(table.column("samples").to_pylist())
        return table.slice(0, 1).select(["query", "part", "shard"]).append_column(
            "samples", pa.array([samples])).append_column("totals", pa.array([total]))

    found = (shards.where(F.col("query").isin(list(models))).mapInArrow(train, SUMS)
             .groupBy("query", "part", F.floor(F.col("shard") / SHARDS_ADDED)).applyInArrow(add_up, SUMS)
             .groupBy("query", "part").applyInArrow(add_up, SUMS))
    means: dict[str, dict] = {}
    for row in found.collect():  # the weights of at most three networks
        means.setdefault(row["query"], {})[row["part"]] = np.array(row["totals"]) / (row["samples"] or np.nan)
    return {q: (lstm.single_precision(_shaped(np.concatenate([parts[k] for k in range(1, len(parts))]), models[q][1])), float(parts[0][0]))
            for q, parts in means.items()}


def fit_global(shards: DataFrame, vocabulary_size: int, units: tuple, epochs: int, seed: int):
    """Best weights and history per metric. A metric stops after ``epochs``
    epochs or ten without a lower validation loss; five halve its rate."""
    best, history, models = {}, [], {}
    bytes_each = 4 * (INPUT_WIDTH + HORIZON + 1)
    largest = shards.groupBy("query").agg((F.max(F.length("train")) / bytes_each).cast("int").alias("samples"))
    for row in largest.where("samples > 0").collect():  # one row per metric
        batch = lstm.batch_size(row["samples"])
        cfg = lstm.Config(n_features=1, n_outputs=HORIZON, units=units, embed_vocab=vocabulary_size,
                          epochs=epochs, batch=batch, seed=seed)
        models[row["query"]] = (cfg, lstm.single_precision(lstm.init_params(cfg)), cfg.lr)
        best[row["query"]] = (np.inf, 0, models[row["query"]][1], cfg)
    # The last round only measures the weights before it.
    for number in range(0, epochs + LOCAL_EPOCHS, LOCAL_EPOCHS):
        for query, (averaged, loss) in _round(shards, models, number).items():
            cfg, params, lr = models[query]
            history.append((query, number, loss, lr))
            # Without validation samples the loss is no number and the latest weights count.
            if number and not loss >= best[query][0]:
                best[query] = (loss, number, params, cfg)
            waited = number - best[query][1]
            if waited >= cfg.lr_patience and waited % cfg.lr_patience < LOCAL_EPOCHS:
                lr = max(lr / 2, cfg.min_lr)
            models[query] = (cfg, averaged, lr)
            if waited >= cfg.patience:
                del models[query]
        if not models:
            break
    return {q: (params, cfg) for q, (_, _, params, cfg) in best.items()}, history


def _forecasts(samples: DataFrame, models: DataFrame) -> DataFrame:
    """Forecasts of scaled samples in original units, one row per step."""
    stored = {r["query"]: r["state"] for r in models.collect()}  # one model per metric

    def forecast(batches):
        loaded = {q: lstm.loads(state) for q, state in stored.items()}
        for pdf in batches:
            for query, part in pdf.groupby("query"):
                params, cfg, _ = loaded[query]
                x, _, ids = _arrays(part)
                mean, scale, actual = (np.stack(part[c].to_numpy()) for c in ("y_mean", "y_scale", "y"))
                predicted = lstm.predict(params, cfg, x, ids, FORECAST_WINDOWS) * scale + mean
                yield pd.DataFrame({"query": query, "namespace": np.repeat(part["namespace"].to_numpy(), HORIZON),
                                    "step": np.tile(np.arange(1, HORIZON + 1), len(part)), "actual": actual.ravel(),
                                    "predicted": predicted.ravel(), "y_scale": scale.ravel()})

    return (samples.where(F.col("query").isin(list(stored)))
            .select("query", "namespace", "namespace_id", "x_z", "y_z", "y", "y_mean", "y_scale")
            .mapInPandas(forecast, FORECASTS))


def _scores(forecasts: DataFrame, count: str) -> DataFrame:
    keys = ["query", "namespace"]
    totals = forecasts.groupBy(*keys).agg(F.count_if(F.col("step") == 1).alias(count), scoring.smape_agg().alias("smape"),
                                          scoring.mae_scaled_agg().alias("mae_scaled"))
    return totals.join(scoring.r2_by_horizon(forecasts, keys), keys).select(*keys, count, "smape", "r2", "mae_scaled")


def _write_score_file(scores: DataFrame, model: str, mae, path: str) -> None:
    detail = scores.select(F.lit(model).alias("model"), "namespace", "query", F.col("smape").alias("mape"), "r2", mae.alias("mae"))
    common.write_table(scoring.scores_cube(detail), path)


def train_global_models(spark: SparkSession, data_dir: str, units: tuple = (16, 8), epochs: int = 50,
                        seed: int = pooled.DEFAULT_SEED) -> DataFrame:
    """Fit and store one model per metric, and score it per namespace on its
    pooled test samples. Scores, scalers, vocabulary and history are stored too."""
    samples = scaled_pool(spark, data_dir, seed)
    shards = stored_shards(samples, common.store_path(spark, data_dir, "global_shards"))
    labels = {r["label"]: r["id"] for r in pooled.vocabulary(spark, data_dir).collect()}  # 21 labels
    fitted, history = fit_global(shards, len(labels), units, epochs, seed)
    scaler_columns = ["x_mean", "x_scale", "y_mean", "y_scale"]
    scalers = {r["query"]: {c: r[c] for c in scaler_columns}
               for r in spark.read.parquet(common.store_path(spark, data_dir, "global_scalers")).collect()}
    rows = [(FAMILY, None, query, json.dumps({"units": list(units), "seed": seed}),
             lstm.dumps(params, cfg, {"scaler": scalers[query], "vocabulary": labels}))
            for query, (params, cfg) in fitted.items()]
    store = common.store_path(spark, data_dir, "models")
    save_models(spark.createDataFrame(rows, "family string, namespace string, query string, params string, state string"), store)
    common.write_table(spark.createDataFrame(history, "query string, epoch int, val_loss double, lr double"),
                       common.store_path(spark, data_dir, "global_history"))
    scores = common.write_table(_scores(_forecasts(samples.where("split = 'test'"), load_models(spark, store, FAMILY)), "test_windows"),
                                common.store_path(spark, data_dir, "global_scores"))
    _write_score_file(scores, FAMILY, F.col("mae_scaled"), common.store_path(spark, data_dir, "global_score_file"))
    return scores


def with_summaries(detail: DataFrame) -> DataFrame:
    """Scores per series, per metric, per namespace and overall.

    Summary rows name what they cover ``ALL`` and hold plain means and the sum of the windows.
    """
    means = detail.groupingSets([["query"], ["namespace"], []], "query", "namespace").agg(
        F.sum("windows").alias("windows"), F.avg("smape").alias("smape"), F.avg("r2").alias("r2"))
    return detail.unionByName(means.fillna(ALL, ["query", "namespace"]))


def score_unseen_namespaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stored global models on the five namespaces left out of
    training, each read as the unknown label and scaled by its own samples,
    with summary rows. A namespace named like those gets no rows. Models are
    trained first where none are stored."""
    store = common.store_path(spark, data_dir, "models")
    if not path_exists(spark, f"{store}/family={FAMILY}"):
        train_global_models(spark, data_dir)
    rows = common.clean(spark, data_dir, extra=common.among_top(spark, data_dir, 21, 25))
    windows = grid.sliding_windows(grid.gap_fill_linear(grid.resample_mean(rows)))
    models = load_models(spark, store, FAMILY)
    unknown = models.select("query", F.get_json_object("state", f"$.vocabulary['{UNKNOWN_LABEL}']").cast("int").alias("namespace_id"))
    keys = ["query", "namespace"]
    scaled = pooling.apply_positional_scale(windows, pooling.position_stats(windows, keys), keys).join(unknown, "query")
    scores = common.write_table(_scores(_forecasts(scaled, models), "windows").drop("mae_scaled").where(scoring.not_all("namespace")),
                                common.store_path(spark, data_dir, "unseen_scores"))
    _write_score_file(scores, "zero_shot", F.lit(None).cast("double"), common.store_path(spark, data_dir, "unseen_score_file"))
    return with_summaries(scores)
