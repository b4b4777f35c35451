"""Scoring jobs over stored forecasts, score tables and training logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagecast.constants import MEMORY, SCORE_MODELS
from usagecast.functions.expressions import nan_to_null
from usagecast.operators import history, scoring
from usagecast.operators.grid import resample_mean
from usagecast.operators.scaling import to_standard_units
from usagecast.plans import common
from usagecast.sources.tables import one_per_key, read_table

RUN_SERIES = ["run_id", "namespace", "query"]

_PAIRS = """
WITH fp AS (SELECT DISTINCT ON (point_id) * FROM forecast_points),
pairs AS (SELECT fp.*, r.model, r.status FROM fp JOIN model_runs r USING (run_id)
          WHERE actual IS NOT NULL AND NOT isnan(actual)
            AND predicted IS NOT NULL AND NOT isnan(predicted))
"""

_R2 = ("CASE WHEN var_pop(actual) = 0 THEN CASE WHEN sum((actual - predicted) ^ 2) = 0 "
       "THEN 1.0 ELSE 0.0 END ELSE 1 - sum((actual - predicted) ^ 2) / "
       "sum((actual - a_mean) ^ 2) END")

_PAIRS_WITH_MEAN = _PAIRS + """
, pm AS (SELECT *, avg(actual) OVER (PARTITION BY run_id, namespace, query) AS a_mean
       FROM pairs WHERE split = 'test'),
ps AS (SELECT *, avg(actual) OVER (PARTITION BY run_id, namespace, query, step) AS s_mean
       FROM pairs WHERE split = 'test')
"""

SMAPE_SCORES_SQL = _PAIRS + """
SELECT run_id, namespace, query, count(*) AS n,
       100 * avg(abs(actual - predicted) / greatest((abs(actual) + abs(predicted)) / 2, 1e-6)) AS smape
FROM pairs WHERE split = 'test' GROUP BY ALL
"""

SELECT_BEST_MODELS_SQL = _PAIRS + """
, c AS (SELECT namespace, query, run_id, model, count(*) AS points,
               100 * avg(abs(actual - predicted) / greatest((abs(actual) + abs(predicted)) / 2, 1e-6)) AS smape
        FROM pairs WHERE split = 'test' AND step = 1 AND status = 'ok' GROUP BY ALL),
r AS (SELECT c.*, count(*) OVER (PARTITION BY namespace, query) AS candidates,
             row_number() OVER (PARTITION BY namespace, query
                                ORDER BY smape, started_at DESC, run_id DESC) AS place
      FROM c JOIN (SELECT run_id, started_at FROM model_runs) USING (run_id))
SELECT namespace, query, run_id, model, smape, points, candidates FROM r WHERE place = 1
"""

MAPE_SCORES_SQL = _PAIRS + """
SELECT run_id, namespace, query,
       avg(abs(actual - predicted) / greatest(abs(actual), 2.220446049250313e-16)) AS mape
FROM pairs WHERE split = 'test' AND model = 'gbt' GROUP BY ALL
"""

R2_SCORES_SQL = _PAIRS_WITH_MEAN + f"""
SELECT run_id, namespace, query, {_R2} AS r2
FROM pm WHERE split = 'test' AND model = 'gbt' GROUP BY ALL
"""

_R2_STEP = _R2.replace("a_mean", "s_mean")

R2_BY_HORIZON_SQL = _PAIRS_WITH_MEAN + f"""
, st AS (SELECT run_id, namespace, query, step, {_R2_STEP} AS r2
         FROM ps WHERE split = 'test' AND model <> 'gbt' GROUP BY ALL)
SELECT run_id, namespace, query, avg(r2) AS r2 FROM st GROUP BY ALL
"""

MAE_SCALED_SQL = _PAIRS + """
SELECT run_id, namespace, query, avg(abs(actual - predicted) / y_scale) AS mae_scaled
FROM pairs WHERE split = 'test' GROUP BY ALL
"""

SCORES_PER_COLUMN_SQL = _PAIRS_WITH_MEAN + f"""
, per AS (SELECT run_id, namespace, query,
            100 * avg(abs(actual - predicted) / greatest((abs(actual) + abs(predicted)) / 2, 1e-6)) AS smape,
            {_R2} AS r2, avg(abs(actual - predicted) / y_scale) AS mae_scaled
          FROM pm WHERE split = 'test' AND model = 'multivariate_lstm' GROUP BY ALL)
SELECT * FROM per
UNION ALL
SELECT run_id, namespace, 'ALL', avg(smape), avg(r2), avg(mae_scaled) FROM per GROUP BY run_id, namespace
"""

SCORES_PER_NAMESPACE_SQL = _PAIRS_WITH_MEAN + f"""
, st AS (SELECT run_id, namespace, query, step, {_R2_STEP} AS r2
         FROM ps WHERE split = 'test' AND model IN ('global_lstm', 'zero_shot') GROUP BY ALL),
h AS (SELECT run_id, namespace, query, avg(r2) AS r2 FROM st GROUP BY ALL),
o AS (SELECT run_id, namespace, query,
        100 * avg(abs(actual - predicted) / greatest((abs(actual) + abs(predicted)) / 2, 1e-6)) AS smape,
        avg(abs(actual - predicted) / y_scale) AS mae_scaled
      FROM pairs WHERE split = 'test' AND model IN ('global_lstm', 'zero_shot') GROUP BY ALL)
SELECT run_id, namespace, query, smape, r2, mae_scaled FROM o JOIN h USING (run_id, namespace, query)
"""

SCORE_FORECAST_RUNS_SQL = _PAIRS_WITH_MEAN + f"""
, st AS (SELECT run_id, namespace, query, step, {_R2_STEP} AS r2
         FROM ps WHERE split = 'test' AND status = 'ok' GROUP BY ALL),
h AS (SELECT run_id, namespace, query, avg(r2) AS r2h FROM st GROUP BY ALL),
o AS (SELECT run_id, model, namespace, query,
        100 * avg(abs(actual - predicted) / greatest((abs(actual) + abs(predicted)) / 2, 1e-6)) AS smape,
        {_R2} AS r2p,
        avg(abs(actual - predicted) / y_scale) AS mae_scaled,
        avg(abs(actual - predicted) / greatest(abs(actual), 2.220446049250313e-16)) AS mape_all
      FROM pm WHERE split = 'test' AND status = 'ok' GROUP BY ALL)
SELECT run_id, model, namespace, query, smape,
       CASE WHEN model = 'gbt' THEN r2p ELSE r2h END AS r2, mae_scaled,
       CASE WHEN model = 'gbt' THEN mape_all END AS mape
FROM o JOIN h USING (run_id, namespace, query)
"""

FEATURE_MSE_SQL = """
WITH fp AS (SELECT DISTINCT ON (point_id) * FROM forecast_points
            WHERE actual IS NOT NULL AND NOT isnan(actual)
              AND predicted IS NOT NULL AND NOT isnan(predicted))
SELECT run_id, query, count(*) AS n, avg(((actual - predicted) / y_scale) ^ 2) AS mse
FROM fp WHERE split = 'val' GROUP BY ALL
"""

SCALE_FORECASTS_SQL = """
SELECT DISTINCT ON (point_id) point_id,
  CASE WHEN isnan(actual) THEN NULL ELSE (actual - y_mean) / y_scale END AS actual_z,
  CASE WHEN isnan(predicted) THEN NULL ELSE (predicted - y_mean) / y_scale END AS predicted_z
FROM forecast_points
"""

FORECAST_VS_ACTUAL_SQL = """
WITH fp AS (SELECT DISTINCT ON (point_id) * FROM forecast_points WHERE step = 1),
c AS (SELECT DISTINCT ON (sample_id) namespace, query, sampled_at, result FROM usage_samples
      WHERE namespace IS NOT NULL AND sampled_at IS NOT NULL
        AND query IN ('NAMESPACE_MEMORY_USAGE', 'NAMESPACE_CPU_USAGE', 'NAMESPACE_DISK_PERCENT')
        AND result IS NOT NULL AND NOT isnan(result)),
r AS (SELECT namespace, query, time_bucket(INTERVAL 5 MINUTE, sampled_at) AS ts, avg(result) AS observed
      FROM c GROUP BY ALL)
SELECT point_id, run_id, fp.namespace, fp.query, split, origin_ts, target_ts,
       CASE WHEN isnan(predicted) THEN NULL ELSE predicted END AS predicted, r.observed
FROM fp LEFT JOIN r ON r.namespace = fp.namespace AND r.query = fp.query AND r.ts = fp.target_ts
"""

EXCLUDE_NAMESPACES_SQL = """
SELECT score_id, model, namespace, query, mape, r2, mae FROM model_scores
WHERE namespace IS NULL OR namespace NOT IN ('ALL', 'shared-ingress-prod', 'shared-logging-prod')
"""

_DETAIL = """
WITH d AS (SELECT DISTINCT model, namespace, query, mape, r2, mae FROM model_scores
           WHERE namespace <> 'ALL' AND query <> 'ALL'),
nd AS (SELECT model, namespace,
         CASE query WHEN 'memory_usage' THEN 'NAMESPACE_MEMORY_USAGE'
                    WHEN 'cpu_usage' THEN 'NAMESPACE_CPU_USAGE'
                    WHEN 'disk_percent' THEN 'NAMESPACE_DISK_PERCENT' ELSE query END AS query,
         mape, r2, mae FROM d)
"""

SCORES_BY_NAMESPACE_SQL = _DETAIL + """
SELECT model, namespace, avg(mape) AS mape, avg(r2) AS r2, avg(mae) AS mae
FROM nd WHERE query = 'NAMESPACE_MEMORY_USAGE' GROUP BY ALL
"""

SCORES_CUBE_SQL = _DETAIL + """
SELECT model, namespace, query, mape, r2, mae FROM d
UNION ALL SELECT model, 'ALL', query, avg(mape), avg(r2), avg(mae) FROM d GROUP BY model, query
UNION ALL SELECT model, namespace, 'ALL', avg(mape), avg(r2), avg(mae) FROM d GROUP BY model, namespace
UNION ALL SELECT model, 'ALL', 'ALL', avg(mape), avg(r2), avg(mae) FROM d GROUP BY model
"""

COMPARE_MODELS_SQL = _DETAIL + """
, s AS (SELECT namespace, avg(mape) AS m FROM d WHERE model = 'series_lstm' GROUP BY 1),
g AS (SELECT namespace, avg(mape) AS m FROM d WHERE model = 'global_lstm' GROUP BY 1)
SELECT coalesce(s.namespace, g.namespace) AS namespace, s.m AS mape_series, g.m AS mape_global,
       coalesce(g.m > s.m, false) AS global_worse
FROM s FULL OUTER JOIN g ON s.namespace = g.namespace
"""

NAMESPACE_UNION_SQL = """
SELECT namespace FROM model_scores WHERE model = 'series_lstm' AND namespace <> 'ALL'
UNION
SELECT namespace FROM model_scores WHERE model = 'global_lstm' AND namespace <> 'ALL'
"""

REPORT_MODEL_RESULTS_SQL = _DETAIL + """
SELECT model, query, count(DISTINCT namespace) AS n, avg(mape) AS mape, avg(r2) AS r2, avg(mae) AS mae
FROM nd GROUP BY model, query
UNION ALL
SELECT model, 'ALL', count(DISTINCT namespace), avg(mape), avg(r2), avg(mae) FROM nd GROUP BY model
"""

TRAINING_HISTORY_SQL = """
WITH l AS (SELECT DISTINCT ON (log_id) * FROM epoch_log),
e AS (SELECT DISTINCT run_id, epoch, val_loss, lr FROM l)
SELECT run_id, min(epoch) AS first_epoch, max(epoch) AS last_epoch, count(DISTINCT epoch) AS epochs,
       arg_min(epoch, (val_loss, epoch)) AS best_epoch, min(val_loss) AS best_val_loss,
       arg_max(lr, epoch) AS last_lr
FROM e GROUP BY run_id
"""

MERGED_EPOCH_HISTORY_SQL = """
WITH RECURSIVE ch(run_id, root_run_id, up) AS (
  SELECT run_id, run_id, resumed_from FROM model_runs
  UNION ALL
  SELECT ch.run_id, r.run_id, r.resumed_from FROM ch JOIN model_runs r ON ch.up = r.run_id),
roots AS (SELECT run_id, root_run_id FROM ch WHERE up IS NULL),
l AS (SELECT DISTINCT ON (log_id) * FROM epoch_log)
SELECT root_run_id, epoch, output,
       arg_max(attempt, attempt) AS attempt, arg_max(val_mse, attempt) AS val_mse,
       arg_max(val_loss, attempt) AS val_loss, arg_max(lr, attempt) AS lr
FROM l JOIN roots USING (run_id) GROUP BY ALL
"""

DWA_WEIGHTS_SQL = """
WITH l AS (SELECT DISTINCT ON (log_id) run_id, output, epoch, val_mse FROM epoch_log),
r AS (SELECT t.run_id, t.epoch, t.output, a.val_mse / (b.val_mse + 1e-8) AS r
      FROM l t JOIN l a ON a.run_id = t.run_id AND a.output = t.output AND a.epoch = t.epoch - 1
               JOIN l b ON b.run_id = t.run_id AND b.output = t.output AND b.epoch = t.epoch - 2)
SELECT run_id, epoch, output, exp(r / 2) / sum(exp(r / 2)) OVER (PARTITION BY run_id, epoch) AS weight
FROM r
"""


# ------------------------------------------------------------------ inputs

def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_points")


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_runs")


def _test_pairs(spark: SparkSession, data_dir: str, models=None, status=None) -> DataFrame:
    """Usable test pairs, optionally only of runs of ``models`` or ``status``.

    The run table has one row per training attempt, far smaller than the
    forecasts; it is joined as a semi join after the forecasts are filtered.
    """
    pairs = scoring.usable_pairs(_points(spark, data_dir).where(F.col("split") == "test"))
    if models is None and status is None:
        return pairs
    runs = _runs(spark, data_dir)
    if models is not None:
        runs = runs.where(F.col("model").isin(list(models)))
    if status is not None:
        runs = runs.where(F.col("status") == status)
    return pairs.join(runs.select("run_id", "model"), "run_id")


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return one_per_key(read_table(spark, data_dir, "epoch_log"), "log_id")


# ------------------------------------------------------------------ jobs

def smape_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symmetric percentage error of each run's test forecasts per series."""
    return _test_pairs(spark, data_dir).groupBy(*RUN_SERIES).agg(
        F.count(F.lit(1)).alias("n"), scoring.smape_agg().alias("smape"))


def mape_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain MAPE (a fraction) of the boosted-tree runs' test forecasts."""
    return _test_pairs(spark, data_dir, models=["gbt"]).groupBy(*RUN_SERIES).agg(
        scoring.mape_agg().alias("mape"))


def r2_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """R² of the boosted-tree runs' single-step test forecasts."""
    return _test_pairs(spark, data_dir, models=["gbt"]).groupBy(*RUN_SERIES).agg(
        scoring.r2_agg().alias("r2"))


def r2_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """R² per forecast step averaged over steps, for the network runs."""
    nets = _runs(spark, data_dir).where("model <> 'gbt'").select("run_id")
    return scoring.r2_by_horizon(_test_pairs(spark, data_dir).join(nets, "run_id", "left_semi"), RUN_SERIES)


def mae_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute error in standardised units of each series' target scaler."""
    return _test_pairs(spark, data_dir).groupBy(*RUN_SERIES).agg(
        scoring.mae_scaled_agg().alias("mae_scaled"))


def scores_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multivariate runs scored per metric with steps pooled, plus the mean."""
    pairs = _test_pairs(spark, data_dir, models=["multivariate_lstm"])
    return scoring.scores_per_column(pairs).select(
        "run_id", "namespace", "query", "smape", "r2", "mae_scaled")


def scores_per_namespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global and zero-shot runs scored per namespace."""
    pairs = _test_pairs(spark, data_dir, models=["global_lstm", "zero_shot"])
    pooled = pairs.groupBy(*RUN_SERIES).agg(scoring.smape_agg().alias("smape"),
                                            scoring.mae_scaled_agg().alias("mae_scaled"))
    return (pooled.join(scoring.r2_by_horizon(pairs, RUN_SERIES), RUN_SERIES)
            .select(*RUN_SERIES, "smape", "r2", "mae_scaled"))


def score_forecast_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every successful attempt scored with its model family's measures; the
    rows are also written as one score file per model."""
    pairs = _test_pairs(spark, data_dir, status="ok")
    keys = ["run_id", "model", "namespace", "query"]
    per_step = pairs.groupBy(*keys, "step").agg(scoring.r2_agg().alias("_r2s"))
    horizon = per_step.groupBy(*keys).agg(F.avg("_r2s").alias("_r2h"))
    pooled = pairs.groupBy(*keys).agg(
        scoring.smape_agg().alias("smape"), scoring.r2_agg().alias("_r2p"),
        scoring.mae_scaled_agg().alias("mae_scaled"), scoring.mape_agg().alias("_mape"))
    gbt = F.col("model") == "gbt"
    out = pooled.join(horizon, keys).select(
        *keys, "smape", F.when(gbt, F.col("_r2p")).otherwise(F.col("_r2h")).alias("r2"),
        "mae_scaled", F.when(gbt, F.col("_mape")).alias("mape"))
    stored = common.write_table(out, common.store_path(spark, data_dir, "run_scores"), ["model"])
    return stored.select("run_id", "model", "namespace", "query", "smape", "r2", "mae_scaled",
                         "mape")


def select_best_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The successful run with the lowest first-step test error per series.

    The first step is the one that every model family forecasts. Of equally
    good runs the latest started wins, then the highest run id.
    """
    first = scoring.usable_pairs(_points(spark, data_dir).where("split = 'test' AND step = 1"))
    runs = _runs(spark, data_dir).where("status = 'ok'").select("run_id", "model", "started_at")
    scored = first.groupBy(*RUN_SERIES).agg(F.count(F.lit(1)).alias("points"), scoring.smape_agg().alias("smape"))
    return scoring.best_runs(scored.join(runs, "run_id")).select(
        "namespace", "query", "run_id", "model", "smape", "points", "candidates")


def feature_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation MSE per run and output metric in standardised units."""
    pairs = scoring.usable_pairs(_points(spark, data_dir).where(F.col("split") == "val"))
    err = F.try_divide(F.col("actual") - F.col("predicted"), F.col("y_scale"))
    return pairs.groupBy("run_id", "query").agg(F.count(F.lit(1)).alias("n"),
                                                F.avg(F.pow(err, 2)).alias("mse"))


def scale_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored forecasts and actuals in standardised units of their scaler."""
    pts = one_per_key(_points(spark, data_dir), "point_id")
    return pts.select("point_id",
                      to_standard_units(F.col("actual"), F.col("y_mean"), F.col("y_scale")).alias("actual_z"),
                      to_standard_units(F.col("predicted"), F.col("y_mean"), F.col("y_scale")).alias("predicted_z"))


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-step forecasts beside the observed 5-minute mean at their target time.

    The observed grid is aggregated before the join, so the join sees one
    row per series and bucket; both sides shuffle on (namespace, query, ts).
    """
    pts = one_per_key(_points(spark, data_dir).where(F.col("step") == 1), "point_id")
    observed = resample_mean(common.clean(spark, data_dir)).select(
        "namespace", "query", F.col("ts").alias("target_ts"), F.col("value").alias("observed"))
    return (pts.join(observed, ["namespace", "query", "target_ts"], "left")
            .select("point_id", "run_id", "namespace", "query", "split", "origin_ts", "target_ts",
                    nan_to_null("predicted").alias("predicted"), "observed"))


EXCLUDED = ("shared-ingress-prod", "shared-logging-prod")


def exclude_namespaces(spark: SparkSession, data_dir: str, excluded=EXCLUDED) -> DataFrame:
    """Score rows without summary rows and without the excluded namespaces."""
    drop = F.coalesce(F.col("namespace").isin("ALL", *excluded), F.lit(False))
    return _scores(spark, data_dir).where(~drop).select(
        "score_id", "model", "namespace", "query", "mape", "r2", "mae")


def scores_by_namespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean memory scores per model and namespace."""
    return scoring.scores_by_namespace(scoring.detail_scores(_scores(spark, data_dir), True), MEMORY)


def scores_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each score file's detail rows with fresh summary rows, stored per model."""
    cube = scoring.scores_cube(scoring.detail_scores(_scores(spark, data_dir)))
    return common.write_table(cube, common.store_path(spark, data_dir, "score_files"), ["model"]
                              ).select("model", "namespace", "query", "mape", "r2", "mae")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series against global model mape per namespace."""
    return scoring.compare_models(scoring.detail_scores(_scores(spark, data_dir)))


def namespace_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct namespaces scored by the per-series or the global model."""
    s = _scores(spark, data_dir)
    pick = lambda m: s.where((F.col("model") == m) & scoring.not_all("namespace")).select("namespace")
    return pick("series_lstm").union(pick("global_lstm")).distinct()


def report_model_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The results report: score files rewritten with fresh summary rows, the
    model comparison stored beside them, and the per-metric leaderboard."""
    scores = _scores(spark, data_dir)
    common.write_table(scoring.scores_cube(scoring.detail_scores(scores)),
                       common.store_path(spark, data_dir, "score_files"), ["model"])
    common.write_table(scoring.compare_models(scoring.detail_scores(scores)),
                       common.store_path(spark, data_dir, "model_comparison"))
    return scoring.model_leaderboard(scoring.detail_scores(scores, normalise=True)).select(
        "model", "query", "n", "mape", "r2", "mae")


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epoch span, best epoch and last learning rate per training attempt."""
    return history.training_history(_log(spark, data_dir))


def merged_epoch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation history per run across restarts; resumed attempts win."""
    runs = _runs(spark, data_dir)
    depth = runs.agg(F.max("attempt")).first()[0] or 1
    roots = history.chain_roots(runs, int(depth))
    return history.merged_history(_log(spark, data_dir), roots)


def dwa_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dynamic loss weights per run, epoch and output."""
    return history.dwa_weights(_log(spark, data_dir))
