import pytest

from tests.conftest import data_dir
from tests.oracle import assert_same
from usagecast.plans import scores as S

CASES = [
    (S.smape_scores, S.SMAPE_SCORES_SQL),
    (S.select_best_models, S.SELECT_BEST_MODELS_SQL),
    (S.mape_scores, S.MAPE_SCORES_SQL),
    (S.r2_scores, S.R2_SCORES_SQL),
    (S.r2_by_horizon, S.R2_BY_HORIZON_SQL),
    (S.mae_scaled, S.MAE_SCALED_SQL),
    (S.scores_per_column, S.SCORES_PER_COLUMN_SQL),
    (S.scores_per_namespace, S.SCORES_PER_NAMESPACE_SQL),
    (S.score_forecast_runs, S.SCORE_FORECAST_RUNS_SQL),
    (S.feature_mse, S.FEATURE_MSE_SQL),
    (S.scale_forecasts, S.SCALE_FORECASTS_SQL),
    (S.forecast_vs_actual, S.FORECAST_VS_ACTUAL_SQL),
    (S.exclude_namespaces, S.EXCLUDE_NAMESPACES_SQL),
    (S.scores_by_namespace, S.SCORES_BY_NAMESPACE_SQL),
    (S.scores_cube, S.SCORES_CUBE_SQL),
    (S.compare_models, S.COMPARE_MODELS_SQL),
    (S.namespace_union, S.NAMESPACE_UNION_SQL),
    (S.report_model_results, S.REPORT_MODEL_RESULTS_SQL),
    (S.training_history, S.TRAINING_HISTORY_SQL),
    (S.merged_epoch_history, S.MERGED_EPOCH_HISTORY_SQL),
    (S.dwa_weights, S.DWA_WEIGHTS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, folder):
    assert_same(job(spark, data_dir(folder)), sql, data_dir(folder))
