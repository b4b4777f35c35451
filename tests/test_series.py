import pytest

from tests.conftest import data_dir
from tests.oracle import assert_same
from usagecast.plans import series as S

CASES = [
    (S.resample_mean, S.RESAMPLE_MEAN_SQL),
    (S.gap_fill_linear, S.GAP_FILL_LINEAR_SQL),
    (S.lag_one, S.LAG_ONE_SQL),
    (S.chrono_split, S.CHRONO_SPLIT_SQL),
    (S.standard_scale, S.STANDARD_SCALE_SQL),
    (S.sliding_windows, S.SLIDING_WINDOWS_SQL),
    (S.last_value_baseline, S.LAST_VALUE_BASELINE_SQL),
    (S.series_readiness, S.SERIES_READINESS_SQL),
    (S.pivot_metrics, S.PIVOT_METRICS_SQL),
    (S.gap_fill_multivariate, S.GAP_FILL_MULTIVARIATE_SQL),
    (S.split_windows_multivariate, S.SPLIT_WINDOWS_MULTIVARIATE_SQL),
    (S.lag_set, S.LAG_SET_SQL),
    (S.holdout_split, S.HOLDOUT_SPLIT_SQL),
    (S.calendar_features, S.CALENDAR_FEATURES_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, folder):
    assert_same(job(spark, data_dir(folder)), sql, data_dir(folder))
