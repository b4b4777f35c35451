import pytest

from tests.conftest import data_dir
from tests.oracle import assert_same
from usagecast.plans import profiling as P

CASES = [
    (P.overview_stats, P.OVERVIEW_STATS_SQL),
    (P.overview_sorted, P.OVERVIEW_SORTED_SQL),
    (P.audit_usage_samples, P.AUDIT_USAGE_SAMPLES_SQL),
    (P.namespace_volume, P.NAMESPACE_VOLUME_SQL),
    (P.top_by_volume, P.TOP_BY_VOLUME_SQL),
    (P.top_by_volume_report, P.TOP_BY_VOLUME_REPORT_SQL),
    (P.holdout_namespaces, P.HOLDOUT_NAMESPACES_SQL),
    (P.top_by_mean, P.TOP_BY_MEAN_SQL),
    (P.top_by_stddev, P.TOP_BY_STDDEV_SQL),
    (P.daily_sample_counts, P.DAILY_SAMPLE_COUNTS_SQL),
    (P.daily_sample_mean, P.DAILY_SAMPLE_MEAN_SQL),
    (P.season_period, P.SEASON_PERIOD_SQL),
    (P.calendar_filter, P.CALENDAR_FILTER_SQL),
    (P.series_select, P.SERIES_SELECT_SQL),
    (P.top_namespace_rows, P.TOP_NAMESPACE_ROWS_SQL),
    (P.profile_overview, P.PROFILE_OVERVIEW_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, folder):
    assert_same(job(spark, data_dir(folder)), sql, data_dir(folder))
