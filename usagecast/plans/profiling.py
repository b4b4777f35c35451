"""Profiling jobs: the overview table, volumes, rankings, daily density and
the seasonal period, plus the clean-row extracts every trainer reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagecast.constants import MEMORY, MODELLED_METRICS
from usagecast.operators import profile
from usagecast.operators.sequence import sequence_rows
from usagecast.plans import common
from usagecast.sources.tables import one_per_sample, usage_samples

CLEAN_ROWS_SQL = """
SELECT DISTINCT ON (sample_id) sample_id, namespace, query, sampled_at, result
FROM usage_samples
WHERE namespace IS NOT NULL AND sampled_at IS NOT NULL
  AND query IN ('NAMESPACE_MEMORY_USAGE', 'NAMESPACE_CPU_USAGE', 'NAMESPACE_DISK_PERCENT')
  AND result IS NOT NULL AND NOT isnan(result)
"""

OVERVIEW_STATS_SQL = """
WITH s AS (
  SELECT DISTINCT ON (sample_id) query, namespace,
         CASE WHEN isnan(result) THEN NULL ELSE result END AS result
  FROM usage_samples)
SELECT query, namespace, max(result) AS max_result, min(result) AS min_result,
       avg(result) AS avg_result, stddev_samp(result) AS stddev_result,
       count(*) AS count_result
FROM s GROUP BY query, namespace
"""

OVERVIEW_SORTED_SQL = f"""
WITH o AS ({OVERVIEW_STATS_SQL})
SELECT row_number() OVER (ORDER BY namespace NULLS LAST, query NULLS LAST) AS seq, o.* FROM o
"""

NAMESPACE_VOLUME_SQL = """
SELECT namespace, count(DISTINCT sample_id) AS total_count
FROM usage_samples WHERE namespace IS NOT NULL GROUP BY namespace
"""

AUDIT_USAGE_SAMPLES_SQL = """
WITH modelled AS (SELECT unnest(['NAMESPACE_MEMORY_USAGE', 'NAMESPACE_CPU_USAGE', 'NAMESPACE_DISK_PERCENT']) AS metric),
s AS (SELECT DISTINCT ON (sample_id) namespace, query, sampled_at, result FROM usage_samples)
SELECT namespace,
       CASE WHEN namespace IS NULL THEN 'no_namespace'
            WHEN query IS NULL THEN 'no_query'
            WHEN query IN (FROM modelled) THEN
              CASE WHEN sampled_at IS NULL THEN 'no_time'
                   WHEN result IS NULL OR isnan(result) THEN 'no_result' ELSE 'usable' END
            WHEN translate(trim(query, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
                 IN (FROM modelled) THEN 'misspelt_query'
            ELSE 'other_query' END AS outcome,
       count(*) AS samples
FROM s GROUP BY ALL
"""

_RANKED_VOLUME = """
WITH v AS (SELECT namespace, count(DISTINCT sample_id) AS total_count
           FROM usage_samples WHERE namespace IS NOT NULL GROUP BY namespace),
r AS (SELECT CAST(row_number() OVER (ORDER BY total_count DESC, namespace) AS INTEGER) AS rank,
             namespace, total_count FROM v)
SELECT rank, namespace, total_count FROM r
"""

TOP_BY_VOLUME_SQL = _RANKED_VOLUME + " WHERE rank <= 20"
TOP_BY_VOLUME_REPORT_SQL = _RANKED_VOLUME + " WHERE rank <= 50"
HOLDOUT_NAMESPACES_SQL = _RANKED_VOLUME + " WHERE rank BETWEEN 21 AND 25"

_MEMORY_OVERVIEW = """
WITH s AS (
  SELECT DISTINCT ON (sample_id) namespace,
         CASE WHEN isnan(result) THEN NULL ELSE result END AS result
  FROM usage_samples WHERE query = 'NAMESPACE_MEMORY_USAGE' AND namespace IS NOT NULL),
o AS (SELECT namespace, avg(result) AS avg_result, stddev_samp(result) AS stddev_result
      FROM s GROUP BY namespace)
"""

TOP_BY_MEAN_SQL = _MEMORY_OVERVIEW + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY avg_result DESC NULLS FIRST, namespace) AS INTEGER) AS rank,
         namespace, avg_result FROM o) WHERE rank <= 50
"""

TOP_BY_STDDEV_SQL = _MEMORY_OVERVIEW + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY stddev_result DESC, namespace) AS INTEGER) AS rank,
         namespace, stddev_result FROM o WHERE stddev_result IS NOT NULL) WHERE rank <= 50
"""

_NOVEMBER_MEMORY = """
WITH s AS (
  SELECT DISTINCT ON (sample_id) namespace, sampled_at FROM usage_samples
  WHERE query = 'NAMESPACE_MEMORY_USAGE' AND namespace IS NOT NULL
    AND month(sampled_at) = 11)
"""

DAILY_SAMPLE_COUNTS_SQL = _NOVEMBER_MEMORY + """
SELECT namespace, CAST(day(sampled_at) AS INTEGER) AS day, count(*) AS total
FROM s GROUP BY ALL
"""

DAILY_SAMPLE_MEAN_SQL = _NOVEMBER_MEMORY + """
, d AS (SELECT namespace, day(sampled_at) AS day, count(*) AS total FROM s GROUP BY ALL)
SELECT namespace, count(*) AS days, avg(total) AS mean_total FROM d GROUP BY namespace
"""

SEASON_PERIOD_SQL = _NOVEMBER_MEMORY + """
SELECT namespace, count(*) FILTER (WHERE day(sampled_at) = 16) AS period
FROM s GROUP BY namespace
"""

CALENDAR_FILTER_SQL = f"""
SELECT * FROM ({CLEAN_ROWS_SQL}) WHERE month(sampled_at) = 11
"""

SERIES_SELECT_SQL = f"""
SELECT row_number() OVER (ORDER BY sampled_at, sample_id) AS seq, sample_id, namespace,
       sampled_at AS ts, result AS value
FROM ({CLEAN_ROWS_SQL})
WHERE namespace = 'core-platform-prod' AND query = 'NAMESPACE_MEMORY_USAGE'
"""

TOP_NAMESPACE_ROWS_SQL = f"""
WITH t AS ({TOP_BY_VOLUME_SQL})
SELECT c.* FROM ({CLEAN_ROWS_SQL}) c WHERE c.namespace IN (SELECT namespace FROM t)
"""

PROFILE_OVERVIEW_SQL = """
WITH u AS (SELECT DISTINCT ON (sample_id) * FROM usage_samples),
v AS (SELECT namespace, count(*) AS total_count FROM u WHERE namespace IS NOT NULL GROUP BY 1),
m AS (SELECT namespace,
             avg(CASE WHEN isnan(result) THEN NULL ELSE result END) AS memory_mean,
             stddev_samp(CASE WHEN isnan(result) THEN NULL ELSE result END) AS memory_stddev
      FROM u WHERE query = 'NAMESPACE_MEMORY_USAGE' GROUP BY 1),
n AS (SELECT namespace, day(sampled_at) AS day, count(*) AS total FROM u
      WHERE query = 'NAMESPACE_MEMORY_USAGE' AND month(sampled_at) = 11 GROUP BY ALL),
d AS (SELECT namespace, count(*) AS days, avg(total) AS mean_total,
             sum(CASE WHEN day = 16 THEN total ELSE 0 END) AS period FROM n GROUP BY 1)
SELECT v.namespace, v.total_count, m.memory_mean, m.memory_stddev,
       coalesce(d.days, 0) AS november_days, d.mean_total AS mean_daily_samples,
       CAST(d.period AS BIGINT) AS period
FROM v LEFT JOIN m USING (namespace) LEFT JOIN d USING (namespace)
"""


def overview_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series statistics of ``result``, stored as the overview table."""
    return common.overview(spark, data_dir)


def overview_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored overview numbered by namespace, then metric, nulls last.

    Rows are numbered inside each namespace and shifted by the rows of the
    namespaces before it, so only one row per namespace is ordered globally.
    """
    stored = overview_stats(spark, data_dir)
    before = stored.groupBy("namespace").agg(F.count("*").alias("n")).select(
        F.col("namespace").alias("of"),
        (F.sum("n").over(Window.orderBy(F.asc_nulls_last("namespace"))) - F.col("n")).alias("before"))
    place = F.row_number().over(Window.partitionBy("namespace").orderBy(F.asc_nulls_last("query")))
    return (stored.withColumn("place", place).join(before, F.col("namespace").eqNullSafe(F.col("of")))
            .select((F.col("before") + F.col("place")).alias("seq"), *stored.columns))


def namespace_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples per named namespace over every metric."""
    return common.volume(spark, data_dir)


def audit_usage_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every sample: usable by the models, or the first reason
    why not, counted per namespace (unnamed samples included)."""
    usage = usage_samples(spark, data_dir).select("sample_id", "namespace", "query", "sampled_at", "result")
    return profile.sample_outcomes(one_per_sample(usage), MODELLED_METRICS)


def top_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 busiest namespaces, the set the training jobs model."""
    return common.top_namespaces(spark, data_dir, 1, 20)


def top_by_volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 busiest namespaces, the profiling report's volume chart."""
    return common.top_namespaces(spark, data_dir, 1, 50)


def holdout_namespaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Namespaces ranked 21 to 25 by volume: unseen by the global forecaster."""
    return common.top_namespaces(spark, data_dir, 21, 25)


def top_by_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 namespaces with the highest mean memory usage."""
    return profile.top_by_mean(common.overview(spark, data_dir), MEMORY, 50)


def top_by_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 namespaces whose memory usage varies most."""
    return profile.top_by_stddev(common.overview(spark, data_dir), MEMORY, 50)


def daily_sample_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """November memory samples per namespace and day of month, years merged."""
    return (profile.daily_sample_counts(common.november_memory(spark, data_dir))
            .select("namespace", F.col("day").cast("int"), "total"))


def daily_sample_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily November memory sample count over the days with samples."""
    return profile.daily_sample_mean(
        profile.daily_sample_counts(common.november_memory(spark, data_dir)))


def season_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Memory samples on 16 November (any year): the decomposition period."""
    return profile.season_period(
        profile.daily_sample_counts(common.november_memory(spark, data_dir)))


def calendar_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean samples of November of any year.

    ``month(ts) = 11`` cannot be pushed into the Parquet scan; it is applied
    before de-duplication so only November rows are shuffled.
    """
    return common.clean(spark, data_dir, extra=F.month("sampled_at") == 11)


def series_select(spark: SparkSession, data_dir: str,
                  namespace: str = "core-platform-prod", metric: str = MEMORY) -> DataFrame:
    """One series in time order, numbered from 1 (ties by sample id)."""
    rows = common.clean(spark, data_dir, metrics=[metric],
                        extra=F.col("namespace") == namespace)
    seqd = sequence_rows(rows, ["namespace", "query"], ["sampled_at", "sample_id"], "sampled_at")
    return seqd.select("seq", "sample_id", "namespace", F.col("sampled_at").alias("ts"),
                       F.col("result").alias("value"))


def top_namespace_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean samples of the three modelled metrics for the top 20 namespaces."""
    return common.clean(spark, data_dir, extra=common.among_top(spark, data_dir)).select(
        "sample_id", "namespace", "query", "sampled_at", "result")


def profile_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per namespace, read from the stored overview table."""
    stored = overview_stats(spark, data_dir)
    daily = profile.daily_sample_counts(common.november_memory(spark, data_dir))
    return profile.profile_overview(profile.namespace_volume(stored), stored,
                                    profile.daily_sample_mean(daily), profile.season_period(daily))
