"""Series jobs: the 5-minute grid, gap filling, pivots, lags, splits,
windows, scalers and the last-value yardstick."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagecast.constants import (BUCKET_MINUTES, HORIZON, INPUT_WIDTH, MODELLED_METRICS, TRAIN_FRACTION, VAL_FRACTION,
                                 WIDE_COLUMNS)
from usagecast.functions.expressions import bucket_index, smape_term, split_label, weekday_monday0, whole_second
from usagecast.operators import grid, scaling
from usagecast.operators.sequence import lag_rows, sequence_rows
from usagecast.plans import common
from usagecast.plans.profiling import CLEAN_ROWS_SQL
from usagecast.sources.tables import one_per_sample, usage_samples

KEYS = ["namespace", "query"]
WIDE = [WIDE_COLUMNS[m] for m in MODELLED_METRICS]

RESAMPLE_MEAN_SQL = f"""
SELECT namespace, query, time_bucket(INTERVAL 5 MINUTE, sampled_at) AS ts,
       avg(result) AS value, count(*) AS n
FROM ({CLEAN_ROWS_SQL}) GROUP BY ALL
"""

_GRID = f"""
WITH r AS ({RESAMPLE_MEAN_SQL}),
span AS (SELECT namespace, query, min(ts) AS t0, max(ts) AS t1 FROM r GROUP BY ALL),
g AS (SELECT namespace, query, unnest(generate_series(t0, t1, INTERVAL 5 MINUTE)) AS ts FROM span),
j AS (SELECT g.namespace, g.query, g.ts, r.value,
             epoch_us(g.ts) // 300000000 AS b,
             CASE WHEN r.value IS NULL THEN NULL ELSE epoch_us(g.ts) // 300000000 END AS kb
      FROM g LEFT JOIN r USING (namespace, query, ts)),
k AS (SELECT *,
        last_value(value IGNORE NULLS) OVER w1 AS pv, last_value(kb IGNORE NULLS) OVER w1 AS pb,
        first_value(value IGNORE NULLS) OVER w2 AS nv, first_value(kb IGNORE NULLS) OVER w2 AS nb
      FROM j
      WINDOW w1 AS (PARTITION BY namespace, query ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             w2 AS (PARTITION BY namespace, query ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
filled AS (
  SELECT namespace, query, ts, b,
         CASE WHEN value IS NOT NULL THEN value ELSE pv + (nv - pv) / (nb - pb) * (b - pb) END AS value,
         value IS NULL AS filled
  FROM k)
"""

GAP_FILL_LINEAR_SQL = _GRID + "SELECT namespace, query, ts, value, filled FROM filled"

LAG_ONE_SQL = _GRID + """
, l AS (SELECT namespace, query, ts, value,
               lag(value) OVER (PARTITION BY namespace, query ORDER BY ts) AS lag_1,
               row_number() OVER (PARTITION BY namespace, query ORDER BY ts) AS rn FROM filled)
SELECT namespace, query, ts, value, lag_1 FROM l WHERE rn > 1
"""

CHRONO_SPLIT_SQL = _GRID + """
, l AS (SELECT namespace, query, ts, value,
               lag(value) OVER (PARTITION BY namespace, query ORDER BY ts) AS lag_1,
               row_number() OVER (PARTITION BY namespace, query ORDER BY ts) AS rn FROM filled),
m AS (SELECT *, row_number() OVER (PARTITION BY namespace, query ORDER BY ts) - 1 AS i,
             count(*) OVER (PARTITION BY namespace, query) AS n FROM l WHERE rn > 1)
SELECT namespace, query, ts,
       CASE WHEN i < floor(n * 0.7::DOUBLE) THEN 'train'
            WHEN i < floor(n * 0.9::DOUBLE) THEN 'val' ELSE 'test' END AS split,
       value, lag_1
FROM m
"""

STANDARD_SCALE_SQL = f"""
WITH c AS ({CHRONO_SPLIT_SQL}),
s AS (SELECT namespace, query, avg(lag_1) AS x_mean, stddev_pop(lag_1) AS xs,
             avg(value) AS y_mean, stddev_pop(value) AS ys
      FROM c WHERE split = 'train' GROUP BY ALL)
SELECT namespace, query, ts, split,
       (lag_1 - x_mean) / (CASE WHEN xs = 0 THEN 1 ELSE xs END) AS x_z,
       (value - y_mean) / (CASE WHEN ys = 0 THEN 1 ELSE ys END) AS y_z,
       x_mean, CASE WHEN xs = 0 THEN 1 ELSE xs END AS x_scale,
       y_mean, CASE WHEN ys = 0 THEN 1 ELSE ys END AS y_scale
FROM c JOIN s USING (namespace, query)
"""

SLIDING_WINDOWS_SQL = _GRID + """
, w AS (SELECT namespace, query,
          list(value) OVER (PARTITION BY namespace, query ORDER BY ts ROWS BETWEEN CURRENT ROW AND 18 FOLLOWING) AS v,
          lead(ts, 11) OVER (PARTITION BY namespace, query ORDER BY ts) AS origin_ts
        FROM filled)
SELECT namespace, query, origin_ts, v[1:12] AS x, v[14:19] AS y FROM w WHERE len(v) = 19
"""

LAST_VALUE_BASELINE_SQL = _GRID + """
, w AS (SELECT namespace, query,
          list(value) OVER (PARTITION BY namespace, query ORDER BY ts ROWS BETWEEN CURRENT ROW AND 18 FOLLOWING) AS v
        FROM filled),
s AS (SELECT namespace, query, v[12] AS p, unnest(v[14:19]) AS y FROM w WHERE len(v) = 19)
SELECT namespace, query, count(*) // 6 AS samples,
       100 * avg(abs(y - p) / greatest((abs(y) + abs(p)) / 2, 1e-6)) AS smape
FROM s GROUP BY ALL
"""

SERIES_READINESS_SQL = _GRID + """
, c AS (SELECT namespace, query, count(*) AS buckets, count(*) FILTER (WHERE filled) AS filled_buckets
        FROM filled GROUP BY ALL),
d AS (SELECT *, buckets - 1 AS lagged_rows,
             CAST(floor((buckets - 1) * 0.7::DOUBLE) AS BIGINT) AS a,
             CAST(floor((buckets - 1) * 0.9::DOUBLE) AS BIGINT) AS b FROM c)
SELECT namespace, query, buckets, filled_buckets, lagged_rows,
       a AS train_rows, b - a AS val_rows, lagged_rows - b AS test_rows,
       greatest(a - 17, 0) AS train_windows, greatest(b - a - 17, 0) AS val_windows,
       greatest(lagged_rows - b - 17, 0) AS test_windows,
       CASE WHEN lagged_rows - b - 17 >= 1 THEN 'ok' ELSE 'too_short' END AS status
FROM d
"""

PIVOT_METRICS_SQL = """
WITH s AS (SELECT DISTINCT ON (sample_id) * FROM usage_samples
           WHERE namespace IS NOT NULL AND sampled_at IS NOT NULL
             AND query IN ('NAMESPACE_MEMORY_USAGE', 'NAMESPACE_CPU_USAGE', 'NAMESPACE_DISK_PERCENT'))
SELECT namespace, sampled_at AS ts,
  max(result) FILTER (WHERE query = 'NAMESPACE_MEMORY_USAGE' AND NOT isnan(result)) AS memory_usage,
  max(result) FILTER (WHERE query = 'NAMESPACE_CPU_USAGE' AND NOT isnan(result)) AS cpu_usage,
  max(result) FILTER (WHERE query = 'NAMESPACE_DISK_PERCENT' AND NOT isnan(result)) AS disk_percent
FROM s GROUP BY ALL
"""


def _fill_column(c: str) -> str:
    return f"""
  CASE WHEN {c} IS NOT NULL THEN {c}
       WHEN pb_{c} IS NOT NULL AND nb_{c} IS NOT NULL
         THEN pv_{c} + (nv_{c} - pv_{c}) / (nb_{c} - pb_{c}) * (b - pb_{c})
       WHEN pb_{c} IS NOT NULL THEN pv_{c} END AS {c}"""


def _known(c: str) -> str:
    return f"""
  last_value({c} IGNORE NULLS) OVER w1 AS pv_{c},
  last_value(CASE WHEN {c} IS NOT NULL THEN b END IGNORE NULLS) OVER w1 AS pb_{c},
  first_value({c} IGNORE NULLS) OVER w2 AS nv_{c},
  first_value(CASE WHEN {c} IS NOT NULL THEN b END IGNORE NULLS) OVER w2 AS nb_{c}"""


GAP_FILL_MULTIVARIATE_SQL = f"""
WITH p AS ({PIVOT_METRICS_SQL}),
bk AS (SELECT namespace, epoch_us(time_bucket(INTERVAL 5 MINUTE, ts)) // 300000000 AS b,
              avg(memory_usage) AS memory_usage, avg(cpu_usage) AS cpu_usage,
              avg(disk_percent) AS disk_percent
       FROM p GROUP BY ALL),
span AS (SELECT namespace, min(b) AS b0, max(b) AS b1 FROM bk
         WHERE memory_usage IS NOT NULL OR cpu_usage IS NOT NULL OR disk_percent IS NOT NULL
         GROUP BY ALL),
g AS (SELECT namespace, unnest(range(b0, b1 + 1)) AS b FROM span),
j AS (SELECT g.namespace, g.b, bk.memory_usage, bk.cpu_usage, bk.disk_percent
      FROM g LEFT JOIN bk USING (namespace, b)),
k AS (SELECT *, {_known('memory_usage')}, {_known('cpu_usage')}, {_known('disk_percent')}
      FROM j
      WINDOW w1 AS (PARTITION BY namespace ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             w2 AS (PARTITION BY namespace ORDER BY b ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT namespace, make_timestamp(b * 300000000) AS ts,
  {_fill_column('memory_usage')}, {_fill_column('cpu_usage')}, {_fill_column('disk_percent')}
FROM k
"""

LAG_SET_SQL = f"""
WITH l AS (
  SELECT namespace, query, sample_id, sampled_at, result AS value,
    lag(result, 1) OVER w AS lag_1, lag(result, 2) OVER w AS lag_2, lag(result, 3) OVER w AS lag_3
  FROM ({CLEAN_ROWS_SQL}) WINDOW w AS (PARTITION BY namespace, query ORDER BY sampled_at, sample_id))
SELECT * FROM l WHERE lag_3 IS NOT NULL
"""

HOLDOUT_SPLIT_SQL = f"""
WITH l AS ({LAG_SET_SQL}),
m AS (SELECT *, row_number() OVER (PARTITION BY namespace, query ORDER BY sampled_at, sample_id) AS i,
             count(*) OVER (PARTITION BY namespace, query) AS n FROM l)
SELECT namespace, query, sample_id,
       CASE WHEN i > n - ceil(0.2::DOUBLE * n) THEN 'test' ELSE 'train' END AS split
FROM m
"""

CALENDAR_FEATURES_SQL = f"""
SELECT sample_id, namespace, query, sampled_at,
  CAST(month(sampled_at) AS INTEGER) AS month, CAST(day(sampled_at) AS INTEGER) AS day,
  CAST(isodow(sampled_at) - 1 AS INTEGER) AS weekday, CAST(hour(sampled_at) AS INTEGER) AS hour,
  CAST(minute(sampled_at) AS INTEGER) AS minute, CAST(second(sampled_at) AS INTEGER) AS second
FROM ({CLEAN_ROWS_SQL})
"""

SPLIT_WINDOWS_MULTIVARIATE_SQL = f"""
WITH f AS ({GAP_FILL_MULTIVARIATE_SQL}),
p AS (SELECT namespace, ts,
        [lag(memory_usage) OVER w, lag(cpu_usage) OVER w, lag(disk_percent) OVER w] AS inp,
        [memory_usage, cpu_usage, disk_percent] AS tgt,
        row_number() OVER w AS rn
      FROM f WINDOW w AS (PARTITION BY namespace ORDER BY ts)),
q AS (SELECT * FROM p WHERE rn > 1 AND list_count(inp) = 3 AND list_count(tgt) = 3),
s AS (SELECT *, row_number() OVER (PARTITION BY namespace ORDER BY ts) - 1 AS i,
             count(*) OVER (PARTITION BY namespace) AS n FROM q),
t AS (SELECT *, CASE WHEN i < floor(n * 0.7::DOUBLE) THEN 'train'
                     WHEN i < floor(n * 0.9::DOUBLE) THEN 'val' ELSE 'test' END AS split FROM s),
w AS (SELECT namespace, split,
        list(inp) OVER v AS xs, list(tgt) OVER v AS ys,
        lead(ts, 11) OVER (PARTITION BY namespace, split ORDER BY ts) AS origin_ts
      FROM t WINDOW v AS (PARTITION BY namespace, split ORDER BY ts ROWS BETWEEN CURRENT ROW AND 17 FOLLOWING))
SELECT namespace, split, origin_ts, xs[1:12] AS x, ys[13:18] AS y FROM w WHERE len(xs) = 18
"""


# ------------------------------------------------------------------ jobs

def _resampled(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid.resample_mean(common.clean(spark, data_dir))


def _filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid.gap_fill_linear(_resampled(spark, data_dir))


def resample_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and count of clean samples per series and 5-minute bucket."""
    return _resampled(spark, data_dir).select("namespace", "query", "ts", "value", "n")


def gap_fill_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete 5-minute grid per series, empty buckets linearly filled."""
    return _filled(spark, data_dir).select("namespace", "query", "ts", "value", "filled")


def _lagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid.lag_one(_filled(spark, data_dir))


def lag_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each grid bucket with the previous bucket's value."""
    return _lagged(spark, data_dir).select("namespace", "query", "ts", "value", "lag_1")


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid.chrono_split(_lagged(spark, data_dir))


def chrono_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """70/20/10 chronological split of each series' lagged grid rows."""
    return _split(spark, data_dir).select("namespace", "query", "ts", "split", "value", "lag_1")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series z-scores with training statistics."""
    return scaling.standard_scale(_split(spark, data_dir)).select(
        "namespace", "query", "ts", "split", "x_z", "y_z", "x_mean", "x_scale", "y_mean", "y_scale")


def sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stride-one 12-input, 6-target samples of every gap-filled series."""
    return grid.sliding_windows(_filled(spark, data_dir))


def last_value_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """sMAPE of repeating the last input for all six targets, per series."""
    samples = grid.sliding_windows(_filled(spark, data_dir))
    last = F.col("x")[11]
    per_sample = F.aggregate("y", F.lit(0.0), lambda acc, y: acc + smape_term(y, last))
    return (samples.groupBy("namespace", "query")
            .agg(F.count(F.lit(1)).alias("samples"),
                 (F.lit(100.0) * F.sum(per_sample) / (F.count(F.lit(1)) * F.size(F.first("y"))))
                 .alias("smape")))


def series_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid size, split sizes and window counts per series, and whether it
    is long enough to train and score. Pure aggregates over the grid."""
    g = _filled(spark, data_dir).groupBy("namespace", "query").agg(
        F.count(F.lit(1)).alias("buckets"),
        F.count(F.when(F.col("filled"), F.lit(1))).alias("filled_buckets"))
    lagged = F.col("buckets") - 1
    a = F.floor(lagged.cast("double") * F.lit(0.7)).cast("long")
    b = F.floor(lagged.cast("double") * F.lit(0.9)).cast("long")
    out = (g.withColumn("lagged_rows", lagged)
           .withColumn("train_rows", a).withColumn("val_rows", b - a)
           .withColumn("test_rows", lagged - b))
    for part in ("train", "val", "test"):
        out = out.withColumn(f"{part}_windows",
                             F.greatest(F.col(f"{part}_rows") - 17, F.lit(0)).cast("long"))
    return out.withColumn("status", F.when(F.col("test_windows") >= 1, "ok").otherwise("too_short"))


def _pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    cond = (F.col("namespace").isNotNull() & F.col("sampled_at").isNotNull()
            & F.col("query").isin(list(MODELLED_METRICS)))
    rows = one_per_sample(usage_samples(spark, data_dir).where(cond)
                          .select("sample_id", "namespace", "query", "sampled_at", "result"))
    return grid.pivot_metrics(rows)


def pivot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per namespace and exact time with a column per modelled metric."""
    return _pivot(spark, data_dir)


def _wide_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid.gap_fill_columns(_pivot(spark, data_dir), WIDE)


def gap_fill_multivariate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular 5-minute wide series per namespace, each column filled on its own."""
    return _wide_filled(spark, data_dir).select("namespace", "ts", *WIDE)


#: Columns that place a bucket in the complete part of its namespace's grid.
SPAN = ["complete_from", "last_bucket"]


def _vector_windows(wide: DataFrame, **widths) -> DataFrame:
    """Windows over the metric vectors of buckets that have all metrics."""
    vectors = wide.where(F.col("bucket") >= F.col("complete_from")).select(
        "namespace", *SPAN, "bucket", "ts", F.array(*WIDE).alias("vector"))
    return grid.windows(vectors, ["namespace", *SPAN], "bucket", "vector", "vector", **widths)


def _split_of(bucket) -> Column:
    """The 70/20/10 label of a bucket whose vector and previous vector are complete."""
    return split_label(bucket - F.col("complete_from") - 1, F.col("last_bucket") - F.col("complete_from"),
                       TRAIN_FRACTION, VAL_FRACTION)


def multivariate_rows(wide: DataFrame) -> DataFrame:
    """Pair each bucket's metric vector (target) with the previous bucket's
    (input); drop the first bucket and rows with a NULL in either vector;
    label the rest by the 70/20/10 split."""
    pairs = _vector_windows(wide, input_width=1, horizon=1, y_offset=1, origin_offset=1)
    bucket = bucket_index("origin_ts", BUCKET_MINUTES)
    return pairs.select("namespace", bucket.alias("bucket"), F.col("origin_ts").alias("ts"), F.col("x")[0].alias("inp"),
                        F.col("y")[0].alias("tgt"), _split_of(bucket).alias("split"))


def split_windows_multivariate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-metric samples windowed inside each split of each namespace:
    inputs of rows j..j+11, targets of rows j+12..j+17."""
    # A row's input is the vector one bucket earlier, so the targets begin 13 buckets after the first input.
    samples = _vector_windows(_wide_filled(spark, data_dir), y_offset=INPUT_WIDTH + 1, origin_offset=INPUT_WIDTH)
    first = bucket_index("origin_ts", BUCKET_MINUTES) - (INPUT_WIDTH - 1)
    split = _split_of(first)
    return samples.where(split == _split_of(first + INPUT_WIDTH + HORIZON - 1)).select(
        "namespace", split.alias("split"), "origin_ts", "x", "y")


def _raw_sequenced(spark: SparkSession, data_dir: str, max_lag: int,
                   extra=None, metrics=MODELLED_METRICS) -> DataFrame:
    rows = common.clean(spark, data_dir, metrics=metrics, extra=extra)
    seqd = sequence_rows(rows, KEYS, ["sampled_at", "sample_id"], "sampled_at")
    return lag_rows(seqd, KEYS, "result", max_lag)


def lag_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-row lags 1..3 of every clean sample that has all three."""
    lagged = _raw_sequenced(spark, data_dir, 3)
    return lagged.where(F.col("seq") > 3).select(
        "namespace", "query", "sample_id", "sampled_at", F.col("result").alias("value"),
        "lag_1", "lag_2", "lag_3")


def holdout_label(position, n, test_fraction: float = 0.2):
    """'test' for the last ceil(test_fraction * n) of n rows (1-based position)."""
    n_test = F.ceil(n.cast("double") * F.lit(test_fraction))
    return F.when(position > n - n_test, F.lit("test")).otherwise(F.lit("train"))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last fifth of each series' lagged raw rows held out as the test set."""
    rows = common.clean(spark, data_dir)
    seqd = sequence_rows(rows, KEYS, ["sampled_at", "sample_id"], "sampled_at")
    kept = seqd.where(F.col("seq") > 3)
    return kept.select("namespace", "query", "sample_id",
                       holdout_label(F.col("seq") - 3, F.col("n") - 3).alias("split"))


def calendar_columns(ts: str = "sampled_at") -> list:
    """Calendar features of a wall-clock timestamp: month, day, weekday
    (Monday 0), hour, minute and whole second."""
    return [F.month(ts).alias("month"), F.dayofmonth(ts).alias("day"),
            weekday_monday0(ts).alias("weekday"), F.hour(ts).alias("hour"),
            F.minute(ts).alias("minute"), whole_second(ts).alias("second")]


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar columns of every clean sample."""
    return common.clean(spark, data_dir).select(
        "sample_id", "namespace", "query", "sampled_at", *calendar_columns())

