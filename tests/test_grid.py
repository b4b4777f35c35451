import datetime

import numpy as np
from pyspark.sql import functions as F

from usagecast.operators import grid

START = datetime.datetime(2026, 1, 1)


def _with_tasks(spark, df):
    """All rows with the number of the task that made each; small shuffles are not merged."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        return df.withColumn("task", F.spark_partition_id()).toPandas()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_columns_are_filled_across_blocks_and_in_many_tasks(spark):
    """Made-up values with gaps longer than a block, in a series that starts before all columns have values."""
    known = {"a": {3: 1.0, 9_000: 4.0, 9_001: 2.0, 30_000: 8.0}, "b": {5_000: 6.0, 20_000: 0.0}}
    rows = [(n, START + datetime.timedelta(minutes=5 * i), *(known[c].get(i) for c in "ab"))
            for n in ("x", "y") for i in sorted({*known["a"], *known["b"]})]
    filled = grid.gap_fill_columns(spark.createDataFrame(rows, "namespace string, ts timestamp_ntz, a double, b double"), ["a", "b"])
    got = _with_tasks(spark, filled.where("namespace = 'x'")).sort_values("bucket", ignore_index=True)
    place = np.arange(3, 30_001)
    assert list(got.bucket - got.bucket[0]) == list(place - 3)
    for c in "ab":
        at = list(known[c])
        expected = np.where(place < at[0], np.nan, np.interp(place, at, list(known[c].values())))
        assert np.allclose(got[c], expected, equal_nan=True)
    assert set(got.complete_from - got.bucket[0]) == {4_997} and set(got.last_bucket) == {got.bucket.max()}
    assert got.task.nunique() > 1


def test_windows_of_one_series_are_made_in_many_tasks(spark):
    rows = spark.range(-5_000, 30_000).select(F.lit("x").alias("namespace"), F.col("id").alias("bucket"), F.col("id").alias("ts"), "id")
    got = _with_tasks(spark, grid.windows(rows, ["namespace"], "bucket", "id", "id"))
    assert sorted(got.origin_ts) == list(range(-4_989, 29_994))
    assert all(list(x) + list(y) == list(range(t - 11, t + 7)) for t, x, y in zip(got.origin_ts, got.x, got.y))
    assert got.task.nunique() > 1
