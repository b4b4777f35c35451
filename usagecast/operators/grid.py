"""The regular time grid: resampling, gap filling, pivoting, lags, splits and
sliding windows.

Raw samples are first reduced to one row per series and bucket with a
partial hash aggregate. Every per-series window in this module runs on that
grid, where a series holds at most (time span / bucket width) rows however
many raw samples arrive, so a busy series never concentrates raw data in one
task. Multivariate filling and sliding windows also cut long series into blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagecast.constants import (BUCKET_MINUTES, HORIZON, INPUT_WIDTH, MODELLED_METRICS,
                                 TRAIN_FRACTION, VAL_FRACTION, WIDE_COLUMNS)
from usagecast.functions.expressions import bucket_index, bucket_start, split_label, usable


#: Positions of a series that one group of a window holds.
BLOCK_ROWS = 4096


def _block(order: str) -> Column:
    return F.floor(F.col(order) / BLOCK_ROWS).cast("long")


def resample_mean(clean: DataFrame, keys: Sequence[str] = ("namespace", "query"),
                  ts: str = "sampled_at", value: str = "result",
                  minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Mean and count of ``value`` per series and bucket: ``keys, bucket, ts, value, n``.

    Empty buckets have no row; ``bucket`` is the integer bucket index and
    ``ts`` its start.
    """
    b = bucket_index(ts, minutes).alias("bucket")
    return (clean.groupBy(*keys, b)
            .agg(F.avg(value).alias("value"), F.count(F.lit(1)).alias("n"))
            .withColumn("ts", bucket_start("bucket", minutes)))


def gap_fill_linear(resampled: DataFrame, keys: Sequence[str] = ("namespace", "query"),
                    minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Complete grid from each series' first to last bucket, linearly filled.

    Each non-empty bucket looks ahead to the next one and emits itself plus
    the empty buckets before it, interpolated by position. There is no gap
    limit: a long gap is filled in full. Output: ``keys, bucket, ts, value, filled``.
    """
    w = Window.partitionBy(*keys).orderBy("bucket")
    nxt = resampled.select(*keys, "bucket", "value",
                           F.lead("bucket").over(w).alias("_next_bucket"),
                           F.lead("value").over(w).alias("_next_value"))
    gap = F.coalesce(F.col("_next_bucket") - F.col("bucket"), F.lit(1))
    steps = nxt.withColumn("_gap", gap).withColumn(
        "_i", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_gap") - 1)))
    slope = (F.col("_next_value") - F.col("value")) / F.col("_gap")
    value = F.when(F.col("_i") == 0, F.col("value")).otherwise(F.col("value") + slope * F.col("_i"))
    bucket = (F.col("bucket") + F.col("_i")).alias("bucket")
    return steps.select(*keys, bucket, bucket_start(bucket, minutes).alias("ts"),
                        value.alias("value"), (F.col("_i") > 0).alias("filled"))


def pivot_metrics(samples: DataFrame, metrics: Sequence[str] = MODELLED_METRICS,
                  ts: str = "sampled_at") -> DataFrame:
    """Long to wide on the exact timestamp: ``namespace, ts`` and a column per metric.

    ``samples`` holds one row per sample of the metrics. Several values of a
    metric at one instant resolve to their maximum; NULL and NaN results are
    ignored, and a metric without a value is NULL. One pass, with a partial
    aggregate before the shuffle.
    """
    aggs = [F.max(F.when((F.col("query") == m) & usable("result"), F.col("result")))
            .alias(WIDE_COLUMNS.get(m, m)) for m in metrics]
    return samples.groupBy("namespace", F.col(ts).alias("ts")).agg(*aggs)


def gap_fill_columns(wide: DataFrame, columns: Sequence[str], key: str = "namespace",
                     minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Regular grid per ``key`` with each column filled on its own.

    Bucket values are the means of each column's non-NULL values. The grid
    runs from the first to the last bucket holding any value. Per column,
    interior gaps are interpolated by bucket position, leading NULLs stay and
    trailing NULLs take the last known value.

    Known neighbours are looked up between non-empty buckets, one block of
    time after the other: a block also gets what is known right before and
    after it. Empty buckets are added last, so no task sorts or holds them.

    Output: ``key, bucket, ts``, the columns, ``last_bucket`` of the key and
    ``complete_from``, the first bucket with a value in every column (NULL if
    there is none).
    """
    bucketed = (wide.groupBy(key, bucket_index("ts", minutes).alias("bucket"))
                .agg(*[F.avg(c).alias(c) for c in columns])
                .where(F.greatest(*[F.col(c).isNotNull() for c in columns])))
    known = [F.when(F.col(c).isNotNull(), F.struct("bucket", F.col(c).alias("value"))).alias(f"_{c}") for c in columns]
    rows = bucketed.select(key, _block("bucket").alias("_block"), "bucket", *known)

    blocks = rows.groupBy(key, "_block").agg(
        F.min("bucket").alias("_first"), F.max("bucket").alias("_last"),
        *[f(f"_{c}").alias(f"_{name}_{c}") for c in columns for name, f in (("first", F.min), ("last", F.max))])
    whole, order = Window.partitionBy(key), Window.partitionBy(key).orderBy("_block")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(key).orderBy(F.col("_block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    starts = [F.min(f"_first_{c}").over(whole)["bucket"] for c in columns]
    span = F.struct(F.when(reduce(Column.__and__, [s.isNotNull() for s in starts]), F.array_max(F.array(*starts)))
                    .alias("complete_from"), F.max("_last").over(whole).alias("last_bucket"))
    before = F.struct((F.col("_block") * BLOCK_ROWS - 1).alias("bucket"), span.alias("_span"),
                      *[F.last(f"_last_{c}", ignorenulls=True).over(earlier).alias(f"_{c}") for c in columns])
    after = F.struct(F.lead("_first").over(order).alias("bucket"), span.alias("_span"),
                     *[F.last(f"_first_{c}", ignorenulls=True).over(later).alias(f"_{c}") for c in columns])
    edges = (blocks.select(key, "_block", before.alias("_before"), after.alias("_after"))
             .select(key, "_block", F.inline(F.array("_before", "_after"))).where("bucket is not null"))

    both = rows.unionByName(edges, allowMissingColumns=True)
    up = Window.partitionBy(key, "_block").orderBy("bucket")
    down = Window.partitionBy(key, "_block").orderBy(F.col("bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    so_far = up.rowsBetween(Window.unboundedPreceding, 0)
    found = both.select(key, "_block", "bucket", "_span", *[f"_{c}" for c in columns],
                        *[F.last(f"_{c}", ignorenulls=True).over(down).alias(f"_next_{c}") for c in columns])
    found = found.select(key, "_block", "bucket", *[f"_{c}" for c in columns], *[f"_next_{c}" for c in columns],
                         F.lead("bucket").over(up).alias("_next_bucket"), F.last("_span", ignorenulls=True).over(so_far).alias("_span"),
                         *[F.last(f"_{c}", ignorenulls=True).over(so_far).alias(f"_prev_{c}") for c in columns])
    gap = F.coalesce(F.col("_next_bucket") - F.col("bucket"), F.lit(1))
    steps = found.where(_block("bucket") == F.col("_block")).withColumn(
        "_i", F.explode(F.sequence(F.lit(0).cast("long"), gap - 1)))
    bucket = F.col("bucket") + F.col("_i")
    out = []
    for c in columns:
        own, prev, nxt = (F.col(f"{p}_{c}") for p in ("", "_prev", "_next"))
        interp = (prev["value"] + (nxt["value"] - prev["value"]) / (nxt["bucket"] - prev["bucket"])
                  * (bucket - prev["bucket"]))
        out.append(F.when((F.col("_i") == 0) & own.isNotNull(), own["value"])
                   .when(prev.isNotNull() & nxt.isNotNull(), interp).otherwise(prev["value"]).alias(c))
    return steps.select(key, bucket.alias("bucket"), bucket_start(bucket, minutes).alias("ts"), *out,
                        "_span.last_bucket", "_span.complete_from")


def lag_one(grid: DataFrame, keys: Sequence[str] = ("namespace", "query"),
            value: str = "value") -> DataFrame:
    """Each grid bucket with the previous bucket's value as ``lag_1``; the
    first bucket of a series has no row."""
    w = Window.partitionBy(*keys).orderBy("bucket")
    return (grid.withColumn("lag_1", F.lag(value, 1).over(w))
            .withColumn("_first", F.row_number().over(w) == 1)
            .where(~F.col("_first")).drop("_first"))


def chrono_split(rows: DataFrame, keys: Sequence[str] = ("namespace", "query"),
                 order: str = "bucket", train_fraction: float = TRAIN_FRACTION,
                 val_fraction: float = VAL_FRACTION) -> DataFrame:
    """Label rows 'train', 'val' or 'test' by position in their series.

    Row i of n (0-based, in ``order``) is train below ``floor(n*0.7)``, val
    below ``floor(n*0.9)``, else test.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    whole = Window.partitionBy(*keys)
    return (rows.withColumn("_pos", F.row_number().over(w) - 1)
            .withColumn("_n", F.count(F.lit(1)).over(whole))
            .withColumn("split", split_label("_pos", "_n", train_fraction, val_fraction))
            .drop("_pos", "_n"))


def windows(rows: DataFrame, keys: Sequence[str], order: str, x_col: str, y_col: str,
            ts_col: str = "ts", input_width: int = INPUT_WIDTH, horizon: int = HORIZON,
            y_offset: int = INPUT_WIDTH, origin_offset: int = INPUT_WIDTH - 1) -> DataFrame:
    """Stride-one samples per partition of ``keys``.

    Sample j takes ``x_col`` of rows j .. j+input_width-1 and ``y_col`` of
    rows j+y_offset .. j+y_offset+horizon-1; ``origin_ts`` is ``ts_col`` of
    row j+origin_offset. Only complete samples are kept. ``order`` numbers the
    rows of a partition without gaps, as the buckets of a filled grid do: the
    rows are dealt to blocks, each with the few rows that follow it, so a long
    series is spread over many tasks.
    """
    last = max(input_width - 1, y_offset + horizon - 1, origin_offset)
    block = _block(order)
    near_start = F.col(order) - block * BLOCK_ROWS < last
    dealt = rows.select(*keys, *dict.fromkeys([order, ts_col, x_col, y_col]),
                        F.explode(F.when(near_start, F.array(block - 1, block)).otherwise(F.array(block))).alias("_block"))
    w = Window.partitionBy(*keys, "_block").orderBy(order)
    x = F.array(*[F.lead(x_col, i).over(w) for i in range(input_width)])
    y = F.array(*[F.lead(y_col, y_offset + i).over(w) for i in range(horizon)])
    return (dealt.select(*keys, F.lead(ts_col, origin_offset).over(w).alias("origin_ts"),
                         x.alias("x"), y.alias("y"),
                         (F.lead(F.lit(1), last).over(w).isNotNull() & (block == F.col("_block"))).alias("_complete"))
            .where("_complete").drop("_complete"))


def sliding_windows(grid: DataFrame, keys: Sequence[str] = ("namespace", "query"),
                    input_width: int = INPUT_WIDTH, horizon: int = HORIZON,
                    input_lag: int = 1) -> DataFrame:
    """Samples on the gap-filled grid: x = v(s) .. v(s+11) and y = v(s+12+lag) ..

    With ``input_lag=1`` (inputs already lagged by one bucket) bucket s+12 is
    skipped, so 20 buckets valued 0..19 give x 0..11, y 13..18 and x 1..12,
    y 14..19. ``origin_ts`` is the last input bucket.
    """
    return windows(grid, keys, "bucket", "value", "value", input_width=input_width,
                   horizon=horizon, y_offset=input_width + input_lag,
                   origin_offset=input_width - 1)
