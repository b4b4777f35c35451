"""Pooling series for the global forecaster: namespace vocabulary, pooled
windows, a seeded order-preserving interleave, the pooled split and the
positional scaler.

The interleave needs a *global* order of all pooled samples. It is built
without any single-partition window:

* every namespace's k-th sample receives the k-th smallest of n uniform
  draws, generated directly as order statistics from running sums of
  exponential variates (Rényi's representation), so one running window per
  namespace suffices and no join of ranks is needed;
* the global position is the number of smaller draws: draws are counted per
  fixed-width range bucket, the bucket offsets (a table of ``buckets`` rows,
  a bound fixed by the caller) are broadcast, and a row number inside each
  bucket finishes the rank. Draws are uniform, so buckets are balanced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagecast.constants import HORIZON, INPUT_WIDTH, TRAIN_FRACTION, UNKNOWN_LABEL, VAL_FRACTION
from usagecast.functions.expressions import split_label
from usagecast.operators.scaling import unit_scale

RANK_BUCKETS = 4096


def label_vocabulary(labels: DataFrame, label_col: str = "namespace",
                     unknown: str = UNKNOWN_LABEL) -> DataFrame:
    """Sorted vocabulary ``label, id`` of ``labels`` plus the unknown label.

    ``labels`` is a bounded set (the namespaces chosen for training), so the
    ids are numbered over it directly.
    """
    spark = labels.sparkSession
    unk = spark.createDataFrame([(unknown,)], "label string")
    vocab = labels.select(F.col(label_col).alias("label")).unionByName(unk).distinct()
    return vocab.withColumn("id", (F.row_number().over(Window.orderBy("label")) - 1).cast("int"))


def encode_labels(df: DataFrame, vocab: DataFrame, label_col: str, id_col: str,
                  unknown: str = UNKNOWN_LABEL) -> DataFrame:
    """Add ``id_col``: the vocabulary id of ``label_col``, or the unknown id."""
    unk_id = vocab.where(F.col("label") == unknown).select(F.col("id").alias("_unk"))
    ids = F.broadcast(vocab.select(F.col("label").alias(label_col), F.col("id").alias("_id")))
    return (df.join(ids, label_col, "left").crossJoin(F.broadcast(unk_id))
            .withColumn(id_col, F.coalesce("_id", "_unk").cast("int"))
            .drop("_id", "_unk"))


def _uniform(seed: int, *parts: Column) -> Column:
    """A reproducible uniform draw in (0, 1) from the md5 of the seed and ``parts``."""
    text = F.concat_ws("|", F.lit(str(seed)), *[p.cast("string") for p in parts])
    top = F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("double")
    return (top + F.lit(0.5)) / F.lit(float(16 ** 13))


def interleave(pool: DataFrame, seed: int, key: str = "namespace",
               order: str = "origin_ts", buckets: int = RANK_BUCKETS, pools: Sequence[str] = ()) -> DataFrame:
    """Seeded uniformly random merge of all series that keeps each one's order.

    With ``pools``, the rows of each value of those columns are merged by themselves.

    Adds ``draw`` and ``pos`` (a permutation of 1..N). Within a series ``pos``
    grows with ``order``; every order-preserving interleaving is equally
    likely, and the same seed gives the same ``pos``.
    """
    w = Window.partitionBy(*pools, key).orderBy(order)
    whole = Window.partitionBy(*pools, key)
    expo = -F.log(_uniform(seed, F.col(key), F.col(order)))
    tail = -F.log(_uniform(seed, F.col(key), F.lit("end")))
    drawn = (pool.withColumn("_run", F.sum(expo).over(w.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("_total", F.sum(expo).over(whole) + tail)
             .withColumn("draw", F.col("_run") / F.col("_total"))
             .withColumn("_bucket", F.least(F.floor(F.col("draw") * buckets).cast("int"),
                                            F.lit(buckets - 1)))
             .drop("_run", "_total"))
    place = [*pools, "_bucket"]
    counts = drawn.groupBy(*place).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*pools).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*place, F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    in_bucket = Window.partitionBy(*place).orderBy("draw", key, order)
    return (drawn.join(F.broadcast(offsets), place)
            .withColumn("pos", (F.col("_off") + F.row_number().over(in_bucket)).cast("long"))
            .drop("_bucket", "_off"))


def pooled_split(interleaved: DataFrame, train_fraction: float = TRAIN_FRACTION,
                 val_fraction: float = VAL_FRACTION, pools: Sequence[str] = ()) -> DataFrame:
    """Label by position in the merged order of N samples: train up to
    floor(N*0.7), val up to floor(N*0.9). With ``pools``, each is cut by itself."""
    total = interleaved.groupBy(*pools).agg(F.count(F.lit(1)).alias("_N"))
    return (interleaved.join(F.broadcast(total), list(pools) or None)
            .withColumn("split", split_label(F.col("pos") - 1, F.col("_N"),
                                             train_fraction, val_fraction))
            .drop("_N"))


def position_stats(samples: DataFrame, keys: Sequence[str] = (), input_width: int = INPUT_WIDTH,
                   horizon: int = HORIZON) -> DataFrame:
    """Mean and population stddev of each input and target position per
    ``keys``, as arrays ``x_mean, x_scale, y_mean, y_scale``.

    All positions are aggregates of one pass; no array is exploded.
    """
    def arrays(part: str, width: int) -> list[Column]:
        return [F.array(*[F.avg(F.col(part)[i]) for i in range(width)]).alias(f"{part}_mean"),
                F.array(*[unit_scale(F.stddev_pop(F.col(part)[i])) for i in range(width)]).alias(f"{part}_scale")]
    return samples.groupBy(*keys).agg(*arrays("x", input_width), *arrays("y", horizon))


def positional_scale(train: DataFrame) -> DataFrame:
    """Mean and population stddev of each input (``x``) and target (``y``)
    position over the training samples: ``part, position, mean, scale``."""
    stats = position_stats(train)
    def rows(part: str) -> DataFrame:
        pairs = F.posexplode(F.arrays_zip(F.col(f"{part}_mean").alias("mean"), F.col(f"{part}_scale").alias("scale")))
        return stats.select(F.lit(part).alias("part"), pairs.alias("position", "s")).select("part", "position", "s.*")
    return rows("x").unionByName(rows("y")).where("mean is not null")


def apply_positional_scale(samples: DataFrame, stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join the ``position_stats`` of ``keys`` and add the scaled arrays ``x_z`` and ``y_z``."""
    out = samples.join(stats, list(keys))
    for part in ("x", "y"):
        centred = F.zip_with(part, f"{part}_mean", lambda v, m: v - m)
        out = out.withColumn(f"{part}_z", F.zip_with(centred, f"{part}_scale", lambda v, s: v / s))
    return out
