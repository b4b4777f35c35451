"""Fitted feature transforms: per-series z-scores and their inverse.

Scaler statistics are window aggregates over the series partitioning the
rows already have, so fitting and applying a scaler adds no shuffle and no
join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagecast.functions.expressions import nan_to_null


def unit_scale(scale) -> F.Column:
    """A population stddev of 0 (a constant column) scales by 1."""
    return F.when(scale == 0, F.lit(1.0)).otherwise(scale)


def standard_scale(rows: DataFrame, keys: Sequence[str] = ("namespace", "query"),
                   x_col: str = "lag_1", y_col: str = "value") -> DataFrame:
    """Z-score inputs and targets of every split with training statistics.

    Adds ``x_mean, x_scale, y_mean, y_scale`` (mean and population stddev of
    the train rows of the series) and ``x_z, y_z``. Series without train rows
    are dropped.
    """
    whole = Window.partitionBy(*keys)
    train = F.col("split") == "train"
    fitted = (rows
              .withColumn("_n_train", F.count(F.when(train, F.lit(1))).over(whole))
              .withColumn("x_mean", F.avg(F.when(train, F.col(x_col))).over(whole))
              .withColumn("x_scale", unit_scale(F.stddev_pop(F.when(train, F.col(x_col))).over(whole)))
              .withColumn("y_mean", F.avg(F.when(train, F.col(y_col))).over(whole))
              .withColumn("y_scale", unit_scale(F.stddev_pop(F.when(train, F.col(y_col))).over(whole)))
              .where(F.col("_n_train") > 0).drop("_n_train"))
    return (fitted.withColumn("x_z", (F.col(x_col) - F.col("x_mean")) / F.col("x_scale"))
            .withColumn("y_z", (F.col(y_col) - F.col("y_mean")) / F.col("y_scale")))


def to_standard_units(value, mean, scale) -> F.Column:
    """``(value - mean) / scale``; NULL or NaN inputs and a zero scale give NULL."""
    return F.try_divide(nan_to_null(value) - mean, scale)


def inverse_scale(z, mean, scale) -> F.Column:
    """Return standardised values to original units."""
    return z * scale + mean
