"""Reusable column expressions. All are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from usagecast.constants import MAPE_EPS, SMAPE_EPS


def epoch() -> Column:
    """1970-01-01 00:00:00 as TIMESTAMP_NTZ."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; NULL stays NULL."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def usable(c: str | Column) -> Column:
    """True when a double is neither NULL nor NaN."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c)


def bucket_index(ts: str | Column, minutes: int) -> Column:
    """Index of the ``minutes``-wide bucket holding ``ts``.

    Buckets are aligned to midnight (the epoch), left-closed, and counted
    from 1970-01-01; floor division keeps times before the epoch correct.
    """
    micros = F.timestamp_diff("MICROSECOND", epoch(), col(ts))
    return F.floor(micros / F.lit(minutes * 60_000_000)).cast("long")


def bucket_start(index: str | Column, minutes: int) -> Column:
    """Start time (TIMESTAMP_NTZ) of bucket ``index``."""
    return F.timestamp_add("MINUTE", col(index) * F.lit(minutes), epoch())


def weekday_monday0(ts: str | Column) -> Column:
    """Weekday with Monday = 0 .. Sunday = 6."""
    return F.weekday(col(ts))


def whole_second(ts: str | Column) -> Column:
    """Second of the minute with the fraction dropped."""
    return F.second(col(ts))


def slice_name(namespace: str | Column) -> Column:
    """Legacy view name of a namespace slice: '-' becomes '_' and '_view' is added."""
    return F.concat(F.translate(col(namespace), "-", "_"), F.lit("_view"))


def smape_term(y: str | Column, p: str | Column, eps: float = SMAPE_EPS) -> Column:
    """One term of the symmetric percentage error, before the mean and the 100 factor."""
    y, p = col(y), col(p)
    return F.abs(y - p) / F.greatest((F.abs(y) + F.abs(p)) / F.lit(2.0), F.lit(eps))


def ape_term(y: str | Column, p: str | Column, eps: float = MAPE_EPS) -> Column:
    """One term of the plain absolute percentage error (a fraction)."""
    y, p = col(y), col(p)
    return F.abs(y - p) / F.greatest(F.abs(y), F.lit(eps))


def r2_from_sums(sse: Column, sst: Column) -> Column:
    """R² from the residual and total sums of squares.

    A constant actual (total sum 0) scores 1 when the forecast is exact and 0
    otherwise, instead of dividing by zero.
    """
    return (F.when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
            .otherwise(F.lit(1.0) - sse / sst))


def split_label(position: str | Column, n: str | Column,
                train_fraction: float, val_fraction: float) -> Column:
    """'train', 'val' or 'test' for 0-based ``position`` among ``n`` rows.

    Cut points are ``floor(n * fraction)`` in binary double arithmetic, so 90
    rows give 62/19/9 as with Python floats.
    """
    position, n = col(position), col(n)
    n_d = n.cast("double")
    cut_train = F.floor(n_d * F.lit(float(train_fraction)))
    cut_val = F.floor(n_d * F.lit(float(val_fraction)))
    return (F.when(position < cut_train, F.lit("train"))
            .when(position < cut_val, F.lit("val"))
            .otherwise(F.lit("test")))
