"""A plain version, over one array, of seasonal-trend decomposition by LOESS (Cleveland, Cleveland, McRae and
Terpenning, 1990), without robustness iterations.

Every smoother is a degree-1 LOESS with tricube weights over a window of
``span`` nearest positions, evaluated at every point; the cycle-subseries
smoother also extrapolates one cycle before and after the data. Sliding
windows are evaluated all at once as (points × span) arrays.
"""

from __future__ import annotations

import math

import numpy as np


def _odd_at_least(v: int) -> int:
    return v if v % 2 == 1 else v + 1


def spans(period: int, seasonal: int = 7) -> tuple[int, int, int]:
    """Seasonal, trend and low-pass spans for ``period``."""
    trend = _odd_at_least(math.ceil(1.5 * period / (1.0 - 1.5 / seasonal)))
    low_pass = _odd_at_least(period + 1)
    return seasonal, trend, low_pass


def _loess_at(y: np.ndarray, span: int, xs: np.ndarray, left: np.ndarray, right: np.ndarray):
    """Degree-1 LOESS of ``y`` (at positions 1..n) evaluated at ``xs`` with
    windows [left, right] (1-based, inclusive). Returns values and an ok mask."""
    n = len(y)
    width = int((right - left).max()) + 1
    j = left[:, None] + np.arange(width)[None, :]
    inside = j <= right[:, None]
    jc = np.clip(j, 1, n)
    r = np.abs(jc - xs[:, None]).astype(float)
    h = np.maximum(xs - left, right - xs).astype(float)
    if span > n:
        h = h + (span - n) // 2
    h = h[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        w = np.where(r <= 0.999 * h, np.where(r <= 0.001 * h, 1.0, (1 - (r / h) ** 3) ** 3), 0.0)
    w = np.where(inside, w, 0.0)
    total = w.sum(axis=1)
    ok = total > 0
    w = np.where(ok[:, None], w / np.where(ok, total, 1.0)[:, None], 0.0)
    a = (w * jc).sum(axis=1)
    c = (w * (jc - a[:, None]) ** 2).sum(axis=1)
    rng = float(n - 1)
    tilt = (h[:, 0] > 0) & (np.sqrt(c) > 0.001 * rng)
    with np.errstate(divide="ignore", invalid="ignore"):
        b = np.where(tilt, (xs - a) / np.where(c > 0, c, 1.0), 0.0)
    w = w * (b[:, None] * (jc - a[:, None]) + 1.0)
    return (w * y[jc - 1]).sum(axis=1), ok


def _ess(y: np.ndarray, span: int) -> np.ndarray:
    """LOESS smooth of ``y`` at every position 1..n."""
    n = len(y)
    if n < 2:
        return y.copy()
    xs = np.arange(1, n + 1)
    if span >= n:
        left, right = np.ones(n, dtype=np.int64), np.full(n, n, dtype=np.int64)
    else:
        half = (span + 1) // 2
        shift = np.clip(xs - half, 0, n - span)
        left, right = 1 + shift, span + shift
    out, ok = _loess_at(y, span, xs, left, right)
    return np.where(ok, out, y)


def _cycle_subseries(y: np.ndarray, period: int, span: int) -> np.ndarray:
    """Smooth each cycle-subseries and extend it by one cycle on both sides."""
    n = len(y)
    out = np.zeros(n + 2 * period)
    for phase in range(period):
        sub = y[phase::period]
        k = len(sub)
        if k == 0:
            continue
        smooth = _ess(sub, span)
        nright = min(span, k)
        before, ok_b = _loess_at(sub, span, np.array([0]), np.array([1]), np.array([nright]))
        nleft = max(1, k - span + 1)
        after, ok_a = _loess_at(sub, span, np.array([k + 1]), np.array([nleft]), np.array([k]))
        ext = np.concatenate([[before[0] if ok_b[0] else smooth[0]], smooth,
                              [after[0] if ok_a[0] else smooth[-1]]])
        out[phase::period][: k + 2] = ext
    return out


def _moving_average(x: np.ndarray, length: int) -> np.ndarray:
    c = np.concatenate([[0.0], np.cumsum(x)])
    return (c[length:] - c[:-length]) / length


def decompose(y: np.ndarray, period: int, seasonal: int = 7, inner: int = 2):
    """Return (trend, seasonal, residual) of ``y`` for the given period."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    ns, nt, nl = spans(period, seasonal)
    trend = np.zeros(n)
    season = np.zeros(n)
    for _ in range(inner):
        cycle = _cycle_subseries(y - trend, period, ns)
        low = _moving_average(_moving_average(_moving_average(cycle, period), period), 3)
        low = _ess(low, nl)
        season = cycle[period:period + n] - low
        trend = _ess(y - season, nt)
    return trend, season, y - trend - season
