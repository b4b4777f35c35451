"""Boosted trees for many series at once, whatever their length.

A series is kept as blocks of consecutive rows, each with the values just
before it, so any number of lags can be read from a block and models with
other lags, settings or training rows share the same data. Short series, of
at most ``TASK_ROWS`` rows, are sent to the tasks that fit their models. The
trees of longer ones grow level by level: every task sums gradients over its
blocks for all models at once, the sums are added by model, node and feature,
and only the best split of each comes back. Both ways run the same steps on
the same split candidates and give the same trees.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagecast.learners import gbt
from usagecast.sources.sinks import replace_table

#: Rows of a block, and of the longest series that one task fits.
BLOCK_ROWS = 1 << 16
TASK_ROWS = 1 << 20
#: Trees after which predictions are stored, so that a pass never repeats more than these.
STORED_EVERY = 10
#: Smallest and largest value of the calendar features, whose values are their own split candidates.
CALENDAR = {"month": (1, 12), "day": (1, 31), "weekday": (0, 6), "hour": (0, 23), "minute": (0, 59), "second": (0, 59)}


class Fit(NamedTuple):
    """One model: the rows `first` to `last` of a series, without `held` to `held_last`."""

    key: int
    series: str
    lags: int
    first: int
    last: int
    held: int
    held_last: int
    trees: int
    depth: int


class Block:
    """Consecutive rows of a series and the values before them."""

    def __init__(self, first: int, before: int, values: bytes, calendar: bytes):
        self.values = np.frombuffer(values)
        self.before, self.y = before, self.values[before:]
        self.position = np.arange(first, first + len(self.y))
        self.calendar = np.frombuffer(calendar, np.uint8).reshape(-1, len(CALENDAR))

    def features(self, lags: int) -> np.ndarray:
        """Calendar parts and the values 1 to `lags` rows earlier; NaN before the series starts."""
        padded = np.concatenate([np.full(lags, np.nan), self.values])
        end = len(padded)
        past = [padded[end - len(self.y) - k:end - k] for k in range(1, lags + 1)]
        return np.column_stack([self.calendar.astype(float), *past])

    def rows(self, fit: Fit, held: bool = False) -> np.ndarray:
        """Which rows the model is fitted on, or which it leaves out."""
        out = (self.position >= fit.held) & (self.position <= fit.held_last)
        return out if held else (self.position >= fit.first) & (self.position <= fit.last) & ~out


def series_blocks(rows: DataFrame, max_lag: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Blocks (series, first, before, values, calendar) of rows (series, seq, value and calendar columns)."""
    at = F.col("seq") - 1
    home = F.floor(at / block_rows).cast("long")
    also_next = at % block_rows >= block_rows - max_lag
    spread = rows.select("series", "seq", "value", *(F.col(c).cast("int").alias(c) for c in CALENDAR), F.explode(
        F.when(also_next, F.array(home, home + 1)).otherwise(F.array(home))).alias("block"))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("seq")
        start = table.column("block")[0].as_py() * block_rows
        before = int(np.searchsorted(table.column("seq").to_numpy(), start + 1))
        own = table.slice(before)
        calendar = np.column_stack([own.column(c).to_numpy().astype(np.uint8) for c in CALENDAR])
        found = pa.table({"series": table.column("series")[:1], "first": [start + 1], "before": pa.array([before], pa.int32()),
                          "values": [table.column("value").to_numpy().tobytes()], "calendar": [calendar.tobytes()]})
        return found.slice(0, min(1, own.num_rows))

    return spread.groupBy("series", "block").applyInArrow(
        pack, "series string, first long, before int, values binary, calendar binary")


def value_edges(rows: DataFrame) -> dict[str, np.ndarray]:
    """Split candidates of each series' values, also used for its lags."""
    share = [k / (gbt.BINS - 1) for k in range(gbt.BINS)]
    found = rows.groupBy("series").agg(F.percentile_approx("value", share, 100_000).alias("edges"))
    return {r.series: np.unique(r.edges) for r in found.collect()}


def _edges(values: np.ndarray, lags: int) -> list[np.ndarray]:
    return [*(np.arange(low, high + 1.0) for low, high in CALENDAR.values()), *[values] * lags]


def fit_all(blocks: DataFrame, lengths: dict[str, int], edges: dict[str, np.ndarray], fits: Sequence[Fit], path: str,
            task_rows: int = TASK_ROWS) -> dict[int, gbt.Booster]:
    """A booster for every fit, by key. Tables of intermediate predictions go below `path`."""
    short = [f for f in fits if lengths[f.series] <= task_rows]
    long = [f for f in fits if lengths[f.series] > task_rows]
    return _fit_in_tasks(blocks, edges, short) | _fit_over_blocks(blocks, edges, long, path)


def _fit_in_tasks(blocks: DataFrame, edges: dict[str, np.ndarray], fits: Sequence[Fit]) -> dict[int, gbt.Booster]:
    """Models of short series, each fitted by one task."""
    if not fits:
        return {}
    spark, shared = blocks.sparkSession, blocks.sparkSession.sparkContext.broadcast((edges, {f.key: f for f in fits}))
    # At most TASK_ROWS rows a series, in a few packed blocks.
    whole = blocks.where(F.col("series").isin([*{f.series for f in fits}])).groupBy("series").agg(
        F.sort_array(F.collect_list(F.struct("first", "before", "values", "calendar"))).alias("blocks"))
    keys = spark.createDataFrame([(f.key, f.series) for f in fits], "key int, series string").repartition(len(fits), "key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges, by_key = shared.value
        for batch in batches:
            for row in range(batch.num_rows):
                fit, parts = by_key[batch.column(0)[row].as_py()], batch.column(1)[row].as_py()
                values = b"".join(p["values"][8 * p["before"]:] for p in parts)
                block = Block(1, 0, values, b"".join(p["calendar"] for p in parts))
                used = block.rows(fit)
                model = gbt.fit(block.features(fit.lags)[used], block.y[used], fit.trees, fit.depth,
                                _edges(edges[fit.series], fit.lags))
                yield pa.RecordBatch.from_arrays([pa.array([fit.key], pa.int32()), pa.array([pickle.dumps(model)])],
                                                 names=["key", "model"])

    found = keys.join(F.broadcast(whole), "series").select("key", "blocks").mapInArrow(run, "key int, model binary")
    return {r.key: pickle.loads(r.model) for r in found.collect()}


def _fit_over_blocks(blocks: DataFrame, edges: dict[str, np.ndarray], fits: Sequence[Fit], path: str) -> dict[int, gbt.Booster]:
    """Models of long series, grown together from sums over blocks."""
    if not fits:
        return {}
    totals = score_all(blocks, {f.key: gbt.Booster(0.0) for f in fits}, fits, held=False)
    means = {r.key: r.mean for r in totals.select("key", "mean").collect()}
    boosters = {f.key: gbt.Booster(means.get(f.key, 0.0)) for f in fits}
    fits = [f for f in fits if f.key in means]
    names = {f.series for f in fits}
    blocks = blocks.where(F.col("series").isin([*names])).withColumn("predicted", F.lit(None).cast("binary"))
    recent: dict[int, list[gbt.GrowingTree]] = {f.key: [] for f in fits}
    for step in range(max((f.trees for f in fits), default=0)):
        growing = {f.key: gbt.GrowingTree() for f in fits if step < f.trees}
        for level in range(max(f.depth for f in fits)):
            active = {f.key: growing[f.key] for f in fits if f.key in growing and level < f.depth and growing[f.key].open}
            for key, splits in _best_splits(blocks, edges, fits, boosters, recent, active).items():
                active[key].grow(splits)
        for f in fits:
            if f.key in growing:
                boosters[f.key].trees.append(growing[f.key].finished(_edges(edges[f.series], f.lags)))
                recent[f.key].append(growing[f.key])
        if step % STORED_EVERY == STORED_EVERY - 1:
            stored = f"{path}/{step // STORED_EVERY % 2}"
            replace_table(_with_predictions(blocks, edges, fits, boosters, recent), stored)
            blocks = blocks.sparkSession.read.parquet(stored)
            recent = {f.key: [] for f in fits}
    return boosters


def _states(batches: Iterable[pa.RecordBatch], edges: dict, fits: Sequence[Fit], boosters: dict,
            recent: dict) -> Iterator[tuple[dict, list]]:
    """Each block with (fit, bins, values, predictions) of its series' models, over all its rows."""
    for batch in batches:
        for row in batch.to_pylist():
            mine = [f for f in fits if f.series == row["series"]]
            block, lags = Block(row["first"], row["before"], row["values"], row["calendar"]), max(f.lags for f in mine)
            bins = gbt.binned(block.features(lags), _edges(edges[row["series"]], lags))
            stored = np.frombuffer(row["predicted"]).reshape(len(mine), -1) if row["predicted"] else None
            found = []
            for k, fit in enumerate(mine):
                own = bins[:, :len(CALENDAR) + fit.lags]
                predicted = stored[k].copy() if stored is not None else np.full(len(block.y), boosters[fit.key].base)
                for tree in recent[fit.key]:
                    predicted += gbt.ETA * np.array(tree.value)[tree.leaf_of(own)]
                found.append((fit, block, own, predicted))
            yield row, found


def _with_predictions(blocks: DataFrame, edges: dict, fits: Sequence[Fit], boosters: dict, recent: dict) -> DataFrame:
    shared = blocks.sparkSession.sparkContext.broadcast((edges, fits, {k: gbt.Booster(b.base) for k, b in boosters.items()}, recent))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, found in _states(batches, *shared.value):
            row["predicted"] = np.concatenate([predicted for *_, predicted in found]).tobytes()
            yield pa.RecordBatch.from_pylist([row], pa.schema([
                ("series", pa.string()), ("first", pa.int64()), ("before", pa.int32()), ("values", pa.binary()),
                ("calendar", pa.binary()), ("predicted", pa.binary())]))

    return blocks.mapInArrow(run, blocks.schema)


def _best_splits(blocks: DataFrame, edges: dict, fits: Sequence[Fit], boosters: dict, recent: dict,
                 active: dict[int, gbt.GrowingTree]) -> dict[int, np.ndarray]:
    """The best split of every open node, from gradients summed over all blocks."""
    if not active:
        return {}
    shared = blocks.sparkSession.sparkContext.broadcast(
        (edges, fits, {k: gbt.Booster(b.base) for k, b in boosters.items()}, recent, active))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *state, active = shared.value
        total: dict[int, np.ndarray] = {}
        for _, found in _states(batches, *state):
            for fit, block, bins, predicted in found:
                if fit.key in active:
                    used = block.rows(fit)
                    part = active[fit.key].sums(bins[used], (predicted - block.y)[used])
                    total[fit.key] = total[fit.key] + part if fit.key in total else part
        for key, part in total.items():
            nodes, features = part.shape[1:3]
            node, feature = np.divmod(np.arange(nodes * features), features)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(node), key), pa.int32()), pa.array(node, pa.int32()), pa.array(feature, pa.int32()),
                 pa.array([part[:, n, f].tobytes() for n, f in zip(node, feature)], pa.binary())],
                names=["key", "node", "feature", "sums"])

    def choose(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py()) for x in table.column("sums")).reshape(2, 1, 1, -1)
        return table.slice(0, 1).drop_columns("sums").append_column("split", pa.array(gbt.best_splits(total).tolist()))

    found = blocks.mapInArrow(sums, "key int, node int, feature int, sums binary").groupBy("key", "node", "feature").applyInArrow(
        choose, "key int, node int, feature int, split array<double>").toArrow().sort_by(
        [("key", "ascending"), ("node", "ascending"), ("feature", "ascending")]).to_pylist()
    best = {key: np.full((len(tree.open), 7), -np.inf) for key, tree in active.items()}
    for r in found:
        if r["split"][0] > best[r["key"]][r["node"], 0] or r["feature"] == 0:
            best[r["key"]][r["node"]] = [r["split"][0], r["feature"], *r["split"][2:]]
    return best


def score_all(blocks: DataFrame, boosters: dict[int, gbt.Booster], fits: Sequence[Fit], held: bool = True,
              counts: Sequence[int] = ()) -> DataFrame:
    """Scores (key, trees, rows, mean, r2, mape) of every model on the rows it left out, or was fitted on.

    With `counts`, also for the first so many trees. R² of constant values is 1
    if they are matched exactly, else 0; MAPE is a fraction. Models without
    such rows have no scores.
    """
    shared = blocks.sparkSession.sparkContext.broadcast((boosters, fits))
    fields = "key int, trees int, n long, base double, d double, dd double, ee double, share double, low double, high double"
    names = [f.split()[0] for f in fields.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        boosters, fits = shared.value
        for batch in batches:
            for row in batch.select(["series", "first", "before", "values", "calendar"]).to_pylist():
                block, out = Block(*[*row.values()][1:]), []
                for fit in (f for f in fits if f.series == row["series"]):
                    used = block.rows(fit, held)
                    if used.any():
                        y, model = block.y[used], boosters[fit.key]
                        asked = {*counts, len(model.trees)}
                        steps = model.steps(block.features(fit.lags)[used], asked) if model.trees else [(0, np.full(len(y), model.base))]
                        for trees, p in steps:
                            d, e = y - model.base, y - p
                            share = np.abs(e) / np.maximum(np.abs(y), np.finfo(float).eps)
                            out.append((fit.key, trees, len(y), model.base, d.sum(), d @ d, e @ e, share.sum(), y.min(), y.max()))
                kinds = [pa.int32(), pa.int32(), pa.int64(), *[pa.float64()] * 7]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 10, kinds)], names=names)

    total = blocks.mapInArrow(run, fields).groupBy("key", "trees").agg(
        F.sum("n").alias("rows"), F.first("base").alias("base"), *(F.sum(c).alias(c) for c in ("d", "dd", "ee", "share")),
        F.min("low").alias("low"), F.max("high").alias("high"))
    exact = F.when(F.col("ee") == 0, 1.0).otherwise(0.0)
    return total.select("key", "trees", "rows", (F.col("base") + F.col("d") / F.col("rows")).alias("mean"),
                        F.when(F.col("low") == F.col("high"), exact).otherwise(
                            1 - F.col("ee") / (F.col("dd") - F.col("d") * F.col("d") / F.col("rows"))).alias("r2"),
                        (F.col("share") / F.col("rows")).alias("mape"))
