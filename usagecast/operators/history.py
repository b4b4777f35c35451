"""Training histories: per-attempt summaries, chains of resumed attempts and
dynamic loss weights. Epoch logs are small next to the telemetry, but every
step is still an aggregate or a keyed window, never a driver loop over rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def training_history(log: DataFrame) -> DataFrame:
    """Per run: epoch span, distinct epochs, best epoch by validation loss
    (earliest on ties), best loss and the learning rate of the last epoch."""
    return log.groupBy("run_id").agg(
        F.min("epoch").alias("first_epoch"), F.max("epoch").alias("last_epoch"),
        F.count_distinct("epoch").alias("epochs"),
        F.min_by("epoch", F.struct("val_loss", "epoch")).alias("best_epoch"),
        F.min("val_loss").alias("best_val_loss"),
        F.max_by("lr", "epoch").alias("last_lr"))


def chain_roots(runs: DataFrame, max_depth: int) -> DataFrame:
    """``run_id, root_run_id``: the first attempt of each run's resume chain.

    Follows ``resumed_from`` by repeated joins with the run table; the number
    of rounds is the longest chain (the highest attempt number).
    """
    links = runs.select("run_id", "resumed_from")
    current = links.select("run_id", F.col("run_id").alias("root_run_id"),
                           F.col("resumed_from").alias("_up"))
    for _ in range(max(0, max_depth)):
        parent = links.select(F.col("run_id").alias("_up"), F.col("resumed_from").alias("_next"))
        current = (current.join(parent, "_up", "left")
                   .select("run_id",
                           F.when(F.col("_up").isNotNull(), F.col("_up"))
                           .otherwise(F.col("root_run_id")).alias("root_run_id"),
                           F.col("_next").alias("_up")))
    return current.select("run_id", "root_run_id")


def merged_history(log: DataFrame, roots: DataFrame) -> DataFrame:
    """One row per (root run, epoch, output) with the values of the latest
    attempt that logged it."""
    tagged = log.join(roots, "run_id")
    latest = F.max_by(F.struct("attempt", "val_mse", "val_loss", "lr"), "attempt")
    return (tagged.groupBy("root_run_id", "epoch", "output").agg(latest.alias("_v"))
            .select("root_run_id", "epoch", "output", "_v.attempt", "_v.val_mse",
                    "_v.val_loss", "_v.lr"))


def dwa_weights(log: DataFrame, temperature: float = 2.0, eps: float = 1e-8) -> DataFrame:
    """Dynamic weight of each output per epoch t where t-1 and t-2 are logged:
    ``r = L(t-1) / (L(t-2) + eps)`` and a softmax of ``r / T`` over outputs."""
    w = Window.partitionBy("run_id", "output").orderBy("epoch")
    rated = (log.select("run_id", "output", "epoch", "val_mse",
                        F.lag("epoch", 1).over(w).alias("_e1"), F.lag("val_mse", 1).over(w).alias("_l1"),
                        F.lag("epoch", 2).over(w).alias("_e2"), F.lag("val_mse", 2).over(w).alias("_l2"))
             .where((F.col("_e1") == F.col("epoch") - 1) & (F.col("_e2") == F.col("epoch") - 2))
             .withColumn("_r", F.col("_l1") / (F.col("_l2") + F.lit(eps))))
    per_epoch = Window.partitionBy("run_id", "epoch")
    expo = F.exp((F.col("_r") - F.max("_r").over(per_epoch)) / F.lit(temperature))
    return (rated.withColumn("_x", expo)
            .select("run_id", "epoch", "output",
                    (F.col("_x") / F.sum("_x").over(per_epoch)).alias("weight")))
