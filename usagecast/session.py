"""Spark session and storage locations.

The library never hard-codes a data folder. Tables it stores (the overview,
score files, models, namespace slices) go below a *store root*: the session
setting ``usagecast.store.dir`` when present, otherwise a ``usagecast`` folder
inside the cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

STORE_CONF = "usagecast.store.dir"


def build_session(master: str | None = None, app_name: str = "usagecast",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the library relies on.

    Timestamps are wall-clock values without zone, so the session zone is
    pinned to UTC; AQE stays on to coalesce small shuffles and split skewed
    join partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names; fails when unset."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; the library needs a shared folder "
                           "for checkpoints and stored tables")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def store_root(spark: SparkSession) -> str:
    """Root folder of the tables the library stores."""
    path = spark.conf.get(STORE_CONF, None)
    if path:
        return path.rstrip("/")
    return checkpoint_dir(spark) + "/usagecast"


def dataset_store(spark: SparkSession, data_dir: str) -> str:
    """Store folder for results derived from one input folder.

    Results of different inputs never overwrite each other: the folder name
    carries the input folder's base name and a short digest of its full path.
    """
    base = os.path.basename(os.path.normpath(data_dir)) or "data"
    full = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
    digest = hashlib.sha1(full.encode("utf-8")).hexdigest()[:10]
    return f"{store_root(spark)}/{base}-{digest}"
