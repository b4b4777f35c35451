"""Pooled samples of the global forecaster: vocabulary, pooled windows, the
seeded interleave, the pooled split and the positional scaler."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagecast.constants import MEMORY, UNKNOWN_LABEL
from usagecast.operators import grid, pooling
from usagecast.plans import common

DEFAULT_SEED = 42

SAFE_LABEL_ENCODE_SQL = """
WITH v AS (SELECT namespace, count(DISTINCT sample_id) AS total_count
           FROM usage_samples WHERE namespace IS NOT NULL GROUP BY namespace),
r AS (SELECT row_number() OVER (ORDER BY total_count DESC, namespace) AS rank, namespace FROM v),
voc AS (SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS id
        FROM (SELECT namespace AS label FROM r WHERE rank <= 20 UNION SELECT '<UNK>'))
SELECT label, 'vocabulary' AS role, id FROM voc
UNION ALL
SELECT namespace, 'unseen', (SELECT id FROM voc WHERE label = '<UNK>') FROM r
WHERE rank BETWEEN 21 AND 25
"""


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted vocabulary of the top-20 namespaces plus the unknown label."""
    return pooling.label_vocabulary(common.top_namespaces(spark, data_dir, 1, 20))


def safe_label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vocabulary rows, then the holdout namespaces with the unknown id."""
    vocab = vocabulary(spark, data_dir)
    unseen = pooling.encode_labels(common.top_namespaces(spark, data_dir, 21, 25), vocab,
                                   "namespace", "id", UNKNOWN_LABEL)
    return (vocab.select("label", F.lit("vocabulary").alias("role"), "id")
            .unionByName(unseen.select(F.col("namespace").alias("label"),
                                       F.lit("unseen").alias("role"), "id")))


def sample_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding-window samples of every modelled metric for every top-20
    namespace, each tagged with its vocabulary id:
    ``query, namespace, namespace_id, origin_ts, x, y``."""
    rows = common.clean(spark, data_dir, extra=common.among_top(spark, data_dir))
    samples = grid.sliding_windows(grid.gap_fill_linear(grid.resample_mean(rows)))
    return pooling.encode_labels(samples, vocabulary(spark, data_dir), "namespace", "namespace_id").select(
        "query", "namespace", "namespace_id", "origin_ts", "x", "y")


def interleaved_pools(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The pooled samples of each metric in their interleaved order with split
    labels, stored once for all jobs that read them."""
    return common.stored(spark, data_dir, f"pool-{seed}", lambda: pooling.pooled_split(
        pooling.interleave(sample_pool(spark, data_dir), seed, pools=["query"]), pools=["query"]).drop("draw"))


def interleaved_pool(spark: SparkSession, data_dir: str, metric: str = MEMORY, seed: int = DEFAULT_SEED) -> DataFrame:
    return interleaved_pools(spark, data_dir, seed).where(F.col("query") == metric).drop("query")


def pool_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Memory samples of the top 20 namespaces pooled into one set."""
    return interleaved_pool(spark, data_dir).select("namespace", "namespace_id", "origin_ts", "x", "y")


def interleave_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded order-preserving random merge of the pooled samples."""
    return interleaved_pool(spark, data_dir).select("namespace", "origin_ts", "pos")


def pooled_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """70/20/10 labels by position in the global interleaved order."""
    return interleaved_pool(spark, data_dir).select("namespace", "origin_ts", "pos", "split")


def positional_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of each input and target position over the pooled
    training samples."""
    train = interleaved_pool(spark, data_dir).where(F.col("split") == "train")
    return pooling.positional_scale(train)
