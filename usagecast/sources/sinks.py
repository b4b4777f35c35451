"""Writing tables the library owns.

Appends must be exactly-once under reruns and restarts, so loads are keyed:
rows are written partitioned by their load unit (an export) with *dynamic*
partition overwrite, which replaces exactly the partitions present in the
batch. Writing the same export twice leaves one copy; a job that dies before
its commit leaves the previous state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` into ``path``, replacing only the partitions it contains."""
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the whole table at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
