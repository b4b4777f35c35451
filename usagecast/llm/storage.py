"""Intermediate tables of a job, kept in the cluster's shared folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder in spark.checkpoint.dir; a temporary one when it is unset (local runs)."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
        path = tempfile.mkdtemp(prefix="usagecast-")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


class Workspace:
    """Written tables cut lineage: a lost executor costs its own tasks only.

    Each workspace has a new folder, so runs never see each other's tables,
    and `drop` removes only what this workspace wrote.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.path = f"{shared_dir(spark)}/work-{uuid.uuid4().hex}"
        self._written: set[str] = set()

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write the rows once and read them back."""
        path = f"{self.path}/{name}"
        df.write.option("compression", "zstd").parquet(path)
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables of this workspace that no later step reads."""
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for name in names:
            self._written.remove(name)
            path = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
            path.getFileSystem(conf).delete(path, True)
