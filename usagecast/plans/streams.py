"""Streaming jobs over the telemetry and export tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from usagecast.plans import common, ingest
from usagecast.sources.exports import FACT_COLUMNS
from usagecast.streaming import jobs


def streaming_overview_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overview statistics maintained over the telemetry stream."""
    folder, pattern = jobs.table_folder(spark, data_dir, "usage_samples")
    out = common.store_path(spark, data_dir, "stream/overview")
    jobs.stream_overview(spark, folder, pattern, out,
                         common.store_path(spark, data_dir, "stream/_checkpoints/overview"))
    return spark.read.parquet(out)


def streaming_resample_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-minute bucket means per series maintained over the telemetry stream."""
    folder, pattern = jobs.table_folder(spark, data_dir, "usage_samples")
    out = common.store_path(spark, data_dir, "stream/resample_mean")
    jobs.stream_resample(spark, folder, pattern, out,
                         common.store_path(spark, data_dir, "stream/_checkpoints/resample_mean"))
    return spark.read.parquet(out).select("namespace", "query", "ts", "value", "n")


def stream_ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export files ingested as they land; returns the loaded fact rows."""
    folder, pattern = jobs.table_folder(spark, data_dir, "export_files")
    root = common.store_path(spark, data_dir, "stream/landing")
    jobs.stream_exports(spark, folder, pattern, root,
                        common.store_path(spark, data_dir, "stream/_checkpoints/exports"))
    return ingest.landed_rows(spark, f"{root}/usage_samples").select(*FACT_COLUMNS)
