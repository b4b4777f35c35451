"""Streaming overview, streaming 5-minute means and streaming export ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagecast.functions.expressions import bucket_index, bucket_start, nan_to_null
from usagecast.operators import profile
from usagecast.sources import exports
from usagecast.sources.sinks import path_exists, replace_partitions, replace_table
from usagecast.sources.tables import clean_condition

USAGE_SCHEMA = exports.FACT_SCHEMA

EXPORT_FILE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("export_name", T.StringType()),
    T.StructField("file_no", T.IntegerType()), T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampNTZType()), T.StructField("content", T.BinaryType()),
])


def file_stream(spark: SparkSession, folder: str, pattern: str, schema: T.StructType,
                max_files: int | None = None) -> DataFrame:
    """Files of ``folder`` whose names match ``pattern`` as a stream, oldest first.

    A file is read however old its modification time is: backfills often keep
    the times of their source.
    """
    reader = (spark.readStream.schema(schema).option("pathGlobFilter", pattern)
              .option("latestFirst", "false").option("maxFileAge", "36500d"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_overview(spark: SparkSession, folder: str, pattern: str, out_path: str,
                    checkpoint: str, max_files: int | None = None) -> None:
    """Keep the overview table current over a stream of telemetry files.

    Samples are de-duplicated by id in the state store (a copy arriving in a
    later batch is recognised), aggregated per series, and the complete
    overview, one row per series, replaces the stored table each batch.
    """
    rows = file_stream(spark, folder, pattern, USAGE_SCHEMA, max_files)
    samples = rows.select("sample_id", "query", "namespace",
                          nan_to_null("result").alias("result")).dropDuplicates(["sample_id"])
    overview = profile.overview_stats(samples)
    query = (overview.writeStream.outputMode("complete")
             .foreachBatch(lambda df, _: replace_table(df, out_path))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    _run(query)


def _upsert_buckets(batch: DataFrame, path: str) -> None:
    """Merge revised buckets into the stored grid, rewriting only the days touched."""
    spark = batch.sparkSession
    batch = batch.withColumn("day", F.to_date("ts"))
    if path_exists(spark, path):
        days = batch.select("day").distinct()
        old = (spark.read.parquet(path).join(F.broadcast(days), "day", "left_semi")
               .join(batch.select("namespace", "query", "ts"), ["namespace", "query", "ts"],
                     "left_anti"))
        batch = old.unionByName(batch)
    # Cut the lineage to the stored files before overwriting their partitions.
    merged = batch.checkpoint()
    replace_partitions(merged, path, ["day"])


def stream_resample(spark: SparkSession, folder: str, pattern: str, out_path: str,
                    checkpoint: str, max_files: int | None = None, minutes: int = 5) -> None:
    """Maintain 5-minute bucket means per series over a stream of telemetry.

    The aggregation runs in update mode: each batch emits only the buckets
    it changed, late samples included, and the sink rewrites only the days
    those buckets fall on. No watermark drops late rows.
    """
    rows = file_stream(spark, folder, pattern, USAGE_SCHEMA, max_files)
    clean = (rows.where(clean_condition())
             .select("sample_id", "namespace", "query", "sampled_at", "result")
             .dropDuplicates(["sample_id"]))
    agg = (clean.groupBy("namespace", "query", bucket_index("sampled_at", minutes).alias("bucket"))
           .agg(F.avg("result").alias("value"), F.count(F.lit(1)).alias("n"))
           .select("namespace", "query", bucket_start("bucket", minutes).alias("ts"), "value", "n"))
    query = (agg.writeStream.outputMode("update")
             .foreachBatch(lambda df, _: _upsert_buckets(df, out_path))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    _run(query)


def _ingest_ready(batch: DataFrame, root: str, files_per_export: int) -> None:
    """Park arriving files; load every export whose files are all present."""
    spark = batch.sparkSession
    pending_path, done_path = f"{root}/pending_files", f"{root}/loaded_exports"
    batch.write.mode("append").partitionBy("export_name").parquet(pending_path)
    pending = spark.read.parquet(pending_path)
    complete = (pending.groupBy("export_name")
                .agg(F.count_distinct("file_no").alias("_files"))
                .where(F.col("_files") >= files_per_export).select("export_name"))
    if path_exists(spark, done_path):
        complete = complete.join(spark.read.parquet(done_path), "export_name", "left_anti")
    ready = complete.checkpoint()
    if ready.isEmpty():
        return
    # A batch completes few exports; only their files are read again.
    files = pending.join(F.broadcast(ready), "export_name", "left_semi").dropDuplicates(["file_id"])
    from usagecast.plans.ingest import load_exports
    load_exports(files, f"{root}/usage_samples", f"{root}/quarantine")
    ready.write.mode("append").parquet(done_path)


def stream_exports(spark: SparkSession, folder: str, pattern: str, root: str,
                   checkpoint: str, max_files: int | None = None,
                   files_per_export: int = 6) -> None:
    """Ingest export files as they land; an export loads once all its files
    have arrived, exactly once, with the batch ingest's parsing and quarantine."""
    files = file_stream(spark, folder, pattern, EXPORT_FILE_SCHEMA, max_files)
    query = (files.writeStream
             .foreachBatch(lambda df, _: _ingest_ready(df, root, files_per_export))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    _run(query)


def table_folder(spark: SparkSession, data_dir: str, table: str) -> tuple[str, str]:
    """Folder and file pattern of a table stored as ``<data_dir>/<table>.parquet``.

    A table stored as a folder of files is streamed file by file; a single
    file is streamed as one batch.
    """
    path = f"{data_dir.rstrip('/')}/{table}.parquet"
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return path, "*.parquet"
    return data_dir, f"{table}.parquet"
