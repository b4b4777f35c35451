"""Streaming jobs fed the tables in several files, stopped and restarted."""

import os
import tempfile
import time

import pyarrow.parquet as pq

from tests.conftest import data_dir
from tests.oracle import assert_same
from usagecast.plans import profiling, series
from usagecast.streaming import jobs


def test_streaming_overview_restart(spark):
    src = data_dir("odd")
    landing = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="stream-")
    table = pq.read_table(f"{src}/usage_samples.parquet")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half // 2), f"{landing}/a.parquet")
    pq.write_table(table.slice(half // 2, half - half // 2), f"{landing}/b.parquet")
    out, ckpt = f"{work}/overview", f"{work}/ckpt"
    jobs.stream_overview(spark, landing, "*.parquet", out, ckpt, max_files=1)
    # Restart from the checkpoint after more files land.
    pq.write_table(table.slice(half, table.num_rows - half), f"{landing}/c.parquet")
    jobs.stream_overview(spark, landing, "*.parquet", out, ckpt, max_files=1)
    assert_same(spark.read.parquet(out), profiling.OVERVIEW_STATS_SQL, src)


def test_streaming_resample_restart(spark):
    src = data_dir("odd")
    landing = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="stream-")
    table = pq.read_table(f"{src}/usage_samples.parquet")
    third = table.num_rows // 3
    pq.write_table(table.slice(0, third), f"{landing}/a.parquet")
    pq.write_table(table.slice(third, third), f"{landing}/b.parquet")
    out, ckpt = f"{work}/grid", f"{work}/ckpt"
    jobs.stream_resample(spark, landing, "*.parquet", out, ckpt, max_files=1)
    pq.write_table(table.slice(2 * third, table.num_rows - 2 * third), f"{landing}/c.parquet")
    jobs.stream_resample(spark, landing, "*.parquet", out, ckpt, max_files=1)
    got = spark.read.parquet(out).select("namespace", "query", "ts", "value", "n")
    assert_same(got, series.RESAMPLE_MEAN_SQL, src)


def test_files_with_old_times_in_a_table_folder_are_read(spark, tmp_path):
    folder = tmp_path / "usage_samples.parquet"
    for name, days in (("first", 0), ("second", 30)):
        spark.createDataFrame([(name,)], "sample_id string").coalesce(1).write.mode("append").parquet(str(folder))
        for file in folder.glob("part-*.parquet"):
            if file.stat().st_mtime > time.time() - 3600 and days:
                os.utime(file, (time.time() - days * 86400,) * 2)
    path, pattern = jobs.table_folder(spark, str(tmp_path), "usage_samples")
    assert path == str(folder)
    rows = jobs.file_stream(spark, path, pattern, spark.read.parquet(path).schema)
    seen = []
    rows.writeStream.foreachBatch(lambda df, _: seen.extend(r.sample_id for r in df.collect())).option(
        "checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start().awaitTermination()
    assert sorted(seen) == ["first", "second"]
