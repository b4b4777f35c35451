"""Reading the fact table from a relational database.

The read is split into ``num_partitions`` parallel range queries over a
numeric column (for example a surrogate row number or an epoch of the sample
time), so no single connection streams the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from usagecast.sources.exports import FACT_SCHEMA


def read_usage(spark: SparkSession, url: str, table: str, partition_column: str,
               lower_bound: int, upper_bound: int, num_partitions: int,
               properties: dict | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Typed fact rows from ``table`` at ``url``, read in parallel ranges; a missing column is an error."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("partitionColumn", partition_column)
              .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
              .option("numPartitions", str(num_partitions)).option("fetchsize", str(fetch_size)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    df = reader.load()
    return df.select(*[df[f.name].cast(f.dataType) for f in FACT_SCHEMA])
