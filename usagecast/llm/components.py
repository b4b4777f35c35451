"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagecast.llm.storage import Workspace


def connected_components(links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """Rows (id, component): the smallest id reachable from each linked id.

    `links` has columns a and b. Neighbourhoods are contracted to stars, first
    over larger and then over all smaller neighbours, until nothing changes;
    the number of passes grows with the logarithm of the longest chain. Ids
    without links are not listed.
    """
    stars, state, step = links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), None, 0
    while True:
        stars = work.store(stars, f"{name}-{step}")
        seen = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if step:
            work.drop(f"{name}-{step - 1}")
        if seen == state or not seen[0]:
            return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                stars.select("b", "b")).distinct()
        state, step = seen, step + 1
        both = stars.union(stars.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("u"), F.least("a", "low").alias("low"))
        large = both.join(low, F.col("a") == F.col("u")).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "u")
        stars = (large.join(least, F.col("a") == F.col("u")).select(F.explode(F.array(
            F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.a", "e.b").where("a <> b").distinct())
