"""Merkle manifest of a dataset: one digest for all rows, and a proof per row.

Rows are the leaves of one tree per partition value, ordered by id; the trees'
roots are the leaves of a last tree, whose root names the whole dataset. A
leaf's rank is written as digit columns, base `FANOUT`. Grouping without the
lowest digit puts siblings together and gives the next level, with the
children nested in the parent's struct. A block of `BLOCK_LEVELS` levels is
nested that way inside one partition, so no group holds more than a block;
the blocks' digests are the leaves of the levels above. At the end the nested
structs are unfolded from the root down, and every leaf gets the digests
beside its path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagecast.llm.storage import Workspace

#: Children of a node, and levels of a block: at most 256 leaves.
FANOUT = 2
BLOCK_LEVELS = 8


def _digest(*inputs: Column) -> Column:
    return F.sha2(F.concat(*inputs), 256)


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of the values, each `-` if null, else its length in UTF-8 bytes, a colon and the value."""
    text = [c.cast("string") for c in columns]
    return _digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text))


def _ranked(leaves: DataFrame, work: Workspace, name: str) -> DataFrame:
    """Adds `rank`, the position of each leaf in its tree, and `levels`, the tree's height.

    Rows are sorted by range, so a tree of any size spreads over many tasks. A
    partition's rows are numbered as stored; a small table of counts tells how
    many rows of the tree lie in the partitions before.
    """
    order = ["tree", "position", "digest"]
    stored = work.store(leaves.repartitionByRange(*order).sortWithinPartitions(*order)
                        .withColumn("number", F.monotonically_increasing_id()), f"{name}-sorted")
    part = F.shiftright("number", 33)
    counts = stored.groupBy("tree", part.alias("part")).agg(F.count("*").alias("n"), F.min("number").alias("first"))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    last = F.sum("n").over(Window.partitionBy("tree")) - 1
    offsets = work.store(counts.select(
        F.col("tree").alias("of_tree"), F.col("part").alias("of_part"),
        (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.when(last > 0, F.length(F.conv(last, 10, FANOUT))).otherwise(0).alias("levels")), f"{name}-offsets")
    return (stored.join(offsets, (F.col("tree") == F.col("of_tree")) & (part == F.col("of_part")))
            .select("tree", "levels", (F.col("number") + F.col("shift")).alias("rank"), "digest", "item"))


def _nested(nodes: DataFrame, floor: int) -> DataFrame:
    """One row per block of `nodes`, which lie `floor` levels above the leaves.

    The rank's digits are grouped away one by one, lowest first, without
    moving rows again. Levels above a tree's root leave its digest unchanged.
    """
    keys, digits = ["tree", "levels", "block"], [f"digit{k}" for k in range(BLOCK_LEVELS)]
    level = nodes.select("tree", "levels", F.expr(f"rank div {FANOUT ** BLOCK_LEVELS}").alias("block"),
                         *(F.expr(f"cast(rank div {FANOUT ** k} % {FANOUT} as int)").alias(d) for k, d in enumerate(digits)),
                         F.struct("digest", "item").alias("node")).repartition(*keys)
    for k, digit in enumerate(digits):
        rest = [*keys, *digits[k + 1:]]
        children = F.transform(F.array_sort("run"), lambda x: x.node)
        level = level.groupBy(*rest).agg(F.collect_list(F.struct(digit, "node")).alias("run")).select(
            *rest, children.alias("children"))
        joined = _digest(F.array_join(F.transform("children", lambda x: x.digest), ""))
        level = level.select(*rest, F.struct(F.when(F.col("levels") > floor + k, joined).otherwise(
            F.col("children")[0].digest).alias("digest"), "children").alias("node"))
    return level


def _trees(leaves: DataFrame, work: Workspace, name: str) -> list[DataFrame]:
    """Stored blocks of all trees, lowest levels first; the last table has one block per tree.

    `leaves` has columns tree, position, digest and item.
    """
    nodes, tables = _ranked(leaves, work, name), []
    while not tables or height > BLOCK_LEVELS * len(tables):
        tables.append(work.store(_nested(nodes, BLOCK_LEVELS * len(tables)), f"{name}-blocks-{len(tables)}"))
        height = tables[0].agg(F.max("levels")).first()[0] or 0
        nodes = tables[-1].select("tree", "levels", F.col("block").alias("rank"), "node.digest", F.col("block").alias("item"))
    return tables


def _unfold(tables: list[DataFrame], tops: DataFrame) -> DataFrame:
    """All leaves with `path`, the digests beside their way to the top, lowest first, and their tree's `top`.

    `tops` has the path above each tree's root. A block meets the path above
    it by grouping, and gives its children theirs.
    """
    above = tops.select("tree", F.lit(0).cast("long").alias("block"), "path", "top")
    for at, blocks in reversed(list(enumerate(tables))):
        rows = blocks.unionByName(above, allowMissingColumns=True).groupBy("tree", "block").agg(
            *(F.first(c, ignorenulls=True).alias(c) for c in ("levels", "node", "path", "top")))
        for k in reversed(range(BLOCK_LEVELS)):
            digests = F.transform("node.children", lambda x: x.digest)
            beside = F.struct(F.array_join(F.slice(digests, 1, F.col("at")), "").alias("before"),
                              F.array_join(F.slice(digests, F.col("at") + 2, FANOUT), "").alias("after"))
            real = F.col("levels") > BLOCK_LEVELS * at + k
            rows = rows.select("tree", "levels", "path", "top", "node", F.posexplode("node.children").alias("at", "child")).select(
                "tree", "levels", F.when(real, F.concat(F.array(beside), "path")).otherwise(F.col("path")).alias("path"),
                "top", F.col("child").alias("node"))
        above = rows.select("tree", F.col("node.item").alias("block"), "path", "top") if at else rows
    return above


def with_proofs(leaves: DataFrame, work: Workspace) -> DataFrame:
    """Every leaf with its digest, its tree's root, the dataset's root and its proof.

    `leaves` has columns tree (string, may be null), position (any sortable
    type), digest and item (any type, returned unchanged). Trees are ordered by
    name, null first. Leaves of equal position are ordered by digest; a null
    position comes first. `path` lists the digests before and after the node
    on each level, lowest first. An empty table gives no rows.
    """
    # A null name sorts before any other and would be lost in joins.
    name = F.when(F.col("tree").isNull(), "").otherwise(F.concat(F.lit("="), "tree"))
    trees = _trees(leaves.withColumn("tree", name), work, "rows")
    roots = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("position"), "node.digest",
                             F.struct("tree", "node.digest").alias("item"))
    upper = _trees(roots, work, "roots")
    steps = F.array().cast("array<struct<before string, after string>>")
    tops = _unfold(upper, upper[-1].select("tree", steps.alias("path"), F.col("node.digest").alias("top")))
    tops = work.store(tops.select("node.item.tree", "path", F.struct(
        F.col("node.item.digest").alias("subroot"), F.col("top").alias("root")).alias("top")), "tops")
    return _unfold(trees, tops).select(F.col("node.item").alias("item"), F.col("node.digest").alias("leaf"), "top.subroot",
                                       "top.root", "path")


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the digests beside its path lead to."""
    return F.aggregate(path, leaf, lambda node, step: _digest(step.before, node, step.after))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all digests of a proof, lowest level first, left to right."""
    return _digest(F.array_join(F.transform(path, lambda step: F.concat(step.before, step.after)), ""))


def manifest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests and proof of every document, by language, and whether the proof still
    holds after about one document in seven had its n_chars altered."""
    docs, work = spark.read.parquet(f"{data_dir}/documents.parquet"), Workspace(spark)
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    altered = [F.col("n_chars") + 1 if k == 3 else c for k, c in enumerate(fields)]
    chosen = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    leaves = docs.select(F.col("lang").alias("tree"), F.col("doc_id").alias("position"), leaf_digest(*fields).alias("digest"),
                         F.struct("doc_id", F.when(chosen, leaf_digest(*altered)).alias("altered")).alias("item"))
    found = with_proofs(work.store(leaves, "leaves"), work)
    seen = F.coalesce("item.altered", "leaf")
    return found.select("item.doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
                        folded_root(seen, F.col("path")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
