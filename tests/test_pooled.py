import math
from collections import Counter

import numpy as np
import pytest

from tests.conftest import data_dir
from tests.oracle import assert_same
from usagecast.operators import pooling
from usagecast.plans import pooled as P
from usagecast.plans.series import SLIDING_WINDOWS_SQL
from tests.oracle import duck, assert_rows_close


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_safe_label_encode(spark, folder):
    assert_same(P.safe_label_encode(spark, data_dir(folder)), P.SAFE_LABEL_ENCODE_SQL,
                data_dir(folder))


def test_label_encoding_hand_case(spark):
    labels = spark.createDataFrame([("b",), ("a",), ("1x",)], "namespace string")
    vocab = pooling.label_vocabulary(labels)
    assert sorted(tuple(r) for r in vocab.collect()) == [("1x", 0), ("<UNK>", 1), ("a", 2), ("b", 3)]
    probe = spark.createDataFrame([("zz",), ("a",)], "namespace string")
    got = dict(tuple(r) for r in pooling.encode_labels(probe, vocab, "namespace", "id").collect())
    assert got == {"zz": 1, "a": 2}


def test_pool_windows_are_top_namespace_windows(spark):
    folder = data_dir("sf0.01")
    got = P.pool_windows(spark, folder)
    expected, _ = duck(SLIDING_WINDOWS_SQL, folder)
    top = {r.namespace for r in P.common.top_namespaces(spark, folder).collect()}
    expected = [r for r in expected if r[0] in top and r[1] == "NAMESPACE_MEMORY_USAGE"]
    assert_rows_close([(r.namespace, r.origin_ts, r.x, r.y) for r in got.collect()],
                      [(r[0], r[2], r[3], r[4]) for r in expected])
    assert got.where("namespace_id is null").count() == 0


def test_interleave_keeps_series_order_and_is_a_permutation(spark):
    rows = P.pooled_split(spark, data_dir("sf0.01")).collect()
    n = len(rows)
    assert sorted(r.pos for r in rows) == list(range(1, n + 1))
    by_ns = {}
    for r in sorted(rows, key=lambda r: r.origin_ts):
        by_ns.setdefault(r.namespace, []).append(r.pos)
    assert all(p == sorted(p) for p in by_ns.values())
    counts = Counter(r.split for r in rows)
    assert counts["train"] == math.floor(n * 0.7)
    assert counts["train"] + counts["val"] == math.floor(n * 0.9)
    again = {(r.namespace, r.origin_ts): r.pos for r in P.pooled_split(spark, data_dir("sf0.01")).collect()}
    assert again == {(r.namespace, r.origin_ts): r.pos for r in rows}


def test_interleave_is_uniform_over_merges(spark):
    # Two series of two samples each: all 6 order-preserving merges should be equally likely.
    base = spark.createDataFrame(
        [("a", 1), ("a", 2), ("b", 1), ("b", 2)], "namespace string, origin_ts int")
    seen = Counter()
    # Evaluate 600 independent merges in one job: a replica number is part of the key.
    many = spark.range(600).crossJoin(base).withColumnRenamed("id", "seed")
    from pyspark.sql import functions as F
    keyed = many.withColumn("namespace", F.concat_ws("#", "seed", "namespace"))
    out = pooling.interleave(keyed, 7).select("namespace", "origin_ts", "draw").collect()
    groups = {}
    for r in out:
        seed, ns = r.namespace.split("#")
        groups.setdefault(seed, []).append((r.draw, ns))
    for seed, items in groups.items():
        seen["".join(ns for _, ns in sorted(items))] += 1
    assert len(seen) == 6
    freq = np.array(list(seen.values())) / 600
    assert np.all(np.abs(freq - 1 / 6) < 0.06)


def test_positional_scale_matches_numpy(spark):
    folder = data_dir("sf0.01")
    split = P.interleaved_pool(spark, folder).where("split = 'train'").collect()
    got = {(r.part, r.position): (r.mean, r.scale) for r in P.positional_scale(spark, folder).collect()}
    x = np.array([r.x for r in split])
    y = np.array([r.y for r in split])
    for part, arr in (("x", x), ("y", y)):
        for i in range(arr.shape[1]):
            mean, scale = got[(part, i)]
            sd = arr[:, i].std()
            assert math.isclose(mean, arr[:, i].mean(), rel_tol=1e-9)
            assert math.isclose(scale, sd if sd != 0 else 1.0, rel_tol=1e-6)
