"""Exact searches over whole-number scores, against brute force. All vectors are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clinspark.llm.exact_search import top_products
from clinspark.llm.hard_negatives import mine_hard_negatives, spanning_tree


def made_up(seed, n=900, width=12):
    """Clustered vectors with copies, ties, a zero vector and a few unusable ones."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(6, width))[rng.integers(0, 6, n)] * 0.1 + rng.normal(size=(n, width)) * 0.1
    x[100:220], x[7], x[300:310] = x[100], 0, x[300:310].round(1)
    rows = [(i, v.tolist(), int(i % 4)) for i, v in enumerate(x)]
    odd = [(n, None, 1), (n + 1, [1.0, None] * 6, 1), (n + 2, [float("nan")] * width, 1), (n + 3, [1.0], 1), (None, [1.0] * width, 1), (n + 4, [float("-inf")] * width, 1)]
    return np.floor(x * 256).astype(int), rows + odd


SCHEMA = "vec_id long, embedding array<double>, label int"


@pytest.mark.parametrize(("shard_rows", "block_rows"), [(10_000, 1000), (250, 9)])
def test_top_products_equal_brute_force(spark, shard_rows, block_rows):
    x, rows = made_up(1)
    vectors = spark.createDataFrame(rows, SCHEMA).withColumn("v", F.lit("extra")).withColumn("score", F.lit(0))
    found = {}
    for r in top_products(vectors, vectors.where("vec_id % 25 = 0"), 5, shard_rows, block_rows).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    scores = x @ x.T
    for q in range(0, 900, 25):
        order = [int(i) for i in np.lexsort((np.arange(900), -scores[q])) if i != q][:5]
        assert found[q] == [(k + 1, i, scores[q, i]) for k, i in enumerate(order)]
    assert len(found) == 36


def test_top_products_of_odd_tables(spark):
    vectors = spark.createDataFrame([(1, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [0.5, 0.0], 0), (3, [-1.0, 0.0], 0)], SCHEMA)
    found = top_products(vectors, vectors.where("vec_id < 3")).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [(1, 1, 2, 32768), (1, 2, 3, -65536), (2, 1, 1, 32768), (2, 2, 1, 32768), (2, 3, 3, -32768)]
    assert top_products(vectors.limit(0), vectors).count() == top_products(vectors, vectors.limit(0)).count() == 0


def plain_negatives(x, labels, anchors):
    ids, out = np.arange(len(x)), set()
    for a in anchors:
        score = x @ x[a]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out |= {(int(a), int(p), k + 1, int(i), int(score[p]), int(score[i])) for k, i in enumerate(fits[:10])}
    return out


@pytest.mark.parametrize(("shard_rows", "block_rows"), [(10_000, 1000), (250, 9)])
def test_hard_negatives_equal_brute_force(spark, shard_rows, block_rows):
    x, rows = made_up(2)
    vectors = spark.createDataFrame([*rows, (2000, [0.1] * 12, None)], SCHEMA).withColumn("rank", F.lit("extra"))
    found = mine_hard_negatives(vectors, vectors.where("vec_id % 30 = 10"), shard_rows=shard_rows, block_rows=block_rows)
    wanted = plain_negatives(x, np.arange(900) % 4, range(10, 900, 30))
    assert len(wanted) > 500 and {tuple(r) for r in found.collect()} == wanted


def test_hard_negatives_of_odd_tables(spark):
    vectors = spark.createDataFrame([(1, [1.0], 0), (1, [1.0], 0), (2, [1.0], 0), (2, [1.0], 0), (3, [0.5], 1), (4, [-1.0], 1)], SCHEMA)
    assert [tuple(r) for r in mine_hard_negatives(vectors, vectors.where("vec_id = 1")).collect()] == [(1, 2, 1, 3, 65536, 32768)]
    assert mine_hard_negatives(vectors.limit(0), vectors.limit(0)).count() == 0


def test_spanning_tree_is_minimal():
    points = np.random.default_rng(3).normal(size=(40, 3))
    parent, distance, order = spanning_tree(points)
    # Kruskal: join the closest pair of different parts.
    part, total = list(range(40)), 0.0
    away = np.sqrt(((points[:, None] - points) ** 2).sum(axis=2))
    for a, b in sorted(np.ndindex(40, 40), key=lambda e: away[e]):
        if part[a] != part[b]:
            total += away[a, b]
            part = [part[a] if p == part[b] else p for p in part]
    assert sorted(order) == list(range(40)) and abs(distance[1:].sum() - total) < 1e-9
    assert all(order.index(parent[i]) < order.index(i) for i in range(1, 40))
