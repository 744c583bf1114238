"""Corpus operators that compare texts or vectors with each other, against brute force. All rows are made up."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clinspark.llm import near_duplicates, repeated_passages
from clinspark.llm.vector_search import nearest_neighbours


def edited(rng, words, share):
    return [rng.choice(["new", "old", "odd"]) + str(rng.random())[2:5] if rng.random() < share else w for w in words]


def families(seed):
    """Texts with exact and near copies, repeated lines, and odd ones."""
    rng = random.Random(seed)
    texts = [None, "", " ", "one", "One", "one two", "x" * 700, "é" * 300]
    for _ in range(12):
        base = [f"t{rng.randint(0, 400)}" for _ in range(rng.choice([5, 40, 150]))]
        texts += [" ".join(edited(rng, base, rng.choice([0, 0.02, 0.05, 0.1, 0.3]))) for _ in range(8)]
    return texts


@pytest.mark.parametrize("crowded", [0, 32])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, crowded):
    monkeypatch.setattr(near_duplicates, "CROWDED", crowded)
    texts = families(1)
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set())
    root = list(range(len(texts)))
    for _ in texts:
        for a, one in enumerate(sets):
            for b in range(a):
                if one and 100 * len(one & sets[b]) >= 80 * len(one | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.group_near_duplicates(rows, width=2).collect()}
    assert found == {i: (len(sets[i]), root[i], root[i] == i) for i in range(len(texts))}


def test_near_duplicates_of_a_large_family_linked_by_one_text(spark):
    base = [f"t{i}" for i in range(151)]
    texts = [" ".join(f"own{i}" if k % 21 == i % 21 and k < 147 else word for k, word in enumerate(base)) for i in range(200)]
    rows = spark.createDataFrame(list(enumerate([*texts, " ".join(base)])), "doc_id long, text string")
    found = near_duplicates.group_near_duplicates(rows, width=2).collect()
    assert {r.doc_id: r.component_id for r in found} == dict.fromkeys(range(201), 0)


def test_near_duplicates_of_odd_tables(spark):
    rows = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c"), (2, "a b c")], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates.group_near_duplicates(rows).collect())
    assert found == [(0, None, True), (1, 1, True), (1, 1, True), (2, 1, False)]
    assert near_duplicates.group_near_duplicates(rows.limit(0)).count() == 0


@pytest.mark.parametrize("group_runs", [0, 20_000])
def test_repeated_passages_equal_a_plain_count(spark, monkeypatch, group_runs):
    monkeypatch.setattr(repeated_passages, "GROUP_RUNS", group_runs)
    texts, width = families(2), 80
    texts = [*texts, "start " + " ".join(texts[20:23]) + " end", "ab" * 200]
    raw = [(t or "").encode() for t in texts]
    count = Counter(r[i : i + width] for r in raw for i in range(len(r) - width + 1))
    expected = {}
    for k, r in enumerate(raw):
        gone = bytearray(len(r))
        for i in range(len(r) - width + 1):
            if count[r[i : i + width]] > 1:
                gone[i : i + width] = b"\1" * width
        spans = sum(1 for i in range(len(r)) if gone[i] and not (i and gone[i - 1]))
        expected[k] = (len(r), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(r, gone, strict=True) if not g)).hexdigest())
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = repeated_passages.remove_repeated_passages(rows, width=width).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found} == expected


def test_places_of_a_frequent_passage_stay_spread(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "FREQUENT_RUNS", 1)
    places = [(i, 0, 5, 1, 10) for i in range(400)] + [(i, 9, 5, 2, 20) for i in range(2)] + [(7, 20, 5, 2, 30)]
    shared = spark.createDataFrame(places, "id long, start int, n int, anchor long, run long").repartition(8)
    distinct = shared.groupBy("anchor", "run").agg(F.count("*").alias("copies"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = repeated_passages.places_of_repeated_runs(shared, distinct).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted((r.id, r.start, r.n) for r in found) == sorted(p[:3] for p in places[:-1])
    assert max(Counter(r.task for r in found if r.start == 0).values()) < 100


def test_repeated_passages_of_odd_tables(spark):
    text = "".join(random.Random(3).choices("abcdef ", k=400))
    rows = spark.createDataFrame([(None, text), (1, text), (1, "short"), (2, None)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in repeated_passages.remove_repeated_passages(rows).collect())
    assert found == [(0, 400, 0), (1, 5, 5), (1, 400, 400), (2, 0, 0)]
    assert repeated_passages.remove_repeated_passages(rows.limit(0)).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(1200, 12))
    x[5], x[7] = x[6], 0
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(2000, None), (2001, [1.0, None]), (2002, [float("nan")] * 12)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbours(vectors, vectors.where("vec_id % 50 = 5"), shard_rows=500, block_rows=10).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    hits = 0
    for q in range(5, 1200, 50):
        distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        order = [int(i) for i in np.lexsort((np.arange(1200), distance)) if i not in (q, 7)][:10]
        assert sorted(found[q]) == list(range(1, 11))
        hits += len({v for v, _ in found[q].values()} & set(order))
        assert all(abs(s - distance[v]) < 1e-12 for v, s in found[q].values())
    assert found[5][1] == (6, 0.0) and hits / 240 >= 0.9
    assert nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0
    assert nearest_neighbours(vectors.limit(4), vectors.limit(1)).count() == 3
