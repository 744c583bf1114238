"""Merkle manifest against a plain recursive build. All rows are made up."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from clinspark.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(nodes):
    """Root of the nodes, and the (left, right) siblings of each up to it."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        for proof, k in zip(proofs, at, strict=True):
            run = runs[k // 3]
            proof.append(("".join(run[: k % 3]), "".join(run[k % 3 + 1 :])))
        nodes, at = [digest(*run) for run in runs], [k // 3 for k in at]
    return nodes[0], proofs


def plain_manifest(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in sources:
        own = sorted((r for r in rows if r[1] == s), key=lambda r: r[0])
        trees[s] = own, *plain_tree([plain_leaf(r) for r in own])
    root, upper = plain_tree([trees[s][1] for s in sources])
    return root, {r[0]: (subroot, proof + upper[i]) for i, s in enumerate(sources) for own, subroot, proofs in [trees[s]] for r, proof in zip(own, proofs, strict=True)}


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


@pytest.mark.parametrize(("levels", "directory", "spread"), [(5, 1 << 16, 1), (1, 4, 1), (2, 4, 977)])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels, directory, spread):
    monkeypatch.setattr(manifest, "DIRECTORY", directory)
    monkeypatch.setattr(manifest, "STEP_BITS", 2)
    if levels != manifest.LEVELS:
        for name in ("_TREE", "_SIBLINGS"):
            text = getattr(manifest, name).replace("sequence(1, 5)", f"sequence(1, {levels})").replace("sequence(0, 4)", f"sequence(0, {levels - 1})")
            monkeypatch.setattr(manifest, name, text)
        monkeypatch.setattr(manifest, "LEVELS", levels)
        monkeypatch.setattr(manifest, "SLOTS", 3**levels)
    rng = random.Random(4)
    sources = [None, "", "é", "z", *["big"] * 5, "B"]
    rows = [(i * spread - 70, rng.choice(sources), rng.choice(["en", None]), i, rng.choice([None, "", "a\nb", "ü" * i])) for i in range(190)]
    rows.append((10**9, "alone", None, None, None))
    documents = spark.createDataFrame(rows, SCHEMA).repartition(3)
    now = documents.withColumn("text", F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text")))
    root, proofs = plain_manifest(rows)
    found = {r.doc_id: r for r in manifest.Manifest(documents).verify(now).collect()}
    assert len(found) == len(rows)
    for row in rows:
        subroot, proof = proofs[row[0]]
        changed = row[0] % 2 == 0 and row[4] == "a\nb"
        node = plain_leaf((*row[:4], "ab")) if changed else plain_leaf(row)
        for left, right in proof:
            node = digest(left, node, right)
        assert tuple(found[row[0]]) == (row[0], plain_leaf(row), subroot, root, digest(*(a + b for a, b in proof)), node, not changed)


def test_manifest_of_odd_tables(spark):
    rows = [(1, "a", None, 1, "x"), (1, "a", None, 1, "x"), (1, "a", None, 1, "y"), (None, "a", None, 1, "x"), (2, None, None, None, None)]
    documents = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", F.lit(1)).withColumn("place", F.lit("extra"))
    whole = manifest.Manifest(documents)
    assert {r.doc_id: r.verified for r in whole.verify(documents).collect()} == {1: True, 2: True}
    assert {r.doc_id: r.verified for r in whole.verify(documents.dropDuplicates()).collect()} == {1: False, 2: True}
    assert {r.doc_id: (r.folded_root, r.verified) for r in whole.verify(documents.limit(0)).collect()} == {1: (None, False), 2: (None, False)}
    empty = manifest.Manifest(documents.limit(0))
    assert empty.root is None and empty.verify(documents).count() == 0
