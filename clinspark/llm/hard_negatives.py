"""Hard negatives for contrastive training, found with a spanning tree over the anchors.

Two anchors at distance d score a candidate of norm r at most d * r apart. So an anchor inherits
bounds for all candidates from its parent in the anchors' minimum spanning tree. Only candidates
whose bounds overlap the window of scores in question are scored again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinspark.llm.integer_vectors import matrix, search_in_blocks, whole_vectors
from clinspark.session import Stager


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Minimum spanning tree from point 0: each point's parent and distance to it, and the order of joining."""
    n = len(points)
    parent, near, order = np.zeros(n, int), np.full(n, np.inf), [0]
    open_ = np.arange(n) > 0
    for _ in range(n - 1):
        away = np.sqrt(((points - points[order[-1]]) ** 2).sum(axis=1))
        closer = open_ & (away < near)
        parent[closer], near[closer] = order[-1], away[closer]
        order.append(int(np.argmin(np.where(open_, near, np.inf))))
        open_[order[-1]] = False
    return parent, near, order


class Bounds:
    """Lower and upper bounds of one anchor's scores; equal where a candidate was scored."""

    def __init__(self, x: np.ndarray, anchor: np.ndarray, low: np.ndarray, high: np.ndarray):
        self.x, self.anchor, self.low, self.high = x, anchor, low, high

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Exact scores of these rows, computed where they are not known yet."""
        new = rows[self.low[rows] != self.high[rows]]
        self.low[new] = self.high[new] = self.x[new] @ self.anchor
        return self.low[rows].astype(np.int64)

    def best(self, rows: np.ndarray, k: int, least: float = -np.inf, most: float = np.inf) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of ``rows`` that score from ``least`` to ``most``, and their scores; equal ones in order of row."""
        low, high = self.low[rows], self.high[rows]
        inside = low[(low >= least) & (high <= most)]
        floor = np.partition(inside, len(inside) - k)[len(inside) - k] if len(inside) >= k else least
        rows = rows[(high >= max(floor, least)) & (low <= most)]
        score = self.score(rows)
        fits = (score >= least) & (score <= most)
        rows, score = rows[fits], score[fits]
        order = np.argsort(-score, kind="stable")[:k]
        return rows[order], score[order]


def walk(x: np.ndarray, anchors: np.ndarray) -> Iterator[tuple[int, Bounds]]:
    """Each anchor's number and bounds, parents first.

    The largest subtree comes last, when its parent's bounds are no longer needed: so at most
    log2(anchors) of them are held.
    """
    parent, distance, order = spanning_tree(anchors.astype(float))
    size, children = np.ones(len(anchors), int), [[] for _ in anchors]
    for child in reversed(order[1:]):
        size[parent[child]] += size[child]
        children[parent[child]].append(child)
    # Room for rounding in distances and norms; scores themselves are whole.
    norm = np.sqrt((x.astype(float) ** 2).sum(axis=1)) * (1 + 1e-9) + 1e-9
    at, held = 0, []
    low = high = (x @ anchors[0]).astype(float)
    while True:
        yield at, Bounds(x, anchors[at], low, high)
        if children[at]:
            children[at].sort(key=lambda c: -size[c])
            held.append((at, low, high))
        if not held:
            return
        parent_at, low, high = held[-1]
        at = children[parent_at].pop()
        if not children[parent_at]:
            held.pop()
        low, high = low - distance[at] * norm, high + distance[at] * norm


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    shard_rows: int = 16_384,
    block_rows: int = 1_024,
    stager: Stager | None = None,
) -> DataFrame:
    """Rows of another label that score nearly as high with an anchor as its positives do.

    Both frames have ``vec_id``, ``embedding`` and ``label``; scores are inner products of components
    in whole 256ths, rounded down, and must stay below 2**53. An anchor's positives are its best
    rows of the same label but another id. For each of them come the best ``negatives`` rows of
    other labels whose score lies in the ``window``, in per cent of the positive's score.

    Rows without an id, a label or a vector, or with null or non-finite components, take no part, nor
    do those whose length differs from that of the longest. Each row is a candidate, even if others
    have its id; an anchor id that repeats counts once, with its smallest vector. Returns
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``, best first, ties by the smaller id; fewer rows if fewer qualify.
    """
    stager = stager or Stager(vectors.sparkSession)
    rows, asked = (whole_vectors(df.where(F.col("label").isNotNull()), F.col("label").cast("string").alias("label")) for df in (vectors, anchors))
    asked = asked.groupBy("vec_id").agg(F.min(F.struct("v", "label")).alias("a")).select("vec_id", "a.*")

    def each_anchor(own: pa.Table, block: pa.Table) -> Iterator[tuple[int, np.ndarray, Bounds]]:
        """Number, rows of the same label and bounds of every anchor."""
        if len(own) and len(block):
            labels = pd.factorize(np.concatenate([own["label"].to_numpy(), block["label"].to_numpy()]))[0]
            for at, bounds in walk(matrix(own), matrix(block)):
                yield at, labels[: len(own)] == labels[len(own) + at], bounds

    def find_positives(own: pa.Table, block: pa.Table) -> pa.Table:
        ids, anchor_ids, found = own["vec_id"].to_numpy(), block["vec_id"].to_numpy(), [np.zeros((3, 0), np.int64)]
        for at, same, bounds in each_anchor(own, block):
            best, score = bounds.best(np.flatnonzero(same & (ids != anchor_ids[at])), positives)
            found.append(np.stack([np.full(len(best), anchor_ids[at]), ids[best], score]))
        return pa.table(list(np.concatenate(found, axis=1)), names=["anchor_id", "positive_id", "positive_score"])

    def find_negatives(own: pa.Table, block: pa.Table) -> pa.Table:
        ids, anchor_ids, wanted, found = own["vec_id"].to_numpy(), block["vec_id"].to_numpy(), block["positives"].to_pylist(), [np.zeros((5, 0), np.int64)]
        for at, same, bounds in each_anchor(own, block):
            others = np.flatnonzero(~same)
            for positive in wanted[at]:
                least, most = -(-window[0] * positive["positive_score"] // 100), window[1] * positive["positive_score"] // 100
                best, score = bounds.best(others, negatives, least, most)
                found.append(np.stack([*(np.full(len(best), v) for v in (anchor_ids[at], *positive.values())), ids[best], score]))
        return pa.table(list(np.concatenate(found, axis=1)), names=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    def ranked(df: DataFrame, keys: list[str], score: str, tie: str, k: int) -> DataFrame:
        return df.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), tie))).where(F.col("rank") <= k)

    near = search_in_blocks(rows, asked, find_positives, "anchor_id long, positive_id long, positive_score long", shard_rows, block_rows)
    near = ranked(near, ["anchor_id"], "positive_score", "positive_id", positives)
    each = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set(F.struct("positive_id", "positive_score")).alias("positives"))
    paired = stager.stage(asked.join(each, "vec_id"), "anchors_with_positives")
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    hard = search_in_blocks(rows, paired, find_negatives, schema, shard_rows, block_rows)
    hard = ranked(hard, ["anchor_id", "positive_id", "positive_score"], "negative_score", "negative_id", negatives)
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
