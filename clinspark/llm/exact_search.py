"""Exact top-k search by inner product over sorted lists, without looking rows up on the way.

Each component of a shard's vectors is a sorted list, read from both ends. What was seen so far is one
table for all queries: a row has its own component where it was seen, else the current head of the
list. So one product gives the upper bounds of all rows. The leaders' final scores are the lower
bound that a row must reach. A query stops when only few rows can still reach it; their final scores
decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinspark.llm.integer_vectors import matrix, search_in_blocks, whole_vectors

# Shares of each list that are read before a look at the bounds. At half, all that adds to a score was seen.
ROUNDS = (1 / 8, 1 / 4, 1 / 2)
# Share of the rows that are few enough to score.
FEW = 1 / 64
BATCH = 32

_FOUND = "query_id long, vec_id long, score long"


class SortedLists:
    """The components of a shard's vectors, each in ascending order, and what each round has seen of them."""

    def __init__(self, x: np.ndarray):
        self.x = x
        rows = np.argsort(x, axis=0, kind="stable").T
        values = np.take_along_axis(x.T, rows, axis=1).astype(float)
        # Lists of a few entries are read whole.
        self.seen = [self._read(rows, values, int(len(x) * share)) for share in ROUNDS] if len(x) * ROUNDS[0] >= 1 else [(x.T, x.T)]

    @staticmethod
    def _read(rows: np.ndarray, values: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """The most and the least that each component can be after ``depth`` entries from either end."""
        most = np.repeat(values[:, -depth - 1, None], rows.shape[1], axis=1)
        least = np.repeat(values[:, depth, None], rows.shape[1], axis=1)
        np.put_along_axis(most, rows[:, -depth:], values[:, -depth:], axis=1)
        np.put_along_axis(least, rows[:, :depth], values[:, :depth], axis=1)
        return most, least

    def best(self, queries: np.ndarray, k: int, hidden: list[np.ndarray]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """For each query the numbers and scores of its ``k`` best rows without its ``hidden`` ones; equal scores by row number."""
        n, found, open_ = len(self.x), {}, np.arange(len(queries))
        for most, least in self.seen:
            bounds = np.maximum(queries[open_], 0) @ most + np.minimum(queries[open_], 0) @ least
            for at, bound in zip(open_, bounds, strict=True):
                query, reached = queries[at], -np.inf
                bound[hidden[at]] = -np.inf
                if n - len(hidden[at]) > k:
                    leaders = np.argpartition(-bound, k)[:k]
                    reached = float((self.x[leaders] @ query).min())
                # Room for rounding, should scores be too large for whole doubles.
                left = np.flatnonzero((bound >= reached - 1e-9 * abs(reached)) & (bound > -np.inf))
                if len(left) <= max(4 * k, n * FEW) or most is self.seen[-1][0]:
                    score = (self.x[left] @ query).astype(np.int64)
                    order = np.argsort(-score, kind="stable")[:k]
                    found[at] = left[order], score[order]
            open_ = np.setdiff1d(open_, list(found))
        return found


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = 16_384, block_rows: int = 4_096) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each query: exact, whole numbers.

    Both frames have ``vec_id`` and ``embedding``; components count as whole 256ths, rounded down.
    Rows with a query's own id are not its candidates. Vectors that are null, or hold null or
    non-finite components, take no part, nor do those whose length differs from that of the longest.
    Each row is a candidate, even if others have its id; a query id that repeats is asked once, with
    its smallest vector. Scores must fit 64 bits. Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``, ties by the smaller ``vec_id``; all candidates if there are fewer than ``k``.
    """
    asked = whole_vectors(queries).groupBy("vec_id").agg(F.min("v").alias("v"))

    def search(own: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        if len(own) and len(block):
            ids, lists = own["vec_id"].to_numpy(), SortedLists(matrix(own))
            query_ids, queries = block["vec_id"].to_numpy(), matrix(block)
            for start in range(0, len(queries), BATCH):
                batch = query_ids[start : start + BATCH]
                best = lists.best(queries[start : start + BATCH], k, [np.flatnonzero(ids == q) for q in batch])
                found += [np.stack([np.full(len(rows), batch[at]), ids[rows], score]) for at, (rows, score) in best.items()]
        columns = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
        return pa.table(list(columns), names=["query_id", "vec_id", "score"])

    found = search_in_blocks(whole_vectors(vectors), asked, search, _FOUND, shard_rows, block_rows)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
