"""Approximate nearest neighbours by a forest of hash prefixes.

Every tree is a sorted array of long hash strings, one for each vector; bit i tells on which side of
a random plane the vector lies. A query descends to its longest matching prefix by binary search.
All trees then ascend together, one bit at a time, until the ranges that share the prefix hold
enough candidates, whose exact distances decide. Vectors are dealt into shards of bounded size, and
each block of queries visits every shard.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREES = 32
BITS = 48


class PrefixForest:
    """Sorted hash strings of one shard's vectors for each tree."""

    def __init__(self, vectors: np.ndarray, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.vectors = vectors
        self.center = vectors.mean(axis=0)
        self.planes = rng.normal(size=(TREES, vectors.shape[1], BITS))
        self.cut = [np.median((vectors - self.center) @ p, axis=0) for p in self.planes]
        keys = self.strings(vectors)
        self.order = np.argsort(keys, axis=1, kind="stable")
        self.sorted = np.take_along_axis(keys, self.order, axis=1)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """Hash strings by tree and vector, as integers whose first bit weighs most."""
        weight = 1 << np.arange(BITS, dtype=np.int64)[::-1]
        return np.stack([((vectors - self.center) @ p > c) @ weight for p, c in zip(self.planes, self.cut, strict=True)])

    def candidates(self, queries: np.ndarray, enough: int):
        """For each query, the numbers of the vectors that share the longest prefixes with it."""
        keys = self.strings(queries)
        low, high = np.zeros((2, TREES, len(queries)), np.int64)
        high += len(self.vectors)
        open_ = np.ones(len(queries), bool)
        for bits in range(BITS, 0, -1):
            if not open_.any():
                break
            rest = BITS - bits
            first = keys >> rest << rest
            a = np.stack([np.searchsorted(s, k) for s, k in zip(self.sorted, first, strict=True)])
            b = np.stack([np.searchsorted(s, k + (1 << rest)) for s, k in zip(self.sorted, first, strict=True)])
            done = open_ & ((b - a).sum(axis=0) >= enough)
            low[:, done], high[:, done] = a[:, done], b[:, done]
            open_ &= ~done
        for q in range(len(queries)):
            found = np.zeros(len(self.vectors), bool)
            for tree in range(TREES):
                found[self.order[tree, low[tree, q] : high[tree, q]]] = True
            yield np.flatnonzero(found)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, reach: float = 0.8, shard_rows: int = 16_384, block_rows: int = 4_096) -> DataFrame:
    """The ``k`` nearest vectors found for each query, by Euclidean distance in double precision.

    Both frames have ``vec_id`` and ``embedding``. A query is never its own neighbour. Vectors that
    are null or zero, or hold null or non-finite components, take no part, nor do those whose length
    differs from that of the longest. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, nearest first, ties to the smaller ``vec_id``; all candidates if there are fewer than
    ``k``. In each shard the trees ascend until they hold ``reach`` entries for each of its vectors,
    counted over all trees: more find more true neighbours and cost more distances.
    """

    def usable(df: DataFrame) -> DataFrame:
        v = F.transform("embedding", lambda x: x.cast("double"))
        odd = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return df.where(F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("v")).where(F.col("v").isNotNull() & ~odd & F.exists("v", lambda x: x != 0))

    rows, asked = usable(vectors), usable(queries)
    n, width = rows.agg(F.count("*"), F.max(F.size("v"))).first()
    n_queries = asked.count()
    shards, blocks = max(1, math.ceil(n / shard_rows)), max(1, math.ceil(n_queries / block_rows))
    both = F.size("v") == (width or 0)

    def every(count: int, name: str):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)

    placed = rows.where(both).withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).select("*", every(blocks, "block"))
    sent = asked.where(both).withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int")).select("*", every(shards, "shard"))

    def search(own: pd.DataFrame, ask: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(own) and len(ask):
            own = own.sort_values("vec_id", kind="stable")
            ids, x, q = own["vec_id"].to_numpy(), np.stack(own["v"]), np.stack(ask["v"])
            forest = PrefixForest(x)
            for query_id, query, near in zip(ask["vec_id"], q, forest.candidates(q, max(TREES * 4 * k, int(reach * len(x)))), strict=True):
                near = near[ids[near] != query_id]
                distance = np.sqrt(((x[near] - query) ** 2).sum(axis=1))
                best = np.argsort(distance, kind="stable")[:k]
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near[best]], "score": distance[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": pd.Series(dtype="int64"), "vec_id": pd.Series(dtype="int64"), "score": pd.Series(dtype="float64")})

    found = placed.groupBy("shard", "block").cogroup(sent.groupBy("shard", "block")).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
