"""Vectors as whole numbers, and searches of blocks of queries in shards of vectors.

Whole components make inner products exact, so that ties are real ties and every task agrees.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256


def whole_vectors(df: DataFrame, *others: str) -> DataFrame:
    """``vec_id``, ``others`` and ``v``, the floor of each component times ``SCALE``.

    Rows without an id or vector, or with null or non-finite components, are left out.
    """
    x = F.transform("embedding", lambda c: c.cast("double"))
    odd = F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    whole = F.transform(x, lambda c: F.floor(c * SCALE).cast("long"))
    return df.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~odd).select(F.col("vec_id").cast("long").alias("vec_id"), *others, whole.alias("v"))


def matrix(table: pa.Table) -> np.ndarray:
    """Column ``v`` as a matrix; in doubles, which numpy multiplies faster, if their inner products are exact."""
    flat = table["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    x = flat.reshape(len(table), -1) if len(table) else flat.reshape(0, 0)
    return x.astype(float) if x.size and x.shape[1] * float(np.abs(x).max()) ** 2 < 2**50 else x


def search_in_blocks(rows: DataFrame, asked: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str, shard_rows: int, block_rows: int) -> DataFrame:
    """Results of ``search(shard, block)`` for every shard of ``rows`` and every block of ``asked``.

    Both frames have ``vec_id`` and ``v``. Those whose length differs from the longest vector of
    ``rows`` are left out. A task holds one shard, in order of ``vec_id``, and one block.
    """
    n, width = rows.agg(F.count("*"), F.max(F.size("v"))).first()
    shards, blocks = max(1, math.ceil(n / shard_rows)), max(1, math.ceil(asked.count() / block_rows))

    def dealt(df: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
        fitting = df.where(F.size("v") == (width or 0))
        return fitting.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")).select("*", every).groupBy("shard", "block")

    def task(own: pa.Table, block: pa.Table) -> pa.Table:
        return search(own.sort_by("vec_id"), block.sort_by("vec_id"))

    return dealt(rows, "shard", shards, "block", blocks).cogroup(dealt(asked, "block", blocks, "shard", shards)).applyInArrow(task, schema)
