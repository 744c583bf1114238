"""Connected components of a graph given by its links, without collecting any group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinspark.session import Stager


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Hang the neighbours of each node, the greater or the smaller ones, on its smallest neighbour."""
    flipped = links.select(F.col("low").alias("node"), F.col("high").alias("near"))
    near = links.select(F.col("high").alias("node"), F.col("low").alias("near"))
    if large:
        near = near.unionByName(flipped)
    least = near.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
    moved = near.where("near > node") if large else near
    out = moved.join(least, "node").select(F.col("least").alias("low"), F.col("near").alias("high"))
    if not large:
        out = out.unionByName(least.select(F.col("least").alias("low"), F.col("node").alias("high")))
    return out.where("low < high").distinct()


def connected_components(links: DataFrame, stager: Stager, name: str = "components") -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``links`` (``low``, ``high``).

    Alternates large-star and small-star steps, which halve the height of the trees, until each
    component is one star. Every pass is written to the shared folder.
    """

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("low", "high"))).first())

    links = stager.stage(links.select(F.least("low", "high").alias("low"), F.greatest("low", "high").alias("high")).where("low < high").distinct(), f"{name}_0")
    before, step = state(links), 0
    while before[0]:
        step += 1
        links = stager.stage(_star(_star(links, large=True), large=False), f"{name}_{step}")
        now = state(links)
        if now == before:
            break
        before = now
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
