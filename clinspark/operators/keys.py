"""Dense ordinal numbering without a task that sees every row.

Rows are range-partitioned by the ordering and sorted inside each partition, so a row's number is its
place in its partition plus the sizes of the partitions before it. Only those sizes, one number a
task, pass through the driver. The sorted rows are written before they are counted: the split into
ranges comes from a sample, and both steps must see the same one.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinspark.session import Stager

# monotonically_increasing_id() holds the partition above this many bits, the row below.
_ROW_BITS = 33


def dense_number(
    df: DataFrame,
    order: list[Column | str],
    out: str,
    group: list[str] | None = None,
    stager: Stager | None = None,
    name: str = "numbered",
    partition_by: list[str] | None = None,
    ranges: int | None = None,
) -> DataFrame:
    """Number rows 1..n in ``order`` (within each ``group``, which has no NULLs) as column ``out``.

    The rows are staged as ``name``, in folders by ``partition_by`` if given. Rows that ``order``
    doesn't tell apart get consecutive numbers in any order. ``ranges`` sets how many tasks sort them,
    for rows too wide to leave that to the session's number of shuffle partitions.
    """
    group = group or []
    by = [ranges] * bool(ranges) + [*group, *order]
    placed = df.repartitionByRange(*by).sortWithinPartitions(*group, *order).withColumn("_at", F.monotonically_increasing_id())
    held = (stager or Stager(df.sparkSession)).stage(placed, name, partition_by)
    part = F.shiftright("_at", _ROW_BITS).cast("int")
    sizes = {r["part"]: r["n"] for r in held.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect()}
    before = accumulate((sizes.get(p, 0) for p in range(max(sizes, default=0))), initial=0)
    starts = F.split(F.lit(",".join(map(str, before))), ",").cast("array<long>")
    place = F.col("_at").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    numbered = held.withColumn(out, F.get(starts, part) + place + 1).drop("_at")
    if not group:
        return numbered
    first = numbered.groupBy(*group).agg(F.min(out).alias("_first"))
    return numbered.join(first, group).withColumn(out, F.col(out) - F.col("_first") + 1).drop("_first")


def mint_keys(candidates: DataFrame, stager: Stager | None = None, name: str = "minted") -> DataFrame:
    """Surrogate keys per table in first-seen order, one per distinct source key.

    ``candidates`` has table_name, source_key and an ordering tuple (phase, pos, sub): each
    appearance of a source key. The first appearance of each key decides its number.
    """
    first = candidates.groupBy("table_name", "source_key").agg(
        F.min(F.struct("phase", "pos", "sub")).alias("first")
    ).select("table_name", "source_key", "first.phase", "first.pos", "first.sub")
    numbered = dense_number(first, ["phase", "pos", "sub"], "key", ["table_name"], stager, name)
    return numbered.select("table_name", "source_key", "key")
