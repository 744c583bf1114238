"""Join helpers with explicit size checks and hot-key handling.

``join_bounded`` broadcasts a side only after counting it against a row limit; beyond the limit it
leaves the choice to the optimizer (sort-merge, or AQE's runtime switch). ``join_skewed`` splits a
join whose probe side may hold a few very hot keys: hot keys (those above a share of the rows,
so at most 1/share of them exist) are joined against a broadcast of just their matching rows, and
the rest takes an ordinary shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def is_small(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1 rows)."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_bounded(big: DataFrame, small: DataFrame, on, how: str = "inner", max_rows: int = 1_000_000) -> DataFrame:
    """Join, broadcasting ``small`` only when it is proven to hold at most ``max_rows`` rows."""
    if how in ("inner", "left", "left_outer", "left_semi", "left_anti") and is_small(small, max_rows):
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def join_skewed(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "left",
    hot_share: float = 0.001,
) -> DataFrame:
    """Equi-join on ``key`` that survives a few keys holding a large share of ``big``.

    ``small`` must be unique on ``key``. Keys with more than ``hot_share`` of ``big``'s rows are
    found with one partial-aggregated count; there can be at most 1/hot_share of them, so their
    matching rows in ``small`` are a bounded broadcast. Other keys shuffle as usual.
    """
    total = big.count()
    threshold = max(int(total * hot_share), 10_000)
    hot = (
        big.where(F.col(key).isNotNull())
        .groupBy(key)
        .count()
        .where(F.col("count") > threshold)
        .select(key)
    )
    hot_keys = [r[0] for r in hot.collect()]
    if not hot_keys:
        return big.join(small, key, how)
    is_hot = F.col(key).isin(hot_keys)
    hot_small = small.where(is_hot)
    hot_part = big.where(is_hot).join(F.broadcast(hot_small), key, how)
    cold_part = big.where(~is_hot | F.col(key).isNull()).join(small.where(~is_hot), key, how)
    return hot_part.unionByName(cold_part)
