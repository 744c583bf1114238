"""Pool two CDMs: one keeps its keys, the other's are moved behind them with every reference."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinspark.operators.keys import dense_number

# Key columns and the table whose keys they hold.
KEY_COLUMNS = {
    "person_id": "person",
    "visit_occurrence_id": "visit_occurrence",
    "preceding_visit_occurrence_id": "visit_occurrence",
    "measurement_id": "measurement",
    "observation_period_id": "observation_period",
    "provider_id": "provider",
    "care_site_id": "care_site",
    "location_id": "location",
}


def moved_keys(tables: dict[str, DataFrame], minted: DataFrame) -> DataFrame:
    """(omop_table, old_key, new_key) of every key that ``tables`` hold, as own key or reference.

    New keys follow the greatest one of the same table in ``minted`` (table_name, key), in the order
    of the old ones.
    """
    held = [
        frame.select(F.lit(target).alias("omop_table"), F.col(column).cast("long").alias("old_key")).where("old_key is not null").distinct()
        for frame in tables.values()
        for column, target in KEY_COLUMNS.items()
        if column in frame.columns
    ]
    ranked = dense_number(reduce(DataFrame.unionByName, held).distinct(), order=["old_key"], out="rank", group=["omop_table"])
    top = minted.groupBy(F.col("table_name").alias("omop_table")).agg(F.max("key").alias("top"))
    return ranked.join(top, "omop_table", "left").select("omop_table", "old_key", (F.coalesce("top", F.lit(0)) + F.col("rank")).cast("long").alias("new_key"))


def move(frame: DataFrame, keys: DataFrame) -> DataFrame:
    """``frame`` under its new keys; all else, NULL keys too, stays as it is."""
    out = frame
    for column, target in KEY_COLUMNS.items():
        if column in frame.columns:
            own = keys.where(F.col("omop_table") == target).select(F.col("old_key").alias(column), F.col("new_key").alias("_new"))
            out = out.join(own, column, "left").withColumn(column, F.col("_new")).drop("_new")
    return out.select(frame.columns)


def pool(first: dict[str, DataFrame], second: dict[str, DataFrame], keys: DataFrame) -> dict[str, DataFrame]:
    """All rows of both CDMs by table, those of ``second`` under their new keys."""
    moved = {name: move(frame, keys) for name, frame in second.items()}
    both = {name: first[name].unionByName(moved[name], allowMissingColumns=True) for name in first.keys() & moved.keys()}
    return first | moved | both
