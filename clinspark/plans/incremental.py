"""Apply a new FHIR export to stored CDM tables with stable keys.

The stored tables' lineage says which resource each row came from. A resource that is exported again
replaces its own row under the same key, unless it gives no row now; a new one gets the next key after the stored maximum. Rows
of resources that the export doesn't hold stay as they are. Where lineage has no persons, they are
matched on ``person_source_value``, the FHIR Patient id, unless its 50 characters may be a cut id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinspark.operators.keys import dense_number
from clinspark.plans.load import FhirLoad
from clinspark.sources.snapshots import Snapshots

UPSERTED = ("person", "visit_occurrence", "measurement")
LINEAGE = "omop_table string, surrogate_key long, source_reference string"

# Link columns of the upserted tables and the table whose keys they hold.
LINKS = {
    "person_id": "person",
    "visit_occurrence_id": "visit_occurrence",
    "preceding_visit_occurrence_id": "visit_occurrence",
    "measurement_id": "measurement",
    "provider_id": "provider",
    "care_site_id": "care_site",
}


def _top(frames: list[DataFrame], columns: list[str]) -> int:
    """The largest stored key in any of the columns, 0 if there is none."""
    found = [f.agg(F.max(c)).first()[0] for f in frames for c in columns if c in f.columns]
    return int(max((k for k in found if k is not None), default=0))


def stable_keys(incoming: DataFrame, known: DataFrame, top: int) -> DataFrame:
    """(source_reference, load_key, key): known resources keep their key, others follow after ``top``.

    ``incoming`` has (source_reference, load_key), ``known`` (source_reference, surrogate_key).
    """
    first = known.groupBy("source_reference").agg(F.min("surrogate_key").alias("key"))
    both = incoming.join(first, "source_reference", "left")
    fresh = dense_number(both.where(F.col("key").isNull()).drop("key"), order=["load_key"], out="n")
    kept = both.where(F.col("key").isNotNull()).select("source_reference", "load_key", "key")
    return kept.unionByName(fresh.select("source_reference", "load_key", (F.lit(top) + F.col("n")).cast("long").alias("key")))


def incremental_upsert(load: FhirLoad, stored: dict[str, DataFrame], lineage: DataFrame | None = None) -> dict[str, DataFrame]:
    """Updated person, visit_occurrence and measurement tables, and the lineage to store with them."""
    st = load.stager
    known = lineage if lineage is not None else load.lineage.sparkSession.createDataFrame([], LINEAGE)
    value = F.col("person_source_value")
    by_value = stored["person"].where(F.length(value) < 50).select(
        F.lit("person").alias("omop_table"), F.col("person_id").cast("long").alias("surrogate_key"), F.concat(F.lit("Patient/"), value).alias("source_reference")
    )
    known = known.unionByName(by_value.join(known.where("omop_table = 'person'"), "source_reference", "left_anti").select(known.columns))

    keys: dict[str, DataFrame] = {}
    for table in dict.fromkeys(LINKS.values()):
        own = F.col("omop_table") == table
        columns = [c for c, target in LINKS.items() if target == table]
        top = max(_top(list(stored.values()), columns), _top([known.where(own)], ["surrogate_key"]))
        incoming = load.lineage.where(own).select("source_reference", F.col("surrogate_key").alias("load_key"))
        keys[table] = st.stage(stable_keys(incoming, known.where(own), top), f"stable_{table}_keys")

    out = {}
    for name, before in stored.items():
        rows = load.table(name)
        for column, table in LINKS.items():
            if column in rows.columns:
                mapped = keys[table].select(F.col("load_key").alias(column), F.col("key").alias("_key"))
                rows = rows.join(mapped, column, "left").withColumn(column, F.col("_key")).drop("_key")
        # A resource that gives no row this time, such as a patient without a birth date, replaces none.
        rows = st.stage(rows, f"incoming_{name}")
        kept = before.join(rows.select(f"{name}_id"), f"{name}_id", "left_anti")
        out[name] = kept.unionByName(rows.select(*(F.col(c).cast(before.schema[c].dataType) if c in rows.columns else F.lit(None).cast(before.schema[c].dataType).alias(c) for c in before.columns)))
    written = [k.select(F.lit(t).alias("omop_table"), F.col("key").alias("surrogate_key"), "source_reference") for t, k in keys.items()]
    new = reduce(DataFrame.unionByName, written)
    out["lineage"] = known.join(new, ["omop_table", "source_reference"], "left_anti").select(new.columns).unionByName(new)
    return out


def apply_export(load: FhirLoad, snapshots: Snapshots, initial: dict[str, DataFrame]) -> DataFrame:
    """Upsert ``load`` into the current version, or ``initial`` before the first, and commit the result.

    Returns ``omop_table``, ``before`` and ``after``, the rows of each table in both versions.
    """
    stored = snapshots.read() or dict(initial)
    lineage = stored.pop("lineage", None)
    before = {name: frame.count() for name, frame in stored.items()}
    snapshots.commit(incremental_upsert(load, stored, lineage))
    now = snapshots.read()
    return load.spark.createDataFrame([(name, n, now[name].count()) for name, n in before.items()], "omop_table string, before long, after long")
