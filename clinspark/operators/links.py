"""Event links: person, visit, provider and care site of each clinical resource.

Every candidate reference of every event is laid out as one narrow row
``(pos, resource_type, role, rank, ref)``. One join with the resolved references and one join with
the minted keys serve all links; a single aggregation per resource then applies the ordered
fallback rules (first candidate that yields an id, first known provider, ...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinspark.functions.fhirjson import object_or_list

_ACTOR = "struct<reference:string,actor:struct<reference:string>>"
PROVIDER_ROLES = ["performer", "requester", "recorder", "asserter"]
_RANK_STRIDE = 1_000_000


_CANDIDATES = "array<struct<role:string,rank:bigint,ref:string>>"


def _candidate(role: str, rank, ref) -> F.Column:
    return F.struct(F.lit(role).alias("role"), rank.cast("long").alias("rank"), ref.alias("ref"))


def _actor_candidate(base: int):
    """Candidate of a performer-like item ``{reference}`` or ``{actor: {reference}}`` at rank base+k."""

    def make(item, k):
        ref = F.when(item["actor"].isNotNull(), item["actor"]["reference"]).otherwise(item["reference"])
        return _candidate("other", F.lit(base) + k, ref)

    return make


def _or_none(candidates: F.Column) -> F.Column:
    return F.coalesce(candidates, F.array().cast(_CANDIDATES))


def event_references(typed: DataFrame, resource_type: str) -> DataFrame:
    """Candidate references of one event type's parsed rows (pos, r).

    All candidates of a row are laid out as one array and exploded once, so the parsed resource
    is read by a single projection.
    """
    r = F.col("r")
    person_ref = F.when(r["subject"].isNotNull(), r["subject"]["reference"]).otherwise(r["patient"]["reference"])
    parts = [
        F.array(_candidate("person", F.lit(0), person_ref)),
        F.array(
            _candidate("visit", F.lit(0), r["encounter"]["reference"]),
            _candidate("visit", F.lit(1), r["context"]["reference"]),
        ),
        _or_none(F.transform(r["participant"], lambda p, k: _candidate("participant", k, p["individual"]["reference"]))),
    ]
    for i, role in enumerate(PROVIDER_ROLES):
        parts.append(_or_none(F.transform(object_or_list(r[role], _ACTOR), _actor_candidate(i * _RANK_STRIDE))))
    out = typed.select("pos", F.explode(F.concat(*parts)).alias("c")).select("pos", "c.role", "c.rank", "c.ref")
    return out.withColumn("resource_type", F.lit(resource_type)).where(F.coalesce(F.col("ref"), F.lit("")) != "")


def key_lookup_table(role: F.Column) -> F.Column:
    return (
        F.when(role == "person", F.lit("person"))
        .when(role == "visit", F.lit("visit_occurrence"))
        .otherwise(F.lit("provider"))
    )


def key_source_prefix(role: F.Column) -> F.Column:
    return (
        F.when(role == "person", F.lit("Patient/"))
        .when(role == "visit", F.lit("Encounter/"))
        .otherwise(F.lit("Practitioner/"))
    )


def attach_keys(ref_ids: DataFrame, keys: DataFrame) -> DataFrame:
    """Add ``key``: the surrogate key of the resolved id in the table the role points at."""
    has_id = F.coalesce(F.col("id"), F.lit("")) != ""
    r = ref_ids.withColumn("table_name", key_lookup_table(F.col("role"))).withColumn(
        "source_key", F.when(has_id, F.concat(key_source_prefix(F.col("role")), F.col("id")))
    )
    k = keys.select("table_name", "source_key", "key")
    return r.join(k, ["table_name", "source_key"], "left")


def aggregate_links(keyed: DataFrame) -> DataFrame:
    """Per resource: ref, person_id, visit_occurrence_id, provider_id by the ordered rules."""
    role = F.col("role")
    has_id = F.coalesce(F.col("id"), F.lit("")) != ""
    visit_order = F.when((role == "visit") & has_id, F.col("rank"))
    part_order = F.when((role == "participant") & has_id, F.col("rank"))
    other_order = F.when((role == "other") & F.col("key").isNotNull(), F.col("rank"))
    agg = keyed.groupBy("pos", "resource_type").agg(
        F.max(F.when(role == "person", F.col("ref"))).alias("ref"),
        F.max(F.when(role == "person", F.col("key"))).alias("person_id"),
        F.min_by("key", visit_order).alias("visit_occurrence_id"),
        F.min(part_order).alias("_part"),
        F.min_by("key", part_order).alias("_part_key"),
        F.min_by("key", other_order).alias("_other_key"),
    )
    provider = F.when(F.col("_part").isNotNull(), F.col("_part_key")).otherwise(F.col("_other_key"))
    return agg.select("pos", "resource_type", "ref", "person_id", "visit_occurrence_id", provider.alias("provider_id"))
