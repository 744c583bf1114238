"""Terminology: concept-map lookups, ordered coding resolution and the reverse lookups for export.

The concept map is a dimension table. It is joined with a broadcast only after its row count is
checked (``join_bounded``); a larger map falls back to a shuffle join. Coding resolution explodes
each coded element's candidate codings with their attempt number, joins them to the map and keeps
the first mapped attempt per element, so the work is a join plus one narrow aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinspark.constants import STRUCTURAL_CONSTANTS, VOCABULARY_BY_SYSTEM
from clinspark.functions.text import code_map
from clinspark.operators.joins import join_bounded

MAP_BROADCAST_ROWS = 5_000_000
KNOWN_SYSTEMS = list(VOCABULARY_BY_SYSTEM)

_HIT_FIELDS = [
    "target_concept_id",
    "source_concept_id",
    "target_vocabulary_id",
    "target_domain_id",
    "resolution",
    "target_concept_name",
    "source_code",
]


def known_vocabulary(system: Column) -> Column:
    return code_map(system, VOCABULARY_BY_SYSTEM)


def concept_lookup(codings: DataFrame, map_rows: DataFrame, system: str = "system", code: str = "code") -> DataFrame:
    """Add the lookup result of each (system, code) row.

    Exact (system, code) match first; else, for the six known systems, the row with that
    vocabulary and code (highest line wins); else concept 0 'unresolved'. An empty code is a miss.
    Adds concept_id, source_concept_id, vocabulary_id, domain_id, resolution, concept_name, mapped.
    """
    exact = map_rows.select(
        F.coalesce(F.col("source_system"), F.lit("")).alias("_x_sys"),
        F.col("source_code").alias("_x_code"),
        F.struct(*_HIT_FIELDS).alias("_exact"),
    )
    by_vocab = (
        map_rows.where(F.coalesce(F.col("target_vocabulary_id"), F.lit("")) != "")
        .groupBy(F.col("target_vocabulary_id").alias("_v_vocab"), F.col("source_code").alias("_v_code"))
        .agg(F.max_by(F.struct(*_HIT_FIELDS), "line_no").alias("_byvocab"))
    )
    c = codings.withColumn("_sys", F.coalesce(F.col(system), F.lit(""))).withColumn("_vocab", known_vocabulary(F.col(system)))
    c = join_bounded(
        c, exact, (c["_sys"] == exact["_x_sys"]) & (c[code] == exact["_x_code"]), "left", MAP_BROADCAST_ROWS
    ).drop("_x_sys", "_x_code")
    c = join_bounded(
        c, by_vocab, (c["_vocab"] == by_vocab["_v_vocab"]) & (c[code] == by_vocab["_v_code"]), "left", MAP_BROADCAST_ROWS
    ).drop("_v_vocab", "_v_code")
    has_code = F.coalesce(F.col(code), F.lit("")) != ""
    m = F.when(has_code, F.coalesce(F.col("_exact"), F.col("_byvocab")))
    out = (
        c.withColumn("_m", m)
        .withColumn("concept_id", F.coalesce(F.col("_m.target_concept_id"), F.lit(0)).cast("long"))
        .withColumn("source_concept_id", F.coalesce(F.col("_m.source_concept_id"), F.lit(0)).cast("long"))
        .withColumn(
            "vocabulary_id",
            F.when(F.col("_m").isNotNull(), F.coalesce(F.col("_m.target_vocabulary_id"), F.lit(""))).otherwise(
                F.coalesce(F.col("_vocab"), F.lit(""))
            ),
        )
        .withColumn("domain_id", F.col("_m.target_domain_id"))
        .withColumn("resolution", F.coalesce(F.col("_m.resolution"), F.lit("unresolved")))
        .withColumn("concept_name", F.col("_m.target_concept_name"))
        .withColumn("mapped", F.col("concept_id") != 0)
    )
    return out.drop("_exact", "_byvocab", "_m", "_sys", "_vocab")


def candidate_codings(codings: Column) -> Column:
    """Known-system codings in order, then every coding in order (a coding can appear twice)."""
    known = F.filter(codings, lambda c: c["system"].isin(KNOWN_SYSTEMS))
    return F.concat(F.coalesce(known, F.array()), F.coalesce(codings, F.array()))


def resolve_concepts(elements: DataFrame, keys: list[str], concept: str, map_rows: DataFrame, hint: str | None):
    """Pick the concept of each coded element: first mapped candidate coding wins.

    ``elements`` has ``keys`` and a CodeableConcept struct column ``concept``. Returns
    (resolved, attempts): resolved has keys + concept_id, source_concept_id, source_code,
    domain_id, vocabulary_id, attempts; attempts has one row per lookup made (up to and
    including the winner) with the domain hint, for coverage accounting. With ``hint`` None the
    hint is taken from a ``hint`` key column.
    """
    codings = F.col(concept)["coding"]
    ex = elements.select(
        *keys,
        F.get(codings, 0)["code"].alias("_first_code"),
        F.posexplode_outer(candidate_codings(codings)).alias("attempt", "_c"),
    )
    ex = ex.select(*keys, "_first_code", "attempt", F.col("_c.system").alias("system"), F.col("_c.code").alias("code"))
    looked = concept_lookup(ex, map_rows)
    is_attempt = F.col("attempt").isNotNull()
    win_order = F.when(F.col("mapped") & is_attempt, F.col("attempt"))
    agg = looked.groupBy(*keys).agg(
        F.min(win_order).alias("_win"),
        F.count(F.when(is_attempt, 1)).alias("_n"),
        F.min_by(F.struct("concept_id", "source_concept_id", "code", "domain_id", "vocabulary_id", "resolution"), win_order).alias("_w"),
        F.first("_first_code").alias("_first_code"),
    )
    won = F.col("_win").isNotNull()
    resolved = agg.select(
        *keys,
        F.when(won, F.col("_w.concept_id")).otherwise(F.lit(0)).cast("long").alias("concept_id"),
        F.when(won, F.col("_w.source_concept_id")).otherwise(F.lit(0)).cast("long").alias("source_concept_id"),
        F.when(won, F.col("_w.code")).otherwise(F.col("_first_code")).alias("source_code"),
        F.when(won, F.col("_w.domain_id")).alias("domain_id"),
        F.when(won, F.col("_w.vocabulary_id")).alias("vocabulary_id"),
        F.when(won, F.col("_win") + 1).otherwise(F.col("_n")).cast("int").alias("attempts"),
    )
    hints = [] if hint is None else [F.lit(hint).alias("hint")]
    return resolved, _lookups_made(looked.where(is_attempt), keys, win_order).select(*keys, "attempt", *hints, "system", "code", "vocabulary_id", "mapped")


def _lookups_made(looked: DataFrame, keys: list[str], win_order: Column) -> DataFrame:
    """Lookups up to the first match of each element; later codings are not looked up."""
    first_match = F.min(win_order).over(Window.partitionBy(*keys))
    return looked.withColumn("_win", first_match).where(F.col("attempt") <= F.coalesce("_win", "attempt"))


def resolve_roles(rows: DataFrame, keys: list[str], roles: dict[str, tuple[str, Column]], map_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Resolve several coded values of each row with one pass over the concept map.

    ``roles`` gives for each result column the domain hint and the candidate codings, which are
    tried in order. Returns (resolved, attempts). Resolved has the ``keys`` and a struct for each
    role with the first mapped coding, null if there is none; rows without codings are absent.
    Attempts are those of ``resolve_concepts``.
    """

    def tagged(role: str, hint: str, codings: Column) -> Column:
        label = [F.lit(role).alias("role"), F.lit(hint).alias("hint")]
        each = F.transform(codings, lambda c, i: F.struct(*label, i.alias("attempt"), c["system"].alias("system"), c["code"].alias("code")))
        return F.coalesce(each, F.array())

    codings = F.concat(*(tagged(role, hint, c) for role, (hint, c) in roles.items()))
    looked = concept_lookup(rows.select(*keys, F.inline(codings)), map_rows)
    win_order = F.when(F.col("mapped"), F.col("attempt"))
    found = F.struct("concept_id", "source_concept_id", "code", "domain_id")
    resolved = looked.groupBy(*keys).agg(*(F.min_by(found, F.when(F.col("role") == role, win_order)).alias(role) for role in roles))
    attempts = _lookups_made(looked, [*keys, "role"], win_order)
    return resolved, attempts.select(*keys, "attempt", "hint", "system", "code", "vocabulary_id", "mapped")


def code_system_recover(map_rows: DataFrame) -> DataFrame:
    """Source code -> system URI of its first map row (lowest line)."""
    return (
        map_rows.where(F.coalesce(F.col("source_code"), F.lit("")) != "")
        .groupBy("source_code")
        .agg(F.min_by("source_system", "line_no").alias("system"))
    )


def concept_vocabulary_lookup(map_rows: DataFrame) -> DataFrame:
    """Concept id (target or source, non-zero) -> target vocabulary of its first map row."""
    ids = map_rows.select(
        "line_no",
        "target_vocabulary_id",
        F.explode(F.array("target_concept_id", "source_concept_id")).alias("concept_id"),
    ).where(F.col("concept_id") != 0)
    return ids.groupBy("concept_id").agg(F.min_by("target_vocabulary_id", "line_no").alias("vocabulary_id"))


def declared_concepts(map_rows: DataFrame) -> DataFrame:
    """Concept ids the map and the structural constants can justify, without 0."""
    spark = map_rows.sparkSession
    constants = spark.createDataFrame([(int(c),) for c in STRUCTURAL_CONSTANTS], "concept_id long")
    from_map = map_rows.select(F.explode(F.array("target_concept_id", "source_concept_id")).alias("concept_id"))
    return from_map.unionByName(constants).where(F.col("concept_id") != 0).distinct()


def coverage(attempts: DataFrame) -> DataFrame:
    """Mapped/unmapped counts and share per domain hint, per vocabulary and overall.

    Long form: (scope, name, mapped, unmapped, lookups, mapped_share) with scope 'domain',
    'vocabulary' or 'overall'. Shares are exact ratios rounded half-even to 4 places.
    """
    a = attempts.select(
        "hint",
        F.when(F.coalesce(F.col("vocabulary_id"), F.lit("")) == "", F.lit("(unknown)")).otherwise(F.col("vocabulary_id")).alias("vocab"),
        F.col("mapped").cast("int").alias("m"),
    )
    agg = a.cube("hint", "vocab").agg(
        F.sum("m").alias("mapped"), F.count(F.lit(1)).alias("lookups"), F.grouping_id().alias("gid")
    )
    scoped = agg.where(F.col("gid").isin(1, 2, 3)).select(
        F.when(F.col("gid") == 1, F.lit("domain")).when(F.col("gid") == 2, F.lit("vocabulary")).otherwise(F.lit("overall")).alias("scope"),
        F.when(F.col("gid") == 1, F.col("hint")).when(F.col("gid") == 2, F.col("vocab")).otherwise(F.lit("(all)")).alias("name"),
        F.col("mapped").cast("long").alias("mapped"),
        (F.col("lookups") - F.col("mapped")).cast("long").alias("unmapped"),
        F.col("lookups").cast("long").alias("lookups"),
    )
    return scoped.withColumn(
        "mapped_share", F.coalesce(F.bround(F.try_divide(F.col("mapped"), F.col("lookups")), 4), F.lit(0.0))
    )


def unmapped_codes(attempts: DataFrame) -> DataFrame:
    """Occurrences of each unmapped (vocabulary or else system, code)."""
    misses = attempts.where(~F.col("mapped"))
    label = F.when(F.coalesce(F.col("vocabulary_id"), F.lit("")) != "", F.col("vocabulary_id")).otherwise(
        F.coalesce(F.col("system"), F.lit(""))
    )
    return misses.groupBy(label.alias("vocabulary"), F.coalesce(F.col("code"), F.lit("")).alias("code")).agg(
        F.count(F.lit(1)).alias("occurrences")
    )


def top_unmapped_codes(attempts: DataFrame, k: int = 25) -> DataFrame:
    """The k most frequent unmapped codes, ties by (vocabulary, code); rank from 1."""
    counted = unmapped_codes(attempts)
    top = counted.orderBy(F.col("occurrences").desc(), "vocabulary", "code").limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("occurrences").desc(), "vocabulary", "code")).alias("rank"),
        "vocabulary",
        "code",
        "occurrences",
    )


def current_concepts(ids: DataFrame, concepts: DataFrame, relationships: DataFrame) -> DataFrame:
    """(concept_id, current_id, domain_id): what stands for each distinct id of ``ids`` today.

    A valid standard concept stands for itself, another one for the lowest such concept that it maps
    to in one step. Where there is none, ``current_id`` is 0 and ``domain_id`` NULL.
    """
    valid = F.coalesce("invalid_reason", F.lit("")).isin("", "V")
    standard = concepts.where((F.col("standard_concept") == "S") & valid).groupBy(F.col("concept_id").alias("current_id")).agg(F.min("domain_id").alias("domain_id"))
    used = ids.where("concept_id is not null").distinct()
    steps = relationships.where("relationship_id = 'Maps to'").select(F.col("concept_id_1").alias("concept_id"), F.col("concept_id_2").alias("current_id"), F.lit(1).alias("step"))
    ways = used.select("concept_id", F.col("concept_id").alias("current_id"), F.lit(0).alias("step")).unionByName(steps.join(used, "concept_id", "left_semi"))
    best = ways.join(standard, "current_id").groupBy("concept_id").agg(F.min(F.struct("step", "current_id", "domain_id")).alias("best"))
    return used.join(best, "concept_id", "left").select("concept_id", F.coalesce("best.current_id", F.lit(0)).cast("long").alias("current_id"), "best.domain_id")


def refresh_measurements(measurements: DataFrame, current: DataFrame) -> DataFrame:
    """Measurements with current concepts, plus ``domain_id`` and ``outcome`` of the measured concept.

    ``current`` comes from ``current_concepts``. A measurement without a current concept is tried
    again by its source concept. Source columns stay as they are, and so does NULL.
    """
    out = measurements
    for column in ("measurement_concept_id", "value_as_concept_id", "unit_concept_id", "measurement_source_concept_id"):
        found = current.select(F.col("concept_id").cast("long").alias(f"_{column}"), F.struct("current_id", "domain_id").alias(f"_new_{column}"))
        out = out.join(found, F.col(column) == F.col(f"_{column}"), "left")
    own, source, old = F.col("_new_measurement_concept_id"), F.col("_new_measurement_source_concept_id"), F.col("measurement_concept_id")
    measured = F.when((own["current_id"] == 0) & source.isNotNull(), source).otherwise(own)
    new = {"measurement_concept_id": measured["current_id"]} | {c: F.col(f"_new_{c}.current_id") for c in ("value_as_concept_id", "unit_concept_id")}
    outcome = F.when(old.eqNullSafe(measured["current_id"]), "kept").when(measured["current_id"] == 0, "cleared").otherwise("replaced")
    kept = [new[c].cast(measurements.schema[c].dataType).alias(c) if c in new else F.col(c) for c in measurements.columns]
    return out.select(*kept, measured["domain_id"].alias("domain_id"), outcome.alias("outcome"))
