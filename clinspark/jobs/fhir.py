"""Jobs over FHIR input: scans, reference resolution, keys, the CDM mappers and load metrics.

Each function takes ``(spark, base_dir)`` and returns a DataFrame; see the module docstrings of
``clinspark.plans.load`` and ``clinspark.operators`` for how the work is distributed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinspark.cdm_schema import COLUMNS, column_type
from clinspark.functions.fhirjson import CONCEPT, json_elements
from clinspark.jobs.context import fhir_load
from clinspark.operators import terminology as T
from clinspark.plans.load import CDM_TABLES


# ---------------------------------------------------------------------------- scans
def fhir_ndjson_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bulk-export NDJSON lines -> one row per resource (rejects: ``FhirLoad.ndjson_rejects``)."""
    return fhir_load(spark, base_dir).ndjson_resources.select("source_file", "line_no", "resource_type", "id", "resource")


def fhir_bundle_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """JSON document tree -> one row per resource, Bundle entries unpacked."""
    return fhir_load(spark, base_dir).bundle_resources.select(
        "bundle_path", "entry_pos", "full_url", "resource_type", "id", "resource"
    )


def fhir_ndjson_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return fhir_load(spark, base_dir).ndjson_rejects


def fhir_bundle_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return fhir_load(spark, base_dir).bundle_quarantine


# ----------------------------------------------------------------------- references
def reference_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return fhir_load(spark, base_dir).index.select("kind", "key", "resource_type", "id", "pos")


def reference_resolve(spark: SparkSession, base_dir: str) -> DataFrame:
    return fhir_load(spark, base_dir).resolved


def unresolved_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed lookups per miss label, counting the attempts the load makes."""
    return fhir_load(spark, base_dir).unresolved_references()


# ----------------------------------------------------------------------------- keys
def surrogate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return fhir_load(spark, base_dir).surrogate_keys.select("table_name", "source_key", F.col("key").cast("long"))


def lineage_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return fhir_load(spark, base_dir).lineage


# -------------------------------------------------------------------------- mappers
def _table(spark, base_dir, name):
    return fhir_load(spark, base_dir).table(name)


def map_care_site(spark: SparkSession, base_dir: str) -> DataFrame:
    return _table(spark, base_dir, "care_site")


def map_provider(spark: SparkSession, base_dir: str) -> DataFrame:
    return _table(spark, base_dir, "provider")


def map_person(spark: SparkSession, base_dir: str) -> DataFrame:
    return _table(spark, base_dir, "person")


def location_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    return _table(spark, base_dir, "location")


def map_visit(spark: SparkSession, base_dir: str) -> DataFrame:
    return _table(spark, base_dir, "visit_occurrence")


def map_condition(spark: SparkSession, base_dir: str) -> DataFrame:
    return _table(spark, base_dir, "condition_occurrence")


def map_procedure(spark: SparkSession, base_dir: str) -> DataFrame:
    return _table(spark, base_dir, "procedure_occurrence")


def map_drug_request(spark: SparkSession, base_dir: str) -> DataFrame:
    return fhir_load(spark, base_dir).drug_request.drop("pos")


def map_immunization(spark: SparkSession, base_dir: str) -> DataFrame:
    return fhir_load(spark, base_dir).drug_immunization.drop("pos")


def map_measurement(spark: SparkSession, base_dir: str) -> DataFrame:
    return _table(spark, base_dir, "measurement")


def map_observation(spark: SparkSession, base_dir: str) -> DataFrame:
    return _table(spark, base_dir, "observation")


def map_death(spark: SparkSession, base_dir: str) -> DataFrame:
    return _table(spark, base_dir, "death")


def cdm_source_row(spark: SparkSession, base_dir: str) -> DataFrame:
    return _table(spark, base_dir, "cdm_source")


def load_observation_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """OBSERVATION_PERIOD of the load: per person, the earliest and latest date of its kept events.

    Visits span start to end, conditions start to end, procedures count by start only, drugs and
    observations by start, deaths by death date. A person with no dated event gets no period.
    """
    return _table(spark, base_dir, "observation_period")


def observation_explode(spark: SparkSession, base_dir: str) -> DataFrame:
    return fhir_load(spark, base_dir).observation_rows.select("pos", "source_key", "component_index", "code_json", "value_json")


def observation_route(spark: SparkSession, base_dir: str) -> DataFrame:
    return fhir_load(spark, base_dir).observation_routes


# ----------------------------------------------------------------------------- links
def link_person(spark: SparkSession, base_dir: str) -> DataFrame:
    return fhir_load(spark, base_dir).person_links.select("resource_type", "pos", "ref", F.col("person_id").cast("long"))


def link_visit(spark: SparkSession, base_dir: str) -> DataFrame:
    links = fhir_load(spark, base_dir).links
    return links.where(F.col("resource_type") != "Encounter").select(
        "resource_type", "pos", F.col("visit_occurrence_id").cast("long")
    )


def link_provider(spark: SparkSession, base_dir: str) -> DataFrame:
    return fhir_load(spark, base_dir).links.select("resource_type", "pos", F.col("provider_id").cast("long"))


def link_care_site(spark: SparkSession, base_dir: str) -> DataFrame:
    return fhir_load(spark, base_dir).care_site_links


def link_medication(spark: SparkSession, base_dir: str) -> DataFrame:
    return fhir_load(spark, base_dir).medication_links


# --------------------------------------------------------------------------- metrics
def resource_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resources per type (repeats included), flagged in or out of scope, plus a total row."""
    return fhir_load(spark, base_dir).resource_census()


def load_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long-form load report: (section, name, value).

    Sections: 'cdm_rows' per table (zeros included), 'source_rows' per source resource type,
    'routing' per observation basis, 'keys' minted in total and 'concept_map' size.
    """
    L = fhir_load(spark, base_dir)
    rows = L.row_counts().select(F.lit("cdm_rows").alias("section"), F.col("omop_table").alias("name"), F.col("rows").alias("value"))
    by_src = L.rows_by_source_type().select(F.lit("source_rows").alias("section"), F.col("resource_type").alias("name"), F.col("cdm_rows").cast("long").alias("value"))
    routing = L.observation_kept.groupBy("basis").agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("routing").alias("section"), F.col("basis").alias("name"), F.col("value").cast("long")
    )
    keys = L.surrogate_keys.agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("keys").alias("section"), F.lit("minted").alias("name"), F.col("value").cast("long")
    )
    cmap = L.concept_map.agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("concept_map").alias("section"), F.lit("rows").alias("name"), F.col("value").cast("long")
    )
    return rows.unionByName(by_src).unionByName(routing).unionByName(keys).unionByName(cmap)


def load_warnings(spark: SparkSession, base_dir: str) -> DataFrame:
    return fhir_load(spark, base_dir).warnings


def terminology_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mapped and unmapped lookups and shares per domain hint, per vocabulary and overall."""
    L = fhir_load(spark, base_dir)
    cov = T.coverage(L.lookup_attempts)
    distinct = T.unmapped_codes(L.lookup_attempts).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("distinct_unmapped_codes").alias("scope"), F.lit("(all)").alias("name"),
        F.lit(None).cast("long").alias("mapped"), F.col("n").cast("long").alias("unmapped"),
        F.lit(None).cast("long").alias("lookups"), F.lit(None).cast("double").alias("mapped_share"),
    )
    return cov.unionByName(distinct)


def top_unmapped_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.top_unmapped_codes(fhir_load(spark, base_dir).lookup_attempts, 25)


def fhir_to_cdm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole load; writes the 13 CDM tables and the lineage table, returns rows per table."""
    L = fhir_load(spark, base_dir)
    lineage = L.written["lineage"].agg(F.lit("lineage").alias("omop_table"), F.count("*").alias("rows"))
    return L.row_counts().unionByName(lineage)


def cdm_table_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the 13 CDM tables with every declared column, and the lineage table beside them.

    Columns that the load doesn't fill are NULL in their declared type. Returns rows and columns
    of each written table.
    """
    L = fhir_load(spark, base_dir)
    L.stager.stage(L.lineage, "full_cdm/lineage")
    counts = []
    for name in CDM_TABLES:
        rows, columns = L.table(name), COLUMNS[name].split()
        full = rows.select(*(F.col(c) if c in rows.columns else F.lit(None).cast(column_type(c)).alias(c) for c in columns))
        written = L.stager.stage(full, f"full_cdm/{name}")
        counts.append(written.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"), F.lit(len(written.columns)).alias("column_count")))
    return reduce(DataFrame.unionByName, counts)


def condition_era(spark: SparkSession, base_dir: str, gap_days: int = 30) -> DataFrame:
    """Spans in which a person's same condition recurs within ``gap_days`` of its latest end.

    Unmapped conditions are left out; an end that is missing or before the start counts as the start.
    """
    start, end = F.col("condition_start_date"), F.col("condition_end_date")
    rows = fhir_load(spark, base_dir).table("condition_occurrence").where("condition_concept_id != 0 and condition_start_date is not null")
    rows = rows.select("person_id", "condition_concept_id", "condition_occurrence_id", start.alias("start"), F.greatest(start, end).alias("end"))
    group = Window.partitionBy("person_id", "condition_concept_id").orderBy("start", "end", "condition_occurrence_id")
    latest = F.max("end").over(group.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("latest").isNull() | (F.datediff("start", "latest") > gap_days), 1).otherwise(0)
    numbered = rows.withColumn("latest", latest).withColumn("era", F.sum(begins).over(group))
    eras = numbered.groupBy("person_id", "condition_concept_id", "era").agg(
        F.min("start").alias("condition_era_start_date"),
        F.max("end").alias("condition_era_end_date"),
        F.count_distinct("condition_occurrence_id").alias("condition_occurrence_count"),
    )
    return eras.select(
        F.monotonically_increasing_id().alias("condition_era_id"),
        "person_id",
        F.col("condition_concept_id").cast("int"),
        "condition_era_start_date",
        "condition_era_end_date",
        "condition_occurrence_count",
    )


# ------------------------------------------------------------------------- coding
_ELEMENTS = {
    "Condition": "code",
    "Procedure": "code",
    "Observation": "code",
    "Immunization": "vaccineCode",
    "MedicationRequest": "medicationCodeableConcept",
    "Encounter": "type",
}


def codeable_concept_resolve(spark: SparkSession, base_dir: str) -> DataFrame:
    """The concept of each event resource's main coded element, with lookup attempts."""
    L = fhir_load(spark, base_dir)
    frames = []
    for rtype, element in _ELEMENTS.items():
        corp = L.corpus.where(F.col("resource_type") == rtype)
        if element == "type":
            cc = F.get(F.from_json("resource", f"struct<type:array<{CONCEPT}>>")["type"], 0)
        elif element == "medicationCodeableConcept":
            cc = F.from_json(F.from_json("resource", "struct<medicationCodeableConcept:string>")[element], CONCEPT)
        else:
            cc = F.from_json("resource", f"struct<{element}:{CONCEPT}>")[element]
        frames.append(corp.select("pos", F.lit(element).alias("element"), cc.alias("cc")))
    allf = frames[0]
    for f in frames[1:]:
        allf = allf.unionByName(f)
    resolved, _ = T.resolve_concepts(allf, ["pos", "element"], "cc", L.concept_map, "any")
    return resolved.select("pos", "element", "concept_id", "source_concept_id", "source_code", "attempts")


def concept_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct (system, code) of any coding element in the corpus, resolved through the map."""
    L = fhir_load(spark, base_dir)
    codings = L.corpus.select(F.explode(json_elements("resource", "coding")).alias("c"))
    system, code = (F.try_variant_get("c", f"$.{field}", "string") for field in ("system", "code"))
    distinct = codings.select(F.coalesce(system, F.lit("")).alias("system"), code.alias("code")).distinct()
    looked = T.concept_lookup(distinct, L.concept_map)
    return looked.select("system", "code", "concept_id", "source_concept_id", "vocabulary_id", "domain_id", "resolution", "mapped")
