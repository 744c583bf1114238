"""Export jobs: CDM rows back to FHIR resources, the NDJSON sink and structural validation.

Patient, Encounter and Observation exports read a stored CDM extract without lineage (ids are
the CDM keys). The other exports read the tables and lineage of the folder's own FHIR load, so
ids, subjects and encounters come back as the source system named them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinspark.jobs.context import fhir_load, stager_for, table
from clinspark.jobs.quality import cdm_tables
from clinspark.operators.export import Exporter, patient_bundles, structural_validation, write_ndjson
from clinspark.plans.load import CDM_TABLES
from clinspark.sources.concept_map import scan_concept_map


def extract_exporter(spark: SparkSession, base_dir: str) -> Exporter:
    rows, _ = scan_concept_map(table(spark, base_dir, "concept_map_csv"))
    return Exporter(cdm_tables(spark, base_dir), rows)


def load_exporter(spark: SparkSession, base_dir: str) -> Exporter:
    """Exporter over the folder's own load: its CDM tables and lineage, written once."""
    L = fhir_load(spark, base_dir)
    if getattr(L, "exporter", None) is None:
        tables = {name: df for name, df in L.written.items() if name not in ("cdm_source", "lineage")}
        L.exporter = Exporter(tables, L.concept_map, L.written["lineage"])
    return L.exporter


def clinical_exporter(spark: SparkSession, base_dir: str, name: str) -> Exporter:
    """Exporter over the load's conditions, procedures or drugs alone; Observations aren't mapped for it."""
    L = fhir_load(spark, base_dir)
    return Exporter({name: L.table(name)}, L.concept_map, L.clinical_lineage)


def lineage_restore(spark: SparkSession, base_dir: str) -> DataFrame:
    """FHIR ids and identifiers of all exported rows: of the load, by its lineage, and of the stored extract."""
    load = load_exporter(spark, base_dir).restored_ids().select(F.lit("load").alias("cdm"), "*")
    return load.unionByName(extract_exporter(spark, base_dir).restored_ids().select(F.lit("extract").alias("cdm"), "*"))


def export_bundle(spark: SparkSession, base_dir: str) -> DataFrame:
    """A transaction Bundle per person of the load, also written as text, one Bundle a line."""
    L = fhir_load(spark, base_dir)
    tables = {name: L.stager.stage(getattr(L, name), f"placed_{name}") for name in CDM_TABLES if name != "cdm_source"}
    exporter = Exporter(tables, L.concept_map, L.stager.stage(L.lineage, "placed_lineage"))
    # Entries are stored, not Bundles: Parquet would hold several copies of a large one in memory.
    bundles = patient_bundles(L.stager.stage(exporter.bundle_entries(), "bundle_entries"))
    bundles.select(F.col("bundle").alias("value")).write.mode("overwrite").text(L.stager.path("patient_bundles_json"))
    return bundles


def export_patient(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract_exporter(spark, base_dir).patients().select("id", "gender", "birth_date", "race_code", "ethnicity_code", "deceased", "resource")


def export_encounter(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract_exporter(spark, base_dir).encounters().select("id", "subject", "class_code", "start", "end", "type_code", "resource")


def export_observation(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract_exporter(spark, base_dir).observations().select(
        "id", "subject", "encounter", "effective", "code", "system", "value_number", "value_unit", "value_string",
        "range_low", "range_high", "resource",
    )


def export_condition(spark: SparkSession, base_dir: str) -> DataFrame:
    return clinical_exporter(spark, base_dir, "condition_occurrence").conditions().select(
        "id", "subject", "encounter", "code", "onset", "abatement", "clinical_status", "resource"
    )


def export_procedure(spark: SparkSession, base_dir: str) -> DataFrame:
    return clinical_exporter(spark, base_dir, "procedure_occurrence").procedures().select("id", "subject", "encounter", "code", "status", "start", "end", "resource")


def export_immunization(spark: SparkSession, base_dir: str) -> DataFrame:
    return clinical_exporter(spark, base_dir, "drug_exposure").immunizations().select("id", "patient", "encounter", "vaccine_code", "occurrence", "resource")


def export_medication_request(spark: SparkSession, base_dir: str) -> DataFrame:
    return clinical_exporter(spark, base_dir, "drug_exposure").medication_requests().select(
        "id", "subject", "encounter", "medication_code", "authored_on", "dosage_text", "quantity", "refills", "supply_days", "resource"
    )


def export_organization(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_exporter(spark, base_dir).organizations().select("id", "name", "city", "state", "postal_code", "resource")


def export_practitioner(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_exporter(spark, base_dir).practitioners().select("id", "name_text", "npi", "gender", "resource")


def fhir_ndjson_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every export of the stored extract as NDJSON per resource type; count per type."""
    resources = extract_exporter(spark, base_dir).all_resources()
    return write_ndjson(resources, stager_for(spark, base_dir).path("fhir_export"))


def fhir_structural_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    resources = extract_exporter(spark, base_dir).all_resources()
    return structural_validation(resources)


def load_structural_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column-rule validation of everything the folder's own load exports (nine types)."""
    resources = load_exporter(spark, base_dir).all_resources()
    return structural_validation(resources)


def exported_resources(spark: SparkSession, base_dir: str) -> DataFrame:
    """All resources exported from the folder's own load, staged once."""
    resources = load_exporter(spark, base_dir).all_resources()
    return stager_for(spark, base_dir).stage(resources.select("resource_type", "key", "id", "resource", "_part"), "load_exports")

