"""Conformance jobs over a stored CDM extract (tables named ``cdm_<table>`` in a data folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinspark import constants as K
from clinspark.jobs.context import stager_for, table
from clinspark.operators import quality as Q
from clinspark.operators import terminology as T
from clinspark.plans.load import CDM_TABLES
from clinspark.session import read_table_if_present
from clinspark.sources.concept_map import scan_concept_map


def cdm_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The CDM tables present in the folder as ``cdm_<name>.parquet``."""
    out = {}
    for name in CDM_TABLES:
        frame = read_table_if_present(spark, base_dir, f"cdm_{name}")
        if frame is not None:
            out[name] = frame
    return out


def _declared(spark: SparkSession, base_dir: str) -> DataFrame:
    rows, _ = scan_concept_map(table(spark, base_dir, "concept_map_csv"))
    return T.declared_concepts(rows)


def _checks(spark: SparkSession, base_dir: str) -> Q.Conformance:
    return Q.Conformance(cdm_tables(spark, base_dir), spark)


def _select(df: DataFrame, *extra: str) -> DataFrame:
    return df.select("check", "target", "severity", "examined", "failures", "passed", *extra)


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    return _select(_checks(spark, base_dir).not_null())


def check_varchar_length(spark: SparkSession, base_dir: str) -> DataFrame:
    return _select(_checks(spark, base_dir).varchar_length(), "examples")


def check_temporal_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return _select(_checks(spark, base_dir).temporal_order())


def check_primary_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return _select(_checks(spark, base_dir).primary_key())


def check_foreign_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return _select(_checks(spark, base_dir).foreign_key())


def check_foreign_key_not_applicable(spark: SparkSession, base_dir: str) -> DataFrame:
    row = _checks(spark, base_dir).foreign_key_not_applicable()
    return row.select("check", "target", "severity", "detail", "examined", "failures", "passed")


def check_concept_declared(spark: SparkSession, base_dir: str) -> DataFrame:
    checks = Q.Conformance(cdm_tables(spark, base_dir), spark, _declared(spark, base_dir))
    return _select(checks.concept_declared(), "examples")


def check_event_after_birth(spark: SparkSession, base_dir: str) -> DataFrame:
    return _select(_checks(spark, base_dir).event_after_birth())


def check_event_in_period(spark: SparkSession, base_dir: str) -> DataFrame:
    return _select(_checks(spark, base_dir).event_in_period())


def check_visit_person(spark: SparkSession, base_dir: str) -> DataFrame:
    return _select(_checks(spark, base_dir).visit_person())


def check_death_last_event(spark: SparkSession, base_dir: str) -> DataFrame:
    return _select(_checks(spark, base_dir).death_last_event())


def check_person_has_period(spark: SparkSession, base_dir: str) -> DataFrame:
    return _select(_checks(spark, base_dir).person_has_period())


def conformance_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """All check rows, written once as a table (with examples) and read back."""
    stager = stager_for(spark, base_dir)
    checks = Q.Conformance(cdm_tables(spark, base_dir), spark, _declared(spark, base_dir), stager)
    return stager.stage(checks.run_all(), "conformance_results")


def conformance_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.gate(conformance_results(spark, base_dir))


def conformance_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.summary(conformance_results(spark, base_dir))


# ------------------------------------------------------------ derived CDM columns
def preceding_visit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each visit's previous visit of the same person (start time, then id).

    The visit table is also written with the column filled.
    """
    visits_with_preceding(spark, base_dir)
    return preceding_visits(table(spark, base_dir, "cdm_visit_occurrence"))


def preceding_visits(visits: DataFrame) -> DataFrame:
    distinct = visits.dropDuplicates(["visit_occurrence_id"])
    start = F.coalesce(F.col("visit_start_datetime"), F.col("visit_start_date").cast("timestamp_ntz"))
    w = Window.partitionBy("person_id").orderBy(start, F.col("visit_occurrence_id"))
    return distinct.select(
        "visit_occurrence_id", "person_id", F.lag("visit_occurrence_id").over(w).alias("preceding_visit_occurrence_id")
    )


def visits_with_preceding(spark: SparkSession, base_dir: str) -> DataFrame:
    """The visit table rewritten with preceding_visit_occurrence_id filled (staged)."""
    visits = table(spark, base_dir, "cdm_visit_occurrence")
    prev = preceding_visits(visits).select("visit_occurrence_id", F.col("preceding_visit_occurrence_id").alias("_p"))
    filled = visits.join(prev, "visit_occurrence_id", "left").withColumn("preceding_visit_occurrence_id", F.col("_p")).drop("_p")
    return stager_for(spark, base_dir).stage(filled.select(*visits.columns), "visit_occurrence_with_preceding")


def observation_period_derive(spark: SparkSession, base_dir: str) -> DataFrame:
    """One period per person from the earliest and latest dates of their events."""
    tables = cdm_tables(spark, base_dir)
    cols = {
        "visit_occurrence": ["visit_start_date", "visit_end_date"],
        "condition_occurrence": ["condition_start_date", "condition_end_date"],
        "procedure_occurrence": ["procedure_date"],
        "drug_exposure": ["drug_exposure_start_date"],
        "measurement": ["measurement_date"],
        "observation": ["observation_date"],
        "death": ["death_date"],
    }
    parts = []
    for t, cs in cols.items():
        if t in tables:
            for c in cs:
                parts.append(tables[t].groupBy("person_id").agg(F.min(c).alias("lo"), F.max(c).alias("hi")))
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    spans = allp.where(F.col("person_id").isNotNull()).groupBy("person_id").agg(
        F.min("lo").alias("observation_period_start_date"), F.max("hi").alias("observation_period_end_date")
    ).where(F.col("observation_period_start_date").isNotNull())
    return spans.select(
        F.col("person_id").cast("long"), "observation_period_start_date", "observation_period_end_date",
        F.lit(K.TYPE_EHR).cast("int").alias("period_type_concept_id"),
    )
