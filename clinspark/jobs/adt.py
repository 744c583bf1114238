"""ADT feed jobs: message and segment tables, triage, Patient/Encounter building and merging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinspark.jobs.context import stager_for, table
from clinspark.plans.adt import AdtFeed

_FEEDS: dict[tuple[str, str, str], AdtFeed] = {}


def adt_feed(spark: SparkSession, base_dir: str, order: str = "file") -> AdtFeed:
    key = (spark.sparkContext.applicationId, base_dir, order)
    if key not in _FEEDS:
        _FEEDS[key] = AdtFeed(table(spark, base_dir, "hl7_files"), stager_for(spark, base_dir), order=order)
    return _FEEDS[key]


def forget_feeds() -> None:
    _FEEDS.clear()


def hl7_message_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    return adt_feed(spark, base_dir).messages.select("file_path", "msg_pos", "received_at", "raw")


def hl7_rejected_chunks(spark: SparkSession, base_dir: str) -> DataFrame:
    return adt_feed(spark, base_dir).rejected_chunks


def hl7_segment_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return adt_feed(spark, base_dir).segments.select(
        "file_path", "msg_pos", "seg_pos", "name", "fields", "message_type", "trigger", "control_id"
    )


def adt_triage(spark: SparkSession, base_dir: str) -> DataFrame:
    return adt_feed(spark, base_dir).triaged.select("file_path", "msg_pos", "trigger", "mrn", "reject_reason")


def adt_patient(spark: SparkSession, base_dir: str) -> DataFrame:
    return adt_feed(spark, base_dir).patients.select(
        "file_path", "msg_pos", "id", "family", "given", "gender", "birth_date", "deceased", "race", "ethnicity",
        "state", "postal_code",
    )


def adt_encounter(spark: SparkSession, base_dir: str) -> DataFrame:
    e = adt_feed(spark, base_dir).encounters.where(F.col("start").isNotNull())
    return e.select("file_path", "msg_pos", "id", "patient_id", "visit_number", "status", "class", "start", "end", "admission_type")


def adt_warnings(spark: SparkSession, base_dir: str) -> DataFrame:
    return adt_feed(spark, base_dir).warnings


def adt_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    m = adt_feed(spark, base_dir).merged
    return m.select("resource_type", "id", F.col("first_seen").cast("long"), F.col("messages").cast("long"), "resource")


def adt_feed_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return adt_feed(spark, base_dir).summary()


def adt_to_fhir(spark: SparkSession, base_dir: str) -> DataFrame:
    """One transaction Bundle per patient, also written as NDJSON of Bundles.

    The feed summary and the rejected messages with their reasons are written beside them.
    """
    feed = adt_feed(spark, base_dir)
    feed.stager.stage(feed.summary(), "adt_summary")
    rejected = feed.triaged.where(F.col("reject_reason").isNotNull())
    feed.stager.stage(rejected.select("file_path", "msg_pos", "message_type", "trigger", "reject_reason"), "adt_rejected")
    bundles = feed.stager.stage(feed.bundles(), "adt_bundles")
    bundles.select(F.col("bundle").alias("value")).write.mode("overwrite").text(feed.stager.path("adt_bundles_json"))
    return bundles
