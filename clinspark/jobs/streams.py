"""Streaming jobs over a data folder: the table file (or folder) is the landing area."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clinspark.jobs.context import stager_for
from clinspark.session import table_path
from clinspark.streaming.adt import adt_feed_stream as run_adt_stream
from clinspark.streaming.resources import resource_upsert as run_resource_upsert


def _landing(base_dir: str, name: str) -> tuple[str, str]:
    path = table_path(base_dir, name)
    if os.path.isdir(path):
        return path, "*.parquet"
    return base_dir, os.path.basename(path)


def adt_feed_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merged Patients and Encounters after streaming every ADT feed file in arrival order."""
    source, glob = _landing(base_dir, "hl7_files")
    st = stager_for(spark, base_dir)
    return run_adt_stream(spark, source, glob, st.path("adt_stream_store"), st.path("adt_stream_checkpoint"))


def resource_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current resource table after streaming every NDJSON export file."""
    source, glob = _landing(base_dir, "fhir_ndjson")
    st = stager_for(spark, base_dir)
    return run_resource_upsert(spark, source, glob, st.path("resource_store"), st.path("resource_checkpoint"))
