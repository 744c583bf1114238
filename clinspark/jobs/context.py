"""Shared inputs of the jobs: the tables of one data folder and the load built from them.

A job takes ``(spark, base_dir)`` where ``base_dir`` holds one Parquet dataset per table. Loads
are memoised per session and folder so that several jobs over the same folder reuse the staged
stages instead of rebuilding them; ``forget_loads`` drops the memo (each job is then cold).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from clinspark.plans.load import FhirLoad
from clinspark.session import Stager, read_table

_LOADS: dict[tuple[str, str, str], FhirLoad] = {}
_STAGERS: dict[tuple[str, str], Stager] = {}

DEFAULT_SOURCE_NAME = "FHIR R4 bulk export"
DEFAULT_HOLDER = "clinspark"


def _app(spark: SparkSession) -> str:
    return spark.sparkContext.applicationId


def stager_for(spark: SparkSession, base_dir: str) -> Stager:
    key = (_app(spark), base_dir)
    if key not in _STAGERS:
        _STAGERS[key] = Stager(spark)
    return _STAGERS[key]


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def fhir_load(spark: SparkSession, base_dir: str, variant: str = "fhir", release_date: _dt.date | None = None) -> FhirLoad:
    """The load of the folder's FHIR NDJSON and Bundle tables with its concept map."""
    key = (_app(spark), base_dir, variant)
    if key not in _LOADS:
        _LOADS[key] = FhirLoad(
            spark,
            table(spark, base_dir, "fhir_ndjson"),
            table(spark, base_dir, "fhir_bundles"),
            table(spark, base_dir, "concept_map_csv"),
            stager=Stager(spark),
            source_name=DEFAULT_SOURCE_NAME,
            holder=DEFAULT_HOLDER,
            release_date=release_date,
        )
    return _LOADS[key]


def remember_load(spark: SparkSession, base_dir: str, variant: str, load: FhirLoad) -> FhirLoad:
    _LOADS[(_app(spark), base_dir, variant)] = load
    return load


def forget_loads() -> None:
    _LOADS.clear()
    _STAGERS.clear()
