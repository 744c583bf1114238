"""Written outputs of whole jobs over a folder: full CDM tables, condition eras, concept map file."""

import os
from datetime import timedelta

import pytest

from clinspark.cdm_schema import COLUMNS
from clinspark.jobs import adt, fhir, quality
from clinspark.jobs.context import fhir_load, stager_for


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_all_declared_columns_are_written(spark, folder):
    load = fhir_load(spark, folder)
    for row in fhir.cdm_table_write(spark, folder).collect():
        written = spark.read.parquet(load.stager.path(f"full_cdm/{row.table_name}"))
        assert written.columns == COLUMNS[row.table_name].split()
        assert (row.row_count, row.column_count) == (load.table(row.table_name).count(), len(written.columns))


def test_condition_eras_equal_a_plain_merge(spark, folder):
    spans = {}
    for r in fhir_load(spark, folder).table("condition_occurrence").where("condition_concept_id != 0").distinct().collect():
        start = r.condition_start_date
        spans.setdefault((r.person_id, r.condition_concept_id), []).append((start, max(start, r.condition_end_date or start)))
    expected = []
    for key, own in spans.items():
        eras = []
        for start, end in sorted(own):
            if eras and start - eras[-1][1] <= timedelta(days=30):
                eras[-1][1:] = [max(eras[-1][1], end), eras[-1][2] + 1]
            else:
                eras.append([start, end, 1])
        expected += [(*key, *era) for era in eras]
    assert expected
    assert sorted(tuple(r)[1:] for r in fhir.condition_era(spark, folder).collect()) == sorted(expected)


def test_visits_and_feed_reports_are_written(spark, folder):
    links = {r.visit_occurrence_id: r.preceding_visit_occurrence_id for r in quality.preceding_visit(spark, folder).collect()}
    visits = spark.read.parquet(stager_for(spark, folder).path("visit_occurrence_with_preceding"))
    assert {r.visit_occurrence_id: r.preceding_visit_occurrence_id for r in visits.collect()} == links
    adt.adt_to_fhir(spark, folder)
    stager = adt.adt_feed(spark, folder).stager
    assert spark.read.parquet(stager.path("adt_rejected")).where("reject_reason is null").count() == 0
    assert spark.read.parquet(stager.path("adt_summary")).where("kind = 'total'").count() == 1
