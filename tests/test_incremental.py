"""Incremental upsert: a repeated export changes only its own rows. All resources are made up."""

import json

import pytest

from clinspark.plans.incremental import apply_export, incremental_upsert
from clinspark.plans.load import FhirLoad
from clinspark.sources.snapshots import Snapshots

HEADER = "source_system,source_code,source_display,source_concept_id,target_concept_id,target_concept_name,target_domain_id,target_vocabulary_id,target_standard_concept,resolution,resolved_at,resolver"
LONG_ID = "x" * 49


def patient(i):
    return {"resourceType": "Patient", "id": i, "birthDate": "1971-11-02"}


def visit(i, who, day):
    return {"resourceType": "Encounter", "id": i, "subject": {"reference": f"Patient/{who}"}, "period": {"start": f"{day}T06:00:00Z", "end": f"{day}T07:00:00Z"}}


def load_of(spark, resources):
    lines = spark.createDataFrame([("feed.ndjson", n + 1, json.dumps(r)) for n, r in enumerate(resources)], "source_file string, line_no long, line string")
    return FhirLoad(spark, lines, None, spark.createDataFrame([(1, HEADER)], "line_no long, line string"))


@pytest.fixture(scope="module")
def first(spark):
    load = load_of(spark, [patient("a"), patient(LONG_ID + "1"), visit("v1", "a", "2019-04-01"), visit("v2", "a", "2019-05-01"), visit("v3", LONG_ID + "1", "2019-06-01")])
    return {t: load.stager.stage(load.table(t), f"first_{t}") for t in ("person", "visit_occurrence", "measurement")}, load.stager.stage(load.lineage, "first_lineage")


def by_key(frame, key):
    return {r[key]: r.asDict() for r in frame.collect()}


def test_one_changed_encounter_changes_one_row(spark, first):
    stored, lineage = first
    after = incremental_upsert(load_of(spark, [patient("a"), visit("v2", "a", "2020-01-01")]), stored, lineage)
    before, now = by_key(stored["visit_occurrence"], "visit_occurrence_id"), by_key(after["visit_occurrence"], "visit_occurrence_id")
    assert before.keys() == now.keys()
    changed = [k for k in now if now[k]["visit_start_date"] != before[k]["visit_start_date"]]
    assert len(changed) == 1 and str(now[changed[0]]["visit_start_date"]) == "2020-01-01"
    assert by_key(after["person"], "person_id").keys() == by_key(stored["person"], "person_id").keys()
    assert after["lineage"].count() == after["lineage"].select("omop_table", "source_reference").distinct().count()


def test_new_rows_are_added_without_lineage(spark, first):
    stored, _ = first
    after = incremental_upsert(load_of(spark, [patient("a"), visit("v9", "a", "2021-01-01")]), stored)
    assert after["visit_occurrence"].count() == stored["visit_occurrence"].count() + 1
    assert after["person"].count() == stored["person"].count()


def test_long_ids_with_equal_beginnings_stay_apart(spark, first):
    stored, lineage = first
    after = incremental_upsert(load_of(spark, [patient(LONG_ID + "2")]), stored, lineage)
    assert after["person"].count() == stored["person"].count() + 1


def rows_of(tables):
    return {name: sorted(map(str, frame.collect())) for name, frame in tables.items()}


def test_the_same_export_again_changes_nothing(spark, first, scratch):
    stored, _ = first
    store, export = Snapshots(spark, f"{scratch}/cdm"), [patient("a"), visit("v9", "a", "2021-01-01")]
    assert store.version == 0 and store.read() is None
    grown = {r.omop_table: (r.before, r.after) for r in apply_export(load_of(spark, export), store, stored).collect()}
    assert grown == {"person": (2, 2), "visit_occurrence": (3, 4), "measurement": (0, 0)}
    once = rows_of(store.read())
    again = apply_export(load_of(spark, export), store, stored).collect()
    assert all(r.before == r.after for r in again) and store.version == 2
    assert rows_of(store.read()) == once


def test_a_patient_without_a_birth_date_keeps_the_stored_row(spark, first):
    stored, lineage = first
    after = incremental_upsert(load_of(spark, [{"resourceType": "Patient", "id": "a"}]), stored, lineage)
    assert by_key(after["person"], "person_id") == by_key(stored["person"], "person_id")


def test_a_broken_commit_leaves_the_version_before_it(spark, scratch):
    store = Snapshots(spark, f"{scratch}/broken")
    store.commit({"one": spark.range(3), "two": spark.range(4)})
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        store.commit({"one": spark.range(9), "two": spark.range(5).selectExpr("1 / id as id")})
    assert store.version == 1 and {t: f.count() for t, f in store.read().items()} == {"one": 3, "two": 4}
    store.commit({"one": store.read()["one"].limit(1)})
    assert {t: f.count() for t, f in store.read().items()} == {"one": 1}
