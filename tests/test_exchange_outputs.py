"""Bundles, restored ids, pooled sites and refreshed vocabulary against plain Python over whole tables."""

import json
import os
from collections import Counter, defaultdict

import pytest

from clinspark.jobs import export
from clinspark.jobs.context import  table
from clinspark.operators import terminology as T


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_every_person_has_one_bundle_of_their_resources(spark, folder):
    exporter = export.load_exporter(spark, folder)
    expected = defaultdict(set)
    for r in exporter.patients().collect():
        expected[r.id].add(f"Patient/{r.id}")
    for r in exporter.all_resources().where("resource_type not in ('Patient', 'Organization', 'Practitioner')").collect():
        body = json.loads(r.resource)
        owner = body.get("subject", body.get("patient"))["reference"].removeprefix("Patient/")
        if owner in expected:
            expected[owner].add(f"{r.resource_type}/{r.id}")
    found = export.export_bundle(spark, folder).collect()
    assert len(found) == len(expected)
    for row in found:
        entries = json.loads(row.bundle)["entry"]
        urls = [e["request"]["url"] for e in entries]
        assert urls[0] == f"Patient/{row.patient_id}" and len(urls) == row.entries
        assert sorted(urls) == sorted(expected[row.patient_id])
        assert all(e["request"]["url"] == f"{e['resource']['resourceType']}/{e['resource']['id']}" for e in entries)


def test_clinical_exports_equal_those_of_the_whole_load(spark, folder):
    whole = export.load_exporter(spark, folder)
    jobs = {"conditions": export.export_condition, "procedures": export.export_procedure, "immunizations": export.export_immunization, "medication_requests": export.export_medication_request}
    for name, job in jobs.items():
        assert Counter(job(spark, folder).select("id", "resource").collect()) == Counter(getattr(whole, name)().select("id", "resource").collect())


def test_restored_ids_are_those_of_the_exports(spark, folder):
    rows = export.lineage_restore(spark, folder).collect()
    for cdm, exporter in (("load", export.load_exporter(spark, folder)), ("extract", export.extract_exporter(spark, folder))):
        exported = Counter((r.resource_type, r.key, r.id) for r in exporter.all_resources().collect())
        assert Counter((r.resource_type, r.surrogate_key, r.id) for r in rows if r.cdm == cdm) == exported
    assert all(r.identifiers[-1] == f"{r.omop_table}/{r.surrogate_key}" for r in rows)
