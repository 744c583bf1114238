"""The resource census equals a plain-Python count over the raw tables.

The brute force reads every NDJSON line and JSON document with the json module: a stripped line
that is an object with a non-empty string resourceType is one resource; a document (a .json path
of any case, MANIFEST.json excepted) that is a Bundle gives one resource per entry whose resource
is such an object, any other such document is one resource.
"""

import collections
import json
import os

import pyarrow.parquet as pq
import pytest

from clinspark.jobs import fhir as fj

IN_SCOPE = {
    "Patient", "Organization", "Practitioner", "Encounter", "Condition", "Procedure",
    "Observation", "MedicationRequest", "Medication", "Immunization",
}


def _type_of(obj):
    if isinstance(obj, dict):
        t = obj.get("resourceType")
        if isinstance(t, str) and t != "":
            return t
    return None


def _load(text):
    try:
        return json.loads(text)
    except ValueError:
        return None


def _brute_force(base):
    counts = collections.Counter()
    for line in pq.read_table(os.path.join(base, "fhir_ndjson.parquet"), columns=["line"]).column("line").to_pylist():
        text = line.strip(" \t\n\x0b\f\r")
        if text.startswith("{"):
            t = _type_of(_load(text))
            if t:
                counts[t] += 1
    docs = pq.read_table(os.path.join(base, "fhir_bundles.parquet")).to_pylist()
    for doc in docs:
        path = doc["bundle_path"]
        if not path.lower().endswith(".json") or path.rsplit("/", 1)[-1] == "MANIFEST.json":
            continue
        if not doc["body"].lstrip().startswith("{"):
            continue
        obj = _load(doc["body"])
        t = _type_of(obj)
        if t == "Bundle":
            for entry in obj.get("entry") or []:
                res = entry.get("resource") if isinstance(entry, dict) else None
                rt = _type_of(res)
                if rt:
                    counts[rt] += 1
        elif t:
            counts[t] += 1
    return counts


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_census_matches_brute_force(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    expected = _brute_force(base)
    got = {r["resource_type"]: (r["resources"], r["in_scope"]) for r in fj.resource_census(spark, base).collect()}
    assert got.pop("(total)") == (sum(expected.values()), None)
    assert got == {t: (n, t in IN_SCOPE) for t, n in expected.items()}
