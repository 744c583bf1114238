"""NDJSON and Bundle scans equal a plain-Python parse of the raw tables, row for row.

Resources compare as parsed JSON; ids that are not JSON strings are NULL.
"""

import json
import os

import pyarrow.parquet as pq
import pytest

from clinspark.jobs import fhir as fj
from clinspark.sources.fhir import scan_ndjson

WS = " \t\n\x0b\f\r"


def _load(text):
    try:
        return json.loads(text)
    except ValueError:
        return None


def _tagged(obj):
    return isinstance(obj, dict) and isinstance(obj.get("resourceType"), str) and obj["resourceType"] != ""


def _id(obj):
    return obj["id"] if isinstance(obj.get("id"), str) else None


def _ndjson(base):
    out = []
    for r in pq.read_table(os.path.join(base, "fhir_ndjson.parquet")).to_pylist():
        obj = _load(r["line"].strip(WS)) if r["line"].strip(WS).startswith("{") else None
        if _tagged(obj):
            out.append((r["source_file"], r["line_no"], obj["resourceType"], _id(obj), json.dumps(obj, sort_keys=True)))
    return out


def _bundles(base):
    out = []
    for r in pq.read_table(os.path.join(base, "fhir_bundles.parquet")).to_pylist():
        path = r["bundle_path"]
        if not path.lower().endswith(".json") or path.rsplit("/", 1)[-1] == "MANIFEST.json":
            continue
        doc = _load(r["body"]) if r["body"].lstrip().startswith("{") else None
        if not _tagged(doc):
            continue
        if doc["resourceType"] == "Bundle":
            for pos, entry in enumerate(doc.get("entry") or []):
                res = entry.get("resource") if isinstance(entry, dict) else None
                if _tagged(res):
                    url = entry.get("fullUrl") or None
                    out.append((path, pos, url, res["resourceType"], _id(res), json.dumps(res, sort_keys=True)))
        else:
            out.append((path, -1, None, doc["resourceType"], _id(doc), json.dumps(doc, sort_keys=True)))
    return out


def _canon(text):
    return json.dumps(json.loads(text), sort_keys=True)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ndjson_scan_matches_plain_parse(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    got = [(r.source_file, r.line_no, r.resource_type, r.id, _canon(r.resource)) for r in fj.fhir_ndjson_scan(spark, base).collect()]
    assert sorted(got, key=repr) == sorted(_ndjson(base), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_bundle_scan_matches_plain_parse(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    got = [
        (r.bundle_path, r.entry_pos, r.full_url, r.resource_type, r.id, _canon(r.resource))
        for r in fj.fhir_bundle_scan(spark, base).collect()
    ]
    assert sorted(got, key=repr) == sorted(_bundles(base), key=repr)


def test_each_text_is_parsed_once(spark, capsys):
    lines = spark.createDataFrame([], "source_file string, line_no long, line string")
    for frame in scan_ndjson(lines):
        frame.explain()
        assert capsys.readouterr().out.count("from_json(") == 1
