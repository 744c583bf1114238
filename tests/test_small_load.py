"""Whole loads of small feeds, one rule of the load a case. All people, codes and ids are made up."""

import json
import re

import pytest
from pyspark.sql import functions as F

from clinspark.functions.fhirjson import json_elements
from clinspark.operators.references import reference_index, reference_resolve
from clinspark.plans.load import FhirLoad
from clinspark.sources.fhir import scan_bundles, scan_ndjson

LOINC = "http://loinc.org"
HEADER = "source_system,source_code,source_display,source_concept_id,target_concept_id,target_concept_name,target_domain_id,target_vocabulary_id,target_standard_concept,resolution,resolved_at,resolver"


def lines_of(spark, texts):
    return spark.createDataFrame([("feed.ndjson", n + 1, t) for n, t in enumerate(texts)], "source_file string, line_no long, line string")


@pytest.fixture(scope="module")
def load(spark):
    who = {"subject": {"reference": "Patient/ada"}}
    measured = {"resourceType": "Observation", **who, "effectiveDateTime": "2017-08-09T01:02:03Z"}
    feed = [
        {"resourceType": "Patient", "id": "ada", "birthDate": "1966-02-14", "gender": "female"},
        {"resourceType": "Observation", "id": "mass", **who, "effectiveDateTime": "2017-08-09", "valueQuantity": {"value": 3.5, "code": "kg"},
         "code": {"coding": [{"system": LOINC, "code": "W-1", "display": "Weight [Mass] of \"x\""}, {"system": LOINC, "code": "W-2"}]}},
        {**measured, "id": "said", "valueString": "yes", "category": [{"coding": [{"code": "survey"}]}], "code": {"coding": [{"system": LOINC, "code": "Q-1"}]}},
        {"resourceType": "Encounter", "id": "short", **who, "period": {"start": "2017-08-09T10:30"}},
        {"resourceType": "Encounter", "id": "junk", **who, "period": {"start": "2017-08-09Tjunk"}},
        {"resourceType": "Encounter", "id": "day", **who, "period": {"start": "2017-08-09", "end": "2017-08-10"}},
    ]
    cmap = [HEADER, f"{LOINC},W-1,w,2000000021,2000000021,w,Measurement,LOINC,S,standard,,", f"{LOINC},W-2,w,2000000022,2000000022,w,Measurement,LOINC,S,standard,,"]
    return FhirLoad(spark, lines_of(spark, map(json.dumps, feed)), None, spark.createDataFrame(list(enumerate(cmap, 1)), "line_no long, line string"))


def test_only_full_times_and_dates_count(load):
    assert [str(r.visit_start_datetime) for r in load.table("visit_occurrence").collect()] == ["2017-08-09 00:00:00"]


def test_a_coding_that_matches_at_once_is_one_lookup(load):
    made = load.lookup_attempts.where(F.col("code").startswith("W-")).collect()
    assert [(r.code, r.mapped) for r in made] == [("W-1", True)]


def test_lookups_are_made_once_for_all_reports(load):
    assert {f.split("/")[-2] for f in load.lookup_attempts.inputFiles()} == {"lookup_attempts"}


@pytest.mark.parametrize(
    "text, reason",
    [
        ('{"resourceType":"Basic","id":"k"} trailing', "malformed"),
        ("{'resourceType':'Basic'}", "malformed"),
        ('{"resourceType":"Basic"},{"resourceType":"Basic"}', "malformed"),
        ('{"resourceType":5}', "no_resource_type"),
    ],
)
def test_what_is_not_a_resource_is_rejected(spark, text, reason):
    good, bad = scan_ndjson(lines_of(spark, [text]))
    assert good.count() == 0 and [r.reason for r in bad.collect()] == [reason]
    files = spark.createDataFrame([("a.json", text)], "bundle_path string, body string")
    assert scan_bundles(files)[0].count() == 0


def test_an_id_that_is_no_string_is_null(spark):
    good, _ = scan_ndjson(lines_of(spark, ['{"resourceType":"Basic","id":7}', '{"resourceType":"Basic","id":"7"}']))
    assert [r.id for r in good.orderBy("line_no").collect()] == [None, "7"]


@pytest.mark.parametrize("space", ["\n", "\t", " \r\n\t"])
def test_white_space_around_a_document_is_no_part_of_it(spark, space):
    text = '{"resourceType":"Bundle","entry":[{"resource":{"resourceType":"Basic","id":"k"}}]}'
    for body, pos in ((text, 0), ('{"resourceType":"Basic","id":"k"}', -1)):
        files = spark.createDataFrame([("a.json", space + body + space)], "bundle_path string, body string")
        found, quarantine = scan_bundles(files)
        assert [(r.entry_pos, r.id) for r in found.collect()] == [(pos, "k")] and quarantine.count() == 0


def resolved(spark, resources):
    """Reference texts of the resources and where each leads, in a corpus of their own."""
    rows = [(i + 1, r["resourceType"], r.get("id"), None, json.dumps(r)) for i, r in enumerate(resources)]
    corpus = spark.createDataFrame(rows, "pos long, resource_type string, id string, full_url string, resource string")
    return {r.reference: (r.target_pos, r.id, r.miss_label) for r in reference_resolve(corpus, reference_index(corpus)).collect()}


def test_long_references_and_identifier_systems_with_bars(spark):
    long = "Patient/" + "x" * 40_000
    people = [{"resourceType": "Patient", "id": i, "identifier": [{"system": s, "value": v}]} for i, s, v in (("p", "urn:a|b", "7"), ("q", "urn:c", "8|9"), ("r", "urn:d", "7"))]
    texts = [long, "Patient?identifier=urn:a|b|7", "Patient?identifier=urn:other|7", "Patient?identifier=7", 'Patient/"\\q"', "Patient?identifier=urn:c|9"]
    found = resolved(spark, people + [{"resourceType": "Basic", "a": [{"reference": t}]} for t in texts])
    assert found == {
        long: (None, "x" * 40_000, "Patient/id"), texts[1]: (1, "p", None), texts[2]: (1, "p", None), texts[3]: (1, "p", None),
        texts[4]: (None, '"\\q"', "Patient/id"), texts[5]: (None, None, "Patient?identifier"),
    }


def test_elements_are_found_at_any_depth(spark):
    coding = {"system": "s", "code": "top", "extension": [{"extension": [{"url": "u", "valueCodeableConcept": {"coding": [{"code": "nested"}, {"display": '"coding":[{'}]}}]}]}
    deep = {"coding": [{"code": "deep"}]}
    for _ in range(40):
        deep = {"part": [[deep]]}
    texts = [json.dumps({"code": {"coding": [coding]}, "coding": {"code": "alone"}, "note": "coding"}), json.dumps(deep), "{}", "no JSON", None]
    rows = spark.createDataFrame([(t,) for t in texts], "resource string").select(F.explode(json_elements("resource", "coding")).alias("c"))
    assert sorted(str(r[0]) for r in rows.select(F.try_variant_get("c", "$.code", "string")).collect()) == ["None", "alone", "deep", "nested", "top"]


def texts_parsed(frame):
    """How often the plan parses a resource's own text."""
    plan = frame._jdf.queryExecution().optimizedPlan().toString()
    return len(re.findall(r"from_json\((?:(?!from_json\().)*?, resource#", plan))
