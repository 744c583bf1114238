"""Every CDM table and every exported resource of one patient's made-up history, value by value.

No person or code is real. NULL columns are left out of the expected rows.
"""

import json

import pytest
from clinspark.plans.load import FhirLoad

LOINC, SNOMED, RXNORM, CVX, UCUM = "http://loinc.org", "http://snomed.info/sct", "http://www.nlm.nih.gov/research/umls/rxnorm", "http://hl7.org/fhir/sid/cvx", "http://unitsofmeasure.org"
WHO, AT = {"subject": {"reference": "Patient/p1"}}, {"encounter": {"reference": "Encounter/e1"}}
US_CORE = "http://hl7.org/fhir/us/core/StructureDefinition/us-core-"


def coded(system, code, text="shown"):
    return {"coding": [{"system": system, "code": code, "display": text}]}


FEED = [
    {"resourceType": "Organization", "id": "o1", "name": "North Ward", "address": [{"line": ["1 Pier"], "city": "Salem", "state": "oregon", "postalCode": "97301", "country": "US"}]},
    {"resourceType": "Practitioner", "id": "d1", "name": [{"given": ["Iris"], "family": "Moss"}], "gender": "female", "identifier": [{"system": "http://hl7.org/fhir/sid/us-npi", "value": "9999999999"}]},
    {
        "resourceType": "Patient", "id": "p1", "gender": "male", "birthDate": "1950-03-04", "deceasedDateTime": "2021-05-06T07:08:09+02:00",
        "address": [{"line": ["2 Quay"], "city": "Bend", "state": "OR", "postalCode": "97701", "country": "US"}],
        "extension": [{"url": f"{US_CORE}race", "extension": [{"url": "ombCategory", "valueCoding": {"system": "urn:oid:2.16.840.1.113883.6.238", "code": "2106-3", "display": "White"}}]}],
    },
    {"resourceType": "Patient", "id": "unborn", "gender": "female"},
    {
        "resourceType": "Encounter", "id": "e1", **WHO, "class": {"code": "IMP"}, "type": [coded(SNOMED, "s-visit")], "period": {"start": "2020-01-02T03:04:05Z", "end": "2020-01-05T06:00:00Z"},
        "serviceProvider": {"reference": "Organization/o1"}, "participant": [{"individual": {"reference": "Practitioner/d1"}}],
    },
    {"resourceType": "Condition", "id": "c1", **WHO, **AT, "code": coded(SNOMED, "s-cond"), "onsetDateTime": "2020-01-02", "abatementDateTime": "2020-02-03", "clinicalStatus": coded("urn:status", "resolved")},
    {"resourceType": "Procedure", "id": "r1", **WHO, **AT, "code": coded(SNOMED, "s-proc"), "performedPeriod": {"start": "2020-01-03T10:00:00Z", "end": "2020-01-03T11:00:00Z"}, "performer": [{"actor": {"reference": "Practitioner/d1"}}]},
    {"resourceType": "Medication", "id": "m1", "code": coded(RXNORM, "rx-1")},
    {"resourceType": "MedicationRequest", "id": "q1", **WHO, **AT, "medicationReference": {"reference": "Medication/m1"}, "authoredOn": "2020-01-04", "dispenseRequest": {"numberOfRepeatsAllowed": 2, "quantity": {"value": 30}, "expectedSupplyDuration": {"value": 15}}, "dosageInstruction": [{"text": "one a day"}]},
    {"resourceType": "Immunization", "id": "i1", "patient": {"reference": "Patient/p1"}, **AT, "vaccineCode": coded(CVX, "08"), "occurrenceDateTime": "2020-01-05T08:00:00Z"},
    {"resourceType": "Observation", "id": "b1", **WHO, **AT, "code": coded(LOINC, "l-num"), "effectiveDateTime": "2020-01-03T04:05:06Z", "valueQuantity": {"value": 7.5, "unit": "mg", "system": UCUM, "code": "mg"}, "referenceRange": [{"low": {"value": 1}, "high": {"value": 9}}]},
    {
        "resourceType": "Observation", "id": "b2", **WHO, "code": coded(LOINC, "l-panel"), "effectiveDateTime": "2020-01-03",
        "component": [{"code": coded(LOINC, "l-num"), "valueQuantity": {"value": 120, "code": "mg", "system": UCUM}}, {"code": coded(LOINC, "l-obs"), "valueString": "calm"}],
    },
    {"resourceType": "Observation", "id": "b3", **WHO, "code": coded(LOINC, "l-obs"), "effectiveDateTime": "2020-01-04T00:00:00Z", "valueCodeableConcept": coded(SNOMED, "s-cond"), "category": [coded("urn:cat", "social-history")]},
    {"resourceType": "Observation", "id": "b4", **WHO, "code": coded(LOINC, "unknown"), "effectiveDateTime": "2020-01-04", "valueInteger": 3, "category": [coded("urn:cat", "laboratory")]},
]

HEADER = "source_system,source_code,source_display,source_concept_id,target_concept_id,target_concept_name,target_domain_id,target_vocabulary_id,target_standard_concept,resolution,resolved_at,resolver"
MAPPED = [
    (SNOMED, "s-visit", 2000000001, "Visit", "SNOMED"), (SNOMED, "s-cond", 2000000002, "Condition", "SNOMED"), (SNOMED, "s-proc", 2000000003, "Procedure", "SNOMED"),
    (RXNORM, "rx-1", 2000000004, "Drug", "RxNorm"), (CVX, "08", 2000000005, "Drug", "CVX"), (LOINC, "l-num", 2000000006, "Measurement", "LOINC"),
    (LOINC, "l-obs", 2000000007, "Observation", "LOINC"), (UCUM, "mg", 2000000008, "Unit", "UCUM"),
]
CONCEPT_MAP = [HEADER, *(f"{system},{code},x,{concept + 500},{concept},x,{domain},{vocabulary},S,standard,," for system, code, concept, domain, vocabulary in MAPPED)]

TABLES = {'location': [{'location_id': 1, 'address_1': '1 Pier', 'city': 'Salem', 'state': 'OR', 'zip': '97301', 'country_source_value': 'US', 'location_source_value': 'North Ward'},
              {'location_id': 2, 'address_1': '2 Quay', 'city': 'Bend', 'state': 'OR', 'zip': '97701', 'country_source_value': 'US', 'location_source_value': 'p1'}],
 'care_site': [{'care_site_id': 1, 'care_site_name': 'North Ward', 'location_id': 1, 'care_site_source_value': 'o1'}],
 'provider': [{'provider_id': 1, 'provider_name': 'Iris Moss', 'npi': '9999999999', 'provider_source_value': 'd1', 'gender_concept_id': 8532, 'gender_source_value': 'female'}],
 'person': [{'person_id': 1,
             'gender_concept_id': 8507,
             'year_of_birth': 1950,
             'month_of_birth': 3,
             'day_of_birth': 4,
             'birth_datetime': '1950-03-04 00:00:00',
             'race_concept_id': 8527,
             'ethnicity_concept_id': 0,
             'location_id': 2,
             'person_source_value': 'p1',
             'gender_source_value': 'male',
             'race_source_value': '2106-3'}],
 'observation_period': [{'observation_period_id': 1,
                         'person_id': 1,
                         'observation_period_start_date': '2020-01-02',
                         'observation_period_end_date': '2021-05-06',
                         'period_type_concept_id': 32817}],
 'visit_occurrence': [{'visit_occurrence_id': 1,
                       'person_id': 1,
                       'visit_concept_id': 9201,
                       'visit_start_date': '2020-01-02',
                       'visit_start_datetime': '2020-01-02 03:04:05',
                       'visit_end_date': '2020-01-05',
                       'visit_end_datetime': '2020-01-05 06:00:00',
                       'visit_type_concept_id': 32827,
                       'provider_id': 1,
                       'care_site_id': 1,
                       'visit_source_value': 's-visit'}],
 'condition_occurrence': [{'condition_occurrence_id': 1,
                           'person_id': 1,
                           'condition_concept_id': 2000000002,
                           'condition_start_date': '2020-01-02',
                           'condition_start_datetime': '2020-01-02 00:00:00',
                           'condition_end_date': '2020-02-03',
                           'condition_end_datetime': '2020-02-03 00:00:00',
                           'condition_type_concept_id': 32817,
                           'visit_occurrence_id': 1,
                           'condition_source_value': 's-cond',
                           'condition_source_concept_id': 2000000502,
                           'condition_status_source_value': 'resolved'}],
 'procedure_occurrence': [{'procedure_occurrence_id': 1,
                           'person_id': 1,
                           'procedure_concept_id': 2000000003,
                           'procedure_date': '2020-01-03',
                           'procedure_datetime': '2020-01-03 10:00:00',
                           'procedure_end_date': '2020-01-03',
                           'procedure_end_datetime': '2020-01-03 11:00:00',
                           'procedure_type_concept_id': 32817,
                           'provider_id': 1,
                           'visit_occurrence_id': 1,
                           'procedure_source_value': 's-proc',
                           'procedure_source_concept_id': 2000000503}],
 'drug_exposure': [{'drug_exposure_id': 1,
                    'person_id': 1,
                    'drug_concept_id': 2000000004,
                    'drug_exposure_start_date': '2020-01-04',
                    'drug_exposure_start_datetime': '2020-01-04 00:00:00',
                    'drug_exposure_end_date': '2020-01-04',
                    'drug_exposure_end_datetime': '2020-01-04 00:00:00',
                    'drug_type_concept_id': 32838,
                    'refills': 2,
                    'quantity': 30.0,
                    'days_supply': 15,
                    'sig': 'one a day',
                    'visit_occurrence_id': 1,
                    'drug_source_value': 'rx-1',
                    'drug_source_concept_id': 2000000504},
                   {'drug_exposure_id': 2,
                    'person_id': 1,
                    'drug_concept_id': 2000000005,
                    'drug_exposure_start_date': '2020-01-05',
                    'drug_exposure_start_datetime': '2020-01-05 08:00:00',
                    'drug_exposure_end_date': '2020-01-05',
                    'drug_exposure_end_datetime': '2020-01-05 08:00:00',
                    'drug_type_concept_id': 32817,
                    'visit_occurrence_id': 1,
                    'drug_source_value': '08',
                    'drug_source_concept_id': 2000000505}],
 'measurement': [{'measurement_id': 1,
                  'person_id': 1,
                  'measurement_concept_id': 2000000006,
                  'measurement_date': '2020-01-03',
                  'measurement_datetime': '2020-01-03 04:05:06',
                  'measurement_time': '04:05:06',
                  'measurement_type_concept_id': 32817,
                  'value_as_number': 7.5,
                  'unit_concept_id': 2000000008,
                  'range_low': 1.0,
                  'range_high': 9.0,
                  'visit_occurrence_id': 1,
                  'measurement_source_value': 'l-num',
                  'measurement_source_concept_id': 2000000506,
                  'unit_source_value': 'mg',
                  'value_source_value': '7.5 mg'},
                 {'measurement_id': 2,
                  'person_id': 1,
                  'measurement_concept_id': 2000000006,
                  'measurement_date': '2020-01-03',
                  'measurement_datetime': '2020-01-03 00:00:00',
                  'measurement_time': '00:00:00',
                  'measurement_type_concept_id': 32817,
                  'value_as_number': 120.0,
                  'unit_concept_id': 2000000008,
                  'measurement_source_value': 'l-num',
                  'measurement_source_concept_id': 2000000506,
                  'unit_source_value': 'mg',
                  'value_source_value': '120 mg'},
                 {'measurement_id': 3,
                  'person_id': 1,
                  'measurement_concept_id': 0,
                  'measurement_date': '2020-01-04',
                  'measurement_datetime': '2020-01-04 00:00:00',
                  'measurement_time': '00:00:00',
                  'measurement_type_concept_id': 32817,
                  'measurement_source_value': 'unknown',
                  'measurement_source_concept_id': 0}],
 'observation': [{'observation_id': 1,
                  'person_id': 1,
                  'observation_concept_id': 2000000007,
                  'observation_date': '2020-01-03',
                  'observation_datetime': '2020-01-03 00:00:00',
                  'observation_type_concept_id': 32817,
                  'value_as_string': 'calm',
                  'observation_source_value': 'l-obs',
                  'observation_source_concept_id': 2000000507,
                  'value_source_value': 'calm'},
                 {'observation_id': 2,
                  'person_id': 1,
                  'observation_concept_id': 2000000007,
                  'observation_date': '2020-01-04',
                  'observation_datetime': '2020-01-04 00:00:00',
                  'observation_type_concept_id': 32817,
                  'value_as_concept_id': 2000000002,
                  'observation_source_value': 'l-obs',
                  'observation_source_concept_id': 2000000507,
                  'value_source_value': 's-cond'}],
 'death': [{'person_id': 1, 'death_date': '2021-05-06', 'death_datetime': '2021-05-06 07:08:09', 'death_type_concept_id': 32817}]}

# By type and id, without identifiers.
EXPORTED = {'Patient/p1': {'extension': [{'url': 'http://hl7.org/fhir/us/core/StructureDefinition/us-core-race',
                               'extension': [{'url': 'ombCategory', 'valueCoding': {'system': 'urn:oid:2.16.840.1.113883.6.238', 'code': '2106-3'}}]}],
                'gender': 'male',
                'birthDate': '1950-03-04',
                'deceasedDateTime': '2021-05-06T07:08:09+00:00',
                'address': [{'line': ['2 Quay'], 'city': 'Bend', 'state': 'OR', 'postalCode': '97701', 'country': 'US'}]},
 'Encounter/e1': {'status': 'finished',
                  'class': {'system': 'http://terminology.hl7.org/CodeSystem/v3-ActCode', 'code': 'IMP'},
                  'type': [{'coding': [{'system': 'http://snomed.info/sct', 'code': 's-visit'}]}],
                  'subject': {'reference': 'Patient/p1'},
                  'period': {'start': '2020-01-02T03:04:05+00:00', 'end': '2020-01-05T06:00:00+00:00'},
                  'serviceProvider': {'reference': 'Organization/o1'},
                  'participant': [{'individual': {'reference': 'Practitioner/d1'}}]},
 'Condition/c1': {'clinicalStatus': {'coding': [{'system': 'http://terminology.hl7.org/CodeSystem/condition-clinical', 'code': 'resolved'}]},
                  'code': {'coding': [{'system': 'http://snomed.info/sct', 'code': 's-cond'}]},
                  'subject': {'reference': 'Patient/p1'},
                  'encounter': {'reference': 'Encounter/e1'},
                  'onsetDateTime': '2020-01-02T00:00:00+00:00',
                  'abatementDateTime': '2020-02-03T00:00:00+00:00'},
 'Procedure/r1': {'status': 'completed',
                  'code': {'coding': [{'system': 'http://snomed.info/sct', 'code': 's-proc'}]},
                  'subject': {'reference': 'Patient/p1'},
                  'encounter': {'reference': 'Encounter/e1'},
                  'performedPeriod': {'start': '2020-01-03T10:00:00+00:00', 'end': '2020-01-03T11:00:00+00:00'}},
 'Immunization/i1': {'status': 'completed',
                     'vaccineCode': {'coding': [{'system': 'http://hl7.org/fhir/sid/cvx', 'code': '08'}]},
                     'patient': {'reference': 'Patient/p1'},
                     'encounter': {'reference': 'Encounter/e1'},
                     'occurrenceDateTime': '2020-01-05T08:00:00+00:00'},
 'MedicationRequest/q1': {'status': 'completed',
                          'intent': 'order',
                          'medicationCodeableConcept': {'coding': [{'system': 'http://www.nlm.nih.gov/research/umls/rxnorm', 'code': 'rx-1'}]},
                          'subject': {'reference': 'Patient/p1'},
                          'encounter': {'reference': 'Encounter/e1'},
                          'authoredOn': '2020-01-04T00:00:00+00:00',
                          'dosageInstruction': [{'text': 'one a day'}],
                          'dispenseRequest': {'numberOfRepeatsAllowed': 2,
                                              'quantity': {'value': 30.0},
                                              'expectedSupplyDuration': {'value': 15, 'unit': 'days', 'system': 'http://unitsofmeasure.org', 'code': 'd'}}},
 'Organization/o1': {'active': True, 'name': 'North Ward', 'address': [{'line': ['1 Pier'], 'city': 'Salem', 'state': 'OR', 'postalCode': '97301', 'country': 'US'}]},
 'Practitioner/d1': {'active': True, 'name': [{'text': 'Iris Moss'}], 'gender': 'female'},
 'Observation/b1': {'status': 'final',
                    'code': {'coding': [{'system': 'http://loinc.org', 'code': 'l-num'}]},
                    'subject': {'reference': 'Patient/p1'},
                    'encounter': {'reference': 'Encounter/e1'},
                    'effectiveDateTime': '2020-01-03T04:05:06+00:00',
                    'valueQuantity': {'value': 7.5, 'unit': 'mg', 'system': 'http://unitsofmeasure.org', 'code': 'mg'},
                    'referenceRange': [{'low': {'value': 1.0}, 'high': {'value': 9.0}}]},
 'Observation/b4': {'status': 'final', 'code': {'coding': [{'code': 'unknown'}]}, 'subject': {'reference': 'Patient/p1'}, 'effectiveDateTime': '2020-01-04T00:00:00+00:00'},
 'Observation/b2-component0': {'status': 'final',
                               'code': {'coding': [{'system': 'http://loinc.org', 'code': 'l-num'}]},
                               'subject': {'reference': 'Patient/p1'},
                               'effectiveDateTime': '2020-01-03T00:00:00+00:00',
                               'valueQuantity': {'value': 120.0, 'unit': 'mg', 'system': 'http://unitsofmeasure.org', 'code': 'mg'}},
 'Observation/b3': {'status': 'final',
                    'code': {'coding': [{'system': 'http://loinc.org', 'code': 'l-obs'}]},
                    'subject': {'reference': 'Patient/p1'},
                    'effectiveDateTime': '2020-01-04T00:00:00+00:00',
                    'valueString': 's-cond'},
 'Observation/b2-component1': {'status': 'final',
                               'code': {'coding': [{'system': 'http://loinc.org', 'code': 'l-obs'}]},
                               'subject': {'reference': 'Patient/p1'},
                               'effectiveDateTime': '2020-01-03T00:00:00+00:00',
                               'valueString': 'calm'}}


@pytest.fixture(scope="module")
def load(spark):
    lines = spark.createDataFrame([("feed.ndjson", n, json.dumps(r)) for n, r in enumerate(FEED, 1)], "source_file string, line_no long, line string")
    return FhirLoad(spark, lines, None, spark.createDataFrame(list(enumerate(CONCEPT_MAP, 1)), "line_no long, line string"))


def plain(row):
    return {k: v if isinstance(v, (int, float, str)) else str(v) for k, v in row.asDict().items() if v is not None}


def test_rows_of_every_table(load):
    found = {t: sorted(map(plain, load.written[t].collect()), key=lambda r: next(iter(r.values()))) for t in TABLES}
    for table, rows in TABLES.items():
        assert found[table] == rows, table


def test_lineage_names_the_source_of_every_key(load):
    found = {(r.omop_table, r.surrogate_key): r.source_reference for r in load.written["lineage"].collect()}
    keyed = {("drug_exposure", 1): "MedicationRequest/q1", ("drug_exposure", 2): "Immunization/i1", ("measurement", 2): "Observation/b2#component0", ("observation", 1): "Observation/b2#component1", ("person", 2): "Patient/unborn"}
    assert len(found) == 17 and keyed.items() <= found.items()


def test_rows_are_counted_while_written(load):
    counts = {r.omop_table: r.rows for r in load.row_counts().collect()}
    assert counts == {t: load.written[t].count() for t in counts}
    produced = {r.resource_type: r.cdm_rows for r in load.rows_by_source_type().collect()}
    assert produced == {"Organization": 1, "Practitioner": 1, "Patient": 2, "Encounter": 1, "Condition": 1, "Procedure": 1, "Observation": 5, "MedicationRequest": 1, "Immunization": 1}


def test_where_observations_go_and_why(load):
    found = {r.source_key.removeprefix("Observation/"): (r.target_table, r.basis) for r in load.observation_routes.collect()}
    by_domain = {"b1": "measurement", "b2#component0": "measurement", "b2#component1": "observation", "b3": "observation"}
    assert found == {**{k: (t, "concept_domain") for k, t in by_domain.items()}, "b4": ("measurement", "fhir_category")}


def test_links_between_resources(load):
    links = {FEED[r.pos - 1]["id"]: (r.person_id, r.visit_occurrence_id, r.provider_id) for r in load.links.collect()}
    alone, visit = (1, None, None), (1, 1, None)
    assert links == {"e1": (1, None, 1), "c1": visit, "r1": (1, 1, 1), "q1": visit, "i1": visit, "b1": visit, "b2": alone, "b3": alone, "b4": alone}
    assert [tuple(r) for r in load.care_site_links.collect()] == [(5, 1)]
    medication = load.medication_links.first()
    assert medication.source == "reference" and json.loads(medication.code_json) == coded(RXNORM, "rx-1")
