"""Fixed vocabularies of the FHIR R4 <-> OMOP CDM v5.4 mapping.

These are interchange facts (public OMOP concept ids, FHIR code-system URIs, USPS codes). They are
written out plainly so a reader can check each one against the public standard.
"""

from __future__ import annotations

NO_MATCHING_CONCEPT = 0

# FHIR administrative gender -> OMOP gender concept.
GENDER_CONCEPTS = {"male": 8507, "female": 8532}

# US Core OMB race category code -> OMOP race concept.
RACE_CONCEPTS = {
    "2106-3": 8527,
    "2054-5": 8516,
    "2028-9": 8515,
    "1002-5": 8657,
    "2076-8": 8557,
}

# US Core OMB ethnicity category code -> OMOP ethnicity concept.
ETHNICITY_CONCEPTS = {"2135-2": 38003563, "2186-5": 38003564}

# HL7 v3 ActCode encounter class -> OMOP visit concept.
VISIT_CONCEPTS = {
    "IMP": 9201,
    "ACUTE": 9201,
    "NONAC": 9201,
    "AMB": 9202,
    "OBSENC": 9202,
    "SS": 9202,
    "VR": 9202,
    "EMER": 9203,
    "HH": 581476,
}

# OMOP visit concept -> the ActCode written on export (anything else exports as AMB).
VISIT_CLASS_BY_CONCEPT = {9201: "IMP", 9202: "AMB", 9203: "EMER", 581476: "HH"}
DEFAULT_EXPORT_CLASS = "AMB"

# Record-provenance type concepts and the CDM version concept.
TYPE_EHR = 32817
TYPE_EHR_ENCOUNTER = 32827
TYPE_EHR_PRESCRIPTION = 32838
CDM_VERSION_CONCEPT_ID = 756265

# Claimed (name, domain, standard flag) of every structural constant the loader writes.
STRUCTURAL_CONSTANTS = {
    8507: ("MALE", "Gender", "S"),
    8532: ("FEMALE", "Gender", "S"),
    8527: ("White", "Race", "S"),
    8516: ("Black or African American", "Race", "S"),
    8515: ("Asian", "Race", "S"),
    8657: ("American Indian or Alaska Native", "Race", "S"),
    8557: ("Native Hawaiian or Other Pacific Islander", "Race", "S"),
    38003563: ("Hispanic or Latino", "Ethnicity", "S"),
    38003564: ("Not Hispanic or Latino", "Ethnicity", "S"),
    9201: ("Inpatient Visit", "Visit", "S"),
    9202: ("Outpatient Visit", "Visit", "S"),
    9203: ("Emergency Room Visit", "Visit", "S"),
    581476: ("Home Visit", "Visit", "S"),
    32817: ("EHR", "Type Concept", "S"),
    32827: ("EHR encounter record", "Type Concept", "S"),
    32838: ("EHR prescription", "Type Concept", "S"),
    756265: ("OMOP CDM Version 5.4.0", "Metadata", "S"),
}

# FHIR code-system URIs and the OMOP vocabulary each one names, in preference order.
SYSTEM_SNOMED = "http://snomed.info/sct"
SYSTEM_LOINC = "http://loinc.org"
SYSTEM_RXNORM = "http://www.nlm.nih.gov/research/umls/rxnorm"
SYSTEM_CVX = "http://hl7.org/fhir/sid/cvx"
SYSTEM_UCUM = "http://unitsofmeasure.org"
SYSTEM_ICD10CM = "http://hl7.org/fhir/sid/icd-10-cm"
VOCABULARY_BY_SYSTEM = {
    SYSTEM_SNOMED: "SNOMED",
    SYSTEM_LOINC: "LOINC",
    SYSTEM_RXNORM: "RxNorm",
    SYSTEM_CVX: "CVX",
    SYSTEM_UCUM: "UCUM",
    SYSTEM_ICD10CM: "ICD10CM",
}

# Extension and identifier URIs.
EXT_RACE = "http://hl7.org/fhir/us/core/StructureDefinition/us-core-race"
EXT_ETHNICITY = "http://hl7.org/fhir/us/core/StructureDefinition/us-core-ethnicity"
SYSTEM_OMB = "urn:oid:2.16.840.1.113883.6.238"
SYSTEM_NPI = "http://hl7.org/fhir/sid/us-npi"
SYSTEM_ACT_CODE = "http://terminology.hl7.org/CodeSystem/v3-ActCode"
SYSTEM_CLINICAL_STATUS = "http://terminology.hl7.org/CodeSystem/condition-clinical"
SYSTEM_IDENTIFIER_TYPE = "http://terminology.hl7.org/CodeSystem/v2-0203"
SYSTEM_ADMISSION_TYPE = "http://terminology.hl7.org/CodeSystem/v2-0007"
SYSTEM_VISIT_NUMBER = "urn:hl7v2:visit-number"
# Identifier system under which exported resources carry their source id (our own name).
SYSTEM_SOURCE_ID = "urn:clinspark:source-id"
SYSTEM_CDM_KEY = "urn:clinspark:cdm-key"

# Observation category codes that decide the CDM table when the concept does not.
MEASUREMENT_CATEGORIES = ["laboratory", "vital-signs", "exam", "procedure"]
OBSERVATION_CATEGORIES = ["survey", "social-history", "smartdata", "therapy"]
MEASUREMENT_DOMAINS = ["Measurement"]
OBSERVATION_DOMAINS = ["Observation", "Meas Value", "Metadata"]
OTHER_DOMAINS = ["Condition", "Procedure", "Device", "Drug", "Spec Anatomic Site"]

# Resource types that have a mapper (everything else is out of scope for the load).
IN_SCOPE_TYPES = [
    "Patient",
    "Organization",
    "Practitioner",
    "Encounter",
    "Condition",
    "Procedure",
    "Observation",
    "MedicationRequest",
    "Medication",
    "Immunization",
]
EVENT_TYPES = ["Encounter", "Condition", "Procedure", "Observation", "MedicationRequest", "Immunization"]

# USPS abbreviations of the 50 states, DC and Puerto Rico, keyed by lower-case name.
US_STATES = {
    "alabama": "AL", "alaska": "AK", "arizona": "AZ", "arkansas": "AR", "california": "CA",
    "colorado": "CO", "connecticut": "CT", "delaware": "DE", "district of columbia": "DC",
    "florida": "FL", "georgia": "GA", "hawaii": "HI", "idaho": "ID", "illinois": "IL",
    "indiana": "IN", "iowa": "IA", "kansas": "KS", "kentucky": "KY", "louisiana": "LA",
    "maine": "ME", "maryland": "MD", "massachusetts": "MA", "michigan": "MI", "minnesota": "MN",
    "mississippi": "MS", "missouri": "MO", "montana": "MT", "nebraska": "NE", "nevada": "NV",
    "new hampshire": "NH", "new jersey": "NJ", "new mexico": "NM", "new york": "NY",
    "north carolina": "NC", "north dakota": "ND", "ohio": "OH", "oklahoma": "OK", "oregon": "OR",
    "pennsylvania": "PA", "puerto rico": "PR", "rhode island": "RI", "south carolina": "SC",
    "south dakota": "SD", "tennessee": "TN", "texas": "TX", "utah": "UT", "vermont": "VT",
    "virginia": "VA", "washington": "WA", "west virginia": "WV", "wisconsin": "WI",
    "wyoming": "WY",
}

# HL7 v2 patient class (PV1-2, upper-cased) -> FHIR encounter class.
HL7_CLASS = {"I": "IMP", "B": "IMP", "O": "AMB", "R": "AMB", "P": "AMB", "E": "EMER"}
# HL7 v2 administrative sex (PID-8, upper-cased) -> FHIR gender.
HL7_SEX = {"M": "male", "F": "female", "O": "other", "U": "unknown"}
ADT_TRIGGERS = ["A01", "A03", "A04", "A08"]

INT32_MAX = 2_147_483_647
