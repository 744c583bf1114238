"""Declared constraints of the OMOP CDM v5.4 tables this library writes and checks.

Required columns, bounded string lengths, primary keys, foreign keys, date pairs and the event
date of each clinical table, as data. The quality checks generate their expressions from these
declarations, so they work on any subset of tables that is present.
"""

from __future__ import annotations

# All columns that OMOP CDM v5.4 declares, in its order.
COLUMNS = {
    "location": "location_id address_1 address_2 city state zip county location_source_value country_concept_id country_source_value latitude longitude",
    "care_site": "care_site_id care_site_name place_of_service_concept_id location_id care_site_source_value place_of_service_source_value",
    "provider": "provider_id provider_name npi dea specialty_concept_id care_site_id year_of_birth gender_concept_id provider_source_value "
    "specialty_source_value specialty_source_concept_id gender_source_value gender_source_concept_id",
    "person": "person_id gender_concept_id year_of_birth month_of_birth day_of_birth birth_datetime race_concept_id ethnicity_concept_id location_id "
    "provider_id care_site_id person_source_value gender_source_value gender_source_concept_id race_source_value race_source_concept_id "
    "ethnicity_source_value ethnicity_source_concept_id",
    "observation_period": "observation_period_id person_id observation_period_start_date observation_period_end_date period_type_concept_id",
    "visit_occurrence": "visit_occurrence_id person_id visit_concept_id visit_start_date visit_start_datetime visit_end_date visit_end_datetime "
    "visit_type_concept_id provider_id care_site_id visit_source_value visit_source_concept_id admitted_from_concept_id admitted_from_source_value "
    "discharged_to_concept_id discharged_to_source_value preceding_visit_occurrence_id",
    "condition_occurrence": "condition_occurrence_id person_id condition_concept_id condition_start_date condition_start_datetime condition_end_date "
    "condition_end_datetime condition_type_concept_id condition_status_concept_id stop_reason provider_id visit_occurrence_id visit_detail_id "
    "condition_source_value condition_source_concept_id condition_status_source_value",
    "procedure_occurrence": "procedure_occurrence_id person_id procedure_concept_id procedure_date procedure_datetime procedure_end_date "
    "procedure_end_datetime procedure_type_concept_id modifier_concept_id quantity provider_id visit_occurrence_id visit_detail_id "
    "procedure_source_value procedure_source_concept_id modifier_source_value",
    "drug_exposure": "drug_exposure_id person_id drug_concept_id drug_exposure_start_date drug_exposure_start_datetime drug_exposure_end_date "
    "drug_exposure_end_datetime verbatim_end_date drug_type_concept_id stop_reason refills quantity days_supply sig route_concept_id lot_number "
    "provider_id visit_occurrence_id visit_detail_id drug_source_value drug_source_concept_id route_source_value dose_unit_source_value",
    "measurement": "measurement_id person_id measurement_concept_id measurement_date measurement_datetime measurement_time measurement_type_concept_id "
    "operator_concept_id value_as_number value_as_concept_id unit_concept_id range_low range_high provider_id visit_occurrence_id visit_detail_id "
    "measurement_source_value measurement_source_concept_id unit_source_value unit_source_concept_id value_source_value measurement_event_id "
    "meas_event_field_concept_id",
    "observation": "observation_id person_id observation_concept_id observation_date observation_datetime observation_type_concept_id value_as_number "
    "value_as_string value_as_concept_id qualifier_concept_id unit_concept_id provider_id visit_occurrence_id visit_detail_id observation_source_value "
    "observation_source_concept_id unit_source_value qualifier_source_value value_source_value observation_event_id obs_event_field_concept_id",
    "death": "person_id death_date death_datetime death_type_concept_id cause_concept_id cause_source_value cause_source_concept_id",
    "cdm_source": "cdm_source_name cdm_source_abbreviation cdm_holder source_description source_documentation_reference cdm_etl_reference "
    "source_release_date cdm_release_date cdm_version cdm_version_concept_id vocabulary_version",
}


def column_type(column: str) -> str:
    """The declared type of a column, which its name tells."""
    if column.endswith("_concept_id") or column in ("year_of_birth", "month_of_birth", "day_of_birth", "refills", "days_supply"):
        return "int"
    if column.endswith("_datetime"):
        return "timestamp_ntz"
    if column.endswith("_date"):
        return "date"
    if column.endswith("_id"):
        return "bigint"
    return "double" if column in ("latitude", "longitude", "range_low", "range_high", "value_as_number", "quantity") else "string"


REQUIRED = {
    "location": ["location_id"],
    "care_site": ["care_site_id"],
    "provider": ["provider_id"],
    "person": ["person_id", "gender_concept_id", "year_of_birth", "race_concept_id", "ethnicity_concept_id"],
    "observation_period": [
        "observation_period_id",
        "person_id",
        "observation_period_start_date",
        "observation_period_end_date",
        "period_type_concept_id",
    ],
    "visit_occurrence": [
        "visit_occurrence_id",
        "person_id",
        "visit_concept_id",
        "visit_start_date",
        "visit_end_date",
        "visit_type_concept_id",
    ],
    "condition_occurrence": [
        "condition_occurrence_id",
        "person_id",
        "condition_concept_id",
        "condition_start_date",
        "condition_type_concept_id",
    ],
    "procedure_occurrence": [
        "procedure_occurrence_id",
        "person_id",
        "procedure_concept_id",
        "procedure_date",
        "procedure_type_concept_id",
    ],
    "drug_exposure": [
        "drug_exposure_id",
        "person_id",
        "drug_concept_id",
        "drug_exposure_start_date",
        "drug_exposure_end_date",
        "drug_type_concept_id",
    ],
    "measurement": [
        "measurement_id",
        "person_id",
        "measurement_concept_id",
        "measurement_date",
        "measurement_type_concept_id",
    ],
    "observation": [
        "observation_id",
        "person_id",
        "observation_concept_id",
        "observation_date",
        "observation_type_concept_id",
    ],
    "death": ["person_id", "death_date"],
    "cdm_source": [
        "cdm_source_name",
        "cdm_source_abbreviation",
        "cdm_holder",
        "source_release_date",
        "cdm_release_date",
        "cdm_version_concept_id",
        "vocabulary_version",
    ],
}

VARCHAR = {
    "location": {
        "address_1": 50, "city": 50, "state": 2, "zip": 9, "location_source_value": 50, "country_source_value": 80,
    },
    "care_site": {"care_site_name": 255, "care_site_source_value": 50},
    "provider": {"provider_name": 255, "npi": 20, "provider_source_value": 50, "gender_source_value": 50},
    "person": {
        "person_source_value": 50, "gender_source_value": 50, "race_source_value": 50, "ethnicity_source_value": 50,
    },
    "visit_occurrence": {"visit_source_value": 50},
    "condition_occurrence": {"condition_source_value": 50, "condition_status_source_value": 50},
    "procedure_occurrence": {"procedure_source_value": 50},
    "drug_exposure": {"drug_source_value": 50},
    "measurement": {
        "measurement_time": 10, "measurement_source_value": 50, "unit_source_value": 50, "value_source_value": 50,
    },
    "observation": {
        "value_as_string": 60, "observation_source_value": 50, "unit_source_value": 50, "value_source_value": 50,
    },
    "cdm_source": {
        "cdm_source_name": 255, "cdm_source_abbreviation": 25, "cdm_holder": 255, "cdm_version": 10,
        "vocabulary_version": 20,
    },
}

PRIMARY_KEY = {
    "location": "location_id",
    "care_site": "care_site_id",
    "provider": "provider_id",
    "person": "person_id",
    "observation_period": "observation_period_id",
    "visit_occurrence": "visit_occurrence_id",
    "condition_occurrence": "condition_occurrence_id",
    "procedure_occurrence": "procedure_occurrence_id",
    "drug_exposure": "drug_exposure_id",
    "measurement": "measurement_id",
    "observation": "observation_id",
}

# (child table, column, parent table, parent column)
FOREIGN_KEYS = [
    ("care_site", "location_id", "location", "location_id"),
    ("person", "location_id", "location", "location_id"),
    ("observation_period", "person_id", "person", "person_id"),
    ("visit_occurrence", "person_id", "person", "person_id"),
    ("visit_occurrence", "provider_id", "provider", "provider_id"),
    ("visit_occurrence", "care_site_id", "care_site", "care_site_id"),
    ("visit_occurrence", "preceding_visit_occurrence_id", "visit_occurrence", "visit_occurrence_id"),
    ("condition_occurrence", "person_id", "person", "person_id"),
    ("condition_occurrence", "provider_id", "provider", "provider_id"),
    ("condition_occurrence", "visit_occurrence_id", "visit_occurrence", "visit_occurrence_id"),
    ("procedure_occurrence", "person_id", "person", "person_id"),
    ("procedure_occurrence", "provider_id", "provider", "provider_id"),
    ("procedure_occurrence", "visit_occurrence_id", "visit_occurrence", "visit_occurrence_id"),
    ("drug_exposure", "person_id", "person", "person_id"),
    ("drug_exposure", "provider_id", "provider", "provider_id"),
    ("drug_exposure", "visit_occurrence_id", "visit_occurrence", "visit_occurrence_id"),
    ("measurement", "person_id", "person", "person_id"),
    ("measurement", "provider_id", "provider", "provider_id"),
    ("measurement", "visit_occurrence_id", "visit_occurrence", "visit_occurrence_id"),
    ("observation", "person_id", "person", "person_id"),
    ("observation", "provider_id", "provider", "provider_id"),
    ("observation", "visit_occurrence_id", "visit_occurrence", "visit_occurrence_id"),
    ("death", "person_id", "person", "person_id"),
]

# Date pairs checked for order: (table, start column, end column).
DATE_PAIRS = [
    ("observation_period", "observation_period_start_date", "observation_period_end_date"),
    ("visit_occurrence", "visit_start_date", "visit_end_date"),
    ("condition_occurrence", "condition_start_date", "condition_end_date"),
    ("drug_exposure", "drug_exposure_start_date", "drug_exposure_end_date"),
    ("procedure_occurrence", "procedure_date", "procedure_end_date"),
]

# The clinical event tables and the date each one is tested on.
EVENT_DATES = {
    "visit_occurrence": "visit_start_date",
    "condition_occurrence": "condition_start_date",
    "procedure_occurrence": "procedure_date",
    "drug_exposure": "drug_exposure_start_date",
    "measurement": "measurement_date",
    "observation": "observation_date",
}

CONCEPT_PARENT = "concept"
