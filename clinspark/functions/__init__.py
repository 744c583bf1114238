"""Column expressions shared by the jobs: text rules, time parsing and formatting, JSON shapes."""

from clinspark.functions.text import code_map, cut, json_string_literal, safe_id, strip_ws, us_state
from clinspark.functions.time import fhir_date_text, fhir_time_text, hl7_time, parse_date_prefix, parse_fhir_datetime

__all__ = [
    "code_map",
    "cut",
    "fhir_date_text",
    "fhir_time_text",
    "hl7_time",
    "json_string_literal",
    "parse_date_prefix",
    "parse_fhir_datetime",
    "safe_id",
    "strip_ws",
    "us_state",
]
