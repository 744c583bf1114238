"""Explicit read schemas for FHIR resources and helpers for their polymorphic elements.

Only the elements the mapping reads are declared. Numbers are read as strings so that their text
survives ('72' and '72.0' stay apart). Elements that are an object in some feeds and a list in
others (category, performer, requester, recorder, asserter) are read as raw JSON text and parsed
per shape. One schema is never inferred over a corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CODING = "struct<system:string,code:string,display:string>"
CONCEPT = f"struct<coding:array<{CODING}>,text:string>"
REF = "struct<reference:string>"
IDENTIFIER = "struct<system:string,value:string>"
PERIOD = "struct<start:string,end:string>"
QUANTITY = "struct<value:string,unit:string,system:string,code:string>"
HUMAN_NAME = "struct<prefix:array<string>,given:array<string>,family:string,text:string>"
SUB_EXTENSION = f"struct<url:string,valueCoding:{CODING},valueDecimal:double,valueString:string>"
EXTENSION = f"struct<url:string,extension:array<{SUB_EXTENSION}>>"
ADDRESS = (
    "struct<line:array<string>,city:string,state:string,postalCode:string,country:string,"
    f"extension:array<{EXTENSION}>>"
)
RANGE = f"struct<low:{QUANTITY},high:{QUANTITY}>"
VALUES = (
    f"valueQuantity:{QUANTITY},valueCodeableConcept:{CONCEPT},valueString:string,"
    f"valueBoolean:string,valueInteger:string,referenceRange:array<{RANGE}>"
)
EVENT_LINKS = (
    f"subject:{REF},patient:{REF},encounter:{REF},context:{REF},"
    f"participant:array<struct<individual:{REF}>>,"
    "performer:string,requester:string,recorder:string,asserter:string"
)
COMMON = f"resourceType:string,id:string,identifier:array<{IDENTIFIER}>"

SCHEMAS = {
    "Organization": f"struct<{COMMON},name:string,address:array<{ADDRESS}>>",
    "Practitioner": f"struct<{COMMON},name:array<{HUMAN_NAME}>,gender:string>",
    "Patient": (
        f"struct<{COMMON},gender:string,birthDate:string,deceasedDateTime:string,"
        f"deceasedBoolean:string,extension:array<{EXTENSION}>,address:array<{ADDRESS}>,"
        f"name:array<{HUMAN_NAME}>>"
    ),
    "Encounter": (
        f"struct<{COMMON},{EVENT_LINKS},status:string,class:{CODING},type:array<{CONCEPT}>,"
        f"period:{PERIOD},serviceProvider:{REF}>"
    ),
    "Condition": (
        f"struct<{COMMON},{EVENT_LINKS},code:{CONCEPT},clinicalStatus:{CONCEPT},"
        "onsetDateTime:string,recordedDate:string,abatementDateTime:string>"
    ),
    "Procedure": (
        f"struct<{COMMON},{EVENT_LINKS},code:{CONCEPT},performedPeriod:{PERIOD},"
        "performedDateTime:string>"
    ),
    "MedicationRequest": (
        f"struct<{COMMON},{EVENT_LINKS},medicationCodeableConcept:string,"
        f"medicationReference:{REF},authoredOn:string,dosageInstruction:array<struct<text:string>>,"
        f"dispenseRequest:struct<quantity:{QUANTITY},numberOfRepeatsAllowed:string,"
        f"expectedSupplyDuration:{QUANTITY}>>"
    ),
    "Medication": f"struct<{COMMON},code:string>",
    "Immunization": (
        f"struct<{COMMON},{EVENT_LINKS},vaccineCode:{CONCEPT},occurrenceDateTime:string>"
    ),
    "Observation": (
        f"struct<{COMMON},{EVENT_LINKS},code:{CONCEPT},category:string,{VALUES},"
        "component:array<string>,effectiveDateTime:string,occurrenceDateTime:string,"
        f"authoredOn:string,recordedDate:string,issued:string,effectivePeriod:{PERIOD},"
        f"performedPeriod:{PERIOD},performedDateTime:string>"
    ),
}

# Keys that hold an Observation's own value, in the order a value is taken from them. Their JSON
# shape decides how the raw text is re-quoted when a value element is written back out.
VALUE_KEYS_OBJECT = [
    "valueQuantity",
    "valueCodeableConcept",
    "valueRange",
    "valueRatio",
    "valueSampledData",
    "valuePeriod",
]
VALUE_KEYS_SCALAR = ["valueBoolean", "valueInteger"]
VALUE_KEYS_STRING = ["valueString", "valueTime", "valueDateTime"]


def parse_as(text: Column | str, resource_type: str) -> Column:
    """Parse resource JSON text with the read schema of its type."""
    c = F.col(text) if isinstance(text, str) else text
    return F.from_json(c, SCHEMAS[resource_type])


def computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add ``value`` as a generated column. A plain column would parse the text again for each field and filter that reads it."""
    return df.select("*", F.explode_outer(F.array(value)).alias(name))


def object_or_list(text: Column, element_ddl: str) -> Column:
    """A JSON element that is either one object or a list of them, as an array."""
    trimmed = F.ltrim(text)
    return (
        F.when(trimmed.startswith("["), F.from_json(text, f"array<{element_ddl}>"))
        .when(trimmed.startswith("{"), F.array(F.from_json(text, element_ddl)))
    )


def top_level_map(text: Column) -> Column:
    """Top-level keys of a JSON object with each value's raw JSON text (strings unquoted)."""
    return F.from_json(text, "map<string,string>")


def has_own_value(obj_map: Column) -> Column:
    """True when any top-level key starting with 'value' holds a non-null value."""
    return F.exists(F.map_entries(obj_map), lambda e: e["key"].startswith("value") & e["value"].isNotNull())


def value_element_json(obj_map: Column) -> Column:
    """The present value[x] element as a one-key JSON object, e.g. {"valueQuantity": {...}}."""
    from clinspark.functions.text import json_string_literal

    branches = []
    for key in VALUE_KEYS_OBJECT + VALUE_KEYS_SCALAR:
        raw = F.try_element_at(obj_map, F.lit(key))
        branches.append((raw, F.concat(F.lit('{"' + key + '":'), raw, F.lit("}"))))
    for key in VALUE_KEYS_STRING:
        raw = F.try_element_at(obj_map, F.lit(key))
        branches.append((raw, F.concat(F.lit('{"' + key + '":'), json_string_literal(raw), F.lit("}"))))
    out = F.lit(None).cast("string")
    for raw, text in reversed(branches):
        out = F.when(raw.isNotNull(), text).otherwise(out)
    return out


def first_coding_code(concept: Column) -> Column:
    """The code of the first coding that has a non-empty code."""
    return F.get(F.filter(concept["coding"], lambda c: F.coalesce(c["code"], F.lit("")) != "")["code"], 0)


def extension_code(extensions: Column, url: str, sub_url: str = "ombCategory") -> Column:
    """First sub-extension code under the extension with ``url`` (e.g. the OMB race category)."""
    matching = F.filter(extensions, lambda e: e["url"] == url)
    subs = F.flatten(F.transform(matching, lambda e: F.coalesce(e["extension"], F.array().cast(f"array<{SUB_EXTENSION}>"))))
    return F.get(F.filter(subs, lambda s: s["url"] == sub_url), 0)["valueCoding"]["code"]


def address_geo(address: Column, axis: str) -> Column:
    """latitude/longitude of the first extension whose url ends in 'geolocation'."""
    geo = F.get(F.filter(address["extension"], lambda e: F.coalesce(e["url"], F.lit("")).endswith("geolocation")), 0)
    return F.get(F.filter(geo["extension"], lambda s: s["url"] == axis), 0)["valueDecimal"]


# One level down from the open nodes: fields of objects, and elements of arrays under their array's name.
_NODES = "array<struct<key: string, value: variant>>"
_BELOW = f"""
flatten(transform(walk.open, n -> coalesce(
  transform(map_entries(try_variant_get(n.value, '$', 'map<string, variant>')), e -> struct(e.key as key, e.value as value)),
  transform(try_variant_get(n.value, '$', 'array<variant>'), v -> struct(n.key as key, v as value)),
  cast(array() as {_NODES}))))
"""


def json_elements(text: str, name: str) -> Column:
    """All objects that a field called ``name`` holds in the JSON column ``text``, as variants.

    The walk goes level by level through objects and arrays, to any depth. An array counts as its
    elements. What isn't JSON has no elements.
    """
    root = f"cast(array(struct('' as key, try_parse_json({text}) as value)) as {_NODES})"
    named = f"filter(walk.open, n -> n.key = '{name}' and try_variant_get(n.value, '$', 'map<string, variant>') is not null)"
    step = f"struct({_BELOW} as open, concat(walk.found, transform({named}, n -> n.value)) as found)"
    # No text is nested deeper than it has opening brackets.
    return F.expr(
        f"aggregate(sequence(0, regexp_count({text}, '[{{\\\\[]')), struct({root} as open, cast(array() as array<variant>) as found), "
        f"(walk, level) -> if(size(walk.open) = 0, walk, {step}), walk -> walk.found)"
    )
