"""FHIR sources: bulk-export NDJSON lines and trees of JSON documents (Bundles).

Both scans produce the same resource shape, so the corpus is one frame:
``(source, path, sub_pos, full_url, resource_type, id, resource)`` where ``resource`` is the
resource's JSON text. ``build_corpus`` adds ``pos``, the dense 1-based rank of each resource in
path order (byte order) then entry position or line number; keys and every first-wins or
last-wins rule depend on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinspark.functions.fhirjson import computed_once
from clinspark.functions.text import strip_ws
from clinspark.operators.keys import dense_number
from clinspark.session import Stager

# Text that one task sorts when resources are numbered; it fits in memory however large the corpus is.
_SORTED_BYTES = 64 << 20
_HEAD = "resourceType: variant, id: variant"


def _with_object(df: DataFrame, name: str, text, fields: str = _HEAD) -> DataFrame:
    """Add the one JSON object that a text consists of, or NULL.

    The parser stops at the end of a value and would accept what follows it. As the only element of
    an array, the text must be a whole value. ``resourceType`` and ``id`` are read as variants,
    which keep their JSON types.
    """
    whole = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<struct<{fields}>>", {"allowSingleQuotes": "false"})
    return computed_once(df, name, whole).withColumn(name, F.when(F.size(name) == 1, F.col(name)[0]))


def _string(value):
    """The value of a JSON string; NULL for any other JSON type."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def _with_head(df: DataFrame, name: str, text) -> DataFrame:
    """Add resource type and id of a JSON object; NULL if the text isn't one."""
    h = F.col(name)
    head = F.when(h.isNotNull(), F.struct(_string(h["resourceType"]).alias("resourceType"), _string(h["id"]).alias("id")))
    return _with_object(df, name, text).withColumn(name, head)


def scan_ndjson(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """NDJSON lines (source_file, line_no, line) -> (resources, rejects).

    A non-blank line that parses as a JSON object with a non-empty string resourceType is one
    resource; Bundles stay whole. Other non-blank lines are rejects with a reason.
    """
    t = lines.select("source_file", "line_no", strip_ws("line").alias("text"))
    t = t.where(F.col("text") != "")
    parsed = _with_head(t, "h", F.col("text"))
    reason = (
        F.when(~F.col("text").startswith("{"), F.lit("not_object"))
        .when(F.col("h").isNull(), F.lit("malformed"))
        .when(F.coalesce(F.col("h.resourceType"), F.lit("")) == "", F.lit("no_resource_type"))
    )
    classified = parsed.withColumn("reason", reason)
    resources = classified.where(F.col("reason").isNull()).select(
        "source_file",
        "line_no",
        F.col("h.resourceType").alias("resource_type"),
        F.col("h.id").alias("id"),
        F.col("text").alias("resource"),
    )
    rejects = classified.where(F.col("reason").isNotNull()).select("source_file", "line_no", "reason")
    return resources, rejects


def _is_json_document(path_col) -> F.Column:
    name = F.substring_index(path_col, "/", -1)
    return F.lower(path_col).endswith(".json") & (name != "MANIFEST.json")


def scan_bundles(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """JSON documents (bundle_path, body) -> (resources, quarantine).

    A Bundle gives one row per entry whose resource is an object with a resourceType, with its
    0-based entry position and fullUrl; nested Bundles stay whole. Any other document with a
    resourceType is one row with entry_pos -1. Unparseable documents go to quarantine.
    """
    docs = files.where(_is_json_document(F.col("bundle_path")))
    docs = docs.select("bundle_path", strip_ws("body").alias("body"))
    docs = _with_object(docs, "o", F.col("body"), f"{_HEAD}, entry: array<string>")
    facts = F.struct(_string(F.col("o.resourceType")).alias("resourceType"), _string(F.col("o.id")).alias("id"), F.col("o.entry").alias("entry"))
    docs = docs.select("bundle_path", "body", F.when(F.col("o").isNotNull(), facts).alias("d"))
    bad = F.col("d").isNull() | ~F.col("body").startswith("{")
    quarantine = docs.where(bad).select(
        "bundle_path",
        F.when(~F.col("body").startswith("{"), F.lit("not_object")).otherwise(F.lit("malformed")).alias("reason"),
    )
    good = docs.where(~bad)
    bundles = good.where(F.col("d.resourceType") == "Bundle")
    entries = bundles.select("bundle_path", F.posexplode("d.entry").alias("entry_pos", "entry"))
    entries = computed_once(entries, "e", F.from_json("entry", "fullUrl string, resource string"))
    entries = entries.select(
        "bundle_path",
        F.col("entry_pos").cast("int").alias("entry_pos"),
        F.nullif(F.col("e.fullUrl"), F.lit("")).alias("full_url"),
        F.col("e.resource").alias("resource"),
    ).where(F.ltrim("resource").startswith("{"))
    entries = _with_head(entries, "h", F.col("resource")).where(
        F.coalesce(F.col("h.resourceType"), F.lit("")) != ""
    )
    entry_rows = entries.select(
        "bundle_path",
        "entry_pos",
        "full_url",
        F.col("h.resourceType").alias("resource_type"),
        F.col("h.id").alias("id"),
        "resource",
    )
    singles = good.where((F.col("d.resourceType") != "Bundle") & (F.col("d.resourceType") != "")).select(
        "bundle_path",
        F.lit(-1).cast("int").alias("entry_pos"),
        F.lit(None).cast("string").alias("full_url"),
        F.col("d.resourceType").alias("resource_type"),
        F.col("d.id").alias("id"),
        F.col("body").alias("resource"),
    )
    return entry_rows.unionByName(singles), quarantine


def union_scans(ndjson_resources: DataFrame, bundle_resources: DataFrame) -> DataFrame:
    """Both scans in one resource shape, not yet numbered."""
    nd = ndjson_resources.select(
        F.lit("ndjson").alias("source"),
        F.col("source_file").alias("path"),
        F.col("line_no").cast("long").alias("sub_pos"),
        F.lit(None).cast("string").alias("full_url"),
        "resource_type",
        "id",
        "resource",
    )
    bd = bundle_resources.select(
        F.lit("bundle").alias("source"),
        F.col("bundle_path").alias("path"),
        F.col("entry_pos").cast("long").alias("sub_pos"),
        "full_url",
        "resource_type",
        "id",
        "resource",
    )
    return nd.unionByName(bd)


def number_corpus(resources: DataFrame, stager: Stager | None = None) -> DataFrame:
    """Number every resource in corpus order (``pos`` from 1): path, then entry or line.

    The numbered corpus is staged by resource type. ``resources`` should be materialised: a sample
    for the ranges and the numbering itself both read it.
    """
    size = resources.agg(F.sum(F.octet_length("resource"))).first()[0] or 0
    ranges = max(size // _SORTED_BYTES + 1, resources.sparkSession.sparkContext.defaultParallelism)
    return dense_number(resources, ["path", "sub_pos"], "pos", stager=stager, name="corpus", partition_by=["resource_type"], ranges=ranges)


def build_corpus(ndjson_resources: DataFrame, bundle_resources: DataFrame) -> DataFrame:
    """Union both scans and number every resource in corpus order (``pos`` from 1)."""
    return number_corpus(union_scans(ndjson_resources, bundle_resources))
