"""Reference index and resolution over the whole corpus, as equi-joins.

FHIR references come in several forms: ``Type/id`` (possibly absolute or versioned),
``urn:uuid:``/``urn:oid:`` full URLs, conditional ``Type?identifier=system|value`` references and
local ``#contained`` ones. Each form is parsed into a (kind, key) lookup against one index frame,
so resolving every distinct reference is a handful of shuffle joins on deduplicated keys; the
index itself is never broadcast because it grows with the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Possessive, so that a long reference needs no stack.
_REFERENCE_VALUE = r'"reference"\s*+:\s*+"([^"\\]*+(?:\\.[^"\\]*+)*+)"'


def reference_index(corpus: DataFrame) -> DataFrame:
    """One row per (kind, key) with the winning resource's type, id and pos.

    type_id ('<type>/<id>') and identifier ('<type>|<system>|<value>') keys: the last resource
    wins. full_url keys: the last explicit fullUrl wins, else the first resource whose id gives
    the 'urn:uuid:<id>' form. ``first_pos`` is when the key was first indexed, ``ident_values`` the
    values of an identifier key: several if a system holds a bar, so that the key can be read twice.
    """
    base = corpus.select("pos", "resource_type", "id", "full_url", "resource")
    named = base.where(F.coalesce(F.col("id"), F.lit("")) != "")
    # Most keys are unique, so what a key itself tells isn't carried beside it. Type and id of a
    # 'type_id' key are known by where the type ends.
    type_id = named.groupBy(F.concat_ws("/", "resource_type", "id").alias("key")).agg(
        F.max_by(F.length("resource_type"), "pos").alias("_cut"), F.max("pos").alias("pos"), F.min("pos").alias("first_pos")
    )
    type_id = type_id.select(
        F.lit("type_id").alias("kind"),
        "key",
        F.substring("key", F.lit(1), F.col("_cut")).alias("resource_type"),
        F.substring("key", F.col("_cut") + 2, F.length("key")).alias("id"),
        "pos",
        "first_pos",
    )
    # Explicit URLs win by highest pos; implicit urn:uuid forms only when no explicit one exists,
    # and then the lowest pos. The sign of the rank tells them apart.
    explicit_url = base.where(F.col("full_url").isNotNull()).select(F.col("full_url").alias("key"), "pos", F.col("pos").alias("rank"), "resource_type", "id")
    uuid_url = named.select(F.concat(F.lit("urn:uuid:"), "id").alias("key"), "pos", (-F.col("pos")).alias("rank"), "resource_type", F.lit(None).cast("string").alias("id"))
    urls = explicit_url.unionByName(uuid_url).groupBy("key").agg(
        F.max_by(F.struct("resource_type", "id"), "rank").alias("w"), F.max("rank").alias("rank"), F.min("pos").alias("first_pos")
    )
    full_url = urls.select(
        F.lit("full_url").alias("kind"),
        "key",
        "w.resource_type",
        F.when(F.col("rank") < 0, F.substring("key", F.lit(len("urn:uuid:") + 1), F.length("key"))).otherwise(F.col("w.id")).alias("id"),
        F.abs("rank").alias("pos"),
        "first_pos",
    )
    idents = base.select(
        "pos",
        "resource_type",
        "id",
        F.explode(
            F.from_json("resource", "struct<identifier:array<struct<system:string,value:string>>>")["identifier"]
        ).alias("ident"),
    ).where(F.coalesce(F.col("ident.value"), F.lit("")) != "")
    identifier = idents.groupBy(F.concat_ws("|", "resource_type", F.coalesce(F.col("ident.system"), F.lit("")), F.col("ident.value")).alias("key")).agg(
        F.max_by(F.struct("resource_type", "id", "pos"), "pos").alias("w"),
        F.min("pos").alias("first_pos"),
        F.collect_set("ident.value").alias("ident_values"),
    )
    identifier = identifier.select(F.lit("identifier").alias("kind"), "key", "w.resource_type", "w.id", "w.pos", "first_pos", "ident_values")
    return identifier.unionByName(type_id.unionByName(full_url), allowMissingColumns=True)


def extract_references(resource_text) -> F.Column:
    """Every 'reference' string value anywhere in a resource's JSON text, unescaped."""
    raw = F.regexp_extract_all(resource_text, F.lit(_REFERENCE_VALUE), 1)

    def unescape(r):
        decoded = F.get(F.from_json(F.concat(F.lit('["'), r, F.lit('"]')), "array<string>"), 0)
        return F.when(r.contains("\\"), decoded).otherwise(r)

    return F.transform(raw, unescape)


def parse_reference(ref: F.Column) -> F.Column:
    """Classify a reference text into (form, lookup kind, lookup key, type, miss id, label)."""
    is_urn = ref.startswith("urn:uuid:") | ref.startswith("urn:oid:")
    has_q = ref.contains("?")
    q_type = F.substring_index(ref, "?", 1)
    query = F.substring(ref, F.length(q_type) + 2, 1 << 30)
    clause = F.get(
        F.filter(F.split(query, "&"), lambda c: F.substring_index(c, "=", 1) == "identifier"),
        0,
    )
    value = F.when(clause.contains("="), F.substring(clause, F.length(F.lit("identifier=")) + 1, 1 << 30)).otherwise(F.lit(""))
    ident_value = F.substring_index(value, "|", -1)
    unversioned = F.regexp_replace(ref, r"/_history/[^/]*$", "")
    parts = F.split(unversioned, "/")
    path_type = F.try_element_at(parts, F.lit(-2))
    path_id = F.try_element_at(parts, F.lit(-1))
    form = (
        F.when(is_urn, F.lit("urn"))
        .when(has_q & clause.isNotNull(), F.lit("identifier"))
        .when(has_q, F.lit("query_other"))
        .when(ref.startswith("#"), F.lit("contained"))
        .when(ref.contains("/"), F.lit("path"))
        .otherwise(F.lit("malformed"))
    )
    return F.struct(
        form.alias("form"),
        q_type.alias("q_type"),
        value.alias("ident_raw"),
        ident_value.alias("ident_value"),
        path_type.alias("path_type"),
        path_id.alias("path_id"),
    )


def reference_resolve(corpus: DataFrame, index: DataFrame) -> DataFrame:
    """One row per distinct non-empty reference text: target type/pos, logical id and miss label."""
    refs = corpus.select(F.explode(extract_references(F.col("resource"))).alias("reference")).where(
        F.col("reference") != ""
    ).distinct()
    p = refs.select("reference", parse_reference(F.col("reference")).alias("p")).select("reference", "p.*")
    p = p.withColumn(
        "ident_system",
        F.when(
            F.col("ident_raw").contains("|"),
            F.expr("substring(ident_raw, 1, length(ident_raw) - length(substring_index(ident_raw, '|', -1)) - 1)"),
        ).otherwise(F.lit("")),
    )
    lookup = (
        F.when(F.col("form") == "urn", F.struct(F.lit("full_url").alias("kind"), F.col("reference").alias("key")))
        .when(
            F.col("form") == "identifier",
            F.struct(
                F.lit("identifier").alias("kind"),
                F.concat_ws("|", "q_type", "ident_system", "ident_value").alias("key"),
            ),
        )
        .when(
            F.col("form") == "path",
            F.struct(F.lit("type_id").alias("kind"), F.concat_ws("/", "path_type", "path_id").alias("key")),
        )
    )
    p = p.withColumn("lk", lookup).select("*", F.col("lk.kind").alias("kind"), F.col("lk.key").alias("key")).drop("lk")
    idx = index.select("kind", "key", F.col("resource_type").alias("t_type"), F.col("id").alias("t_id"), F.col("pos").alias("t_pos"))
    hit = p.join(idx, ["kind", "key"], "left")
    # Conditional references fall back to the earliest-indexed identifier with the same type and
    # value under any system.
    by_value = (
        index.where(F.col("kind") == "identifier")
        .select(
            F.col("resource_type").alias("q_type"),
            F.explode("ident_values").alias("ident_value"),
            F.struct("first_pos", "resource_type", "id", "pos").alias("c"),
        )
        .groupBy("q_type", "ident_value")
        .agg(F.min("c").alias("c"))
        .select("q_type", "ident_value", F.col("c.resource_type").alias("f_type"), F.col("c.id").alias("f_id"), F.col("c.pos").alias("f_pos"))
    )
    needs_fallback = (F.col("form") == "identifier") & F.col("t_pos").isNull()
    with_fb = hit.join(by_value, ["q_type", "ident_value"], "left").withColumn("use_fb", needs_fallback & F.col("f_pos").isNotNull())
    target_type = F.when(F.col("use_fb"), F.col("f_type")).otherwise(F.col("t_type"))
    target_pos = F.when(F.col("use_fb"), F.col("f_pos")).otherwise(F.col("t_pos"))
    target_id = F.when(F.col("use_fb"), F.col("f_id")).otherwise(F.col("t_id"))
    miss_id = (
        F.when(F.col("reference").startswith("urn:uuid:"), F.substring(F.col("reference"), 10, 1 << 30))
        .when(F.col("form") == "path", F.col("path_id"))
    )
    label = (
        F.when(F.col("form") == "urn", F.lit("urn:*"))
        .when(F.col("form") == "identifier", F.concat(F.col("q_type"), F.lit("?identifier")))
        .when(F.col("form") == "query_other", F.concat(F.col("q_type"), F.lit("?other")))
        .when(F.col("form") == "path", F.concat(F.col("path_type"), F.lit("/id")))
        .when(F.col("form") == "malformed", F.lit("malformed"))
    )
    resolved = target_pos.isNotNull()
    return with_fb.select(
        "reference",
        target_type.alias("target_type"),
        target_pos.alias("target_pos"),
        F.when(resolved, target_id).otherwise(miss_id).alias("id"),
        F.when(resolved, F.lit(None).cast("string")).otherwise(label).alias("miss_label"),
    )
