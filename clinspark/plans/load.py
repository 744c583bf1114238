"""FHIR R4 resources + concept map -> OMOP CDM v5.4 tables, lineage and run metrics.

``FhirLoad`` is the whole load as a graph of DataFrame stages. Each stage is built on first use;
stages with several consumers (corpus, index, resolved references, keys, links, the routed
observation rows) are written once under the staging folder, which cuts lineage and lets later
stages read only the columns and resource-type partitions they need.

Order-dependent rules (dense keys, first/last wins) use the corpus position ``pos``; see
``clinspark.operators.keys`` for how dense numbering avoids a single-task sort.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from clinspark import constants as K
from clinspark.functions.fhirjson import (
    CONCEPT,
    VALUES,
    address_geo,
    computed_once,
    extension_code,
    first_coding_code,
    has_own_value,
    object_or_list,
    parse_as,
    top_level_map,
    value_element_json,
)
from clinspark.functions.text import code_map, cut, us_state
from clinspark.functions.time import parse_date_prefix, parse_fhir_datetime
from clinspark.operators import terminology as T
from clinspark.operators.joins import join_skewed
from clinspark.operators.keys import mint_keys
from clinspark.operators.links import aggregate_links, attach_keys, event_references
from clinspark.operators.references import reference_index, reference_resolve
from clinspark.session import Stager
from clinspark.sources.concept_map import scan_concept_map
from clinspark.sources.fhir import number_corpus, scan_bundles, scan_ndjson, union_scans
from clinspark.sources.layout import spread

CDM_TABLES = [
    "location",
    "care_site",
    "provider",
    "person",
    "observation_period",
    "visit_occurrence",
    "condition_occurrence",
    "procedure_occurrence",
    "drug_exposure",
    "measurement",
    "observation",
    "death",
    "cdm_source",
]
KEYED_TABLES = [t for t in CDM_TABLES if t not in ("death", "cdm_source")]
COMPONENT_CODE = "struct<code:" + CONCEPT + "," + VALUES + ">"


def _date(ts):
    return ts.cast("date")


def _has_quantity(q: Column) -> Column:
    return q["value"].isNotNull() | q["unit"].isNotNull() | q["system"].isNotNull() | q["code"].isNotNull()


def _categories(category: Column) -> Column:
    """Codes and texts of a resource's categories, without empty ones."""
    none = F.array().cast("array<string>")
    of_each = F.transform(object_or_list(category, CONCEPT), lambda c: F.concat(F.coalesce(F.transform(c["coding"], lambda x: x["code"]), none), F.array(c["text"])))
    return F.filter(F.coalesce(F.flatten(of_each), none), lambda v: F.coalesce(v, F.lit("")) != "")


def _observation_route(domain: Column, categories: Column, number: Column) -> Column:
    """Target table ``t`` and basis ``b``: the concept's domain, else the category, else the value."""

    def to(table: str, basis: str) -> Column:
        return F.struct(F.lit(table).alias("t"), F.lit(basis).alias("b"))

    def any_of(names) -> Column:
        return F.arrays_overlap(categories, F.array(*map(F.lit, names)))

    return (
        F.when(domain.isin(K.MEASUREMENT_DOMAINS), to("measurement", "concept_domain"))
        .when(domain.isin(K.OBSERVATION_DOMAINS), to("observation", "concept_domain"))
        .when(domain.isin(K.OTHER_DOMAINS), to("observation", "concept_domain_other"))
        .when(any_of(K.MEASUREMENT_CATEGORIES), to("measurement", "fhir_category"))
        .when(any_of(K.OBSERVATION_CATEGORIES), to("observation", "fhir_category"))
        .when(number.isNotNull(), to("measurement", "numeric_value_fallback"))
        .otherwise(to("observation", "default_fallback"))
    )


def _number_text(v):
    """A JSON number's text as Python would print the parsed float or int (exponents expanded)."""
    as_decimal = v.try_cast("double").cast("decimal(38,10)").cast("string")
    trimmed = F.regexp_replace(as_decimal, "0+$", "")
    plain = F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)
    return F.when(v.rlike("[eE]"), plain).otherwise(v)


class FhirLoad:
    """One load of a FHIR corpus into the CDM. Every attribute is a DataFrame."""

    def __init__(
        self,
        spark: SparkSession,
        ndjson_lines: DataFrame | None,
        bundle_files: DataFrame | None,
        concept_map_lines: DataFrame | None = None,
        *,
        stager: Stager | None = None,
        source_name: str = "FHIR R4 feed",
        holder: str = "clinspark",
        release_date: _dt.date | None = None,
        extra_resources: DataFrame | None = None,
    ):
        self.spark = spark
        self.ndjson_lines = ndjson_lines
        self.bundle_files = bundle_files
        self.concept_map_lines = concept_map_lines
        self.stager = stager or Stager(spark)
        self.source_name = source_name
        self.holder = holder
        self.release_date = release_date or _dt.date.today()
        self.extra_resources = extra_resources
        self._counted: dict[str, dict[str, int]] | None = None

    # ------------------------------------------------------------------ sources
    @cached_property
    def _ndjson_scan(self):
        if self.ndjson_lines is None:
            empty = self.spark.createDataFrame([], "source_file string, line_no long, line string")
            return scan_ndjson(empty)
        return scan_ndjson(spread(self.ndjson_lines))

    @cached_property
    def _bundle_scan(self):
        if self.bundle_files is None:
            empty = self.spark.createDataFrame([], "bundle_path string, body string")
            return scan_bundles(empty)
        return scan_bundles(spread(self.bundle_files))

    @property
    def ndjson_resources(self) -> DataFrame:
        return self._ndjson_scan[0]

    @property
    def ndjson_rejects(self) -> DataFrame:
        return self._ndjson_scan[1]

    @property
    def bundle_resources(self) -> DataFrame:
        return self._bundle_scan[0]

    @property
    def bundle_quarantine(self) -> DataFrame:
        return self._bundle_scan[1]

    @cached_property
    def corpus(self) -> DataFrame:
        """(source, path, sub_pos, full_url, resource_type, id, resource, pos), staged by type."""
        nd = self.ndjson_resources
        if self.extra_resources is not None:
            nd = nd.unionByName(self.extra_resources)
        scanned = self.stager.stage(union_scans(nd, self.bundle_resources), "corpus_scan")
        return number_corpus(scanned, self.stager)

    def typed(self, resource_type: str) -> DataFrame:
        """Resources of one type with their parsed read schema as ``r``."""
        rows = self.corpus.where(F.col("resource_type") == resource_type)
        return rows.select("pos", "id", "resource", parse_as(F.col("resource"), resource_type).alias("r"))

    @cached_property
    def index(self) -> DataFrame:
        return self.stager.stage(reference_index(self.corpus), "reference_index")

    @cached_property
    def resolved(self) -> DataFrame:
        return self.stager.stage(reference_resolve(self.corpus, self.index), "reference_resolve")

    # --------------------------------------------------------------- terminology
    @cached_property
    def _concept_map(self):
        if self.concept_map_lines is None:
            rows = self.spark.createDataFrame(
                [], "line_no long, " + ", ".join(
                    f"{c} {'long' if c.endswith('concept_id') else 'string'}"
                    for c in T_FIELDS
                )
            )
            prov = self.spark.createDataFrame([], "key string, value string, line_no long")
            return rows, prov
        rows, prov = scan_concept_map(self.concept_map_lines)
        return self.stager.stage(rows, "concept_map"), self.stager.stage(prov, "concept_map_provenance")

    @property
    def concept_map(self) -> DataFrame:
        return self._concept_map[0]

    @property
    def concept_map_provenance(self) -> DataFrame:
        return self._concept_map[1]

    # -------------------------------------------------------------- dimensions
    @cached_property
    def organizations(self) -> DataFrame:
        return self.typed("Organization")

    @cached_property
    def practitioners(self) -> DataFrame:
        return self.typed("Practitioner")

    @cached_property
    def patients(self) -> DataFrame:
        t = self.typed("Patient")
        return t.withColumn("birth", parse_date_prefix(F.col("r.birthDate")))

    def _source_key(self, resource_type: str):
        return F.concat(F.lit(resource_type + "/"), F.coalesce(F.col("id"), F.lit("")))

    @cached_property
    def static_keys(self) -> DataFrame:
        """Keys that depend only on corpus order: care_site, provider, person."""
        cands = None
        for table, rtype, frame in (
            ("care_site", "Organization", self.organizations),
            ("provider", "Practitioner", self.practitioners),
            ("person", "Patient", self.patients),
        ):
            c = frame.select(
                F.lit(table).alias("table_name"),
                self._source_key(rtype).alias("source_key"),
                F.lit(0).alias("phase"),
                "pos",
                F.lit(0).alias("sub"),
            )
            cands = c if cands is None else cands.unionByName(c)
        return mint_keys(cands, self.stager, "static_keys")

    def _keys_of(self, keys: DataFrame, table: str, alias: str) -> DataFrame:
        return keys.where(F.col("table_name") == table).select(F.col("source_key").alias("_sk"), F.col("key").alias(alias))

    @cached_property
    def _addresses(self) -> DataFrame:
        """First address of each Organization, then of each kept Patient, in corpus order."""

        def first_address(frame, phase, source_value):
            a = F.get(F.col("r.address"), 0)
            present = a.isNotNull() & (
                a["line"].isNotNull() | a["city"].isNotNull() | a["state"].isNotNull()
                | a["postalCode"].isNotNull() | a["country"].isNotNull() | a["extension"].isNotNull()
            )
            return frame.where(present).select(
                F.lit(phase).alias("phase"),
                "pos",
                F.get(a["line"], 0).alias("address_1"),
                a["city"].alias("city"),
                a["state"].alias("state_raw"),
                a["postalCode"].alias("postal_code"),
                a["country"].alias("country"),
                address_geo(a, "latitude").alias("latitude"),
                address_geo(a, "longitude").alias("longitude"),
                cut(source_value, 50).alias("location_source_value"),
            )

        orgs = first_address(self.organizations, 0, F.col("r.name"))
        pats = first_address(self.patients.where(F.col("birth").isNotNull()), 1, F.coalesce(F.col("id"), F.lit("")))
        both = orgs.unionByName(pats)
        return both.withColumn(
            "source_key", F.to_json(F.array("address_1", "city", "state_raw", "postal_code", "country"))
        )

    @cached_property
    def location_keys(self) -> DataFrame:
        cands = self._addresses.select(
            F.lit("location").alias("table_name"), "source_key", "phase", "pos", F.lit(0).alias("sub")
        )
        return mint_keys(cands, self.stager, "location_keys")

    @cached_property
    def location(self) -> DataFrame:
        """One LOCATION per distinct raw address; the first occurrence supplies the details."""
        firsts = self._addresses.groupBy("source_key").agg(
            F.min_by(F.struct(*[c for c in self._addresses.columns if c != "source_key"]), F.struct("phase", "pos")).alias("f")
        ).select("source_key", "f.*")
        keyed = firsts.join(self._keys_of(self.location_keys, "location", "location_id"), F.col("source_key") == F.col("_sk"))
        return keyed.select(
            F.col("location_id").cast("long"),
            "address_1",
            "city",
            us_state(F.col("state_raw")).alias("state"),
            F.nullif(F.col("postal_code"), F.lit("")).alias("zip"),
            F.col("country").alias("country_source_value"),
            F.col("latitude").cast("double"),
            F.col("longitude").cast("double"),
            "location_source_value",
            "state_raw",
        )

    def _location_of(self, frame: DataFrame) -> DataFrame:
        a = F.get(F.col("r.address"), 0)
        key = F.to_json(F.array(F.get(a["line"], 0), a["city"], a["state"], a["postalCode"], a["country"]))
        lk = self._keys_of(self.location_keys, "location", "location_id")
        return frame.withColumn("_addr_key", F.when(a.isNotNull(), key)).join(
            lk, F.col("_addr_key") == F.col("_sk"), "left"
        ).drop("_sk", "_addr_key")

    @cached_property
    def care_site(self) -> DataFrame:
        orgs = self._location_of(self.organizations)
        orgs = orgs.withColumn("_sk0", self._source_key("Organization")).join(
            self._keys_of(self.static_keys, "care_site", "care_site_id"), F.col("_sk0") == F.col("_sk")
        )
        return orgs.select(
            "pos",
            F.col("care_site_id").cast("long"),
            cut(F.col("r.name"), 255).alias("care_site_name"),
            F.col("location_id").cast("long"),
            cut(F.col("id"), 50).alias("care_site_source_value"),
        )

    @cached_property
    def provider(self) -> DataFrame:
        p = self.practitioners.withColumn("_sk0", self._source_key("Practitioner")).join(
            self._keys_of(self.static_keys, "provider", "provider_id"), F.col("_sk0") == F.col("_sk")
        )
        name = F.get(F.col("r.name"), 0)
        parts = F.concat(
            F.coalesce(name["prefix"], F.array().cast("array<string>")),
            F.coalesce(name["given"], F.array().cast("array<string>")),
            F.array(F.coalesce(name["family"], F.lit(""))),
        )
        full = F.trim(F.array_join(parts, " "))
        npi = F.get(
            F.filter(F.col("r.identifier"), lambda i: F.coalesce(i["system"], F.lit("")).endswith("us-npi")), 0
        )["value"]
        return p.select(
            "pos",
            F.col("provider_id").cast("long"),
            cut(full, 255).alias("provider_name"),
            cut(npi, 20).alias("npi"),
            cut(F.col("id"), 50).alias("provider_source_value"),
            code_map(F.col("r.gender"), K.GENDER_CONCEPTS, 0).cast("int").alias("gender_concept_id"),
            cut(F.col("r.gender"), 50).alias("gender_source_value"),
        )

    @cached_property
    def person(self) -> DataFrame:
        kept = self.patients.where(F.col("birth").isNotNull())
        kept = self._location_of(kept)
        kept = kept.withColumn("_sk0", self._source_key("Patient")).join(
            self._keys_of(self.static_keys, "person", "person_id"), F.col("_sk0") == F.col("_sk")
        )
        race = extension_code(F.col("r.extension"), K.EXT_RACE)
        eth = extension_code(F.col("r.extension"), K.EXT_ETHNICITY)
        return kept.select(
            "pos",
            F.col("person_id").cast("long"),
            code_map(F.col("r.gender"), K.GENDER_CONCEPTS, 0).cast("int").alias("gender_concept_id"),
            F.year("birth").alias("year_of_birth"),
            F.month("birth").alias("month_of_birth"),
            F.dayofmonth("birth").alias("day_of_birth"),
            F.col("birth").alias("birth_datetime"),
            code_map(race, K.RACE_CONCEPTS, 0).cast("int").alias("race_concept_id"),
            code_map(eth, K.ETHNICITY_CONCEPTS, 0).cast("int").alias("ethnicity_concept_id"),
            F.col("location_id").cast("long"),
            cut(F.col("id"), 50).alias("person_source_value"),
            cut(F.col("r.gender"), 50).alias("gender_source_value"),
            cut(race, 50).alias("race_source_value"),
            cut(eth, 50).alias("ethnicity_source_value"),
        )

    # ------------------------------------------------------------------ events
    @cached_property
    def events(self) -> dict[str, DataFrame]:
        # Each event type is parsed once and staged; the several consumers of a type then read
        # only the nested fields they use from Parquet instead of parsing the JSON again. Of
        # Observations alone the text itself is read later.
        parsed = {t: self.typed(t) if t == "Observation" else self.typed(t).drop("resource") for t in K.EVENT_TYPES}
        return {t: self.stager.stage(frame, f"parsed_{t.lower()}") for t, frame in parsed.items()}

    @cached_property
    def event_refs(self) -> DataFrame:
        """Every candidate reference of every event, resolved to an id (staged)."""
        refs = None
        for rtype, frame in self.events.items():
            e = event_references(frame, rtype)
            refs = e if refs is None else refs.unionByName(e)
        refs = self.stager.stage(refs, "event_candidates")
        resolved = self.resolved.select(F.col("reference").alias("ref"), "id", "miss_label", "target_type", "target_pos")
        joined = join_skewed(refs, resolved, "ref", "left")
        return self.stager.stage(joined, "event_refs")

    @cached_property
    def person_links(self) -> DataFrame:
        """pos -> (ref, person_id) for every event resource."""
        person_refs = self.event_refs.where(F.col("role") == "person")
        keyed = attach_keys(person_refs, self.static_keys)
        found = keyed.select("pos", "ref", F.col("key").alias("person_id"))
        allev = self.corpus.where(F.col("resource_type").isin(K.EVENT_TYPES)).select("pos", "resource_type")
        return self.stager.stage(allev.join(found, "pos", "left"), "person_links")

    @cached_property
    def event_times(self) -> DataFrame:
        """pos -> id, start and end wall-clock times of each event resource by its type's rule."""
        r = F.col("r")
        parts = []
        enc = self.events["Encounter"].select(
            "pos", "id", parse_fhir_datetime(r["period"]["start"]).alias("start"), parse_fhir_datetime(r["period"]["end"]).alias("end")
        )
        parts.append(enc)
        cond = self.events["Condition"].select(
            "pos",
            "id",
            F.coalesce(parse_fhir_datetime(r["onsetDateTime"]), parse_fhir_datetime(r["recordedDate"])).alias("start"),
            parse_fhir_datetime(r["abatementDateTime"]).alias("end"),
        )
        parts.append(cond)
        proc = self.events["Procedure"].select(
            "pos",
            "id",
            F.coalesce(parse_fhir_datetime(r["performedPeriod"]["start"]), parse_fhir_datetime(r["performedDateTime"])).alias("start"),
            parse_fhir_datetime(r["performedPeriod"]["end"]).alias("end"),
        )
        parts.append(proc)
        mr = self.events["MedicationRequest"].select("pos", "id", parse_fhir_datetime(r["authoredOn"]).alias("start"), F.lit(None).cast("timestamp_ntz").alias("end"))
        parts.append(mr)
        imm = self.events["Immunization"].select("pos", "id", parse_fhir_datetime(r["occurrenceDateTime"]).alias("start"), F.lit(None).cast("timestamp_ntz").alias("end"))
        parts.append(imm)
        obs_time = F.coalesce(
            *[parse_fhir_datetime(r[k]) for k in ("effectiveDateTime", "occurrenceDateTime", "authoredOn", "recordedDate", "issued")],
            parse_fhir_datetime(r["effectivePeriod"]["start"]),
            parse_fhir_datetime(r["performedPeriod"]["start"]),
            parse_fhir_datetime(r["performedDateTime"]),
        )
        obs = self.events["Observation"].select("pos", "id", obs_time.alias("start"), F.lit(None).cast("timestamp_ntz").alias("end"))
        parts.append(obs)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    @cached_property
    def kept_events(self) -> DataFrame:
        """Event resources with a person and a start: (pos, resource_type, id, person_id, start, end)."""
        j = self.person_links.join(self.event_times, "pos")
        kept = j.where(F.col("person_id").isNotNull() & F.col("start").isNotNull())
        return self.stager.stage(kept.select("pos", "resource_type", "id", "person_id", "start", "end"), "kept_events")

    @cached_property
    def visit_keys(self) -> DataFrame:
        enc = self.kept_events.where(F.col("resource_type") == "Encounter")
        cands = enc.select(
            F.lit("visit_occurrence").alias("table_name"), self._source_key("Encounter").alias("source_key"),
            F.lit(0).alias("phase"), "pos", F.lit(0).alias("sub"),
        )
        return mint_keys(cands, self.stager, "visit_keys")

    @cached_property
    def links(self) -> DataFrame:
        """pos -> (resource_type, ref, person_id, visit_occurrence_id, provider_id) for all events."""
        keys = self.static_keys.unionByName(self.visit_keys)
        keyed = attach_keys(self.event_refs, keys)
        agg = aggregate_links(keyed)
        allev = self.corpus.where(F.col("resource_type").isin(K.EVENT_TYPES)).select("pos", "resource_type")
        return self.stager.stage(allev.join(agg.drop("resource_type"), "pos", "left"), "links")

    @cached_property
    def care_site_links(self) -> DataFrame:
        """Encounter pos -> care_site_id of its serviceProvider."""
        enc = self.events["Encounter"].select("pos", F.col("r.serviceProvider.reference").alias("ref"))
        res = self.resolved.select(F.col("reference").alias("ref"), "id")
        cs = self._keys_of(self.static_keys, "care_site", "care_site_id")
        j = enc.join(res, "ref", "left").withColumn(
            "_k", F.when(F.coalesce(F.col("id"), F.lit("")) != "", F.concat(F.lit("Organization/"), F.col("id")))
        )
        return j.join(cs, F.col("_k") == F.col("_sk"), "left").select("pos", F.col("care_site_id").cast("long"))

    @cached_property
    def medication_links(self) -> DataFrame:
        """MedicationRequest pos -> (source, code_json): inline concept, else the referenced code."""
        mr = self.events["MedicationRequest"].select(
            "pos", F.col("r.medicationCodeableConcept").alias("inline"), F.col("r.medicationReference.reference").alias("ref")
        )
        inline_ok = F.col("inline").isNotNull() & (F.regexp_replace("inline", r"\s", "") != "{}") & (F.col("inline") != "null")
        res = self.resolved.select(F.col("reference").alias("ref"), "target_type", "target_pos")
        j = self.stager.stage(mr.join(res, "ref", "left"), "medication_references")
        # The corpus lies in folders by type; only those that references lead to are read.
        types = [r[0] for r in j.select("target_type").dropna().distinct().collect()]
        targets = self.corpus.where(F.col("resource_type").isin(types)).select(
            F.col("pos").alias("target_pos"), F.from_json("resource", "code string")["code"].alias("target_code")
        )
        j = j.join(targets, "target_pos", "left")
        source = F.when(inline_ok, F.lit("inline")).when(F.col("target_pos").isNotNull(), F.lit("reference")).otherwise(F.lit("none"))
        code = F.when(inline_ok, F.col("inline")).when(F.col("target_pos").isNotNull(), F.col("target_code"))
        return j.select("pos", source.alias("source"), code.alias("code_json"))

    # -------------------------------------------------------------- terminology
    def _resolve(self, frame: DataFrame, keys: list[str], concept_col: str, hint: str):
        return T.resolve_concepts(frame, keys, concept_col, self.concept_map, hint)

    @cached_property
    def coded_elements(self) -> DataFrame:
        """The main coded element of each kept non-observation event, resolved (staged)."""
        ke = self.kept_events.select("pos")
        parts = []
        spec = [("Condition", "code", "Condition"), ("Procedure", "code", "Procedure"), ("Immunization", "vaccineCode", "Drug")]
        for rtype, element, hint in spec:
            f = self.events[rtype].join(ke, "pos", "semi").select("pos", F.lit(hint).alias("hint"), F.col("r")[element].alias("cc"))
            parts.append(f)
        mr = self.events["MedicationRequest"].join(ke, "pos", "semi").select("pos").join(self.medication_links, "pos")
        parts.append(mr.select("pos", F.lit("Drug").alias("hint"), F.from_json("code_json", CONCEPT).alias("cc")))
        frame = parts[0]
        for p in parts[1:]:
            frame = frame.unionByName(p)
        # One resolution pass over all kinds; the hint only labels coverage.
        resolved, attempts = T.resolve_concepts(frame, ["pos", "hint"], "cc", self.concept_map, hint=None)
        self._coded_attempts = attempts
        return self.stager.stage(resolved, "coded_elements")

    # ----------------------------------------------------------- observations
    @cached_property
    def observation_rows(self) -> DataFrame:
        """One row per Observation, or per component of a component-only Observation."""
        obs = computed_once(self.events["Observation"], "_m", top_level_map(F.col("resource"))).withColumn("categories", _categories(F.col("r.category")))
        comps = F.col("r.component")
        has_parts, has_value = F.size(F.coalesce(comps, F.array())) > 0, has_own_value(F.col("_m"))
        whole = obs.where(~has_parts | has_value).select(
            "pos",
            "id",
            F.concat(F.lit("Observation/"), F.coalesce(F.col("id"), F.lit(""))).alias("source_key"),
            F.lit(None).cast("int").alias("component_index"),
            F.try_element_at(F.col("_m"), F.lit("code")).alias("code_json"),
            value_element_json(F.col("_m")).alias("value_json"),
            "categories",
            F.struct(
                F.col("r.code").alias("code"),
                *[F.col("r")[k].alias(k) for k in ("valueQuantity", "valueCodeableConcept", "valueString", "valueBoolean", "valueInteger", "referenceRange")],
            ).alias("node"),
        )
        parts = obs.where(has_parts & ~has_value).select("pos", "id", "categories", F.posexplode(comps).alias("i", "ctext"))
        parts = computed_once(computed_once(parts, "_cm", top_level_map(F.col("ctext"))), "c", F.from_json("ctext", COMPONENT_CODE))
        comp_rows = parts.select(
            "pos",
            "id",
            F.concat(F.lit("Observation/"), F.coalesce(F.col("id"), F.lit("")), F.lit("#component"), F.col("i").cast("string")).alias("source_key"),
            F.col("i").cast("int").alias("component_index"),
            F.try_element_at(F.col("_cm"), F.lit("code")).alias("code_json"),
            value_element_json(F.col("_cm")).alias("value_json"),
            "categories",
            F.struct(
                F.col("c.code").alias("code"),
                *[F.col("c")[k].alias(k) for k in ("valueQuantity", "valueCodeableConcept", "valueString", "valueBoolean", "valueInteger", "referenceRange")],
            ).alias("node"),
        )
        return self.stager.stage(whole.unionByName(comp_rows), "observation_rows")

    @cached_property
    def _observation_codings(self) -> tuple[DataFrame, DataFrame]:
        """Code, unit and coded value of each exploded row, resolved in one pass; and the lookups made."""
        q = F.col("node.valueQuantity")
        unit = F.struct(F.coalesce(q["system"], F.lit(K.SYSTEM_UCUM)).alias("system"), q["code"].alias("code"))
        roles = {
            "code": ("Measurement/Observation", T.candidate_codings(F.col("node.code.coding"))),
            "unit": ("Unit", F.when(_has_quantity(q), F.array(unit))),
            "value": ("Meas Value", T.candidate_codings(F.col("node.valueCodeableConcept.coding"))),
        }
        return T.resolve_roles(self.observation_rows, ["pos", "source_key"], roles, self.concept_map)

    @cached_property
    def observation_resolved(self) -> DataFrame:
        """Each exploded row with its concepts, target table and the basis of that choice."""
        coded = self._observation_codings[0].select("pos", "source_key", *(F.col(c).alias(f"_{c}") for c in ("code", "unit", "value")))
        vcc = F.col("node.valueCodeableConcept")
        rows = self.observation_rows.join(coded, ["pos", "source_key"], "left").withColumns(
            {
                "concept_id": F.coalesce("_code.concept_id", F.lit(0)),
                "source_concept_id": F.coalesce("_code.source_concept_id", F.lit(0)),
                "concept_code": F.when(F.col("_code").isNotNull(), F.col("_code.code")).otherwise(F.get("node.code.coding", 0)["code"]),
                "unit_concept_id": F.when(_has_quantity(F.col("node.valueQuantity")), F.coalesce("_unit.concept_id", F.lit(0))),
                "value_as_concept_id": F.when(vcc["coding"].isNotNull() | vcc["text"].isNotNull(), F.coalesce("_value.concept_id", F.lit(0))),
            }
        )
        route = _observation_route(F.col("_code.domain_id"), F.col("categories"), F.col("node.valueQuantity.value"))
        routed = rows.withColumns({"target_table": route["t"], "basis": route["b"]})
        return routed.drop("_code", "_unit", "_value", "categories")

    @property
    def observation_routes(self) -> DataFrame:
        """Each exploded observation row routed to measurement or observation, with the basis."""
        return self.observation_resolved.select("pos", "source_key", "target_table", "basis")

    @cached_property
    def observation_kept(self) -> DataFrame:
        """Routed rows of kept Observations with node, time, links, concepts (staged)."""
        ke = self.kept_events.where(F.col("resource_type") == "Observation").select("pos", "person_id", "start")
        # The narrow sides meet first, so the wide rows are joined once.
        kept = ke.join(self.links.select("pos", "visit_occurrence_id", "provider_id"), "pos", "left")
        # Texts and codings that are resolved by now would only make the join and the stage larger.
        rows = self.observation_resolved.drop("id", "code_json", "value_json").withColumn("node", F.col("node").dropFields("code"))
        return self.stager.stage(rows.join(kept, "pos"), "observation_kept")

    def _observation_common(self) -> DataFrame:
        q = F.col("node.valueQuantity")
        qv = q["value"]
        vcodes = F.filter(F.col("node.valueCodeableConcept.coding"), lambda c: F.coalesce(c["code"], F.lit("")) != "")
        value_source = F.coalesce(
            F.when(qv.isNotNull(), cut(F.trim(F.concat(_number_text(qv), F.lit(" "), F.coalesce(q["code"], F.lit("")))), 50)),
            F.when(F.coalesce(F.col("node.valueString"), F.lit("")) != "", cut(F.col("node.valueString"), 50)),
            cut(F.get(vcodes, 0)["code"], 50),
            F.lower(F.col("node.valueBoolean")),
        )
        return self.observation_kept.select(
            "*",
            qv.try_cast("double").alias("_value_number"),
            F.when(_has_quantity(q), cut(F.coalesce(F.nullif(q["code"], F.lit("")), q["unit"]), 50)).alias("_unit_source"),
            value_source.alias("_value_source"),
        )

    @cached_property
    def clinical_keys(self) -> DataFrame:
        """Keys of kept conditions, procedures and drugs. They need no Observation to be mapped."""
        ke = self.kept_events
        cands = []
        for table, rtype, phase in (
            ("condition_occurrence", "Condition", 0),
            ("procedure_occurrence", "Procedure", 0),
            ("drug_exposure", "MedicationRequest", 0),
            ("drug_exposure", "Immunization", 1),
        ):
            cands.append(
                ke.where(F.col("resource_type") == rtype).select(
                    F.lit(table).alias("table_name"), self._source_key(rtype).alias("source_key"),
                    F.lit(phase).alias("phase"), "pos", F.lit(0).alias("sub"),
                )
            )
        return mint_keys(reduce(DataFrame.unionByName, cands), self.stager, "clinical_keys")

    @cached_property
    def observation_keys(self) -> DataFrame:
        """Keys of measurements and observations."""
        cands = self.observation_kept.select(
            F.col("target_table").alias("table_name"), "source_key", F.lit(0).alias("phase"), "pos",
            F.coalesce(F.col("component_index"), F.lit(0)).alias("sub"),
        )
        return mint_keys(cands, self.stager, "observation_keys")

    def _with_key(self, frame: DataFrame, table: str, alias: str, source_key) -> DataFrame:
        keys = self.observation_keys if table in ("measurement", "observation") else self.clinical_keys
        k = self._keys_of(keys, table, alias)
        return frame.withColumn("_sk0", source_key).join(k, F.col("_sk0") == F.col("_sk")).drop("_sk0", "_sk")

    def _event_base(self, rtype: str) -> DataFrame:
        ke = self.kept_events.where(F.col("resource_type") == rtype).select("pos", "person_id", "start", "end")
        frame = self.events[rtype].join(ke, "pos")
        return frame.join(self.links.select("pos", "visit_occurrence_id", "provider_id"), "pos", "left")

    @cached_property
    def visit_occurrence(self) -> DataFrame:
        base = self._event_base("Encounter").drop("visit_occurrence_id").join(self.care_site_links, "pos", "left")
        vk = self._keys_of(self.visit_keys, "visit_occurrence", "visit_occurrence_id")
        base = base.withColumn("_sk0", self._source_key("Encounter")).join(vk, F.col("_sk0") == F.col("_sk"))
        types_with = F.filter(F.col("r.type"), lambda t: F.size(F.coalesce(t["coding"], F.array())) > 0)
        type_code = F.get(F.try_element_at(types_with, F.lit(-1))["coding"], 0)["code"]
        act = F.col("r.class.code")
        src = cut(F.coalesce(F.nullif(type_code, F.lit("")), act), 50)
        end = F.coalesce(F.col("end"), F.col("start"))
        rows = base.select(
            "pos",
            F.col("visit_occurrence_id").cast("long"),
            F.col("person_id").cast("long"),
            code_map(act, K.VISIT_CONCEPTS, 0).cast("int").alias("visit_concept_id"),
            _date(F.col("start")).alias("visit_start_date"),
            F.col("start").alias("visit_start_datetime"),
            _date(end).alias("visit_end_date"),
            end.alias("visit_end_datetime"),
            F.lit(K.TYPE_EHR_ENCOUNTER).cast("int").alias("visit_type_concept_id"),
            F.col("provider_id").cast("long"),
            F.col("care_site_id").cast("long"),
            src.alias("visit_source_value"),
        )
        w = Window.partitionBy("person_id").orderBy("visit_start_datetime", "visit_occurrence_id")
        distinct_visits = rows.select("visit_occurrence_id", "person_id", "visit_start_datetime").dropDuplicates(["visit_occurrence_id"])
        prev = distinct_visits.select(
            "visit_occurrence_id", F.lag("visit_occurrence_id").over(w).alias("preceding_visit_occurrence_id")
        )
        return rows.join(prev, "visit_occurrence_id", "left").select(
            "pos", "visit_occurrence_id", "person_id", "visit_concept_id", "visit_start_date", "visit_start_datetime",
            "visit_end_date", "visit_end_datetime", "visit_type_concept_id", "provider_id", "care_site_id",
            "visit_source_value", F.col("preceding_visit_occurrence_id").cast("long"),
        )

    def _concepts_for(self, hint: str) -> DataFrame:
        return self.coded_elements.where(F.col("hint") == hint).drop("hint")

    @cached_property
    def condition_occurrence(self) -> DataFrame:
        base = self._event_base("Condition").join(self._concepts_for("Condition"), "pos", "left")
        base = self._with_key(base, "condition_occurrence", "condition_occurrence_id", self._source_key("Condition"))
        return base.select(
            "pos",
            F.col("condition_occurrence_id").cast("long"),
            F.col("person_id").cast("long"),
            F.col("concept_id").cast("int").alias("condition_concept_id"),
            _date(F.col("start")).alias("condition_start_date"),
            F.col("start").alias("condition_start_datetime"),
            _date(F.col("end")).alias("condition_end_date"),
            F.col("end").alias("condition_end_datetime"),
            F.lit(K.TYPE_EHR).cast("int").alias("condition_type_concept_id"),
            F.col("provider_id").cast("long"),
            F.col("visit_occurrence_id").cast("long"),
            cut(F.col("source_code"), 50).alias("condition_source_value"),
            F.col("source_concept_id").cast("int").alias("condition_source_concept_id"),
            cut(first_coding_code(F.col("r.clinicalStatus")), 50).alias("condition_status_source_value"),
        )

    @cached_property
    def procedure_occurrence(self) -> DataFrame:
        base = self._event_base("Procedure").join(self._concepts_for("Procedure"), "pos", "left")
        base = self._with_key(base, "procedure_occurrence", "procedure_occurrence_id", self._source_key("Procedure"))
        return base.select(
            "pos",
            F.col("procedure_occurrence_id").cast("long"),
            F.col("person_id").cast("long"),
            F.col("concept_id").cast("int").alias("procedure_concept_id"),
            _date(F.col("start")).alias("procedure_date"),
            F.col("start").alias("procedure_datetime"),
            _date(F.col("end")).alias("procedure_end_date"),
            F.col("end").alias("procedure_end_datetime"),
            F.lit(K.TYPE_EHR).cast("int").alias("procedure_type_concept_id"),
            F.col("provider_id").cast("long"),
            F.col("visit_occurrence_id").cast("long"),
            cut(F.col("source_code"), 50).alias("procedure_source_value"),
            F.col("source_concept_id").cast("int").alias("procedure_source_concept_id"),
        )

    @cached_property
    def drug_request(self) -> DataFrame:
        base = self._event_base("MedicationRequest").join(self._concepts_for("Drug"), "pos", "left")
        base = self._with_key(base, "drug_exposure", "drug_exposure_id", self._source_key("MedicationRequest"))
        d = F.col("r.dispenseRequest")
        sig = F.get(F.filter(F.col("r.dosageInstruction"), lambda x: F.coalesce(x["text"], F.lit("")) != ""), 0)["text"]
        return base.select(
            "pos",
            F.col("drug_exposure_id").cast("long"),
            F.col("person_id").cast("long"),
            F.col("concept_id").cast("int").alias("drug_concept_id"),
            _date(F.col("start")).alias("drug_exposure_start_date"),
            F.col("start").alias("drug_exposure_start_datetime"),
            _date(F.col("start")).alias("drug_exposure_end_date"),
            F.col("start").alias("drug_exposure_end_datetime"),
            F.lit(K.TYPE_EHR_PRESCRIPTION).cast("int").alias("drug_type_concept_id"),
            d["numberOfRepeatsAllowed"].try_cast("double").try_cast("int").alias("refills"),
            d["quantity"]["value"].try_cast("double").alias("quantity"),
            d["expectedSupplyDuration"]["value"].try_cast("double").try_cast("int").alias("days_supply"),
            sig.alias("sig"),
            F.col("provider_id").cast("long"),
            F.col("visit_occurrence_id").cast("long"),
            cut(F.col("source_code"), 50).alias("drug_source_value"),
            F.col("source_concept_id").cast("int").alias("drug_source_concept_id"),
        )

    @cached_property
    def drug_immunization(self) -> DataFrame:
        concepts = self.coded_elements.where(F.col("hint") == "Drug").drop("hint")
        base = self._event_base("Immunization").join(concepts, "pos", "left")
        base = self._with_key(base, "drug_exposure", "drug_exposure_id", self._source_key("Immunization"))
        return base.select(
            "pos",
            F.col("drug_exposure_id").cast("long"),
            F.col("person_id").cast("long"),
            F.col("concept_id").cast("int").alias("drug_concept_id"),
            _date(F.col("start")).alias("drug_exposure_start_date"),
            F.col("start").alias("drug_exposure_start_datetime"),
            _date(F.col("start")).alias("drug_exposure_end_date"),
            F.col("start").alias("drug_exposure_end_datetime"),
            F.lit(K.TYPE_EHR).cast("int").alias("drug_type_concept_id"),
            F.col("provider_id").cast("long"),
            F.col("visit_occurrence_id").cast("long"),
            cut(F.col("source_code"), 50).alias("drug_source_value"),
            F.col("source_concept_id").cast("int").alias("drug_source_concept_id"),
        )

    @cached_property
    def drug_exposure(self) -> DataFrame:
        return self.drug_request.unionByName(self.drug_immunization, allowMissingColumns=True)

    @cached_property
    def measurement(self) -> DataFrame:
        c = self._observation_common().where(F.col("target_table") == "measurement")
        c = self._with_key(c, "measurement", "measurement_id", F.col("source_key"))
        rr = F.get(F.col("node.referenceRange"), 0)
        return c.select(
            "pos",
            "source_key",
            F.col("measurement_id").cast("long"),
            F.col("person_id").cast("long"),
            F.col("concept_id").cast("int").alias("measurement_concept_id"),
            _date(F.col("start")).alias("measurement_date"),
            F.col("start").alias("measurement_datetime"),
            F.substring(F.col("start").cast("string"), 12, 8).alias("measurement_time"),
            F.lit(K.TYPE_EHR).cast("int").alias("measurement_type_concept_id"),
            F.col("_value_number").alias("value_as_number"),
            F.col("value_as_concept_id").cast("int"),
            F.col("unit_concept_id").cast("int"),
            rr["low"]["value"].try_cast("double").alias("range_low"),
            rr["high"]["value"].try_cast("double").alias("range_high"),
            F.col("provider_id").cast("long"),
            F.col("visit_occurrence_id").cast("long"),
            cut(F.col("concept_code"), 50).alias("measurement_source_value"),
            F.col("source_concept_id").cast("int").alias("measurement_source_concept_id"),
            F.col("_unit_source").alias("unit_source_value"),
            F.col("_value_source").alias("value_source_value"),
        )

    @cached_property
    def observation(self) -> DataFrame:
        c = self._observation_common().where(F.col("target_table") == "observation")
        c = self._with_key(c, "observation", "observation_id", F.col("source_key"))
        vs = F.coalesce(F.col("node.valueString"), F.lower(F.col("node.valueBoolean")))
        return c.select(
            "pos",
            "source_key",
            F.col("observation_id").cast("long"),
            F.col("person_id").cast("long"),
            F.col("concept_id").cast("int").alias("observation_concept_id"),
            _date(F.col("start")).alias("observation_date"),
            F.col("start").alias("observation_datetime"),
            F.lit(K.TYPE_EHR).cast("int").alias("observation_type_concept_id"),
            F.col("_value_number").alias("value_as_number"),
            cut(vs, 60).alias("value_as_string"),
            F.col("value_as_concept_id").cast("int"),
            F.col("unit_concept_id").cast("int"),
            F.col("provider_id").cast("long"),
            F.col("visit_occurrence_id").cast("long"),
            cut(F.col("concept_code"), 50).alias("observation_source_value"),
            F.col("source_concept_id").cast("int").alias("observation_source_concept_id"),
            F.col("_unit_source").alias("unit_source_value"),
            F.col("_value_source").alias("value_source_value"),
        )

    @cached_property
    def death(self) -> DataFrame:
        p = self.patients.withColumn("dt", parse_fhir_datetime(F.col("r.deceasedDateTime"))).where(F.col("dt").isNotNull())
        p = p.withColumn("_sk0", self._source_key("Patient")).join(
            self._keys_of(self.static_keys, "person", "person_id"), F.col("_sk0") == F.col("_sk")
        )
        return p.select(
            "pos",
            F.col("person_id").cast("long"),
            _date(F.col("dt")).alias("death_date"),
            F.col("dt").alias("death_datetime"),
            F.lit(K.TYPE_EHR).cast("int").alias("death_type_concept_id"),
        )

    @cached_property
    def person_event_dates(self) -> DataFrame:
        """(person_id, date) of every event date the observation period spans.

        Visit start and end (end defaults to start), condition start and end, procedure start
        only, drug and observation starts, and death dates; all taken from the staged kept
        events, so no CDM table is recomputed for it.
        """
        ke = self.kept_events
        rt = F.col("resource_type")
        starts = ke.select("person_id", _date(F.col("start")).alias("d"))
        visit_ends = ke.where(rt == "Encounter").select("person_id", _date(F.coalesce(F.col("end"), F.col("start"))).alias("d"))
        cond_ends = ke.where(rt == "Condition").select("person_id", _date(F.col("end")).alias("d"))
        deaths = self.death.select("person_id", F.col("death_date").alias("d"))
        out = starts.unionByName(visit_ends).unionByName(cond_ends).unionByName(deaths)
        return out.where(F.col("person_id").isNotNull() & F.col("d").isNotNull())

    @cached_property
    def observation_period(self) -> DataFrame:
        spans = self.person_event_dates.groupBy("person_id").agg(
            F.min("d").alias("observation_period_start_date"), F.max("d").alias("observation_period_end_date")
        )
        cands = spans.select(
            F.lit("observation_period").alias("table_name"),
            F.concat(F.lit("person/"), F.col("person_id").cast("string")).alias("source_key"),
            F.lit(0).alias("phase"),
            F.col("person_id").alias("pos"),
            F.lit(0).alias("sub"),
        )
        keys = mint_keys(cands, self.stager, "observation_period_keys")
        self._period_keys = keys
        j = spans.withColumn("_sk0", F.concat(F.lit("person/"), F.col("person_id").cast("string"))).join(
            self._keys_of(keys, "observation_period", "observation_period_id"), F.col("_sk0") == F.col("_sk")
        )
        return j.select(
            F.col("observation_period_id").cast("long"),
            F.col("person_id").cast("long"),
            "observation_period_start_date",
            "observation_period_end_date",
            F.lit(K.TYPE_EHR).cast("int").alias("period_type_concept_id"),
        )

    @cached_property
    def cdm_source(self) -> DataFrame:
        vocab = self.concept_map_provenance.where(F.col("key") == "vocabulary_source").agg(
            F.max_by("value", "line_no").alias("v")
        )
        d = F.lit(self.release_date).cast("date")
        return vocab.select(
            cut(F.lit(self.source_name), 255).alias("cdm_source_name"),
            cut(F.lit(self.source_name), 25).alias("cdm_source_abbreviation"),
            cut(F.lit(self.holder), 255).alias("cdm_holder"),
            d.alias("source_release_date"),
            d.alias("cdm_release_date"),
            F.lit("v5.4").alias("cdm_version"),
            F.lit(K.CDM_VERSION_CONCEPT_ID).cast("int").alias("cdm_version_concept_id"),
            cut(F.col("v"), 20).alias("vocabulary_version"),
        )

    # ------------------------------------------------------------ keys, lineage
    @cached_property
    def surrogate_keys(self) -> DataFrame:
        _ = self.observation_period
        return (
            self.static_keys.unionByName(self.location_keys)
            .unionByName(self.visit_keys)
            .unionByName(self.clinical_keys)
            .unionByName(self.observation_keys)
            .unionByName(self._period_keys)
        )

    @staticmethod
    def _lineage_of(keys: DataFrame) -> DataFrame:
        return keys.select(
            F.col("table_name").alias("omop_table"),
            F.col("key").alias("surrogate_key"),
            F.col("source_key").alias("source_reference"),
        )

    @cached_property
    def lineage(self) -> DataFrame:
        return self._lineage_of(self.surrogate_keys)

    @cached_property
    def clinical_lineage(self) -> DataFrame:
        """Lineage of persons, visits, conditions, procedures and drugs."""
        return self._lineage_of(self.static_keys.unionByName(self.visit_keys).unionByName(self.clinical_keys))

    def table(self, name: str) -> DataFrame:
        """A CDM table with exactly its CDM columns (helper columns dropped)."""
        frame = getattr(self, name)
        drop = [c for c in ("pos", "source_key", "state_raw") if c in frame.columns]
        return frame.drop(*drop)

    def tables(self) -> dict[str, DataFrame]:
        return {t: self.table(t) for t in CDM_TABLES}

    # ---------------------------------------------------------------- metrics
    @cached_property
    def lookup_attempts(self) -> DataFrame:
        """Every terminology lookup of the load: (hint, system, code, vocabulary_id, mapped)."""
        _ = self.coded_elements
        coded = self._coded_attempts.select("hint", "system", "code", "vocabulary_id", "mapped")
        kept = self.observation_kept.select("pos", "source_key")
        obs = self._observation_codings[1].join(kept, ["pos", "source_key"], "semi").select("hint", "system", "code", "vocabulary_id", "mapped")
        return self.stager.stage(coded.unionByName(obs), "lookup_attempts")

    @cached_property
    def warnings(self) -> DataFrame:
        """Distinct warnings of the load, sorted: (kind, subject, reason)."""
        p = self.patients.where(F.col("birth").isNull()).select(
            F.lit("missing_birth_date").alias("kind"),
            F.concat(F.lit("Patient/"), F.coalesce(F.col("id"), F.lit(""))).alias("subject"),
            F.lit("no usable birthDate; PERSON requires one").alias("reason"),
        )
        loc = self.location.where(F.col("state").isNull() & (F.coalesce(F.col("state_raw"), F.lit("")) != "")).select(
            F.lit("unknown_state").alias("kind"),
            F.col("state_raw").alias("subject"),
            F.lit("no USPS abbreviation; LOCATION.state left NULL").alias("reason"),
        )
        enc = self.person_links.where(F.col("resource_type") == "Encounter").join(self.event_times, "pos")
        skipped = enc.where(F.col("person_id").isNull() | F.col("start").isNull()).select(
            F.lit("encounter_skipped").alias("kind"),
            F.concat(F.lit("Encounter/"), F.coalesce(F.col("id"), F.lit(""))).alias("subject"),
            F.when(F.col("person_id").isNull(), F.lit("no resolvable subject")).otherwise(F.lit("no period.start")).alias("reason"),
        )
        over = self.surrogate_keys.groupBy("table_name").agg(F.max("key").alias("m")).where(F.col("m") > K.INT32_MAX).select(
            F.lit("key_overflow").alias("kind"), F.col("table_name").alias("subject"),
            F.lit("surrogate keys exceed int32; CDM declares integer keys").alias("reason"),
        )
        return p.unionByName(loc).unionByName(skipped).unionByName(over).distinct().orderBy("kind", "subject", "reason")

    def resource_census(self) -> DataFrame:
        """Resources per type (repeats included), flagged in or out of scope, plus a total row."""
        corpus = self.corpus
        per = corpus.groupBy("resource_type").agg(F.count(F.lit(1)).alias("resources"))
        per = per.select("resource_type", F.col("resources").cast("long"), F.col("resource_type").isin(K.IN_SCOPE_TYPES).alias("in_scope"))
        total = per.agg(F.sum("resources").cast("long").alias("resources")).select(
            F.lit("(total)").alias("resource_type"), F.coalesce(F.col("resources"), F.lit(0)).cast("long").alias("resources"),
            F.lit(None).cast("boolean").alias("in_scope"),
        )
        return per.unionByName(total)

    def unresolved_references(self) -> DataFrame:
        """Failed lookups per miss label, counting the attempts the load makes.

        Every event's person reference is tried; kept events then try their visit and provider
        candidates up to the one that decides, once per CDM row they produce (component rows repeat
        them). Kept encounters also try serviceProvider, kept requests their medicationReference.
        """
        refs = self.event_refs
        person = refs.where(F.col("role") == "person").select("pos", "miss_label", F.lit(1).alias("w"))
        kept = self.kept_events.select("pos", "resource_type")
        rows_per = (
            self.observation_kept.groupBy("pos").agg(F.count(F.lit(1)).alias("n"))
        )
        has_id = F.coalesce(F.col("id"), F.lit("")) != ""
        cand = refs.where(F.col("role") != "person").join(kept, "pos")
        first_visit = cand.where((F.col("role") == "visit") & has_id).groupBy("pos").agg(F.min("rank").alias("v_stop"))
        first_part = cand.where((F.col("role") == "participant") & has_id).groupBy("pos").agg(F.min("rank").alias("p_stop"))
        prov_keys = self.static_keys.where(F.col("table_name") == "provider").select(F.col("source_key").alias("_sk"))
        known = cand.where(F.col("role") == "other").join(
            prov_keys, F.concat(F.lit("Practitioner/"), F.col("id")) == F.col("_sk")
        ).groupBy("pos").agg(F.min("rank").alias("o_stop"))
        c = cand.join(first_visit, "pos", "left").join(first_part, "pos", "left").join(known, "pos", "left")
        tried = (
            ((F.col("role") == "visit") & (F.col("v_stop").isNull() | (F.col("rank") <= F.col("v_stop"))))
            | ((F.col("role") == "participant") & (F.col("p_stop").isNull() | (F.col("rank") <= F.col("p_stop"))))
            | ((F.col("role") == "other") & F.col("p_stop").isNull() & (F.col("o_stop").isNull() | (F.col("rank") <= F.col("o_stop"))))
        )
        c = c.where(tried).join(rows_per, "pos", "left").select("pos", "miss_label", F.coalesce(F.col("n"), F.lit(1)).alias("w"))
        res = self.resolved.select(F.col("reference").alias("ref"), "miss_label")
        enc = self.events["Encounter"].join(kept, "pos", "semi").select(F.col("r.serviceProvider.reference").alias("ref"))
        mr = self.events["MedicationRequest"].join(kept, "pos", "semi").join(
            self.medication_links.where(F.col("source") != "inline"), "pos", "semi"
        ).select(F.col("r.medicationReference.reference").alias("ref"))
        extra = enc.unionByName(mr).join(res, "ref").select(F.lit(None).cast("long").alias("pos"), "miss_label", F.lit(1).alias("w"))
        allr = person.unionByName(c).unionByName(extra)
        return allr.where(F.col("miss_label").isNotNull()).groupBy("miss_label").agg(F.sum("w").cast("long").alias("attempts"))

    def write(self, folder: str) -> dict[str, DataFrame]:
        """Write every CDM table and the lineage below ``folder`` and read them back.

        Rows are counted while they are written, so that no table is computed again for its counts.
        """
        counted = {}
        for name, frame in {**self.tables(), "lineage": self.lineage}.items():
            seen = Observation(name)
            prescribed = F.col("drug_type_concept_id") == K.TYPE_EHR_PRESCRIPTION if name == "drug_exposure" else F.lit(False)
            frame = frame.observe(seen, F.count("*").alias("rows"), F.count_if(prescribed).alias("prescribed"))
            frame.write.mode("overwrite").parquet(f"{folder}/{name}")
            counted[name] = {"rows": 0, "prescribed": 0, **seen.get}
        self._counted = counted
        return {name: self.spark.read.parquet(f"{folder}/{name}") for name in counted}

    @cached_property
    def written(self) -> dict[str, DataFrame]:
        """The CDM tables and the lineage, written once below the load's own folder."""
        return self.write(self.stager.path("cdm"))

    def _counts(self) -> dict[str, dict[str, int]]:
        if self._counted is None:
            _ = self.written
        return self._counted

    def row_counts(self) -> DataFrame:
        """Rows per CDM table, zeros included."""
        counts = self._counts()
        return self.spark.createDataFrame([(t, counts[t]["rows"]) for t in CDM_TABLES], "omop_table string, rows long")

    def rows_by_source_type(self) -> DataFrame:
        """CDM rows produced per source resource type (DEATH counts toward Patient), of types with any."""
        rows = {name: c["rows"] for name, c in self._counts().items()}
        prescribed = self._counts()["drug_exposure"]["prescribed"]
        produced = {
            "Organization": rows["care_site"],
            "Practitioner": rows["provider"],
            "Patient": rows["person"] + rows["death"],
            "Encounter": rows["visit_occurrence"],
            "Condition": rows["condition_occurrence"],
            "Procedure": rows["procedure_occurrence"],
            "Observation": rows["measurement"] + rows["observation"],
            "MedicationRequest": prescribed,
            "Immunization": rows["drug_exposure"] - prescribed,
        }
        return self.spark.createDataFrame([(t, n) for t, n in produced.items() if n], "resource_type string, cdm_rows long")


T_FIELDS = [
    "source_system",
    "source_code",
    "source_display",
    "source_concept_id",
    "target_concept_id",
    "target_concept_name",
    "target_domain_id",
    "target_vocabulary_id",
    "target_standard_concept",
    "resolution",
    "resolved_at",
    "resolver",
]
