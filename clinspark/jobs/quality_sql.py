"""Reference SQL (DuckDB dialect) for the conformance checks over a stored CDM extract.

Each constant computes, over views named after the tables (``cdm_person``, ...), the same rows
as the check job of the same name; the test suite compares the two. The extract holds person,
visit_occurrence, measurement, observation_period and death.
"""

from __future__ import annotations

_NOT_NULL = {
    "person": ["person_id", "gender_concept_id", "year_of_birth", "race_concept_id", "ethnicity_concept_id"],
    "visit_occurrence": ["visit_occurrence_id", "person_id", "visit_concept_id", "visit_start_date", "visit_end_date", "visit_type_concept_id"],
    "measurement": ["measurement_id", "person_id", "measurement_concept_id", "measurement_date", "measurement_type_concept_id"],
    "observation_period": [
        "observation_period_id", "person_id", "observation_period_start_date", "observation_period_end_date", "period_type_concept_id",
    ],
    "death": ["person_id", "death_date"],
}


def _row(check: str, target: str, severity: str, examined: str, failures: str, source: str, where: str = "examined > 0") -> str:
    return (
        f"SELECT '{check}' AS \"check\", '{target}' AS target, '{severity}' AS severity, "
        f"CAST(examined AS BIGINT) AS examined, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed "
        f"FROM (SELECT {examined} AS examined, {failures} AS failures FROM {source}) WHERE {where}"
    )


CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    _row("not_null", f"{t}.{c}", "error", "count(*)", f"count(*) - count({c})", f"cdm_{t}")
    for t, cols in _NOT_NULL.items()
    for c in cols
)

CHECK_PRIMARY_KEY_SQL = "\nUNION ALL\n".join(
    _row("primary_key_unique", f"{t}.{k}", "error", "coalesce(sum(n), 0)", "coalesce(sum(n - 1), 0)",
         f"(SELECT count(*) AS n FROM cdm_{t} GROUP BY {k})", "true")
    for t, k in (
        ("person", "person_id"),
        ("visit_occurrence", "visit_occurrence_id"),
        ("measurement", "measurement_id"),
        ("observation_period", "observation_period_id"),
    )
)

CHECK_FOREIGN_KEY_SQL = "\nUNION ALL\n".join(
    _row(
        "foreign_key", f"{child}.{col}", "error", "count(*)",
        f"count(*) FILTER (WHERE c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cdm_{parent} p WHERE p.{pcol} = c.{col}))",
        f"cdm_{child} c",
    )
    for child, col, parent, pcol in (
        ("observation_period", "person_id", "person", "person_id"),
        ("visit_occurrence", "person_id", "person", "person_id"),
        ("visit_occurrence", "preceding_visit_occurrence_id", "visit_occurrence", "visit_occurrence_id"),
        ("measurement", "person_id", "person", "person_id"),
        ("measurement", "visit_occurrence_id", "visit_occurrence", "visit_occurrence_id"),
        ("death", "person_id", "person", "person_id"),
    )
)

CHECK_TEMPORAL_ORDER_SQL = "\nUNION ALL\n".join(
    _row("temporal_order", f"{t}.{e}", "error", "count(*)", f"count(*) FILTER (WHERE CAST({e} AS DATE) < CAST({s} AS DATE))", f"cdm_{t}")
    for t, s, e in (
        ("observation_period", "observation_period_start_date", "observation_period_end_date"),
        ("visit_occurrence", "visit_start_date", "visit_end_date"),
    )
)

_EVENTS = (("visit_occurrence", "visit_start_date"), ("measurement", "measurement_date"))

CHECK_EVENT_AFTER_BIRTH_SQL = "\nUNION ALL\n".join(
    _row(
        "event_after_birth", f"{t}.{c}", "error", f"(SELECT count(*) FROM cdm_{t})",
        f"(SELECT count(*) FROM cdm_{t} e JOIN cdm_person p ON e.person_id = p.person_id "
        f"WHERE p.birth_datetime IS NOT NULL AND e.{c} < CAST(p.birth_datetime AS DATE))",
        "(SELECT 1)",
    )
    for t, c in _EVENTS
)

CHECK_EVENT_IN_PERIOD_SQL = "\nUNION ALL\n".join(
    _row(
        "event_within_observation_period", f"{t}.{c}", "error", f"(SELECT count(*) FROM cdm_{t})",
        f"(SELECT count(*) FROM cdm_{t} e JOIN cdm_observation_period o ON e.person_id = o.person_id "
        f"WHERE e.{c} < o.observation_period_start_date OR e.{c} > o.observation_period_end_date)",
        "(SELECT 1)",
    )
    for t, c in _EVENTS
)

CHECK_VISIT_PERSON_SQL = _row(
    "visit_person_consistency", "measurement.visit_occurrence_id", "error", "(SELECT count(*) FROM cdm_measurement)",
    "(SELECT count(*) FROM cdm_measurement m JOIN cdm_visit_occurrence v ON m.visit_occurrence_id = v.visit_occurrence_id "
    "WHERE m.person_id <> v.person_id)",
    "(SELECT 1)",
)

CHECK_DEATH_LAST_EVENT_SQL = _row(
    "death_not_before_last_event", "death.death_date", "warning", "(SELECT count(*) FROM cdm_death)",
    "(SELECT count(*) FROM cdm_death d JOIN (SELECT person_id, max(dt) AS last FROM ("
    "SELECT person_id, visit_start_date AS dt FROM cdm_visit_occurrence UNION ALL "
    "SELECT person_id, measurement_date FROM cdm_measurement) GROUP BY person_id) l "
    "ON d.person_id = l.person_id WHERE d.death_date < l.last)",
    "(SELECT 1)",
)

CHECK_PERSON_HAS_PERIOD_SQL = _row(
    "person_has_observation_period", "person.person_id", "warning", "(SELECT count(*) FROM cdm_person)",
    "(SELECT count(*) FROM cdm_person p WHERE NOT EXISTS "
    "(SELECT 1 FROM cdm_observation_period o WHERE o.person_id = p.person_id))",
    "(SELECT 1)",
)

PRECEDING_VISIT_SQL = """
WITH v AS (
  SELECT visit_occurrence_id, any_value(person_id) AS person_id,
         any_value(coalesce(visit_start_datetime, CAST(visit_start_date AS TIMESTAMP))) AS s
  FROM cdm_visit_occurrence GROUP BY visit_occurrence_id
)
SELECT visit_occurrence_id, person_id,
       lag(visit_occurrence_id) OVER (PARTITION BY person_id ORDER BY s, visit_occurrence_id) AS preceding_visit_occurrence_id
FROM v
"""

OBSERVATION_PERIOD_DERIVE_SQL = """
SELECT person_id, min(d) AS observation_period_start_date, max(d) AS observation_period_end_date,
       32817 AS period_type_concept_id
FROM (
  SELECT person_id, visit_start_date AS d FROM cdm_visit_occurrence
  UNION ALL SELECT person_id, visit_end_date FROM cdm_visit_occurrence
  UNION ALL SELECT person_id, measurement_date FROM cdm_measurement
  UNION ALL SELECT person_id, death_date FROM cdm_death
) WHERE person_id IS NOT NULL AND d IS NOT NULL
GROUP BY person_id
"""
