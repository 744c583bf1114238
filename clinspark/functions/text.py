"""String rules of the mapping, as JVM-side column expressions."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinspark.constants import US_STATES


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cut(c: Column | str, n: int) -> Column:
    """Keep the first ``n`` characters; an empty result is NULL."""
    return F.nullif(F.substring(_col(c), 1, n), F.lit(""))


# The white-space characters trimmed at both ends: space, tab, line feed, vertical tab, form feed
# and carriage return (the characters of the regular-expression class \s).
WHITE_SPACE = " \t\n\u000b\f\r"


def strip_ws(c: Column | str) -> Column:
    """Trim white space (not only blanks) at both ends, looking only at the ends of the text."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def code_map(c: Column | str, mapping: dict, default=None) -> Column:
    """Look ``c`` up in a small literal map; a miss (or NULL key) gives ``default``."""
    literal = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    found = F.when(_col(c).isNotNull(), F.try_element_at(literal, _col(c)))
    return found if default is None else F.coalesce(found, F.lit(default))


def us_state(c: Column | str) -> Column:
    """Two characters are upper-cased as given; else a full state name gives its USPS code."""
    raw = _col(c)
    return (
        F.when(raw.isNull() | (raw == ""), F.lit(None).cast("string"))
        .when(F.length(raw) == 2, F.upper(raw))
        .otherwise(code_map(F.lower(strip_ws(raw)), US_STATES))
    )


def safe_id(c: Column | str) -> Column:
    """A FHIR-safe id: other characters become '-', outer dashes go, empty is 'unknown', cut 64."""
    replaced = F.regexp_replace(_col(c), r"[^A-Za-z0-9._-]", "-")
    stripped = F.regexp_replace(replaced, r"^-+|-+$", "")
    return F.substring(F.when(F.coalesce(stripped, F.lit("")) == "", F.lit("unknown")).otherwise(stripped), 1, 64)


def json_string_literal(c: Column | str) -> Column:
    """The JSON text of a string value (quoted and escaped); NULL stays NULL."""
    as_array = F.to_json(F.array(_col(c)))
    return F.when(_col(c).isNotNull(), F.regexp_extract(as_array, r"^\[(.*)\]$", 1))
