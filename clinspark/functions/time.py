"""Time rules: FHIR dateTime text in, wall-clock ``timestamp_ntz`` out, and back again.

FHIR carries offsets; the CDM stores zone-less times. The offset is dropped, not converted, and
casts always target ``timestamp_ntz`` so the session time zone never shifts a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinspark.functions.text import strip_ws

# YYYY-MM-DD, optionally THH:MM:SS[.fraction] and then an offset (Z or +HH:MM).
_FHIR_DATETIME = r"^(\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?)?)(Z|[+-]\d{2}:\d{2})?$"
_DATE_PREFIX = r"^\d{4}-\d{2}-\d{2}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_fhir_datetime(c: Column | str) -> Column:
    """Wall-clock time of a FHIR date or dateTime; a date alone is midnight; else NULL.

    Any other text gives NULL: times without seconds, year-only, year-month, padded and free text,
    trailing characters and impossible days.
    """
    local = F.regexp_extract(_col(c), _FHIR_DATETIME, 1)
    return F.when(local != "", local.try_cast("timestamp_ntz"))


def parse_date_prefix(c: Column | str) -> Column:
    """Midnight of the valid date a text starts with (YYYY-MM-DD), else NULL."""
    raw = _col(c)
    return F.when(raw.rlike(_DATE_PREFIX), F.substring(raw, 1, 10).try_cast("timestamp_ntz"))


def fhir_time_text(ts: Column | str, offset: str = "+00:00") -> Column:
    """A timestamp as FHIR dateTime text: seconds, six fraction digits only when non-zero, offset."""
    text = _col(ts).cast("string")
    main = F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8))
    fraction = F.regexp_extract(text, r"\.(\d+)$", 1)
    frac_part = F.when(fraction != "", F.concat(F.lit("."), F.rpad(fraction, 6, "0"))).otherwise(F.lit(""))
    return F.when(_col(ts).isNotNull(), F.concat(main, frac_part, F.lit(offset)))


def fhir_date_text(d: Column | str) -> Column:
    """A date as FHIR date text (YYYY-MM-DD)."""
    return _col(d).cast("string")


def hl7_time(c: Column | str) -> Column:
    """HL7 v2 TS text to FHIR text.

    A trailing +HHMM/-HHMM is taken off (and kept as the offset), then anything after '.', then
    every non-digit. Under 4 digits: NULL. Up to 8: a date with month and day defaulting to 01.
    More: a dateTime with missing parts 00 and the offset, default +00:00. No calendar check.
    """
    text = strip_ws(_col(c))
    offset_raw = F.regexp_extract(text, r"([+-]\d{4})$", 1)
    offset = F.when(offset_raw != "", F.concat(F.substring(offset_raw, 1, 3), F.lit(":"), F.substring(offset_raw, 4, 2))).otherwise(
        F.lit("+00:00")
    )
    body = F.substring_index(F.regexp_replace(text, r"[+-]\d{4}$", ""), ".", 1)
    digits = F.regexp_replace(body, r"\D", "")

    def part(start: int, default: str) -> Column:
        piece = F.substring(digits, start, 2)
        return F.when(piece == "", F.lit(default)).otherwise(piece)

    date_text = F.concat(F.substring(digits, 1, 4), F.lit("-"), part(5, "01"), F.lit("-"), part(7, "01"))
    time_text = F.concat(part(9, "00"), F.lit(":"), part(11, "00"), F.lit(":"), part(13, "00"))
    return (
        F.when(digits.isNull() | (F.length(digits) < 4), F.lit(None).cast("string"))
        .when(F.length(digits) <= 8, date_text)
        .otherwise(F.concat(date_text, F.lit("T"), time_text, offset))
    )
