"""Column rules: FHIR and HL7 times, safe ids, states, cuts."""

import datetime as dt

from pyspark.sql import functions as F

from clinspark.functions.text import cut, safe_id, us_state
from clinspark.functions.time import fhir_time_text, hl7_time, parse_date_prefix, parse_fhir_datetime


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("o")).first()["o"]


def test_fhir_datetime_keeps_wall_clock(spark):
    assert _one(spark, parse_fhir_datetime, "2024-02-01T23:30:00-05:00") == dt.datetime(2024, 2, 1, 23, 30)
    assert _one(spark, parse_fhir_datetime, "2024-02-01T10:00:00.120Z") == dt.datetime(2024, 2, 1, 10, 0, 0, 120000)
    assert _one(spark, parse_fhir_datetime, "2024-02-01") == dt.datetime(2024, 2, 1)


def test_fhir_datetime_rejects_partial_and_invalid(spark):
    for bad in ["1980", "1980-05", "2024-02-30", " 2015-01-14 ", "01/01/2022", "unknown", "", "8867-4"]:
        assert _one(spark, parse_fhir_datetime, bad) is None, bad


def test_birth_date_prefix(spark):
    assert _one(spark, parse_date_prefix, "1980-05-15") == dt.datetime(1980, 5, 15)
    assert _one(spark, parse_date_prefix, "1980-05") is None


def test_hl7_time(spark):
    assert _one(spark, hl7_time, "20240201") == "2024-02-01"
    assert _one(spark, hl7_time, "202402") == "2024-02-01"
    assert _one(spark, hl7_time, "202402011230-0500") == "2024-02-01T12:30:00-05:00"
    assert _one(spark, hl7_time, "20240201123045.123") == "2024-02-01T12:30:45+00:00"
    assert _one(spark, hl7_time, "NOTADATE") is None
    assert _one(spark, hl7_time, "202") is None


def test_fhir_time_text(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 2, 1, 10, 0, 0, 120000),), (dt.datetime(2024, 2, 1, 10, 0),)], "t timestamp_ntz")
    out = [r[0] for r in df.select(fhir_time_text(F.col("t"), "+00:00")).collect()]
    assert out == ["2024-02-01T10:00:00.120000+00:00", "2024-02-01T10:00:00+00:00"]


def test_safe_id_state_cut(spark):
    assert _one(spark, safe_id, "  MRN#12/3 ") == "MRN-12-3"
    assert _one(spark, safe_id, "###") == "unknown"
    assert _one(spark, us_state, "ma") == "MA"
    assert _one(spark, us_state, "  Massachusetts ") == "MA"
    assert _one(spark, us_state, "Atlantis") is None
    assert _one(spark, lambda c: cut(c, 3), "abcdef") == "abc"
    assert _one(spark, lambda c: cut(c, 3), "") is None
