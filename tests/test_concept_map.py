"""Concept-map CSV: provenance, quoting, blank ids, last line wins, and the write/read law."""

import os

import pytest

from clinspark.operators import terminology as T
from clinspark.sources import concept_map
from clinspark.sources.concept_map import read_concept_map_file, scan_concept_map, write_concept_map

HEADER = ("source_system,source_code,source_display,source_concept_id,target_concept_id,target_concept_name,"
          "target_domain_id,target_vocabulary_id,target_standard_concept,resolution,resolved_at,resolver")
# Made-up map rows with synthetic concept ids for the test.
LINES = [
    "# generated_by: test",
    "# vocabulary_source: synthetic 1.0",
    HEADER,
    'http://loinc.org,8867-4,"Heart rate, bpm",2000000001,2000000001,Heart rate,Measurement,LOINC,S,standard,2026-01-01,t',
    'http://hl7.org/fhir/sid/cvx,"08","Hep B ""peds""",,2000000002,Hep B,Drug,CVX,S,standard,2026-01-01,t',
    "",
    "http://loinc.org,8867-4,Heart rate v2,2000000003,2000000004,Heart rate,Measurement,LOINC,S,standard,2026-01-02,t",
    "# trailing comment",
]


def _lines(spark):
    return spark.createDataFrame([(i + 1, line) for i, line in enumerate(LINES)], "line_no long, line string")


def test_scan(spark):
    rows, prov = scan_concept_map(_lines(spark))
    got = {(r.source_system, r.source_code): r for r in rows.collect()}
    assert len(got) == 2
    assert got[("http://loinc.org", "8867-4")].target_concept_id == 2000000004
    cvx = got[("http://hl7.org/fhir/sid/cvx", "08")]
    assert cvx.source_concept_id == 0 and cvx.source_display == 'Hep B "peds"'
    assert {r.key: r.value for r in prov.collect()}["vocabulary_source"] == "synthetic 1.0"


def test_write_read_round_trip(spark, scratch):
    rows, prov = scan_concept_map(_lines(spark))
    path = os.path.join(scratch, "map")
    written = write_concept_map(spark, rows, prov, path)
    assert [r.source_code for r in written.orderBy("row_no").collect()] == ["08", "8867-4"]
    part = [f for f in os.listdir(path) if f.startswith("part-")][0]
    rows2, prov2 = scan_concept_map(read_concept_map_file(spark, os.path.join(path, part)))
    a = sorted(tuple(r) for r in rows.drop("line_no").collect())
    b = sorted(tuple(r) for r in rows2.drop("line_no").collect())
    assert a == b
    assert [(r.key, r.value) for r in prov.orderBy("line_no").collect()] == [(r.key, r.value) for r in prov2.orderBy("line_no").collect()]


def test_lookup_exact_vocabulary_fallback_and_miss(spark):
    rows, _ = scan_concept_map(_lines(spark))
    codings = spark.createDataFrame(
        [("http://loinc.org", "8867-4"), ("http://hl7.org/fhir/sid/cvx", "8"), ("http://hl7.org/fhir/sid/cvx", "08"),
         ("urn:local", "08"), ("http://loinc.org", ""), (None, "x")],
        "system string, code string",
    )
    got = {(r.system, r.code): r for r in T.concept_lookup(codings, rows).collect()}
    assert got[("http://loinc.org", "8867-4")].concept_id == 2000000004
    assert got[("http://hl7.org/fhir/sid/cvx", "08")].mapped
    assert not got[("http://hl7.org/fhir/sid/cvx", "8")].mapped
    assert got[("http://hl7.org/fhir/sid/cvx", "8")].vocabulary_id == "CVX"
    assert not got[("urn:local", "08")].mapped
    assert got[("http://loinc.org", "")].resolution == "unresolved"


def _plain_scan(base):
    """The scan rules restated with the csv module: last line per (system, code) wins."""
    import csv

    import pyarrow.parquet as pq

    rows = sorted(pq.read_table(os.path.join(base, "concept_map_csv.parquet")).to_pylist(), key=lambda r: r["line_no"])
    header, out = None, {}
    for r in rows:
        line = r["line"]
        if line.strip() == "" or line.startswith("#"):
            continue
        if header is None:
            header = next(csv.reader([line]))
            continue
        rec = dict(zip(header, next(csv.reader([line]))))
        for k in header:
            v = rec.get(k, "")
            if k in ("source_concept_id", "target_concept_id"):
                rec[k] = int(v.strip()) if v.strip() else 0
            else:
                rec[k] = v if v != "" else None
        out[(rec["source_system"], rec["source_code"])] = tuple(rec[k] for k in header)
    return header, out


def test_scan_matches_csv_module(spark, data_root):
    for folder in ("sf0.01", "odd"):
        base = os.path.join(data_root, folder)
        header, expected = _plain_scan(base)
        lines = spark.read.parquet(os.path.join(base, "concept_map_csv.parquet"))
        got = {(r.source_system, r.source_code): tuple(r[k] for k in header) for r in scan_concept_map(lines)[0].collect()}
        assert got == expected


# Made-up file: breaks, comment signs, blank lines and quotes inside quoted fields.
SPANNING = [
    '# note: an odd " quote',
    "resolver,source_code,source_system,source_display,target_concept_id",
    't,1,urn:a,"two',
    'lines",2000000001',
    't,2,urn:a,"# not a comment',
    "",
    '# neither is this, ""quoted""',
    'end",2000000002',
    '# a comment with " one quote',
    't,3,urn:a,6" pipe,2000000003',
    't,"4","urn:a","x ""y""","2000000004"',
    't,5,urn:a,"a',
    'b","',
    '2000000005"',
    't,"6","urn:a",,\r',
]


def _by_csv_module(lines):
    """The same file by Python's reader, comments and blank lines between records taken out by hand."""
    import csv
    import io

    out, pending = [], []
    for line in lines:
        if not pending and (line.startswith("#") or not line.strip()):
            continue
        pending.append(line)
        # A record is whole when one more plain line is read as a record of its own.
        records = list(csv.reader(io.StringIO("\n".join([*pending, "end"]), newline="")))
        if records[-1] == ["end"]:
            out.append(records[0])
            pending = []
    return out


@pytest.mark.parametrize("block", [1, 2, 3, 5, 1 << 16])
def test_records_that_span_lines(spark, monkeypatch, block):
    monkeypatch.setattr(concept_map, "BLOCK", block)
    lines = spark.createDataFrame([(i + 1, line) for i, line in enumerate(SPANNING)], "line_no long, line string")
    header, *records = _by_csv_module(SPANNING)
    expected = {r[1]: (r[header.index("source_display")] or None, int(r[header.index("target_concept_id")].strip() or 0)) for r in records}
    rows, provenance = scan_concept_map(lines)
    assert {r.source_code: (r.source_display, r.target_concept_id) for r in rows.collect()} == expected
    assert len(expected) == 6 and expected["2"][0] == '# not a comment\n\n# neither is this, "quoted"\nend'
    assert [(r.key, r.value) for r in provenance.collect()] == [("note", 'an odd " quote')]


def test_written_fields_come_back_whole(spark, scratch):
    lines = [HEADER] + [f'{system},{code},"{text}",,1,,,,,,,' for system, code, text in (('"#a"', "1", "x\r\n\ny"), ('"u,v"', '"a\nb"', '""'), ("b", "3", '"",""\n# z'), ("b", "0" * 40, " w "))]
    raw = [(i + 1, line) for i, line in enumerate("\n".join(lines).split("\n"))]
    rows, provenance = scan_concept_map(spark.createDataFrame(raw, "line_no long, line string"))
    path = os.path.join(scratch, "map")
    assert write_concept_map(spark, rows, provenance, path).count() == 4
    back = scan_concept_map(read_concept_map_file(spark, path))[0]
    whole = {tuple(r) for r in rows.drop("line_no").collect()}
    assert whole == {tuple(r) for r in back.drop("line_no").collect()}
    assert {r[2] for r in whole} == {"x\r\n\ny", '"', '","\n# z', " w "}


def test_long_lines_and_a_file_without_records(spark):
    long = '"' + 'a ""b"" ' * 20_000 + '"'
    lines = spark.createDataFrame([(1, HEADER), (2, f"s,1,{long},,5" + "," * 7)], "line_no long, line string")
    assert len(scan_concept_map(lines)[0].first()["source_display"]) == 20_000 * 6
    for rows in (lines.limit(0), lines.limit(1)):
        assert [f.count() for f in scan_concept_map(rows)] == [0, 0]
