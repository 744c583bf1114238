"""HL7 message split and segment table equal a plain-Python parse of the raw feed files."""

import os
import re

import pyarrow.parquet as pq
import pytest

from clinspark.jobs import adt as aj

WS = " \t\n\x0b\f\r"


def _messages(base):
    out = []
    for f in pq.read_table(os.path.join(base, "hl7_files.parquet")).to_pylist():
        if not f["file_path"].lower().endswith((".hl7", ".txt")):
            continue
        text = f["body"].replace("\r\n", "\n").replace("\r", "\n")
        chunks = [c.strip(WS) for c in re.split(r"\n(?=MSH\|)", text)]
        kept = [c for c in chunks if c and c.startswith("MSH")]
        out += [(f["file_path"], i, c) for i, c in enumerate(kept)]
    return out


def _segments(messages):
    out = []
    for path, pos, raw in messages:
        lines = [x for x in (line.strip(WS) for line in raw.split("\n")) if x]
        fs = lines[0][3]
        msh = lines[0].split(fs)
        cs = msh[1][:1] if len(msh) > 1 else ""
        msg9 = (msh[8] if len(msh) > 8 else "").split(cs) if cs else [msh[8] if len(msh) > 8 else ""]
        mtype = msg9[0].strip() if msg9 else ""
        trigger = msg9[1].strip() if len(msg9) > 1 else ""
        control = msh[9].strip() if len(msh) > 9 else ""
        for seg_pos, line in enumerate(lines):
            fields = line.split(fs)
            out.append((path, pos, seg_pos, fields[0], fields, mtype, trigger, control))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_messages_and_segments_match_plain_parse(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    expected_msgs = _messages(base)
    got_msgs = [(r.file_path, r.msg_pos, r.raw) for r in aj.hl7_message_scan(spark, base).collect()]
    assert sorted(got_msgs) == sorted(expected_msgs)
    got_segs = [
        (r.file_path, r.msg_pos, r.seg_pos, r.name, list(r.fields), r.message_type, r.trigger, r.control_id)
        for r in aj.hl7_segment_table(spark, base).collect()
    ]
    assert sorted(got_segs) == sorted(_segments(expected_msgs))


def _triage(messages):
    out = []
    for path, pos, raw in messages:
        lines = [x for x in (line.strip(WS) for line in raw.split("\n")) if x]
        fs = lines[0][3]
        msh = lines[0].split(fs)
        cs = msh[1][:1] if len(msh) > 1 else ""
        msg9 = msh[8] if len(msh) > 8 else ""
        parts = msg9.split(cs) if cs else [msg9]
        trigger = parts[1].strip() if len(parts) > 1 else ""
        pids = [line.split(fs) for line in lines if line.split(fs)[0] == "PID"]

        def comp1(fields, i):
            value = fields[i] if len(fields) > i else ""
            return (value.split(cs) if cs else [value])[0].strip()

        mrn, reason = None, None
        if trigger not in ("A01", "A03", "A04", "A08"):
            reason = "unsupported"
        elif not pids:
            reason = "no_pid"
        elif comp1(pids[0], 3) == "" and comp1(pids[0], 2) == "":
            reason = "no_mrn"
        if pids:
            mrn = comp1(pids[0], 3) or comp1(pids[0], 2) or None
        out.append((path, pos, trigger, mrn, reason))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_triage_matches_plain_rules(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    expected = _triage(_messages(base))
    got = [(r.file_path, r.msg_pos, r.trigger, r.mrn, r.reject_reason) for r in aj.adt_triage(spark, base).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def _merge_plain(occurrences):
    """(resource_type, id, ord, resource JSON) per message -> merged resources by the merge rules."""
    import json

    merged = {}
    for rtype, rid, ordinal, text in sorted(occurrences, key=lambda o: o[2]):
        doc = json.loads(text)
        key = (rtype, rid)
        if key not in merged:
            merged[key] = {"first": ordinal, "n": 0, "doc": {}}
        m = merged[key]
        m["n"] += 1
        for name, value in doc.items():
            if value is None:
                continue
            if name == "period":
                period = m["doc"].setdefault("period", {})
                period.update({k: v for k, v in value.items() if v is not None})
            else:
                m["doc"][name] = value
    return {k: (v["first"], v["n"], v["doc"]) for k, v in merged.items()}
