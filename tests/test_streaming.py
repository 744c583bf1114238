"""The streamed ADT merge ends equal to the batch merge in arrival order."""

import json
import os

from clinspark.jobs import streams as sj
from clinspark.jobs.context import table
from clinspark.streaming.resources import resource_upsert


def _rows(frame):
    return {
        (r.resource_type, r.id): (r.last_received, r.messages, json.loads(r.resource))
        for r in frame.select("resource_type", "id", "last_received", "messages", "resource").collect()
    }


def test_resource_upsert_keeps_newest_version(spark, data_root):
    from test_fhir_scans import _ndjson

    base = os.path.join(data_root, "odd")
    expected = {}
    for source_file, line_no, rtype, rid, resource in _ndjson(base):
        if not rid:
            continue
        key = (rtype, rid)
        versions = expected[key][2] + 1 if key in expected else 1
        best = max(expected.get(key, (source_file, line_no, 0, resource))[:2], (source_file, line_no))
        winner = resource if best == (source_file, line_no) else expected[key][3]
        expected[key] = (best[0], best[1], versions, winner)
    got = {
        (r.resource_type, r.id): (r.source_file, r.line_no, r.versions, json.dumps(json.loads(r.resource), sort_keys=True))
        for r in sj.resource_upsert(spark, base).collect()
    }
    assert len(expected) > 0
    assert got == expected


def test_a_backlog_of_files_is_one_batch(spark, scratch):
    rows = [("a.ndjson", n, '{"resourceType":"Patient","id":"%d"}' % (n % 2)) for n in range(4)]
    lines = spark.createDataFrame(rows, "source_file string, line_no long, line string")
    lines.repartition(4, "line_no").write.option("maxRecordsPerFile", 1).parquet(f"{scratch}/in")
    current = resource_upsert(spark, f"{scratch}/in", "*.parquet", f"{scratch}/store", f"{scratch}/checkpoint")
    assert sorted((r.id, r.line_no, r.versions) for r in current.collect()) == [("0", 2, 2), ("1", 3, 2)]
    assert os.listdir(f"{scratch}/store/deltas") == ["batch_id=0"]
