"""Dense keys equal a brute-force global numbering, whatever the partitioning."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from clinspark.operators.keys import dense_number, mint_keys
from clinspark.sources import fhir


def test_dense_number_matches_row_number(spark):
    rng = random.Random(7)
    rows = [(f"f{rng.randint(0, 4)}", rng.randint(0, 300_000)) for _ in range(3000)]
    rows = list({r: None for r in rows})
    df = spark.createDataFrame(rows, "path string, sub long").repartition(7)
    got = dense_number(df, ["path", "sub"], "pos")
    want = df.withColumn("want", F.row_number().over(Window.orderBy("path", "sub")))
    j = got.join(want, ["path", "sub"])
    assert j.count() == len(rows)
    assert j.where(F.col("pos") != F.col("want")).count() == 0


def test_mint_keys_first_seen_and_repeats(spark):
    cands = spark.createDataFrame(
        [("person", "Patient/b", 0, 5, 0), ("person", "Patient/a", 0, 9, 0), ("person", "Patient/b", 0, 12, 0),
         ("drug_exposure", "Immunization/x", 1, 1, 0), ("drug_exposure", "MedicationRequest/y", 0, 50, 0)],
        "table_name string, source_key string, phase int, pos long, sub int",
    )
    keys = {(r.table_name, r.source_key): r.key for r in mint_keys(cands).collect()}
    assert keys[("person", "Patient/b")] == 1
    assert keys[("person", "Patient/a")] == 2
    assert keys[("drug_exposure", "MedicationRequest/y")] == 1
    assert keys[("drug_exposure", "Immunization/x")] == 2


def test_numbering_of_many_small_groups_and_no_rows(spark):
    rows = [(g, k) for g in "cab" for k in range(ord(g))]
    df = spark.createDataFrame(rows, "name string, place int").repartition(5)
    assert sorted(map(tuple, dense_number(df, ["place"], "n", ["name"]).select("name", "place", "n").collect())) == sorted((g, k, k + 1) for g, k in rows)
    assert dense_number(df.limit(0), ["place"], "n").count() == 0


def test_no_window_spans_all_rows(spark, capsys):
    files = spark.range(1000).select(F.format_string("f%04d", "id").alias("path"), F.lit(1).alias("sub"))
    numbered = dense_number(files, ["path", "sub"], "pos")
    numbered.explain()
    assert "Window" not in capsys.readouterr().out
    assert numbered.where("path = 'f0999'").first()["pos"] == 1000


def test_a_large_corpus_is_sorted_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(fhir, "_SORTED_BYTES", 1000)
    text = F.concat(F.lit('{"resourceType":"Basic","note":"'), F.repeat(F.lit("x"), 100), F.lit('"}'))
    rows = spark.range(400).select(F.lit("feed").alias("path"), F.col("id").alias("sub_pos"), F.lit("Basic").alias("resource_type"), text.alias("resource"))
    corpus = fhir.number_corpus(rows)
    assert corpus.select(F.input_file_name()).distinct().count() > 40
    assert corpus.where("pos != sub_pos + 1").count() == 0
