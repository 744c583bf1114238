"""Merged FHIR Patients and Encounters maintained continuously from arriving ADT feed files.

Each micro-batch splits its files into messages, builds the Patient/Encounter elements and
reduces them per (resource_type, id) to a delta that keeps, for every element, its latest value
and the (received_at, file_path, msg_pos) of the message it came from. Because deltas carry
those orderings, merging them is associative: files that arrive late or a replayed batch give
the same final resources as processing the whole feed in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinspark.operators import adt as A
from clinspark.sources.hl7 import scan_messages
from clinspark.streaming.versioned import FILES_PER_BATCH, DeltaLog, run_available


def _delta(frame: DataFrame, col: str, elements: list[str], period: bool) -> DataFrame:
    """Per key: each element's latest value with its ordering, message count, last arrival."""
    aggs = [F.count(F.lit(1)).alias("messages"), F.max("received_at").alias("last_received")]
    names = list(elements) + (["period_start", "period_end"] if period else [])
    for el in names:
        v = F.col(col)["period"][el.split("_")[1]] if el.startswith("period_") else F.col(col)[el]
        o = F.when(v.isNotNull(), F.col("ord"))
        aggs.append(F.max_by(v, o).alias(el))
        aggs.append(F.max(o).alias(f"{el}__ord"))
    return frame.groupBy("resource_type", "id").agg(*aggs)


def _merge_deltas(elements: list[str], period: bool):
    names = list(elements) + (["period_start", "period_end"] if period else [])

    def merge(deltas: DataFrame) -> DataFrame:
        aggs = [F.sum("messages").alias("messages"), F.max("last_received").alias("last_received")]
        for el in names:
            aggs.append(F.max_by(el, f"{el}__ord").alias(el))
            aggs.append(F.max(f"{el}__ord").alias(f"{el}__ord"))
        return deltas.groupBy("resource_type", "id").agg(*aggs)

    return merge


def _resources(batch: DataFrame):
    messages, _ = scan_messages(batch)
    triaged = A.triage(A.message_facts(messages))
    order = F.struct(F.col("received_at"), F.col("file_path"), F.col("msg_pos"))
    return A.adt_resources(triaged, order)


def adt_feed_stream(
    spark: SparkSession, source_dir: str, glob: str, store: str, checkpoint: str, max_files: int = FILES_PER_BATCH
) -> DataFrame:
    """Run the feed stream over every available file; return merged resources.

    Columns: resource_type, id, last_received, messages, resource (merged JSON).
    """
    sample = spark.read.option("pathGlobFilter", glob).parquet(source_dir)
    schema = sample.schema
    empty_batch = spark.createDataFrame([], sample.schema)
    pres0, eres0 = _resources(empty_batch)
    p_schema = _delta(pres0, "p", A.PATIENT_ELEMENTS, False).schema
    e_schema = _delta(eres0, "e", A.ENCOUNTER_ELEMENTS, True).schema
    plog = DeltaLog(spark, f"{store}/patients", p_schema, _merge_deltas(A.PATIENT_ELEMENTS, False))
    elog = DeltaLog(spark, f"{store}/encounters", e_schema, _merge_deltas(A.ENCOUNTER_ELEMENTS, True))

    def apply(batch: DataFrame, batch_id: int) -> None:
        pres, eres = _resources(batch)
        plog.commit(batch_id, _delta(pres, "p", A.PATIENT_ELEMENTS, False))
        elog.commit(batch_id, _delta(eres, "e", A.ENCOUNTER_ELEMENTS, True))

    run_available(spark, source_dir, glob, schema, checkpoint, apply, max_files)
    p = plog.current()
    e = elog.current()
    p_out = p.select("resource_type", "id", "last_received", F.col("messages").cast("long"), A.merged_json(p, A.PATIENT_ELEMENTS).alias("resource"))
    e_out = e.select("resource_type", "id", "last_received", F.col("messages").cast("long"), A.merged_json(e, A.ENCOUNTER_ELEMENTS, period=True).alias("resource"))
    return p_out.unionByName(e_out)
