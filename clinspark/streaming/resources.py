"""Current FHIR resources from arriving bulk-export NDJSON files (newest version per type and id).

Files are read with Structured Streaming; each micro-batch parses its lines (malformed ones go to
a rejects folder), keeps per (resource_type, id) the line with the highest (source_file, line_no)
and the number of lines, and commits that delta. The stored table is the merge of all deltas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinspark.sources.fhir import scan_ndjson
from clinspark.streaming.versioned import FILES_PER_BATCH, DeltaLog, run_available

NDJSON_SCHEMA = "source_file string, line_no long, line string"
DELTA_SCHEMA = (
    "resource_type string, id string, w struct<source_file:string,line_no:long,resource:string>, versions long"
)


def _merge(deltas: DataFrame) -> DataFrame:
    order = F.struct(F.col("w.source_file"), F.col("w.line_no"))
    return deltas.groupBy("resource_type", "id").agg(F.max_by("w", order).alias("w"), F.sum("versions").alias("versions"))


def current_table(merged: DataFrame) -> DataFrame:
    return merged.select(
        "resource_type", "id", F.col("w.source_file").alias("source_file"), F.col("w.line_no").alias("line_no"),
        F.col("versions").cast("long").alias("versions"), F.col("w.resource").alias("resource"),
    )


def resource_upsert(
    spark: SparkSession, source_dir: str, glob: str, store: str, checkpoint: str, max_files: int = FILES_PER_BATCH
) -> DataFrame:
    """Run the upsert stream over every available file and return the current table."""
    log = DeltaLog(spark, f"{store}/deltas", DELTA_SCHEMA, _merge)

    def apply(batch: DataFrame, batch_id: int) -> None:
        resources, rejects = scan_ndjson(batch)
        rejects.write.mode("overwrite").parquet(f"{store}/rejects/batch_id={batch_id}")
        keyed = resources.where(F.coalesce(F.col("id"), F.lit("")) != "").select(
            "resource_type", "id", F.struct("source_file", "line_no", "resource").alias("w"), F.lit(1).cast("long").alias("versions")
        )
        log.commit(batch_id, _merge(keyed))

    run_available(spark, source_dir, glob, NDJSON_SCHEMA, checkpoint, apply, max_files)
    return current_table(log.current())
