"""Input layout: give a badly split text table enough tasks for the parsing that follows.

Raw text tables (NDJSON lines, JSON documents, HL7 feed files) are parsed row by row with
``from_json`` and array expressions, which is the CPU-heavy part of a load. A large table arrives
as many files and row groups, so its scan already has many tasks and is left alone. A table written
as one file with one row group is read by a single task; it is dealt round-robin over the
session's default parallelism so that parsing runs on every core.

The round-robin costs one shuffle of the raw text. It is only worth it when most cores would
otherwise sit idle, so a scan is spread only when it has at most a quarter as many partitions as
there are cores; then the text moved per core is small next to parsing four or more times slower.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """``df`` round-robin over all cores when it has at most a quarter as many partitions, else as is."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 4 > cores:
        return df
    return df.repartition(cores)
