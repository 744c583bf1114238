"""Session settings and the staging area that cuts lineage between stages.

Intermediate frames with several consumers (the resource corpus, reference resolution, minted keys)
are written as Parquet under the cluster's shared checkpoint folder and read back. This keeps
plans small, lets Parquet prune columns and resource-type partitions for later stages, and lets a
job survive the loss of executors without recomputing the whole lineage.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Session settings the jobs are written for. AQE re-plans joins from runtime sizes and splits
# skewed shuffle partitions; ANSI mode stays on, so expressions use try_* forms where data is dirty.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """A session with the settings above; cluster deployments pass their own master and conf."""
    builder = SparkSession.builder.master(master).config("spark.ui.enabled", "false")
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for staged frames: the session's ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, a laptop), a fresh private
    folder is created and registered. On a cluster the setting must point at shared storage.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    folder = tempfile.mkdtemp(prefix="clinspark-ckpt-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


class Stager:
    """Writes frames once under a run folder and hands back a Parquet-backed frame."""

    def __init__(self, spark: SparkSession, run_id: str | None = None):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/stage-{run_id or uuid.uuid4().hex}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def stage(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        target = self.path(name)
        # Staged frames are mostly JSON text, which zstd holds in half of snappy's room.
        writer = df.write.mode("overwrite").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return self.spark.read.parquet(target)


def table_path(base_dir: str, name: str) -> str:
    """Where a named input table lives under a data folder."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None when there is none (on any file system)."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err.getCondition() or err):
            return None
        raise


def read_table_if_present(spark: SparkSession, base_dir: str, name: str) -> DataFrame | None:
    """The named table, or None when the folder has no such dataset."""
    return read_if_present(spark, table_path(base_dir, name))
