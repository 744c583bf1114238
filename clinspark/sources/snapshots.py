"""Versioned snapshots of a set of tables, with one pointer to the current version.

A version is written whole into a folder of its own. Only then a row that names the folder is
appended to the commit log, and that row is the pointer. So readers see all tables of one version, and
a run that breaks off leaves the version before it current.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from clinspark.session import read_if_present

COMMIT = "version long, folder string, tables array<string>"


class Snapshots:
    """Versions of tables below ``root``, on any file system that Spark writes to. One writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _last(self):
        commits = read_if_present(self.spark, f"{self.root}/commits")
        return commits.orderBy("version", ascending=False).first() if commits is not None else None

    @property
    def version(self) -> int:
        """Number of the current version, 0 before the first."""
        last = self._last()
        return last["version"] if last else 0

    def read(self) -> dict[str, DataFrame] | None:
        """The tables of the current version, or None before the first."""
        last = self._last()
        return last and {t: self.spark.read.parquet(f"{self.root}/{last['folder']}/{t}") for t in last["tables"]}

    def commit(self, tables: dict[str, DataFrame]) -> int:
        """Write ``tables`` as the next version and make it current. They may come from the version before."""
        version = self.version + 1
        folder = f"version-{version}-{uuid.uuid4().hex}"
        for name, frame in tables.items():
            frame.write.parquet(f"{self.root}/{folder}/{name}")
        row = self.spark.createDataFrame([(version, folder, list(tables))], COMMIT)
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/commits")
        return version
