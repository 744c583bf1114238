"""A table kept current by micro-batches through an idempotent log of merge deltas.

Each micro-batch ``n`` pre-aggregates its own rows per key into a delta and writes it as
partition ``batch_id=n`` (overwriting any partial attempt of ``n``). The current table is the
same associative merge (``max_by`` on an ordering, sums, maxima) applied over all deltas, so a
batch replayed after a failure writes the same delta again, the order in which batches land does
not matter, and each batch writes only its own rows. The streaming checkpoint makes every input
file belong to exactly one batch: nothing is applied twice and nothing is lost on restart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clinspark.session import read_if_present


class DeltaLog:
    def __init__(self, spark: SparkSession, root: str, schema: str, merge: Callable[[DataFrame], DataFrame]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.merge = merge

    def commit(self, batch_id: int, delta: DataFrame) -> None:
        delta.write.mode("overwrite").parquet(f"{self.root}/batch_id={batch_id}")

    def deltas(self) -> DataFrame:
        committed = read_if_present(self.spark, self.root)
        return self.spark.createDataFrame([], self.schema) if committed is None else committed.drop("batch_id")

    def current(self) -> DataFrame:
        return self.merge(self.deltas())


# Each micro-batch costs a few jobs of its own, and a file is often read by one task; so a backlog of
# files is taken together.
FILES_PER_BATCH = 1000


def run_available(
    spark: SparkSession,
    source_dir: str,
    glob: str,
    schema: StructType | str,
    checkpoint: str,
    apply: Callable[[DataFrame, int], None],
    max_files: int = FILES_PER_BATCH,
) -> None:
    """Process every file available under ``source_dir`` matching ``glob``, then stop.

    Files are taken ``max_files`` per micro-batch; ``apply`` receives each batch with its id.
    Re-running with the same checkpoint resumes after the last completed batch.
    """
    stream = (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", max_files)
        .parquet(source_dir)
    )
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: apply(df, int(bid)))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
