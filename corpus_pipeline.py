"""Prepare a text corpus for training a language model, from raw documents to token ids.

Each stage takes what the one before has kept. Its result is written to the shared folder and read
again, so a lost executor costs a stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinspark.llm import byte_bpe, decontamination, near_duplicates, quality, queries, repeated_passages
from clinspark.session import Stager, read_table


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Each document as one value beside its text, for operators that hand the id through."""
    return docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("document"), docs["text"])


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    scored = quality.score_quality(_whole_rows(docs), queries.quality_model(spark, sf_dir), id_column="document")
    return scored.where("predicted = 1").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of repeated rows."""
    groups = near_duplicates.group_near_duplicates(docs)
    others = groups.where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages out that occur in other places too."""
    found = repeated_passages.remove_repeated_passages(docs).where("n_removed > 0").dropDuplicates(["doc_id"])
    cut = _whole_rows(docs).join(found, F.col("document.doc_id") == found["doc_id"], "left")
    text = F.coalesce("kept", "document.text")
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return cut.select(*(new.get(c, F.col("document")[c]).alias(c) for c in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    found = decontamination.find_benchmark_passages(_whole_rows(docs), read_table(spark, sf_dir, "benchmark"), id_column="document")
    return found.where(~F.col("contaminated")).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining document."""
    return byte_bpe.encode_texts(docs, byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY)))


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    stager = Stager(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stager.stage(stage(spark, docs, sf_dir), name)
    return docs
