"""Corpus jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinspark.llm import byte_bpe, decontamination, exact_search, html_text, language_id, license_scan, near_duplicates, quality, repeated_passages, url_rules, vector_search
from clinspark.session import read_table

# Decisions of the editors, by host and path; the longest that fits a URL wins.
EDITORIAL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def fold(id_column: str, folds: int) -> Column:
    """A document's fold, by the CRC-32 of its id as text."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def url_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by editorial and mined URL rules."""
    return url_rules.judge_urls(read_table(spark, base_dir, "pages"), EDITORIAL_RULES)


def quality_model(spark: SparkSession, base_dir: str) -> quality.QualityModel | None:
    """Quality model that learns from three of four folds of the labels."""
    return quality.train(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels").where(fold("doc_id", 4) != 2))


def text_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the quality of every document; labels of held-out documents are not learned from."""
    scored = quality.score_quality(read_table(spark, base_dir, "documents"), quality_model(spark, base_dir))
    return scored.select("doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "score", "predicted")


def similar_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten nearest vectors for every hundredth embedding."""
    vectors = read_table(spark, base_dir, "embeddings")
    return vector_search.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def top_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five best vectors by inner product for every fiftieth embedding."""
    vectors = read_table(spark, base_dir, "embeddings")
    return exact_search.top_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items in every document, by windows of 13 words."""
    found = decontamination.find_benchmark_passages(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), "items_sha256", "contaminated")


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices in every document, with coverage and place."""
    return license_scan.scan_licenses(read_table(spark, base_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates.group_near_duplicates(read_table(spark, base_dir, "documents"), width=2)


def page_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_main_text(read_table(spark, base_dir, "pages"))


def repeated_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages that repeat over 200 bytes or more."""
    return repeated_passages.remove_repeated_passages(read_table(spark, base_dir, "documents"), keep_text=False)


def document_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document; the model learns from two of three folds."""
    documents = read_table(spark, base_dir, "documents")
    model = language_id.train(documents.where(fold("doc_id", 3) != 1))
    found = language_id.identify_languages(documents, model)
    return found.select("doc_id", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score")


def token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of the token ids and of the decoded bytes of every document."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return byte_bpe.encode_texts(read_table(spark, base_dir, "documents"), ranks, keep_ids=False)
