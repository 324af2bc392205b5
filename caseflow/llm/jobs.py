"""Corpus jobs with production settings; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm import contamination, language_model, licences, line_dedup, mixing, passages, quality, sharding, simhash, token_counts, vector_codes


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts, rule result and verdict for every document."""
    return quality.judge_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences found in every document."""
    return licences.recognise_licences(_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", simhash.fingerprint_hex().alias("fingerprint"), "component_id")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Subword token count of every document."""
    return token_counts.count_tokens(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in every document."""
    return contamination.contamination_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words the weighted mix takes from every document."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def line_deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that occurred in earlier ones."""
    return line_dedup.dedup_lines(_table(spark, folder, "documents"))


def shared_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy passages that documents share with earlier ones."""
    return passages.shared_passages(_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of nine tenths of them."""
    return language_model.score_documents(_table(spark, folder, "documents"), language_model.every_tenth())


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document after a full shuffle."""
    return sharding.shard_assignment(_table(spark, folder, "documents"))


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every embedding under codebooks trained on all of them."""
    return vector_codes.compress_vectors(_table(spark, folder, "embeddings"))
