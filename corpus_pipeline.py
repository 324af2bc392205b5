"""Prepare a training corpus: judge, deduplicate, decontaminate and mix the documents.

Each stage takes (spark, docs, folder) and returns a DataFrame.  ``docs`` is what
the stage before kept, and ``folder`` holds the tables that a stage compares
with.  All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm import contamination, line_dedup, mixing, quality, simhash
from caseflow.llm.text import small_side, stored, word_count


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject; each row is judged by its own text."""
    whole = docs.select(F.struct("*").alias("_row"), "doc_id", "text")
    return quality.judge_documents(whole, _table(spark, folder, "labels"), key="_row").where("kept").select("_row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out passages of several lines that earlier documents have.

    Documents left without a word by that go too.  n_chars follows the new text.
    """
    cut = line_dedup.dedup_lines(docs).where((F.col("n_removed") == 0) | (word_count(F.col("text")) > 0))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(F.char_length("text")))
    return cut.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, reach=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item.

    Rows are told apart by id and text, so those with a null or repeated doc_id are judged on their own.
    """
    key = F.xxhash64("doc_id", "text")
    found = contamination.contaminated_documents(docs.select(key.alias("doc_id"), "text"), _table(spark, folder, "benchmark"))
    gone = small_side(stored(found.select(F.col("doc_id").alias("_gone"))))
    return docs.join(gone, key == F.col("_gone"), "left_anti")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mixing.emit_mix(docs)


STAGES = [
    ("quality", keep_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is stored before the next reads it."""
    docs = _table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
