"""Repeated rows are told apart: numbered, drawn and shuffled independently of each other."""

from __future__ import annotations

from pyspark.sql import functions as F

from caseflow.operators.copies import number_copies
from caseflow.plans import ingest, training_data


def _pairs(spark, n: int):
    """``n`` encoded rows, each of them twice."""
    once = spark.range(n).select(
        F.col("id").cast("string").alias("servreqid"), F.lit("text").alias("text"), F.lit("a").alias("origid"), F.lit("a").alias("label_id"), F.lit(1).alias("label")
    )
    once = once.withColumnRenamed("label_id", "id")
    return once.union(once)


def test_number_copies(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "x"), (1, None)], "a int, b string")
    assert sorted(tuple(r) for r in number_copies(df).select("a", "_copy").collect()) == [(1, 1), (1, 2), (1, 3), (2, 1)]


def test_many_copies_are_written_in_parts(spark):
    df = spark.createDataFrame([(1,)] * 25 + [(2,)] * 10 + [(3,)], "a int")
    got = sorted(tuple(r) for r in number_copies(df, at_once=10).collect())
    assert got == [(1, i) for i in range(1, 26)] + [(2, i) for i in range(1, 11)] + [(3, 1)]


def test_split_separates_repeated_rows_as_often_as_chance(spark):
    split = training_data.split_exact(_pairs(spark, 2000))
    by_row = split.groupBy("servreqid").agg(F.count_if(F.col("split") == "train").alias("n")).collect()
    assert sum(r.n for r in by_row) == 3200
    # 2 * 0.8 * 0.2 of the pairs are expected on both sides.
    assert 0.27 < sum(r.n == 1 for r in by_row) / 2000 < 0.37


def test_shuffle_puts_repeated_rows_apart(spark):
    rows = training_data.shuffled_positions(_pairs(spark, 500)).orderBy("row_idx").collect()
    assert [r.row_idx for r in rows] == list(range(1000))
    assert sum(a.servreqid == b.servreqid for a, b in zip(rows, rows[1:], strict=False)) < 10


def test_only_later_copies_are_duplicates(spark):
    rows = [(1, "a", "2022-01-01"), (1, "a", "2022-01-01"), (2, None, "2022-01-01"), (3, "a", None)]
    flagged = ingest.flag_requests(spark.createDataFrame(rows, "request_id int, request_type string, created_at string"))
    got = sorted((r.request_id, r.problem or "") for r in flagged.collect())
    assert got == [(1, ""), (1, "exact_duplicate"), (2, "null_request_type"), (3, "null_created_at")]
