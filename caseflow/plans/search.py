"""Ranked search over the texts of requests."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.config import checkpoint_root
from caseflow.plans.corpus import filter_answers
from caseflow.plans.training_data import WORD_PATTERN

# Sentences as residents write them, for a look at what the texts hold.
EXAMPLE_QUERIES = [
    "There is a dead dog.",
    "Somebody tagged the wall of my store",
    "There are tents blocking the sidewalk of my business",
    "The streetlight in front of my house is out",
]


def _words(text: Column) -> Column:
    found = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    return F.transform(found, lambda w: F.lower(w))


def request_text_search(
    current: DataFrame, answers: DataFrame, queries: list[str] = EXAMPLE_QUERIES, top: int = 10, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """The ``top`` requests whose details and inquiry answers best match each sentence, by BM25.

    The texts are read once.  What is kept of each are its length and how often
    it has each word of the queries, which should be a few sentences.
    """
    spark = current.sparkSession
    asked = spark.createDataFrame([(i, q) for i, q in enumerate(queries)], "i int, q string").select("i", F.array_distinct(_words(F.col("q"))))
    asked = dict(map(tuple, asked.collect()))
    wanted = sorted({w for words in asked.values() for w in words})

    def times(word: str) -> Column:
        return F.size(F.filter("_hits", lambda w: w == word)).cast("bigint")

    def measured(df: DataFrame, text: str) -> DataFrame:
        """``df`` with the number of words of ``text`` and how often it has each wanted one, in place of ``text``."""
        words = F.coalesce(_words(F.col(text)), F.array().cast("array<string>"))
        df = df.withColumn("_words", words).withColumn("_length", F.size("_words").cast("bigint"))
        df = df.withColumn("_hits", F.filter("_words", lambda w: w.isin(wanted)))
        return df.withColumn("_times", F.array(*map(times, wanted)).cast("array<bigint>")).drop("_words", "_hits", text)

    given = measured(filter_answers(answers).select("request_id", "answer").distinct(), "answer")
    given = given.groupBy("request_id").agg(
        F.sum("_length").alias("_more"), F.array(*[F.sum(F.col("_times")[i]) for i in range(len(wanted))]).cast("array<bigint>").alias("_also")
    )
    texts = measured(current.select("request_id", "request_type", "details"), "details").join(given, "request_id", "left")
    nothing = F.array_repeat(F.lit(0).cast("bigint"), len(wanted))
    both = F.zip_with("_times", F.coalesce("_also", nothing), lambda x, y: x + y)
    length = F.col("_length") + F.coalesce("_more", F.lit(0))
    checkpoint_root(spark)
    texts = texts.select("request_id", "request_type", length.alias("length"), both.alias("times")).where("length > 0").checkpoint()
    n, mean, *having = texts.agg(F.count(F.lit(1)), F.avg("length"), *[F.count_if(F.col("times")[i] > 0) for i in range(len(wanted))]).first()
    weight = [math.log(1 + (n - d + 0.5) / (d + 0.5)) for d in having]
    found = None
    for i, query in enumerate(queries):
        score = F.lit(0.0)
        for word in sorted(asked[i]):
            w = wanted.index(word)
            f = F.col("times")[w].cast("double")
            score = score + F.lit(weight[w] * (k1 + 1)) * f / (f + k1 * (1 - b + b * F.col("length") / F.lit(mean or 1.0)))
        scored = texts.select(F.lit(query).alias("query"), "request_id", "request_type", F.round(score, 6).alias("score"), score.alias("_exact"))
        # ``limit`` after ``orderBy`` keeps the best of each task only.
        best = scored.where("_exact > 0").orderBy(F.col("score").desc(), "request_id").limit(top).drop("_exact")
        found = best if found is None else found.unionByName(best)
    if found is None:
        return spark.createDataFrame([], "query string, rank int, request_id bigint, request_type string, score double")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.col("score").desc(), "request_id"))
    return found.select("query", rank.alias("rank"), "request_id", "request_type", "score")
