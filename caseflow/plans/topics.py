"""Sort earlier requests into topics by their wording, to spot subjects without a type of their own."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer, RegexTokenizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.config import CUTOVER, SPLIT_SEED, checkpoint_root

# Runs of letters of any script.
LETTERS = r"\p{L}+"


def discover_topics(
    current: DataFrame,
    before: dt.datetime = CUTOVER,
    topics: int = 30,
    words_per_topic: int = 10,
    num_features: int = 1 << 13,
    seed: int = SPLIT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """``(requests, summary)``: each earlier request's topic, and each topic's typical words and request types.

    Requests created before ``before`` whose details hold a letter take part.
    Equal texts are clustered once, weighted by their number, and share a topic.
    A request's type plays no part in its topic.
    """
    worded = current.where(
        (F.col("created_at") < F.lit(before).cast("timestamp_ntz")) & F.col("details").rlike(LETTERS)
    ).select("request_id", "request_type", "details")
    texts = worded.groupBy("details").agg(F.count(F.lit(1)).cast("double").alias("n_requests"))
    words = RegexTokenizer(inputCol="details", outputCol="words", pattern=LETTERS, gaps=False)
    features = Pipeline(
        stages=[
            words,
            HashingTF(inputCol="words", outputCol="counts", numFeatures=num_features, binary=True),
            IDF(inputCol="counts", outputCol="weighted"),
            Normalizer(inputCol="weighted", outputCol="features"),
        ]
    )
    # Sorted partitions give the seeded start the same rows in the same order on every run.
    parts = int(current.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = texts.repartition(parts, "details").sortWithinPartitions("details")
    fitted = features.fit(texts)
    checkpoint_root(current.sparkSession)
    vectors = fitted.transform(texts).select("n_requests", "features").checkpoint(eager=True)
    clusters = KMeans(k=topics, seed=seed, weightCol="n_requests", predictionCol="topic", maxIter=20).fit(vectors)
    placed = clusters.transform(fitted.transform(worded)).select("request_id", "request_type", "topic", "words")
    placed = placed.checkpoint(eager=True)
    return placed.drop("words"), _summary(placed, words_per_topic)


def _summary(placed: DataFrame, words_per_topic: int) -> DataFrame:
    """Per topic and request type: the requests, beside the topic's most typical words."""
    used = placed.select("topic", F.explode(F.array_distinct("words")).alias("word"))
    counts = used.groupBy("topic", "word").agg(F.count(F.lit(1)).alias("_n"))
    everywhere = Window.partitionBy("word")
    # A word is typical if many of the topic's requests use it and few others do.
    scored = counts.withColumn("_score", F.col("_n") * F.col("_n") / F.sum("_n").over(everywhere))
    best = Window.partitionBy("topic").orderBy(F.desc("_score"), "word")
    typical = (
        scored.withColumn("_rank", F.row_number().over(best))
        .where(F.col("_rank") <= words_per_topic)
        .groupBy("topic")
        .agg(F.sort_array(F.collect_list(F.struct("_rank", "word")))["word"].alias("typical_words"))
    )
    types = placed.groupBy("topic", "request_type").agg(F.count(F.lit(1)).alias("n_requests"))
    return types.join(typical, "topic").select("topic", "typical_words", "request_type", "n_requests")
