"""Text corpus: request details plus answers to the inquiry question, split at the cutover.

Every step is a relational operator: a filter on the answers *before* the
left join (so requests without an answer keep one row), a null-safe
concatenation, and date filters that Parquet can push down.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.config import CUTOVER, INQUIRY_QUESTION, POST_EXPORT_AFTER, TARGET_SUFFIX
from caseflow.functions.text import concat_text, is_nonblank
from caseflow.functions.time import period_of


def filter_answers(answers: DataFrame, question: str = INQUIRY_QUESTION) -> DataFrame:
    """Non-null answers to exactly ``question`` (case and spaces matter)."""
    return answers.where((F.col("question") == F.lit(question)) & F.col("answer").isNotNull())


def detail_text_corpus(
    current: DataFrame, answers: DataFrame, question: str = INQUIRY_QUESTION
) -> DataFrame:
    """One row per current request and matching answer (one row with a null answer if none).

    ``alldetails`` is details, one space, answer, with a null side read as
    empty; nothing is trimmed.
    """
    return attach_answers(current, filter_answers(answers, question).select("request_id", "answer"))


def attach_answers(current: DataFrame, chosen: DataFrame) -> DataFrame:
    """Left-join already chosen ``(request_id, answer)`` rows to requests and build ``alldetails``.

    Written as an inner join plus the requests without any answer, which is
    the same rows as a left outer join; unlike the outer join, adaptive
    execution may split a request with a huge number of answers across
    tasks, and the anti join only sees distinct ids.
    """
    requests = current.select("request_id", "created_at", "request_type", "details")
    answers = chosen.select("request_id", "answer")
    # Both joins read the same requests, so these are reduced to their current versions only once.
    known = requests.where("request_id is not null")
    # Answers stream and the one request row per key is buffered.
    matched = answers.join(known, "request_id", "inner").select(*requests.columns, "answer")
    unmatched = known.join(answers.select("request_id").distinct(), "request_id", "left_anti")
    unmatched = unmatched.unionByName(requests.where("request_id is null")).withColumn("answer", F.lit(None).cast("string"))
    joined = matched.unionByName(unmatched)
    return joined.select(
        "request_id",
        "created_at",
        "request_type",
        "details",
        "answer",
        concat_text("details", "answer").alias("alldetails"),
    )


def post_period(corpus: DataFrame, after: dt.datetime = POST_EXPORT_AFTER) -> DataFrame:
    """Corpus rows created strictly after ``after`` with non-blank text."""
    return corpus.where(
        (F.col("created_at") > F.lit(after).cast("timestamp_ntz")) & is_nonblank("alldetails")
    ).select("request_id", "request_type", "alldetails")


def pre_period(corpus: DataFrame, before: dt.datetime = CUTOVER) -> DataFrame:
    """Corpus rows created strictly before ``before`` with non-blank text."""
    return corpus.where(
        (F.col("created_at") < F.lit(before).cast("timestamp_ntz")) & is_nonblank("alldetails")
    ).select("request_id", "request_type", "alldetails")


def question_coverage(
    current: DataFrame, answers: DataFrame, question: str = INQUIRY_QUESTION
) -> DataFrame:
    """Per type: joined request-question rows (``t1cnt``) and those asking ``question`` (``t2cnt``).

    One conditional aggregate replaces two aggregates and a join.  Types
    never asked the question, and the null type, get a null question and a
    null ``t2cnt``.
    """
    # Count per request first: the partial aggregate collapses a request with
    # very many answers before any shuffle, and the join becomes one-to-one.
    per_request = answers.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("question") == F.lit(question)).alias("_asked_rows"),
    )
    joined = current.select("request_id", "request_type").join(per_request, "request_id", "inner")
    counted = joined.groupBy("request_type").agg(
        F.sum("_rows").alias("t1cnt"),
        F.sum("_asked_rows").alias("_asked"),
    )
    asked = (F.col("_asked") > 0) & F.col("request_type").isNotNull()
    return counted.select(
        "request_type",
        F.when(asked, F.lit(question)).alias("question"),
        "t1cnt",
        F.when(asked, F.col("_asked")).alias("t2cnt"),
    )


def request_questions(current: DataFrame, answers: DataFrame) -> DataFrame:
    """One row per current request and form question it answered."""
    return answers.join(current.select("request_id", "request_type"), "request_id").select(
        "request_id", "request_type", "question", "answer"
    )


def question_count_by_type(questions: DataFrame, question: str = INQUIRY_QUESTION) -> DataFrame:
    """Per type with answers to ``question``: how many."""
    asked = questions.where(F.col("question") == F.lit(question))
    return asked.groupBy("request_type").agg(F.count(F.lit(1)).alias("n_rows"))


def category_date_range(current: DataFrame, suffix: str = TARGET_SUFFIX) -> DataFrame:
    """Earliest and latest creation of types ending in ``suffix``; one row, nulls if none match."""
    matching = current.where(F.col("request_type").endswith(F.lit(suffix)))
    return matching.agg(
        F.min("created_at").alias("first_created_at"), F.max("created_at").alias("last_created_at")
    )


def category_first_seen(current: DataFrame) -> DataFrame:
    """Per type: current requests and the first and last creation dates."""
    return current.groupBy("request_type").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
    )


def cutover_split(current: DataFrame, cutover: dt.datetime = CUTOVER) -> DataFrame:
    """Requests with details and a creation date, each on exactly one side of the cutover."""
    kept = current.where(F.col("details").isNotNull() & F.col("created_at").isNotNull())
    return kept.select(
        F.col("request_id").alias("servreqid"),
        F.col("request_type").alias("servreqtype"),
        F.col("created_at").alias("createdate"),
        F.col("details").alias("detailtext"),
        period_of("created_at", cutover).alias("side"),
    )


def repeated_request_ids(corpus: DataFrame) -> DataFrame:
    """Requests on two or more corpus rows, with their distinct texts."""
    return (
        corpus.groupBy("request_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("alldetails").alias("n_distinct_text"),
        )
        .where(F.col("n_rows") >= 2)
    )


def request_type_counts_by_period(current: DataFrame, cutover: dt.datetime = CUTOVER) -> DataFrame:
    """Current requests per (period, type) and their share of the period's requests."""
    from pyspark.sql import Window

    counted = current.groupBy(period_of("created_at", cutover).alias("period"), "request_type").agg(
        F.count(F.lit(1)).alias("n_requests")
    )
    # The window runs over the small per-type counts, one partition per period.
    per_period = F.sum("n_requests").over(Window.partitionBy("period"))
    return counted.select(
        "period", "request_type", "n_requests", (F.col("n_requests") / per_period).alias("share")
    )
