"""Back-fill: score history, decode predictions and apply the new category selectively.

A request's type changes only when the model predicts the target category
(taken by name, so any dictionary version resolves it); every other
prediction, and a failed one, keeps the merged type.  Predictions are
reduced to one per request before they meet the corpus, so a request on k
corpus rows yields k rows, not k squared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.config import TARGET_CATEGORY
from caseflow.functions.scores import argmax_label
from caseflow.functions.time import month_start
from caseflow.operators.labels import decode_labels
from caseflow.operators.latest import top_row_per_key

SCORED_COLS = ["servreqid", "text", "origid", "id", "label", "newlabel", "newid"]


def predicted_types(scores: DataFrame, codes: DataFrame) -> DataFrame:
    """Every score row with its argmax code and the name in that row's own dictionary version."""
    coded = scores.select(
        "request_id", "model_version", "block_id", "scored_at", argmax_label("logits").alias("newlabel")
    )
    return decode_labels(coded, codes, "newlabel", "newid", version_col="model_version").select(
        "request_id", "model_version", "block_id", "scored_at", "newlabel", "newid"
    )


def latest_scores(scores: DataFrame) -> DataFrame:
    """One score row per request: the latest ``scored_at`` (a rerun block replaces the first run)."""
    return top_row_per_key(scores, ["request_id"], [F.col("scored_at")])


def override_category(target: str = TARGET_CATEGORY):
    """``newid`` when it is ``target``, otherwise ``id`` (also for a null prediction)."""
    return F.when(F.col("newid") == F.lit(target), F.col("newid")).otherwise(F.col("id"))


def backfill_from_scores(
    rows: DataFrame, scores: DataFrame, codes: DataFrame, target: str = TARGET_CATEGORY
) -> DataFrame:
    """Encoded rows with a supplied score: prediction, its block and the final type."""
    decoded = predicted_types(latest_scores(scores), codes).select(
        "request_id", "block_id", "newlabel", "newid"
    )
    joined = rows.join(decoded, rows["servreqid"].cast("bigint") == decoded["request_id"], "inner")
    return joined.select(
        "servreqid",
        "text",
        "origid",
        "id",
        "label",
        "newlabel",
        "newid",
        "block_id",
        override_category(target).alias("final_type"),
    )


def final_request_types(results: DataFrame, target: str = TARGET_CATEGORY) -> DataFrame:
    """The final view: request id, text and the type after the selective override."""
    return results.select(
        F.col("servreqid").alias("request_id"),
        F.col("text").alias("alldetails"),
        override_category(target).alias("request_type"),
    )


def reclassified_with_created_date(backfilled: DataFrame, current: DataFrame) -> DataFrame:
    """Back-filled rows with their request's creation date (left join, adds no rows)."""
    created = current.select("request_id", "created_at")
    keyed = backfilled.select(
        F.col("servreqid").cast("bigint").alias("request_id"), "id", "newid", "final_type"
    )
    return keyed.join(created, "request_id", "left").select(
        "request_id", "created_at", "id", "newid", "final_type"
    )


def reclassification_estimate(sample: DataFrame, population: DataFrame) -> DataFrame:
    """Per (id, final type) in the scored sample: its rows, scaled to the population size."""
    counts = sample.groupBy("id", "final_type").agg(F.count(F.lit(1)).alias("n_sample"))
    size = population.agg(F.count(F.lit(1)).alias("_population"))
    # One marker row carries the population size next to the per-pair counts;
    # the unpartitioned windows run over this tiny union only.
    marker = size.select(
        F.lit(None).cast("string").alias("id"),
        F.lit(None).cast("string").alias("final_type"),
        F.lit(None).cast("bigint").alias("n_sample"),
        "_population",
    )
    both = counts.withColumn("_population", F.lit(None).cast("bigint")).unionByName(marker)
    everything = Window.partitionBy()
    spread = both.select(
        "id",
        "final_type",
        "n_sample",
        F.max("_population").over(everything).alias("_population"),
        F.sum("n_sample").over(everything).alias("_sample_size"),
    ).where(F.col("n_sample").isNotNull())
    return spread.select(
        "id",
        "final_type",
        "n_sample",
        (F.col("n_sample").cast("double") * F.col("_population") / F.col("_sample_size")).alias("estimated_rows"),
    )


def reclass_transition_counts(backfilled: DataFrame) -> DataFrame:
    """Rows per (original id, predicted name) and their share of that id's rows."""
    counts = backfilled.groupBy("id", "newid").agg(F.count(F.lit(1)).alias("n_rows"))
    per_id = F.sum("n_rows").over(Window.partitionBy("id"))
    return counts.select("id", "newid", "n_rows", (F.col("n_rows") / per_id).alias("share"))


def backfilled_ids(backfilled: DataFrame, target: str = TARGET_CATEGORY) -> DataFrame:
    """Distinct request ids whose final type is the target."""
    return (
        backfilled.where(F.col("final_type") == F.lit(target))
        .select(F.col("servreqid").cast("bigint").alias("request_id"))
        .distinct()
    )


def with_backfilled_type(
    current: DataFrame, backfilled: DataFrame, target: str = TARGET_CATEGORY
) -> DataFrame:
    """Current requests with ``request_type`` back-filled and ``original_type``/``reclassified`` added."""
    hits = backfilled_ids(backfilled, target).withColumn("_hit", F.lit(True))
    joined = current.join(hits, "request_id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return joined.withColumn("original_type", F.col("request_type")).withColumn(
        "request_type", F.when(hit, F.lit(target)).otherwise(F.col("request_type"))
    ).withColumn("reclassified", hit).drop("_hit")


def monthly_type_counts(typed_current: DataFrame) -> DataFrame:
    """Requests per (calendar month of creation, type); requests without a date are left out."""
    dated = typed_current.where(F.col("created_at").isNotNull())
    return dated.groupBy(month_start("created_at").alias("month"), "request_type").agg(
        F.count(F.lit(1)).alias("n_requests")
    )


def hidden_category_share_by_month(
    backfilled: DataFrame, current: DataFrame, target: str = TARGET_CATEGORY
) -> DataFrame:
    """Per month of creation: distinct scored requests, those given the target, and the share."""
    per_request = backfilled.groupBy(F.col("servreqid").cast("bigint").alias("request_id")).agg(
        F.max((F.col("final_type") == F.lit(target)).cast("int")).alias("_target")
    )
    dated = per_request.join(current.select("request_id", "created_at"), "request_id", "inner")
    monthly = dated.groupBy(month_start("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n_scored"), F.sum("_target").cast("bigint").alias("n_target")
    )
    return monthly.withColumn("share", F.col("n_target") / F.col("n_scored"))


def prediction_report_lines(backfilled: DataFrame) -> DataFrame:
    """One readable line per prediction: text (escaped to one line) and the predicted code."""
    from caseflow.functions.text import format_prediction

    return backfilled.select(format_prediction("text", "newlabel").alias("line"))


def consolidated_preview(consolidated: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows by block, numeric id, text and code, numbered from 0."""
    order = [
        F.col("block_id").asc_nulls_last(),
        F.col("servreqid").cast("decimal(38,0)").asc_nulls_last(),
        F.col("text").asc_nulls_last(),
        F.col("newlabel").asc_nulls_last(),
    ]
    # A top-n report: ``limit`` after ``orderBy`` plans as TakeOrderedAndProject,
    # which keeps n rows per task rather than sorting everything.
    head = consolidated.orderBy(*order).limit(n)
    numbered = head.withColumn("row_idx", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))
    return numbered.select("row_idx", *SCORED_COLS)
