"""Explicit schemas of the input tables and of stored intermediates.

Reads enforce these schemas, so a column stored with another type fails the
job instead of being silently re-typed.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SERVICE_REQUESTS = _struct(
    ("request_id", LongType()),
    ("request_type", StringType()),
    ("created_at", TimestampNTZType()),
    ("status", StringType()),
    ("method_received", StringType()),
    ("details", StringType()),
    ("updated_at", TimestampNTZType()),
    ("loaded_at", TimestampNTZType()),
)

ACTIVITIES = _struct(
    ("request_id", LongType()),
    ("activity_id", LongType()),
    ("activity_type", StringType()),
    ("outcome", StringType()),
    ("activity_details", StringType()),
    ("activity_created_at", TimestampNTZType()),
    ("completed_at", TimestampNTZType()),
    ("loaded_at", TimestampNTZType()),
)

REQUEST_ANSWERS = _struct(
    ("request_id", LongType()),
    ("question", StringType()),
    ("answer", StringType()),
)

CATEGORY_CODES = _struct(
    ("model_version", StringType()),
    ("code", IntegerType()),
    ("category", StringType()),
)

TYPE_MERGES = _struct(
    ("source_type", StringType()),
    ("target_type", StringType()),
)

MODEL_SCORES = _struct(
    ("request_id", LongType()),
    ("model_version", StringType()),
    ("block_id", IntegerType()),
    ("scored_at", TimestampNTZType()),
    ("logits", ArrayType(FloatType())),
)

SCORING_LOG = _struct(
    ("log_file", StringType()),
    ("line_no", LongType()),
    ("line", StringType()),
)

TABLES: dict[str, StructType] = {
    "service_requests": SERVICE_REQUESTS,
    "activities": ACTIVITIES,
    "request_answers": REQUEST_ANSWERS,
    "category_codes": CATEGORY_CODES,
    "type_merges": TYPE_MERGES,
    "model_scores": MODEL_SCORES,
    "scoring_log": SCORING_LOG,
}

# Encoded corpus row, the unit of training, scoring and export.
ENCODED_CORPUS = _struct(
    ("servreqid", StringType()),
    ("text", StringType()),
    ("origid", StringType()),
    ("id", StringType()),
    ("label", IntegerType()),
)

# A scored corpus row as written per block and consolidated.
SCORED_EXPORT = _struct(
    ("servreqid", StringType()),
    ("text", StringType()),
    ("origid", StringType()),
    ("id", StringType()),
    ("label", IntegerType()),
    ("newlabel", IntegerType()),
    ("newid", StringType()),
)

# The typed results table loaded from the consolidated export.
RECLASS_RESULTS = _struct(
    ("servreqid", StringType()),
    ("text", StringType()),
    ("id", StringType()),
    ("label", IntegerType()),
    ("newlabel", IntegerType()),
    ("newid", StringType()),
)

# One row per scored block in the append-only run log.
RUN_LOG = _struct(
    ("block_id", IntegerType()),
    ("start_row", LongType()),
    ("end_row", LongType()),
    ("n_rows", LongType()),
    ("elapsed_s", DoubleType()),
)

# Text corpus as assembled from requests and answers.
DETAIL_TEXT_CORPUS = _struct(
    ("request_id", LongType()),
    ("created_at", TimestampNTZType()),
    ("request_type", StringType()),
    ("details", StringType()),
    ("answer", StringType()),
    ("alldetails", StringType()),
)

PREDICTIONS = _struct(
    ("request_id", LongType()),
    ("request_type", StringType()),
    ("predicted_label", IntegerType()),
    ("predicted_id", StringType()),
)
