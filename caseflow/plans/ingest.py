"""Ingest checks: flag rows later jobs cannot use and route them to a quarantine.

Exact re-exports are found by numbering the copies of each distinct row.  The
first copy is the original and keeps its other checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.operators.copies import number_copies


def first_problem(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first check that holds, or null."""
    out = F.lit(None).cast("string")
    for name, cond in reversed(checks):
        out = F.when(cond, F.lit(name)).otherwise(out)
    return out


def flag_requests(requests: DataFrame) -> DataFrame:
    """Every export row with ``problem``: exact_duplicate, null_created_at or null_request_type."""
    numbered = number_copies(requests)
    problem = first_problem(
        [
            ("exact_duplicate", F.col("_copy") > 1),
            ("null_created_at", F.col("created_at").isNull()),
            ("null_request_type", F.col("request_type").isNull()),
        ]
    )
    return numbered.withColumn("problem", problem).drop("_copy")


def flag_activities(activities: DataFrame, requests: DataFrame) -> DataFrame:
    """Every activity row with ``problem``: exact_duplicate, orphan_request or null_activity_id."""
    numbered = number_copies(activities)
    known = requests.select("request_id").distinct().withColumn("_known", F.lit(True))
    joined = numbered.join(known, "request_id", "left")
    problem = first_problem(
        [
            ("exact_duplicate", F.col("_copy") > 1),
            ("orphan_request", F.col("_known").isNull()),
            ("null_activity_id", F.col("activity_id").isNull()),
        ]
    )
    return joined.withColumn("problem", problem).drop("_copy", "_known").select(*activities.columns, "problem")


def problem_counts(flagged: DataFrame) -> DataFrame:
    """Rows per problem (null for valid rows)."""
    return flagged.groupBy("problem").agg(F.count(F.lit(1)).alias("n_rows"))
