"""Repeat work, backlog, histories and crew workload: what averages of resolution times hide."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.time import MICROS_PER_HOUR, month_start
from caseflow.operators.latest import top_row_per_key
from caseflow.operators.succession import with_next_row
from caseflow.plans.resolution import last_activities

OPEN_STATUSES = ("Open", "In Progress")


def reopened_requests(requests: DataFrame) -> DataFrame:
    """Requests that went from Closed straight back to an open status, per month and type.

    Versions are ordered by their update time, so late-loaded ones take their
    place.  The type is that of the request's last version.
    """
    versions = requests.select("request_id", "updated_at", "loaded_at", "status", "request_type").distinct()
    order = [F.col(c).asc_nulls_last() for c in ("updated_at", "loaded_at", "status", "request_type")]
    in_order = Window.partitionBy("request_id").orderBy(*order)
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        versions.withColumn("before", F.lag("status").over(in_order))
        .withColumn("last_type", F.last("request_type").over(whole))
        .where(F.col("status").isin(*OPEN_STATUSES) & (F.col("before") == "Closed"))
        .select(F.trunc("updated_at", "month").alias("month"), F.col("last_type").alias("request_type"), "request_id")
        .distinct()
        .groupBy("month", "request_type")
        .agg(F.count(F.lit(1)).alias("n_requests"))
    )


def weekly_activity_load(activities: DataFrame) -> DataFrame:
    """Distinct activities started per ISO week and type, with the share not completed."""
    return (
        activities.distinct()
        .groupBy(F.trunc("activity_created_at", "week").alias("week_start"), "activity_type")
        .agg(
            F.count(F.lit(1)).alias("n_activities"),
            F.avg(F.col("completed_at").isNull().cast("double")).alias("unfinished_share"),
        )
    )


def activity_transitions(requests: DataFrame, activities: DataFrame) -> DataFrame:
    """How often one activity type directly follows another in a request, and the mean hours between their starts.

    Exact copies of an activity count once; activities of unknown requests do not count.
    """
    cols = ["request_id", "activity_id", "activity_type", "activity_created_at", "completed_at"]
    steps = with_next_row(
        activities.select(*cols).distinct(),
        "request_id",
        "activity_created_at",
        ["activity_id", "completed_at", "activity_type"],
        ["activity_type", "activity_created_at"],
    ).where(F.col("next").isNotNull())
    # Whole microseconds, so that the sum is exact in any order.
    micros = F.timestamp_diff("MICROSECOND", "activity_created_at", "next.activity_created_at").cast("decimal(20,0)")
    # Summed per request first, so a request with very many activities meets the join as a few rows.
    per_request = steps.groupBy(
        "request_id", F.col("activity_type").alias("from_type"), F.col("next.activity_type").alias("to_type")
    ).agg(F.count(F.lit(1)).alias("_n"), F.sum(micros).alias("_micros"))
    known = requests.select("request_id").distinct()
    return (
        per_request.join(known, "request_id", "left_semi")
        .groupBy("from_type", "to_type")
        .agg(F.sum("_n").alias("n_transitions"), (F.sum("_micros").cast("double") / MICROS_PER_HOUR / F.sum("_n")).alias("avg_hours"))
    )


def monthly_request_backlog(current: DataFrame, activities: DataFrame) -> DataFrame:
    """Requests opened, resolved and still open at the end of each month, per type.

    A request is resolved when its last activity was completed, though never
    before it was created.  Months run without gaps from the type's first request
    to the last month in which any request was opened or resolved.
    """
    created = current.where(F.col("created_at").isNotNull()).select("request_id", "request_type", "created_at")
    resolved = last_activities(activities, carry=()).where(F.col("completed_at").isNotNull())
    dated = created.join(resolved.select("request_id", "completed_at"), "request_id", "left").select(
        "request_type",
        month_start("created_at").alias("_opened"),
        month_start(F.when(F.col("completed_at").isNotNull(), F.greatest("created_at", "completed_at"))).alias("_resolved"),
    )
    # One row per type and pair of months from here on.
    counted = dated.groupBy("request_type", "_opened", "_resolved").agg(F.count(F.lit(1)).alias("_n"))
    none = F.lit(0).cast("bigint")
    opened = counted.select("request_type", F.col("_opened").alias("month"), F.col("_n").alias("n_opened"), none.alias("n_resolved"))
    closed = counted.where("_resolved IS NOT NULL").select(
        "request_type", F.col("_resolved").alias("month"), none.alias("n_opened"), F.col("_n").alias("n_resolved")
    )
    last_month = counted.agg(F.max(F.greatest("_opened", "_resolved"))).scalar()
    quiet = (
        counted.groupBy("request_type")
        .agg(F.min("_opened").alias("_first"))
        .withColumn("_last", last_month)
        .select("request_type", F.explode(F.expr("sequence(_first, _last, interval 1 month)")).alias("month"))
        .select("*", none.alias("n_opened"), none.alias("n_resolved"))
    )
    monthly = (
        opened.unionByName(closed)
        .unionByName(quiet)
        .groupBy("request_type", "month")
        .agg(F.sum("n_opened").alias("n_opened"), F.sum("n_resolved").alias("n_resolved"))
    )
    so_far = Window.partitionBy("request_type").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("n_open", F.sum(F.col("n_opened") - F.col("n_resolved")).over(so_far))


def request_version_history(requests: DataFrame) -> DataFrame:
    """Every version of every request with the period in which it held; the newest has no end.

    Of rows with the same request and update time, the one loaded last stands.
    """
    versions = top_row_per_key(requests, ["request_id", "updated_at"], [F.col("loaded_at")])
    return with_next_row(versions, "request_id", "updated_at", [], ["updated_at"]).select(
        "request_id",
        "request_type",
        "created_at",
        "status",
        "method_received",
        "details",
        F.col("updated_at").alias("valid_from"),
        F.col("next.updated_at").alias("valid_to"),
    )
