"""Resolution time: sequence each request's activities and report hours to completion.

The chain is current requests -> join activities -> last activity per
request -> rounded hours -> mean per type.  The last activity is chosen by an
aggregate (``max`` over a struct), which Spark combines map-side, so a request
holding a large share of all activities never lands whole in one task; the
numbered activity snapshot uses the parallel numbering of
:mod:`caseflow.operators.positions` for the same reason.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.config import CUTOVER
from caseflow.functions.time import duration_hours, mean_hours, period_of
from caseflow.operators.latest import current_versions, high_nulls, top_row_per_key
from caseflow.operators.positions import HOT_GROUP_ROWS, number_within_groups
from caseflow.sources.snapshots import materialize

REQUEST_COLS = ["request_id", "request_type", "created_at", "status"]
ACTIVITY_COLS = [
    "activity_id",
    "activity_type",
    "outcome",
    "activity_details",
    "activity_created_at",
    "completed_at",
]


def activity_ascending_order() -> list[Column]:
    """Activity order: id ascending with nulls last, then completion (nulls last), then start."""
    return [
        F.col("activity_id").asc_nulls_last(),
        F.col("completed_at").asc_nulls_last(),
        F.col("activity_created_at").asc_nulls_last(),
    ]


def last_activity_priority() -> list[Column]:
    """Priority of the last activity: highest id (null highest), then latest completion (null latest), then latest start."""
    return [*high_nulls("activity_id"), *high_nulls("completed_at"), F.col("activity_created_at")]


def join_activities(requests: DataFrame, activities: DataFrame) -> DataFrame:
    """Inner join of requests to their activities; requests without activities drop out.

    The activities are the streamed side of a sort-merge join and the single
    request row per key is the buffered one, so a request with very many
    activities never has them all held in memory at once.
    """
    joined = activities.select("request_id", *ACTIVITY_COLS).join(
        requests.select(*REQUEST_COLS), "request_id", "inner"
    )
    return joined.select(*REQUEST_COLS, *ACTIVITY_COLS)


def ordered_activities(
    current: DataFrame, activities: DataFrame, hot_rows: int = HOT_GROUP_ROWS
) -> DataFrame:
    """Each joined activity row with its 1-based ``activity_order`` and the request's ``max_activity_number``.

    Requests with more than ``hot_rows`` activities are numbered by several
    tasks (see :func:`caseflow.operators.positions.number_within_groups`).
    Numbers come before the join, which then needs no shuffle of its own for
    ordinary requests and may be split for very large ones.
    """
    numbered = number_within_groups(
        activities.select("request_id", *ACTIVITY_COLS),
        ["request_id"],
        activity_ascending_order(),
        number_col="activity_order",
        size_col="max_activity_number",
        hot_rows=hot_rows,
        # Counting activities per request needs no join and reads one column.
        size_source=activities.select("request_id"),
    )
    return numbered.join(current.select(*REQUEST_COLS), "request_id").select(
        *REQUEST_COLS,
        *ACTIVITY_COLS,
        F.col("activity_order").cast("bigint").alias("activity_order"),
        F.col("max_activity_number").cast("bigint").alias("max_activity_number"),
    )


def last_activities(activities: DataFrame, carry: tuple[str, ...] = ("activity_type", "outcome")) -> DataFrame:
    """One row per request id: its last activity's id, times and the ``carry`` columns.

    Aggregated before the join to requests, so the join is one-to-one.  Only
    the columns the caller needs ride in the aggregate's struct, so the scan
    never reads long notes it would throw away.
    """
    cols = ["request_id", "activity_id", "completed_at", "activity_created_at", *carry]
    return top_row_per_key(activities.select(*cols), ["request_id"], last_activity_priority())


def request_elapsed_hours(
    current: DataFrame, activities: DataFrame, carry: tuple[str, ...] = ("activity_type", "outcome")
) -> DataFrame:
    """Per request with activities: its last activity and the rounded hours to its completion."""
    return hours_of_last(current, last_activities(activities, carry), carry)


def hours_of_last(current: DataFrame, last: DataFrame, carry: tuple[str, ...] = ("activity_type", "outcome")) -> DataFrame:
    """:func:`request_elapsed_hours` from the result of :func:`last_activities`."""
    joined = current.select(*REQUEST_COLS).join(last, "request_id", "inner")
    return joined.select(
        *REQUEST_COLS,
        "activity_id",
        *carry,
        "completed_at",
        duration_hours("created_at", "completed_at").alias("duration_hours"),
    )


def _hours(current: DataFrame, activities: DataFrame) -> DataFrame:
    """Elapsed hours with no activity columns beyond ids and times (for aggregate reports)."""
    return request_elapsed_hours(current, activities, carry=())


def avg_duration_by_type(elapsed: DataFrame) -> DataFrame:
    """Mean of the rounded hours per type (nulls skipped), types sorted ascending, null last."""
    return (
        elapsed.groupBy("request_type")
        .agg(mean_hours("duration_hours").alias("avg_duration_hours"))
        .orderBy(F.col("request_type").asc_nulls_last())
    )


def resolution_time_report(
    requests: DataFrame,
    activities: DataFrame,
    snapshot_prefix: str | None = "",
) -> DataFrame:
    """Average hours from creation to the last activity's completion, per request type.

    With ``snapshot_prefix`` not None, the activity-order and elapsed-time
    snapshots are stored (replaced on rerun) as ``<prefix>activity_order``
    and ``<prefix>elapsed_time``, and the report reads the stored elapsed
    times.
    """
    current = current_versions(requests, REQUEST_COLS)
    if snapshot_prefix is None:
        return avg_duration_by_type(_hours(current, activities))
    ordered = materialize(ordered_activities(current, activities), f"{snapshot_prefix}activity_order")
    last = ordered.where(F.col("activity_order") == F.col("max_activity_number"))
    elapsed = last.select(
        *REQUEST_COLS,
        "activity_id",
        "activity_type",
        "outcome",
        "completed_at",
        duration_hours("created_at", "completed_at").alias("duration_hours"),
    )
    return avg_duration_by_type(materialize(elapsed, f"{snapshot_prefix}elapsed_time"))


def requests_without_activities(current: DataFrame, activities: DataFrame) -> DataFrame:
    """Current requests that no activity references (the rows the report's inner join loses)."""
    # Distinct ids first: the partial aggregate shrinks a hot request to one
    # row per map task before the shuffle.
    referenced = activities.select("request_id").distinct()
    return current.select(*REQUEST_COLS).join(referenced, "request_id", "left_anti")


def unfinished_requests_by_type(current: DataFrame, activities: DataFrame) -> DataFrame:
    """Per type: requests, those whose last activity is unfinished, and those with no creation date."""
    elapsed = _hours(current, activities)
    return elapsed.groupBy("request_type").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("completed_at").isNull()).alias("n_unfinished"),
        F.count_if(F.col("created_at").isNull()).alias("n_null_created"),
    )


def negative_duration_audit(current: DataFrame, activities: DataFrame) -> DataFrame:
    """Requests whose last activity completed before the request was created (rounded hours below zero)."""
    elapsed = _hours(current, activities)
    return elapsed.where(F.col("duration_hours") < 0).select(
        "request_id", "request_type", "created_at", "activity_id", "completed_at", "duration_hours"
    )


def resolution_time_by_period(
    current: DataFrame, activities: DataFrame, cutover: dt.datetime = CUTOVER
) -> DataFrame:
    """The report split by creation before / on-or-after the cutover, with request counts."""
    elapsed = _hours(current, activities)
    return elapsed.groupBy(period_of("created_at", cutover).alias("period"), "request_type").agg(
        F.count(F.lit(1)).alias("n_requests"),
        mean_hours("duration_hours").alias("avg_duration_hours"),
    )


def approx_resolution_hours_quantiles(
    current: DataFrame, activities: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Approximate median and 90th percentile of rounded hours per type.

    ``percentile_approx`` keeps a bounded sketch per group and merges
    sketches map-side; its accuracy parameter ``1/relative_error`` bounds the
    rank error well inside 1% of the group's size.
    """
    elapsed = _hours(current, activities).where(F.col("duration_hours").isNotNull())
    hours = F.col("duration_hours").cast("double")
    accuracy = int(round(1 / relative_error))
    return elapsed.groupBy("request_type").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx(hours, 0.5, accuracy).alias("p50_hours"),
        F.percentile_approx(hours, 0.9, accuracy).alias("p90_hours"),
    )


def resolution_time_by_type_column(
    typed_requests: DataFrame, activities: DataFrame
) -> DataFrame:
    """Request count and mean rounded hours per ``request_type`` of already-current requests."""
    elapsed = _hours(typed_requests, activities)
    return elapsed.groupBy("request_type").agg(
        F.count(F.lit(1)).alias("n_requests"),
        mean_hours("duration_hours").alias("avg_duration_hours"),
    )


def resolution_time_by_intake_method(current: DataFrame, activities: DataFrame) -> DataFrame:
    """Requests with activities and mean rounded hours per intake channel (``method_received``)."""
    last = last_activities(activities, carry=())
    joined = current.select("request_id", "method_received", "created_at").join(last, "request_id", "inner")
    return joined.groupBy("method_received").agg(
        F.count(F.lit(1)).alias("n_requests"),
        mean_hours(duration_hours("created_at", "completed_at")).alias("avg_duration_hours"),
    )


def last_activity_outcomes_by_type(current: DataFrame, activities: DataFrame) -> DataFrame:
    """Requests per (type, outcome of the last activity); a null outcome is an open last step."""
    elapsed = request_elapsed_hours(current, activities, carry=("outcome",))
    counted = elapsed.groupBy("request_type", "outcome").agg(F.count(F.lit(1)).alias("n_requests"))
    from pyspark.sql import Window

    # One row per (type, outcome): the window runs over the small counts only.
    per_type = F.sum("n_requests").over(Window.partitionBy("request_type"))
    return counted.withColumn("share", F.col("n_requests") / per_type)
