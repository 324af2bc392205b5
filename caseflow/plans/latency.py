"""How late rows reach the warehouse: the late data the streaming jobs must absorb."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.time import month_start

LATE_AFTER_HOURS = 7 * 24


def _late_by_month(df: DataFrame, table: str, event: F.Column, late_after_hours: int) -> DataFrame:
    # Whole hours elapsed from the event to its arrival.
    lag_hours = F.timestamp_diff("HOUR", event, F.col("loaded_at"))
    return df.groupBy(month_start(event).alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(lag_hours > late_after_hours).alias("n_late"),
        F.max(lag_hours).alias("max_lag_hours"),
    ).select(F.lit(table).alias("table_name"), "month", "n_rows", "n_late", "max_lag_hours")


def late_loaded_rows(
    requests: DataFrame, activities: DataFrame, late_after_hours: int = LATE_AFTER_HOURS
) -> DataFrame:
    """Per table and month of the event: rows, rows loaded more than ``late_after_hours`` after it, worst lag.

    A request version's event is its ``updated_at``; an activity's is its
    completion, or its start while unfinished.
    """
    req = _late_by_month(requests, "service_requests", F.col("updated_at"), late_after_hours)
    act_event = F.coalesce(F.col("completed_at"), F.col("activity_created_at"))
    act = _late_by_month(activities, "activities", act_event, late_after_hours)
    both = req.unionByName(act)
    return both.withColumn("late_share", F.col("n_late") / F.col("n_rows"))
