"""How long requests stay open, counting those that are still open."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.plans.resolution import last_activities

MICROS_PER_DAY = 86_400_000_000
# A share that is half but for rounding counts as half.
HALF = 0.500000001


def observed_days(requests: DataFrame, current: DataFrame, activities: DataFrame) -> DataFrame:
    """``request_type, days, resolved`` of every current request with a creation date.

    ``days`` are whole days up to the completion of the last activity or, if there is
    none, up to the latest time in either table.
    """
    created = current.where(F.col("created_at").isNotNull()).select("request_id", "request_type", "created_at")
    resolved = last_activities(activities, carry=()).where(F.col("completed_at").isNotNull())
    # Two one-row aggregates over the date columns alone.
    latest = activities.agg(F.max(F.greatest("activity_created_at", "completed_at"))).scalar()
    end = F.greatest(requests.agg(F.max("created_at")).scalar(), latest)
    known = created.join(resolved.select("request_id", "completed_at"), "request_id", "left").withColumn("_end", end)
    micros = F.timestamp_diff("MICROSECOND", "created_at", F.coalesce("completed_at", "_end"))
    days = F.floor(F.greatest(micros, F.lit(0)).cast("decimal(20,0)") / F.lit(MICROS_PER_DAY)).cast("bigint")
    return known.select("request_type", days.alias("days"), F.col("completed_at").isNotNull().alias("resolved"))


def resolution_survival_by_type(requests: DataFrame, current: DataFrame, activities: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share of requests still open after so many days, per type.

    A row for day 0 and for every day on which a request of the type was resolved.
    ``median_days`` is the first day on which at most half are open, null while more are.
    """
    # One row per type and day from here on, however many requests there are.
    daily = (
        observed_days(requests, current, activities)
        .groupBy("request_type", "days")
        .agg(F.count(F.lit(1)).alias("_n"), F.count_if("resolved").alias("n_resolved"))
    )
    zero = daily.select("request_type").distinct().select(
        "request_type", F.lit(0).cast("bigint").alias("days"), F.lit(0).cast("bigint").alias("_n"), F.lit(0).cast("bigint").alias("n_resolved")
    )
    daily = daily.unionByName(zero).groupBy("request_type", "days").agg(F.sum("_n").alias("_n"), F.sum("n_resolved").alias("n_resolved"))
    by_type = Window.partitionBy("request_type")
    later = by_type.orderBy(F.col("days").desc()).rowsBetween(Window.unboundedPreceding, 0)
    so_far = by_type.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = daily.withColumn("n_at_risk", F.sum("_n").over(later)).where((F.col("n_resolved") > 0) | (F.col("days") == 0))
    curve = at_risk.withColumn("share_open", F.product(1 - F.col("n_resolved") / F.col("n_at_risk")).over(so_far))
    median = F.min(F.when(F.col("share_open") <= HALF, F.col("days"))).over(by_type)
    return curve.select("request_type", "days", "n_at_risk", "n_resolved", "share_open", median.alias("median_days"))
