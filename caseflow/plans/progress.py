"""What happens to requests between their activities: their state, waiting times and usual paths."""

from __future__ import annotations

import pandas as pd
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.config import checkpoint_root
from caseflow.functions.time import MICROS_PER_HOUR
from caseflow.operators.latest import high_nulls
from caseflow.operators.running import with_running_max

ACTIVITY_KEY = ["request_id", "activity_id", "activity_type", "activity_created_at", "completed_at"]


def activity_request_state(requests: DataFrame, activities: DataFrame) -> DataFrame:
    """Every activity row with the status and type that its request had when the activity started.

    A request version holds from its update time until the next one.  Of versions with the
    same update time, the one loaded last stands.  The three added columns are null
    before the first version and for unknown requests.
    """
    ranks = [F.col("updated_at"), F.col("loaded_at"), *high_nulls("status"), *high_nulls("request_type")]
    version = F.struct(*[c.alias(f"rank{i}") for i, c in enumerate(ranks)], "updated_at", "status", "request_type")
    versions = requests.select("request_id", F.col("updated_at").alias("_at"), version.alias("_version"))
    events = activities.select("request_id", F.col("activity_created_at").alias("_at"), F.struct(*ACTIVITY_KEY).alias("_activity"))
    both = versions.unionByName(events, allowMissingColumns=True)
    placed = with_running_max(both, "request_id", "_at", F.col("_version"), "_now").where(F.col("_activity").isNotNull())
    now = [F.col("_now.updated_at").alias("version_updated_at"), "_now.status", "_now.request_type"]
    return placed.select("_activity.*", *now)


def waiting_and_work_time_by_type(current: DataFrame, activities: DataFrame) -> DataFrame:
    """Mean hours per request before its first activity, with one under way, and idle in between.

    Activities count if they were completed after they and their request began; requests without one are left out.
    """
    created = current.select("request_id", "request_type", "created_at")
    # Activities that start together are one stretch of work, so repeated rows end here, before the join.
    done = activities.where(F.col("completed_at") > F.col("activity_created_at"))
    done = done.groupBy("request_id", "activity_created_at").agg(F.max("completed_at").alias("end"))
    work = done.join(created, "request_id").where(F.col("end") > F.col("created_at"))
    work = work.groupBy("request_id", F.greatest("activity_created_at", "created_at").alias("start")).agg(
        F.max("end").alias("end"), F.any_value("request_type").alias("request_type"), F.any_value("created_at").alias("created_at")
    )
    placed = with_running_max(work, "request_id", "start", F.col("end"), "busy_until", same_time=False)
    micros = lambda a, b: F.timestamp_diff("MICROSECOND", a, b).cast("decimal(20,0)")
    idle = F.when(F.col("start") > F.col("busy_until"), micros("busy_until", "start")).otherwise(0)
    per_request = placed.groupBy("request_id").agg(
        F.any_value("request_type").alias("request_type"),
        micros(F.any_value("created_at"), F.min("start")).alias("before"),
        micros(F.min("start"), F.max("end")).alias("whole"),
        F.sum(idle).alias("idle"),
    )
    mean = lambda part: F.sum(part).cast("double") / MICROS_PER_HOUR / F.count(F.lit(1))
    return per_request.groupBy("request_type").agg(
        F.count(F.lit(1)).alias("n_requests"),
        mean(F.col("before")).alias("avg_hours_before"),
        mean(F.col("whole") - F.col("idle")).alias("avg_hours_under_way"),
        mean(F.col("idle")).alias("avg_hours_idle"),
    )


def needed_steps(steps: list[str], longest: int) -> list[str]:
    """``steps`` without those that no path of up to ``longest`` steps needs.

    A path can always take each step as early as possible.  ``reach[s]`` is the length of
    the shortest path after which the next step ``s`` is the earliest one, so a step
    that only longer paths come to can go.
    """
    reach = dict.fromkeys(steps, 0)
    kept = []
    for step in steps:
        length = reach[step] + 1
        reach = {s: min(n, length) for s, n in reach.items()}
        reach[step] = length
        if length <= longest:
            kept.append(step)
    return kept


def _shortened(steps, longest: int):
    """The array column ``steps`` with the same paths of up to ``longest`` steps, and few others."""

    @F.pandas_udf("array<string>")
    def shorten(arrays: pd.Series) -> pd.Series:
        return arrays.map(lambda a: None if a is None else needed_steps(list(a), longest))

    # Most requests are short and stay as they are.
    return F.coalesce(shorten(F.when(F.size(steps) > longest, steps)), steps)


def frequent_activity_paths(activities: DataFrame, percent: int = 1, least: int = 10) -> DataFrame:
    """Sequences of activity types that at least ``percent`` % of all requests, and ``least``, go through.

    Other steps may lie between.  A frequent path is no longer than the requests that follow it, so
    very long requests are cut down, hour by hour, to the steps that such paths can need.
    """
    order = ["activity_created_at", *high_nulls("activity_id"), *high_nulls("completed_at"), "activity_type"]
    in_order = lambda found, last: F.transform(F.array_sort(found), lambda s: s[last])
    fields = [(F.col(c) if isinstance(c, str) else c).alias(f"k{i}") for i, c in enumerate(order)]
    # A set, so repeated rows count once and are combined before the shuffle.
    hours = activities.groupBy("request_id", F.date_trunc("hour", "activity_created_at").alias("hour")).agg(
        in_order(F.collect_set(F.struct(*fields)), f"k{len(fields) - 1}").alias("steps")
    )
    # Stored, since both the sizes and the sequences are made from it.
    checkpoint_root(activities.sparkSession)
    hours = hours.checkpoint()
    sizes = hours.groupBy("request_id").agg(F.sum(F.size("steps")).alias("n")).groupBy("n").agg(F.count(F.lit(1)).alias("requests"))
    sizes = sorted(map(tuple, sizes.collect()), reverse=True)
    total = sum(m for _, m in sizes)
    enough = max(least, -(-total * percent // 100))
    longest, so_far = 0, 0
    for n, m in sizes:
        so_far += m
        if so_far >= enough:
            longest = n
            break
    schema = "path array<string>, n_requests bigint, share double"
    if not longest:
        return activities.sparkSession.createDataFrame([], schema)
    hours = hours.withColumn("steps", _shortened(F.col("steps"), longest))
    requests = hours.groupBy("request_id").agg(F.flatten(in_order(F.collect_list(F.struct("hour", "steps")), "steps")).alias("steps"))
    # The miner goes through its input several times.
    requests = requests.select(_shortened(F.col("steps"), longest).alias("steps")).checkpoint()
    requests = requests.select(F.transform("steps", lambda s: F.array(s)).alias("sequence"))
    # Half a request less, so that rounding never asks for one more.
    miner = PrefixSpan(minSupport=(enough - 0.5) / total, maxPatternLength=longest)
    found = miner.findFrequentSequentialPatterns(requests)
    return found.select(F.flatten("sequence").alias("path"), F.col("freq").alias("n_requests"), (F.col("freq") / total).alias("share"))
