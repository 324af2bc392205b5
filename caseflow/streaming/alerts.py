"""Alerts for requests that wait too long for their next activity.

Time is cut into periods as long as the allowed wait.  Within a period only the
request's last activity can be left without a timely next one, and only the first
activity of the period after can be that next one.  So the stream's state is a few values per request and
period, combined before they are shuffled, however many activities a request has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from caseflow import schemas
from caseflow.streaming.change_table import ChangeTable

WAIT_DAYS = 14
VERSION = ["updated_at", "loaded_at", "request_type", "created_at"]

_time = schemas.SERVICE_REQUESTS["updated_at"].dataType
ALERTS = StructType(
    [
        schemas.SERVICE_REQUESTS["request_id"],
        StructField("period", LongType()),
        *[StructField(c, schemas.SERVICE_REQUESTS[c].dataType) for c in VERSION],
        # The period's last activity, whether it was left unfinished, and the first one of the next period.
        StructField("last_start", _time),
        StructField("unfinished", BooleanType()),
        StructField("next_start", _time),
        # Since when the request waits: for its first activity, and for one after the last.
        StructField("unanswered_since", _time),
        StructField("stalled_since", _time),
    ]
)


def _micros(time: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), time)


def _newest_state() -> list[Column]:
    # Versions and last activities only rise, and the next period's first activity only falls.
    return [*[F.col(c) for c in VERSION], F.col("last_start"), F.col("unfinished"), -_micros("next_start")]


def _table(spark: SparkSession, root: str) -> ChangeTable:
    return ChangeTable(spark, f"{root}/alerts", ALERTS, _newest_state, ("request_id", "period"))


def start_stalled_alerts(
    requests: DataFrame, activities: DataFrame, root: str, checkpoint: str, days: int = WAIT_DAYS, trigger: dict | None = None
) -> StreamingQuery:
    """Keep ``<root>/alerts`` current as requests and activities arrive.

    A late activity or version replaces the rows that it refutes.  No row is dropped for being late, so
    the state stays; with very many requests keep it on disk with Spark's RocksDB provider.
    """
    table = _table(requests.sparkSession, root)
    table.create()
    wait = F.expr(f"interval {days} days")
    period = lambda time: F.floor(_micros(time) / (days * 86_400_000_000)).cast("bigint")
    # A null creation date has a null period, which keeps its version known.
    versions = requests.select("request_id", period("created_at").alias("period"), F.struct(*VERSION).alias("version"))
    start = F.col("activity_created_at")
    unfinished = F.coalesce(F.col("completed_at") > start + wait, F.lit(True))
    # Each activity counts as one of its own period and as the next one after the period before.
    last = F.struct(start.alias("start"), unfinished.alias("unfinished"))
    own = F.struct(period("activity_created_at").alias("period"), last.alias("last"), F.lit(None).cast(_time).alias("next_start"))
    after = F.struct((own["period"] - 1).alias("period"), F.when(F.lit(False), last).alias("last"), start.alias("next_start"))
    steps = activities.select("request_id", F.inline(F.array(own, after)))
    states = (
        versions.unionByName(steps, allowMissingColumns=True)
        .groupBy("request_id", "period")
        .agg(F.max("version").alias("version"), F.max("last").alias("last"), F.min("next_start").alias("next_start"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        # A period that is only known to come before an activity has nothing to wait for.
        told = batch.where(F.col("version").isNotNull() | F.col("last").isNotNull())
        rows = told.select(
            "request_id", "period", "version.*", F.col("last.start").alias("last_start"), F.col("last.unfinished").alias("unfinished"), "next_start"
        )
        in_time = lambda since: F.coalesce(F.col("next_start") <= F.col(since) + wait, F.lit(False))
        answered = F.coalesce(F.col("last_start") >= F.col("created_at"), F.lit(False)) | in_time("created_at")
        rows = rows.withColumn("unanswered_since", F.when(~answered, F.col("created_at")))
        table.append(rows.withColumn("stalled_since", F.when(F.col("unfinished") & ~in_time("last_start"), F.col("last_start"))))

    writer = states.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def stalled_request_alerts(spark: SparkSession, root: str, days: int = WAIT_DAYS) -> DataFrame:
    """Alerts that stand after everything that has arrived, with the request's current type.

    None is due later than the latest activity's start, and requests without a creation date have none.
    """
    table = _table(spark, root)
    newest = table.read()
    version = F.max(F.struct(*VERSION)).alias("version")
    current = newest.where(F.col("updated_at").isNotNull()).groupBy("request_id").agg(version)
    since = F.array("unanswered_since", "stalled_since")
    waits = newest.select("request_id", F.posexplode(since).alias("kind", "waiting_since")).where(F.col("waiting_since").isNotNull())
    created = F.col("version.created_at")
    # An older version may have had another creation date.
    stands = created.isNotNull() & ((F.col("kind") == 1) | (F.col("waiting_since") == created))
    due = F.col("waiting_since") + F.expr(f"interval {days} days")
    found = waits.join(current, "request_id").where(stands).withColumn("alert_at", due)
    # A period's last activity only rises, so all rows have the same latest one as the newest, and need no grouping.
    latest = table.changes().agg(F.max("last_start")).scalar()
    found = found.withColumn("_latest", latest).where(F.col("alert_at") <= F.col("_latest"))
    return found.select("request_id", "waiting_since", "alert_at", F.col("version.request_type").alias("request_type"))
