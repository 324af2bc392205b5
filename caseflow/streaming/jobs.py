"""Streaming jobs: current requests, the text corpus, resolution time and new-request scoring.

Late rows are never dropped: there is no watermark, because the result must
equal the batch job on the whole tables, and a later request version wins by
``(updated_at, loaded_at)`` whenever it arrives.

Each ``start_*`` function starts the stream and returns its query; the
function named after the result reads what has been stored so far.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import BooleanType, DecimalType, IntegerType, StringType, StructField, StructType

from caseflow import schemas
from caseflow.config import CUTOVER, INQUIRY_QUESTION
from caseflow.functions.text import is_nonblank
from caseflow.functions.time import duration_hours
from caseflow.model.classifier import TextClassifier
from caseflow.operators.latest import current_versions
from caseflow.plans import corpus, resolution
from caseflow.streaming.change_table import ChangeTable

VERSION = ["updated_at", "loaded_at"]
REQUEST_STATE = [*VERSION, "request_type", "created_at", "status"]
ACTIVITY_STATE = ["activity_id", "completed_at", "activity_created_at", "activity_type", "outcome"]
ELAPSED = StructType(
    [
        schemas.SERVICE_REQUESTS["request_id"],
        *[schemas.SERVICE_REQUESTS[c] for c in REQUEST_STATE],
        *[schemas.ACTIVITIES[c] for c in ACTIVITY_STATE],
        StructField("duration_hours", DecimalType(18, 4)),
    ]
)
INQUIRY_ANSWERS = StructType([schemas.REQUEST_ANSWERS["request_id"], schemas.REQUEST_ANSWERS["answer"]])
PREDICTIONS = StructType(
    [
        *[schemas.SERVICE_REQUESTS[c] for c in ("request_id", "request_type", *VERSION)],
        StructField("qualifies", BooleanType()),
        StructField("predicted_label", IntegerType()),
        StructField("predicted_id", StringType()),
    ]
)


def _version() -> list[Column]:
    return [F.col(c) for c in VERSION]


def _start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


# --- current requests ---------------------------------------------------------------


def _current_table(spark: SparkSession, root: str) -> ChangeTable:
    return ChangeTable(spark, f"{root}/current_requests", schemas.SERVICE_REQUESTS, _version)


def current_requests(spark: SparkSession, root: str) -> DataFrame:
    """The current version of each request that has arrived."""
    return _current_table(spark, root).read()


def start_request_upsert(requests: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Upsert arriving request versions into ``<root>/current_requests``; newer versions win."""
    table = _current_table(requests.sparkSession, root)
    table.create()

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.append(current_versions(batch))

    return _start(requests.writeStream.foreachBatch(handle), checkpoint, trigger)


# --- text corpus --------------------------------------------------------------------


def detail_text(spark: SparkSession, root: str) -> DataFrame:
    """The text corpus of everything that has arrived: a row per current request and answer."""
    answers = spark.read.schema(INQUIRY_ANSWERS).parquet(f"{root}/inquiry_answers")
    return corpus.attach_answers(current_requests(spark, root), answers)


def start_corpus_append(
    requests: DataFrame,
    answers: DataFrame,
    root: str,
    checkpoint: str,
    question: str = INQUIRY_QUESTION,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Keep the corpus of :func:`detail_text` current with one query per stream.

    Request versions are upserted.  Answers have no key and repeated ones count, so
    they go through Spark's file sink, which stores each exactly once.
    """
    chosen = corpus.filter_answers(answers, question).select(*INQUIRY_ANSWERS.fieldNames())
    sink = chosen.writeStream.format("parquet").option("path", f"{root}/inquiry_answers")
    return [
        start_request_upsert(requests, root, f"{checkpoint}/requests", trigger),
        _start(sink, f"{checkpoint}/answers", trigger),
    ]


# --- resolution time ----------------------------------------------------------------


def _elapsed_priority() -> list[Column]:
    # Both parts only ever rise, so the latest state of a request is the greatest.
    return [*[F.col(c) for c in REQUEST_STATE], *resolution.last_activity_priority()]


def _elapsed_table(spark: SparkSession, root: str) -> ChangeTable:
    return ChangeTable(spark, f"{root}/elapsed_time", ELAPSED, _elapsed_priority)


def resolution_time_report(spark: SparkSession, root: str) -> DataFrame:
    """Mean hours to resolution per type over everything that has arrived."""
    return resolution.avg_duration_by_type(_elapsed_table(spark, root).read())


def latest_states(requests: DataFrame, activities: DataFrame) -> DataFrame:
    """Per request_id, its current version (``request``) and last activity (``activity``); null if none came yet.

    One aggregate over both streams keeps the two, without any free text, as its state.
    """
    priority = [c.alias(f"p{i}") for i, c in enumerate(resolution.last_activity_priority())]
    versions = requests.select("request_id", F.struct(*REQUEST_STATE).alias("request"))
    steps = activities.select("request_id", F.struct(*priority, *ACTIVITY_STATE).alias("activity"))
    both = versions.unionByName(steps, allowMissingColumns=True)
    return both.groupBy("request_id").agg(F.max("request").alias("request"), F.max("activity").alias("activity"))


def start_resolution_time(
    requests: DataFrame, activities: DataFrame, root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the elapsed time of every request current as requests and activities arrive.

    Each micro-batch appends the new elapsed times of the requests it touches to
    ``<root>/elapsed_time``.  :func:`resolution_time_report` averages the newest.
    """
    table = _elapsed_table(requests.sparkSession, root)
    table.create()

    def handle(batch: DataFrame, batch_id: int) -> None:
        known = batch.where("request_id is not null and request is not null and activity is not null")
        states = known.select(
            "request_id", *[f"request.{c}" for c in REQUEST_STATE], *[f"activity.{c}" for c in ACTIVITY_STATE]
        )
        table.append(states.withColumn("duration_hours", duration_hours("created_at", "completed_at")))

    states = latest_states(requests, activities)
    return _start(states.writeStream.outputMode("update").foreachBatch(handle), checkpoint, trigger)


# --- scoring new requests -----------------------------------------------------------


def _predictions_table(spark: SparkSession, root: str) -> ChangeTable:
    return ChangeTable(spark, f"{root}/new_request_predictions", PREDICTIONS, _version)


def new_request_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predicted type of each current request that qualifies for one."""
    newest = _predictions_table(spark, root).read()
    return newest.where("qualifies").select("request_id", "request_type", "predicted_label", "predicted_id")


def start_score_new_requests(
    requests: DataFrame,
    model: TextClassifier,
    root: str,
    checkpoint: str,
    cutover: dt.datetime = CUTOVER,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Predict a type for every current request created on or after ``cutover`` with details.

    A newer version of a request replaces its prediction, or removes it when
    the request no longer qualifies.
    """
    table = _predictions_table(requests.sparkSession, root)
    table.create()
    qualifies = (F.col("created_at") >= F.lit(cutover).cast("timestamp_ntz")) & is_nonblank("details")

    def handle(batch: DataFrame, batch_id: int) -> None:
        versions = current_versions(batch).withColumn("qualifies", F.coalesce(qualifies, F.lit(False)))
        scored = model.score(versions.where("qualifies"), "details")
        table.append(scored.unionByName(versions.where("not qualifies"), allowMissingColumns=True))

    return _start(requests.writeStream.foreachBatch(handle), checkpoint, trigger)
