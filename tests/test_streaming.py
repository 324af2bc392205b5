"""Streaming jobs on hand-made rows: late versions, restarts, and batches that only write what they touch."""

from __future__ import annotations

from caseflow import schemas
from caseflow.config import INQUIRY_QUESTION
from caseflow.streaming import jobs as streaming

from rows import activities, answers, requests

CREATED = "2022-06-01 00:00:00"
ONCE = {"availableNow": True}


def _source(spark, folder, schema):
    return spark.readStream.schema(schema).parquet(folder)


def _finish(*queries):
    for query in queries:
        query.awaitTermination()


def _versions(spark):
    """Two batches: the second has a newer version of 1, a late old one of 2, and 3 for the first time."""
    first = [
        (1, "A", CREATED, "Open", "hole", "2022-06-02 00:00:00"),
        (2, "B", CREATED, "Closed", "tree", "2022-06-05 00:00:00"),
        (4, "B", CREATED, "Closed", "lamp"),
        (5, "B", CREATED, "Closed", "lamp"),
    ]
    second = [
        (1, "C", CREATED, "Closed", "hole", "2022-06-03 00:00:00"),
        (2, "A", CREATED, "Open", "tree", "2022-06-01 00:00:00"),
        (3, "A", CREATED, "Open", None),
    ]
    return requests(spark, first), requests(spark, second)


def test_late_versions_lose_and_a_batch_writes_its_own_requests(spark, tmp_path):
    source, root = str(tmp_path / "in"), str(tmp_path / "out")
    stored = []
    for batch in _versions(spark):
        batch.write.mode("append").parquet(source)
        _finish(streaming.start_request_upsert(_source(spark, source, schemas.SERVICE_REQUESTS), root, f"{root}/log", ONCE))
        stored.append(spark.read.parquet(f"{root}/current_requests").count())
    got = {r.request_id: r.request_type for r in streaming.current_requests(spark, root).collect()}
    assert got == {1: "C", 2: "B", 3: "A", 4: "B", 5: "B"}
    assert stored == [4, 7]


def test_replayed_batch_changes_nothing(spark, tmp_path):
    source, root = str(tmp_path / "in"), str(tmp_path / "out")
    for batch in _versions(spark):
        batch.write.mode("append").parquet(source)
    for log in ("log", "lost-log"):
        _finish(streaming.start_request_upsert(_source(spark, source, schemas.SERVICE_REQUESTS), root, f"{root}/{log}", ONCE))
    assert streaming.current_requests(spark, root).count() == 5


def test_corpus_keeps_repeated_answers(spark, tmp_path):
    asked, given, root = str(tmp_path / "requests"), str(tmp_path / "answers"), str(tmp_path / "out")
    first, second = _versions(spark)
    arriving = [
        (first, [(1, INQUIRY_QUESTION, "deep"), (1, INQUIRY_QUESTION, "deep"), (2, "Other?", "no")]),
        (second, [(3, INQUIRY_QUESTION, "new"), (2, INQUIRY_QUESTION, None)]),
    ]
    for versions, rows in arriving:
        versions.write.mode("append").parquet(asked)
        answers(spark, rows).write.mode("append").parquet(given)
        streams = _source(spark, asked, schemas.SERVICE_REQUESTS), _source(spark, given, schemas.REQUEST_ANSWERS)
        _finish(*streaming.start_corpus_append(*streams, root, f"{root}/log", trigger=ONCE))
    got = sorted((r.request_id, r.request_type, r.alldetails) for r in streaming.detail_text(spark, root).collect())
    assert got == [(1, "C", "hole deep"), (1, "C", "hole deep"), (2, "B", "tree "), (3, "A", " new"), (4, "B", "lamp "), (5, "B", "lamp ")]


def test_report_follows_new_versions_and_activities(spark, tmp_path):
    asked, done, root = str(tmp_path / "requests"), str(tmp_path / "activities"), str(tmp_path / "out")
    first, second = _versions(spark)
    arriving = [
        (first, [(1, 10, "2022-06-01 02:00:00"), (2, 20, "2022-06-01 04:00:00"), (3, 30, "2022-06-01 01:00:00")]),
        (second, [(2, 21, "2022-06-01 06:00:00"), (2, 19, "2022-06-01 09:00:00"), (9, 90, CREATED)]),
    ]
    reports = []
    for versions, steps in arriving:
        versions.write.mode("append").parquet(asked)
        activities(spark, steps).write.mode("append").parquet(done)
        streams = _source(spark, asked, schemas.SERVICE_REQUESTS), _source(spark, done, schemas.ACTIVITIES)
        _finish(streaming.start_resolution_time(*streams, root, f"{root}/log", ONCE))
        reports.append({r.request_type: r.avg_duration_hours for r in streaming.resolution_time_report(spark, root).collect()})
    assert reports == [{"A": 2.0, "B": 4.0}, {"A": 1.0, "B": 6.0, "C": 2.0}]
