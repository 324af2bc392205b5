"""Resolution time on hand-made requests: last activity by id, rounding, nulls and skew."""

from __future__ import annotations

import decimal

from pyspark.sql import functions as F

from caseflow.functions.time import duration_hours
from caseflow.operators.latest import current_versions
from caseflow.plans import resolution

from rows import activities, requests

CREATED = "2022-06-01 00:00:00"


def _inputs(spark):
    reqs = requests(
        spark,
        [
            (1, "A", CREATED, "Closed", None),
            (2, "A", CREATED, "Closed", None),
            (3, "A", CREATED, "Closed", None),
            (4, "B", CREATED, "Closed", None),
            (5, "C", CREATED, "Closed", None),
            (6, "D", CREATED, "Open", None),
            (7, "E", CREATED, "Closed", None),
        ],
    )
    acts = activities(
        spark,
        [
            (1, 10, "2022-06-03 00:00:00"),
            (1, 11, "2022-06-01 01:30:00"),  # the highest id wins, not the latest time
            (2, 20, "2022-06-01 02:00:00"),
            (2, 21, None),  # unfinished last activity: no fallback
            (3, 30, "2022-05-31 23:30:00"),  # negative duration stays
            (4, 40, "2022-06-01 00:00:00.180000"),  # half a unit rounds away from zero
            (6, 60, None),
            (7, 70, "2022-06-01 01:00:00"),
            (7, None, "2022-06-01 03:00:00"),  # a null id sorts after every id
        ],
    )
    return reqs, acts


def test_elapsed_hours_per_request(spark):
    reqs, acts = _inputs(spark)
    got = {
        r.request_id: r.duration_hours
        for r in resolution.request_elapsed_hours(current_versions(reqs), acts).collect()
    }
    assert got == {
        1: decimal.Decimal("1.5000"),
        2: None,
        3: decimal.Decimal("-0.5000"),
        4: decimal.Decimal("0.0001"),
        6: None,
        7: decimal.Decimal("3.0000"),
    }


def test_report_means_and_order(spark):
    reqs, acts = _inputs(spark)
    rows = resolution.resolution_time_report(reqs, acts, snapshot_prefix=None).collect()
    assert [r.request_type for r in rows] == ["A", "B", "D", "E"]
    got = {r.request_type: r.avg_duration_hours for r in rows}
    assert got["A"] == 0.5 and got["B"] == 0.0001 and got["D"] is None and got["E"] == 3.0


def test_requests_without_activities_partition_current(spark):
    reqs, acts = _inputs(spark)
    current = current_versions(reqs)
    lost = {r.request_id for r in resolution.requests_without_activities(current, acts).collect()}
    kept = {r.request_id for r in resolution.request_elapsed_hours(current, acts).collect()}
    assert lost == {5} and lost | kept == {r.request_id for r in current.collect()}


def test_negative_halves_round_away_from_zero(spark):
    df = spark.createDataFrame(
        [("2022-06-01 00:00:00", "2022-05-31 23:59:59.820000")], "a string, b string"
    ).select(F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
    assert df.select(duration_hours("a", "b")).first()[0] == decimal.Decimal("-0.0001")


def test_current_version_prefers_updated_then_loaded(spark):
    reqs = requests(
        spark,
        [
            (1, "old", CREATED, "Open", None, "2022-06-01 00:00:00", "2022-06-02 00:00:00"),
            (1, "new", CREATED, "Closed", None, "2022-06-05 00:00:00", "2022-06-02 00:00:00"),
            (1, "late copy", CREATED, "Open", None, "2022-06-01 00:00:00", "2022-09-01 00:00:00"),
            (2, "a", CREATED, "Open", None, "2022-06-01 00:00:00", "2022-06-02 00:00:00"),
            (2, "b", CREATED, "Open", None, "2022-06-01 00:00:00", "2022-06-03 00:00:00"),
            (3, "same", CREATED, "Open", None),
            (3, "same", CREATED, "Open", None),
        ],
    )
    got = {r.request_id: r.request_type for r in current_versions(reqs).collect()}
    assert got == {1: "new", 2: "b", 3: "same"}


def test_ordered_activities_hot_request_numbers_densely(spark):
    """A request holding most rows is numbered 1..n exactly like a window would."""
    reqs = requests(spark, [(1, "A", CREATED, "Open", None), (2, "B", CREATED, "Open", None)])
    hot = [(1, i, "2022-06-02 00:00:00") for i in range(3000)]
    hot += [(1, None, "2022-06-02 00:00:00")] * 5  # repeated rows with a null id count too
    acts = activities(spark, hot + [(2, 7, None), (2, 3, None)])
    out = resolution.ordered_activities(current_versions(reqs), acts, hot_rows=1000).collect()
    by_req = {}
    for r in out:
        by_req.setdefault(r.request_id, []).append(r)
    hot_rows = sorted(by_req[1], key=lambda r: r.activity_order)
    assert [r.activity_order for r in hot_rows] == list(range(1, 3006))
    assert [r.activity_id for r in hot_rows[:3]] == [0, 1, 2]
    assert all(r.activity_id is None for r in hot_rows[-5:])
    assert {r.max_activity_number for r in hot_rows} == {3005}
    assert sorted((r.activity_id, r.activity_order) for r in by_req[2]) == [(3, 1), (7, 2)]
