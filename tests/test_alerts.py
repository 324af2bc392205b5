"""Alerts are raised after a wait, and withdrawn by activities and versions that come late."""

from __future__ import annotations

import re

from caseflow import schemas
from caseflow.streaming import alerts

from rows import activities, requests


def test_alerts_follow_late_rows_across_restarts(spark, tmp_path):
    asked, done, root = str(tmp_path / "requests"), str(tmp_path / "activities"), str(tmp_path / "out")
    later = "2023-01-01"
    arriving = [
        # 1 is never visited, 2 too late, 3 on the last instant, and 4's visit lasts longer than allowed.
        (
            [(i, "a", "2022-03-01", "Open", None) for i in (1, 2, 3, 4)] + [(5, "a", None, "Open", None)],
            [(2, 1, "2022-03-16", "2022-03-15 00:00:01"), (3, 1, "2022-03-16", "2022-03-15"), (4, 1, "2022-03-20", "2022-03-05"),
             (5, 1, None, "2022-03-01"), (77, 1, None, "2022-03-01"), (9, 1, later, "2022-04-30")],
        ),
        # The second visit to 4 is still open; that to 2 loads late, and 1 turns out to be newer.
        (
            [(1, "b", "2022-04-25", "Open", None, "2024-01-05"), (4, "c", "2022-03-01", "Open", None, "2024-01-05")],
            [(4, 2, None, "2022-03-19"), (4, 2, None, "2022-03-19"), (2, 2, "2022-03-02", "2022-03-01")],
        ),
        ([], [(9, 2, later, "2022-05-09"), (4, 3, "2022-04-03", "2022-04-02")]),
    ]
    stands = []
    for versions, steps in arriving:
        requests(spark, versions).write.mode("append").parquet(asked)
        activities(spark, steps).write.mode("append").parquet(done)
        streams = [spark.readStream.schema(s).parquet(p) for s, p in ((schemas.SERVICE_REQUESTS, asked), (schemas.ACTIVITIES, done))]
        alerts.start_stalled_alerts(*streams, root, f"{root}/log", trigger={"availableNow": True}).awaitTermination()
        found = alerts.stalled_request_alerts(spark, root).collect()
        assert all((r.alert_at - r.waiting_since).days == 14 for r in found)
        stands.append(sorted((r.request_id, f"{r.waiting_since:%m-%d}", r.request_type) for r in found))
    assert stands == [
        [(1, "03-01", "a"), (2, "03-01", "a"), (4, "03-05", "a")],
        [(4, "03-19", "c")],
        [(1, "04-25", "b")],
    ]


def test_table_keeps_only_periods_with_a_version_or_an_activity(spark, tmp_path):
    asked, done, root = str(tmp_path / "requests"), str(tmp_path / "activities"), str(tmp_path / "out")
    requests(spark, [(i, "a", "2022-03-01", "Open", None) for i in (1, 1, 2, None)]).write.parquet(asked)
    # The latest activity has no request.
    activities(spark, [(2, 1, "2022-09-02", "2022-09-01"), (2, 1, "2022-09-02", "2022-09-01"), (None, 1, None, "2022-10-01")]).write.parquet(done)
    streams = [spark.readStream.schema(s).parquet(p) for s, p in ((schemas.SERVICE_REQUESTS, asked), (schemas.ACTIVITIES, done))]
    alerts.start_stalled_alerts(*streams, root, f"{root}/log", trigger={"availableNow": True}).awaitTermination()
    stored = spark.read.parquet(f"{root}/alerts").collect()
    assert sorted((r.request_id or 0, r.updated_at is None, r.last_start is None) for r in stored) == [
        (0, False, True), (0, True, False), (1, False, True), (2, False, True), (2, True, False)]
    found = alerts.stalled_request_alerts(spark, root).collect()
    assert sorted((r.request_id, f"{r.waiting_since:%m-%d}") for r in found) == [(1, "03-01"), (2, "03-01")]


def test_latest_activity_is_found_without_grouping_the_table_again(spark, tmp_path):
    alerts._table(spark, str(tmp_path)).create()
    plan = alerts.stalled_request_alerts(spark, str(tmp_path))._jdf.queryExecution().optimizedPlan().toString()
    # Once for the waits and once for the current versions.
    assert len(re.findall(r"Aggregate \[request_id#\d+L, period#\d+L\]", plan)) == 2
