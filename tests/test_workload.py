"""Reopened requests, transitions, backlog, histories and weekly load on hand-made rows."""

from __future__ import annotations

import datetime as dt

from caseflow import jobs
from caseflow.plans.topics import discover_topics
from caseflow.plans.workload import (
    activity_transitions,
    monthly_request_backlog,
    reopened_requests,
    request_version_history,
    weekly_activity_load,
)

from rows import activities, requests, ts


def test_reopened_needs_closed_just_before(spark):
    rows = [
        (1, 1, "Open", "a"), (1, 2, "Closed", "a"), (1, 3, "Open", "b"), (1, 3, "Open", "b"),
        (2, 1, "Closed", "a"), (2, 2, "Cancelled", "a"), (2, 3, "Open", "a"),
        (3, 9, "In Progress", None), (3, 4, "Closed", "a"),
    ]
    made = [(i, dt.datetime(2022, 1, d), dt.datetime(2022, 2, 1), s, t) for i, d, s, t in rows]
    df = spark.createDataFrame(made, "request_id long, updated_at timestamp_ntz, loaded_at timestamp_ntz, status string, request_type string")
    assert {tuple(r) for r in reopened_requests(df).collect()} == {(dt.date(2022, 1, 1), "b", 1), (dt.date(2022, 1, 1), None, 1)}


def test_week_runs_from_monday_across_the_year(spark):
    # 27 December 2021 is a Monday.
    times = [dt.datetime(2021, 12, 27), dt.datetime(2022, 1, 2, 23, 59), dt.datetime(2022, 1, 3), dt.datetime(2022, 1, 3)]
    made = [("Visit", t, None if i == 0 else t) for i, t in enumerate(times)]
    df = spark.createDataFrame(made, "activity_type string, activity_created_at timestamp_ntz, completed_at timestamp_ntz")
    assert {tuple(r) for r in weekly_activity_load(df).collect()} == {
        (dt.date(2021, 12, 27), "Visit", 2, 0.5), (dt.date(2022, 1, 3), "Visit", 1, 0.0)}


def test_transitions_follow_start_times_within_and_across_days(spark):
    known = requests(spark, [(1, "a", "2022-01-01", "Open", "x"), (2, "a", "2022-01-01", "Open", "x")])
    made = activities(spark, [
        (1, None, None, "2022-01-01 10:00:00", "Visit"),
        (1, 9, None, "2022-01-01 08:00:00", "Call"),
        (1, 9, None, "2022-01-01 08:00:00", "Call"),
        (1, 3, None, "2022-01-05 10:00:00", "Visit"),
        (1, 4, None, "2022-01-05 10:00:00", "Close"),
        (2, 1, None, "2022-01-01 08:00:00", "Call"),
        (7, 1, None, "2022-01-01 08:00:00", "Call"),
        (7, 2, None, "2022-01-01 09:00:00", "Close"),
    ])
    assert {tuple(r) for r in activity_transitions(known, made).collect()} == {
        ("Call", "Visit", 1, 2.0), ("Visit", "Visit", 1, 96.0), ("Visit", "Close", 1, 0.0)}


def test_backlog_fills_quiet_months_and_never_falls_below_zero(spark):
    current = requests(spark, [
        (1, "a", "2022-01-31 23:00:00", "Open", "x"),
        (2, "a", "2022-04-01", "Open", "x"),
        (3, None, "2022-03-05", "Closed", "x"),
        (4, "a", None, "Open", "x"),
    ])
    # The second request's activity was completed before the request was created.
    made = activities(spark, [(1, 1, "2022-02-01"), (1, 2, "2022-03-01"), (2, 1, "2022-01-01"), (3, 5, "2022-03-06"), (3, None, None)])
    month = lambda m: dt.date(2022, m, 1)
    assert {tuple(r) for r in monthly_request_backlog(current, made).collect()} == {
        ("a", month(1), 1, 0, 1), ("a", month(2), 0, 0, 1), ("a", month(3), 0, 1, 0), ("a", month(4), 1, 1, 0),
        (None, month(3), 1, 0, 1), (None, month(4), 0, 0, 1)}


def test_version_periods_meet_and_the_last_loaded_row_stands(spark):
    made = requests(spark, [
        (1, "a", "2022-01-01", "Open", "x", "2022-01-03", "2022-01-09"),
        (1, "b", "2022-01-01", "Open", "x", "2022-01-01 05:00:00", "2022-02-09"),
        (1, "a", "2022-01-01", "Open", "x", "2022-01-01 05:00:00", "2022-01-09"),
        (1, "a", "2022-01-01", "Open", "x", "2022-01-01 01:00:00", "2022-01-09"),
        (2, "a", "2022-01-01", "Open", None, "2022-01-01", "2022-01-09"),
        (2, "a", "2022-01-01", "Open", None, "2022-01-01", "2022-01-09"),
    ])
    got = {(r.request_id, r.request_type, r.valid_from, r.valid_to) for r in request_version_history(made).collect()}
    assert got == {
        (1, "a", ts("2022-01-01 01:00:00"), ts("2022-01-01 05:00:00")),
        (1, "b", ts("2022-01-01 05:00:00"), ts("2022-01-03")),
        (1, "a", ts("2022-01-03"), None),
        (2, "a", ts("2022-01-01"), None)}


def test_topics_follow_wording_in_any_script(spark):
    texts = ["dead raccoon on the road", "graffiti on the wall", "道路に落書き"]
    made = [(i, f"type {i}", "2022-01-01", "Open", texts[i % 3]) for i in range(30)]
    made += [(90, "a", "2022-01-01", "Open", "12 !"), (91, "a", "2022-07-01", "Open", texts[0]), (92, "a", None, "Open", texts[0])]
    placed, summary = discover_topics(requests(spark, made), topics=3)
    topic = {r.request_id: r.topic for r in placed.collect()}
    assert sorted(topic) == list(range(30))
    assert len({topic[i] for i in range(3)}) == 3 and all(topic[i] == topic[i % 3] for i in topic)
    words = {r.topic: r.typical_words for r in summary.collect()}
    assert "raccoon" in words[topic[0]] and words[topic[2]] == [texts[2]]


def test_text_tables_are_rebuilt_and_working_tables_dropped(spark, data_root):
    first = jobs.rebuild_text_tables(spark, f"{data_root}/sf0.001").collect()
    spark.sql("DROP TABLE alldetail_text")
    assert jobs.rebuild_text_tables(spark, f"{data_root}/sf0.001").collect() == first
    for name, n_rows, kept in first:
        assert spark.catalog.tableExists(name) == kept
        assert not kept or spark.table(name).count() == n_rows
