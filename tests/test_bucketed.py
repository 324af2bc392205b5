"""Reports from bucketed tables need no shuffle to join, and the tables are stored once."""

from __future__ import annotations

import os

from caseflow import jobs
from caseflow.plans.resolution import resolution_time_report
from caseflow.sources.snapshots import bucketed
from caseflow.sources.tables import Tables


def test_report_joins_stored_buckets_without_a_shuffle(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    t = Tables(spark, folder)
    report = jobs.bucketed_activity_report(spark, folder)
    want = resolution_time_report(t.service_requests, t.activities, snapshot_prefix=None).collect()
    assert report.collect() == want and want
    final_plan = report._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "Exchange" not in final_plan.split("SortMergeJoin", 1)[1]
    stored = spark.table("requests_by_id").inputFiles()
    assert jobs.bucketed_activity_report(spark, folder).collect() == want and spark.table("requests_by_id").inputFiles() == stored
    jobs.bucketed_activity_report(spark, os.path.join(data_root, "odd"))
    assert not set(spark.table("requests_by_id").inputFiles()) & set(stored)


def test_other_source_replaces_the_table(spark):
    for source, n in (("a", 5), ("b", 7)):
        assert bucketed(spark.range(n), "bucketed_test", "id", source).count() == n
    assert bucketed(spark.range(1), "bucketed_test", "id", "b").count() == 7
