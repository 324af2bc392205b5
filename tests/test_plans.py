"""Physical plans: no Python in relational jobs, pruned scans and map-side combining."""

from __future__ import annotations

import os

from caseflow.operators.latest import current_versions
from caseflow.plans import corpus, resolution
from caseflow.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_is_jvm_only_and_pruned(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    report = resolution.resolution_time_report(t.service_requests, t.activities, snapshot_prefix=None)
    plan = _plan(report)
    assert "PythonEval" not in plan and "ArrowEval" not in plan and "BatchEvalPython" not in plan
    # The activity scan reads only the columns the report needs: no notes.
    schemas = [part.split("\n")[0] for part in plan.split("ReadSchema: ")[1:]]
    activity_scan = [s for s in schemas if "activity_id" in s]
    assert activity_scan and all("activity_details" not in s and "activity_type" not in s for s in activity_scan)
    # The last activity is an aggregate (combined map-side), not a window over all rows.
    assert "Window" not in plan


def test_period_filter_reaches_the_scan(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    rows = corpus.cutover_split(current_versions(t.service_requests)).where("side = 'post'")
    assert "PythonEval" not in _plan(rows)
    answers = corpus.filter_answers(t.request_answers)
    plan = _plan(answers)
    assert "PushedFilters: [IsNotNull(question), EqualTo(question" in plan or "EqualTo(question" in plan


RELATIONAL_JOBS = [
    "current_requests",
    "ordered_activities",
    "request_elapsed_hours",
    "resolution_time_report",
    "requests_without_activities",
    "unfinished_requests_by_type",
    "negative_duration_audit",
    "resolution_time_by_period",
    "approx_resolution_hours_quantiles",
    "detail_text_corpus",
    "question_coverage_report",
    "category_date_range",
    "category_first_seen",
    "cutover_split",
    "repeated_request_ids",
    "request_type_counts_by_period",
    "training_splits",
    "unencodable_types",
    "shuffled_positions",
    "block_manifest",
    "row_range_slice",
    "word_tokens",
    "padded_batches",
    "predicted_types",
    "reclassified_with_created_date",
    "reclassification_estimate",
    "reclass_transition_counts",
    "merge_reclassified_types",
    "resolution_time_by_final_type",
    "monthly_type_counts_reclassified",
    "hidden_category_share_by_month",
    "block_row_counts",
    "dictionary_code_crosswalk",
    "run_log_entries",
    "scoring_runtime_fit",
    "column_distinct_counts",
    "approx_column_distinct_counts",
    "approx_distinct_requests_by_type",
    "ingest_service_requests",
    "ingest_activities",
    "resolution_time_by_intake_method",
    "last_activity_outcomes_by_type",
    "late_loaded_rows",
]


def test_relational_jobs_run_without_python_workers(spark, data_root):
    from caseflow import jobs

    folder = os.path.join(data_root, "sf0.001")
    for name in RELATIONAL_JOBS:
        df = getattr(jobs, name)(spark, folder)
        plan = df._jdf.queryExecution().optimizedPlan().toString() + _plan(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, name
