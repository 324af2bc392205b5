"""Every relational job runs on empty tables and returns an empty or all-null result."""

from __future__ import annotations

import tempfile

import pytest

from caseflow import jobs, schemas

from test_plans import RELATIONAL_JOBS

EXTRA = [
    "post_period_export",
    "pre_period_export",
    "csv_text_roundtrip",
    "backfill_from_scores",
    "rescore_blocks",
    "resume_block_scoring",
    "consolidate_scored_blocks",
    "load_reclass_results",
    "consolidated_preview",
    "final_request_types",
    "prediction_report_lines",
    "stage_row_counts",
]


@pytest.fixture(scope="module")
def empty_folder(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/empty"
    for name, schema in schemas.TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", RELATIONAL_JOBS + EXTRA)
def test_job_on_empty_tables(spark, empty_folder, name):
    rows = getattr(jobs, name)(spark, empty_folder).collect()
    if name in ("category_date_range", "scoring_runtime_fit"):
        assert len(rows) == 1
    elif name == "stage_row_counts":
        assert {r.n_rows for r in rows} == {0}
    elif name in ("column_distinct_counts", "approx_column_distinct_counts"):
        assert all(r.n_rows == 0 for r in rows)
    else:
        assert rows == []
