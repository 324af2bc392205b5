"""Every job that ships reference SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import os

import pytest

from caseflow import jobs
from caseflow.plans import reference_sql, reference_sql_names

from duck import duck_rows, same_rows, spark_rows

NAMES = [n for n in reference_sql_names() if hasattr(jobs, n)]

# Rows tied on the whole sort order may take their numbers in any order:
# for these jobs the listed columns are compared apart from the numbering.
TIED = {"ordered_activities": ("activity_order", ["activity_type", "outcome", "activity_details"])}


def _project(cols, rows, keep):
    idx = [cols.index(c) for c in keep]
    return sorted((tuple(r[i] for i in idx) for r in rows), key=repr)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, folder_name, name):
    folder = os.path.join(data_root, folder_name)
    got_cols, got = spark_rows(getattr(jobs, name)(spark, folder))
    want_cols, want = duck_rows(folder, reference_sql(name))
    assert [c.lower() for c in got_cols] == [c.lower() for c in want_cols]
    assert len(got) == len(want)
    if name in TIED:
        number, free = TIED[name]
        without_number = [c for c in got_cols if c != number]
        shared = [c for c in got_cols if c not in free]
        assert _project(got_cols, got, without_number) == _project(want_cols, want, without_number)
        assert _project(got_cols, got, shared) == _project(want_cols, want, shared)
    else:
        assert same_rows(got, want), (got[:3], want[:3])
