"""Approximate answers stay within their stated error on the tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from caseflow import jobs
from caseflow.sources.tables import Tables


def test_approx_counts_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    t = Tables(spark, folder)
    approx = {r.column_name: r.approx_distinct for r in jobs.approx_column_distinct_counts(spark, folder).collect()}
    for c in t.activities.columns:
        exact = t.activities.select(F.count_distinct(c)).first()[0]
        assert abs(approx[c] - exact) <= 0.05 * exact, (c, approx[c], exact)
    by_type = jobs.approx_distinct_requests_by_type(spark, folder).collect()
    exact = {
        r.request_type: r.n
        for r in t.service_requests.groupBy("request_type").agg(F.count_distinct("request_id").alias("n")).collect()
    }
    assert all(abs(r.approx_requests - exact[r.request_type]) <= 0.05 * exact[r.request_type] for r in by_type)


def test_quantiles_within_rank_error(spark, data_root):
    import math

    from caseflow.operators.latest import current_versions
    from caseflow.plans import resolution

    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    current = current_versions(t.service_requests, resolution.REQUEST_COLS)
    got = {r.request_type: r for r in resolution.approx_resolution_hours_quantiles(current, t.activities).collect()}
    hours = resolution.request_elapsed_hours(current, t.activities).where("duration_hours IS NOT NULL")
    values = {}
    for r in hours.select("request_type", F.col("duration_hours").cast("double").alias("h")).collect():
        values.setdefault(r.request_type, []).append(r.h)
    assert set(got) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[key].n_values == n
        for q, field in [(0.5, "p50_hours"), (0.9, "p90_hours")]:
            target = math.ceil(q * n)
            allowed = {vals[i - 1] for i in range(1, n + 1) if abs(i - target) <= 0.01 * n}
            assert getattr(got[key], field) in allowed
