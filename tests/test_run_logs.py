"""Run-log lines of every shape parse into typed rows; the fit is ordinary least squares."""

from __future__ import annotations

from caseflow import schemas
from caseflow.plans.run_logs import run_log_entries, runtime_fit


def test_log_shapes(spark):
    lines = [
        ("f", 1, "Classified texts: 101 Elapsed time: 17.41"),
        ("f", 2, "Blocknum:  3 Startrow: 15000 Endrow: 20000 Classified texts: 5000 Elapsed time: 230.5"),
        ("f", 3, "Blocknum:4 Startrow: 20000 Endrow: 25000 Classified texts: 5001 Elapsed time: 240"),
        ("f", 4, ""),
        ("f", 5, "WARNING: something happened"),
        ("f", 6, "Classified texts: n/a Elapsed time: 3.0"),
        ("f", 7, "Traceback (most recent call last):"),
    ]
    df = spark.createDataFrame(lines, schemas.SCORING_LOG)
    got = {r.line_no: tuple(r)[2:] for r in run_log_entries(df).collect()}
    assert got == {
        1: (None, None, None, 101, 17.41),
        2: (3, 15000, 20000, 5000, 230.5),
        3: (4, 20000, 25000, 5001, 240.0),
    }


def test_fit_against_brute_force(spark):
    points = [(10, 23.5), (100, 28.0), (1000, 77.0), (1000, 75.0), (5000, 300.0)]
    df = spark.createDataFrame(
        [("f", i, f"Classified texts: {x} Elapsed time: {y}") for i, (x, y) in enumerate(points)], schemas.SCORING_LOG
    )
    row = runtime_fit(run_log_entries(df)).first()
    n = len(points)
    mx = sum(x for x, _ in points) / n
    my = sum(y for _, y in points) / n
    sxx = sum((x - mx) ** 2 for x, _ in points)
    sxy = sum((x - mx) * (y - my) for x, y in points)
    slope = sxy / sxx
    intercept = my - slope * mx
    ss_res = sum((y - intercept - slope * x) ** 2 for x, y in points)
    ss_tot = sum((y - my) ** 2 for _, y in points)
    assert row.n_points == n
    assert abs(row.slope - slope) < 1e-9 and abs(row.intercept - intercept) < 1e-6
    assert abs(row.r2 - (1 - ss_res / ss_tot)) < 1e-9


def test_fit_needs_two_distinct_counts(spark):
    df = spark.createDataFrame(
        [("f", 1, "Classified texts: 5 Elapsed time: 1.0"), ("f", 2, "Classified texts: 5 Elapsed time: 2.0")],
        schemas.SCORING_LOG,
    )
    row = runtime_fit(run_log_entries(df)).first()
    assert row.n_points == 2 and row.slope is None and row.intercept is None and row.r2 is None
