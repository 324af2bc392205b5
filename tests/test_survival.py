"""The share of open requests on hand-made rows and against a plain estimate."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from caseflow.operators.latest import current_versions
from caseflow.plans.survival import resolution_survival_by_type

from rows import activities, requests


def curves(made, acts):
    rows = resolution_survival_by_type(made, current_versions(made), acts).collect()
    out = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.days):
        out[r.request_type].append(tuple(r)[1:])
    return out


def test_open_requests_count_until_the_last_known_time(spark):
    made = requests(spark, [
        (1, "a", "2022-01-01", "Closed", "x"), (2, "a", "2022-01-01 12:00:00", "Open", "x"), (3, "a", "2022-01-01", "Open", "x"),
        (4, "a", "2022-01-01", "Open", "x"), (5, "b", "2022-01-09", "Open", "x"), (6, None, "2022-01-05", "Open", "x"), (7, "a", None, "Open", "x"),
    ])
    # Request 1 took two days, 2 almost one, 3's last activity is unfinished, 6 ended before it began.
    acts = activities(spark, [
        (1, 1, "2022-01-03", "2022-01-02"), (2, 1, "2022-01-02 11:59:59", "2022-01-02"), (3, 1, "2022-01-04", "2022-01-02"),
        (3, None, None, "2022-01-11"), (6, 3, "2022-01-01", "2022-01-01"), (99, 1, "2022-01-02", "2022-01-02"),
    ])
    got = curves(made, acts)
    assert got["a"] == [(0, 4, 1, 0.75, 2), (2, 3, 1, pytest.approx(0.5), 2)]
    assert got["b"] == [(0, 1, 0, 1.0, None)]
    assert got[None] == [(0, 1, 1, 0.0, 0)]


def test_curve_equals_plain_estimate(spark):
    rng = random.Random(5)
    days = {i: (rng.choice("ab"), rng.randint(0, 9), rng.random() < 0.7) for i in range(200)}
    made = requests(spark, [(i, t, f"2022-01-{20 - d if not done else 1:02d}", "Open", "x") for i, (t, d, done) in days.items()])
    acts = activities(spark, [(i, 1, f"2022-01-{1 + d:02d}", "2022-01-01") for i, (_, d, done) in days.items() if done] + [(999, 1, "2022-01-20", "2022-01-20")])
    got = curves(made, acts)
    for kind in "ab":
        own = [(d, done) for t, d, done in days.values() if t == kind]
        share, want = 1.0, []
        for day in sorted({0} | {d for d, done in own if done}):
            risk, hit = sum(d >= day for d, _ in own), sum(done and d == day for d, done in own)
            share *= 1 - hit / risk
            want.append((day, risk, hit, pytest.approx(share)))
        assert [r[:4] for r in got[kind]] == want
        assert {r[4] for r in got[kind]} == {next((r[0] for r in got[kind] if r[3] <= 0.5), None)}
