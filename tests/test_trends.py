"""Change points against all possible cuts; forecasts on made-up months."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from caseflow.plans import trends

from rows import requests


def plain_cut(k, n):
    size, options = len(k), []
    for runs in range(1, size + 1):
        for later in itertools.combinations(range(1, size), runs - 1):
            starts, cost = [0, *later], 4 * math.log(size) * (runs - 1)
            for i, j in zip(starts, [*later, size]):
                a, b = sum(k[i:j]), sum(n[i:j])
                for part in (a, b - a):
                    cost -= 2 * part * math.log(part / b) if part else 0
            options.append((round(cost, 8), runs, starts))
    return min(options)[2]


@pytest.mark.parametrize("seed", range(30))
def test_cuts_equal_trying_all(seed):
    rng = random.Random(seed)
    n = [rng.choice([0, 5, 40, 40, 100]) for _ in range(8)]
    share = [rng.choice([0.1, 0.1, 0.6])] * 4 + [rng.choice([0.1, 0.6, 0.0])] * 4
    k = [sum(rng.random() < s for _ in range(m)) for s, m in zip(share, n)]
    assert trends.steady_runs(np.array(k), np.array(n)) == plain_cut(k, n)


def month(i: int) -> dt.date:
    return dt.date(2021 + i // 12, i % 12 + 1, 1)


def made(spark, counts):
    """counts: type -> requests in each month from January 2021."""
    rows = [(t, f"{month(i)} 10:00:00") for t, c in counts.items() for i, n in enumerate(c) for _ in range(n)]
    return requests(spark, [(i, t, at, "Open", "x") for i, (t, at) in enumerate(rows)] + [(-1, "a", None, "Open", "x")])


def test_a_new_type_and_the_one_it_came_from_change(spark):
    old, new = [40] * 6 + [10] * 6, [0] * 6 + [30] * 6
    out = trends.category_change_points(made(spark, {"old": old, "new": new, None: [40] * 3 + [0] * 3 + [40] * 6})).collect()
    runs = sorted((r.request_type, r.first_month, r.last_month, r.n_requests) for r in out if r.request_type)
    # Without a type half of the requests are missing from April to June, so the old type's share is higher there.
    assert runs[:2] == [("new", month(0), month(5), 0), ("new", month(6), month(11), 180)]
    assert sum(r.n_requests for r in out if r.request_type is None) == 360
    steady = trends.category_change_points(made(spark, {"a": [10, 0, 20], "b": [20, 0, 40]})).collect()
    assert sorted(tuple(r) for r in steady) == [("a", month(0), month(2), 30, 30 / 90), ("b", month(0), month(2), 60, 60 / 90)]
    assert trends.category_change_points(requests(spark, [])).count() == 0


def test_forecasts_use_earlier_months_only_and_learn_the_seasons():
    months = [month(i) for i in range(49)]
    rng = np.random.default_rng(1)
    counts = rng.poisson([100 + 60 * math.sin(i * math.pi / 6) for i in range(48)])
    expected = trends.forecasts(counts, months)
    missed, naive = np.abs(expected[36:48] - counts[36:]).sum(), np.abs(np.diff(counts)[35:]).sum()
    assert missed < 0.8 * naive and (expected >= 0).all()
    changed = counts.copy()
    changed[40] += 500
    assert (trends.forecasts(changed, months)[:41] == expected[:41]).all()


def test_forecast_rows(spark):
    current = made(spark, {"a": [5] * 15 + [1], None: [0] * 14 + [3, 3], "first in the last month": [0] * 15 + [9]})
    rows = {(r.request_type, r.month): tuple(r)[2:] for r in trends.monthly_type_forecast(current).collect()}
    assert {m for t, m in rows if t == "a"} == {month(i) for i in range(3, 16)} and {t for t, _ in rows} == {"a", None}
    assert rows["a", month(15)][:2] == (None, 5) and rows[None, month(14)][:2] == (3, 0)
    # Five a month, whatever its length, comes close to five a month.
    assert all(4.4 < f < 5.6 for (t, _), (_, _, f) in rows.items() if t == "a")
    one = trends.monthly_type_forecast(made(spark, {"a": [5, 1]})).collect()
    assert [tuple(r)[1:4] for r in one] == [(month(1), None, 5)]
    assert trends.monthly_type_forecast(made(spark, {"a": [5]})).count() == 0
