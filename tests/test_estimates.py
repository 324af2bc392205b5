"""Corrected shares and intervals against plain computations on made-up scores."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from caseflow import schemas
from caseflow.plans.estimates import most_likely_shares, prior_corrected_category_share, reclassification_interval

from rows import ts

TARGET = "HSG-Unauthorized Encampment"


def plain_shares(r, steps=50_000):
    """Expectation maximisation, one small step at a time."""
    s = np.full(r.shape[1], 1 / r.shape[1])
    for _ in range(steps):
        s = s * (r / (r @ s)[:, None]).mean(0)
    return s


@pytest.mark.parametrize("seed", [1, 2])
def test_shares_equal_expectation_maximisation(spark, seed):
    rng = np.random.default_rng(seed)
    r = np.exp(rng.normal(size=(400, 5)) * 2)
    # The last category is never likely, and one row knows three categories only.
    r[:, 4] *= 0.01
    r[7, 3:] = 0
    got = most_likely_shares(spark.createDataFrame([(x.tolist(),) for x in r], "r array<double>"), 5)
    assert got == pytest.approx(plain_shares(r), abs=2e-5) and got.sum() == pytest.approx(1)


def test_correction_recovers_the_true_mix(spark):
    rng = random.Random(3)
    names = ["a", "b", "c"]
    codes = spark.createDataFrame([("v2", i, n) for i, n in enumerate(names)] + [("v1", 0, "b"), ("v1", 1, "old a")], schemas.CATEGORY_CODES)
    merges = spark.createDataFrame([("old a", "a")], schemas.TYPE_MERGES)
    labelled = spark.createDataFrame([(n,) for n in "a" * 598 + "b" * 298 + "c" * 98 + "?"], "id string")
    # History has few a and many c; each text says its type only vaguely.
    true, trained = {"a": 0.2, "b": 0.3, "c": 0.5}, {"a": 0.6, "b": 0.3, "c": 0.1}
    made = []
    for i in range(3000):
        kind = rng.choices(names, [true[n] for n in names])[0]
        sign = rng.choices(names, [0.7 if n == kind else 0.15 for n in names])[0]
        logits = [math.log(trained[n] * (0.7 if n == sign else 0.15)) for n in names]
        made.append((i, "v2", 0, ts("2022-01-02"), logits))
    odd = [(0, "v2", 0, ts("2022-01-01"), [0.0, 9.0, 0.0]), made[1], (5000, "v2", 0, ts("2022-01-01"), None), (5001, "v2", 0, ts("2022-01-01"), [])]
    columns = [f.name for f in schemas.MODEL_SCORES.fields]
    assert columns == ["request_id", "model_version", "block_id", "scored_at", "logits"]
    out = prior_corrected_category_share(labelled, spark.createDataFrame(made + odd, schemas.MODEL_SCORES), codes, merges)
    got = {r.category: r for r in out.collect()}
    for n in names:
        assert got[n].training_share == pytest.approx(trained[n], abs=0.002)
        assert abs(got[n].corrected_share - true[n]) < min(0.05, abs(got[n].predicted_share - true[n]))
    # The older version names its codes otherwise and lacks c.
    old = spark.createDataFrame([(1, "v1", 0, ts("2022-01-01"), [0.0, 3.0])], schemas.MODEL_SCORES)
    got = {r.category: r[2:] for r in prior_corrected_category_share(labelled, old, codes, merges).collect()}
    assert got == {"a": (1.0, 1.0), "b": (0.0, 0.0), "c": (0.0, 0.0)}
    assert {r[2:] for r in prior_corrected_category_share(labelled, old.limit(0), codes, merges).collect()} == {(None, None)}


def test_interval_equals_drawing_requests_one_by_one(spark):
    rng = np.random.default_rng(0)
    requests = [("x" if i % 3 else "y", 1 + i % 2, rng.random() < (0.2 if i % 3 else 0.05)) for i in range(300)]
    rows = [(str(i), kind, TARGET if hit else kind) for i, (kind, n, hit) in enumerate(requests) for _ in range(n)]
    rows += [("900", "z", "z")]
    sample = spark.createDataFrame(rows, "servreqid string, id string, final_type string")
    out = {r.id: tuple(r)[1:] for r in reclassification_interval(sample, spark.range(4500)).collect()}
    assert out == {r.id: tuple(r)[1:] for r in reclassification_interval(sample, spark.range(4500)).collect()}
    n = np.array([n for _, n, _ in requests] + [1])
    for kind in ("x", "y", None):
        k = np.array([n * hit * (kind in (None, t)) for t, n, hit in requests] + [0])
        times = rng.integers(0, 301, (4000, 301))
        low, high = np.quantile(4500 * k[times].sum(1) / n[times].sum(1), [0.025, 0.975])
        found, estimate, lower, upper = out[kind]
        assert (found, estimate) == (k.sum(), pytest.approx(k.sum() * 4500 / n.sum()))
        assert lower == pytest.approx(low, abs=0.1 * (high - low)) and upper == pytest.approx(high, abs=0.1 * (high - low))
    assert out["z"] == (0, 0, 0, 0)
    assert [tuple(r) for r in reclassification_interval(sample.limit(0), spark.range(5)).collect()] == [(None, 0, 0, 0, 0)]
