"""Wrongly filed requests are told by their text; a request never judges itself."""

from __future__ import annotations

import random

from caseflow.plans.classification import suspect_request_types


def test_planted_wrong_types_are_found(spark):
    # Made-up requests whose words tell the type; every tenth is filed under a wrong one.
    rng = random.Random(0)
    words = {0: "raccoon dead animal road".split(), 1: "tent camp sidewalk people".split(), 2: "pothole deep street tire".split()}
    true = {i: rng.randrange(3) for i in range(240)}
    filed = {i: (t + 1) % 3 if i % 10 == 0 else t for i, t in true.items()}
    rows = [(str(i), " ".join(rng.choices(words[true[i]], k=5)), f"type {filed[i]}", filed[i]) for i in true for _ in range(1 + i % 2)]
    codes = spark.createDataFrame([(c, f"type {c}") for c in range(3)], "code int, category string")
    df = spark.createDataFrame(rows, "servreqid string, text string, id string, label int")
    out = suspect_request_types(df, codes).collect()
    assert sorted((r.servreqid, r.text, r.id) for r in out) == sorted(r[:3] for r in rows)
    assert sum(r.suggested_id == f"type {true[int(r.servreqid)]}" for r in out) > 0.97 * len(out)
    assert all(r.own_probability <= 0.5 for r in out if r.suggested_id != r.id)
    # One request, twice under a type that no other has: nothing but its own rows could teach it.
    lone = spark.createDataFrame([("1", "llama", "type 2", 2)] * 2 + [("2", "tent", "type 1", 1), ("3", "camp", "type 1", 1), ("4", "x", "type 1", 1), ("5", "y", "type 1", 1)], df.schema)
    assert {r.suggested_id for r in suspect_request_types(lone, codes).where("servreqid = '1'").collect()} <= {"type 1", None}
    assert suspect_request_types(df.limit(0), codes).count() == 0
