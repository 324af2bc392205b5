"""Vector codes against plain integer arithmetic over all entries."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from caseflow.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(rows, parts=16, entries=64, rounds=2):
    """rows: (vec_id, vector, label) with usable vectors, in any order."""
    cut = {}
    for i, v, _ in rows:
        whole = [math.floor(256 * x) for x in v]
        width = len(whole) // parts
        cut[i] = [tuple(whole[p * width : (p + 1) * width]) for p in range(parts)]
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        chosen = {i: [nearest(p, part)[1] for p, part in enumerate(c)] for i, c in cut.items()}
        for p in range(parts):
            moved = []
            for k, entry in enumerate(books[p]):
                own = [cut[i][p] for i in cut if chosen[i][p] == k]
                moved.append(tuple(sum(x) // len(own) for x in zip(*own)) if own else entry)
            books[p] = moved
    found = {i: [nearest(p, part) for p, part in enumerate(c)] for i, c in cut.items()}
    errors = {i: sum(d for d, _ in f) for i, f in found.items()}
    by_label = Counter()
    for i, _, label in rows:
        by_label[label] += errors[i]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return {(i, "".join(f"{k:02x}" for _, k in found[i]), errors[i], by_label[label], digest) for i, _, label in rows}


@pytest.mark.parametrize("width", [1, 3, 4])
def test_codes_equal_plain_arithmetic(spark, width):
    rng = np.random.default_rng(width)
    vectors = (rng.normal(size=(300, 16 * width)) * 0.05).astype(np.float32)
    vectors[100:200] = vectors[7]
    rows = [(i * 3, v.tolist(), None if i % 5 == 0 else i % 3) for i, v in enumerate(vectors)]
    odd = [(1, None, 1), (2, [], 1), (4, [None] * 16 * width, 1), (5, [math.nan] * 16 * width, 1), (7, [math.inf] * 16 * width, 1), (8, [0.5], 2)]
    docs = spark.createDataFrame([(*r, "x") for r in [*rows, *odd]], SCHEMA).repartition(5)
    got = vector_codes.compress_vectors(docs)
    assert {tuple(r) for r in got.collect()} == plain_codes(rows)


def test_few_repeated_and_no_vectors(spark):
    rows = [(1, [0.5] * 16, 1, "x"), (1, [0.5] * 16, 1, "x"), (None, [0.25] * 16, None, "x"), (3, [0.25] * 32, 1, "x")]
    few = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r.vec_id or 0, r.code, r.error) for r in few.collect()) == [(0, "02" * 16, 0), (1, "00" * 16, 0), (1, "00" * 16, 0)]
    assert vector_codes.compress_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_transform_keeps_scaled_distances_and_orders_by_sign_changes():
    rng = np.random.default_rng(0)
    a, b = rng.integers(-1000, 1000, (2, 50, 11))
    assert (((vector_codes.walsh(a) - vector_codes.walsh(b)) ** 2).sum(1) == 16 * ((a - b) ** 2).sum(1)).all()
    rows = vector_codes.walsh(np.eye(8, dtype=np.int64)).T
    assert [(r[1:] != r[:-1]).sum() for r in rows] == list(range(8))


def test_too_large_components_are_refused(spark):
    with pytest.raises(Exception, match="too large"):
        vector_codes.compress_vectors(spark.createDataFrame([(1, [1e30] * 16, 1, "x")], SCHEMA))
