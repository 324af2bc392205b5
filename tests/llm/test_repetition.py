"""Runs of repeated words against a plain search over all places and periods."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caseflow.llm import repetition


def plain_runs(words, least_words=24, least_periods=3):
    found = {}
    for p in range(1, len(words) // least_periods + 1):
        start = 0
        while start + p < len(words):
            end = start + p
            while end < len(words) and words[end] == words[end - p]:
                end += 1
            if end - start >= max(least_words, least_periods * p):
                found.setdefault((start, end - start), p)
            start = end - p + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def shared_words(words, x, y):
    n = 0
    while max(x, y) + n < len(words) and words[x + n] == words[y + n]:
        n += 1
    return n


@settings(max_examples=150, deadline=None)
@given(st.data())
def test_runs_equal_plain_search(data):
    blocks = data.draw(st.lists(st.tuples(st.lists(st.integers(1, 3), min_size=1, max_size=30), st.integers(1, 12)), max_size=6))
    words = [w for unit, times in blocks for w in unit * times]
    least = data.draw(st.sampled_from([2, 6, 24]))
    got = repetition.find_runs(np.array(words, np.int32), least_words=least)
    assert [tuple(r) for r in got.tolist()] == plain_runs(words, least)


@pytest.mark.parametrize("letters", [1, 2, 50])
def test_extensions_equal_plain_comparison(letters):
    rng = np.random.default_rng(letters)
    words = np.tile(rng.integers(1, letters + 1, 170), 4)[:600].astype(np.int32)
    x, y = rng.integers(0, 600, (2, 3000))
    x, y = x[x != y], y[x != y]
    got = repetition.Extensions(words).shared(x, y)
    assert got.tolist() == [shared_words(words, a, b) for a, b in zip(x, y)]


def test_long_text_in_blocks():
    rng = np.random.default_rng(0)
    words = rng.integers(1, 10**6, 300_000)
    words[1000:251_000] = np.tile(words[1000:51_000], 5)
    assert repetition.find_runs(words.astype(np.int32)).tolist() == [[1000, 250_000, 50_000]]


def test_collapsed_texts_and_digest(spark):
    turn = "you may\tnot pass\n"
    texts = [None, "", " \n", "one two", f"He said {turn * 10}then left", "ha " * 24, "ha " * 23, f"He said {turn * 10}then left"]
    docs = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    out = {r.doc_id: r for r in repetition.collapse_repetitions(docs).collect()}
    assert len(out) == len(texts)
    assert out[4].text == "He said you may not pass then left" and [tuple(r) for r in out[4].runs] == [(2, 40, 4)]
    assert (out[5].text, out[6].text, out[None].text) == ("ha", " ".join(["ha"] * 23), "")
    digest = {r.doc_id: r for r in repetition.repetition_digest(docs).collect()}
    assert digest[4][1:6] == (1, 2, 40, 4, 10_000) and digest[7][1:] == digest[4][1:]
    assert digest[4].runs_sha256 == hashlib.sha256(b"2,40,4\n").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert digest[None][1:] == (0, None, None, None, None, empty, empty)
    assert repetition.repetition_digest(docs.limit(0)).count() == 0


def test_strongest_run_is_exact(spark):
    # 10/3 twice, then a little less.
    runs = [(5, 100, 30), (9, 50, 15), (20, 33, 10)]
    df = spark.createDataFrame([(runs,)], "runs array<struct<start: long, length: long, period: long>>")
    assert tuple(df.select(repetition.strongest_run(df.runs)).first()[0]) == runs[0]
