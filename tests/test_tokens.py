"""Word tokens, truncation and per-batch padding on hand-made and table rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from caseflow import jobs
from caseflow.plans.training_data import padded_batches, word_tokens


def _rows(spark, texts):
    return spark.createDataFrame(
        [(str(i), t, "train") for i, t in enumerate(texts)], "servreqid string, text string, split string"
    )


def test_words_are_letter_and_digit_runs(spark):
    texts = ["Hello, WORLD! 42nd St.", "", "!!! ---", "İstanbul café ÉCOLE", "a_b-c3"]
    got = {r.servreqid: (r.tokens, r.n_words, r.truncated) for r in word_tokens(_rows(spark, texts)).collect()}
    assert got["0"] == (["hello", "world", "42nd", "st"], 4, False)
    assert got["1"] == ([], 0, False)
    assert got["2"] == ([], 0, False)
    assert got["3"][0] == ["İstanbul".lower(), "café", "école"]
    assert got["4"][0] == ["a", "b", "c3"]


def test_truncation_keeps_510_words(spark):
    text = " ".join(f"w{i}" for i in range(600))
    row = word_tokens(_rows(spark, [text])).first()
    assert row.n_words == 600 and row.truncated and len(row.tokens) == 510 and row.tokens[-1] == "w509"


def test_padding_to_longest_in_batch(spark):
    rows = spark.createDataFrame(
        [("1", "\u0005"), ("2", "\u0006\u0007\u0008"), ("17", "x")], "servreqid string, text string"
    )
    got = {r.servreqid: r for r in padded_batches(rows, batch_size=2).collect()}
    assert got["1"].batch_id == 0 and got["2"].batch_id == 0 and got["17"].batch_id == 1
    assert got["1"].input_ids == [5, 0, 0] and got["1"].attention_mask == [1, 0, 0]
    assert got["2"].input_ids == [6, 7, 8] and got["2"].attention_mask == [1, 1, 1]
    assert got["17"].input_ids == [120] and got["17"].attention_mask == [1]


def test_padded_batches_on_table(spark, data_root):
    out = jobs.padded_batches(spark, os.path.join(data_root, "sf0.001"))
    per_batch = out.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.size("input_ids")).alias("lo"),
        F.max(F.size("input_ids")).alias("hi"),
        F.max(F.size("attention_mask")).alias("mask"),
    ).collect()
    assert all(r.lo == r.hi == r.mask and r.hi <= 64 for r in per_batch)
    assert all(r.n == 16 for r in sorted(per_batch, key=lambda r: r.batch_id)[:-1])
