"""The corpus pipeline keeps clean documents and the columns of its input."""

from __future__ import annotations

import os
from collections import Counter

import corpus_pipeline
from conftest import words


def test_stages_on_odd_rows(spark, docs, tmp_path):
    docs.where("doc_id = 4").selectExpr("'x' AS item_id", "text").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs.selectExpr("doc_id", "1 AS quality", "0 AS toxic").write.parquet(str(tmp_path / "labels.parquet"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
    ids = {r.doc_id for r in kept.collect()}
    assert {0, 1, 2, 3, 5, 6, 7} <= ids and not ids & {4, 12, 16, 17, 18, 19, 21}
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} <= ids


def test_rows_with_null_and_repeated_ids(spark, tmp_path):
    # Made-up documents: ids are null or repeat, and one row of each kind is bad.
    made = [(None, words(500 + i, 60), "s") for i in range(6)] + [(7, words(600 + i, 60), "s") for i in range(5)]
    made += [(None, "too short", "s"), (7, "short", "s"), (None, words(700, 60), "s"), (7, words(701, 60), "s")]
    docs = spark.createDataFrame(made, "doc_id long, text string, source string")
    items = [("x", made[-2][1]), ("y", made[-1][1])]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    stages = dict(corpus_pipeline.STAGES)
    kept = stages["quality"](spark, docs, str(tmp_path))
    assert sorted(r.text for r in kept.collect()) == sorted(t for _, t, _ in made if "short" not in t)
    for name in ("line_dedup", "near_duplicates"):
        assert sorted(r.text for r in stages[name](spark, kept, str(tmp_path)).collect()) == sorted(r.text for r in kept.collect()), name
    kept = stages["decontamination"](spark, kept, str(tmp_path))
    assert sorted(r.text for r in kept.collect()) == sorted(t for _, t, _ in made[:11])
    # One source is taken one and a half times: every row once or twice.
    copies = Counter(r.text for r in stages["mix"](spark, kept, str(tmp_path)).collect())
    assert set(copies) == {t for _, t, _ in made[:11]} and set(copies.values()) == {1, 2}
    assert 16 <= sum(copies.values()) <= 17


def test_copies_go_whatever_their_ids(spark, tmp_path):
    # Made-up documents: a passage that others have, under ids that are null or repeat, and one row five times.
    own, passage = [words(800 + i, 90) for i in range(4)], words(810, 120)
    made = [(1, passage), (7, own[0] + "\n" + passage), (7, own[1]), (None, own[2] + "\n" + passage), (None, own[3])] + [(8, words(820, 60))] * 5
    docs = spark.createDataFrame(made, "doc_id long, text string")
    stages = dict(corpus_pipeline.STAGES)
    lines = Counter(line for r in stages["line_dedup"](spark, docs, str(tmp_path)).collect() for line in r.text.split("\n"))
    assert all(lines[line] == 1 for text in own for line in text.split("\n"))
    assert all(lines[line] == 1 for line in passage.split("\n"))
    kept = stages["near_duplicates"](spark, docs.union(docs.where("doc_id is null")), str(tmp_path))
    assert sorted(r.text for r in kept.collect()) == sorted({t for _, t in made})


def test_whole_pipeline(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    assert corpus_pipeline.run(spark, folder).count() > 100
