"""Scoring with saved models: nothing is trained or scored twice, and a stopped run ends like an unbroken one."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from caseflow import jobs
from caseflow.model.classifier import ModelStore, train_classifier
from caseflow.plans import backfill, classification
from caseflow.plans.scoring import ScoringRun
from caseflow.schemas import SCORED_EXPORT
from caseflow.sources.blocks import BlockStore
from caseflow.sources.delimited import read_delimited

ENCODED = "servreqid string, text string, origid string, id string, label int"
PREVIEW = StructType([StructField("row_idx", IntegerType()), *SCORED_EXPORT.fields])


@pytest.fixture(scope="module")
def model(spark):
    # Made-up requests of two types.
    rows = [("dead raccoon on the road", 0)] * 10 + [("a tent on the sidewalk", 1)] * 10
    codes = spark.createDataFrame([(0, "Dead Animal"), (1, "HSG-Unauthorized Encampment")], "code int, category string")
    return train_classifier(spark.createDataFrame(rows, "text string, label int"), codes)


def history(spark, n=53):
    rows = [(str(i // 2), "old tent" if i % 3 else "raccoon, two of them", "a", "a", 0) for i in range(n)]
    return spark.createDataFrame(rows, ENCODED)


def block_files(run):
    return {b: sorted(os.listdir(f.replace("file:", ""))) for b, f in run.store.block_folders()}


def rows_of(run):
    return sorted(tuple(r) for r in run.stored_rows().collect())


def test_stopped_run_continues_at_its_first_unfinished_block(spark, model):
    whole, stopped = (ScoringRun(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp")) for _ in range(2))
    assert whole.score(model, lambda: history(spark), size=10) == [0, 1, 2, 3, 4, 5]
    assert stopped.score(model, lambda: history(spark), size=10, max_blocks=2) == [0, 1]
    done = block_files(stopped)
    # Block 2 was cut short: a file on storage, but no log row.
    stopped.stored_rows().limit(3).drop("block_id").write.option("header", "true").csv(stopped.store.block_path(2))

    def not_again():
        raise AssertionError("the rows are numbered once")

    assert stopped.score(model, not_again, block_ids=[4, 99], size=10) == [4]
    assert stopped.score(model, not_again, size=10) == [2, 3, 5]
    assert stopped.score(model, not_again, size=10) == []
    assert rows_of(stopped) == rows_of(whole) and len(rows_of(whole)) == 53
    assert {b: f for b, f in block_files(stopped).items() if b in done} == done
    log = sorted((r.block_id, r.start_row, r.end_row, r.n_rows) for r in stopped.store.read_log().collect())
    assert log == [(b, 10 * b, min(10 * b + 10, 53), min(10, 53 - 10 * b)) for b in range(6)]
    assert {(r.text, r.newid) for r in whole.stored_rows().collect()} == {
        ("old tent", "HSG-Unauthorized Encampment"), ("raccoon, two of them", "Dead Animal")}


def test_long_runs_take_no_more_jobs(spark, model, monkeypatch):
    written, write = [], BlockStore.write

    def noted(store, scored, block_ids=None, *more):
        written.append(len(block_ids))
        return write(store, scored, block_ids, *more)

    monkeypatch.setattr(BlockStore, "write", noted)
    run = ScoringRun(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert run.score(model, lambda: history(spark, 150), size=1) == list(range(150))
    assert sum(written) == 150 and len(written) == 10
    assert run.stored_rows().count() == run.store.read_log().count() == 150


def test_preview_opens_only_the_blocks_it_shows(spark, model):
    run = ScoringRun(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    run.score(model, lambda: history(spark), size=10)
    rows = run.stored_rows()
    blocks = lambda n: sorted({r.block_id for r in run.first_blocks(rows, n).collect()})
    assert [blocks(n) for n in (1, 10, 11, 21, 99)] == [[0], [0], [0, 1], [0, 1, 2, 3], [0, 1, 2, 3, 4, 5]]
    # Block 0 keeps its header only.
    emptied = rows.limit(0).drop("block_id").withColumn("ready_ns", F.lit(0))
    emptied.write.mode("overwrite").option("header", "true").csv(run.store.block_path(0))
    rows = run.stored_rows()
    assert blocks(10) == [1]
    run.consolidate()
    want = backfill.consolidated_preview(rows).drop("row_idx").collect()
    shown = read_delimited(spark, run.preview_path, PREVIEW, sep="|")
    assert shown.drop("row_idx").collect() == want and len(want) == 10


def test_run_without_rows(spark, model):
    run = ScoringRun(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert run.score(model, lambda: history(spark, 0)) == []
    assert run.stored_rows().count() == 0


def test_newest_whole_model_counts(spark, model):
    store = ModelStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/models")
    assert store.newest() is None
    first, second = store.save(model), store.save(model)
    # A save that was cut short before its dictionary.
    model.pipeline.write().save(f"{store.path}/{'9' * 20}-cut")
    assert first < second == store.newest()
    assert store.newest_or(lambda: None)[0] == second


def test_history_is_scored_with_the_saved_model(spark, data_root, monkeypatch):
    folder = os.path.join(data_root, "sf0.001")
    jobs.train_type_classifier(spark, folder)
    monkeypatch.setattr(jobs, "_trained", lambda data: pytest.fail("a saved model is there"))
    assert jobs.score_history_with_saved_model(spark, folder, max_blocks=0).count() == 0
    out = jobs.score_history_with_saved_model(spark, folder)
    unlabelled = jobs.TrainingData(jobs.Tables(spark, folder)).unlabelled
    cols = unlabelled.columns
    assert sorted(tuple(r) for r in out.select(*cols).collect()) == sorted(tuple(r) for r in unlabelled.collect())
    assert out.where(F.col("newid").isNull() | (F.col("block_id") != 0)).count() == 0
    assert out.groupBy("text").agg(F.count_distinct("newlabel").alias("n")).where("n > 1").count() == 0


def test_backfill_goes_on_in_its_folder(spark, data_root, monkeypatch):
    folder, root = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = sorted(tuple(r) for r in jobs.backfill_request_types(spark, folder, root).collect())
    monkeypatch.setattr(jobs, "_trained", lambda data: pytest.fail("the run has a model"))
    assert sorted(tuple(r) for r in jobs.backfill_request_types(spark, folder, root).collect()) == first
    assert [r.block_id for r in jobs.scoring.ScoringRun(spark, root).store.read_log().collect()] == [0]


def test_epochs_keep_the_lowest_loss_and_examples_keep_their_order(spark, model):
    # Made-up texts: the words tell the type, but for one wrong label.
    rows = [("raccoon", 0), ("tent", 1), ("raccoon in a tree", 0), ("tent and camp", 1)] * 5 + [("tent", 0)]
    train = spark.createDataFrame(rows, "text string, label int")
    table, chosen = classification.epoch_selection(train, train, model.dictionary, epochs=3, iterations_per_epoch=1)
    epochs = table.orderBy("epoch").collect()
    assert [r.epoch for r in epochs] == [1, 2, 3] and [r.chosen for r in epochs].count(True) == 1
    best = next(r for r in epochs if r.chosen)
    assert best.eval_loss == min(r.eval_loss for r in epochs) and best.eval_accuracy == 20 / 21
    texts = ["a tent", "a raccoon", "a tent"]
    got = classification.classify_texts(spark, chosen, texts).collect()
    assert [(r.text, r.predicted_label) for r in got] == [("a tent", 1), ("a raccoon", 0), ("a tent", 1)]
