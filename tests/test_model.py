"""The classifier beats the majority class, keeps the full code space and survives save and load."""

from __future__ import annotations

import os
import tempfile

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import DenseMatrix, Vectors
from pyspark.sql import functions as F

from caseflow import jobs
from caseflow.model.classifier import TextClassifier, only_features, train_classifier
from caseflow.operators.labels import dictionary
from caseflow.plans import classification
from caseflow.sources.tables import Tables


def test_trained_model_on_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    data = jobs.TrainingData(Tables(spark, folder))
    train, test = data.split("train"), data.split("test")
    model = train_classifier(train, dictionary(data.t.category_codes))
    predictions = classification.predict_holdout(model, test)
    acc = classification.holdout_accuracy(predictions).first()
    majority = test.groupBy("label").count().agg(F.max("count")).first()[0] / test.count()
    assert acc.accuracy >= 0.6 and acc.accuracy > majority

    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/model"
    model.save(path)
    again = classification.predict_holdout(TextClassifier.load(spark, path), test)
    key = ["servreqid", "label", "predicted_label", "predicted_id"]
    assert sorted(tuple(r) for r in again.select(*key).collect()) == sorted(
        tuple(r) for r in predictions.select(*key).collect()
    )

    confusion = classification.confusion_counts(predictions).collect()
    assert sum(r.n_rows for r in confusion) == acc.n_rows
    assert sum(r.n_rows for r in confusion if r.label == r.predicted_label) == acc.n_correct


def test_codes_absent_from_training_stay_in_output_space(spark):
    # Made-up training rows that use only a few of the dictionary's codes.
    rows = [(f"dead animal raccoon {i}", 2) for i in range(20)] + [(f"tent camp sidewalk {i}", 9) for i in range(20)]
    train = spark.createDataFrame(rows, "text string, label int")
    codes = spark.createDataFrame([(c, f"class {c}") for c in range(16)], "code int, category string")
    model = train_classifier(train, codes)
    scored = model.score(spark.createDataFrame([("a tent on the sidewalk",), ("dead raccoon",)], "text string"))
    got = scored.select("predicted_label", "predicted_id", F.size("probabilities").alias("width")).collect()
    assert [r.predicted_label for r in got] == [9, 2]
    assert [r.predicted_id for r in got] == ["class 9", "class 2"]
    assert {r.width for r in got} == {16}


def test_every_word_of_a_long_text_counts(spark):
    filler = "street corner " * 400
    rows = [(filler + "raccoon", 0)] * 10 + [(filler + "tent", 1)] * 10
    codes = spark.createDataFrame([(0, "animal"), (1, "camp")], "code int, category string")
    model = train_classifier(spark.createDataFrame(rows, "text string, label int"), codes)
    scored = model.score(spark.createDataFrame([(filler + "raccoon",), (filler + "tent",)], "text string"))
    assert [r.predicted_id for r in scored.select("predicted_id").collect()] == ["animal", "camp"]


def test_scoring_looks_up_only_the_words_of_a_text(spark):
    # Few of all possible words occur, for which a fitted model would keep sparse coefficients.
    rows = [("dead raccoon", 0), ("tent camp", 1)] * 10
    codes = spark.createDataFrame([(0, "animal"), (1, "camp")], "code int, category string")
    model = train_classifier(spark.createDataFrame(rows, "text string, label int"), codes)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/model"
    model.save(path)
    for regression in (model.pipeline.stages[-1], TextClassifier.load(spark, path).pipeline.stages[-1]):
        assert isinstance(regression.coefficientMatrix, DenseMatrix)
        assert (regression.getMaxIter(), regression.getRegParam(), regression.getLabelCol()) == (20, 0.01, "label")


def test_training_steps_are_as_long_as_the_words_that_occur(spark, monkeypatch):
    fit, sizes = LogisticRegression._fit, []

    def noted(self, data):
        model = fit(self, data)
        sizes.append(model.numFeatures)
        return model

    monkeypatch.setattr(LogisticRegression, "_fit", noted)
    # Made-up texts of five words, one of which is in all of them and tells nothing.
    rows = [("the dead raccoon", 0), ("the tent camp", 1)] * 10
    codes = spark.createDataFrame([(0, "animal"), (1, "camp")], "code int, category string")
    model = train_classifier(spark.createDataFrame(rows, "text string, label int"), codes)
    assert sizes == [4]
    assert model.pipeline.stages[-1].numFeatures == 1 << 16


def test_features_are_looked_up_for_the_words_of_each_text(spark):
    rows = [(Vectors.sparse(100, {3: 2.0, 40: 1.0, 99: 1.0}), 0.0), (Vectors.sparse(100, {7: 1.0}), 1.0), (Vectors.sparse(100, {}), 2.0)]
    kept = only_features(spark.createDataFrame(rows, ["_tf", "label"]), [3, 41, 99], "label")
    assert {r.label: r["_tf"] for r in kept.collect()} == {
        0.0: Vectors.sparse(3, {0: 2.0, 2: 1.0}), 1.0: Vectors.sparse(3, {}), 2.0: Vectors.sparse(3, {})
    }
