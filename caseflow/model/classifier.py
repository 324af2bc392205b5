"""A request-type classifier: words -> hashed term frequencies -> IDF -> multinomial logistic regression.

Training aggregates gradients across executors (MLlib), and scoring is a
plain ``transform`` that stays inside the JVM, so neither step gathers rows
on the driver.  The label column carries nominal metadata with the full
dictionary width, so classes absent from the training rows still exist in
the output space and predicted codes are the dictionary's own codes.

A saved classifier is a folder with the fitted pipeline (``pipeline/``, which
includes the text settings) and its code dictionary (``dictionary/``).
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import IDF, CountVectorizerModel, HashingTF, RegexTokenizer, VarianceThresholdSelector
from pyspark.ml.functions import vector_to_array
from pyspark.ml.common import _py2java
from pyspark.ml.linalg import DenseMatrix
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.config import checkpoint_root
from caseflow.operators.labels import bounded_broadcast
from caseflow.plans.training_data import WORD_PATTERN
from caseflow.sources import files


# Each part of the training rows costs every optimizer step a gradient of the model's full size.
# Larger inputs get larger parts; there are more only if the cluster has more cores.
TRAINING_PARTS = 64


@dataclass(frozen=True)
class TextModelParams:
    """Settings of the classifier; the defaults are the ones the jobs use."""

    num_features: int = 1 << 16
    max_iter: int = 20
    reg_param: float = 0.01
    elastic_net: float = 0.0
    min_doc_freq: int = 1


def with_label_metadata(df: DataFrame, num_classes: int, label: str = "label") -> DataFrame:
    """Cast ``label`` to double with nominal metadata of ``num_classes`` values."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": int(num_classes), "name": label}}
    return df.withColumn(label, F.col(label).cast("double").alias(label, metadata=meta))


def build_pipeline(params: TextModelParams, text_col: str = "text", label_col: str = "label") -> Pipeline:
    """Unfitted pipeline: tokenize, hash, weight, classify.  Every word of a text counts."""
    tokenizer = RegexTokenizer(
        inputCol=text_col, outputCol="_words", pattern=WORD_PATTERN, gaps=False, toLowercase=True
    )
    tf = HashingTF(inputCol="_words", outputCol="_tf", numFeatures=params.num_features)
    idf = IDF(inputCol="_tf", outputCol="features", minDocFreq=params.min_doc_freq)
    lr = LogisticRegression(
        featuresCol="features",
        labelCol=label_col,
        family="multinomial",
        maxIter=params.max_iter,
        regParam=params.reg_param,
        elasticNetParam=params.elastic_net,
        standardization=False,
    )
    return Pipeline(stages=[tokenizer, tf, idf, lr])


@dataclass
class TextClassifier:
    """A fitted pipeline together with the code dictionary it predicts into."""

    pipeline: PipelineModel
    dictionary: DataFrame  # code int, category string

    def score(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``predicted_label`` (dictionary code), ``predicted_id`` (its name) and ``probabilities``."""
        renamed = df.withColumnRenamed(text_col, "text") if text_col != "text" else df
        out = self.pipeline.transform(renamed)
        out = out.withColumn("predicted_label", F.col("prediction").cast("int")).withColumn(
            "probabilities", vector_to_array(F.col("probability"))
        )
        out = out.drop("_words", "_tf", "features", "rawPrediction", "probability", "prediction")
        if text_col != "text":
            out = out.withColumnRenamed("text", text_col)
        names = bounded_broadcast(
            self.dictionary.select(F.col("code").alias("_code"), F.col("category").alias("predicted_id"))
        )
        return out.join(names, out["predicted_label"] == names["_code"], "left").drop("_code")

    def save(self, path: str) -> None:
        """Store pipeline and dictionary under a new folder ``path``."""
        self.pipeline.write().save(f"{path}/pipeline")
        self.dictionary.write.mode("errorifexists").parquet(f"{path}/dictionary")

    @staticmethod
    def load(spark: SparkSession, path: str) -> TextClassifier:
        return TextClassifier(
            PipelineModel.load(f"{path}/pipeline"), spark.read.parquet(f"{path}/dictionary")
        )


class ModelStore:
    """Classifiers saved under the folder ``path``, each in a new folder of its own.

    A save that was cut short lacks the dictionary, which is written last, and doesn't count.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def newest(self) -> str | None:
        """Name of the model saved last, or None."""
        names = sorted(files.folders(self.spark, self.path), reverse=True)
        return next((n for n in names if files.exists(self.spark, f"{self.path}/{n}/dictionary/_SUCCESS")), None)

    def save(self, model: TextClassifier) -> str:
        """Store ``model``; returns its name.  Names sort by time."""
        name = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        model.save(f"{self.path}/{name}")
        return name

    def load(self, name: str) -> TextClassifier:
        return TextClassifier.load(self.spark, f"{self.path}/{name}")

    def newest_or(self, train: Callable[[], TextClassifier]) -> tuple[str, TextClassifier]:
        """Name and model saved last; ``train`` is called, and its model stored, only if there is none."""
        name = self.newest() or self.save(train())
        return name, self.load(name)


def dictionary_width(dictionary: DataFrame) -> int:
    """Number of classes: one more than the largest code (a one-row aggregate)."""
    return int(dictionary.agg(F.max("code")).first()[0]) + 1


def train_classifier(
    train: DataFrame,
    dictionary: DataFrame,
    params: TextModelParams = TextModelParams(),
    text_col: str = "text",
    label_col: str = "label",
) -> TextClassifier:
    """Fit the pipeline on ``train`` (text and integer code) for every code of ``dictionary``."""
    return next(train_classifiers(train, dictionary, [params.max_iter], params, text_col, label_col))


def with_all_features(model: LogisticRegressionModel, features: Sequence[int], width: int) -> LogisticRegressionModel:
    """``model``, fitted on some of ``width`` features, as a model of all of them; the others have no weight.

    Its coefficients are in a dense matrix.  In a sparse one, scoring a text would walk through
    the coefficients of all words, instead of looking up those of its own.
    """
    fitted = model._java_obj
    jvm = SparkSession.active().sparkContext._jvm
    weights = np.zeros((model.coefficientMatrix.numRows, width))
    weights[:, features] = model.coefficientMatrix.toArray()
    matrix = _py2java(SparkSession.active().sparkContext, DenseMatrix(*weights.shape, weights.ravel(order="F")))
    full = jvm.org.apache.spark.ml.classification.LogisticRegressionModel(
        fitted.uid(), matrix, fitted.interceptVector(), fitted.numClasses(), True
    )
    whole = LogisticRegressionModel._from_java(fitted.copyValues(full, jvm.org.apache.spark.ml.param.ParamMap()))
    return whole.setFeaturesCol("features")


def only_features(counted: DataFrame, features: Sequence[int], label_col: str) -> DataFrame:
    """``counted`` (_tf and the label) with the counts of ``features`` alone, in their order.

    Each text's own words are looked up, however many features there are.
    """
    found = F.arrays_zip(F.unwrap_udt("_tf")["indices"].alias("i"), F.unwrap_udt("_tf")["values"].alias("n"))
    names = F.flatten(F.transform(found, lambda f: F.array_repeat(f["i"].cast("string"), f["n"].cast("int"))))
    lookup = CountVectorizerModel.from_vocabulary([str(f) for f in features], "_names", "_tf")
    return lookup.transform(counted.select(names.alias("_names"), label_col)).select("_tf", label_col)


def train_classifiers(
    train: DataFrame,
    dictionary: DataFrame,
    iterations: Sequence[int],
    params: TextModelParams = TextModelParams(),
    text_col: str = "text",
    label_col: str = "label",
) -> Iterator[TextClassifier]:
    """One classifier per number of optimizer ``iterations``; all share features computed once."""
    width = dictionary_width(dictionary)
    data = with_label_metadata(train.select(F.col(text_col).alias("text"), F.col(label_col)), width, label_col)
    tokenizer, tf, idf, regression = build_pipeline(params, "text", label_col).getStages()
    checkpoint_root(train.sparkSession)
    # Texts are cut into words once, for the weights and for every model.
    counted = tf.transform(tokenizer.transform(data)).select("_tf", label_col).checkpoint(eager=True)
    weights = idf.fit(counted)
    # A feature that is the same in every text gets no weight.  Left out, it doesn't make every step's gradient longer.
    varying = VarianceThresholdSelector(featuresCol="features", outputCol="_varying").fit(weights.transform(counted))
    used = varying.selectedFeatures
    if used:
        counted = only_features(counted, used, label_col).checkpoint(eager=True)
    parts = max(TRAINING_PARTS, train.sparkSession.sparkContext.defaultParallelism)
    vectors = (idf.fit(counted) if used else weights).transform(counted).select("features", label_col).coalesce(parts)
    for steps in iterations:
        fitted = regression.copy({regression.maxIter: steps}).fit(vectors)
        fitted = with_all_features(fitted, used or range(params.num_features), params.num_features)
        yield TextClassifier(PipelineModel([tokenizer, tf, weights, fitted]), dictionary.select("code", "category"))


def evaluate(scored: DataFrame, label_col: str = "label") -> DataFrame:
    """One row: rows, correct predictions, accuracy and mean cross-entropy of ``scored``."""
    p_true = F.element_at(F.col("probabilities"), F.col(label_col).cast("int") + 1)
    loss = -F.log(F.greatest(p_true, F.lit(1e-15)))
    return scored.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("predicted_label") == F.col(label_col)).alias("n_correct"),
        F.avg(loss).alias("eval_loss"),
    ).withColumn("accuracy", F.try_divide(F.col("n_correct"), F.col("n_rows")))
