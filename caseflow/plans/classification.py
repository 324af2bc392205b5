"""Training, selection, evaluation and use of the request-type classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.config import SPLIT_SEED, TARGET_CATEGORY, checkpoint_root
from caseflow.model.classifier import TextClassifier, TextModelParams, evaluate, train_classifier, train_classifiers

# Sentences for a quick look at a trained model, one per well-known category.
EXAMPLE_TEXTS = [
    "There is a dead raccoon on the curb",
    "Someone left graffiti on the wall",
    "Tents set up on the sidewalk by my shop",
    "The streetlight is out on my block",
    "This car has not moved in weeks",
]


def predict_holdout(model: TextClassifier, test: DataFrame) -> DataFrame:
    """``servreqid, label, predicted_label, predicted_id`` for every held-out row."""
    return model.score(test.select("servreqid", "text", "label")).select(
        "servreqid", "label", "predicted_label", "predicted_id"
    )


def holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """One row: held-out rows, correct predictions and their share."""
    return predictions.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("predicted_label") == F.col("label")).alias("n_correct"),
    ).withColumn("accuracy", F.try_divide(F.col("n_correct"), F.col("n_rows")))


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """Held-out rows per (true code, predicted code)."""
    return predictions.groupBy("label", "predicted_label").agg(F.count(F.lit(1)).alias("n_rows"))


def epoch_selection(
    train: DataFrame,
    test: DataFrame,
    dictionary: DataFrame,
    epochs: int = 4,
    iterations_per_epoch: int = 5,
    params: TextModelParams = TextModelParams(),
) -> tuple[DataFrame, TextClassifier]:
    """Fit after 1..``epochs`` passes of ``iterations_per_epoch`` optimizer steps and keep the lowest loss.

    Each epoch's model is evaluated on the held-out rows (mean cross-entropy
    and accuracy).  Returns the per-epoch table and the chosen model; ties
    in loss go to the earliest epoch.
    """
    spark = train.sparkSession
    rows = []
    models = []
    steps = [epoch * iterations_per_epoch for epoch in range(1, epochs + 1)]
    for epoch, model in enumerate(train_classifiers(train, dictionary, steps, params), start=1):
        metrics = evaluate(model.score(test.select("text", "label"))).first()
        rows.append((epoch, float(metrics["eval_loss"]), float(metrics["accuracy"])))
        models.append(model)
    best = min(range(len(rows)), key=lambda i: (rows[i][1], i))
    table = spark.createDataFrame(
        [(e, loss, acc, i == best) for i, (e, loss, acc) in enumerate(rows)],
        "epoch int, eval_loss double, eval_accuracy double, chosen boolean",
    )
    return table, models[best]


def classify_texts(spark: SparkSession, model: TextClassifier, texts: list[str] | None = None) -> DataFrame:
    """Predicted code and name for each literal text, in the order given."""
    texts = EXAMPLE_TEXTS if texts is None else texts
    given = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "_pos int, text string")
    scored = model.score(given)
    return scored.orderBy("_pos").select("text", "predicted_label", "predicted_id")


def suspect_request_types(rows: DataFrame, dictionary: DataFrame, folds: int = 3, seed: int = SPLIT_SEED) -> DataFrame:
    """Each encoded row with the type that its text suggests to a classifier that never saw its request.

    The requests are dealt into ``folds``, and each fold is judged by a model trained on the others.
    ``own_probability`` is what that model gives to the type that the request is filed under.
    """
    checkpoint_root(rows.sparkSession)
    dealt = rows.select("servreqid", "text", "id", "label", F.pmod(F.xxhash64(F.lit(seed), "servreqid"), F.lit(folds)).alias("_fold"))
    dealt = dealt.checkpoint()
    judged = None
    for fold in range(folds):
        others, own = dealt.where(F.col("_fold") != fold), dealt.where(F.col("_fold") == fold).drop("_fold")
        # Too few requests to leave any out: nothing can be said about these.
        if others.isEmpty():
            unknown = F.lit(None)
            scored = own.select("servreqid", "text", "id", unknown.cast("string").alias("suggested_id"), unknown.cast("double").alias("own_probability"))
        else:
            # Rounded, as sums may come in another order in the next run.
            probability = F.round(F.get("probabilities", F.col("label")), 6)
            scored = train_classifier(others, dictionary).score(own).select(
                "servreqid", "text", "id", F.col("predicted_id").alias("suggested_id"), probability.alias("own_probability")
            )
        judged = scored if judged is None else judged.unionByName(scored)
    return judged


def learned_estimate(scored: DataFrame, target: str = TARGET_CATEGORY) -> DataFrame:
    """One row: scored rows, rows predicted as the target, those whose type differs, and the share."""
    is_target = F.col("newid") == F.lit(target)
    return scored.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(is_target).alias("n_target"),
        F.count_if(is_target & ~F.col("id").eqNullSafe(F.lit(target))).alias("n_reclassified"),
    ).withColumn("share", F.try_divide(F.col("n_target"), F.col("n_rows")))
