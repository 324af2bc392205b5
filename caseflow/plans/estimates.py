"""What a scored sample says about all of history, corrected and with an interval."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.config import CURRENT_MODEL_VERSION, SPLIT_SEED, TARGET_CATEGORY, checkpoint_root
from caseflow.functions.scores import argmax_label
from caseflow.operators.labels import merge_categories
from caseflow.plans.backfill import latest_scores


def category_likelihoods(scores: DataFrame, codes: DataFrame, merges: DataFrame, categories: list[str]) -> DataFrame:
    """Per scored request ``p``, the probability of each of ``categories``, and ``predicted``, the likeliest's name.

    Codes mean what the row's own model version says; a category that it lacks has probability 0.
    """
    named = merge_categories(codes, merges, source="category", target="name").select("model_version", "code", "name").distinct()
    # The dictionary is a few rows for each version: one map from code to name.
    names = F.map_from_entries(F.collect_list(F.struct("code", "name"))).alias("names")
    versions = F.broadcast(named.groupBy("model_version").agg(names))
    scored = latest_scores(scores).where(F.size("logits") > 0).join(versions, "model_version")
    top = F.array_max("logits")
    weights = F.transform("logits", lambda x: F.exp(x.cast("double") - top))
    scored = scored.select("names", argmax_label("logits").alias("code"), weights.alias("w"))
    total = F.aggregate("w", F.lit(0.0), lambda a, x: a + x)
    places = F.transform("w", lambda x, i: F.struct(F.col("names")[i].alias("name"), x.alias("w")))
    of = lambda c: F.aggregate("places", F.lit(0.0), lambda a, x: a + F.when(x["name"] == c, x["w"]).otherwise(0.0))
    return scored.withColumn("places", places).select(
        F.array(*[of(c) / total for c in categories]).alias("p"), F.col("names")[F.col("code")].alias("predicted")
    )


def _best_on_simplex(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Non-negative ``x`` adding up to 1 that minimises ``x a x / 2 - b x``: move weight between two entries at a time."""
    for _ in range(100_000):
        slope = b - a @ x
        i, j = slope.argmax(), np.where(x > 0, slope, np.inf).argmin()
        if slope[i] - slope[j] < 1e-13:
            break
        bend = a[i, i] + a[j, j] - 2 * a[i, j]
        step = min(x[j], (slope[i] - slope[j]) / bend) if bend > 0 else x[j]
        x[i], x[j] = x[i] + step, 0.0 if step == x[j] else x[j] - step
    return x


def most_likely_shares(ratios: DataFrame, width: int, rounds: int = 50) -> np.ndarray | None:
    """Shares s that maximise the sum over rows of ln(s . r), with r the row's array ``r`` of ``width`` numbers.

    Each round is one pass over the rows, from which the driver gets value, slope and
    curvature at the present shares; the next ones are the best by these.  None without rows.
    """

    def measure(shares: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            n, value, slope, bend = 0, 0.0, np.zeros(width), np.zeros((width, width))
            for batch in batches:
                r = batch.column(0).flatten().to_numpy().reshape(-1, width)
                mix = r @ shares
                r = r / mix[:, None]
                n, value, slope, bend = n + len(r), value + np.log(mix).sum(), slope + r.sum(0), bend + r.T @ r
            flat = np.concatenate([[n, value], slope, bend.ravel()])
            yield pa.RecordBatch.from_arrays([pa.array(range(len(flat))), pa.array(flat)], names=["i", "x"])

        totals = ratios.select("r").mapInArrow(sums, "i long, x double").groupBy("i").agg(F.sum("x")).orderBy("i").collect()
        n, value, *rest = [x for _, x in totals] or [0, 0]
        rest = np.array(rest) / max(n, 1)
        return (value / n if n else np.nan), rest[:width], rest[width:].reshape(-1, width)

    shares = np.full(width, 1 / width)
    value, slope, bend = measure(shares)
    if np.isnan(value):
        return None
    for _ in range(rounds):
        # No shares are likelier by more than the steepest slope less 1.
        if slope.max() - 1 < 1e-10:
            break
        ahead = _best_on_simplex(bend, slope + bend @ shares, shares.copy())
        step = 1.0
        while step > 1e-6:
            tried = shares + step * (ahead - shares)
            found = measure(tried)
            if found[0] >= value:
                break
            step /= 4
        else:
            break
        shares, (value, slope, bend) = tried, found
    return shares


def prior_corrected_category_share(
    labelled: DataFrame, scores: DataFrame, codes: DataFrame, merges: DataFrame, version: str = CURRENT_MODEL_VERSION
) -> DataFrame:
    """Each category's share of the ``labelled`` rows (``id``), of the predictions, and its likeliest true share.

    A classifier expects the mix of types that it was trained on.  The corrected shares are those under
    which the scored requests are likeliest once that mix is taken out; null if nothing is scored.
    """
    spark = scores.sparkSession
    categories = [r[0] for r in codes.where(F.col("model_version") == version).select("category").distinct().orderBy("category").collect()]
    counts = dict(labelled.where(F.col("id").isin(categories)).groupBy("id").count().collect())
    total = sum(counts.values())
    trained = [(counts.get(c, 0) + 1) / (total + len(categories)) for c in categories]
    checkpoint_root(spark)
    scored = category_likelihoods(scores, codes, merges, categories)
    ratio = F.transform("p", lambda p, i: p / F.array(*[F.lit(t) for t in trained])[i])
    ratios = scored.select(ratio.alias("r"), "predicted").checkpoint()
    predicted = dict(ratios.groupBy("predicted").count().collect())
    n = sum(predicted.values())
    shares = most_likely_shares(ratios, len(categories))
    rows = [
        (c, trained[i], predicted.get(c, 0) / n if n else None, None if shares is None else round(float(shares[i]), 4))
        for i, c in enumerate(categories)
    ]
    return spark.createDataFrame(rows, "category string, training_share double, predicted_share double, corrected_share double")


# Resamples drawn, and how many of them at once.
DRAWS, DRAWS_AT_ONCE = 10_000, 500


def reclassification_interval(
    sample: DataFrame, population: DataFrame, target: str = TARGET_CATEGORY, seed: int = SPLIT_SEED
) -> DataFrame:
    """Rows of the target category projected from ``sample`` to ``population``, with a 95% interval, per id and in all.

    The interval covers what other samples would have said.  Requests are drawn anew
    with all their rows.  As requests with equally many rows and hits are alike, drawing how many there are
    of each kind does the same as drawing them one by one, whatever the size of the sample.
    """
    hits = F.count_if(F.col("final_type") == target)
    requests = sample.groupBy("servreqid", "id").agg(F.count(F.lit(1)).alias("n"), hits.alias("k"))
    kinds = requests.groupBy("id", "n", "k").agg(F.count(F.lit(1)).alias("requests")).orderBy("id", "n", "k").collect()
    size = population.count()
    ids = sorted({r.id for r in kinds})
    amount, rows, found = (np.array([r[c] for r in kinds], np.int64) for c in ("requests", "n", "k"))
    # One column per id, and one for all of them.
    found_in = np.stack([*[np.where([r.id == i for r in kinds], found, 0) for i in ids], found], 1)
    out = [(None, 0, 0.0, 0.0, 0.0)]
    if kinds:
        rng = np.random.default_rng(seed)
        chance, per_row, drawn = amount / amount.sum(), size / (amount @ rows), []
        for _ in range(DRAWS // DRAWS_AT_ONCE):
            times = rng.multinomial(amount.sum(), chance, DRAWS_AT_ONCE)
            drawn.append((times @ found_in) * (size / (times @ rows))[:, None])
        low, high = np.quantile(np.concatenate(drawn), [0.025, 0.975], axis=0)
        out = [(i, int(k), float(k * per_row), float(a), float(b)) for i, k, a, b in zip([*ids, None], amount @ found_in, low, high)]
    schema = "id string, n_reclassified bigint, estimated_rows double, lower_rows double, upper_rows double"
    return sample.sparkSession.createDataFrame(out, schema)
