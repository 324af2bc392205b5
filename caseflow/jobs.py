"""Runnable jobs: each takes a Spark session and the folder holding the input tables.

Every function here reads the tables it needs with their explicit schemas
(``<folder>/<table>.parquet``), runs one job of :mod:`caseflow.plans`, stores
what the job stores (named tables in the session catalog, files under
:func:`caseflow.config.output_root`) and returns the result as a DataFrame.
The names are the job names used throughout the documentation.
"""

from __future__ import annotations

import hashlib
import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow import schemas
from caseflow.config import checkpoint_root, output_root, run_folder
from caseflow.model.classifier import ModelStore, TextClassifier, train_classifier
from caseflow.operators import labels
from caseflow.operators.latest import current_versions
from caseflow.plans import (
    backfill,
    classification,
    corpus,
    estimates,
    ingest,
    latency,
    profiling,
    progress,
    resolution,
    run_logs,
    scoring,
    search,
    subwords,
    survival,
    topics,
    training_data,
    trends,
    workload,
)
from caseflow.sources import files
from caseflow.sources.delimited import read_delimited, write_delimited, write_text_lines
from caseflow.sources.snapshots import bucketed, drop_tables, materialize, row_counts, working_table
from caseflow.sources.tables import Tables

log = logging.getLogger("caseflow")


def report_counts(job: str, counts: DataFrame) -> DataFrame:
    """Store a small ``(label, n_rows)`` count table of a job as ``<job>_counts`` and log it; returns the stored table."""
    stored = materialize(counts.coalesce(1), f"{job}_counts")
    for label, n in stored.collect():
        log.info("%s: %s = %d rows", job, label, n)
    return stored


# --- current requests and resolution time -----------------------------------------


def current_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Current version of every request, stored as table ``current_requests``."""
    t = Tables(spark, folder)
    return materialize(current_versions(t.service_requests), "current_requests")


def ordered_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered activities of current requests, stored as table ``activity_order``."""
    t = Tables(spark, folder)
    ordered = resolution.ordered_activities(current_versions(t.service_requests, resolution.REQUEST_COLS), t.activities)
    return materialize(ordered, "activity_order")


def request_elapsed_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours to the last activity's completion per request, stored as table ``elapsed_time``."""
    t = Tables(spark, folder)
    elapsed = resolution.request_elapsed_hours(current_versions(t.service_requests, resolution.REQUEST_COLS), t.activities)
    return materialize(elapsed, "elapsed_time")


def resolution_time_report(spark: SparkSession, folder: str) -> DataFrame:
    """Mean hours to completion per request type; stores both intermediate snapshots."""
    t = Tables(spark, folder)
    return resolution.resolution_time_report(t.service_requests, t.activities)


def requests_without_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Current requests that no activity references: the rows the resolution report loses."""
    t = Tables(spark, folder)
    return resolution.requests_without_activities(current_versions(t.service_requests, resolution.REQUEST_COLS), t.activities)


def unfinished_requests_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per type: requests with activities, those whose last activity is unfinished, those without a creation date."""
    t = Tables(spark, folder)
    return resolution.unfinished_requests_by_type(current_versions(t.service_requests, resolution.REQUEST_COLS), t.activities)


def negative_duration_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Requests whose last activity completed before the request was created."""
    t = Tables(spark, folder)
    return resolution.negative_duration_audit(current_versions(t.service_requests, resolution.REQUEST_COLS), t.activities)


def resolution_time_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """The resolution report split into requests created before and on or after the cutover."""
    t = Tables(spark, folder)
    return resolution.resolution_time_by_period(current_versions(t.service_requests, resolution.REQUEST_COLS), t.activities)


def approx_resolution_hours_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th-percentile rounded hours per type."""
    t = Tables(spark, folder)
    return resolution.approx_resolution_hours_quantiles(
        current_versions(t.service_requests, resolution.REQUEST_COLS), t.activities
    )


def bucketed_activity_report(spark: SparkSession, folder: str) -> DataFrame:
    """The resolution report from stored per-request tables that join without a shuffle.

    ``requests_by_id`` holds current requests, and ``last_activities_by_request`` one row per request, however
    many activities it has.  Other reports can join them alike.  They are stored anew only when the tables in ``folder`` change.
    """
    t = Tables(spark, folder)
    source = files.fingerprint(spark, [t.path("service_requests"), t.path("activities")])
    current = current_versions(t.service_requests, resolution.REQUEST_COLS).select(*resolution.REQUEST_COLS)
    requests = bucketed(current, "requests_by_id", "request_id", source)
    last = bucketed(resolution.last_activities(t.activities), "last_activities_by_request", "request_id", source)
    return resolution.avg_duration_by_type(resolution.hours_of_last(requests.hint("merge"), last))


def resolution_survival_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Share of requests still open after each number of days, per type; open requests count as not yet resolved."""
    t = Tables(spark, folder)
    current = current_versions(t.service_requests, resolution.REQUEST_COLS)
    return survival.resolution_survival_by_type(t.service_requests, current, t.activities)


# --- corpus ------------------------------------------------------------------------


def _corpus(t: Tables) -> DataFrame:
    return corpus.detail_text_corpus(current_versions(t.service_requests), t.request_answers)


def detail_text_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The text corpus, stored as table ``detail_text``."""
    return materialize(_corpus(Tables(spark, folder)), "detail_text")


def question_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per type: request-question rows and those asking the inquiry question."""
    t = Tables(spark, folder)
    return corpus.question_coverage(current_versions(t.service_requests), t.request_answers)


def category_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """First and last creation date of the encampment category under any department prefix."""
    t = Tables(spark, folder)
    return corpus.category_date_range(current_versions(t.service_requests))


def category_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Per type: current requests and first and last creation dates."""
    t = Tables(spark, folder)
    return corpus.category_first_seen(current_versions(t.service_requests))


def _export(spark: SparkSession, rows: DataFrame, job: str) -> DataFrame:
    target = run_folder(spark, job)
    write_delimited(rows, target)
    return rows


def rebuild_text_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the text tables, rebuild them from the current exports, and drop the working tables again.

    Returns each table built with its rows and whether it was kept.
    """
    t = Tables(spark, folder)
    working = ["flex_analysis", "flex_question_count"]
    kept = ["alldetail_text", "post_encamp_value_reqs", "pre_encamp_value_reqs"]
    drop_tables(spark, [*working, *kept])
    current = current_versions(t.service_requests)
    with working_table(corpus.request_questions(current, t.request_answers), working[0]) as questions:
        with working_table(corpus.question_count_by_type(questions), working[1]) as counts:
            text = materialize(_corpus(t), kept[0])
            post = materialize(corpus.post_period(text), kept[1])
            pre = materialize(corpus.pre_period(text), kept[2])
            built = dict(zip([*working, *kept], [questions, counts, text, post, pre]))
            rows = [(name, n, name in kept) for name, n in row_counts(built).collect()]
    return spark.createDataFrame(rows, "table_name string, n_rows bigint, kept boolean")


def post_period_export(spark: SparkSession, folder: str) -> DataFrame:
    """Post-cutover corpus rows, written as a delimited file with a header."""
    return _export(spark, corpus.post_period(_corpus(Tables(spark, folder))), "post_period_export")


def pre_period_export(spark: SparkSession, folder: str) -> DataFrame:
    """Pre-cutover corpus rows, written as a delimited file with a header."""
    return _export(spark, corpus.pre_period(_corpus(Tables(spark, folder))), "pre_period_export")


def cutover_split(spark: SparkSession, folder: str) -> DataFrame:
    """Disjoint pre/post split; each side stored as table ``pre_cutover_requests`` / ``post_cutover_requests``."""
    t = Tables(spark, folder)
    split = corpus.cutover_split(current_versions(t.service_requests))
    materialize(split.where("side = 'pre'"), "pre_cutover_requests")
    materialize(split.where("side = 'post'"), "post_cutover_requests")
    report_counts("cutover_split", cutover_split_counts(spark))
    return spark.table("pre_cutover_requests").unionByName(spark.table("post_cutover_requests"))


def cutover_split_counts(spark: SparkSession) -> DataFrame:
    """Row count of each stored side of :func:`cutover_split`."""
    return row_counts(
        {"pre": spark.table("pre_cutover_requests"), "post": spark.table("post_cutover_requests")}
    )


def repeated_request_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Requests on several corpus rows (repeated inquiry answers) and their distinct texts."""
    return corpus.repeated_request_ids(_corpus(Tables(spark, folder)))


def request_type_counts_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Current requests per (period, type) and their share of the period."""
    t = Tables(spark, folder)
    return corpus.request_type_counts_by_period(current_versions(t.service_requests))


def csv_text_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as delimited text and read it back with the explicit schema."""
    rows = _corpus(Tables(spark, folder))
    target = run_folder(spark, "csv_text_roundtrip")
    write_delimited(rows, target)
    return read_delimited(spark, target, schemas.DETAIL_TEXT_CORPUS)


# --- encoded corpus, splits, positions ---------------------------------------------


class TrainingData:
    """The encoded periods of one table folder, built lazily.

    With ``both_periods`` the corpus is stored when first needed, so that training
    and scoring share one computation of it.
    """

    def __init__(self, t: Tables, both_periods: bool = False):
        self.t = t
        self.both_periods = both_periods

    @cached_property
    def corpus(self) -> DataFrame:
        if not self.both_periods:
            return _corpus(self.t)
        checkpoint_root(self.t.spark)
        return _corpus(self.t).select("request_id", "created_at", "request_type", "alldetails").checkpoint()

    @property
    def post_rows(self) -> DataFrame:
        return corpus.post_period(self.corpus)

    @property
    def pre_rows(self) -> DataFrame:
        return corpus.pre_period(self.corpus)

    @property
    def unlabelled(self) -> DataFrame:
        """Encoded pre-cutover rows: the rows to score."""
        return training_data.encode_period(self.pre_rows, self.t.type_merges, self.t.category_codes)

    @cached_property
    def post_split(self) -> DataFrame:
        """Encoded post-cutover rows with their exact seeded train/test split (computed once)."""
        encoded = training_data.encode_period(self.post_rows, self.t.type_merges, self.t.category_codes)
        return training_data.split_exact(encoded)

    def split(self, name: str) -> DataFrame:
        return self.post_split.where(F.col("split") == F.lit(name))

    @property
    def all_splits(self) -> DataFrame:
        return self.post_split.unionByName(self.unlabelled.withColumn("split", F.lit("unlabelled")))


def training_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Exact 80/20 split of the encoded post rows plus the encoded pre rows.

    Stored as table ``training_splits`` partitioned by ``split``; each split is
    also written as a delimited file with a header.
    """
    data = TrainingData(Tables(spark, folder))
    stored = materialize(data.all_splits, "training_splits", partition_by=["split"])
    report_counts("training_splits", training_split_counts(spark))
    target = run_folder(spark, "training_splits")
    for name in ("train", "test", "unlabelled"):
        write_delimited(stored.where(F.col("split") == F.lit(name)).drop("split"), f"{target}/{name}")
    return stored.select("servreqid", "text", "origid", "id", "label", "split")


def training_split_counts(spark: SparkSession) -> DataFrame:
    """Row count of each split of the stored ``training_splits`` table."""
    return spark.table("training_splits").groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"))


def unencodable_types(spark: SparkSession, folder: str) -> DataFrame:
    """Export rows the label encoding drops, counted by side and type."""
    t = Tables(spark, folder)
    data = TrainingData(t)
    post = training_data.dropped_by_encoding(data.post_rows, t.type_merges, t.category_codes)
    pre = training_data.dropped_by_encoding(data.pre_rows, t.type_merges, t.category_codes)
    both = post.withColumn("side", F.lit("post")).unionByName(pre.withColumn("side", F.lit("pre")))
    return both.groupBy("side", "request_type").agg(F.count(F.lit(1)).alias("n_rows"))


def shuffled_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Rows to score with seeded random dense positions 0..n-1."""
    return training_data.shuffled_positions(TrainingData(Tables(spark, folder)).unlabelled)


def block_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks of 5,000 positions over the rows to score; the last may be short."""
    return training_data.block_manifest(TrainingData(Tables(spark, folder)).unlabelled)


def row_range_slice(spark: SparkSession, folder: str, start: int = 0, end: int = 5000) -> DataFrame:
    """Rows at positions [start, end) of the rows to score ordered by numeric id, then text."""
    return training_data.row_range_slice(TrainingData(Tables(spark, folder)).unlabelled, start, end)


def word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased word tokens of every encoded corpus row, truncated to 510."""
    return training_data.word_tokens(TrainingData(Tables(spark, folder)).all_splits)


def padded_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Code-point ids of training rows padded per batch of 16, with attention masks."""
    return training_data.padded_batches(TrainingData(Tables(spark, folder)).split("train"))


# --- supplied scores and the back-fill ------------------------------------------------


def predicted_types(spark: SparkSession, folder: str) -> DataFrame:
    """Argmax code and its name in the row's own dictionary version, per supplied score row."""
    t = Tables(spark, folder)
    return backfill.predicted_types(t.model_scores, t.category_codes)


def _backfilled(t: Tables) -> DataFrame:
    """Encoded pre-cutover rows joined to their latest supplied score (lazy, nothing stored)."""
    return backfill.backfill_from_scores(TrainingData(t).unlabelled, t.model_scores, t.category_codes)


def backfill_from_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Back-fill with the supplied scores: blocks, run log, export, results table, final types."""
    t = Tables(spark, folder)
    run = scoring.ScoringRun(spark, run_folder(spark, "backfill_from_scores"))
    return run.run(_backfilled(t))


def rescore_blocks(
    spark: SparkSession, folder: str, block_ids: list[int] | None = None, root: str | None = None
) -> DataFrame:
    """Rerun the named blocks of a stored run (its last block when None) and read the store back.

    ``root`` names an existing run's folder; without it a full run is stored first.
    The joined rows are set aside by block once, so a rerun reads its blocks only.
    Only the named blocks' folders are replaced, and each gets a run-log row.
    """
    t = Tables(spark, folder)
    run = scoring.ScoringRun(spark, root or run_folder(spark, "rescore_blocks"))
    scored = run.store.set_aside(_backfilled(t).select(*scoring.BACKFILL_COLS))
    if root is None:
        run.write_blocks(scored, by_block=True)
    if block_ids is None:
        last = scored.agg(F.max("block_id")).first()[0]
        block_ids = [] if last is None else [last]
    if block_ids:
        run.write_blocks(scored, block_ids, by_block=True)
    return run.stored_rows()


def resume_block_scoring(
    spark: SparkSession, folder: str, root: str | None = None, max_blocks: int | None = None
) -> DataFrame:
    """Score unfinished blocks one at a time in block order; a later call resumes.

    With ``max_blocks`` the run stops after that many blocks, as a time limit
    would; calling again with the same ``root`` continues until every block
    is stored.  Without ``root`` a new run is made and driven to the end.
    """
    t = Tables(spark, folder)
    run = scoring.ScoringRun(spark, root or run_folder(spark, "resume_block_scoring"))
    scored = run.store.set_aside(_backfilled(t).select(*scoring.BACKFILL_COLS))
    run.store.resume(scored, scoring.block_ids_of(scored), max_blocks=max_blocks, by_block=True)
    return run.stored_rows()


def consolidate_scored_blocks(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Concatenate every stored block (found by listing) into one pipe-delimited export."""
    t = Tables(spark, folder)
    run = scoring.ScoringRun(spark, root or run_folder(spark, "consolidate_scored_blocks"))
    if root is None:
        run.write_blocks(_backfilled(t))
    return run.consolidate()


def load_reclass_results(spark: SparkSession, folder: str) -> DataFrame:
    """Load the consolidated export by name into the typed table ``reclass_results``; rerunnable."""
    t = Tables(spark, folder)
    run = scoring.ScoringRun(spark, run_folder(spark, "load_reclass_results"))
    run.write_blocks(_backfilled(t))
    run.consolidate()
    loaded = run.load_results()
    report_counts("load_reclass_results", row_counts({run.results_table: loaded}))
    return loaded


def consolidated_preview(spark: SparkSession, folder: str) -> DataFrame:
    """First ten consolidated rows, also written as a pipe-delimited file."""
    t = Tables(spark, folder)
    run = scoring.ScoringRun(spark, run_folder(spark, "consolidated_preview"))
    run.write_blocks(_backfilled(t))
    run.consolidate()
    return backfill.consolidated_preview(run.stored_rows())


def final_request_types(spark: SparkSession, folder: str) -> DataFrame:
    """The final view of back-filled history, stored as table ``reclass_final_types``."""
    t = Tables(spark, folder)
    run = scoring.ScoringRun(spark, run_folder(spark, "final_request_types"))
    run.run(_backfilled(t))
    final = spark.table(run.final_table)
    report_counts("final_request_types", row_counts({run.final_table: final}))
    return final


def reclassified_with_created_date(spark: SparkSession, folder: str) -> DataFrame:
    """Back-filled rows with their request's creation date."""
    t = Tables(spark, folder)
    return backfill.reclassified_with_created_date(_backfilled(t), current_versions(t.service_requests))


def reclassification_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Scored-sample counts per (id, final type) projected onto all pre-cutover rows."""
    t = Tables(spark, folder)
    return backfill.reclassification_estimate(_backfilled(t), TrainingData(t).unlabelled)


def reclass_transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Scored rows per (original id, predicted name) and their share of the id."""
    return backfill.reclass_transition_counts(_backfilled(Tables(spark, folder)))


def merge_reclassified_types(spark: SparkSession, folder: str, table: str = "current_requests") -> DataFrame:
    """Upsert the back-filled type into the stored current-requests table; idempotent.

    The table gains ``original_type`` and ``reclassified``; applying the
    back-fill twice changes nothing.
    """
    t = Tables(spark, folder)
    # The stored table is brought up to date, read back and then takes the
    # back-filled types, so a rerun stores the same rows again.
    stored = materialize(current_versions(t.service_requests), table)
    merged = backfill.with_backfilled_type(stored, _backfilled(t))
    # The stored table is both read and replaced: cut the lineage first.
    checkpoint_root(spark)
    materialize(merged.checkpoint(eager=True), table)
    return spark.table(table).select("request_id", "request_type", "original_type", "reclassified")


def resolution_time_by_final_type(spark: SparkSession, folder: str) -> DataFrame:
    """Resolution-time mean per type after the encampment back-fill."""
    t = Tables(spark, folder)
    typed = backfill.with_backfilled_type(current_versions(t.service_requests), _backfilled(t))
    return resolution.resolution_time_by_type_column(typed, t.activities)


def monthly_type_counts_reclassified(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per (month of creation, back-filled type)."""
    t = Tables(spark, folder)
    typed = backfill.with_backfilled_type(current_versions(t.service_requests), _backfilled(t))
    return backfill.monthly_type_counts(typed)


def hidden_category_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per month before the cutover: scored requests and the share given the new category."""
    t = Tables(spark, folder)
    return backfill.hidden_category_share_by_month(_backfilled(t), current_versions(t.service_requests))


def prediction_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One text line per back-filled prediction, also written as a UTF-8 text file."""
    lines = backfill.prediction_report_lines(_backfilled(Tables(spark, folder)))
    write_text_lines(lines, "line", run_folder(spark, "prediction_report_lines"))
    return lines


def block_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct requests and the running row total per supplied scoring block."""
    from pyspark.sql import Window

    t = Tables(spark, folder)
    per_block = t.model_scores.groupBy("block_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("request_id").alias("n_requests")
    )
    # One row per block: the running window covers the block list only.
    running = Window.orderBy("block_id").rowsBetween(Window.unboundedPreceding, 0)
    return per_block.withColumn("cumulative_rows", F.sum("n_rows").over(running))


def dictionary_code_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of each class name in the older and current dictionaries, after merges."""
    t = Tables(spark, folder)
    return labels.code_crosswalk(t.category_codes, t.type_merges)


def prior_corrected_category_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's likeliest true share of history, beside its shares of training rows and of predictions."""
    t = Tables(spark, folder)
    labelled = training_data.encode_period(TrainingData(t).post_rows, t.type_merges, t.category_codes)
    return estimates.prior_corrected_category_share(labelled, t.model_scores, t.category_codes, t.type_merges)


def reclassification_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Encampment reports hidden in history, projected from the scored sample with a 95% interval."""
    t = Tables(spark, folder)
    return estimates.reclassification_interval(_backfilled(t), TrainingData(t).unlabelled)


# --- the classifier -------------------------------------------------------------------


def _dictionary(t: Tables) -> DataFrame:
    return labels.dictionary(t.category_codes)


def _trained(data: TrainingData) -> TextClassifier:
    return train_classifier(data.split("train"), _dictionary(data.t))


def trained_classifier(spark: SparkSession, folder: str) -> TextClassifier:
    """The classifier trained on the 'train' split with the current dictionary."""
    return _trained(TrainingData(Tables(spark, folder)))


def saved_classifiers(spark: SparkSession, folder: str) -> ModelStore:
    """Classifiers trained on the tables of ``folder``, kept for later jobs."""
    name = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
    return ModelStore(spark, f"{output_root(spark)}/classifiers/{name}")


def train_type_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the 'train' split, save model and dictionary, reload, and predict the 'test' split.

    :func:`score_history_with_saved_model` uses the model saved last.
    """
    data = TrainingData(Tables(spark, folder))
    models = saved_classifiers(spark, folder)
    reloaded = models.load(models.save(_trained(data)))
    return classification.predict_holdout(reloaded, data.split("test"))


def score_history_with_saved_model(
    spark: SparkSession, folder: str, block_ids: list[int] | None = None, max_blocks: int | None = None
) -> DataFrame:
    """Score the rows from before the cutover with the classifier saved last; returns every stored block.

    Only if :func:`train_type_classifier` has saved none for this folder, one is trained and
    saved first.  The same model and tables continue the same run: blocks with
    complete output stay untouched, and a block cut short is written anew.
    ``block_ids`` names the blocks to score, and ``max_blocks`` stops after so many.
    Another model or changed tables start a new run.
    """
    t = Tables(spark, folder)
    data = TrainingData(t, both_periods=True)
    name, model = saved_classifiers(spark, folder).newest_or(lambda: _trained(data))
    inputs = [t.path(n) for n in ("service_requests", "request_answers", "type_merges", "category_codes")]
    run = scoring.ScoringRun(spark, f"{output_root(spark)}/score_history/{name}-{files.fingerprint(spark, inputs)}")
    run.score(model, lambda: data.unlabelled, block_ids, max_blocks)
    return run.stored_rows().select("servreqid", "text", "origid", "id", "label", "block_id", "newlabel", "newid")


def epoch_model_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Loss and accuracy after each of four epochs; the lowest-loss model is saved."""
    data = TrainingData(Tables(spark, folder))
    table, chosen = classification.epoch_selection(data.split("train"), data.split("test"), _dictionary(data.t))
    chosen.save(run_folder(spark, "epoch_model_selection") + "/model")
    return table


def holdout_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the classifier trained on 'train' over the 'test' rows."""
    data = TrainingData(Tables(spark, folder))
    return classification.holdout_accuracy(classification.predict_holdout(_trained(data), data.split("test")))


def holdout_confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out rows per (true code, predicted code)."""
    data = TrainingData(Tables(spark, folder))
    return classification.confusion_counts(classification.predict_holdout(_trained(data), data.split("test")))


def classify_example_texts(spark: SparkSession, folder: str, texts: list[str] | None = None) -> DataFrame:
    """Train on the 'train' split and classify a few literal sentences."""
    data = TrainingData(Tables(spark, folder))
    return classification.classify_texts(spark, _trained(data), texts)


def suspect_request_types(spark: SparkSession, folder: str) -> DataFrame:
    """Every labelled row with the type its text suggests; those that differ go to table ``suspect_requests``.

    The stored review list starts with the types that are least likely.
    """
    data = TrainingData(Tables(spark, folder))
    labelled = training_data.encode_period(data.post_rows, data.t.type_merges, data.t.category_codes)
    judged = classification.suspect_request_types(labelled, _dictionary(data.t)).checkpoint()
    differ = judged.where(F.col("suggested_id") != F.col("id"))
    materialize(differ.orderBy("own_probability", "servreqid", "text"), "suspect_requests")
    return judged


def learned_reclassification_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Train on later data, score every earlier row, and count predictions of the new category."""
    data = TrainingData(Tables(spark, folder), both_periods=True)
    scored = scoring.score_rows(_trained(data), data.unlabelled)
    return classification.learned_estimate(scored)


def _learned_run(spark: SparkSession, folder: str, root: str) -> scoring.ScoringRun:
    data = TrainingData(Tables(spark, folder), both_periods=True)
    _, model = ModelStore(spark, f"{root}/model").newest_or(lambda: _trained(data))
    # Tables of their own: the supplied scores' results stay as they are.
    run = scoring.ScoringRun(spark, root, "learned_results", "learned_final_types")
    run.score(model, lambda: data.unlabelled)
    run.publish()
    return run


def backfill_request_types(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """End to end: train, score every pre-cutover row in blocks of 5,000, override selectively.

    ``root`` names the folder of the run.  Called again with it after a stop, the run goes on
    with the model, the numbered rows and the finished blocks that it finds there.
    """
    run = _learned_run(spark, folder, root or run_folder(spark, "backfill_request_types"))
    return run.stored_rows().drop("block_id")


def scoring_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """The append-only run log of one end-to-end scoring run: one row per block."""
    return _learned_run(spark, folder, run_folder(spark, "scoring_run_log")).store.read_log()


def subword_token_ids(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Uncased subword ids with start and end markers for every encoded corpus row."""
    path = vocabulary or subwords.default_vocabulary()
    if path is None:
        raise RuntimeError("no subword vocabulary given and none is installed")
    return subwords.subword_token_ids(TrainingData(Tables(spark, folder)).all_splits, path)


# --- run logs, profiles, stage counts ----------------------------------------------


def run_log_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the scoring run-log lines that report texts and seconds."""
    return run_logs.run_log_entries(Tables(spark, folder).scoring_log)


def scoring_runtime_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of elapsed seconds on texts classified, with R squared."""
    return run_logs.runtime_fit(run_logs.run_log_entries(Tables(spark, folder).scoring_log))


def column_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct non-null values per column of the request export."""
    return profiling.distinct_counts(Tables(spark, folder).service_requests)


def approx_column_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct values per column of the activity log."""
    return profiling.approx_distinct_counts(Tables(spark, folder).activities)


def approx_distinct_requests_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Exact rows and approximate distinct requests per type across all versions."""
    counted = profiling.approx_distinct_by_group(Tables(spark, folder).service_requests, "request_type", "request_id")
    return counted.withColumnRenamed("approx_request_id", "approx_requests")


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of every stage from the raw export to the scored history, in one union."""
    t = Tables(spark, folder)
    data = TrainingData(t)
    current = current_versions(t.service_requests)
    stages = {
        "service_requests": t.service_requests,
        "current_requests": current,
        "ordered_activities": resolution.join_activities(current, t.activities),
        "request_elapsed_hours": resolution.request_elapsed_hours(current, t.activities),
        "detail_text_corpus": data.corpus,
        "post_period_export": data.post_rows,
        "pre_period_export": data.pre_rows,
        "train": data.split("train"),
        "test": data.split("test"),
        "unlabelled": data.unlabelled,
        "backfill_from_scores": _backfilled(t),
    }
    return row_counts(stages)


# --- ingest -------------------------------------------------------------------------


def ingest_service_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the request export: usable rows to ``requests_valid``, others to ``requests_quarantine``."""
    checkpoint_root(spark)
    # Flagged once, then split into two tables: checkpoint so both writes read it.
    flagged = ingest.flag_requests(Tables(spark, folder).service_requests).checkpoint(eager=True)
    materialize(flagged.where(F.col("problem").isNull()).drop("problem"), "requests_valid")
    quarantine = materialize(flagged.where(F.col("problem").isNotNull()), "requests_quarantine")
    report_counts("ingest_service_requests", ingest.problem_counts(quarantine))
    return spark.table("requests_valid").select(
        "request_id", "updated_at", "loaded_at", F.lit(None).cast("string").alias("problem")
    ).unionByName(spark.table("requests_quarantine").select("request_id", "updated_at", "loaded_at", "problem"))


def ingest_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the activity log: usable rows to ``activities_valid``, others to ``activities_quarantine``."""
    t = Tables(spark, folder)
    checkpoint_root(spark)
    flagged = ingest.flag_activities(t.activities, t.service_requests).checkpoint(eager=True)
    materialize(flagged.where(F.col("problem").isNull()).drop("problem"), "activities_valid")
    quarantine = materialize(flagged.where(F.col("problem").isNotNull()), "activities_quarantine")
    report_counts("ingest_activities", ingest.problem_counts(quarantine))
    return spark.table("activities_valid").select(
        "request_id", "activity_id", "loaded_at", F.lit(None).cast("string").alias("problem")
    ).unionByName(
        spark.table("activities_quarantine").select("request_id", "activity_id", "loaded_at", "problem")
    )


# --- further operational reports --------------------------------------------------------


def resolution_time_by_intake_method(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rounded hours to completion per intake channel."""
    t = Tables(spark, folder)
    current = current_versions(t.service_requests, ["method_received", "created_at"])
    return resolution.resolution_time_by_intake_method(current, t.activities)


def last_activity_outcomes_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """How each request's last activity ended, counted per request type."""
    t = Tables(spark, folder)
    current = current_versions(t.service_requests, resolution.REQUEST_COLS)
    return resolution.last_activity_outcomes_by_type(current, t.activities)


def late_loaded_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows loaded more than a week after their event, per table and month."""
    t = Tables(spark, folder)
    return latency.late_loaded_rows(t.service_requests, t.activities)


def reopened_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests reopened after being closed, per month and type."""
    return workload.reopened_requests(Tables(spark, folder).service_requests)


def weekly_activity_load(spark: SparkSession, folder: str) -> DataFrame:
    """Activities started per week and type, with the share still unfinished."""
    return workload.weekly_activity_load(Tables(spark, folder).activities)


def activity_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Which activity types follow each other, how often and after how many hours."""
    t = Tables(spark, folder)
    return workload.activity_transitions(t.service_requests, t.activities)


def monthly_request_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Requests opened, resolved and still open per type and month."""
    t = Tables(spark, folder)
    return workload.monthly_request_backlog(current_versions(t.service_requests, resolution.REQUEST_COLS), t.activities)


def _dated(t: Tables) -> DataFrame:
    return current_versions(t.service_requests, ["request_type", "created_at"])


def category_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Months in which a type's share of all requests changed lastingly."""
    return trends.category_change_points(_dated(Tables(spark, folder)))


def monthly_type_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per type expected next month, after a year of past forecasts beside the real counts."""
    return trends.monthly_type_forecast(_dated(Tables(spark, folder)))


def activity_request_state(spark: SparkSession, folder: str) -> DataFrame:
    """Every activity with the status and type its request had when it started."""
    t = Tables(spark, folder)
    return progress.activity_request_state(t.service_requests, t.activities)


def waiting_and_work_time_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Mean hours per request of waiting for work, work and idle time between, per type."""
    t = Tables(spark, folder)
    return progress.waiting_and_work_time_by_type(_dated(t), t.activities)


def frequent_activity_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Sequences of activity types that at least 1% of all requests go through."""
    return progress.frequent_activity_paths(Tables(spark, folder).activities)


def request_text_search(spark: SparkSession, folder: str, queries: list[str] | None = None) -> DataFrame:
    """The ten requests whose text best matches each of a few sentences."""
    t = Tables(spark, folder)
    current = current_versions(t.service_requests)
    return search.request_text_search(current, t.request_answers, queries or search.EXAMPLE_QUERIES)


def request_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every request version with its validity period, stored as table ``request_history``."""
    return materialize(workload.request_version_history(Tables(spark, folder).service_requests), "request_history")


def discover_report_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Earlier requests sorted into topics by wording; each topic's words and types go to table ``report_topics``."""
    current = current_versions(Tables(spark, folder).service_requests)
    sorted_requests, summary = topics.discover_topics(current)
    materialize(summary, "report_topics")
    return sorted_requests
