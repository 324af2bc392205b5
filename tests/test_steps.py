"""Single steps of the corpus, the back-fill and the profiles on hand-made rows."""

from __future__ import annotations

import datetime as dt

from caseflow import jobs, schemas
from caseflow.plans import backfill, corpus, profiling, training_data
from caseflow.sources.delimited import write_text_lines

from rows import requests, ts

TARGET = "HSG-Unauthorized Encampment"


def merges(spark):
    return spark.createDataFrame([("TRN-Abandoned Vehicle", "Abandoned Vehicle")], schemas.TYPE_MERGES)


def codes(spark):
    rows = [("v2", 0, "Abandoned Vehicle"), ("v2", 1, TARGET), ("v1", 0, TARGET), ("v1", 1, "Abandoned Vehicle")]
    return spark.createDataFrame(rows, schemas.CATEGORY_CODES)


def test_corpus_rows_are_renamed_cast_merged_and_encoded(spark):
    rows = [(12, "TRN-Abandoned Vehicle", "car"), (13, None, "no type"), (14, "trn-abandoned vehicle", "other case"), (15, TARGET, " tent ")]
    period = spark.createDataFrame(rows, "request_id long, request_type string, alldetails string")
    out = training_data.to_corpus_rows(period, merges(spark))
    assert dict(out.dtypes) == {"servreqid": "string", "text": "string", "origid": "string", "id": "string"}
    assert sorted(tuple(r) for r in out.select("servreqid", "text", "origid", "id").collect()) == [
        ("12", "car", "TRN-Abandoned Vehicle", "Abandoned Vehicle"),
        ("14", "other case", "trn-abandoned vehicle", "trn-abandoned vehicle"),
        ("15", " tent ", TARGET, TARGET),
    ]
    encoded = training_data.encode_period(period, merges(spark), codes(spark)).collect()
    assert sorted((r.servreqid, r.label) for r in encoded) == [("12", 0), ("15", 1)]


def test_first_and_last_dates_of_types(spark):
    current = requests(spark, [
        (1, TARGET, "2022-07-01", "Open", None), (2, "Unauthorized Encampment", "2022-06-27", "Open", None), (3, TARGET, None, "Open", None),
        (4, TARGET + " ", "2021-01-01", "Open", None), (5, "unauthorized encampment", "2021-01-01", "Open", None), (6, None, "2021-05-01", "Open", None),
    ])
    assert [tuple(r) for r in corpus.category_date_range(current).collect()] == [(ts("2022-06-27"), ts("2022-07-01"))]
    assert [tuple(r) for r in corpus.category_date_range(current.where("request_id > 4")).collect()] == [(None, None)]
    seen = {r.request_type: tuple(r)[1:] for r in corpus.category_first_seen(current).collect()}
    assert seen[TARGET] == (2, ts("2022-07-01"), ts("2022-07-01")) and seen[None] == (1, ts("2021-05-01"), ts("2021-05-01"))
    assert len(seen) == 5


def test_columns_are_counted(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (2, "A"), (None, "a")], "n int, t string")
    assert {tuple(r) for r in profiling.distinct_counts(df).collect()} == {("n", 4, 3, 2), ("t", 4, 3, 2)}


def test_latest_scores_meet_their_rows_and_dates(spark):
    encoded = spark.createDataFrame(
        [("1", "car", "x", "x", 0), ("1", "car again", "x", "x", 0), ("2", "tent", "x", "x", 0), ("3", "unscored", "x", "x", 0), ("4", "failed", "x", "x", 0)],
        schemas.ENCODED_CORPUS,
    )
    scores = spark.createDataFrame(
        [
            (1, "v2", 0, ts("2022-01-01"), [0.0, 9.0]), (1, "v2", 7, ts("2022-01-02"), [9.0, 0.0]), (2, "v1", 0, ts("2022-01-01"), [5.0, 5.0]),
            (4, "v2", 0, ts("2022-01-01"), None), (99, "v2", 0, ts("2022-01-01"), [1.0, 0.0]),
        ],
        schemas.MODEL_SCORES,
    )
    out = backfill.backfill_from_scores(encoded, scores, codes(spark))
    got = sorted((r.servreqid, r.text, r.newlabel, r.newid, r.block_id, r.final_type) for r in out.collect())
    assert got == [
        ("1", "car", 0, "Abandoned Vehicle", 7, "x"), ("1", "car again", 0, "Abandoned Vehicle", 7, "x"),
        ("2", "tent", 0, TARGET, 0, TARGET), ("4", "failed", None, None, 0, "x"),
    ]
    dated = backfill.reclassified_with_created_date(out, requests(spark, [(1, "x", "2022-01-01", "Open", None), (2, "x", None, "Open", None)]))
    assert sorted((r.request_id, r.created_at) for r in dated.collect() if r.created_at) == [(1, ts("2022-01-01"))] * 2
    assert dated.count() == 4


def test_estimate_has_no_bound(spark):
    sample = spark.createDataFrame([("a", "a"), ("a", TARGET), ("a", "a"), ("b", "b")], "id string, final_type string")
    got = {(r.id, r.final_type): (r.n_sample, r.estimated_rows) for r in backfill.reclassification_estimate(sample, spark.range(10)).collect()}
    assert got == {("a", "a"): (2, 5.0), ("a", TARGET): (1, 2.5), ("b", "b"): (1, 2.5)}


def test_rows_by_place(spark):
    rows = [(i, f"text {i}", "x", "x", 0, 0, "y", b, "x") for b, i in [(1, "2"), (0, "10"), (0, "9"), (1, "1")]]
    columns = "servreqid string, text string, origid string, id string, label int, newlabel int, newid string, block_id int, final_type string"
    scored = spark.createDataFrame(rows, columns)
    first = backfill.consolidated_preview(scored, 3).collect()
    assert [(r.row_idx, r.servreqid) for r in first] == [(0, "9"), (1, "10"), (2, "1")]
    # The order is that of the numbers, not of their digits.
    part = training_data.row_range_slice(scored, 1, 3).orderBy("row_idx").collect()
    assert [(r.row_idx, r.servreqid) for r in part] == [(1, "2"), (2, "9")]


def test_report_lines_stay_single(spark, tmp_path):
    scored = spark.createDataFrame([("two\nlines \\ é", 3), (None, None)], "text string, newlabel int")
    write_text_lines(backfill.prediction_report_lines(scored), "line", str(tmp_path / "report"))
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "report")).collect()) == [
        "Text:  | Predicted Label: ", "Text: two\\nlines \\\\ é | Predicted Label: 3"]


def test_blocks_add_up(spark, tmp_path):
    rows = [(i, "v2", b, dt.datetime(2022, 1, 1), [0.0]) for i, b in [(1, 0), (1, 0), (2, 0), (3, 2), (4, 1)]]
    spark.createDataFrame(rows, schemas.MODEL_SCORES).write.parquet(str(tmp_path / "model_scores.parquet"))
    out = sorted(tuple(r) for r in jobs.block_row_counts(spark, str(tmp_path)).collect())
    assert out == [(0, 3, 2, 3), (1, 1, 1, 4), (2, 1, 1, 5)]


def test_counts_of_a_split_are_kept(spark, tmp_path):
    made = requests(spark, [(1, "a", "2022-01-01", "Open", "x"), (2, "a", "2022-07-01", "Open", "x"), (3, "a", "2022-07-01", "Open", None)])
    made.write.parquet(str(tmp_path / "service_requests.parquet"))
    assert jobs.cutover_split(spark, str(tmp_path)).count() == 2
    assert {tuple(r) for r in spark.table("cutover_split_counts").collect()} == {("pre", 1), ("post", 1)}
