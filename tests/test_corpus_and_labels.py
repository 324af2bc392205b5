"""Corpus assembly, cutover sides, label merges and encoding, and the selective override."""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import functions as F

from caseflow import jobs, schemas
from caseflow.config import INQUIRY_QUESTION
from caseflow.functions.scores import argmax_label
from caseflow.functions.text import format_prediction
from caseflow.operators.labels import code_crosswalk, decode_labels, encode_labels, merge_categories
from caseflow.operators.latest import current_versions
from caseflow.plans import backfill, corpus

from rows import answers, requests

Q = INQUIRY_QUESTION


def _corpus(spark):
    reqs = requests(
        spark,
        [
            (1, "T", "2022-06-26 00:00:00", "Open", "a"),
            (2, "T", "2022-06-26 12:00:00", "Open", "a"),
            (3, "T", "2022-06-27 00:00:00", "Open", None),
            (4, "T", "2022-06-27 00:00:00", "Open", None),
            (5, "T", "2022-06-27 00:00:00", "Open", " "),
            (6, "T", "2022-06-25 00:00:00", "Open", "a"),
            (7, "T", None, "Open", "a"),
        ],
    )
    ans = answers(
        spark,
        [
            (1, Q, "b"),
            (3, Q, "b"),
            (4, Q, None),
            (6, Q, "b"),
            (6, Q, "c"),
            (2, Q.upper(), "ignored: other spelling"),
            (2, "Other question", "ignored"),
        ],
    )
    return corpus.detail_text_corpus(current_versions(reqs), ans)


def test_alldetails_keeps_separator_and_spaces(spark):
    got = sorted((r.request_id, r.alldetails) for r in _corpus(spark).collect())
    assert got == [
        (1, "a b"),
        (2, "a "),
        (3, " b"),
        (4, " "),
        (5, "  "),
        (6, "a b"),
        (6, "a c"),
        (7, "a "),
    ]


def test_period_exports_overlap_on_the_26th(spark):
    rows = _corpus(spark)
    post = sorted(r.request_id for r in corpus.post_period(rows).collect())
    pre = sorted(r.request_id for r in corpus.pre_period(rows).collect())
    assert post == [2, 3, 5]
    assert pre == [1, 2, 6, 6]


def test_cutover_split_is_disjoint(spark):
    reqs = requests(
        spark,
        [
            (1, "T", "2022-06-26 23:59:59", "Open", "x"),
            (2, "T", "2022-06-27 00:00:00", "Open", ""),
            (3, "T", None, "Open", "x"),
            (4, "T", "2022-07-01 00:00:00", "Open", None),
        ],
    )
    got = {r.servreqid: r.side for r in corpus.cutover_split(current_versions(reqs)).collect()}
    assert got == {1: "pre", 2: "post"}


def test_question_coverage_nulls_not_zero(spark):
    reqs = requests(
        spark,
        [(1, "A", None, "Open", None), (2, "B", None, "Open", None), (3, None, None, "Open", None)],
    )
    ans = answers(spark, [(1, Q, "x"), (1, "Other", None), (2, "Other", "y"), (3, Q, "z")])
    got = {r.request_type: (r.question, r.t1cnt, r.t2cnt) for r in corpus.question_coverage(current_versions(reqs), ans).collect()}
    assert got == {"A": (Q, 2, 1), "B": (None, 1, None), None: (None, 1, None)}


def _codes(spark):
    rows = [("v2", 0, "CSR-General Inquiry"), ("v2", 4, "Abandoned Vehicle"), ("v2", 9, "HSG-Unauthorized Encampment")]
    rows += [("v1", 1, "HSG-Unauthorized Encampment"), ("v1", 2, "TRN-Abandoned Vehicle"), ("v1", 9, "UTL-Public Litter Can")]
    return spark.createDataFrame(rows, schemas.CATEGORY_CODES)


def _merges(spark):
    return spark.createDataFrame(
        [("TRN-Abandoned Vehicle", "Abandoned Vehicle"), ("POL-Abandoned Vehicle", "Abandoned Vehicle")],
        schemas.TYPE_MERGES,
    )


def test_merge_and_encode_drop_unknown_types(spark):
    df = spark.createDataFrame(
        [("1", "POL-Abandoned Vehicle"), ("2", "Unlisted Type"), ("3", "CSR-General Inquiry "), ("4", "CSR-General Inquiry")],
        "servreqid string, origid string",
    )
    encoded = encode_labels(merge_categories(df, _merges(spark)), _codes(spark))
    got = sorted((r.servreqid, r.id, r.label) for r in encoded.collect())
    assert got == [("1", "Abandoned Vehicle", 4), ("4", "CSR-General Inquiry", 0)]


def test_decode_uses_each_rows_dictionary_version(spark):
    df = spark.createDataFrame([("v2", 9), ("v1", 9), ("v1", 1), ("v2", 15)], "model_version string, newlabel int")
    got = sorted(
        (r.model_version, r.newlabel, r.newid)
        for r in decode_labels(df, _codes(spark), version_col="model_version").collect()
    )
    assert got == [
        ("v1", 1, "HSG-Unauthorized Encampment"),
        ("v1", 9, "UTL-Public Litter Can"),
        ("v2", 9, "HSG-Unauthorized Encampment"),
        ("v2", 15, None),
    ]


def test_crosswalk_matches_merged_names(spark):
    got = {r.category: (r.v1_code, r.v2_code) for r in code_crosswalk(_codes(spark), _merges(spark)).collect()}
    assert got["Abandoned Vehicle"] == (2, 4)
    assert got["UTL-Public Litter Can"] == (9, None)
    assert got["CSR-General Inquiry"] == (None, 0)


def test_override_only_for_target(spark):
    df = spark.createDataFrame(
        [("CSR-General Inquiry", "HSG-Unauthorized Encampment"), ("CSR-General Inquiry", "UTL-Graffiti"), ("CSR-General Inquiry", None)],
        "id string, newid string",
    )
    got = [r[0] for r in df.select(backfill.override_category()).collect()]
    assert got == ["HSG-Unauthorized Encampment", "CSR-General Inquiry", "CSR-General Inquiry"]


def test_argmax_first_position_wins_ties(spark):
    df = spark.createDataFrame([([1.0, 3.0, 3.0],), ([],), (None,), ([-2.0, -1.0],)], "s array<float>")
    assert [r[0] for r in df.select(argmax_label("s")).collect()] == [1, None, None, 1]


def test_report_line_escapes_to_one_line(spark):
    df = spark.createDataFrame([("a\\b\nc\rd | e", 9), ("x", None)], "text string, newlabel int")
    got = [r[0] for r in df.select(format_prediction("text", "newlabel")).collect()]
    assert got == ["Text: a\\\\b\\nc\\rd | e | Predicted Label: 9", "Text: x | Predicted Label: "]


def test_reclassification_estimate_sums_to_population(spark):
    sample = spark.createDataFrame([("A", "A"), ("A", "T"), ("B", "B"), ("B", "B")], "id string, final_type string")
    population = spark.range(10)
    rows = backfill.reclassification_estimate(sample, population).collect()
    assert abs(sum(r.estimated_rows for r in rows) - 10) < 1e-9
    assert {(r.id, r.final_type): r.n_sample for r in rows} == {("A", "A"): 1, ("A", "T"): 1, ("B", "B"): 2}


def test_corpus_keeps_request_without_answers(spark):
    got = _corpus(spark).where(F.col("request_id") == 5).collect()
    assert len(got) == 1 and got[0].answer is None


def test_requests_are_reduced_to_current_versions_once(spark):
    joined = _corpus(spark)
    joined.collect()
    assert "ReusedExchange" in joined._jdf.queryExecution().executedPlan().toString()


def test_corpus_keeps_a_request_without_an_id(spark):
    reqs = requests(spark, [(None, "T", "2022-06-26 00:00:00", "Open", "a"), (1, "T", "2022-06-26 00:00:00", "Open", "b")])
    joined = corpus.detail_text_corpus(current_versions(reqs), answers(spark, [(None, Q, "x"), (1, Q, "c")]))
    assert sorted(r.alldetails for r in joined.collect()) == ["a ", "b c"]


def test_both_periods_share_one_stored_corpus(spark):
    tables = SimpleNamespace(
        spark=spark,
        service_requests=requests(spark, [(1, "T", "2022-06-01 00:00:00", "Open", "old"), (2, "T", "2022-07-01 00:00:00", "Open", "new")]),
        request_answers=answers(spark, [(1, Q, "b")]),
        type_merges=spark.createDataFrame([], schemas.TYPE_MERGES),
        category_codes=spark.createDataFrame([("v2", 0, "T")], "model_version string, code int, category string"),
    )
    shared = jobs.TrainingData(tables, both_periods=True)
    assert shared.corpus is shared.corpus
    assert "Join" not in shared.pre_rows._jdf.queryExecution().optimizedPlan().toString()
    for data in (shared, jobs.TrainingData(tables)):
        assert [(r.servreqid, r.text) for r in data.unlabelled.collect()] == [("1", "old b")]
        assert [r.servreqid for r in data.post_split.collect()] == ["2"]
