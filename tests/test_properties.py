"""Laws that hold whatever the data: partition independence, override range, split completeness."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st

from caseflow import jobs
from caseflow.operators.latest import current_versions
from caseflow.plans import backfill, training_data
from caseflow.sources.tables import Tables


def test_current_versions_ignore_partitioning(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "odd"))
    a = {tuple(r) for r in current_versions(t.service_requests.repartition(1)).collect()}
    b = {tuple(r) for r in current_versions(t.service_requests.repartition(13, "status")).collect()}
    assert a == b


def test_splits_are_disjoint_and_complete(spark, data_root):
    data = jobs.TrainingData(Tables(spark, os.path.join(data_root, "odd")))
    post = data.post_split
    train, test = post.where("split = 'train'"), post.where("split = 'test'")
    n = post.count()
    assert train.count() + test.count() == n
    assert train.count() == round(0.8 * n)  # Python rounds halves to even, as the split does
    encoded = training_data.encode_period(data.post_rows, data.t.type_merges, data.t.category_codes)
    assert sorted(tuple(r) for r in train.unionByName(test).drop("split").collect()) == sorted(
        tuple(r) for r in encoded.collect()
    )


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["A", "B", None]), st.sampled_from(["HSG-Unauthorized Encampment", "A", "C", None])), max_size=20))
def test_override_yields_old_type_or_target(spark, pairs):
    df = spark.createDataFrame(pairs, "id string, newid string")
    for row in df.select("id", "newid", backfill.override_category().alias("final")).collect():
        assert row.final in (row.id, "HSG-Unauthorized Encampment")
        assert (row.final == "HSG-Unauthorized Encampment") == (row.newid == "HSG-Unauthorized Encampment") or row.id == "HSG-Unauthorized Encampment"
