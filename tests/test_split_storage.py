"""Split storage and delimited scans."""

from __future__ import annotations

import tempfile

from caseflow.sources.delimited import export_delimited, scan_csv
from caseflow.sources.snapshots import load_splits, save_splits


def test_save_and_load_splits(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/splits"
    df = spark.createDataFrame([("1", "train"), ("2", "test"), ("3", "train")], "servreqid string, split string")
    save_splits(df, path)
    assert sorted(r.servreqid for r in load_splits(spark, path, "train").collect()) == ["1", "3"]
    assert load_splits(spark, path).count() == 3


def test_scan_csv_infers_types(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/export"
    df = spark.createDataFrame([(1, "a|b"), (2, "c")], "n int, t string")
    export_delimited(df, path)
    back = scan_csv(spark, path, sep="|")
    assert dict(back.dtypes)["n"] == "int"
    assert sorted(tuple(r) for r in back.collect()) == [(1, "a|b"), (2, "c")]
