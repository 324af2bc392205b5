"""Delimited round trips, block reruns, resumption and typed loading."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from caseflow import schemas
from caseflow.plans.scoring import STORED_BLOCK, ScoringRun, run_log_path
from caseflow.sources.blocks import BlockStore
from caseflow.sources.delimited import read_delimited, write_delimited
from caseflow.sources.snapshots import load_typed_table, materialize

AWKWARD = [
    "  edge spaces  ",
    'a "quoted" word',
    "line one\nline two\r\nline three",
    "pipe | comma , backslash \\ tab \t end",
    "日本語のテキスト and emoji 🚧",
    "",
    " ",
    None,
]


def _scored(spark, n_blocks=3, per_block=4):
    rows = []
    for b in range(n_blocks):
        for i in range(per_block):
            text = AWKWARD[(b * per_block + i) % len(AWKWARD)] or "x"
            rows.append((str(1000 + b * 10 + i), text, "T", "T", 0, 9 if i % 2 else 0, "N", b, "T"))
    return spark.createDataFrame(
        rows,
        "servreqid string, text string, origid string, id string, label int, "
        "newlabel int, newid string, block_id int, final_type string",
    )


def test_csv_text_survives_round_trip(spark):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    df = spark.createDataFrame([(i, t) for i, t in enumerate(AWKWARD)], "k int, t string")
    for sep in [",", "|"]:
        write_delimited(df, f"{target}{sep == '|'}", sep=sep)
        back = read_delimited(spark, f"{target}{sep == '|'}", df.schema, sep=sep)
        got = dict((r.k, r.t) for r in back.collect())
        want = {i: (None if t == "" else t) for i, t in enumerate(AWKWARD)}
        assert got == want


def test_rerun_replaces_only_named_blocks(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = BlockStore(spark, root)
    scored = _scored(spark)
    store.write(scored)
    before = {b: sorted(os.listdir(f)) for b, f in [(b, f.replace("file:", "")) for b, f in store.block_folders()]}
    store.write(scored, [1])
    after = {b: sorted(os.listdir(f)) for b, f in [(b, f.replace("file:", "")) for b, f in store.block_folders()]}
    assert before[0] == after[0] and before[2] == after[2]
    assert before[1] != after[1]
    stored = store.read_blocks(STORED_BLOCK)
    assert stored.count() == scored.count()
    log = store.read_log().collect()
    assert sorted(r.block_id for r in log) == [0, 1, 1, 2]
    assert all(r.n_rows == 4 and r.elapsed_s > 0 for r in log)


def test_each_block_has_its_own_seconds_in_one_lasting_log(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run = ScoringRun(spark, root)
    rows = run.store.set_aside(_scored(spark, n_blocks=4, per_block=50))
    run.write_blocks(rows, by_block=True)
    first = {tuple(r) for r in run.store.read_log().collect()}
    assert len({r[-1] for r in first}) == len(first) == 4
    run.write_blocks(rows, [2], by_block=True)
    log = {tuple(r) for r in run.store.read_log().collect()}
    assert first < log and [r[0] for r in log - first] == [2]
    # Another run adds to the log of all runs and leaves this one's rows alone.
    ScoringRun(spark, f"{root}/other").write_blocks(rows, [0], by_block=True)
    everything = spark.read.parquet(run_log_path(spark)).where(F.col("run").contains(os.path.basename(root)))
    assert everything.groupBy("run").count().count() == 2
    assert {tuple(r) for r in run.store.read_log().collect()} == log


def test_resume_after_stop_and_interrupted_block(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run = ScoringRun(spark, root)
    scored = _scored(spark, n_blocks=4)
    blocks = [0, 1, 2, 3]
    assert run.store.resume(scored, blocks, max_blocks=1) == [0]
    # A block whose write was cut short: files on storage but no log row.
    half = scored.where((F.col("block_id") == 1) & (F.col("newlabel") == 0))
    half.write.mode("overwrite").option("header", "true").csv(run.store.block_path(1))
    assert run.store.resume(scored, blocks) == [1, 2, 3]
    assert run.store.resume(scored, blocks) == []
    got = sorted(tuple(r) for r in run.stored_rows().collect())
    want = sorted(tuple(r) for r in scored.collect())
    assert got == want


def test_consolidation_matches_columns_by_name(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run = ScoringRun(spark, root)
    scored = _scored(spark, n_blocks=2)
    run.write_blocks(scored, [0])
    # Another tool wrote block 1 with its columns in another order.
    reordered = scored.where("block_id = 1").select("newid", "text", "servreqid", "final_type", "label", "id", "origid", "newlabel")
    write_delimited(reordered, run.store.block_path(1))
    out = run.consolidate()
    cols = ["servreqid", "text", "origid", "id", "label", "newlabel", "newid"]
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in scored.select(*cols).collect())


def test_typed_load_binds_by_name_and_replaces(spark):
    export = spark.createDataFrame(
        [("x", "1", "b", "a", 3, 4, "n")], "text string, servreqid string, extra string, id string, label int, newlabel int, newid string"
    )
    load_typed_table(export, "typed_load_test", schemas.RECLASS_RESULTS)
    table = load_typed_table(export, "typed_load_test", schemas.RECLASS_RESULTS)
    rows = table.collect()
    assert table.columns == schemas.RECLASS_RESULTS.fieldNames()
    assert [tuple(r) for r in rows] == [("1", "x", "a", 3, 4, "n")]


def test_table_is_stored_over_a_folder_left_by_another_session(spark):
    first = materialize(spark.range(3).toDF("n"), "left_over_test")
    assert first.count() == 3
    # A session that has lost its catalog finds the old folder but no table.
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    spark.range(1).write.parquet(f"{warehouse}/left_over_test")
    spark.sql("DROP TABLE left_over_test")
    assert materialize(spark.range(5).toDF("n"), "left_over_test").count() == 5
    assert materialize(spark.range(6).toDF("n"), "left_over_test").count() == 6


def test_delimited_files_keep_microseconds(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/times"
    df = spark.sql("SELECT timestamp_ntz'2022-01-01 10:00:00.123456' AS at UNION ALL SELECT timestamp_ntz'2022-01-01 10:00:00'")
    write_delimited(df, path)
    assert sorted(map(tuple, read_delimited(spark, path, df.schema).collect())) == sorted(map(tuple, df.collect()))
