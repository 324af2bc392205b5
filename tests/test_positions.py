"""Parallel row positions equal a brute-force numbering and ignore partitioning."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caseflow.operators.positions import number_within_groups, with_positions
from caseflow.plans.training_data import block_manifest, split_exact

rows_strategy = st.lists(
    st.tuples(st.sampled_from([1, 2, 3, None]), st.one_of(st.none(), st.integers(0, 5)), st.text(max_size=3)),
    max_size=60,
)


@settings(max_examples=12, deadline=None)
@given(rows_strategy, st.integers(1, 7), st.sampled_from([0, 5, 10**6]))
def test_numbering_matches_brute_force(spark, rows, parts, hot_rows):
    df = spark.createDataFrame(rows, "g int, v int, t string").repartition(parts)
    got = number_within_groups(
        df, ["g"], [F.col("v").asc_nulls_last()], "n", "size", num_partitions=parts, hot_rows=hot_rows
    )
    out = got.collect()
    groups = {}
    for r in out:
        groups.setdefault(r.g, []).append(r)
    for g, members in groups.items():
        members.sort(key=lambda r: r.n)
        assert [r.n for r in members] == list(range(1, len(members) + 1))
        values = [r.v for r in members]
        assert values == sorted(values, key=lambda v: (v is None, v))
        assert {r.size for r in members} == {len(members)}
    assert len(out) == len(rows)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(0, 20), max_size=80), st.integers(1, 9))
def test_positions_are_a_permutation(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "v int").repartition(parts)
    got = with_positions(df, [F.col("v")], "idx", "n", num_partitions=parts).collect()
    assert sorted(r.idx for r in got) == list(range(len(values)))
    assert all(r.n == len(values) for r in got)
    assert [r.v for r in sorted(got, key=lambda r: r.idx)] == sorted(values)


def test_exact_split_sizes_half_even(spark):
    for n, want in [(7, 6), (13, 10), (5, 4), (0, 0), (1, 1), (2, 2)]:
        df = spark.createDataFrame(
            [(str(i), f"t{i % 3}", "o", "x", 0) for i in range(n)],
            "servreqid string, text string, origid string, id string, label int",
        )
        got = split_exact(df, 0.8, 42).where("split = 'train'").count()
        assert got == want, (n, got)
    half = spark.createDataFrame(
        [(str(i), "t", "o", "x", 0) for i in range(5)],
        "servreqid string, text string, origid string, id string, label int",
    )
    assert split_exact(half, 0.5, 42).where("split = 'train'").count() == 2


def test_split_does_not_depend_on_partitioning(spark):
    base = spark.createDataFrame(
        [(str(i % 40), f"text {i}", "o", "x", i % 3) for i in range(200)],
        "servreqid string, text string, origid string, id string, label int",
    )
    a = {tuple(r) for r in split_exact(base.repartition(1), 0.8, 42).collect()}
    b = {tuple(r) for r in split_exact(base.repartition(7), 0.8, 42, ).collect()}
    assert a == b


def test_block_manifest_for_the_large_run(spark):
    blocks = block_manifest(spark.range(305_971)).orderBy("block_id").collect()
    assert len(blocks) == 62
    assert (blocks[-1].start_row, blocks[-1].end_row, blocks[-1].n_rows) == (305_000, 305_971, 971)
    assert all(b.n_rows == 5000 for b in blocks[:-1])
    assert block_manifest(spark.range(0)).count() == 0


def test_split_picks_the_smallest_seeded_hashes(spark):
    from caseflow.operators.copies import number_copies
    from caseflow.plans.training_data import ENCODED_COLS, seeded_order

    rows = [(str(i % 50), f"text {i % 70}", "o", "x", i % 3) for i in range(400)]
    df = spark.createDataFrame(rows, "servreqid string, text string, origid string, id string, label int")
    split = split_exact(df, 0.8, 42)
    numbered = number_copies(df.select(*ENCODED_COLS))
    keyed = numbered.select(*ENCODED_COLS, seeded_order([*ENCODED_COLS, "_copy"], 42).alias("k")).collect()
    keyed.sort(key=lambda r: r.k)
    k = round(0.8 * len(rows))
    want = sorted(tuple(r)[:5] for r in keyed[:k])
    got = sorted(tuple(r)[:5] for r in split.where("split = 'train'").collect())
    assert got == want
    assert split.count() == len(rows)
