"""States, waiting times and paths of hand-made and random activities against plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from caseflow.plans import progress

from rows import activities, requests, ts


def test_state_is_that_of_the_start(spark):
    made = requests(spark, [
        (1, "a", None, "Open", None, "2022-01-01", "2022-01-09"), (1, "b", None, "Closed", None, "2022-01-05 10:00:00", "2022-01-06"),
        (1, "c", None, "Open", None, "2022-01-05 10:00:00", "2022-01-05"), (1, None, None, "Closed", None, "2022-01-05 10:00:00", "2022-01-06"),
        (2, "a", None, "Open", None, "2022-01-05", "2022-01-09"),
    ])
    starts = [(1, "2022-01-05 09:00:00"), (1, "2022-01-05 10:00:00"), (1, "2022-01-05 10:00:00"), (1, "2023-01-01"), (1, "2021-12-31"), (2, "2022-01-04"), (3, "2022-01-04")]
    out = progress.activity_request_state(made, activities(spark, [(r, 1, None, s) for r, s in starts]))
    got = Counter((r.request_id, r.activity_created_at, r.version_updated_at, r.status, r.request_type) for r in out.collect())
    # Of equal versions the last by type stands, and no type comes last.
    late = (ts("2022-01-05 10:00:00"), "Closed", None)
    states = [(ts("2022-01-01"), "Open", "a"), late, late, late, *[(None, None, None)] * 3]
    assert got == Counter((r, ts(s), *state) for (r, s), state in zip(starts, states))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_states_and_hours_equal_plain_search(spark, seed):
    rng = random.Random(seed)
    at = lambda: dt.datetime(2022, 1, 1) + dt.timedelta(hours=rng.randint(0, 150))
    created = {i: at() for i in range(20)}
    versions = [(i, rng.choice("ab"), created[i], at(), s) for i in created for s in range(rng.randint(1, 3))]
    acts = [(rng.choice([0, rng.randrange(22)]), i, at(), at()) for i in range(200)]
    req = requests(spark, [(i, t, str(c), f"s{s}", None, str(u), str(u)) for i, t, c, u, s in versions])
    act = activities(spark, [(r, i, str(end), str(start)) for r, i, start, end in acts + acts[:30]])
    for r in progress.activity_request_state(req, act).collect():
        known = [(u, u, f"s{s}", t) for i, t, _, u, s in versions if i == r.request_id and u <= r.activity_created_at]
        want = max(known, default=(None,) * 4)
        assert (r.version_updated_at, r.status, r.request_type) == (want[0], want[2], want[3])
    hours = {}
    current = [(i, "even" if i % 2 == 0 else None, str(c), "Open", None) for i, c in created.items()]
    for i, c in created.items():
        spans = [(max(s, c), e) for r, _, s, e in acts if r == i and e > s and e > c]
        if spans:
            first, last = min(spans)[0], max(e for _, e in spans)
            ticks = [first + dt.timedelta(hours=h) for h in range(int((last - first).total_seconds() // 3600))]
            busy = sum(any(s <= t < e for s, e in spans) for t in ticks)
            hours.setdefault("even" if i % 2 == 0 else None, []).append(((first - c).total_seconds() / 3600, busy, len(ticks) - busy))
    got = {r.request_type: tuple(r)[1:] for r in progress.waiting_and_work_time_by_type(requests(spark, current), act).collect()}
    assert got == {t: (len(h), *[pytest.approx(sum(x) / len(h)) for x in zip(*h)]) for t, h in hours.items()}


def follows(path, steps):
    rest = iter(steps)
    return all(step in rest for step in path)


def test_needed_steps_keep_all_short_paths():
    rng = random.Random(1)
    for _ in range(60):
        steps = rng.choices("abc", [6, 3, 1], k=rng.randint(0, 60))
        for longest in (1, 2, 4):
            kept = progress.needed_steps(steps, longest)
            assert all(
                follows(p, steps) == follows(p, kept) for n in range(1, longest + 1) for p in itertools.product("abc", repeat=n)
            )
            assert len(kept) <= 3 * 3 * longest


def test_paths_equal_counting_all(spark):
    rng = random.Random(4)
    steps = {i: rng.choices(["Call", "Visit", "Close"], k=rng.randint(1, 5)) for i in range(60)}
    # One request holds most of the rows.
    steps[0] = rng.choices(["Call", "Visit"], k=2000)
    rows = [(i, k, None, str(dt.datetime(2022, 1, 1) + dt.timedelta(minutes=7 * k)), s) for i, own in steps.items() for k, s in enumerate(own)]
    out = progress.frequent_activity_paths(activities(spark, rows + rows[:99]), percent=20).collect()
    every = [p for n in range(1, 6) for p in itertools.product(["Call", "Visit", "Close"], repeat=n)]
    counts = {p: sum(follows(p, own) for own in steps.values()) for p in every}
    assert {tuple(r.path): (r.n_requests, r.share) for r in out} == {p: (n, n / 60) for p, n in counts.items() if n >= 12}
    assert progress.frequent_activity_paths(activities(spark, rows).where("request_id < 9")).count() == 0


def test_steps_at_the_same_time_follow_their_ids(spark):
    rows = [(i, k, done, "2022-01-01", s) for i in range(10) for k, done, s in [(None, None, "d"), (2, None, "c"), (2, "2022-01-02", "b"), (1, None, "a")]]
    out = progress.frequent_activity_paths(activities(spark, rows)).collect()
    assert max((r.path for r in out), key=len) == list("abcd") and len(out) == 15


def test_paths_read_activities_once_and_count_repeated_rows_once(spark):
    rows = [(i, k, None, "2022-01-01", s) for i in range(12) for k, s in [(None, "b"), (1, "a")]]
    read = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def noted(request_id):
        read.add(1)
        return request_id

    # Every row comes three times, in several partitions.
    given = activities(spark, rows * 3).repartition(4).withColumn("request_id", noted("request_id"))
    out = progress.frequent_activity_paths(given).collect()
    assert {tuple(r.path): (r.n_requests, r.share) for r in out} == {p: (12, 1.0) for p in [("a",), ("b",), ("a", "b")]}
    assert read.value == 3 * len(rows)
