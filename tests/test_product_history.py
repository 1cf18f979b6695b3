"""Checks and histories read from change feeds, against plain loops over random made-up feeds."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tributary.plans import product_history
from tributary.plans.products import silver_current_state_job

ROW = "country string, product_name string, price bigint, profit bigint, quantity bigint"
FEED = f"_commit_version bigint, _change_type string, {ROW}"
KINDS = ("insert", "update_preimage", "update_postimage", "delete")


def test_feed_check_counts_with_a_floor_at_zero(spark):
    rng = random.Random(8)
    row = lambda: (rng.choice(["Peru", None]), rng.choice("ab"), rng.choice([1, None]), 2, 3)
    base = [row() for _ in range(10)]
    feed = [(rng.randrange(1, 60), rng.choice(KINDS), *row()) for _ in range(600)]
    have, want, faults = Counter(base), {}, Counter()
    for version in sorted({f[0] for f in feed}):
        own = [f for f in feed if f[0] == version]
        gone, come = ([f[2:] for f in own if f[1] in kinds] for kinds in (KINDS[1::2], KINDS[::2]))
        for r in gone:
            if have[r]:
                have[r] -= 1
            else:
                faults[version, r] += 1
        have.update(come)
        want[version] = len(gone), len(come), sum(n for (v, _), n in faults.items() if v == version)
    changes = spark.createDataFrame(feed, FEED)
    unmatched = product_history.unmatched_removals(spark.createDataFrame(base, ROW), changes)
    assert {(r[0], tuple(r[1:6])): r.copies for r in unmatched.collect()} == faults
    assert {r[0]: tuple(r[1:]) for r in product_history.change_feed_check(changes, unmatched).collect()} == want


def test_open_periods_are_the_current_rows(spark, sf001):
    open_rows = product_history.product_validity_history_job(spark, sf001).where("valid_to IS NULL")
    now = silver_current_state_job(spark, sf001).distinct()
    columns = product_history.COLUMNS
    assert sorted(map(str, open_rows.select(columns).collect())) == sorted(map(str, now.select(columns).collect()))
    assert product_history.change_feed_check_job(spark, sf001).where("n_unmatched > 0").count() == 0


def test_two_states_in_one_version_are_refused(spark):
    feed = spark.createDataFrame([(1, "insert", "Peru", "a", 1, 1, 1), (1, "insert", "Peru", "a", 2, 1, 1)], FEED)
    commits = spark.createDataFrame([], "commit_version bigint, commit_ts timestamp_ntz")
    with pytest.raises(Exception, match="two different states"):
        product_history.product_validity(spark.createDataFrame([], ROW), feed, commits).collect()


def test_renamed_keys_are_paired(spark):
    pair = lambda v, old, new: [(v, "update_preimage", *old, 1, 1, 1), (v, "update_postimage", *new, 1, 1, 1)]
    feed = [
        *pair(1, ("Peru", "a"), ("Chile", "z")),  # the only one of its version
        *pair(2, ("Peru", "a"), ("Peru", "A")), *pair(2, ("Peru", "b"), ("Peru", "c")), *pair(2, ("Peru", "k"), ("Peru", "k")),
        *pair(3, (None, "a"), (None, "A")), (3, "delete", "Peru", "q", 1, 1, 1), (4, "update_preimage", "Peru", "x", 1, 1, 1),
    ]
    got = {tuple(r) for r in product_history.key_changes(spark.createDataFrame(feed * 2, FEED)).collect()}
    assert got == {
        (1, "Peru", "a", "Chile", "z"), (2, "Peru", "a", "Peru", "A"), (2, "Peru", "b", None, None), (2, None, None, "Peru", "c"),
        (3, None, "a", None, "A"), (4, "Peru", "x", None, None),
    }
