"""Change capture, feed replay, literal merge, keyed refresh and upsert."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tributary.operators.changes import (
    TrackedTable,
    capture_delete,
    capture_insert,
    capture_update,
    read_changes,
    replay,
    version_diff,
)
from tributary.operators.merge import (
    DuplicateKeyError,
    MergeConflictError,
    WhenMatched,
    WhenNotMatched,
    keyed_upsert,
    literal_merge_history,
    merge_into,
)
from tributary.plans import products as PR

SILVER = "country string, product_name string, price bigint, profit bigint, quantity bigint"
FEED = "_commit_version bigint, _change_type string, " + SILVER
COLS = PR.PRODUCT_COLUMNS


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def seed(spark):
    return spark.createDataFrame(
        [("USA", "Product1", 10, 100, 1000), ("India", "Product2", 15, 150, 1500), ("Mexico", "Product3", 20, 200, 2000)],
        SILVER,
    )


def scenario_feed(spark):
    return spark.createDataFrame(
        [
            (2, "insert", "France", "product4", 34, 56, 7653),
            (3, "update_preimage", "USA", "Product1", 10, 100, 1000),
            (3, "update_postimage", "USA", "Product1", 10, 200, 1000),
            (4, "delete", "Mexico", "Product3", 20, 200, 2000),
        ],
        FEED,
    )


def literal(target, source):
    return literal_merge_history(
        target, source, PR.KEY,
        insert_values=lambda s: [F.col("country"), F.col("product_name"), F.col("price"),
                                 (F.col("price") * F.col("quantity")).alias("net_profit")],
        update_value=("net_profit", F.col("price") * F.col("quantity")),
    )


def test_capture_and_replay(spark, scratch):
    table = TrackedTable(spark, f"{scratch}/silver")
    state = table.create(seed(spark), version=0)
    table.enable_change_capture(version=1)
    new = spark.createDataFrame([("France", "product4", 34, 56, 7653)], SILVER)
    state = table.commit(2, *capture_insert(state, new), "WRITE", {})
    state = table.commit(3, *capture_update(state, F.col("country") == "USA", {"profit": F.lit(200)}), "UPDATE", {})
    state = table.commit(4, *capture_delete(state, F.col("product_name") == "Product3"), "DELETE", {})
    feed = table.changes(1)
    assert bag(feed.select("_commit_version", "_change_type", *COLS)) == bag(scenario_feed(spark))
    assert bag(replay(seed(spark), feed, COLS)) == bag(state)
    # Every version can be rebuilt from the baseline and the feed.
    for v in (2, 3, 4):
        assert bag(replay(seed(spark), feed, COLS, upto_version=v)) == bag(table.snapshot(v))
    history = {r["commit_version"]: r["operation"] for r in table.history().collect()}
    assert history == {0: "CREATE OR REPLACE TABLE AS SELECT", 1: "SET TBLPROPERTIES", 2: "WRITE", 3: "UPDATE", 4: "DELETE"}
    assert read_changes(feed, 99).count() == 0


def test_changes_are_kept_only_once_capture_is_enabled(spark, scratch):
    table = TrackedTable(spark, f"{scratch}/silver")
    state = table.create(seed(spark), version=0)
    state = table.commit(1, *capture_delete(state, F.col("country") == "USA"), "DELETE", {})
    assert table.changes().count() == 0
    table.enable_change_capture(version=2)
    feed = table.changes()
    assert feed.count() == 0 and set(COLS) < set(feed.columns)
    table.commit(3, *capture_delete(state, F.lit(True)), "DELETE", {})
    assert {r["_commit_version"] for r in table.changes().collect()} == {3}


def test_update_emits_both_images_even_when_unchanged(spark):
    state = spark.createDataFrame([("USA", "P", 1, 200, 1), (None, "Q", 1, 5, 1)], SILVER)
    new_state, changes = capture_update(state, F.col("country") == "USA", {"profit": F.lit(200)})
    assert bag(changes.select("_change_type")) == Counter({("update_preimage",): 1, ("update_postimage",): 1})
    assert bag(new_state) == bag(state)


def test_replay_fails_on_missing_row(spark):
    feed = spark.createDataFrame([(5, "delete", "Nowhere", "X", 1, 1, 1)], FEED)
    with pytest.raises(Exception, match="removes a row that is not in the table"):
        replay(seed(spark), feed, COLS).collect()


def test_literal_merge_scenario(spark):
    gold = PR.gold_transform(seed(spark))
    source = scenario_feed(spark).where(F.col("_change_type") != "update_preimage")
    once = {r["country"]: r["net_profit"] for r in literal(gold, source).collect()}
    assert once == {"USA": 10000, "India": 225000, "France": 260202}
    twice = literal(literal(gold, source), source).collect()
    assert {r["country"]: r["net_profit"] for r in twice}["Mexico"] == 40000


def test_gold_load_rejects_a_repeated_key(spark, scratch):
    # Made-up rows: the repeated key need not occur in any later change.
    silver = spark.createDataFrame([("Peru", "lamp", 1, 2, 3), ("Peru", "lamp", 4, 5, 6)], SILVER)
    with pytest.raises(DuplicateKeyError, match="lamp"):
        PR.load_gold(PR.gold_table(spark, f"{scratch}/gold", rows=2), silver)
    assert not os.path.exists(f"{scratch}/gold")


def test_literal_merge_updates_to_null(spark):
    # Made-up update without a quantity.
    target = PR.gold_transform(spark.createDataFrame([("Peru", "lamp", 1, 2, 3)], SILVER))
    source = spark.createDataFrame([(7, "update_postimage", "Peru", "lamp", 1, 2, None)], FEED)
    assert bag(literal(target, source)) == Counter({("Peru", "lamp", 1, None): 1})


def test_merge_into_clauses_and_conflicts(spark):
    target = PR.gold_transform(seed(spark))
    source = spark.createDataFrame(
        [(1, "update_postimage", "USA", "Product1", 10, 1, 7), (1, "delete", "Mexico", "Product3", 0, 0, 0),
         (1, "insert", None, "NullKey", 5, 5, 5)],
        FEED,
    )
    out = merge_into(
        target, source, PR.KEY,
        matched=[WhenMatched("update", F.col("s._change_type") == "update_postimage",
                             {"net_profit": F.col("s.price") * F.col("s.quantity")}),
                 WhenMatched("delete", F.col("s._change_type") == "delete")],
        not_matched=WhenNotMatched({"country": F.col("s.country"), "product_name": F.col("s.product_name"),
                                    "price": F.col("s.price"), "net_profit": F.col("s.price") * F.col("s.quantity")}),
    )
    assert bag(out) == Counter({("USA", "Product1", 10, 70): 1, ("India", "Product2", 15, 225000): 1,
                                (None, "NullKey", 5, 25): 1})
    dup = source.unionByName(source.where(F.col("country") == "USA"))
    with pytest.raises(MergeConflictError):
        merge_into(target, dup, PR.KEY, matched=[WhenMatched("delete")])
    up = keyed_upsert(target, PR.gold_transform(spark.createDataFrame([("USA", "Product1", 1, 1, 1)], SILVER)), PR.KEY)
    assert {r["country"]: r["net_profit"] for r in up.collect()}["USA"] == 1


def brute_force_literal(spark, target, source):
    versions = sorted({r[0] for r in source.select("_commit_version").collect()})
    t = target
    for v in versions:
        s = source.where(F.col("_commit_version") == v)
        t = merge_into(
            t, s, PR.KEY,
            matched=[WhenMatched("update", F.col("s._change_type") == "update_postimage",
                                 {"net_profit": F.col("s.price") * F.col("s.quantity")}),
                     WhenMatched("delete", F.col("s._change_type") == "delete")],
            not_matched=WhenNotMatched({"country": F.col("s.country"), "product_name": F.col("s.product_name"),
                                        "price": F.col("s.price"),
                                        "net_profit": F.col("s.price") * F.col("s.quantity")}),
        )
        t = spark.createDataFrame(t.collect(), t.schema)
    return t


@pytest.mark.parametrize("seed_value", [1, 2, 3])
def test_literal_merge_equals_version_loop(spark, seed_value):
    rnd = random.Random(seed_value)
    keys = [("USA", f"p{i}") for i in range(6)] + [(None, "n")]
    base = [(c, p, rnd.randint(1, 9), rnd.randint(1, 9), rnd.randint(1, 9)) for c, p in keys[:4]]
    feed = []
    for v in range(1, 12):
        used = set()
        for _ in range(rnd.randint(1, 3)):
            c, p = rnd.choice(keys)
            if (c, p) in used and c is not None:
                continue  # one source row per alive key and version
            used.add((c, p))
            kind = rnd.choice(["insert", "update_postimage", "delete"])
            feed.append((v, kind, c, p, rnd.randint(1, 9), rnd.randint(1, 9), rnd.randint(1, 9)))
    target = PR.gold_transform(spark.createDataFrame(base, SILVER))
    source = spark.createDataFrame(feed, FEED)
    assert bag(literal(target, source)) == bag(brute_force_literal(spark, target, source))


def test_version_diff_equals_state_difference(spark):
    feed = scenario_feed(spark)
    for lo, hi in ((0, 4), (2, 3), (3, 4), (4, 4)):
        before = replay(seed(spark), feed, COLS, upto_version=lo)
        after = replay(seed(spark), feed, COLS, upto_version=hi)
        added = bag(after.exceptAll(before))
        removed = bag(before.exceptAll(after))
        diff = version_diff(feed, COLS, lo, hi).collect()
        assert Counter({tuple(r[1:6]): r["copies"] for r in diff if r["change"] == "added"}) == added
        assert Counter({tuple(r[1:6]): r["copies"] for r in diff if r["change"] == "removed"}) == removed


def test_expand_copies_splits_hot_rows(spark):
    from tributary.operators.changes import expand_copies

    counted = spark.createDataFrame([("hot", 23), ("cold", 2), ("one", 1)], "k string, n bigint")
    got = Counter(r["k"] for r in expand_copies(counted, "n", chunk=5).collect())
    assert got == Counter({"hot": 23, "cold": 2, "one": 1})


def test_feed_hides_uncommitted_versions(spark, scratch):
    table = TrackedTable(spark, f"{scratch}/silver")
    state = table.create(seed(spark), version=0)
    table.enable_change_capture(version=0)
    new = spark.createDataFrame([("France", "product4", 34, 56, 7653)], SILVER)
    table.commit(1, *capture_insert(state, new), "WRITE", {})
    # Simulate a writer that wrote version 2's feed rows and died before logging the commit.
    _, changes = capture_insert(state, spark.createDataFrame([("Peru", "p", 1, 1, 1)], SILVER))
    changes.select(*COLS, F.lit(None).cast("timestamp_ntz").alias("_commit_timestamp"), "_change_type",
                   F.lit(2).cast("bigint").alias("_commit_version")).write.mode("append").partitionBy(
        "_commit_version").parquet(table.changes_path)
    assert [r["_commit_version"] for r in table.changes(0).collect()] == [1]


def test_literal_merge_on_the_tables_equals_version_loop(spark, sf001):
    target = PR.gold_transform(spark.read.parquet(f"{sf001}/product_base.parquet"))
    source = spark.read.parquet(f"{sf001}/product_changes.parquet").where(
        (F.col("_commit_version") >= PR.START_VERSION) & (F.col("_change_type") != "update_preimage")
    )
    assert bag(PR.gold_merge_literal_job(spark, sf001)) == bag(brute_force_literal(spark, target, source))
