"""Physical-plan checks: one pruned scan for the ledger, version pruning on the change feed,
no shuffle of the target in a refresh, and no Python evaluation outside the UDF job."""

from __future__ import annotations


from tributary.operators.changes import TrackedTable, capture_insert
from tributary.operators.merge import refresh_from_changes
from tributary.plans import employees as E
from tributary.plans import products as PR
from tributary.plans import profiles as P
from tributary.plans import statements as S


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ledger_is_one_pruned_scan(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/card_activity.parquet")
    text = plan(S.monthly_summary(lines))
    assert text.count("FileScan parquet") == 1
    assert "ReadSchema: struct<txn_date:string,amount:string>" in text
    bal = plan(S.statement_balance(lines))
    assert bal.count("FileScan parquet") == 1


def test_filters_reach_the_scan(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/card_activity.parquet")
    assert "StringStartsWith(description,AUTOPAY)" in plan(S.filter_prefix(lines, "AUTOPAY"))
    assert "StringEndsWith(description,FARE)" in plan(S.filter_suffix(lines, "FARE"))
    emp = spark.read.parquet(f"{sf001}/employees.parquet")
    assert "GreaterThan(months,5)" in plan(E.tenure_filter(emp))


def test_change_feed_prunes_versions(spark, scratch):
    table = TrackedTable(spark, f"{scratch}/t")
    state = table.create(spark.createDataFrame([("a", 1)], "k string, v bigint"), version=0)
    table.enable_change_capture(version=0)
    for v in (1, 2, 3):
        rows = spark.createDataFrame([(f"k{v}", v)], "k string, v bigint")
        state = table.commit(v, *capture_insert(state, rows), "WRITE", {})
    feed = table.changes(3)
    assert "PartitionFilters: [isnotnull(_commit_version" in plan(feed)
    assert feed.count() == 1


def test_refresh_does_not_shuffle_the_table(spark, sf001):
    gold = PR.gold_transform(spark.read.parquet(f"{sf001}/product_base.parquet"))
    feed = spark.read.parquet(f"{sf001}/product_changes.parquet").select(
        *PR.KEY, "_commit_version", "_change_type", "price", "profit", "quantity"
    )
    text = plan(refresh_from_changes(gold, feed, PR.KEY, PR.gold_transform))
    assert "BroadcastHashJoin" in text and "LeftAnti" in text


def test_python_runs_only_in_the_udf_job(spark, sf001):
    profiles = spark.read.parquet(f"{sf001}/profiles.parquet")
    builtins = [
        P.scores_array_functions, P.skills_tags_union, P.attributes_map_functions,
        P.payload_json_extract, P.address_flatten,
    ]
    for job in builtins:
        assert "EvalPython" not in plan(job(profiles))
    assert "ArrowEvalPython" in plan(P.profile_greeting_udf(profiles, str))


def test_pivot_values_are_given(spark):
    # With the values given, the pivot's columns exist even for labels no row carries.
    emp = spark.createDataFrame([("Ops", "M")], "dept string, gender string")
    assert E.gender_pivot(emp).columns == ["dept", "Female", "Male", "unknown"]


def test_feed_reads_push_the_version_bound(spark, sf001):
    text = plan(PR.cdc_read_changes_job(spark, sf001))
    assert "GreaterThanOrEqual(_commit_version,7)" in text
