"""Readers and catalog writes, plus the stream-fed summary and gold refresh."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tributary.operators.changes import TrackedTable, capture_delete, capture_insert
from tributary.plans import products as PR
from tributary.plans.statements import monthly_summary
from tributary.sources import catalog, files
from tributary.tables import fresh_database

EMP = "emp_id bigint, dept string, gender string, phone bigint, dob date, months int"


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def employees(spark):
    # Made-up employee rows with NULLs and a value above 32 bits.
    return spark.createDataFrame(
        [(1, "Sales", "M", 5550001938, dt.date(1988, 2, 29), 74), (2, None, None, None, None, None),
         (3000000000, "Research, Dev", "F", 1, dt.date(1990, 1, 2), 16)],
        EMP,
    )


def test_csv_round_trips(spark, scratch):
    df = employees(spark)
    df.write.option("header", True).option("emptyValue", "").csv(f"{scratch}/csv")
    inferred = files.read_csv_inferred(spark, f"{scratch}/csv")
    types = {f.name: f.dataType.simpleString() for f in inferred.schema.fields}
    assert types == {"emp_id": "bigint", "dept": "string", "gender": "string", "phone": "bigint", "dob": "date", "months": "int"}
    assert bag(inferred) == bag(df)
    text = files.read_csv_text(spark, f"{scratch}/csv")
    assert all(f.dataType.simpleString() == "string" for f in text.schema.fields)
    df.write.option("header", True).option("sep", ";").csv(f"{scratch}/semi")
    semi = files.read_delimited(spark, f"{scratch}/semi", ";")
    assert {r["dept"] for r in semi.collect()} == {"Sales", None, "Research, Dev"}


def test_json_lines(spark, scratch):
    employees(spark).write.json(f"{scratch}/json")
    got = files.read_json_lines(spark, f"{scratch}/json")
    assert got.columns == ["dept", "dob", "emp_id", "gender", "months", "phone"]
    assert {r["dob"] for r in got.collect()} == {"1988-02-29", None, "1990-01-02"}


def test_catalog_modes_widening_and_describe(spark):
    db = fresh_database(spark, "tests")
    base = spark.createDataFrame([("USA", "p", 1, 2, 3)], "country string, product_name string, price bigint, profit bigint, quantity bigint")
    more = spark.createDataFrame([("India", "q", 4, 5, 6)], base.schema)
    name = f"`{db}`.t"
    catalog.save_table(base, name, "overwrite")
    catalog.save_table(more, name, "ignore")
    assert spark.table(name).count() == 1
    with pytest.raises(catalog.TableExistsError):
        catalog.save_table(more, name, "error")
    catalog.save_table(more.select("quantity", "profit", "price", "product_name", "country"), name, "append")
    assert bag(spark.table(name)) == bag(base.unionByName(more))
    narrow = f"`{db}`.narrow"
    catalog.save_table(base.drop("quantity"), narrow, "overwrite")
    catalog.append_widening(spark, narrow, more)
    assert bag(spark.table(narrow)) == Counter({("USA", "p", 1, 2, None): 1, ("India", "q", 4, 5, 6): 1})
    described = [tuple(r) for r in catalog.describe_columns(spark, name).collect()]
    assert described[0] == (1, "country", "string") and described[-1] == (5, "quantity", "bigint")


def test_gold_stream_refresh_equals_batch_refresh(spark, scratch):
    feed_schema = "_commit_version bigint, _commit_timestamp timestamp_ntz, _change_type string, country string, product_name string, price bigint, profit bigint, quantity bigint"
    ts = dt.datetime(2024, 1, 1)
    versions = [
        [(2, ts, "insert", "France", "product4", 34, 56, 7653)],
        [(3, ts, "update_preimage", "USA", "Product1", 10, 100, 1000), (3, ts, "update_postimage", "USA", "Product1", 10, 200, 1000)],
        [(4, ts, "delete", "Mexico", "Product3", 20, 200, 2000)],
    ]
    for i, rows in enumerate(versions):
        spark.createDataFrame(rows, feed_schema).coalesce(1).write.parquet(f"{scratch}/feed/v{i}")
        for root, _, names in os.walk(f"{scratch}/feed/v{i}"):
            for n in names:
                t = (1_700_000_000 + i * 60) * 10**9
                os.utime(os.path.join(root, n), ns=(t, t))
    seed = spark.createDataFrame(
        [("USA", "Product1", 10, 100, 1000), ("India", "Product2", 15, 150, 1500), ("Mexico", "Product3", 20, 200, 2000)],
        "country string, product_name string, price bigint, profit bigint, quantity bigint",
    )
    PR.gold_table(spark, f"{scratch}/gold").write(PR.gold_transform(seed), applied_version=0)
    got = PR.gold_stream_refresh(spark, f"{scratch}/feed", f"{scratch}/gold", f"{scratch}/cp")
    assert {r["country"]: r["net_profit"] for r in got.collect()} == {"USA": 200000, "India": 225000, "France": 428568}
    again = PR.gold_stream_refresh(spark, f"{scratch}/feed", f"{scratch}/gold", f"{scratch}/cp")
    assert bag(again) == bag(got)


def test_gold_stream_applies_a_version_that_spans_batches(spark, scratch):
    price = "10L price, 3L profit, 1L quantity"
    feed = spark.range(0, 130, 1, 130).selectExpr(
        "2L _commit_version", "timestamp_ntz'2024-01-01' _commit_timestamp", "'insert' _change_type",
        "'Peru' country", "concat('item', id) product_name", *price.split(", ")
    )
    feed.write.parquet(f"{scratch}/feed/v2")
    seed = spark.range(1).selectExpr("'Peru' country", "'first' product_name", *price.split(", "))
    PR.gold_table(spark, f"{scratch}/gold").write(PR.gold_transform(seed), applied_version=0)
    for _ in range(2):  # the second run finds nothing new
        assert PR.gold_stream_refresh(spark, f"{scratch}/feed", f"{scratch}/gold", f"{scratch}/cp").count() == 131


def test_gold_stream_applies_the_feed_of_a_tracked_table(spark, scratch):
    seed = spark.createDataFrame([("Peru", "lamp", 10, 3, 2), ("Peru", "rug", 20, 5, 1)], "country string, product_name string, price bigint, profit bigint, quantity bigint")
    silver = TrackedTable(spark, f"{scratch}/silver")
    state = silver.create(seed)
    silver.enable_change_capture(version=1)
    PR.load_gold(PR.gold_table(spark, f"{scratch}/gold"), seed)
    refreshed = lambda: bag(PR.gold_stream_refresh(spark, silver.changes_path, f"{scratch}/gold", f"{scratch}/cp"))
    new = spark.createDataFrame([("Chile", "cup", 4, 1, 7)], seed.schema)
    state = silver.commit(2, *capture_insert(state, new), "WRITE", {})
    assert refreshed() == bag(PR.gold_transform(state))
    state = silver.commit(3, *capture_delete(state, F.col("product_name") == "rug"), "DELETE", {})
    assert refreshed() == refreshed() == bag(PR.gold_transform(state))


def test_change_rows_without_a_version_stop_the_stream(spark, scratch):
    spark.sql("SELECT 'insert' _change_type, 'Peru' country, 'cup' product_name, 1L price, 1L profit, 1L quantity").write.parquet(f"{scratch}/feed")
    PR.gold_table(spark, f"{scratch}/gold").write(spark.sql("SELECT 'a' country, 'b' product_name, 1L price, 1L net_profit"), applied_version=0)
    with pytest.raises(Exception, match="no version"):
        PR.gold_stream_refresh(spark, f"{scratch}/feed", f"{scratch}/gold", f"{scratch}/cp")


def test_command_line_runner(spark, sf001, scratch):
    from tributary.__main__ import jobs, main

    assert {"statement_monthly_summary", "gold_refresh", "employee_clean"} <= set(jobs())
    assert main(["statement_balance", sf001, f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() == 1
