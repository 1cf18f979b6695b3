"""Schema-evolving ingestion of landed CSV files, under every drift mode and across restarts."""

from __future__ import annotations

import glob
import json
import os

import pytest

from tributary.sources.files import landing_inventory, read_csv_declared
from tributary.streaming.landing import RUN_SETTINGS, IngestOptions, LandingIngest, SchemaEvolutionError
from tributary.streaming.schema_drift import schema_drift

# Made-up landing files: reordered, missing and added columns, a bad value, a quoted comma.
FILES = [
    ("f1.csv", "Emp_id,Dept,Months\n1,Sales,4\n"),
    ("f2.csv", "Months,Emp_id,Dept\n20,2,Legal\n"),
    ("f3.csv", "Emp_id,Months\n3,many\n"),
    ("f4.csv", 'Emp_id,Dept,Months,City\n4,"Research, Dev",9,Oslo\n'),
]


def land(folder, files, start=0):
    os.makedirs(folder, exist_ok=True)
    for i, (name, body) in enumerate(files):
        path = os.path.join(folder, name)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(body)
        t = (1_700_000_000 + (start + i) * 60) * 10**9
        os.utime(path, ns=(t, t))


def job(spark, scratch, mode, **kw):
    return LandingIngest(
        spark, f"{scratch}/landing", f"{scratch}/table", f"{scratch}/checkpoint", f"{scratch}/schema",
        IngestOptions(mode=mode, max_files_per_trigger=2, **kw),
    )


def rows_by_id(table):
    return {r["Emp_id"]: r.asDict() for r in table.collect()}


def rescued(r):
    return None if r["_rescued_data"] is None else json.loads(r["_rescued_data"])


def test_add_new_columns_and_restart(spark, scratch):
    land(f"{scratch}/landing", FILES[:3])
    ingest = job(spark, scratch, "addNewColumns")
    ingest.run()
    land(f"{scratch}/landing", FILES[3:], start=3)
    ingest.run()
    ingest.run()  # nothing new: adds nothing
    got = rows_by_id(ingest.table())
    assert len(got) == 4
    assert (got[2]["Dept"], got[2]["Months"]) == ("Legal", 20)
    assert (got[3]["Dept"], got[3]["Months"], rescued(got[3])) == (None, None, {"Months": "many"})
    assert got[4]["City"] == "Oslo" and got[1]["City"] is None and got[4]["Dept"] == "Research, Dev"
    assert got[4]["file_name"] == "f4.csv" and got[4]["line_no"] == 2
    versions = ingest.store.versions().orderBy("schema_version", "position").collect()
    assert [(r[0], r[2], r[3]) for r in versions if r[0] == 1][-1] == (1, "City", "string")
    assert [(r[2], r[3]) for r in versions if r[0] == 0] == [("Emp_id", "int"), ("Dept", "string"), ("Months", "int")]


def test_rescue_mode(spark, scratch):
    land(f"{scratch}/landing", FILES)
    ingest = job(spark, scratch, "rescue")
    ingest.run()
    got = rows_by_id(ingest.table())
    assert "City" not in ingest.table().columns
    assert rescued(got[3]) == {"Months": "many"} and rescued(got[4]) == {"City": "Oslo"}
    assert rescued(got[1]) is None


def test_fail_on_new_columns(spark, scratch):
    land(f"{scratch}/landing", FILES)
    ingest = job(spark, scratch, "failOnNewColumns")
    with pytest.raises(SchemaEvolutionError, match="City"):
        ingest.run()
    got = rows_by_id(ingest.table())
    assert sorted(got) == [1, 2, 3] and rescued(got[3]) == {"Months": "many"}


def test_none_mode_and_hints(spark, scratch):
    land(f"{scratch}/landing", FILES)
    none = job(spark, scratch, "none")
    none.run()
    table = none.table()
    assert "_rescued_data" not in table.columns and "City" not in table.columns and table.count() == 4
    hinted = LandingIngest(
        spark, f"{scratch}/landing", f"{scratch}/t2", f"{scratch}/c2", f"{scratch}/s2",
        IngestOptions(schema_hints="Months string"),
    )
    hinted.run()
    got = rows_by_id(hinted.table())
    assert got[3]["Months"] == "many" and got[3]["_rescued_data"] is None


def test_declared_schema(spark, scratch):
    land(f"{scratch}/landing", FILES)
    declared = LandingIngest(
        spark, f"{scratch}/landing", f"{scratch}/table", f"{scratch}/checkpoint", f"{scratch}/schema",
        IngestOptions(mode="none", declared_schema="Emp_id bigint, Dept string, DOB date, Months int",
                      rescue_column=None),
    )
    declared.run()
    table = declared.table()
    assert table.schema["Emp_id"].dataType.simpleString() == "bigint"
    got = rows_by_id(table)
    assert got[2]["Months"] == 20 and got[4]["DOB"] is None and "City" not in table.columns


DECLARED = "Emp_id bigint, Dept string, Months int"


def test_declared_schema_keeps_the_drift_mode(spark, scratch):
    land(f"{scratch}/landing", FILES)

    def run(mode):
        ingest = LandingIngest(
            spark, f"{scratch}/landing", f"{scratch}/{mode}/t", f"{scratch}/{mode}/c", f"{scratch}/{mode}/s",
            IngestOptions(mode=mode, declared_schema=DECLARED),
        )
        if mode == "failOnNewColumns":
            with pytest.raises(SchemaEvolutionError, match="City"):
                ingest.run()
        else:
            ingest.run()
        return rows_by_id(ingest.table())

    kept = run("rescue")
    assert rescued(kept[4]) == {"City": "Oslo"} and rescued(kept[3]) == {"Months": "many"}
    assert sorted(run("failOnNewColumns")) == [1, 2, 3]
    assert run("addNewColumns")[4]["City"] == "Oslo"
    assert not {"City", "_rescued_data"} & set(run("none")[4])
    assert IngestOptions(declared_schema=DECLARED).mode == "none"


def test_quotes_backslashes_and_blank_lines(spark, scratch):
    # Made-up values: a doubled quote beside a comma, a backslash before the closing quote.
    land(f"{scratch}/landing", [("q.csv", 'Emp_id,Dept,Months\n1,"a ""x"", b",3\n2,"C:\\",4\n\n')])
    ingest = job(spark, scratch, "addNewColumns")
    ingest.run()
    got = rows_by_id(ingest.table())
    assert (got[1]["Dept"], got[1]["Months"]) == ('a "x", b', 3)
    assert (got[2]["Dept"], got[2]["Months"]) == ("C:\\", 4)
    assert got[None]["line_no"] == 4 and got[None]["Dept"] is None


def test_bad_options_fail_early():
    with pytest.raises(ValueError):
        IngestOptions(mode="sometimes")
    with pytest.raises(Exception):
        IngestOptions(schema_hints="column name, DATE")


def test_plain_declared_read_binds_by_position(spark, scratch):
    land(f"{scratch}/landing", FILES)
    got = {r["Emp_id"]: r for r in read_csv_declared(spark, f"{scratch}/landing", "Emp_id bigint, Dept string, Months int").collect()}
    assert got[20]["Dept"] == "2"  # the reordered file is misread, as any positional read does
    assert got[3]["Dept"] == "many" and got[3]["Months"] is None


def test_inventory(spark, scratch):
    land(f"{scratch}/landing", FILES + [("empty.csv", "Emp_id,Dept\n")])
    inv = {r["file_name"]: r for r in landing_inventory(spark, f"{scratch}/landing").collect()}
    assert inv["f4.csv"]["n_lines"] == 2 and inv["f4.csv"]["size_bytes"] == len(FILES[3][1].encode())
    assert inv["empty.csv"]["n_data_lines"] == 0 and inv["f2.csv"]["header"] == "Months,Emp_id,Dept"


def test_many_small_files_of_a_batch_fill_one_table_file(spark, scratch):
    land(f"{scratch}/landing", [(f"{i}.csv", f"Emp_id\n{i}\n") for i in range(40)])
    ingest = LandingIngest(spark, f"{scratch}/landing", f"{scratch}/t", f"{scratch}/c", f"{scratch}/s")
    ingest.run()
    assert sorted(r["Emp_id"] for r in ingest.table().collect()) == list(range(40))
    assert len(glob.glob(f"{scratch}/t/*/*.parquet")) == 1


def test_tasks_of_a_batch_follow_its_size_not_its_number_of_files(spark, scratch):
    land(f"{scratch}/landing", [(f"{i}.csv", "Emp_id\n7\n") for i in range(200)])
    partitions = []

    class Counted(LandingIngest):
        def process_batch(self, batch, batch_id):
            partitions.append(batch.rdd.getNumPartitions())
            super().process_batch(batch, batch_id)

    before = {name: spark.conf.get(name) for name in RUN_SETTINGS}
    ingest = Counted(spark, f"{scratch}/landing", f"{scratch}/t", f"{scratch}/c", f"{scratch}/s")
    ingest.run()
    assert ingest.table().count() == 200
    assert len(partitions) == 1 and partitions[0] <= spark.sparkContext.defaultParallelism
    assert before == {name: spark.conf.get(name) for name in RUN_SETTINGS}


def test_later_batches_reuse_the_compiled_code(spark, scratch):
    land(f"{scratch}/landing", [(f"{i}.csv", "Emp_id\n7\n8\n") for i in range(6)])
    metrics = spark._jvm.org.apache.spark.metrics.source.CodegenMetrics
    compiled = []

    class Counted(LandingIngest):
        def process_batch(self, batch, batch_id):
            before = metrics.METRIC_COMPILATION_TIME().getCount()
            super().process_batch(batch, batch_id)
            compiled.append(metrics.METRIC_COMPILATION_TIME().getCount() - before)

    options = IngestOptions(max_files_per_trigger=1)
    ingest = Counted(spark, f"{scratch}/landing", f"{scratch}/t", f"{scratch}/c", f"{scratch}/s", options)
    ingest.run()
    assert ingest.table().count() == 12
    assert len(compiled) == 6 and compiled[3:] == [0, 0, 0]


def test_a_batch_is_not_spread_over_the_partitions_of_large_tables(spark, scratch):
    land(f"{scratch}/landing", [("a.csv", "Emp_id\n" + "7\n" * 1000)])
    settings = {"spark.sql.shuffle.partitions": "200", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    ingest = LandingIngest(spark, f"{scratch}/landing", f"{scratch}/t", f"{scratch}/c", f"{scratch}/s")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        ingest.run()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert ingest.table().count() == 1000
    assert len(glob.glob(f"{scratch}/t/*/*.parquet")) <= 16


def test_odd_files(spark, scratch):
    # Made-up awkward files: a space and a plus in names, a byte-order mark, a dotted column,
    # Windows line ends and an empty file.
    folder = f"{scratch}/land ing [1]"
    land(folder, [
        ("a b.csv", "﻿Emp_id,x.y\r\n1,one\r\n"),
        ("c+d.csv", "x.y,Emp_id\n,2\n"),
        ("empty.csv", ""),
    ])
    ingest = LandingIngest(spark, folder, f"{scratch}/t", f"{scratch}/c", f"{scratch}/s", IngestOptions())
    ingest.run()
    got = rows_by_id(ingest.table())
    assert got[1]["x.y"] == "one" and got[1]["file_name"] == "a b.csv"
    assert got[2]["x.y"] is None and got[2]["file_name"] == "c+d.csv"
    inv = {r["file_name"]: r for r in landing_inventory(spark, folder).collect()}
    assert set(inv) == {"a b.csv", "c+d.csv"} and inv["a b.csv"]["n_lines"] == 2


def test_fixed_layout_stream_appends_each_file_once(spark, scratch):
    from tributary.streaming.fixed_layout import stream_csv_to_table

    folder = f"{scratch}/fixed"
    land(folder, [("a.csv", "Emp_id,Dept,Months\n1,Sales,4\n2,Ops,x\n")])
    args = (spark, folder, "Emp_id bigint, Dept string, Months int", f"{scratch}/tbl", f"{scratch}/chk")
    assert stream_csv_to_table(*args).count() == 2
    land(folder, [("b.csv", "Emp_id,Dept,Months\n3,Legal,20\n")], start=2)
    stream_csv_to_table(*args)
    table = stream_csv_to_table(*args)  # nothing new: nothing appended
    assert table.count() == 3
    got = {r["Emp_id"]: r for r in table.collect()}
    assert sorted(got) == [1, 2, 3] and got[2]["Months"] is None and got[3]["Dept"] == "Legal"


def test_large_file_split_across_tasks(spark, scratch):
    # Made-up large file with a reordered header, read in many small splits.
    body = "Months,Emp_id,Dept\n" + "".join(f"{i % 40},{i},D{i % 7}\n" for i in range(1, 3001))
    land(f"{scratch}/landing", [("big.csv", body), ("small.csv", "Emp_id,Months\n9001,3\n")])
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        ingest = job(spark, scratch, "addNewColumns")
        ingest.run()
        rows = ingest.table().collect()
        inv = {r["file_name"]: r for r in landing_inventory(spark, f"{scratch}/landing").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    big = sorted((r["line_no"], r["Emp_id"], r["Months"], r["Dept"]) for r in rows if r["file_name"] == "big.csv")
    assert len(big) == 3000
    assert all(line == i + 1 and emp == i and months == i % 40 and dept == f"D{i % 7}"
               for line, emp, months, dept in big for i in [line - 1])
    assert inv["big.csv"]["n_lines"] == 3001 and inv["big.csv"]["header"] == "Months,Emp_id,Dept"
    assert inv["big.csv"]["size_bytes"] == len(body)


def test_table_before_any_file_is_empty(spark, scratch):
    os.makedirs(f"{scratch}/landing", exist_ok=True)
    ingest = job(spark, scratch, "rescue")
    ingest.run()
    table = ingest.table()
    assert table.count() == 0 and {"_rescued_data", "file_name", "line_no"} <= set(table.columns)


def test_schema_drift_report(spark, scratch):
    def reporting(mode, name):
        return LandingIngest(
            spark, f"{scratch}/landing", f"{scratch}/{name}/table", f"{scratch}/{name}/checkpoint", f"{scratch}/{name}/schema",
            IngestOptions(mode=mode, declared_schema=DECLARED, max_files_per_trigger=2), headers_path=f"{scratch}/{name}/headers",
        )

    os.makedirs(f"{scratch}/landing")
    ingest = reporting("rescue", "kept")
    assert schema_drift(ingest).count() == 0  # nothing landed yet
    land(f"{scratch}/landing", FILES + [("f5.csv", "emp_id,CITY,Months\n"), ("f6.csv", ""), ("f7.csv", "Emp_id,Dept,Months,city\nx,,y,\n")])
    ingest.run()
    ingest.run()
    found = {(r.problem, r.column_name): (r.n_files, r.n_values, r.first_file) for r in schema_drift(ingest).collect()}
    assert found == {
        ("unknown_column", "City"): (3, 1, "f4.csv"),
        ("missing_column", "Dept"): (2, 0, "f3.csv"),
        ("bad_value", "Months"): (2, 2, "f3.csv"),
        ("bad_value", "Emp_id"): (1, 1, "f7.csv"),
    }
    assert sum(n for _, n, _ in found.values()) == sum(len(rescued(r) or {}) for r in ingest.table().collect())
    strict = reporting("failOnNewColumns", "strict")
    with pytest.raises(SchemaEvolutionError, match="City"):
        strict.run()
    assert "f4.csv" not in {r.file_name for r in strict.table().collect()}
    with pytest.raises(ValueError, match="rescue mode"):
        schema_drift(strict)
