"""Employee table jobs and nested profile functions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tributary.operators.ordering import with_global_position
from tributary.plans import employees as E
from tributary.plans import profiles as P

EMP = "emp_id bigint, dept string, gender string, phone bigint, dob date, months int"


def emp_df(spark):
    # Made-up employee rows: a whole-row duplicate, a re-keyed id, NULLs and odd codes.
    d = dt.date
    rows = [
        (1002, "Marketing", "F", 5550007204, d(1997, 11, 23), 4),
        (1002, "Marketing", "F", 5550007204, d(1997, 11, 23), 4),
        (1002, "Sales", "F", 5550007204, d(1997, 11, 23), 41),
        (1003, "Facilities", "M", None, None, 15),
        (1004, "Facilities", "M", 5550001111, d(1990, 1, 1), None),
        (1005, None, None, None, d(1990, 1, 1), 5),
        (1006, "sales ", "X", 1, d(1985, 5, 5), 6),
        (1007, None, None, None, d(1990, 1, 1), 5),
    ]
    return spark.createDataFrame(rows, EMP)


def test_clean(spark):
    rows = E.clean(emp_df(spark)).collect()
    assert len(rows) == 7
    by_id = {(r["emp_id"], r["dept"]): r for r in rows}
    assert by_id[(1003, "Facilities")]["phone"] == 0 and by_id[(1003, "Facilities")]["sex"] == "Male"
    assert by_id[(1002, "Sales")]["status"] == "Senior" and by_id[(1003, "Facilities")]["status"] == "Junior"
    assert by_id[(1004, "Facilities")]["no_of_months"] is None and by_id[(1004, "Facilities")]["status"] == "Junior"
    assert by_id[(1006, "sales ")]["sex"] == "unknown"


def test_pivot_leaves_empty_cells_null(spark):
    got = {r["dept"]: (r["Female"], r["Male"], r["unknown"]) for r in E.gender_pivot(emp_df(spark)).collect()}
    assert got["Facilities"] == (None, 2, None)
    assert got[None] == (None, None, 2)
    assert got["Marketing"] == (2, None, None)


def test_counts_and_distinct(spark):
    df = emp_df(spark)
    assert {r["dept"] for r in E.distinct_depts(df).collect()} == {"Marketing", "Sales", "Facilities", None, "sales "}
    counts = {(r["dept"], r["gender"]): r["n"] for r in E.dept_gender_count(df).collect()}
    assert counts[(None, None)] == 2 and counts[("Marketing", "F")] == 2
    avg = {r["dept"]: r["average_months"] for r in E.dept_avg_months(df).collect()}
    assert avg["Facilities"] == 15.0 and avg[None] == 5.0
    filled = E.fill_text_nulls(df).where(F.col("emp_id") == 1005).first()
    assert (filled["dept"], filled["gender"], filled["phone"]) == ("NA", "NA", None)


def test_ordering(spark):
    df = emp_df(spark)
    top = E.youngest_top(df, 3).collect()
    assert [(r["rank"], r["emp_id"]) for r in top] == [(1, 1002), (2, 1002), (3, 1002)]
    order = E.dob_order(df).orderBy("pos").collect()
    assert [r["pos"] for r in order] == list(range(1, 9))
    assert [r["emp_id"] for r in order[:2]] == [1003, 1006]
    assert order[-1]["dob"] == dt.date(1997, 11, 23)


def test_global_position_matches_a_sort(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 1000).alias("k"), F.col("id"))
    pos = with_global_position(df, [F.col("k"), F.col("id")], "pos", num_partitions=7).collect()
    expected = sorted((r["k"], r["id"]) for r in pos)
    got = [(r["k"], r["id"]) for r in sorted(pos, key=lambda r: r["pos"])]
    assert got == expected and sorted(r["pos"] for r in pos) == list(range(1, 5001))


def test_labels_and_filter(spark):
    df = emp_df(spark)
    lab = {r["emp_id"]: r for r in E.dept_gender_label(df).collect()}
    assert lab[1006]["dept_gender"] == "sales _X" and lab[1005]["dept_gender"] is None
    assert lab[1004]["double_months"] is None
    ten = E.tenure_filter(df).collect()
    assert sorted(r["emp_id"] for r in ten) == [1002, 1003, 1006]


PROFILE = (
    "id bigint, name struct<firstname:string,secondname:string>, salary int, "
    "attributes map<string,int>, skills string, scores array<int>, address map<string,string>, "
    "payload string, info struct<age:int>"
)


def profiles_df(spark):
    # Made-up profiles, including NULL structures and malformed JSON.
    rows = [
        (1, ("Ilse", "Okoro"), 4150, {"weight": 62, "height": 171}, "Rust,Excel,SQL", [2, 4, 9],
         {"city": "Tromsø", "zip": "09008"}, '{"name": "Ilse", "age": 44, "tags": ["SQL", "Go"]}', (44,)),
        (2, ("Zoë", None), 2875, {"height": 158}, "Kotlin, Bash,", [8, 5, 0, 5, None, None],
         {"city": "Porto"}, '{"Name": "Zoë", "age": 37}', (None,)),
        (3, None, None, None, "", [], None, '{"name": "trunc', None),
        (4, (None, "X"), 10, {"shoe": 42}, None, None, {"zip": "00042"}, None, None),
    ]
    return spark.createDataFrame(rows, PROFILE)


def test_arrays(spark):
    df = profiles_df(spark)
    a = {r["id"]: r for r in P.scores_array_functions(df).collect()}
    assert (a[1]["n_scores"], a[1]["has_5"], a[1]["sorted_scores"]) == (3, False, [2, 4, 9])
    assert (a[2]["n_scores"], a[2]["has_5"], a[2]["sorted_scores"]) == (6, True, [None, None, 0, 5, 5, 8])
    assert (a[3]["n_scores"], a[3]["has_5"]) == (0, False)
    assert (a[4]["n_scores"], a[4]["has_5"], a[4]["sorted_scores"]) == (None, None, None)
    ex = sorted((r["id"], r["pos"], r["score"]) for r in P.scores_explode(df).collect() if r["id"] == 2)
    assert ex[4] == (2, 4, None) and len(ex) == 6
    s = {r["id"]: r for r in P.scores_slice_distinct_reverse(df).collect()}
    assert s[2]["first_three"] == [8, 5, 0] and s[2]["distinct_scores"] == [8, 5, 0, None]
    assert s[2]["reversed"] == [None, None, 5, 0, 5, 8] and s[4]["first_three"] is None


def test_skills(spark):
    df = profiles_df(spark)
    sp = {r["id"]: (r["skills_array"], r["n_skills"]) for r in P.skills_split(df).collect()}
    assert sp[2] == (["Kotlin", " Bash", ""], 3) and sp[3] == ([""], 1) and sp[4] == (None, None)
    un = {r["id"]: r["all_skills"] for r in P.skills_tags_union(df).collect()}
    assert un[1] == ["Rust", "Excel", "SQL", "Go"] and un[2] == ["Kotlin", "Bash"] and un[4] == []


def test_structs_maps_json_udf(spark):
    df = profiles_df(spark)
    n = {r["id"]: r for r in P.profile_name_fields(df).collect()}
    assert n[1]["full_name"] == "Ilse Okoro" and n[2]["full_name"] is None and n[3]["firstname"] is None
    m = {r["id"]: r for r in P.attributes_map_functions(df).collect()}
    assert m[1]["attr_keys"] == ["height", "weight"] and m[1]["attr_values"] == [171, 62]
    assert m[4]["height"] is None and m[3]["attr_keys"] is None
    ad = {r["id"]: (r["city"], r["zip"]) for r in P.address_flatten(df).collect()}
    assert ad[1] == ("Tromsø", "09008") and ad[4] == (None, "00042") and ad[3] == (None, None)
    js = {r["id"]: (r["name"], r["age"]) for r in P.payload_json_extract(df).collect()}
    assert js == {1: ("Ilse", "44"), 2: (None, "37"), 3: (None, None), 4: (None, None)}
    gr = {r["id"]: r["greeting"] for r in P.profile_greeting_udf(df, lambda name: f"{name}!").collect()}
    assert gr == {1: "Ilse!", 2: "Zoë!", 3: "None!", 4: "None!"}
    ages = {r["id"]: r["Age"] for r in P.info_age_field(df).collect()}
    assert ages == {1: 44, 2: None, 3: None, 4: None}


def test_join_and_salary_totals(spark):
    emp = emp_df(spark)
    prof = spark.createDataFrame(
        [(1002, ("A", "B"), 100), (1003, None, 50), (1004, ("C", None), None), (9999, ("Z", "Z"), 1)],
        "id bigint, name struct<firstname:string,secondname:string>, salary int",
    )
    j = E.profile_join(emp, prof).collect()
    assert len(j) == 5 and {r["emp_id"] for r in j} == {1002, 1003, 1004}
    t = [(r["rank"], r["dept"], r["n_employees"], r["total_salary"]) for r in E.dept_salary_totals(emp, prof).orderBy("rank").collect()]
    assert t == [(1, "Marketing", 1, 100), (2, "Sales", 1, 100), (3, "Facilities", 2, 50)]


def test_global_position_spreads_equal_keys(spark):
    # A third of the rows share one key; they must not all land in one range partition.
    hot = spark.range(0, 3000).select(F.lit(7).alias("k"), F.col("id"))
    rest = spark.range(3000, 9000).select((F.col("id") % 500).alias("k"), F.col("id"))
    df = hot.unionByName(rest)
    pos = with_global_position(df, [F.col("k")], "pos", num_partitions=6)
    sizes = pos.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in sizes) < 3000
    ordered = [r["k"] for r in pos.orderBy("pos").collect()]
    assert ordered == sorted(ordered) and pos.count() == 9000


def test_flatten_accepts_maps_from_dicts_and_structs(spark):
    # Made-up people; nested dicts infer as maps, and the same code reads struct fields.
    rows = [
        {"name": "Mirko", "address": {"city": "Turku", "zip": "20100"}},
        {"name": "Adaeze", "address": {"city": "Espoo", "zip": "02070"}},
    ]
    df = spark.createDataFrame(rows).select(
        F.struct(F.col("name").alias("firstname")).alias("name"), "address", F.lit(1).alias("id")
    )
    assert df.schema["address"].dataType.simpleString() == "map<string,string>"
    got = sorted((r["name"], r["city"], r["zip"]) for r in P.address_flatten(df).collect())
    assert got == [("Adaeze", "Espoo", "02070"), ("Mirko", "Turku", "20100")]
    as_struct = df.withColumn("address", F.struct(F.col("address")["city"].alias("city"), F.col("address")["zip"].alias("zip")))
    assert sorted((r["city"], r["zip"]) for r in P.address_flatten(as_struct).collect()) == [
        ("Espoo", "02070"), ("Turku", "20100")]


def test_array_fixture(spark):
    df = spark.createDataFrame(
        [("k1", [12]), ("k2", [7, 5, 0, 5]), ("k3", []), ("k4", [3, 1])],
        "id string, scores array<int>",
    )
    got = [(r["n_scores"], r["has_5"], r["sorted_scores"]) for r in P.scores_array_functions(df).collect()]
    assert [g[0] for g in got] == [1, 4, 0, 2]
    assert [g[1] for g in got] == [False, True, False, False] and got[1][2] == [0, 5, 5, 7]
