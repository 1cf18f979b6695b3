"""Nested-data jobs over employee profiles: arrays, structs, maps, JSON text and a Python UDF.

All but the greeting are built-in expressions; nested fields are read by path, so Parquet
scans prune to the leaves that are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.tables import load_table


def _null_if(c: Column, null_when: Column) -> Column:
    return F.when(~null_when, c)


def scores_array_functions(profiles: DataFrame) -> DataFrame:
    """Element count, a NULL-aware membership test for 5, and an ascending sorted copy."""
    s = F.col("scores")
    return profiles.select(
        "id",
        _null_if(F.size(s), s.isNull()).alias("n_scores"),
        F.array_contains(s, 5).alias("has_5"),
        F.sort_array(s, asc=True).alias("sorted_scores"),
    )


def scores_explode(profiles: DataFrame) -> DataFrame:
    """One row per element with its 0-based position; empty and NULL arrays give no rows."""
    return profiles.select("id", F.posexplode("scores").alias("pos", "score"))


def scores_slice_distinct_reverse(profiles: DataFrame) -> DataFrame:
    s = F.col("scores")
    return profiles.select(
        "id",
        F.slice(s, 1, 3).alias("first_three"),
        F.array_distinct(s).alias("distinct_scores"),
        F.reverse(s).alias("reversed"),
    )


def skills_split(profiles: DataFrame) -> DataFrame:
    """Split the skills text on each comma, keeping empty items."""
    arr = F.split(F.col("skills"), ",", -1)
    return profiles.select(
        "id",
        arr.alias("skills_array"),
        _null_if(F.size(arr), F.col("skills").isNull()).alias("n_skills"),
    )


def payload_tags(payload: Column) -> Column:
    """The JSON array at key ``tags`` as strings; empty when absent or malformed."""
    tags = F.from_json(F.get_json_object(payload, "$.tags"), "array<string>")
    return F.coalesce(tags, F.array().cast("array<string>"))


def skills_tags_union(profiles: DataFrame) -> DataFrame:
    """Trimmed skills then payload tags, each distinct value once in first-seen order."""
    items = F.transform(F.split(F.col("skills"), ",", -1), lambda x: F.trim(x))
    skills = F.coalesce(
        F.filter(items, lambda x: x != F.lit("")), F.array().cast("array<string>")
    )
    return profiles.select("id", F.array_union(skills, payload_tags(F.col("payload"))).alias("all_skills"))


def profile_name_fields(profiles: DataFrame) -> DataFrame:
    first = F.col("name.firstname")
    second = F.col("name.secondname")
    return profiles.select(
        "id",
        "name",
        first.alias("firstname"),
        second.alias("secondname"),
        F.concat(first, F.lit(" "), second).alias("full_name"),
        "salary",
    )


def attributes_map_functions(profiles: DataFrame) -> DataFrame:
    """Map keys in ascending order, values in that key order, and the ``height`` entry."""
    entries = F.array_sort(F.map_entries("attributes"))
    return profiles.select(
        "id",
        F.transform(entries, lambda e: e["key"]).alias("attr_keys"),
        F.transform(entries, lambda e: e["value"]).alias("attr_values"),
        F.col("attributes")["height"].alias("height"),
    )


def address_flatten(profiles: DataFrame) -> DataFrame:
    """Lift city and zip out of the nested address (zip stays text)."""
    return profiles.select(
        "id",
        F.col("name.firstname").alias("name"),
        F.col("address")["city"].alias("city"),
        F.col("address")["zip"].alias("zip"),
    )


def payload_json_extract(profiles: DataFrame) -> DataFrame:
    """Name and age read by JSON path; malformed text gives NULL."""
    p = F.col("payload")
    return profiles.select(
        "id",
        F.get_json_object(p, "$.name").alias("name"),
        F.get_json_object(p, "$.age").alias("age"),
    )


def profile_greeting_udf(profiles: DataFrame, greeting: Callable[[str | None], str]) -> DataFrame:
    """Apply a user's Python function to the first name of each profile.

    Arrow batches carry the rows to and from Python.
    """
    return profiles.select("id", F.udf(greeting, "string", useArrow=True)(F.col("name.firstname")).alias("greeting"))


def info_age_field(profiles: DataFrame) -> DataFrame:
    return profiles.select("id", F.col("info.age").alias("Age"))


# ---------------------------------------------------------------------------------------------
# Jobs over the raw ``profiles`` table.


def _profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "profiles")


def scores_array_functions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores_array_functions(_profiles(spark, tables_dir))


def scores_explode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores_explode(_profiles(spark, tables_dir))


def scores_slice_distinct_reverse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores_slice_distinct_reverse(_profiles(spark, tables_dir))


def skill_salaries(profiles: DataFrame) -> DataFrame:
    """Per skill: the profiles that have it, with their average and median salary.

    Profiles are counted per skill and salary first, and the median is read from these counts,
    so a skill that nearly everyone has is no more work for one task than its distinct salaries.
    """
    items = F.filter(F.transform(F.split("skills", ","), lambda x: F.trim(x)), lambda x: x != "")
    each = profiles.select(F.explode(F.array_distinct(items)).alias("skill"), "salary")
    counts = each.groupBy("skill", "salary").agg(F.count("*").alias("n"))
    known = F.when(F.col("salary").isNotNull(), F.col("n"))
    by_salary = Window.partitionBy("skill").orderBy(F.col("salary").asc_nulls_last())
    placed = counts.withColumns(
        {"upto": F.sum(known).over(by_salary), "total": F.sum(known).over(Window.partitionBy("skill"))}
    )
    # The middle is at one place, or between two, and a salary covers all places of its copies.
    covers = lambda place: (F.col("upto") - known < place) & (place <= F.col("upto"))
    middle = lambda place: F.max(F.when(covers(place), F.col("salary").cast("double")))
    return placed.groupBy("skill").agg(
        F.sum("n").alias("n_profiles"),
        (F.sum(F.col("salary").cast("long") * F.col("n")) / F.sum(known)).alias("avg_salary"),
        ((middle(F.floor((F.col("total") + 1) / 2)) + middle(F.floor(F.col("total") / 2) + 1)) / 2).alias("median_salary"),
    )


def skill_salary_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skill_salaries(_profiles(spark, tables_dir))


def skills_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skills_split(_profiles(spark, tables_dir))


def skills_tags_union_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skills_tags_union(_profiles(spark, tables_dir))


def profile_name_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_name_fields(_profiles(spark, tables_dir))


def attributes_map_functions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attributes_map_functions(_profiles(spark, tables_dir))


def address_flatten_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return address_flatten(_profiles(spark, tables_dir))


def payload_json_extract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payload_json_extract(_profiles(spark, tables_dir))


def profile_greeting_udf_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_greeting_udf(_profiles(spark, tables_dir), lambda first_name: f"Hello, {first_name}")


def info_age_field_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return info_age_field(_profiles(spark, tables_dir))


# ---------------------------------------------------------------------------------------------
# DuckDB SQL stating each job's result over the raw tables (registered as views); tests compare.

SCORES_ARRAY_FUNCTIONS_SQL = """
SELECT id, CAST(len(scores) AS INT),
       CASE WHEN scores IS NULL THEN NULL WHEN list_contains(scores, 5) THEN true
            WHEN len(list_filter(scores, lambda x: x IS NULL)) > 0 THEN NULL ELSE false END,
       list_sort(scores, 'ASC', 'NULLS FIRST')
FROM profiles
"""
SCORES_EXPLODE_SQL = """
SELECT id, CAST(unnest(range(0, len(scores))) AS INT), unnest(scores)
FROM profiles WHERE scores IS NOT NULL AND len(scores) > 0
"""
SCORES_SLICE_DISTINCT_REVERSE_SQL = """
SELECT id, scores[1:3],
       list_filter(scores, lambda x, i: len(list_filter(scores[1:i - 1], lambda y: y IS NOT DISTINCT FROM x)) = 0),
       list_reverse(scores)
FROM profiles
"""
SKILL_SALARIES_SQL = """
WITH s AS (SELECT unnest(list_distinct(list_filter(list_transform(string_split(skills, ','), lambda x: trim(x, ' ')),
                                                   lambda x: x <> ''))) AS skill, salary FROM profiles)
SELECT skill, count(*), avg(salary), median(salary) FROM s GROUP BY skill
"""
SKILLS_SPLIT_SQL = "SELECT id, string_split(skills, ','), CAST(len(string_split(skills, ',')) AS INT) FROM profiles"
SKILLS_TAGS_UNION_SQL = """
WITH p AS (
  SELECT id,
         COALESCE(list_filter(list_transform(string_split(skills, ','), lambda x: trim(x, ' ')), lambda x: x <> ''), [])
         || COALESCE(CASE WHEN json_valid(payload) AND json_type(payload, '$.tags') = 'ARRAY'
                          THEN json_extract_string(payload, '$.tags[*]') END, []) AS l
  FROM profiles)
SELECT id, list_filter(l, lambda x, i: len(list_filter(l[1:i - 1], lambda y: y IS NOT DISTINCT FROM x)) = 0) FROM p
"""
NAME_FIELDS_SQL = """
SELECT id, name, name.firstname, name.secondname, name.firstname || ' ' || name.secondname, salary FROM profiles
"""
ATTRIBUTES_MAP_FUNCTIONS_SQL = """
SELECT id, list_sort(map_keys(attributes)),
       list_transform(list_sort(map_keys(attributes)), lambda k: attributes[k]), attributes['height']
FROM profiles
"""
ADDRESS_FLATTEN_SQL = "SELECT id, name.firstname, address['city'], address['zip'] FROM profiles"
PAYLOAD_JSON_EXTRACT_SQL = """
SELECT id, CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.name') END,
       CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.age') END
FROM profiles
"""
GREETING_SQL = "SELECT id, 'Hello, ' || COALESCE(name.firstname, 'None') FROM profiles"
INFO_AGE_SQL = "SELECT id, info.age FROM profiles"
