"""Employee table jobs: cleaning, counts, cross-tabs, ordering and joins to profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions.parsing import decode_sex, seniority
from tributary.operators.dedup import duplicate_summary
from tributary.operators.ordering import with_global_position
from tributary.tables import fresh_database, load_table

SEX_LABELS = ["Female", "Male", "unknown"]


def clean(employees: DataFrame) -> DataFrame:
    """Drop whole-row duplicates (judged on raw values), fill missing phones with 0, decode
    gender, rename months of service and label seniority."""
    return (
        employees.dropDuplicates()
        .fillna({"phone": 0})
        .withColumnRenamed("months", "no_of_months")
        .select(
            "emp_id",
            "dept",
            decode_sex("gender").alias("sex"),
            "phone",
            "dob",
            "no_of_months",
            seniority("no_of_months").alias("status"),
        )
    )


def gender_pivot(employees: DataFrame) -> DataFrame:
    """Rows per department and decoded sex; a combination with no rows is NULL.

    The pivot values are given, so Spark skips the extra job that would discover them.
    """
    return (
        employees.withColumn("sex", decode_sex("gender"))
        .groupBy("dept")
        .pivot("sex", SEX_LABELS)
        .count()
    )


def dept_gender_count(employees: DataFrame) -> DataFrame:
    return employees.groupBy("dept", "gender").agg(F.count(F.lit(1)).alias("n"))


def dept_avg_months(employees: DataFrame) -> DataFrame:
    return employees.groupBy("dept").agg(F.avg("months").alias("average_months"))


def distinct_depts(employees: DataFrame) -> DataFrame:
    return employees.select("dept").distinct()


def youngest_top(employees: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` rows with the latest date of birth (a top-n; ties by emp_id)."""
    order = [F.col("dob").desc_nulls_last(), F.col("emp_id").asc()]
    top = employees.select("emp_id", "dob").orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "emp_id", "dob"
    )


def dob_order(employees: DataFrame) -> DataFrame:
    """Every row with its 1-based position by date of birth (NULL first), ties by emp_id."""
    rows = employees.select("emp_id", "dob")
    order = [F.col("dob").asc_nulls_first(), F.col("emp_id").asc()]
    return with_global_position(rows, order, "pos").select("pos", "emp_id", "dob")


def tenure_filter(employees: DataFrame, months: int = 5) -> DataFrame:
    return employees.where(F.col("months") > months).select(
        F.upper("dept").alias("dept_upper"), "emp_id"
    )


def dept_gender_label(employees: DataFrame) -> DataFrame:
    """SQL-expression projection: doubled months and a dept_gender label."""
    return employees.select(
        "emp_id",
        F.expr("months * 2").alias("double_months"),
        F.expr("concat(dept, '_', gender)").alias("dept_gender"),
    )


def fill_text_nulls(employees: DataFrame, text: str = "NA") -> DataFrame:
    """``fillna`` with a string touches only string columns."""
    return employees.fillna(text)


def profile_join(employees: DataFrame, profiles: DataFrame) -> DataFrame:
    """Inner equi-join on the id; the key appears once."""
    p = profiles.select(
        F.col("id").alias("emp_id"),
        F.col("name.firstname").alias("firstname"),
        F.col("name.secondname").alias("secondname"),
        "salary",
    )
    return employees.join(p, "emp_id", "inner").select(
        "emp_id", "dept", "gender", "months", "firstname", "secondname", "salary"
    )


def dept_salary_totals(employees: DataFrame, profiles: DataFrame) -> DataFrame:
    """Total salary per department over distinct employee rows, ranked by the total.

    The ranking window runs over the per-department aggregate, one row per department.
    """
    joined = employees.dropDuplicates().join(
        profiles.select(F.col("id").alias("emp_id"), "salary"), "emp_id", "inner"
    )
    totals = joined.groupBy("dept").agg(
        F.count(F.lit(1)).alias("n_employees"), F.sum("salary").alias("total_salary")
    )
    w = Window.orderBy(F.col("total_salary").desc_nulls_last(), F.col("dept").asc_nulls_last())
    return totals.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "dept",
        "n_employees",
        F.col("total_salary").cast("bigint").alias("total_salary"),
    )


# ---------------------------------------------------------------------------------------------
# Jobs over the raw ``employees`` (and ``profiles``) tables.


def _employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "employees")


def employee_clean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the employee table and save it as a managed table, replacing any earlier one."""
    db = fresh_database(spark, "employees")
    table = f"`{db}`.employees_clean"
    clean(_employees(spark, tables_dir)).write.mode("overwrite").saveAsTable(table)
    return spark.table(table)


def employee_duplicate_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_summary(_employees(spark, tables_dir))


def employee_drop_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _employees(spark, tables_dir).dropDuplicates()


def employee_gender_pivot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gender_pivot(_employees(spark, tables_dir))


def employee_dept_gender_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dept_gender_count(_employees(spark, tables_dir))


def employee_dept_avg_months_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dept_avg_months(_employees(spark, tables_dir))


def employee_distinct_depts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_depts(_employees(spark, tables_dir))


def employee_youngest_top_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return youngest_top(_employees(spark, tables_dir))


def employee_dob_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dob_order(_employees(spark, tables_dir))


def employee_tenure_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tenure_filter(_employees(spark, tables_dir))


def employee_dept_gender_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dept_gender_label(_employees(spark, tables_dir))


def employee_fill_text_nulls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fill_text_nulls(_employees(spark, tables_dir))


def employee_profile_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_join(_employees(spark, tables_dir), load_table(spark, tables_dir, "profiles"))


def dept_salary_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dept_salary_totals(
        _employees(spark, tables_dir), load_table(spark, tables_dir, "profiles")
    )


# ---------------------------------------------------------------------------------------------
# DuckDB SQL stating each job's result over the raw tables (registered as views); tests compare.

_SEX_SQL = "CASE WHEN gender = 'M' THEN 'Male' WHEN gender = 'F' THEN 'Female' ELSE 'unknown' END"

EMPLOYEE_CLEAN_SQL = f"""
SELECT emp_id, dept, {_SEX_SQL}, COALESCE(phone, 0), dob, months,
       CASE WHEN months > 15 THEN 'Senior' ELSE 'Junior' END
FROM (SELECT DISTINCT * FROM employees)
"""
DUPLICATE_COUNT_SQL = """
SELECT count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM employees)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM employees))
FROM employees
"""
DROP_DUPLICATES_SQL = "SELECT DISTINCT * FROM employees"
GENDER_PIVOT_SQL = f"""
WITH s AS (SELECT dept, {_SEX_SQL} AS sex FROM employees)
SELECT dept, NULLIF(count(*) FILTER (WHERE sex = 'Female'), 0), NULLIF(count(*) FILTER (WHERE sex = 'Male'), 0),
       NULLIF(count(*) FILTER (WHERE sex = 'unknown'), 0)
FROM s GROUP BY dept
"""
DEPT_GENDER_COUNT_SQL = "SELECT dept, gender, count(*) FROM employees GROUP BY dept, gender"
DEPT_AVG_MONTHS_SQL = "SELECT dept, avg(months) FROM employees GROUP BY dept"
DISTINCT_DEPTS_SQL = "SELECT DISTINCT dept FROM employees"
YOUNGEST_TOP_SQL = """
SELECT CAST(row_number() OVER (ORDER BY dob DESC NULLS LAST, emp_id) AS INT), emp_id, dob
FROM employees ORDER BY dob DESC NULLS LAST, emp_id LIMIT 100
"""
DOB_ORDER_SQL = """
SELECT row_number() OVER (ORDER BY dob ASC NULLS FIRST, emp_id), emp_id, dob FROM employees
"""
TENURE_FILTER_SQL = "SELECT upper(dept), emp_id FROM employees WHERE months > 5"
DEPT_GENDER_LABEL_SQL = "SELECT emp_id, months * 2, dept || '_' || gender FROM employees"
FILL_TEXT_NULLS_SQL = """
SELECT emp_id, COALESCE(dept, 'NA'), COALESCE(gender, 'NA'), phone, dob, months FROM employees
"""
PROFILE_JOIN_SQL = """
SELECT e.emp_id, e.dept, e.gender, e.months, p.name.firstname, p.name.secondname, p.salary
FROM employees e JOIN profiles p ON e.emp_id = p.id
"""
DEPT_SALARY_TOTALS_SQL = """
WITH j AS (SELECT e.dept, p.salary FROM (SELECT DISTINCT * FROM employees) e JOIN profiles p ON e.emp_id = p.id),
t AS (SELECT dept, count(*) AS n, sum(salary) AS total FROM j GROUP BY dept)
SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, dept ASC NULLS LAST) AS INT), dept, n,
       CAST(total AS BIGINT)
FROM t
"""
