"""Jobs over employee lines that landed files keep adding: a headcount report and row changes.

Both read the rows that ``streaming.landing`` writes, each with its file, line number and arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.operators.changes import CHANGE_TYPE, VERSION
from tributary.operators.ordering import with_global_position
from tributary.sources.catalog import add_columns, save_table
from tributary.streaming.landing import LandingIngest

COLUMNS = {"Dept": "string", "Months": "int", "City": "string", "Gender": "string"}

# An employee's department and months are the last ones given, whichever file gave them.
HEADCOUNT_SQL = """
WITH lines AS (
  SELECT Emp_id, nullif(trim(Dept), '') AS Dept, Months, struct(_landed_at, file_name, line_no) AS place
  FROM {table} WHERE Emp_id IS NOT NULL),
employees AS (
  SELECT Emp_id, max_by(Dept, place) FILTER (WHERE Dept IS NOT NULL) AS Dept,
         max_by(Months, place) FILTER (WHERE Months IS NOT NULL) AS Months
  FROM lines GROUP BY Emp_id)
SELECT Dept, count(*) AS n_employees, avg(Months) AS avg_months, count_if(Months > 15) AS n_senior
FROM employees GROUP BY Dept
"""


def ingest_into(ingest: LandingIngest, name: str) -> None:
    """Ingest new files and make all landed rows readable as table ``name``.

    The table lies over the ingest's own folder: the first run creates it, later ones add new
    columns and batches. ``name`` must be free or come from an earlier run over that folder.
    """
    ingest.run()
    spark, rows = ingest.spark, ingest.table()
    if spark.catalog.tableExists(name):
        add_columns(spark, name, rows)
    else:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (_batch_id) LOCATION '{ingest.table_path}'")
    spark.catalog.recoverPartitions(name)


def headcount_report(spark: SparkSession, table: str, report: str) -> DataFrame:
    """Employees, average months and seniors per department; replaces the table ``report``."""
    save_table(spark.sql(HEADCOUNT_SQL.format(table=table)), report, "overwrite")
    return spark.table(report)


def employee_changes(landed: DataFrame, arrivals: DataFrame) -> DataFrame:
    """The row changes that each file after the first makes to a table with one row per Emp_id.

    Files are numbered by arrival, then name, and the number is the version. Of a file's lines for
    one employee the last counts, and it replaces the whole row. The first file fills the table
    before changes are captured, so its rows appear only as old values. A new employee gives an
    ``insert``, a known one a pre- and a post-image, even if they are equal.
    """
    files = with_global_position(arrivals.distinct(), [F.col("landed_at"), F.col("file_name")], VERSION)
    values = F.struct(*((F.col(c) if c in landed.columns else F.lit(None)).cast(t).alias(c) for c, t in COLUMNS.items()))
    rows = (
        landed.where(F.col("Emp_id").isNotNull())
        .groupBy("Emp_id", "file_name", F.col("_landed_at").alias("landed_at"))
        .agg(F.max_by(values, "line_no").alias("new"))
        .join(files, ["file_name", "landed_at"])
    )
    old = F.lag("new").over(Window.partitionBy("Emp_id").orderBy(VERSION))
    change = lambda kind, row: F.struct(F.lit(kind).alias(CHANGE_TYPE), F.col(row).alias("row"))
    changes = F.when(F.col("old").isNull(), F.array(change("insert", "new"))).otherwise(
        F.array(change("update_preimage", "old"), change("update_postimage", "new"))
    )
    return (
        rows.withColumn("old", old).where(F.col(VERSION) > 1)
        .select(F.col(VERSION).cast("bigint").alias(VERSION), "Emp_id", F.inline(changes))
        .select(VERSION, CHANGE_TYPE, "Emp_id", "row.*")
    )
