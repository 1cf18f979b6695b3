"""Catalog tables: save modes, schema widening and column listings.

Tables are created inside a database of their own whose location is a fresh folder under the
shared work area, so a leftover folder from an earlier run can never block a write.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class TableExistsError(RuntimeError):
    """Raised by an error-if-exists save onto an existing table."""


def save_table(df: DataFrame, name: str, mode: str, path: str | None = None) -> None:
    """``saveAsTable`` under ``mode`` (overwrite, append, ignore, error); ``path`` makes the
    table external at that location. Appends match columns by name."""
    writer = df.write.mode(mode).format("parquet")
    if path is not None:
        writer = writer.option("path", path)
    try:
        writer.saveAsTable(name)
    except AnalysisException as err:
        if mode in ("error", "errorifexists") and "ALREADY_EXISTS" in (err.getCondition() or ""):
            raise TableExistsError(f"table {name} already exists") from err
        raise


def add_columns(spark: SparkSession, name: str, df: DataFrame) -> list[str]:
    """Widen table ``name`` with the columns of ``df`` it lacks (older rows read NULL).

    Returns the names added. Names compare case-insensitively, as the catalog does.
    """
    existing = {f.name.lower() for f in spark.table(name).schema.fields}
    new = [f for f in df.schema.fields if f.name.lower() not in existing]
    if new:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({cols})")
    return [f.name for f in new]


def append_widening(spark: SparkSession, name: str, df: DataFrame) -> None:
    """Append rows that may carry new columns: widen the table first, then append by name."""
    add_columns(spark, name, df)
    target_cols = spark.table(name).columns
    lookup = {c.lower(): c for c in df.columns}
    aligned = df.select(
        *[
            (F.col(lookup[c.lower()]) if c.lower() in lookup else F.lit(None)).alias(c)
            for c in target_cols
        ]
    )
    aligned.write.mode("append").insertInto(name)


def describe_columns(spark: SparkSession, name: str) -> DataFrame:
    """``DESCRIBE`` a table: one row per column with its 1-based position and SQL type."""
    described = spark.sql(f"DESCRIBE TABLE {name}").collect()
    rows = []
    for r in described:
        if not r["col_name"] or r["col_name"].startswith("#"):
            break  # partition and detail sections follow the column list
        rows.append((len(rows) + 1, r["col_name"], r["data_type"].lower()))
    return spark.createDataFrame(rows, "position int, col_name string, data_type string")
