"""Whole-row duplicate handling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# A task that keeps the distinct rows of its partition holds about this many rows.
ROWS_PER_PARTITION = 250_000


def with_copies_together(df: DataFrame, keys: list[str | Column], n_rows: int, range_name: str | None = None) -> DataFrame:
    """``df`` spread by ``keys``, in more partitions the more rows (``n_rows``) there are.

    Few rows are equal, so a task that drops or counts copies keeps nearly all its rows in memory.
    With a fixed number of partitions that would grow with the table.

    With ``range_name`` the partitions are ranges in the order of ``keys``, and a column of that
    name holds the number of each row's range.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = max(least, -(-n_rows // ROWS_PER_PARTITION))
    if range_name is None:
        return df.repartition(n, *keys)
    return df.repartitionByRange(n, *keys).withColumn(range_name, F.spark_partition_id())


def count_copies(df: DataFrame) -> DataFrame:
    """Each distinct whole row (NULL equal to NULL) with ``copies``, its number of occurrences."""
    spread = with_copies_together(df, df.columns, df.count())
    return spread.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_summary(df: DataFrame) -> DataFrame:
    """One row: ``n_rows``, ``n_distinct`` whole rows (NULL equal to NULL) and ``n_surplus``.

    Grouping by every column treats NULLs as equal, unlike ``count(DISTINCT ...)`` which skips
    rows holding a NULL, and it answers both counts from one scan and one shuffle (the
    two-action ``count() - dropDuplicates().count()`` scans twice). Each group is one
    distinct row, so no group is hot however skewed a single column is.
    """
    return count_copies(df).agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
    ).withColumn("n_surplus", F.col("n_rows") - F.col("n_distinct"))
