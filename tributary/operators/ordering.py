"""Global positions over a total order, computed without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task. Here the rows are
range-partitioned and sorted, each row learns its index inside its partition from
``monotonically_increasing_id`` (partition id in the upper bits, index in the lower 33), and a
table with one row per partition turns partition counts into offsets. That table's size is
bounded by the number of partitions, so broadcasting it is safe at any data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.tables import stored

_INDEX_BITS = 33


def with_global_position(
    df: DataFrame, order: list[Column], name: str = "pos", num_partitions: int | None = None
) -> DataFrame:
    """Add a 1-based ``name`` column numbering rows in ``order`` (ties in any order).

    The sorted rows are checkpointed to the shared checkpoint folder, so the two passes
    (partition counts and numbering) see identical partitions even if an executor is lost.
    """
    n = num_partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    # A unique last sort key splits a run of equal keys (copies are interchangeable) across
    # range partitions, so a value shared by a third of all rows does not land in one task.
    tied = df.withColumn("_tie", F.monotonically_increasing_id())
    full_order = [*order, F.col("_tie")]
    sorted_rows = (
        tied.repartitionByRange(int(n), *full_order)
        .sortWithinPartitions(*full_order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .drop("_tie")
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_mid"), _INDEX_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    counts = sorted_rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
        ).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    numbered = sorted_rows.join(F.broadcast(offsets), part == F.col("_part"), "inner")
    return numbered.withColumn(name, F.col("_offset") + local + 1).drop(
        "_mid", "_part", "_offset"
    )


def with_running_total(
    df: DataFrame, by: str, order: list[str | Column], value: str, name: str, range_name: str
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``by`` up to and including each row.

    The rows come cut into ranges of (``by``, ``order``), which must name every row uniquely, so a
    group that holds much of the table is spread over many tasks. The column ``range_name`` numbers
    the ranges and is dropped. Each range is summed by itself and starts from the total of the
    group's earlier ranges. A range continues at most one group of an earlier one, so there are
    fewer such totals than ranges, and they are broadcast. NULL values add nothing; NULLs in ``by``
    form one group.
    """
    rows = stored(df, "running_total")
    total = F.coalesce(F.sum(value), F.lit(0))
    earlier = Window.partitionBy("_by").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(F.col(by).alias("_by"), F.col(range_name).alias("_at"))
        .agg(total.alias("_total"))
        .select("_by", "_at", F.sum("_total").over(earlier).alias("_start"))
        .where(F.col("_start").isNotNull())
    )
    within = Window.partitionBy(by, range_name).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    continued = F.col(by).eqNullSafe(F.col("_by")) & (F.col(range_name) == F.col("_at"))
    return (
        rows.withColumn(name, F.coalesce(F.sum(value).over(within), F.lit(0)))
        .join(F.broadcast(starts), continued, "left")
        .withColumn(name, F.col(name) + F.coalesce("_start", F.lit(0)))
        .drop(range_name, "_by", "_at", "_start")
    )
