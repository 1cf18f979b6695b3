"""Interleaving sources at target weights by Pfair scheduling.

Documents of a source form blocks. With the rate ``r`` of blocks per slot, block ``j`` may not
start before slot ``j / r`` and must be placed before slot ``(j + 1) / r``. Filling every slot with
the released block whose deadline is earliest meets all deadlines, so at any point of the mix each
source is less than one block away from its target. Rates are whole numbers of blocks per period,
hence one period's schedule is made once and every document finds its slot in it. Blocks take up
what whole numbers round off: a source's blocks are just so much smaller than the largest that a
period holds exactly its weight in rows, and nothing adds up over long mixes.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.tables import load_table

BLOCK_ROWS = 16
PERIOD = 1_000  # full blocks in a period, unless there are so many sources that a longer one is needed
SLOTS_PER_SOURCE = 10
FLATTENING = 0.7  # target weight of a source: its size to this power


def flattened_weights(sizes: dict[str, int], power: float = FLATTENING) -> dict[str, float]:
    """Weights that favour small sources over their natural share."""
    return {source: size**power for source, size in sizes.items()}


def blocks_per_period(weights: dict[str, float]) -> dict[str, tuple[int, float]]:
    """Blocks of each source in a period, and the rows of one block: at most ``BLOCK_ROWS``.

    Both multiply to the source's exact share of a period. Rows per block are no whole number:
    row ``i`` of a source, from 0, belongs to block ``floor(i / rows)``.
    """
    if any(not 0 < weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be positive and finite")
    period, total = max(PERIOD, SLOTS_PER_SOURCE * len(weights)), sum(weights.values())
    exact = {source: period * weight / total for source, weight in weights.items()}
    return {source: (math.ceil(share), BLOCK_ROWS * share / math.ceil(share)) for source, share in exact.items()}


def period_slots(blocks: dict[str, int]) -> dict[str, list[int]]:
    """Slot of every block of a period, by earliest deadline first among the released blocks."""
    period = sum(blocks.values())
    waiting = [(0, source, 0) for source in blocks]
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int]] = []
    slots: dict[str, list[int]] = {source: [] for source in blocks}
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, source, j = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(j + 1) * period // blocks[source]), source, j))
        _, source, j = heapq.heappop(ready)
        slots[source].append(slot)
        if j + 1 < blocks[source]:
            heapq.heappush(waiting, ((j + 1) * period // blocks[source], source, j + 1))
    return slots


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``docs`` (doc_id, source) with ``slot`` and ``place``; sorted by both they form the mix.

    ``weights`` are relative, positive and must name every source; by default they follow from the sources'
    sizes. Every row is kept: once a source has run out, its slots stay empty and the others go on
    in their proportions. A null source counts as the source with an empty name; repeated rows
    have places of their own; an empty table stays empty.
    """
    spark = docs.sparkSession
    name = F.coalesce("source", F.lit(""))
    sizes = {r["source"]: r["count"] for r in docs.groupBy(name.alias("source")).count().collect()}
    weights = {source: (weights or flattened_weights(sizes))[source] for source in sizes}
    blocks = blocks_per_period(weights)
    slots = period_slots({source: n for source, (n, _) in blocks.items()})
    period = sum(map(len, slots.values()))

    # A large source is numbered in several parts, so no task has to sort all of it.
    part_rows = max(1, sum(sizes.values()) // (4 * int(spark.conf.get("spark.sql.shuffle.partitions"))))
    plan = spark.createDataFrame(
        [(source, -(-size // part_rows), slots[source], blocks[source][1]) for source, size in sizes.items()],
        "_source string, _parts long, _slots array<long>, _block_rows double",
    )

    def dealt(rows: DataFrame, columns: list[str]) -> DataFrame:
        part = F.pmod(F.xxhash64("doc_id"), "_parts").alias("_part")
        # One row per source, with a period's slots between them.
        return rows.join(F.broadcast(plan.select("_source", *columns)), name == F.col("_source")).select("*", part)

    counted = dealt(docs.select("doc_id", "source"), ["_parts"]).groupBy("_source", "_part").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counted.select(
        F.col("_source").alias("_of"), F.col("_part").alias("_at"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    order = Window.partitionBy("_source", "_part").orderBy("doc_id")
    numbered = dealt(docs.drop("slot", "place"), ["_parts", "_slots", "_block_rows"]).withColumn("_row", F.row_number().over(order) - 1)
    # At most four parts per shuffle partition and one more per source.
    placed = numbered.join(F.broadcast(offsets), (F.col("_source") == F.col("_of")) & (F.col("_part") == F.col("_at")))
    row = F.col("_offset") + F.col("_row")
    block = F.floor(row / F.col("_block_rows"))
    in_period = F.get("_slots", F.pmod(block, F.size("_slots")).cast("int"))
    slot = F.floor(block / F.size("_slots")) * period + in_period
    return placed.withColumns({"slot": slot, "place": row - F.ceil(block * F.col("_block_rows"))}).select(
        *[F.col(c) for c in docs.columns if c not in ("slot", "place")], "slot", "place"
    )


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slot and place of every document in a mix that favours small sources."""
    return mix_sources(load_table(spark, tables_dir, "documents").select("doc_id", "source"))
