"""Intermediate tables in the shared folder, and joins against id lists of a checked size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.tables import work_dir

# Ids of eight bytes each: a broadcast list stays under a few tens of megabytes.
MAX_BROADCAST_IDS = 1_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared folder and return the written table.

    Cuts the lineage: a lost executor costs a re-read, never a recomputation.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_ids(df: DataFrame, ids: DataFrame, key: str, how: str) -> DataFrame:
    """Semi- or anti-join ``df`` to a stored one-column id table.

    A short list is broadcast, so the large side is not moved; a longer one is shuffle-joined.
    """
    if ids.limit(MAX_BROADCAST_IDS + 1).count() <= MAX_BROADCAST_IDS:
        ids = F.broadcast(ids)
    return df.join(ids, key, how)


def is_held_out(key: str = "doc_id") -> Column:
    """A third of the rows, chosen by a checksum of the key, that no model is fitted on."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def hashed_share(column: str, share: float) -> Column:
    """True for about ``share`` of the values of ``column``, the same ones on every run."""
    return F.pmod(F.xxhash64(column), F.lit(1_000_000)) < int(min(1.0, share) * 1_000_000)
