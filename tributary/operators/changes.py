"""Row-change capture and change feeds over ordinary Parquet tables.

A tracked table is a baseline snapshot plus an append-only change feed. Every change row
carries ``_commit_version`` and ``_change_type``: ``insert``, ``update_preimage``,
``update_postimage`` or ``delete``. Applying the feed to the baseline in version order gives
any later state; the feed is partitioned by version, so reading "from version v on" prunes
whole folders.

State rebuilding is bag arithmetic: per distinct row value, the baseline count plus the
additions minus the removals. It is one aggregation keyed on the whole row (so no single
key is hot), a window over that row's versions to prove the feed consistent (a removal must
find its row), and a generator that emits each surviving row as many times as it occurs.
"""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The four kinds of change rows a feed carries, and which of them add or remove a row.
CHANGE_TYPES = ("insert", "update_preimage", "update_postimage", "delete")
ADDED = ("insert", "update_postimage")
REMOVED = ("update_preimage", "delete")
# Feed column names.
VERSION = "_commit_version"
TIMESTAMP = "_commit_timestamp"
CHANGE_TYPE = "_change_type"


def read_changes(changes: DataFrame, start_version: int, end_version: int | None = None) -> DataFrame:
    """Changes from ``start_version`` (inclusive) on; a start past the end gives no rows."""
    out = changes.where(F.col(VERSION) >= F.lit(start_version))
    if end_version is not None:
        out = out.where(F.col(VERSION) <= F.lit(end_version))
    return out


def drop_preimages(changes: DataFrame) -> DataFrame:
    """Every change except update pre-images (inserts, post-images and deletes)."""
    return changes.where(F.col(CHANGE_TYPE) != "update_preimage")


def upsert_rows(changes: DataFrame) -> DataFrame:
    """Post-images and inserts in one filter (rather than a union of two filtered scans)."""
    return changes.where(F.col(CHANGE_TYPE).isin(*ADDED))


def replay(
    base: DataFrame, changes: DataFrame, columns: list[str], upto_version: Column | int | None = None
) -> DataFrame:
    """The table state after applying ``changes`` (up to a version, inclusive) to ``base``.

    Within a version removals apply before additions. If a removal finds no equal row the
    feed is inconsistent with the baseline and the job fails when the result is computed.
    """
    ch = changes
    if upto_version is not None:
        bound = upto_version if isinstance(upto_version, Column) else F.lit(upto_version)
        ch = ch.where(F.col(VERSION) <= bound)
    kind = F.col(CHANGE_TYPE)
    deltas = ch.groupBy(*columns, VERSION).agg(
        F.sum(F.when(kind.isin(*ADDED), 1).otherwise(0)).cast("bigint").alias("_adds"),
        F.sum(F.when(kind.isin(*REMOVED), 1).otherwise(0)).cast("bigint").alias("_rems"),
    )
    base_counts = base.groupBy(*columns).agg(
        F.lit(None).cast("bigint").alias(VERSION),
        F.count(F.lit(1)).alias("_adds"),
        F.lit(0).cast("bigint").alias("_rems"),
    )
    events = base_counts.unionByName(deltas)
    # Per distinct row value: the count after each version, and what was left before its adds.
    w = (
        Window.partitionBy(*columns)
        .orderBy(F.col(VERSION).asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = events.withColumn("_count", F.sum(F.col("_adds") - F.col("_rems")).over(w))
    per_row = running.groupBy(*columns).agg(
        F.sum(F.col("_adds") - F.col("_rems")).alias("_final"),
        F.min(F.col("_count") - F.col("_adds")).alias("_slack"),
    )
    copies = F.when(
        F.col("_slack") < 0,
        F.raise_error(F.lit("change feed removes a row that is not in the table")),
    ).otherwise(F.col("_final"))
    counted = per_row.withColumn("_n", copies).where(F.col("_n") > 0).select(*columns, "_n")
    return expand_copies(counted, "_n").select(*columns)


# Rows with more copies than this are cut into chunks of this size before expanding.
EXPAND_CHUNK = 100_000


def expand_copies(counted: DataFrame, count_col: str, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """One output row per copy of each row, ``count_col`` copies each.

    A row repeated a huge number of times must not be expanded by one task: every row is cut
    into chunks of at most ``chunk`` copies (one chunk for almost every row), the chunks are
    spread round-robin over the tasks, and each chunk expands where it lands. This costs one
    exchange of the distinct rows and bounds both array sizes and per-task output.
    """
    n = F.col(count_col)
    keep = [c for c in counted.columns if c != count_col]
    chunks = counted.select(
        *keep, n.alias("_n"), F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk))).alias("_chunk")
    )
    spread = chunks.repartition(int(counted.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    size = F.least(F.lit(chunk), F.col("_n") - F.col("_chunk") * chunk).cast("int")
    return spread.select(*keep, F.explode(F.array_repeat(F.lit(0), size)).alias("_copy")).drop("_copy")


def version_diff(
    changes: DataFrame, columns: list[str], from_version: Column | int, to_version: Column | int | None = None
) -> DataFrame:
    """Net row differences between the states at ``from_version`` and ``to_version``.

    Computed from the feed between the two versions alone, without rebuilding either state:
    per distinct row value, additions minus removals. Positive nets are rows ``added`` (that
    many copies), negative ones rows ``removed``.
    """
    lo = from_version if isinstance(from_version, Column) else F.lit(from_version)
    window = changes.where(F.col(VERSION) > lo)
    if to_version is not None:
        hi = to_version if isinstance(to_version, Column) else F.lit(to_version)
        window = window.where(F.col(VERSION) <= hi)
    kind = F.col(CHANGE_TYPE)
    net = window.groupBy(*columns).agg(
        F.sum(F.when(kind.isin(*ADDED), 1).when(kind.isin(*REMOVED), -1).otherwise(0))
        .cast("bigint")
        .alias("_net")
    )
    return net.where(F.col("_net") != 0).select(
        F.when(F.col("_net") > 0, "added").otherwise("removed").alias("change"),
        *columns,
        F.abs("_net").alias("copies"),
    )


# ---------------------------------------------------------------------------------------------
# Row changes. Each returns the new state and the change rows it produced (without version).


def capture_insert(state: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append ``rows``; each is an ``insert`` change."""
    rows = rows.select(*state.columns)
    return state.unionByName(rows), rows.withColumn(CHANGE_TYPE, F.lit("insert"))


def capture_update(
    state: DataFrame, predicate: Column, assignments: dict[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Assign values where ``predicate`` holds (NULL leaves the row alone).

    Every matched row emits a pre-image and a post-image, even when no value changes. All
    assignments read the old row, so they are one projection.
    """
    hit = F.coalesce(predicate, F.lit(False))
    new_values = {
        c: (F.when(hit, assignments[c]).otherwise(F.col(c)) if c in assignments else F.col(c))
        for c in state.columns
    }
    new_state = state.select(*[new_values[c].cast(state.schema[c].dataType).alias(c) for c in state.columns])
    pre = F.struct(F.lit("update_preimage").alias(CHANGE_TYPE), *[F.col(c) for c in state.columns])
    post = F.struct(
        F.lit("update_postimage").alias(CHANGE_TYPE),
        *[assignments[c].cast(state.schema[c].dataType).alias(c) if c in assignments else F.col(c)
          for c in state.columns],
    )
    changes = state.where(hit).select(F.inline(F.array(pre, post)))
    return new_state, changes.select(*state.columns, CHANGE_TYPE)


def capture_delete(state: DataFrame, predicate: Column) -> tuple[DataFrame, DataFrame]:
    """Remove rows where ``predicate`` holds; each becomes a ``delete`` change."""
    hit = F.coalesce(predicate, F.lit(False))
    return state.where(~hit), state.where(hit).withColumn(CHANGE_TYPE, F.lit("delete"))


# ---------------------------------------------------------------------------------------------
# A tracked table on plain Parquet folders.


class TrackedTable:
    """A table with snapshots per version, a change feed and a commit log.

    Layout under ``root``: ``snapshots/<version>/`` (the state written at that version),
    ``changes/`` (partitioned by ``_commit_version``) and ``commits/`` (one row per version).
    One writer at a time; each version is written once and a rerun overwrites it.
    """

    COMMIT_SCHEMA = (
        "commit_version bigint, commit_ts timestamp_ntz, operation string, "
        "operation_params string, user_name string"
    )

    def __init__(self, spark: SparkSession, root: str, user: str = "tributary"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.user = user

    # --- paths
    def snapshot_path(self, version: int) -> str:
        return f"{self.root}/snapshots/{int(version)}"

    @property
    def changes_path(self) -> str:
        return f"{self.root}/changes"

    @property
    def commits_path(self) -> str:
        return f"{self.root}/commits"

    # --- writes
    def _log(self, version: int, operation: str, params: dict) -> None:
        row = [(int(version), _dt.datetime.now(), operation, json.dumps(params), self.user)]
        self.spark.createDataFrame(row, self.COMMIT_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(self.commits_path)

    def create(self, df: DataFrame, version: int = 0) -> DataFrame:
        """Write the baseline snapshot (``CREATE OR REPLACE TABLE AS SELECT``)."""
        df.write.mode("overwrite").parquet(self.snapshot_path(version))
        self._log(version, "CREATE OR REPLACE TABLE AS SELECT", {"mode": "Overwrite"})
        return self.spark.read.parquet(self.snapshot_path(version))

    def enable_change_capture(self, version: int) -> None:
        """Start the feed: a new version that emits no change rows.

        Its folder holds an empty file with the table's columns, so the feed can be read at once.
        Commits before this one leave no changes behind.
        """
        last = self.history().where("operation != 'SET TBLPROPERTIES'").agg(F.max("commit_version")).first()[0]
        empty = self.spark.read.parquet(self.snapshot_path(last)).limit(0)
        empty = empty.withColumns({TIMESTAMP: F.lit(None).cast("timestamp_ntz"), CHANGE_TYPE: F.lit(None).cast("string")})
        empty.write.mode("overwrite").parquet(f"{self.changes_path}/{VERSION}={int(version)}")
        self._log(version, "SET TBLPROPERTIES", {"properties": {"enableChangeDataFeed": "true"}})

    def captures_changes(self) -> bool:
        return not self.history().where(F.col("operation") == "SET TBLPROPERTIES").isEmpty()

    def commit(
        self, version: int, new_state: DataFrame, changes: DataFrame, operation: str, params: dict
    ) -> DataFrame:
        """Write the new state, and the changes if capture is enabled, then log the version; returns the new state."""
        ts = _dt.datetime.now()
        if self.captures_changes():
            changes.select(
                *[c for c in changes.columns if c != CHANGE_TYPE],
                F.lit(ts).cast("timestamp_ntz").alias(TIMESTAMP),
                F.col(CHANGE_TYPE),
                F.lit(int(version)).cast("bigint").alias(VERSION),
            ).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(VERSION).parquet(
                self.changes_path
            )
        new_state.write.mode("overwrite").parquet(self.snapshot_path(version))
        self._log(version, operation, params)
        return self.spark.read.parquet(self.snapshot_path(version))

    # --- reads
    def changes(self, start_version: int = 0) -> DataFrame:
        """The feed from ``start_version`` on; version folders below it are pruned."""
        try:
            feed = self.spark.read.parquet(self.changes_path)
        except Exception as err:  # no change committed yet
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            return self.spark.createDataFrame([], self._feed_schema())
        cols = [F.col(VERSION).cast("bigint").alias(VERSION), TIMESTAMP, CHANGE_TYPE] + [
            c for c in feed.columns if c not in (VERSION, TIMESTAMP, CHANGE_TYPE)
        ]
        # A version counts once its commit-log row exists (the log is written last), so a
        # commit that failed midway is never read.
        committed = self.history().select(F.col("commit_version").alias(VERSION))
        return read_changes(feed.select(*cols), start_version).join(committed, VERSION, "left_semi")

    def _feed_schema(self) -> str:
        return f"{VERSION} bigint, {TIMESTAMP} timestamp_ntz, {CHANGE_TYPE} string"

    def history(self) -> DataFrame:
        return self.spark.read.parquet(self.commits_path)

    def snapshot(self, version: int) -> DataFrame:
        return self.spark.read.parquet(self.snapshot_path(version))
