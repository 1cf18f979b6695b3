"""Merge, keyed upsert and change-feed refresh as DataFrame joins.

No row-level ``MERGE`` statement exists for plain Parquet tables, so each is expressed as
joins on the key: a left join of the target to the source picks an action per target row,
and an anti join of the source to the target's keys yields the inserts. Keys compare with
``=``, so a NULL key never matches. Results are new DataFrames; callers write them to a new
snapshot (Spark refuses to overwrite a table it is reading).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.operators.changes import ADDED, CHANGE_TYPE, REMOVED, VERSION
from tributary.operators.joins import bounded


@dataclass
class WhenMatched:
    """One ``WHEN MATCHED [AND condition] THEN UPDATE SET ... | DELETE`` clause.

    ``condition`` and ``assignments`` refer to columns as ``t.<name>`` (target) and
    ``s.<name>`` (source).
    """

    action: str  # "update" or "delete"
    condition: Column | None = None
    assignments: dict[str, Column] = field(default_factory=dict)


@dataclass
class WhenNotMatched:
    """``WHEN NOT MATCHED [AND condition] THEN INSERT (...) VALUES (...)`` over ``s.<name>``;
    target columns left out of ``values`` are NULL."""

    values: dict[str, Column]
    condition: Column | None = None


class MergeConflictError(ValueError):
    """Raised when one target row matches several source rows."""


def _key_condition(keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys])


def assert_single_match(target: DataFrame, source: DataFrame, keys: list[str]) -> None:
    """Fail if any target key is matched by more than one source row (checked before writing)."""
    repeated = (
        source.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
    )
    repeated_keys, _ = bounded(repeated.select(*keys))
    clash = target.select(*keys).join(repeated_keys, keys, "left_semi").limit(1).collect()
    if clash:
        shown = ", ".join(f"{k}={clash[0][k]!r}" for k in keys)
        raise MergeConflictError(f"a target row matches several source rows ({shown})")


def merge_into(
    target: DataFrame,
    source: DataFrame,
    keys: list[str],
    matched: list[WhenMatched] = (),
    not_matched: WhenNotMatched | None = None,
    check_single_match: bool = True,
) -> DataFrame:
    """The target after one ``MERGE INTO target USING source ON keys`` with the given clauses.

    The first matched clause whose condition holds wins; a matched row with no true clause
    is kept as it is. Unmatched source rows pass the insert clause.
    """
    if check_single_match:
        assert_single_match(target, source, keys)
    src, _ = bounded(source.withColumn("_src", F.lit(True)))
    t = target.alias("t")
    s = src.alias("s")
    joined = t.join(s, _key_condition(keys), "left")
    hit = F.col("s._src").isNotNull()
    action = F.lit(-1)
    for i, clause in reversed(list(enumerate(matched))):
        cond = hit if clause.condition is None else hit & F.coalesce(clause.condition, F.lit(False))
        action = F.when(cond, F.lit(i)).otherwise(action)
    joined = joined.withColumn("_action", action)
    deletes = [i for i, c in enumerate(matched) if c.action == "delete"]
    kept = joined.where(~F.col("_action").isin(*deletes)) if deletes else joined
    out = []
    for c in target.columns:
        value = F.col(f"t.{c}")
        for i, clause in enumerate(matched):
            if clause.action == "update" and c in clause.assignments:
                value = F.when(F.col("_action") == i, clause.assignments[c]).otherwise(value)
        out.append(value.cast(target.schema[c].dataType).alias(c))
    result = kept.select(*out)
    if not_matched is not None:
        # Semi-join the target's keys to the (small) source keys first, so finding the
        # unmatched source rows never shuffles the whole target.
        src_keys, _ = bounded(source.select(*keys).distinct())
        matched_keys = target.select(*keys).join(src_keys, keys, "left_semi").distinct()
        unmatched = s.join(matched_keys.alias("t"), _key_condition(keys), "left_anti")
        if not_matched.condition is not None:
            unmatched = unmatched.where(F.coalesce(not_matched.condition, F.lit(False)))
        inserted = unmatched.select(
            *[
                (not_matched.values[c] if c in not_matched.values else F.lit(None))
                .cast(target.schema[c].dataType)
                .alias(c)
                for c in target.columns
            ]
        )
        result = result.unionByName(inserted)
    return result


def keyed_upsert(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Replace whole target rows by key with source rows and append the rest."""
    src = source.select(*target.columns)
    src_keys, _ = bounded(src.select(*keys).distinct())
    return target.join(src_keys, keys, "left_anti").unionByName(src)


def latest_per_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The change row of the highest version per key (one row per key)."""
    cols = [c for c in changes.columns if c not in keys]
    last = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(VERSION)).alias("_last")
    )
    return last.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in cols])


# ---------------------------------------------------------------------------------------------
# Refresh of a keyed table from a change feed.


class DuplicateKeyError(ValueError):
    """Raised when two rows lie under one key, or a change feed would leave them there."""


def assert_unique_keys(table: DataFrame, keys: list[str]) -> None:
    """Fail if any key of ``table`` has more than one row (checked before writing)."""
    repeated = table.groupBy(*keys).count().where("count > 1").limit(1).collect()
    if repeated:
        shown = ", ".join(f"{k}={repeated[0][k]!r}" for k in keys)
        raise DuplicateKeyError(f"a key of the table is not unique ({shown})")


def collapse_by_key(
    changes: DataFrame, keys: list[str], current_keys: DataFrame, touched: DataFrame | None = None
) -> DataFrame:
    """One row per key touched by ``changes``: whether it survives and its last added values.

    ``current_keys`` holds the keys of the table being refreshed (one row per stored row).
    Per key the row count is followed version by version (removals before additions); any
    count above one, or a removal of a missing row, is flagged in ``_bad``. The last change
    decides: a key whose final count is 1 takes the values of its last addition, and a key
    whose count drops to 0 is removed. Pre-images are kept until here, because after a key
    update they are the only trace of the old key.
    """
    kind = F.col(CHANGE_TYPE)
    value_cols = [c for c in changes.columns if c not in keys and c not in (VERSION, CHANGE_TYPE)]
    if touched is None:
        touched = changes.select(*keys).distinct()
    start = (
        current_keys.join(touched, keys, "left_semi")
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_adds"))
        .select(
            *keys,
            F.lit(None).cast("bigint").alias(VERSION),
            "_adds",
            F.lit(0).cast("bigint").alias("_rems"),
            F.lit(None).alias("_row"),
        )
    )
    per_version = changes.groupBy(*keys, VERSION).agg(
        F.sum(F.when(kind.isin(*ADDED), 1).otherwise(0)).cast("bigint").alias("_adds"),
        F.sum(F.when(kind.isin(*REMOVED), 1).otherwise(0)).cast("bigint").alias("_rems"),
        F.first(
            F.when(kind.isin(*ADDED), F.struct(*[F.col(c) for c in value_cols])), ignorenulls=True
        ).alias("_row"),
    )
    events = per_version.unionByName(
        start.withColumn("_row", F.lit(None).cast(per_version.schema["_row"].dataType))
    )
    w = (
        Window.partitionBy(*keys)
        .orderBy(F.col(VERSION).asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = events.withColumn("_count", F.sum(F.col("_adds") - F.col("_rems")).over(w))
    per_key = running.groupBy(*keys).agg(
        F.sum(F.col("_adds") - F.col("_rems")).alias("_final"),
        ((F.max("_count") > 1) | (F.min(F.col("_count") - F.col("_adds")) < 0)).alias("_bad"),
        F.max_by(F.col("_row"), F.when(F.col("_adds") > 0, F.col(VERSION))).alias("_row"),
    )
    return per_key.select(
        *keys,
        (F.col("_final") == 1).alias("_present"),
        "_bad",
        *[F.col(f"_row.{c}").alias(c) for c in value_cols],
    )


def changed_rows(
    changes: DataFrame,
    keys: list[str],
    transform,
    current_rows,
) -> tuple[DataFrame, DataFrame]:
    """Keys touched by a change feed and the rows they hold afterwards.

    ``current_rows(touched)`` returns stored rows that may carry the touched keys (the whole
    table, or only the buckets of those keys). ``transform`` maps source-shaped rows to the
    table's columns, row by row, keeping the keys. Raises ``DuplicateKeyError`` if a key would
    hold two rows, before anything is written.
    """
    touched, _ = bounded(changes.select(*keys).distinct())
    stored_keys = current_rows(touched).select(*keys)
    per_key = collapse_by_key(changes, keys, stored_keys, touched).checkpoint(eager=True)
    bad = per_key.where(F.col("_bad")).limit(1).collect()
    if bad:
        shown = ", ".join(f"{k}={bad[0][k]!r}" for k in keys)
        raise DuplicateKeyError(f"change feed leaves a key not unique ({shown})")
    survivors = transform(per_key.where(F.col("_present")).drop("_present", "_bad"))
    return touched, survivors


def refresh_from_changes(
    table: DataFrame,
    changes: DataFrame,
    keys: list[str],
    transform,
) -> DataFrame:
    """Bring a keyed table up to date from a change feed alone.

    Touched keys are removed from the table and their surviving last rows added back, so a
    delete never inserts and a renamed key appears only under its new name.
    """
    touched, survivors = changed_rows(changes, keys, transform, lambda _: table)
    kept = table.join(touched, keys, "left_anti")
    return kept.unionByName(survivors.select(*table.columns))


# ---------------------------------------------------------------------------------------------
# The literal, version-by-version MERGE of a change feed, computed in one pass.


def literal_merge_history(
    target: DataFrame,
    source: DataFrame,
    keys: list[str],
    insert_values,
    update_value: tuple[str, Column],
) -> DataFrame:
    """The target after one ``MERGE`` per source version, in ascending version order:

    * matched by ``update_postimage``: column ``update_value[0]`` := ``update_value[1]``;
    * matched by ``delete``: removed; matched by ``insert``: unchanged;
    * any source row matching no target row: inserted with ``insert_values`` (whatever its
      change type, deletes included).

    Keys are independent, so instead of one join per version the per-key sequence of versions
    is folded with windows. Per key the rows are either alive or absent: a version that is a
    single ``delete`` while alive removes them; any version while absent inserts its rows.
    So after the last version that is not a single delete the key is alive, and each further
    single delete flips it. Raises ``MergeConflictError`` if at some version an alive key is
    matched by several source rows.
    """
    not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    col_name, col_expr = update_value
    src = source.withColumn("_upd", col_expr).withColumn("_ins", F.struct(*insert_values(source)))
    ins_fields = src.schema["_ins"].dataType.fieldNames()

    # Per key and version: the number of source rows and, for a single row, its type and value.
    events = src.where(not_null).groupBy(*keys, VERSION).agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.first(CHANGE_TYPE).alias("_type"),
        F.first("_upd").alias("_upd"),
    )
    events = events.checkpoint(eager=True)
    touched, _ = bounded(events.select(*keys).distinct())
    start = (
        target.join(touched, keys, "left_semi")
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_t0"))
    )
    ev = events.join(start, keys, "left").fillna(0, subset=["_t0"])
    order = Window.partitionBy(*keys).orderBy(VERSION)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    killer = (F.col("_cnt") == 1) & (F.col("_type") == "delete")
    ev = ev.withColumn("_idx", F.row_number().over(order)).withColumn("_killer", killer)
    ev = ev.withColumn("_last_keep", F.max(F.when(~F.col("_killer"), F.col("_idx"))).over(before))
    flips = F.col("_idx") - 1 - F.coalesce(F.col("_last_keep"), F.lit(0))
    base_alive = F.col("_last_keep").isNotNull() | (F.col("_t0") > 0)
    alive_before = base_alive != ((flips % 2) == 1)
    ev = ev.withColumn("_alive_before", alive_before)
    ev = ev.withColumn("_alive_after", ~(F.col("_alive_before") & F.col("_killer")))
    ev = ev.withColumn("_created", ~F.col("_alive_before"))
    whole = Window.partitionBy(*keys)
    ev = ev.withColumn("_creation_v", F.max(F.when(F.col("_created"), F.col(VERSION))).over(whole))
    is_update = (
        F.col("_alive_before")
        & (F.col("_cnt") == 1)
        & (F.col("_type") == "update_postimage")
        & (F.col("_creation_v").isNull() | (F.col(VERSION) > F.col("_creation_v")))
    )
    per_key = (
        ev.groupBy(*keys)
        .agg(
            F.max_by("_alive_after", "_idx").alias("_alive"),
            F.max("_creation_v").alias("_creation_v"),
            F.max_by(F.col("_upd"), F.when(is_update, F.col("_idx"))).alias("_new_value"),
            F.coalesce(F.max(is_update), F.lit(False)).alias("_updated"),
            F.max(F.col("_alive_before") & (F.col("_cnt") > 1)).alias("_conflict"),
        )
        .checkpoint(eager=True)
    )
    clash = per_key.where(F.col("_conflict")).limit(1).collect()
    if clash:
        shown = ", ".join(f"{k}={clash[0][k]!r}" for k in keys)
        raise MergeConflictError(f"a target row matches several source rows ({shown})")

    # Target rows of untouched keys (and NULL keys, which never match) stay as they are.
    untouched = target.join(touched, keys, "left_anti")
    # Alive keys never re-created keep their original rows, with the last update applied.
    kept_keys, _ = bounded(
        per_key.where(F.col("_alive") & F.col("_creation_v").isNull()).select(*keys, "_updated", "_new_value")
    )
    # An update may set NULL, so the flag decides and not the value.
    updated = F.when(F.col("_updated"), F.col("_new_value")).otherwise(F.col(col_name))
    original = target.join(kept_keys, keys, "inner").withColumn(col_name, updated)
    # Alive keys re-created at some version hold that version's inserted rows.
    recreated = per_key.where(F.col("_alive") & F.col("_creation_v").isNotNull()).select(
        *[F.col(k).alias(f"_key_{k}") for k in keys], "_creation_v", "_updated", "_new_value"
    )
    created_src = src.where(not_null).join(
        recreated,
        [*[F.col(k) == F.col(f"_key_{k}") for k in keys], F.col(VERSION) == F.col("_creation_v")],
        "inner",
    )
    created = created_src.select(*[F.col(f"_ins.{f}").alias(f) for f in ins_fields], "_updated", "_new_value")
    created = created.withColumn(col_name, updated)
    # Source rows with a NULL key never match, so each is inserted.
    null_inserts = src.where(~not_null).select(*[F.col(f"_ins.{f}").alias(f) for f in ins_fields])
    cols = target.columns
    return (
        untouched.select(*cols)
        .unionByName(original.select(*cols))
        .unionByName(created.select(*cols))
        .unionByName(null_inserts.select(*cols))
    )
