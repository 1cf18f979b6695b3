"""What a product change feed says about the table's past, and whether it can be trusted.

The feed gives, per version, rows removed (update pre-images and deletes) and rows added (inserts
and post-images). Everything here is aggregation by row or key before any ordering, so a window
never holds more than the versions of one row or key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.operators.changes import ADDED, CHANGE_TYPE, REMOVED, VERSION
from tributary.tables import load_table, stored

COLUMNS = ["country", "product_name", "price", "profit", "quantity"]
KEY = COLUMNS[:2]
VALUES = COLUMNS[2:]


def unmatched_removals(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Rows that a version removes more often than the table holds them, with version and ``copies``.

    Within a version removals come first. A removal without a row takes nothing, so the count of
    a row never falls below zero: the shortfall so far is the largest excess, up to any version,
    of all removals over all rows added before.
    """
    added, removed = (F.count_if(F.col(CHANGE_TYPE).isin(*kinds)) for kinds in (ADDED, REMOVED))
    start = base.groupBy(*COLUMNS).agg(F.count("*").alias("added"), F.lit(0).cast("long").alias("removed"))
    steps = changes.groupBy(VERSION, *COLUMNS).agg(added.alias("added"), removed.alias("removed"))
    steps = steps.unionByName(start, allowMissingColumns=True)
    in_order = Window.partitionBy(*COLUMNS).orderBy(F.col(VERSION).asc_nulls_first())
    until_now = in_order.rowsBetween(Window.unboundedPreceding, 0)
    excess = F.sum(F.col("removed") - F.col("added")).over(until_now) + F.col("added")
    short = F.greatest(F.lit(0), F.max("excess").over(until_now))
    missing = F.col("short") - F.coalesce(F.lag("short").over(in_order), F.lit(0))
    found = steps.withColumn("excess", excess).withColumn("short", short).withColumn("copies", missing)
    return found.where("copies > 0").select(VERSION, *COLUMNS, "copies")


def change_feed_check(changes: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Per version the rows removed and added, and how many removals found no row."""
    counts = changes.groupBy(VERSION).agg(
        F.count_if(F.col(CHANGE_TYPE).isin(*REMOVED)).alias("n_removed"),
        F.count_if(F.col(CHANGE_TYPE).isin(*ADDED)).alias("n_added"),
    )
    faults = unmatched.groupBy(VERSION).agg(F.sum("copies").alias("n_unmatched"))
    return counts.join(faults, VERSION, "left").fillna(0, ["n_unmatched"])


def product_validity(base: DataFrame, changes: DataFrame, commits: DataFrame) -> DataFrame:
    """The unbroken periods in which a product had the same price, profit and quantity.

    ``valid_to`` is the version that ended the period, NULL while it lasts. An absence ends a
    period; an update to equal values doesn't. Two different states of one product in one version
    make the job fail.
    """
    is_added = F.col(CHANGE_TYPE).isin(*ADDED)
    rows = changes.select(VERSION, *KEY, is_added.alias("present"), *(F.when(is_added, F.col(c)).alias(c) for c in VALUES))
    rows = rows.unionByName(base.select(F.lit(0).cast("long").alias(VERSION), *KEY, F.lit(True).alias("present"), *VALUES))
    n = F.count_if("present")
    one = F.when(n > 1, F.raise_error(F.lit("a product has two different states in one version"))).otherwise(n == 1)
    states = rows.distinct().groupBy(VERSION, *KEY).agg(one.alias("present"), *(F.max(c).alias(c) for c in VALUES))
    in_order = Window.partitionBy(*KEY).orderBy(VERSION)
    state = F.struct("present", *VALUES)
    turns = states.withColumn("same", state.eqNullSafe(F.lag(state).over(in_order))).where(~F.col("same"))
    periods = turns.withColumn("valid_to", F.lead(VERSION).over(in_order)).where("present")
    times = commits.groupBy("commit_version").agg(F.min("commit_ts").alias("ts"))
    begun, ended = (times.select(F.col("commit_version").alias(v), F.col("ts").alias(t)) for v, t in (("valid_from", "from_ts"), ("valid_to", "to_ts")))
    return (
        periods.withColumnRenamed(VERSION, "valid_from").join(begun, "valid_from", "left").join(ended, "valid_to", "left")
        .select(*COLUMNS, "valid_from", "valid_to", "from_ts", "to_ts")
    )


def key_changes(changes: DataFrame) -> DataFrame:
    """Product keys that updates renamed: per version the lost key beside the gained one.

    Keys belong together if they differ only in the case of the name, or if the version has no
    other lost or gained key. A key without a partner stands alone.
    """
    is_kind = lambda kind: F.bool_or(F.col(CHANGE_TYPE) == kind)
    updates = changes.where(F.col(CHANGE_TYPE).isin("update_preimage", "update_postimage"))
    keys = updates.groupBy(VERSION, *KEY).agg(is_kind("update_preimage").alias("lost"), is_kind("update_postimage").alias("gained"))
    drifted = stored(keys.where("lost != gained"), "key_changes")
    single = drifted.groupBy(VERSION).agg(((F.count_if("lost") == 1) & (F.count_if("gained") == 1)).alias("single"))
    # Keys of a version with one of each match in any case: their names aren't compared.
    marked = drifted.join(single, VERSION).select(
        VERSION, *KEY, "lost",
        F.when(~F.col("single"), F.col("country")).alias("_country"), F.when(~F.col("single"), F.upper("product_name")).alias("_name"),
    )
    old, new = (
        marked.where(side).select(
            F.col(VERSION).alias(f"{name}_version"), F.col("country").alias(f"{name}_country"), F.col("product_name").alias(f"{name}_product_name"),
            F.struct(VERSION, "_country", "_name").alias(f"{name}_match"),
        )
        for name, side in (("old", "lost"), ("new", "not lost"))
    )
    return old.join(new, F.col("old_match").eqNullSafe(F.col("new_match")), "full").select(
        F.coalesce("old_version", "new_version").alias(VERSION), "old_country", "old_product_name", "new_country", "new_product_name"
    )


def change_feed_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the product feed; the unmatched rows stay in a table of their own in the shared folder."""
    changes = load_table(spark, tables_dir, "product_changes")
    faults = unmatched_removals(load_table(spark, tables_dir, "product_base"), changes)
    return change_feed_check(changes, stored(faults, "unmatched_changes"))


def product_validity_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_validity(*(load_table(spark, tables_dir, t) for t in ("product_base", "product_changes", "product_commits")))


def product_key_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_changes(load_table(spark, tables_dir, "product_changes"))


# DuckDB SQL stating the results over the raw tables (registered as views); tests compare.

PRODUCT_VALIDITY_SQL = """
WITH s AS (
  SELECT DISTINCT 0 AS v, country, product_name, TRUE AS present, price, profit, quantity FROM product_base
  UNION
  SELECT c._commit_version, c.country, c.product_name, a.country IS NOT NULL, a.price, a.profit, a.quantity
  FROM (SELECT DISTINCT _commit_version, country, product_name FROM product_changes) c
  LEFT JOIN (SELECT * FROM product_changes WHERE _change_type IN ('insert', 'update_postimage')) a
  USING (_commit_version, country, product_name)),
t AS (SELECT * FROM s
      QUALIFY (present, price, profit, quantity) IS DISTINCT FROM
              lag((present, price, profit, quantity)) OVER (PARTITION BY country, product_name ORDER BY v)),
p AS (SELECT *, lead(v) OVER (PARTITION BY country, product_name ORDER BY v) AS e FROM t)
SELECT country, product_name, price, profit, quantity, v, e, f.commit_ts, l.commit_ts
FROM p LEFT JOIN product_commits f ON f.commit_version = v LEFT JOIN product_commits l ON l.commit_version = e
WHERE present
"""

PRODUCT_KEY_CHANGES_SQL = """
WITH k AS (SELECT _commit_version AS v, country AS c, product_name AS p,
                  bool_or(_change_type = 'update_preimage') AS lost, bool_or(_change_type = 'update_postimage') AS gained
           FROM product_changes WHERE _change_type LIKE 'update%' GROUP BY ALL HAVING lost <> gained),
m AS (SELECT *, count(*) FILTER (WHERE lost) OVER (PARTITION BY v) = 1
                AND count(*) FILTER (WHERE gained) OVER (PARTITION BY v) = 1 AS single FROM k)
SELECT COALESCE(o.v, n.v), o.c, o.p, n.c, n.p
FROM (SELECT * FROM m WHERE lost) o FULL JOIN (SELECT * FROM m WHERE gained) n
ON o.v = n.v AND (o.single OR (o.c = n.c AND upper(o.p) = upper(n.p)))
"""
