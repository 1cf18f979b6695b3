"""Product tables across layers: a tracked silver table with a change feed, and a gold table
with net profit kept current from that feed.

Silver rows are ``country, product_name, price, profit, quantity`` with no declared key; the
business key is ``(country, product_name)``. Gold replaces profit and quantity with
``net_profit = profit * quantity``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.changes import (
    CHANGE_TYPE,
    VERSION,
    TrackedTable,
    capture_delete,
    capture_insert,
    capture_update,
    drop_preimages,
    read_changes,
    replay,
    upsert_rows,
    version_diff,
)
from tributary.operators.merge import (
    WhenMatched,
    WhenNotMatched,
    assert_unique_keys,
    keyed_upsert,
    latest_per_key,
    literal_merge_history,
    changed_rows,
    merge_into,
)
from tributary.sources import catalog
from tributary.sources.snapshots import SnapshotTable, buckets_for_rows
from tributary.tables import fresh_database, load_table, register_table, work_dir

PRODUCT_COLUMNS = ["country", "product_name", "price", "profit", "quantity"]
KEY = ["country", "product_name"]
GOLD_COLUMNS = ["country", "product_name", "price", "net_profit"]
# Feed readers and merges start at this change version.
START_VERSION = 7
# The row inserted, the update applied and the delete run by the change-capture demo.
NEW_PRODUCT = ("France", "product4", 34, 56, 7653)


def gold_transform(silver: DataFrame) -> DataFrame:
    """Gold columns: net profit replaces profit and quantity (NULL when profit is NULL)."""
    return silver.select(
        "country",
        "product_name",
        "price",
        (F.col("profit") * F.col("quantity")).cast("bigint").alias("net_profit"),
    )


def change_history(commits: DataFrame, changes: DataFrame) -> DataFrame:
    """Audit rows per version: operation and counts of inserted, updated and deleted rows.

    Versions found only in the commit log (property changes, no-op commits) list zeros;
    versions found only in the feed have NULL commit details.
    """
    kind = F.col(CHANGE_TYPE)
    counts = changes.groupBy(F.col(VERSION).alias("commit_version")).agg(
        F.count_if(kind == "insert").cast("bigint").alias("n_inserted"),
        F.count_if(kind == "update_postimage").cast("bigint").alias("n_updated"),
        F.count_if(kind == "delete").cast("bigint").alias("n_deleted"),
    )
    log = commits.select("commit_version", "commit_ts", "operation", "user_name")
    return log.join(counts, "commit_version", "full_outer").select(
        "commit_version",
        "commit_ts",
        "operation",
        "user_name",
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in ("n_inserted", "n_updated", "n_deleted")],
    )


def lower_median_version(commits: DataFrame):
    """The commit version at position ceil(n/2) in ascending order, as a scalar subquery."""
    return commits.select(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY commit_version)").cast("bigint")
    ).scalar()


def country_totals(silver: DataFrame) -> DataFrame:
    net = F.col("profit") * F.col("quantity")
    return silver.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.count_if(F.col("profit").isNull()).cast("bigint").alias("n_missing_profit"),
        F.sum(net).cast("bigint").alias("total_net_profit"),
        F.avg("price").alias("avg_price"),
    )


def gold_table(spark: SparkSession, root: str, rows: int = 0) -> SnapshotTable:
    """The gold table at ``root``, bucketed by the product key so a refresh rewrites only the
    buckets its changes touch. A new table is sized for ``rows`` rows; an existing one keeps
    its stored layout."""
    return SnapshotTable(spark, root, keys=KEY, buckets=buckets_for_rows(rows))


def load_gold(gold: SnapshotTable, silver: DataFrame) -> DataFrame:
    """First gold snapshot from the silver baseline. Later refreshes work by key, so a key with
    two rows fails here, before anything is written."""
    assert_unique_keys(silver, KEY)
    return gold.write(gold_transform(silver), applied_version=0)


def refresh_gold(gold: SnapshotTable, changes: DataFrame) -> DataFrame:
    """Apply the change versions gold has not seen yet; record the last one applied.

    Only the rows of touched keys are read and rewritten (their buckets, when gold is
    bucketed). Re-running with the same feed reads no new version and leaves gold as it is.
    """
    done = gold.applied_version
    pending = changes if done is None else changes.where(F.col(VERSION) > F.lit(done))
    last = pending.agg(F.max(VERSION)).first()[0]
    if last is None:
        return gold.current()
    feed = pending.select(*KEY, VERSION, CHANGE_TYPE, "price", "profit", "quantity")
    touched, survivors = changed_rows(feed, KEY, gold_transform, gold.rows_for_keys)
    return gold.replace_keys(touched, survivors.select(*GOLD_COLUMNS), last)


# ---------------------------------------------------------------------------------------------
# Jobs over ``product_base``, ``product_changes`` and ``product_commits``.


def _base(spark, tables_dir) -> DataFrame:
    return load_table(spark, tables_dir, "product_base")


def _changes(spark, tables_dir) -> DataFrame:
    return load_table(spark, tables_dir, "product_changes")


def _commits(spark, tables_dir) -> DataFrame:
    return load_table(spark, tables_dir, "product_commits")


def product_gold_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write product_base as silver version 0, then derive and write gold."""
    root = work_dir(spark, "products")
    db = fresh_database(spark, "products")
    tracked = TrackedTable(spark, f"{root}/silver")
    tracked.create(_base(spark, tables_dir), version=0)
    silver = register_table(spark, f"`{db}`.silver_products", tracked.snapshot_path(0))
    gold = SnapshotTable(spark, f"{root}/gold")
    gold.write(gold_transform(silver), applied_version=0)
    return register_table(spark, f"`{db}`.gold_products", gold.current_path)


def silver_current_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay(_base(spark, tables_dir), _changes(spark, tables_dir), PRODUCT_COLUMNS)


def silver_as_of_version_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    version = lower_median_version(_commits(spark, tables_dir))
    return replay(
        _base(spark, tables_dir), _changes(spark, tables_dir), PRODUCT_COLUMNS, upto_version=version
    )


def silver_capture_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On the current silver state, capture an insert, an update and a delete as three versions."""
    changes = _changes(spark, tables_dir)
    commits = _commits(spark, tables_dir)
    last = max(
        v
        for v in (
            commits.agg(F.max("commit_version")).first()[0],
            changes.agg(F.max(VERSION)).first()[0],
            0,
        )
        if v is not None
    )
    table = TrackedTable(spark, f"{work_dir(spark, 'silver_capture')}/silver")
    state = table.create(replay(_base(spark, tables_dir), changes, PRODUCT_COLUMNS), version=last)
    table.enable_change_capture(version=last)
    schema = state.schema
    new_rows = spark.createDataFrame([NEW_PRODUCT], schema)
    state = table.commit(last + 1, *capture_insert(state, new_rows), "WRITE", {"mode": "Append"})
    state = table.commit(
        last + 2,
        *capture_update(state, F.col("country") == "USA", {"profit": F.lit(200)}),
        "UPDATE",
        {"predicate": "country = 'USA'"},
    )
    table.commit(
        last + 3,
        *capture_delete(state, F.col("country") == "Mexico"),
        "DELETE",
        {"predicate": "country = 'Mexico'"},
    )
    return table.changes(last + 1).select(VERSION, CHANGE_TYPE, *PRODUCT_COLUMNS)


def silver_version_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows added and removed between the median commit version and the latest state."""
    since = lower_median_version(_commits(spark, tables_dir))
    return version_diff(_changes(spark, tables_dir), PRODUCT_COLUMNS, since)


def cdc_read_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_changes(_changes(spark, tables_dir), START_VERSION)


def cdc_drop_preimages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expose the feed minus pre-images as the session view ``silver_table_changes``."""
    read_changes(_changes(spark, tables_dir), START_VERSION).createOrReplaceTempView(
        "product_table_changes"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY VIEW silver_table_changes AS "
        "SELECT * FROM product_table_changes WHERE _change_type != 'update_preimage'"
    )
    return spark.sql("SELECT * FROM silver_table_changes")


def cdc_upsert_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upsert_rows(read_changes(_changes(spark, tables_dir), START_VERSION))


def cdc_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return change_history(_commits(spark, tables_dir), _changes(spark, tables_dir))


def gold_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load gold from the baseline, then refresh it from the whole change feed."""
    base = _base(spark, tables_dir)
    gold = gold_table(spark, f"{work_dir(spark, 'gold_refresh')}/gold", rows=base.count())
    load_gold(gold, base)
    return refresh_gold(gold, _changes(spark, tables_dir))


def _literal_source(spark, tables_dir) -> DataFrame:
    return drop_preimages(read_changes(_changes(spark, tables_dir), START_VERSION))


def gold_merge_literal_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the gold MERGE statement once per feed version, literally, and write the result."""
    target = gold_transform(_base(spark, tables_dir))
    merged = literal_merge_history(
        target,
        _literal_source(spark, tables_dir),
        KEY,
        insert_values=lambda s: [
            F.col("country"),
            F.col("product_name"),
            F.col("price"),
            (F.col("price") * F.col("quantity")).alias("net_profit"),
        ],
        update_value=("net_profit", F.col("price") * F.col("quantity")),
    )
    gold = SnapshotTable(spark, f"{work_dir(spark, 'gold_merge')}/gold")
    return gold.write(merged, applied_version=None)


def _latest_of(spark, tables_dir, kinds: tuple[str, ...]) -> DataFrame:
    feed = read_changes(_changes(spark, tables_dir), START_VERSION)
    return latest_per_key(feed.where(F.col(CHANGE_TYPE).isin(*kinds)), KEY)


def merge_update_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    source = _latest_of(spark, tables_dir, ("update_postimage",))
    return merge_into(
        gold_transform(_base(spark, tables_dir)),
        source,
        KEY,
        matched=[WhenMatched("update", None, {"net_profit": F.col("s.price") * F.col("s.quantity")})],
    )


def merge_delete_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = read_changes(_changes(spark, tables_dir), START_VERSION)
    source = feed.where(F.col(CHANGE_TYPE) == "delete").select(*KEY).distinct()
    return merge_into(
        gold_transform(_base(spark, tables_dir)), source, KEY, matched=[WhenMatched("delete")]
    )


def merge_insert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    source = _latest_of(spark, tables_dir, ("insert",))
    return merge_into(
        gold_transform(_base(spark, tables_dir)),
        source,
        KEY,
        not_matched=WhenNotMatched(
            {
                "country": F.col("s.country"),
                "product_name": F.col("s.product_name"),
                "price": F.col("s.price"),
                "net_profit": F.col("s.price") * F.col("s.quantity"),
            }
        ),
        check_single_match=False,
    )


def keyed_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace whole gold rows with the latest upsert changes; deletes are not applied."""
    source = gold_transform(_latest_of(spark, tables_dir, ("insert", "update_postimage")))
    result = keyed_upsert(gold_transform(_base(spark, tables_dir)), source, KEY)
    gold = SnapshotTable(spark, f"{work_dir(spark, 'gold_upsert')}/gold")
    return gold.write(result, applied_version=None)


def gold_country_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver = replay(_base(spark, tables_dir), _changes(spark, tables_dir), PRODUCT_COLUMNS)
    gold = SnapshotTable(spark, f"{work_dir(spark, 'gold_country')}/gold")
    return gold.write(country_totals(silver), applied_version=None)


def table_write_modes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the baseline, then the inserted rows, under each save mode; report each table."""
    db = fresh_database(spark, "write_modes")
    root = work_dir(spark, "write_modes")
    base = _base(spark, tables_dir).select(*PRODUCT_COLUMNS)
    inserts = _changes(spark, tables_dir).where(F.col(CHANGE_TYPE) == "insert").select(*PRODUCT_COLUMNS)
    out = []
    for mode in ("overwrite", "append", "ignore", "error"):
        name = f"`{db}`.products_{mode}"
        catalog.save_table(base, name, "overwrite", path=f"{root}/{mode}")
        try:
            catalog.save_table(inserts, name, mode, path=f"{root}/{mode}")
        except catalog.TableExistsError:
            if mode != "error":
                raise
        out.append(spark.table(name).select(F.lit(mode).alias("mode"), *PRODUCT_COLUMNS))
    result = out[0]
    for df in out[1:]:
        result = result.unionByName(df)
    return result


def table_add_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the baseline without quantity, then append insert rows that carry it."""
    db = fresh_database(spark, "add_columns")
    name = f"`{db}`.products"
    catalog.save_table(_base(spark, tables_dir).drop("quantity"), name, "overwrite")
    inserts = _changes(spark, tables_dir).where(F.col(CHANGE_TYPE) == "insert").select(*PRODUCT_COLUMNS)
    catalog.append_widening(spark, name, inserts)
    return spark.table(name)


def describe_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = fresh_database(spark, "describe")
    name = f"`{db}`.products"
    catalog.save_table(_base(spark, tables_dir), name, "overwrite")
    return catalog.describe_columns(spark, name)


def employee_bronze_to_silver_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw employees into a tracked bronze table; silver keeps the rows with a phone."""
    root = work_dir(spark, "employees_layers")
    db = fresh_database(spark, "employees_layers")
    bronze = TrackedTable(spark, f"{root}/bronze")
    bronze.create(load_table(spark, tables_dir, "employees"), version=0)
    rows = register_table(spark, f"`{db}`.emp_bronze", bronze.snapshot_path(0))
    bronze.enable_change_capture(version=1)
    rows.where(F.col("phone").isNotNull()).write.mode("overwrite").parquet(f"{root}/silver")
    return register_table(spark, f"`{db}`.emp_silver", f"{root}/silver")


def gold_stream_refresh(spark: SparkSession, feed_dir: str, gold_root: str, checkpoint_path: str) -> DataFrame:
    """Keep gold current as files of the change feed land.

    Gold must already hold a snapshot (the baseline load). A version may span more files than a
    batch takes, so a batch only tells how far to go: all versions up to its last one are read from
    the feed folder. A version's files must therefore all be in place before the stream sees the
    first of them. Versions that gold has applied are skipped, so a replayed batch changes nothing.
    Files outside the versions to apply aren't read, as far as their folder's name or their own
    statistics tell.
    """
    from tributary.streaming.change_stream import folder_version, run_change_stream, with_version

    gold = gold_table(spark, gold_root)
    schema = (
        f"{VERSION} bigint, _commit_timestamp timestamp_ntz, {CHANGE_TYPE} string, "
        "country string, product_name string, price bigint, profit bigint, quantity bigint"
    )

    def apply(batch: DataFrame) -> None:
        last = batch.agg(F.max(VERSION)).first()[0]
        if last is not None:
            feed = batch.sparkSession.read.schema(schema).option("recursiveFileLookup", True).parquet(feed_dir)
            due = lambda version: (version > F.lit(gold.applied_version or 0)) & (version <= F.lit(last))
            files = F.coalesce(due(folder_version()), F.lit(True))
            rows = F.col(VERSION).isNull() | due(F.col(VERSION))
            refresh_gold(gold, with_version(feed.where(files & rows)).where(F.col(VERSION) <= last))

    run_change_stream(spark, feed_dir, schema, checkpoint_path, apply)
    return gold.current()


# ---------------------------------------------------------------------------------------------
# DuckDB SQL stating each job's result over the raw tables (registered as views); tests compare.

_CHANGE_COLUMNS = "_commit_version, _commit_timestamp, _change_type, country, product_name, price, profit, quantity"


def _state_sql(version_bound: str = "TRUE") -> str:
    """Bag arithmetic: baseline plus additions minus removals, one output row per copy."""
    return f"""
SELECT country, product_name, price, profit, quantity FROM (
  SELECT country, product_name, price, profit, quantity, sum(d) AS n FROM (
    SELECT country, product_name, price, profit, quantity, 1 AS d FROM product_base
    UNION ALL
    SELECT country, product_name, price, profit, quantity,
           CASE WHEN _change_type IN ('insert', 'update_postimage') THEN 1 ELSE -1 END
    FROM product_changes WHERE {version_bound})
  GROUP BY ALL) t, range(t.n::BIGINT)
"""


CURRENT_STATE_SQL = _state_sql()
AS_OF_MEDIAN_VERSION_SQL = _state_sql(
    "_commit_version <= (SELECT percentile_disc(0.5) WITHIN GROUP (ORDER BY commit_version) "
    "FROM product_commits)"
)
GOLD_LOAD_SQL = "SELECT country, product_name, price, profit * quantity FROM product_base"
GOLD_REFRESH_SQL = f"SELECT country, product_name, price, profit * quantity FROM ({CURRENT_STATE_SQL})"
GOLD_COUNTRY_TOTALS_SQL = f"""
SELECT country, count(*), count(*) FILTER (WHERE profit IS NULL), CAST(sum(profit * quantity) AS BIGINT),
       avg(price)
FROM ({CURRENT_STATE_SQL}) GROUP BY country
"""
READ_CHANGES_SQL = f"SELECT {_CHANGE_COLUMNS} FROM product_changes WHERE _commit_version >= 7"
DROP_PREIMAGES_SQL = READ_CHANGES_SQL + " AND _change_type != 'update_preimage'"
UPSERT_ROWS_SQL = READ_CHANGES_SQL + " AND _change_type IN ('update_postimage', 'insert')"
HISTORY_SQL = """
WITH c AS (SELECT _commit_version AS v, count(*) FILTER (WHERE _change_type = 'insert') AS i,
                  count(*) FILTER (WHERE _change_type = 'update_postimage') AS u,
                  count(*) FILTER (WHERE _change_type = 'delete') AS d
           FROM product_changes GROUP BY 1)
SELECT COALESCE(m.commit_version, c.v), m.commit_ts, m.operation, m.user_name,
       COALESCE(c.i, 0), COALESCE(c.u, 0), COALESCE(c.d, 0)
FROM product_commits m FULL OUTER JOIN c ON m.commit_version = c.v
"""
CAPTURE_CHANGES_SQL = f"""
WITH s AS ({CURRENT_STATE_SQL}),
m AS (SELECT greatest((SELECT max(commit_version) FROM product_commits),
                      (SELECT max(_commit_version) FROM product_changes)) AS v)
SELECT (SELECT v FROM m) + 1, 'insert', 'France', 'product4', 34, 56, 7653
UNION ALL SELECT (SELECT v FROM m) + 2, 'update_preimage', * FROM s WHERE country = 'USA'
UNION ALL SELECT (SELECT v FROM m) + 2, 'update_postimage', country, product_name, price, 200, quantity
          FROM s WHERE country = 'USA'
UNION ALL SELECT (SELECT v FROM m) + 3, 'delete', * FROM s WHERE country = 'Mexico'
"""
_LATEST_SQL = """
SELECT country, product_name, price, profit, quantity
FROM product_changes WHERE _commit_version >= 7 AND _change_type IN ({kinds})
QUALIFY row_number() OVER (PARTITION BY country, product_name ORDER BY _commit_version DESC) = 1
"""
MERGE_UPDATE_SQL = f"""
WITH s AS ({_LATEST_SQL.format(kinds="'update_postimage'")})
SELECT g.country, g.product_name, g.price,
       CASE WHEN s.country IS NOT NULL THEN s.price * s.quantity ELSE g.profit * g.quantity END
FROM product_base g LEFT JOIN s ON g.country = s.country AND g.product_name = s.product_name
"""
MERGE_DELETE_SQL = """
SELECT country, product_name, price, profit * quantity FROM product_base g
WHERE NOT EXISTS (SELECT 1 FROM product_changes s WHERE s._commit_version >= 7 AND s._change_type = 'delete'
                  AND s.country = g.country AND s.product_name = g.product_name)
"""
MERGE_INSERT_SQL = f"""
WITH s AS ({_LATEST_SQL.format(kinds="'insert'")})
SELECT country, product_name, price, profit * quantity FROM product_base
UNION ALL
SELECT country, product_name, price, price * quantity FROM s
WHERE NOT EXISTS (SELECT 1 FROM product_base g WHERE g.country = s.country AND g.product_name = s.product_name)
"""
KEYED_UPSERT_SQL = f"""
WITH s AS ({_LATEST_SQL.format(kinds="'insert', 'update_postimage'")})
SELECT country, product_name, price, profit * quantity FROM product_base g
WHERE NOT EXISTS (SELECT 1 FROM s WHERE g.country = s.country AND g.product_name = s.product_name)
UNION ALL SELECT country, product_name, price, profit * quantity FROM s
"""
_INSERTED_SQL = (
    "SELECT country, product_name, price, profit, quantity FROM product_changes "
    "WHERE _change_type = 'insert'"
)
_BASE_SQL = "SELECT country, product_name, price, profit, quantity FROM product_base"
WRITE_MODES_SQL = f"""
SELECT 'overwrite', * FROM ({_INSERTED_SQL})
UNION ALL SELECT 'append', * FROM ({_BASE_SQL}) UNION ALL SELECT 'append', * FROM ({_INSERTED_SQL})
UNION ALL SELECT 'ignore', * FROM ({_BASE_SQL})
UNION ALL SELECT 'error', * FROM ({_BASE_SQL})
"""
ADD_COLUMNS_SQL = f"""
SELECT country, product_name, price, profit, NULL::BIGINT FROM product_base
UNION ALL {_INSERTED_SQL}
"""
DESCRIBE_SQL = """
SELECT * FROM (VALUES (1, 'country', 'string'), (2, 'product_name', 'string'), (3, 'price', 'bigint'),
                      (4, 'profit', 'bigint'), (5, 'quantity', 'bigint'))
"""
BRONZE_TO_SILVER_SQL = "SELECT * FROM employees WHERE phone IS NOT NULL"
VERSION_DIFF_SQL = """
WITH n AS (
  SELECT country, product_name, price, profit, quantity,
         sum(CASE WHEN _change_type IN ('insert', 'update_postimage') THEN 1 ELSE -1 END) AS net
  FROM product_changes
  WHERE _commit_version > (SELECT percentile_disc(0.5) WITHIN GROUP (ORDER BY commit_version)
                           FROM product_commits)
  GROUP BY ALL)
SELECT CASE WHEN net > 0 THEN 'added' ELSE 'removed' END, country, product_name, price, profit, quantity,
       abs(net)
FROM n WHERE net <> 0
"""
