"""One clean ledger over all card statements, and what can be read from it.

Statements repeat lines: some are exported twice, and late ones appear again in the next
statement under line numbers above ``LAST_OWN_LINE``. The ledger holds each transaction once, with
its date recovered from the layouts in use. Refunds are traced to purchases and recurring charges
are found on the same rows.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions.parsing import parse_amount
from tributary.operators.dedup import with_copies_together
from tributary.operators.ordering import with_running_total
from tributary.tables import load_table, stored

LAST_OWN_LINE = 10_000
REFUND_PREFIX = "REFUND "


def recovered_day(text: str) -> Column:
    """A date from yyyy-MM-dd (zeros may be missing) or dd/MM/yyyy; NULL for other text or no real day."""
    t = F.trim(text)
    turned = F.concat_ws("-", F.substring(t, 7, 4), F.substring(t, 4, 2), F.substring(t, 1, 2))
    return (
        F.when(t.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"), t.try_cast("date"))
        .when(t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), turned.try_cast("date"))
    )


def merchant_of(description: str) -> Column:
    return F.upper(F.trim(description))


def transactions(lines: DataFrame, order: list[str | Column] | None = None) -> DataFrame:
    """Each transaction once: statement_id, line_no, account_id, day, merchant, amount.

    ``merchant`` is the upper-cased description without outer spaces. Unreadable dates and
    amounts are NULL and the row stays. If an ``order`` is given, which must end in statement and
    line, the rows come cut into ranges of it, numbered in a further column ``range``.
    """
    rows = lines.where(F.col("line_no") <= LAST_OWN_LINE).select(
        "statement_id", "line_no", "account_id",
        recovered_day("txn_date").alias("day"),
        merchant_of("description").alias("merchant"),
        parse_amount("amount").alias("amount"),
    )
    keys = order or ["statement_id", "line_no"]
    return with_copies_together(rows, keys, lines.count(), "range" if order else None).distinct()


def card_ledger(lines: DataFrame) -> DataFrame:
    """Every transaction with the account's balance after it, in order of date (unknown ones last),
    statement and line.

    Copies of a line are equal in all that the order looks at, so they fall into one range. One cut
    into ranges thus serves both to drop them and to add up the balance.
    """
    order = [F.col("day").asc_nulls_last(), "statement_id", "line_no"]
    ranged = transactions(lines, ["account_id", *order])
    rows = with_running_total(ranged, "account_id", order, "amount", "balance", "range")
    return rows.select(
        "statement_id", "line_no", "account_id", F.col("day").cast("string").alias("txn_date"), "merchant", "amount",
        F.col("balance").cast("decimal(28,2)").alias("balance"),
    )


_MATCHED = (
    "statement_id bigint, line_no int, account_id bigint, shop string, day int, cents bigint, block int, "
    "purchase_statement_id bigint, purchase_line_no int, purchase_cents bigint, purchase_day int"
)


def _latest_sufficient(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match each refund to the last purchase before it, in its block, that is large enough.

    Rows come sorted by account, shop, block and time. Only purchases larger than all later ones
    can still be an answer, so those are kept, largest first, and searched by size.
    """
    names = [field.split()[0] for field in _MATCHED.split(", ")]
    group, sizes, purchases = None, [], []
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            own = row["account_id"], row["shop"], row["block"]
            if own != group:
                group, sizes, purchases = own, [], []
            if row["is_refund"]:
                i = bisect_right(sizes, -row["cents"])
                found.append([*(row[n] for n in names[:7]), *(purchases[i - 1] if i else (None,) * 4)])
            else:
                while sizes and sizes[-1] >= -row["cents"]:
                    sizes.pop(), purchases.pop()
                sizes.append(-row["cents"])
                purchases.append((row["statement_id"], row["line_no"], row["cents"], row["day"]))
        types = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64()}
        kinds = [types[field.split()[1]] for field in _MATCHED.split(", ")]
        columns = list(zip(*found)) or [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def _match(events: DataFrame) -> DataFrame:
    rows = events.repartition("account_id", "shop", "block").sortWithinPartitions(
        "account_id", "shop", "block", "late", "day", "is_refund", "statement_id", "line_no"
    )
    return rows.mapInArrow(_latest_sufficient, _MATCHED)


def lines_around_refunds(lines: DataFrame) -> DataFrame:
    """The lines of refunds, and all lines of an account at a shop that refunded it something.

    Their descriptions are replaced by the merchant, so that no second text is moved.
    """
    is_refund = F.col("description").startswith(REFUND_PREFIX)
    named = lines.withColumn("description", merchant_of("description")).where(F.col("description").isNotNull())
    shop = F.substr("description", F.lit(len(REFUND_PREFIX) + 1)).alias("description")
    refunded = named.where(is_refund).select("account_id", shop).distinct().withColumn("_refunded", F.lit(True))
    # Hashing the few shops with refunds spares each task from sorting all its lines.
    marked = named.join(refunded.hint("shuffle_hash"), ["account_id", "description"], "left")
    return marked.where(is_refund | F.col("_refunded")).select(lines.columns)


def refund_purchases(lines: DataFrame) -> DataFrame:
    """Each refund with the latest purchase it can pay back: same account and shop, not after it,
    and at least its size. Of one day, the highest statement and line count as latest.

    Purchases and refunds are cut into blocks by account, shop and time, so a busy shop isn't one
    task. A refund without a match in its own block moves to the latest earlier block that holds
    a purchase of sufficient size, and is matched there. Refunds without a match, a date or an
    account keep NULLs.

    Few lines have to do with a refund, so the others are left out before anything is moved or stored.
    """
    rows = stored(transactions(stored(lines_around_refunds(lines), "lines_around_refunds")), "transactions")
    is_refund = (F.col("amount") < 0) & F.col("merchant").startswith(REFUND_PREFIX)
    keys = ["statement_id", "line_no", "account_id"]
    entries = rows.where(is_refund | (F.col("amount") > 0)).select(
        *keys, F.when(is_refund, F.substr("merchant", F.lit(len(REFUND_PREFIX) + 1))).otherwise(F.col("merchant")).alias("shop"),
        F.unix_date("day").alias("day"), (F.abs("amount") * 100).cast("bigint").alias("cents"), is_refund.alias("is_refund"),
    )
    placed = F.col("day").isNotNull() & F.col("account_id").isNotNull()
    events = entries.where(placed)
    ranges = events.repartitionByRange("account_id", "shop", "day", "is_refund", "statement_id", "line_no")
    events = stored(ranges.withColumns({"block": F.spark_partition_id(), "late": F.lit(False)}), "refund_blocks")
    matched = stored(_match(events), "refunds_in_block")

    # Groups that reach over several blocks: at most two entries for each block.
    largest = events.where(~F.col("is_refund")).groupBy("account_id", "shop", "block").agg(F.max("cents").alias("most"))
    spans = largest.groupBy("account_id", "shop").agg(F.collect_list(F.struct("block", "most")).alias("blocks"))
    whole = events.groupBy("account_id", "shop").agg(F.min("block").alias("low"), F.max("block").alias("high"))
    spans = spans.join(whole.where("low < high"), ["account_id", "shop"]).select("account_id", "shop", "blocks")
    able = F.filter("blocks", lambda b: (b.block < F.col("block")) & (b.most >= F.col("cents")))
    tried = matched.join(F.broadcast(spans), ["account_id", "shop"], "left").withColumn("earlier", F.array_max(able).block)
    moves = F.col("purchase_day").isNull() & F.col("earlier").isNotNull()
    moved = tried.where(moves).select(
        *keys, "shop", "day", "cents", F.lit(True).alias("is_refund"), F.col("earlier").alias("block"), F.lit(True).alias("late")
    )
    needed = moved.select("account_id", "shop", "block").distinct()
    earlier = events.where(~F.col("is_refund")).join(needed, ["account_id", "shop", "block"], "left_semi")
    found = tried.where(~moves).select(*matched.columns).unionByName(_match(earlier.unionByName(moved)))

    amount = lambda c: (F.col(c).cast("decimal(20,0)") / 100).cast("decimal(18,2)")
    unplaced = entries.where(F.col("is_refund") & ~placed).select(*keys, "shop", "day", "cents")
    return found.unionByName(unplaced, allowMissingColumns=True).select(
        *keys, "shop", amount("cents").alias("refunded"), "purchase_statement_id", "purchase_line_no",
        amount("purchase_cents").alias("purchase_amount"), (F.col("day") - F.col("purchase_day")).alias("days_between"),
    )


def recurring_charges(lines: DataFrame, min_months: int = 3) -> DataFrame:
    """Merchants that charged an account in ``min_months`` or more calendar months in a row.

    Charges are summed up per month before they are put in order, so the rows to order for one
    account and merchant are at most its months.
    """
    charges = transactions(lines).where((F.col("amount") > 0) & F.col("merchant").isNotNull() & F.col("day").isNotNull())
    month = (F.year("day") * 12 + F.month("day") - 1).alias("month")
    monthly = charges.groupBy("account_id", "merchant", month).agg(F.count("*").alias("n"), F.sum("amount").alias("spent"))
    place = F.row_number().over(Window.partitionBy("account_id", "merchant").orderBy("month"))
    runs = monthly.withColumn("run", F.col("month") - place).groupBy("account_id", "merchant", "run").agg(
        F.min("month").alias("first"), F.max("month").alias("last"),
        F.count("*").cast("int").alias("n_months"), F.sum("n").alias("n_charges"), F.sum("spent").alias("total_spent"),
    )
    text = lambda m: F.format_string("%04d-%02d", F.floor(F.col(m) / 12), F.col(m) % 12 + 1)
    return runs.where(F.col("n_months") >= min_months).select(
        "account_id", "merchant", text("first").alias("first_month"), text("last").alias("last_month"),
        "n_months", "n_charges", F.col("total_spent").cast("decimal(28,2)").alias("total_spent"),
    )


def card_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return card_ledger(load_table(spark, tables_dir, "card_activity"))


def refund_purchases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refund_purchases(load_table(spark, tables_dir, "card_activity"))


def recurring_charges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recurring_charges(load_table(spark, tables_dir, "card_activity"))


# DuckDB SQL stating each job's result over the raw table (registered as a view); tests compare.

_TRANSACTIONS_SQL = r"""
SELECT DISTINCT statement_id, line_no, account_id,
       CAST(CASE WHEN regexp_full_match(trim(txn_date, ' '), '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(trim(txn_date, ' '), '%Y-%m-%d')
                 WHEN regexp_full_match(trim(txn_date, ' '), '\d\d/\d\d/\d{4}') THEN try_strptime(trim(txn_date, ' '), '%d/%m/%Y') END AS DATE) AS d,
       upper(trim(description, ' ')) AS merchant,
       CASE WHEN regexp_full_match(replace(trim(amount, ' '), ',', ''), '-?\d+(\.\d{1,2})?')
            THEN TRY_CAST(replace(trim(amount, ' '), ',', '') AS DECIMAL(18, 2)) END AS a
FROM card_activity WHERE line_no <= 10000
"""

CARD_LEDGER_SQL = f"""
SELECT statement_id, line_no, account_id, CAST(d AS VARCHAR), merchant, a,
       COALESCE(sum(a) OVER (PARTITION BY account_id ORDER BY d NULLS LAST, statement_id, line_no ROWS UNBOUNDED PRECEDING), 0)
FROM ({_TRANSACTIONS_SQL})
"""

REFUND_PURCHASES_SQL = f"""
WITH t AS ({_TRANSACTIONS_SQL}),
r AS (SELECT *, substr(merchant, 8) AS shop FROM t WHERE a < 0 AND starts_with(merchant, 'REFUND '))
SELECT r.statement_id, r.line_no, r.account_id, r.shop, -r.a, p.statement_id, p.line_no, p.a, r.d - p.d
FROM r LEFT JOIN t p ON p.account_id = r.account_id AND p.merchant = r.shop AND p.a >= -r.a AND p.d <= r.d
QUALIFY row_number() OVER (PARTITION BY r.statement_id, r.line_no ORDER BY p.d DESC, p.statement_id DESC, p.line_no DESC) = 1
"""

RECURRING_CHARGES_SQL = f"""
WITH m AS (SELECT account_id, merchant, date_trunc('month', d) AS m, count(*) AS n, sum(a) AS s
           FROM ({_TRANSACTIONS_SQL}) WHERE a > 0 AND merchant IS NOT NULL AND d IS NOT NULL GROUP BY ALL),
g AS (SELECT *, year(m) * 12 + month(m) - row_number() OVER (PARTITION BY account_id, merchant ORDER BY m) AS run FROM m)
SELECT account_id, merchant, strftime(min(m), '%Y-%m'), strftime(max(m), '%Y-%m'), count(*), sum(n), sum(s)
FROM g GROUP BY account_id, merchant, run HAVING count(*) >= 3
"""
