"""Card statement jobs: spend, credits and balance from exported statement lines.

Statement lines arrive as text. Amounts are parsed to ``decimal(18,2)`` before any comparison
with zero (comparing the text would drop amounts under one and raise under ANSI mode), and
dates must be exact ISO days. Every figure is one lazy aggregate over a single scan; nothing is
collected to the driver and combined in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions.parsing import parse_amount, parse_date, parse_iso_date
from tributary.operators.dedup import count_copies, duplicate_summary
from tributary.tables import load_table, work_dir



def _zero() -> Column:
    return F.lit(0).cast("decimal(28,2)")


def ledger(lines: DataFrame) -> DataFrame:
    """Add typed ``txn_day`` (date or NULL) and ``amount_value`` (decimal or NULL) columns."""
    return lines.withColumns(
        {"txn_day": parse_iso_date("txn_date"), "amount_value": parse_amount("amount")}
    )


def _spent(amount: Column) -> Column:
    return F.coalesce(F.sum(F.when(amount > 0, amount)), _zero())


def _credit(amount: Column) -> Column:
    return F.coalesce(F.sum(F.when(amount < 0, amount)), _zero())


def money_aggregates(amount: str = "amount_value", prefix: str = "") -> list[Column]:
    """``spent``, ``credit`` (<= 0) and ``balance``; empty sums are 0, never NULL."""
    a = F.col(amount)
    return [
        _spent(a).alias(f"{prefix}spent"),
        _credit(a).alias(f"{prefix}credit"),
        (_spent(a) + _credit(a)).cast("decimal(28,2)").alias("balance"),
    ]


def statement_totals(lines: DataFrame) -> DataFrame:
    """One row per (statement_id, account_id): line count, unparsed count, spend, credit, balance."""
    led = lines.withColumn("amount_value", parse_amount("amount"))
    return led.groupBy(
        F.col("statement_id").cast("bigint").alias("statement_id"),
        F.col("account_id").cast("bigint").alias("account_id"),
    ).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("amount_value").isNull()).cast("bigint").alias("n_unparsed"),
        *money_aggregates(),
    )


def statement_balance(lines: DataFrame) -> DataFrame:
    """The account summary figure over every statement: one row."""
    led = lines.withColumn("amount_value", parse_amount("amount"))
    a = F.col("amount_value")
    return led.agg(
        F.count_distinct("statement_id").alias("n_statements"),
        F.count(F.lit(1)).alias("n_lines"),
        _spent(a).alias("total_spent"),
        _credit(a).alias("total_credit"),
        (_spent(a) + _credit(a)).cast("decimal(28,2)").alias("balance"),
    )


def monthly_summary(lines: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Spend, credit and balance per calendar month of the transaction date (plus ``by`` keys).

    Lines with no valid date form one group with NULL year and month.
    """
    led = ledger(lines)
    return led.groupBy(
        *[F.col(k) for k in by],
        F.year("txn_day").alias("year"),
        F.month("txn_day").alias("month"),
    ).agg(F.count(F.lit(1)).alias("n_lines"), *money_aggregates())


def active_months(lines: DataFrame) -> DataFrame:
    """Distinct (year, month) pairs of valid transaction dates."""
    day = parse_iso_date("txn_date")
    return (
        lines.select(F.year(day).alias("year"), F.month(day).alias("month"))
        .where(F.col("year").isNotNull())
        .distinct()
    )


def credit_lines(lines: DataFrame) -> DataFrame:
    """Every line whose parsed amount is below zero (refunds, payments)."""
    return (
        lines.select(
            "statement_id",
            "line_no",
            parse_iso_date("txn_date").alias("txn_date"),
            "description",
            parse_amount("amount").alias("amount"),
        )
        .where(F.col("amount") < 0)
    )


def month_close(lines: DataFrame) -> DataFrame:
    """Per card account and month: opening balance, spend, credits and closing balance.

    The opening balance is the running balance of the account's earlier months; lines without
    a valid date cannot be placed in a month and are left out. The running window is per
    account, so its length is the number of months the account is active.
    """
    monthly = (
        ledger(lines)
        .where(F.col("txn_day").isNotNull())
        .groupBy("account_id", F.year("txn_day").alias("year"), F.month("txn_day").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_lines"), *money_aggregates())
    )
    earlier = (
        Window.partitionBy("account_id")
        .orderBy("year", "month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening = F.coalesce(F.sum("balance").over(earlier), _zero()).cast("decimal(28,2)")
    return monthly.select(
        "account_id",
        "year",
        "month",
        "n_lines",
        opening.alias("opening_balance"),
        "spent",
        "credit",
        (opening + F.col("balance")).cast("decimal(28,2)").alias("closing_balance"),
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Typed values plus a status: ``ok`` or ``quarantine`` with the reason."""
    d = parse_iso_date("txn_date")
    a = parse_amount("amount")
    typed = lines.select(
        "statement_id",
        "line_no",
        d.alias("txn_date"),
        a.alias("amount"),
        F.col("txn_date").alias("raw_date"),
        F.col("amount").alias("raw_amount"),
    )
    bad_d = F.col("txn_date").isNull()
    bad_a = F.col("amount").isNull()
    return typed.withColumns(
        {
            "status": F.when(bad_d | bad_a, "quarantine").otherwise("ok"),
            "reason": F.when(bad_d & bad_a, "bad_both")
            .when(bad_d, "bad_date")
            .when(bad_a, "bad_amount"),
        }
    )


def recover_dates(lines: DataFrame) -> DataFrame:
    """Lines whose date is no valid ISO date, with the ISO text of the day that another layout
    gives: day/month/year, or ISO order without leading zeros. ``iso_date`` is NULL for an
    impossible day or an unknown layout; lines without any date text are left out."""
    day = F.coalesce(parse_date("txn_date", "dd/MM/yyyy"), parse_date("txn_date", "yyyy-M-d"))
    return lines.where((F.trim("txn_date") != "") & parse_iso_date("txn_date").isNull()).select(
        "statement_id", "account_id", "line_no", "txn_date", day.cast("string").alias("iso_date")
    )


def merchant_spend_top(lines: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` merchants with the highest spend; ties broken by merchant, byte order.

    The hot merchant (a large share of all lines) is handled by the partial aggregate
    before the shuffle; the final top-n is a ``TakeOrderedAndProject``.
    """
    amt = parse_amount("amount")
    spend = (
        lines.where(F.col("description").isNotNull())
        .select(F.upper(F.trim("description")).alias("merchant"), amt.alias("amount_value"))
        .where(F.col("amount_value") > 0)
        .groupBy("merchant")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("amount_value").alias("total_spent"))
    )
    top = spend.orderBy(F.col("total_spent").desc(), F.col("merchant").asc()).limit(n)
    w = Window.orderBy(F.col("total_spent").desc(), F.col("merchant").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "merchant", "n_lines", "total_spent"
    )


def description_text_profile(lines: DataFrame) -> DataFrame:
    return lines.select(
        "statement_id",
        "line_no",
        F.upper("description").alias("description_upper"),
        F.length("description").alias("description_length"),
    )


def description_string_functions(lines: DataFrame) -> DataFrame:
    """Prefix, lower case, trim, a date-description key and the words of each description."""
    trimmed = F.trim("description")
    return lines.select(
        "statement_id",
        "line_no",
        F.substring("description", 1, 8).alias("short_desc"),
        F.lower("description").alias("desc_lower"),
        trimmed.alias("desc_trim"),
        F.concat(F.col("txn_date"), F.lit("-"), trimmed).alias("desc_key"),
        F.split(trimmed, " ", -1).alias("words"),
    )


def filter_like(lines: DataFrame, pattern: str) -> DataFrame:
    return lines.where(F.col("description").like(pattern))


def filter_prefix(lines: DataFrame, prefix: str) -> DataFrame:
    return lines.where(F.col("description").startswith(prefix))


def filter_suffix(lines: DataFrame, suffix: str) -> DataFrame:
    return lines.where(F.col("description").endswith(suffix))


def reconcile(lines: DataFrame, printed: DataFrame | None = None) -> DataFrame:
    """Explain, per statement, the gap between the naive balance of its exported lines and the
    figure the issuer prints.

    The issuer bills each purchase once: a line exported twice inside one statement is a
    copy, and a line carried into the next statement (line number over 10000) was already
    billed before. Pending lines have no amount yet, and late postings (dated before the
    statement's month) still belong to the statement. So

        expected_balance = exported_balance - duplicate_amount - carried_amount

    and ``explanation`` lists each non-zero component. All copies of a carried line count as
    carried, never as duplicates.

    ``printed`` (statement_id, printed_balance), one row per statement, holds the issuer's own
    figures. With it, ``unexplained`` is what the printed figure differs by from the expected one.
    """
    # Stage 1: one row per distinct exported line with its number of copies.
    copies = ledger(count_copies(lines))
    a = F.col("amount_value")
    carried = F.col("line_no") > 10000
    # Stage 2: per statement and month of the line; a statement spans only a few months,
    # so the month list gathered in stage 3 stays small however large the statement is.
    per_month = copies.groupBy(
        "statement_id", "account_id", F.trunc("txn_day", "month").alias("txn_month"),
        carried.alias("carried"),
    ).agg(
        F.sum("copies").alias("n_lines"),
        F.coalesce(F.sum(a * F.col("copies")), _zero()).alias("exported_balance"),
        F.sum(F.col("copies") - 1).alias("n_duplicate_lines"),
        F.coalesce(F.sum(a * (F.col("copies") - 1)), _zero()).alias("duplicate_amount"),
        F.sum(F.when(a.isNull(), F.col("copies")).otherwise(0)).alias("n_pending_lines"),
    )
    c = F.col("carried")
    per_statement = per_month.groupBy("statement_id", "account_id").agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("exported_balance").alias("exported_balance"),
        F.sum(F.when(c, 0).otherwise(F.col("n_duplicate_lines"))).alias("n_duplicate_lines"),
        F.coalesce(F.sum(F.when(~c, F.col("duplicate_amount"))), _zero()).alias("duplicate_amount"),
        F.sum(F.when(c, F.col("n_lines")).otherwise(0)).alias("n_carried_lines"),
        F.coalesce(F.sum(F.when(c, F.col("exported_balance"))), _zero()).alias("carried_amount"),
        F.sum("n_pending_lines").alias("n_pending_lines"),
        F.max(F.when(~c, F.col("txn_month"))).alias("last_day"),
        F.collect_list(
            F.when(~c & F.col("txn_month").isNotNull(), F.struct(
                F.col("txn_month").alias("txn_day"), F.col("n_lines").alias("copies")))
        ).alias("days"),
    )
    month_start = F.trunc("last_day", "month")
    late = F.aggregate(
        F.col("days"),
        F.lit(0).cast("bigint"),
        lambda acc, d: acc + F.when(d["txn_day"] < month_start, d["copies"]).otherwise(0),
    )
    out = per_statement.select(
        F.col("statement_id").cast("bigint").alias("statement_id"),
        F.col("account_id").cast("bigint").alias("account_id"),
        F.year("last_day").alias("statement_year"),
        F.month("last_day").alias("statement_month"),
        F.col("n_lines").cast("bigint").alias("n_lines"),
        "exported_balance",
        F.col("n_duplicate_lines").cast("bigint").alias("n_duplicate_lines"),
        "duplicate_amount",
        F.col("n_carried_lines").cast("bigint").alias("n_carried_lines"),
        "carried_amount",
        F.col("n_pending_lines").cast("bigint").alias("n_pending_lines"),
        late.alias("n_late_postings"),
    ).withColumn(
        "expected_balance",
        F.col("exported_balance") - F.col("duplicate_amount") - F.col("carried_amount"),
    )
    rest = F.lit(None)
    if printed is not None:
        out = out.join(printed.select("statement_id", "printed_balance"), "statement_id", "left")
        out = out.withColumn("unexplained", F.col("printed_balance") - F.col("expected_balance"))
        rest = F.when(F.col("unexplained") != 0, F.format_string("no line explains %s", "unexplained"))
    parts = F.array_compact(
        F.array(
            F.when(
                F.col("n_duplicate_lines") > 0,
                F.format_string(
                    "%d line(s) exported twice: %s", "n_duplicate_lines", "duplicate_amount"
                ),
            ),
            F.when(
                F.col("n_carried_lines") > 0,
                F.format_string(
                    "%d line(s) carried from the previous statement: %s",
                    "n_carried_lines",
                    "carried_amount",
                ),
            ),
            F.when(
                F.col("n_pending_lines") > 0,
                F.format_string("%d pending line(s) without an amount", "n_pending_lines"),
            ),
            F.when(
                F.col("n_late_postings") > 0,
                F.format_string("%d late posting(s) from the month before", "n_late_postings"),
            ),
            rest,
        )
    )
    return out.withColumns(
        {
            "difference": F.col("exported_balance") - F.col("expected_balance"),
            "explanation": F.when(F.size(parts) > 0, F.array_join(parts, "; ")).otherwise(
                "matches"
            ),
        }
    )


# ---------------------------------------------------------------------------------------------
# Jobs over the raw ``card_activity`` table.


def _activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "card_activity")


def statement_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statement_balance(_activity(spark, tables_dir))


def statement_monthly_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_summary(_activity(spark, tables_dir))


def statement_active_months_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return active_months(_activity(spark, tables_dir))


def statement_credit_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return credit_lines(_activity(spark, tables_dir))


def statement_duplicate_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_summary(_activity(spark, tables_dir))


def statement_line_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write ok lines to a clean table and the rest, raw text kept, to a quarantine table.

    Each table is written straight from the scan (parsing is cheap next to writing), and the
    result is read back from the two tables. The clean table is partitioned by transaction
    year and month, so month-bounded reads of it touch only their folders.
    """
    checked = validate_lines(_activity(spark, tables_dir))
    root = work_dir(spark, "statement_lines")
    ok = F.col("status") == "ok"
    (
        checked.where(ok)
        .withColumns({"txn_year": F.year("txn_date"), "txn_month": F.month("txn_date")})
        # Rebalance, not repartition: adaptive execution splits a month that holds a large
        # share of the lines over several writers.
        .hint("rebalance", "txn_year", "txn_month")
        .write.mode("overwrite")
        .partitionBy("txn_year", "txn_month")
        .parquet(f"{root}/clean")
    )
    checked.where(~ok).write.mode("overwrite").parquet(f"{root}/quarantine")
    clean = spark.read.parquet(f"{root}/clean").drop("txn_year", "txn_month")
    quarantine = spark.read.parquet(f"{root}/quarantine")
    return clean.unionByName(quarantine)


def merchant_spend_top_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merchant_spend_top(_activity(spark, tables_dir))


def account_monthly_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_summary(_activity(spark, tables_dir), by=("account_id",))


def description_text_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return description_text_profile(_activity(spark, tables_dir))


def description_string_functions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return description_string_functions(_activity(spark, tables_dir))


def description_like_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_like(_activity(spark, tables_dir), "%REFUND%")


def description_prefix_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_prefix(_activity(spark, tables_dir), "AUTOPAY")


def description_suffix_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_suffix(_activity(spark, tables_dir), "FARE")


def statement_month_close_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return month_close(_activity(spark, tables_dir))


def statement_date_recovery_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recover_dates(_activity(spark, tables_dir))


def statement_reconcile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile(_activity(spark, tables_dir))


# ---------------------------------------------------------------------------------------------
# DuckDB SQL stating each job's result over the raw tables (registered as views); tests compare.

_AMOUNT_SQL = (
    "CASE WHEN regexp_full_match(replace(trim(amount, ' '), ',', ''), '-?[0-9]+(\\.[0-9]{1,2})?') "
    "THEN TRY_CAST(replace(trim(amount, ' '), ',', '') AS DECIMAL(18,2)) END"
)
_DATE_SQL = (
    "CASE WHEN regexp_full_match(trim(txn_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN TRY_CAST(trim(txn_date, ' ') AS DATE) END"
)
_LEDGER_SQL = f"SELECT *, {_DATE_SQL} AS d, {_AMOUNT_SQL} AS a FROM card_activity"
_MONEY_SQL = (
    "COALESCE(SUM(a) FILTER (WHERE a > 0), 0) AS spent, "
    "COALESCE(SUM(a) FILTER (WHERE a < 0), 0) AS credit, COALESCE(SUM(a), 0) AS balance"
)

DATE_RECOVERY_SQL = f"""
WITH l AS (SELECT *, trim(txn_date, ' ') AS t, {_DATE_SQL} AS d FROM card_activity)
SELECT statement_id, account_id, line_no, txn_date,
       CAST(CAST(coalesce(try_strptime(t, '%d/%m/%Y'), try_strptime(t, '%Y-%m-%d')) AS DATE) AS VARCHAR) AS iso_date
FROM l WHERE t != '' AND d IS NULL
"""

STATEMENT_TOTALS_SQL = f"""
WITH l AS ({_LEDGER_SQL})
SELECT statement_id, account_id, count(*) AS n_lines, count(*) FILTER (WHERE a IS NULL) AS n_unparsed,
       {_MONEY_SQL}
FROM l GROUP BY statement_id, account_id
"""

STATEMENT_BALANCE_SQL = f"""
WITH l AS ({_LEDGER_SQL})
SELECT count(DISTINCT statement_id) AS n_statements, count(*) AS n_lines,
       COALESCE(SUM(a) FILTER (WHERE a > 0), 0), COALESCE(SUM(a) FILTER (WHERE a < 0), 0),
       COALESCE(SUM(a), 0)
FROM l
"""

MONTHLY_SUMMARY_SQL = f"""
WITH l AS ({_LEDGER_SQL})
SELECT CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month, count(*) AS n_lines, {_MONEY_SQL}
FROM l GROUP BY 1, 2
"""

ACCOUNT_MONTHLY_BALANCE_SQL = f"""
WITH l AS ({_LEDGER_SQL})
SELECT account_id, CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month, count(*) AS n_lines,
       {_MONEY_SQL}
FROM l GROUP BY 1, 2, 3
"""

ACTIVE_MONTHS_SQL = f"""
WITH l AS ({_LEDGER_SQL})
SELECT DISTINCT CAST(year(d) AS INT), CAST(month(d) AS INT) FROM l WHERE d IS NOT NULL
"""

CREDIT_LINES_SQL = f"""
WITH l AS ({_LEDGER_SQL})
SELECT statement_id, line_no, d, description, a FROM l WHERE a < 0
"""

DUPLICATE_LINES_SQL = """
SELECT count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM card_activity)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM card_activity))
FROM card_activity
"""

LINE_VALIDATION_SQL = f"""
WITH l AS ({_LEDGER_SQL})
SELECT statement_id, line_no, d, a, txn_date, amount,
       CASE WHEN d IS NULL OR a IS NULL THEN 'quarantine' ELSE 'ok' END,
       CASE WHEN d IS NULL AND a IS NULL THEN 'bad_both' WHEN d IS NULL THEN 'bad_date'
            WHEN a IS NULL THEN 'bad_amount' END
FROM l
"""

MERCHANT_SPEND_TOP_SQL = f"""
WITH m AS (SELECT upper(trim(description, ' ')) AS merchant, {_AMOUNT_SQL} AS a
           FROM card_activity WHERE description IS NOT NULL),
s AS (SELECT merchant, count(*) AS n_lines, sum(a) AS total FROM m WHERE a > 0 GROUP BY merchant)
SELECT CAST(row_number() OVER (ORDER BY total DESC, merchant) AS INT), merchant, n_lines, total
FROM s ORDER BY total DESC, merchant LIMIT 20
"""

TEXT_PROFILE_SQL = """
SELECT statement_id, line_no, upper(description), CAST(length(description) AS INT) FROM card_activity
"""

STRING_FUNCTIONS_SQL = """
SELECT statement_id, line_no, substring(description, 1, 8), lower(description), trim(description, ' '),
       txn_date || '-' || trim(description, ' '), string_split(trim(description, ' '), ' ')
FROM card_activity
"""

LIKE_FILTER_SQL = "SELECT * FROM card_activity WHERE description LIKE '%REFUND%'"
PREFIX_FILTER_SQL = "SELECT * FROM card_activity WHERE starts_with(description, 'AUTOPAY')"
SUFFIX_FILTER_SQL = "SELECT * FROM card_activity WHERE ends_with(description, 'FARE')"

MONTH_CLOSE_SQL = f"""
WITH l AS ({_LEDGER_SQL}),
m AS (SELECT account_id, CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month, count(*) AS n_lines,
             {_MONEY_SQL}
      FROM l WHERE d IS NOT NULL GROUP BY 1, 2, 3)
SELECT account_id, year, month, n_lines,
       COALESCE(sum(balance) OVER (PARTITION BY account_id ORDER BY year, month
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0),
       spent, credit,
       sum(balance) OVER (PARTITION BY account_id ORDER BY year, month
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
FROM m
"""
