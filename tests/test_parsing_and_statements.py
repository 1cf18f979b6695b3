"""Parsing of exported text and the card-statement figures."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tributary.functions.parsing import (
    decode_sex,
    parse_amount,
    parse_date,
    parse_integer_text,
    parse_iso_date,
    seniority,
)
from tributary.operators import dedup
from tributary.operators.dedup import duplicate_summary
from tributary.plans.card_ledger import transactions
from tributary.plans import statements

LINES = "statement_id bigint, account_id bigint, line_no int, txn_date string, description string, amount string"


def lines_df(spark, rows):
    return spark.createDataFrame(rows, LINES)


def test_amount_parsing(spark):
    # Made-up amount texts, including deliberately malformed ones.
    cases = {
        "120.50": Decimal("120.50"), " 0.40 ": Decimal("0.40"), "-20.25": Decimal("-20.25"),
        "100,012.34": Decimal("100012.34"), "7": Decimal("7.00"), "PENDING": None, "": None,
        "   ": None, None: None, "12.345": None, "+5.00": None, "1e3": None, "12.": None,
        "\t3.00": None, "99999999999999999999.00": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "a string")
    got = {r["a"]: r["v"] for r in df.select("a", parse_amount("a").alias("v")).collect()}
    assert got == cases


def test_iso_date_parsing(spark):
    # Made-up date texts, including impossible days and other layouts.
    cases = {
        "2024-01-05": dt.date(2024, 1, 5), " 2024-02-29 ": dt.date(2024, 2, 29),
        "2023-02-30": None, "31/12/2022": None, "2024-1-5": None, "": None, None: None,
        "2024-01-05T00:00": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "d string")
    got = {r["d"]: r["v"] for r in df.select("d", parse_iso_date("d").alias("v")).collect()}
    assert got == cases


def test_integer_text_and_decoders(spark):
    df = spark.createDataFrame(
        [("5000000001", "M", 16), ("-3", "F", 15), ("many", "m", None), ("", None, 5), ("3000000000", "X", 0)],
        "t string, g string, m int",
    )
    rows = df.select(
        parse_integer_text("t", "bigint").alias("b"), parse_integer_text("t", "int").alias("i"),
        decode_sex("g").alias("s"), seniority("m").alias("st"),
    ).collect()
    assert [r["b"] for r in rows] == [5000000001, -3, None, None, 3000000000]
    assert [r["i"] for r in rows] == [None, -3, None, None, None]
    assert [r["s"] for r in rows] == ["Male", "Female", "unknown", "unknown", "unknown"]
    assert [r["st"] for r in rows] == ["Senior", "Junior", "Junior", "Junior", "Junior"]


def test_two_statement_balance(spark):
    # Made-up statement lines: two statements, one pending amount.
    rows = [
        (1, 7, 1, "2024-01-05", "Grocer", "120.50"),
        (1, 7, 2, "2024-01-09", "Parking", "0.40"),
        (1, 7, 3, "2024-02-01", "Refund", "-20.25"),
        (1, 7, 4, "2024-02-02", "Pending", None),
        (2, 7, 1, "2024-03-03", "Books", "30.00"),
    ]
    df = lines_df(spark, rows)
    bal = statements.statement_balance(df).first()
    assert (bal["total_spent"], bal["total_credit"], bal["balance"]) == (
        Decimal("150.90"), Decimal("-20.25"), Decimal("130.65"))
    assert (bal["n_statements"], bal["n_lines"]) == (2, 5)
    months = {(r["year"], r["month"]) for r in statements.active_months(df).collect()}
    assert months == {(2024, 1), (2024, 2), (2024, 3)}
    totals = {r["statement_id"]: r for r in statements.statement_totals(df).collect()}
    assert totals[2]["credit"] == Decimal("0.00") and totals[2]["balance"] == Decimal("30.00")
    assert totals[1]["n_unparsed"] == 1
    # The overall figure is the sum of the per-statement figures.
    assert sum(r["balance"] for r in totals.values()) == bal["balance"]


def test_monthly_summary_groups_bad_dates(spark):
    # Made-up lines with an impossible date, a missing date and an exported duplicate.
    rows = [
        (1, 1, 1, "2024-01-31", "A", "10.00"),
        (1, 1, 2, "2023-02-30", "B", "5.00"),
        (1, 1, 3, None, "C", "-1.00"),
        (1, 1, 3, None, "C", "-1.00"),
    ]
    got = {(r["year"], r["month"]): r for r in statements.monthly_summary(lines_df(spark, rows)).collect()}
    assert got[(None, None)]["n_lines"] == 3
    assert got[(None, None)]["balance"] == Decimal("3.00")
    assert got[(2024, 1)]["credit"] == Decimal("0.00")


def test_duplicate_summary_counts_rows_with_nulls(spark):
    df = spark.createDataFrame(
        [(1, None), (1, None), (2, "a"), (2, "a"), (2, "a"), (3, "b")], "k int, v string"
    )
    r = duplicate_summary(df).first()
    assert (r["n_rows"], r["n_distinct"], r["n_surplus"]) == (6, 3, 3)
    empty = duplicate_summary(df.where(F.lit(False))).first()
    assert (empty["n_rows"], empty["n_distinct"], empty["n_surplus"]) == (0, 0, 0)


def test_merchant_top_breaks_ties_by_name(spark):
    # Made-up merchants whose totals tie.
    rows = [
        (1, 1, 1, "2024-01-01", " shop b ", "10.00"),
        (1, 1, 2, "2024-01-01", "SHOP A", "10.00"),
        (1, 1, 3, "2024-01-01", "Shop C", "5.00"),
        (1, 1, 4, "2024-01-01", "Shop C", "-50.00"),
        (1, 1, 5, "2024-01-01", None, "99.00"),
    ]
    got = [(r["rank"], r["merchant"], r["total_spent"]) for r in statements.merchant_spend_top(lines_df(spark, rows), 2).collect()]
    assert got == [(1, "SHOP A", Decimal("10.00")), (2, "SHOP B", Decimal("10.00"))]


def test_validation_reasons(spark):
    # Made-up lines with unreadable dates and amounts.
    rows = [
        (1, 1, 1, "2024-01-01", "ok", "1.00"),
        (1, 1, 2, "bad", "d", "1.00"),
        (1, 1, 3, "2024-01-01", "a", "PENDING"),
        (1, 1, 4, None, "both", None),
    ]
    got = {r["line_no"]: (r["status"], r["reason"]) for r in statements.validate_lines(lines_df(spark, rows)).collect()}
    assert got == {1: ("ok", None), 2: ("quarantine", "bad_date"), 3: ("quarantine", "bad_amount"),
                   4: ("quarantine", "bad_both")}


def test_string_functions_and_filters(spark):
    # Made-up descriptions with accents, inner double spaces and pattern characters.
    rows = [
        (1, 1, 1, "2024-01-01", "  Café  Latte ", "1.00"),
        (1, 1, 2, "2024-01-02", "REFUND 50%_OFF", "-1.00"),
        (1, 1, 3, "2024-01-03", None, "1.00"),
        (1, 1, 4, None, "AUTOPAY THANKS", "-5.00"),
    ]
    df = lines_df(spark, rows)
    out = {r["line_no"]: r for r in statements.description_string_functions(df).collect()}
    assert out[1]["desc_trim"] == "Café  Latte" and out[1]["words"] == ["Café", "", "Latte"]
    assert out[1]["short_desc"] == "  Café  " and out[1]["desc_key"] == "2024-01-01-Café  Latte"
    assert out[3]["desc_lower"] is None and out[4]["desc_key"] is None
    prof = {r["line_no"]: r for r in statements.description_text_profile(df).collect()}
    assert prof[1]["description_upper"] == "  CAFÉ  LATTE " and prof[1]["description_length"] == 14
    assert [r["line_no"] for r in statements.filter_like(df, "%REFUND%").collect()] == [2]
    assert [r["line_no"] for r in statements.filter_prefix(df, "AUTOPAY").collect()] == [4]
    assert statements.filter_prefix(df, "50%").count() == 0
    assert [r["line_no"] for r in statements.filter_suffix(df, "%_OFF").collect()] == [2]


def test_reconcile_matches_brute_force(spark):
    # Made-up statement: a duplicate export, a carried-over line and a late posting.
    rows = [
        (5, 1, 1, "2024-03-03", "A", "10.00"),
        (5, 1, 1, "2024-03-03", "A", "10.00"),
        (5, 1, 2, "2024-02-27", "B", "4.00"),
        (5, 1, 10001, "2024-02-10", "C", "7.00"),
        (5, 1, 3, "2024-03-05", "D", "PENDING"),
    ]
    r = statements.reconcile(lines_df(spark, rows)).first()
    assert r["exported_balance"] == Decimal("31.00")
    assert r["duplicate_amount"] == Decimal("10.00") and r["carried_amount"] == Decimal("7.00")
    assert r["expected_balance"] == Decimal("14.00") and r["difference"] == Decimal("17.00")
    assert (r["n_duplicate_lines"], r["n_carried_lines"], r["n_pending_lines"], r["n_late_postings"]) == (1, 1, 1, 1)
    assert (r["statement_year"], r["statement_month"]) == (2024, 3)
    assert "exported twice" in r["explanation"] and "late posting" in r["explanation"]


def test_reconcile_counts_a_line_once_and_shows_what_stays_unexplained(spark):
    # Made-up statements: a carried line exported twice; a figure that no line accounts for.
    rows = [
        (5, 1, 10001, "2024-02-10", "C", "7.00"),
        (5, 1, 10001, "2024-02-10", "C", "7.00"),
        (5, 1, 1, "2024-03-03", "A", "1.00"),
        (6, 1, 1, "2024-04-03", "A", "2.00"),
    ]
    printed = spark.createDataFrame([(5, Decimal("1.00")), (6, Decimal("2.50"))], "statement_id long, printed_balance decimal(18,2)")
    got = {r["statement_id"]: r for r in statements.reconcile(lines_df(spark, rows), printed).collect()}
    assert got[5]["expected_balance"] == Decimal("1.00") and got[5]["unexplained"] == 0
    assert (got[5]["n_duplicate_lines"], got[5]["n_carried_lines"]) == (0, 2)
    assert got[6]["unexplained"] == Decimal("0.50") and got[6]["explanation"] == "no line explains 0.50"


def test_recover_dates(spark):
    # Made-up dates: two known layouts, an impossible day, an unknown layout, an ISO date, none.
    texts = ["31/12/2022", " 2024-1-5 ", "2023-02-30", "31/02/2023", "May 5", "2024-01-05", " ", None]
    rows = [(1, 1, i, text, "A", "1.00") for i, text in enumerate(texts)]
    got = {r["line_no"]: r["iso_date"] for r in statements.recover_dates(lines_df(spark, rows)).collect()}
    assert got == {0: "2022-12-31", 1: "2024-01-05", 2: None, 3: None, 4: None}


def test_table_statements_law(spark, sf001):
    df = spark.read.parquet(f"{sf001}/card_activity.parquet")
    bal = statements.statement_balance(df).first()
    per = statements.statement_totals(df).agg(F.sum("spent"), F.sum("credit"), F.sum("n_lines")).first()
    assert (per[0], per[1], per[2]) == (bal["total_spent"], bal["total_credit"], bal["n_lines"])
    monthly = statements.monthly_summary(df).agg(F.sum("balance")).first()[0]
    assert monthly == bal["balance"]
    dup = duplicate_summary(df).first()
    assert dup["n_rows"] == df.count() and dup["n_distinct"] == df.distinct().count()


def test_month_close_carries_balances(spark):
    # Made-up lines for two accounts, one undated.
    rows = [
        (1, 7, 1, "2024-01-05", "A", "100.00"),
        (1, 7, 2, "2024-01-20", "B", "-30.00"),
        (2, 7, 1, "2024-03-02", "C", "5.00"),
        (2, 7, 2, "bad", "D", "999.00"),
        (3, 8, 1, "2024-03-01", "E", "-1.00"),
    ]
    got = {(r["account_id"], r["month"]): r for r in statements.month_close(lines_df(spark, rows)).collect()}
    assert set(got) == {(7, 1), (7, 3), (8, 3)}
    assert (got[(7, 1)]["opening_balance"], got[(7, 1)]["closing_balance"]) == (Decimal("0.00"), Decimal("70.00"))
    assert (got[(7, 3)]["opening_balance"], got[(7, 3)]["closing_balance"]) == (Decimal("70.00"), Decimal("75.00"))
    assert got[(8, 3)]["closing_balance"] == Decimal("-1.00") and got[(8, 3)]["credit"] == Decimal("-1.00")


def test_patterned_dates(spark):
    df = spark.createDataFrame([("31/12/2022",), ("30/02/2023",), ("2022-12-31",), (None,)], "d string")
    got = [r["v"] for r in df.select(parse_date("d", "dd/MM/yyyy").alias("v")).collect()]
    assert got == [dt.date(2022, 12, 31), None, None, None]


def test_reconcile_on_the_table_matches_python(spark, sf001):
    import re
    from collections import Counter, defaultdict

    rows = spark.read.parquet(f"{sf001}/card_activity.parquet").collect()
    pattern = re.compile(r"^-?[0-9]+(\.[0-9]{1,2})?\Z")

    def amount(text):
        if text is None:
            return None
        t = text.strip(" ").replace(",", "")
        return Decimal(t) if pattern.match(t) else None

    copies = Counter(tuple(r) for r in rows)
    want = defaultdict(lambda: [Decimal(0), Decimal(0), Decimal(0), 0, 0, 0])
    for row, n in copies.items():
        key = (row[0], row[1])
        a = amount(row[5])
        w = want[key]
        if a is not None:
            w[0] += a * n
            if row[2] > 10000:
                w[2] += a * n
            else:
                w[1] += a * (n - 1)
        w[3] += n - 1 if row[2] <= 10000 else 0
        w[4] += n if row[2] > 10000 else 0
        w[5] += n if a is None else 0
    got = {
        (r["statement_id"], r["account_id"]): [
            r["exported_balance"], r["duplicate_amount"], r["carried_amount"],
            r["n_duplicate_lines"], r["n_carried_lines"], r["n_pending_lines"],
        ]
        for r in statements.reconcile(spark.read.parquet(f"{sf001}/card_activity.parquet")).collect()
    }
    assert got == {k: v for k, v in want.items()}


@pytest.mark.parametrize("job", [duplicate_summary, statements.reconcile, transactions])
def test_partitions_that_drop_copies_follow_the_rows(spark, monkeypatch, job):
    monkeypatch.setattr(dedup, "ROWS_PER_PARTITION", 2)
    lines = spark.sql(
        "SELECT id AS statement_id, 1L AS account_id, 1 AS line_no, '2024-01-02' AS txn_date, 'SHOP' AS description, "
        "'1.00' AS amount FROM range(100)"
    )
    plan = job(lines)._jdf.queryExecution().executedPlan().toString()
    assert ", 50), REPARTITION_BY_NUM" in plan
