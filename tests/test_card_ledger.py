"""The ledger on rows that force a busy account and a busy shop over several ranges.

All card lines are made up for these tests.
"""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tributary.plans import card_ledger

SCHEMA = "statement_id bigint, account_id bigint, line_no int, txn_date string, description string, amount string"


@pytest.fixture
def many_ranges(spark):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


@pytest.fixture(scope="module")
def lines():
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        account = rng.choice([1, 1, 1, 1, 2, 3, None])
        day = rng.choice([None, "soon", *[str(date(2022, 1, 1) + timedelta(rng.randrange(300)))] * 20])
        refund = rng.random() < 0.3
        shop = rng.choice(["kiosk", " KIOSK", "Kiosk ", "mill"])
        size = int(rng.paretovariate(0.6) * 100) % 1_000_000
        amount = f"{'-' if refund else ''}{size // 100}.{size % 100:02d}"
        rows.append((i // 50, account, i % 50 + 1, day, f"Refund {shop.strip()}" if refund else shop, rng.choice([amount] * 20 + [None, "PENDING"])))
    return rows + rows[:200] + [(0, 1, 10_001, "2022-01-01", "kiosk", "5.00")]


def as_money(text):
    return None if text in (None, "PENDING") else Decimal(text)


def test_balance_of_a_busy_account_equals_a_plain_loop(spark, many_ranges, lines):
    want, balance = {}, {}
    own = {r for r in lines if r[2] <= 10_000}
    for s, a, n, d, _, x in sorted(own, key=lambda r: (r[3] in (None, "soon"), "" if r[3] in (None, "soon") else r[3], r[0], r[2])):
        balance[a] = balance.get(a, Decimal(0)) + (as_money(x) or 0)
        want[s, n] = balance[a]
    rows = card_ledger.card_ledger(spark.createDataFrame(lines, SCHEMA)).collect()
    assert len(rows) == len(own)
    assert {(r.statement_id, r.line_no): r.balance for r in rows} == want


def test_refunds_find_purchases_in_earlier_ranges(spark, many_ranges, lines):
    own = {(s, n, a, d if d != "soon" else None, m.strip().upper(), as_money(x)) for s, a, n, d, m, x in lines if n <= 10_000}
    want = {}
    for s, n, a, d, m, x in own:
        if x is not None and x < 0:
            fits = [(q[3], q[0], q[1]) for q in own if None not in (a, d, q[3], q[5]) and q[2] == a and q[4] == m[7:] and q[5] >= -x and q[3] <= d]
            want[s, n] = max(fits)[1:] if fits else (None, None)
    rows = card_ledger.refund_purchases(spark.createDataFrame(lines, SCHEMA)).collect()
    assert len(rows) == len(want)
    assert {(r.statement_id, r.line_no): (r.purchase_statement_id, r.purchase_line_no) for r in rows} == want


def test_dates_in_three_layouts(spark):
    texts = {"2024-01-05": "2024-01-05", " 2024-1-5 ": "2024-01-05", "31/12/2022": "2022-12-31", "2023-02-30": None, "30/02/2023": None, "1/2/2023": None, "": None, "20240105": None, None: None}
    rows = spark.createDataFrame([(1, 1, i, t, None, "1") for i, t in enumerate(texts)], SCHEMA)
    got = {r.line_no: r.txn_date for r in card_ledger.card_ledger(rows).collect()}
    assert got == dict(enumerate(texts.values()))


def test_runs_of_months_cross_the_year_and_break_at_a_gap(spark):
    months = ["2021-11", "2021-12", "2022-01", "2022-03", "2022-04"]
    rows = [(1, 7, i, f"{m}-09", d, "9.99") for i, (m, d) in enumerate((m, d) for m in months for d in ("Phone", " phone "))]
    (run,) = card_ledger.recurring_charges(spark.createDataFrame(rows, SCHEMA)).collect()
    assert tuple(run) == (7, "PHONE", "2021-11", "2022-01", 3, 6, Decimal("59.94"))


def test_no_lines(spark):
    none = spark.createDataFrame([], SCHEMA)
    for job in (card_ledger.card_ledger, card_ledger.refund_purchases, card_ledger.recurring_charges):
        assert job(none).collect() == []


def test_only_lines_around_refunds_are_kept(spark):
    rows = [
        (1, 1, 1, None, " Kiosk", "5"), (1, 1, 2, None, "kiosk ", None), (1, 1, 3, None, "refund Kiosk", "-5"), (1, 1, 4, None, "mill", "5"),
        (2, 2, 1, None, "kiosk", "5"), (2, 2, 2, None, None, "5"), (3, None, 1, None, "Refund mill", "-1"), (3, None, 2, None, "mill", "1"),
        (4, 4, 1, None, "refund refund mill", "-1"), (4, 4, 2, None, "refund mill", "1"), (4, 4, 3, None, "mill", "1"),
    ]
    kept = card_ledger.lines_around_refunds(spark.createDataFrame(rows + rows[:1], SCHEMA))
    # The line that comes twice stays so. A purchase may itself be at a shop whose name begins like a refund.
    assert sorted((r.statement_id, r.line_no) for r in kept.collect()) == [(1, 1), (1, 1), (1, 2), (1, 3), (3, 1), (4, 1), (4, 2), (4, 3)]


def test_refunds_with_missing_values(spark):
    day = "2022-05-01"
    rows = [
        (1, None, 1, day, "kiosk", "5"), (1, None, 2, day, "refund kiosk", "-5"), (2, 2, 1, None, "kiosk", "5"), (2, 2, 2, day, "refund kiosk", "-5"),
        (3, 3, 1, day, "refund mill", "5"), (3, 3, 2, day, "refund refund mill", "-4"), (3, 3, 3, None, "refund mill", "-4"), (4, 4, 1, day, None, "-1"),
    ]
    found = card_ledger.refund_purchases(spark.createDataFrame(rows + rows, SCHEMA)).collect()
    got = {(r.statement_id, r.line_no): (r.shop, r.purchase_line_no, r.days_between) for r in found}
    assert len(found) == 4
    assert got == {
        (1, 2): ("KIOSK", None, None), (2, 2): ("KIOSK", None, None), (3, 2): ("REFUND MILL", 1, 0), (3, 3): ("MILL", None, None),
    }


def test_one_cut_into_ranges_drops_copies(spark, lines):
    order = ["account_id", F.col("day").asc_nulls_last(), "statement_id", "line_no"]
    rows = card_ledger.transactions(spark.createDataFrame(lines + lines[::3], SCHEMA), order)
    assert rows._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    found = rows.collect()
    assert len({r.range for r in found if r.account_id == 1}) > 1
    assert len(found) == len({(r.statement_id, r.line_no) for r in found}) == 3000
