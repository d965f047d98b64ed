"""One account over two cycles, every figure checked by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardledger.plans.ledger import Ledger
from tests.feeds import worked_example

AS_OF = dt.date(2023, 3, 2)


@pytest.fixture(scope="module")
def ledger(spark):
    return Ledger(worked_example().tables(spark), as_of=AS_OF)


def by_cycle(df):
    return {r["cycle"]: r for r in df.collect()}


def test_closing_balances(ledger):
    st = by_cycle(ledger.statements)
    assert sorted(st) == [1, 2, 3]
    assert st[1]["closing_balance"] == Decimal("1373.0000")
    assert st[2]["closing_balance"] == Decimal("1025.7598")
    assert st[3]["closing_balance"] is None and not st[3]["is_closed"]
    assert st[2]["opening_balance"] == Decimal("1373.0000")
    assert st[2]["min_payment"] == Decimal("137.3000")
    assert st[3]["min_payment"] == Decimal("102.5760")
    assert st[2]["paid_before_due"] == Decimal("100.0000")
    assert st[1]["total_debits"] == Decimal("1361.0000")
    assert st[2]["total_debits"] == Decimal("0.0000")
    assert st[1]["due_date"] == dt.date(2023, 1, 16)
    assert st[2]["due_date"] == dt.date(2023, 2, 15)
    assert st[2]["prior_current_interest"] == Decimal("37.8000")


def test_accrual_rows(ledger):
    im = ledger.interest_movements
    current = im.filter("kind = 'current' and entry = 'accrual'")
    penalty = im.filter("kind = 'penalty' and entry = 'accrual'")
    assert current.count() == 61
    assert penalty.count() == 13
    sums = {r["cycle"]: r["s"] for r in
            current.groupBy("cycle").agg(F.sum("amount").alias("s")).collect()}
    assert sums[1] == Decimal("37.8000")
    assert sums[2] == Decimal("35.7900")
    assert {r["amount"] for r in penalty.collect()} == {Decimal("0.0746")}


def test_charges(ledger):
    charges = {(r["cycle"], r["seq"]): r["amount"] for r in ledger.charges.collect()}
    # Cycle 1: interest waived (nothing owed at opening), ATM overuse fined.
    assert (1, 1) not in charges and (1, 2) not in charges
    assert charges[(1, 3)] == Decimal("10.0000")
    assert charges[(1, 4)] == Decimal("4.0000")
    assert charges[(1, 5)] == Decimal("2.0000")
    assert charges[(1, 6)] == Decimal("7.0000")
    # Cycle 2: interest charged, penalty for 13 non-Sundays.
    assert charges[(2, 1)] == Decimal("35.7900")
    assert charges[(2, 2)] == Decimal("0.9698")
    assert (2, 6) not in charges and (2, 7) not in charges


def test_running_balance_matches_closings(ledger):
    mv = ledger.movements.orderBy("op_date", "phase", "seq").collect()
    feed = [r["new_balance"] for r in mv if r["phase"] == 0]
    assert feed == [Decimal(x) for x in ("1000", "1200", "1300", "1300", "1350", "1273", "973")]
    last_of_cycle = {}
    for r in mv:
        last_of_cycle[r["cycle"]] = r["new_balance"]
    assert last_of_cycle[1] == Decimal("1373.0000")
    assert last_of_cycle[2] == Decimal("1025.7598")


def test_replacement_and_suspicious(ledger):
    cards = {r["card_code"]: r for r in ledger.cards.collect()}
    assert cards["A2"]["account_code"] == 101
    assert (cards["A2"]["expiry_month"], cards["A2"]["expiry_year"]) == (1, 2024)
    assert cards["A2"]["replaces"] == "A1"
    assert cards["A1"]["invalidated_on"] == dt.date(2023, 1, 21)
    assert cards["A1"]["invalidation_motive"] == "Recuperacion por Robo"
    sus = ledger.suspicious.collect()
    assert [(r["op_date"], r["amount"]) for r in sus] == [(dt.date(2023, 1, 22), Decimal("50.0000"))]


def test_sub_statement(ledger):
    sub = {(r["account_code"], r["cycle"]): r for r in ledger.sub_activity.collect()}
    first = sub[(101, 1)]
    assert first["total_purchases"] == Decimal("50.0000") and first["n_purchases"] == 1
    assert first["total_withdrawals"] == Decimal("300.0000") and first["n_withdrawals"] == 2
    assert first["n_atm"] == 2
    assert first["total_debits"] == Decimal("361.0000")


def test_positions(ledger):
    pos = ledger.positions.collect()
    assert len(pos) == 1
    assert pos[0]["balance"] == Decimal("1025.7598")
    assert pos[0]["accrued_current"] == Decimal("0.0000")
