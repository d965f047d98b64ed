"""Edge cases of posting, cards, calendars, fees and reports, on small built feeds.

All holders, cards and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cardledger.operators import cards as card_ops
from cardledger.plans.ledger import Ledger
from tests.feeds import D, FeedBuilder


def base(b: FeedBuilder | None = None, account_type: str = "Oro") -> FeedBuilder:
    b = b or FeedBuilder()
    b.holder(D(2023, 1, 1), "1", "Holder One", "u1").holder(D(2023, 1, 1), "2", "Two", "u2")
    b.master(D(2023, 1, 1), 100, "1", account_type)
    b.card(D(2023, 1, 1), "M1", 100, "1/2030")
    return b


def test_card_replaced_twice_in_one_day(spark):
    b = base()
    b.movement(D(2023, 1, 5), "M1", "Recuperacion por Perdida", 0, new_card="M2")
    b.movement(D(2023, 1, 5), "M2", "Recuperacion por Robo", 0, new_card="M3")
    b.movement(D(2023, 1, 6), "M3", "Compra", 10)
    led = Ledger(b.tables(spark), as_of=D(2023, 1, 10))
    cards = {r["card_code"]: r for r in led.cards.collect()}
    assert {c["account_code"] for c in cards.values()} == {100}
    assert cards["M3"]["replaces"] == "M2" and cards["M2"]["replaces"] == "M1"
    assert cards["M1"]["invalidation_motive"] == "Recuperacion por Perdida"
    lineage = {r["card_code"]: r for r in card_ops.card_lineage(led.cards).collect()}
    assert lineage["M3"]["root_card"] == "M1" and lineage["M3"]["depth"] == 2
    assert led.rejects.count() == 0


def test_use_just_before_and_after_reissue(spark):
    b = base()
    b.movement(D(2023, 1, 5), "M1", "Compra", 10, reference="before")
    b.movement(D(2023, 1, 5), "M1", "Renovacion de TF", 0, new_card="M2")
    b.movement(D(2023, 1, 5), "M1", "Compra", 20, reference="after")
    led = Ledger(b.tables(spark), as_of=D(2023, 1, 10))
    assert [r["reference"] for r in led.suspicious.collect()] == ["after"]
    # Suspicious movements still post.
    assert led.resolved.count() == 3


def test_movement_on_closing_day_and_payment_on_due_date(spark):
    b = base()
    b.movement(D(2023, 1, 1), "M1", "Compra", 1000)
    b.movement(D(2023, 1, 31), "M1", "Compra", 5)
    b.movement(D(2023, 2, 15), "M1", "Pago en ATM", 10)   # due date of cycle 2
    b.movement(D(2023, 2, 16), "M1", "Pago en ATM", 20)   # a day late
    led = Ledger(b.tables(spark), as_of=D(2023, 3, 5))
    cyc = {r["seq"]: r["cycle"] for r in led.assigned.collect()}
    assert sorted(cyc.values()) == [1, 1, 2, 2]
    st = {r["cycle"]: r for r in led.statements.collect()}
    assert st[2]["paid_before_due"] == Decimal("10.0000")
    assert st[2]["due_date"] == D(2023, 2, 15)


def test_no_penalty_on_sunday_and_no_accrual_on_zero_balance(spark):
    b = base()
    b.movement(D(2023, 1, 1), "M1", "Compra", 100)
    b.movement(D(2023, 1, 2), "M1", "Pago en Línea", 100)
    led = Ledger(b.tables(spark), as_of=D(2023, 3, 10))
    # In cycle 1 only the first day carries a positive balance.
    current = led.current_accruals.filter("cycle = 1").collect()
    assert [r["op_date"] for r in current] == [D(2023, 1, 1)]
    # Cycle 2 opens with the cycle 1 fees owed; no payment, so penalty
    # accrues after 2023-02-15 on every day except Sundays.
    penalty_days = [r["op_date"] for r in led.penalty_accruals.collect()]
    assert penalty_days and all(d.isoweekday() != 7 for d in penalty_days)
    assert D(2023, 2, 19) not in penalty_days and D(2023, 2, 18) in penalty_days


def test_operations_equal_to_limit_are_not_fined(spark):
    b = base(account_type="Platino")  # two ATM operations allowed
    b.movement(D(2023, 1, 3), "M1", "Retiro en ATM", 10)
    b.movement(D(2023, 1, 4), "M1", "Pago en ATM", 10)
    led = Ledger(b.tables(spark), as_of=D(2023, 2, 5))
    seqs = {r["seq"] for r in led.charges.collect()}
    assert 6 not in seqs and 7 not in seqs
    # Without additional accounts the fee per additional account is posted as zero.
    four = [r for r in led.charges.collect() if r["seq"] == 4]
    assert [r["amount"] for r in four] == [Decimal("0.0000")]


def test_additional_opened_on_closing_day_is_billed(spark):
    b = base()
    b.additional(D(2023, 1, 31), 101, 100, "2")
    led = Ledger(b.tables(spark), as_of=D(2023, 2, 5))
    subs = [(r["account_code"], r["cycle"]) for r in led.sub_statements.collect()]
    assert (101, 1) in subs
    fee = [r["amount"] for r in led.charges.collect() if r["seq"] == 4 and r["cycle"] == 1]
    assert fee == [Decimal("4.0000")]


def test_monthly_calendar_from_january_31(spark):
    b = FeedBuilder()
    b.holder(D(2023, 1, 31), "1", "Holder", "u1").master(D(2023, 1, 31), 100, "1")
    led = Ledger(b.tables(spark), as_of=D(2023, 4, 5), cycle="monthly")
    closes = sorted(r["close_date"] for r in led.cycles.collect())
    assert closes[:3] == [D(2023, 2, 28), D(2023, 3, 31), D(2023, 4, 30)]


def test_expired_card_of_december(spark):
    b = base()
    b.card(D(2023, 1, 1), "OLD", 100, "12/2022").card(D(2023, 1, 1), "PAD", 100, "07/2026")
    led = Ledger(b.tables(spark), as_of=D(2023, 1, 10))
    expired = [r["card_code"] for r in card_ops.expired_cards(led.cards, D(2023, 1, 10)).collect()]
    assert expired == ["OLD"]
    pad = [r for r in led.cards.collect() if r["card_code"] == "PAD"][0]
    assert (pad["expiry_month"], pad["expiry_year"]) == (7, 2026)


def test_rejections_with_reasons(spark):
    b = base()
    b.holder(D(2023, 1, 2), "3", "Holder", "u3", document_type="DNI")
    b.master(D(2023, 1, 2), 200, "9")                       # unknown holder
    b.master(D(2023, 1, 2), 100, "1")                       # code already used
    b.card(D(2023, 1, 2), "BAD", 100, "13/2026")
    b.movement(D(2023, 1, 3), "NOPE", "Compra", 5)
    b.movement(D(2023, 1, 3), "M1", "Avance de Efectivo", 5)
    b.movement(D(2023, 1, 3), "M1", "Compra", -5)
    led = Ledger(b.tables(spark), as_of=D(2023, 1, 10))
    reasons = sorted((r["record_kind"], r["reason"]) for r in led.rejects.collect())
    assert reasons == [("card", "bad_value"), ("holder", "unknown_type"),
                       ("master", "duplicate_key"), ("master", "unknown_holder"),
                       ("movement", "bad_value"), ("movement", "unknown_card"),
                       ("movement", "unknown_type")]
