"""Long replacement chains and record numbers shared between kinds.

All holders, cards and amounts here are made up for the tests.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from cardledger.operators import acceptance
from cardledger.plans.ledger import Ledger
from tests.feeds import D, FeedBuilder


def base() -> FeedBuilder:
    b = FeedBuilder().holder(D(2023, 1, 1), "1", "Holder One", "u1")
    return b.master(D(2023, 1, 1), 100, "1").master(D(2023, 1, 1), 200, "1").card(D(2023, 1, 1), "C0", 100)


def test_chain_of_200_replacements(spark, monkeypatch):
    b = base()
    for i in range(200):
        b.movement(D(2023, 1, 5), f"C{i}", "Renovacion de TF", 0, new_card=f"C{i + 1}")
        b.movement(D(2023, 1, 5), f"X{i}", "Renovacion de TF", 0, new_card=f"X{i + 1}")  # X0 was never issued
    rounds = []
    stored = acceptance.materialize
    monkeypatch.setattr(acceptance, "materialize", lambda df, *a: rounds.append(1) or stored(df, *a))
    led = Ledger(b.tables(spark), as_of=D(2023, 1, 10))
    cards = {r.card_code: r for r in led.cards.collect()}
    assert len(cards) == 201 and {c.account_code for c in cards.values()} == {100}
    assert led.rejects.filter("reason = 'unknown_card'").count() == led.rejects.count() == 200
    assert len(rounds) < 50


def test_contested_code_goes_to_first_valid_claim(spark):
    b = base().card(D(2023, 1, 1), "D0", 200)
    b.movement(D(2023, 1, 3), "GHOST", "Renovacion de TF", 0, new_card="N")  # earliest, but its card is unknown
    b.movement(D(2023, 1, 4), "C0", "Renovacion de TF", 0, new_card="N")
    b.movement(D(2023, 1, 5), "D0", "Renovacion de TF", 0, new_card="N")
    b.movement(D(2023, 1, 6), "N", "Renovacion de TF", 0, new_card="M")
    led = Ledger(b.tables(spark), as_of=D(2023, 1, 10))
    cards = {r.card_code: (r.account_code, r.replaces) for r in led.cards.collect()}
    assert cards["N"] == (100, "C0") and cards["M"] == (100, "N")
    assert {r.record_key: r.reason for r in led.rejects.collect()} == {"GHOST": "unknown_card", "D0": "duplicate_key"}


def test_kinds_may_share_record_numbers(spark):
    b = base()
    b.movement(D(2023, 1, 5), "C0", "Renovacion de TF", 0, new_card="C1")
    tables = b.tables(spark)
    tables = replace(tables, movement_events=tables.movement_events.withColumn("seq", F.lit(tables.card_events.first().seq).cast("long")))
    led = Ledger(tables, as_of=D(2023, 1, 10))
    assert sorted(r.card_code for r in led.issued_cards.collect()) == ["C0"]
    assert led.cards.count() == 2
