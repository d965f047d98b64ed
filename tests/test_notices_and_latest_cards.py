"""Payment notices and the card that closing charges go to, with values worked out by hand.

All holders, cards and amounts here are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

from cardledger.operators import analytics
from cardledger.plans.ledger import Ledger
from tests.feeds import D, FeedBuilder, worked_example


def notice(spark, as_of):
    led = Ledger(worked_example().tables(spark), as_of=as_of)
    [row] = analytics.payment_due_notices(led.statements).collect()
    return row


def test_notice_counts_payments_so_far(spark):
    before, after = notice(spark, D(2023, 2, 9)), notice(spark, D(2023, 2, 12))
    assert (before.cycle, before.due_date, before.opening_balance) == (2, D(2023, 2, 15), Decimal("1373.0000"))
    assert (before.paid_to_date, before.remaining) == (Decimal("0.0000"), Decimal("137.3000"))
    assert (after.paid_to_date, after.remaining) == (Decimal("100.0000"), Decimal("37.3000"))


def test_notice_leaves_out_late_payments(spark):
    row = notice(spark, D(2023, 2, 25))  # 300 were paid on 20 February, after the due date
    assert (row.paid_to_date, row.remaining) == (Decimal("100.0000"), Decimal("37.3000"))


def test_latest_card_at_each_close(spark):
    b = FeedBuilder().holder(D(2023, 1, 1), "1", "Holder One", "u1").master(D(2023, 1, 1), 100, "1")
    b.additional(D(2023, 1, 1), 101, 100, "1").card(D(2023, 1, 1), "M1", 100)
    b.movement(D(2023, 1, 20), "M1", "Renovacion de TF", 0, new_card="M2")
    b.card(D(2023, 1, 25), "A1", 101)  # newer, but not the master's own
    b.card(D(2023, 3, 2), "M9", 100)  # issued on the closing day
    led = Ledger(b.tables(spark), as_of=D(2023, 3, 5))
    assert {(r.cycle, r.close_date, r.card_code) for r in led.latest_cards.collect()} == {
        (1, D(2023, 1, 31), "M2"), (2, D(2023, 3, 2), "M9")}
