"""The billing recurrence against a day-by-day model, on generated one-account feeds.

The model walks every calendar day: movements, then regular and penalty
accrual, then the close.  All amounts are made up by the generator.
"""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cardledger.plans.ledger import Ledger
from tests.feeds import D, FeedBuilder

OPEN = D(2023, 1, 2)
AS_OF = D(2023, 4, 20)
# Oro terms of the test catalog.
RATE, PENALTY_RATE, PAYMENT_DAYS = Decimal(3), Decimal(6), 15
ATM_LIMIT, BRANCH_LIMIT = 1, 1
MASTER_FEE, INSURANCE_FEE, ATM_FINE, BRANCH_FINE = (Decimal(10), Decimal(2), Decimal(7),
                                                   Decimal(9))
CREDITS = {"Pago en ATM", "Pago en Ventana", "Pago en Línea"}
ATM = {"Retiro en ATM", "Pago en ATM"}
BRANCH = {"Retiro en Ventana", "Pago en Ventana"}
TYPES = ["Compra", "Retiro en ATM", "Retiro en Ventana"] + sorted(CREDITS)


def r4(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)


def model(movements: list[tuple[int, str, Decimal]]) -> dict[int, Decimal]:
    """Closing balance of every closed cycle, walking day by day."""
    by_day: dict[dt.date, list] = {}
    for offset, kind, amount in movements:
        by_day.setdefault(OPEN + dt.timedelta(days=offset), []).append((kind, amount))
    balance = opening = Decimal(0)
    minimum = Decimal(0)
    cycle, close = 1, OPEN + dt.timedelta(days=30)
    due = OPEN + dt.timedelta(days=PAYMENT_DAYS)
    paid, accrued, penalty, n_atm, n_branch = Decimal(0), Decimal(0), Decimal(0), 0, 0
    closings = {}
    day = OPEN
    while day <= AS_OF:
        for kind, amount in by_day.get(day, []):
            balance += -amount if kind in CREDITS else amount
            n_atm += kind in ATM
            n_branch += kind in BRANCH
            if kind in CREDITS and day <= due:
                paid += amount
        if balance > 0:
            accrued += r4(balance * RATE / 3000)
        if day > due and day.isoweekday() != 7 and paid < minimum:
            penalty += r4((minimum - paid) * PENALTY_RATE / 3000)
        if day == close:
            charges = (accrued if paid < opening else Decimal(0)) + penalty
            charges += MASTER_FEE + INSURANCE_FEE
            charges += ATM_FINE if n_atm > ATM_LIMIT else Decimal(0)
            charges += BRANCH_FINE if n_branch > BRANCH_LIMIT else Decimal(0)
            balance += charges
            closings[cycle] = balance
            opening, minimum = balance, r4(balance / 10)
            due = close + dt.timedelta(days=PAYMENT_DAYS)
            cycle, close = cycle + 1, close + dt.timedelta(days=30)
            paid, accrued, penalty, n_atm, n_branch = (Decimal(0), Decimal(0), Decimal(0), 0, 0)
        day += dt.timedelta(days=1)
    return closings


feeds = st.lists(
    st.tuples(st.integers(0, (AS_OF - OPEN).days), st.sampled_from(TYPES),
              st.decimals(min_value=Decimal("0.01"), max_value=Decimal("900"), places=2)),
    min_size=0, max_size=25)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(movements=feeds)
def test_closings_match_day_by_day_model(spark, movements):
    b = FeedBuilder()
    b.holder(OPEN, "1", "Holder", "u1").master(OPEN, 100, "1", "Oro").card(OPEN, "M1", 100)
    for offset, kind, amount in sorted(movements, key=lambda m: m[0]):
        b.movement(OPEN + dt.timedelta(days=offset), "M1", kind, amount)
    led = Ledger(b.tables(spark), as_of=AS_OF)
    got = {r["cycle"]: r["closing_balance"]
           for r in led.statements.filter("is_closed").collect()}
    assert got == model(movements)
