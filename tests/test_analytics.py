"""Portfolio analytics against brute-force versions over the collected ledger tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from cardledger import jobs
from cardledger.functions import names as N
from cardledger.operators import analytics


@pytest.fixture(scope="module")
def led(spark, data_dir):
    return jobs.ledger(spark, f"{data_dir}/sf0.01")


def test_top_spending_accounts(led):
    spend = defaultdict(lambda: [Decimal(0), 0])
    for r in led.resolved.filter(f"movement_type = '{N.PURCHASE}'").collect():
        key = (r["op_date"].replace(day=1), r["master_code"])
        spend[key][0] += r["amount"]
        spend[key][1] += 1
    by_month = defaultdict(list)
    for (month, master), (total, n) in spend.items():
        by_month[month].append((-total, master, n))
    want = set()
    for month, rows in by_month.items():
        for rank, (neg, master, n) in enumerate(sorted(rows)[:100], start=1):
            want.add((month, rank, master, -neg, n))
    got = {tuple(r) for r in analytics.top_spending_accounts(led.resolved).collect()}
    assert got == want


def test_delinquent_accounts(led):
    penalties = {(r["master_code"], r["cycle"]): r["amount"]
                 for r in led.charges.filter("seq = 2").collect()}
    closed = defaultdict(list)
    for r in led.statements.filter("is_closed").collect():
        closed[r["master_code"]].append(r["cycle"])
    want = set()
    for master, cycles in closed.items():
        run = 0
        for cycle in sorted(cycles, reverse=True):
            if (master, cycle) not in penalties:
                break
            run += 1
        if run:
            last = max(cycles)
            want.add((master, last, run, penalties[(master, last)]))
    got = {tuple(r) for r in analytics.delinquent_accounts(led.statements, led.charges).collect()}
    assert got == want and want


def test_fee_revenue_by_month(led):
    types = {r["master_code"]: r["account_type"] for r in led.masters.collect()}
    want = defaultdict(lambda: [0, Decimal(0)])
    for r in led.charges.collect():
        key = (types[r["master_code"]], r["close_date"].replace(day=1), r["movement_type"])
        want[key][0] += 1
        want[key][1] += r["amount"]
    got = {(r[0], r[1], r[2]): [r[3], r[4]]
           for r in analytics.fee_revenue_by_month(led.charges, led.masters).collect()}
    assert got == dict(want)


def test_holder_portfolio(led):
    accounts = led.accounts.collect()
    balances = {r["master_code"]: r["balance"] for r in led.positions.collect()}
    active = Counter(r["account_code"] for r in led.cards.collect()
                     if r["invalidated_on"] is None or r["invalidated_on"] > led.as_of)
    want = {}
    for h in led.holders.collect():
        mine = [a for a in accounts if a["holder_document"] == h["document_value"]]
        want[h["document_value"]] = (
            sum(1 for a in mine if a["is_master"]), sum(1 for a in mine if not a["is_master"]),
            sum(active[a["account_code"]] for a in mine),
            sum((balances[a["account_code"]] for a in mine if a["is_master"]), Decimal(0)))
    got = {r[0]: tuple(r[1:]) for r in analytics.holder_portfolio(
        led.holders, led.accounts, led.cards, led.positions, led.as_of).collect()}
    assert got == want


def test_approximate_queries_stay_within_their_bounds(led):
    exact = defaultdict(set)
    for r in led.resolved.select("op_date", "card_code").collect():
        exact[r["op_date"].replace(day=1)].add(r["card_code"])
    got = {r["month"]: r["active_cards"]
           for r in analytics.approx_active_cards_by_month(led.resolved).collect()}
    assert set(got) == set(exact)
    for month, cards in exact.items():
        assert abs(got[month] - len(cards)) <= 0.02 * len(cards)

    types = {r["master_code"]: r["account_type"] for r in led.masters.collect()}
    balances = defaultdict(list)
    for r in led.statements.filter("is_closed").collect():
        balances[types[r["master_code"]]].append(r["closing_balance"])
    got = {r["account_type"]: r for r in
           analytics.approx_balance_quantiles(led.statements, led.masters).collect()}
    for account_type, values in balances.items():
        values.sort()
        n = len(values)
        for column, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            target = math.ceil(q * n) - 1
            ranks = [i for i, v in enumerate(values) if v == got[account_type][column]]
            assert ranks and min(abs(i - target) for i in ranks) <= max(1, 0.01 * n)
