"""Reviews of a whole portfolio against plain models of their rules."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from cardledger.functions.columns import file_day
from cardledger.operators import analytics, risk, tariffs
from cardledger.plans.corrections import late_record_corrections
from cardledger.plans.ledger import Ledger
from cardledger.sources.tables import read_tables


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return read_tables(spark, f"{data_dir}/sf0.001", with_requests=False)


@pytest.fixture(scope="module")
def led(tables):
    return Ledger(tables)


def test_unusual_spending_matches_brute_force(led):
    spent = defaultdict(list)
    for r in led.resolved.collect():
        if r.movement_type in ("Compra", "Retiro en ATM", "Retiro en Ventana"):
            spent[r.account_code, r.movement_type].append(r)
    want = []
    for rows in spent.values():
        for r in rows:
            past = [x.amount for x in rows if r.op_date - dt.timedelta(30) <= x.op_date < r.op_date]
            if len(past) >= 4 and r.amount * len(past) > 3 * sum(past):
                mean = (sum(past) / Decimal(len(past))).quantize(Decimal("0.0001"), ROUND_HALF_UP)
                want.append((r.seq, len(past), mean))
    got = analytics.unusual_spending(led.resolved, days=30, at_least=4, factor=3).select("seq", "n_before", "average_before")
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 5


def test_runs_of_missed_minimum_payments(spark, led):
    statements = led.statements.collect()
    want, run = {}, {}
    for s in sorted(statements, key=lambda s: (s.master_code, s.cycle)):
        if s.due_date < led.as_of and s.paid_before_due < s.min_payment:
            before = run.get((s.master_code, s.cycle - 1), (s.cycle, 0))
            run[s.master_code, s.cycle] = want[s.master_code, s.cycle] = (before[0], before[1] + 1)
    rows = analytics.minimum_payment_history(led.statements, led.as_of).collect()
    assert {(r.master_code, r.cycle): (r.run_first_cycle, r.run_length) for r in rows} == want
    assert all(r.shortfall == r.owed - r.paid > 0 for r in rows)
    day = dt.date(2023, 1, 1)
    made = [(1, c, day, Decimal(10), Decimal(0 if c in (2, 3, 5, 8, 9, 10) else 10)) for c in range(1, 12)]  # several runs of one master
    made = spark.createDataFrame(made, "master_code long, cycle int, due_date date, min_payment decimal(19,4), paid_before_due decimal(19,4)")
    runs = analytics.minimum_payment_history(made, dt.date(2024, 1, 1)).orderBy("cycle").collect()
    assert [(r.cycle, r.run_first_cycle, r.run_length) for r in runs] == [(2, 2, 1), (3, 2, 2), (5, 5, 1), (8, 8, 1), (9, 8, 2), (10, 8, 3)]


def test_simulated_tariffs_equal_a_replay_under_that_type(tables, led):
    rows = tariffs.tariff_simulation(led).collect()
    own = {r.master_code: r.balance for r in rows if r.is_current}
    assert own == {p.master_code: p.balance for p in led.positions.collect()}
    assert len(rows) == 3 * len(own)
    renamed = F.when(F.trim("account_type").isin("Oro", "Platino", "Corporativo"), "Platino").otherwise(F.col("account_type"))
    other = Ledger(tables.with_feed(master_events=tables.master_events.withColumn("account_type", renamed)))
    charges = dict(other.charges.groupBy("master_code").agg(F.sum("amount")).collect())
    want = {p.master_code: (p.balance, charges.get(p.master_code, 0)) for p in other.positions.collect()}
    assert {r.master_code: (r.balance, r.total_charges) for r in rows if r.account_type == "Platino"} == want


def test_later_records_do_not_change_a_risk(tables, led):
    cutoff, seen = dt.date(2023, 8, 1), dt.date(2023, 10, 1)

    def scored(ledger: Ledger) -> dict:
        rows = risk.missed_payment_risk(ledger.statements, dt.date(2023, 12, 31), cutoff)
        return {(r.master_code, r.cycle): r.risk for r in rows.filter(F.col("start_date") <= F.lit(seen)).collect()}

    full = scored(led)
    assert scored(Ledger(tables.filter_feed(F.col("op_date") < F.lit(seen)), as_of=led.as_of)) == full
    assert len(full) > 20 and len(set(full.values())) > 10 and all(0 <= r <= 1 for r in full.values())
    nothing = risk.missed_payment_risk(led.statements, led.as_of, dt.date(2022, 1, 1))
    assert nothing.select("risk").distinct().count() == 1


def test_corrections_lead_from_the_stored_to_the_full_ledger(tables, led):
    late = F.coalesce(F.col("op_date") < file_day(F.col("source_file")), F.lit(False))
    on_time = tables.filter_feed(~late)
    balances = [{p.master_code: p.balance for p in x.positions.collect()} for x in (Ledger(on_time, led.as_of), led)]
    want = {m: (balances[0].get(m, 0), balances[1].get(m, 0)) for m in {*balances[0], *balances[1]}}
    rows = late_record_corrections(tables).collect()
    assert {r.master_code: (r.stored_balance, r.restated_balance) for r in rows} == {m: b for m, b in want.items() if b[0] != b[1]}
    assert rows and all(r.correction == r.restated_balance - r.stored_balance for r in rows)
    assert late_record_corrections(on_time).count() == 0


def test_months_of_receivables_add_up(led):
    rows = analytics.receivables_rollforward(led.postings, led.masters, led.as_of).orderBy("account_type", "month").collect()
    closing = {}
    for r in rows:
        assert r.opening_balance == closing.get(r.account_type, 0)
        closing[r.account_type] = r.closing_balance
        assert r.closing_balance == r.opening_balance + r.purchases + r.withdrawals + r.payments + r.reissues + r.interest + r.fees
    assert sum(closing.values()) == led.positions.agg(F.sum("balance")).first()[0]


def test_dormant_accounts(led):
    last = dict(led.resolved.groupBy("master_code").agg(F.max("op_date")).collect())
    since = led.as_of - dt.timedelta(20)
    want = {m.master_code: last.get(m.master_code) for m in led.masters.collect()
            if m.opened_on <= since and last.get(m.master_code, since) <= since}
    rows = analytics.dormant_accounts(led.masters, led.resolved, led.positions, led.as_of, 20).collect()
    assert {r.master_code: r.last_movement_on for r in rows} == want and want


def test_debt_is_settled_oldest_first(led):
    rows = defaultdict(list)
    for p in led.postings.orderBy("op_date", "phase", "seq").collect():
        rows[p.master_code].append(p)
    want = {}
    for master, posted in rows.items():
        money, ages = sum(-p.signed_amount for p in posted if p.signed_amount < 0), [Decimal(0)] * 4
        since = None
        for p in posted:
            if p.signed_amount > 0:
                settled = min(money, p.signed_amount)
                money -= settled
                if settled < p.signed_amount:
                    since = since or p.op_date
                    ages[min(max((led.as_of - p.op_date).days - 1, 0) // 30, 3)] += p.signed_amount - settled
        if since:
            want[master] = (sum(ages), since, *ages)
    got = {r.master_code: tuple(r)[1:] for r in analytics.receivables_ageing(led.postings, led.as_of).collect()}
    assert got == want and len({bool(x) for row in want.values() for x in row[2:]}) == 2
    assert {m: r[0] for m, r in got.items()} == {p.master_code: p.balance for p in led.positions.collect() if p.balance > 0}


def test_merchants_where_stolen_cards_were_used(led):
    # Thefts made up for the test: every fifth card.
    theft = F.when(F.crc32("card_code") % 5 == 0, "Recuperacion por Robo")
    cards = led.cards.withColumn("invalidation_motive", theft)
    stolen = {c.card_code for c in cards.collect() if c.invalidation_motive}
    late, at = {s.seq for s in led.suspicious.collect()}, defaultdict(set)
    for r in led.resolved.collect():
        name = " ".join(unicodedata.normalize("NFC", (r.description or "").lower()).split())
        if r.movement_type == "Compra" and name and r.seq not in late:
            at[name].add(r.card_code)
    used = set().union(*at.values())
    usual = len(used & stolen) / len(used)
    want = {name: (len(c), len(c & stolen), pytest.approx(len(c & stolen) / len(c) / usual)) for name, c in at.items() if c & stolen}
    rows = analytics.compromised_merchants(led.resolved, led.suspicious, cards).collect()
    assert {r.merchant: (r.n_cards, r.n_stolen, r.lift) for r in rows} == want and want
