"""Groups of holders tied through shared accounts, against a plain union of sets."""

from __future__ import annotations

import random
from decimal import Decimal

from cardledger.operators.exposure import connected_exposure, connected_groups
from cardledger.plans.ledger import Ledger
from cardledger.sources.tables import read_tables


def merged(nodes, ties) -> dict:
    group = {n: {n} for n in nodes}
    for a, b in ties:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for n in group[b]:
                group[n] = group[a]
    return group


def test_chains_and_hubs_become_one_group_each(spark):
    # Ties made up for the test: a long chain in mixed order, a hub, a pair that repeats and a tie to itself.
    chain = [f"c{n:02}" for n in range(40)]
    random.Random(3).shuffle(chain)
    ties = [*zip(chain, chain[1:]), *[("hub", f"h{n}") for n in range(30)], ("x", "y"), ("y", "x"), ("x", "y"), ("z", "z")]
    want = {n: min(g) for n, g in merged({n for t in ties for n in t}, ties).items() if n != min(g)}
    assert dict(connected_groups(spark.createDataFrame(ties, "node string, other string")).collect()) == want
    assert connected_groups(spark.createDataFrame([], "node string, other string")).count() == 0


def test_exposure_of_connected_holders(spark, data_dir):
    led = Ledger(read_tables(spark, f"{data_dir}/sf0.001", with_requests=False))
    masters = {m.master_code: m for m in led.masters.collect()}
    debt = {p.master_code: max(p.balance, Decimal(0)) for p in led.positions.collect()}
    groups = merged([h.document_value for h in led.holders.collect()],
                    [(a.holder_document, masters[a.master_code].holder_document) for a in led.additionals.collect()])
    want = {}
    for holder, group in groups.items():
        held = [m for m in masters.values() if m.holder_document in group]
        want[holder] = (min(group), len(group), len(held), sum(m.credit_limit for m in held), sum(debt[m.master_code] for m in held))
    rows = connected_exposure(led.holders, led.masters, led.additionals, led.positions).collect()
    assert {r.document_value: tuple(r)[1:] for r in rows} == want and len(rows) == len(want)
    assert max(len(g) for g in groups.values()) > 2
