"""Double-post candidates against a brute-force search over the accepted movements."""

from __future__ import annotations

from collections import defaultdict

from cardledger import jobs
from cardledger.operators.analytics import double_post_candidates


def test_double_posts_match_brute_force(spark, data_dir):
    for folder in ("odd", "sf0.01"):
        led = jobs.ledger(spark, f"{data_dir}/{folder}")
        rows = led.resolved.select("master_code", "op_date", "seq", "card_code", "amount",
                                   "reference").collect()
        groups = defaultdict(list)
        for r in rows:
            groups[(r["card_code"], r["amount"], r["reference"], r["op_date"])].append(r)
        want = set()
        for members in groups.values():
            if len(members) > 1:
                first = min(m["seq"] for m in members)
                want |= {(m["seq"], first, len(members)) for m in members if m["seq"] > first}
        got = {(r["seq"], r["first_seq"], r["n_posts"])
               for r in double_post_candidates(led.resolved).collect()}
        assert got == want
        assert want, folder
