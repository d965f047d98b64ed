"""Report requests answered in bulk, and the legacy interest formula, on the worked example.

Usernames, addresses and card codes here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from cardledger import jobs
from cardledger.plans.ledger import Ledger
from tests.feeds import worked_example

AS_OF = dt.date(2023, 3, 2)
TS = dt.datetime(2023, 3, 2, 9, 30)


def ledger_with_requests(spark, rate_mode="multiply"):
    requests = [
        (1, "master_account_movements", "u1", "10.0.0.1", "M1", None, TS),
        (2, "master_account_movements", "u1", "10.0.0.1", " M1 ", 2, TS),
        (3, "master_account_movements", "u2", "10.0.0.1", "A1", None, TS),
        (4, "card_movements", "u2", "10.0.0.1", "A1", 1, TS),
        (5, "card_movements", "u1", "10.0.0.1", "M1", None, TS),
        (6, "sub_account_statements", "u2", "10.0.0.1", "A2", None, TS),
        (7, "sub_account_statements", "u1", "10.0.0.1", "M1", None, TS),
    ]
    tables = worked_example().tables(spark, requests)
    return tables, Ledger(tables, as_of=AS_OF, rate_mode=rate_mode)


def test_divide_rate_mode_uses_the_legacy_formula(spark):
    _, led = ledger_with_requests(spark, rate_mode="divide")
    first_day = [r for r in led.current_accruals.collect() if r["op_date"] == dt.date(2023, 1, 1)]
    # balance 1000 at a rate of 3: 1000 / 3 / 3000 = 0.1111
    assert [r["amount"] for r in first_day] == [Decimal("0.1111")]


def test_audit_rows_are_appended_once(spark, data_dir, tmp_path):
    path, audit = f"{data_dir}/sf0.001", str(tmp_path / "audit")
    first = jobs.access_audit_log(spark, path, audit).count()
    assert jobs.access_audit_log(spark, path, audit).count() == first > 0
    assert jobs.access_audit_log(spark, path, audit).select("request_id").distinct().count() == first
