"""Logins: administrators win a shared username, and the earlier holder wins between holders.

Names, documents and usernames here are made up for the test.
"""

from __future__ import annotations

from cardledger.plans.ledger import Ledger
from tests.feeds import D, FeedBuilder


def test_username_conflicts(spark):
    b = FeedBuilder()
    b.holder(D(2023, 1, 1), "1", "First", "shared")
    b.holder(D(2023, 1, 2), "2", "Second", "shared")
    b.holder(D(2023, 1, 2), "3", "Third", "admin")      # also an administrator's name
    b.holder(D(2023, 1, 3), "4", "Fourth", None)
    b.holder(D(2023, 1, 3), "5", "  Fifth  ", " padded ")
    led = Ledger(b.tables(spark), as_of=D(2023, 1, 5))
    users = {r["username"]: (r["role"], r["document_value"]) for r in led.users.collect()}
    assert users["shared"] == ("Targeta Habiente", "1")
    assert users["admin"] == ("Administrador", None)
    assert users["padded"] == ("Targeta Habiente", "5")
    assert None not in users and len(users) == 3
    holders = {r["document_value"]: r for r in led.holders.collect()}
    assert holders["5"]["name"] == "Fifth" and holders["4"]["username"] is None
