"""Corrections for records that arrived too late and were rejected."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.columns import file_day, zero
from cardledger.plans.ledger import Ledger
from cardledger.schemas import MONEY
from cardledger.sources.tables import Tables


def _differing(a: DataFrame, b: DataFrame, columns: list[str]) -> DataFrame:
    """Masters with a row that only one of two tables holds."""
    rows = a.select("master_code", *columns).unionByName(b.select("master_code", *columns))
    return rows.groupBy("master_code", *columns).count().filter("count = 1").select("master_code")


def touched_masters(stored: Ledger, restated: Ledger, late: DataFrame) -> DataFrame:
    """The masters whose balance ``late`` movements, or other accounts and cards, can change.

    Holders, accounts and cards are few next to movements, so they are
    accepted in both ledgers and compared.  A movement outside these masters
    has the same card, account and billing in both.
    """
    cards = restated.cards.unionByName(stored.cards).select("card_code", "master_code").distinct()
    parts = [
        _differing(stored.masters, restated.masters, ["opened_on", "account_type"]),
        _differing(stored.additionals, restated.additionals, ["account_code", "opened_on"]),
        _differing(stored.cards, restated.cards, ["card_code", "account_code", "issued_on", "issued_seq", "replaces"]),
        late.select(F.trim("card_code").alias("card_code")).distinct().join(cards, "card_code").select("master_code"),
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


def late_record_corrections(tables: Tables, cycle: str = "30d", rate_mode: str = "multiply") -> DataFrame:
    """By how much each master's balance is off because late records were left out.

    A record is late if its file is of a later day than it.  Only the masters
    that such records can reach are billed, once without and once with them.
    """
    late = F.coalesce(F.col("op_date") < file_day(F.col("source_file")), F.lit(False))
    restated = Ledger(tables, cycle=cycle, rate_mode=rate_mode)
    stored = Ledger(tables.filter_feed(~late), restated.as_of, cycle, rate_mode)
    touched = touched_masters(stored, restated, tables.movement_events.filter(late))
    before, after = (led.limited_to(touched).positions.select("master_code", F.col("balance").alias(name))
                     for led, name in ((stored, "stored_balance"), (restated, "restated_balance")))
    both = before.join(after, "master_code", "full").select(
        "master_code", *[F.coalesce(c, zero()).alias(c) for c in ("stored_balance", "restated_balance")])
    correction = (F.col("restated_balance") - F.col("stored_balance")).cast(MONEY)
    return both.withColumn("correction", correction).filter("correction != 0")
