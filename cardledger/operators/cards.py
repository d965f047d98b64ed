"""Physical cards: issue, replacement chains, fees, expiry and the card charges go to."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions import names as N
from cardledger.schemas import MONEY
from cardledger.session import materialize

CARD_TABLE_COLUMNS = ["card_code", "account_code", "master_code", "expiry_month",
                      "expiry_year", "issued_on", "issued_seq", "replaces", "invalidated_on",
                      "invalidated_seq", "invalidation_motive"]


def issue_cards(decided_cards: DataFrame) -> DataFrame:
    """Accepted card records; a day's cards precede its movements (seq -1)."""
    return decided_cards.filter(F.col("reason").isNull()).select(
        "card_code", "account_code", "master_code", "expiry_month", "expiry_year",
        F.col("op_date").alias("issued_on"), F.lit(-1).cast("bigint").alias("issued_seq"))


def reissue_cards(card_table: DataFrame) -> DataFrame:
    """The full card table: issued cards and replacements with invalidations."""
    return card_table.select(*CARD_TABLE_COLUMNS)


def card_lineage(cards: DataFrame) -> DataFrame:
    """Every card with the root card of its replacement chain and its depth.

    Pointer doubling: each round replaces a card's ancestor by the ancestor's
    ancestor, so a chain of length n settles in about log2(n) rounds, each a
    join of the card table with itself.
    """
    links = materialize(cards.select(
        "card_code", F.col("replaces").alias("ancestor"),
        F.when(F.col("replaces").isNull(), 0).otherwise(1).alias("depth")))
    while True:
        step = links.select(F.col("card_code").alias("ancestor"),
                            F.col("ancestor").alias("_next"), F.col("depth").alias("_add"))
        moved = links.join(step, "ancestor", "left")
        open_links = moved.filter(F.col("_next").isNotNull()).limit(1).count()
        if open_links == 0:
            break
        links = materialize(moved.select(
            "card_code",
            F.when(F.col("_next").isNotNull(), F.col("_next"))
            .otherwise(F.col("ancestor")).alias("ancestor"),
            (F.col("depth") + F.coalesce(F.col("_add"), F.lit(0))).alias("depth")))
    roots = cards.select(F.col("card_code").alias("root_card"), "account_code")
    return (links.select("card_code", F.coalesce("ancestor", "card_code").alias("root_card"),
                         F.col("depth").cast("int").alias("depth"))
            .join(roots, "root_card")
            .select("card_code", "root_card", "depth", "account_code"))


def card_fees(movements: DataFrame, accounts: DataFrame, terms: DataFrame) -> DataFrame:
    """Price each accepted reissue at the master or additional tariff.

    Loss and theft pay the replacement rule, renewal the renewal rule.  The
    fee goes into the statement's debits only; the balance moves by the
    movement's own amount.
    """
    reissues = movements.filter(F.col("movement_type").isin(N.REISSUE_TYPES))
    tariffs = terms.select("account_code", "master_replacement_fee",
                           "additional_replacement_fee", "master_renewal_fee",
                           "additional_renewal_fee")
    master = F.col("is_master")
    replacement = F.col("movement_type").isin(N.REPLACEMENT_TYPES)
    fee = (F.when(replacement & master, F.col("master_replacement_fee"))
           .when(replacement, F.col("additional_replacement_fee"))
           .when(master, F.col("master_renewal_fee"))
           .otherwise(F.col("additional_renewal_fee")))
    return (reissues.join(accounts.select("account_code", "is_master"), "account_code")
            .join(tariffs, "account_code")
            .select("master_code", "op_date", "seq", "card_code", "account_code",
                    "movement_type", fee.cast(MONEY).alias("fee"),
                    *(["cycle"] if "cycle" in movements.columns else [])))


def expired_cards(cards: DataFrame, as_of: dt.date) -> DataFrame:
    """Cards whose expiry month ended before ``as_of``; invalid ones included."""
    end = F.last_day(F.make_date(F.col("expiry_year"), F.col("expiry_month"), F.lit(1)))
    return (cards.filter(end < F.lit(as_of))
            .select("card_code", "account_code", "expiry_month", "expiry_year"))


def latest_card(cycles: DataFrame, cards: DataFrame) -> DataFrame:
    """The master's own newest card at each close: charges are booked to it.

    Newest is the greatest ``(issued_on, issued_seq, card_code)`` issued on or
    before the closing day, whether or not it was invalidated since.  This is
    an as-of look-up done without pairing cycles with cards: cards are first
    reduced to the newest per master and issue day, then a window over each
    master's days carries the newest card forward to every close (an issue on
    the closing day sorts before the close).
    """
    own = cards.filter(F.col("account_code") == F.col("master_code"))
    per_day = (own.groupBy("master_code", F.col("issued_on").alias("day"))
               .agg(F.max(F.struct("issued_on", "issued_seq", "card_code")).alias("best")))
    closes = cycles.filter("is_closed").select("master_code", "cycle", "close_date")
    events = (per_day.select("master_code", "day", F.lit(0).alias("kind"), "best",
                             F.lit(None).cast("int").alias("cycle"))
              .unionByName(closes.select("master_code", F.col("close_date").alias("day"),
                                         F.lit(1).alias("kind"),
                                         F.lit(None).cast(per_day.schema["best"].dataType)
                                         .alias("best"),
                                         F.col("cycle").cast("int").alias("cycle"))))
    so_far = Window.partitionBy("master_code").orderBy("day", "kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (events.withColumn("_newest", F.last("best", ignorenulls=True).over(so_far))
            .filter(F.col("kind") == 1)
            .select("master_code", "cycle", F.col("day").alias("close_date"),
                    F.col("_newest.card_code").alias("card_code")))
