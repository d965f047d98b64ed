"""Portfolio reports and ledger checks built on the ledger tables."""

from __future__ import annotations

import datetime as dt
import unicodedata
from functools import reduce
from operator import add

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions import names as N
from cardledger.functions.columns import zero
from cardledger.schemas import MONEY
from cardledger.session import materialize


def holder_portfolio(holders: DataFrame, accounts: DataFrame, cards: DataFrame,
                     positions: DataFrame, as_of: dt.date) -> DataFrame:
    """Per holder: accounts held, cards still active, and their masters' balances."""
    held = accounts.select("account_code", "is_master",
                           F.col("holder_document").alias("document_value"))
    counts = held.groupBy("document_value").agg(
        F.count_if("is_master").alias("n_master"),
        F.count_if(~F.col("is_master")).alias("n_additional"))
    active = (cards.filter(F.col("invalidated_on").isNull() |
                           (F.col("invalidated_on") > F.lit(as_of)))
              .groupBy("account_code").agg(F.count("*").alias("_cards")))
    card_counts = (held.join(active, "account_code")
                   .groupBy("document_value").agg(F.sum("_cards").alias("n_active_cards")))
    balances = (held.filter("is_master")
                .join(positions.select(F.col("master_code").alias("account_code"), "balance"),
                      "account_code")
                .groupBy("document_value").agg(F.sum("balance").alias("master_balance")))
    return (holders.select("document_value")
            .join(counts, "document_value", "left")
            .join(card_counts, "document_value", "left")
            .join(balances, "document_value", "left")
            .select("document_value",
                    F.coalesce("n_master", F.lit(0)).cast("bigint").alias("n_master"),
                    F.coalesce("n_additional", F.lit(0)).cast("bigint").alias("n_additional"),
                    F.coalesce("n_active_cards", F.lit(0)).cast("bigint").alias("n_active_cards"),
                    F.coalesce("master_balance", zero()).cast(MONEY).alias("master_balance")))


def fee_revenue_by_month(charges: DataFrame, masters: DataFrame) -> DataFrame:
    """Closing charges by account type, closing month and charge type."""
    return (charges.join(masters.select("master_code", "account_type"), "master_code")
            .groupBy("account_type", F.trunc("close_date", "month").alias("close_month"),
                     "movement_type")
            .agg(F.count("*").alias("n_charges"), F.sum("amount").cast(MONEY).alias("total")))


def delinquent_accounts(statements: DataFrame, charges: DataFrame) -> DataFrame:
    """Masters whose latest closed statements carried a penalty, with the run length."""
    penalties = charges.filter(F.col("seq") == 2).select(
        "master_code", "cycle", F.col("amount").alias("_penalty"))
    closed = (statements.filter("is_closed").select("master_code", "cycle")
              .join(penalties, ["master_code", "cycle"], "left"))
    per_master = closed.groupBy("master_code").agg(
        F.max("cycle").alias("last_cycle"),
        F.max(F.when(F.col("_penalty").isNull(), F.col("cycle"))).alias("_last_clean"),
        F.max_by("_penalty", "cycle").alias("last_penalty"))
    return (per_master
            .withColumn("run_length",
                        (F.col("last_cycle") - F.coalesce("_last_clean", F.lit(0))).cast("int"))
            .filter(F.col("run_length") >= 1)
            .select("master_code", F.col("last_cycle").cast("int"), "run_length",
                    F.col("last_penalty").cast(MONEY)))


def top_spending_accounts(assigned: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` masters with the most purchases in each calendar month.

    Ties go to the smaller master code.  The filter on ``row_number`` lets
    Spark keep only each task's top rows before the shuffle by month.
    """
    spend = (assigned.filter(F.col("movement_type") == N.PURCHASE)
             .groupBy(F.trunc("op_date", "month").alias("month"), "master_code")
             .agg(F.sum("amount").cast(MONEY).alias("total_purchases"),
                  F.count("*").alias("n_purchases")))
    order = Window.partitionBy("month").orderBy(F.desc("total_purchases"), "master_code")
    return (spend.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= limit)
            .select("month", F.col("rank").cast("int"), "master_code", "total_purchases",
                    "n_purchases"))


def suspicious_by_card(cards: DataFrame, suspicious: DataFrame) -> DataFrame:
    """Per invalidated card: motive, date, and its uses afterwards."""
    uses = suspicious.groupBy("card_code").agg(
        F.count("*").alias("n_after"), F.sum("amount").alias("total_after"),
        F.max("op_date").alias("last_use"))
    return (cards.filter(F.col("invalidated_on").isNotNull())
            .select("card_code", "invalidation_motive", "invalidated_on")
            .join(uses, "card_code", "left")
            .select("card_code", "invalidation_motive", "invalidated_on",
                    F.coalesce("n_after", F.lit(0)).cast("bigint").alias("n_after"),
                    F.coalesce("total_after", zero()).cast(MONEY).alias("total_after"),
                    "last_use"))


# What two posts of one purchase have in common.
SAME_POST = ["card_code", "amount", "reference", "op_date"]


def double_post_candidates(resolved: DataFrame) -> DataFrame:
    """Accepted movements that repeat an earlier one: same card, amount, reference and day.

    The feed sometimes posts one purchase twice under a later ``seq``.  Both
    posts stay in the ledger; this lists every post after the first of its
    group with the group's first ``seq`` and size, for review.  Groups are
    aggregated on all four keys (partial aggregation first), and only the
    groups with repeats are joined back, so a hot card's rows are never
    gathered in one task.
    """
    keys = SAME_POST
    repeated = (resolved.groupBy(*keys)
                .agg(F.count("*").alias("n_posts"), F.min("seq").alias("first_seq"))
                .filter(F.col("n_posts") > 1)
                .select(*[F.col(k).alias(f"_{k}") for k in keys], "n_posts", "first_seq"))
    # A missing reference repeats like any other value.
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    cond = same[0]
    for c in same[1:]:
        cond = cond & c
    return (resolved.join(repeated, cond)
            .filter(F.col("seq") > F.col("first_seq"))
            .select("master_code", "op_date", "seq", "card_code", "amount", "reference",
                    "first_seq", F.col("n_posts").cast("bigint")))


def approx_active_cards_by_month(resolved: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct cards used per month (HyperLogLog++, mergeable)."""
    return (resolved.groupBy(F.trunc("op_date", "month").alias("month"))
            .agg(F.approx_count_distinct("card_code", rsd).alias("active_cards")))


def approx_balance_quantiles(statements: DataFrame, masters: DataFrame,
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of closing balances per type."""
    q = F.percentile_approx("closing_balance", [0.5, 0.9, 0.99], accuracy)
    return (statements.filter("is_closed").select("master_code", "closing_balance")
            .join(masters.select("master_code", "account_type"), "master_code")
            .groupBy("account_type").agg(q.alias("_q"))
            .select("account_type", *[F.col("_q")[i].cast(MONEY).alias(n)
                                      for i, n in enumerate(("p50", "p90", "p99"))]))


def over_limit_accounts(positions: DataFrame, masters: DataFrame) -> DataFrame:
    """Masters whose balance exceeds their stored (never enforced) credit limit."""
    return (positions.join(masters.select("master_code", "account_type", "credit_limit"),
                           "master_code")
            .filter(F.col("balance") > F.col("credit_limit"))
            .select("master_code", "account_type", "credit_limit", "balance",
                    (F.col("balance") - F.col("credit_limit")).cast(MONEY).alias("excess")))


def payment_due_notices(statements: DataFrame) -> DataFrame:
    """Every open statement's due date, minimum and what was paid towards it.

    A statement already carries the payments made by its due date, up to the
    last day processed.
    """
    paid = F.coalesce("paid_before_due", zero()).cast(MONEY)
    return statements.filter(~F.col("is_closed")).select(
        "master_code", "cycle", "due_date", "opening_balance", "min_payment", paid.alias("paid_to_date"),
        F.greatest(F.col("min_payment") - paid, zero()).cast(MONEY).alias("remaining"))


def statement_reconciliation(statements: DataFrame, activity: DataFrame,
                             charges: DataFrame) -> DataFrame:
    """Each closed statement: opening + movements + charges against its closing."""
    charge_sums = charges.groupBy("master_code", "cycle").agg(F.sum("amount").alias("_charges"))
    nxt = statements.select("master_code", (F.col("cycle") - 1).alias("cycle"),
                            F.col("opening_balance").alias("_next_opening"))
    closed = (statements.filter("is_closed")
              .select("master_code", "cycle", "opening_balance", "closing_balance")
              .join(activity.select("master_code", "cycle", "movements_net"),
                    ["master_code", "cycle"], "left")
              .join(charge_sums, ["master_code", "cycle"], "left")
              .join(nxt, ["master_code", "cycle"], "left"))
    net = F.coalesce("movements_net", zero())
    charged = F.coalesce("_charges", zero())
    return closed.select(
        "master_code", "cycle", "opening_balance", net.cast(MONEY).alias("movements_net"),
        charged.cast(MONEY).alias("charges"), "closing_balance",
        (F.col("opening_balance") + net + charged - F.col("closing_balance")).cast(MONEY)
        .alias("difference"),
        (F.col("_next_opening") - F.col("closing_balance")).cast(MONEY)
        .alias("next_opening_gap"))


def interest_balance_check(statements: DataFrame, interest_movements: DataFrame) -> DataFrame:
    """Per closed cycle and interest kind: accruals against the redemption."""
    sums = interest_movements.groupBy("master_code", "cycle", "kind").agg(
        F.sum(F.when(F.col("entry") == "accrual", F.col("amount"))).alias("_accrued"),
        F.sum(F.when(F.col("entry") == "redemption", F.col("amount"))).alias("_redeemed"))
    kinds = F.explode(F.array(F.lit("current"), F.lit("penalty"))).alias("kind")
    closed = statements.filter("is_closed").select("master_code", "cycle", kinds)
    accrued = F.coalesce("_accrued", zero()).cast(MONEY)
    redeemed = F.coalesce("_redeemed", zero()).cast(MONEY)
    return (closed.join(sums, ["master_code", "cycle", "kind"], "left")
            .select("master_code", "cycle", "kind", accrued.alias("accrued"),
                    redeemed.alias("redeemed"), (accrued - redeemed).cast(MONEY).alias("gap")))


def ledger_control_totals(led) -> DataFrame:
    """One row of control totals showing how far each billing branch reached.

    Each total is a one-row aggregate of its own table; the totals are stacked
    as ``(name, value)`` rows and pivoted into one row, so no table is joined
    to another and nothing is collected.
    """
    charges = led.charges
    closed = led.statements.filter("is_closed")
    last_closed = (closed.groupBy("master_code")
                   .agg(F.max_by("closing_balance", "cycle").alias("last_closing")))
    accruals = led.current_accruals.select("kind").unionByName(
        led.penalty_accruals.select("kind"))

    def count(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count("*").cast("decimal(38,4)").alias("value")) \
            .select(F.lit(name).alias("name"), "value")

    parts = [
        count("n_masters", led.masters),
        count("n_additional", led.additionals),
        count("n_movements", led.assigned),
        count("n_reissues", led.cards.filter(F.col("replaces").isNotNull())),
        count("n_rejected", led.rejects),
        count("n_suspicious", led.suspicious),
        count("n_closed", closed),
        count("n_interest_charged", charges.filter(F.col("seq") == 1)),
        count("n_penalty", charges.filter(F.col("seq") == 2)),
        count("n_atm_fee", charges.filter(F.col("seq") == 6)),
        count("n_branch_fee", charges.filter(F.col("seq") == 7)),
        count("n_below_zero", closed.filter(F.col("closing_balance") < 0)),
        count("n_regular_accruals", accruals.filter(F.col("kind") == "current")),
        count("n_penalty_accruals", accruals.filter(F.col("kind") == "penalty")),
        last_closed.agg(F.coalesce(F.sum("last_closing"), zero()).cast("decimal(38,4)")
                        .alias("value"))
        .select(F.lit("last_closing_sum").alias("name"), "value"),
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return stacked.agg(*[
        F.max(F.when(F.col("name") == n, F.col("value"))).cast(
            MONEY if n == "last_closing_sum" else "bigint").alias(n)
        for n in CONTROL_TOTALS])


CONTROL_TOTALS = ["n_masters", "n_additional", "n_movements", "n_reissues", "n_rejected",
                  "n_suspicious", "n_closed", "n_interest_charged", "n_penalty", "n_atm_fee",
                  "n_branch_fee", "n_below_zero", "n_regular_accruals", "n_penalty_accruals",
                  "last_closing_sum"]


SPENDING_TYPES = [N.PURCHASE, N.ATM_WITHDRAWAL, N.BRANCH_WITHDRAWAL]


def unusual_spending(resolved: DataFrame, days: int = 90, at_least: int = 10,
                     factor: int = 10) -> DataFrame:
    """Purchases and withdrawals above ``factor`` times what the account usually spends.

    Usual is the mean of the account's movements of that type on the ``days``
    days before, of which there must be ``at_least`` some.  It comes from one
    row per account, type and day, so a hot account's window stays short and
    its movements are joined day by day.
    """
    spent = resolved.filter(F.col("movement_type").isin(SPENDING_TYPES))
    key = ["account_code", "movement_type", "op_date"]
    daily = spent.groupBy(*key).agg(F.count("*").alias("n"), F.sum("amount").alias("total"))
    before = (Window.partitionBy("account_code", "movement_type").orderBy(F.unix_date("op_date"))
              .rangeBetween(-days, -1))
    usual = (daily.select(*key, F.sum("n").over(before).alias("n_before"),
                          F.sum("total").over(before).alias("_total"))
             .filter(F.col("n_before") >= at_least))
    return (spent.join(usual, key)
            .filter(F.col("amount") * F.col("n_before") > F.col("_total") * factor)
            .select("master_code", "account_code", "card_code", "movement_type", "op_date", "seq",
                    "amount", "description", "n_before",
                    F.round(F.col("_total") / F.col("n_before"), 4).cast(MONEY).alias("average_before")))


def minimum_payment_history(statements: DataFrame, as_of: dt.date) -> DataFrame:
    """Every statement whose minimum payment was missed, with the run of misses it belongs to."""
    missed = statements.filter((F.col("due_date") < F.lit(as_of))
                               & (F.col("paid_before_due") < F.col("min_payment")))
    place = F.row_number().over(Window.partitionBy("master_code").orderBy("cycle"))
    # Consecutive cycles keep the same distance to their place among the misses.
    run = Window.partitionBy("master_code", "_run").orderBy("cycle").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (missed.withColumn("_run", F.col("cycle") - place)
            .select("master_code", "cycle", "due_date", F.col("min_payment").alias("owed"),
                    F.col("paid_before_due").alias("paid"),
                    (F.col("min_payment") - F.col("paid_before_due")).cast(MONEY).alias("shortfall"),
                    F.min("cycle").over(run).alias("run_first_cycle"),
                    F.count("*").over(run).cast("int").alias("run_length")))


def dormant_accounts(masters: DataFrame, movements: DataFrame, positions: DataFrame,
                     as_of: dt.date, days: int = 90) -> DataFrame:
    """Masters open for ``days`` days that had no movement on any card in that time."""
    since = F.date_sub(F.lit(as_of), days)
    last = movements.groupBy("master_code").agg(F.max("op_date").alias("last_movement_on"))
    return (masters.filter(F.col("opened_on") <= since).join(last, "master_code", "left")
            .filter(F.col("last_movement_on").isNull() | (F.col("last_movement_on") <= since))
            .join(positions.select("master_code", "balance"), "master_code")
            .select("master_code", "opened_on", "last_movement_on", "balance"))


def receivables_rollforward(movements: DataFrame, masters: DataFrame, as_of: dt.date) -> DataFrame:
    """Money owed per account type from month to month, with what changed it, idle months included."""
    kinds = {
        "purchases": [N.PURCHASE], "withdrawals": [N.ATM_WITHDRAWAL, N.BRANCH_WITHDRAWAL],
        "payments": N.PAYMENT_TYPES, "reissues": N.REISSUE_TYPES,
        "interest": [N.CURRENT_INTEREST_CHARGE, N.PENALTY_INTEREST_CHARGE],
        "fees": [N.SERVICE_CHARGE, N.ATM_OVERUSE_CHARGE, N.BRANCH_OVERUSE_CHARGE]}
    month = ["account_type", "month"]
    posted = (movements.join(masters.select("master_code", "account_type"), "master_code")
              .groupBy("account_type", F.trunc("op_date", "month").alias("month"))
              .agg(*[F.sum(F.when(F.col("movement_type").isin(types), F.col("signed_amount"))).alias(name)
                     for name, types in kinds.items()]))
    months = (masters.groupBy("account_type").agg(F.trunc(F.min("opened_on"), "month").alias("_first"))
              .select("account_type", F.explode(F.sequence(
                  "_first", F.trunc(F.lit(as_of), "month"), F.expr("interval 1 month"))).alias("month")))
    rows = months.join(posted, month, "left").select(
        *month, *[F.coalesce(name, zero()).cast(MONEY).alias(name) for name in kinds])
    change = reduce(add, [F.col(name) for name in kinds])
    so_far = Window.partitionBy("account_type").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    closed = F.sum(change).over(so_far)
    return rows.select(*month, (closed - change).cast(MONEY).alias("opening_balance"), *kinds,
                       closed.cast(MONEY).alias("closing_balance"))


# Upper end in days of each age that debt is split by; the last is open.
AGES = {"unpaid_0_30": 30, "unpaid_31_60": 60, "unpaid_61_90": 90, "unpaid_over_90": None}


def receivables_ageing(postings: DataFrame, as_of: dt.date) -> DataFrame:
    """Each indebted master's unpaid debt by the days it has stood.

    Repayments settle debt oldest first, so what is unpaid of a day is what the
    debt through that day exceeds all repayments by, at most the day's own debt.
    One row per master and day is enough for that, however busy the account.
    """
    amount = F.col("signed_amount")
    daily = postings.groupBy("master_code", "op_date").agg(
        F.sum(F.greatest(amount, zero())).alias("_debt"), F.sum(F.greatest(-amount, zero())).alias("_repaid"))
    master = Window.partitionBy("master_code")
    so_far = master.orderBy("op_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = F.sum("_debt").over(so_far) - F.sum("_repaid").over(master)
    unpaid = (daily.select("master_code", "op_date", F.least(left, "_debt").alias("_unpaid"),
                           F.datediff(F.lit(as_of), "op_date").alias("_age"))
              .filter(F.col("_unpaid") > 0))
    sums, above = [], -1
    for name, through in AGES.items():
        within = (F.col("_age") > above) & (F.lit(True) if through is None else F.col("_age") <= through)
        sums.append(F.coalesce(F.sum(F.when(within, F.col("_unpaid"))), zero()).cast(MONEY).alias(name))
        above = through
    return unpaid.groupBy("master_code").agg(
        F.sum("_unpaid").cast(MONEY).alias("balance"), F.min("op_date").alias("unpaid_since"), *sums)


def merchant_name(description: str) -> Column:
    """A merchant's text in lower case, composed Unicode form and single spaces."""
    @F.pandas_udf("string")  # defined here so that executors need not have this package
    def plain(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: " ".join(unicodedata.normalize("NFC", text.lower()).split()))

    return plain(description)


def compromised_merchants(resolved: DataFrame, suspicious: DataFrame, cards: DataFrame) -> DataFrame:
    """Merchants where cards later reported stolen were used, and how far above their usual share.

    Uses after a card's invalidation do not count.  Movements shrink to distinct
    pairs of card and description before anything else, and each description is
    normalized once (Spark has no function for Unicode forms).
    """
    stolen = cards.filter(F.col("invalidation_motive") == N.THEFT_REISSUE).select(
        "card_code", F.lit(True).alias("_stolen"))
    used = (resolved.filter((F.col("movement_type") == N.PURCHASE) & F.col("description").isNotNull())
            .join(suspicious.select("master_code", "seq"), ["master_code", "seq"], "left_anti")
            .select("card_code", "description").distinct())
    names = used.select("description").distinct().withColumn("merchant", merchant_name("description"))
    visits = materialize(used.join(names.filter("merchant != ''"), "description").select("card_code", "merchant").distinct()
                         .join(stolen, "card_code", "left"))
    share = visits.groupBy("card_code").agg(F.max("_stolen").alias("_stolen")).agg(
        F.count("_stolen").alias("stolen"), F.count("*").alias("cards")).first()
    n_cards, n_stolen = F.col("n_cards"), F.col("n_stolen")
    return (visits.groupBy("merchant").agg(F.count("*").alias("n_cards"), F.count("_stolen").alias("n_stolen"))
            .filter(n_stolen > 0)
            .select("merchant", "n_cards", "n_stolen",
                    (n_stolen / n_cards / F.lit(share.stolen / max(share.cards, 1))).alias("lift")))
