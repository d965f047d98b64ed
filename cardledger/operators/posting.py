"""Posting: statements that movements land on, counters, payments and sub-statements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions import names as N
from cardledger.functions.columns import close_of, cycle_of, due_of, zero
from cardledger.schemas import MONEY

COUNTER_COLUMNS = ["total_purchases", "n_purchases", "total_withdrawals", "n_withdrawals",
                   "total_payments", "n_payments", "total_debits", "n_debits",
                   "total_credits", "n_credits", "n_atm", "n_branch"]
SUB_COUNTER_COLUMNS = ["total_purchases", "n_purchases", "total_withdrawals", "n_withdrawals",
                       "total_debits", "n_atm", "n_branch"]


def assign_statement(resolved: DataFrame, type_terms: DataFrame,
                     cycle: str = "30d") -> DataFrame:
    """Put each accepted movement on its master's statement open on its ``op_date``.

    The customer's ``movement_date`` never moves a movement, so a back-dated
    purchase joins the open cycle and restates nothing.  The cycle, its close
    and its due date are arithmetic on the master's opening date, which the
    resolved movement already carries, so the only join is the broadcast of
    the per-type payment days (a fixed-size table).
    """
    days = F.broadcast(type_terms.select(F.col("account_type").alias("master_type"),
                                         "payment_days"))
    opened = F.col("master_opened_on")
    return (resolved.join(days, "master_type", "left")
            .withColumn("cycle", cycle_of(F.col("op_date"), opened, cycle))
            .withColumn("close_date", close_of(F.col("cycle"), opened, cycle))
            .withColumn("due_date", due_of(F.col("cycle"), opened, F.col("payment_days"),
                                           cycle))
            .drop("master_opened_on", "master_type", "payment_days"))


def _sum_if(cond: Column, value: Column | None = None) -> Column:
    if value is None:
        return F.count_if(cond).cast("bigint")
    return F.coalesce(F.sum(F.when(cond, value)), zero()).cast(MONEY)


def statement_totals(assigned: DataFrame) -> DataFrame:
    """Per ``(master, cycle)``: the 12 counters, on-time payments and the net.

    One partial-then-final aggregation over the movements; the fees of
    reissues are added afterwards from their own small table.
    """
    t = F.col("movement_type")
    amount = F.col("amount")
    purchase = t == N.PURCHASE
    withdrawal = t.isin(N.ATM_WITHDRAWAL, N.BRANCH_WITHDRAWAL)
    payment = t.isin(N.PAYMENT_TYPES)
    debit = purchase | withdrawal
    atm = t.isin(N.ATM_WITHDRAWAL, N.ATM_PAYMENT)
    branch = t.isin(N.BRANCH_WITHDRAWAL, N.BRANCH_PAYMENT)
    return (assigned.groupBy("master_code", "cycle").agg(
        _sum_if(purchase, amount).alias("total_purchases"),
        _sum_if(purchase).alias("n_purchases"),
        _sum_if(withdrawal, amount).alias("total_withdrawals"),
        _sum_if(withdrawal).alias("n_withdrawals"),
        _sum_if(payment, amount).alias("total_payments"),
        _sum_if(payment).alias("n_payments"),
        _sum_if(debit, amount).alias("_debits"),
        _sum_if(debit).alias("n_debits"),
        _sum_if(payment, amount).alias("total_credits"),
        _sum_if(payment).alias("n_credits"),
        _sum_if(atm).alias("n_atm"),
        _sum_if(branch).alias("n_branch"),
        _sum_if(payment & (F.col("op_date") <= F.col("due_date")), amount)
        .alias("paid_before_due"),
        F.sum("signed_amount").cast(MONEY).alias("movements_net")))


def statement_activity(cycles: DataFrame, totals: DataFrame, fees: DataFrame) -> DataFrame:
    """Counters for every ``(master, cycle)`` of the calendar; zeros when idle.

    Reissue fees go into ``total_debits`` without a count.
    """
    fee_sums = fees.groupBy("master_code", "cycle").agg(F.sum("fee").alias("_fees"))
    joined = (cycles.select("master_code", "cycle")
              .join(totals, ["master_code", "cycle"], "left")
              .join(fee_sums, ["master_code", "cycle"], "left"))
    out = [F.col("master_code"), F.col("cycle")]
    for c in COUNTER_COLUMNS:
        if c == "total_debits":
            value = F.coalesce(F.col("_debits"), zero()) + F.coalesce(F.col("_fees"), zero())
            out.append(value.cast(MONEY).alias(c))
        elif c.startswith("total_"):
            out.append(F.coalesce(F.col(c), zero()).alias(c))
        else:
            out.append(F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c))
    out += [F.coalesce(F.col("paid_before_due"), zero()).alias("paid_before_due"),
            F.coalesce(F.col("movements_net"), zero()).alias("movements_net")]
    return joined.select(*out)


def payments_before_due(cycles: DataFrame, activity: DataFrame) -> DataFrame:
    """Payments each statement received on or before its due date."""
    return (cycles.select("master_code", "cycle", "due_date")
            .join(activity.select("master_code", "cycle", "paid_before_due"),
                  ["master_code", "cycle"], "left")
            .select("master_code", "cycle", "due_date",
                    F.coalesce("paid_before_due", zero()).alias("paid_before_due")))


def open_sub_statements(cycles: DataFrame, additionals: DataFrame) -> DataFrame:
    """One sub-statement per additional account and master cycle from its first."""
    subs = additionals.select("account_code", "master_code", "first_cycle")
    return (subs.join(cycles.select("master_code", "cycle", "close_date"), "master_code")
            .filter(F.col("cycle") >= F.col("first_cycle"))
            .select("account_code", "cycle", "master_code", "close_date"))


def sub_statement_activity(sub_statements: DataFrame, assigned: DataFrame,
                           fees: DataFrame) -> DataFrame:
    """The seven counters of an additional account's own cards, per sub-statement."""
    t = F.col("movement_type")
    amount = F.col("amount")
    own = assigned.filter(F.col("account_code") != F.col("master_code"))
    purchase = t == N.PURCHASE
    withdrawal = t.isin(N.ATM_WITHDRAWAL, N.BRANCH_WITHDRAWAL)
    counted = own.groupBy("account_code", "cycle").agg(
        _sum_if(purchase, amount).alias("total_purchases"),
        _sum_if(purchase).alias("n_purchases"),
        _sum_if(withdrawal, amount).alias("total_withdrawals"),
        _sum_if(withdrawal).alias("n_withdrawals"),
        _sum_if(t.isin(N.ATM_WITHDRAWAL, N.ATM_PAYMENT)).alias("n_atm"),
        _sum_if(t.isin(N.BRANCH_WITHDRAWAL, N.BRANCH_PAYMENT)).alias("n_branch"))
    fee_sums = (fees.filter(F.col("account_code") != F.col("master_code"))
                .groupBy("account_code", "cycle").agg(F.sum("fee").alias("_fees")))
    joined = (sub_statements.join(counted, ["account_code", "cycle"], "left")
              .join(fee_sums, ["account_code", "cycle"], "left"))
    money_cols = {c: F.coalesce(F.col(c), zero()) for c in ("total_purchases",
                                                             "total_withdrawals")}
    debits = (money_cols["total_purchases"] + money_cols["total_withdrawals"]
              + F.coalesce(F.col("_fees"), zero())).cast(MONEY)
    return joined.select(
        "account_code", "cycle", "master_code", "close_date",
        money_cols["total_purchases"].alias("total_purchases"),
        F.coalesce("n_purchases", F.lit(0)).cast("bigint").alias("n_purchases"),
        money_cols["total_withdrawals"].alias("total_withdrawals"),
        F.coalesce("n_withdrawals", F.lit(0)).cast("bigint").alias("n_withdrawals"),
        debits.alias("total_debits"),
        F.coalesce("n_atm", F.lit(0)).cast("bigint").alias("n_atm"),
        F.coalesce("n_branch", F.lit(0)).cast("bigint").alias("n_branch"))


def suspicious_movements(resolved: DataFrame) -> DataFrame:
    """Movements on a card invalidated strictly before them; they still post."""
    before = ((F.col("invalidated_on") < F.col("op_date")) |
              ((F.col("invalidated_on") == F.col("op_date")) &
               (F.col("invalidated_seq") < F.col("seq"))))
    return resolved.filter(before).select(
        "master_code", "op_date", "seq", "card_code", "movement_date", "amount",
        "description", "reference")
