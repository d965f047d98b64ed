"""Daily balances and the daily accrual of regular and penalty interest.

Within a cycle a master's balance is ``opening_balance + N[d]``, where ``N[d]``
is the cycle's net of movements through day ``d``.  ``N`` only changes on days
with movements, so a cycle is described by a few *runs* ``(run_start, n, days)``
of constant ``N``: at most one per movement day plus the leading idle days.
Runs are built from a per-day pre-aggregation, so a hot account with millions
of movements still yields at most one run per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions.columns import daily_interest, money, zero
from cardledger.schemas import MONEY


def accrual_end(as_of: dt.date) -> F.Column:
    """Last accrual day of a cycle: its close, or ``as_of`` while it is open."""
    return F.least(F.col("close_date"), F.lit(as_of))


def daily_runs(cycles: DataFrame, assigned: DataFrame, as_of: dt.date) -> DataFrame:
    """Runs ``(master_code, cycle, run_start, n, days)`` of constant cycle net."""
    daily = (assigned.groupBy("master_code", "cycle", "op_date")
             .agg(F.sum("signed_amount").alias("_net")))
    order = Window.partitionBy("master_code", "cycle").orderBy("op_date")
    moved = daily.select(
        "master_code", "cycle", F.col("op_date").alias("run_start"),
        F.sum("_net").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("n"),
        F.lead("op_date").over(order).alias("_next"))
    bounds = cycles.select("master_code", "cycle", "start_date",
                           F.date_add(accrual_end(as_of), 1).alias("_stop"))
    firsts = daily.groupBy("master_code", "cycle").agg(F.min("op_date").alias("_first"))
    leading = (bounds.join(firsts, ["master_code", "cycle"], "left")
               .select("master_code", "cycle", F.col("start_date").alias("run_start"),
                       zero().alias("n"),
                       F.datediff(F.coalesce("_first", "_stop"), "start_date").alias("days")))
    later = (moved.join(bounds.drop("start_date"), ["master_code", "cycle"])
             .select("master_code", "cycle", "run_start", F.col("n").cast(MONEY).alias("n"),
                     F.datediff(F.coalesce("_next", "_stop"), "run_start").alias("days")))
    return leading.unionByName(later).filter(F.col("days") > 0)


def daily_balances(runs: DataFrame, openings: DataFrame) -> DataFrame:
    """Balance of every master on every day from opening through ``as_of``.

    The balance includes all movements through the day and every closing
    charge dated before it (those are inside the opening balance).
    """
    return (runs.join(openings.select("master_code", "cycle", "opening_balance"),
                      ["master_code", "cycle"])
            .select("master_code", "cycle",
                    F.explode(F.sequence("run_start",
                                         F.date_add("run_start", F.col("days") - 1)))
                    .alias("day"),
                    (F.col("opening_balance") + F.col("n")).cast(MONEY).alias("balance"))
            .select("master_code", "day", "cycle", "balance"))


def accrue_current_interest(balances: DataFrame, master_rates: DataFrame,
                            rate_mode: str = "multiply") -> DataFrame:
    """Daily regular interest on positive balances, with the cycle's running total."""
    amount = daily_interest(F.col("balance"), F.col("current_rate"), rate_mode)
    rows = (balances.filter(F.col("balance") > 0)
            .join(master_rates.select("master_code", "current_rate"), "master_code")
            .select("master_code", F.col("day").alias("op_date"), "cycle",
                    amount.alias("amount"))
            .filter(F.col("amount").isNotNull()))
    order = Window.partitionBy("master_code", "cycle").orderBy("op_date").rowsBetween(
        Window.unboundedPreceding, 0)
    return rows.select("master_code", "op_date", "cycle", F.lit("current").alias("kind"),
                       F.lit("accrual").alias("entry"), "amount",
                       F.sum("amount").over(order).cast(MONEY).alias("accrued_after"))


def accrue_penalty_interest(statements: DataFrame, master_rates: DataFrame, as_of: dt.date,
                            rate_mode: str = "multiply") -> DataFrame:
    """Daily penalty interest after the due date while the minimum was missed.

    Accrues on every non-Sunday after the due date through the close (or
    ``as_of``); a late payment does not stop it.
    """
    owed = (statements.filter(F.col("paid_before_due") < F.col("min_payment"))
            .join(master_rates.select("master_code", "penalty_rate"), "master_code")
            .withColumn("amount", daily_interest(F.col("min_payment") - F.col("paid_before_due"),
                                                 F.col("penalty_rate"), rate_mode))
            .filter(F.col("amount").isNotNull()))
    end = accrual_end(as_of)
    days = F.filter(F.sequence(F.date_add("due_date", 1), end), lambda d: F.dayofweek(d) != 1)
    return (owed.filter(end > F.col("due_date"))
            .select("master_code", "cycle", "amount", F.posexplode(days).alias("_i", "op_date"))
            .select("master_code", "op_date", "cycle", F.lit("penalty").alias("kind"),
                    F.lit("accrual").alias("entry"), "amount",
                    money(F.col("amount") * (F.col("_i") + 1)).alias("accrued_after")))


def account_positions(masters: DataFrame, postings: DataFrame, accruals: DataFrame,
                      statements: DataFrame, as_of: dt.date) -> DataFrame:
    """Every master's balance and unbilled interest on ``as_of``.

    The balance after the last posting on or before ``as_of`` is the sum of all
    signed postings through that day.  Unbilled interest is what the cycle
    still open after ``as_of``'s closes has accrued through ``as_of``.
    """
    day = F.lit(as_of)
    balance = (postings.filter(F.col("op_date") <= day)
               .groupBy("master_code").agg(F.sum("signed_amount").alias("_balance")))
    open_cycles = statements.filter(F.col("close_date") > day).select("master_code", "cycle")
    unbilled = (accruals.filter(F.col("op_date") <= day)
                .join(open_cycles, ["master_code", "cycle"], "left_semi")
                .groupBy("master_code")
                .agg(F.sum(F.when(F.col("kind") == "current", F.col("amount")))
                     .alias("_current"),
                     F.sum(F.when(F.col("kind") == "penalty", F.col("amount")))
                     .alias("_penalty")))
    return (masters.select("master_code")
            .join(balance, "master_code", "left").join(unbilled, "master_code", "left")
            .select("master_code", day.alias("as_of"),
                    F.coalesce("_balance", zero()).cast(MONEY).alias("balance"),
                    F.coalesce("_current", zero()).cast(MONEY).alias("accrued_current"),
                    F.coalesce("_penalty", zero()).cast(MONEY).alias("accrued_penalty")))
