"""Statement close: the billing recurrence, closing charges and interest redemption.

Closing charges enter the balance, the balance drives the next cycle's
interest, and thresholds and daily rounding make that non-linear, so no window
sum expresses it.  Everything that does *not* depend on the opening balance
``O`` -- the cycle's runs of net movements, on-time payments, penalty days and
fees -- is aggregated first.  Then one small struct per cycle is folded in
cycle order per master with ``aggregate``, a JVM-side higher-order function:

    interest = sum over runs of days * round((O + n) * rate / 3000, 4), where O + n > 0
    minimum  = round(O / 10, 4)
    penalty  = late_days * round((minimum - paid) * penalty_rate / 3000, 4) if paid < minimum
    closing  = O + net + (interest if paid < O) + penalty + fees

The fold state grows with an account's cycles, never with its movements.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardledger.functions import names as N
from cardledger.functions.columns import daily_interest, money, non_sundays_between, zero
from cardledger.operators.interest import accrual_end
from cardledger.schemas import MONEY, RATE

INSTALLMENTS = 10

FOLD_ROW = T.StructType([
    T.StructField("cycle", T.IntegerType()),
    T.StructField("opening_balance", MONEY),
    T.StructField("min_payment", MONEY),
    T.StructField("prior_current_interest", MONEY),
    T.StructField("prior_penalty_interest", MONEY),
    T.StructField("current_accrued", MONEY),
    T.StructField("penalty_accrued", MONEY),
    T.StructField("interest_charged", T.BooleanType()),
    T.StructField("closing_balance", MONEY),
])


def additional_counts(closed: DataFrame, additionals: DataFrame) -> DataFrame:
    """Number of additional accounts of each master opened on or before each close.

    An as-of count without pairing closes with accounts: openings are counted
    per master and day, and a running sum over each master's days (openings
    sort before a close on the same day) gives the count at every close.
    """
    opened = (additionals.groupBy("master_code", F.col("opened_on").alias("day"))
              .agg(F.count("*").alias("n")))
    events = (opened.select("master_code", "day", F.lit(0).alias("kind"), "n",
                            F.lit(None).cast("int").alias("cycle"))
              .unionByName(closed.select("master_code", F.col("close_date").alias("day"),
                                         F.lit(1).alias("kind"), F.lit(0).cast("bigint")
                                         .alias("n"), F.col("cycle").cast("int"))))
    so_far = Window.partitionBy("master_code").orderBy("day", "kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (events.withColumn("n_additional", F.sum("n").over(so_far))
            .filter(F.col("kind") == 1)
            .select("master_code", "cycle", "n_additional"))


def cycle_inputs(cycles: DataFrame, activity: DataFrame, master_terms: DataFrame,
                 additionals: DataFrame, runs: DataFrame, as_of: dt.date) -> DataFrame:
    """Everything a cycle's close needs that does not depend on its opening balance."""
    counts = additional_counts(cycles.filter("is_closed"), additionals)
    run_lists = (runs.groupBy("master_code", "cycle")
                 .agg(F.collect_list(F.struct(F.col("n").cast(MONEY).alias("n"),
                                              F.col("days").cast("int").alias("days"), "run_start"))
                      .alias("runs")))
    terms = master_terms.select(
        "master_code", "current_rate", "penalty_rate", "atm_limit", "branch_limit",
        "master_fee", "additional_fee", "insurance_fee", "atm_overuse_fee",
        "branch_overuse_fee")
    joined = (cycles.join(activity.select("master_code", "cycle", "paid_before_due",
                                          "movements_net", "n_atm", "n_branch"),
                          ["master_code", "cycle"])
              .join(terms, "master_code")
              .join(counts, ["master_code", "cycle"], "left")
              .join(run_lists, ["master_code", "cycle"], "left"))
    n_add = F.coalesce(F.col("n_additional"), F.lit(0))
    atm_fine = F.col("n_atm") > F.col("atm_limit")
    branch_fine = F.col("n_branch") > F.col("branch_limit")
    fees = (F.col("master_fee") + F.col("additional_fee") * n_add + F.col("insurance_fee")
            + F.when(atm_fine, F.col("atm_overuse_fee")).otherwise(zero())
            + F.when(branch_fine, F.col("branch_overuse_fee")).otherwise(zero()))
    empty_runs = F.array().cast(T.ArrayType(T.StructType([
        T.StructField("n", MONEY), T.StructField("days", T.IntegerType()),
        T.StructField("run_start", T.DateType())])))
    return joined.select(
        "master_code", "cycle", "start_date", "close_date", "due_date", "is_closed",
        "paid_before_due", "movements_net", "n_atm", "n_branch",
        F.col("current_rate").cast(RATE).alias("current_rate"),
        F.col("penalty_rate").cast(RATE).alias("penalty_rate"),
        "master_fee", "additional_fee", "insurance_fee", "atm_overuse_fee",
        "branch_overuse_fee", n_add.cast("bigint").alias("n_additional"),
        atm_fine.alias("atm_fine"), branch_fine.alias("branch_fine"),
        F.when(F.col("is_closed"), fees).otherwise(zero()).cast(MONEY).alias("fees"),
        non_sundays_between(F.col("due_date"), accrual_end(as_of)).alias("late_days"),
        zero().alias("accrued_before"), F.coalesce("runs", empty_runs).alias("runs"))


def billed(o: Column, c: Column, rate_mode: str) -> tuple[Column, Column, Column, Column]:
    """What a cycle ``c`` comes to when it opens with balance ``o``.

    Returns its regular interest, minimum payment, penalty interest, and
    whether the regular interest is charged at the close.
    """
    def run_interest(total, r):
        balance = o + r["n"]
        day = F.coalesce(daily_interest(balance, c["current_rate"], rate_mode), zero())
        return (total + F.when(balance > 0, day * r["days"]).otherwise(zero())).cast(MONEY)

    interest = F.aggregate(c["runs"], c["accrued_before"], run_interest)
    minimum = money(o / F.lit(INSTALLMENTS))
    paid = c["paid_before_due"]
    daily_penalty = F.coalesce(daily_interest(minimum - paid, c["penalty_rate"], rate_mode), zero())
    penalty = F.when(paid < minimum, daily_penalty * c["late_days"]).otherwise(zero()).cast(MONEY)
    return interest, minimum, penalty, paid < o


def fold_statements(inputs: DataFrame, rate_mode: str = "multiply",
                    opened: DataFrame | None = None) -> DataFrame:
    """Run the billing recurrence per master; one row per ``(master, cycle)``.

    ``opened`` holds the statement that a master's first cycle here goes on
    with; without it, masters start at zero.  ``accrued_before`` is regular
    interest of a cycle from days that its runs leave out.
    """
    steps = (inputs.groupBy("master_code")
             .agg(F.sort_array(F.collect_list(F.struct(
                 "cycle", "is_closed", "paid_before_due", "movements_net", "fees",
                 "late_days", "current_rate", "penalty_rate", "accrued_before", "runs"))).alias("steps")))

    def step(acc, c):
        o = acc["o"]
        interest, minimum, penalty, charged = billed(o, c, rate_mode)
        closing = F.when(c["is_closed"], (o + c["movements_net"]
                                          + F.when(charged, interest).otherwise(zero())
                                          + penalty + c["fees"]).cast(MONEY))
        row = F.struct(
            c["cycle"].cast("int").alias("cycle"), o.cast(MONEY).alias("opening_balance"),
            minimum.alias("min_payment"),
            acc["pc"].cast(MONEY).alias("prior_current_interest"),
            acc["pp"].cast(MONEY).alias("prior_penalty_interest"),
            interest.cast(MONEY).alias("current_accrued"),
            penalty.alias("penalty_accrued"), charged.alias("interest_charged"),
            closing.alias("closing_balance"))
        return F.struct(F.coalesce(closing, o).cast(MONEY).alias("o"),
                        interest.cast(MONEY).alias("pc"), penalty.alias("pp"),
                        F.concat(acc["out"], F.array(row)).alias("out"))

    first = {"o": "opening_balance", "pc": "prior_current_interest", "pp": "prior_penalty_interest"}
    if opened is not None:
        steps = steps.join(opened.select("master_code", *first.values()), "master_code", "left")
    start = F.struct(*[(zero() if opened is None else F.coalesce(c, zero())).alias(k) for k, c in first.items()],
                     F.array().cast(T.ArrayType(FOLD_ROW)).alias("out"))
    folded = steps.select("master_code",
                          F.aggregate("steps", start, step, lambda acc: acc["out"])
                          .alias("rows"))
    return folded.select("master_code", F.inline("rows"))


def close_statements(cycles: DataFrame, activity: DataFrame, folded: DataFrame) -> DataFrame:
    """The statements table: one row per cycle, closing balance null while open."""
    from cardledger.operators.posting import COUNTER_COLUMNS
    return (cycles.join(folded, ["master_code", "cycle"])
            .join(activity.select("master_code", "cycle", "paid_before_due",
                                  *COUNTER_COLUMNS), ["master_code", "cycle"])
            .select("master_code", "cycle", "start_date", "close_date", "due_date",
                    "is_closed", "opening_balance", "min_payment", "prior_current_interest",
                    "prior_penalty_interest", "paid_before_due", *COUNTER_COLUMNS,
                    "closing_balance"))


CHARGE_FIELDS = T.StructType([
    T.StructField("seq", T.IntegerType()),
    T.StructField("movement_type", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("post", T.BooleanType()),
])


def closing_charges(inputs: DataFrame, folded: DataFrame) -> DataFrame:
    """All charges of every closed cycle, in posting order (seq 1 to 7).

    1 regular interest unless the opening balance was paid by the due date;
    2 penalty interest when above zero; 3-5 the master fee, the fee per
    additional account (posted even when zero) and fraud insurance; 6-7 the
    ATM and branch overuse fines when the count exceeds the limit.
    """
    def charge(seq, kind, description, amount, post):
        return F.struct(F.lit(seq).cast("int").alias("seq"), F.lit(kind).alias("movement_type"),
                        F.lit(description).alias("description"),
                        amount.cast(MONEY).alias("amount"), post.alias("post"))

    closed = (inputs.filter("is_closed")
              .join(folded.select("master_code", "cycle", "current_accrued", "penalty_accrued",
                                  "interest_charged"), ["master_code", "cycle"]))
    charges = F.array(
        charge(1, N.CURRENT_INTEREST_CHARGE, N.CURRENT_INTEREST_CHARGE,
               F.col("current_accrued"), F.col("interest_charged")),
        charge(2, N.PENALTY_INTEREST_CHARGE, N.PENALTY_INTEREST_CHARGE,
               F.col("penalty_accrued"), F.col("penalty_accrued") > 0),
        charge(3, N.SERVICE_CHARGE, N.RULE_NAME["master_fee"], F.col("master_fee"), F.lit(True)),
        charge(4, N.SERVICE_CHARGE, N.RULE_NAME["additional_fee"],
               F.col("additional_fee") * F.col("n_additional"), F.lit(True)),
        charge(5, N.SERVICE_CHARGE, N.RULE_NAME["insurance_fee"], F.col("insurance_fee"),
               F.lit(True)),
        charge(6, N.ATM_OVERUSE_CHARGE, N.RULE_NAME["atm_overuse_fee"],
               F.col("atm_overuse_fee"), F.col("atm_fine")),
        charge(7, N.BRANCH_OVERUSE_CHARGE, N.RULE_NAME["branch_overuse_fee"],
               F.col("branch_overuse_fee"), F.col("branch_fine")))
    return (closed.select("master_code", "cycle", "close_date",
                          F.inline(F.filter(charges, lambda x: x["post"])))
            .drop("post"))


def redeem_interest(inputs: DataFrame, folded: DataFrame) -> DataFrame:
    """At each close, one redemption per interest kind taking the accrual to zero."""
    closed = (inputs.filter("is_closed").select("master_code", "cycle", "close_date")
              .join(folded.select("master_code", "cycle", "current_accrued", "penalty_accrued"),
                    ["master_code", "cycle"]))
    rows = F.array(
        F.struct(F.lit("current").alias("kind"), F.col("current_accrued").alias("amount")),
        F.struct(F.lit("penalty").alias("kind"), F.col("penalty_accrued").alias("amount")))
    return (closed.select("master_code", F.col("close_date").alias("op_date"), "cycle",
                          F.inline(rows))
            .select("master_code", "op_date", "cycle", "kind",
                    F.lit("redemption").alias("entry"), F.col("amount").cast(MONEY),
                    zero().alias("accrued_after")))
