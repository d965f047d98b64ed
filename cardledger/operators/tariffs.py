"""What masters would owe under the rules of every account type.

Movements, cycles and runs of constant balance do not depend on the type, so
they are prepared once.  One fold per master then carries a balance for each
type side by side, instead of a replay of the ledger for each.
"""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cardledger.functions import names as N
from cardledger.functions.columns import non_sundays_between, zero
from cardledger.operators.billing import billed
from cardledger.operators.interest import accrual_end
from cardledger.schemas import MONEY, RATE
from cardledger.sources.catalogs import catalog_names

if TYPE_CHECKING:
    from cardledger.plans.ledger import Ledger


def complete_types(catalog: DataFrame, type_terms: DataFrame) -> list[Row]:
    """The account types of the catalog that have all rules; a table of fixed size."""
    known = catalog_names(catalog, N.SECTION_ACCOUNT_TYPES).select(F.col("name").alias("account_type"))
    return type_terms.filter("complete").join(known, "account_type", "left_semi").orderBy("account_type").collect()


def _on_time(inputs: DataFrame, assigned: DataFrame, types: list[Row]) -> DataFrame:
    """Payments that each cycle would have received in time under each type, in the order of ``types``."""
    payments = (assigned.filter(F.col("movement_type").isin(N.PAYMENT_TYPES))
                .groupBy("master_code", "cycle", "op_date").agg(F.sum("amount").alias("amount")))
    due = inputs.select("master_code", "cycle", "due_date", "own_days").join(payments, ["master_code", "cycle"])

    def paid(days: int) -> Column:
        in_time = F.col("op_date") <= F.date_add("due_date", (days - F.col("own_days")).cast("int"))
        return F.coalesce(F.sum(F.when(in_time, F.col("amount"))), zero()).cast(MONEY)

    return due.groupBy("master_code", "cycle").agg(F.array(*[paid(int(t.payment_days)) for t in types]).alias("paid"))


def tariff_simulation(led: Ledger) -> DataFrame:
    """Each master's closed cycles, closing charges and balance under every complete account type.

    The row of the master's own type equals the ledger itself.
    """
    types = complete_types(led.catalog, led.type_terms)
    terms = led.master_terms.select("master_code", F.col("account_type").alias("own_type"), F.col("payment_days").alias("own_days"))
    inputs = led.cycle_inputs.join(terms, "master_code")
    end = accrual_end(led.as_of)
    late_days = F.array(*[non_sundays_between(F.date_add("due_date", (int(t.payment_days) - F.col("own_days")).cast("int")), end) for t in types])
    steps = (inputs.join(_on_time(inputs, led.assigned, types), ["master_code", "cycle"], "left")
             .groupBy("master_code", "own_type")
             .agg(F.sort_array(F.collect_list(F.struct(
                 "cycle", "is_closed", "movements_net", "n_atm", "n_branch", "n_additional", "accrued_before",
                 F.coalesce("paid", F.array(*[zero() for _ in types])).alias("paid"),
                 late_days.alias("late_days"), "runs"))).alias("steps")))

    def after(so_far: Column, c: Column, i: int) -> Column:
        """The state of type ``i`` after a cycle."""
        t, o = types[i], so_far[i]["balance"]
        cycle = {"runs": c["runs"], "accrued_before": c["accrued_before"], "paid_before_due": c["paid"][i], "late_days": c["late_days"][i],
                 "current_rate": F.lit(t.current_rate).cast(RATE), "penalty_rate": F.lit(t.penalty_rate).cast(RATE)}
        interest, _, penalty, charged = billed(o, cycle, led.rate_mode)
        fees = (F.lit(t.master_fee) + F.lit(t.additional_fee) * c["n_additional"] + F.lit(t.insurance_fee)
                + F.when(c["n_atm"] > t.atm_limit, F.lit(t.atm_overuse_fee)).otherwise(zero())
                + F.when(c["n_branch"] > t.branch_limit, F.lit(t.branch_overuse_fee)).otherwise(zero()))
        charges = F.when(c["is_closed"], F.when(charged, interest).otherwise(zero()) + penalty + fees).otherwise(zero())
        return F.struct((o + c["movements_net"] + charges).cast(MONEY).alias("balance"),
                        (so_far[i]["charges"] + charges).cast(MONEY).alias("charges"))

    start = F.array(*[F.struct(zero().alias("balance"), zero().alias("charges")) for _ in types])
    ends = F.aggregate("steps", start, lambda so_far, c: F.array(*[after(so_far, c, i) for i in range(len(types))]))
    names = F.array(*[F.lit(t.account_type) for t in types])
    rows = steps.select("master_code", "own_type", F.size(F.filter("steps", lambda c: c["is_closed"])).cast("bigint").alias("n_closed"),
                        F.explode(F.arrays_zip(names.alias("account_type"), ends.alias("end"))).alias("row"))
    return rows.select("master_code", "row.account_type", (F.col("row.account_type") == F.col("own_type")).alias("is_current"), "n_closed",
                       F.col("row.end.charges").alias("total_charges"), F.col("row.end.balance").alias("balance"))
