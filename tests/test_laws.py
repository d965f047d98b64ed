"""Laws every ledger run obeys, over the real tables and the odd-rows copy."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardledger import jobs
from cardledger.operators import analytics


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def led(request, spark, data_dir):
    return jobs.ledger(spark, f"{data_dir}/{request.param}")


def test_statements_reconcile(led):
    rec = analytics.statement_reconciliation(led.statements, led.activity, led.charges)
    assert rec.count() > 0
    assert rec.filter((F.col("difference") != 0) |
                      (F.coalesce("next_opening_gap", F.lit(0)) != 0)).count() == 0


def test_interest_accruals_equal_redemptions(led):
    check = analytics.interest_balance_check(led.statements, led.interest_movements)
    assert check.filter(F.col("gap") != 0).count() == 0


def test_running_balance_ends_at_closing_balance(led):
    last = (led.movements.groupBy("master_code", "cycle")
            .agg(F.max_by("new_balance", F.struct("op_date", "phase", "seq")).alias("last")))
    closed = led.statements.filter("is_closed").select("master_code", "cycle",
                                                       "closing_balance")
    joined = closed.join(last, ["master_code", "cycle"])
    assert joined.count() == closed.count()
    assert joined.filter(F.col("last") != F.col("closing_balance")).count() == 0


def test_sub_statements_never_exceed_master(led):
    sub = (led.sub_activity.groupBy("master_code", "cycle")
           .agg(F.sum("n_purchases").alias("p"), F.sum("n_atm").alias("a"),
                F.sum("total_withdrawals").alias("w")))
    joined = sub.join(led.activity, ["master_code", "cycle"])
    bad = joined.filter((F.col("p") > F.col("n_purchases")) | (F.col("a") > F.col("n_atm")) |
                        (F.col("w") > F.col("total_withdrawals")))
    assert bad.count() == 0


def test_daily_balances_cover_every_day(led):
    days = (led.masters.select(F.datediff(F.lit(led.as_of), "opened_on").alias("d"))
            .agg(F.sum(F.col("d") + 1)).first()[0])
    assert led.balances.count() == days
    assert led.balances.select("master_code", "day").distinct().count() == days


def test_daily_balances_do_not_read_the_movements_again(led):
    def files(df):
        return set(df.inputFiles())
    assert files(led.balances) and not files(led.balances) & files(led.assigned)


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    before = jobs.close_statements(spark, path).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = jobs.close_statements(spark, path).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert sorted(before) == sorted(after)


@pytest.mark.parametrize("cycle,rate_mode", [("monthly", "multiply"), ("30d", "divide")])
def test_other_calendar_and_rate_mode_keep_the_laws(spark, data_dir, cycle, rate_mode):
    led = jobs.ledger(spark, f"{data_dir}/sf0.001", cycle=cycle, rate_mode=rate_mode)
    rec = analytics.statement_reconciliation(led.statements, led.activity, led.charges)
    assert rec.count() > 0
    assert rec.filter((F.col("difference") != 0) |
                      (F.coalesce("next_opening_gap", F.lit(0)) != 0)).count() == 0
    check = analytics.interest_balance_check(led.statements, led.interest_movements)
    assert check.filter(F.col("gap") != 0).count() == 0
    if cycle == "monthly":
        closes = led.cycles.join(led.masters.select("master_code", "opened_on"), "master_code")
        assert closes.filter(F.col("close_date") !=
                             F.add_months("opened_on", F.col("cycle"))).count() == 0
