"""Billing calendars: one row per master and statement cycle."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.columns import (close_of, cycle_count, due_of, start_of)


def billing_cycles(masters: DataFrame, type_terms: DataFrame, as_of: dt.date,
                   cycle: str = "30d") -> DataFrame:
    """Every master's cycles from 1 through the one open after ``as_of``.

    ``30d`` closes every 30 days from the opening date, ``monthly`` on the
    opening day of each month.  A close on ``as_of`` already opens the next.
    """
    day = F.lit(as_of)
    opened = F.col("opened_on")
    k = F.col("cycle")
    return (masters.filter(opened <= day)
            .join(F.broadcast(type_terms.select("account_type", "payment_days")),
                  "account_type")
            .select("master_code", "opened_on", "payment_days",
                    F.explode(F.sequence(F.lit(1), cycle_count(day, opened, cycle)))
                    .alias("cycle"))
            .select("master_code", k.cast("int").alias("cycle"),
                    start_of(k, opened, cycle).alias("start_date"),
                    close_of(k, opened, cycle).alias("close_date"),
                    due_of(k, opened, F.col("payment_days"), cycle).alias("due_date"),
                    (close_of(k, opened, cycle) <= day).alias("is_closed")))
