"""Column expressions shared by the operators: money, names and calendars."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardledger.schemas import MONEY, RATE

CYCLE_MODES = ("30d", "monthly")
RATE_MODES = ("multiply", "divide")


def money(c: Column) -> Column:
    """Round half up to four places and type as money."""
    return F.round(c, 4).cast(MONEY)


def zero() -> Column:
    return F.lit(0).cast(MONEY)


def rate(c: Column) -> Column:
    return F.round(c, 6).cast(RATE)


def clean(c: Column | str) -> Column:
    """Trim surrounding white space; empty text becomes null."""
    c = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(c != "", c)


def daily_interest(balance: Column, rate_col: Column, rate_mode: str = "multiply") -> Column:
    """One day of interest on ``balance`` at ``rate_col`` percent per 30 days.

    ``multiply`` charges ``balance * rate / 3000``.  ``divide`` reproduces the
    legacy formula ``balance / rate / 3000``; a zero rate yields null there.
    """
    if rate_mode == "multiply":
        raw = balance * rate_col / F.lit(3000)
    elif rate_mode == "divide":
        raw = F.try_divide(F.try_divide(balance, rate_col), F.lit(3000))
    else:
        raise ValueError(f"rate_mode must be one of {RATE_MODES}")
    return money(raw)


def file_day(source_file: Column) -> Column:
    """The yyyy-mm-dd day named in a feed file's name."""
    name = F.regexp_extract(source_file, r"([^/]*)$", 1)
    return F.to_date(F.regexp_extract(name, r"(\d{4}-\d{2}-\d{2})", 1))


def signed_amount(amount: Column, is_credit: Column) -> Column:
    """Credits lower the balance; everything else raises it."""
    return F.when(is_credit, -amount).otherwise(amount).cast(MONEY)


# ---------------------------------------------------------------------------
# Calendars.  ``30d`` closes every 30 days from the opening date; ``monthly``
# closes on the opening day of each month (or a shorter month's last day),
# always counted from the opening date so that short months do not drift.
# ---------------------------------------------------------------------------

def _check_mode(mode: str) -> None:
    if mode not in CYCLE_MODES:
        raise ValueError(f"cycle must be one of {CYCLE_MODES}")


def close_of(k: Column, opened_on: Column, mode: str = "30d") -> Column:
    """Closing date of cycle ``k`` of an account opened on ``opened_on``."""
    _check_mode(mode)
    if mode == "30d":
        return F.date_add(opened_on, (k * 30).cast("int"))
    return F.add_months(opened_on, k.cast("int"))


def cycle_of(day: Column, opened_on: Column, mode: str = "30d") -> Column:
    """The cycle open on ``day``: the first cycle whose close is on or after it."""
    _check_mode(mode)
    if mode == "30d":
        k = F.ceil(F.datediff(day, opened_on) / F.lit(30))
    else:
        months = (F.year(day) - F.year(opened_on)) * 12 + (F.month(day) - F.month(opened_on))
        k = F.when(F.add_months(opened_on, months) >= day, months).otherwise(months + 1)
    return F.greatest(F.lit(1), k).cast("int")


def cycle_count(as_of: Column, opened_on: Column, mode: str = "30d") -> Column:
    """Number of cycles through ``as_of``: up to the first close after it."""
    k = cycle_of(as_of, opened_on, mode)
    return F.when(close_of(k, opened_on, mode) == as_of, k + 1).otherwise(k).cast("int")


def start_of(k: Column, opened_on: Column, mode: str = "30d") -> Column:
    return F.when(k == 1, opened_on).otherwise(
        F.date_add(close_of(k - 1, opened_on, mode), 1))


def due_of(k: Column, opened_on: Column, payment_days: Column, mode: str = "30d") -> Column:
    anchor = F.when(k == 1, opened_on).otherwise(close_of(k - 1, opened_on, mode))
    return F.date_add(anchor, payment_days.cast("int"))


def non_sundays_between(after: Column, through: Column) -> Column:
    """Count days d with ``after < d <= through`` that are not Sundays."""
    days = F.sequence(F.date_add(after, 1), through)
    return F.when(through > after,
                  F.size(F.filter(days, lambda d: F.dayofweek(d) != 1))).otherwise(0)
