"""One entry point per job: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the issuer's tables as ``<name>.parquet``.
Jobs that depend on a date take ``as_of`` (default: the last operation day of
the feed); the billing jobs also take ``cycle`` (``30d`` or ``monthly``) and
``rate_mode`` (``multiply`` or ``divide``).  Every job selects its columns
with fixed names and types, so its schema does not depend on the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.operators import analytics, cards, exposure, posting, reports, risk, tariffs
from cardledger.operators.accounts import account_terms as _account_terms
from cardledger.plans import corrections
from cardledger.plans.ledger import Ledger
from cardledger.schemas import MONEY
from cardledger.session import apply_job_conf, work_dir
from cardledger.sources import catalogs, feed
from cardledger.sources.tables import read_table, read_tables

DateLike = dt.date | str | None

STATEMENT_COLUMNS = [
    "master_code", "cycle", "start_date", "close_date", "due_date", "is_closed",
    "opening_balance", "min_payment", "prior_current_interest", "prior_penalty_interest",
    "paid_before_due", *posting.COUNTER_COLUMNS, "closing_balance"]
CYCLE_COLUMNS = ["master_code", "cycle", "start_date", "close_date", "due_date", "is_closed"]
CHARGE_COLUMNS = ["master_code", "cycle", "close_date", "seq", "movement_type", "description",
                  "amount"]
INTEREST_COLUMNS = ["master_code", "op_date", "cycle", "kind", "entry", "amount",
                    "accrued_after"]
MOVEMENT_COLUMNS = ["master_code", "op_date", "phase", "seq", "cycle", "account_code",
                    "card_code", "movement_type", "movement_date", "amount", "description",
                    "reference", "new_balance"]
SUSPICIOUS_COLUMNS = ["master_code", "op_date", "seq", "card_code", "movement_date", "amount",
                      "description", "reference"]


def to_date(value: DateLike) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def ledger(spark: SparkSession, data_dir: str, as_of: DateLike = None, cycle: str = "30d",
           rate_mode: str = "multiply") -> Ledger:
    """The ledger over the tables in ``data_dir``; tables are planned lazily."""
    apply_job_conf(spark)
    return Ledger(read_tables(spark, data_dir), as_of=to_date(as_of), cycle=cycle,
                  rate_mode=rate_mode)


def _feed(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in
            ("holder_events", "master_events", "additional_events", "card_events",
             "movement_events")}


def _charges(led: Ledger, seqs: tuple[int, ...]) -> DataFrame:
    return (led.charges.filter(F.col("seq").isin(*seqs))
            .select(F.col("master_code"), F.col("cycle").cast("int"), "close_date",
                    F.col("seq").cast("int"), "movement_type", "description",
                    F.col("amount").cast(MONEY)))


# ---------------------------------------------------------------------------
# Sources and catalogs
# ---------------------------------------------------------------------------

def ingest_operations_feed(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Store the typed feed tables without copies; report what arrived per kind and day.

    The five tables, read with their declared schemas, are written under
    ``out_dir`` (default: a new folder in the session's shared work area) by
    operation month, one copy of each record.  The report counts, per record
    kind and day, distinct records, dropped copies and late records.
    """
    frames = _feed(spark, data_dir)
    feed.write_feed_tables(frames, out_dir or work_dir(spark, "feed-tables"))
    return feed.ingest_report(frames)


def late_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct feed records that arrived in a file of a later day than their op_date."""
    return feed.late_feed_records(_feed(spark, data_dir))


def load_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogs.load_catalogs(read_table(spark, data_dir, "catalog_entries"))


def load_movement_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogs.load_movement_types(read_table(spark, data_dir, "movement_kinds"))


def load_business_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogs.load_business_rules(read_table(spark, data_dir, "rule_values"))


def rejected_records(spark: SparkSession, data_dir: str, as_of: DateLike = None) -> DataFrame:
    return ledger(spark, data_dir, as_of).rejects


# ---------------------------------------------------------------------------
# Holders, accounts, cards
# ---------------------------------------------------------------------------

def onboard_cardholders(spark: SparkSession, data_dir: str, as_of: DateLike = None) -> DataFrame:
    return ledger(spark, data_dir, as_of).holders


def holder_users(spark: SparkSession, data_dir: str, as_of: DateLike = None) -> DataFrame:
    return ledger(spark, data_dir, as_of).users


def open_master_accounts(spark: SparkSession, data_dir: str, as_of: DateLike = None) -> DataFrame:
    return ledger(spark, data_dir, as_of).masters.select(
        "account_code", "master_code", "is_master", "holder_document", "account_type",
        "credit_limit", "opened_on", "first_close", "first_due")


def open_additional_accounts(spark: SparkSession, data_dir: str, as_of: DateLike = None,
                             cycle: str = "30d") -> DataFrame:
    return ledger(spark, data_dir, as_of, cycle).additionals.select(
        "account_code", "master_code", "is_master", "holder_document", "account_type",
        "opened_on", F.col("first_cycle").cast("int"))


def account_terms(spark: SparkSession, data_dir: str, as_of: DateLike = None) -> DataFrame:
    led = ledger(spark, data_dir, as_of)
    return _account_terms(led.accounts, led.type_terms)


def issue_cards(spark: SparkSession, data_dir: str, as_of: DateLike = None) -> DataFrame:
    return ledger(spark, data_dir, as_of).issued_cards


def reissue_cards(spark: SparkSession, data_dir: str, as_of: DateLike = None) -> DataFrame:
    return ledger(spark, data_dir, as_of).cards


def card_lineage(spark: SparkSession, data_dir: str, as_of: DateLike = None) -> DataFrame:
    return cards.card_lineage(ledger(spark, data_dir, as_of).cards)


def card_fees(spark: SparkSession, data_dir: str, as_of: DateLike = None) -> DataFrame:
    return ledger(spark, data_dir, as_of).fees.select(
        "master_code", "op_date", "seq", "card_code", "account_code", "movement_type", "fee")


def expired_cards(spark: SparkSession, data_dir: str, as_of: DateLike = None) -> DataFrame:
    led = ledger(spark, data_dir, as_of)
    return cards.expired_cards(led.cards, led.as_of)


def latest_card(spark: SparkSession, data_dir: str, as_of: DateLike = None,
                cycle: str = "30d") -> DataFrame:
    return ledger(spark, data_dir, as_of, cycle).latest_cards


# ---------------------------------------------------------------------------
# Calendars and posting
# ---------------------------------------------------------------------------

def billing_cycles(spark: SparkSession, data_dir: str, as_of: DateLike = None) -> DataFrame:
    return ledger(spark, data_dir, as_of, "30d").cycles.select(*CYCLE_COLUMNS)


def monthly_closing_dates(spark: SparkSession, data_dir: str, as_of: DateLike = None) -> DataFrame:
    return ledger(spark, data_dir, as_of, "monthly").cycles.select(*CYCLE_COLUMNS)


def resolve_movements(spark: SparkSession, data_dir: str, as_of: DateLike = None) -> DataFrame:
    return ledger(spark, data_dir, as_of).resolved.select(
        "master_code", "op_date", "seq", "account_code", "card_code", "movement_type",
        "action", "movement_date", "amount", "signed_amount", "description", "reference",
        "new_card_code")


def assign_statement(spark: SparkSession, data_dir: str, as_of: DateLike = None,
                     cycle: str = "30d") -> DataFrame:
    return ledger(spark, data_dir, as_of, cycle).assigned.select(
        "master_code", "seq", "op_date", F.col("cycle").cast("int"), "close_date")


def suspicious_movements(spark: SparkSession, data_dir: str, as_of: DateLike = None) -> DataFrame:
    return ledger(spark, data_dir, as_of).suspicious.select(*SUSPICIOUS_COLUMNS)


def statement_activity(spark: SparkSession, data_dir: str, as_of: DateLike = None,
                       cycle: str = "30d") -> DataFrame:
    return ledger(spark, data_dir, as_of, cycle).activity.select(
        "master_code", "cycle", *posting.COUNTER_COLUMNS)


def payments_before_due(spark: SparkSession, data_dir: str, as_of: DateLike = None,
                        cycle: str = "30d") -> DataFrame:
    led = ledger(spark, data_dir, as_of, cycle)
    return posting.payments_before_due(led.cycles, led.activity)


def open_sub_statements(spark: SparkSession, data_dir: str, as_of: DateLike = None,
                        cycle: str = "30d") -> DataFrame:
    return ledger(spark, data_dir, as_of, cycle).sub_statements


def sub_statement_activity(spark: SparkSession, data_dir: str, as_of: DateLike = None,
                           cycle: str = "30d") -> DataFrame:
    return ledger(spark, data_dir, as_of, cycle).sub_activity


def running_balance(spark: SparkSession, data_dir: str, as_of: DateLike = None,
                    cycle: str = "30d", rate_mode: str = "multiply") -> DataFrame:
    return ledger(spark, data_dir, as_of, cycle, rate_mode).movements.select(*MOVEMENT_COLUMNS)


def daily_balances(spark: SparkSession, data_dir: str, as_of: DateLike = None,
                   cycle: str = "30d", rate_mode: str = "multiply") -> DataFrame:
    return ledger(spark, data_dir, as_of, cycle, rate_mode).balances


# ---------------------------------------------------------------------------
# Interest and statement close
# ---------------------------------------------------------------------------

def accrue_current_interest(spark: SparkSession, data_dir: str, as_of: DateLike = None,
                            cycle: str = "30d", rate_mode: str = "multiply") -> DataFrame:
    return ledger(spark, data_dir, as_of, cycle, rate_mode).current_accruals.select(
        *INTEREST_COLUMNS)


def accrue_penalty_interest(spark: SparkSession, data_dir: str, as_of: DateLike = None,
                            cycle: str = "30d", rate_mode: str = "multiply") -> DataFrame:
    return ledger(spark, data_dir, as_of, cycle, rate_mode).penalty_accruals.select(
        *INTEREST_COLUMNS)


def redeem_interest(spark: SparkSession, data_dir: str, as_of: DateLike = None,
                    cycle: str = "30d", rate_mode: str = "multiply") -> DataFrame:
    return ledger(spark, data_dir, as_of, cycle, rate_mode).redemptions.select(
        *INTEREST_COLUMNS)


def interest_charges(spark: SparkSession, data_dir: str, as_of: DateLike = None,
                     cycle: str = "30d", rate_mode: str = "multiply") -> DataFrame:
    return _charges(ledger(spark, data_dir, as_of, cycle, rate_mode), (1, 2))


def service_fees(spark: SparkSession, data_dir: str, as_of: DateLike = None,
                 cycle: str = "30d", rate_mode: str = "multiply") -> DataFrame:
    return _charges(ledger(spark, data_dir, as_of, cycle, rate_mode), (3, 4, 5))


def overuse_fees(spark: SparkSession, data_dir: str, as_of: DateLike = None,
                 cycle: str = "30d", rate_mode: str = "multiply") -> DataFrame:
    return _charges(ledger(spark, data_dir, as_of, cycle, rate_mode), (6, 7))


def close_statements(spark: SparkSession, data_dir: str, as_of: DateLike = None,
                     cycle: str = "30d", rate_mode: str = "multiply") -> DataFrame:
    return ledger(spark, data_dir, as_of, cycle, rate_mode).statements.select(
        *STATEMENT_COLUMNS)


def replay_ledger(spark: SparkSession, data_dir: str, as_of: DateLike = None,
                  cycle: str = "30d", rate_mode: str = "multiply") -> DataFrame:
    """The whole ledger from the feed history; returns the statements table.

    The other tables of the run are properties of :class:`Ledger`;
    ``cardledger.plans.publish`` writes them all as one run.
    """
    return close_statements(spark, data_dir, as_of, cycle, rate_mode)


def account_positions(spark: SparkSession, data_dir: str, as_of: DateLike = None,
                      cycle: str = "30d", rate_mode: str = "multiply") -> DataFrame:
    return ledger(spark, data_dir, as_of, cycle, rate_mode).positions


# ---------------------------------------------------------------------------
# Checks
# ---------------------------------------------------------------------------

def statement_reconciliation(spark: SparkSession, data_dir: str, as_of: DateLike = None,
                             cycle: str = "30d", rate_mode: str = "multiply") -> DataFrame:
    led = ledger(spark, data_dir, as_of, cycle, rate_mode)
    return analytics.statement_reconciliation(led.statements, led.activity, led.charges)


def interest_balance_check(spark: SparkSession, data_dir: str, as_of: DateLike = None,
                           cycle: str = "30d", rate_mode: str = "multiply") -> DataFrame:
    led = ledger(spark, data_dir, as_of, cycle, rate_mode)
    return analytics.interest_balance_check(led.statements, led.interest_movements)


def payment_due_notices(spark: SparkSession, data_dir: str, as_of: DateLike = None,
                        cycle: str = "30d", rate_mode: str = "multiply") -> DataFrame:
    led = ledger(spark, data_dir, as_of, cycle, rate_mode)
    return analytics.payment_due_notices(led.statements)


def over_limit_accounts(spark: SparkSession, data_dir: str, as_of: DateLike = None,
                        cycle: str = "30d", rate_mode: str = "multiply") -> DataFrame:
    led = ledger(spark, data_dir, as_of, cycle, rate_mode)
    return analytics.over_limit_accounts(led.positions, led.masters)


def ledger_control_totals(spark: SparkSession, data_dir: str, as_of: DateLike = None,
                          cycle: str = "30d", rate_mode: str = "multiply") -> DataFrame:
    return analytics.ledger_control_totals(ledger(spark, data_dir, as_of, cycle, rate_mode))


# ---------------------------------------------------------------------------
# Reports and audit
# ---------------------------------------------------------------------------

def additional_account_movements(spark: SparkSession, data_dir: str, as_of: DateLike = None,
                                 cycle: str = "30d", rate_mode: str = "multiply") -> DataFrame:
    led = ledger(spark, data_dir, as_of, cycle, rate_mode)
    return reports.register_additional_account_view(
        reports.additional_account_movements(led.movements, led.sub_statements))


def card_movements(spark: SparkSession, data_dir: str, as_of: DateLike = None,
                   cycle: str = "30d", rate_mode: str = "multiply") -> DataFrame:
    led = ledger(spark, data_dir, as_of, cycle, rate_mode)
    requests = read_table(spark, data_dir, "report_requests")
    led = led.limited_to(reports.requested_masters(
        requests, "card_movements", led.cards.filter("account_code != master_code")))
    view = reports.additional_account_movements(led.movements, led.sub_statements)
    return reports.card_movements(requests, view)


def master_account_movements(spark: SparkSession, data_dir: str, as_of: DateLike = None,
                             cycle: str = "30d", rate_mode: str = "multiply") -> DataFrame:
    led = ledger(spark, data_dir, as_of, cycle, rate_mode)
    requests = read_table(spark, data_dir, "report_requests")
    led = led.limited_to(reports.requested_masters(
        requests, "master_account_movements", led.cards.filter("account_code = master_code")))
    return reports.master_account_movements(requests, led.cards, led.movements)


def sub_account_statements(spark: SparkSession, data_dir: str, as_of: DateLike = None,
                           cycle: str = "30d") -> DataFrame:
    led = ledger(spark, data_dir, as_of, cycle)
    requests = read_table(spark, data_dir, "report_requests")
    led = led.limited_to(reports.requested_masters(
        requests, "sub_account_statements", led.cards.filter("account_code != master_code")))
    return reports.sub_account_statements(requests, led.cards, led.sub_activity)


def visible_cards(spark: SparkSession, data_dir: str, as_of: DateLike = None) -> DataFrame:
    led = ledger(spark, data_dir, as_of)
    return reports.visible_cards(read_table(spark, data_dir, "report_requests"), led.users,
                                 led.accounts, led.cards, led.as_of)


def access_audit_log(spark: SparkSession, data_dir: str,
                     audit_dir: str | None = None) -> DataFrame:
    """Append an audit row per request to the table in ``audit_dir`` (default: a new one); return it."""
    rows = reports.access_audit_log(read_table(spark, data_dir, "report_requests"))
    return reports.append_audit_rows(rows, audit_dir or work_dir(spark, "audit"))


def holder_login_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.holder_login_activity(read_table(spark, data_dir, "report_requests"),
                                         ledger(spark, data_dir).users)


def unauthorized_lookups(spark: SparkSession, data_dir: str, as_of: DateLike = None) -> DataFrame:
    led = ledger(spark, data_dir, as_of)
    return reports.unauthorized_lookups(read_table(spark, data_dir, "report_requests"), led.users,
                                        led.accounts, led.cards)


# ---------------------------------------------------------------------------
# Portfolio analytics
# ---------------------------------------------------------------------------

def holder_portfolio(spark: SparkSession, data_dir: str, as_of: DateLike = None,
                     cycle: str = "30d", rate_mode: str = "multiply") -> DataFrame:
    led = ledger(spark, data_dir, as_of, cycle, rate_mode)
    return analytics.holder_portfolio(led.holders, led.accounts, led.cards, led.positions,
                                      led.as_of)


def fee_revenue_by_month(spark: SparkSession, data_dir: str, as_of: DateLike = None,
                         cycle: str = "30d", rate_mode: str = "multiply") -> DataFrame:
    led = ledger(spark, data_dir, as_of, cycle, rate_mode)
    return analytics.fee_revenue_by_month(led.charges, led.masters)


def delinquent_accounts(spark: SparkSession, data_dir: str, as_of: DateLike = None,
                        cycle: str = "30d", rate_mode: str = "multiply") -> DataFrame:
    led = ledger(spark, data_dir, as_of, cycle, rate_mode)
    return analytics.delinquent_accounts(led.statements, led.charges)


def top_spending_accounts(spark: SparkSession, data_dir: str, as_of: DateLike = None,
                          limit: int = 100) -> DataFrame:
    return analytics.top_spending_accounts(ledger(spark, data_dir, as_of).resolved, limit)


def suspicious_by_card(spark: SparkSession, data_dir: str, as_of: DateLike = None) -> DataFrame:
    led = ledger(spark, data_dir, as_of)
    return analytics.suspicious_by_card(led.cards, led.suspicious)


def approx_active_cards_by_month(spark: SparkSession, data_dir: str,
                                 as_of: DateLike = None) -> DataFrame:
    return analytics.approx_active_cards_by_month(ledger(spark, data_dir, as_of).resolved)


def double_post_candidates(spark: SparkSession, data_dir: str,
                           as_of: DateLike = None) -> DataFrame:
    return analytics.double_post_candidates(ledger(spark, data_dir, as_of).alike(analytics.SAME_POST))


def approx_balance_quantiles(spark: SparkSession, data_dir: str, as_of: DateLike = None,
                             cycle: str = "30d", rate_mode: str = "multiply") -> DataFrame:
    led = ledger(spark, data_dir, as_of, cycle, rate_mode)
    return analytics.approx_balance_quantiles(led.statements, led.masters)


def unusual_spending(spark: SparkSession, data_dir: str, as_of: DateLike = None, days: int = 90,
                     at_least: int = 10, factor: int = 10) -> DataFrame:
    return analytics.unusual_spending(ledger(spark, data_dir, as_of).resolved, days, at_least, factor)


def minimum_payment_history(spark: SparkSession, data_dir: str, as_of: DateLike = None,
                            cycle: str = "30d", rate_mode: str = "multiply") -> DataFrame:
    led = ledger(spark, data_dir, as_of, cycle, rate_mode)
    return analytics.minimum_payment_history(led.statements, led.as_of)


def dormant_accounts(spark: SparkSession, data_dir: str, as_of: DateLike = None,
                     days: int = 90) -> DataFrame:
    led = ledger(spark, data_dir, as_of)
    return analytics.dormant_accounts(led.masters, led.assigned, led.positions, led.as_of, days)


def receivables_rollforward(spark: SparkSession, data_dir: str, as_of: DateLike = None,
                            cycle: str = "30d", rate_mode: str = "multiply") -> DataFrame:
    led = ledger(spark, data_dir, as_of, cycle, rate_mode)
    return analytics.receivables_rollforward(led.postings, led.masters, led.as_of)


def receivables_ageing(spark: SparkSession, data_dir: str, as_of: DateLike = None,
                       cycle: str = "30d", rate_mode: str = "multiply") -> DataFrame:
    led = ledger(spark, data_dir, as_of, cycle, rate_mode)
    return analytics.receivables_ageing(led.postings, led.as_of)


def compromised_merchants(spark: SparkSession, data_dir: str, as_of: DateLike = None) -> DataFrame:
    led = ledger(spark, data_dir, as_of)
    return analytics.compromised_merchants(led.resolved, led.suspicious, led.cards)


def connected_exposure(spark: SparkSession, data_dir: str, as_of: DateLike = None) -> DataFrame:
    led = ledger(spark, data_dir, as_of)
    return exposure.connected_exposure(led.holders, led.masters, led.additionals, led.positions)


def missed_payment_risk(spark: SparkSession, data_dir: str, as_of: DateLike = None,
                        cutoff: DateLike = None) -> DataFrame:
    """Chance of a missed minimum payment per statement opened after ``cutoff`` (default: 90 days before the end)."""
    led = ledger(spark, data_dir, as_of)
    return risk.missed_payment_risk(led.statements, led.as_of,
                                    to_date(cutoff) or led.as_of - dt.timedelta(days=90))


def tariff_simulation(spark: SparkSession, data_dir: str, as_of: DateLike = None,
                      cycle: str = "30d", rate_mode: str = "multiply") -> DataFrame:
    return tariffs.tariff_simulation(ledger(spark, data_dir, as_of, cycle, rate_mode))


def late_record_corrections(spark: SparkSession, data_dir: str, cycle: str = "30d",
                            rate_mode: str = "multiply") -> DataFrame:
    apply_job_conf(spark)
    return corrections.late_record_corrections(
        read_tables(spark, data_dir, with_requests=False), cycle, rate_mode)


# ---------------------------------------------------------------------------
# Stored ledgers
# ---------------------------------------------------------------------------

def advance_ledger(spark: SparkSession, store_root: str, data_dir: str,
                   cycle: str = "30d", rate_mode: str = "multiply") -> DataFrame:
    """Extend the ledger stored under ``store_root`` by the feed in ``data_dir``.

    Records the store already holds are ignored; records dated on or before
    its last processed day are rejected as late.  Returns the stored statements.
    """
    from cardledger.plans.store import LedgerStore
    store = LedgerStore(spark, store_root)
    store.advance(read_tables(spark, data_dir, with_requests=False),
                  late_rule="on_or_before", cycle=cycle, rate_mode=rate_mode)
    return store.statements()
