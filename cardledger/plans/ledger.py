"""The end-to-end replay: the whole ledger from the feed history and the catalogs.

``Ledger`` wires the operators together.  Each table is a lazily built property,
so a job that needs only the cards never plans the billing fold, and tables
reused by many later steps (the acceptance decisions, the resolved movements,
the fold) are materialized once.  Shuffles are keyed on ``master_code`` for
everything per account and on ``card_code`` only for resolving movements.
"""

from __future__ import annotations

import copy
import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions import names as N
from cardledger.functions.columns import CYCLE_MODES, RATE_MODES
from cardledger.functions.windows import running_sum
from cardledger.operators import acceptance, accounts, billing, cards, cycles, interest, posting
from cardledger.schemas import MONEY
from cardledger.session import materialize
from cardledger.sources import catalogs
from cardledger.sources.tables import Tables, last_feed_day

POSTING_COLUMNS = ["master_code", "op_date", "phase", "seq", "cycle", "account_code",
                   "card_code", "movement_type", "movement_date", "amount", "description",
                   "reference"]
INTEREST_COLUMNS = ["master_code", "op_date", "cycle", "kind", "entry", "amount",
                    "accrued_after"]
# What only lists of movements show.  It takes most of a movement's room.
LISTED_ONLY = ["movement_date", "description", "reference", "new_card_code", "invalidated_on",
               "invalidated_seq"]


class Ledger:
    """All ledger tables of one run over ``tables``.

    ``as_of`` is the last day processed (default: the feed's last operation
    day); records after it are not applied.  ``cycle`` picks the calendar
    (``30d`` or ``monthly``) and ``rate_mode`` the interest formula.
    """

    only: DataFrame | None = None  # the masters that this ledger is limited to

    def __init__(self, tables: Tables, as_of: dt.date | None = None, cycle: str = "30d",
                 rate_mode: str = "multiply"):
        if cycle not in CYCLE_MODES:
            raise ValueError(f"cycle must be one of {CYCLE_MODES}")
        if rate_mode not in RATE_MODES:
            raise ValueError(f"rate_mode must be one of {RATE_MODES}")
        self.cycle = cycle
        self.rate_mode = rate_mode
        feed = tables.distinct_feed()
        if as_of is None:
            # Copies share their op_date, so the raw tables give the same last
            # day without the deduplicating shuffle.
            as_of = last_feed_day(tables).first()["as_of"]
        else:
            feed = feed.filter_feed(F.col("op_date") <= F.lit(as_of))
        self.as_of: dt.date = as_of
        self.tables = feed

    # -- catalogs ---------------------------------------------------------
    @cached_property
    def catalog(self) -> DataFrame:
        return catalogs.load_catalogs(self.tables.catalog_entries)

    @cached_property
    def movement_types(self) -> DataFrame:
        return catalogs.load_movement_types(self.tables.movement_kinds)

    @cached_property
    def rules(self) -> DataFrame:
        return catalogs.load_business_rules(self.tables.rule_values)

    @cached_property
    def type_terms(self) -> DataFrame:
        return materialize(catalogs.terms_by_type(self.rules))

    # -- acceptance -------------------------------------------------------
    @cached_property
    def decisions(self) -> acceptance.Decisions:
        return acceptance.Decisions(self.tables, self.catalog, self.movement_types,
                                    self.type_terms)

    def limited_to(self, masters: DataFrame) -> Ledger:
        """The same ledger for some masters only (``master_code``).

        It shares what was accepted, and reads and bills the movements of
        those masters alone, so its cost follows them.
        """
        part = copy.copy(self)
        shared = {"tables", "as_of", "cycle", "rate_mode", "catalog", "movement_types", "rules",
                  "type_terms", "decisions", "cards"}
        self.decisions  # so that both ledgers use one
        part.__dict__ = {k: v for k, v in self.__dict__.items() if k in shared}
        part.only = materialize(masters.select("master_code").distinct())
        return part

    def _own(self, accounts: DataFrame, column: str) -> DataFrame:
        if self.only is None:
            return accounts
        return accounts.join(self.only.withColumnRenamed("master_code", column), column, "left_semi")

    @cached_property
    def rejects(self) -> DataFrame:
        return acceptance.rejected_records(self.decisions)

    # -- holders and accounts --------------------------------------------
    @cached_property
    def holders(self) -> DataFrame:
        return accounts.onboard_cardholders(self.decisions.holders)

    @cached_property
    def users(self) -> DataFrame:
        return accounts.holder_users(self.decisions.holders, self.catalog)

    @cached_property
    def masters(self) -> DataFrame:
        return materialize(accounts.open_master_accounts(
            self._own(self.decisions.masters, "account_code"), self.type_terms))

    @cached_property
    def additionals(self) -> DataFrame:
        return materialize(accounts.open_additional_accounts(
            self._own(self.decisions.additionals, "master_code"), self.masters, self.cycle))

    @cached_property
    def accounts(self) -> DataFrame:
        return accounts.all_accounts(self.masters, self.additionals)

    @cached_property
    def terms(self) -> DataFrame:
        return accounts.account_terms(self.accounts, self.type_terms)

    @cached_property
    def master_terms(self) -> DataFrame:
        return (self.masters.select("master_code", "account_type")
                .join(F.broadcast(self.type_terms), "account_type"))

    # -- cards ------------------------------------------------------------
    @cached_property
    def cards(self) -> DataFrame:
        return cards.reissue_cards(self.decisions.card_table)

    @cached_property
    def issued_cards(self) -> DataFrame:
        return cards.issue_cards(self.decisions.cards)

    # -- posting ----------------------------------------------------------
    @cached_property
    def resolved(self) -> DataFrame:
        return acceptance.resolved_movements(self.decisions, self.only)

    def alike(self, columns: list[str]) -> DataFrame:
        """All movements that share ``columns`` with another record, and few besides."""
        return materialize(acceptance.resolved_movements(self.decisions, self.only, alike=columns))

    @cached_property
    def listed(self) -> DataFrame:
        """Movements on their statements, with all that lists of movements show."""
        return materialize(posting.assign_statement(self.resolved, self.type_terms,
                                                    self.cycle))

    @cached_property
    def assigned(self) -> DataFrame:
        """Movements on their statements, with what billing reads."""
        if "listed" in self.__dict__:
            return self.listed.drop(*LISTED_ONLY)
        return materialize(posting.assign_statement(self.resolved, self.type_terms,
                                                    self.cycle).drop(*LISTED_ONLY))

    @cached_property
    def cycles(self) -> DataFrame:
        return materialize(cycles.billing_cycles(self.masters, self.type_terms, self.as_of,
                                                 self.cycle))

    @cached_property
    def fees(self) -> DataFrame:
        """Reissue fees, with the cycle of the movement."""
        return cards.card_fees(self.assigned, self.accounts, self.terms)

    @cached_property
    def activity(self) -> DataFrame:
        return materialize(posting.statement_activity(
            self.cycles, posting.statement_totals(self.assigned), self.fees))

    @cached_property
    def suspicious(self) -> DataFrame:
        return posting.suspicious_movements(
            acceptance.resolved_movements(self.decisions, self.only, invalidated=True))

    @cached_property
    def sub_statements(self) -> DataFrame:
        return posting.open_sub_statements(self.cycles, self.additionals)

    @cached_property
    def sub_activity(self) -> DataFrame:
        return posting.sub_statement_activity(self.sub_statements, self.assigned, self.fees)

    # -- billing ----------------------------------------------------------
    @cached_property
    def runs(self) -> DataFrame:
        return interest.daily_runs(self.cycles, self.assigned, self.as_of)

    @cached_property
    def cycle_inputs(self) -> DataFrame:
        return materialize(billing.cycle_inputs(self.cycles, self.activity, self.master_terms,
                                                self.additionals, self.runs, self.as_of))

    @cached_property
    def folded(self) -> DataFrame:
        return materialize(billing.fold_statements(self.cycle_inputs, self.rate_mode))

    @cached_property
    def statements(self) -> DataFrame:
        return billing.close_statements(self.cycles, self.activity, self.folded)

    @cached_property
    def charges(self) -> DataFrame:
        return billing.closing_charges(self.cycle_inputs, self.folded)

    @cached_property
    def redemptions(self) -> DataFrame:
        return billing.redeem_interest(self.cycle_inputs, self.folded)

    @cached_property
    def latest_cards(self) -> DataFrame:
        return cards.latest_card(self.cycles, self.cards)

    # -- interest ---------------------------------------------------------
    @cached_property
    def balances(self) -> DataFrame:
        # The stored inputs hold the runs, so movements are not added up by day again.
        runs = self.cycle_inputs.select("master_code", "cycle", F.inline("runs"))
        return interest.daily_balances(runs, self.folded)

    @cached_property
    def current_accruals(self) -> DataFrame:
        return interest.accrue_current_interest(self.balances, self.master_terms,
                                                self.rate_mode)

    @cached_property
    def penalty_accruals(self) -> DataFrame:
        openings = self.folded.join(self.cycle_inputs.select(
            "master_code", "cycle", "due_date", "close_date", "paid_before_due"),
            ["master_code", "cycle"])
        return interest.accrue_penalty_interest(openings, self.master_terms, self.as_of,
                                                self.rate_mode)

    @cached_property
    def interest_movements(self) -> DataFrame:
        return (self.current_accruals.select(*INTEREST_COLUMNS)
                .unionByName(self.penalty_accruals.select(*INTEREST_COLUMNS))
                .unionByName(self.redemptions.select(*INTEREST_COLUMNS)))

    # -- running balance --------------------------------------------------
    @cached_property
    def postings(self) -> DataFrame:
        """Feed movements (phase 0) and closing charges (phase 1) with signed amounts."""
        sums = ["master_code", "op_date", "phase", "seq", "cycle", "movement_type", "amount",
                "signed_amount"]
        closing = self.charges.withColumns({
            "op_date": F.col("close_date"), "phase": F.lit(1), "seq": F.col("seq").cast("bigint"),
            "signed_amount": F.col("amount").cast(MONEY)})
        return self.assigned.withColumn("phase", F.lit(0)).select(*sums).unionByName(
            closing.select(*sums))

    @cached_property
    def listed_postings(self) -> DataFrame:
        """``postings`` with all that lists of movements show."""
        feed = self.listed.select(
            "master_code", "op_date", F.lit(0).alias("phase"), "seq", "cycle", "account_code",
            "card_code", "movement_type", "movement_date", "amount", "description",
            "reference", "signed_amount")
        booked = self.charges.join(self.latest_cards.drop("close_date"),
                                   ["master_code", "cycle"], "left")
        closing = booked.select(
            "master_code", F.col("close_date").alias("op_date"), F.lit(1).alias("phase"),
            F.col("seq").cast("bigint").alias("seq"), "cycle",
            F.col("master_code").alias("account_code"), "card_code", "movement_type",
            F.col("close_date").alias("movement_date"), "amount", "description",
            F.lit(N.CLOSING_REFERENCE).alias("reference"),
            F.col("amount").cast(MONEY).alias("signed_amount"))
        return feed.unionByName(closing)

    @cached_property
    def movements(self) -> DataFrame:
        """The movements table: every posting with the master's balance after it."""
        return running_sum(self.listed_postings, "master_code", ["op_date", "phase"], "seq",
                           "signed_amount", "new_balance")

    @cached_property
    def positions(self) -> DataFrame:
        accruals = self.current_accruals.select(*INTEREST_COLUMNS).unionByName(
            self.penalty_accruals.select(*INTEREST_COLUMNS))
        return interest.account_positions(self.masters, self.postings, accruals,
                                          self.cycles, self.as_of)
