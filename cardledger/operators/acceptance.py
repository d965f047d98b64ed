"""Which feed records apply, and why the others are set aside.

The feed is applied in ``(op_date, kind, seq)`` order, kinds running holder,
master, additional, card, movement within a day.  A record is set aside with
the first failing test, in this order: ``bad_value``, ``unknown_type``,
``unknown_rule``, ``unknown_holder``, ``unknown_account``, ``unknown_card``,
``duplicate_key``; the rest of the feed goes on.

"So far" tests (is the holder, account or card already accepted?) only look at
earlier records, so they become joins with an ordering predicate.  Two kinds of
key are claimed by more than one kind of record: account codes (masters and
additional accounts) and card codes (card records and reissue movements).  The
first valid claim wins.  Because a claim's validity depends only on strictly
earlier records, iterating "accept the first valid claims, re-test validity" to
a fixed point reproduces the sequential outcome; each round is a small join.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions import names as N
from cardledger.functions.columns import clean, signed_amount
from cardledger.schemas import MONEY, RECORD_KINDS
from cardledger.session import materialize
from cardledger.sources.catalogs import catalog_names
from cardledger.sources.tables import Tables, mostly_among, mostly_repeated, repeated_marks, without_copies

KIND_RANK = {kind: rank for rank, kind in enumerate(RECORD_KINDS)}


def _same_keys(a: DataFrame, b: DataFrame, keys: list[str]) -> bool:
    """True when both frames hold the same key tuples (one job)."""
    left = a.select(*keys).withColumn("_a", F.lit(True))
    right = b.select(*keys).withColumn("_b", F.lit(True))
    return left.join(right, keys, "full").filter(
        F.col("_a").isNull() | F.col("_b").isNull()).limit(1).count() == 0


def _earlier(on: Column, on_seq: Column, day: Column, seq: Column) -> Column:
    """(on, on_seq) strictly before (day, seq)."""
    return (on < day) | ((on == day) & (on_seq < seq))


def _flag(names: DataFrame, column: str, flag: str) -> DataFrame:
    return F.broadcast(names.select(F.col("name").alias(column)).distinct()
                       .withColumn(flag, F.lit(True)))


# ---------------------------------------------------------------------------
# Holders
# ---------------------------------------------------------------------------

def decide_holders(holder_events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every distinct holder record with ``reason`` (null when accepted)."""
    h = holder_events.select(
        F.trim("document_value").alias("document_value"),
        F.trim("document_type").alias("document_type"),
        F.trim("name").alias("name"), F.trim("username").alias("username"),
        "op_date", "seq")
    h = h.join(_flag(catalog_names(catalog, N.SECTION_DOCUMENT_TYPES), "document_type",
                     "_known"), "document_type", "left")
    static = (F.when(F.col("document_value").isNull() | (F.col("document_value") == ""),
                     N.BAD_VALUE)
              .when(F.col("_known").isNull(), N.UNKNOWN_TYPE))
    h = h.withColumn("_static", static)
    first = Window.partitionBy("document_value", F.col("_static").isNull()).orderBy(
        "op_date", "seq")
    return (h.withColumn("reason", F.coalesce(
                F.col("_static"),
                F.when(F.row_number().over(first) > 1, F.lit(N.DUPLICATE_KEY))))
            .drop("_known", "_static"))


# ---------------------------------------------------------------------------
# Accounts
# ---------------------------------------------------------------------------

def _static_masters(master_events: DataFrame, catalog: DataFrame, type_terms: DataFrame,
                    holders: DataFrame) -> DataFrame:
    m = master_events.select(
        "account_code", F.trim("account_type").alias("account_type"), "credit_limit",
        F.trim("holder_document").alias("holder_document"), "op_date", "seq")
    m = m.join(_flag(catalog_names(catalog, N.SECTION_ACCOUNT_TYPES), "account_type",
                     "_known"), "account_type", "left")
    complete = F.broadcast(type_terms.filter("complete").select("account_type")
                           .withColumn("_complete", F.lit(True)))
    m = m.join(complete, "account_type", "left")
    m = m.join(holders.select(F.col("document_value").alias("holder_document"),
                              F.col("created_on").alias("_holder_on")),
               "holder_document", "left")
    static = (F.when(F.col("credit_limit").isNull() | (F.col("credit_limit") < 0), N.BAD_VALUE)
              .when(F.col("_known").isNull(), N.UNKNOWN_TYPE)
              .when(F.col("_complete").isNull(), N.UNKNOWN_RULE)
              .when(F.col("_holder_on").isNull() | (F.col("_holder_on") > F.col("op_date")),
                    N.UNKNOWN_HOLDER))
    return m.withColumn("_static", static).drop("_known", "_complete", "_holder_on")


def _static_additionals(additional_events: DataFrame, holders: DataFrame) -> DataFrame:
    a = additional_events.select(
        "account_code", "master_code", F.trim("holder_document").alias("holder_document"),
        "op_date", "seq")
    a = a.join(holders.select(F.col("document_value").alias("holder_document"),
                              F.col("created_on").alias("_holder_on")),
               "holder_document", "left")
    static = F.when(F.col("_holder_on").isNull() | (F.col("_holder_on") > F.col("op_date")),
                    N.UNKNOWN_HOLDER)
    return a.withColumn("_static", static).drop("_holder_on")


def _winning_codes(claims: DataFrame) -> DataFrame:
    """``(account_code, rank, seq)`` of the first claim per code."""
    return (claims.groupBy("account_code")
            .agg(F.min(F.struct("op_date", "rank", "seq")).alias("_w"))
            .select("account_code", F.col("_w.rank").alias("rank"), F.col("_w.seq").alias("seq")))


def settle_accounts(masters: DataFrame, additionals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Resolve account-code claims between masters and additional accounts.

    An additional account is valid when its master was accepted on or before
    its day; the first valid claim of a code wins.
    """
    m_claims = (masters.filter(F.col("_static").isNull())
                .select("account_code", "op_date", F.lit(KIND_RANK["master"]).alias("rank"),
                        "seq"))
    a_cand = additionals.filter(F.col("_static").isNull()).select(
        "account_code", "master_code", "op_date", "seq")

    def valid_additionals(accepted_masters: DataFrame) -> DataFrame:
        owners = accepted_masters.select(F.col("account_code").alias("master_code"),
                                         F.col("op_date").alias("_master_on"))
        return (a_cand.join(owners, "master_code")
                .filter(F.col("_master_on") <= F.col("op_date"))
                .select("account_code", "master_code", "op_date", "seq"))

    def winners(a_valid: DataFrame) -> DataFrame:
        claims = m_claims.unionByName(a_valid.select(
            "account_code", "op_date", F.lit(KIND_RANK["additional"]).alias("rank"), "seq"))
        return _winning_codes(claims)

    def accepted_masters(a_valid: DataFrame) -> DataFrame:
        return m_claims.join(winners(a_valid), ["account_code", "rank", "seq"], "left_semi")

    a_valid = materialize(valid_additionals(
        m_claims.join(_winning_codes(m_claims), ["account_code", "rank", "seq"], "left_semi")))
    while True:  # each round settles at least the next claim in time
        a_next = materialize(valid_additionals(accepted_masters(a_valid)))
        if _same_keys(a_valid, a_next, ["seq"]):
            break
        a_valid = a_next

    won = materialize(winners(a_valid))

    def won_by(kind: str) -> DataFrame:
        return won.filter(F.col("rank") == KIND_RANK[kind]).select("seq", F.lit(True).alias("_won"))

    valid = a_valid.select("seq").withColumn("_valid", F.lit(True))
    m_out = (masters.join(won_by("master"), "seq", "left")
             .withColumn("reason", F.coalesce(
                 F.col("_static"), F.when(F.col("_won").isNull(), F.lit(N.DUPLICATE_KEY))))
             .drop("_static", "_won"))
    a_out = (additionals.join(won_by("additional"), "seq", "left").join(valid, "seq", "left")
             .withColumn("reason", F.coalesce(
                 F.col("_static"),
                 F.when(F.col("_valid").isNull(), F.lit(N.UNKNOWN_ACCOUNT)),
                 F.when(F.col("_won").isNull(), F.lit(N.DUPLICATE_KEY))))
             .drop("_static", "_won", "_valid"))
    return m_out, a_out


# ---------------------------------------------------------------------------
# Cards and movements
# ---------------------------------------------------------------------------

EXPIRY_PATTERN = r"^(\d{1,2})/(\d{4})$"


def _static_cards(card_events: DataFrame, accounts: DataFrame) -> DataFrame:
    c = card_events.select(F.trim("card_code").alias("card_code"), "account_code",
                           F.trim("expiry").alias("expiry"), "op_date", "seq")
    month = F.regexp_extract("expiry", EXPIRY_PATTERN, 1)
    year = F.regexp_extract("expiry", EXPIRY_PATTERN, 2)
    c = c.withColumn("expiry_month", F.when(month != "", month.cast("int"))) \
         .withColumn("expiry_year", F.when(year != "", year.cast("int")))
    c = c.join(accounts.select("account_code", "master_code",
                               F.col("opened_on").alias("_account_on")),
               "account_code", "left")
    good_expiry = F.col("expiry_month").between(1, 12) & F.col("expiry_year").isNotNull()
    static = (F.when(~F.coalesce(good_expiry, F.lit(False)), N.BAD_VALUE)
              .when(F.col("_account_on").isNull() | (F.col("_account_on") > F.col("op_date")),
                    N.UNKNOWN_ACCOUNT))
    return c.withColumn("_static", static).drop("_account_on")


def _static_movements(movement_events: DataFrame, movement_types: DataFrame) -> DataFrame:
    mv = movement_events.select(
        F.trim("movement_type").alias("movement_type"),
        F.trim("card_code").alias("card_code"), "movement_date", "amount", "description",
        "reference", clean("new_card_code").alias("new_card_code"), "op_date", "seq")
    feed_types = F.broadcast(
        movement_types.filter(F.col("movement_type").isin(N.FEED_MOVEMENT_TYPES))
        .select("movement_type", "action", "is_credit"))
    mv = mv.join(feed_types, "movement_type", "left")
    static = (F.when(F.col("amount").isNull() | (F.col("amount") < 0), N.BAD_VALUE)
              .when(F.col("action").isNull(), N.UNKNOWN_TYPE))
    return mv.withColumn("_static", static)


CARD_COLUMNS = ["card_code", "account_code", "master_code", "expiry_month", "expiry_year",
                "issued_on", "issued_seq", "replaces"]


def _chain_ends(links: DataFrame) -> DataFrame:
    """The last claim that each ``claim`` reaches by following ``up``: ``claim, end``.

    Each round replaces a pointer by its target's pointer, so a chain of n
    claims settles in about log2(n) rounds.
    """
    links = materialize(links.select("claim", "up"))
    while True:
        step = links.select(F.col("claim").alias("up"), F.col("up").alias("_next"))
        moved = links.join(step, "up", "left")
        if moved.filter(F.col("_next").isNotNull()).limit(1).count() == 0:
            return links.select("claim", F.coalesce("up", "claim").alias("end"))
        links = materialize(moved.select("claim", F.coalesce("_next", "up").alias("up")))


def settle_cards(cards: DataFrame, movements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Resolve card-code claims between card records and reissue movements.

    A reissue is valid when its card was issued strictly before it; its new
    card takes the used card's account and expires in the month of the
    reissue one year later.  The first valid claim of a code wins.  Returns
    the issued cards (with ``claim_seq``, the seq of the record that created
    each card) and the valid reissues.

    A claim hangs on the first claim of the card it uses.  Claims that lead,
    over codes nobody else claims, to a card that was never issued in time
    are dropped, until none is left; only contested codes need a further pass.
    """
    fields = ["card_code", "account_code", "master_code", "expiry_month", "expiry_year"]
    issued = cards.filter(F.col("_static").isNull()).select(
        *fields, F.col("op_date").alias("issued_on"), F.lit(-1).cast("bigint").alias("issued_seq"),
        F.lit(None).cast("string").alias("replaces"), F.lit(KIND_RANK["card"]).alias("rank"),
        F.col("seq").alias("claim_seq"), F.lit(None).cast("string").alias("movement_type"))
    replacements = movements.filter(F.col("_static").isNull() & F.col("new_card_code").isNotNull()).select(
        F.col("new_card_code").alias("card_code"), F.lit(None).cast("bigint").alias("account_code"),
        F.lit(None).cast("bigint").alias("master_code"), F.month("op_date").alias("expiry_month"),
        (F.year("op_date") + 1).alias("expiry_year"), F.col("op_date").alias("issued_on"),
        F.col("seq").alias("issued_seq"), F.col("card_code").alias("replaces"),
        F.lit(KIND_RANK["movement"]).alias("rank"), F.col("seq").alias("claim_seq"), "movement_type")
    claims = materialize(issued.unionByName(replacements)
                         .withColumn("claim", F.concat_ws(":", "rank", "claim_seq")))
    while True:
        first = claims.groupBy("card_code").agg(
            F.min(F.struct("issued_on", "rank", "claim_seq", "issued_seq", "claim")).alias("_f"),
            (F.count("*") > 1).alias("_contested"))
        linked = materialize(claims.select("claim", "issued_on", "issued_seq", F.col("replaces").alias("card_code"))
                             .join(first, "card_code", "left")
                             .select("claim", F.col("card_code").isNull().alias("is_root"), "_contested",
                                     F.when(_earlier(F.col("_f.issued_on"), F.col("_f.issued_seq"),
                                                     F.col("issued_on"), F.col("issued_seq")),
                                            F.col("_f.claim")).alias("parent")))
        lost = linked.filter(~F.col("is_root") & F.col("parent").isNull()).select(F.col("claim").alias("end"))
        if lost.limit(1).count() == 0:
            break
        sure = _chain_ends(linked.withColumn("up", F.when(~F.col("_contested"), F.col("parent"))))
        claims = materialize(claims.join(sure.join(lost, "end", "left_semi"), "claim", "left_anti"))

    roots = claims.filter(F.col("replaces").isNull()).select(
        F.col("claim").alias("end"), F.col("account_code").alias("_account"), F.col("master_code").alias("_master"))
    owned = _chain_ends(linked.withColumn("up", F.col("parent"))).join(roots, "end").drop("end")
    placed = materialize(claims.join(owned, "claim").withColumns(
        {"account_code": F.col("_account"), "master_code": F.col("_master")}))
    order = Window.partitionBy("card_code").orderBy("issued_on", "rank", "claim_seq")
    table = placed.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") == 1).select(
        *fields, "issued_on", "issued_seq", "replaces", "claim_seq")
    valid = placed.filter(F.col("replaces").isNotNull()).select(
        F.col("claim_seq").alias("seq"), F.col("issued_on").alias("op_date"), F.col("replaces").alias("card_code"),
        F.col("card_code").alias("new_card_code"), "movement_type", "account_code", "master_code")
    return materialize(table), valid


def invalidations(accepted_reissues: DataFrame) -> DataFrame:
    """A card's first invalidating movement by ``(op_date, seq)``."""
    first = (accepted_reissues.groupBy("card_code")
             .agg(F.min(F.struct("op_date", "seq", "movement_type")).alias("_f")))
    return first.select("card_code", F.col("_f.op_date").alias("invalidated_on"),
                        F.col("_f.seq").alias("invalidated_seq"),
                        F.col("_f.movement_type").alias("invalidation_motive"))


class Decisions:
    """Every distinct feed record of ``tables`` with its outcome (``reason``, null when accepted).

    Each step is worked out when it is first asked for, so a list of holders or
    accounts reads no movement and settles no card.  Movements may come with
    copies, which are dropped here; the other tables come without.

    ``known_cards`` is the card table of an earlier run whose accepted records
    ``tables`` repeats: those cards keep their origin and first invalidation.
    """

    def __init__(self, tables: Tables, catalog: DataFrame, movement_types: DataFrame,
                 type_terms: DataFrame, known_cards: DataFrame | None = None):
        self.tables = tables
        self.catalog = catalog
        self.movement_types = movement_types
        self.type_terms = type_terms
        self.known_cards = known_cards

    @cached_property
    def holders(self) -> DataFrame:
        return materialize(decide_holders(self.tables.holder_events, self.catalog))

    @cached_property
    def _accounts(self) -> tuple[DataFrame, DataFrame]:
        holders = self.holders.filter(F.col("reason").isNull()).select(
            "document_value", F.col("op_date").alias("created_on"))
        masters, additionals = settle_accounts(
            _static_masters(self.tables.master_events, self.catalog, self.type_terms, holders),
            _static_additionals(self.tables.additional_events, holders))
        return materialize(masters), materialize(additionals)

    @property
    def masters(self) -> DataFrame:
        return self._accounts[0]

    @property
    def additionals(self) -> DataFrame:
        return self._accounts[1]

    @cached_property
    def _cards(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Card records, the card table, and the reissues that won their card code (``seq``)."""
        accounts = (self.masters.filter(F.col("reason").isNull())
                    .select("account_code", F.col("account_code").alias("master_code"),
                            F.col("op_date").alias("opened_on"))
                    .unionByName(self.additionals.filter(F.col("reason").isNull())
                                 .select("account_code", "master_code",
                                         F.col("op_date").alias("opened_on"))))
        cards = materialize(_static_cards(self.tables.card_events, accounts))
        card_table, valid_reissues = settle_cards(cards, self._reissues)

        won = card_table.select(F.col("claim_seq").alias("seq"), "replaces", F.lit(True).alias("_won"))
        won_cards = won.filter(F.col("replaces").isNull()).drop("replaces")
        won_replacements = won.filter(F.col("replaces").isNotNull()).drop("replaces")
        cards = (cards.join(won_cards, "seq", "left")
                 .withColumn("reason", F.coalesce(
                     F.col("_static"), F.when(F.col("_won").isNull(), F.lit(N.DUPLICATE_KEY))))
                 .drop("_static", "_won"))

        won_reissues = (valid_reissues.join(won_replacements, "seq", "left_semi")
                        .select("seq", F.lit(True).alias("_won")))
        uses = valid_reissues.join(won_reissues, "seq", "left_semi").select(
            "card_code", "op_date", "seq", "movement_type")
        if self.known_cards is not None:
            card_table = card_table.join(self.known_cards, "card_code", "left_anti").unionByName(
                self.known_cards.select(card_table.columns))
            uses = uses.unionByName(self.known_cards.filter("invalidated_on is not null").select(
                "card_code", F.col("invalidated_on").alias("op_date"),
                F.col("invalidated_seq").alias("seq"),
                F.col("invalidation_motive").alias("movement_type")))
        card_table = (card_table.join(invalidations(uses), "card_code", "left")
                      .select(*CARD_COLUMNS, "invalidated_on", "invalidated_seq",
                              "invalidation_motive", "claim_seq"))
        return cards, materialize(card_table), won_reissues

    @property
    def cards(self) -> DataFrame:
        return self._cards[0]

    @property
    def card_table(self) -> DataFrame:
        """Accepted cards, issued and replacements."""
        return self._cards[1]

    @cached_property
    def _reissues(self) -> DataFrame:
        """The few movement records that name a new card."""
        named = self.tables.movement_events.filter(clean("new_card_code").isNotNull())
        return _static_movements(named.distinct(), self.movement_types)

    @cached_property
    def _plain_movements(self) -> DataFrame:
        """The movement records that name no new card."""
        plain = self.tables.movement_events.filter(clean("new_card_code").isNull())
        return _static_movements(without_copies(plain, materialize(repeated_marks(plain))),
                                 self.movement_types)

    @property
    def movements(self) -> DataFrame:
        """All movement records with ``reason`` and the account, master and action they resolve to."""
        return self.movements_on(None)

    def movements_on(self, masters: DataFrame | None, invalidated: bool = False,
                     alike: list[str] | None = None) -> DataFrame:
        """The movement records on cards of ``masters`` (``master_code``), or all of them.

        ``invalidated`` leaves only those on cards that were invalidated at some
        time.  ``alike`` leaves out nearly all that share those columns with no
        other record, before any is resolved.
        """
        # The master's opening day and type ride along with each card, so placing
        # a movement on its statement needs no second shuffle of the movements.
        owners = self.masters.filter(F.col("reason").isNull()).select(
            F.col("account_code").alias("master_code"),
            F.col("op_date").alias("master_opened_on"), F.col("account_type").alias("master_type"))
        resolution = self.card_table.join(owners, "master_code", "left").select(
            "card_code", "account_code", "master_code", F.col("issued_on").alias("_on"),
            F.col("issued_seq").alias("_on_seq"), "invalidated_on", "invalidated_seq",
            "master_opened_on", "master_type")
        how, plain = "left", self._plain_movements
        if masters is not None:
            resolution, how = resolution.join(masters, "master_code", "left_semi"), "inner"
        if invalidated:
            resolution, how = resolution.filter(F.col("invalidated_on").isNotNull()), "inner"
            plain = mostly_among(plain, "card_code", self.card_table.filter(F.col("invalidated_on").isNotNull()))
        if alike:
            plain = mostly_repeated(plain, alike, plain.select(*alike).unionByName(self._reissues.select(*alike)))
        # Only reissues can lose a card-code claim, so only they are joined to the
        # claims' outcome; the bulk of the movements is not shuffled again by seq.
        won_reissues = self._cards[2]
        resolved = (plain.join(resolution, "card_code", how)
                    .withColumn("_won", F.lit(None).cast("boolean"))
                    .unionByName(self._reissues.join(resolution, "card_code", how)
                                 .join(won_reissues, "seq", "left")))
        issued_before = F.coalesce(
            _earlier(F.col("_on"), F.col("_on_seq"), F.col("op_date"), F.col("seq")), F.lit(False))
        reason = F.coalesce(
            F.col("_static"),
            F.when(~issued_before, F.lit(N.UNKNOWN_CARD)),
            F.when(F.col("new_card_code").isNotNull() & F.col("_won").isNull(),
                   F.lit(N.DUPLICATE_KEY)))
        return (resolved.withColumn("reason", reason)
                .withColumn("signed_amount", signed_amount(F.col("amount"), F.col("is_credit")))
                .drop("_static", "_won", "_on", "_on_seq"))


def rejected_records(decisions: Decisions) -> DataFrame:
    """The quarantine: one row per rejected distinct record with its reason."""
    def part(df: DataFrame, kind: str, key: Column) -> DataFrame:
        return (df.filter(F.col("reason").isNotNull())
                .select(F.lit(kind).alias("record_kind"), "op_date", "seq",
                        key.cast("string").alias("record_key"), "reason"))
    return (part(decisions.holders, "holder", F.col("document_value"))
            .unionByName(part(decisions.masters, "master", F.col("account_code")))
            .unionByName(part(decisions.additionals, "additional", F.col("account_code")))
            .unionByName(part(decisions.cards, "card", F.col("card_code")))
            .unionByName(part(decisions.movements, "movement", F.col("card_code"))))


def resolved_movements(decisions: Decisions, masters: DataFrame | None = None, invalidated: bool = False,
                       alike: list[str] | None = None) -> DataFrame:
    """Accepted movements (of ``masters``, or all) mapped card → account → master and type → action.

    ``invalidated`` leaves only those on cards that were invalidated at some
    time, ``alike`` hardly any but those that share these columns.
    """
    return decisions.movements_on(masters, invalidated, alike).filter(F.col("reason").isNull()).select(
        "master_code", "op_date", "seq", "account_code", "card_code", "movement_type",
        "action", "is_credit", "movement_date", F.col("amount").cast(MONEY).alias("amount"),
        "signed_amount", "description", "reference", "new_card_code", "invalidated_on",
        "invalidated_seq", "master_opened_on", "master_type")
