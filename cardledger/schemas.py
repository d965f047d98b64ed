"""Declared schemas of the input tables and shared type constants.

Inputs are never read with schema inference: codes such as ``0001`` must stay
text, and money must be an exact decimal.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
RATE = T.DecimalType(9, 6)

_S, _L, _D, _I = T.StringType(), T.LongType(), T.DateType(), T.IntegerType()

# Columns every feed record carries: the operation day of its block, its
# position in the feed (increasing within a day) and the file it arrived in.
FEED_TAIL = [
    T.StructField("op_date", _D),
    T.StructField("seq", _L),
    T.StructField("source_file", _S),
]


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


HOLDER_EVENTS = T.StructType(
    _struct(("document_value", _S), ("document_type", _S), ("name", _S),
            ("username", _S)).fields + FEED_TAIL)

MASTER_EVENTS = T.StructType(
    _struct(("account_code", _L), ("account_type", _S), ("credit_limit", MONEY),
            ("holder_document", _S)).fields + FEED_TAIL)

ADDITIONAL_EVENTS = T.StructType(
    _struct(("account_code", _L), ("master_code", _L),
            ("holder_document", _S)).fields + FEED_TAIL)

CARD_EVENTS = T.StructType(
    _struct(("card_code", _S), ("account_code", _L), ("expiry", _S)).fields + FEED_TAIL)

MOVEMENT_EVENTS = T.StructType(
    _struct(("movement_type", _S), ("card_code", _S), ("movement_date", _D),
            ("amount", MONEY), ("description", _S), ("reference", _S),
            ("new_card_code", _S)).fields + FEED_TAIL)

REPORT_REQUESTS = _struct(
    ("request_id", _L), ("report", _S), ("username", _S), ("ip", _S),
    ("card_code", _S), ("cycle", _I), ("requested_at", T.TimestampType()))

RULE_VALUES = _struct(
    ("rule_name", _S), ("account_type", _S), ("rule_kind", _S), ("value", T.DoubleType()))

MOVEMENT_KINDS = _struct(
    ("name", _S), ("action", _S), ("atm_flag", _S), ("branch_flag", _S))

CATALOG_ENTRIES = _struct(
    ("section", _S), ("name", _S), ("format", _S), ("action", _S))

FEED_SCHEMAS = {
    "holder_events": HOLDER_EVENTS,
    "master_events": MASTER_EVENTS,
    "additional_events": ADDITIONAL_EVENTS,
    "card_events": CARD_EVENTS,
    "movement_events": MOVEMENT_EVENTS,
}

TABLE_SCHEMAS = {
    **FEED_SCHEMAS,
    "report_requests": REPORT_REQUESTS,
    "rule_values": RULE_VALUES,
    "movement_kinds": MOVEMENT_KINDS,
    "catalog_entries": CATALOG_ENTRIES,
}

# Record kinds in the order a day's blocks are applied.
RECORD_KINDS = ["holder", "master", "additional", "card", "movement"]
KIND_TABLE = {
    "holder": "holder_events",
    "master": "master_events",
    "additional": "additional_events",
    "card": "card_events",
    "movement": "movement_events",
}

STATEMENT_COLUMNS = [
    "master_code", "cycle", "start_date", "close_date", "due_date", "is_closed",
    "opening_balance", "min_payment", "prior_current_interest",
    "prior_penalty_interest", "paid_before_due", "total_purchases", "n_purchases",
    "total_withdrawals", "n_withdrawals", "total_payments", "n_payments",
    "total_debits", "n_debits", "total_credits", "n_credits", "n_atm", "n_branch",
    "closing_balance",
]
