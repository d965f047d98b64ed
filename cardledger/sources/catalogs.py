"""The issuer's catalogs: small lists, movement types and business rules.

All three inputs have a fixed size (a handful of rows per account type), so
they are safe to broadcast into the large joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions import names as N
from cardledger.schemas import MONEY, RATE


def load_catalogs(catalog_entries: DataFrame) -> DataFrame:
    """One row per distinct trimmed ``(kind, name)``; empty names are dropped.

    When one entry repeats with different attributes, the smallest non-null
    ``format`` and ``action`` are kept.  Case and Unicode form are untouched.
    """
    return (catalog_entries
            .select(F.trim("section").alias("kind"), F.trim("name").alias("name"),
                    "format", "action")
            .filter(F.col("name").isNotNull() & (F.col("name") != ""))
            .groupBy("kind", "name")
            .agg(F.min("format").alias("format"), F.min("action").alias("action")))


def catalog_names(catalog: DataFrame, section: str) -> DataFrame:
    """The names listed under one catalog section."""
    return catalog.filter(F.col("kind") == section).select("name")


def load_movement_types(movement_kinds: DataFrame) -> DataFrame:
    """Movement types with their action and their ATM and branch counting flags.

    A flag counts only when it is exactly ``SI`` after trimming.
    """
    trimmed = movement_kinds.select(
        F.trim("name").alias("movement_type"), F.trim("action").alias("action"),
        F.trim("atm_flag").eqNullSafe("SI").alias("counts_atm"),
        F.trim("branch_flag").eqNullSafe("SI").alias("counts_branch"))
    return (trimmed.groupBy("movement_type")
            .agg(F.min("action").alias("action"),
                 F.max("counts_atm").alias("counts_atm"),
                 F.max("counts_branch").alias("counts_branch"))
            .select("movement_type", "action",
                    (F.col("action") == N.CREDIT_ACTION).alias("is_credit"),
                    "counts_atm", "counts_branch"))


def load_business_rules(rule_values: DataFrame) -> DataFrame:
    """Route each rule value to amount, rate, operations or days by its kind.

    Amounts round half up to four places, rates to six, operation and day
    counts to whole numbers.  A rule of another kind keeps its row with all
    four value columns null.
    """
    value = F.col("value").cast("decimal(38,12)")
    kind = F.col("kind")
    routed = rule_values.select(
        F.trim("account_type").alias("account_type"),
        F.trim("rule_name").alias("rule_name"),
        F.trim("rule_kind").alias("kind"),
        "value")
    return (routed
            .select("account_type", "rule_name", "kind",
                    F.when(kind == N.KIND_AMOUNT, F.round(value, 4)).cast(MONEY).alias("amount"),
                    F.when(kind == N.KIND_RATE, F.round(value, 6)).cast(RATE).alias("rate"),
                    F.when(kind == N.KIND_OPERATIONS, F.round(value, 0)).cast("bigint")
                    .alias("operations"),
                    F.when(kind == N.KIND_DAYS, F.round(value, 0)).cast("bigint").alias("days"))
            .groupBy("account_type", "rule_name")
            .agg(F.min("kind").alias("kind"), F.min("amount").alias("amount"),
                 F.min("rate").alias("rate"), F.min("operations").alias("operations"),
                 F.min("days").alias("days")))


def terms_by_type(rules: DataFrame) -> DataFrame:
    """One row per account type with all 14 rule values as columns.

    A type that lacks any rule gets nulls; ``complete`` tells whether it has all.
    """
    pivot_names = [name for name, _, _ in N.RULES]
    aggs = []
    for name, column, source in N.RULES:
        cast = MONEY if source == "amount" else RATE if source == "rate" else "bigint"
        aggs.append(F.max(F.when(F.col("rule_name") == name, F.col(source))).cast(cast)
                    .alias(column))
    by_type = (rules.filter(F.col("rule_name").isin(pivot_names))
               .groupBy("account_type").agg(*aggs))
    complete = F.lit(True)
    for _, column, _ in N.RULES:
        complete = complete & F.col(column).isNotNull()
    return by_type.withColumn("complete", complete)


# Reference SQL (DuckDB, tables as views under their names) stating what the
# three catalog loads return, used to test them.
LOAD_CATALOGS_SQL = """
SELECT trim(section) AS kind, trim(name) AS name, min(format) AS format, min(action) AS action
FROM catalog_entries
WHERE name IS NOT NULL AND trim(name) <> ''
GROUP BY trim(section), trim(name)
"""

LOAD_MOVEMENT_TYPES_SQL = """
SELECT trim(name) AS movement_type,
       min(trim(action)) AS action,
       min(trim(action)) = 'Credito' AS is_credit,
       bool_or(coalesce(trim(atm_flag) = 'SI', false)) AS counts_atm,
       bool_or(coalesce(trim(branch_flag) = 'SI', false)) AS counts_branch
FROM movement_kinds
GROUP BY trim(name)
"""

LOAD_BUSINESS_RULES_SQL = """
SELECT trim(account_type) AS account_type, trim(rule_name) AS rule_name,
       min(trim(rule_kind)) AS kind,
       min(CASE WHEN trim(rule_kind) = 'Monto Monetario'
                THEN CAST(round(CAST(value AS DECIMAL(38, 12)), 4) AS DECIMAL(19, 4)) END) AS amount,
       min(CASE WHEN trim(rule_kind) = 'Porcentaje'
                THEN CAST(round(CAST(value AS DECIMAL(38, 12)), 6) AS DECIMAL(9, 6)) END) AS rate,
       min(CASE WHEN trim(rule_kind) = 'Cantidad de Operaciones'
                THEN CAST(round(CAST(value AS DECIMAL(38, 12)), 0) AS BIGINT) END) AS operations,
       min(CASE WHEN trim(rule_kind) = 'Cantidad de Dias'
                THEN CAST(round(CAST(value AS DECIMAL(38, 12)), 0) AS BIGINT) END) AS days
FROM rule_values
GROUP BY trim(account_type), trim(rule_name)
"""
