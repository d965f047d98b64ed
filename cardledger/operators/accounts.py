"""Holders, logins, accounts and the terms each account is billed by."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions import names as N
from cardledger.functions.columns import cycle_of
from cardledger.sources.catalogs import catalog_names


def onboard_cardholders(decided_holders: DataFrame) -> DataFrame:
    """One holder per accepted holder record, created on its operation day."""
    return decided_holders.filter(F.col("reason").isNull()).select(
        "document_value", "document_type", "name", "username",
        F.col("op_date").alias("created_on"))


def holder_users(decided_holders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every login: catalog administrators, then accepted holders' usernames.

    An administrator's name wins over a holder's; between holders the earlier
    record by ``(op_date, seq)`` wins.  Names compare exactly after trimming.
    """
    admins = catalog_names(catalog, N.SECTION_ADMINISTRATORS).select(
        F.col("name").alias("username"), F.lit(N.ROLE_ADMIN).alias("role"),
        F.lit(None).cast("string").alias("document_value"),
        F.lit(0).alias("_rank"), F.lit(None).cast("date").alias("op_date"),
        F.lit(None).cast("bigint").alias("seq"))
    holders = (decided_holders.filter(F.col("reason").isNull() & F.col("username").isNotNull())
               .select("username", F.lit(N.ROLE_HOLDER).alias("role"), "document_value",
                       F.lit(1).alias("_rank"), "op_date", "seq"))
    first = Window.partitionBy("username").orderBy("_rank", "op_date", "seq")
    return (admins.unionByName(holders)
            .withColumn("_n", F.row_number().over(first))
            .filter(F.col("_n") == 1)
            .select("username", "role", "document_value"))


def open_master_accounts(decided_masters: DataFrame, type_terms: DataFrame) -> DataFrame:
    """Accepted masters with their first closing date and first due date."""
    days = F.broadcast(type_terms.select("account_type", "payment_days"))
    return (decided_masters.filter(F.col("reason").isNull())
            .join(days, "account_type", "left")
            .select("account_code", F.col("account_code").alias("master_code"),
                    F.lit(True).alias("is_master"), "holder_document", "account_type",
                    "credit_limit", F.col("op_date").alias("opened_on"),
                    F.date_add("op_date", 30).alias("first_close"),
                    F.date_add("op_date", F.col("payment_days").cast("int")).alias("first_due")))


def open_additional_accounts(decided_additionals: DataFrame, masters: DataFrame,
                             cycle: str = "30d") -> DataFrame:
    """Accepted additional accounts linked to the master's statement open that day."""
    owner = masters.select(F.col("account_code").alias("master_code"), "account_type",
                           F.col("opened_on").alias("_master_on"))
    return (decided_additionals.filter(F.col("reason").isNull())
            .join(owner, "master_code")
            .select("account_code", "master_code", F.lit(False).alias("is_master"),
                    "holder_document", "account_type", F.col("op_date").alias("opened_on"),
                    cycle_of(F.col("op_date"), F.col("_master_on"), cycle).alias("first_cycle")))


def all_accounts(masters: DataFrame, additionals: DataFrame) -> DataFrame:
    """Masters and additional accounts in one table."""
    cols = ["account_code", "master_code", "is_master", "holder_document", "account_type",
            "opened_on"]
    return masters.select(*cols).unionByName(additionals.select(*cols))


def account_terms(accounts: DataFrame, type_terms: DataFrame) -> DataFrame:
    """Every accepted account with the 14 rule values of its account type."""
    columns = [column for _, column, _ in N.RULES]
    return (accounts.select("account_code", "account_type")
            .join(F.broadcast(type_terms.select("account_type", *columns)), "account_type")
            .select("account_code", "account_type", *columns))
