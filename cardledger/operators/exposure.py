"""What the issuer risks on holders who are tied to each other through shared accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.columns import zero
from cardledger.schemas import MONEY
from cardledger.session import materialize


def connected_groups(ties: DataFrame) -> DataFrame:
    """The smallest member (``smallest``) of the group of every tied ``node``, itself left out.

    ``ties`` holds pairs ``(node, other)``.  Each pass ties all neighbours of a
    node to the smallest of them, first those above it and then those below,
    until every group is a star around its smallest member.  Passes grow with
    the logarithm of a group's width, and only minima are gathered per node.
    """
    stars = materialize(ties.filter("node != other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("smallest")).distinct())
    while True:
        both = stars.unionByName(stars.select(F.col("smallest").alias("node"), F.col("node").alias("smallest")))
        least = both.groupBy("node").agg(F.least("node", F.min("smallest")).alias("_least"))
        up = materialize(both.filter("smallest > node").join(least, "node")
                         .select(F.col("smallest").alias("node"), F.col("_least").alias("smallest")).distinct())
        least = up.groupBy("node").agg(F.min("smallest").alias("_least"))
        below = up.join(least, "node").select(F.col("smallest").alias("node"), F.col("_least").alias("smallest"))
        after = materialize(below.filter("node != smallest")
                            .unionByName(least.withColumnRenamed("_least", "smallest")).distinct())
        if after.count() == stars.count() and after.join(stars, ["node", "smallest"], "left_anti").isEmpty():
            return after
        stars = after


def connected_exposure(holders: DataFrame, masters: DataFrame, additionals: DataFrame,
                       positions: DataFrame) -> DataFrame:
    """Every holder with the size, credit limit and debt of the group it is tied to.

    The holder of a master and those of its additional accounts are tied.  A
    credit balance on one master does not reduce the debt of another.
    """
    owners = masters.select("master_code", F.col("holder_document").alias("other"))
    groups = connected_groups(additionals.select("master_code", F.col("holder_document").alias("node"))
                              .join(owners, "master_code"))
    members = materialize(holders.select("document_value").join(
        groups.withColumnRenamed("node", "document_value"), "document_value", "left")
        .select("document_value", F.coalesce("smallest", "document_value").alias("group_document")))
    owed = (masters.select("master_code", F.col("holder_document").alias("document_value"), "credit_limit")
            .join(positions.select("master_code", F.greatest("balance", zero()).alias("_debt")), "master_code", "left")
            .groupBy("document_value").agg(F.count("*").alias("_masters"), F.sum("credit_limit").alias("_limit"),
                                           F.sum("_debt").alias("_debt")))
    totals = members.join(owed, "document_value", "left").groupBy("group_document").agg(
        F.count("*").alias("n_holders"), F.coalesce(F.sum("_masters"), F.lit(0)).alias("n_masters"),
        F.coalesce(F.sum("_limit"), zero()).cast(MONEY).alias("credit_limit"),
        F.coalesce(F.sum("_debt"), zero()).cast(MONEY).alias("debt"))
    return members.join(totals, "group_document").select(
        "document_value", "group_document", "n_holders", "n_masters", "credit_limit", "debt")
