"""The chance that a newly opened statement's minimum payment will be missed."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.session import materialize

FEATURES = ["owed", "owed_before", "paid_before", "spent_before", "covered_before", "payments_before", "missed_share", "missed_last", "age"]


def _size(amount: Column) -> Column:
    """An amount of money on a logarithmic scale that keeps its sign."""
    value = F.coalesce(amount, F.lit(0)).cast("double")
    return F.signum(value) * F.log1p(F.abs(value))


def known_at_opening(statements: DataFrame) -> DataFrame:
    """Statements with ``missed`` and the features that were known the day before they opened.

    Those come from the statement closed that day and from earlier ones that
    had come due by then.
    """
    missed = (F.col("paid_before_due") < F.col("min_payment")).alias("missed")
    rows = statements.select("master_code", "cycle", "start_date", "due_date", "opening_balance", "min_payment", missed,
                             *(F.lag(c).over(Window.partitionBy("master_code").orderBy("cycle")).alias(f"last_{c}")
                               for c in ("opening_balance", "total_payments", "total_debits", "n_payments")))
    # An as-of look-up without pairs: openings and earlier outcomes of a master in one order of days.
    outcome = F.col("missed").cast("double")
    events = rows.select("*", F.explode(F.array(
        F.struct(F.col("start_date").alias("day"), F.lit(0).alias("kind"), F.lit(None).cast("double").alias("outcome")),
        F.struct(F.col("due_date").alias("day"), F.lit(1).alias("kind"), outcome.alias("outcome")))).alias("event"))
    before = Window.partitionBy("master_code").orderBy("event.day", "event.kind", "cycle").rowsBetween(Window.unboundedPreceding, -1)
    past = events.select("*", F.avg("event.outcome").over(before).alias("share"),
                         F.last("event.outcome", ignorenulls=True).over(before).alias("last_missed")).filter("event.kind = 0")
    owed, paid = F.col("last_opening_balance"), F.col("last_total_payments")
    return past.select(
        "master_code", "cycle", "start_date", "due_date", "min_payment", "missed",
        _size(F.col("opening_balance")).alias("owed"), _size(owed).alias("owed_before"), _size(paid).alias("paid_before"),
        _size(F.col("last_total_debits")).alias("spent_before"),
        F.coalesce(F.least(F.lit(2.0), paid.cast("double") / F.when(F.col("min_payment") > 0, F.col("min_payment")).cast("double")), F.lit(0.0)).alias("covered_before"),
        F.log1p(F.coalesce("last_n_payments", F.lit(0)).cast("double")).alias("payments_before"),
        F.coalesce("share", F.lit(0.5)).alias("missed_share"), F.coalesce("last_missed", F.lit(0.5)).alias("missed_last"),
        F.log1p(F.col("cycle").cast("double")).alias("age"))


def missed_payment_risk(statements: DataFrame, as_of: dt.date, cutoff: dt.date) -> DataFrame:
    """Score the statements opened after ``cutoff`` and due before ``as_of``.

    The model is a logistic regression on statements that were due on or
    before ``cutoff``.  If all of those had one outcome, or there are none,
    every statement gets the same risk.
    """
    rows = materialize(known_at_opening(statements).filter(F.col("min_payment") > 0), "payment-history")
    asked = rows.filter((F.col("start_date") > F.lit(cutoff)) & (F.col("due_date") < F.lit(as_of)))
    learned = rows.filter(F.col("due_date") <= F.lit(cutoff)).withColumn("label", F.col("missed").cast("double"))
    columns = ["master_code", "cycle", "start_date", "due_date", "risk", "missed"]
    share = learned.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        return asked.withColumn("risk", F.lit(0.5 if share is None else share)).select(columns)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(vectors.transform(learned))
    model = LogisticRegression(regParam=1e-3).fit(scaler.transform(vectors.transform(learned)))
    scored = model.transform(scaler.transform(vectors.transform(asked)))
    # Sums over many rows differ in their last digits from run to run.
    return scored.withColumn("risk", F.round(vector_to_array("probability")[1], 6)).select(columns)
