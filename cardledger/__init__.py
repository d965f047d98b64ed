"""cardledger: a Spark-native ledger and billing engine for credit-card portfolios.

From a dated feed of card holders, accounts, cards and movements, plus catalogs of
movement types and per-account-type business rules, the library computes running
balances, card replacements, suspicious activity, daily regular and penalty
interest, 30-day statements with fees and minimum payments, and per-card reports,
for all accounts at once.

Every operator is a function from DataFrames to DataFrames.  ``cardledger.plans``
composes them into the end-to-end replay; ``cardledger.jobs`` exposes one entry
point per job taking ``(spark, data_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
