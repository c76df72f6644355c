"""Ledger analytics on Spark.

A household ledger is four tables: accounts, categories, entries (money
movements) and monthly budgets.  This package computes the reports a
finance tracker shows (period totals, cash-flow trends, category
breakdowns, balances, budget versus actual, the transaction register) and
the maintenance jobs behind it (CSV import and export, validation,
upserts, guarded edits), each as a DataFrame job built from Spark's own
column expressions so that it runs unchanged on a laptop or a cluster.
"""

from tallyspark.schema import Ledger

__all__ = ["Ledger"]
