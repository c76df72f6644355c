"""A small ledger built in the tests: one account, eight categories, seven entries, five budgets.

The names and amounts are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

from tallyspark.schema import ACCOUNTS, BUDGETS, CATEGORIES, TRANSACTIONS

T0 = datetime(2025, 8, 1, 9, 0, 0)

ACCOUNT_ROWS = [(1, "Checking", "bank", D("48.00"), T0)]
CATEGORY_ROWS = [
    (1, "Groceries", "expense", 1, T0), (2, "Utilities", "expense", 1, T0), (3, "Rent", "expense", 1, T0),
    (4, "Restaurants", "expense", 1, T0), (5, "Shopping", "expense", 1, T0),
    (6, "Other Activities", "expense", 1, T0), (7, "Salary", "income", 1, T0),
    (8, "Emergency Fund", "savings", 1, T0),
]
ENTRY_ROWS = [
    (1, 1, 7, D("5400.00"), "income", date(2025, 8, 11), None, T0),
    (2, 1, 1, D("0.00"), "expense", date(2025, 8, 11), None, T0),
    (3, 1, 6, D("7.00"), "expense", date(2025, 8, 1), None, T0),
    (4, 1, 2, D("16.88"), "expense", date(2025, 8, 6), None, T0),
    (5, 1, 4, D("62.29"), "expense", date(2025, 8, 7), None, T0),
    (6, 1, 4, D("9.60"), "expense", date(2025, 8, 8), None, T0),
    (7, 1, 6, D("61.50"), "expense", date(2025, 8, 11), None, T0),
]
BUDGET_ROWS = [
    (1, 1, "2025-08", D("200")), (2, 6, "2025-08", D("100")), (3, 4, "2025-08", D("200")),
    (4, 5, "2025-08", D("100")), (5, 2, "2025-08", D("50")),
]


def write_ledger(spark, folder, accounts=None, categories=None, entries=None, budgets=None, extra=None):
    """Write the four tables (sample rows unless given) and any extra tables as Parquet in ``folder``."""
    tables = {
        "ledger_accounts": (ACCOUNT_ROWS if accounts is None else accounts, ACCOUNTS),
        "ledger_categories": (CATEGORY_ROWS if categories is None else categories, CATEGORIES),
        "ledger_entries": (ENTRY_ROWS if entries is None else entries, TRANSACTIONS),
        "ledger_budgets": (BUDGET_ROWS if budgets is None else budgets, BUDGETS),
    }
    for name, (rows, schema) in {**tables, **(extra or {})}.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def entry(i, amount, typ, day=date(2025, 8, 15), category=1, account=1, note=None):
    return (i, account, category, None if amount is None else D(amount), typ, day, note, T0)
