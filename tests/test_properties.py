"""Relations that must hold between jobs on the stored tables, whatever the data."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import budgets as bud
from tallyspark.plans import reports
from tallyspark.sources.ledger import read_input, read_ledger


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_breakdown_sums_to_period_expenses(spark, folder):
    start, end = date(2025, 1, 1), date(2025, 6, 30)
    total = reports.period_totals(spark, folder, start, end).first().expenses
    parts = reports.expenses_by_category(spark, folder, start, end).agg(F.sum("amount")).first()[0] or 0
    assert parts == total


def test_cashflow_months_sum_to_the_year(spark, folder):
    year = reports.period_totals(spark, folder, date(2026, 1, 1), date(2026, 12, 31)).first()
    months = reports.monthly_cashflow(spark, folder, 2026, 12, 12).agg(
        F.sum("income"), F.sum("expenses")).first()
    assert (months[0], months[1]) == (year.income, year.expenses)


def test_savings_minus_balances_is_net_of_unmatched_accounts(spark, folder):
    led = read_ledger(spark, folder)
    savings = reports.current_savings(spark, folder).first().savings
    balances = reports.account_balances(spark, folder).agg(F.sum("current_balance")).first()[0] or 0
    known = led.accounts.select(F.col("id").alias("account_id"))
    stray = led.transactions.join(known, "account_id", "left_anti")
    net = stray.agg(F.sum(F.when(F.col("type") == "income", F.col("amount")))
                    - F.sum(F.when(F.col("type") == "expense", F.col("amount")))).first()[0] or 0
    assert savings - balances == net


def test_upsert_is_idempotent(spark, folder):
    led = read_ledger(spark, folder)
    requests = read_input(spark, folder, "budget_requests")
    once = bud.upsert_budgets(led.budgets, requests)
    once_rows = sorted(once.collect())
    twice = sorted(bud.upsert_budgets(spark.createDataFrame(once_rows, once.schema), requests).collect())
    assert twice == once_rows


def test_shares_add_up_to_one(spark, folder):
    shares = reports.category_share(spark, folder).groupBy("type").agg(F.sum("share").alias("s")).collect()
    assert all(r.s is None or abs(r.s - 1.0) < 1e-9 for r in shares)
