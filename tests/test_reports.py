"""Report jobs on the sample ledger and its edge cases."""

from datetime import date
from decimal import Decimal as D

from tallyspark.plans import budgets, register, reports
from tests.sample_ledger import ENTRY_ROWS, entry, write_ledger


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_month_totals_savings_and_breakdown(spark, out_dir):
    folder = write_ledger(spark, out_dir)
    t = one(reports.period_totals(spark, folder, date(2025, 8, 1), date(2025, 8, 31)))
    assert (t.income, t.expenses, t.net) == (D("5400.00"), D("157.27"), D("5242.73"))
    assert one(reports.current_savings(spark, folder)).savings == D("5290.73")
    bal = one(reports.account_balances(spark, folder))
    assert bal.current_balance == D("5290.73")
    br = reports.expenses_by_category(spark, folder, date(2025, 8, 1), date(2025, 8, 31)).collect()
    assert [(r.category, r.amount) for r in br] == [
        ("Restaurants", D("71.89")), ("Other Activities", D("68.50")), ("Utilities", D("16.88")),
        ("Groceries", D("0.00"))]
    assert [(r.category, r.amount) for r in reports.income_by_category(spark, folder, 2025, 8).collect()] == [
        ("Salary", D("5400.00"))]


def test_cashflow_keeps_empty_months(spark, out_dir):
    folder = write_ledger(spark, out_dir)
    rows = reports.monthly_cashflow(spark, folder, 2025, 8, 6).collect()
    assert [r.period for r in rows] == ["2025-03", "2025-04", "2025-05", "2025-06", "2025-07", "2025-08"]
    assert all(r.income == 0 and r.expenses == 0 for r in rows[:5])
    assert (rows[5].income, rows[5].expenses) == (D("5400.00"), D("157.27"))
    assert reports.monthly_cashflow(spark, folder, 2025, 8, 0).count() == 0


def test_only_exact_types_count(spark, out_dir):
    extra = [entry(8, "100", "savings"), entry(9, "5", "Expense"), entry(10, "5", " expense"), entry(11, "5", None)]
    folder = write_ledger(spark, out_dir, entries=ENTRY_ROWS + extra)
    t = one(reports.period_totals(spark, folder, date(2025, 8, 1), date(2025, 8, 31)))
    assert (t.income, t.expenses) == (D("5400.00"), D("157.27"))
    assert one(reports.current_savings(spark, folder)).savings == D("5290.73")


def test_empty_ledger_gives_zeros(spark, out_dir):
    folder = write_ledger(spark, out_dir, entries=[])
    t = one(reports.period_totals(spark, folder, date(2025, 1, 1), date(2025, 1, 31)))
    assert (t.income, t.expenses, t.net) == (D("0.00"), D("0.00"), D("0.00"))
    assert one(reports.current_savings(spark, folder)).savings == D("48.00")
    rows = reports.monthly_cashflow(spark, folder, 2025, 1, 3).collect()
    assert [r.period for r in rows] == ["2024-11", "2024-12", "2025-01"]


def test_null_dates_count_only_all_time(spark, out_dir):
    folder = write_ledger(spark, out_dir, entries=ENTRY_ROWS + [entry(8, "10", "expense", day=None)])
    t = one(reports.period_totals(spark, folder, date(2025, 8, 1), date(2025, 8, 31)))
    assert t.expenses == D("157.27")
    assert one(reports.current_savings(spark, folder)).savings == D("5280.73")


def test_orphan_and_null_categories_share_one_group(spark, out_dir):
    extra = [entry(8, "3", "expense", category=99), entry(9, "4", "expense", category=None)]
    folder = write_ledger(spark, out_dir, entries=ENTRY_ROWS + extra)
    rows = reports.expenses_by_category(spark, folder, date(2025, 8, 1), date(2025, 8, 31)).collect()
    nulls = [r for r in rows if r.category is None]
    assert len(nulls) == 1 and nulls[0].amount == D("7.00")
    assert rows[-1].category is None or rows[-1].amount <= nulls[0].amount


def test_orphan_account_counts_in_savings_not_in_balances(spark, out_dir):
    folder = write_ledger(spark, out_dir, entries=ENTRY_ROWS + [entry(8, "10", "income", account=99)])
    assert one(reports.current_savings(spark, folder)).savings == D("5300.73")
    assert one(reports.accounts_summary(spark, folder)).current_total == D("5290.73")


def test_budget_vs_actual_and_text(spark, out_dir):
    folder = write_ledger(spark, out_dir)
    rows = {r.category: r for r in budgets.budget_vs_actual(spark, folder, 2025, 8).collect()}
    assert len(rows) == 6
    assert rows["Restaurants"].utilization == 71.89 / 200
    assert rows["Rent"].budget == D("0.00") and rows["Rent"].utilization == 0
    text = {r.category: r for r in budgets.budget_statement(spark, folder, 2025, 8).collect()}
    assert text["Restaurants"].utilization == "35.9%"
    assert text["Other Activities"].spent == "$68.50"
    assert text["Groceries"].budget == "$200.00" and text["Groceries"].utilization == "0.0%"
    labels = [r.label for r in budgets.budget_progress(spark, folder, 2025, 8).collect()]
    assert labels[0] == "Groceries: 0.0%  — spent $0.00 of $200.00"


def test_over_budget_and_zero_budget(spark, out_dir):
    extra = [entry(8, "900", "expense", category=3), entry(9, "150", "expense", category=5),
             entry(10, "-5", "expense", category=3)]
    folder = write_ledger(spark, out_dir, entries=ENTRY_ROWS + extra)
    prog = {r.category: r.progress for r in budgets.budget_progress(spark, folder, 2025, 8).collect()}
    assert prog["Rent"] == 0 and prog["Shopping"] == 1.0
    util = {r.category: r.utilization for r in budgets.budget_vs_actual(spark, folder, 2025, 8).collect()}
    assert util["Shopping"] == 1.5


def test_two_budget_rows_give_two_report_rows(spark, out_dir):
    from tests.sample_ledger import BUDGET_ROWS
    folder = write_ledger(spark, out_dir, budgets=BUDGET_ROWS + [(6, 1, "2025-08", D("75"))])
    rows = [r for r in budgets.budget_vs_actual(spark, folder, 2025, 8).collect() if r.category == "Groceries"]
    assert sorted(r.budget for r in rows) == [D("75.00"), D("200.00")]


def test_register_order_and_filters(spark, out_dir):
    folder = write_ledger(spark, out_dir)
    ids = [r.id for r in register.transaction_register(spark, folder, date(2025, 8, 1), date(2025, 8, 31), ()).collect()]
    assert ids == [7, 2, 1, 6, 5, 4, 3]
    assert register.transaction_register(spark, folder, None, date(2025, 8, 31), ()).count() == 7


def test_top_categories_break_ties_by_name(spark, out_dir):
    cats = [(i, f"C{i}", "expense", 0, None) for i in range(1, 7)]
    rows = [entry(i, "10", "expense", category=i) for i in range(1, 7)]
    folder = write_ledger(spark, out_dir, categories=cats, entries=rows)
    top = reports.top_expense_categories(spark, folder, 2025, 8).collect()
    assert sorted(r.category for r in top) == ["C1", "C2", "C3", "C4", "C5"]


def test_category_overview_lists_every_kind(spark, out_dir):
    cats = [(1, "b", "expense", 0, None), (2, "a", "expense", 0, None), (3, None, "expense", 0, None),
            (4, "x", "Income", 0, None)]
    folder = write_ledger(spark, out_dir, categories=cats)
    rows = {r.kind: r for r in reports.category_overview(spark, folder).collect()}
    assert (rows["expense"]["count"], rows["expense"]["names"]) == (3, "a, b")
    assert (rows["income"]["count"], rows["income"]["names"]) == (0, "")
    assert rows["savings"]["count"] == 0


def test_dashboard_reads_entries_once(spark, out_dir):
    folder = write_ledger(spark, out_dir)
    df = reports.dashboard_month(spark, folder, 2025, 8)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ledger_entries") <= 1
