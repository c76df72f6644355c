"""Random small ledgers: jobs equal their DuckDB statements whatever the rows.

The rows are generated for the test: stray types, null and zero amounts,
orphan and null ids, null dates and repeated ids all occur.
"""

import tempfile
from datetime import date, datetime, timedelta
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyspark.plans import budgets, register, reports
from tests.sample_ledger import write_ledger
from tests.sql_check import canon, duck

T0 = datetime(2025, 1, 1)
TYPES = st.sampled_from(["income", "expense", "savings", "Expense", " expense", "nan", None])
AMOUNTS = st.one_of(st.none(), st.decimals(min_value=Decimal("-50"), max_value=Decimal("5000"), places=2))
DATES = st.one_of(st.none(), st.integers(min_value=0, max_value=760).map(lambda d: date(2024, 12, 1) + timedelta(d)))
IDS = st.one_of(st.none(), st.integers(min_value=1, max_value=8))

ENTRY = st.tuples(IDS, IDS, IDS, AMOUNTS, TYPES, DATES)
CATEGORIES = [(1, "Food", "expense", 1, T0), (2, "Rent", "expense", 0, T0), (3, "Pay", "income", 0, T0),
              (4, "Food", "income", 0, T0), (5, "food", "expense", None, T0), (6, "Spare", "savings", 0, T0)]
ACCOUNTS = [(1, "Main", "bank", Decimal("10.00"), T0), (2, "Card", "card", None, T0), (3, "Idle", "wallet", Decimal("-5.00"), T0)]
BUDGETS = [(1, 1, "2025-11", Decimal("100")), (2, 1, "2025-11", None), (3, 2, "2025-11", Decimal("0")),
           (4, 2, "2025-1", Decimal("5")), (5, 9, "2025-11", Decimal("7"))]

JOBS = [
    (reports.period_totals, reports.PERIOD_TOTALS_SQL),
    (reports.all_time_kpis, reports.ALL_TIME_KPIS_SQL),
    (reports.dashboard_kpis, reports.DASHBOARD_KPIS_SQL),
    (reports.expenses_by_category, reports.EXPENSES_BY_CATEGORY_SQL),
    (reports.category_share, reports.CATEGORY_SHARE_SQL),
    (reports.monthly_cashflow, reports.MONTHLY_CASHFLOW_SQL),
    (reports.account_balances, reports.ACCOUNT_BALANCES_SQL),
    (reports.accounts_report, reports.ACCOUNTS_REPORT_SQL),
    (reports.dashboard_month, reports.DASHBOARD_MONTH_SQL),
    (budgets.budget_vs_actual, budgets.BUDGET_VS_ACTUAL_SQL),
    (budgets.budget_vs_actual_all_periods, budgets.BUDGET_VS_ACTUAL_ALL_PERIODS_SQL),
    (register.transaction_register, register.TRANSACTION_REGISTER_SQL),
    (reports.income_by_category, reports.INCOME_BY_CATEGORY_SQL),
    (reports.top_expense_categories, reports.TOP_EXPENSE_CATEGORIES_SQL),
    (reports.account_flows, reports.ACCOUNT_FLOWS_SQL),
    (reports.accounts_summary, reports.ACCOUNTS_SUMMARY_SQL),
    (reports.category_trend, reports.CATEGORY_TREND_SQL),
    (reports.reports_overview, reports.REPORTS_OVERVIEW_SQL),
    (budgets.monthly_spend, budgets.MONTHLY_SPEND_SQL),
    (budgets.budget_statement, budgets.BUDGET_STATEMENT_SQL),
    (budgets.budget_progress, budgets.BUDGET_PROGRESS_SQL),
    (budgets.budget_overspend, budgets.BUDGET_OVERSPEND_SQL),
    (register.register_totals, register.REGISTER_TOTALS_SQL),
    (register.register_normalize, register.REGISTER_NORMALIZE_SQL),
    (register.join_register_names, register.JOIN_REGISTER_NAMES_SQL),
    (register.categories_in_use, register.CATEGORIES_IN_USE_SQL),
    (reports.current_savings, reports.CURRENT_SAVINGS_SQL),
]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ENTRY, min_size=0, max_size=40))
def test_jobs_match_sql_on_random_ledgers(spark, rows):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    entries = [(i, a, c, amt, t, d, None, T0) for (i, a, c, amt, t, d) in rows]
    write_ledger(spark, folder, accounts=ACCOUNTS, categories=CATEGORIES, entries=entries, budgets=BUDGETS)
    con = duck(folder)
    for job, sql in JOBS:
        assert canon(job(spark, folder).collect()) == canon(con.sql(sql).fetchall()), job.__name__


# Statement fields as files hold them; made up for the test, including text that must not parse.
DATE_TEXT = st.sampled_from(["2025-08-01", " 2025-08-02 ", "8/3/2025", "12/31/2025", "2025-02-30", "2/30/2025",
                             "2025-08-04 10:00:00", "2025-8-5", "junk", "", None, "2025-08-06T10:00:00"])
AMOUNT_TEXT = st.sampled_from(["12.5", "-5", "0", " 42 ", "1e2", "1,234.56", "$12.00", "abc", "", None, "0.125",
                               "-0.005", ".5", "7.", "+3", "1E-2", "inf"])
NAME_TEXT = st.sampled_from(["Main", " Main ", "\tCard", "main", "New One", "", None, "Food", "food ", "Pay",
                             "Café", " Rent "])
TYPE_TEXT = st.sampled_from(["income", " expense ", "Expense", "refund", "", None])
LINE = st.tuples(st.sampled_from(["a.csv", "b.csv", "c.csv"]), DATE_TEXT, NAME_TEXT, NAME_TEXT, TYPE_TEXT,
                 AMOUNT_TEXT)


CAT_NAME = st.sampled_from(["Food", "Rent", "Pay", "Spare", "food", " Rent ", "Nowhere", "New", "", None, "  "])
ACC_NAME = st.sampled_from(["Main", "Card", "Idle", "main", " New ", "New", "", None, "Other"])
CATEGORY_REQUEST = st.tuples(st.sampled_from(["add", "rename", "delete"]), CAT_NAME, CAT_NAME,
                             st.sampled_from(["expense", "income", "hobby", None]))
ACCOUNT_REQUEST = st.tuples(st.sampled_from(["add", "update"]), ACC_NAME, ACC_NAME,
                            st.sampled_from(["bank", "card", "Bank", None]),
                            st.one_of(st.none(), st.decimals(min_value=Decimal("-10"), max_value=Decimal("99"),
                                                             places=2)),
                            st.one_of(st.none(), st.booleans()))
BUDGET_REQUEST = st.tuples(st.one_of(st.none(), st.integers(min_value=1, max_value=7)),
                           st.sampled_from(["2025-11", "2025-12", "2025-1", " 2025-11"]),
                           st.one_of(st.none(), st.decimals(min_value=Decimal("-5"), max_value=Decimal("500"),
                                                            places=2)))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cats=st.lists(CATEGORY_REQUEST, max_size=12), accs=st.lists(ACCOUNT_REQUEST, max_size=12),
       buds=st.lists(BUDGET_REQUEST, max_size=12))
def test_guarded_batches_match_sql(spark, cats, accs, buds):
    from tallyspark.plans import setup
    cat_schema = ("seq long, action string, name string, new_name string, kind string, is_default int")
    acc_schema = ("seq long, action string, name string, new_name string, type string, "
                  "starting_balance decimal(18,2), apply_balance boolean")
    bud_schema = "seq long, category_id long, period string, amount decimal(18,2)"
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_ledger(spark, folder, accounts=ACCOUNTS, categories=CATEGORIES,
                 entries=[(1, 1, 2, Decimal("3.00"), "expense", date(2025, 11, 2), None, T0)], budgets=BUDGETS)
    spark.createDataFrame([(10 * i + 10, a, n, nn, k, 0) for i, (a, n, nn, k) in enumerate(cats)], cat_schema) \
        .write.parquet(f"{folder}/category_requests.parquet")
    spark.createDataFrame([(i + 1, a, n, nn, t, b, f) for i, (a, n, nn, t, b, f) in enumerate(accs)], acc_schema) \
        .write.parquet(f"{folder}/account_requests.parquet")
    spark.createDataFrame([(i + 1, c, p, a) for i, (c, p, a) in enumerate(buds)], bud_schema) \
        .write.parquet(f"{folder}/budget_requests.parquet")
    con = duck(folder)
    for job, sql in [(setup.rename_categories, setup.RENAME_CATEGORIES_SQL),
                     (setup.delete_categories, setup.DELETE_CATEGORIES_SQL),
                     (setup.add_categories, setup.ADD_CATEGORIES_SQL),
                     (setup.add_accounts, setup.ADD_ACCOUNTS_SQL),
                     (setup.update_accounts, setup.UPDATE_ACCOUNTS_SQL),
                     (setup.apply_account_requests, setup.APPLY_ACCOUNT_REQUESTS_SQL),
                     (setup.validate_setup_rows, setup.VALIDATE_SETUP_ROWS_SQL),
                     (budgets.upsert_budgets, budgets.UPSERT_BUDGETS_SQL),
                     (budgets.budget_save_and_report, budgets.BUDGET_SAVE_AND_REPORT_SQL)]:
        assert canon(job(spark, folder).collect()) == canon(con.sql(sql).fetchall()), job.__name__


EDIT = st.tuples(st.one_of(st.none(), st.integers(min_value=1, max_value=12)),
                 st.one_of(st.none(), st.integers(min_value=0, max_value=120).map(
                     lambda d: date(2026, 9, 15) + timedelta(d))),
                 st.sampled_from(["income", "expense", None]), AMOUNTS, st.sampled_from(["note", "", None]))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.one_of(st.none(), st.integers(min_value=1, max_value=12)), DATES.map(
           lambda d: None if d is None else d + timedelta(days=600))), max_size=25),
       edits=st.lists(EDIT, max_size=20))
def test_edit_sessions_match_sql(spark, rows, edits):
    schema = ("id long, date date, account string, category string, type string, amount decimal(18,2), "
              "note string")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    entries = [(i, 1, 2, Decimal("1.00"), "expense", d, None, T0) for i, d in rows]
    write_ledger(spark, folder, accounts=ACCOUNTS, categories=CATEGORIES, entries=entries, budgets=BUDGETS)
    spark.createDataFrame([(i, d, "Main", "Rent", t, a, n) for i, d, t, a, n in edits], schema) \
        .write.parquet(f"{folder}/register_edits.parquet")
    con = duck(folder)
    for job, sql in [(register.edit_deleted_ids, register.EDIT_DELETED_IDS_SQL),
                     (register.edit_retained_rows, register.EDIT_RETAINED_ROWS_SQL),
                     (register.apply_register_edits, register.APPLY_REGISTER_EDITS_SQL),
                     (register.register_edit_save, register.REGISTER_EDIT_SAVE_SQL)]:
        assert canon(job(spark, folder).collect()) == canon(con.sql(sql).fetchall()), job.__name__
