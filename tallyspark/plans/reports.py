"""Dashboard, reports and accounts pages as jobs."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.money import EXPENSE, INCOME, as_money, flow, total
from tallyspark.functions.periods import month_bounds, month_spine
from tallyspark.operators import aggregates as agg
from tallyspark.operators.maintenance import seed_rows, seeded_tables
from tallyspark.schema import MONEY, Ledger
from tallyspark.sources.ledger import read_ledger

# Default report parameters: the first half of 2025 for range reports, and
# November 2025 for month reports.
RANGE_START, RANGE_END = date(2025, 1, 1), date(2025, 6, 30)
REPORT_YEAR, REPORT_MONTH = 2025, 11


def period_totals(spark: SparkSession, folder: str, start: date = RANGE_START, end: date = RANGE_END) -> DataFrame:
    """Income, expenses and net of all entries dated in a range."""
    return agg.period_totals(read_ledger(spark, folder, start, end).transactions, start, end)


def current_savings(spark: SparkSession, folder: str) -> DataFrame:
    """All-time income minus expenses plus every account's starting balance."""
    led = read_ledger(spark, folder)
    return agg.current_savings(led.transactions, led.accounts)


def all_time_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Report header: all-time income, expenses, net and current savings."""
    led = read_ledger(spark, folder)
    return agg.all_time_kpis(led.transactions, led.accounts)


def dashboard_kpis(spark: SparkSession, folder: str, year: int = REPORT_YEAR, month: int = REPORT_MONTH) -> DataFrame:
    """One month's income, expenses and net beside all-time savings."""
    led = read_ledger(spark, folder)
    return agg.dashboard_kpis(led.transactions, led.accounts, year, month)


def expenses_by_category(spark: SparkSession, folder: str, start: date = RANGE_START,
                         end: date = RANGE_END) -> DataFrame:
    """Expense total per category name over a date range, largest first."""
    led = read_ledger(spark, folder, start, end)
    return agg.expenses_by_category(led.transactions, led.categories, start, end)


def income_by_category(spark: SparkSession, folder: str, year: int = REPORT_YEAR,
                       month: int = REPORT_MONTH) -> DataFrame:
    """Income total per category name for one month, largest first."""
    led = read_ledger(spark, folder, *month_bounds(year, month))
    return agg.income_by_category(led.transactions, led.categories, year, month)


def top_expense_categories(spark: SparkSession, folder: str, year: int = REPORT_YEAR,
                           month: int = REPORT_MONTH, k: int = 5) -> DataFrame:
    """The month's five largest expense categories, listed smallest first."""
    start, end = month_bounds(year, month)
    led = read_ledger(spark, folder, start, end)
    return agg.top_categories(agg.category_breakdown(led.transactions, led.categories, EXPENSE, start, end), k)


def top_income_categories(spark: SparkSession, folder: str, year: int = REPORT_YEAR,
                          month: int = REPORT_MONTH, k: int = 5) -> DataFrame:
    """The month's five largest income categories, listed smallest first."""
    start, end = month_bounds(year, month)
    led = read_ledger(spark, folder, start, end)
    return agg.top_categories(agg.category_breakdown(led.transactions, led.categories, INCOME, start, end), k)


def category_share(spark: SparkSession, folder: str, year: int = REPORT_YEAR, month: int = REPORT_MONTH) -> DataFrame:
    """Each category's share of the month's expense total and of its income total."""
    led = read_ledger(spark, folder, *month_bounds(year, month))
    return agg.category_share(led.transactions, led.categories, year, month)


def monthly_cashflow(spark: SparkSession, folder: str, year: int = 2026, month: int = 12,
                     months: int = 12) -> DataFrame:
    """Income, expenses and net for each of the last N months, zero months kept."""
    return agg.monthly_cashflow(read_ledger(spark, folder, *_trend_window(year, month, months)).transactions, year, month, months)


def category_trend(spark: SparkSession, folder: str, year: int = 2026, month: int = 12,
                   months: int = 12) -> DataFrame:
    """Expense totals per category name for each of the last N months."""
    led = read_ledger(spark, folder, *_trend_window(year, month, months))
    return agg.category_trend(led.transactions, led.categories, year, month, months)


def account_flows(spark: SparkSession, folder: str) -> DataFrame:
    """All-time income received and expenses paid per account id."""
    return agg.account_flows(read_ledger(spark, folder).transactions)


def account_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: starting balance plus all-time income minus expenses."""
    led = read_ledger(spark, folder)
    return agg.account_balances(led.accounts, led.transactions)


def accounts_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Number of accounts, total starting balance and total current balance."""
    led = read_ledger(spark, folder)
    return agg.accounts_summary(agg.account_balances(led.accounts, led.transactions))


def accounts_by_balance(spark: SparkSession, folder: str) -> DataFrame:
    """All accounts ranked by current balance, highest first."""
    led = read_ledger(spark, folder)
    return agg.accounts_by_balance(agg.account_balances(led.accounts, led.transactions))


def accounts_report(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts page: ranked per-account balances with a totals row."""
    led = read_ledger(spark, folder)
    return agg.accounts_report(agg.account_balances(led.accounts, led.transactions))


def category_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Per category kind: how many categories and their names in order."""
    return agg.category_overview(read_ledger(spark, folder).categories)


def categories_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """All categories ordered by kind, then name."""
    return agg.categories_sorted(read_ledger(spark, folder).categories)


# --- dashboard and reports views: one scan of the entries each --------------

def _section(df: DataFrame, section: str, label=None, income=None, expenses=None, net=None,
             amount=None) -> DataFrame:
    def money_or_null(c):
        return as_money(c) if c is not None else F.lit(None).cast(MONEY)
    return df.select(F.lit(section).alias("section"),
                     (label if label is not None else F.lit(None).cast("string")).alias("label"),
                     money_or_null(income).alias("income"), money_or_null(expenses).alias("expenses"),
                     money_or_null(net).alias("net"), money_or_null(amount).alias("amount"))


def entry_rollup(entries: DataFrame, first: date, last: date) -> DataFrame:
    """Income and expense sums by (month within [first, last] or null, type, category id).

    Every view section derives from this one small aggregate (at most
    months x 2 types x categories rows), so a page reads the entries once
    however many sections and months it shows.  The aggregate is
    checkpointed to the shared checkpoint folder: otherwise the optimizer
    pushes each section's filter below it and every section scans again.
    """
    in_window = F.col("date").between(F.lit(first), F.lit(last))
    return (entries.where(F.col("type").isin(INCOME, EXPENSE))
            .groupBy(F.when(in_window, F.trunc("date", "month")).alias("month"), "type", "category_id")
            .agg(F.sum("amount").alias("amount"))
            .checkpoint(eager=True))


def _with_balances(rollup: DataFrame, accounts: DataFrame) -> DataFrame:
    return (rollup.withColumn("balance", F.lit(None).cast(MONEY))
            .unionByName(accounts.select(F.lit(None).cast("date").alias("month"),
                                         F.lit(None).cast("string").alias("type"),
                                         F.lit(None).cast("bigint").alias("category_id"),
                                         F.lit(None).cast(MONEY).alias("amount"),
                                         F.col("starting_balance").alias("balance"))))


def _month_breakdown(rollup: DataFrame, categories: DataFrame, month_start: date, type_value: str) -> DataFrame:
    by_id = (rollup.where((F.col("month") == F.lit(month_start)) & (F.col("type") == type_value))
             .groupBy("category_id").agg(F.sum("amount").alias("amount")))
    return agg.breakdown_by_name(by_id, categories)


def _trend(rollup: DataFrame, year: int, month: int, months: int) -> DataFrame:
    spine = month_spine(rollup.sparkSession, year, month, months)
    sums = (rollup.where(F.col("month").isNotNull())
            .groupBy(F.col("month").alias("_m"))
            .agg(flow(INCOME).alias("_in"), flow(EXPENSE).alias("_out")))
    zero = F.lit(0)
    return (spine.join(sums, spine["start"] == sums["_m"], "left")
            .select("period", F.coalesce("_in", zero).alias("income"), F.coalesce("_out", zero).alias("expenses")))


def _trend_window(year: int, month: int, months: int) -> tuple[date, date]:
    idx = year * 12 + month - 1 - (months - 1)
    return month_bounds(idx // 12, idx % 12 + 1)[0], month_bounds(year, month)[1]


def ensure_seeded(spark: SparkSession, led: Ledger) -> Ledger:
    """The ledger with the built-in categories and account added where a dimension is empty."""
    cats_empty, accs_empty = led.categories.isEmpty(), led.accounts.isEmpty()
    if not (cats_empty or accs_empty):
        return led
    accs, cats = seeded_tables(seed_rows(spark, cats_empty, accs_empty),
                               datetime.now(timezone.utc).replace(tzinfo=None))
    return Ledger(accounts=led.accounts.unionByName(accs), categories=led.categories.unionByName(cats),
                  transactions=led.transactions, budgets=led.budgets)


def dashboard_month(spark: SparkSession, folder: str, year: int = REPORT_YEAR, month: int = REPORT_MONTH,
                    trend_months: int = 6) -> DataFrame:
    """Dashboard: month KPIs with savings, expense and income breakdowns, and a trend."""
    led = ensure_seeded(spark, read_ledger(spark, folder))
    first, last = _trend_window(year, month, max(trend_months, 1))
    m_start, _ = month_bounds(year, month)
    first = min(first, m_start)
    rollup = entry_rollup(led.transactions, first, last)
    is_month = F.col("month") == F.lit(m_start)
    kpi = (_with_balances(rollup, led.accounts)
           .agg(total(F.when(is_month & (F.col("type") == INCOME), F.col("amount"))).alias("i"),
                total(F.when(is_month & (F.col("type") == EXPENSE), F.col("amount"))).alias("e"),
                flow(INCOME).alias("ai"), flow(EXPENSE).alias("ae"), total("balance").alias("b")))
    kpi = _section(kpi, "kpi", F.lit("month"), F.col("i"), F.col("e"), F.col("i") - F.col("e"),
                   F.col("ai") - F.col("ae") + F.col("b"))
    exp = _section(_month_breakdown(rollup, led.categories, m_start, EXPENSE), "expense", F.col("category"),
                   amount=F.col("amount"))
    inc = _section(_month_breakdown(rollup, led.categories, m_start, INCOME), "income", F.col("category"),
                   amount=F.col("amount"))
    trend = _trend(rollup, year, month, trend_months)
    trend = _section(trend, "trend", F.col("period"), F.col("income"), F.col("expenses"),
                     F.col("income") - F.col("expenses"))
    return kpi.unionByName(exp).unionByName(inc).unionByName(trend)


def reports_overview(spark: SparkSession, folder: str, year: int = REPORT_YEAR, month: int = REPORT_MONTH,
                     trend_months: int = 12, k: int = 5) -> DataFrame:
    """Reports view: all-time figures, the month's overview with top categories, and a trend."""
    led = read_ledger(spark, folder)
    first, last = _trend_window(year, month, max(trend_months, 1))
    m_start, _ = month_bounds(year, month)
    first = min(first, m_start)
    rollup = entry_rollup(led.transactions, first, last)
    is_month = F.col("month") == F.lit(m_start)
    totals = (_with_balances(rollup, led.accounts)
              .agg(flow(INCOME).alias("ai"), flow(EXPENSE).alias("ae"), total("balance").alias("b"),
                   total(F.when(is_month & (F.col("type") == INCOME), F.col("amount"))).alias("i"),
                   total(F.when(is_month & (F.col("type") == EXPENSE), F.col("amount"))).alias("e")))
    all_time = _section(totals, "all_time", None, F.col("ai"), F.col("ae"), F.col("ai") - F.col("ae"),
                        F.col("ai") - F.col("ae") + F.col("b"))
    month_row = _section(totals, "month", None, F.col("i"), F.col("e"), F.col("i") - F.col("e"))
    exp_groups = _month_breakdown(rollup, led.categories, m_start, EXPENSE)
    inc_groups = _month_breakdown(rollup, led.categories, m_start, INCOME)
    exp = _section(exp_groups, "expense", F.col("category"), amount=F.col("amount"))
    inc = _section(inc_groups, "income", F.col("category"), amount=F.col("amount"))
    top_exp = _section(agg.top_categories(exp_groups, k), "top_expense", F.col("category"), amount=F.col("amount"))
    top_inc = _section(agg.top_categories(inc_groups, k), "top_income", F.col("category"), amount=F.col("amount"))
    trend = _trend(rollup, year, month, trend_months)
    trend = _section(trend, "trend", F.col("period"), F.col("income"), F.col("expenses"),
                     F.col("income") - F.col("expenses"))
    return (all_time.unionByName(month_row).unionByName(exp).unionByName(inc)
            .unionByName(top_exp).unionByName(top_inc).unionByName(trend))


# --- DuckDB statements of the same results, over the stored tables ----------

_INCOME = "CAST(coalesce(sum(amount) FILTER (WHERE type = 'income'), 0) AS DECIMAL(18,2))"
_EXPENSE = "CAST(coalesce(sum(amount) FILTER (WHERE type = 'expense'), 0) AS DECIMAL(18,2))"

PERIOD_TOTALS_SQL = f"""
SELECT {_INCOME} AS income, {_EXPENSE} AS expenses, CAST({_INCOME} - {_EXPENSE} AS DECIMAL(18,2)) AS net
FROM ledger_entries WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
"""

CURRENT_SAVINGS_SQL = f"""
SELECT CAST((SELECT {_INCOME} - {_EXPENSE} FROM ledger_entries)
            + (SELECT coalesce(sum(starting_balance), 0) FROM ledger_accounts) AS DECIMAL(18,2)) AS savings
"""

ALL_TIME_KPIS_SQL = f"""
WITH f AS (SELECT {_INCOME} AS income, {_EXPENSE} AS expenses FROM ledger_entries),
     b AS (SELECT coalesce(sum(starting_balance), 0) AS s FROM ledger_accounts)
SELECT income, expenses, CAST(income - expenses AS DECIMAL(18,2)) AS net,
       CAST(income - expenses + s AS DECIMAL(18,2)) AS savings FROM f, b
"""

DASHBOARD_KPIS_SQL = f"""
WITH m AS (SELECT {_INCOME} AS income, {_EXPENSE} AS expenses FROM ledger_entries
           WHERE date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'),
     a AS (SELECT {_INCOME} - {_EXPENSE} AS net FROM ledger_entries),
     b AS (SELECT coalesce(sum(starting_balance), 0) AS s FROM ledger_accounts)
SELECT income, expenses, CAST(income - expenses AS DECIMAL(18,2)) AS net,
       CAST(a.net + s AS DECIMAL(18,2)) AS savings FROM m, a, b
"""


def _breakdown_sql(type_value: str, start: str, end: str) -> str:
    return f"""
SELECT c.name AS category, CAST(coalesce(sum(e.amount), 0) AS DECIMAL(18,2)) AS amount
FROM ledger_entries e LEFT JOIN ledger_categories c ON e.category_id = c.id
WHERE e.type = '{type_value}' AND e.date BETWEEN DATE '{start}' AND DATE '{end}'
GROUP BY c.name"""


EXPENSES_BY_CATEGORY_SQL = _breakdown_sql("expense", "2025-01-01", "2025-06-30") + \
    "\nORDER BY amount DESC, category ASC NULLS LAST"
INCOME_BY_CATEGORY_SQL = _breakdown_sql("income", "2025-11-01", "2025-11-30") + \
    "\nORDER BY amount DESC, category ASC NULLS LAST"


def _top_sql(type_value: str) -> str:
    return f"""
SELECT category, amount FROM ({_breakdown_sql(type_value, "2025-11-01", "2025-11-30")}
  ORDER BY amount DESC, category ASC NULLS LAST LIMIT 5) t
ORDER BY amount ASC"""


TOP_EXPENSE_CATEGORIES_SQL = _top_sql("expense")
TOP_INCOME_CATEGORIES_SQL = _top_sql("income")

CATEGORY_SHARE_SQL = """
WITH g AS (
  SELECT e.type, c.name AS category, CAST(coalesce(sum(e.amount), 0) AS DECIMAL(18,2)) AS amount
  FROM ledger_entries e LEFT JOIN ledger_categories c ON e.category_id = c.id
  WHERE e.type IN ('income', 'expense') AND e.date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'
  GROUP BY e.type, c.name)
SELECT type, category, amount,
       CASE WHEN sum(amount) OVER (PARTITION BY type) = 0 THEN NULL
            ELSE CAST(amount AS DOUBLE) / CAST(sum(amount) OVER (PARTITION BY type) AS DOUBLE) END AS share
FROM g
"""

MONTHLY_CASHFLOW_SQL = f"""
WITH months AS (
  SELECT strftime(d, '%Y-%m') AS period, CAST(d AS DATE) AS start, CAST(last_day(d) AS DATE) AS stop
  FROM range(DATE '2026-01-01', DATE '2026-12-01' + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(d))
SELECT m.period, {_INCOME} AS income, {_EXPENSE} AS expenses, CAST({_INCOME} - {_EXPENSE} AS DECIMAL(18,2)) AS net
FROM months m LEFT JOIN ledger_entries e ON e.date BETWEEN m.start AND m.stop
GROUP BY m.period ORDER BY m.period
"""

CATEGORY_TREND_SQL = """
SELECT strftime(e.date, '%Y-%m') AS period, c.name AS category,
       CAST(coalesce(sum(e.amount), 0) AS DECIMAL(18,2)) AS amount
FROM ledger_entries e LEFT JOIN ledger_categories c ON e.category_id = c.id
WHERE e.type = 'expense' AND e.date BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'
GROUP BY 1, 2
ORDER BY period, amount DESC, category ASC NULLS LAST
"""

ACCOUNT_FLOWS_SQL = f"""
SELECT account_id, {_INCOME} AS income_in, {_EXPENSE} AS expense_out
FROM ledger_entries WHERE type IN ('income', 'expense') AND account_id IS NOT NULL
GROUP BY account_id
"""

_BALANCES = f"""
WITH f AS (SELECT account_id, {_INCOME} AS income_in, {_EXPENSE} AS expense_out
           FROM ledger_entries WHERE type IN ('income', 'expense') GROUP BY account_id),
bal AS (
  SELECT a.id, a.name, a.type, CAST(coalesce(a.starting_balance, 0) AS DECIMAL(18,2)) AS starting_balance,
         CAST(coalesce(f.income_in, 0) AS DECIMAL(18,2)) AS income_in,
         CAST(coalesce(f.expense_out, 0) AS DECIMAL(18,2)) AS expense_out,
         CAST(coalesce(a.starting_balance, 0) + coalesce(f.income_in, 0) - coalesce(f.expense_out, 0)
              AS DECIMAL(18,2)) AS current_balance
  FROM ledger_accounts a LEFT JOIN f ON f.account_id = a.id)"""

ACCOUNT_BALANCES_SQL = _BALANCES + "\nSELECT * FROM bal"

ACCOUNTS_SUMMARY_SQL = _BALANCES + """
SELECT count(*) AS accounts, CAST(coalesce(sum(starting_balance), 0) AS DECIMAL(18,2)) AS starting_total,
       CAST(coalesce(sum(current_balance), 0) AS DECIMAL(18,2)) AS current_total
FROM bal HAVING count(*) > 0"""

ACCOUNTS_BY_BALANCE_SQL = _BALANCES + \
    "\nSELECT id, name, current_balance FROM bal ORDER BY current_balance DESC, id ASC"

ACCOUNTS_REPORT_SQL = _BALANCES + """
SELECT id, name, type, starting_balance, income_in, expense_out, current_balance,
       CAST(row_number() OVER (ORDER BY current_balance DESC, id ASC) AS INTEGER) AS rank,
       CAST(NULL AS BIGINT) AS accounts
FROM bal
UNION ALL
SELECT NULL, NULL, NULL, CAST(coalesce(sum(starting_balance), 0) AS DECIMAL(18,2)),
       CAST(coalesce(sum(income_in), 0) AS DECIMAL(18,2)), CAST(coalesce(sum(expense_out), 0) AS DECIMAL(18,2)),
       CAST(coalesce(sum(current_balance), 0) AS DECIMAL(18,2)), NULL, count(*)
FROM bal"""

CATEGORY_OVERVIEW_SQL = """
SELECT k.kind, count(c.id) AS count, coalesce(string_agg(c.name, ', ' ORDER BY c.name), '') AS names
FROM (VALUES ('expense'), ('income'), ('savings')) k(kind)
LEFT JOIN ledger_categories c ON c.kind = k.kind
GROUP BY k.kind ORDER BY k.kind
"""

CATEGORIES_SORTED_SQL = """
SELECT * FROM ledger_categories ORDER BY kind ASC NULLS LAST, name ASC NULLS LAST, id ASC
"""


def _section_breakdowns(prefix: str = "") -> str:
    return f"""
SELECT '{prefix}expense', c.name, NULL, NULL, NULL, CAST(coalesce(sum(e.amount), 0) AS DECIMAL(18,2))
FROM ledger_entries e LEFT JOIN ledger_categories c ON e.category_id = c.id
WHERE e.type = 'expense' AND e.date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30' GROUP BY c.name
UNION ALL
SELECT '{prefix}income', c.name, NULL, NULL, NULL, CAST(coalesce(sum(e.amount), 0) AS DECIMAL(18,2))
FROM ledger_entries e LEFT JOIN ledger_categories c ON e.category_id = c.id
WHERE e.type = 'income' AND e.date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30' GROUP BY c.name"""


def _section_trend(first: str, last: str) -> str:
    return f"""
SELECT 'trend', m.period, {_INCOME}, {_EXPENSE}, CAST({_INCOME} - {_EXPENSE} AS DECIMAL(18,2)), NULL
FROM (SELECT strftime(d, '%Y-%m') AS period, CAST(d AS DATE) AS start, CAST(last_day(d) AS DATE) AS stop
      FROM range(DATE '{first}', DATE '{last}' + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(d)) m
LEFT JOIN ledger_entries e ON e.date BETWEEN m.start AND m.stop
GROUP BY m.period"""


DASHBOARD_MONTH_SQL = f"""
SELECT 'kpi' AS section, 'month' AS label, k.income, k.expenses, k.net, k.savings AS amount
FROM ({DASHBOARD_KPIS_SQL}) k
UNION ALL {_section_breakdowns()}
UNION ALL {_section_trend("2025-06-01", "2025-11-01")}
"""

_TOP = """
SELECT 'top_{t}', category, NULL, NULL, NULL, amount FROM (
  SELECT c.name AS category, CAST(coalesce(sum(e.amount), 0) AS DECIMAL(18,2)) AS amount
  FROM ledger_entries e LEFT JOIN ledger_categories c ON e.category_id = c.id
  WHERE e.type = '{t}' AND e.date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30' GROUP BY c.name
  ORDER BY amount DESC, category ASC NULLS LAST LIMIT 5)"""

REPORTS_OVERVIEW_SQL = f"""
SELECT 'all_time' AS section, CAST(NULL AS VARCHAR) AS label, k.income, k.expenses, k.net, k.savings AS amount
FROM ({ALL_TIME_KPIS_SQL}) k
UNION ALL
SELECT 'month', NULL, {_INCOME}, {_EXPENSE}, CAST({_INCOME} - {_EXPENSE} AS DECIMAL(18,2)), NULL
FROM ledger_entries WHERE date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'
UNION ALL {_section_breakdowns()}
UNION ALL {_TOP.format(t="expense")}
UNION ALL {_TOP.format(t="income")}
UNION ALL {_section_trend("2024-12-01", "2025-11-01")}
"""
