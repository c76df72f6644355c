"""Budget page jobs: budget versus actual, its display forms and saving budgets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.money import EXPENSE
from tallyspark.functions.periods import month_bounds
from tallyspark.operators import aggregates as agg
from tallyspark.operators import budgets as bud
from tallyspark.operators import filters
from tallyspark.session import new_output_dir
from tallyspark.sources.ledger import read_input, read_ledger, write_next

REPORT_YEAR, REPORT_MONTH = 2025, 11
SAVE_YEAR, SAVE_MONTH = 2026, 12


def budget_vs_actual(spark: SparkSession, folder: str, year: int = REPORT_YEAR, month: int = REPORT_MONTH) -> DataFrame:
    """Per expense category for one month: budget, spending and their ratio."""
    led = read_ledger(spark, folder, *month_bounds(year, month))
    return bud.budget_vs_actual(led.categories, led.budgets, led.transactions, year, month)


def budget_vs_actual_all_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Budget versus actual for every expense category and every budgeted month at once."""
    led = read_ledger(spark, folder)
    return bud.budget_vs_actual_all_periods(led.categories, led.budgets, led.transactions)


def budget_overspend(spark: SparkSession, folder: str) -> DataFrame:
    """Every budgeted month and expense category whose spending exceeded its positive budget."""
    led = read_ledger(spark, folder)
    return bud.budget_overspend(bud.budget_vs_actual_all_periods(led.categories, led.budgets, led.transactions))


def budget_statement(spark: SparkSession, folder: str, year: int = REPORT_YEAR, month: int = REPORT_MONTH) -> DataFrame:
    """Budget versus actual for one month as display text."""
    return bud.budget_statement(budget_vs_actual(spark, folder, year, month))


def budget_progress(spark: SparkSession, folder: str, year: int = REPORT_YEAR, month: int = REPORT_MONTH) -> DataFrame:
    """Per budget row: progress capped at 1 and a label of percent, spend and budget."""
    return bud.budget_progress(budget_vs_actual(spark, folder, year, month))


def monthly_spend(spark: SparkSession, folder: str, year: int = REPORT_YEAR, month: int = REPORT_MONTH) -> DataFrame:
    """One month's expense total per category id, orphan ids kept."""
    return agg.monthly_spend(read_ledger(spark, folder, *month_bounds(year, month)).transactions, year, month)


def budgets_for_period(spark: SparkSession, folder: str, period: str = "2025-11") -> DataFrame:
    """The budgets stored for one exact period text."""
    return filters.budgets_for_period(read_ledger(spark, folder).budgets, period)


def categories_of_kind(spark: SparkSession, folder: str, kind: str = EXPENSE) -> DataFrame:
    """Categories of one kind, sorted by name."""
    return filters.categories_of_kind(read_ledger(spark, folder).categories, kind)


def upsert_budgets(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Apply the stored budget requests and write the next budgets table; returns it."""
    led = read_ledger(spark, folder)
    requests = read_input(spark, folder, "budget_requests")
    out = out_dir or new_output_dir(spark, "upsert-budgets")
    return write_next(spark, out, folder, budgets=bud.upsert_budgets(led.budgets, requests)).budgets


def budget_save_and_report(spark: SparkSession, folder: str, year: int = SAVE_YEAR, month: int = SAVE_MONTH,
                           out_dir: str | None = None, requests: DataFrame | None = None) -> DataFrame:
    """Save the valid budget requests, those stored beside the ledger unless given, then report the month.

    A request is saved only for an expense-kind category and a non-negative,
    non-null amount (the budget form's checks).
    """
    led = read_ledger(spark, folder, *month_bounds(year, month))
    requests = read_input(spark, folder, "budget_requests") if requests is None else requests
    expense_ids = (led.categories.where(F.col("kind") == EXPENSE)
                   .select(F.col("id").alias("category_id")).distinct())
    valid = (requests.join(expense_ids, "category_id", "left_semi")
             .where(F.col("amount").isNotNull() & (F.col("amount") >= 0)))
    out = out_dir or new_output_dir(spark, "budget-save")
    saved = write_next(spark, out, folder, budgets=bud.upsert_budgets(led.budgets, valid)).budgets
    return bud.budget_vs_actual(led.categories, saved, led.transactions, year, month)


# --- DuckDB statements of the same results -------------------------------------

def _bva_sql(period: str, start: str, end: str, budgets: str = "ledger_budgets") -> str:
    return f"""
WITH spend AS (
  SELECT category_id, sum(amount) AS spent FROM ledger_entries
  WHERE type = 'expense' AND category_id IS NOT NULL AND date BETWEEN DATE '{start}' AND DATE '{end}'
  GROUP BY category_id),
r AS (
  SELECT c.id, c.name AS category, CAST(coalesce(b.amount, 0) AS DECIMAL(18,2)) AS budget,
         CAST(coalesce(s.spent, 0) AS DECIMAL(18,2)) AS spent
  FROM ledger_categories c
  LEFT JOIN {budgets} b ON b.category_id = c.id AND b.period = '{period}'
  LEFT JOIN spend s ON s.category_id = c.id
  WHERE c.kind = 'expense')
SELECT id, category, budget, spent,
       CASE WHEN budget = 0 THEN 0.0 ELSE CAST(spent AS DOUBLE) / CAST(budget AS DOUBLE) END AS utilization
FROM r"""


BUDGET_VS_ACTUAL_SQL = _bva_sql("2025-11", "2025-11-01", "2025-11-30")

BUDGET_STATEMENT_SQL = f"""
SELECT category, '$' || format('{{:,.2f}}', budget) AS budget, '$' || format('{{:,.2f}}', spent) AS spent,
       CAST(CAST(round_even(utilization * 100.0 * 10.0, 0) / 10.0 AS DECIMAL(38,1)) AS VARCHAR) || '%' AS utilization
FROM ({BUDGET_VS_ACTUAL_SQL}) t
"""

BUDGET_PROGRESS_SQL = f"""
SELECT category,
       category || ': ' || format('{{:.1f}}', utilization * 100.0)
       || '%  — spent $' || format('{{:,.2f}}', spent) || ' of $' || format('{{:,.2f}}', budget) AS label,
       least(1.0, utilization) AS progress
FROM ({BUDGET_VS_ACTUAL_SQL}) t ORDER BY category
"""

BUDGET_VS_ACTUAL_ALL_PERIODS_SQL = """
WITH periods AS (
  SELECT DISTINCT period FROM ledger_budgets WHERE regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])')),
spend AS (
  SELECT category_id, strftime(date, '%Y-%m') AS period, sum(amount) AS spent FROM ledger_entries
  WHERE type = 'expense' AND category_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2),
r AS (
  SELECT p.period, c.id, c.name AS category, CAST(coalesce(b.amount, 0) AS DECIMAL(18,2)) AS budget,
         CAST(coalesce(s.spent, 0) AS DECIMAL(18,2)) AS spent
  FROM periods p CROSS JOIN (SELECT * FROM ledger_categories WHERE kind = 'expense') c
  LEFT JOIN ledger_budgets b ON b.category_id = c.id AND b.period = p.period
  LEFT JOIN spend s ON s.category_id = c.id AND s.period = p.period)
SELECT period, id, category, budget, spent,
       CASE WHEN budget = 0 THEN 0.0 ELSE CAST(spent AS DOUBLE) / CAST(budget AS DOUBLE) END AS utilization
FROM r
"""

MONTHLY_SPEND_SQL = """
SELECT category_id, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS spent FROM ledger_entries
WHERE type = 'expense' AND category_id IS NOT NULL AND date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'
GROUP BY category_id
"""

BUDGETS_FOR_PERIOD_SQL = """
SELECT id, category_id, CAST(coalesce(amount, 0) AS DECIMAL(18,2)) AS budget FROM ledger_budgets
WHERE period = '2025-11'
"""

CATEGORIES_OF_KIND_SQL = """
SELECT * FROM ledger_categories WHERE kind = 'expense' ORDER BY name ASC NULLS LAST, id ASC
"""

_UPSERT = """
WITH req AS (SELECT * FROM {requests} WHERE category_id IS NOT NULL AND amount IS NOT NULL),
w AS (SELECT category_id, period, arg_max(amount, seq) AS amount, min(seq) AS first_seq FROM req GROUP BY 1, 2),
ins AS (SELECT w.* FROM w WHERE NOT EXISTS (
          SELECT 1 FROM ledger_budgets b WHERE b.category_id = w.category_id AND b.period = w.period)),
next AS (
  SELECT b.id, b.category_id, b.period, CAST(coalesce(w.amount, b.amount) AS DECIMAL(18,2)) AS amount
  FROM ledger_budgets b LEFT JOIN w ON b.category_id = w.category_id AND b.period = w.period
  UNION ALL
  SELECT (SELECT coalesce(max(id), 0) FROM ledger_budgets) + row_number() OVER (ORDER BY first_seq),
         category_id, period, CAST(amount AS DECIMAL(18,2)) FROM ins)
"""

UPSERT_BUDGETS_SQL = _UPSERT.format(requests="budget_requests") + "SELECT * FROM next"

BUDGET_SAVE_AND_REPORT_SQL = _UPSERT.format(requests="""(
  SELECT r.* FROM budget_requests r JOIN (SELECT DISTINCT id FROM ledger_categories WHERE kind = 'expense') c
  ON r.category_id = c.id WHERE r.amount >= 0)""") + \
    _bva_sql("2026-12", "2026-12-01", "2026-12-31", "next").replace("WITH spend AS", ", spend AS", 1)

BUDGET_OVERSPEND_SQL = f"""
SELECT period, id, category, budget, spent, utilization, CAST(spent - budget AS DECIMAL(18,2)) AS excess
FROM ({BUDGET_VS_ACTUAL_ALL_PERIODS_SQL}) t
WHERE budget > 0 AND spent > budget
ORDER BY excess DESC, period, id
"""
