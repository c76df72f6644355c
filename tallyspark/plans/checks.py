"""Bookkeeping jobs: the audit of the stored tables and the monthly statements of every account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import aggregates as agg
from tallyspark.operators import audit
from tallyspark.sources.ledger import read_ledger


def ledger_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that break the ledger's rules, counted per table and issue."""
    return audit.ledger_audit(read_ledger(spark, folder))


def account_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Opening balance, income, expenses and closing balance of every account and active month."""
    led = read_ledger(spark, folder)
    return agg.account_statements(led.transactions, led.accounts)


def overdrafts(spark: SparkSession, folder: str) -> DataFrame:
    """Every stretch of days on which an account was overdrawn, with its lowest balance."""
    led = read_ledger(spark, folder)
    return agg.overdrafts(led.accounts, led.transactions)


# --- DuckDB statements of the same results -------------------------------------

LEDGER_AUDIT_SQL = """
WITH t AS (SELECT e.*, c.kind, c.id IS NOT NULL AS has_category FROM ledger_entries e LEFT JOIN ledger_categories c ON c.id = e.category_id)
SELECT 'accounts' AS "table", 'repeated-name' AS issue, count(*) AS rows FROM ledger_accounts
  WHERE name IN (SELECT name FROM ledger_accounts GROUP BY name HAVING count(*) > 1)
UNION ALL SELECT 'accounts', 'type', count(*) FROM ledger_accounts WHERE coalesce(type, '') NOT IN ('bank', 'wallet', 'card')
UNION ALL SELECT 'categories', 'repeated-name', count(*) FROM ledger_categories
  WHERE name IN (SELECT name FROM ledger_categories GROUP BY name HAVING count(*) > 1)
UNION ALL SELECT 'categories', 'kind', count(*) FROM ledger_categories WHERE coalesce(kind, '') NOT IN ('expense', 'income', 'savings')
UNION ALL SELECT 'transactions', 'missing-id', count(*) FROM ledger_entries WHERE id IS NULL
UNION ALL SELECT 'transactions', 'repeated-id', count(*) FROM ledger_entries
  WHERE id IN (SELECT id FROM ledger_entries GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'transactions', 'account', count(*) FROM ledger_entries e WHERE NOT EXISTS (SELECT 1 FROM ledger_accounts a WHERE a.id = e.account_id)
UNION ALL SELECT 'transactions', 'category', count(*) FROM t WHERE NOT has_category
UNION ALL SELECT 'transactions', 'type', count(*) FROM t WHERE coalesce(type, '') NOT IN ('expense', 'income', 'savings')
UNION ALL SELECT 'transactions', 'missing-amount', count(*) FROM t WHERE amount IS NULL
UNION ALL SELECT 'transactions', 'missing-date', count(*) FROM t WHERE date IS NULL
UNION ALL SELECT 'transactions', 'mismatch', count(*) FROM t WHERE type <> kind
UNION ALL SELECT 'budgets', 'category', count(*) FROM ledger_budgets b
  WHERE NOT EXISTS (SELECT 1 FROM ledger_categories c WHERE c.id = b.category_id AND c.kind = 'expense')
UNION ALL SELECT 'budgets', 'period', count(*) FROM ledger_budgets
  WHERE NOT coalesce(regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])'), false)
UNION ALL SELECT 'budgets', 'repeated-key', coalesce(sum(n), 0)::BIGINT FROM (
  SELECT count(*) AS n FROM ledger_budgets WHERE category_id IS NOT NULL AND period IS NOT NULL GROUP BY category_id, period HAVING count(*) > 1)
"""

ACCOUNT_STATEMENTS_SQL = """
WITH m AS (SELECT account_id, strftime(date, '%Y-%m') AS period,
                  coalesce(sum(amount) FILTER (WHERE type = 'income'), 0) AS income,
                  coalesce(sum(amount) FILTER (WHERE type = 'expense'), 0) AS expenses
           FROM ledger_entries WHERE type IN ('income', 'expense') AND date IS NOT NULL GROUP BY ALL),
r AS (SELECT a.id, a.name, m.period, m.income, m.expenses, coalesce(a.starting_balance, 0)
             + sum(m.income - m.expenses) OVER (PARTITION BY a.id ORDER BY m.period) AS closing
      FROM ledger_accounts a JOIN m ON m.account_id = a.id)
SELECT id, name, period, CAST(closing - income + expenses AS DECIMAL(18,2)) AS opening_balance,
       CAST(income AS DECIMAL(18,2)) AS income, CAST(expenses AS DECIMAL(18,2)) AS expenses,
       CAST(closing AS DECIMAL(18,2)) AS closing_balance
FROM r
"""

OVERDRAFTS_SQL = """
WITH d AS (SELECT account_id AS id, date, sum(CASE WHEN type = 'income' THEN coalesce(amount, 0) ELSE -coalesce(amount, 0) END) AS change
           FROM ledger_entries WHERE type IN ('income', 'expense') AND date IS NOT NULL GROUP BY 1, 2),
b AS (SELECT a.id, a.name, d.date, coalesce(a.starting_balance, 0) + sum(d.change) OVER w AS balance, lead(d.date) OVER w AS next_date
      FROM d JOIN ledger_accounts a ON a.id = d.id WINDOW w AS (PARTITION BY d.id ORDER BY d.date)),
s AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY date)
             - row_number() OVER (PARTITION BY id, balance < 0 ORDER BY date) AS stretch FROM b)
SELECT id, name, min(date) AS first_day,
       CASE WHEN bool_or(next_date IS NULL) THEN NULL ELSE CAST(max(next_date) - 1 AS DATE) END AS last_day,
       CAST(min(balance) AS DECIMAL(18,2)) AS lowest_balance
FROM s WHERE balance < 0 GROUP BY id, name, stretch
"""
