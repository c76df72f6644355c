"""Accounts and categories pages as jobs: adds, renames, updates, deletes, seeding, truncation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import maintenance as mnt
from tallyspark.session import new_output_dir
from tallyspark.sources.ledger import TABLE_FILES, read_input, read_ledger, write_next

BATCH_TIME = datetime(2027, 1, 1, 0, 0, 0)


def add_accounts(spark: SparkSession, folder: str, now: datetime = BATCH_TIME, out_dir: str | None = None) -> DataFrame:
    """Insert requested accounts unless the name exists; writes and returns the next accounts table."""
    led = read_ledger(spark, folder)
    req = read_input(spark, folder, "account_requests")
    out = out_dir or new_output_dir(spark, "add-accounts")
    return write_next(spark, out, folder, accounts=mnt.add_accounts(led.accounts, req, now)).accounts


def add_categories(spark: SparkSession, folder: str, now: datetime = BATCH_TIME,
                   out_dir: str | None = None) -> DataFrame:
    """Insert requested categories unless the name exists; writes and returns the next categories table."""
    led = read_ledger(spark, folder)
    req = read_input(spark, folder, "category_requests")
    out = out_dir or new_output_dir(spark, "add-categories")
    return write_next(spark, out, folder, categories=mnt.add_categories(led.categories, req, now)).categories


def rename_categories(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Judge and apply category renames; writes the next categories table, returns (seq, status, id)."""
    led = read_ledger(spark, folder)
    req = read_input(spark, folder, "category_requests")
    judged = mnt.rename_status(req, led.categories)
    out = out_dir or new_output_dir(spark, "rename-categories")
    write_next(spark, out, folder, categories=mnt.apply_renames(led.categories, judged))
    return judged.select("seq", "status", F.when(F.col("status") == "renamed", F.col("_target")).alias("id"))


def update_accounts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Judge and apply account updates; writes the next accounts table, returns (seq, status, id)."""
    led = read_ledger(spark, folder)
    req = read_input(spark, folder, "account_requests")
    judged = mnt.update_account_status(req, led.accounts)
    out = out_dir or new_output_dir(spark, "update-accounts")
    write_next(spark, out, folder, accounts=mnt.apply_account_updates(led.accounts, judged))
    return judged.select("seq", "status", F.when(F.col("status") == "updated", F.col("_target")).alias("id"))


def delete_categories(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Judge and apply category deletions; writes the next categories table, returns (seq, status)."""
    led = read_ledger(spark, folder)
    req = read_input(spark, folder, "category_requests")
    judged = mnt.delete_status(req, led.categories, led.transactions)
    out = out_dir or new_output_dir(spark, "delete-categories")
    write_next(spark, out, folder, categories=mnt.apply_deletes(led.categories, judged))
    return judged.select("seq", "status")


def apply_account_requests(spark: SparkSession, folder: str, now: datetime = BATCH_TIME,
                           out_dir: str | None = None) -> DataFrame:
    """A batch of account adds and updates; writes the next accounts table, returns (seq, action, status, id)."""
    led = read_ledger(spark, folder)
    req = read_input(spark, folder, "account_requests")
    outcomes, next_accounts = mnt.account_request_outcomes(led.accounts, req, now)
    out = out_dir or new_output_dir(spark, "account-requests")
    write_next(spark, out, folder, accounts=next_accounts)
    return outcomes


def apply_category_requests(spark: SparkSession, folder: str, now: datetime = BATCH_TIME,
                            out_dir: str | None = None) -> DataFrame:
    """A batch of category adds, renames and deletes; writes the next categories table,
    returns (seq, action, status, id)."""
    led = read_ledger(spark, folder)
    req = read_input(spark, folder, "category_requests")
    outcomes, next_categories = mnt.category_request_outcomes(led.categories, led.transactions, req, now)
    out = out_dir or new_output_dir(spark, "category-requests")
    write_next(spark, out, folder, categories=next_categories)
    return outcomes


def validate_setup_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Status of account adds, category adds and budget settings by the setup forms' checks."""
    led = read_ledger(spark, folder)
    return mnt.validate_setup_rows(read_input(spark, folder, "account_requests"),
                                   read_input(spark, folder, "category_requests"),
                                   read_input(spark, folder, "budget_requests"), led.categories)


def seed_defaults(spark: SparkSession, folder: str, now: datetime = BATCH_TIME, out_dir: str | None = None) -> DataFrame:
    """Seed empty dimension tables with the built-ins; writes the seeded tables, returns the rows added."""
    led = read_ledger(spark, folder)
    seed = mnt.seed_rows(spark, led.categories.isEmpty(), led.accounts.isEmpty())
    accs, cats = mnt.seeded_tables(seed, now)
    out = out_dir or new_output_dir(spark, "seed")
    write_next(spark, out, folder, accounts=led.accounts.unionByName(accs),
               categories=led.categories.unionByName(cats))
    return seed


def truncate_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write all four tables empty with their columns; returns (table, rows, columns) read back."""
    led = read_ledger(spark, folder)
    out = out_dir or new_output_dir(spark, "truncate")
    emptied = write_next(spark, out, folder, **{name: led.table(name).limit(0) for name in TABLE_FILES})
    parts = []
    for table in ("accounts", "categories", "transactions", "budgets"):
        written = emptied.table(table)
        columns = ",".join(written.columns)
        parts.append(written.agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(table).alias("table"), "rows", F.lit(columns).alias("columns")))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# --- DuckDB statements of the same results -------------------------------------

# Outer white space of any Unicode kind, as one RE2 class.
_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip(col: str) -> str:
    return f"nullif(regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g'), '')"


ADD_ACCOUNTS_SQL = f"""
WITH adds AS (SELECT seq, {_strip('name')} AS name, type, starting_balance FROM account_requests WHERE action = 'add'),
first AS (SELECT name, min(seq) AS seq FROM adds WHERE name IS NOT NULL GROUP BY name),
fresh AS (SELECT a.* FROM adds a JOIN first f ON a.name = f.name AND a.seq = f.seq
          WHERE a.name NOT IN (SELECT name FROM ledger_accounts WHERE name IS NOT NULL))
SELECT * FROM ledger_accounts
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM ledger_accounts) + row_number() OVER (ORDER BY seq), name, type,
       CAST(coalesce(starting_balance, 0) AS DECIMAL(18,2)), TIMESTAMP '2027-01-01 00:00:00'
FROM fresh
"""

ADD_CATEGORIES_SQL = f"""
WITH adds AS (SELECT seq, {_strip('name')} AS name, kind, is_default FROM category_requests WHERE action = 'add'),
first AS (SELECT name, min(seq) AS seq FROM adds WHERE name IS NOT NULL GROUP BY name),
fresh AS (SELECT a.* FROM adds a JOIN first f ON a.name = f.name AND a.seq = f.seq
          WHERE a.name NOT IN (SELECT name FROM ledger_categories WHERE name IS NOT NULL))
SELECT * FROM ledger_categories
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM ledger_categories) + row_number() OVER (ORDER BY seq), name, kind,
       CAST(coalesce(is_default, 0) AS INTEGER), TIMESTAMP '2027-01-01 00:00:00'
FROM fresh
"""

RENAME_CATEGORIES_SQL = f"""
WITH r AS (
  SELECT q.seq, q.name, {_strip('q.new_name')} AS new,
         (SELECT min(id) FROM ledger_categories c WHERE c.name = q.name) AS target
  FROM category_requests q WHERE q.action = 'rename'),
j AS (
  SELECT *, CASE WHEN name IS NULL OR new IS NULL THEN 'blank'
                 WHEN EXISTS (SELECT 1 FROM ledger_categories c WHERE c.name = r.new) THEN 'taken'
                 WHEN target IS NULL THEN 'not-found' ELSE 'candidate' END AS s
  FROM r),
w AS (
  SELECT *, seq = min(seq) OVER (PARTITION BY target) AND seq = min(seq) OVER (PARTITION BY new) AS wins
  FROM j WHERE s = 'candidate')
SELECT j.seq, CASE WHEN j.s <> 'candidate' THEN j.s WHEN w.wins THEN 'renamed' ELSE 'conflict' END AS status,
       CASE WHEN j.s = 'candidate' AND w.wins THEN j.target END AS id
FROM j LEFT JOIN w ON j.seq = w.seq
"""

UPDATE_ACCOUNTS_SQL = f"""
WITH r AS (
  SELECT q.seq, {_strip('q.new_name')} AS new,
         (SELECT min(id) FROM ledger_accounts a WHERE a.name = q.name) AS target
  FROM account_requests q WHERE q.action = 'update'),
w AS (
  SELECT seq, seq = min(seq) OVER (PARTITION BY target)
         AND (new IS NULL OR seq = min(seq) OVER (PARTITION BY new)) AS wins
  FROM r WHERE target IS NOT NULL)
SELECT r.seq, CASE WHEN r.target IS NULL THEN 'not-found' WHEN w.wins THEN 'updated' ELSE 'conflict' END AS status,
       CASE WHEN w.wins THEN r.target END AS id
FROM r LEFT JOIN w ON r.seq = w.seq
"""

DELETE_CATEGORIES_SQL = """
WITH r AS (
  SELECT q.seq, (SELECT min(id) FROM ledger_categories c WHERE c.name = q.name) AS target
  FROM category_requests q WHERE q.action = 'delete'),
j AS (
  SELECT r.*, CASE WHEN target IS NULL THEN 'not-found'
                   WHEN coalesce((SELECT is_default FROM ledger_categories c WHERE c.id = r.target), 0) = 1
                     THEN 'default'
                   WHEN EXISTS (SELECT 1 FROM ledger_entries e WHERE e.category_id = r.target) THEN 'in-use'
                   ELSE 'candidate' END AS s
  FROM r)
SELECT seq, CASE WHEN s <> 'candidate' THEN s
                 WHEN seq = min(seq) OVER (PARTITION BY target, s = 'candidate') THEN 'deleted'
                 ELSE 'conflict' END AS status
FROM j
"""

APPLY_ACCOUNT_REQUESTS_SQL = f"""
WITH adds AS (SELECT seq, action, {_strip('name')} AS name FROM account_requests WHERE action = 'add'),
judged_adds AS (
  SELECT seq, action,
         CASE WHEN name IS NULL THEN 'blank'
              WHEN name IN (SELECT name FROM ledger_accounts WHERE name IS NOT NULL) THEN 'exists'
              WHEN seq <> min(seq) OVER (PARTITION BY name) THEN 'exists'
              ELSE 'added' END AS status
  FROM adds),
numbered AS (
  SELECT seq, (SELECT coalesce(max(id), 0) FROM ledger_accounts) + row_number() OVER (ORDER BY seq) AS id
  FROM judged_adds WHERE status = 'added'),
ups AS (
  SELECT q.seq, q.action, (SELECT min(id) FROM ledger_accounts a WHERE a.name = q.name) AS target
  FROM account_requests q WHERE q.action = 'update')
SELECT a.seq, a.action, a.status, n.id FROM judged_adds a LEFT JOIN numbered n ON a.seq = n.seq
UNION ALL
SELECT seq, action,
       CASE WHEN target IS NULL THEN 'not-found'
            WHEN seq <> min(seq) OVER (PARTITION BY target) THEN 'conflict' ELSE 'updated' END,
       CASE WHEN target IS NOT NULL AND seq = min(seq) OVER (PARTITION BY target) THEN target END
FROM ups
"""

VALIDATE_SETUP_ROWS_SQL = f"""
SELECT 'account' AS source, seq,
       CASE WHEN {_strip('name')} IS NULL THEN 'blank-name'
            WHEN type IS NULL OR type NOT IN ('bank', 'wallet', 'card') THEN 'bad-type'
            WHEN starting_balance IS NULL OR starting_balance < 0 THEN 'bad-amount' ELSE 'ok' END AS status
FROM account_requests WHERE action = 'add'
UNION ALL
SELECT 'category', seq,
       CASE WHEN {_strip('name')} IS NULL THEN 'blank-name'
            WHEN kind IS NULL OR kind NOT IN ('expense', 'income', 'savings') THEN 'bad-kind' ELSE 'ok' END
FROM category_requests WHERE action = 'add'
UNION ALL
SELECT 'budget', seq,
       CASE WHEN NOT EXISTS (SELECT 1 FROM ledger_categories c WHERE c.id = b.category_id AND c.kind = 'expense')
              THEN 'not-expense'
            WHEN amount IS NULL OR amount < 0 THEN 'bad-amount' ELSE 'ok' END
FROM budget_requests b
"""

TRUNCATE_TABLES_SQL = """
SELECT * FROM (VALUES ('accounts', 0::BIGINT, 'id,name,type,starting_balance,created_at'),
                      ('categories', 0::BIGINT, 'id,name,kind,is_default,created_at'),
                      ('transactions', 0::BIGINT, 'id,account_id,category_id,amount,type,date,note,created_at'),
                      ('budgets', 0::BIGINT, 'id,category_id,period,amount')) t("table", "rows", "columns")
"""

SEED_DEFAULTS_SQL = """
SELECT * FROM (
  SELECT 'categories' AS "table", CAST(t.id AS BIGINT) AS id, t.name, t.kind, 1 AS is_default,
         CAST(NULL AS VARCHAR) AS type, CAST(NULL AS DECIMAL(18,2)) AS starting_balance
  FROM (VALUES (1, 'Groceries', 'expense'), (2, 'Utilities', 'expense'), (3, 'Rent', 'expense'),
               (4, 'Restaurants', 'expense'), (5, 'Shopping', 'expense'), (6, 'Other Activities', 'expense'),
               (7, 'Salary', 'income'), (8, 'Emergency Fund', 'savings')) t(id, name, kind)
  WHERE (SELECT count(*) FROM ledger_categories) = 0
  UNION ALL
  SELECT 'accounts', 1, 'Checking', NULL, NULL, 'bank', 2000.00
  WHERE (SELECT count(*) FROM ledger_accounts) = 0)
"""
