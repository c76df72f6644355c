"""Transaction page jobs: filters, named register, totals and edit sessions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyspark.functions.periods import month_bounds
from tallyspark.operators import aggregates as agg
from tallyspark.operators import filters
from tallyspark.operators import joins
from tallyspark.operators import register as reg
from tallyspark.schema import Ledger
from tallyspark.session import new_output_dir
from tallyspark.sources.ledger import files_holding, read_input, read_ledger, rows_of_files, write_next

RANGE_START, RANGE_END = date(2025, 1, 1), date(2025, 6, 30)
VIEW_START, VIEW_END = date(2026, 10, 1), date(2026, 12, 31)
REGISTER_TYPES = ("income", "expense")


def filter_date_range(spark: SparkSession, folder: str, start: date | None = RANGE_START,
                      end: date | None = RANGE_END) -> DataFrame:
    """Entries dated within an inclusive range (no filter when the range is incomplete)."""
    return filters.filter_date_range(read_ledger(spark, folder, start, end).transactions, start, end)


def filter_month(spark: SparkSession, folder: str, year: int = 2024, month: int = 2) -> DataFrame:
    """Entries dated within one calendar month."""
    return filters.filter_month(read_ledger(spark, folder, *month_bounds(year, month)).transactions, year, month)


def filter_types(spark: SparkSession, folder: str, types: tuple[str, ...] = ("income", "savings")) -> DataFrame:
    """Entries whose type is exactly one of the list; an empty list keeps all."""
    return filters.filter_types(read_ledger(spark, folder).transactions, types)


def join_category_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every entry with its category name attached; orphans get null."""
    led = read_ledger(spark, folder)
    return joins.join_category_names(led.transactions, led.categories)


def join_register_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every entry with its account and category names attached."""
    led = read_ledger(spark, folder)
    return joins.join_register_names(led.transactions, led.accounts, led.categories)


def register_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Every entry as a register row: names, zero for a missing amount, '' for a missing note."""
    led = read_ledger(spark, folder)
    return reg.register_normalize(joins.join_register_names(led.transactions, led.accounts, led.categories))


def transaction_register(spark: SparkSession, folder: str, start: date | None = VIEW_START,
                         end: date | None = VIEW_END, types: tuple[str, ...] = REGISTER_TYPES) -> DataFrame:
    """Named, filtered register, newest first."""
    led = read_ledger(spark, folder, start, end)
    return reg.transaction_register(led.transactions, led.accounts, led.categories, start, end, types)


def register_totals(spark: SparkSession, folder: str, start: date | None = VIEW_START, end: date | None = VIEW_END,
                    types: tuple[str, ...] = ("expense", "savings")) -> DataFrame:
    """Income, expenses and net of the register after its filters."""
    return agg.register_totals(read_ledger(spark, folder, start, end).transactions, start, end, types)


def categories_in_use(spark: SparkSession, folder: str) -> DataFrame:
    """Categories that at least one entry refers to."""
    led = read_ledger(spark, folder)
    return joins.categories_in_use(led.categories, led.transactions)


def _edit_session(spark: SparkSession, folder: str, start: date, end: date) -> tuple[DataFrame, DataFrame]:
    """The view's ids and the edited copy of one edit session.

    The view ids are used for deletions, retained rows and outcomes alike,
    so they are checkpointed once rather than read from the entries each time.
    """
    shown = read_ledger(spark, folder, start, end).transactions
    edited = read_input(spark, folder, "register_edits")
    return reg.view_ids(shown, start, end).checkpoint(eager=True), edited


def _save_edits(spark: SparkSession, folder: str, out: str, view: DataFrame, edited: DataFrame) -> Ledger:
    """Write the next ledger: only files that hold a row of the view are written anew."""
    touched = files_holding(spark, folder, "transactions", view, "id")
    rows = rows_of_files(spark, folder, "transactions", touched)
    return write_next(spark, out, folder, added={"transactions": reg.apply_register_edits(rows, view, edited)},
                      instead_of={"transactions": touched})


def edit_deleted_ids(spark: SparkSession, folder: str, start: date = VIEW_START, end: date = VIEW_END) -> DataFrame:
    """Ids of the register view that the edited copy no longer holds."""
    view, edited = _edit_session(spark, folder, start, end)
    return reg.edit_deleted_ids(view, edited)


def edit_retained_rows(spark: SparkSession, folder: str, start: date = VIEW_START, end: date = VIEW_END) -> DataFrame:
    """Edited register rows whose id is still in the view."""
    view, edited = _edit_session(spark, folder, start, end)
    return reg.edit_retained_rows(view, edited)


def apply_register_edits(spark: SparkSession, folder: str, start: date = VIEW_START, end: date = VIEW_END,
                         out_dir: str | None = None) -> DataFrame:
    """Apply the edit session and write the next entries table; returns it."""
    view, edited = _edit_session(spark, folder, start, end)
    out = out_dir or new_output_dir(spark, "register-edits")
    return _save_edits(spark, folder, out, view, edited).transactions


def register_edit_save(spark: SparkSession, folder: str, start: date = VIEW_START, end: date = VIEW_END,
                       out_dir: str | None = None) -> DataFrame:
    """Save an edit session: write the next entries table and report each view id's outcome."""
    view, edited = _edit_session(spark, folder, start, end)
    out = out_dir or new_output_dir(spark, "register-save")
    _save_edits(spark, folder, out, view, edited)
    return reg.edit_outcomes(view, edited)


# --- DuckDB statements of the same results -------------------------------------

FILTER_DATE_RANGE_SQL = "SELECT * FROM ledger_entries WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'"
FILTER_MONTH_SQL = "SELECT * FROM ledger_entries WHERE date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'"
FILTER_TYPES_SQL = "SELECT * FROM ledger_entries WHERE type IN ('income', 'savings')"

JOIN_CATEGORY_NAMES_SQL = """
SELECT e.*, c.name AS category FROM ledger_entries e LEFT JOIN ledger_categories c ON e.category_id = c.id
"""

JOIN_REGISTER_NAMES_SQL = """
SELECT e.id, e.account_id, e.category_id, e.amount, e.type, e.date, e.note, a.name AS account, c.name AS category
FROM ledger_entries e LEFT JOIN ledger_accounts a ON e.account_id = a.id
LEFT JOIN ledger_categories c ON e.category_id = c.id
"""

REGISTER_NORMALIZE_SQL = """
SELECT e.id, e.date, a.name AS account, c.name AS category, e.type,
       CAST(coalesce(e.amount, 0) AS DECIMAL(18,2)) AS amount, coalesce(e.note, '') AS note
FROM ledger_entries e LEFT JOIN ledger_accounts a ON e.account_id = a.id
LEFT JOIN ledger_categories c ON e.category_id = c.id
"""

TRANSACTION_REGISTER_SQL = """
SELECT e.id, e.date, a.name AS account, c.name AS category, e.type,
       CAST(coalesce(e.amount, 0) AS DECIMAL(18,2)) AS amount, coalesce(e.note, '') AS note
FROM ledger_entries e LEFT JOIN ledger_accounts a ON e.account_id = a.id
LEFT JOIN ledger_categories c ON e.category_id = c.id
WHERE e.date BETWEEN DATE '2026-10-01' AND DATE '2026-12-31' AND e.type IN ('income', 'expense')
ORDER BY e.date DESC NULLS LAST, e.id DESC NULLS LAST
"""

REGISTER_TOTALS_SQL = """
SELECT CAST(coalesce(sum(amount) FILTER (WHERE type = 'income'), 0) AS DECIMAL(18,2)) AS income,
       CAST(coalesce(sum(amount) FILTER (WHERE type = 'expense'), 0) AS DECIMAL(18,2)) AS expenses,
       CAST(coalesce(sum(amount) FILTER (WHERE type = 'income'), 0)
            - coalesce(sum(amount) FILTER (WHERE type = 'expense'), 0) AS DECIMAL(18,2)) AS net
FROM ledger_entries
WHERE date BETWEEN DATE '2026-10-01' AND DATE '2026-12-31' AND type IN ('expense', 'savings')
"""

CATEGORIES_IN_USE_SQL = """
SELECT * FROM ledger_categories c WHERE EXISTS (SELECT 1 FROM ledger_entries e WHERE e.category_id = c.id)
"""

_VIEW = """
WITH view AS (SELECT DISTINCT id FROM ledger_entries
              WHERE date BETWEEN DATE '2026-10-01' AND DATE '2026-12-31' AND id IS NOT NULL)"""

EDIT_DELETED_IDS_SQL = _VIEW + """
SELECT id FROM view WHERE id NOT IN (SELECT id FROM register_edits WHERE id IS NOT NULL)
"""

EDIT_RETAINED_ROWS_SQL = _VIEW + """
SELECT r.id, r.date, r.account, r.category, r.type, r.amount, r.note FROM register_edits r
WHERE r.id IN (SELECT id FROM view)
"""

_ONE_EDIT = _VIEW + """,
edit AS (
  SELECT * FROM (
    SELECT r.*, row_number() OVER (PARTITION BY r.id ORDER BY r.date ASC NULLS LAST, r.type ASC NULLS LAST,
                                   r.amount ASC NULLS LAST, r.note ASC NULLS LAST,
                                   r.account ASC NULLS LAST, r.category ASC NULLS LAST) AS pick
    FROM register_edits r WHERE r.id IN (SELECT id FROM view)) t WHERE pick = 1)"""

APPLY_REGISTER_EDITS_SQL = _ONE_EDIT + """
SELECT e.id, e.account_id, e.category_id,
       CASE WHEN d.id IS NOT NULL THEN d.amount ELSE e.amount END AS amount,
       CASE WHEN d.id IS NOT NULL THEN d.type ELSE e.type END AS type,
       CASE WHEN d.id IS NOT NULL THEN d.date ELSE e.date END AS date,
       CASE WHEN d.id IS NOT NULL THEN coalesce(d.note, '') ELSE e.note END AS note,
       e.created_at
FROM ledger_entries e LEFT JOIN edit d ON e.id = d.id
WHERE e.id IS NULL OR e.id NOT IN (SELECT id FROM view) OR e.id IN (SELECT id FROM edit)
"""

REGISTER_EDIT_SAVE_SQL = _ONE_EDIT + """
SELECT v.id, CASE WHEN d.id IS NULL THEN 'deleted' ELSE 'kept' END AS outcome,
       d.date, d.type, d.amount, CASE WHEN d.id IS NULL THEN NULL ELSE coalesce(d.note, '') END AS note
FROM view v LEFT JOIN edit d ON v.id = d.id
"""
