"""Upkeep jobs: each writes a next ledger and leaves the old one readable.

Entries are rewritten by file: files without a row to change stay where they
are.  Every job can run again on its own result and then changes nothing.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import upkeep
from tallyspark.plans import entries as entry_jobs
from tallyspark.plans import register
from tallyspark.session import new_output_dir
from tallyspark.sources.ledger import (changed_entries, compact, files_holding, read_input, read_ledger, rows_of_files, write_next,
                                       write_parquet)

ARCHIVE_CUTOFF = date(2025, 1, 1)


def repair_entry_ids(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Give every entry an id of its own and drop rows stored twice; returns the next entries."""
    entries = read_ledger(spark, folder).transactions
    shared = upkeep.shared_ids(entries).checkpoint()
    touched = files_holding(spark, folder, "transactions", shared, "id")
    rows = rows_of_files(spark, folder, "transactions", touched)
    # All rows with a shared id lie in the touched files.
    known = shared.select(F.col("id").alias("_shared"), F.lit(True).alias("_clash")).where("_shared IS NOT NULL")
    spread = F.coalesce("id", -1 - F.pmod(F.xxhash64("created_at", "amount", "note"), F.lit(4096)))
    marked = rows.join(known, (spread == F.col("_shared")) & F.col("id").isNotNull(), "left")
    clash = F.col("id").isNull() | F.col("_clash").isNotNull()
    mended = upkeep.distinct_entry_ids(marked.where(clash).select(*rows.columns), entries)
    return write_next(spark, out_dir or new_output_dir(spark, "repair-ids"), folder,
                      added={"transactions": marked.where(~clash).select(*rows.columns).unionByName(mended)},
                      instead_of={"transactions": touched}).transactions


def merge_categories(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Merge categories whose names differ only by case or outer spaces, with their entries and budgets.

    Returns a row per removed category: id, name, kept_id, and how many entries and budgets moved.
    """
    led = read_ledger(spark, folder)
    merged = upkeep.merged_categories(led.categories)
    ids = merged.select(F.col("id").alias("category_id"))
    touched = files_holding(spark, folder, "transactions", ids, "category_id")
    rows = rows_of_files(spark, folder, "transactions", touched)
    write_next(spark, out_dir or new_output_dir(spark, "merge-categories"), folder,
               added={"transactions": upkeep.with_merged_ids(rows, merged)}, instead_of={"transactions": touched},
               categories=led.categories.join(merged.select("id"), "id", "left_anti").select(*led.categories.columns),
               budgets=upkeep.with_merged_ids(led.budgets, merged))
    for name, table in (("entries", rows), ("budgets", led.budgets)):
        moved = table.groupBy("category_id").agg(F.count("*").alias(name))
        merged = merged.join(moved, F.col("id") == F.col("category_id"), "left").drop("category_id")
    return merged.select("id", "name", "kept_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("entries", "budgets")])


def archive_old_entries(spark: SparkSession, folder: str, cutoff: date = ARCHIVE_CUTOFF, out_dir: str | None = None) -> DataFrame:
    """Move entries dated before the cutoff to ``<out>/archive.parquet`` and their sums into the starting balances.

    Entries without a date, or without an account that exists, stay.  The next
    ledger is ``<out>/ledger``.  Returns id, entries (moved) and the new
    starting_balance of every account.
    """
    out = out_dir or new_output_dir(spark, "archive")
    led = read_ledger(spark, folder)
    days = led.transactions.where(F.col("date") < F.lit(cutoff)).select("date").distinct().checkpoint()
    touched = files_holding(spark, folder, "transactions", days, "date")
    old, rest = upkeep.goes_to_archive(rows_of_files(spark, folder, "transactions", touched), led.accounts, cutoff)
    archived = write_parquet(old, f"{out}/archive.parquet")
    carried = write_parquet(upkeep.carried_balances(led.accounts, archived), f"{out}/balances.parquet")
    write_next(spark, f"{out}/ledger", folder, added={"transactions": rest}, instead_of={"transactions": touched},
               accounts=carried.drop("entries"))
    return carried.select("id", "entries", F.coalesce("starting_balance", F.lit(0)).cast("decimal(18,2)").alias("starting_balance"))


def compact_ledger(spark: SparkSession, folder: str, by_month: bool = False, out_dir: str | None = None) -> DataFrame:
    """Write a ledger of many parts as few files, its rows unchanged; returns the entries."""
    return compact(spark, out_dir or new_output_dir(spark, "compact"), folder, by_month).transactions


def refresh_totals(spark: SparkSession, totals: DataFrame, before: str, after: str) -> DataFrame:
    """Monthly totals of the ledger in ``after``, from those of ``before`` and the files in which the two differ."""
    return upkeep.refreshed_totals(totals, *changed_entries(spark, before, after))


def refresh_monthly_totals(spark: SparkSession, folder: str, start: date = register.VIEW_START, end: date = register.VIEW_END,
                           now: datetime = entry_jobs.BATCH_TIME, out_dir: str | None = None) -> DataFrame:
    """Store totals per account and month, save an edit session and quick-add requests, and bring the totals up to date."""
    out = out_dir or new_output_dir(spark, "monthly-totals")
    totals = write_parquet(upkeep.monthly_totals(read_ledger(spark, folder).transactions), f"{out}/totals-before.parquet")
    register.apply_register_edits(spark, folder, start, end, f"{out}/edited")
    entry_jobs.quick_add_entries(spark, f"{out}/edited", now, f"{out}/ledger", read_input(spark, folder, "entry_requests"))
    return write_parquet(refresh_totals(spark, totals, folder, f"{out}/ledger"), f"{out}/totals.parquet")


# --- DuckDB statements of the same results -------------------------------------

_PLACE = ", ".join(f"{c} ASC NULLS LAST" for c in ("created_at", "account_id", "category_id", "amount", "type", "date", "note"))

REPAIR_ENTRY_IDS_SQL = f"""
WITH one AS (SELECT DISTINCT * FROM ledger_entries WHERE id IS NOT NULL UNION ALL SELECT * FROM ledger_entries WHERE id IS NULL),
r AS (SELECT *, id IS NOT NULL AND row_number() OVER (PARTITION BY id ORDER BY {_PLACE}) = 1 AS stays FROM one)
SELECT CASE WHEN stays THEN id ELSE (SELECT coalesce(max(id), 0) FROM ledger_entries)
            + row_number() OVER (PARTITION BY stays ORDER BY {_PLACE}) END AS id,
       account_id, category_id, amount, type, date, note, created_at FROM r
"""

_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

MERGE_CATEGORIES_SQL = f"""
WITH k AS (SELECT id, name, lower(regexp_replace(name, '^{_WS}+|{_WS}+$', '', 'g')) AS key FROM ledger_categories),
m AS (SELECT id, name, min(id) OVER (PARTITION BY key) AS kept_id FROM k WHERE key <> '')
SELECT id, name, kept_id, (SELECT count(*) FROM ledger_entries e WHERE e.category_id = m.id) AS entries,
       (SELECT count(*) FROM ledger_budgets b WHERE b.category_id = m.id) AS budgets
FROM m WHERE id <> kept_id
"""

ARCHIVE_OLD_ENTRIES_SQL = """
SELECT a.id, count(e.date) AS entries, CAST(coalesce(a.starting_balance, 0) + coalesce(sum(e.amount) FILTER (WHERE e.type = 'income'), 0)
       - coalesce(sum(e.amount) FILTER (WHERE e.type = 'expense'), 0) AS DECIMAL(18,2)) AS starting_balance
FROM ledger_accounts a LEFT JOIN ledger_entries e ON e.account_id = a.id AND e.date < DATE '2025-01-01'
GROUP BY a.id, a.starting_balance
"""

REFRESH_MONTHLY_TOTALS_SQL = f"""
WITH edited AS ({register.APPLY_REGISTER_EDITS_SQL}),
quick AS (SELECT acc.id AS account_id, r.type, r.date, r.amount
          FROM ({entry_jobs.QUICK_ADD_ENTRIES_SQL}) q JOIN entry_requests r ON r.seq = q.seq
          JOIN (SELECT name, min(id) AS id FROM ledger_accounts GROUP BY name) acc ON acc.name = r.account WHERE q.status = 'ok'),
e AS (SELECT account_id, type, date, amount FROM edited UNION ALL SELECT account_id, type, date, amount FROM quick)
SELECT account_id, strftime(date, '%Y-%m') AS period, count(*) AS entries,
       CAST(coalesce(sum(amount) FILTER (WHERE type = 'income'), 0) AS DECIMAL(18,2)) AS income,
       CAST(coalesce(sum(amount) FILTER (WHERE type = 'expense'), 0) AS DECIMAL(18,2)) AS expenses
FROM e WHERE type IN ('income', 'expense') GROUP BY 1, 2
"""
