"""Quick-add jobs: resolving names, checking requests, numbering and appending entries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import joins
from tallyspark.operators import maintenance as mnt
from tallyspark.operators.ids import consecutive_ids
from tallyspark.session import new_output_dir
from tallyspark.sources.ledger import read_input, read_ledger, write_next, write_parquet

# The clock of a batch: rows written by it carry this creation time.
BATCH_TIME = datetime(2027, 1, 1, 0, 0, 0)


def resolve_names(spark: SparkSession, folder: str) -> DataFrame:
    """Ids for the account and category names of quick-add requests (lowest id, exact match)."""
    led = read_ledger(spark, folder)
    req = read_input(spark, folder, "entry_requests")
    return joins.resolve_names(req, led.accounts, led.categories).select("seq", "account_id", "category_id")


def validate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Status of each quick-add request by the entry form's checks, in order."""
    led = read_ledger(spark, folder)
    req = read_input(spark, folder, "entry_requests")
    present = not (led.accounts.isEmpty() or led.categories.isEmpty())
    return mnt.validate_transactions(req, led.accounts, led.categories, present).select("seq", "status")


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive ids for the requests in seq order, after the largest entry id."""
    led = read_ledger(spark, folder)
    req = read_input(spark, folder, "entry_requests")
    return consecutive_ids(req.select("seq"), ["seq"], led.transactions, "id").select("seq", "id")


def append_transactions(spark: SparkSession, folder: str, now: datetime = BATCH_TIME,
                        out_dir: str | None = None) -> DataFrame:
    """Append every request as a new entry, unchecked; writes the new rows only and returns the next entries table."""
    led = read_ledger(spark, folder)
    req = read_input(spark, folder, "entry_requests")
    rows = mnt.new_entries(req, led.transactions, led.accounts, led.categories, now)
    out = out_dir or new_output_dir(spark, "append-entries")
    return write_next(spark, out, folder, added={"transactions": rows.drop("seq")}).transactions


def quick_add_entries(spark: SparkSession, folder: str, now: datetime = BATCH_TIME,
                      out_dir: str | None = None, requests: DataFrame | None = None) -> DataFrame:
    """Check quick-add requests, those stored beside the ledger unless given, and append the accepted ones.

    The next ledger is written to ``out_dir``.  Returns (seq, status, id); id is the new entry's id, null when refused.
    """
    led = read_ledger(spark, folder)
    req = read_input(spark, folder, "entry_requests") if requests is None else requests
    present = not (led.accounts.isEmpty() or led.categories.isEmpty())
    judged = mnt.validate_transactions(req, led.accounts, led.categories, present)
    accepted = judged.where(F.col("status") == "ok").drop("status")
    rows = mnt.new_entries(accepted, led.transactions, led.accounts, led.categories, now)
    out = out_dir or new_output_dir(spark, "quick-add")
    written = write_parquet(rows, f"{out}/new_entries.parquet")
    write_next(spark, out, folder, added={"transactions": written.drop("seq")})
    return (judged.select("seq", "status")
            .join(written.select("seq", "id"), "seq", "left"))


# --- DuckDB statements of the same results -------------------------------------

_LOWEST = """
acc AS (SELECT name, min(id) AS id FROM ledger_accounts WHERE name IS NOT NULL GROUP BY name),
cat AS (SELECT name, min(id) AS id FROM ledger_categories WHERE name IS NOT NULL GROUP BY name)"""

RESOLVE_NAMES_SQL = f"""
WITH {_LOWEST}
SELECT r.seq, acc.id AS account_id, cat.id AS category_id
FROM entry_requests r LEFT JOIN acc ON r.account = acc.name LEFT JOIN cat ON r.category = cat.name
"""

_STATUS = """
CASE WHEN (SELECT count(*) FROM ledger_accounts) = 0 OR (SELECT count(*) FROM ledger_categories) = 0
       THEN 'no-dimensions'
     WHEN r.amount IS NULL OR r.amount <= 0 THEN 'bad-amount'
     WHEN NOT EXISTS (SELECT 1 FROM ledger_accounts a WHERE a.name = r.account) THEN 'unknown-account'
     WHEN NOT EXISTS (SELECT 1 FROM ledger_categories c WHERE c.name = r.category AND c.kind = r.type)
       THEN 'unknown-category'
     ELSE 'ok' END"""

VALIDATE_TRANSACTIONS_SQL = f"SELECT r.seq, {_STATUS} AS status FROM entry_requests r"

ASSIGN_IDS_SQL = """
SELECT seq, (SELECT coalesce(max(id), 0) FROM ledger_entries) + row_number() OVER (ORDER BY seq) AS id
FROM entry_requests
"""

APPEND_TRANSACTIONS_SQL = f"""
WITH {_LOWEST}
SELECT * FROM ledger_entries
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM ledger_entries) + row_number() OVER (ORDER BY r.seq),
       acc.id, cat.id, r.amount, r.type, r.date, r.note, TIMESTAMP '2027-01-01 00:00:00'
FROM entry_requests r LEFT JOIN acc ON r.account = acc.name LEFT JOIN cat ON r.category = cat.name
"""

QUICK_ADD_ENTRIES_SQL = f"""
WITH judged AS (SELECT r.seq, {_STATUS} AS status FROM entry_requests r)
SELECT seq, status,
       CASE WHEN status = 'ok' THEN (SELECT coalesce(max(id), 0) FROM ledger_entries)
            + row_number() OVER (PARTITION BY status = 'ok' ORDER BY seq) END AS id
FROM judged
"""
