"""Mending and slimming a ledger that has grown: repeated ids and categories, old entries, monthly sums."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.money import EXPENSE, INCOME, flow
from tallyspark.functions.order import nulls_last
from tallyspark.functions.periods import period_of
from tallyspark.functions.text import stripped_or_null
from tallyspark.operators.ids import consecutive_ids
from tallyspark.schema import MONEY, TRANSACTIONS

_ENTRY_ORDER = ["created_at", "account_id", "category_id", "amount", "type", "date", "note"]


# --- ids ---------------------------------------------------------------------

def shared_ids(entries: DataFrame) -> DataFrame:
    """The ids that several rows carry, and null if any row has no id."""
    return entries.groupBy("id").count().where("count > 1 OR id IS NULL").select("id")


def distinct_entry_ids(clashing: DataFrame, entries: DataFrame) -> DataFrame:
    """Give rows that share an id, or have none, ids of their own.

    ``clashing`` holds every row with such an id.  Rows equal in all columns
    become one, unless their id is null.  The first row of an id, by creation
    time, account, category, amount, type, date and note (nulls last), keeps
    it; the others are numbered in that order after the largest id of
    ``entries``.  Copies and first rows are found by partial sums, so an id on
    very many rows does not fill one task.
    """
    columns = TRANSACTIONS.fieldNames()
    place = nulls_last(*_ENTRY_ORDER)
    rows = clashing.where("id IS NOT NULL").select(*columns).distinct().withColumn("place", place).checkpoint()
    first = rows.groupBy("id").agg(F.min("place").alias("first")).checkpoint()
    # Two different rows of an id differ in a column of the order, so exactly one is the first.
    placed = rows.join(first, "id").withColumn("stays", F.col("place") == F.col("first"))
    without = clashing.where("id IS NULL").select(*columns).withColumn("place", place)
    moved = placed.where("NOT stays").select(*without.columns).unionByName(without)
    return placed.where("stays").select(*columns).unionByName(
        consecutive_ids(moved.drop("id"), ["place"], entries, "id").select(*columns))


# --- categories --------------------------------------------------------------

def merged_categories(categories: DataFrame) -> DataFrame:
    """(id, name, kept_id) of categories whose name, stripped and in lower case, a lower id has too."""
    named = categories.withColumn("_key", F.lower(stripped_or_null(F.col("name")))).where("_key IS NOT NULL")
    kept = named.groupBy("_key").agg(F.min("id").alias("kept_id"))
    return named.join(kept, "_key").where("id <> kept_id").select("id", "name", "kept_id").checkpoint()


def with_merged_ids(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """Rows of entries or budgets, those of a merged category moved to the one that was kept."""
    ids = merged.select(F.col("id").alias("_merged"), "kept_id")
    return (rows.join(ids, rows["category_id"] == ids["_merged"], "left")
            .withColumn("category_id", F.coalesce("kept_id", "category_id")).select(*rows.columns))


# --- archive -----------------------------------------------------------------

def goes_to_archive(entries: DataFrame, accounts: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Entries dated before the cutoff in an account that exists, and all other entries."""
    ids = accounts.select(F.col("id").alias("_known")).distinct()
    old = F.coalesce(F.col("date") < F.lit(cutoff), F.lit(False))
    # Only old rows look for their account, the others match nothing and stay spread out.
    spread = F.when(old & F.col("account_id").isNotNull(), F.col("account_id")).otherwise(-1 - F.pmod(F.xxhash64("id", "created_at"), F.lit(4096)))
    marked = entries.withColumn("_old", old).join(ids, (spread == F.col("_known")) & old & F.col("account_id").isNotNull(), "left")
    return (marked.where("_known IS NOT NULL").select(*entries.columns), marked.where("_known IS NULL").select(*entries.columns))


def carried_balances(accounts: DataFrame, archived: DataFrame) -> DataFrame:
    """Accounts with the archived entries' income less expenses in their starting balance, and ``entries``, the number archived.

    An account without archived entries keeps its balance, null included.
    """
    moved = archived.groupBy(F.col("account_id").alias("_aid")).agg(
        F.count("*").alias("entries"), (flow(INCOME) - flow(EXPENSE)).alias("_net"))
    balance = F.coalesce("starting_balance", F.lit(0)) + F.col("_net")
    return (accounts.join(moved, accounts["id"] == moved["_aid"], "left")
            .withColumn("starting_balance", F.coalesce(balance, F.col("starting_balance")).cast(MONEY))
            .withColumn("entries", F.coalesce("entries", F.lit(0))).drop("_aid", "_net"))


# --- monthly sums ------------------------------------------------------------

def monthly_totals(entries: DataFrame) -> DataFrame:
    """Number, income and expenses of the income and expense entries of each account and month, null ids and dates included."""
    return (entries.where(F.col("type").isin(INCOME, EXPENSE))
            .groupBy("account_id", period_of(F.col("date")).alias("period"))
            .agg(F.count("*").alias("entries"), flow(INCOME).alias("income"), flow(EXPENSE).alias("expenses")))


def refreshed_totals(totals: DataFrame, gone: DataFrame, came: DataFrame) -> DataFrame:
    """Stored monthly totals after some entries left the ledger and others joined it."""
    sums = ["entries", "income", "expenses"]
    left = monthly_totals(gone).select("account_id", "period", *[(-F.col(c)).alias(c) for c in sums])
    changed = totals.unionByName(left).unionByName(monthly_totals(came))
    return (changed.groupBy("account_id", "period").agg(*[F.sum(c).alias(c) for c in sums]).where("entries > 0")
            .select("account_id", "period", "entries", *[F.col(c).cast(MONEY).alias(c) for c in sums[1:]]))
