"""Counting the stored rows that break the ledger's own rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.money import EXPENSE
from tallyspark.operators.maintenance import ACCOUNT_TYPES, CATEGORY_KINDS
from tallyspark.schema import Ledger

PERIOD = r"\A[0-9]{4}-(0[1-9]|1[0-2])\z"


def _outside(column: str, values: tuple[str, ...]) -> Column:
    return ~F.coalesce(F.col(column).isin(*values), F.lit(False))


def _total(condition: Column, rows: Column | None = None) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.lit(1) if rows is None else rows)), F.lit(0)).cast("bigint")


def _issues(df: DataFrame, table: str, **counts: Column) -> DataFrame:
    """One row per issue from one aggregation; ``_`` in an issue's name stands for ``-``."""
    totals = df.agg(*[c.alias(name) for name, c in counts.items()])
    pairs = F.array(*[F.struct(F.lit(name.replace("_", "-")).alias("issue"), F.col(name).alias("rows")) for name in counts])
    return totals.select(F.lit(table).alias("table"), F.inline(pairs))


def _repeated(df: DataFrame, table: str, issue: str, *keys: str) -> DataFrame:
    groups = df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count("*").alias("n"))
    return _issues(groups, table, **{issue: _total(F.col("n") > 1, F.col("n"))})


def ledger_audit(ledger: Ledger) -> DataFrame:
    """(table, issue, rows): how many stored rows have each issue, 0 included.

    The entries are first summed by account, category and type, so lookups
    join a row per group and a hot account costs no more than any other.
    """
    groups = (ledger.transactions.groupBy("account_id", "category_id", "type")
              .agg(F.count("*").alias("n"), *[F.count_if(F.col(c).isNull()).alias(f"no_{c}") for c in ("id", "amount", "date")])
              .checkpoint())
    accounts = ledger.accounts.select(F.col("id").alias("account_id"), F.lit(True).alias("has_account")).distinct()
    categories = ledger.categories.groupBy(F.col("id").alias("category_id")).agg(F.first("kind").alias("kind"), F.lit(True).alias("has_category"))
    looked_up = groups.join(accounts, "account_id", "left").join(categories, "category_id", "left")
    n = F.col("n")
    entries = _issues(
        looked_up, "transactions", missing_id=_total(F.lit(True), F.col("no_id")), account=_total(F.col("has_account").isNull(), n),
        category=_total(F.col("has_category").isNull(), n), type=_total(_outside("type", CATEGORY_KINDS), n),
        missing_amount=_total(F.lit(True), F.col("no_amount")), missing_date=_total(F.lit(True), F.col("no_date")),
        mismatch=_total(F.col("type") != F.col("kind"), n))
    expense = categories.where(F.col("kind") == EXPENSE).select("category_id", "has_category")
    budgets = _issues(ledger.budgets.join(expense, "category_id", "left"), "budgets", category=_total(F.col("has_category").isNull()),
                      period=_total(~F.coalesce(F.col("period").rlike(PERIOD), F.lit(False))))
    parts = [
        _repeated(ledger.accounts, "accounts", "repeated_name", "name"),
        _issues(ledger.accounts, "accounts", type=_total(_outside("type", ACCOUNT_TYPES))),
        _repeated(ledger.categories, "categories", "repeated_name", "name"),
        _issues(ledger.categories, "categories", kind=_total(_outside("kind", CATEGORY_KINDS))),
        entries, _repeated(ledger.transactions, "transactions", "repeated_id", "id"),
        budgets, _repeated(ledger.budgets, "budgets", "repeated_key", "category_id", "period")]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
