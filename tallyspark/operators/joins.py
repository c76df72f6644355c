"""Equi-joins of entries with their dimensions.

Dimension lookups keep every entry (left joins): an orphan or null id gets a
null name.  The dimensions are joined as-is on their unique id; Spark
broadcasts them when its size estimate allows and otherwise shuffles,
with adaptive execution splitting a hot account's partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Rows whose join key is null can match nothing, yet a shuffled join would
# send them all to one partition.  They are spread over this many stand-in
# keys instead.
NULL_KEY_SPREAD = 4096


def null_spread_condition(facts: DataFrame, key: str, dim_key: Column) -> Column:
    """Left-join condition ``facts[key] == dim_key`` that keeps null keys from piling up.

    The shuffle key is the fact key, or for a null key one of
    ``NULL_KEY_SPREAD`` negative stand-ins chosen by hashing the row; the
    extra non-null test keeps those rows from matching any dimension row.
    """
    spread = F.coalesce(facts[key], F.lit(-1) - F.pmod(F.xxhash64(*[facts[c] for c in facts.columns]),
                                                       F.lit(NULL_KEY_SPREAD)))
    return (spread == dim_key) & facts[key].isNotNull()


def category_names(categories: DataFrame) -> DataFrame:
    return categories.select(F.col("id").alias("_cid"), F.col("name").alias("category"))


def account_names(accounts: DataFrame) -> DataFrame:
    return accounts.select(F.col("id").alias("_aid"), F.col("name").alias("account"))


def join_category_names(entries: DataFrame, categories: DataFrame) -> DataFrame:
    """Every entry with the name of its category; orphans and null ids get null."""
    names = category_names(categories)
    return (entries.join(names, null_spread_condition(entries, "category_id", names["_cid"]), "left")
            .drop("_cid"))


def join_register_names(entries: DataFrame, accounts: DataFrame, categories: DataFrame) -> DataFrame:
    """Every entry with its account and category names, keeping the entry id."""
    acc = account_names(accounts)
    cat = category_names(categories)
    entries = entries.select("id", "account_id", "category_id", "amount", "type", "date", "note")
    with_accounts = entries.join(acc, null_spread_condition(entries, "account_id", acc["_aid"]), "left")
    return (with_accounts.join(cat, null_spread_condition(with_accounts, "category_id", cat["_cid"]), "left")
            .select("id", "account_id", "category_id", "amount", "type", "date", "note",
                    "account", "category"))


def lowest_id_by_name(dim: DataFrame, name_col: str = "name") -> DataFrame:
    """(name, id): the lowest id of each exact name, so repeated names resolve once.

    The result is checkpointed: Spark splits a hot name's rows in a join with
    stored rows, but not in one whose other side was grouped just before.
    """
    return (dim.where(F.col(name_col).isNotNull())
            .groupBy(F.col(name_col).alias("_name")).agg(F.min("id").alias("_id"))
            .checkpoint())


def resolve_names(rows: DataFrame, accounts: DataFrame, categories: DataFrame,
                  account_col: str = "account", category_col: str = "category") -> DataFrame:
    """Add account_id and category_id: the lowest id whose name equals the text exactly."""
    acc = lowest_id_by_name(accounts).withColumnRenamed("_name", "_an").withColumnRenamed("_id", "account_id")
    cat = lowest_id_by_name(categories).withColumnRenamed("_name", "_cn").withColumnRenamed("_id", "category_id")
    return (rows.join(acc, rows[account_col] == acc["_an"], "left")
            .join(cat, F.col(category_col) == cat["_cn"], "left")
            .drop("_an", "_cn"))


def categories_in_use(categories: DataFrame, entries: DataFrame) -> DataFrame:
    """Categories that at least one entry refers to, whatever its type or date."""
    used = entries.where(F.col("category_id").isNotNull()).select(F.col("category_id").alias("_cid")).distinct()
    return categories.join(used, categories["id"] == used["_cid"], "left_semi")
