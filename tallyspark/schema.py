"""Table schemas of the ledger and the frame that carries its four tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

ACCOUNTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("starting_balance", MONEY),
    T.StructField("created_at", T.TimestampNTZType()),
])

CATEGORIES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("is_default", T.IntegerType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

TRANSACTIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("amount", MONEY),
    T.StructField("type", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("note", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

BUDGETS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("period", T.StringType()),
    T.StructField("amount", MONEY),
])

SCHEMAS = {
    "accounts": ACCOUNTS,
    "categories": CATEGORIES,
    "transactions": TRANSACTIONS,
    "budgets": BUDGETS,
}

# The rows of the transaction register, as shown and as edited.
REGISTER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("account", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("note", T.StringType()),
])

# Columns that a writer fills with 0 when a frame lacks them; other text
# columns get the empty string and dates and timestamps get null.
_ZERO_FILLED = {"id", "account_id", "category_id", "amount", "starting_balance", "is_default"}


def _default_for(field: T.StructField) -> Column:
    if field.name in _ZERO_FILLED:
        return F.lit(0).cast(field.dataType)
    if isinstance(field.dataType, T.StringType):
        return F.lit("")
    return F.lit(None).cast(field.dataType)


def conform_schema(df: DataFrame, table: str) -> DataFrame:
    """Fit a frame to a ledger table's schema.

    Missing columns are added (0 for ids, money and the default flag, the
    empty string for text, null for dates and timestamps), extra columns are
    dropped and the stored order is restored.  Existing values, nulls
    included, are kept and cast to the stored type.
    """
    schema = SCHEMAS[table]
    present = set(df.columns)
    return df.select([
        (F.col(f.name).cast(f.dataType) if f.name in present else _default_for(f)).alias(f.name)
        for f in schema.fields
    ])


@dataclass(frozen=True)
class Ledger:
    """The four tables of one ledger version."""

    accounts: DataFrame
    categories: DataFrame
    transactions: DataFrame
    budgets: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
