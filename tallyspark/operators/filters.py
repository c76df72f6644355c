"""Row filters on entries, categories and budgets."""

from __future__ import annotations

from datetime import date
from typing import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.periods import month_bounds


def filter_date_range(entries: DataFrame, start: date | None, end: date | None,
                      date_col: str = "date") -> DataFrame:
    """Rows dated from start to end, both included; null dates drop out.

    An incomplete range (start or end missing) means no date filter at all.
    The bounds are literals, so the predicate reaches the Parquet scan.
    """
    if start is None or end is None:
        return entries
    return entries.where(F.col(date_col).between(F.lit(start), F.lit(end)))


def filter_month(entries: DataFrame, year: int, month: int, date_col: str = "date") -> DataFrame:
    start, end = month_bounds(year, month)
    return filter_date_range(entries, start, end, date_col)


def filter_types(entries: DataFrame, types: Iterable[str] | None) -> DataFrame:
    """Rows whose type equals one of ``types`` exactly; an empty list keeps all."""
    types = list(types or [])
    if not types:
        return entries
    return entries.where(F.col("type").isin(types))


def categories_of_kind(categories: DataFrame, kind: str) -> DataFrame:
    """Categories whose kind equals ``kind`` exactly, by name (code point), nulls last, then id."""
    return (categories.where(F.col("kind") == F.lit(kind))
            .orderBy(F.asc_nulls_last("name"), F.asc("id")))


def budgets_for_period(budgets: DataFrame, period: str) -> DataFrame:
    """Budget rows stored for exactly this period text; a null amount is 0.00."""
    return (budgets.where(F.col("period") == F.lit(period))
            .select("id", "category_id", F.coalesce("amount", F.lit(0)).cast("decimal(18,2)").alias("budget")))
