"""Budget versus actual, its display forms, and budget upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.money import EXPENSE, money_text, one_decimal_text, percent_text, safe_ratio, total
from tallyspark.functions.periods import PERIOD_PATTERN, period_label, period_of
from tallyspark.operators.aggregates import monthly_spend
from tallyspark.operators.filters import budgets_for_period
from tallyspark.operators.ids import consecutive_ids
from tallyspark.schema import MONEY


def _zero():
    return F.lit(0).cast(MONEY)


def expense_categories(categories: DataFrame) -> DataFrame:
    return categories.where(F.col("kind") == F.lit(EXPENSE)).select("id", F.col("name").alias("category"))


def budget_vs_actual(categories: DataFrame, budgets: DataFrame, entries: DataFrame,
                     year: int, month: int) -> DataFrame:
    """Per expense category and matching budget row of the month: budget, spent, utilization.

    Two budget rows for one category give two rows; none gives one row with
    budget 0.00.  utilization is spent / budget as a double, 0 when the budget
    is 0, and may exceed 1.
    """
    cats = expense_categories(categories)
    bud = budgets_for_period(budgets, period_label(year, month)).select(
        F.col("category_id").alias("_bcid"), "budget")
    spent = monthly_spend(entries, year, month).withColumnRenamed("category_id", "_scid")
    rows = (cats.join(bud, cats["id"] == bud["_bcid"], "left")
            .join(spent, cats["id"] == spent["_scid"], "left")
            .select("id", "category",
                    F.coalesce("budget", _zero()).alias("budget"),
                    F.coalesce("spent", _zero()).alias("spent")))
    return rows.withColumn("utilization", safe_ratio(F.col("spent"), F.col("budget")))


def budget_vs_actual_all_periods(categories: DataFrame, budgets: DataFrame, entries: DataFrame) -> DataFrame:
    """Budget versus actual for every expense category and every valid budgeted month.

    Spending is summed in one scan by (category id, month).  The
    period-by-category grid is the product of two dimensions (distinct valid
    budget months and expense categories), never of fact rows.
    """
    periods = (budgets.where(F.col("period").rlike(PERIOD_PATTERN))
               .select(F.col("period").alias("period")).distinct())
    cats = expense_categories(categories)
    # Valid periods match yyyy-MM with a month of 01-12, so there are at most
    # 10,000 x 12 distinct ones whatever the data: a proven bound, so the
    # months are broadcast to the category rows.
    grid = cats.crossJoin(F.broadcast(periods))
    bud = (budgets.select(F.col("category_id").alias("_bcid"), F.col("period").alias("_bp"),
                          F.coalesce("amount", _zero()).alias("budget")))
    month_of_entry = period_of(F.col("date"))
    spent = (entries.where((F.col("type") == F.lit(EXPENSE)) & F.col("category_id").isNotNull()
                           & F.col("date").isNotNull())
             .groupBy(F.col("category_id").alias("_scid"), month_of_entry.alias("_sp"))
             .agg(total("amount").alias("spent")))
    rows = (grid.join(bud, (grid["id"] == bud["_bcid"]) & (grid["period"] == bud["_bp"]), "left")
            .join(spent, (grid["id"] == spent["_scid"]) & (grid["period"] == spent["_sp"]), "left")
            .select("period", "id", "category",
                    F.coalesce("budget", _zero()).alias("budget"),
                    F.coalesce("spent", _zero()).alias("spent")))
    return rows.withColumn("utilization", safe_ratio(F.col("spent"), F.col("budget")))


def budget_overspend(rows: DataFrame) -> DataFrame:
    """Budget rows whose spending exceeded a positive budget, with the excess, largest first."""
    return (rows.where((F.col("budget") > 0) & (F.col("spent") > F.col("budget")))
            .withColumn("excess", (F.col("spent") - F.col("budget")).cast(MONEY))
            .orderBy(F.desc("excess"), "period", "id"))


def budget_statement(report: DataFrame) -> DataFrame:
    """Budget versus actual as display text: money like ``$1,234.50``, utilization like ``35.9%``."""
    return report.select("category", money_text(F.col("budget")).alias("budget"),
                         money_text(F.col("spent")).alias("spent"),
                         percent_text(F.col("utilization")).alias("utilization"))


def budget_progress(report: DataFrame) -> DataFrame:
    """Per row, by category: progress capped at 1 (no lower cap) and a text label."""
    pct = one_decimal_text(F.col("utilization") * F.lit(100.0))
    label = F.concat(F.coalesce(F.col("category"), F.lit("None")), F.lit(": "), pct, F.lit("%  — spent "),
                     money_text(F.col("spent")), F.lit(" of "), money_text(F.col("budget")))
    return (report.select("category", label.alias("label"),
                          F.least(F.lit(1.0), F.col("utilization")).alias("progress"))
            .orderBy(F.asc_nulls_last("category")))


def upsert_budgets(budgets: DataFrame, requests: DataFrame) -> DataFrame:
    """Next budgets table after a batch of (category_id, period, amount) settings.

    Per key the highest-seq amount wins; every stored row of the key takes it
    (ids kept); keys without a stored row are inserted once, numbered after
    the largest stored id by the key's lowest seq.  Requests with a null
    category_id or amount are skipped.  Running it twice changes nothing more.
    """
    wanted = (requests.where(F.col("category_id").isNotNull() & F.col("amount").isNotNull())
              .groupBy("category_id", "period")
              .agg(F.max_by("amount", "seq").alias("_amount"), F.min("seq").alias("_first_seq")))
    w = wanted.select(F.col("category_id").alias("_wcid"), F.col("period").alias("_wp"), "_amount", "_first_seq")
    updated = (budgets.join(w, (budgets["category_id"] == w["_wcid"]) & (budgets["period"] == w["_wp"]), "left")
               .select("id", "category_id", "period",
                       F.when(F.col("_wcid").isNotNull(), F.col("_amount")).otherwise(F.col("amount"))
                       .cast(MONEY).alias("amount")))
    stored_keys = budgets.select(F.col("category_id").alias("_wcid"), F.col("period").alias("_wp")).distinct()
    inserts = w.join(stored_keys, ["_wcid", "_wp"], "left_anti")
    numbered = consecutive_ids(inserts, ["_first_seq"], budgets, "id")
    new_rows = numbered.select("id", F.col("_wcid").alias("category_id"), F.col("_wp").alias("period"),
                               F.col("_amount").cast(MONEY).alias("amount"))
    return updated.unionByName(new_rows)
