"""Totals, breakdowns, balances and trends.

Every aggregate reads the entries once and sums before it joins: sums go by
category or account id first (Spark combines them map-side, so a hot account
or category never piles up in one task) and only the small per-id result
meets a dimension table.  Money is summed as DECIMAL(18,2), so results do not
depend on partitioning.
"""

from __future__ import annotations

from datetime import date
from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tallyspark.functions.money import EXPENSE, INCOME, as_money, flow, total
from tallyspark.functions.periods import month_bounds, month_spine, period_of
from tallyspark.operators.filters import filter_date_range, filter_month, filter_types
from tallyspark.operators.ids import consecutive_ids
from tallyspark.operators.joins import category_names
from tallyspark.schema import MONEY

KINDS = ("expense", "income", "savings")


def period_totals(entries: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """One row: income, expenses and net of the entries dated in the range."""
    return (filter_date_range(entries, start, end)
            .agg(flow(INCOME).alias("income"), flow(EXPENSE).alias("expenses"))
            .withColumn("net", as_money(F.col("income") - F.col("expenses"))))


def _flows_with_balances(entries: DataFrame, accounts: DataFrame,
                         month: tuple[date, date] | None = None) -> DataFrame:
    """Entries and account balances as one stream of rows for a single aggregate.

    Unioning the starting balances into the entry rows computes all-time
    flows, the balance total and (optionally) one month's flows in a single
    pass, with no join between the two one-row results.
    """
    in_month = (F.col("date").between(F.lit(month[0]), F.lit(month[1]))
                if month else F.lit(False))
    moves = entries.select("type", "amount", in_month.alias("in_month"),
                           F.lit(None).cast(MONEY).alias("balance"))
    balances = accounts.select(F.lit(None).cast("string").alias("type"),
                               F.lit(None).cast(MONEY).alias("amount"),
                               F.lit(False).alias("in_month"),
                               F.col("starting_balance").alias("balance"))
    return moves.unionByName(balances)


def current_savings(entries: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row: all-time income - expenses + every starting balance (null as 0)."""
    return all_time_kpis(entries, accounts).select("savings")


def all_time_kpis(entries: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row: all-time income, expenses, net and current savings."""
    rows = _flows_with_balances(entries, accounts)
    return (rows.agg(flow(INCOME).alias("income"), flow(EXPENSE).alias("expenses"),
                     total("balance").alias("_starts"))
            .select("income", "expenses",
                    as_money(F.col("income") - F.col("expenses")).alias("net"),
                    as_money(F.col("income") - F.col("expenses") + F.col("_starts")).alias("savings")))


def dashboard_kpis(entries: DataFrame, accounts: DataFrame, year: int, month: int) -> DataFrame:
    """One row: the month's income, expenses and net beside all-time savings."""
    bounds = month_bounds(year, month)
    rows = _flows_with_balances(entries, accounts, bounds)
    m = F.col("in_month")
    return (rows.agg(
                total(F.when(m & (F.col("type") == INCOME), F.col("amount"))).alias("income"),
                total(F.when(m & (F.col("type") == EXPENSE), F.col("amount"))).alias("expenses"),
                flow(INCOME).alias("_all_in"), flow(EXPENSE).alias("_all_out"),
                total("balance").alias("_starts"))
            .select("income", "expenses",
                    as_money(F.col("income") - F.col("expenses")).alias("net"),
                    as_money(F.col("_all_in") - F.col("_all_out") + F.col("_starts")).alias("savings")))


def sums_by_category_id(entries: DataFrame, type_value: str) -> DataFrame:
    """(category_id, amount): sums of one exact type per category id, null ids kept as a group."""
    return (entries.where(F.col("type") == F.lit(type_value))
            .groupBy("category_id").agg(F.sum("amount").alias("amount")))


def breakdown_by_name(by_id: DataFrame, categories: DataFrame) -> DataFrame:
    """Regroup per-id sums by category name: ids sharing a name merge, and
    orphan and null ids form one null-named group."""
    names = category_names(categories)
    return (by_id.join(names, by_id["category_id"] == names["_cid"], "left")
            .groupBy("category").agg(total("amount").alias("amount")))


def order_breakdown(df: DataFrame) -> DataFrame:
    return df.orderBy(F.desc("amount"), F.asc_nulls_last("category"))


def category_breakdown(entries: DataFrame, categories: DataFrame, type_value: str,
                       start: date | None, end: date | None) -> DataFrame:
    """(category, amount) of one type over a date range, largest first, then name, null last."""
    by_id = sums_by_category_id(filter_date_range(entries, start, end), type_value)
    return order_breakdown(breakdown_by_name(by_id, categories))


def expenses_by_category(entries: DataFrame, categories: DataFrame, start: date | None,
                         end: date | None) -> DataFrame:
    return category_breakdown(entries, categories, EXPENSE, start, end)


def income_by_category(entries: DataFrame, categories: DataFrame, year: int, month: int) -> DataFrame:
    start, end = month_bounds(year, month)
    return category_breakdown(entries, categories, INCOME, start, end)


def top_categories(breakdown: DataFrame, k: int = 5) -> DataFrame:
    """The k largest groups (ties by name, null last), listed smallest first."""
    return (breakdown.orderBy(F.desc("amount"), F.asc_nulls_last("category")).limit(k)
            .orderBy(F.asc("amount"), F.desc_nulls_first("category")))


def category_share(entries: DataFrame, categories: DataFrame, year: int, month: int) -> DataFrame:
    """(type, category, amount, share) of the month's expense and income groups.

    share = amount / the type's total, as a double; null when the total is 0.
    The window runs over the small per-group result, partitioned by type.
    """
    start, end = month_bounds(year, month)
    month_rows = filter_date_range(entries, start, end).where(F.col("type").isin(INCOME, EXPENSE))
    by_id = month_rows.groupBy("type", "category_id").agg(F.sum("amount").alias("amount"))
    names = category_names(categories)
    groups = (by_id.join(names, by_id["category_id"] == names["_cid"], "left")
              .groupBy("type", "category").agg(total("amount").alias("amount")))
    type_total = F.sum("amount").over(Window.partitionBy("type"))
    share = F.when(type_total == 0, F.lit(None).cast("double")).otherwise(
        F.col("amount").cast("double") / type_total.cast("double"))
    return groups.withColumn("share", share)


def monthly_cashflow(entries: DataFrame, year: int, month: int, months: int = 6) -> DataFrame:
    """Income, expenses and net for each of the last N months, oldest first.

    One range-filtered scan grouped by month, left-joined to the month spine
    so that empty months show zeros.
    """
    spark = entries.sparkSession
    spine = month_spine(spark, year, month, months)
    if months <= 0:
        return spine.select("period", *[F.lit(None).cast(MONEY).alias(c) for c in ("income", "expenses", "net")]).limit(0)
    first, _ = month_bounds(*_shift_month(year, month, 1 - months))
    _, last = month_bounds(year, month)
    sums = (filter_date_range(entries, first, last)
            .groupBy(period_of(F.col("date")).alias("_p"))
            .agg(flow(INCOME).alias("_in"), flow(EXPENSE).alias("_out")))
    return (spine.join(sums, spine["period"] == sums["_p"], "left")
            .select("period",
                    as_money(F.coalesce("_in", F.lit(0))).alias("income"),
                    as_money(F.coalesce("_out", F.lit(0))).alias("expenses"),
                    as_money(F.coalesce("_in", F.lit(0)) - F.coalesce("_out", F.lit(0))).alias("net"))
            .orderBy("period"))


def _shift_month(year: int, month: int, delta: int) -> tuple[int, int]:
    idx = year * 12 + (month - 1) + delta
    return idx // 12, idx % 12 + 1


def category_trend(entries: DataFrame, categories: DataFrame, year: int, month: int, months: int) -> DataFrame:
    """(period, category, amount): expense totals per category name and month over N trailing months.

    One range-filtered scan summed by (month, category id) before the names
    are joined; a month and category appear when they have expense entries.
    """
    first, _ = month_bounds(*_shift_month(year, month, 1 - max(months, 1)))
    _, last = month_bounds(year, month)
    in_window = filter_date_range(entries, first, last) if months > 0 else entries.where(F.lit(False))
    by_id = (in_window.where(F.col("type") == F.lit(EXPENSE))
             .groupBy(period_of(F.col("date")).alias("period"), "category_id")
             .agg(F.sum("amount").alias("amount")))
    names = category_names(categories)
    return (by_id.join(names, by_id["category_id"] == names["_cid"], "left")
            .groupBy("period", "category").agg(total("amount").alias("amount"))
            .orderBy("period", F.desc("amount"), F.asc_nulls_last("category")))


def account_flows(entries: DataFrame) -> DataFrame:
    """(account_id, income_in, expense_out) over all dates; null ids dropped, orphans kept."""
    return (entries.where(F.col("type").isin(INCOME, EXPENSE) & F.col("account_id").isNotNull())
            .groupBy("account_id")
            .agg(flow(INCOME).alias("income_in"), flow(EXPENSE).alias("expense_out")))


def account_balances(accounts: DataFrame, entries: DataFrame) -> DataFrame:
    """Per account: starting balance + all-time income - expenses; idle accounts kept."""
    flows = account_flows(entries).withColumnRenamed("account_id", "_aid")
    zero = F.lit(0).cast(MONEY)
    return (accounts.join(flows, accounts["id"] == flows["_aid"], "left")
            .select("id", "name", "type",
                    F.coalesce("starting_balance", zero).alias("starting_balance"),
                    F.coalesce("income_in", zero).alias("income_in"),
                    F.coalesce("expense_out", zero).alias("expense_out"))
            .withColumn("current_balance",
                        as_money(F.col("starting_balance") + F.col("income_in") - F.col("expense_out"))))


def account_statements(entries: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account and month with income or expense entries: opening balance, both sums and closing balance.

    The running balance is a window over one row per account and month, so an
    account with very many entries costs its window no more than its months.
    """
    months = (entries.where(F.col("type").isin(INCOME, EXPENSE) & F.col("date").isNotNull() & F.col("account_id").isNotNull())
              .groupBy("account_id", period_of(F.col("date")).alias("period"))
              .agg(flow(INCOME).alias("income"), flow(EXPENSE).alias("expenses")))
    so_far = F.sum(F.col("income") - F.col("expenses")).over(Window.partitionBy("id").orderBy("period"))
    closing = F.coalesce("starting_balance", F.lit(0).cast(MONEY)) + so_far
    return (accounts.select("id", "name", "starting_balance").join(months, F.col("id") == F.col("account_id"))
            .withColumn("closing_balance", as_money(closing))
            .select("id", "name", "period", as_money(F.col("closing_balance") - F.col("income") + F.col("expenses")).alias("opening_balance"),
                    "income", "expenses", "closing_balance"))


def accounts_summary(balances: DataFrame) -> DataFrame:
    """One row (none without accounts): count, starting total and current total."""
    return (balances.agg(F.count(F.lit(1)).alias("accounts"),
                         total("starting_balance").alias("starting_total"),
                         total("current_balance").alias("current_total"))
            .where(F.col("accounts") > 0))


def accounts_by_balance(balances: DataFrame) -> DataFrame:
    return (balances.select("id", "name", "current_balance")
            .orderBy(F.desc("current_balance"), F.asc("id")))


def accounts_report(balances: DataFrame) -> DataFrame:
    """Account rows ranked by current balance (then id), plus one totals row.

    The rank is a global ordering; Spark computes it with a range-partitioned
    sort rather than a single-partition window, via ``rank_by``.
    """
    ranked = rank_by(balances, [F.desc("current_balance"), F.asc("id")], "rank")
    accounts_rows = ranked.select("id", "name", "type", "starting_balance", "income_in", "expense_out",
                                  "current_balance", F.col("rank").cast("int").alias("rank"),
                                  F.lit(None).cast("bigint").alias("accounts"))
    totals = ranked.agg(  # the ranked rows are checkpointed, so the entries are read once
        F.count(F.lit(1)).alias("accounts"),
        total("starting_balance").alias("starting_balance"), total("income_in").alias("income_in"),
        total("expense_out").alias("expense_out"), total("current_balance").alias("current_balance"))
    totals_row = totals.select(F.lit(None).cast("bigint").alias("id"), F.lit(None).cast("string").alias("name"),
                               F.lit(None).cast("string").alias("type"), "starting_balance", "income_in",
                               "expense_out", "current_balance", F.lit(None).cast("int").alias("rank"),
                               "accounts")
    return accounts_rows.unionByName(totals_row)


def rank_by(df: DataFrame, order: list, name: str) -> DataFrame:
    """Add a 1-based position in a global order without a single-partition window."""
    return consecutive_ids(df, order, None, name)


def monthly_spend(entries: DataFrame, year: int, month: int) -> DataFrame:
    """(category_id, spent): one month's expense sums by id; null ids dropped, orphans kept."""
    return (filter_month(entries, year, month)
            .where((F.col("type") == EXPENSE) & F.col("category_id").isNotNull())
            .groupBy("category_id").agg(total("amount").alias("spent")))


def register_totals(entries: DataFrame, start: date | None, end: date | None,
                    types: Iterable[str] | None) -> DataFrame:
    """Income, expenses and net of the register after its date and type filters."""
    return period_totals(filter_types(entries, types), start, end)


def category_overview(categories: DataFrame) -> DataFrame:
    """Per kind (all three, even if empty): count and the sorted names joined by ', '.

    Categories are a small dimension; the three-row spine is built from the
    kinds and joined to the grouped table.
    """
    spark: SparkSession = categories.sparkSession
    kinds = spark.createDataFrame([(k,) for k in KINDS], T.StructType([T.StructField("kind", T.StringType())]))
    grouped = (categories.where(F.col("kind").isin(*KINDS))
               .groupBy(F.col("kind").alias("_k"))
               .agg(F.count(F.lit(1)).alias("count"),
                    F.array_join(F.array_sort(F.collect_list("name")), ", ").alias("names")))
    return (kinds.join(grouped, kinds["kind"] == grouped["_k"], "left")
            .select("kind", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                    F.coalesce("names", F.lit("")).alias("names"))
            .orderBy("kind"))


def categories_sorted(categories: DataFrame) -> DataFrame:
    return categories.orderBy(F.asc_nulls_last("kind"), F.asc_nulls_last("name"), F.asc("id"))


def overdrafts(accounts: DataFrame, entries: DataFrame) -> DataFrame:
    """Every stretch of days on which an account's balance was below zero, with its lowest point.

    The balance of a day includes that day's income and expenses and lasts
    until the next day with an entry.  ``last_day`` is null for a stretch that
    has not ended.  Entries are summed by account and day first, so a busy
    account is no more than its days when the windows run.
    """
    daily = (entries.where(F.col("type").isin(INCOME, EXPENSE) & F.col("date").isNotNull() & F.col("account_id").isNotNull())
             .groupBy(F.col("account_id").alias("id"), "date").agg((flow(INCOME) - flow(EXPENSE)).alias("change")))
    in_order = Window.partitionBy("id").orderBy("date")
    balances = (accounts.select("id", "name", F.coalesce("starting_balance", F.lit(0)).alias("start")).join(daily, "id")
                .withColumn("balance", F.col("start") + F.sum("change").over(in_order))
                .withColumn("until", F.date_sub(F.lead("date").over(in_order), 1))
                .withColumn("stretch", F.sum(F.when(F.col("balance") >= 0, 1).otherwise(0)).over(in_order)))
    return (balances.where("balance < 0").groupBy("id", "name", "stretch")
            .agg(F.min("date").alias("first_day"), F.max_by("until", "date").alias("last_day"), as_money(F.min("balance")).alias("lowest_balance"))
            .select("id", "name", "first_day", "last_day", "lowest_balance"))
