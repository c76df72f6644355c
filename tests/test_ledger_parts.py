"""Ledgers made of parts: what a job writes, what it leaves alone, and that every reader sees the same rows.

All names and amounts are made up for the tests.
"""

from datetime import date
from decimal import Decimal as D

from pyspark.sql import functions as F

from tallyspark.operators import upkeep as up
from tallyspark.plans import entries, register, reports, upkeep
from tallyspark.sources.ledger import TABLE_LIST, compact, read_ledger, read_table, write_next
from tests.sample_ledger import ACCOUNT_ROWS, CATEGORY_ROWS, ENTRY_ROWS, T0, entry, write_ledger
from tests.test_plans import plan_of

REQUESTS = "seq long, account string, category string, amount decimal(18,2), type string, date date, note string"
EDITS = "id long, date date, account string, category string, type string, amount decimal(18,2), note string"


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def stored(spark, path):
    return spark.read.parquet(path)


def test_adding_a_row_writes_a_row(spark, out_dir):
    ledger = write_ledger(spark, f"{out_dir}/a", extra={"entry_requests": (
        [(1, "Checking", "Groceries", D("3.00"), "expense", date(2025, 8, 9), None)], REQUESTS)})
    entries.quick_add_entries(spark, ledger, T0, f"{out_dir}/b").collect()
    assert rows(stored(spark, f"{out_dir}/b/ledger_entries.parquet")) == [(8, 1, 1, D("3.00"), "expense", date(2025, 8, 9), None, T0)]
    assert rows(read_table(spark, f"{out_dir}/b", "transactions")) == sorted(
        [*ENTRY_ROWS, (8, 1, 1, D("3.00"), "expense", date(2025, 8, 9), None, T0)], key=repr)


def test_a_list_of_paths_alone_still_reads(spark, out_dir):
    write_ledger(spark, f"{out_dir}/a")
    names = ["accounts", "categories", "transactions", "budgets"]
    files = ["accounts", "categories", "entries", "budgets"]
    spark.createDataFrame([(n, f"ledger_{f}.parquet") for n, f in zip(names, files)], "name string, path string").write.parquet(
        f"{out_dir}/a/{TABLE_LIST}")
    assert rows(read_ledger(spark, f"{out_dir}/a").transactions) == sorted(ENTRY_ROWS, key=repr)


def test_editing_one_month_leaves_the_other_files(spark, out_dir):
    old, new = [entry(i, "1.00", "expense", date(2025, 1, i)) for i in (1, 2)], [entry(i, "2.00", "expense", date(2025, 3, i)) for i in (3, 4)]
    write_ledger(spark, f"{out_dir}/a", entries=old, extra={"register_edits": (
        [(3, date(2025, 3, 3), "Checking", "Groceries", "expense", D("9.00"), "dear")], EDITS)})
    march = spark.createDataFrame(new, read_table(spark, f"{out_dir}/a", "transactions").schema)
    write_next(spark, f"{out_dir}/b", f"{out_dir}/a", added={"transactions": march})
    stored(spark, f"{out_dir}/a/register_edits.parquet").write.parquet(f"{out_dir}/b/register_edits.parquet")
    after = register.apply_register_edits(spark, f"{out_dir}/b", date(2025, 3, 1), date(2025, 3, 31), f"{out_dir}/c")
    assert rows(after.select("id", "amount", "note")) == [(1, D("1.00"), None), (2, D("1.00"), None), (3, D("9.00"), "dear")]
    assert stored(spark, f"{out_dir}/c/ledger_entries.parquet").count() == 1
    assert read_table(spark, f"{out_dir}/b", "transactions").count() == 4
    totals = up.monthly_totals(read_ledger(spark, f"{out_dir}/b").transactions)
    assert rows(upkeep.refresh_totals(spark, totals, f"{out_dir}/b", f"{out_dir}/c")) == rows(up.monthly_totals(after))


def test_entries_by_month_are_pruned_by_a_date_range(spark, out_dir):
    days = [date(2024, 12, 31), date(2025, 1, 1), date(2025, 6, 30), date(2025, 7, 1), None, date(2025, 3, 3)]
    write_ledger(spark, f"{out_dir}/a", entries=[entry(i, "1.00", "income", day) for i, day in enumerate(days)])
    compact(spark, f"{out_dir}/b", f"{out_dir}/a", by_month=True)
    assert rows(read_ledger(spark, f"{out_dir}/b").transactions) == rows(read_ledger(spark, f"{out_dir}/a").transactions)
    for job in (reports.period_totals, register.filter_date_range):
        found = job(spark, f"{out_dir}/b", date(2025, 1, 1), date(2025, 6, 30))
        assert "PartitionFilters: [isnotnull(month" in plan_of(found)
        assert rows(found) == rows(job(spark, f"{out_dir}/a", date(2025, 1, 1), date(2025, 6, 30)))
    flow = reports.monthly_cashflow(spark, f"{out_dir}/b", 2025, 6, 6)
    assert "PartitionFilters: [isnotnull(month" in plan_of(flow)
    assert rows(flow) == rows(reports.monthly_cashflow(spark, f"{out_dir}/a", 2025, 6, 6))


def test_compaction_keeps_rows_and_the_old_ledger(spark, out_dir):
    ledger = write_ledger(spark, f"{out_dir}/0")
    for k in range(3):
        more = spark.createDataFrame([entry(100 + k, "1.00", "income")], read_table(spark, ledger, "transactions").schema)
        write_next(spark, f"{out_dir}/{k + 1}", f"{out_dir}/{k}", added={"transactions": more})
    before = read_ledger(spark, f"{out_dir}/3").transactions
    for k in (4, 5):
        upkeep.compact_ledger(spark, f"{out_dir}/{k - 1}", out_dir=f"{out_dir}/{k}")
        after = read_ledger(spark, f"{out_dir}/{k}")
        assert rows(after.transactions) == rows(before)
        assert len(after.transactions.inputFiles()) == 1 < len(before.inputFiles())
    assert rows(after.accounts) == ACCOUNT_ROWS


def test_repaired_ids_stay_as_they_are(spark, out_dir):
    same = entry(5, "1.00", "income")
    write_ledger(spark, f"{out_dir}/a", entries=[same] * 50 + [entry(5, "2.00", "income"), entry(5, None, "income"), entry(None, "3.00", "income"),
                                                               entry(None, "3.00", "income"), entry(9, "4.00", "income")])
    once = upkeep.repair_entry_ids(spark, f"{out_dir}/a", f"{out_dir}/b")
    assert rows(once.select("id", "amount")) == [(10, D("2.00")), (11, D("3.00")), (12, D("3.00")), (13, None), (5, D("1.00")), (9, D("4.00"))]
    assert rows(upkeep.repair_entry_ids(spark, f"{out_dir}/b", f"{out_dir}/c")) == rows(once)


def test_merged_categories_keep_totals(spark, out_dir):
    names = [*CATEGORY_ROWS, (9, " RENT ", "income", 1, T0), (10, None, "expense", 0, T0), (11, " ", "expense", 0, T0)]
    write_ledger(spark, f"{out_dir}/a", categories=names, entries=[*ENTRY_ROWS, entry(8, "4.00", "expense", category=9)])
    merged = upkeep.merge_categories(spark, f"{out_dir}/a", f"{out_dir}/b")
    assert rows(merged) == [(9, " RENT ", 3, 1, 0)]
    after = read_ledger(spark, f"{out_dir}/b")
    assert rows(after.transactions.where("id = 8").select("category_id")) == [(3,)]
    assert after.categories.count() == len(names) - 1
    assert rows(reports.all_time_kpis(spark, f"{out_dir}/a")) == rows(reports.all_time_kpis(spark, f"{out_dir}/b"))
    assert upkeep.merge_categories(spark, f"{out_dir}/b", f"{out_dir}/c").count() == 0


def test_archiving_keeps_balances(spark, out_dir):
    old = [entry(1, "5.00", "income", date(2024, 1, 1)), entry(2, "2.00", "expense", date(2024, 12, 31)), entry(3, "9.00", "savings", date(2024, 5, 5)),
           entry(4, "7.00", "income", date(2025, 1, 1)), entry(5, "1.00", "income", None), entry(6, "1.00", "income", date(2024, 1, 1), account=77)]
    write_ledger(spark, f"{out_dir}/a", entries=old)
    assert rows(upkeep.archive_old_entries(spark, f"{out_dir}/a", out_dir=f"{out_dir}/b")) == [(1, 3, D("51.00"))]
    archived = stored(spark, f"{out_dir}/b/archive.parquet")
    assert rows(archived.unionByName(read_ledger(spark, f"{out_dir}/b/ledger").transactions)) == sorted(old, key=repr)
    balance = F.col("current_balance")
    assert rows(reports.account_balances(spark, f"{out_dir}/b/ledger").select(balance)) == rows(
        reports.account_balances(spark, f"{out_dir}/a").select(balance))
    assert rows(upkeep.archive_old_entries(spark, f"{out_dir}/b/ledger", out_dir=f"{out_dir}/c")) == [(1, 0, D("51.00"))]


LINES = "file string, line long, date string, account string, category string, type string, amount string, note string"


def test_overdrafts_by_hand(spark):
    from tallyspark.operators.aggregates import overdrafts
    from tallyspark.schema import ACCOUNTS, TRANSACTIONS
    moves = [entry(1, "50.00", "expense", date(2025, 1, 5)), entry(2, "10.00", "expense", date(2025, 1, 7)), entry(3, "12.00", "income", date(2025, 1, 9)),
             entry(4, "99.00", "expense", date(2025, 2, 1)), entry(5, "99.00", "income", date(2025, 2, 1)), entry(6, "1.00", "expense", date(2025, 3, 1)),
             entry(7, "5.00", "expense", None), entry(8, None, "income", date(2025, 4, 1))]
    found = overdrafts(spark.createDataFrame(ACCOUNT_ROWS, ACCOUNTS), spark.createDataFrame(moves, TRANSACTIONS))
    assert rows(found) == [(1, "Checking", date(2025, 1, 5), date(2025, 1, 8), D("-12.00")), (1, "Checking", date(2025, 3, 1), None, D("-1.00"))]
