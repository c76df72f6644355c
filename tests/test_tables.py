"""Table-changing jobs, id numbering, parsing and CSV exchange on small built inputs."""

import os
from datetime import date, datetime
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.parse import parse_money, parse_statement_date, parse_whole
from tallyspark.operators.ids import consecutive_ids
from tallyspark.plans import budgets, entries, register, setup
from tallyspark.sources.ledger import read_table
from tests.sample_ledger import CATEGORY_ROWS, ENTRY_ROWS, T0, entry, write_ledger

NOW = datetime(2027, 1, 1)

IMPORT_LINES = T.StructType([T.StructField(n, T.LongType() if n == "line" else T.StringType())
                             for n in ("file", "line", "date", "account", "category", "type", "amount", "note")])
CATEGORY_REQUESTS = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("action", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("new_name", T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("is_default", T.IntegerType())])
BUDGET_REQUESTS = T.StructType([T.StructField("seq", T.LongType()), T.StructField("category_id", T.LongType()),
                                T.StructField("period", T.StringType()), T.StructField("amount", T.DecimalType(18, 2))])


def test_text_parsers(spark):
    df = spark.createDataFrame([("0.125",), ("inf",), ("abc",), (" 12.5 ",), ("1e3",), ("-0.0",), ("1,234.50",),
                                ("",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_money(F.col("s"))).collect()]
    assert got == [D("0.13"), None, None, D("12.50"), D("1000.00"), D("0.00"), None, None, None]
    ids = [r[0] for r in spark.createDataFrame([("1.0",), ("12.5",), ("#REF!",)], "s string")
           .select(parse_whole(F.col("s"))).collect()]
    assert ids == [1, None, None]
    dates = [r[0] for r in spark.createDataFrame([("8/1/2025",), ("2025-02-30",), ("2024-03-05 14:22:00",), ("junk",)],
                                                 "s string").select(parse_statement_date(F.col("s"))).collect()]
    assert dates == [date(2025, 8, 1), None, date(2024, 3, 5), None]


@pytest.mark.parametrize("buckets", [1, 3, 8])
def test_consecutive_ids_do_not_depend_on_partitioning(spark, buckets):
    rows = spark.createDataFrame([(s,) for s in (9, 3, 7, 1, 5, 11, 2)], "seq long").repartition(4)
    existing = spark.createDataFrame([(10,), (None,), (40,)], "id long")
    got = consecutive_ids(rows, ["seq"], existing, "id", buckets=buckets).orderBy("seq").collect()
    assert [(r.seq, r.id) for r in got] == [(1, 41), (2, 42), (3, 43), (5, 44), (7, 45), (9, 46), (11, 47)]


def test_upsert_updates_every_matching_row_and_inserts_once(spark, out_dir):
    from tests.sample_ledger import BUDGET_ROWS
    reqs = [(1, 3, "2025-09", D("500")), (2, 3, "2025-09", D("600")), (3, 1, "2025-08", D("10")),
            (4, None, "2025-08", D("1")), (5, 2, "2025-08", None)]
    folder = write_ledger(spark, f"{out_dir}/in", budgets=BUDGET_ROWS + [(6, 1, "2025-08", D("75"))],
                          extra={"budget_requests": (reqs, BUDGET_REQUESTS)})
    rows = {r.id: r for r in budgets.upsert_budgets(spark, folder, out_dir=f"{out_dir}/out").collect()}
    assert rows[7].category_id == 3 and rows[7].amount == D("600.00") and len(rows) == 7
    assert rows[1].amount == D("10.00") and rows[6].amount == D("10.00")


def test_delete_and_rename_statuses(spark, out_dir):
    cats = CATEGORY_ROWS + [(9, "Custom", "expense", 0, T0), (10, "Spare", "expense", 0, T0)]
    reqs = [(1, "delete", "Nowhere", None, None, None), (2, "delete", "Rent", None, None, None),
            (3, "delete", "Custom", None, None, None), (4, "delete", "Spare", None, None, None),
            (5, "rename", "Rent", "Home", None, None), (6, "rename", "Shopping", "Home", None, None),
            (7, "rename", "Salary", " Salary ", None, None), (8, "rename", "Groceries", "  ", None, None)]
    folder = write_ledger(spark, f"{out_dir}/in", categories=cats,
                          entries=ENTRY_ROWS + [entry(8, "1", "expense", category=9)],
                          extra={"category_requests": (reqs, CATEGORY_REQUESTS)})
    dels = {r.seq: r.status for r in setup.delete_categories(spark, folder, out_dir=f"{out_dir}/d").collect()}
    assert dels == {1: "not-found", 2: "default", 3: "in-use", 4: "deleted"}
    ren = {r.seq: (r.status, r.id) for r in setup.rename_categories(spark, folder, out_dir=f"{out_dir}/r").collect()}
    assert ren == {5: ("renamed", 3), 6: ("conflict", None), 7: ("taken", None), 8: ("blank", None)}
    after = read_table(spark, f"{out_dir}/r", "categories")
    assert after.where("id = 3").first().name == "Home"


def test_register_edits(spark, out_dir):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("date", T.DateType()),
                           T.StructField("account", T.StringType()), T.StructField("category", T.StringType()),
                           T.StructField("type", T.StringType()), T.StructField("amount", T.DecimalType(18, 2)),
                           T.StructField("note", T.StringType())])
    edits = [(4, date(2025, 8, 6), "Checking", "Rent", "expense", D("20.00"), None),
             (None, date(2025, 8, 9), "Checking", "Rent", "expense", D("1.00"), "new")]
    folder = write_ledger(spark, f"{out_dir}/in", entries=[r for r in ENTRY_ROWS if r[0] in (3, 4)],
                          extra={"register_edits": (edits, schema)})
    nxt = register.apply_register_edits(spark, folder, date(2025, 8, 1), date(2025, 8, 31),
                                        out_dir=f"{out_dir}/o").collect()
    assert len(nxt) == 1
    assert (nxt[0].id, nxt[0].amount, nxt[0].category_id, nxt[0].note) == (4, D("20.00"), 2, "")


def test_quick_add_checks_in_order(spark, out_dir):
    schema = ("seq long, account string, category string, amount decimal(18,2), type string, date date, "
              "note string")
    reqs = spark.createDataFrame([(1, "Checking", "Rent", D("0"), "expense", date(2025, 8, 1), ""),
                                  (2, "Nope", "Rent", D("5"), "expense", date(2025, 8, 1), ""),
                                  (3, "Checking", "Rent", D("5"), "income", date(2025, 8, 1), ""),
                                  (4, "Checking", "Rent", D("5"), "expense", date(2025, 8, 1), "")], schema)
    folder = write_ledger(spark, f"{out_dir}/in")
    reqs.write.parquet(f"{folder}/entry_requests.parquet")
    got = {r.seq: (r.status, r.id) for r in entries.quick_add_entries(spark, folder, out_dir=f"{out_dir}/o").collect()}
    assert got == {1: ("bad-amount", None), 2: ("unknown-account", None), 3: ("unknown-category", None),
                   4: ("ok", 8)}


def test_mixed_category_batch(spark, out_dir):
    cats = CATEGORY_ROWS + [(9, "Spare", "expense", 0, T0)]
    reqs = [(1, "add", " Coffee ", None, "expense", 0), (2, "rename", "Rent", "Coffee", None, None),
            (3, "add", "Garden", None, "hobby", 0), (4, "delete", "Spare", None, None, None),
            (5, "rename", "Spare", "Extra", None, None), (6, "add", "Rent", None, "expense", 0),
            (7, "add", "", None, "expense", 0), (8, "add", "Tea", None, "income", None)]
    folder = write_ledger(spark, f"{out_dir}/in", categories=cats,
                          extra={"category_requests": (reqs, CATEGORY_REQUESTS)})
    got = {r.seq: (r.action, r.status, r.id)
           for r in setup.apply_category_requests(spark, folder, out_dir=f"{out_dir}/o").collect()}
    assert got == {1: ("add", "added", 10), 2: ("rename", "conflict", None), 3: ("add", "bad-kind", None),
                   4: ("delete", "deleted", None), 5: ("rename", "conflict", None), 6: ("add", "exists", None),
                   7: ("add", "blank", None), 8: ("add", "added", 11)}
    after = {r.id: (r.name, r.kind, r.is_default) for r in read_table(spark, f"{out_dir}/o", "categories").collect()}
    assert 9 not in after and after[10] == ("Coffee", "expense", 0) and after[11] == ("Tea", "income", 0)
    assert after[3][0] == "Rent"


def test_missing_table_reads_empty_with_columns(spark, out_dir):
    df = read_table(spark, f"{out_dir}/no-such-ledger", "budgets")
    assert df.count() == 0
    assert df.columns == ["id", "category_id", "period", "amount"]


def test_adds_are_idempotent(spark):
    from tallyspark.operators import maintenance as mnt
    from tests.sample_ledger import ACCOUNT_ROWS
    from tallyspark.schema import ACCOUNTS, CATEGORIES
    acc_req = spark.createDataFrame(
        [(1, "add", " Wallet ", None, "wallet", None, None), (2, "add", "Wallet", None, "bank", D("5"), None),
         (3, "add", "Checking", None, "bank", D("1"), None)],
        "seq long, action string, name string, new_name string, type string, starting_balance decimal(18,2), "
        "apply_balance boolean")
    once = mnt.add_accounts(spark.createDataFrame(ACCOUNT_ROWS, ACCOUNTS), acc_req, NOW)
    once_rows = sorted(once.collect(), key=lambda r: r.id)
    assert [(r.id, r.name, r.type, r.starting_balance) for r in once_rows] == [
        (1, "Checking", "bank", D("48.00")), (2, "Wallet", "wallet", D("0.00"))]
    twice = mnt.add_accounts(spark.createDataFrame(once_rows, ACCOUNTS), acc_req, NOW)
    assert sorted(twice.collect(), key=lambda r: r.id) == once_rows
    cat_req = spark.createDataFrame([(1, "add", "Rent", None, "income", 0), (2, "add", "Tea", None, "expense", None)],
                                    CATEGORY_REQUESTS)
    cats = mnt.add_categories(spark.createDataFrame(CATEGORY_ROWS, CATEGORIES), cat_req, NOW)
    cat_rows = sorted(cats.collect(), key=lambda r: r.id)
    assert (cat_rows[-1].id, cat_rows[-1].name, cat_rows[-1].is_default) == (9, "Tea", 0) and len(cat_rows) == 9
    again = mnt.add_categories(spark.createDataFrame(cat_rows, CATEGORIES), cat_req, NOW)
    assert sorted(again.collect(), key=lambda r: r.id) == cat_rows


def test_extra_statement_date_formats(spark):
    df = spark.createDataFrame([("05.03.2024",), ("2024-03-05",)], "s string")
    got = [r[0] for r in df.select(parse_statement_date(F.col("s"), ("dd.MM.yyyy",))).collect()]
    assert got == [date(2024, 3, 5), date(2024, 3, 5)]


def test_conform_schema_fills_drops_and_orders(spark):
    from tallyspark.schema import conform_schema
    df = spark.createDataFrame([(5, "x", None, "memo")], "amount int, type string, date date, memo string")
    out = conform_schema(df, "transactions")
    assert out.columns == ["id", "account_id", "category_id", "amount", "type", "date", "note", "created_at"]
    row = out.first()
    assert (row.id, row.account_id, row.category_id, row.amount, row.type, row.note, row.created_at) == (
        0, 0, 0, D("5.00"), "x", "", None)


def test_empty_ledger_is_seeded(spark, out_dir):
    from tallyspark.plans import reports
    schema = ("seq long, account string, category string, amount decimal(18,2), type string, date date, "
              "note string")
    folder = write_ledger(spark, f"{out_dir}/in", accounts=[], categories=[], entries=[entry(1, "10", "income")])
    spark.createDataFrame([(1, "Checking", "Salary", D("5"), "income", date(2025, 8, 1), "")], schema) \
        .write.parquet(f"{folder}/entry_requests.parquet")
    seeded = {(r.table, r.id): r for r in setup.seed_defaults(spark, folder, out_dir=f"{out_dir}/o").collect()}
    assert len(seeded) == 9
    assert (seeded[("categories", 7)].name, seeded[("categories", 7)].kind) == ("Salary", "income")
    assert (seeded[("accounts", 1)].name, seeded[("accounts", 1)].starting_balance) == ("Checking", D("2000.00"))
    assert read_table(spark, f"{out_dir}/o", "categories").count() == 8
    kpi = [r for r in reports.dashboard_month(spark, folder, 2025, 8).collect() if r.section == "kpi"][0]
    assert (kpi.income, kpi.amount) == (D("10.00"), D("2010.00"))
    assert [r.status for r in entries.validate_transactions(spark, folder).collect()] == ["no-dimensions"]


def test_percent_rounding_matches_float_formatting(spark):
    import numpy as np
    from tallyspark.functions.money import one_decimal_text, percent_text
    # Ratios chosen to land on or near halves after scaling by 100.
    ratios = [100.3045, 0.0225, 0.0275, 0.006825, 1.0045, 0.3594, -0.0365, 0.02649999, 12.3456, 0.0]
    df = spark.createDataFrame([(r,) for r in ratios], "u double")
    got = df.select("u", percent_text(F.col("u")).alias("p"), one_decimal_text(F.col("u") * 100.0).alias("l")).collect()
    for r in got:
        assert r.p == str(float(np.round(np.float64(r.u) * 100, 1))) + "%"
        assert r.l == f"{r.u * 100:.1f}"
