"""What a job writes is a whole ledger that the next job reads.  All statements and requests are made up for the tests."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from tallyspark.operators.maintenance import category_request_outcomes
from tallyspark.plans import budgets
from tallyspark.schema import CATEGORIES, TRANSACTIONS
from tallyspark.sources.ledger import TABLE_LIST, read_ledger
from tests.sample_ledger import CATEGORY_ROWS, T0, write_ledger


def test_a_listed_table_that_is_gone_raises(spark, out_dir):
    spark.createDataFrame([("budgets", f"{out_dir}/gone.parquet")], "name string, path string").write.parquet(f"{out_dir}/{TABLE_LIST}")
    with pytest.raises(FileNotFoundError):
        read_ledger(spark, out_dir)


def test_refused_category_requests_take_nothing_from_later_ones(spark):
    categories = spark.createDataFrame([*CATEGORY_ROWS, (9, "Gym", "expense", 0, T0)], CATEGORIES)
    requests = spark.createDataFrame([
        (1, "add", "Tea", None, "drink", 0), (2, "add", "Tea", None, "expense", 0), (3, "rename", "Gym", "Tea", None, None),
        (4, "delete", "Gym", None, None, None), (5, "add", "Tea", None, "expense", 0), (6, "rename", "Gym", "Sport", None, None)],
        "seq long, action string, name string, new_name string, kind string, is_default int")
    outcomes, after = category_request_outcomes(categories, spark.createDataFrame([], TRANSACTIONS), requests, datetime(2027, 1, 1))
    assert sorted((r.seq, r.status, r.id) for r in outcomes.collect()) == [
        (1, "bad-kind", None), (2, "added", 10), (3, "conflict", None), (4, "deleted", None), (5, "exists", None), (6, "conflict", None)]
    assert {(r.id, r.name) for r in after.collect()} == {(r[0], r[1]) for r in CATEGORY_ROWS} | {(10, "Tea")}


def test_account_statements_carry_the_balance_on(spark, out_dir):
    from tallyspark.plans.checks import account_statements
    ledger = write_ledger(spark, f"{out_dir}/ledger", entries=[
        (1, 1, 7, D("10.00"), "income", date(2025, 1, 5), None, T0), (2, 1, 1, D("3.00"), "expense", date(2025, 3, 5), None, T0),
        (3, 1, 1, D("9.00"), "savings", date(2025, 2, 5), None, T0), (4, 1, 1, None, "expense", date(2025, 4, 5), None, T0)])
    found = [tuple(r)[2:] for r in account_statements(spark, ledger).orderBy("period").collect()]
    assert found == [("2025-01", D("48.00"), D("10.00"), D("0.00"), D("58.00")), ("2025-03", D("58.00"), D("0.00"), D("3.00"), D("55.00")),
                     ("2025-04", D("55.00"), D("0.00"), D("0.00"), D("55.00"))]
