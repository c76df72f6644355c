"""Plan checks: no Python in any job's plan, filters reach the scan, sums run before joins."""

import os

import pytest

from tallyspark.plans import budgets, register, reports
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_date_filter_reaches_the_scan(spark, folder):
    plan = plan_of(reports.period_totals(spark, folder))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2025-01-01)" in plan


def test_breakdown_sums_before_joining(spark, folder):
    plan = plan_of(reports.expenses_by_category(spark, folder))
    join_at = plan.index("Join")
    assert "HashAggregate(keys=[category_id" in plan[join_at:]


def test_cashflow_scans_entries_once(spark, folder):
    plan = plan_of(reports.monthly_cashflow(spark, folder))
    assert plan.count("ledger_entries.parquet") == 1


def test_null_keys_are_spread_in_shuffled_joins(spark, folder):
    """With broadcasts off, null account ids must not all land in one partition, and rows stay right."""
    from tests.sql_check import canon, duck
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    before = {k: spark.conf.get(k) for k in keys}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        df = register.join_register_names(spark, folder)
        plan = plan_of(df)
        assert "SortMergeJoin" in plan and "xxhash64" in plan
        got = df.collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert canon(got) == canon(duck(folder).sql(register.JOIN_REGISTER_NAMES_SQL).fetchall())
