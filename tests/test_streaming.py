"""Streams over small made-up arrivals: a restart neither loses nor double counts."""

import os
from datetime import datetime
from decimal import Decimal as D

from tallyspark.schema import TRANSACTIONS
from tallyspark.streaming import folder_import, running_totals
from tests.sample_ledger import ENTRY_ROWS, entry, write_ledger


def _arrive(spark, rows, folder):
    spark.createDataFrame(rows, TRANSACTIONS).coalesce(1).write.mode("append").parquet(folder)


def test_balances_and_cashflow_survive_a_restart(spark, out_dir):
    ledger = write_ledger(spark, f"{out_dir}/ledger")
    incoming = f"{out_dir}/incoming"
    late = entry(20, "30", "expense", day=datetime(2025, 3, 2).date())
    batches = [ENTRY_ROWS[:3], ENTRY_ROWS[3:5], ENTRY_ROWS[5:] + [late, entry(21, "7", "income", account=99)]]
    for kind, start in (("bal", running_totals.start_balances), ("cf", running_totals.start_cashflow)):
        _arrive(spark, batches[0], f"{incoming}-{kind}")
        start(spark, f"{incoming}-{kind}", f"{out_dir}/{kind}", f"{out_dir}/{kind}-ckpt").awaitTermination()
        for rows in batches[1:]:
            _arrive(spark, rows, f"{incoming}-{kind}")
        start(spark, f"{incoming}-{kind}", f"{out_dir}/{kind}", f"{out_dir}/{kind}-ckpt").awaitTermination()
        # A third start finds nothing new and must not count anything twice.
        start(spark, f"{incoming}-{kind}", f"{out_dir}/{kind}", f"{out_dir}/{kind}-ckpt").awaitTermination()
    accounts = spark.read.parquet(f"{ledger}/ledger_accounts.parquet")
    bal = running_totals.current_balances(spark, f"{out_dir}/bal", accounts).collect()
    assert [(r.id, r.current_balance) for r in bal] == [(1, D("5260.73"))]
    # Compact, let one more entry arrive, and read the snapshot plus the later batch.
    snap = running_totals.compact_balances(spark, f"{out_dir}/bal", f"{out_dir}/bal-snap")
    _arrive(spark, [entry(22, "0.73", "expense")], f"{incoming}-bal")
    running_totals.start_balances(spark, f"{incoming}-bal", f"{out_dir}/bal", f"{out_dir}/bal-ckpt").awaitTermination()
    bal = running_totals.current_balances(spark, f"{out_dir}/bal", accounts, snapshot=snap).collect()
    assert [(r.id, r.current_balance) for r in bal] == [(1, D("5260.00"))]
    cf = {r.period: (r.income, r.expenses) for r in running_totals.current_cashflow(spark, f"{out_dir}/cf").collect()}
    assert cf == {"2025-08": (D("5407.00"), D("157.27")), "2025-03": (D("0.00"), D("30.00"))}


def _statement(path, name, lines):
    os.makedirs(f"{path}/file={name}", exist_ok=True)
    with open(f"{path}/file={name}/part.csv", "w") as f:
        f.write("date,account,category,type,amount,note\n")
        for line in lines:
            f.write(",".join(line) + "\n")


def test_wide_statements_keep_their_fields_in_the_ledger(spark, out_dir):
    # Made-up statement lines for the test.
    ledger = write_ledger(spark, f"{out_dir}/ledger")
    for name, extra in (("a[1].csv", 0), ("b.csv", 13)):
        os.makedirs(f"{out_dir}/in/file={name}")
        with open(f"{out_dir}/in/file={name}/part.csv", "w") as f:
            f.write("x," * extra + "date,account,category,type,amount,note\n" + "," * extra + "2025-09-01,Cash,Rent,expense,2,last\n")
    out = f"{out_dir}/out"
    folder_import.start_folder_import(spark, f"{out_dir}/in", ledger, out, f"{out_dir}/ckpt", datetime(2027, 1, 1)).awaitTermination()
    assert sorted((r.file, r.line, r.note) for r in folder_import.loaded_lines(spark, out).collect()) == [("a[1].csv", 1, "last"), ("b.csv", 1, "last")]
    after = folder_import.imported_ledger(spark, ledger, out)
    assert sorted(r.id for r in after.transactions.collect()) == list(range(1, 10))
    assert {r.name for r in after.accounts.collect()} == {"Checking", "Cash"} and after.budgets.count() == 5


def test_statement_folder_imports_each_file_once(spark, out_dir):
    # Made-up statement lines for the test.
    ledger = write_ledger(spark, f"{out_dir}/ledger")
    incoming, out, ckpt = f"{out_dir}/in", f"{out_dir}/out", f"{out_dir}/ckpt"
    a = [("2025-08-01", "Checking", "Salary", "income", "10", ""), ("2025-08-02", "Cash", "Bonus", "income", "x", "")]
    b = [("8/3/2025", " Cash ", "Rent", "expense", "5", "rent")]
    now = datetime(2027, 1, 1)
    _statement(incoming, "a.csv", a)
    folder_import.start_folder_import(spark, incoming, ledger, out, ckpt, now).awaitTermination()
    _statement(incoming, "b.csv", b)
    _statement(incoming, "b_copy.csv", b)
    os.makedirs(f"{incoming}/file=bad.csv")
    with open(f"{incoming}/file=bad.csv/part.csv", "w") as f:
        f.write("date,account,category,type\n2025-08-01,Main,Food,expense\n")
    folder_import.start_folder_import(spark, incoming, ledger, out, ckpt, now).awaitTermination()
    folder_import.start_folder_import(spark, incoming, ledger, out, ckpt, now).awaitTermination()
    loaded = folder_import.loaded_lines(spark, out).orderBy("file", "line").collect()
    assert [(r.file, r.line, r.account, r.amount) for r in loaded] == [
        ("a.csv", 1, "Checking", D("10.00")), ("b.csv", 1, "Cash", D("5.00")), ("b_copy.csv", 1, "Cash", D("5.00"))]
    refused = [r.file for r in spark.read.parquet(f"{out}/refused").collect()]
    assert refused == ["bad.csv"]
    rejects = spark.read.parquet(f"{out}/rejects").select("file", "line").collect()
    assert [(r.file, r.line) for r in rejects] == [("a.csv", 2)]
    new_accounts = spark.read.parquet(f"{out}/accounts").collect()
    assert [(r.id, r.name) for r in new_accounts] == [(2, "Cash")]
    ids = sorted(r.id for r in spark.read.parquet(f"{out}/entries").collect())
    assert ids == [8, 9, 10]


def _contents(spark, ledger, out):
    """All that an import left, as rows in a fixed order."""
    whole = folder_import.imported_ledger(spark, ledger, out)
    frames = [whole.accounts, whole.categories, whole.transactions, folder_import.loaded_lines(spark, out),
              *(spark.read.parquet(f"{out}/{part}").drop("batch") for part in ("rejects", "refused"))]
    return [sorted(map(tuple, frame.collect()), key=repr) for frame in frames]


def test_merged_batches_read_the_same_and_the_import_goes_on(spark, out_dir):
    # Made-up statement lines for the test.
    ledger, now = write_ledger(spark, f"{out_dir}/ledger"), datetime(2027, 1, 1)
    incoming, ckpt = f"{out_dir}/in", f"{out_dir}/ckpt"

    def run(out):
        folder_import.start_folder_import(spark, incoming, ledger, out, ckpt, now, files_per_batch=1).awaitTermination()

    folder_import.merge_batches(spark, f"{out_dir}/none", f"{out_dir}/nothing")
    assert not os.path.exists(f"{out_dir}/nothing")
    for k in range(3):
        _statement(incoming, f"{k}.csv", [(f"2025-08-0{k + 1}", f"Account {k}", "Rent", "expense", str(k + 1), ""), ("?", "Cash", "Rent", "expense", "1", "")])
    run(f"{out_dir}/a")
    # A fourth batch that broke off before its end does not count.
    spark.read.parquet(f"{out_dir}/a/entries/batch=2").write.parquet(f"{out_dir}/a/entries/batch=3")
    folder_import.merge_batches(spark, f"{out_dir}/a", f"{out_dir}/b")
    assert _contents(spark, ledger, f"{out_dir}/b") == _contents(spark, ledger, f"{out_dir}/a")
    assert sorted(os.listdir(f"{out_dir}/b/entries")) == ["batch=1", "batch=2"]
    # The newest batch may run again after a restart: it must replace its own rows only.
    os.remove(f"{ckpt}/commits/2")
    os.remove(f"{ckpt}/commits/.2.crc")
    before = _contents(spark, ledger, f"{out_dir}/b")
    run(f"{out_dir}/b")
    assert _contents(spark, ledger, f"{out_dir}/b") == before
    _statement(incoming, "late.csv", [("2025-08-09", "Account 0", "Tea", "expense", "9", "")])
    run(f"{out_dir}/b")
    folder_import.merge_batches(spark, f"{out_dir}/b", f"{out_dir}/c")
    after = folder_import.imported_ledger(spark, ledger, f"{out_dir}/c")
    assert sorted(r.id for r in after.transactions.collect()) == list(range(1, 12))
    assert {r.id for r in after.accounts.collect()} == {1, 2, 3, 4}


def test_many_statement_folders_are_listed_in_few_tasks(spark, out_dir):
    # Made-up statement lines for the test.
    ledger, name = write_ledger(spark, f"{out_dir}/ledger"), "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    _statement(f"{out_dir}/in", "a.csv", [("2025-08-01", "Checking", "Tea", "expense", "1", "")])
    before = spark.conf.get(name)
    try:
        for asked, kept in (("10000", max(64, 4 * spark.sparkContext.defaultParallelism)), ("7", 7)):
            spark.conf.set(name, asked)
            folder_import.start_folder_import(spark, f"{out_dir}/in", ledger, f"{out_dir}/out", f"{out_dir}/ckpt", datetime(2027, 1, 1)).awaitTermination()
            assert int(spark.conf.get(name)) == kept
        assert folder_import.loaded_lines(spark, f"{out_dir}/out").count() == 1
    finally:
        spark.conf.set(name, before)
