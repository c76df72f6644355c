"""Import statement files as they land in a folder, each file exactly once.

Files arrive Hive style, ``<incoming>/file=<name>/*.csv``.  The stream carries
their paths only; each micro-batch reads its files with the batch reader, so
files of any width keep all fields.  The file source
records which files it has taken in its checkpoint, so a restart resumes
without loading a file twice; a file sent again under a second name is a new
file and loads again.  Each micro-batch runs the batch import (normalize,
reject, create unknown accounts and categories, number entries) against the
ledger as it stood before that batch: the base ledger plus the rows earlier
batches appended.  Its outputs go to ``<out>/<part>/batch=<id>`` with
overwrite, and earlier state is read with ``batch < id``, so a rerun batch
recomputes and replaces exactly its own rows.  A file lacking a required
column is listed under ``refused`` and its lines are skipped.  The largest ids each batch
leaves are kept in a one-row table per batch, so numbering never rescans
the entries.

Every micro-batch adds folders.  ``merge_batches`` folds those of the finished
ones into a new output folder, where the stream goes on with the same
checkpoint.
"""

from __future__ import annotations

from datetime import datetime
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallyspark.functions.periods import naive_timestamp
from tallyspark.operators.ingest import import_lines, normalize_lines
from tallyspark.schema import ACCOUNTS, CATEGORIES, TRANSACTIONS, Ledger
from tallyspark.sources.ledger import read_if_present, read_ledger, write_entries, write_parquet
from tallyspark.sources.statements import scan_statement_files

PARTS = {"accounts": ACCOUNTS, "categories": CATEGORIES, "entries": TRANSACTIONS}
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _list_folders_together(spark: SparkSession) -> None:
    """Have this session list many folders in one task.

    Each statement has a folder of its own.  By default Spark lists each in its
    own task, whose result, mostly task metrics, goes to the driver.  A stream
    lists its source by the session's settings as long as it runs, so the
    setting stays.  A lower one is kept.
    """
    tasks = max(64, 4 * spark.sparkContext.defaultParallelism)
    spark.conf.set(_LISTING_TASKS, str(min(int(spark.conf.get(_LISTING_TASKS)), tasks)))


def statement_stream(spark: SparkSession, incoming: str, files_per_batch: int | None = None) -> DataFrame:
    """Paths of the files that land in ``incoming``; their contents are not read here."""
    reader = spark.readStream.format("binaryFile").schema(
        "path string, modificationTime timestamp, length long, content binary, file string")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(incoming).select("path")


def _appended(spark: SparkSession, out: str, part: str, before: int) -> DataFrame:
    """Rows that batches before ``before`` appended to one ledger table."""
    schema = T.StructType(PARTS[part].fields + [T.StructField("batch", T.LongType())])
    rows = read_if_present(spark, f"{out}/{part}", schema)
    return spark.createDataFrame([], PARTS[part]) if rows is None else rows.where(F.col("batch") < before).drop("batch")


def _largest_ids(spark: SparkSession, base_folder: str, out: str, before: int) -> DataFrame:
    """One row: the largest account, category and entry ids before batch ``before``.

    The base ledger is scanned for them once, by the first batch, and stored
    as ``ids/batch=-1``; every batch then stores the largest ids it leaves.
    Later batches read these few rows instead of scanning the entries.
    """
    path = f"{out}/ids"
    known = read_if_present(spark, path, "accounts long, categories long, entries long, batch long")
    if known is not None and not known.where(F.col("batch") < before).isEmpty():
        return known.where(F.col("batch") < before).agg(*[F.max(c).alias(c) for c in ("accounts", "categories", "entries")])
    base = read_ledger(spark, base_folder)
    largest = (base.accounts.select(F.col("id").alias("accounts"), F.lit(None).cast("bigint").alias("categories"),
                                    F.lit(None).cast("bigint").alias("entries"))
               .unionByName(base.categories.select(F.lit(None).cast("bigint").alias("accounts"),
                                                   F.col("id").alias("categories"),
                                                   F.lit(None).cast("bigint").alias("entries")))
               .unionByName(base.transactions.select(F.lit(None).cast("bigint").alias("accounts"),
                                                     F.lit(None).cast("bigint").alias("categories"),
                                                     F.col("id").alias("entries")))
               .agg(*[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("accounts", "categories", "entries")]))
    largest.write.mode("overwrite").parquet(f"{path}/batch=-1")
    return spark.read.parquet(f"{path}/batch=-1")


def _import_batch(incoming: str, base_folder: str, out: str, now: datetime) -> Callable[[DataFrame, int], None]:
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        paths = [row["path"] for row in batch.collect()]  # the file source holds the same list on the driver
        if not paths:
            return
        base = read_ledger(spark, base_folder)
        accounts = base.accounts.unionByName(_appended(spark, out, "accounts", batch_id))
        categories = base.categories.unionByName(_appended(spark, out, "categories", batch_id))
        largest = _largest_ids(spark, base_folder, out, batch_id).cache()
        # Name lookups need the dimension rows; the numbering needs only the largest ids.
        accounts_ids = largest.select(F.col("accounts").alias("id"))
        categories_ids = largest.select(F.col("categories").alias("id"))
        entries = largest.select(F.col("entries").alias("id"))
        staged_path = f"{out}/staged/batch={batch_id}"
        refused: list = []
        rows = scan_statement_files(spark, incoming, paths, refused)
        # Files lacking a required column are set aside, not allowed to stop the stream.
        refused[0].write.mode("overwrite").parquet(f"{out}/refused/batch={batch_id}")
        normalize_lines(rows).write.mode("overwrite").parquet(staged_path)
        staged = spark.read.parquet(staged_path)
        staged.where(F.col("rejected")).select("file", "line").write.mode("overwrite").parquet(
            f"{out}/rejects/batch={batch_id}")
        result = import_lines(staged, accounts, categories, entries, now,
                              largest_account_id=accounts_ids, largest_category_id=categories_ids)
        loaded = result["loaded"]
        result["new_accounts"].write.mode("overwrite").parquet(f"{out}/accounts/batch={batch_id}")
        result["new_categories"].write.mode("overwrite").parquet(f"{out}/categories/batch={batch_id}")
        loaded.select("id", "account_id", "category_id", "amount", "type", "date", "note",
                      naive_timestamp(now).alias("created_at")).write.mode("overwrite").parquet(
            f"{out}/entries/batch={batch_id}")
        result["named"].write.mode("overwrite").parquet(f"{out}/loaded/batch={batch_id}")
        after = (largest.unionByName(spark.read.parquet(f"{out}/accounts/batch={batch_id}").select(
                     F.col("id").alias("accounts"), F.lit(None).cast("bigint").alias("categories"),
                     F.lit(None).cast("bigint").alias("entries")))
                 .unionByName(spark.read.parquet(f"{out}/categories/batch={batch_id}").select(
                     F.lit(None).cast("bigint").alias("accounts"), F.col("id").alias("categories"),
                     F.lit(None).cast("bigint").alias("entries")))
                 .unionByName(spark.read.parquet(f"{out}/entries/batch={batch_id}").select(
                     F.lit(None).cast("bigint").alias("accounts"), F.lit(None).cast("bigint").alias("categories"),
                     F.col("id").alias("entries")))
                 .agg(*[F.max(c).alias(c) for c in ("accounts", "categories", "entries")]))
        after.write.mode("overwrite").parquet(f"{out}/ids/batch={batch_id}")
        largest.unpersist()
    return run


def start_folder_import(spark: SparkSession, incoming: str, base_folder: str, out: str, checkpoint: str,
                        now: datetime, once: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Start importing statement files from ``incoming`` into the ledger of ``base_folder``.

    The session then lists folders in few tasks, here and elsewhere.
    """
    _list_folders_together(spark)
    writer = (statement_stream(spark, incoming, files_per_batch).writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_import_batch(incoming, base_folder, out, now)))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def imported_ledger(spark: SparkSession, base_folder: str, out: str) -> Ledger:
    """The whole ledger after the stream's finished batches: the base tables and all that was imported.

    A batch stores its largest ids last, so one that is still running counts nowhere.
    """
    base = read_ledger(spark, base_folder)
    ids = read_if_present(spark, f"{out}/ids", "batch long")
    before = 0 if ids is None else ids.agg(F.max("batch")).first()[0] + 1
    return Ledger(accounts=base.accounts.unionByName(_appended(spark, out, "accounts", before)),
                  categories=base.categories.unionByName(_appended(spark, out, "categories", before)),
                  transactions=base.transactions.unionByName(_appended(spark, out, "entries", before)),
                  budgets=base.budgets)


def merge_batches(spark: SparkSession, out: str, merged: str) -> None:
    """Write the output of a stopped import to the new folder ``merged``, in few files however many batches it took.

    Start the import again with ``merged`` as its output and the checkpoint it
    had: it reads and lists nothing of ``out``, which can then be deleted.  The
    newest finished batch stays apart, as a restart may run that one again and
    replace it.  What a batch left unfinished is not taken over.  An import
    without a finished batch leaves ``merged`` empty.  If this call fails, go on
    with ``out`` and merge into another folder.
    """
    ids = read_if_present(spark, f"{out}/ids", "accounts long, categories long, entries long, batch long")
    newest = None if ids is None else ids.agg(F.max("batch")).first()[0]
    if newest is None or newest < 0:
        return
    # The largest ids come last, as in a batch: without them the folder counts as empty.
    for part in (*PARTS, "loaded", "rejects", "refused", "ids"):
        rows = ids if part == "ids" else spark.read.parquet(f"{out}/{part}")
        earlier, last = rows.where(F.col("batch") < newest).drop("batch"), rows.where(F.col("batch") == newest).drop("batch")
        if part == "ids":
            earlier = earlier.agg(*[F.max(c).alias(c) for c in earlier.columns])
        write = write_entries if part == "entries" else write_parquet
        write(earlier.hint("rebalance"), f"{merged}/{part}/batch={newest - 1}")
        write(last, f"{merged}/{part}/batch={newest}")


def loaded_lines(spark: SparkSession, out: str) -> DataFrame:
    """Every line the stream has loaded so far, with its stripped names and typed fields."""
    return (spark.read.parquet(f"{out}/loaded")
            .select("file", "line", "account", "category", "type", "amount", "date", "note"))
