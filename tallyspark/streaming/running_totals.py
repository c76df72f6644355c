"""Running account balances and monthly cash flow over a stream of entries."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyspark.functions.money import EXPENSE, INCOME, as_money, flow
from tallyspark.functions.periods import period_of
from tallyspark.schema import MONEY, TRANSACTIONS


def entry_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None, pattern: str = "*") -> DataFrame:
    """Entries arriving as Parquet files in a folder, oldest file first; ``pattern`` picks files by name."""
    reader = spark.readStream.schema(TRANSACTIONS).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _write_batch(out: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    return write


def _run(agg: DataFrame, out: str, checkpoint: str, once: bool, mode: str = "update") -> StreamingQuery:
    writer = (agg.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(_write_batch(out)))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def account_flow_updates(entries: DataFrame) -> DataFrame:
    """Running income and expense per account id (state: one row per account)."""
    return (entries.where(F.col("type").isin(INCOME, EXPENSE) & F.col("account_id").isNotNull())
            .groupBy("account_id")
            .agg(flow(INCOME).alias("income_in"), flow(EXPENSE).alias("expense_out")))


def month_flow_updates(entries: DataFrame) -> DataFrame:
    """Running income and expenses per calendar month of the entry date.

    No watermark: a row dated months back still updates its month, and the
    state is one row per calendar month, so keeping it all costs little.
    """
    return (entries.where(F.col("date").isNotNull())
            .groupBy(period_of(F.col("date")).alias("period"))
            .agg(flow(INCOME).alias("income"), flow(EXPENSE).alias("expenses")))


def start_balances(spark: SparkSession, incoming: str, out: str, checkpoint: str, once: bool = True,
                   files_per_batch: int | None = None, pattern: str = "*") -> StreamingQuery:
    """Keep per-account flows current.  The state grows with the accounts, so
    each micro-batch writes only the accounts it changed (update mode)."""
    return _run(account_flow_updates(entry_stream(spark, incoming, files_per_batch, pattern)), out, checkpoint, once)


def start_cashflow(spark: SparkSession, incoming: str, out: str, checkpoint: str, once: bool = True,
                   files_per_batch: int | None = None, pattern: str = "*") -> StreamingQuery:
    """Keep monthly flows current.  The state is one row per calendar month, so
    each micro-batch writes the whole result (complete mode) and readers need
    only the latest batch."""
    return _run(month_flow_updates(entry_stream(spark, incoming, files_per_batch, pattern)), out, checkpoint, once,
                mode="complete")


def _latest(updates: DataFrame, key: str, values: list[str]) -> DataFrame:
    latest = updates.groupBy(key).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(key, *[F.col(f"_v.{v}").alias(v) for v in values])


FLOW_COLUMNS = ["income_in", "expense_out"]


def _balance_updates(spark: SparkSession, out: str, snapshot: str | None) -> DataFrame:
    updates = spark.read.parquet(out)
    if snapshot is None:
        return updates
    base = spark.read.parquet(snapshot)
    through = base.agg(F.max("batch_id")).first()[0]
    later = updates.where(F.col("batch_id") > F.lit(through)) if through is not None else updates
    return base.unionByName(later.select(*base.columns))


def compact_balances(spark: SparkSession, out: str, snapshot: str, previous: str | None = None) -> str:
    """Write each account's latest flows so far to a new ``snapshot`` folder.

    Update batches accumulate one folder per micro-batch; a snapshot holds
    one row per account (with the batch it is current through), so readers
    need the snapshot plus only the batches written after it.  ``previous``
    is the snapshot to build on, if any.
    """
    latest = _latest(_balance_updates(spark, out, previous), "account_id", FLOW_COLUMNS + ["batch_id"])
    latest.write.mode("errorifexists").parquet(snapshot)
    return snapshot


def current_balances(spark: SparkSession, out: str, accounts: DataFrame, snapshot: str | None = None) -> DataFrame:
    """Every account's balance from the latest update of its running flows; idle accounts kept.

    With ``snapshot`` (from ``compact_balances``), only batches after it are read.
    """
    flows = _latest(_balance_updates(spark, out, snapshot), "account_id", FLOW_COLUMNS)
    zero = F.lit(0).cast(MONEY)
    return (accounts.join(flows, accounts["id"] == flows["account_id"], "left")
            .select("id", F.coalesce("starting_balance", zero).alias("starting_balance"),
                    F.coalesce("income_in", zero).alias("income_in"),
                    F.coalesce("expense_out", zero).alias("expense_out"))
            .withColumn("current_balance",
                        as_money(F.col("starting_balance") + F.col("income_in") - F.col("expense_out"))))


def current_cashflow(spark: SparkSession, out: str) -> DataFrame:
    """Per month with dated entries: income, expenses and net, from the latest complete batch."""
    last = spark.read.parquet(out).agg(F.max("batch_id")).first()[0]
    return _with_net(spark.read.parquet(f"{out}/batch_id={last}"))


def cashflow_of(entries: DataFrame) -> DataFrame:
    """The same for stored entries, in one pass."""
    return _with_net(month_flow_updates(entries))


def _with_net(months: DataFrame) -> DataFrame:
    return months.select("period", "income", "expenses",
                         as_money(F.col("income") - F.col("expenses")).alias("net"))
