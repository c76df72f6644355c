"""How text filters interact: what each removes in every order of applying them.

Five filters judge each text: A too short, B too repetitive, C too many capital
letters, D symbols of markup or code, E an exact copy of a text with a smaller
id.  The files of the table stream through as available-now micro-batches.
A to D depend on a text alone; E depends on texts that may arrive later.  So
the stream keeps the smallest id of every text as keyed state.  When a smaller
one arrives, the text that was counted as the original is retracted from the
counters and counted again as a copy.

The counters hold a number of documents for each part (source), set of failed
filters and label.  They are summed at the end, and the 120 orders are read
off them, so the texts are read once.

State and counters of a micro-batch are tables of their own in the shared
checkpoint folder.  A batch reads only those of earlier batches and replaces
its own, so one that runs again after a failure counts nothing twice.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.stored import stored
from tallyspark.session import new_output_dir

FILTERS = "ABCDE"
LEAST_WORDS = 200
COPY = 1 << FILTERS.index("E")
# Each batch reads the state that earlier ones left, so their number stays the same however many files there are.
BATCHES = 6

_FACTS = ["part", "failed", "good", "toxic"]
_FIRST = "struct<doc_id: long, part: string, failed: int, good: boolean, toxic: boolean>"


def failed_filters(text: Column) -> Column:
    """Filters A to D that a text fails, as a sum of their bits (A 1, B 2, C 4, D 8)."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    n_words, n_distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    fails = (n_words < LEAST_WORDS, 100 * n_distinct < 50 * n_words, 100 * capitals > 2 * F.length(text), text.rlike("[#$%&*|]"))
    return sum((F.when(fail, 1 << k).otherwise(0) for k, fail in enumerate(fails)), F.lit(0))


def _earlier(spark: SparkSession, path: str, schema: str, before: int) -> DataFrame:
    """What batches before this one wrote under ``path``."""
    if not before:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/batch={k}" for k in range(before)])


def _count_batch(work: str, labels: DataFrame):
    """The function that takes in a micro-batch."""
    first_schema = f"text_key binary, first {_FIRST}"

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        text = F.coalesce("text", F.lit(""))
        judged = batch.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.md5(text)).alias("text_key"),
                              failed_filters(text).alias("failed"))
        labelled = judged.join(labels, "doc_id", "left").select(
            "doc_id", "text_key", "part", "failed", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")])
        # Copies are summed before the shuffle, so a text that makes up much of the table is a few rows here.
        (labelled.groupBy("text_key", *_FACTS).agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"))
         .write.mode("overwrite").parquet(f"{work}/texts/batch={batch_id}"))
        texts = spark.read.parquet(f"{work}/texts/batch={batch_id}")
        arrived = texts.select("text_key", F.struct("doc_id", *_FACTS).alias("arrived"), F.lit(None).cast(_FIRST).alias("kept"))
        kept = _earlier(spark, f"{work}/firsts", first_schema, batch_id).select(
            "text_key", F.lit(None).cast(_FIRST).alias("arrived"), F.col("first").alias("kept"))
        least = [F.min_by(c, F.when(F.col(c).isNotNull(), F.struct(F.col(f"{c}.doc_id").isNull(), c))).alias(c) for c in ("arrived", "kept")]
        seen = arrived.unionByName(kept).groupBy("text_key").agg(*least).where("arrived IS NOT NULL")
        smaller = F.col("kept").isNull() | F.coalesce(F.col("arrived.doc_id") < F.coalesce(F.col("kept.doc_id"), F.lit(2**63 - 1)), F.lit(False))
        (seen.where(smaller).select("text_key", F.col("arrived").alias("first"), F.col("kept").alias("retracted"))
         .write.mode("overwrite").parquet(f"{work}/firsts/batch={batch_id}"))
        moved = spark.read.parquet(f"{work}/firsts/batch={batch_id}")
        # Every text counts as a copy; then the new original is moved out of the copies, and the old one back.
        changes = texts.select("part", (F.col("failed") + COPY).alias("failed"), "good", "toxic", "n")
        for column, sign in (("first", 1), ("retracted", -1)):
            facts = moved.where(F.col(column).isNotNull()).select(f"{column}.*")
            changes = changes.unionByName(facts.select(*_FACTS, F.lit(sign).alias("n"))).unionByName(
                facts.select("part", (F.col("failed") + COPY).alias("failed"), "good", "toxic", F.lit(-sign).alias("n")))
        (changes.groupBy(*_FACTS).agg(F.sum("n").alias("n")).where("n <> 0")
         .write.mode("overwrite").parquet(f"{work}/counters/batch={batch_id}"))

    return run


def count_failures(spark: SparkSession, path: str, labels: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Stream the documents stored at ``path`` and count them by part, failed filters and labels.

    ``path`` is a Parquet file or a folder of them, with doc_id, text and
    source; other columns are not used.  Returns part, failed (the sum of the
    filters' bits, E 16), good, toxic and n.  A null source is the part ``''``,
    and a null text is empty.  Rows without doc_id count as later than all
    others.  Of rows that repeat one id and text, one is the original.
    ``labels`` has doc_id, quality and toxic; where an id repeats, any 1 counts.
    An empty table gives no rows.
    """
    documents = spark.read.parquet(path)
    files = documents.inputFiles()
    work = new_output_dir(spark, "filter-audit")
    if files:
        labels = stored(labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")),
                        "labels")
        folder, name = files[0].rsplit("/", 1)
        stream = (spark.readStream.schema(documents.select("doc_id", "text", "source").schema)
                  .option("pathGlobFilter", name if len(files) == 1 else "*.parquet")
                  .option("maxFilesPerTrigger", -(-len(files) // batches)).parquet(folder))
        (stream.writeStream.option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True)
         .foreachBatch(_count_batch(work, labels)).start().awaitTermination())
    schema = "part string, failed int, good boolean, toxic boolean, n long"
    counted = spark.read.schema(schema).parquet(f"{work}/counters") if files else spark.createDataFrame([], schema)
    return counted.groupBy(*_FACTS).agg(F.sum("n").alias("n")).where("n <> 0")


def filter_orders(counts: DataFrame) -> DataFrame:
    """What every filter removes at its place in all 120 orders, for each part of ``count_failures``.

    Returns part, filter_order, step (1 to 5), kept, removed, redundant (fails
    this filter, removed earlier), unique_fails (fails no other), good_lost and
    toxic_lost (labelled documents removed here), and shapley: what the step's
    filter removes, summed over all orders.
    """
    sets = range(1 << len(FILTERS))
    passing = [F.array(*[F.coalesce(F.sum(F.when((F.col("failed").bitwiseAND(s) == 0) & label, F.col("n"))), F.lit(0)).cast("long")
                         for s in sets]).alias(name)
               for name, label in (("passing", F.lit(True)), ("passing_good", F.col("good")), ("passing_toxic", F.col("toxic")))]
    alone = F.array(*[F.coalesce(F.sum(F.when(F.col("failed") == 1 << k, F.col("n"))), F.lit(0)).cast("long")
                      for k in range(len(FILTERS))]).alias("alone")
    parts = counts.groupBy("part").agg(*passing, alone)
    orders = F.split(F.lit(" ".join(map("".join, permutations(FILTERS)))), " ")
    earlier = F.expr("substring(filter_order, 1, step - 1)")
    steps = (parts.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
             .withColumn("place", F.expr(f"instr('{FILTERS}', substring(filter_order, step, 1)) - 1"))
             .withColumn("before", sum((F.when(F.contains(earlier, F.lit(f)), 1 << k).otherwise(0) for k, f in enumerate(FILTERS)), F.lit(0)))
             .withColumn("after", F.expr("before + shiftleft(1, place)")))

    def lost(column: str) -> Column:
        return F.expr(f"{column}[before] - {column}[after]")

    removed = lost("passing")
    counted = steps.select(
        "part", "filter_order", "step", "place", F.expr("passing[after]").alias("kept"), removed.alias("removed"),
        (F.expr("passing[0] - passing[shiftleft(1, place)]") - removed).alias("redundant"), F.expr("alone[place]").alias("unique_fails"),
        lost("passing_good").alias("good_lost"), lost("passing_toxic").alias("toxic_lost"))
    shapley = counted.groupBy("part", "place").agg(F.sum("removed").alias("shapley"))
    return counted.join(shapley, ["part", "place"]).drop("place")


def audit_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The interaction of the five filters over all documents, part by part."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return filter_orders(count_failures(spark, f"{sf_dir}/documents.parquet", labels).checkpoint())
