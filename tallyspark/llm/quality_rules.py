"""Quality rules whose cutoffs limit how many good texts they reject.

Each rule compares one measure of a text with a cutoff.  The cutoffs of all
rules are tightened together, in a fixed order from loose to strict.  For every
stratum (by default the language), labelled good texts show how many of them
each step would reject by any rule.  A step may be used only if it and all
before it keep the exact binomial upper bound of that rate below the limit.  As
the order is fixed, only the number of strata divides the confidence, and a few
hundred good texts prove a step.  The strictest such step is used; a stratum
without one rejects nothing.

Everything runs as column expressions inside Spark.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.stored import stored

#: Cutoffs to try for each measure; a text above the cutoff is rejected.
CUTOFFS = {
    "symbols_per_word": [0.1, 0.2, 0.35, 0.5, 1.0],
    "repeated_lines": [0.1, 0.2, 0.3, 0.5],
    "repeated_words": [0.1, 0.2, 0.3, 0.4],
    "word_length": [10.0, 12.0, 15.0, 20.0],
}
FALSE_REJECTIONS, CONFIDENCE = 0.02, 0.95
_SPACE = r"[\x20\x09-\x0D]+"


def measure(docs: DataFrame) -> DataFrame:
    """Add word, symbol, line and repetition counts of ``text``; a null text has none."""
    text = F.coalesce("text", F.lit(""))
    split = docs.withColumn("words", F.filter(F.split(text, _SPACE), lambda w: w != "")).withColumn(
        "lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    windows = F.when(F.size("words") > 2, F.transform(
        F.slice("words", F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)).alias("key"), i.alias("at"))))
    ordered = split.withColumn("windows", F.sort_array(F.coalesce(windows, F.array().cast("array<struct<key:bigint,at:int>>"))))
    repeated = F.transform(F.filter("windows", lambda w, i: (
        F.get("windows", i - 1)["key"].eqNullSafe(w["key"]) | F.get("windows", i + 1)["key"].eqNullSafe(w["key"]))), lambda w: w["at"])
    covered = F.aggregate(
        F.sort_array("repeated"), F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda total, at: F.struct((total["n"] + at + 3 - F.greatest(at, total["upto"])).alias("n"), (at + 3).alias("upto")), lambda total: total["n"])
    return (ordered.withColumn("repeated", repeated).select(
        *docs.columns, F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"), F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), covered.cast("long").alias("n_repeat_words")))


def log_factorial(n: Column) -> Column:
    """Natural logarithm of n!, by Stirling's series at n + 8."""
    x = n + 9
    return (x - 0.5) * F.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * F.pow(x, F.lit(3))) + 1 / (1260 * F.pow(x, F.lit(5))) - sum(F.log(n + i) for i in range(1, 9))


def at_most(k: Column, n: Column, rate: float) -> Column:
    """Chance of ``k`` or fewer among ``n`` independent cases of the given rate, for k below the mean."""
    k, n = k.cast("double"), n.cast("double")
    last = F.exp(log_factorial(n) - log_factorial(k) - log_factorial(n - k) + k * F.log(F.lit(rate)) + (n - k) * F.log(F.lit(1 - rate)))
    # Terms fall off from k downwards; beyond 40 standard deviations they are nothing.
    steps = F.sequence(F.lit(0), F.least(k, F.ceil(40 * F.sqrt(n * rate)) + 50).cast("int"))
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(1.0).alias("term"))
    return last * F.aggregate(steps, start, lambda s, i: F.struct(
        (s["sum"] + s["term"]).alias("sum"), (s["term"] * (k - i) * (1 - rate) / ((n - k + i + 1) * rate)).alias("term")), lambda s: s["sum"])


def tightening_steps() -> list[dict[str, float]]:
    """Cutoffs of all rules together, from loose to strict; each step adds or tightens one."""
    steps = [{}]
    for level in range(1, max(map(len, CUTOFFS.values())) + 1):
        steps += [{rule: cutoffs[-level]} for rule, cutoffs in CUTOFFS.items() if level <= len(cutoffs)]
    for before, step in zip(steps, steps[1:]):
        step.update({rule: cutoff for rule, cutoff in before.items() if rule not in step})
    return steps[1:]


def choose_cutoffs(good: DataFrame) -> DataFrame:
    """``(stratum, rule, cutoff)``: the strictest step that, like all before it, is proven harmless enough in a stratum."""
    steps = tightening_steps()
    counted = good.groupBy("stratum").agg(F.count("*").alias("n"), F.array(*(
        F.count_if(reduce(Column.__or__, (F.col(rule) > cutoff for rule, cutoff in step.items()))) for step in steps)).alias("rejected")).checkpoint()
    doubt = (1 - CONFIDENCE) / max(1, counted.count())
    proven = F.transform("rejected", lambda k: F.when(k < FALSE_REJECTIONS * F.col("n"), at_most(k, F.col("n"), FALSE_REJECTIONS) <= doubt).otherwise(False))
    reached = F.array_position(F.concat(proven, F.array(F.lit(False))), False) - 1
    cutoffs = F.array(*(F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(cutoff).alias("cutoff")) for rule, cutoff in step.items())) for step in steps))
    return (counted.select("stratum", reached.cast("int").alias("reached")).where("reached > 0")
            .select("stratum", F.explode(F.element_at(cutoffs, F.col("reached"))).alias("c")).select("stratum", "c.*"))


def apply_rules(docs: DataFrame, labels: DataFrame, stratum: str) -> DataFrame:
    """Measure each text and decide whether to keep it.

    ``labels`` has ``doc_id`` and ``quality`` (1 good); texts without a label
    are only judged.  Returns a row for each row of ``docs`` with ``doc_id``,
    the counts, ``base_failed`` (under 50 words, or over half of them in
    repeated three-word windows), ``kept`` and ``rejected_by``.  A null stratum
    is one of its own.  Empty and null texts fail the base rule; repeated rows
    are judged alike.
    """
    measured = measure(docs.select("doc_id", "text", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"))).drop("text")
    measured = stored(measured.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))), "rule-measures")
    words = F.greatest("n_words", F.lit(1))
    rated = measured.withColumns({
        "symbols_per_word": F.col("n_symbols") / words, "repeated_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeated_words": F.col("n_repeat_words") / words, "word_length": F.col("word_chars") / words})
    good = rated.where("NOT base_failed").join(labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id"), "doc_id", "left_semi")
    cutoffs = choose_cutoffs(good).groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")).checkpoint()
    broken = F.filter(F.array(*(F.when(F.col(rule) > F.col("cutoffs")[rule], F.lit(rule)) for rule in CUTOFFS)),
                      lambda rule: rule.isNotNull())
    judged = rated.join(cutoffs, "stratum", "left").withColumn("rejected_by", broken)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & (F.size("rejected_by") == 0)).alias("kept"), "rejected_by")


def judge_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the quality rules to every document, with cutoffs for each language."""
    return apply_rules(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"), "lang")
