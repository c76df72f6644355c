"""Mix a corpus to target weights by iterative proportional fitting, then sample it.

Texts fall into cells by source, language and topic.  The cells' token weights
are raked: scaled so that the shares of sources match their targets, then
those of languages, then topics, again and again until the weights settle.  A
cell can give at most the tokens it has.  Its weight divided by its tokens is
the chance with which each of its texts is taken.

Everything runs as column expressions inside Spark.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MARGINS = ["source", "language", "topic"]
#: Where no weights are given, they are the present shares to this power, which moves weight from large parts to small ones.
FLATTEN = 0.8
#: Share of all tokens to take.
BUDGET = 0.7
#: Raking ends when a pass over the margins moves less than this share of the budget.
SETTLED = 0.0002
#: A part meets its target if it is off by less than this share of the budget.
CLOSE_ENOUGH = 0.005


def kind_of_text() -> Column:
    """What kind of text it is, by plain signs."""
    text = F.coalesce("text", F.lit(""))
    return (F.when(text.contains(" | "), "table").when(text.rlike("(?i)licen[sc]ed|copyright|all rights reserved"), "notice")
            .when(text.contains("@"), "contact").otherwise("prose"))


def _targets(cells: DataFrame, margin: str, weights: Mapping[str, float] | None, tokens: float) -> DataFrame:
    """The tokens to take from each part of a margin."""
    if weights is None:
        parts = cells.groupBy(margin).agg(F.sum("tokens").alias("tokens"))
        parts = parts.select(margin, F.pow("tokens", F.lit(FLATTEN)).alias("share"))
        whole = parts.agg(F.sum("share")).first()[0] or 1.0
    else:
        whole = sum(weights.values())
        if whole <= 0 or min(weights.values()) < 0:
            raise ValueError(f"the weights of {margin} must not be negative, nor all zero")
        pairs = [F.lit(x) for part, weight in weights.items() for x in (part, float(weight))]
        parts = cells.sparkSession.range(1).select(F.explode(F.create_map(*pairs)).alias(margin, "share"))
    return parts.select(margin, (F.col("share") * (tokens / whole)).alias(f"{margin}_target"))


def rake(cells: DataFrame, budget: float = BUDGET, weights: Mapping[str, Mapping[str, float]] | None = None) -> DataFrame:
    """Add ``chance`` to cells with the margins' columns and ``tokens``.

    ``weights`` gives a margin's parts their weights in any unit; parts that it
    leaves out get nothing.  Raises ``ValueError`` if the corpus can't meet
    them.  The targets of other margins are derived from the present shares;
    where those can't be met, a warning names them.
    """
    weights = weights or {}
    if unknown := set(weights) - set(MARGINS):
        raise ValueError(f"unknown margins: {sorted(unknown)}")
    total = cells.agg(F.sum("tokens")).first()[0] or 0.0
    targets = {margin: _targets(cells, margin, weights.get(margin), budget * total).checkpoint() for margin in MARGINS}
    for margin in MARGINS:
        cells = cells.join(targets[margin], margin, "left").fillna(0.0, f"{margin}_target")
    cells = cells.withColumn("weight", F.col("tokens") * budget).checkpoint()
    moved = total
    while moved > SETTLED * budget * total:
        scaled = cells.withColumn("before", F.col("weight"))
        for margin in MARGINS:
            share = F.sum("weight").over(Window.partitionBy(margin))
            scaled = scaled.withColumn("weight", F.when(share > 0, F.least("tokens", F.col("weight") * F.col(f"{margin}_target") / share)).otherwise(0.0))
        scaled = scaled.checkpoint()
        moved = scaled.agg(F.sum(F.abs(F.col("weight") - F.col("before")))).first()[0] or 0.0
        cells = scaled.drop("before")
    _report_missed(cells, targets, weights, budget * total)
    return cells.select(*MARGINS, F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens")).otherwise(0.0).alias("chance"))


def _report_missed(cells: DataFrame, targets: dict[str, DataFrame], weights: Mapping, tokens: float) -> None:
    """Name the parts that are furthest from their targets."""
    reached = reduce(DataFrame.unionByName, [
        cells.groupBy(margin).agg(F.sum("weight").alias("reached")).join(wanted, margin, "full")
        .select(F.lit(margin).alias("margin"), F.col(margin).alias("part"), F.coalesce("reached", F.lit(0.0)).alias("reached"),
                F.coalesce(f"{margin}_target", F.lit(0.0)).alias("target")) for margin, wanted in targets.items()])
    off = F.abs(F.col("reached") - F.col("target"))
    given = F.col("margin").isin(list(weights))
    missed = reached.where(off > CLOSE_ENOUGH * tokens).orderBy(given.desc(), off.desc()).limit(10).collect()
    if missed:
        said = "; ".join(f"{r.margin} {r.part!r}: {r.reached / tokens:.1%} instead of {r.target / tokens:.1%}" for r in missed)
        if missed[0].margin in weights:
            raise ValueError(f"the corpus can't meet these shares of the mix: {said}")
        warnings.warn(f"the mix comes only near these shares: {said}", stacklevel=3)


def mix_sources(docs: DataFrame, budget: float = BUDGET, weights: Mapping[str, Mapping[str, float]] | None = None, topic: Column | None = None) -> DataFrame:
    """Decide for each text whether it is taken.

    ``budget`` is the share of all words to take, ``weights`` the targets as
    ``{"source": {"web": 3, "books": 1}, "language": ..., "topic": ...}``, each
    margin optional (see ``rake``), ``topic`` a column to use as topic instead
    of ``kind_of_text``.

    Returns a row for each row of ``docs``: ``doc_id``, ``source``,
    ``language``, ``topic``, ``tokens`` (words), ``chance``, ``taken`` and
    ``row_key``, a hash of id and text that names rows without an id too.  The
    draw is a hash of the id and the text, so it is the same in every run and
    for repeated rows.  A missing source, language or topic is a part of its
    own, named by an empty string; texts without words weigh nothing and are
    not taken.
    """
    topic = kind_of_text() if topic is None else F.coalesce(topic.cast("string"), F.lit(""))
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), F.coalesce("lang", F.lit("")).alias("language"), topic.alias("topic"),
                       F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("double").alias("tokens"),
                       F.xxhash64("doc_id", "text", F.lit("draw")).alias("draw"), F.xxhash64("doc_id", "text").alias("row_key")).checkpoint()
    chances = rake(rows.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")), budget, weights).checkpoint()
    draw = F.pmod("draw", F.lit(1 << 52)) / float(1 << 52)
    return rows.join(chances, MARGINS).select("doc_id", *MARGINS, "tokens", "chance", (draw < F.col("chance")).alias("taken"), "row_key")


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sampling chances and draws for every document."""
    return mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("row_key")
