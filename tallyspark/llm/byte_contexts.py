"""Prediction by partial matching over bytes: a trie of contexts with escapes and symbol exclusion.

Texts are read as their words in lower case (A-Z), each with one space behind
it, then an end.  The model predicts each byte from the longest context, up to ``order``
bytes, that it holds.  A byte not seen after that context costs an escape, and
the next shorter context predicts it from the symbols that are left, since
those seen after the longer one are excluded (escape method C).  The
statistics are frozen, so these sums depend on the context alone; they are
worked out once for every context and byte, and scoring is a table lookup.

Counts come from all training texts.  ``ContextTrie`` is a table for several
models side by side; it keeps the most frequent contexts of each length, as many
as it has room for.  ``context_levels`` and ``byte_costs`` are the same model
without a bound: every context stays in a Spark table, and bytes are looked up by joins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.frequent import frequency_floor
from tallyspark.llm.stored import stored
from tallyspark.llm.words import LOWER, HashIndex, Texts, Words, mix, slices, split_words, summed

#: Bytes that UTF-8 never uses stand for the start and the end of a text.
START, END = 0xFE, 0xFF
#: Code lengths are kept as whole numbers of this fraction of a decimal digit.
COST_STEPS = 2000


class Symbols(NamedTuple):
    """A slice of texts as one stream of bytes, with ``order`` start bytes before each text.

    ``at`` lists the places to predict.  They form tokens: each word with the
    space behind it, then the end of the text.  Token i begins at
    ``at[token[i]]``, and ``rows[r]:rows[r + 1]`` are the tokens of row r.
    """

    stream: np.ndarray
    at: np.ndarray
    token: np.ndarray
    rows: np.ndarray


def read_symbols(texts: Texts, words: Words, order: int) -> Symbols:
    n_rows = len(texts)
    rows = words.bounds + np.arange(n_rows + 1)
    length = np.ones(rows[-1], np.int64)  # the end of a text is one byte
    place = np.arange(len(words.start)) + words.row
    length[place] = words.end - words.start + 1
    token = np.concatenate([[0], np.cumsum(length)])
    row = np.repeat(np.arange(n_rows), np.diff(token[rows]))
    at = np.arange(token[-1]) + (row + 1) * order
    stream = np.full(token[-1] + n_rows * order, START, np.uint8)
    stream[at] = 0x20
    stream[at[token[rows[1:]] - 1]] = END
    inside = np.arange(int((words.end - words.start).sum()))
    before = np.concatenate([[0], np.cumsum(words.end - words.start)[:-1]]) if len(words.end) else np.zeros(0, np.int64)
    size = words.end - words.start
    stream[at[inside + np.repeat(token[place] - before, size)]] = LOWER[texts.data[inside + np.repeat(words.start - before, size)]]
    return Symbols(stream, at, token[:-1], rows)


def read_grams(symbols: Symbols, order: int) -> np.ndarray:
    """The ``order`` + 1 bytes, at most 8, that end at each place to predict; the last one is the lowest byte."""
    run = symbols.stream.astype(np.int64)
    for size in (1, 2, 4):
        run[size:] |= run[:-size] << (8 * size)
    return run[symbols.at] & ((1 << 8 * (order + 1)) - 1)


def _unique_grams(columns: Iterable[pa.Array], order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for column in columns:
        for texts in slices(column):
            yield np.unique(read_grams(read_symbols(texts, split_words(texts), order), order), return_counts=True)


def count_grams(docs: DataFrame, order: int) -> DataFrame:
    """``(gram, n)``: how often each run of ``order`` + 1 bytes occurs in all texts; the last byte is the lowest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for gram, n in summed(_unique_grams((batch["text"] for batch in batches), order)):
            yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(n)], ["gram", "n"])

    return docs.select("text").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def count_contexts(docs: DataFrame, model: str, order: int) -> DataFrame:
    """``(model, gram, n)``: the same for the texts of each value of a column."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["model"].unique():
                for gram, n in summed(_unique_grams([batch["text"].filter(pc.equal(batch["model"], name))], order)):
                    yield pa.RecordBatch.from_arrays([pa.repeat(name, len(gram)), pa.array(gram), pa.array(n)], ["model", "gram", "n"])

    rows = docs.select(F.col(model).cast("string").alias("model"), "text").where("model IS NOT NULL")
    return rows.mapInArrow(run, "model string, gram long, n long").groupBy("model", "gram").agg(F.sum("n").alias("n"))


def context_levels(counts: DataFrame, order: int) -> list[DataFrame]:
    """All contexts of 0, 1, ... ``order`` bytes, from the ``gram`` and ``n`` of one model.

    ``following`` maps each byte seen after the context to its count, ``total``
    sums these counts, and ``distinct`` is how many bytes there are.
    ``shorter_total`` sums the counts of the same bytes after the next shorter context.
    """
    levels = []
    for k in range(order, -1, -1):
        shorter = F.col("gram").bitwiseAND((1 << 8 * k) - 1).alias("shorter")
        grams = stored(counts.groupBy(shorter).agg(F.sum("n").alias("n_shorter"), F.collect_list(F.struct("gram", "n")).alias("longer")), "shorter-contexts")
        contexts = (grams.select("n_shorter", F.inline("longer")).groupBy(F.shiftright("gram", 8).alias("context"))
                    .agg(F.sum("n").alias("total"), F.count("*").alias("distinct"), F.sum("n_shorter").alias("shorter_total"),
                         F.map_from_entries(F.collect_list(F.struct(F.col("gram").bitwiseAND(255), "n"))).alias("following")))
        levels.append(contexts if k < order else stored(contexts, "contexts"))  # only the longest are read again and again
        counts = grams.select(F.col("shorter").alias("gram"), F.col("n_shorter").alias("n"))
    return levels[::-1]


def byte_costs(levels: list[DataFrame], grams: DataFrame) -> DataFrame:
    """``(gram, cost)``: log10 of the chance of each distinct gram's last byte after the bytes before it.

    Grams go from the longest context to shorter ones until one has seen the byte.
    ``escape`` is the log10 chance of getting there.
    """
    left = F.col("total") - F.col("longer_total")  # counts of the bytes that the longer context has not seen
    n = F.col("following")[F.col("gram").bitwiseAND(255)]
    cost = F.when(F.col("escape").isNull(), F.log10((n - 0.5) / F.col("total"))).otherwise(F.col("escape") + F.log10((n - 0.5) / left))
    escape = (F.when(F.col("total").isNull(), F.col("escape")).when(F.col("escape").isNull(), F.log10(F.col("distinct") / 2 / F.col("total")))
              .when(left > 0, F.col("escape") + F.log10((F.col("distinct") - F.col("longer_distinct")) / 2 / left)).otherwise(F.col("escape")))
    found, rest = [], grams.select("gram", *(F.lit(None).cast(t).alias(c) for c, t in (
        ("escape", "double"), ("longer_total", "long"), ("longer_distinct", "long"))))
    for k in range(len(levels) - 1, -1, -1):
        level = F.broadcast(levels[k]) if k < 2 else levels[k]  # at most 256 contexts are that short
        tried = stored(rest.withColumn("context", F.shiftright("gram", 8).bitwiseAND((1 << 8 * k) - 1)).join(level, "context", "left").select(
            "gram", F.when(n.isNotNull(), cost).alias("cost"), escape.alias("escape"), F.col("shorter_total").alias("longer_total"),
            F.col("distinct").alias("longer_distinct")), "byte-costs")
        found.append(tried.where("cost IS NOT NULL").select("gram", "cost"))
        rest = tried.where("cost IS NULL").drop("cost")
    # No training text has the byte: all 255 that can follow, but for those seen, are equally likely.
    found.append(rest.select("gram", (F.col("escape") - F.log10(255 - F.col("longer_distinct"))).alias("cost")))
    return reduce(DataFrame.unionByName, found)


class ContextTrie:
    """Code lengths of every kept context and byte, for one or more models side by side.

    ``cells`` bounds the table, contexts x distinct bytes x models, at two bytes each.
    """

    def __init__(self, counts: DataFrame, order: int, cells: int = 1 << 25):
        totals = {r.model: r.total for r in counts.groupBy("model").agg(F.sum("n").alias("total")).collect()}
        self.order, self.models = order, sorted(totals)
        self.symbol = np.zeros(256, np.int64)
        keys, costs, above, floor = [], [], None, 0.0
        grams = [counts]  # runs of order + 1 bytes, then of one byte less each, summed from the ones before
        for k in range(order - 1 if totals else -1, -1, -1):
            shorter = F.col("gram").bitwiseAND((1 << 8 * (k + 1)) - 1).alias("gram")
            grams.append(stored(grams[-1].groupBy("model", shorter).agg(F.sum("n").alias("n")), "shorter-contexts"))
        for k in range(order + 1 if totals else 0):
            level = self._contexts(grams[order - k], totals)
            if k:
                room = cells // (self.width * len(totals)) - sum(map(len, keys))
                floor = max(floor, frequency_floor(level, "share", room // (order + 1 - k)))
            rows = level.where(F.col("share") >= floor).drop("share").toArrow()
            if not k:
                seen = np.union1d(pc.list_flatten(rows["symbols"]).to_numpy(), [END])
                self.symbol[seen] = np.arange(1, len(seen) + 1)
                self.width = len(seen) + 1
            here = np.unique(rows["context"].to_numpy())
            above = self._predict(rows, here, k, above)
            keys.append(here | (k << 56))
            costs.append(above.pop("cost"))
        self.width = getattr(self, "width", 1)
        keys = mix(np.concatenate([*keys, np.zeros(0, np.int64)]).view(np.uint64))
        place = np.argsort(keys)
        self.keys, self.cost = keys[place], np.concatenate([*costs, np.zeros((0, self.width, len(totals)), np.int16)])[place]

    @staticmethod
    def _contexts(counts: DataFrame, totals: dict) -> DataFrame:
        """Contexts with the bytes that follow them, and their share of the model's positions."""
        total = F.create_map(*(F.lit(x) for pair in totals.items() for x in pair))[F.col("model")]
        return (counts.groupBy("model", F.shiftright("gram", 8).alias("context"))
                .agg((F.sum("n") / F.first(total)).alias("share"), F.collect_list(F.col("gram").bitwiseAND(255)).alias("symbols"),
                     F.collect_list("n").alias("counts")))

    def _predict(self, rows: pa.Table, here: np.ndarray, k: int, above: dict | None) -> dict:
        """Chances of each byte after the contexts ``here``, from those of the next shorter contexts.

        ``counts`` are those of the context, or of the longest shorter one that a model has.
        ``rest`` is what an escape from it leads to: chances of the bytes not seen there.
        """
        n_models, width = len(self.models), self.width
        size = pc.list_value_length(rows["counts"]).to_numpy()
        model = np.searchsorted(self.models, rows["model"].to_pylist())
        own = np.zeros((len(here), width, n_models), np.float32)
        own[np.repeat(np.searchsorted(here, rows["context"].to_numpy()), size), self.symbol[pc.list_flatten(rows["symbols"]).to_numpy()],
            np.repeat(model, size)] = pc.list_flatten(rows["counts"]).to_numpy()
        unseen_bytes = 256 - width  # of the 254 bytes that can follow, and the end
        if above is None:
            uniform = np.ones((1, width, n_models), np.float32)
            uniform[:, 0] = unseen_bytes
            above = {"keys": np.zeros(1, np.int64), "counts": np.zeros_like(uniform), "rest": uniform / uniform.sum(axis=1, keepdims=True)}
        parent = np.searchsorted(above["keys"], here & ((1 << 8 * max(0, k - 1)) - 1))
        result = {"keys": here, "counts": own, "rest": np.empty_like(own), "cost": np.empty(own.shape, np.int16)}
        for start in range(0, len(here), 4096):
            part = slice(start, start + 4096)
            counts, shorter, rest_above = own[part], above["counts"][parent[part]], above["rest"][parent[part]]
            lacks = ~counts.any(axis=1, keepdims=True)
            left = np.where(counts > 0, 0, shorter)
            escapes = (left > 0).sum(axis=1, keepdims=True) / 2
            total = np.maximum(left.sum(axis=1, keepdims=True), 1)
            rest = np.where(left > 0, (left - 0.5) / total, np.where(escapes > 0, escapes / total, 1) * rest_above)
            rest = np.where(counts > 0, 0, rest)
            rest = np.where(lacks, rest_above, rest / np.maximum(rest.sum(axis=1, keepdims=True), 1e-30))
            counts = np.where(lacks, shorter, counts)
            escapes = (counts > 0).sum(axis=1, keepdims=True) / 2
            total = counts.sum(axis=1, keepdims=True)
            chance = np.where(total > 0, np.where(counts > 0, counts - 0.5, escapes * rest) / np.maximum(total, 1), rest)
            chance /= chance.sum(axis=1, keepdims=True)  # where every byte is seen, nothing is left for an escape
            chance[:, 0] /= max(unseen_bytes, 1)
            own[part], result["rest"][part] = counts, rest
            result["cost"][part] = np.rint(np.log10(np.maximum(chance, 1e-15)) * COST_STEPS)
        return result

    def index(self) -> HashIndex:
        return HashIndex(self.keys)

    def score(self, symbols: Symbols, index: HashIndex) -> np.ndarray:
        """log10 of each token's probability under each model, given the bytes before it."""
        stream, at = symbols.stream, symbols.at
        if not len(at) or not len(self.keys):
            return np.zeros((len(symbols.token), len(self.models)))
        before = np.zeros(len(at), np.int64)
        for k in range(self.order, 0, -1):
            before = (before << 8) | stream[at - k]
        # A held context's shorter ones are held too, so halving finds the longest.
        held, node = np.zeros(len(at), np.int64), np.repeat(index.find(mix(np.zeros(1, np.uint64))), len(at))
        step = 1 << max(0, int(self.order).bit_length() - 1)
        masks = np.array([(k << 56, (1 << 8 * k) - 1) for k in range(self.order + 1)], np.int64)
        while step:
            longer = np.minimum(held + step, self.order)
            found = index.find(mix(((before & masks[longer, 1]) | masks[longer, 0]).view(np.uint64)))
            held, node = np.where(found >= 0, longer, held), np.where(found >= 0, found, node)
            step //= 2
        cost = self.cost.reshape(-1, len(self.models))[node * self.width + self.symbol[stream[at]]]
        return np.add.reduceat(cost, symbols.token, axis=0, dtype=np.int64) / COST_STEPS
