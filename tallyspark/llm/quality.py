"""Quality classifier: a generalised additive model with pairwise interactions.

Each text is described by a few shares and lengths, cut into bins.  The model
is a lookup table per feature, and per pair of features, whose entries add up
to the log-odds of good text.  The tables are learned by boosting shallow
trees on one feature after the other, in cycles, and then on the pairs that
explain most of what is left.  Scoring adds table entries for whole columns.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.stored import stored
from tallyspark.llm.words import IS_SPACE, mix, slices, split_words

FEATURES = ["words", "word_length", "repeated_words", "repeated_pairs", "same_as_last", "repeated_lines", "capitals", "digits",
            "marks", "symbols"]
#: At most so many labelled texts are used to fit the model, chosen by a hash of their id.
LABELLED_ROWS = 60_000
BINS, PAIR_BINS, PAIRS, CYCLES, PAIR_CYCLES, RATE, LEAST_WEIGHT = 48, 12, 6, 150, 60, 0.15, 4.0

_CLASS = np.zeros(256, np.int64)
_CLASS[65:91] = 1
_CLASS[48:58] = 2
_CLASS[list(b".,;:!?'\"()-")] = 3
_CLASS[list(b"#*$%&|<>@^~=+_/\\{}[]`")] = 4
_CLASS[IS_SPACE] = 5


def _repeats(rows: np.ndarray, keys: np.ndarray, n_rows: int) -> np.ndarray:
    """For each row, how many of its keys stood in it before."""
    distinct = np.unique(mix(keys ^ mix(rows.astype(np.uint64))), return_index=True)[1]
    return np.bincount(rows, minlength=n_rows) - np.bincount(rows[distinct], minlength=n_rows)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.zeros((0, len(FEATURES)))]
        for texts in slices(batch["text"]):
            n = len(texts)
            words = split_words(texts)
            count = np.maximum(np.diff(words.bounds), 1)
            row = np.repeat(np.arange(n), np.diff(texts.offsets))
            kinds = np.bincount(row * 6 + _CLASS[texts.data], minlength=6 * n).reshape(n, 6)
            solid = kinds.sum(axis=1) - kinds[:, 5]
            same_row = words.row[1:] == words.row[:-1]
            pairs = mix(words.hash[:-1]) ^ words.hash[1:]
            last = np.bincount(words.row[1:][same_row & (words.hash[1:] == words.hash[:-1])], minlength=n)
            # A line is the sum of its words; a blank line is none.
            line = np.searchsorted(np.flatnonzero(texts.data == 10), words.start)
            starts = np.flatnonzero(np.concatenate([[True], ~same_row | (line[1:] != line[:-1])])) if len(line) else np.zeros(0, int)
            order = np.arange(len(words.hash), dtype=np.uint64) - np.repeat(starts, np.diff(np.append(starts, len(line)))).astype(np.uint64)
            lines = np.add.reduceat(mix(words.hash + order), starts) if len(line) else np.zeros(0, np.uint64)
            n_lines = np.maximum(np.bincount(words.row[starts], minlength=n), 1)
            found.append(np.column_stack([
                np.log2(count), solid / count, _repeats(words.row, words.hash, n) / count, _repeats(words.row[1:][same_row], pairs[same_row], n) / count,
                last / count, _repeats(words.row[starts], lines, n) / n_lines, *(kinds[:, c] / np.maximum(solid, 1) for c in (1, 2, 3, 4))]))
        values = np.concatenate(found)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["held_out"], *map(pa.array, np.ascontiguousarray(values.T))],
                                         ["doc_id", "held_out", *FEATURES])


def _best_cut(gain: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """The cut of a row of bins that separates the residuals best, and its worth."""
    left, size = np.cumsum(gain)[:-1], np.cumsum(weight)[:-1]
    right, rest = gain.sum() - left, weight.sum() - size
    worth = np.where((size >= LEAST_WEIGHT) & (rest >= LEAST_WEIGHT), left**2 / (size + 1) + right**2 / (rest + 1), -1)
    at = int(worth.argmax()) if len(worth) else 0
    return (float(worth[at]) if len(worth) else -1.0), at + 1


def _shallow_tree(gain: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Step for every bin: the bins are cut in two, and each part again."""
    worth, cut = _best_cut(gain, weight) if depth else (-1.0, 0)
    if worth <= gain.sum() ** 2 / (weight.sum() + 1):
        return np.full(len(gain), gain.sum() / (weight.sum() + 1))
    return np.concatenate([_shallow_tree(gain[:cut], weight[:cut], depth - 1), _shallow_tree(gain[cut:], weight[cut:], depth - 1)])


def _pair_tree(gain: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Step for every cell of a grid, cut along one axis and then along the other; and its worth."""
    best = -1.0, np.zeros_like(gain)
    for turned in (False, True):
        g, w = (gain.T, weight.T) if turned else (gain, weight)
        for cut in range(1, len(g)):
            step, worth = np.empty_like(g), 0.0
            for part in (slice(0, cut), slice(cut, None)):
                row = _shallow_tree(g[part].sum(axis=0), w[part].sum(axis=0), 1)
                step[part] = row
                worth += float((row * g[part].sum(axis=0)).sum())
            if worth > best[0]:
                best = worth, step.T if turned else step
    return best


class AdditiveModel:
    """Lookup tables whose entries add up to log-odds."""

    def __init__(self, values: np.ndarray, labels: np.ndarray):
        n_features = values.shape[1]
        self.edges = [np.unique(np.quantile(v, np.linspace(0, 1, BINS + 1)[1:-1])) if len(v) else np.zeros(0) for v in values.T]
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        self.pairs: dict[tuple[int, int], np.ndarray] = {}
        share = (labels.sum() + 1) / (len(labels) + 2)
        self.base = float(np.log(share / (1 - share)))
        bins = self._bins(values)
        total = np.full(len(labels), self.base)
        for _ in range(CYCLES):
            for f in range(n_features):
                chance = 1 / (1 + np.exp(-total))
                size = len(self.tables[f])
                step = RATE * _shallow_tree(np.bincount(bins[f], labels - chance, size), np.bincount(bins[f], chance * (1 - chance), size))
                self.tables[f] += step
                total += step[bins[f]]
        coarse = self._coarse(bins)

        def grids(a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
            chance, cell = 1 / (1 + np.exp(-total)), coarse[a] * PAIR_BINS + coarse[b]
            return tuple(np.bincount(cell, x, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS) for x in (labels - chance, chance * (1 - chance)))

        worth = {pair: _pair_tree(*grids(*pair))[0] for pair in combinations(range(n_features), 2)}
        chosen = sorted(worth, key=worth.get, reverse=True)[:PAIRS]
        self.pairs = {pair: np.zeros((PAIR_BINS, PAIR_BINS)) for pair in chosen}
        for _ in range(PAIR_CYCLES):
            for a, b in chosen:
                step = RATE * _pair_tree(*grids(a, b))[1]
                self.pairs[a, b] += step
                total += step[coarse[a], coarse[b]]

    def _bins(self, values: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, v, "right") for e, v in zip(self.edges, values.T)]

    def _coarse(self, bins: list[np.ndarray]) -> list[np.ndarray]:
        return [b * PAIR_BINS // len(t) for b, t in zip(bins, self.tables)]

    def score(self, values: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of features."""
        bins = self._bins(values)
        coarse = self._coarse(bins)
        total = self.base + sum(t[b] for t, b in zip(self.tables, bins)) + sum(t[coarse[a], coarse[b]] for (a, b), t in self.pairs.items())
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def score_quality(docs: DataFrame, labels: DataFrame, held_out: str, threshold: float = 0.3) -> DataFrame:
    """Score each text's quality with a model of the labelled texts that a boolean column does not hold out.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).  Returns a row
    for each row of ``docs``: ``doc_id``, ``held_out``, ``score`` (chance of
    good text) and ``predicted`` (1 from the threshold on).  Null and empty
    texts get the score that the model gives to no words.  Without labels every
    text scores 0.5.  Repeated rows stay separate rows, a null in the column
    does not hold out.
    """
    texts = docs.select("doc_id", "text", F.coalesce(F.col(held_out), F.lit(False)).alias("held_out"))
    columns = ", ".join(f"{f} double" for f in FEATURES)
    described = stored(texts.mapInArrow(_describe, f"doc_id long, held_out boolean, {columns}"), "text-features")
    known = (described.where("NOT held_out").join(labels.where("quality IN (0, 1)").select("doc_id", "quality"), "doc_id")
             .orderBy(F.xxhash64("doc_id"), *FEATURES).limit(LABELLED_ROWS).select(*FEATURES, "quality").toPandas())
    model = docs.sparkSession.sparkContext.broadcast(AdditiveModel(known[FEATURES].to_numpy(), known["quality"].to_numpy(float)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.column_stack([batch[f].to_numpy() for f in FEATURES])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["held_out"], pa.array(model.value.score(values))], ["doc_id", "held_out", "score"])

    return described.mapInArrow(run, "doc_id long, held_out boolean, score double").withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document; a fifth of them, by the checksum of their id, is held out of the training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held = docs.withColumn("held", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    return score_quality(held, spark.read.parquet(f"{sf_dir}/labels.parquet"), "held")
