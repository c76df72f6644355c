"""Toxic passages by maximum-scoring segment search.

Every word has a score: the log-odds that it stands in a toxic text rather
than in a clean one, with Dirichlet priors.  A rare word leans on the words
that begin with the same seven bytes, those on the words with the same six,
and so on down to four bytes and to all words.  A linear scan
over a text's scores finds all maximal segments, the passages that no
extension or cut improves.  In clean text such segments are rare, and their
scores fall off exponentially, so a text's best score follows an extreme-value
distribution.  Its two parameters come from clean texts that took no part in
learning the words' scores.  They tell how likely passages as strong as those
found are in a clean text of the same length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.stored import stored
from tallyspark.llm.words import LOWER, HashIndex, Texts, Words, mix, slices, split_words

#: About so many labelled texts, or all if there are fewer, are used for training, chosen by a hash of their id.
LABELLED_ROWS = 100_000
PREFIX_BYTES = (4, 5, 6, 7)
PRIOR_COUNT = 8.0
#: Taken from every word's score, so that a passage needs words that speak for it.
DRIFT = 0.5
#: A word counts with its log-odds less so many standard errors.
CAUTION = 2.33
#: Passages with lower scores say nothing.
LEAST_SCORE = 1.0
#: A text is as likely toxic as clean if clean texts reach its evidence this often.
EVEN_CHANCE = 0.005
_PASSAGES = "array<struct<first_word:int,last_word:int,score:double>>"


def _beginnings(texts: Texts, words: Words) -> np.ndarray:
    """The first seven bytes of each word as one number, the first byte highest; shorter words end in zeros."""
    data = np.concatenate([LOWER[texts.data], np.zeros(8, np.uint8)]).astype(np.int64)
    found = np.zeros(len(words.start), np.int64)
    for k in range(7):
        found = (found << 8) | np.where(words.start + k < words.end, data[words.start + k], 0)
    return found


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and clean texts hold each word."""
    for batch in batches:
        toxic = batch["toxic"].to_numpy()
        for texts in slices(batch["text"]):
            words = split_words(texts)
            once = np.unique(mix(words.hash ^ mix(words.row.astype(np.uint64))), return_index=True)[1]
            words = words._replace(**{f: getattr(words, f)[once] for f in ("hash", "row", "start", "end")})
            hashes, first, place = np.unique(words.hash, return_index=True, return_inverse=True)
            bad = np.bincount(place, toxic[texts.first_row + words.row], len(hashes))
            clean = np.bincount(place, minlength=len(hashes)) - bad
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(_beginnings(texts, words)[first]), pa.array(bad.astype(np.int64)),
                 pa.array(clean.astype(np.int64))], ["word", "prefix", "n_toxic", "n_clean"])


def maximal_segments(place: np.ndarray, scores: np.ndarray, drift: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments: first and last word and score.

    Only words with positive scores are given; every word between them costs
    ``drift``.  Linear in their number.
    """
    found: list[list] = []  # first word, last word, sum before, sum after, nearest earlier segment with a lower sum before
    total, last = 0.0, -1
    for at, score in zip(place.tolist(), scores.tolist()):
        total -= drift * (at - last - 1)
        last = at
        begin, before = at, total
        total += score
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= before:
                k = found[k][4]
            if k < 0 or found[k][3] >= total:
                found.append([begin, at, before, total, k])
                break
            begin, before = found[k][0], found[k][2]
            del found[k:]
    return [(a, b, after - before) for a, b, before, after, _ in found]


class Lexicon:
    """Scores of words, and of word beginnings by their length.

    A word takes its own score if it is listed, or that of its longest listed
    beginning.  Words without a score above zero all cost the drift.
    """

    def __init__(self, words: pa.Table, beginnings: dict[int, pa.Table]):
        self.words = self._sorted(words["word"].to_numpy().view(np.uint64), words["score"].to_numpy())
        self.beginnings = {size: self._sorted(mix(t["word"].to_numpy().view(np.uint64)), t["score"].to_numpy()) for size, t in beginnings.items()}

    @staticmethod
    def _sorted(keys: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(keys)
        return keys[order], scores[order]

    def passages(self, column: pa.Array) -> Iterator[tuple[int, list[int], list[list[tuple[int, int, float]]]]]:
        """For each slice of texts its first row, and each text's number of words and maximal segments."""
        index = {size: HashIndex(keys) for size, (keys, _) in self.beginnings.items()}
        known = HashIndex(self.words[0])
        for texts in slices(column):
            words = split_words(texts)
            scores = np.full(len(words.hash), -DRIFT)
            at = known.find(words.hash)
            scores[at >= 0] = self.words[1][at[at >= 0]]
            left, begin = np.flatnonzero(at < 0), _beginnings(texts, words)
            for size in sorted(index, reverse=True):
                at = index[size].find(mix((begin[left] >> 8 * (7 - size)).view(np.uint64)))
                scores[left[at >= 0]] = self.beginnings[size][1][at[at >= 0]]
                left = left[at < 0]
            high = np.flatnonzero(scores > 0)
            bounds = np.searchsorted(high, words.bounds)
            segments = []
            for row in range(len(texts)):
                part = high[bounds[row]:bounds[row + 1]]
                segments.append([p for p in maximal_segments(part - words.bounds[row], scores[part], DRIFT) if p[2] >= LEAST_SCORE])
            yield texts.first_row, np.diff(words.bounds).tolist(), segments


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """Word scores from texts with ``toxic`` 0 or 1."""
    counts = stored(labelled.mapInArrow(_count_words, "word long, prefix long, n_toxic long, n_clean long").groupBy("word", "prefix")
                    .agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n_clean").alias("n_clean")), "toxic-words")
    toxic, clean = counts.agg(F.sum("n_toxic"), F.sum("n_clean")).first()
    share = ((toxic or 0) + 1) / ((toxic or 0) + (clean or 0) + 2)

    def judged(table: DataFrame, prior: Column) -> DataFrame:
        """Add the smoothed rate, and the lower bound of its log-odds against those of all words."""
        bad = F.col("n_toxic") + PRIOR_COUNT * prior
        good = F.col("n_clean") + PRIOR_COUNT * (1 - prior)
        odds = F.log(bad / good) - float(np.log(share / (1 - share))) - CAUTION * F.sqrt(1 / bad + 1 / good)
        return table.withColumn("score", odds - DRIFT).withColumn("rate", bad / (bad + good))

    # Each distinct word counts once for its beginnings, split by its own share of toxic texts.
    part = F.col("n_toxic") / (F.col("n_toxic") + F.col("n_clean"))
    whole = counts.select("prefix", part.alias("n_toxic"), (1 - part).alias("n_clean"))
    above, beginnings = None, {}
    for size in PREFIX_BYTES:
        level = whole.groupBy(F.shiftright("prefix", 8 * (7 - size)).alias("word")).agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n_clean").alias("n_clean"))
        above = stored(_with_prior(level, above, 8, judged, share), "toxic-beginnings")
        beginnings[size] = above
    words = judged(counts.join(above.select(F.col("word").alias("prefix"), F.col("rate").alias("prior"), (F.col("score") > 0).alias("toxic_above")), "prefix"),
                   F.col("prior"))

    def telling(table: DataFrame) -> pa.Table:
        """What the scan needs: scores above zero, and exceptions to a beginning with such a score."""
        return table.where("score > 0 OR toxic_above").select("word", "score").toArrow()

    return Lexicon(telling(words), {size: telling(table) for size, table in beginnings.items()})


def _with_prior(level: DataFrame, above: DataFrame | None, bits: int, judged, share: float) -> DataFrame:
    """Judge beginnings with the rates of those one byte shorter as their priors."""
    if above is None:
        return judged(level.withColumn("toxic_above", F.lit(False)), F.lit(share))
    prior = above.select(F.col("word").alias("shorter"), F.col("rate").alias("prior"), (F.col("score") > 0).alias("toxic_above"))
    return judged(level.join(prior, F.shiftright("word", bits) == F.col("shorter")), F.col("prior")).drop("shorter", "prior")


def find_toxicity(docs: DataFrame, labels: DataFrame, held_out: str, threshold: float = 0.7) -> DataFrame:
    """Score each text's toxicity with what the labelled texts teach that a boolean column does not hold out.

    ``labels`` has ``doc_id`` and ``toxic`` (1 toxic, 0 clean).  Returns a row
    for each row of ``docs``: ``doc_id``, ``held_out``, ``score`` (0 to 1),
    ``predicted`` (1 from the threshold on), ``passages``, the maximal
    segments with their first and last word, counted from 0, and ``row_key``, a
    hash of id and text that names rows without an id too.  Null and empty
    texts, and all texts if there are no labels, have no passage and a score
    near 0.  Repeated rows stay separate rows, a null in the column does not
    hold out.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select("doc_id", "text", F.coalesce(F.col(held_out), F.lit(False)).alias("held_out"), F.xxhash64("doc_id", "text").alias("row_key"))
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "toxic")
    share = LABELLED_ROWS / max(known.count(), LABELLED_ROWS)
    known = (known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))).withColumn("calibrates", F.pmod(F.xxhash64("doc_id", F.lit("calibrates")), F.lit(4)) == 0))
    training = texts.where("NOT held_out").join(F.broadcast(known.where("NOT calibrates")), "doc_id")
    lexicon = learn_lexicon(training.select("text", "toxic"))
    shared = context.broadcast(lexicon)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("score", pa.float64())]))
        for batch in batches:
            for first_row, n_words, segments in shared.value.passages(batch["text"]):
                passages = [[dict(zip(("first_word", "last_word", "score"), p)) for p in found] for found in segments]
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c].slice(first_row, len(n_words)) for c in ("doc_id", "held_out", "row_key")), pa.array(n_words, pa.int64()), pa.array(passages, kind)],
                    ["doc_id", "held_out", "row_key", "n_words", "passages"])

    scanned = stored(texts.mapInArrow(run, f"doc_id long, held_out boolean, row_key long, n_words long, passages {_PASSAGES}"), "passages")
    shared.unpersist()
    clean = scanned.where("NOT held_out").join(F.broadcast(known.where("calibrates AND toxic = 0")), "doc_id")
    words, found, total = clean.agg(F.sum("n_words"), F.sum(F.size("passages")), F.sum(
        F.aggregate("passages", F.lit(0.0), lambda total, p: total + p.score - LEAST_SCORE))).first()
    # One passage more than was seen, a point above the least, keeps both rates finite.
    rate, decay = ((found or 0) + 1) / ((words or 0) + 1), ((found or 0) + 1) / ((total or 0.0) + 1)
    surprise = F.aggregate("passages", F.lit(0.0), lambda total, p: total + F.greatest(
        F.lit(0.0), decay * (p.score - LEAST_SCORE) - F.log(rate * F.col("n_words"))))
    chance = F.exp(-surprise)
    return (scanned.withColumn("score", EVEN_CHANCE / (EVEN_CHANCE + chance)).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
            .select("doc_id", "held_out", "score", "predicted", "passages", "row_key"))


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document; a third of them, by the checksum of their id, is held out of the training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held = docs.withColumn("held", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    return find_toxicity(held, spark.read.parquet(f"{sf_dir}/labels.parquet"), "held").drop("row_key")
