"""Log-probability of every text under a byte-context model of the corpus, beside a unigram base.

The model predicts bytes from the up to ORDER bytes before them, with escapes
(``byte_contexts``), and is trained on all training texts.  A text is scored twice: with the trained statistics
alone, and with the text's own earlier words and word pairs tried first, where
an escape leads to the trained ones.  Both are probabilities of the text, and
so is their mean, which is the score.

The base needs the corpus count of every word, the model the chance of every run
of ORDER + 1 bytes.  The most frequent ones, at most COMMON_WORDS and
COMMON_GRAMS of them, are broadcast; the others are joined in a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.byte_contexts import Symbols, byte_costs, context_levels, count_grams, read_grams, read_symbols
from tallyspark.llm.frequent import frequency_floor
from tallyspark.llm.stored import stored
from tallyspark.llm.words import HashIndex, Words, mix, slices, split_words, summed

ORDER = 6
COMMON_WORDS, COMMON_GRAMS = 1 << 19, 1 << 21
#: Weight of the trained statistics against words and word pairs seen in the text itself.
TRAINED_WORDS, TRAINED_PAIRS = 1000.0, 5.0
#: Texts are scored in slices of about this many bytes, since each byte takes many times its size in memory.
SCORED_BYTES = 1 << 18
_END_WORD = np.uint64(1)


def _token_hashes(words: Words, n_rows: int) -> np.ndarray:
    """Hash of each token: the words of a row, then its end."""
    tokens = np.full(len(words.hash) + n_rows, _END_WORD)
    tokens[np.arange(len(words.hash)) + words.row] = words.hash
    return tokens


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = (np.unique(_token_hashes(split_words(texts), len(texts)), return_counts=True)
             for batch in batches for texts in slices(batch["text"]))
    for words, n in summed(found):
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])


def _earlier(keys: np.ndarray) -> np.ndarray:
    """How often each key occurred before."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    first = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    at = np.arange(len(keys))
    earlier = np.empty(len(keys), np.int64)
    earlier[order] = at - np.maximum.accumulate(np.where(first, at, 0))
    return earlier


def own_words(symbols: Symbols, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What a text's earlier words and word pairs make of each token.

    A token whose trained chance is p has the chance ``seen + 10 ** trained * p``.
    """
    rows = np.repeat(np.arange(len(symbols.rows) - 1), np.diff(symbols.rows))
    place = np.arange(len(tokens)) - symbols.rows[rows]
    own = mix(tokens ^ mix(rows.astype(np.uint64)))
    word = _earlier(own)
    pair = _earlier(np.concatenate([own[:1], mix(own[:-1]) ^ own[1:]])) * (place > 0)
    context = np.concatenate([[0], word[:-1]]) * (place > 0)
    seen = (pair + TRAINED_PAIRS * word / (place + TRAINED_WORDS)) / (context + TRAINED_PAIRS)
    return seen, np.log10(TRAINED_PAIRS * TRAINED_WORDS / ((place + TRAINED_WORDS) * (context + TRAINED_PAIRS)))


def _lists(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def _score(common_grams, common_words):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums over each text's tokens, without what the common words and grams lack, which is listed."""
        (keys, costs), (hashes, word_costs) = common_grams.value, common_words.value
        contexts, index = HashIndex(keys), HashIndex(hashes)
        for batch in batches:
            for texts in slices(batch["text"], SCORED_BYTES):
                words = split_words(texts)
                symbols, tokens = read_symbols(texts, words, ORDER), _token_hashes(words, len(texts))
                first = symbols.rows[:-1]
                if len(hashes):
                    grams = read_grams(symbols, ORDER)
                    place = contexts.find(mix(grams.view(np.uint64)))
                    trained, lacking = np.add.reduceat(costs[place], symbols.token), np.flatnonzero(place < 0)
                else:
                    grams, trained, lacking = np.zeros(0, np.int64), np.full(len(tokens), -10.0), np.zeros(0, np.int64)
                seen, weight = own_words(symbols, tokens)
                weight += trained
                unsettled, start = np.unique(np.searchsorted(symbols.token, lacking, "right") - 1, return_index=True)
                # A long encoded string is less likely than any number above zero.
                adapted = np.where(seen > 0, np.log10(np.where(seen > 0, seen + 10.0 ** weight, 1)), weight)
                adapted[unsettled] = 0
                parts = pa.StructArray.from_arrays(
                    [pa.array(seen[unsettled]), pa.array(weight[unsettled]), _lists(pa.array(grams[lacking]), np.append(start, len(lacking)))],
                    ["seen", "weight", "grams"])
                place = index.find(tokens)
                rare = np.flatnonzero(place < 0)
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c].slice(texts.first_row, len(texts)) for c in ("doc_id", "held_out")), pa.array(np.diff(symbols.rows)),
                     pa.array(np.add.reduceat((place >= 0).astype(np.int64), first)), pa.array(np.add.reduceat(word_costs[place], first)),
                     pa.array(np.add.reduceat(trained, first)), pa.array(np.add.reduceat(adapted, first)),
                     _lists(pa.array(tokens[rare].view(np.int64)), np.searchsorted(rare, symbols.rows)),
                     _lists(parts, np.searchsorted(unsettled, symbols.rows))],
                    ["doc_id", "held_out", "n_tokens", "n_common", "base", "frozen", "adapted", "rare", "unsettled"])
    return run


def _table(rows: pa.Table, key: str, cost: str, spread=lambda keys: keys) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys and their costs, with a zero behind for keys that are not found."""
    keys = spread(rows[key].to_numpy().view(np.uint64))
    order = np.argsort(keys)
    return keys[order], np.append(rows[cost].to_numpy()[order], 0.0)


def _settle(scored: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Per row, what the tokens with rare grams add to both sums."""
    tokens = scored.select("row", F.posexplode("unsettled").alias("token", "part")).select("row", "token", "part.*")
    grams = tokens.select("row", "token", "seen", "weight", F.explode("grams").alias("gram"))
    costs = byte_costs(levels, grams.select("gram").distinct())
    chance = F.col("weight") + F.col("cost")
    return (grams.join(costs, "gram").repartition("row").groupBy("row", "token")
            .agg(F.first("seen").alias("seen"), F.first("weight").alias("weight"), F.sum("cost").alias("cost"))
            .groupBy("row").agg(F.sum("cost").alias("more_frozen"), F.sum(
                F.when(F.col("seen") > 0, F.log10(F.col("seen") + F.pow(F.lit(10.0), chance))).otherwise(chance)).alias("more_adapted")))


def score_texts(docs: DataFrame, held_out: str) -> DataFrame:
    """Score every text with a model of the texts that a boolean column does not hold out.

    Returns a row for each row of ``docs``: ``doc_id``, ``held_out``,
    ``n_tokens`` (words and one end), ``n_known`` (tokens that the training
    texts hold), ``train_tokens``, ``base_score`` and ``score``, both log10.  A
    null text is an empty one, a null in the column trains.  Repeated rows stay
    separate rows.  Without any training text, each token scores -10.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select("doc_id", "text", F.coalesce(F.col(held_out), F.lit(False)).alias("held_out"))
    training = texts.where("NOT held_out").select("text")
    levels = context_levels(count_grams(training, ORDER), ORDER)
    grams = levels[ORDER].select("context", "total", F.explode("following").alias("byte", "n")).select(
        F.shiftleft("context", 8).bitwiseOR(F.col("byte")).alias("gram"), "n", F.log10((F.col("n") - 0.5) / F.col("total")).alias("cost"))
    frequent = grams.where(F.col("n") >= frequency_floor(grams, "n", COMMON_GRAMS)).select("gram", "cost").toArrow()
    common_grams = context.broadcast(_table(frequent, "gram", "cost", mix))
    counts = stored(training.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    floor = frequency_floor(counts, "n", COMMON_WORDS)
    cost = F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(total + 0.5 * (distinct + 1)))
    common_words = context.broadcast(_table(counts.where(F.col("n") >= floor).select("word", cost.alias("cost")).toArrow(), "word", "cost"))
    scored = stored(texts.mapInArrow(
        _score(common_grams, common_words), "doc_id long, held_out boolean, n_tokens long, n_common long, base double, frozen double, adapted double, "
        "rare array<long>, unsettled array<struct<seen: double, weight: double, grams: array<long>>>")
        .withColumn("row", F.monotonically_increasing_id()), "text-scores")
    common_grams.unpersist()
    common_words.unpersist()
    rare = (scored.select("row", F.explode("rare").alias("word"))
            .join(counts.where(F.col("n") < floor), "word", "left").groupBy("row").agg(F.count("n").alias("n_rare"), F.sum(cost).alias("rare_base")))
    frozen, adapted = (F.col(c) + F.coalesce(f"more_{c}", F.lit(0.0)) for c in ("frozen", "adapted"))
    mean = F.greatest(frozen, adapted) + F.log10((1 + F.pow(F.lit(10.0), -F.abs(frozen - adapted))) / 2)
    return scored.drop("rare", "unsettled").join(rare, "row", "left").join(_settle(scored, levels), "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"), mean.alias("score"))


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents; a fifth of them, by the checksum of their id, is held out of the training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_texts(docs.withColumn("held", F.crc32(F.col("doc_id").cast("string")) % 5 == 1), "held")
