"""Language identification by prediction by partial matching.

Each language has its own trie of byte contexts (``byte_contexts``) with the
statistics of its training texts, frozen.  A text's exact code length under
every trie gives the chance of each language, all being equally likely before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.byte_contexts import ContextTrie, count_contexts, read_symbols
from tallyspark.llm.stored import stored
from tallyspark.llm.words import slices, split_words

ORDER = 3
UNDETERMINED = "und"


def _identify(trie):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = trie.value
        index, names = model.index(), np.array(model.models, object)
        for batch in batches:
            lengths = [np.zeros((0, len(names)))]
            for texts in slices(batch["text"]):
                symbols = read_symbols(texts, split_words(texts), model.order)
                lengths.append(np.add.reduceat(model.score(symbols, index), symbols.rows[:-1], axis=0))
            lengths = np.concatenate(lengths)
            best = lengths.argmax(axis=1)
            chance = 1 / (10.0 ** (lengths - lengths.max(axis=1, keepdims=True))).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], batch["has_letter"], pa.array(names[best], pa.string()), pa.array(chance)],
                ["doc_id", "held_out", "has_letter", "lang_pred", "score"])
    return run


def identify_languages(docs: DataFrame, held_out: str) -> DataFrame:
    """Predict each text's language from the texts with ``lang`` that a boolean column does not hold out.

    Returns a row for each row of ``docs``: ``doc_id``, ``held_out``,
    ``lang_pred`` and ``score``, the chance of that language.  A text that is
    null or has no letter is ``und`` with score 0, and so is every text if none
    has a language to learn.  Ties go to the first language by name.
    """
    texts = docs.select("doc_id", "text", "lang", F.coalesce(F.col(held_out), F.lit(False)).alias("held_out"),
                        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    trie = ContextTrie(stored(count_contexts(texts.where("NOT held_out"), "lang", ORDER), "language-contexts"), ORDER)
    if not trie.models:
        return texts.select("doc_id", "held_out", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    found = texts.drop("lang").mapInArrow(
        _identify(docs.sparkSession.sparkContext.broadcast(trie)), "doc_id long, held_out boolean, has_letter boolean, lang_pred string, score double")
    return found.select("doc_id", "held_out", F.when(F.col("has_letter"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
                        F.when(F.col("has_letter"), F.col("score")).otherwise(0.0).alias("score"))


def identify_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document; a fifth of them, by the checksum of their id, is held out of the training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return identify_languages(docs.withColumn("held", F.crc32(F.col("doc_id").cast("string")) % 5 == 0), "held")
