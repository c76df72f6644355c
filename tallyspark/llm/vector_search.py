"""Exact top-k search by inner product over integer vectors, one term at a time.

A vector is a sparse row: its non-zero components are terms with weights.  A
task holds a block of stored vectors as postings per term, and a block of
queries.  For each term, the weights of the queries that have it are added
into a dense array of scores at the places that the postings name.  The
block's best scores are picked by partition, and the blocks' results merged.
Every query meets every stored vector; both kinds of block have a fixed size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

QUERY_BLOCK, STORED_BLOCK = 4096, 16384
_QUERIES_AT_ONCE = 256


def _sparse(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and weight of every non-zero component."""
    lists = rows["weights"].combine_chunks()
    size = lists.value_lengths().to_numpy(zero_copy_only=False)
    weight = lists.flatten().to_numpy()
    row = np.repeat(np.arange(len(size)), size)
    term = np.arange(len(weight)) - np.repeat(np.cumsum(size) - size, size)
    kept = weight != 0
    return row[kept], term[kept], weight[kept]


def _best_of_blocks(k: int):
    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("vec_id")
        asking, stored = (group.filter(group["is_query"] if flag else pc.invert(group["is_query"])) for flag in (True, False))
        query_ids, ids = asking["vec_id"].to_numpy(), stored["vec_id"].to_numpy()
        found = [], [], []
        if len(ids):
            row, term, weight = _sparse(stored)
            order = np.argsort(term, kind="stable")
            row, weight, terms = row[order], weight[order], term[order]
            ask_row, ask_term, ask_weight = _sparse(asking)
            width = int(max(terms.max(initial=-1), ask_term.max(initial=-1))) + 1
            first = np.searchsorted(terms, np.arange(width + 1))
            for start in range(0, len(query_ids), _QUERIES_AT_ONCE):
                size = min(_QUERIES_AT_ONCE, len(query_ids) - start)
                here = (ask_row >= start) & (ask_row < start + size)
                queries = np.zeros((width, size), np.int64)
                queries[ask_term[here], ask_row[here] - start] = ask_weight[here]
                scores = np.zeros((len(ids), size), np.int64)
                for t in np.flatnonzero(queries.any(axis=1)):
                    posting = slice(first[t], first[t + 1])
                    scores[row[posting]] += weight[posting, None] * queries[t]
                for q, own in enumerate(np.ascontiguousarray(scores.T)):
                    others = np.flatnonzero(ids != query_ids[start + q])
                    own = own[others]
                    if len(own) > k:
                        least = np.partition(own, len(own) - k)[len(own) - k]
                        above = np.flatnonzero(own > least)
                        level = np.flatnonzero(own == least)[:k - len(above)]
                        best = np.concatenate([above, level])
                    else:
                        best = np.arange(len(own))
                    found[0].append(np.full(len(best), query_ids[start + q]))
                    found[1].append(ids[others[best]])
                    found[2].append(own[best])
        columns = [np.concatenate([*c, np.zeros(0, np.int64)]).astype(np.int64) for c in found]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))
    return run


def top_matches(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` stored vectors with the highest inner product for each query, ties to the smaller id.

    ``vectors`` has ``vec_id`` and ``weights``, an array of whole numbers;
    ``is_query`` marks the rows that ask.  Returns ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score``.  A vector never matches its own id.  Rows
    without an id or weights take no part; of rows with one id, the smallest
    vector counts.  Where vectors differ in length, missing components are 0.
    """
    rows = (vectors.where("vec_id IS NOT NULL AND weights IS NOT NULL").withColumn("asks", F.coalesce(is_query, F.lit(False)))
            .groupBy("vec_id").agg(F.min("weights").alias("weights"), F.max("asks").alias("asks")).checkpoint())
    stored, queries = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = -(-stored // STORED_BLOCK) or 1, -(-queries // QUERY_BLOCK) or 1

    def placed(frame: DataFrame, own: str, n_own: int, other: str, n_other: int, flag: bool) -> DataFrame:
        return (frame.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n_own)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))))
                .select("query_block", "block", "vec_id", "weights", F.lit(flag).alias("is_query")))

    meeting = placed(rows, "block", blocks, "query_block", query_blocks, False).union(
        placed(rows.where("asks"), "query_block", query_blocks, "block", blocks, True))
    best = meeting.groupBy("query_block", "block").applyInArrow(_best_of_blocks(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, with components scaled by 64 and rounded down."""
    table = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    weights = F.when(usable, F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)))
    return top_matches(table.select("vec_id", weights.alias("weights")), F.col("vec_id") % 20 == 0, 20)
