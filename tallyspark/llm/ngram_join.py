"""Jaccard self-join of documents on word n-grams, exact, with connected groups.

Two documents link when their sets of distinct 5-word shingles have a Jaccard
similarity of at least 0.8.  The join never compares all pairs:

1. Documents with equal sets are one set from here on.
2. A set that links has at least 80 % of its shingles in other sets.  A fixed
   share of the hash space shows which sets cannot reach that, and most
   documents end here; the full shingles of the others decide the rest.
3. Shingles are put in one global order, rarest first.  Two linked sets share
   a shingle among the first few of each, so sets that meet there, directly
   or through others, form a cluster, and links never leave a cluster.
4. Each cluster is stored as a prefix tree of the ordered sets.  Queries walk
   the tree together, sharing the overlap of common paths, and leave a
   subtree once they have missed more shingles than a link allows.  A large
   cluster is cut into blocks, and every two blocks meet in a task.

Shingles and sets are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.graph import components
from tallyspark.llm.stored import stored
from tallyspark.llm.words import shingles, slices, split_words

SHINGLE_WORDS = 5
PERCENT = 80
SAMPLED = 0.3
BLOCK_SHINGLES = 1 << 17
#: Bits of the sieve that picks texts for the second reading; it is broadcast, so its size is fixed (8 MB).
SIEVE_BITS = 1 << 26
_MATRIX_CELLS = 1 << 23


def _distinct_sets(text: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each row."""
    for texts in slices(text):
        hashes, bounds = shingles(split_words(texts), SHINGLE_WORDS)
        for i in range(len(texts)):
            found = np.sort(hashes[bounds[i]:bounds[i + 1]])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) else found


def _set_id(shingle_set: np.ndarray) -> int:
    weights = (shingle_set >> np.uint64(7)) | np.uint64(1)
    return int((np.bitwise_xor.reduce(shingle_set * weights) + shingle_set.sum()).astype(np.int64)) if len(shingle_set) else 0


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and set id of each document."""
    for batch in batches:
        about = [(len(found), _set_id(found)) for found in _distinct_sets(batch["text"])]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["row_key"], *(pa.array([a[k] for a in about], pa.int64()) for k in range(2))],
            ["doc_id", "row_key", "n_shingles", "set_id"])


def _sample_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each distinct shingle of each document within the sampled share of the hash space."""
    limit = np.uint64(int(SAMPLED * 2**64))
    for batch in batches:
        for texts in slices(batch["text"]):
            sets = list(_distinct_sets(batch["text"].slice(texts.first_row, len(texts))))
            sampled = [found[:np.searchsorted(found, limit)] for found in sets]
            ids = np.repeat(np.array([_set_id(found) for found in sets], np.int64), [len(s) for s in sampled])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.concatenate(sampled).view(np.int64))], ["set_id", "shingle"])


def _list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each distinct shingle of each document."""
    for batch in batches:
        for found in _distinct_sets(batch["text"]):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(found), _set_id(found))), pa.array(found.view(np.int64)),
                 pa.array(np.full(len(found), len(found)))], ["set_id", "shingle", "n_shingles"])


def tree_links(queries: list[np.ndarray], query_sizes: np.ndarray, stored: list[np.ndarray],
               stored_sizes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each stored set, the queries that it links with, found by a walk over the stored sets' prefix tree.

    Sets are ascending arrays of ranks in the global order.  The sizes are the
    full sizes; ranks that occur in one set only may be left out of the arrays.
    """
    width = 1 + max((int(s[-1]) for s in [*queries, *stored] if len(s)), default=0)
    has = np.zeros((len(queries), width), bool)
    for q, ranks in enumerate(queries):
        has[q, ranks] = True
    upto = np.cumsum(has, axis=1, dtype=np.int32)
    may_miss = upto[:, -1] - -(-PERCENT * query_sizes // 100)
    order = sorted(range(len(stored)), key=lambda k: stored[k].astype(">u4").tobytes())
    depth = max((len(s) for s in stored), default=0)
    overlap = np.zeros((len(queries), depth + 1), np.int32)
    left_at = np.where(may_miss >= 0, depth + 1, 0)
    before = np.zeros(0, np.int64)
    for k in order:
        path = stored[k]
        shared = min(len(path), len(before))
        differ = np.flatnonzero(path[:shared] != before[:shared])
        shared = int(differ[0]) if len(differ) else shared
        before = path
        walking = np.flatnonzero(left_at > shared)
        left_at[walking] = depth + 1
        at = shared
        while at < len(path) and len(walking):
            step = path[at:at + 64]
            met = overlap[walking, at][:, None] + np.cumsum(has[walking[:, None], step], axis=1, dtype=np.int32)
            overlap[walking, at + 1:at + 1 + len(step)] = met
            missed = upto[walking[:, None], step] - met > may_miss[walking][:, None]
            gone = missed.any(axis=1)
            left_at[walking[gone]] = at + 1 + missed[gone].argmax(axis=1)
            walking = walking[~gone]
            at += len(step)
        common = overlap[walking, len(path)]
        linked = walking[100 * common >= PERCENT * (query_sizes[walking] + stored_sizes[k] - common)]
        if len(linked):
            yield k, linked


def _compare_blocks(group: pa.Table) -> pa.Table:
    """Links between two blocks of a cluster: for each set its number of links and the smallest set joined with it."""
    ids = group["set_id"].to_numpy()
    sizes = group["n_shingles"].to_numpy()
    shingle, count = (group[c].combine_chunks().flatten().to_numpy() for c in ("shingles", "counts"))
    ends = np.concatenate([[0], np.cumsum(group["shingles"].combine_chunks().value_lengths().to_numpy())])
    _, first, at = np.unique(shingle, return_index=True, return_inverse=True)
    rank = np.empty(len(first), np.int64)
    rank[np.lexsort((shingle[first], count[first]))] = np.arange(len(first))
    ranks = rank[at]
    sets = [ranks[ends[i]:ends[i + 1]] for i in range(len(ids))]
    block, low, high = (group[c].to_numpy() for c in ("block", "low", "high"))
    asking, stored = np.flatnonzero(block == low), np.flatnonzero(block == high)
    links, parent = np.zeros(len(ids), np.int64), np.arange(len(ids))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    step = max(1, _MATRIX_CELLS // max(1, len(first)))
    for start in range(0, len(asking), step):
        part = asking[start:start + step]
        for k, found in tree_links([sets[i] for i in part], sizes[part], [sets[i] for i in stored], sizes[stored]):
            other, near = stored[k], part[found]
            near = near[near != other]
            links[other] += len(near)
            if low[0] != high[0]:
                links[near] += 1
            for i in near:
                a, b = root(i), root(other)
                if a != b:
                    parent[max(a, b, key=ids.__getitem__)] = min(a, b, key=ids.__getitem__)
    return pa.table({"set_id": ids, "joined": ids[[root(i) for i in range(len(ids))]], "n_links": links})


def jaccard_groups(docs: DataFrame) -> DataFrame:
    """Link near-equal documents and name their groups.

    Returns a row for each row of ``docs``, with ``doc_id``, ``n_shingles``
    (size of its set), ``component_id`` (smallest doc_id reachable by links,
    itself included), ``n_links`` (other distinct sets it links with),
    ``row_key`` (a hash of id and text) and ``group_key``, which names the group
    even where ids are missing or repeated, and is null for an empty set.
    Letters A-Z count as lower case.  A text of one to four words is a single
    shingle.  A text that is null or has no word has an empty set and links
    with nothing.  Repeated rows link with each other and stay separate rows.
    A row without doc_id takes part, and gets the smallest doc_id of its group,
    or null if the group has none.  Other columns of ``docs`` are not used.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    about = stored(texts.mapInArrow(
        _describe, "doc_id long, row_key long, n_shingles long, set_id long"), "shingle-sets")
    sets = stored(about.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("smallest"), F.min("row_key").alias("row_key"), F.max("n_shingles").alias("n_shingles")), "distinct-sets")
    clusters = _clusters(_shared_shingles(texts, sets))
    links = _links(clusters)
    joined = components(links.select(F.col("set_id").alias("a"), F.col("joined").alias("b")))
    groups = (sets.join(joined, F.col("set_id") == F.col("node"), "left")
              .select("set_id", "smallest", F.coalesce("component", "set_id").alias("component")))
    smallest = groups.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = (groups.join(smallest, "component").join(links.groupBy("set_id").agg(F.sum("n_links").alias("n_links")), "set_id", "left")
             .select("set_id", "component_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.col("component").alias("group_key")).checkpoint())
    return (about.join(named, "set_id", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
                    F.when(F.col("n_shingles") == 0, 0).otherwise(F.col("n_links")).alias("n_links"), "row_key", "group_key"))


def _sifted(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts whose row_key is among the wanted ones, and a few others, without moving any text.

    The wanted keys are marked in a bitmap of fixed size.  The more there are, the more others pass.
    """
    slot = F.pmod("row_key", F.lit(SIEVE_BITS))
    page, bit = F.shiftright(slot, 15).alias("page"), slot.bitwiseAND(32767)
    sieve = wanted.groupBy(page).agg(F.bitmap_construct_agg(bit).alias("marks")).checkpoint()
    byte = F.conv(F.hex(F.expr("substring(marks, CAST(bit DIV 8 AS INT) + 1, 1)")), 16, 10).cast("int")
    return (texts.select("*", page, bit.alias("bit")).join(F.broadcast(sieve), "page").withColumn("byte", byte)
            .where("getbit(byte, CAST(bit % 8 AS INT)) = 1").select(*texts.columns))


def _shared_shingles(texts: DataFrame, sets: DataFrame) -> DataFrame:
    """Sets that may link, each with its shingles that other sets hold too, in the global order."""
    lonely = (texts.select("text").mapInArrow(_sample_shingles, "set_id long, shingle long").groupBy("shingle")
              .agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("other")).where("set_id = other")
              .groupBy("set_id").agg(F.count("*").alias("n_lonely")))
    maybe = (sets.join(lonely, "set_id", "left")
             .where(100 * F.coalesce("n_lonely", F.lit(0)) <= (100 - PERCENT) * F.col("n_shingles")).select("row_key"))
    rows = stored(_sifted(texts, maybe).select("text").mapInArrow(_list_shingles, "set_id long, shingle long, n_shingles long"), "shingles")
    # Copies that pass the sieve repeat a set, so a shingle is shared only if two different sets hold it.
    counts = (rows.groupBy("shingle").agg(F.count("*").alias("n_sets"), F.min("set_id").alias("low"), F.max("set_id").alias("high"))
              .where("low < high").select("shingle", "n_sets").checkpoint())
    return (rows.join(counts, "shingle").groupBy("set_id", "n_shingles")
            .agg(F.sort_array(F.collect_set(F.struct("n_sets", "shingle"))).alias("ordered"))
            .where(100 * F.size("ordered") >= PERCENT * F.col("n_shingles"))
            .select("set_id", "n_shingles", F.col("ordered.shingle").alias("shingles"), F.col("ordered.n_sets").cast("array<int>").alias("counts"))
            .checkpoint())


def _clusters(ordered: DataFrame) -> DataFrame:
    """Give sets whose leading shingles meet the same cluster."""
    needed = F.ceil(PERCENT * F.col("n_shingles") / 100).cast("int")
    leading = ordered.select("set_id", F.explode(F.slice("shingles", F.lit(1), F.size("shingles") - needed + 1)).alias("shingle")).checkpoint()
    meeting = (leading.groupBy("shingle").agg(F.min("set_id").alias("b"), F.max("set_id").alias("other"))
               .where("b < other").select("shingle", "b").checkpoint())
    # Stored, so that Spark knows its size: the lists of shingles need not move to meet a small table.
    found = stored(components(leading.join(meeting, "shingle").select(F.col("set_id").alias("a"), "b")), "clusters")
    return ordered.join(found.withColumnRenamed("node", "set_id"), "set_id").withColumnRenamed("component", "cluster").checkpoint()


def _links(clusters: DataFrame) -> DataFrame:
    """Compare the sets of each cluster, block by block."""
    blocks = stored(clusters.groupBy("cluster").agg(F.ceil(F.sum(F.size("shingles")) / BLOCK_SHINGLES).alias("n_blocks"))
                    .where("n_blocks > 1"), "large-clusters")
    placed = (clusters.join(blocks, "cluster", "left").withColumn("n_blocks", F.coalesce("n_blocks", F.lit(1).cast("long")))
              .withColumn("block", F.pmod(F.xxhash64("set_id"), "n_blocks"))
              .withColumn("against", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
              .select("cluster", "set_id", "n_shingles", "shingles", "counts", "block",
                      F.least("block", "against").alias("low"), F.greatest("block", "against").alias("high")))
    # Dealt anew: the join left all blocks of a cluster in one partition, and grouping alone would keep them there.
    return placed.repartition("cluster", "low", "high").groupBy("cluster", "low", "high").applyInArrow(
        _compare_blocks, "set_id long, joined long, n_links long").checkpoint()


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the group of near-equal documents that it belongs to."""
    return jaccard_groups(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("row_key", "group_key")
