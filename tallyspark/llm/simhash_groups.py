"""Near duplicates by SimHash: 64-bit fingerprints that differ in at most four bits.

Fingerprints are cut into three segments.  If two differ in four bits or
fewer, one of the segments differs in at most one bit.  So every fingerprint
is listed once for each of its 64 bits: under the segment that holds the bit,
with the bit left out.  Two that link meet under at least one such variant.
An equality shuffle brings them together, and the task that holds a variant
verifies the whole fingerprints and passes on only enough links to keep each
group connected, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.graph import components
from tallyspark.llm.stored import stored

SHINGLE_WORDS = 4
HASH_SEED = 42
DIFFERING_BITS = 4
# Segments are the bits from each of these to the next.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
# Fingerprints of one variant that a task compares at a time; more are cut into blocks, every two of which meet.
BLOCK = 1 << 16
_SMALL = 16
_HASHES = 1 << 14


def fingerprint(text: bytes) -> int:
    """SimHash of a text's word shingles: a bit is 1 if it is set in over half of their hashes."""
    words = text.lower().split()  # on bytes: the letters A-Z, and space and the controls tab to carriage return
    if not words:
        return 0
    joined = b" ".join(words)
    size = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(size + 1) - 1
    starts = ends - size
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    starts, ends = starts[:n], ends[-n:]
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _HASHES):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED)
                           for a, b in zip(starts[at:at + _HASHES].tolist(), ends[at:at + _HASHES].tolist())], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary())
        found = np.fromiter((fingerprint(t.as_py() or b"") for t in texts), np.int64, len(texts))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found)], ["doc_id", "bits"])


def _near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= DIFFERING_BITS


def _spread(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the near fingerprints of one large variant: each is met once, from a neighbour met before."""
    left, ends, starts = bits, [], []
    while len(left):
        front, left = [left[0]], left[1:]
        while front and len(left):
            at = front.pop()
            near = _near(left, at)
            if near.any():
                met = left[near]
                front.extend(met)
                ends.append(met)
                starts.append(np.full(len(met), at))
                left = left[~near]
    return (np.concatenate(ends), np.concatenate(starts)) if ends else (bits[:0], bits[:0])


def near_links(variant: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links within each run of equal variants, enough to connect whatever is near."""
    cuts = np.flatnonzero(np.concatenate([[True], variant[1:] != variant[:-1], [True]]))
    sizes = np.diff(cuts)
    large = [_spread(bits[cuts[k]:cuts[k + 1]]) for k in np.flatnonzero(sizes > _SMALL)]
    keep = np.repeat((sizes > 1) & (sizes <= _SMALL), sizes)
    variant, bits = variant[keep], bits[keep]
    pairs = []
    for step in range(1, min(_SMALL, len(bits))):
        at = np.flatnonzero((variant[step:] == variant[:-step]) & _near(bits[step:], bits[:-step]))
        pairs.append(np.stack([at, at + step]))
    low, high = np.concatenate(pairs, axis=1) if pairs else np.zeros((2, 0), np.int64)
    first = np.arange(len(bits))
    while True:
        least = np.minimum(first[low], first[high])
        if (first[low] == least).all() and (first[high] == least).all():
            break
        np.minimum.at(first, low, least)
        np.minimum.at(first, high, least)
    moved = np.flatnonzero(first != np.arange(len(bits)))
    large.append((bits[moved], bits[first[moved]]))
    return tuple(np.concatenate(side) for side in zip(*large))


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Verify the sorted fingerprints of each variant, keeping an unfinished last run for the next batch."""
    variant, bits = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def links(stop: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(side) for side in near_links(variant[:stop], bits[:stop])], ["a", "b"])

    for batch in batches:
        variant = np.concatenate([variant, batch["variant"].to_numpy()])
        bits = np.concatenate([bits, batch["bits"].to_numpy()])
        if len(variant):
            stop = int(np.searchsorted(variant, variant[-1]))
            yield links(stop)
            variant, bits = variant[stop:], bits[stop:]
    if len(variant):
        yield links(len(variant))


def _segment(bit: str) -> tuple[str, str]:
    """SQL for the segment that holds a bit: how far to shift it down, and its mask."""
    start = "CASE " + " ".join(f"WHEN {bit} < {s + n} THEN {s}" for s, n in SEGMENTS) + " END"
    mask = "CASE " + " ".join(f"WHEN {bit} < {s + n} THEN {(1 << n) - 1}L" for s, n in SEGMENTS) + " END"
    return start, mask


def _variant() -> str:
    """SQL for a variant: the number of the bit left out, and the rest of its segment."""
    start, mask = _segment("bit")
    return f"shiftleft(CAST(bit AS BIGINT), 22) | (shiftrightunsigned(bits & ~shiftleft(1L, bit), {start}) & {mask})"


def variants(distinct: DataFrame) -> DataFrame:
    """Each fingerprint under its 64 variants."""
    return (distinct.select("bits", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit"))
            .select("bits", F.expr(_variant()).alias("variant")))


def _large_variants(distinct: DataFrame) -> DataFrame:
    """Variants that may hold more than a block of fingerprints, and into how many blocks to cut them.

    A variant joins two values of a segment.  Where neither occurs in over half
    a block of fingerprints, the variant fits one; so three counts a
    fingerprint settle it instead of 64.
    """
    start, mask = _segment("first")
    in_place = f"shiftleft(shiftrightunsigned(bits, {start}) & {mask}, {start})"
    common = (distinct.select("bits", F.explode(F.array(*[F.lit(s) for s, _ in SEGMENTS])).alias("first"))
              .groupBy("first", F.expr(in_place).alias("value")).agg(F.count("*").alias("n")).where(F.col("n") > BLOCK // 2))
    ends = "CASE " + " ".join(f"WHEN first = {s} THEN {s + n - 1}" for s, n in SEGMENTS) + " END"
    return (common.select(F.col("value").alias("bits"), "n", F.explode(F.expr(f"sequence(first, {ends})")).alias("bit"))
            .groupBy(F.expr(_variant()).alias("variant")).agg(F.ceil((F.sum("n") + BLOCK // 2) / BLOCK).alias("n_blocks")))


def _links(distinct: DataFrame) -> DataFrame:
    """Links between distinct fingerprints, enough to connect each group."""
    large = stored(_large_variants(distinct), "large-variants")  # stored, so that Spark knows how small it is
    block = F.pmod(F.xxhash64("bits"), F.col("n_blocks"))
    others = F.expr("filter(sequence(0L, n_blocks - 1), other -> other <> block)")
    placed = (variants(distinct).join(large, "variant", "left")
              .withColumn("block", F.coalesce(block, F.lit(0)))
              .withColumn("other", F.explode(F.when(F.col("n_blocks") > 1, others).otherwise(F.array(F.lit(0).cast("long")))))
              .select("variant", "bits", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    # A variant that is cut has a number of its own for every two blocks; the hash cannot meet a whole variant, which is small.
    run = F.when(F.col("high") > 0, F.xxhash64("variant", "low", "high")).otherwise(F.col("variant"))
    return (placed.select(run.alias("variant"), "bits").repartition("variant").sortWithinPartitions("variant", "bits")
            .mapInArrow(_link, "a long, b long"))


def simhash_groups(docs: DataFrame) -> DataFrame:
    """The SimHash fingerprint of each text and the group of near fingerprints that it belongs to.

    Returns a row for each row of ``docs``: doc_id, fingerprint (16 hexadecimal
    digits) and component_id, the smallest doc_id reachable by links, itself
    included.  Texts are lower-cased (A-Z); shingles have four words, and a
    shorter text is a single one.  A text that is null or has no word has the
    fingerprint zero, which links like any other.  Repeated rows share a group.
    A row without doc_id takes part and gets its group's smallest doc_id, or
    null if the group has none.  Other columns are not used.
    """
    prints = stored(docs.select("doc_id", "text").mapInArrow(_fingerprints, "doc_id long, bits long"), "fingerprints")
    distinct = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("smallest")), "distinct-fingerprints")
    joined = components(_links(distinct))
    groups = distinct.join(joined, F.col("bits") == F.col("node"), "left").select(
        "bits", "smallest", F.coalesce("component", "bits").alias("component"))
    smallest = groups.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = stored(groups.join(smallest, "component").select("bits", "component_id"), "simhash-groups")
    return prints.join(named, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def group_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its fingerprint and group."""
    return simhash_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
