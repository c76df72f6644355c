"""Byte-level BPE encoding and decoding of whole texts, each distinct piece encoded once.

The split pattern cuts a text into pieces, and each piece is encoded on its
own, so equal pieces get equal ids wherever they stand.  The job therefore

1. brings equal pieces of all texts together in a shuffle,
2. encodes each distinct piece once,
3. joins the ids back to the pieces' positions, and
4. puts every text's ids together by position.

The most frequent pieces, at most COMMON_PIECES of them, make up most of any
text.  They are counted and encoded first, and their ids are broadcast.  While
the texts are read, each common piece becomes its number by frequency, which
packs tightly.  Each other piece travels through the shuffle with its text's
key and its position.

A null text is encoded as an empty one.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.frequent import frequency_floor
from tallyspark.llm.words import HashIndex, Texts, cut, slices, span_hashes

#: The split pattern published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
COMMON_PIECES = 1 << 19
#: Only pieces found so often in one batch of texts are counted as candidates for the broadcast.
COMMON_IN_BATCH = 2
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
#: Ids and decoded bytes are made for so many texts at a time, since they take several times the room of what they are made from.
TEXTS_AT_ONCE = 500
#: Between the steps, ids take two bytes each where the vocabulary allows.
_WIDE = 0x10000


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The pattern's character class of every code point."""
    found = np.full(0x110000, _OTHER, np.uint8)
    points = "".join(map(chr, range(0xD800))) + " " * 0x800 + "".join(map(chr, range(0xE000, 0x110000)))
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\s+")):
        for m in regex.finditer(pattern, points):
            found[m.start():m.end()] = kind
    return found


def _byte_classes(data: np.ndarray) -> np.ndarray:
    """The class of the character that each byte of UTF-8 text belongs to."""
    kinds = _classes()
    found = kinds[data]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        first = data[lead].astype(np.int32)
        size = 2 + (first >= 0xE0) + (first >= 0xF0)
        point = first & (0x7F >> size)
        for k in range(1, 4):
            more = size > k
            point[more] = (point[more] << 6) | (data[lead[more] + k] & 0x3F)
        kind = kinds[point]
        for k in range(4):
            found[lead[size > k] + k] = kind[size > k]
    return found


def split_pieces(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Where the pattern's pieces start, with the end of the data appended, and the piece that each row starts with."""
    data, size = texts.data, len(texts.data)
    if not size:
        return np.zeros(1, np.int64), np.zeros(len(texts.offsets), np.int64)
    kind = _byte_classes(data)
    head = np.append((data & 0xC0) != 0x80, True)  # first byte of a character
    row = np.zeros(size + 1, bool)
    row[texts.offsets] = True
    change = row.copy()
    change[1:size] |= kind[1:] != kind[:-1]
    start = change.copy()

    # White space before another class: its last character stands alone, and a plain space joins what follows.
    after = np.flatnonzero(change[1:size] & ~row[1:size] & (kind[:-1] == _SPACE)) + 1
    last = after - 1
    while (inside := ~head[last]).any():
        last[inside] -= 1
    start[last] = True
    start[after[data[last] == 0x20]] = False

    # A contraction that begins a piece ends after its letters.
    follow = np.concatenate([data, np.zeros(3, np.uint8)])
    quote = np.flatnonzero((data == ord("'")) & start[:size])
    one, two = follow[quote + 1], follow[quote + 2]
    room = np.append(texts.offsets, size)[np.searchsorted(texts.offsets, quote, "right")] - quote
    short = np.isin(one, list(b"stmd")) & (room > 1)
    long = (((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))) & (room > 2)
    for found, length in ((quote[short], 2), (quote[long], 3)):
        start[found + 1] = False
        start[found + length] = True
    start[size] = True
    starts = np.flatnonzero(start)
    return starts, np.searchsorted(starts, texts.offsets)


class Tokenizer:
    """Ranks of a ``.tiktoken`` file, as a value that tasks can receive."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}

    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    def id_type(self) -> np.dtype:
        return np.dtype("<u2" if max(self.ranks.values(), default=0) < _WIDE else "<u4")


def _frequent_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct pieces of each batch that occur often enough in it, with counts."""
    for batch in batches:
        found = []
        for texts in slices(batch["text"]):
            starts, _ = split_pieces(texts)
            hashes, first, n = np.unique(span_hashes(texts.data, starts[:-1], starts[1:]), return_index=True, return_counts=True)
            found.append((hashes, n, cut(texts.data, starts[first], starts[first + 1])))
        if found:
            hashes, first, place = np.unique(np.concatenate([f[0] for f in found]), return_index=True, return_inverse=True)
            n = np.bincount(place, np.concatenate([f[1] for f in found])).astype(np.int64)
            often = n >= COMMON_IN_BATCH
            pieces = pa.chunked_array([f[2] for f in found]).take(pa.array(first[often])).combine_chunks()
            yield pa.RecordBatch.from_arrays([pieces, pa.array(n[often])], ["piece", "n"])


def _encode_pieces(tokenizer, kept: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, kind = tokenizer.value.encoding(), tokenizer.value.id_type()
        for batch in batches:
            pieces = batch["piece"].dictionary_encode()
            ids = pa.array([np.array(encoding.encode_ordinary(p.decode()), kind).tobytes() for p in pieces.dictionary.to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), ids.take(pieces.indices)], [*kept, "ids"])
    return run


def _encode_placed(tokenizer):
    """The ids of each piece behind its position in four bytes, highest first, so that they sort by position."""
    encode_batches = _encode_pieces(tokenizer, ["row_key", "position"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in encode_batches(batches):
            position = pa.array(batch["position"].to_numpy().astype(">u4").view("V4").tolist(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch["row_key"], pc.binary_join_element_wise(position, batch["ids"], b"")], ["row_key", "ids"])
    return run


class _CommonPieces:
    """Ids of the broadcast pieces, numbered by frequency from 1 on; 0 is the number of every other piece."""

    def __init__(self, rows: pa.Table, kind: np.dtype):
        rows = rows.sort_by([("n", "descending"), ("piece", "ascending")])
        pieces = rows["piece"].combine_chunks().cast(pa.large_binary())
        pieces = pieces.chunk(0) if isinstance(pieces, pa.ChunkedArray) else pieces
        text = next(slices(pieces, 1 << 62), Texts(0, np.zeros(0, np.uint8), np.zeros(1, np.int64)))
        hashes = span_hashes(text.data, text.offsets[:-1], text.offsets[1:])
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.number = np.append(order + 1, 0).astype("<u4")
        ids = rows["ids"].to_pylist()
        self.length = np.array([0] + [len(i) // kind.itemsize for i in ids], np.int32)
        self.offset = np.cumsum(self.length) - self.length
        self.ids = np.append(np.frombuffer(b"".join(ids), kind), 0).astype(kind)

    def index(self) -> HashIndex:
        return HashIndex(self.hashes)


def _find_rare(common):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pieces outside the common ones, with their text's key and their position."""
        index = common.value.index()
        for batch in batches:
            keys = batch["row_key"].to_numpy()
            for texts in slices(batch["text"]):
                starts, rows = split_pieces(texts)
                rare = np.flatnonzero(index.find(span_hashes(texts.data, starts[:-1], starts[1:])) < 0)
                row = np.searchsorted(rows, rare, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[texts.first_row + row]), pa.array(rare - rows[row]), cut(texts.data, starts[rare], starts[rare + 1])],
                    ["row_key", "position", "piece"])
    return run


def _place_common(common):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The numbers of each text's pieces, compressed with all lowest bytes first, then all second ones, and so on."""
        table, codec = common.value, pa.Codec("zstd", compression_level=3)
        index = table.index()
        for batch in batches:
            size, packed = [], []
            for texts in slices(batch["text"]):
                starts, rows = split_pieces(texts)
                number = table.number[index.find(span_hashes(texts.data, starts[:-1], starts[1:]))]
                by_byte = number.view(np.uint8).reshape(-1, 4)
                size.append(np.diff(rows))
                packed += [codec.compress(by_byte[a:b].T.tobytes(), asbytes=True) for a, b in zip(rows[:-1], rows[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["row_key"], pa.array(np.concatenate([np.zeros(0, np.int64), *size])), pa.array(packed, pa.binary())],
                ["doc_id", "row_key", "n_pieces", "pieces"])
    return run


def _few_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)


def _put_together(common, kind: np.dtype):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each text's ids: those of its common pieces, and between them the joined ids of the others, in the order of their positions."""
        table, codec = common.value, pa.Codec("zstd")
        for batch in _few_texts(batches):
            done = []
            for size, packed, rare in zip(batch["n_pieces"].to_pylist(), batch["pieces"].to_pylist(), batch["rare"]):
                by_byte = np.frombuffer(codec.decompress(packed, size * 4), np.uint8).reshape(4, size)
                number = np.ascontiguousarray(by_byte.T).view("<u4").ravel()
                length, other = table.length[number], number == 0
                parts = [part[4:] for part in rare.values.to_pylist()] if rare.is_valid else []
                length[other] = [len(p) // kind.itemsize for p in parts]
                ends = np.cumsum(length)
                at = np.arange(ends[-1] if size else 0) + np.repeat(table.offset[number] - ends + length, length)
                ids = table.ids.take(at, mode="clip")
                ids[np.repeat(other, length)] = np.frombuffer(b"".join(parts), kind)
                done.append(ids.astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(done, pa.binary())], ["doc_id", "ids"])
    return run


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """``doc_id`` and ``ids`` of each row; the ids are little-endian unsigned 32-bit integers, one after the other.

    Repeated rows are each encoded; a missing doc_id stays null.  Other columns are not used.
    """
    context, kind = docs.sparkSession.sparkContext, tokenizer.id_type()
    shared = context.broadcast(tokenizer)
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    counts = (texts.select("text").mapInArrow(_frequent_pieces, "piece binary, n long")
              .groupBy("piece").agg(F.sum("n").alias("n")).checkpoint())
    frequent = (counts.where(F.col("n") >= frequency_floor(counts, "n", COMMON_PIECES))
                .mapInArrow(_encode_pieces(shared, ["piece", "n"]), "piece binary, n long, ids binary").toArrow())
    common = context.broadcast(_CommonPieces(frequent, kind))
    rare = (texts.select("row_key", "text").mapInArrow(_find_rare(common), "row_key long, position long, piece binary")
            .repartition("piece").sortWithinPartitions("piece")
            .mapInArrow(_encode_placed(shared), "row_key long, ids binary")
            .groupBy("row_key").agg(F.sort_array(F.collect_set("ids")).alias("rare")))
    placed = texts.mapInArrow(_place_common(common), "doc_id long, row_key long, n_pieces long, pieces binary")
    return (placed.join(rare, "row_key", "left").select("doc_id", "n_pieces", "pieces", "rare")
            .mapInArrow(_put_together(common, kind), "doc_id long, ids binary"))


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``decoded``, the bytes that the ids stand for, by a join with the table of each id's bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_id = {rank: piece for piece, rank in shared.value.ranks.items()}
        for batch in _few_texts(batches):
            decoded = [b"".join(map(by_id.__getitem__, np.frombuffer(ids, "<u4").tolist())) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded binary")


def encoded_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of each document, and digests of its ids and of the text decoded from them."""
    tokenizer = Tokenizer(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return decode(encode(docs, tokenizer), tokenizer).select(
        "doc_id", F.floor(F.length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document, decode it again and return digests of both."""
    return encoded_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"))
