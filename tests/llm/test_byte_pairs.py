"""Encoding against the tiktoken library.  The texts are made up for the tests."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import regex

from tallyspark.llm import byte_pairs
from tallyspark.llm.words import slices

PARTS = ["'s", "'t", "'re", "'ve", "'ll", "'d", "'", "''", "'r", " ", "  ", "\n", "\r\n", "\t", " ", "　", "a", "Don", "é",
         "ß", "12", "٣", "½", "!", "…", "漢字", "🙂", "é", "-", "<|endoftext|>", "\x1c", "\x85", "re", "s", " ll"]


def _texts(seed, n):
    rng = random.Random(seed)
    return [None, "", " ", "'", "'s", "x'", "a 's", "x" * 5000] + [
        "".join(rng.choices(PARTS, k=rng.randrange(40))) for _ in range(n)]


@pytest.fixture(scope="module")
def tokenizer():
    return byte_pairs.Tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_pieces_equal_the_patterns_matches():
    texts = _texts(5, 4000)
    found = []
    for part in slices(pa.array(texts, pa.string()), 3000):
        starts, rows = byte_pairs.split_pieces(part)
        for a, b in zip(rows[:-1], rows[1:]):
            found.append([part.data[x:y].tobytes().decode() for x, y in zip(starts[a:b], starts[a + 1:b + 1])])
    assert found == [regex.findall(byte_pairs.PATTERN, t or "") for t in texts]


@pytest.mark.parametrize("common", [0, 20, 1 << 19])
def test_ids_equal_the_librarys_and_decode_to_the_text(spark, tokenizer, monkeypatch, common):
    monkeypatch.setattr(byte_pairs, "COMMON_PIECES", common)
    monkeypatch.setattr(byte_pairs, "COMMON_IN_BATCH", 2)
    rows = list(enumerate(_texts(6, 300)))
    rows += [rows[20], rows[20], (None, rows[21][1])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, ids string").repartition(4)
    found = byte_pairs.decode(byte_pairs.encode(docs, tokenizer), tokenizer).collect()
    library = tokenizer.encoding()
    expected = sorted((i if i is not None else -1, library.encode_ordinary(t or ""), (t or "").encode()) for i, t in rows)
    assert expected == sorted((r.doc_id if r.doc_id is not None else -1, np.frombuffer(r.ids, "<u4").tolist(), bytes(r.decoded)) for r in found)


def test_digests_and_empty_table(spark):
    docs = spark.createDataFrame([(1, None), (2, "a b")], "doc_id long, text string")
    found = {r.doc_id: r for r in byte_pairs.encoded_digests(docs).collect()}
    assert found[1].n_tokens == 0 and found[1].ids_sha256 == hashlib.sha256(b"").hexdigest()
    assert found[2].n_tokens == 2 and found[2].decoded_sha256 == hashlib.sha256(b"a b").hexdigest()
    assert byte_pairs.encoded_digests(docs.where("doc_id > 5")).count() == 0
