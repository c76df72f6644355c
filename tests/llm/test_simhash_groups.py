"""SimHash groups against a comparison of all pairs.  The documents are made up for the tests."""

import random
import re

import numpy as np
import pytest
import xxhash

from tallyspark.llm import simhash_groups as sg


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows):
    prints = [(i, plain_fingerprint(t)) for i, t in rows]
    group = {i: i for i, _ in prints}
    moved = True
    while moved:
        moved = False
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= 4 and group[i] < group[j]:
                    group[j], moved = group[i], True
    return sorted((i, f"{f:016x}", group[i]) for i, f in prints)


def documents(seed, n):
    rng = random.Random(seed)
    texts = [None, "", " \t\n", "ONE two", "one  two", "Ünd ÉÉ ß", "a b c d", "a b c d e", "w " * 5000]
    for _ in range(n):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([5, 40, 300]))]
        for _ in range(rng.choice([1, 2, 12])):
            texts.append(" ".join(w if rng.random() > 0.01 else "changed" for w in base))
    rng.shuffle(texts)
    return list(enumerate(texts, 10))


@pytest.mark.parametrize("block", [1 << 16, 12])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(sg, "BLOCK", block)
    rows = documents(block, 25)
    found = sg.simhash_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert sorted(map(tuple, found.collect())) == plain_groups(rows)


def test_every_near_pair_shares_a_variant(spark):
    rng = random.Random(2)
    bits = [rng.getrandbits(64) for _ in range(40)]
    near = [b ^ sum(1 << k for k in rng.sample(range(64), 4)) for b in bits]
    frame = spark.createDataFrame([(int(np.uint64(b).view(np.int64)),) for b in bits + near], "bits long")
    met = {}
    for row in sg.variants(frame).collect():
        met.setdefault(row.bits % 2**64, set()).add(row.variant)
    assert all(met[a] & met[b] for a, b in zip(bits, near))
    assert {len(found) for found in met.values()} == {64}


def test_links_connect_runs_of_any_size():
    rng = np.random.default_rng(3)
    for size in (1, 2, 5, 16, 17, 300):
        bits = rng.choice(np.int64([0, 1, 3, 7, 15, 255, 2**40 - 1, 2**40 - 4]), size) ^ rng.integers(0, 4, size)
        found = set(zip(*(side.tolist() for side in sg.near_links(np.zeros(size, np.int64), bits))))
        assert _joined(bits.tolist(), found) == _joined(bits.tolist(), {
            (a, b) for a in bits.tolist() for b in bits.tolist() if (a ^ b).bit_count() <= 4})


def _joined(bits, links):
    group = {b: b for b in bits}
    for _ in bits:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_repeated_rows_missing_ids_and_clashing_columns(spark):
    schema = "doc_id long, text string, bits string, component string"
    assert sg.simhash_groups(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b c d e f", "", ""), (1, "a b c d e f", "", ""), (None, "a b c d e f", None, None), (None, "z", "", "")]
    found = sg.simhash_groups(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 1), (1, 1), (1, 1)]
