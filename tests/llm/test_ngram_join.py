"""The Jaccard join against a comparison of all pairs.  The documents are made up for the tests."""

import random
import re

from tallyspark.llm import ngram_join


def _set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _expected(rows):
    sets = [(i, _set(t)) for i, t in rows]
    group = {i: i for i, _ in sets}
    linked = [(a, b) for a, x in sets for b, y in sets if a < b and x and y and 100 * len(x & y) >= 80 * len(x | y)]
    moved = True
    while moved:
        moved = False
        for a, b in linked:
            low = min(group[a], group[b])
            moved |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return sorted((i, len(s), group[i]) for i, s in sets)


def _edited(rng, words, share):
    return [rng.choice("abcdefgh") * 3 if rng.random() < share else w for w in words]


def _documents(seed, n_groups=25):
    rng = random.Random(seed)
    passage = [f"p{i}" for i in range(30)]
    texts = [None, "", " \n\t", "One", "one", "one two three", "ONE two  three", "x " * 400, "x " * 7]
    for g in range(n_groups):
        base = [f"w{rng.randrange(4000)}" for _ in range(rng.choice([4, 5, 6, 12, 60, 300]))]
        base = base + passage if g % 3 == 0 else base
        texts += [" ".join(_edited(rng, base, rng.choice([0, 0.01, 0.03, 0.05]))) for _ in range(rng.choice([1, 2, 9]))]
    rng.shuffle(texts)
    return list(enumerate(texts, 10))


def _found(frame):
    return sorted((r.doc_id, r.n_shingles, r.component_id) for r in frame.collect())


def test_groups_equal_those_of_all_pairs(spark):
    rows = _documents(1)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert _found(ngram_join.jaccard_groups(docs)) == _expected(rows)


def test_large_cluster_is_compared_block_by_block(spark, monkeypatch):
    rng = random.Random(3)
    base = [f"w{i}" for i in range(120)]
    rows = [(i, " ".join(_edited(rng, base, 0.02))) for i in range(60)]
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", 1000)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = ngram_join.jaccard_groups(docs)
    assert _found(found) == _expected(rows)
    sets = [_set(t) for _, t in rows]
    distinct = set(map(frozenset, sets))
    links = {r.doc_id: r.n_links for r in found.collect()}
    for (i, _), s in zip(rows, sets):
        assert links[i] == sum(100 * len(s & t) >= 80 * len(s | t) for t in distinct if t != s)


def test_empty_table_repeated_rows_missing_ids_and_clashing_columns(spark):
    schema = "doc_id long, text string, set_id string, component string"
    assert ngram_join.jaccard_groups(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b c d e f", "", ""), (1, "a b c d e f", "", ""), (None, "a b c d e f", None, None), (None, "z", "", "")]
    found = ngram_join.jaccard_groups(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 1), (1, 1), (1, 1)]
