"""The byte-context models against counts in plain Python and on held-out texts."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyspark.llm import language, text_probability
from tallyspark.llm.byte_contexts import COST_STEPS, ContextTrie, count_contexts, read_symbols
from tallyspark.llm.words import slices, split_words


@pytest.fixture(scope="module")
def documents(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")


def _tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def test_base_score_and_counts_equal_plain_counting(spark, data_root, monkeypatch):
    monkeypatch.setattr(text_probability, "COMMON_WORDS", 500)
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    found = {(r.doc_id, r.n_tokens): r for r in text_probability.score_texts(
        docs.selectExpr("*", "crc32(cast(doc_id AS string)) % 5 = 1 AS held"), "held").collect()}
    rows = docs.select("doc_id", "text").collect()
    held = {r.doc_id: zlib.crc32(str(r.doc_id).encode()) % 5 == 1 for r in rows}
    counts = Counter(t for r in rows if not held[r.doc_id] for t in _tokens(r.text))
    total = sum(counts.values())
    for r in rows:
        tokens = _tokens(r.text)
        got = found[r.doc_id, len(tokens)]
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens)
        assert (got.held_out, got.n_known, got.train_tokens) == (held[r.doc_id], sum(t in counts for t in tokens), total)
        assert math.isclose(got.base_score, base, rel_tol=1e-9)


def test_held_out_texts_score_above_the_base(spark, data_root):
    larger = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    found = text_probability.score_texts(larger.selectExpr("*", "doc_id % 5 = 1 AS held"), "held").where("held_out").toPandas()
    assert found["score"].sum() > found["base_score"].sum()
    assert (found["score"] < 0).all()


def test_chances_after_a_context_follow_escapes_with_exclusion(spark):
    docs = spark.createDataFrame([("abac", "m")], "text string, model string")
    trie = ContextTrie(count_contexts(docs, "model", 1), 1)
    chances = 10 ** (trie.cost[:, :, 0] / COST_STEPS)
    chances[:, 0] *= 256 - trie.width
    assert np.allclose(chances.sum(axis=1), 1, atol=0.005)
    part = next(slices(pa.array(["aa"])))
    symbols = read_symbols(part, split_words(part), 1)
    first = trie.score(symbols, trie.index())[0, 0]
    # Stream "aa ": a after the start, half a count given up; a after a escapes from {b, c} with 1 of 2, then a is
    # 1.5 of {a: 2, space: 1, end: 1}; a space after a takes the same escape, then 0.5 of 4.
    assert math.isclose(first, math.log10(1 / 2 * 1 / 2 * 1.5 / 4 * 1 / 2 * 0.5 / 4), abs_tol=0.01)


def test_languages_of_held_out_texts(documents):
    found = language.identify_languages(documents.selectExpr("*", "doc_id % 5 = 0 AS held"), "held")
    both = found.where("held_out").join(documents.select("doc_id", "lang"), "doc_id")
    assert both.where("lang = lang_pred").count() > 0.97 * both.count()


def test_texts_without_letters_or_languages(spark):
    schema = "doc_id long, text string, lang string, held boolean, score string"
    rows = [(1, "guten tag und", "de", False, ""), (2, "good day and", "en", None, ""), (3, None, "en", True, None), (4, "12 !", None, True, None),
            (None, "day", None, True, None), (2, "good day and", "en", None, "")]
    found = language.identify_languages(spark.createDataFrame(rows, schema), "held").collect()
    assert sorted((r.doc_id or 0, r.lang_pred) for r in found) == [(0, "en"), (1, "de"), (2, "en"), (2, "en"), (3, "und"), (4, "und")]
    empty = spark.createDataFrame([], schema)
    assert language.identify_languages(empty, "held").count() == 0
    assert text_probability.score_texts(empty, "held").count() == 0
    assert text_probability.score_texts(spark.createDataFrame(rows[2:3], schema), "held").first().n_tokens == 1


def _plain_chance(follow, context, byte):
    """Chance of a byte by escapes with exclusion, from the counts of what follows each context."""
    while context not in follow:
        context = context[1:]
    chance, excluded = 1.0, set()
    first = True
    while True:
        left = {b: n for b, n in follow[context].items() if b not in excluded}
        total = sum(left.values())
        if byte in left:
            return chance * (left[byte] - 0.5) / total
        if left or first:
            chance *= len(left) / 2 / total
        excluded, first = excluded | set(left), False
        if not context:
            return chance / (255 - len(excluded))
        context = context[1:]


def test_every_byte_has_its_exact_chance_however_few_grams_are_common(spark, monkeypatch):
    order = text_probability.ORDER
    rng = np.random.default_rng(5)
    texts = [" ".join("".join(rng.choice(list("abcdé"), rng.integers(1, 6))) for _ in range(rng.integers(0, 40))) for _ in range(60)] + ["zq ü", None]
    docs = spark.createDataFrame([(i, t, i % 4 == 1) for i, t in enumerate(texts)], "doc_id long, text string, held boolean")
    streams = [b"\xfe" * order + b"".join(w.encode() + b" " for w in (t or "").split()) + b"\xff" for t in texts]
    follow = {}
    for i, stream in enumerate(streams):
        for at in range(order, len(stream)) if i % 4 != 1 else ():
            for k in range(order + 1):
                follow.setdefault(stream[at - k:at], Counter())[stream[at]] += 1
    want = {}
    for i, stream in enumerate(streams):
        frozen = adapted = 0.0
        words, pairs, before, at = Counter(), Counter(), None, order
        for place, word in enumerate(_tokens(texts[i])):
            size = len(word.encode()) + 1 if word else 1
            trained = math.prod(_plain_chance(follow, stream[j - order:j], stream[j]) for j in range(at, at + size))
            chance = (words[word] + text_probability.TRAINED_WORDS * trained) / (place + text_probability.TRAINED_WORDS)
            context = words[before] - 1 if place else 0
            chance = (pairs[before, word] + text_probability.TRAINED_PAIRS * chance) / (context + text_probability.TRAINED_PAIRS)
            frozen, adapted = frozen + math.log10(trained), adapted + math.log10(chance)
            words[word] += 1
            pairs[before, word] += place > 0
            before, at = word, at + size
        want[i] = max(frozen, adapted) + math.log10((1 + 10 ** -abs(frozen - adapted)) / 2)
    for common in (100, 1 << 21):
        monkeypatch.setattr(text_probability, "COMMON_GRAMS", common)
        found = {r.doc_id: r.score for r in text_probability.score_texts(docs, "held").collect()}
        assert found.keys() == want.keys() and all(math.isclose(found[i], want[i], rel_tol=1e-9) for i in want)
