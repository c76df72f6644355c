"""Quality rules and source mixing.  The texts are made up for the tests."""

import random
import re
from math import comb

import pytest
from pyspark.sql import functions as F

from tallyspark.llm import mixing, quality_rules

SCHEMA = "doc_id long, text string, lang string, source string, words string"


def _texts(n):
    rng = random.Random(8)
    return [None, "", "a", "a b c a b c", "x x x x", "\n\n", "a b\n\na b\nc", "é é é #<"] + [
        "".join(rng.choice(["a", "b", "cé", "#", "|"]) + rng.choice([" ", " ", "\n", "\t ", "  "]) for _ in range(rng.randrange(70))) for _ in range(n)]


def test_counts_equal_plain_counting(spark):
    rows = list(enumerate(_texts(150)))
    found = {r.doc_id: r for r in quality_rules.measure(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)), text


def test_binomial_sums_are_exact(spark):
    cases = [(k, n) for n in (10, 300, 900) for k in (0, 1, 4)]
    frame = spark.createDataFrame(cases, "k long, n long").select("k", "n", quality_rules.at_most(F.col("k"), F.col("n"), 0.02).alias("p"))
    for k, n, p in frame.collect():
        exact = sum(comb(n, i) * 0.02**i * 0.98 ** (n - i) for i in range(k + 1))
        assert abs(p - exact) < 1e-9


def test_cutoffs_spare_good_texts_and_odd_rows_pass(spark):
    good = " ".join(f"w{i}" for i in range(60))
    bad = " ".join(f"w{i}###" for i in range(60))
    rows = [(i, good, "en", "s", "") for i in range(4000)] + [(5000, bad, "en", "s", ""), (5001, bad, None, "s", ""), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"))
    found = {r.doc_id: r for r in quality_rules.apply_rules(docs, labels, "lang").collect()}
    assert found[0].kept and not found[5000].kept and found[5000].rejected_by == ["symbols_per_word"]
    assert found[5001].kept  # nothing is proven for its stratum
    assert found[None].base_failed
    assert quality_rules.apply_rules(docs.limit(0), labels, "lang").count() == 0


def test_a_few_hundred_good_texts_prove_cutoffs(spark):
    good, bad = (" ".join(f"w{i}{end}" for i in range(60)) for end in ("", "###"))
    rows = [(i, good, "en" if i % 2 else "de", "s", "") for i in range(600)] + [(1000, bad, "en", "s", ""), (1001, bad, "de", "s", "")]
    labels = spark.range(600).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"))
    found = quality_rules.apply_rules(spark.createDataFrame(rows, SCHEMA), labels, "lang").where("NOT kept").collect()
    assert {r.doc_id for r in found} == {1000, 1001}


def test_taken_tokens_match_the_targets(spark):
    rng = random.Random(1)
    rows = [(i, "word " * rng.randrange(1, 40), rng.choice(["en", "en", "en", "de"]), rng.choice("aaaaaabbc"), "") for i in range(20000)]
    found = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA)).toPandas()
    tokens = found["tokens"].sum()
    share = found.groupby("source")["tokens"].sum() / tokens
    target = share**mixing.FLATTEN / (share**mixing.FLATTEN).sum()
    taken = found[found["taken"]]
    assert abs(taken["tokens"].sum() / tokens - mixing.BUDGET) < 0.02
    assert (abs(taken.groupby("source")["tokens"].sum() / taken["tokens"].sum() - target) < 0.02).all()


def test_chances_equal_plain_raking(spark):
    rng = random.Random(5)
    keys = [(s, la, t) for s in "abc" for la in ("de", "en") for t in "xyz" if (s, la, t) != ("a", "de", "x")]
    cells = {key: float(rng.randrange(500, 2000)) for key in keys}
    weights = {"source": {"a": 3, "b": 2, "c": 2}, "language": {"de": 0.4, "en": 0.6}, "topic": {"x": 1, "y": 1, "z": 1}}
    tokens = 0.3 * sum(cells.values())
    plain = dict(cells)
    for _ in range(500):
        for k, parts in enumerate(weights.values()):
            for part, weight in parts.items():
                share = sum(v for key, v in plain.items() if key[k] == part)
                plain |= {key: v * tokens * weight / sum(parts.values()) / share for key, v in plain.items() if key[k] == part}
    assert all(plain[key] < cells[key] for key in keys)
    frame = spark.createDataFrame([(*key, n) for key, n in cells.items()], "source string, language string, topic string, tokens double")
    found = {(r.source, r.language, r.topic): r.chance for r in mixing.rake(frame, 0.3, weights).collect()}
    assert found.keys() == cells.keys()
    assert all(abs(found[key] - plain[key] / cells[key]) < 0.002 for key in keys)


def test_given_weights_are_met_or_refused(spark):
    rows = [(i, "word " * 10, "en", "ab"[i % 2], "xyz"[i % 3]) for i in range(6000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mixing.mix_sources(docs, 0.3, {"source": {"a": 4, "b": 1}, "topic": {"x": 1, "y": 1}}, F.col("words")).where("taken").toPandas()
    assert abs((found["source"] == "a").mean() - 0.8) < 0.03 and abs((found["topic"] == "x").mean() - 0.5) < 0.04
    assert set(found["topic"]) == {"x", "y"} and abs(len(found) - 1800) < 150
    for weights, named in (({"source": {"a": 1}}, "source 'a'"), ({"source": {"a": 1, "b": 1, "c": 1}}, "source 'c'"),
                           ({"source": {"a": 0}}, "source"), ({"host": {"a": 1}}, "host")):
        with pytest.raises(ValueError, match=named):
            mixing.mix_sources(docs, 0.7, weights)


def test_mixing_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, None, None), (None, "a b", "en", None, None), (2, "", "en", "s", None)], SCHEMA)
    assert mixing.mix_sources(docs).count() == 3
    assert mixing.mix_sources(docs.limit(0)).count() == 0
