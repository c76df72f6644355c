"""Toxic passages.  The texts of the small cases are made up for the tests."""

import random

import numpy as np
import pyarrow as pa

from tallyspark.llm import toxicity
from tallyspark.llm.words import slices, split_words


def _maximal(scores):
    """All maximal segments by their definition: split at the best segment and go on left and right of it."""
    best = max(((sum(scores[a:b]), -(b - a), -a, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    a, b = best[3:]
    return _maximal(scores[:a]) + [(a, b - 1, best[0])] + [(x + b, y + b, s) for x, y, s in _maximal(scores[b:])]


def test_segments_equal_their_definition():
    rng = random.Random(4)
    for _ in range(300):
        scores = np.array([rng.choice([-0.5, -0.5, -0.5, 1.25, 0.75, 3.125]) for _ in range(rng.randrange(25))])
        high = np.flatnonzero(scores > 0)
        found = toxicity.maximal_segments(high, scores[high], 0.5)
        assert sorted(s for _, _, s in found) == sorted(s for _, _, s in _maximal(list(scores)))


def test_a_passage_counts_though_its_words_stood_apart_before():
    words = ["awful", "nasty", "vile"]
    hashes = split_words(next(slices(pa.array([" ".join(words)])))).hash.view(np.int64)
    lexicon = toxicity.Lexicon(pa.table({"word": hashes, "score": [2.0] * 3}), {})
    calm = ["calm"] * 50
    text = [w for word in words for w in [word, *calm]] + words
    (_, (n_words,), (found,)), = lexicon.passages(pa.array([" ".join(text)]))
    assert n_words == len(text) and found[-1] == (153, 155, 6.0)


def test_the_lexicon_scores_every_labelled_word_that_matters(spark):
    """Against word scores worked out one by one, with no table cut down."""
    rng = random.Random(6)
    stems = ["grim", "vileness", "vilest", "village", "calm", "gardens", "gardener", "é"]
    texts = [(" ".join(rng.choice(stems[:4] if rng.random() < 0.6 * bad else stems[3:]) + rng.choice(["", "s", "ly"]) for _ in range(12)), int(bad))
             for bad in [True, False, False] * 200]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(texts, "text string, toxic int"))
    words = {bytes(w, "utf-8") for text, _ in texts for w in text.split()}
    counts = {w: [sum(toxic == k and w in text.encode().split() for text, toxic in texts) for k in (1, 0)] for w in words}
    bad, good = (sum(c[k] for c in counts.values()) for k in (0, 1))
    share = (bad + 1) / (bad + good + 2)

    def judge(n, prior):
        bad, good = n[0] + toxicity.PRIOR_COUNT * prior, n[1] + toxicity.PRIOR_COUNT * (1 - prior)
        return (np.log(bad / good) - np.log(share / (1 - share)) - toxicity.CAUTION * (1 / bad + 1 / good) ** 0.5 - toxicity.DRIFT, bad / (bad + good))

    def beginning(word, size):
        if size < 4:
            return 0.0, share
        alike = [n for w, n in counts.items() if w[:size].ljust(size, b"\0") == word[:size].ljust(size, b"\0")]
        return judge([sum(n[k] / sum(n) for n in alike) for k in (0, 1)], beginning(word, size - 1)[1])

    scores = {w: judge(n, beginning(w, 7)[1])[0] for w, n in counts.items()} | {b"vilenessful": beginning(b"vilenessful", 7)[0]}
    for word, score in scores.items():
        (_, _, (found,)), = lexicon.passages(pa.array([word.decode()]))
        assert [round(p[2], 6) for p in found] == ([round(score, 6)] if score >= toxicity.LEAST_SCORE else []), word
    assert min(scores.values()) < 0 and sum(s >= toxicity.LEAST_SCORE for s in scores.values()) > 3


def test_held_out_accuracy(spark, data_root):
    for size, caught, wrong in (("sf0.01", 0.8, 0.05), ("sf0.1", 0.85, 0.01)):
        folder = f"{data_root}/{size}"
        found = toxicity.score_documents(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").toPandas()
        toxic = found["toxic"] == 1
        assert found["predicted"][~toxic].mean() < wrong
        assert found["predicted"][toxic].mean() > caught


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", True), (2, "", True), (None, "a b", False), (4, "awful day", False)],
                                 "doc_id long, text string, held boolean")
    labels = spark.createDataFrame([(1, 1), (4, None), (None, 0), (9, 0)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        found = toxicity.find_toxicity(docs, known, "held").collect()
        assert len(found) == 5 and not any(r.predicted for r in found)
    assert toxicity.find_toxicity(docs.limit(0), labels, "held").count() == 0
