"""Top-k search against a comparison with every vector."""

import random

from pyspark.sql import functions as F

from tallyspark.llm import vector_search


def test_matches_equal_those_of_all_pairs_with_ties(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "STORED_BLOCK", 40)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 7)
    rng = random.Random(2)
    rows = [(i, [rng.choice([0, 0, 1, -1, 3]) for _ in range(rng.choice([3, 8]))]) for i in range(150)]
    frame = spark.createDataFrame([*rows, rows[5], (None, [1]), (900, None)], "vec_id long, weights array<long>").repartition(3)
    found = vector_search.top_matches(frame, F.col("vec_id") % 4 == 0, 6).collect()
    expected = []
    for i, q in rows[::4]:
        best = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in rows if j != i)[:6]
        expected += [(i, n, j, -s) for n, (s, j) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(0, [1, 2]), (3, []), (5, [2, 2])], "vec_id long, weights array<long>")
    found = vector_search.top_matches(frame, F.col("vec_id") == 0, 20).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 5, 6), (0, 2, 3, 0)]
    assert vector_search.top_matches(frame.limit(0), F.col("vec_id") == 0, 20).count() == 0


def test_unusable_embeddings_take_no_part(spark, out_dir):
    rows = [(0, [1.0, 0.5]), (1, [float("nan"), 1.0]), (2, None), (3, [0.26, -0.01]), (4, [None, 1.0]), (5, [float("inf"), 1.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{out_dir}/embeddings.parquet")
    assert list(map(tuple, vector_search.search_embeddings(spark, out_dir).collect())) == [(0, 1, 3, 64 * 16 - 32)]
