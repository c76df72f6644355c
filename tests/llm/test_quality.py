import numpy as np

from tallyspark.llm import quality


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = quality.score_documents(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").toPandas()
    good = found["quality"] == 1
    assert found["predicted"][good].mean() > 0.98
    assert found["predicted"][~good].mean() < 0.1


def test_interaction_is_learned():
    values = np.random.default_rng(1).random((4000, 3))
    labels = ((values[:, 0] > 0.5) ^ (values[:, 2] > 0.5)).astype(float)
    model = quality.AdditiveModel(values, labels)
    assert ((model.score(values) > 0.5) == labels).mean() > 0.95


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", True), (2, "", True), (None, "a b", False), (4, "\n", False)],
                                 "doc_id long, text string, held boolean")
    labels = spark.createDataFrame([(1, 1), (4, None), (None, 0), (9, 0)], "doc_id long, quality int")
    assert quality.score_quality(docs, labels, "held").count() == 5
    unlabelled = quality.score_quality(docs, labels.limit(0), "held").collect()
    assert {r.score for r in unlabelled} == {0.5}
    assert quality.score_quality(docs.limit(0), labels, "held").count() == 0
