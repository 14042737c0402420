import numpy as np
from pyspark.sql import functions as F

from runnel.llm.vector_search import top_matches, usable


def test_equals_scoring_every_vector(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-50, 50, (300, 24))
    vectors[50:80] = vectors[7]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = top_matches(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 10 == 0, 7, 40, 9)
    expected = []
    for q in range(0, 300, 10):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:7]
        expected += [(q, r, int(i), int(scores[i])) for r, i in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == expected


def test_odd_vectors(spark):
    rows = [(0, [1.0, 2.0]), (1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (5, [1.0]), (5, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>").where(usable(F.col("vector")))
    whole = table.select("vec_id", F.col("vector").cast("array<long>").alias("vector"))
    found = top_matches(whole, F.col("vec_id") == 0)
    assert [tuple(r) for r in found.collect()] == [(0, 1, 5, 1)]
    assert top_matches(whole.limit(0), F.col("vec_id") == 0).count() == 0
