import numpy as np
from pyspark.sql import functions as F

from leadpulse.llm.neighbours import nearest_vectors


def test_recall_scores_and_odd_rows(spark):
    chance = np.random.default_rng(1)
    x = chance.standard_normal((1500, 24)).astype(np.float32)
    x[700:900] = x[0]  # one vector in many rows
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(5000, None), (5050, [0.0] * 24), (5100, [float("nan")] * 24), (5150, [None] * 24), (5200, [float("inf")] * 24), (5250, [1.0]), (None, [1.0] * 24)]
    vectors = spark.createDataFrame([*rows, *odd, rows[50]], "vec_id long, embedding array<float>")
    got = {}
    for r in nearest_vectors(vectors, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(got) == list(range(0, 1500, 50)) and all(len(g) == 5 for g in got.values())
    assert [i for i, _ in got[0]] == [700, 701, 702, 703, 704] and [i for i, _ in got[750]] == [0, 700, 701, 702, 703]
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    hits = 0
    for q, found in got.items():
        scores = unit @ unit[q]
        assert np.allclose([s for _, s in found], scores[[i for i, _ in found]])
        scores[q] = -2
        hits += sum(s >= np.sort(scores)[-5] - 1e-12 for _, s in found)
    assert hits >= 0.9 * 5 * len(got)


def test_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0])], "vec_id long, embedding array<float>")
    assert [(r.query_id, r.vec_id) for r in nearest_vectors(vectors, F.lit(True)).orderBy("query_id").collect()] == [(0, 1), (1, 0)]
    assert nearest_vectors(vectors.limit(0), F.lit(True)).count() == 0
