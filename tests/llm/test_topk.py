"""Top-k search against brute force, with ties, repeats and unusable vectors."""

import math

from pyspark.sql import functions as F

from sessionspark.llm import topk
from sessionspark.llm.topk import top_k


def test_top_k_equals_brute_force(spark):
    vectors = {i: [math.sin(i * 3.7 + j) * (1 + i % 3) for j in range(6)] for i in range(60)}
    vectors |= {i: vectors[1] for i in range(60, 90)}  # ties
    rows = [*vectors.items(), (1, vectors[1]), (100, None), (101, [float("nan")] * 6), (102, [1.0, None]), (None, [1.0] * 6)]
    got = top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, 10).collect()
    import numpy as np

    whole = {i: np.floor(np.array(v, np.float32).astype(float) * 1024) for i, v in vectors.items()}
    want = set()
    for q in range(0, 90, 20):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in whole if i != q)[:10]
        want |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)}
    assert {tuple(r) for r in got} == want


def test_few_and_no_rows(spark):
    few = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in top_k(few, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2 * 1024 * 1024)]
    assert top_k(few.limit(0), F.col("vec_id") == 0).count() == 0


def test_large_components_keep_scores_exact(spark):
    vectors = {i: [20_000.0 + i * 3.5, -19_999.25 * i, 1e5 / (i + 1), float(i)] for i in range(30)}
    got = top_k(spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0, 5).collect()
    whole = {i: [math.floor(c * 1024) for c in v] for i, v in vectors.items()}
    score = lambda a, b: sum(x * y for x, y in zip(whole[a], whole[b]))
    assert max(score(0, i) for i in vectors) > 2**53
    want = {(q, rank + 1, i, -s) for q in range(0, 30, 10) for rank, (s, i) in enumerate(sorted((-score(q, i), i) for i in vectors if i != q)[:5])}
    assert {tuple(r) for r in got} == want


def test_blocks_are_stored_once_and_not_as_pairs(spark, monkeypatch):
    stored, plain = [], topk.materialize
    monkeypatch.setattr(topk, "BLOCK", 2)
    monkeypatch.setattr(topk, "materialize", lambda df: stored.append(plain(df)) or stored[-1])
    vectors = {i: [math.sin(i * 2.3 + j) for j in range(4)] for i in range(40)}
    got = top_k(spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>"), F.col("vec_id") % 2 == 0, 3).collect()
    whole = {i: [math.floor(c * 1024) for c in v] for i, v in vectors.items()}
    score = lambda a, b: sum(x * y for x, y in zip(whole[a], whole[b]))
    want = {(q, rank + 1, i, -s) for q in range(0, 40, 2) for rank, (s, i) in enumerate(sorted((-score(q, i), i) for i in vectors if i != q)[:3])}
    assert {tuple(r) for r in got} == want
    assert max(df.count() for df in stored) <= len(vectors)
