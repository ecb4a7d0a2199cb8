"""Exact top-k search against a full product of all pairs."""

from __future__ import annotations

import numpy as np

from tickstream.llm import queries, topk

SCHEMA = "id long, vector array<double>"


def test_search_equals_brute_force_with_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK", 64)
    monkeypatch.setattr(topk, "QUERIES", 16)
    draw = np.random.default_rng(1)
    vectors = np.floor(draw.normal(size=(900, 24)) * draw.exponential(8, size=(900, 1)))
    vectors[100:160] = vectors[5]  # repeated vectors tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [1.0, None]), (1002, [float("nan")]), (1003, [float("inf")]), (None, [1e6])]
    df = spark.createDataFrame(rows + odd, SCHEMA)
    found = topk.top_inner_products(df, df.where("id % 20 = 0"), k=20).collect()
    wanted = []
    for query in range(0, 900, 20):
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != query][:20]
        wanted += [(query, rank, int(i), scores[i]) for rank, i in enumerate(best, 1)]
    assert sorted(tuple(r) for r in found) == wanted


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0, 5.0]), (2, [])], SCHEMA)
    found = topk.top_inner_products(df, df.where("id = 0")).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2.0), (0, 2, 2, 0.0)]
    assert topk.top_inner_products(df.limit(0), df.limit(0)).collect() == []


def test_embeddings_with_non_finite_components_take_no_part(spark, tmp_path):
    # Made-up vectors; the last four are broken on purpose.
    rows = [(i, [float(i), 1.0]) for i in range(30)]
    rows += [(40, [float("nan"), 900.0]), (41, [float("nan"), 900.0]), (42, [float("inf"), 1.0]), (43, [None, 900.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.nearest_vectors(spark, str(tmp_path)).collect()
    wanted = [(0, rank, i, 4096) for rank, i in enumerate(range(1, 21), 1)]
    wanted += [(20, rank, i, 4096 * (20 * i + 1)) for rank, i in enumerate([i for i in range(29, 8, -1) if i != 20], 1)]
    assert sorted(tuple(r) for r in found) == wanted
