"""Best partners equal a full comparison."""

import random

import numpy as np

from quayside.llm import vector_search as vs


def slow(rows, queries, k):
    out = {}
    for q in queries:
        scored = sorted((-sum(a * b for a, b in zip(rows[q], v)), i) for i, v in rows.items() if i != q)[:k]
        out.update({(q, rank + 1): (i, -s) for rank, (s, i) in enumerate(scored)})
    return out


def test_against_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(vs, "BLOCK_ROWS", 40)
    rng = random.Random(9)
    centers = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(8)]
    data = [[x + rng.gauss(0, 0.2) for x in rng.choice(centers)] for _ in range(500)]
    data += [data[0]] * 120 + [[0.0] * 6, None, [1.0, None, 0.0], [float("nan")] * 6, [float("inf")] * 6, [9.0, 9.0]]
    table = spark.createDataFrame([(i, v, "pivot") for i, v in enumerate(data)], "vec_id long, embedding array<double>, pivot string")
    vectors = vs.scaled_vectors(table)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in vs.top_k(vectors, vectors.where("vec_id % 20 = 0"), 20).collect()}
    rows = {i: [int(np.floor(64 * x)) for x in v] for i, v in enumerate(data) if v and all(x is not None and np.isfinite(x) for x in v)}
    assert got == slow(rows, [i for i in rows if i % 20 == 0], 20)


def test_few_rows(spark):
    table = spark.createDataFrame([(0, [1.0]), (20, [0.5]), (21, [0.5])], "vec_id long, embedding array<double>")
    vectors = vs.scaled_vectors(table)
    got = [tuple(r) for r in vs.top_k(vectors, vectors.where("vec_id % 20 = 0"), 20).orderBy("query_id", "rank").collect()]
    assert got == [(0, 1, 20, 2048), (0, 2, 21, 2048), (20, 1, 0, 2048), (20, 2, 21, 1024)]
    assert vs.top_k(vectors.limit(0), vectors.limit(0), 20).count() == 0
