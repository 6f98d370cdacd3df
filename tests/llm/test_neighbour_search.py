"""Recall against a full comparison; distances, ties and copies are exact."""

import numpy as np

from quayside.llm import neighbour_search as ns


def slow(rows, queries, k):
    ids, x = np.array(sorted(rows)), np.array([rows[i] for i in sorted(rows)])
    out = {}
    for q in queries:
        far = np.sqrt(((x - rows[q]) ** 2).sum(1))
        far[ids == q] = np.inf
        out[q] = [(int(ids[i]), far[i]) for i in np.lexsort((ids, far))[:k] if far[i] < np.inf]
    return out


def found(spark, data, k):
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in data], "vec_id long, embedding array<double>, list string, entry int")
    vectors = ns.usable_vectors(table)
    out = {}
    for r in ns.nearest(vectors, vectors.where("vec_id % 20 = 0"), k).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_recall_with_copies_and_unusable_vectors(spark, monkeypatch):
    monkeypatch.setattr(ns, "LIST_ROWS", 50)
    monkeypatch.setattr(ns, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(3)
    centers = rng.normal(size=(12, 8))
    data = [[float(v) for v in centers[rng.integers(12)] + rng.normal(scale=0.4, size=8)] for _ in range(1500)]
    data += [data[0]] * 700
    unusable = [None, [0.0] * 8, [1.0, None], [float("nan")] * 8, [float("inf")] * 8, []]
    got = found(spark, [*enumerate(data + unusable), (40, data[40])], 10)
    want = slow({i: np.array(v) for i, v in enumerate(data)}, range(0, len(data), 20), 10)
    assert got.keys() == want.keys() and all(len(got[q]) == 10 for q in want)
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.95 * 10 * len(want)
    assert got[0] == [(i, 0.0) for i in range(1500, 1510)]
    assert got[1500] == [(0, 0.0)] + [(i, 0.0) for i in range(1501, 1510)]
    for q in want:
        for i, score in got[q]:
            assert abs(score - np.linalg.norm(np.array(data[i]) - data[q])) < 1e-12


def test_few_rows(spark):
    assert found(spark, [(0, [1.0]), (20, [3.0]), (21, [3.0, 0.0])], 10) == {0: [(20, 2.0), (21, 2.0)], 20: [(21, 0.0), (0, 2.0)]}
    assert found(spark, [(0, [1.0])], 10) == {}
    assert found(spark, [(1, None)], 10) == {}


def test_graph_meets_the_near_centroids():
    rng = np.random.default_rng(5)
    centers = np.repeat(rng.normal(size=(20, 16)), 50, axis=0) + rng.normal(scale=0.3, size=(1000, 16))
    graph, x = ns.CentroidGraph(centers), rng.normal(size=(200, 16))
    exact, got = np.sqrt(((x[:, None] - centers) ** 2).sum(2)), graph.distances(x, 1.2)
    near = exact <= 1.2 * exact.min(1)[:, None]
    assert np.isfinite(got[near]).mean() > 0.95
