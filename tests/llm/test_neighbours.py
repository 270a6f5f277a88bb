import numpy as np
import pytest

from helpwise.llm import neighbours


@pytest.mark.parametrize("block", [5, 4000])
def test_recall_order_and_odd_rows(spark, monkeypatch, block):
    monkeypatch.setattr(neighbours, "BLOCK", block)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(8, 24))
    x = (centres[rng.integers(0, 8, 900)] + rng.normal(size=(900, 24))) * rng.uniform(0.5, 2, (900, 1))
    x[400:450] = x[400]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    rows += [(2000, None, 1), (2020, [0.0] * 24, 1), (2040, [None] * 24, 1), (2060, [float("nan")] * 24, 1), (2080, [1.0], 1), (2100, [], 1)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, bucket int")
    found = {}
    for r in neighbours.nearest(docs, "vec_id % 20 = 0", k=10).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(found) == set(range(0, 900, 20))
    hits = 0
    for query, got in found.items():
        got.sort()
        exact = (x * x[query]).sum(axis=1)
        assert [r for r, _, _ in got] == list(range(1, 11))
        assert got == sorted(got, key=lambda g: (-g[2], g[1]))
        assert all(s == pytest.approx(exact[v], abs=1e-9) and v != query for _, v, s in got)
        best = sorted((i for i in range(900) if i != query), key=lambda i: (-exact[i], i))[:10]
        hits += len(set(best) & {v for _, v, _ in got})
    assert hits >= 0.9 * 10 * len(found)


@pytest.mark.parametrize("spread", ["one long", "all"])
def test_recall_with_unequal_lengths(spark, monkeypatch, spread):
    monkeypatch.setattr(neighbours, "BLOCK", 100)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 32))[rng.integers(0, 60, 2000)] + 0.7 * rng.normal(size=(2000, 32))
    x /= np.linalg.norm(x, axis=1)[:, None]
    x *= np.where(np.arange(2000) == 7, 100, 1)[:, None] if spread == "one long" else np.exp(rng.normal(0, 0.5, (2000, 1)))
    docs = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest(docs, "vec_id % 20 = 0").collect()}
    products = x[::20] @ x.T
    products[np.arange(100), np.arange(0, 2000, 20)] = -np.inf
    best = {(20 * q, int(v)) for q, row in enumerate(products) for v in np.argsort(-row)[:20]}
    assert len(best & found) >= 0.9 * len(best)


def test_queries_with_too_few_in_their_buckets(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 5)
    x = np.random.default_rng(5).normal(size=(30, 32))
    docs = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = neighbours.nearest(docs, "vec_id < 2", tables=1, probes=1).orderBy("query_id", "rank").collect()
    exact = [[int(v) for v in np.argsort(-(x @ x[q])) if v != q][:20] for q in (0, 1)]
    assert [r.vec_id for r in got] == exact[0] + exact[1]


def test_no_vectors(spark):
    assert neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), "true").count() == 0
