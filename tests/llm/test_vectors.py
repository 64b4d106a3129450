"""Vector search and whitening against brute force, on made-up vectors with copies, nulls and odd components."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from oreline.llm import vector_search, whitening
from oreline.llm.singular import principal_directions

SCHEMA = "vec_id bigint, embedding array<float>, x string, rank int"


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    rows = [(centres[i % 12] + rng.normal(size=8) * 0.2).astype(np.float32).tolist() for i in range(900)]
    rows += [[0.5] * 8] * 300 + [rows[0]] * 5
    rows += [None, [None] * 8, [float("nan")] * 8, [1.0] * 7 + [float("inf")]]
    order = rng.permutation(len(rows))
    return [(int(i) * 3, rows[j], "other", 1) for i, j in enumerate(order)]


def whole(table):
    return {i: [int(np.floor(256 * float(c))) for c in v] for i, v, *_ in table if v and all(c is not None and np.isfinite(c) for c in v)}


@pytest.mark.parametrize("shard", [64, 1 << 16])
def test_search_equals_brute_force(spark, table, monkeypatch, shard):
    monkeypatch.setattr(vector_search, "SHARD", shard)
    monkeypatch.setattr(vector_search, "LEAF", 16)
    df = spark.createDataFrame(table, SCHEMA).repartition(5)
    got = vector_search.best_products(df, df.where("vec_id % 5 = 0"), k=5).collect()
    vectors = whole(table)
    expected = set()
    for q in (i for i in vectors if i % 5 == 0):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        expected |= {(q, r, i, -s) for r, (s, i) in enumerate(scores[:5], 1)}
    assert {(r.query_id, r.rank, r.vec_id, r.score) for r in got} == expected
    assert len(got) == len(expected)


def test_search_of_few_odd_and_no_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0]), (2, [3.0]), (None, [9.0]), (3, []), (4, [1e5, -1e5])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = vector_search.best_products(df, df.where("vec_id < 3"), scale=1).collect()
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in got) == [
        (1, 1, 2, 1), (1, 2, 3, 0), (1, 3, 4, -100000), (2, 1, 4, 100000), (2, 2, 1, 1), (2, 3, 3, 0)]
    assert vector_search.best_products(df.where("vec_id < 0"), df).count() == 0
    assert vector_search.best_products(df, df.where("vec_id < 0")).count() == 0


def test_tree_leaves_far_nodes_out():
    rng = np.random.default_rng(0)
    x = np.concatenate([rng.integers(-20, 20, size=(500, 6)) + c for c in rng.integers(-900, 900, size=(20, 6))])
    tree = vector_search.BallTree(np.arange(len(x)), x, leaf=50)
    seen = []
    keep = vector_search.BallTree._keep_best
    tree._keep_best = lambda best, who, *rest: (seen.append(len(who)), keep(best, who, *rest))
    tree.search(np.arange(100) - 1000, x[:100], np.full(100, -2**62), 5)
    assert sum(seen) < 0.2 * 100 * len(x) / 50


def test_whitening_equals_eigenvectors(spark, table):
    df = spark.createDataFrame(table, SCHEMA).repartition(5)
    got = whitening.whiten(df).collect()
    vectors = whole(table)
    fit = np.array(sorted(set(map(tuple, vectors.values()))))
    n, mean = len(fit), fit.mean(axis=0)
    values, axes = np.linalg.eigh((fit - mean).T @ (fit - mean) / n)
    values, axes = values[::-1], axes[:, ::-1]
    assert len(got) == 4 * len(vectors) and {r.n for r in got} == {n}
    signs = {}
    for r in got:
        x, c = np.array(vectors[r.vec_id]), r.component - 1
        expected = (x - mean) @ axes[:, c] / np.sqrt(values[c])
        if abs(expected) > 1e-3:
            assert signs.setdefault(c, np.sign(expected * r.whitened)) == np.sign(expected * r.whitened)
        assert abs(abs(expected) - abs(r.whitened)) < 1e-9
        assert r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, fit.sum(axis=0)))
        assert abs(r.explained / (values[c] / values.sum()) - 1) < 1e-9
    assert max(r.identity_error for r in got) < 1e-9


def test_whitening_of_flat_and_no_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (1, [1.0, 2.0]), (None, [1.0, 2.0]), (4, None)], "vec_id bigint, embedding array<double>")
    got = whitening.whiten(df).collect()
    assert sorted((str(r.vec_id), r.component, round(abs(r.whitened), 9)) for r in got) == [("1", 1, 1.0), ("1", 1, 1.0), ("None", 1, 1.0)]
    assert whitening.whiten(df.where("vec_id = 4")).count() == 0
    assert whitening.whiten(df.where(F.col("embedding")[1] == 0)).count() == 0


def test_directions_of_nearly_equal_values():
    rng = np.random.default_rng(1)
    q = np.linalg.qr(rng.normal(size=(90, 30)))[0] * np.array([7, 7, 7, 7 - 1e-9] + [1] * 26) @ np.linalg.qr(rng.normal(size=(30, 30)))[0]
    values, directions = principal_directions(np.linalg.qr(q, mode="r"), 4)
    assert np.allclose(values, 49) and np.allclose(directions.T @ directions, np.eye(4), atol=1e-12)
    assert np.allclose(q.T @ (q @ directions), directions * values, atol=1e-9)
