"""Whitened embeddings against a direct decomposition of the covariance, on vectors made up for these tests."""

import math

import numpy as np
import pytest

from starforge.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n int, component string"


def frame(spark, vectors):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], 1, "own") for i, v in vectors]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def whole(vectors):
    return np.floor(1024 * np.array(vectors, np.float32).astype(float)).astype(np.int64).astype(object) + 100_000


def check(got, vectors, count):
    """Compare with the eigenvectors of the covariance; each component may have either sign."""
    x = whole([v for _, v in vectors])
    n, sums = len(x), x.sum(0)
    deviation = ((n * x - sums) ** 2).sum(1)
    centred = (x - sums / n).astype(float)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1][:count], directions[:, ::-1][:, :count]
    want = centred @ directions / np.sqrt(values)
    by_row = {(r.vec_id, r.component): r for r in got}
    assert len(got) == len(by_row) == n * count
    found = np.array([[by_row[i, c + 1].whitened for c in range(count)] for i, _ in vectors])
    signs = np.sign((found * want).sum(0))
    assert np.allclose(found * signs, want, atol=1e-9)
    assert all(by_row[i, 1].deviation == d for (i, _), d in zip(vectors, deviation))
    assert [by_row[vectors[0][0], c + 1].explained for c in range(count)] == pytest.approx(values / np.trace(centred.T @ centred / n))
    assert max(r.identity_error for r in got) < 1e-9 and {r.n for r in got} == {n}


def test_whitened_vectors_equal_a_direct_decomposition(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, v) for i, v in enumerate(rng.standard_normal((300, 12)) * np.linspace(1, 4, 12))]
    odd = [(900, None), (901, [None] * 12), (902, [math.nan] * 12), (903, [math.inf] + [0] * 11)]
    check(whitening.whiten(frame(spark, [*vectors, *odd])).collect(), vectors, 8)


def test_equal_variances_and_large_entries(spark):
    # Every direction has the same variance, so that one start direction finds one component only.
    vectors = [(4 * i + j, [8 * (i == d) * s for d in range(5)]) for i in range(5) for j, s in enumerate((1, -1))]
    got = whitening.whiten(frame(spark, vectors), 3).collect()
    assert len(got) == 30 and {round(r.explained, 9) for r in got} == {0.2} and got[0].identity_error < 1e-9
    large = [(i, [s * 2.0**38, i]) for i, s in enumerate((1, -1, 3))]
    x = whole([v for _, v in large])
    deviation = ((3 * x - x.sum(0)) ** 2).sum(1)
    got = {r.vec_id: int(r.deviation) for r in whitening.whiten(frame(spark, large), 1).collect()}
    assert got == dict(enumerate(deviation))


def test_fewer_components_than_asked_for(spark):
    flat = [(i, [i, 2 * i, 0]) for i in range(6)]
    assert {r.component for r in whitening.whiten(frame(spark, flat)).collect()} == {1}
    short = [(0, [1.0, 2.0]), (1, [1.0]), (2, [])]
    full = [(0, [1.0, 2.0]), (1, [1.0, 0.0]), (2, [0.0, 0.0])]
    assert len(whitening.whiten(frame(spark, short)).collect()) == 6
    check(whitening.whiten(frame(spark, short)).collect(), full, 2)
    for nothing in ([], [(1, None)], [(1, [3.0, 4.0])], [(1, [3.0]), (2, [3.0])]):
        assert whitening.whiten(frame(spark, nothing)).count() == 0
