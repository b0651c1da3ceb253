"""Whitened embeddings against a dense eigenvalue solver on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from tunestar.llm import queries
from tunestar.llm.eigen import leading_pairs
from tunestar.llm.whitening import whitened

SCHEMA = "vec_id bigint, embedding array<float>, component string, x int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "own", i) for i, v in enumerate(vectors)], SCHEMA)


def check(got, given, length, components=4):
    """`got` rows against numpy on the usable vectors of `given`, a dict from id to vector."""
    x = {i: np.floor(256 * np.array(v, np.float32).astype(float)) for i, v in given.items()
         if v is not None and None not in v and len(v) == length and np.isfinite(v).all()}
    fit = np.unique(np.array(list(x.values())), axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    white = {i: (v - fit.mean(axis=0)) @ vectors / np.sqrt(values) for i, v in x.items()}
    assert len(got) == len(x) * components
    sign = {}
    for r in got:
        want = white[r.vec_id][r.component - 1]
        if abs(want) > 1e-3:
            sign.setdefault(r.component, np.sign(want * r.whitened))
        assert abs(r.whitened * sign.get(r.component, 1) - want) < 1e-8 or abs(want) <= 1e-3
        assert r.n == len(fit)
        assert int(r.deviation) == sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], fit.sum(axis=0)))
        assert abs(r.explained - values[r.component - 1] / np.trace(np.cov(fit.T, bias=True))) < 1e-9
        assert r.identity_error < 1e-9


def test_whitening_equals_a_dense_solver(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((300, 12)) * np.linspace(2, 0.3, 12)).tolist()
    vectors += [vectors[0]] * 200 + [None, [float("nan")] * 12, [float("inf"), *[0.0] * 11], [None, *[0.5] * 11], [], [1.0], [2.0e30] * 12]
    given = dict(enumerate(vectors))
    given[len(vectors) - 1] = None  # too large to be told from its neighbours
    check(whitened(table(spark, vectors)).collect(), given, 12)


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[0.5, 0.25]], [[0.5, 0.25]] * 3])
def test_vectors_without_variance_give_no_rows(spark, vectors):
    assert whitened(table(spark, vectors)).collect() == []


def test_fewer_components_than_asked_for(spark):
    got = whitened(table(spark, [[0.0, 1.0, 0.0], [0.0, 2.0, 0.0], [0.0, 4.0, 0.0]])).collect()
    assert sorted((r.vec_id, r.component) for r in got) == [(0, 1), (1, 1), (2, 1)]


@pytest.mark.parametrize("spectrum", [np.linspace(3, 1, 60), [5] * 6 + [1] * 54, [4, 2] + [0] * 58, np.geomspace(1e6, 1e-3, 60)])
def test_leading_pairs_of_known_spectra(spectrum):
    turn = np.linalg.qr(np.random.default_rng(2).standard_normal((60, 60)))[0]
    dense = turn @ np.diag(np.asarray(spectrum, float)) @ turn.T
    values, vectors = leading_pairs(lambda columns: dense @ columns, 60, 4, float(np.trace(dense)))
    want = [v for v in spectrum[:4] if v > 0]
    np.testing.assert_allclose(values, want, rtol=1e-11)
    assert np.abs(dense @ vectors - vectors * values).max() < 1e-12 * max(spectrum) * 60
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(want)), atol=1e-12)


def test_query_on_the_embeddings_table(spark, odd):
    given = {r.vec_id: r.embedding for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect()}
    check(queries.whitened_embeddings(spark, odd).collect(), given, 64)
