"""Whitened embeddings against numpy's own eigenvectors, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from orderlens.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, id int, x string, component int"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "x", 2) for i, v in enumerate(vectors)], SCHEMA)


def test_components_match_a_full_decomposition(spark):
    rng = np.random.default_rng(2)
    dims, k = 40, 3
    made = (rng.standard_normal((400, dims)) * np.geomspace(1, 0.05, dims)) @ np.linalg.qr(rng.standard_normal((dims, dims)))[0]
    vectors = made.astype(np.float32).tolist()
    vectors += [vectors[0], None, [], [None] * dims, [float("nan")] * dims, [*vectors[1][:-1], float("inf")], [0.5]]
    got = whiten(frame(spark, vectors).repartition(3), k).orderBy("vec_id", "component").toPandas()
    x = np.floor(np.array(vectors[:401]) * 1024) + 100_000
    centred = x - x.mean(0)
    values, turn = np.linalg.eigh(centred.T @ centred / len(x))
    expected = centred @ turn[:, ::-1][:, :k] / np.sqrt(values[::-1][:k])
    found = got.whitened.to_numpy().reshape(-1, k)
    assert len(found) == 401
    np.testing.assert_allclose(found * np.sign((found * expected).sum(0)), expected, atol=1e-9)
    np.testing.assert_allclose(got.explained[:k], values[::-1][:k] / values.sum())
    whole = x.astype(int).astype(object)
    assert got.deviation[::k].tolist() == ((whole * 401 - whole.sum(0)) ** 2).sum(1).tolist()
    assert (got.n == 401).all() and (got.identity_error < 1e-9).all()


def test_deviations_beyond_32_bits(spark):
    got = whiten(frame(spark, [[3000.0, 1.0], [-2000.0, 2.0], [5.0, 9.0]] * 2)).toPandas()
    x = np.array([[3000, 1], [-2000, 2], [5, 9]] * 2) * 1024 + 100_000
    expected = ((x * 6 - x.sum(0)) ** 2).sum(1)
    assert got.groupby("vec_id").deviation.first().tolist() == expected.tolist()


@pytest.mark.parametrize("vectors", [[[0.25, 1.0]], [[0.25, 1.0]] * 4])
def test_no_variance_gives_null_coordinates(spark, vectors):
    rows = whiten(frame(spark, vectors)).collect()
    assert len(rows) == 2 * len(vectors)
    assert {(r["n"], r["deviation"], r["whitened"], r["explained"], r["identity_error"]) for r in rows} == {(len(vectors), 0, None, None, None)}


def test_fewer_directions_than_components(spark):
    rows = whiten(frame(spark, [[float(i), 2.0 * i, 1.0] for i in range(9)])).collect()
    assert {(r["component"], r["whitened"] is None) for r in rows} == {(1, False), (2, True), (3, True)}


def test_no_vectors(spark):
    assert whiten(frame(spark, [])).collect() == []
    assert whiten(frame(spark, [None, []])).collect() == []
