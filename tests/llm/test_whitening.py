"""Contour integration and whitening against a dense eigensolver."""

import numpy as np
import pytest

from watermill.llm.contour import count_above, largest
from watermill.llm.whitening import whiten


def turned(values: np.ndarray) -> np.ndarray:
    q = np.linalg.qr(np.random.default_rng(2).standard_normal((len(values), len(values))))[0]
    return q @ np.diag(values) @ q.T


@pytest.mark.parametrize("values", [np.arange(1.0, 31), np.repeat([5.0, 3.0, 1.0], 12), 10.0 ** -np.arange(0, 10, 0.5), np.r_[np.ones(3), np.zeros(9)], np.zeros(4)])
def test_no_eigenvalue_is_missed(values):
    matrix = turned(values)
    positive = np.sort(values[values > 0])[::-1][:16]
    found, vectors = largest(matrix, 16)
    assert np.allclose(found, positive, rtol=1e-8, atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * found).max(initial=0) < 1e-11 * max(1, values.max())
    assert count_above(matrix, 2.5) == (values > 2.5).sum()


def test_whitened_vectors_have_the_identity_as_covariance(spark):
    rng = np.random.default_rng(4)
    vectors = [v.tolist() for v in rng.standard_normal((300, 20)) * np.arange(1, 21) / 10]
    odd = [None, [], [None] * 20, [float("nan")] * 20, [float("inf")] * 20, [1.0] * 7, [0.0] * 20]
    rows = [(i, v, 1) for i, v in enumerate([*vectors, *odd, vectors[0], vectors[0]])]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int").repartition(3)).toPandas()
    fit = np.floor(64 * np.array([*vectors, [0.0] * 20], np.float32).astype(float)).astype(int) + 1_000_000
    n, sums = len(fit), fit.sum(axis=0)
    covariance = np.cov(fit.T, bias=True)
    values, components = np.linalg.eigh(covariance)
    values, components = values[::-1][:16], components[:, ::-1][:, :16]
    assert len(found) == 303 * 16 and set(found["n"]) == {n}
    assert found["identity_error"].max() < 1e-9
    wide = found.pivot(index="vec_id", columns="component", values="whitened")
    expected = (fit - sums / n) @ components / np.sqrt(values)
    got = wide.loc[[*range(300), 306]].to_numpy()
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-7)
    assert np.allclose(wide.loc[307], wide.loc[0])
    first = found[found["component"] == 1].set_index("vec_id")
    assert first["deviation"].loc[range(300)].tolist() == ((n * fit[:300] - sums) ** 2).sum(axis=1).tolist()
    assert np.allclose(found.groupby("component")["explained"].first(), values / np.trace(covariance))


def test_tables_without_variance_have_no_components(spark):
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).count() == 0


def test_very_large_entries_have_no_exact_deviation(spark):
    found = whiten(spark.createDataFrame([(1, [1e300, 0.0]), (2, [0.0, 1.0]), (3, [-1e300, 5.0])], "vec_id long, embedding array<double>")).collect()
    assert {row.vec_id: row.deviation is None for row in found} == {1: True, 2: False, 3: True}
