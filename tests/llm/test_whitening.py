"""Whitening against exact sums and a plain eigenvalue decomposition."""

import numpy as np
import pytest

from tidebook.llm import whitening

TABLE = "vec_id long, embedding array<double>, n int"


def test_polar_factor_gives_signs_of_eigenvalues():
    random = np.random.default_rng(2)
    basis = np.linalg.qr(random.normal(size=(30, 30)))[0]
    values = np.concatenate([np.logspace(-9, 3, 15), -np.logspace(-9, 3, 15)])
    factor = whitening.polar_factor(basis * values @ basis.T)
    assert np.abs(factor @ factor - np.eye(30)).max() < 1e-12
    assert np.trace(factor) == pytest.approx(0, abs=1e-9)


@pytest.mark.parametrize("values", [np.arange(1.0, 33), np.repeat([5.0, 1.0], 16), np.repeat(3.0, 8), np.array([2.0]),
                                    np.concatenate([[1e6, 1.0], np.zeros(6)]), np.array([3.0, 2.0, 1.0]),
                                    np.random.default_rng(3).random(64) + 1])
def test_components_equal_a_plain_decomposition(values):
    n = len(values)
    basis = np.linalg.qr(np.random.default_rng(n).normal(size=(n, n)))[0]
    matrix = basis * values @ basis.T
    found, vectors = whitening.leading_components((matrix + matrix.T) / 2, 4)
    assert np.allclose(found, np.sort(values)[::-1][:4], rtol=1e-12, atol=1e-12 * values.max())
    assert np.abs(vectors.T @ vectors - np.eye(vectors.shape[1])).max() < 1e-13
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * values.max()


def test_every_row_is_whitened(spark):
    random = np.random.default_rng(4)
    vectors = random.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 0.5]
    vectors[250:] = vectors[0]                      # one vector many times
    odd = [(None, vectors[1].tolist(), 0), (900, None, 0), (901, [float("nan")] * 6, 0), (902, [None] * 6, 0),
           (903, [1e300] * 6, 0), (904, [1.0] * 5, 0), (905, [], 0)]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    found = whitening.whiten(spark.createDataFrame(rows + odd, TABLE)).toPandas()
    assert len(found) == 301 * 4 and found["vec_id"].isna().sum() == 4

    x = np.floor(vectors * 256).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    assert set(found["n"]) == {n}
    covariance = np.cov(fit.T, bias=True)
    values, basis = np.linalg.eigh(covariance)
    for k in range(1, 5):
        part = found[found["component"] == k].dropna(subset="vec_id").sort_values("vec_id")
        wanted = (x - sums / n) @ basis[:, -k] / np.sqrt(values[-k])
        got = part["whitened"].to_numpy()
        assert np.allclose(got, wanted * np.sign(got @ wanted), atol=1e-9)
        assert part["deviation"].tolist() == ((n * x - sums)**2).sum(axis=1).tolist()
        assert np.allclose(part["explained"], values[-k] / values.sum())
    assert found["identity_error"].nunique() == 1 and found["identity_error"][0] < 1e-10


def test_few_vectors(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)], TABLE)
    assert sorted(tuple(r) for r in whitening.whiten(same).collect()) == [
        (i, k, 1, 0, None, None, None) for i in (1, 2) for k in (1, 2)]
    huge = spark.createDataFrame([(1, [1e12], 0), (2, [-1e12], 0)], TABLE)
    assert sorted((r.vec_id, r.deviation, abs(r.whitened)) for r in whitening.whiten(huge).collect()) == [
        (1, None, 1.0), (2, None, 1.0)]
    assert whitening.whiten(same.limit(0)).count() == 0
