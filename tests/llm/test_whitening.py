"""Whitening against numpy's own eigenvalues."""

import numpy as np
import pytest

from spendledger.llm.whitening import eigenvalues_below, leading_eigenpairs, whiten

SCHEMA = "vec_id long, embedding array<float>, n string, component string"


@pytest.mark.parametrize("size", [1, 2, 5, 40])
def test_inertia_counts_eigenvalues(size):
    draw = np.random.default_rng(size)
    for matrix in (draw.standard_normal((size, size)), draw.integers(-1, 2, (size, size)).astype(float), np.zeros((size, size))):
        matrix = matrix + matrix.T
        values = np.linalg.eigvalsh(matrix)
        for shift in [*(values[:-1] + values[1:]) / 2, values[0] - 1, values[-1] + 1]:
            if np.abs(values - shift).min() > 1e-9:
                assert eigenvalues_below(matrix, shift) == (values < shift).sum()


@pytest.mark.parametrize("spectrum", [
    [9, 5, 3, 2, 1, 0.5], [4, 4, 4, 1, 1, 0], [3, 3 - 1e-9, 2, 2, 1, 1], [5, 1, 0, 0, 0, 0], [1e12, 1e6, 1, 1e-3, 0, 0], [0] * 6, [1e-9, 1e-10, 1e-11, 0, 0, 0]])
def test_leading_eigenpairs(spectrum):
    """Repeated, close, tiny and missing eigenvalues; each pair must solve the matrix, in falling order."""
    turned, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((6, 6)))
    matrix = turned @ np.diag(spectrum) @ turned.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = leading_eigenpairs(matrix, 4)
    top = max(spectrum)
    expected = [x for x in sorted(spectrum, reverse=True)[:4] if x > 1e-14 * top]
    assert np.allclose(values, expected, rtol=1e-12, atol=1e-14 * top)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13 * max(top, 1e-300))


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(3)
    vectors = draw.standard_normal((300, 6)) * [5, 3, 2, 1, 0.5, 0.1] + 7
    rows = [(i, [float(x) for x in np.float32(v)]) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [1.0, None] + [1.0] * 4), (903, [float("nan")] * 6), (904, [float("inf")] + [0.0] * 5)]
    return rows + [(i + 1000, v) for i, v in rows[:5] * 9] + [(None, rows[0][1]), (3, rows[3][1])] + odd


def test_whitened_vectors(spark, rows):
    found = whiten(spark, spark.createDataFrame([(i, v, "own", "own") for i, v in rows], SCHEMA).repartition(4)).collect()
    usable = [(i, np.floor(np.array(v) * 256).astype(int)) for i, v in rows if v and None not in v and np.isfinite(v).all()]
    fit = np.unique([x for _, x in usable], axis=0)
    centred = fit - fit.mean(axis=0)
    covariance = centred.T @ centred / len(fit)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    assert len(found) == 4 * len(usable)
    signs = {}
    expected = {(i, c + 1): ((x - fit.mean(axis=0)) @ vectors[:, c] / values[c] ** 0.5, int(((len(fit) * x - fit.sum(axis=0)) ** 2).sum()))
                for i, x in usable for c in range(4)}
    for row in found:
        whitened, deviation = expected[row.vec_id, row.component]
        sign = signs.setdefault(row.component, np.sign(whitened * row.whitened))
        assert row.whitened * sign == pytest.approx(whitened, abs=1e-9)
        assert row.deviation == deviation and row.n == len(fit)
        assert row.explained == pytest.approx(values[row.component - 1] / np.trace(covariance), rel=1e-9)
        assert row.identity_error < 1e-9


def test_vectors_without_variance_and_of_other_lengths(spark):
    whitened = lambda rows: whiten(spark, spark.createDataFrame([(i, v, "", "") for i, v in rows], SCHEMA)).collect()
    assert whitened([]) == []
    assert whitened([(1, [1.0, 2.0]), (2, [1.0, 2.0])]) == []
    mixed = whitened([(1, [0.0, 1.0]), (2, [1.0, 1.0]), (3, [1.0]), (4, [3.0]), (5, [2.0, 2.0, 2.0])])
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 12)) for r in mixed) == [(1, 1, 1.0), (2, 1, 1.0), (3, 1, 1.0), (4, 1, 1.0)]


def test_entries_too_large(spark):
    with pytest.raises(Exception, match="can't be whitened"):
        whiten(spark, spark.createDataFrame([(1, [1e30], "", "")], SCHEMA))
