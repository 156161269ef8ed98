import numpy as np
import pytest

from tidemark.llm import whitening
from tidemark.llm.characteristic import eigenvectors, join_remainders, largest_roots, polynomial_modulo, enough_primes, roots_above


def determinant_polynomial(matrix):
    """The characteristic polynomial by traces of powers, in whole numbers."""
    size = len(matrix)
    power, found = np.zeros((size, size), object), [1]
    for k in range(1, size + 1):
        power = matrix @ power + found[-1] * np.identity(size, int).astype(object)
        found.append(-int(np.trace(matrix @ power)) // k)
    return found


@pytest.mark.parametrize("rank", [1, 3, 7])
def test_polynomial_is_exact(rank):
    rows = np.random.default_rng(rank).integers(-(10**6), 10**6, (rank, 7)).astype(object)
    matrix = rows.T @ rows
    found = join_remainders((p, polynomial_modulo(matrix, p)) for p in enough_primes(matrix))
    assert found == determinant_polynomial(matrix)
    assert roots_above(found, 0) == rank


def test_repeated_roots_have_vectors_at_right_angles():
    turn = np.array([[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]], object)
    matrix = turn @ np.diag(np.array([9, 9, 2, 0], object)) @ turn.T  # eigenvalues 36, 36, 8 and 0
    roots = largest_roots(determinant_polynomial(matrix), 8)
    vectors, values = eigenvectors(matrix, roots)
    assert [round(float(v), 12) for v in values] == [36, 36, 8]
    assert np.allclose(vectors @ vectors.T, np.identity(3), atol=1e-14)
    assert np.allclose(vectors @ matrix.astype(float), np.array([36, 36, 8])[:, None] * vectors, atol=1e-12)


def test_whitened_vectors_match_a_plain_decomposition(spark):
    dice = np.random.default_rng(5)
    rows = dice.normal(size=(300, 6)) @ np.diag([5, 4, 3, 2, 1, 0.5]) / 10
    odd = [(900, None), (901, [0.1] * 5 + [None]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, []), (905, [0.5, 0.5])]
    given = [(k, r.tolist()) for k, r in enumerate(rows)] + [(0, rows[0].tolist())] + odd
    table = whitening.grid(spark.createDataFrame(given, "id int, v array<double>").repartition(5), "v")
    fitted = whitening.fit(table, "v", components=4)
    found = whitening.whiten(table, "v", fitted)
    assert fitted.n == 301
    assert whitening.identity_error(found, 4) < 1e-12
    x = np.floor(np.vstack((rows, rows[:1])) * 1024)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = np.abs((x - x.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]))
    got = {r["id"]: r["whitened"] for r in found.collect()}
    assert np.allclose(np.abs([got[k]["scores"] for k in range(300)]), expected[:300], atol=1e-9)
    assert got[7]["deviation"] == int(((301 * x[7] - x.sum(axis=0)) ** 2).sum())


@pytest.mark.parametrize("rows", [[], [(1, [0.5, 0.25])], [(1, [0.5, 0.5]), (2, [0.5, 0.5])]])
def test_vectors_without_variance_have_no_components(spark, rows):
    table = whitening.grid(spark.createDataFrame(rows, "id int, v array<float>"), "v")
    fitted = whitening.fit(table, "v")
    found = whitening.whiten(table, "v", fitted).collect()
    assert len(fitted.components) == 0
    assert [(len(r["whitened"]["scores"]), r["whitened"]["deviation"]) for r in found] == [(0, 0)] * len(rows)


def test_far_entries_stay_exact(spark):
    rows = [(k, [float(k * 2**20), float(k % 3)]) for k in range(20)]
    table = whitening.grid(spark.createDataFrame(rows, "id int, v array<double>"), "v")
    n, sums, matrix, _ = whitening.scatter(table, "v")
    x = np.array([[k * 2**30, k % 3 * 1024] for k in range(20)], object)
    assert (n, sums.tolist()) == (20, x.sum(axis=0).tolist())
    assert (matrix == n * (x.T @ x) - np.outer(x.sum(axis=0), x.sum(axis=0))).all()
    with pytest.raises(Exception, match="beyond 2"):
        whitening.grid(spark.createDataFrame([(1, [2.0**41])], "id int, v array<double>"), "v").collect()
