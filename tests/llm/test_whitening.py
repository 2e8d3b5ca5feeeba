import math

import numpy as np
import pytest

from clickrank.llm.whitening import leading_components, whiten


@pytest.mark.parametrize("values", [[9, 5, 2, 1, 0.5, 1e-3], [4, 4, 4, 1, 1, 1], [1, 1, 1, 1, 1, 1], [7, 0, 0, 0, 0, 0], [1e9, 1e9 - 1e-3, 3, 2, 1, 0], [2]])
def test_components_of_known_matrices(values):
    basis, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))
    matrix = basis * values @ basis.T
    found, vectors = leading_components(matrix, min(4, len(values)))
    assert np.allclose(found, values[:4], atol=1e-12 * max(values), rtol=0)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12 * max(values), rtol=0)


def test_diagonal_matrix_and_large_cluster():
    found, vectors = leading_components(np.diag([1.0, 3.0, 3.0, 2.0]), 3)
    assert np.allclose(found, [3, 3, 2]) and np.allclose(vectors.T @ vectors, np.eye(3), atol=1e-12)
    draw = np.random.default_rng(2).standard_normal((500, 64))
    matrix = draw.T @ draw / 500
    found, vectors = leading_components(matrix, 32)
    assert np.allclose(found, np.linalg.eigvalsh(matrix)[::-1][:32]) and np.allclose(matrix @ vectors, vectors * found)


def test_whitened_rows_against_plain_numpy(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.standard_normal((300, 6)) @ draw.standard_normal((6, 6))).astype(np.float32).tolist()
    odd = [None, [], [None] * 6, [1.0, 2.0], [math.nan] + [1.0] * 5, [math.inf] + [0.0] * 5, [3e38] * 6]
    rows = [(2**53 + i, v, "a", 7) for i, v in enumerate(vectors + odd)] + [(None, vectors[0], "b", 7)] * 2
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, x string, n int")
    found = whiten(table, 4).collect()
    used = [v for v in vectors] + [vectors[0]] * 2
    x = np.floor(64 * np.array(used, float)).astype(int) + 1_000_000
    assert len(found) == len(x)
    values, basis = np.linalg.eigh(np.cov(x.T, bias=True))
    values, basis = values[::-1][:4], basis[:, ::-1][:, :4]
    whitened = (x - x.mean(0)) @ basis / np.sqrt(values)
    by_id = {r["vec_id"]: r for r in found if r["vec_id"]}
    for i in range(300):
        row = by_id[2**53 + i]
        assert np.allclose(np.abs(row["whitened"]), np.abs(whitened[i]), atol=1e-8) and row["n"] == len(x)
        assert row["deviation"] == sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(x[i], x.sum(0)))
        assert np.allclose(row["explained"], values / np.trace(np.cov(x.T, bias=True))) and row["identity_error"] < 1e-9


def test_tables_without_variance(spark):
    kind = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], kind)).count() == 0
    same = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], kind)).collect()
    assert [(r["whitened"], r["deviation"], r["identity_error"]) for r in same] == [([], 0, None)] * 2
    line = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 2.0])], kind)).collect()
    assert sorted(round(r["whitened"][0], 9) for r in line) == [-1, 1]
