"""Field crosses on made-up rows, each against the same formula in NumPy."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickrank.functions import crosses

FIELDS, DIM, ROWS = 4, 3, 5
PAIRS = list(combinations(range(FIELDS), 2))
DRAW = np.random.default_rng(0)
VECTORS = DRAW.uniform(-2, 2, (ROWS, FIELDS, DIM))


def weights(*shape):
    return np.random.default_rng(len(shape)).uniform(-1, 1, shape)


def columns():
    return [F.col(f"f{i}") for i in range(FIELDS)]


@pytest.fixture(scope="module")
def rows(spark):
    schema = "id int, " + ", ".join(f"f{i} array<double>" for i in range(FIELDS))
    return spark.createDataFrame([(r, *VECTORS[r].tolist()) for r in range(ROWS)], schema)


def check(rows, expressions, formula):
    """`expressions` of the columns equal `formula` of each row's matrix of field vectors."""
    expressions = expressions if isinstance(expressions, tuple) else (expressions,)
    for row in rows.select("id", *(e.alias(f"v{i}") for i, e in enumerate(expressions))).collect():
        expected = formula(VECTORS[row["id"]])
        for found, value in zip(row[1:], expected if isinstance(expected, tuple) else (expected,)):
            assert np.allclose(np.array(found), value, atol=1e-9)


def products(e):
    return np.array([e[i] * e[j] for i, j in PAIRS])


def relu(x):
    return np.maximum(x, 0)


def test_kernel_products(rows):
    for kind, kernel, form in (
        ("mat", weights(DIM, len(PAIRS), DIM), lambda e, k: [e[j] @ k[:, p] @ e[i] for p, (i, j) in enumerate(PAIRS)]),
        ("vec", weights(len(PAIRS), DIM), lambda e, k: (products(e) * k).sum(1)),
        ("num", weights(len(PAIRS)), lambda e, k: products(e).sum(1) * k),
    ):
        check(rows, crosses.kernel_products(columns(), DIM, kernel, kind), lambda e: form(e, kernel))
    with pytest.raises(ValueError):
        crosses.kernel_products(columns(), DIM, kernel, "other")


def test_weighted_and_embedded_field_pairs(rows):
    strength, matrices = weights(len(PAIRS)), weights(len(PAIRS), DIM, DIM)
    check(rows, crosses.field_weighted_cross(columns(), DIM, strength), lambda e: strength @ products(e).sum(1))
    both = matrices + matrices.transpose(0, 2, 1)
    check(rows, crosses.field_embedded_cross(columns(), DIM, matrices), lambda e: [e[i] @ both[p] @ e[j] for p, (i, j) in enumerate(PAIRS)])


def test_bilinear_cross(rows):
    for kind, w, own in (
        ("all", weights(DIM, DIM), lambda w, p, i: w),
        ("each", weights(FIELDS, DIM, DIM), lambda w, p, i: w[i]),
        ("interaction", weights(len(PAIRS), DIM, DIM), lambda w, p, i: w[p]),
    ):
        check(rows, crosses.bilinear_cross(columns(), DIM, w, kind), lambda e: [(e[i] @ own(w, p, i)) * e[j] for p, (i, j) in enumerate(PAIRS)])


def test_field_importance(rows):
    squeeze, excite = weights(FIELDS, 2), weights(2, FIELDS) + 0.5

    def formula(e):
        importance = relu(relu(e.mean(1) @ squeeze) @ excite)
        return importance, importance[:, None] * e

    check(rows, crosses.field_importance(columns(), DIM, squeeze, excite), formula)


def test_group_cross(rows):
    groups = [columns()[:1], columns()[1:]]

    def formula(e):
        # at the initial parameters all pairs count once, in groups and between them
        return products(e).sum(0)

    check(rows, crosses.group_cross(groups, DIM), formula)
    with pytest.raises(ValueError):
        crosses.group_cross(groups[:1], DIM)


def test_attention_cross(rows):
    w, b, h, p = weights(DIM, 4), weights(4), weights(4) + 1, weights(DIM)

    def formula(e):
        scores = relu(products(e) @ w + b) @ h
        shares = np.exp(scores) / np.exp(scores).sum()
        return p @ (shares @ products(e)), shares

    check(rows, crosses.attention_cross(columns(), DIM, w, b, h, p), formula)


def test_polynomial_cross(rows):
    n, flat = FIELDS * DIM, crosses.flatten_fields(columns(), DIM)
    biases = [weights(n), weights(n) / 2]
    for kind, layers, step in (
        ("vector", [weights(n), weights(n) / 3], lambda x0, x, w, b: x0 * (x @ w) + b + x),
        ("matrix", [weights(n, n), weights(n, n) / 3], lambda x0, x, w, b: x0 * (w @ x + b) + x),
    ):

        def formula(e):
            x = e.ravel()
            for w, b in zip(layers, biases):
                x = step(e.ravel(), x, w, b)
            return x

        check(rows, crosses.polynomial_cross(flat, layers, biases, kind), formula)
