"""Field crosses as column expressions.

Each function takes the field vectors of a row as a list of array<double>
columns of a known width and returns a new column. Parameters are NumPy arrays
or floats fixed when the job is built, so every cross is plain arithmetic that
stays inside whole-stage code generation; no Python runs per row.

Pairs are the field pairs i < j in lexicographic order.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def pairs(n: int) -> list[tuple[int, int]]:
    """Field pairs i < j in lexicographic order."""
    return [(i, j) for i in range(n) for j in range(i + 1, n)]


def _at(v: Column, d: int) -> Column:
    return v.getItem(d)


def _sum(cols: Sequence[Column]) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out + c
    return out


def _lit(x: float) -> Column:
    return F.lit(float(x))


def _relu(c: Column) -> Column:
    return F.greatest(c, F.lit(0.0))


def dot(a: Column, b: Column, dim: int) -> Column:
    return _sum([_at(a, d) * _at(b, d) for d in range(dim)])


def hadamard(a: Column, b: Column, dim: int) -> Column:
    return F.array(*[_at(a, d) * _at(b, d) for d in range(dim)])


def bi_interaction(fields: Sequence[Column], dim: int) -> Column:
    """Per dimension: half of (sum of the fields squared minus the sum of squares)."""
    out = []
    for d in range(dim):
        s = _sum([_at(e, d) for e in fields])
        sq = _sum([_at(e, d) * _at(e, d) for e in fields])
        out.append(F.lit(0.5) * (s * s - sq))
    return F.array(*out)


def fm_cross(fields: Sequence[Column], dim: int) -> Column:
    """Factorization-machine second-order term: the sum over d of `bi_interaction`."""
    terms = []
    for d in range(dim):
        s = _sum([_at(e, d) for e in fields])
        sq = _sum([_at(e, d) * _at(e, d) for e in fields])
        terms.append(s * s - sq)
    return F.lit(0.5) * _sum(terms)


def inner_products(fields: Sequence[Column], dim: int) -> Column:
    """e_i . e_j for every pair."""
    return F.array(*[dot(fields[i], fields[j], dim) for i, j in pairs(len(fields))])


def hadamard_products(fields: Sequence[Column], dim: int) -> Column:
    """e_i * e_j element-wise for every pair."""
    return F.array(*[hadamard(fields[i], fields[j], dim) for i, j in pairs(len(fields))])


def kernel_products(fields: Sequence[Column], dim: int, kernel: np.ndarray, kernel_type: str = "mat") -> Column:
    """Kernel-weighted outer products per pair p.

    mat: kernel[a, p, b], value sum_ab e_j[a] K[a,p,b] e_i[b];
    vec: kernel[p, d], value sum_d K[p,d] e_i[d] e_j[d];
    num: kernel[p], value K[p] (e_i . e_j).
    """
    out = []
    for p, (i, j) in enumerate(pairs(len(fields))):
        ei, ej = fields[i], fields[j]
        if kernel_type == "mat":
            out.append(
                _sum([_at(ej, a) * _lit(kernel[a, p, b]) * _at(ei, b) for a in range(dim) for b in range(dim)])
            )
        elif kernel_type == "vec":
            out.append(_sum([_lit(kernel[p, d]) * _at(ei, d) * _at(ej, d) for d in range(dim)]))
        elif kernel_type == "num":
            out.append(_lit(kernel[p]) * dot(ei, ej, dim))
        else:
            raise ValueError(f"unknown kernel_type {kernel_type!r}")
    return F.array(*out)


def field_weighted_cross(fields: Sequence[Column], dim: int, strength: np.ndarray) -> Column:
    """Sum over pairs of strength[p] * (e_i . e_j)."""
    return _sum([_lit(strength[p]) * dot(fields[i], fields[j], dim) for p, (i, j) in enumerate(pairs(len(fields)))])


def field_embedded_cross(fields: Sequence[Column], dim: int, mats: np.ndarray) -> Column:
    """Per pair p: e_i^T (W_p + W_p^T) e_j, with mats of shape (P, D, D)."""
    out = []
    for p, (i, j) in enumerate(pairs(len(fields))):
        sym = mats[p] + mats[p].T
        out.append(_sum([_at(fields[i], a) * _lit(sym[a, b]) * _at(fields[j], b) for a in range(dim) for b in range(dim)]))
    return F.array(*out)


def _vec_mat(x: Column, w: np.ndarray, dim: int) -> list[Column]:
    """(x W)[b] = sum_a x[a] W[a, b]."""
    return [_sum([_at(x, a) * _lit(w[a, b]) for a in range(dim)]) for b in range(w.shape[1])]


def bilinear_cross(fields: Sequence[Column], dim: int, weights: np.ndarray, bilinear_type: str = "interaction") -> Column:
    """Per pair: (e_i W) * e_j with W shared ('all', D x D), per left field ('each', F x D x D)
    or per pair ('interaction', P x D x D)."""
    out = []
    for p, (i, j) in enumerate(pairs(len(fields))):
        if bilinear_type == "all":
            w = weights
        elif bilinear_type == "each":
            w = weights[i]
        elif bilinear_type == "interaction":
            w = weights[p]
        else:
            raise ValueError(f"unknown bilinear_type {bilinear_type!r}")
        xw = _vec_mat(fields[i], w, dim)
        out.append(F.array(*[xw[d] * _at(fields[j], d) for d in range(dim)]))
    return F.array(*out)


def field_importance(fields: Sequence[Column], dim: int, w1: np.ndarray, w2: np.ndarray) -> tuple[Column, Column]:
    """Squeeze-and-excitation: z_f = mean(e_f), a = relu(relu(z W1) W2); returns (a, a_f * e_f)."""
    n = len(fields)
    z = [_sum([_at(e, d) for d in range(dim)]) / F.lit(float(dim)) for e in fields]
    h = [_relu(_sum([z[f] * _lit(w1[f, k]) for f in range(n)])) for k in range(w1.shape[1])]
    a = [_relu(_sum([h[k] * _lit(w2[k, f]) for k in range(w2.shape[0])])) for f in range(n)]
    re = [F.array(*[a[f] * _at(fields[f], d) for d in range(dim)]) for f in range(n)]
    return F.array(*a), F.array(*re)


def group_cross(
    groups: Sequence[Sequence[Column]], dim: int, cross: np.ndarray | None = None, within: Sequence[float] | None = None
) -> Column:
    """Field-group interaction: sum_{g<h} m_gh s_g*s_h + sum_g f_g (s_g^2 - sum_{i in g} e_i^2), per dimension.

    At the initial parameters m = 1 and f = 0.5 and the biases are 0. Needs at least two groups.
    """
    if len(groups) < 2:
        raise ValueError("group_cross needs at least two field groups")
    g = len(groups)
    if cross is None:
        cross = np.ones((g, g))
    if within is None:
        within = [0.5] * g
    out = []
    for d in range(dim):
        s = [_sum([_at(e, d) for e in grp]) for grp in groups]
        terms = [_lit(cross[a, b]) * s[a] * s[b] for a, b in pairs(g)]
        for k, grp in enumerate(groups):
            terms.append(_lit(within[k]) * (s[k] * s[k] - _sum([_at(e, d) * _at(e, d) for e in grp])))
        out.append(_sum(terms))
    return F.array(*out)


def _softmax(logits: Sequence[Column]) -> list[Column]:
    m = F.greatest(*logits) if len(logits) > 1 else logits[0]
    ex = [F.exp(x - m) for x in logits]
    tot = _sum(ex)
    return [x / tot for x in ex]


def attention_cross(
    fields: Sequence[Column], dim: int, w_att: np.ndarray, b_att: np.ndarray, h: np.ndarray, p: np.ndarray
) -> tuple[Column, Column]:
    """Attentional FM: b_p = e_i*e_j, s_p = h . relu(b_p W + b), a = softmax(s), out = p . sum_p a_p b_p.

    Returns (score, pair weights).
    """
    prs = pairs(len(fields))
    prods = [[_at(fields[i], d) * _at(fields[j], d) for d in range(dim)] for i, j in prs]
    scores = []
    for bp in prods:
        u = [_relu(_sum([bp[d] * _lit(w_att[d, k]) for d in range(dim)]) + _lit(b_att[k])) for k in range(w_att.shape[1])]
        scores.append(_sum([_lit(h[k]) * u[k] for k in range(len(u))]))
    a = _softmax(scores)
    pooled = [_sum([a[q] * prods[q][d] for q in range(len(prs))]) for d in range(dim)]
    return _sum([_lit(p[d]) * pooled[d] for d in range(dim)]), F.array(*a)


def polynomial_cross(
    x0: Sequence[Column], weights: Sequence[np.ndarray], biases: Sequence[np.ndarray], parameterization: str = "vector"
) -> Column:
    """Cross network layers over the concatenated vector x0 (a list of scalar columns).

    vector: x <- x0 (x . w) + b + x;  matrix: x <- x0 * (W x + b) + x.
    """
    x = list(x0)
    n = len(x0)
    for w, b in zip(weights, biases):
        if parameterization == "vector":
            s = _sum([x[k] * _lit(w[k]) for k in range(n)])
            x = [x0[k] * s + _lit(b[k]) + x[k] for k in range(n)]
        elif parameterization == "matrix":
            x = [x0[r] * (_sum([_lit(w[r, k]) * x[k] for k in range(n)]) + _lit(b[r])) + x[r] for r in range(n)]
        else:
            raise ValueError(f"unknown parameterization {parameterization!r}")
    return F.array(*x)


def flatten_fields(fields: Sequence[Column], dim: int) -> list[Column]:
    return [_at(e, d) for e in fields for d in range(dim)]


def field_gate(fields: Sequence[Column], dim: int, gate_logits: Sequence[float], tau: float = 1.0) -> Column:
    """Scale field f by softmax(g / tau)_f and flatten; tau must not be 0."""
    if tau == 0:
        raise ValueError("field_gate temperature must not be 0")
    g = np.asarray(gate_logits, dtype=np.float64) / tau
    a = np.exp(g - g.max())
    a = a / a.sum()
    return F.array(*[_lit(a[f]) * _at(e, d) for f, e in enumerate(fields) for d in range(dim)])


def kmax_pool(fields: Sequence[Column], dim: int, k: int) -> Column:
    """Per dimension, the k largest values across fields in descending order."""
    return F.array(
        *[F.slice(F.sort_array(F.array(*[_at(e, d) for e in fields]), asc=False), 1, k) for d in range(dim)]
    )
