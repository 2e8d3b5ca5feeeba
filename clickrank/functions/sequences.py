"""Sequence expressions over array columns: padding, masking, pooling and position codes."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def pad_sequence(ids: Column, maxlen: int, value: int = 0) -> Column:
    """Pad at the end to `maxlen`; longer lists keep their last `maxlen` items."""
    kept = F.when(F.size(ids) > maxlen, F.slice(ids, -maxlen, maxlen)).otherwise(ids)
    pad = F.array_repeat(F.lit(value).cast("bigint"), F.greatest(F.lit(maxlen) - F.size(kept), F.lit(0)))
    return F.concat(kept.cast("array<bigint>"), pad)


def mask_by_length(ids: Column, length: Column) -> Column:
    """The first `length` positions."""
    return F.slice(ids, 1, length)


def mask_by_id(ids: Column, padding: int = 0) -> Column:
    """The positions whose id is not the padding id, in order."""
    return F.filter(ids, lambda x: x != F.lit(padding))


def pool_sequence(vectors: Column, dim: int, mode: str = "mean") -> Column:
    """Element-wise sum, mean (over length + 1e-8) or max of a list of vectors; empty gives zeros."""
    n = F.size(vectors).cast("double")
    out = []
    for d in range(dim):
        comp = F.transform(vectors, _component(d))
        if mode == "sum":
            out.append(F.aggregate(comp, F.lit(0.0), lambda a, x: a + x))
        elif mode == "mean":
            out.append(F.aggregate(comp, F.lit(0.0), lambda a, x: a + x) / (n + F.lit(1e-8)))
        elif mode == "max":
            out.append(F.coalesce(F.array_max(comp), F.lit(0.0)))
        else:
            raise ValueError(f"unknown pooling mode {mode!r}")
    return F.array(*out)


def _component(d: int):
    def get(v: Column) -> Column:
        return v[d]

    return get


def weighted_sum(vectors: Column, weights: Column, dim: int, softmax: bool = False) -> Column:
    """Sum of vectors scaled by weights, or by the softmax of the weights (shifted by their max)."""
    if softmax:
        m = F.array_max(weights)
        ex = F.transform(weights, lambda w: F.exp(w - m))
        tot = F.aggregate(ex, F.lit(0.0), lambda a, x: a + x)
        weights = F.transform(ex, lambda e: e / tot)
    pairs = F.arrays_zip(vectors.alias("v"), weights.alias("w"))
    return F.array(
        *[F.aggregate(pairs, F.lit(0.0), _weighted_add(d)) for d in range(dim)]
    )


def _weighted_add(d: int):
    def add(a: Column, z: Column) -> Column:
        return a + z["w"].cast("double") * z["v"][d]

    return add


def position_encode(vectors: Column, dim: int, scale: bool = True, zero_pad: bool = False) -> Column:
    """Add sin (even d) / cos (odd d) of t / 10000^(2 floor(d/2) / D), times sqrt(D) if scaled."""
    factor = math.sqrt(dim) if scale else 1.0

    def per_position(v: Column, t: Column) -> Column:
        comps = []
        for d in range(dim):
            angle = t.cast("double") / F.lit(10000.0 ** (2 * (d // 2) / dim))
            code = F.sin(angle) if d % 2 == 0 else F.cos(angle)
            if zero_pad:
                code = F.when(t == 0, F.lit(0.0)).otherwise(code)
            comps.append(v[d] + F.lit(factor) * code)
        return F.array(*comps)

    return F.transform(vectors, per_position)
