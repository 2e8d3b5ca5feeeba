"""Parameter tables and their deterministic initial values.

Vector tables are DataFrames keyed by (table, id). A row that was never
trained has a value that is a pure function of (table, id, dimension, seed),
so tables start empty and any task can produce an untrained row by itself.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO52 = float(2**52)


def _uniform(seed: int, table: Column, idx: Column, d: int, salt: int) -> Column:
    h = F.pmod(F.xxhash64(F.lit(seed), table, idx.cast("bigint"), F.lit(d), F.lit(salt)), F.lit(2**52))
    return (h.cast("double") + F.lit(0.5)) / F.lit(_TWO52)


def init_vectors(table: Column, idx: Column, dim: int, seed: int, stddev: float = 1e-4) -> Column:
    """normal(0, stddev) values per (table, id, d) by Box-Muller over hashed uniforms."""
    comps = []
    for d in range(dim):
        u1 = _uniform(seed, table, idx, d, 1)
        u2 = _uniform(seed, table, idx, d, 2)
        comps.append(F.lit(stddev) * F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * np.pi) * u2))
    return F.array(*comps)


def init_vectors_np(seed: int, table: str, ids: np.ndarray, dim: int, stddev: float = 1e-4) -> np.ndarray:
    """The same initial values computed inside a task for a batch of ids (NumPy)."""
    ids = np.asarray(ids, dtype=np.int64)
    key = (np.uint64(abs(hash_str(table))) ^ np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)).astype(np.uint64)
    out = np.empty((len(ids), dim))
    x = ids.astype(np.uint64)
    for d in range(dim):
        u1 = _mix(x, key, np.uint64(2 * d + 1))
        u2 = _mix(x, key, np.uint64(2 * d + 2))
        out[:, d] = stddev * np.sqrt(-2.0 * np.log(u1)) * np.cos(2 * np.pi * u2)
    return out


def hash_str(s: str) -> int:
    import hashlib

    return int(hashlib.md5(s.encode("utf-8")).hexdigest()[:15], 16)


def _mix(x: np.ndarray, key: np.uint64, salt: np.uint64) -> np.ndarray:
    """SplitMix64 finaliser of (x, key, salt), mapped to (0, 1)."""
    with np.errstate(over="ignore"):
        z = x * np.uint64(0x9E3779B97F4A7C15) + key + salt * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        z = z ^ (z >> np.uint64(31))
    return ((z >> np.uint64(11)).astype(np.float64) + 0.5) / float(2**53)
