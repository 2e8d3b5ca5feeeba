"""Deterministic weights derived from names.

Fixed, untrained models (and test oracles) need weights that any engine can
derive from a parameter's name alone. `name_hash` takes the first 15 hex
digits of the MD5 of the UTF-8 name as an integer; `name_weight` maps it to
an exactly representable double in [-1000/1024, 1000/1024].
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.lit(c) if isinstance(c, str) else c


def name_hash(s: Column) -> Column:
    """First 15 hex digits of md5(s) read as a non-negative bigint."""
    return F.conv(F.substring(F.md5(s), 1, 15), 16, 10).cast("bigint")


def name_weight(s: Column | str) -> Column:
    """(H(s) mod 2001 - 1000) / 1024 as a double."""
    h = name_hash(_col(s))
    return ((h % F.lit(2001)) - F.lit(1000)).cast("double") / F.lit(1024.0)


def weight_name(*parts) -> Column:
    """Concatenate literal strings and columns into a weight name."""
    cols = [F.lit(p) if isinstance(p, (str, int)) else p.cast("string") for p in parts]
    return F.concat(*cols)


def named_vector(prefix: str, value: Column, dim: int) -> Column:
    """The vector [w('prefix:value:0'), ..., w('prefix:value:dim-1')]."""
    return F.array(*[name_weight(weight_name(prefix + ":", value, f":{d}")) for d in range(dim)])


def constant_weight(name: str) -> float:
    """The same weight computed on the driver, for per-job constants."""
    import hashlib

    h = int(hashlib.md5(name.encode("utf-8")).hexdigest()[:15], 16)
    return ((h % 2001) - 1000) / 1024.0


def constant_matrix(fmt: str, shape: Sequence[int]):
    """A NumPy array of driver-side constant weights named by `fmt.format(*index)`."""
    import itertools

    import numpy as np

    out = np.zeros(shape, dtype=np.float64)
    for idx in itertools.product(*[range(n) for n in shape]):
        out[idx] = constant_weight(fmt.format(*idx))
    return out
