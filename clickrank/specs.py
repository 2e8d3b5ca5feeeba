"""Feature specifications: the declared, fixed schema of an example table.

A model binds to a list of specs, not to the table: categorical fields carry
their vocabulary size and vector width, multi-valued fields their pooling, and
numeric fields an optional transform kept as SQL text so it can be saved.
Field order is part of a model's meaning, because pair weights are positional.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field
from math import floor


def auto_dim(vocabulary_size: int) -> int:
    """The automatic vector width 6 * floor(V ** 0.25)."""
    return 6 * int(floor(vocabulary_size**0.25))


@dataclass(frozen=True)
class Categorical:
    name: str
    vocabulary_size: int
    embedding_dim: int = 4
    use_hash: bool = False
    embedding_name: str | None = None
    group_name: str = "default_group"
    trainable: bool = True

    @property
    def table(self) -> str:
        return self.embedding_name or self.name


@dataclass(frozen=True)
class MultiValued:
    name: str
    vocabulary_size: int
    maxlen: int
    embedding_dim: int = 4
    combiner: str = "mean"
    length_name: str | None = None
    weight_name: str | None = None
    weight_norm: bool = True
    embedding_name: str | None = None
    group_name: str = "default_group"

    @property
    def table(self) -> str:
        return self.embedding_name or self.name


@dataclass(frozen=True)
class Numeric:
    name: str
    dimension: int = 1
    transform: str | None = None  # SQL over the variable `x`, e.g. "ln(1 + greatest(x, 0))"


@dataclass(frozen=True)
class FeatureSet:
    """Ordered specs for the sparse (embedded) and dense parts of a model."""

    sparse: tuple = field(default_factory=tuple)
    sequences: tuple = field(default_factory=tuple)
    dense: tuple = field(default_factory=tuple)

    def names(self) -> list[str]:
        seen: list[str] = []
        for s in (*self.sparse, *self.sequences, *self.dense):
            for n in (s.name, getattr(s, "length_name", None), getattr(s, "weight_name", None)):
                if n and n not in seen:
                    seen.append(n)
        return seen

    def tables(self) -> dict[str, tuple[int, int]]:
        """Vector tables by name with (vocabulary size, width); conflicting declarations raise."""
        out: dict[str, tuple[int, int]] = {}
        for s in (*self.sparse, *self.sequences):
            key = (s.vocabulary_size, s.embedding_dim)
            if s.table in out and out[s.table] != key:
                raise ValueError(f"table {s.table!r} declared with {out[s.table]} and {key}")
            out[s.table] = key
        return out

    def to_json(self) -> str:
        return json.dumps(
            {
                "sparse": [asdict(s) for s in self.sparse],
                "sequences": [asdict(s) for s in self.sequences],
                "dense": [asdict(s) for s in self.dense],
            }
        )

    @staticmethod
    def from_json(text: str) -> "FeatureSet":
        d = json.loads(text)
        return FeatureSet(
            tuple(Categorical(**s) for s in d["sparse"]),
            tuple(MultiValued(**s) for s in d["sequences"]),
            tuple(Numeric(**s) for s in d["dense"]),
        )
