"""Distributed training and scoring of the model families as Spark jobs.

Parameters live in one long table `(table, id, d, w, m, v)`. Training works on packed arrays:

1. examples are dealt to shards once, which keep their ids as rows of one matrix and stay in place;
2. each round, every shard runs mini-batch steps from the shared weights and optimizer state (untrained rows are produced
   inside the task from a hash of their name and seed), and sends its vectors to the parts that own them;
3. the parts average them over the shards that trained them, and send each shard the means of its own rows;
4. after the last round the means are stored as the parameter table.

Dense parameters are bounded by the architecture, not the data, so they
are averaged by Spark and broadcast. Vector tables never go through the
driver. Shard count follows the data size, so no shard outgrows a task.
"""

from __future__ import annotations

import math
import pickle
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickrank.models import autodiff as A
from clickrank.models.layers import Ctx
from clickrank.models.tables import init_vectors_np
from clickrank.session import cut_lineage

PARAM_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("d", T.IntegerType()),
        T.StructField("w", T.DoubleType()),
        T.StructField("m", T.DoubleType()),
        T.StructField("v", T.DoubleType()),
    ]
)
# A shard is trained sequentially by one task, and shards are averaged between rounds. Larger inputs first make more
# shards, so that all cores have work; then shards grow up to what a task holds, as each one needs its own copy of vectors.
ROWS_PER_SHARD = 1 << 16
SPREAD_SHARDS = 48
MOST_ROWS_PER_SHARD = 500_000
# Tasks that average the dense parameters.
DENSE_PARTS = 4
TINY = 1e-30
# Most examples that one group of a scoring job holds, and that go through the model at once.
ROWS_PER_SCORING_GROUP = 20_000
ROWS_PER_SCORING_BATCH = 2_048
# Weights of a parameter table that one task looks up for a scoring job.
WEIGHTS_PER_PART = 2_000_000


@dataclass(frozen=True)
class View:
    """A batch input looked up from a vector table: one id column or one id-list column."""

    name: str
    column: str
    table: str
    dim: int
    kind: str = "sparse"  # or "seq"
    maxlen: int = 0
    length_column: str | None = None


@dataclass
class ModelSpec:
    """What a model binds to, and how it trains."""

    family: str
    views: list
    dense: list = field(default_factory=list)
    labels: list = field(default_factory=lambda: ["label"])
    tasks: list = field(default_factory=lambda: ["binary"])
    hp: dict = field(default_factory=dict)
    extra_columns: list = field(default_factory=list)  # other per-row inputs a family reads
    seed: int = 1024
    batch_size: int = 256
    optimizer: str = "adam"
    lr: float = 0.001
    l2_embedding: float = 1e-5
    loss_on: str = "logit"  # or "probability"
    loss_reduction: str = "mean"  # or "sum" over the batch
    task_loss_weights: list | None = None

    def to_dict(self) -> dict:
        d = dict(self.__dict__)
        d["views"] = [v.__dict__ for v in self.views]
        return d

    @staticmethod
    def from_dict(d: dict) -> "ModelSpec":
        d = dict(d)
        d["views"] = [View(**v) for v in d["views"]]
        return ModelSpec(**d)


@dataclass
class TrainState:
    params: DataFrame  # the long parameter table, checkpointed
    dense: dict  # dense parameter values, optimizer moments and step
    epoch: int = 0


def _forward(spec: ModelSpec, ctx: Ctx):
    from clickrank.models.families import FAMILIES

    return FAMILIES[spec.family](spec, ctx)


def _pad(values, maxlen: int) -> np.ndarray:
    rows = [() if seq is None else seq[:maxlen] for seq in values]
    lengths = np.fromiter(map(len, rows), dtype=np.int64, count=len(rows))
    out = np.zeros((len(rows), maxlen), dtype=np.int64)
    if lengths.any():
        out[np.arange(maxlen) < lengths[:, None]] = np.concatenate(rows)
    return out


def _adam(w, m, v, g, lr, t, b1=0.9, b2=0.999, eps=1e-7):
    m *= b1
    m += (1 - b1) * g
    # moments that fade away would end as subnormal numbers, which are slow
    m += TINY
    v *= b2
    v += (1 - b2) * g * g
    v += TINY
    change = np.sqrt(v / (1 - b2**t))
    change += eps
    np.divide(m, change, out=change)
    change *= lr / (1 - b1**t)
    w -= change


def _adagrad(w, acc, g, lr, eps=1e-7):
    acc += g * g
    w -= lr * g / (np.sqrt(acc) + eps)


def _ftrl(w, n_acc, z, g, lr, l1=0.0, l2=0.0, beta=0.0):
    sigma = (np.sqrt(n_acc + g * g) - np.sqrt(n_acc)) / lr
    z += g - sigma * w
    n_acc += g * g
    denom = (beta + np.sqrt(n_acc)) / lr + 2 * l2
    w[:] = np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / denom)


def _loss(spec: ModelSpec, out, y: np.ndarray, weights: np.ndarray | None):
    """Mean loss over the batch, summed over tasks."""
    total = None
    n = y.shape[0]
    for k, task in enumerate(spec.tasks):
        yk = y[:, k : k + 1]
        valid = ~np.isnan(yk)
        yk = np.nan_to_num(yk)
        lw = 1.0 if spec.task_loss_weights is None else spec.task_loss_weights[k]
        if task == "binary" and spec.loss_on == "logit":
            z = out[:, k : k + 1]
            s = 1.0 / (1.0 + np.exp(-np.clip(z.v, -60, 60)))
            val = np.maximum(z.v, 0) - z.v * yk + np.log1p(np.exp(-np.abs(z.v)))
            grad = (s - yk) * valid / n

            def back(g, grad=grad):
                return (g * grad,)

            term = A._node(np.array((val * valid).sum() / n), (z,), back)
        elif task == "binary":
            p = A.where(valid, out[:, k : k + 1], 0.5)
            eps = 1e-7
            pc = A.where((p.v > eps) & (p.v < 1 - eps), p, np.clip(p.v, eps, 1 - eps))
            term = A.tsum(-(yk * A.log(pc) + (1 - yk) * A.log(1.0 - pc)) * valid) * (1.0 / n)
        else:
            e = out[:, k : k + 1] - yk
            term = A.tsum(e * e * valid) * (1.0 / n)
        term = term * (lw * (n if spec.loss_reduction == "sum" else 1.0))
        total = term if total is None else total + term
    return total


def _prepare_columns(spec: ModelSpec, pdf: pd.DataFrame) -> dict:
    cols = {}
    for vw in spec.views:
        if vw.column in cols:
            continue
        if vw.kind == "sparse":
            cols[vw.column] = pdf[vw.column].fillna(0).to_numpy(dtype=np.int64)
        else:
            cols[vw.column] = _pad(pdf[vw.column].tolist(), vw.maxlen)
        if vw.length_column is not None and vw.length_column not in cols:
            cols[vw.length_column] = pdf[vw.length_column].fillna(0).to_numpy(dtype=np.int64)
    for c in spec.extra_columns:
        col = pdf[c]
        if col.dtype == object:
            cols[c] = _pad(col.tolist(), spec.hp.get(f"{c}.maxlen", 1))
        else:
            cols[c] = col.fillna(0).to_numpy()
    if spec.dense:
        cols["__dense"] = pdf[spec.dense].fillna(0.0).to_numpy(dtype=np.float64)
    return cols


def _dense_params(dense_state: dict) -> dict:
    return {
        k: np.array(v["w"], dtype=np.float64).reshape(v["shape"]).copy() for k, v in dense_state.get("params", {}).items()
    }


class _Layout:
    """Where the vectors of a model's tables lie in one matrix of a shard.

    Tables that are looked up by the same columns share their ids: such a space has one matrix row for each id, with the
    vectors of its tables side by side.
    """

    def __init__(self, spec: ModelSpec):
        columns: dict[str, set] = {}
        for vw in spec.views:
            columns.setdefault(vw.table, set()).add(vw.column)
        dims = {vw.table: vw.dim for vw in spec.views}
        self.spaces = sorted({tuple(sorted(c)) for c in columns.values()})
        ends = [0] * len(self.spaces)
        self.slots = {}
        for table, used in columns.items():
            space = self.spaces.index(tuple(sorted(used)))
            self.slots[table] = (space, ends[space], ends[space] + dims[table])
            ends[space] += dims[table]
        self.width = max(ends, default=0)
        self.linear = np.zeros((len(ends), self.width), dtype=bool)
        for table, (space, start, end) in self.slots.items():
            self.linear[space, start:end] = table.startswith("lin:")
        sparse = {vw.column for vw in spec.views if vw.kind == "sparse"}
        lookups = [(space, column) for space, used in enumerate(self.spaces) for column in used]
        wanted = [(self.slots[vw.table][0], vw.column) for vw in spec.views]
        # in the order in which the model names its fields, so that fields which are used together lie together
        self.single = sorted((at for at in lookups if at[1] in sparse), key=wanted.index)
        self.lists = [at for at in lookups if at[1] not in sparse]
        # lists without a length of their own end at the id 0
        self.padded = {vw.column for vw in spec.views if vw.kind != "sparse" and vw.length_column is None}
        self.places = {}
        self.decay = np.zeros((len(self.single), self.width), dtype=np.float32)
        for vw, at in zip(spec.views, wanted):
            if vw.kind == "sparse":
                member, (_, start, end) = self.single.index(at), self.slots[vw.table]
                self.places[vw.name] = (member, start, end)
                if not vw.table.startswith("lin:"):
                    self.decay[member, start:end] += 2 * spec.l2_embedding

    def initial(self, space: np.ndarray, ids: np.ndarray, seed: int, dtype=np.float32) -> np.ndarray:
        w = np.zeros((len(ids), self.width), dtype=dtype)
        for table, (at, start, end) in self.slots.items():
            if not table.startswith("lin:"):
                rows = np.flatnonzero(space == at)
                w[rows, start:end] = init_vectors_np(seed, table, ids[rows], end - start)
        return w


def _owner(space: np.ndarray, ids: np.ndarray, parts: int) -> np.ndarray:
    """The part of the vector tables that each row belongs to."""
    return (ids + space) % parts


def _narrow(values: np.ndarray) -> np.ndarray:
    """Whole numbers in half the memory, where all of them fit."""
    limits = np.iinfo(np.int32)
    fits = values.dtype == np.int64 and values.size and limits.min <= values.min() and values.max() <= limits.max
    return values.astype(np.int32) if fits else values


def _pack_examples(spec: ModelSpec):
    """Cut batches of examples into one block of arrays for each shard."""

    def pack(batches):
        for batch in batches:
            pdf = batch.to_pandas()
            cols = {c: a.astype(np.float32) if c == "__dense" else _narrow(a) for c, a in _prepare_columns(spec, pdf).items()}
            cols["__labels"] = pdf[spec.labels].to_numpy(dtype=np.float32)
            cols["__order"] = pdf["_order"].to_numpy()
            shard = pdf["_shard"].to_numpy()
            order = np.argsort(shard, kind="stable")
            shards, starts = np.unique(shard[order], return_index=True)
            blocks = [pickle.dumps({c: a[rows] for c, a in cols.items()}, 5) for rows in np.split(order, starts[1:])] if len(pdf) else []
            yield pa.RecordBatch.from_arrays([pa.array(shards, pa.int32()), pa.array(blocks, pa.binary())], names=["shard", "block"])

    return pack


def _places(found: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Where the values lie in the sorted array `found`, which has all of them."""
    places = np.empty(values.shape, dtype=np.int32)
    for start in range(0, len(values), 1 << 14):
        places[start : start + (1 << 14)] = np.searchsorted(found, values[start : start + (1 << 14)])
    return places


def _index_columns(layout: _Layout, cols: dict, dtype) -> dict:
    """Replace the ids of examples by rows of one matrix, which has a row for each distinct id."""
    spaces, ids, single, lists, first = [], [], {}, {}, 0
    for space, used in enumerate(layout.spaces):
        found = np.unique(np.concatenate([np.unique(cols[c]) for c in used]))
        for column in used:
            rows = _places(found, cols[column])
            rows += first
            (single if (space, column) in layout.single else lists)[space, column] = rows
        spaces.append(np.full(len(found), space, dtype=np.int16))
        ids.append(found.astype(np.int64))
        first += len(found)
    looked_up = {c for used in layout.spaces for c in used}
    masks = {c: cols[c] != 0 for c in layout.padded}
    rest = {c: a.astype(dtype) if c == "__dense" else a for c, a in cols.items() if c not in looked_up}
    return {
        "space": np.concatenate(spaces), "ids": np.concatenate(ids), "single": np.stack([single[at] for at in layout.single], 1) if single else None,
        "lists": lists, "masks": masks, "cols": rest,
    }


def _sort_by_owner(ex: dict, parts: int) -> None:
    """Let the matrix rows that belong to one part lie together, from `ends[part]` to `ends[part + 1]`."""
    owner = _owner(ex["space"], ex["ids"], parts)
    order = np.argsort(owner, kind="stable")
    place = np.empty(len(order), dtype=np.int32)
    place[order] = np.arange(len(order), dtype=np.int32)
    ex["space"], ex["ids"], ex["ends"] = ex["space"][order], ex["ids"][order], np.searchsorted(owner[order], np.arange(parts + 1))
    for rows in (ex["single"], *ex["lists"].values()):
        for start in range(0, 0 if rows is None else len(rows), 1 << 14):
            rows[start : start + (1 << 14)] = place[rows[start : start + (1 << 14)]]


def _index_shard(layout: _Layout, parts: int):
    """Join a shard's blocks, and replace ids by their rows in the shard's matrix."""

    def index(items):
        shard, blocks = None, []
        for shard, block in items:
            blocks.append(pickle.loads(block))
        if not blocks:
            return
        order = np.argsort(np.concatenate([b["__order"] for b in blocks]), kind="stable")
        cols = {}
        for name in list(blocks[0]):
            cols[name] = np.concatenate([b.pop(name) for b in blocks])[order]
        del cols["__order"]
        ex = {**_index_columns(layout, cols, np.float32), "n": len(order)}
        cols.clear()
        _sort_by_owner(ex, parts)
        yield shard, ex

    return index


def _sums_by_row(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows and the sums of their values."""
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]][: len(rows)])
    return rows[starts], np.add.reduceat(values.take(order, axis=0), starts, axis=0) if len(starts) else values


def make_train_fn(spec: ModelSpec, layout: _Layout, dense_state, epoch: int, parts: int, lr_by_part: dict | None = None, local_epochs: int = 1):
    """A function that trains one shard from the shared weights, and sends what it changed to the parts that own it."""

    def train_shard(shard: int, ex: dict, shared):
        space, ids, n = ex["space"], ex["ids"], ex["n"]
        of_part = [slice(start, end) for start, end in zip(ex["ends"], ex["ends"][1:])]
        w = layout.initial(space, ids, spec.seed)
        m, v, touched = np.zeros_like(w), np.zeros_like(w), np.zeros(len(w), dtype=np.float32)
        for _, (part, known, *values) in shared:
            for mine, new in zip((w, m, v), values):
                mine[of_part[part]][known] = new[known]
        state = dense_state.value
        params = {k: p.astype(np.float32) for k, p in _dense_params(state).items()}
        moments = {
            k: tuple(np.array(p[x], dtype=np.float32).reshape(p["shape"]) for x in "mv") for k, p in state.get("params", {}).items()
        }
        step = float(state.get("step", 0.0))
        for local in range(local_epochs):
            order = np.random.default_rng([spec.seed, epoch + local, shard]).permutation(n)
            for start in range(0, n, spec.batch_size):
                bi = order[start : start + spec.batch_size]
                step += 1
                rows, grads = _train_batch(spec, layout, ex, bi, w, params, moments, lr_by_part, step)
                wr, mr, vr = (a.take(rows, axis=0) for a in (w, m, v))
                if lr_by_part:
                    linear = layout.linear[space[rows]]
                    for part, chosen in (("linear", linear), ("deep", ~linear)):
                        one = [a[chosen] for a in (wr, mr, vr)]
                        _apply(spec, lr_by_part, part, *one, grads[chosen], step)
                        for a, new in zip((wr, mr, vr), one):
                            a[chosen] = new
                else:
                    _apply(spec, None, "deep", wr, mr, vr, grads, step)
                w[rows], m[rows], v[rows] = wr, mr, vr
                touched[rows] += 1
        for part, rows in enumerate(of_part):
            yield part, (shard, space[rows], ids[rows], touched[rows], w[rows], m[rows], v[rows])
        none = np.zeros(1)
        for at, (name, value) in enumerate([("##step", np.array([step])), *params.items()]):
            yield parts + at % DENSE_PARTS, (name, n, value, *moments.get(name, (np.zeros_like(value), np.zeros_like(value)) if value.shape else (none, none)))

    def train(items):
        items = iter(items)
        # a shard's examples come first, and the shared weights go into its matrix one by one
        for shard, ex in items:
            with A.precision(np.float32):
                yield from train_shard(shard, ex, items)

    return train


def _look_up(spec, layout, ex, bi, w, ctx: Ctx) -> tuple:
    """Give a model the inputs of the examples `bi`, with vectors from the matrix `w`."""
    ctx.batch = {c: a[bi] for c, a in ex["cols"].items()}
    if spec.dense:
        ctx.dense = A.wrap(ctx.batch["__dense"])
    single = None if ex["single"] is None else ex["single"].take(bi, axis=0)
    vectors = None if single is None else w.take(single, axis=0)
    lists = {at: rows[bi] for at, rows in ex["lists"].items()}
    fields, sequences = [], []

    def look_up(names) -> A.T:
        """The vectors of single-valued fields, (n, fields, width)."""
        at = [layout.places[name] for name in names]
        member, start, end = at[0]
        if at == [(member + k, start, end) for k in range(len(at))]:
            places = [(slice(None), slice(member, member + len(at)), slice(start, end))]
            values = vectors[places[0]]
        else:
            places = [(slice(None), slice(k, k + 1), slice(start, end)) for k, start, end in at]
            values = np.concatenate([vectors[place] for place in places], axis=1)
        leaf = A.T(np.ascontiguousarray(values), need=ctx.train)
        fields.append((places, leaf))
        return leaf

    ctx.look_up = look_up
    for vw in spec.views:
        if vw.kind == "sparse":
            continue
        space, start, end = layout.slots[vw.table]
        at = (space, vw.column)
        if vw.length_column is not None:
            mask = np.arange(lists[at].shape[1]) < ctx.batch[vw.length_column][:, None]
        else:
            mask = ex["masks"][vw.column][bi]
        leaf = A.T(w[lists[at], start:end] * mask[..., None], need=ctx.train)
        ctx.masks[vw.name] = mask
        ctx.views[vw.name] = leaf
        sequences.append((vw, at, start, end, leaf, mask))
    return single, vectors, lists, fields, sequences


def _train_batch(spec, layout, ex, bi, w, params, moments, lr_by_part, step) -> tuple[np.ndarray, np.ndarray]:
    """Update the dense parameters by one batch; return the matrix rows that it looked up and their gradients."""
    n = len(bi)
    ctx = Ctx(params, spec.seed, True, n)
    single, vectors, lists, fields, sequences = _look_up(spec, layout, ex, bi, w, ctx)
    y = ctx.labels = ctx.batch["__labels"]
    loss = _loss(spec, _forward(spec, ctx), y, None)
    A.backward(loss if ctx.aux_loss is None else loss + ctx.aux_loss)
    for name, leaf in ctx.leaves.items():
        if leaf.g is not None:
            if name not in moments:
                moments[name] = (np.zeros_like(params[name]), np.zeros_like(params[name]))
            _apply(spec, lr_by_part, "deep", params[name], *moments[name], leaf.g, step)
    params.update(ctx.state_updates)
    rows, values = [], []
    if single is not None:
        grads = vectors * (layout.decay / n).astype(np.float32)
        for places, leaf in fields:
            if leaf.g is not None:
                for k, place in enumerate(places):
                    grads[place] += leaf.g if len(places) == 1 else leaf.g[:, k : k + 1]
        rows.append(single.ravel())
        values.append(grads.reshape(-1, layout.width))
    for vw, at, start, end, leaf, mask in sequences:
        g = 0.0 if leaf.g is None else leaf.g
        if spec.l2_embedding and not vw.table.startswith("lin:"):
            g = g + 2 * spec.l2_embedding / n * leaf.v
        one = np.zeros((int(mask.sum()), layout.width), dtype=np.float32)
        one[:, start:end] = np.broadcast_to(g, leaf.shape)[mask]
        rows.append(lists[at][mask])
        values.append(one)
    return _sums_by_row(np.concatenate(rows), np.concatenate(values))


def _mean_vectors(items):
    """Means of the vectors that shards sent to a part, by how often each shard trained them.

    Returns (space, ids, [w, m, v]), which of them were trained, and each sender with the places of its rows.
    """
    sent = [list(item) for _, item in items]
    space, ids = (np.concatenate([item[at] for item in sent]) for at in (1, 2))
    order = np.lexsort((ids, space))
    space, ids = space[order], ids[order]
    first = np.r_[True, (space[1:] != space[:-1]) | (ids[1:] != ids[:-1])][: len(ids)]
    place = np.empty(len(order), dtype=np.int32)
    place[order] = np.cumsum(first, dtype=np.int32) - 1
    places = np.split(place, np.cumsum([len(item[1]) for item in sent])[:-1])
    total = np.zeros((int(first.sum()), 1))
    for item, at in zip(sent, places):
        total[at, 0] += item[3]
    means = []
    for column in (4, 5, 6):
        values = np.zeros((len(total), sent[0][column].shape[1]))
        for item, at in zip(sent, places):
            # a sender has each row once
            values[at] += item[column] * item[3][:, None].astype(np.float64)
            item[column] = None
        values /= np.maximum(total, 1e-30)
        means.append(values.astype(np.float32))
    return space[first], ids[first], means, total[:, 0] > 0, [(item[0], at) for item, at in zip(sent, places)]


def _vectors(items) -> list:
    """What shards sent to a part of the vector tables; other parts get dense parameters."""
    return [item for item in items if not isinstance(item[1][0], str)]


def _answer(part: int, items):
    """Send each shard the means of the rows that it sent."""
    items = _vectors(items)
    if items:
        _, _, means, trained, senders = _mean_vectors(items)
        for shard, places in senders:
            if shard >= 0:
                yield shard, (part, trained[places], *(values[places] for values in means))


def _mean_dense(items):
    """Means of the dense parameters that shards sent to a part, by the shards' examples."""
    sums: dict[str, list] = {}
    for _, (name, n, *values) in items:
        new = [n, *(np.asarray(a, dtype=np.float64) * n for a in values)]
        sums[name] = [a + b for a, b in zip(sums[name], new)] if name in sums else new
    for name, (n, *values) in sums.items():
        yield name, [a / n for a in values]


def _answers(updates, shards: int):
    return updates.mapPartitionsWithIndex(_answer).partitionBy(shards)


def _ask(parts: int, width: int):
    """Send the parts the rows that a shard needs, as never trained."""

    def ask(items):
        for shard, ex in items:
            for part, (start, end) in enumerate(zip(ex["ends"], ex["ends"][1:])):
                rows, none = slice(start, end), np.zeros((end - start, width), dtype=np.float32)
                yield part, (shard, ex["space"][rows], ex["ids"][rows], none[:, 0], none, none, none)

    return ask


def _stored_vectors(layout: _Layout, params: DataFrame, parts: int):
    """The rows of a parameter table, sent to the parts that own them."""
    places = F.create_map(*[F.lit(x) for table, (space, start, _) in layout.slots.items() for x in (table, space * layout.width + start)])
    at = params.withColumn("at", places[F.col("table")] + F.col("d")).where(F.col("at").isNotNull())
    values = F.collect_list(F.struct(F.pmod("at", F.lit(layout.width)).alias("at"), "w", "m", "v"))
    rows = at.groupBy(F.floor(F.col("at") / layout.width).cast("int").alias("space"), "id").agg(values.alias("values"))

    def pack(batches):
        for batch in batches:
            space, ids = np.asarray(batch["space"]).astype(np.int16), np.asarray(batch["id"])
            at, *values = batch["values"].flatten().flatten()
            row = np.repeat(np.arange(len(ids)), np.asarray(batch["values"].value_lengths()))
            dense = np.zeros((3, len(ids), layout.width), dtype=np.float32)
            for one, column in zip(dense, values):
                one[row, np.asarray(at)] = np.asarray(column)
            owner, blocks = _owner(space, ids, parts), []
            for part in range(parts):
                mine = owner == part
                blocks.append(pickle.dumps((-1, space[mine], ids[mine], np.ones(int(mine.sum()), np.float32), *dense[:, mine]), 5))
            yield pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), pa.array(blocks, pa.binary())], names=["part", "block"])

    return rows.mapInArrow(pack, "part int, block binary").rdd.map(lambda row: (row[0], pickle.loads(row[1])))


def _dense_state(updates, parts: int) -> dict:
    """The dense parameters on the driver: their size is set by the model's architecture, not by the data."""
    # only their own parts are read
    means = dict(updates.context.runJob(updates, _mean_dense, range(parts, parts + DENSE_PARTS)))
    step = float(means.pop("##step")[0][0])
    params = {
        name: {"shape": list(values[0].shape), **{x: a.ravel().tolist() for x, a in zip("wmv", values)}} for name, values in sorted(means.items())
    }
    return {"params": params, "step": step}


def _vector_table(spark, layout: _Layout, updates) -> DataFrame:
    """The means of all vectors as rows of the parameter table."""

    def part(items):
        items = _vectors(items)
        if items:
            space, ids, means, trained, _ = _mean_vectors(items)
            yield (pickle.dumps((space[trained], ids[trained], [a[trained] for a in means]), 5),)

    def expand(batches):
        for batch in batches:
            for block in batch["block"]:
                spaces, ids, means = pickle.loads(block.as_py())
                for table, (space, start, end) in layout.slots.items():
                    rows = np.flatnonzero(spaces == space)
                    d = np.tile(np.arange(start, end), len(rows))
                    rows = np.repeat(rows, end - start)
                    names = pa.DictionaryArray.from_arrays(pa.array(np.zeros(len(rows), np.int32)), [table]).cast(pa.string())
                    values = [pa.array(a[rows, d].astype(np.float64)) for a in means]
                    yield pa.RecordBatch.from_arrays([names, pa.array(ids[rows]), pa.array((d - start).astype(np.int32)), *values], names=PARAM_SCHEMA.names)

    return spark.createDataFrame(updates.mapPartitions(part), "block binary").mapInArrow(expand, PARAM_SCHEMA)


def _apply(spec, lr_by_part, part, w, m, v, g, step):
    opt = spec.optimizer
    lr = spec.lr
    if lr_by_part:
        opt, lr = lr_by_part[part]
    if opt == "adam":
        _adam(w, m, v, g, lr, step)
    elif opt == "adagrad":
        # Accumulators start at 0.1 and only grow, so 0 marks one never used.
        m[m == 0] = 0.1
        _adagrad(w, m, g, lr)
    elif opt == "ftrl":
        m[m == 0] = 0.1
        _ftrl(w, m, v, g, lr)
    elif opt == "sgd":
        w -= lr * g
    else:
        raise ValueError(f"unknown optimizer {opt!r}")


def _shard_count(n_rows: int) -> int:
    """Shards of ROWS_PER_SHARD up to SPREAD_SHARDS of them, then larger ones up to MOST_ROWS_PER_SHARD."""
    return max(1, min(math.ceil(n_rows / ROWS_PER_SHARD), SPREAD_SHARDS), math.ceil(n_rows / MOST_ROWS_PER_SHARD))


def empty_params(spark) -> DataFrame:
    return spark.createDataFrame([], PARAM_SCHEMA)


def prepare_examples(spec: ModelSpec, examples: DataFrame, key_cols, shards: int, seed: int, extra=(), labels=True) -> DataFrame:
    cols = set()
    for vw in spec.views:
        cols.add(vw.column)
        if vw.length_column:
            cols.add(vw.length_column)
    lab = spec.labels if labels else []
    keep = list(dict.fromkeys([*key_cols, *extra, *lab, *sorted(cols), *spec.dense, *spec.extra_columns]))
    key = F.concat_ws("|", *[F.col(c).cast("string") for c in key_cols])
    return examples.select(*keep).withColumn("_shard", F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(shards)).cast("int"))


def train(
    spec: ModelSpec,
    examples: DataFrame,
    key_cols,
    epochs: int,
    state: TrainState | None = None,
    lr_by_part: dict | None = None,
    on_epoch=None,
    local_epochs: int | None = None,
) -> TrainState:
    """Train for `epochs` epochs of shard-local mini-batch steps with model averaging.

    Shards are averaged after every `local_epochs` epochs. With one shard there
    is nothing to average, so by default all epochs run in one round; with
    several shards they are averaged after every epoch.
    """
    spark = examples.sparkSession
    shards = _shard_count(examples.count())
    if local_epochs is None:
        local_epochs = epochs if (shards == 1 and on_epoch is None) else 1
    layout = _Layout(spec)
    dealt = prepare_examples(spec, examples, key_cols, shards, spec.seed).withColumn("_order", F.xxhash64(*key_cols))
    blocks = dealt.mapInArrow(_pack_examples(spec), "shard int, block binary").rdd.map(tuple)
    ex = blocks.partitionBy(shards).mapPartitions(_index_shard(layout, shards), True).persist(StorageLevel.DISK_ONLY)
    old, dense, start = (state.params, state.dense, state.epoch) if state else (None, {"params": {}, "step": 0.0}, 0)
    shared = None
    if old is not None:
        asked = ex.mapPartitions(_ask(shards, layout.width)).union(_stored_vectors(layout, old, shards))
        shared = _answers(asked.partitionBy(shards), shards)
    for e in range(start, start + epochs, local_epochs):
        fn = make_train_fn(spec, layout, spark.sparkContext.broadcast(dense), e, shards, lr_by_part, min(local_epochs, start + epochs - e))
        updates = (ex if shared is None else ex.union(shared)).mapPartitions(fn).partitionBy(shards + DENSE_PARTS)
        dense = _dense_state(updates, shards)
        shared = _answers(updates, shards)
        last = e + local_epochs >= start + epochs
        if last or on_epoch is not None:
            params = _vector_table(spark, layout, updates)
            if old is not None:
                params = params.union(old.join(params, ["table", "id", "d"], "left_anti").select(params.columns))
            state = TrainState(cut_lineage(params), dense, min(e + local_epochs, start + epochs))
        if on_epoch is not None and on_epoch(state) is False:
            break
    ex.unpersist()
    return state


def _pack_groups(spec: ModelSpec, layout: _Layout, pass_cols, size: int, shards: int):
    """Cut examples into groups of at most `size` rows that know the ids they look up, and deal the groups to shards."""

    def pack(batches):
        task = TaskContext.get().partitionId()
        shard = np.random.default_rng(task).integers(shards)
        for at, rows in enumerate(_in_pieces(batches, size)):
            group = _index_columns(layout, _prepare_columns(spec, rows.to_pandas()), np.float64)
            # taken rows are a copy, without the rest of their batch
            passed = rows.select(list(pass_cols)).take(np.arange(len(rows))).to_pandas(types_mapper=pd.ArrowDtype)
            block = pickle.dumps(((task, at), group, passed), 5)
            yield pa.RecordBatch.from_arrays([pa.array([(shard + at) % shards], pa.int32()), pa.array([block], pa.binary())], names=["shard", "block"])

    return pack


def _in_pieces(batches, size: int):
    """The rows of Arrow batches as tables of `size` rows; the last one may be smaller."""
    rest, n = [], 0
    for batch in batches:
        while len(batch):
            head, batch = batch.slice(0, size - n), batch.slice(size - n)
            rest.append(head)
            n += len(head)
            if n == size:
                yield pa.Table.from_batches(rest)
                rest, n = [], 0
    if n:
        yield pa.Table.from_batches(rest)


def _ask_weights(parts: int):
    """Ask the parts for the weights of each group's ids."""

    def ask(items):
        for shard, block in items:
            name, group, _ = pickle.loads(block)
            owner = _owner(group["space"], group["ids"], parts)
            for part in range(parts):
                rows = np.flatnonzero(owner == part)
                if len(rows):
                    yield part, (shard, name, rows.astype(np.int32), group["space"][rows], group["ids"][rows])

    return ask


def _stored_weights(layout: _Layout, params: DataFrame, parts: int):
    """The weights of a parameter table, sent to the parts that own them."""
    places = F.create_map(*[F.lit(x) for table, (space, start, _) in layout.slots.items() for x in (table, space * layout.width + start)])
    stored = params.select("id", (places[F.col("table")] + F.col("d")).alias("at"), "w").where("at is not null and w is not null")

    def pack(batches):
        for batch in batches:
            ids, at, w = (np.asarray(column) for column in batch.columns)
            owner = _owner(at // layout.width, ids, parts)
            order = np.argsort(owner, kind="stable")
            found, starts = np.unique(owner[order], return_index=True)
            blocks = [pickle.dumps((ids[rows], at[rows], w[rows]), 5) for rows in np.split(order, starts[1:])] if len(ids) else []
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(blocks, pa.binary())], names=["part", "block"])

    return stored.mapInArrow(pack, "part int, block binary").rdd.map(tuple)


def _answer_weights(width: int):
    """Answer the groups that ask a part for weights; those that are not stored are NaN."""

    def answer(items):
        stored, asked = [], []
        for _, item in items:
            if isinstance(item, tuple):
                asked.append(item)
            else:
                stored.append(pickle.loads(item))
        ids, at, w = (np.concatenate(c) for c in zip(*stored)) if stored else (np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0))
        order = np.lexsort((ids, at // width))
        ids, at, w = ids[order], at[order], w[order]
        space = at // width
        first = np.flatnonzero(np.r_[True, (space[1:] != space[:-1]) | (ids[1:] != ids[:-1])][: len(ids)])
        # the last row stays empty, for ids that are not stored
        matrix = np.full((len(first) + 1, width), np.nan)
        matrix[np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(ids)])), at % width] = w
        ids, space = ids[first], space[first]
        for shard, name, rows, spaces, wanted in asked:
            places = np.full(len(wanted), len(first))
            for one in np.unique(spaces):
                start, end = np.searchsorted(space, [one, one + 1])
                mine = np.flatnonzero(spaces == one)
                near = start + np.searchsorted(ids[start:end], wanted[mine])
                known = near < end
                known[known] = ids[near[known]] == wanted[mine[known]]
                places[mine[known]] = near[known]
            yield shard, (name, rows, matrix[places])

    return answer


def make_score_fn(spec: ModelSpec, layout: _Layout, dense_state: dict, out_cols, extract=()):
    """A function that scores a group of examples with the weights of its ids, and adds the outputs to the passed columns."""

    def score_group(group: dict, passed: pd.DataFrame, w: np.ndarray) -> pd.DataFrame:
        params = _dense_params(dense_state)
        outs, extra, n = [], {k: [] for k in extract}, len(passed)
        for start in range(0, n, ROWS_PER_SCORING_BATCH):
            rows = np.arange(start, min(n, start + ROWS_PER_SCORING_BATCH))
            ctx = Ctx(params, spec.seed, False, len(rows))
            _look_up(spec, layout, group, rows, w, ctx)
            outs.append(_forward(spec, ctx).v)
            for k in extract:
                extra[k].append(ctx.outputs[k].reshape(len(rows), -1))
        res = np.concatenate(outs, axis=0)
        df = passed.copy()
        for k, task in enumerate(spec.tasks):
            z = res[:, k]
            if spec.loss_on == "logit" and task == "binary":
                df[out_cols[k]] = 1.0 / (1.0 + np.exp(-np.clip(z, -60, 60)))
            else:
                df[out_cols[k]] = z
        for k in extract:
            df[k] = list(np.concatenate(extra[k], axis=0))
        return df

    return score_group


def score(
    spec: ModelSpec, state: TrainState, examples: DataFrame, key_cols, pass_cols, out_cols, extract=()
) -> DataFrame:
    """Score examples with trained weights; returns `pass_cols` plus one column per task output.

    Small inputs make one group for each core; larger ones make more groups, not larger ones. Each group gets the vectors of
    its distinct ids as arrays.
    """
    spark = examples.sparkSession
    cores, n = spark.sparkContext.defaultParallelism, examples.count()
    shards = max(cores, math.ceil(n / ROWS_PER_SCORING_GROUP))
    parts = max(cores, math.ceil(state.params.count() / WEIGHTS_PER_PART))
    layout = _Layout(spec)
    in_schema = {f.name: f for f in examples.schema.fields}
    fields = [in_schema[c] for c in pass_cols] + [T.StructField(c, T.DoubleType()) for c in out_cols]
    fields += [T.StructField(k, T.ArrayType(T.DoubleType())) for k in extract]
    ex = prepare_examples(spec, examples, key_cols, shards, spec.seed + 7, extra=pass_cols, labels=False).drop("_shard")
    pack = _pack_groups(spec, layout, pass_cols, max(1, math.ceil(n / shards)), shards)
    groups = ex.mapInArrow(pack, "shard int, block binary").rdd.map(tuple).partitionBy(shards)
    asked = groups.mapPartitions(_ask_weights(parts)).union(_stored_weights(layout, state.params, parts)).partitionBy(parts)
    answers = asked.mapPartitions(_answer_weights(layout.width)).partitionBy(shards)
    fn = make_score_fn(spec, layout, state.dense, out_cols, extract)

    def score_shard(items):
        blocks, weights = [], {}
        for _, item in items:
            if isinstance(item, tuple):
                weights.setdefault(item[0], []).append(item[1:])
            else:
                blocks.append(item)
        for block in blocks:
            name, group, passed = pickle.loads(block)
            w = layout.initial(group["space"], group["ids"], spec.seed, np.float64)
            for rows, stored in weights.pop(name, ()):
                w[rows] = np.where(np.isnan(stored), w[rows], stored)
            yield (pickle.dumps(pa.RecordBatch.from_pandas(fn(group, passed, w), preserve_index=False), 5),)

    def expand(batches):
        for batch in batches:
            for block in batch["block"]:
                yield pickle.loads(block.as_py())

    return spark.createDataFrame(groups.union(answers).mapPartitions(score_shard), "block binary").mapInArrow(expand, T.StructType(fields))
