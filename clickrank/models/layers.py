"""Building blocks shared by the model families (forward passes over one batch).

`Ctx` hands a family its batch views (field vectors, sequences, numeric
inputs) and its dense parameters, created on first use with values that
depend only on the parameter name and the model seed.
"""

from __future__ import annotations

import hashlib

import numpy as np

from clickrank.models import autodiff as A


def _name_seed(seed: int, name: str) -> int:
    return int(hashlib.md5(f"{seed}:{name}".encode()).hexdigest()[:8], 16)


def initial_value(seed: int, name: str, shape, init) -> np.ndarray:
    rng = np.random.default_rng(_name_seed(seed, name))
    if init == "zeros":
        return np.zeros(shape)
    if init == "ones":
        return np.ones(shape)
    if isinstance(init, tuple) and init[0] == "const":
        return np.full(shape, float(init[1]))
    if isinstance(init, tuple) and init[0] == "normal":
        return rng.normal(0.0, init[1], size=shape)
    if init == "glorot":
        fan_in = shape[-2] if len(shape) >= 2 else shape[0]
        fan_out = shape[-1]
        limit = np.sqrt(6.0 / (fan_in + fan_out))
        return rng.uniform(-limit, limit, size=shape)
    raise ValueError(f"unknown initializer {init!r}")


class Ctx:
    """Per-batch inputs and the shard's dense parameters."""

    def __init__(self, params: dict, seed: int, train: bool, n: int):
        self.params = params  # name -> np.ndarray (updated in place by the optimizer)
        self.seed = seed
        self.train = train
        self.n = n
        self.leaves: dict[str, A.T] = {}
        self.views: dict[str, A.T] = {}
        self.masks: dict[str, np.ndarray] = {}
        self.dense: A.T | None = None
        self.aux_loss = None
        self.state_updates: dict[str, np.ndarray] = {}
        self.outputs: dict[str, np.ndarray] = {}
        self.labels: np.ndarray | None = None
        self.batch: dict = {}
        self.look_up = None  # gives the vectors of fields that aren't among the views yet

    def p(self, name: str, shape, init="glorot") -> A.T:
        if name not in self.leaves:
            if name not in self.params:
                self.params[name] = initial_value(self.seed, name, tuple(shape), init).astype(A.DTYPE)
            self.leaves[name] = A.T(self.params[name], need=self.train)
        return self.leaves[name]

    def state(self, name: str, shape, init="zeros") -> np.ndarray:
        """A non-trained state array (moving statistics), named with a leading '~'."""
        key = "~" + name
        if key not in self.params:
            self.params[key] = initial_value(self.seed, key, tuple(shape), init)
        return self.params[key]

    def emb(self, view: str) -> A.T:
        if view not in self.views:
            self.views[view] = self.look_up([view])[:, 0]
        return self.views[view]

    def fields(self, views) -> A.T:
        """(n, F, D) vectors of fields, which are looked up together."""
        views = tuple(views)
        if views not in self.views:
            apart = self.look_up is None or any(v in self.views for v in views)
            self.views[views] = A.stack([self.emb(v) for v in views], axis=1) if apart else self.look_up(views)
        return self.views[views]

    def record(self, name: str, value: A.T | np.ndarray) -> None:
        self.outputs[name] = value.v if isinstance(value, A.T) else value


def dense_layer(ctx: Ctx, name: str, x: A.T, units: int, activation: str | None = None, use_bias: bool = True) -> A.T:
    w = ctx.p(f"{name}.w", (x.shape[-1], units))
    h = x @ w
    if use_bias:
        h = h + ctx.p(f"{name}.b", (units,), "zeros")
    return activate(ctx, f"{name}.act", h, activation)


def activate(ctx: Ctx, name: str, x: A.T, activation: str | None) -> A.T:
    if activation is None or activation == "linear":
        return x
    if activation == "relu":
        return A.relu(x)
    if activation == "sigmoid":
        return A.sigmoid(x)
    if activation == "tanh":
        return A.tanh(x)
    if activation == "softmax":
        return A.softmax(x, axis=-1)
    if activation == "dice":
        return dice(ctx, name, x)
    raise ValueError(f"unknown activation {activation!r}")


def _move_statistics(ctx: Ctx, name: str, mean: np.ndarray, var: np.ndarray, momentum: float = 0.99) -> None:
    """Take the mean and variance of a batch into the moving statistics."""
    for part, new, init in (("mean", mean, "zeros"), ("var", var, "ones")):
        ctx.state_updates[f"~{name}.{part}"] = momentum * ctx.state(f"{name}.{part}", new.shape, init) + (1 - momentum) * new


def batch_norm(ctx: Ctx, name: str, x: A.T, eps: float = 1e-3, momentum: float = 0.99, scale: bool = True) -> A.T:
    """Batch normalisation over all leading axes; moving statistics are used when scoring."""
    width = x.shape[-1]
    mm = ctx.state(f"{name}.mean", (width,), "zeros")
    mv = ctx.state(f"{name}.var", (width,), "ones")
    if ctx.train and x.v.shape[0] > 1:
        y, mean, var = A.normalize(x, eps)
        _move_statistics(ctx, name, mean, var, momentum)
    else:
        y = (x - mm) * (1.0 / np.sqrt(mv + eps))
    if scale:
        y = y * ctx.p(f"{name}.gamma", (width,), "ones") + ctx.p(f"{name}.beta", (width,), "zeros")
    return y


def dice(ctx: Ctx, name: str, x: A.T) -> A.T:
    """Dice: p = sigmoid(BN(x)) without scale or shift; p x + alpha (1 - p) x, alpha starting at 0."""
    alpha = ctx.p(f"{name}.alpha", (x.shape[-1],), "zeros")
    if ctx.train and x.shape[0] > 1:
        y, mean, var = A.dice(x, alpha, 1e-9)
        _move_statistics(ctx, f"{name}.bn", mean, var)
        return y
    p = A.sigmoid(batch_norm(ctx, f"{name}.bn", x, eps=1e-9, scale=False))
    return p * x + alpha * (1.0 - p) * x


def mlp(ctx: Ctx, name: str, x: A.T, units, activation="relu", use_bn=False) -> A.T:
    for i, u in enumerate(units):
        h = x @ ctx.p(f"{name}.{i}.w", (x.shape[-1], u)) + ctx.p(f"{name}.{i}.b", (u,), "zeros")
        if use_bn:
            h = batch_norm(ctx, f"{name}.{i}.bn", h)
        x = activate(ctx, f"{name}.{i}.act", h, activation)
    return x


def head(ctx: Ctx, name: str, x: A.T) -> A.T:
    """A bias-free projection to one number."""
    return x @ ctx.p(f"{name}.w", (x.shape[-1], 1))


def stack_fields(ctx: Ctx, views) -> A.T:
    """(n, F, D) from per-field (n, D) vectors."""
    return ctx.fields(views)


def flatten(x: A.T) -> A.T:
    return A.reshape(x, (x.shape[0], -1))


def fm(e: A.T) -> A.T:
    """Second-order FM term over (n, F, D): (n, 1)."""
    s = A.tsum(e, axis=1)
    sq = A.tsum(e * e, axis=1)
    return 0.5 * A.tsum(s * s - sq, axis=1, keepdims=True)


def bi_interaction(e: A.T) -> A.T:
    s = A.tsum(e, axis=1)
    return 0.5 * (s * s - A.tsum(e * e, axis=1))


def pair_index(n: int):
    rows = [(i, j) for i in range(n) for j in range(i + 1, n)]
    return np.array([r[0] for r in rows], dtype=np.int64), np.array([r[1] for r in rows], dtype=np.int64)


def pool(seq: A.T, mask: np.ndarray, mode: str) -> A.T:
    """Pool (n, T, D) over valid positions: sum, mean (length + 1e-8) or max; empty gives 0."""
    m = mask[..., None].astype(np.float64)
    if mode == "sum":
        return A.tsum(seq * m, axis=1)
    if mode == "mean":
        return A.tsum(seq * m, axis=1) * (1.0 / (m.sum(axis=1) + 1e-8))
    if mode == "max":
        masked = A.where(np.broadcast_to(mask[..., None], seq.shape), seq, -1e9)
        out = A.maximum_along(masked, axis=1)
        has = (mask.sum(axis=1) > 0)[:, None]
        return A.where(np.broadcast_to(has, out.shape), out, 0.0)
    raise ValueError(mode)


def linear_logit(ctx: Ctx, lin_views, use_dense=True) -> A.T:
    """Sum of per-value scalar weights of every field plus dense . w (0 with no inputs)."""
    z = A.tsum(ctx.fields(lin_views), axis=1) if lin_views else None
    if use_dense and ctx.dense is not None:
        d = ctx.dense @ ctx.p("linear.dense.w", (ctx.dense.shape[-1], 1), "zeros")
        z = d if z is None else z + d
    if z is None:
        return A.wrap(np.zeros((ctx.n, 1)))
    return z


def attention_unit(ctx: Ctx, name: str, q: A.T, keys: A.T, mask: np.ndarray, hidden=(80, 40), activation="sigmoid",
                   softmax_norm=False) -> A.T:
    """Local activation unit: scores w . MLP([q, k, q-k, q*k]) + b per key; returns pooled (n, D) and scores."""
    tlen = keys.shape[1]
    qq = A.mul(A.reshape(q, (q.shape[0], 1, q.shape[-1])), np.ones((1, tlen, 1)))
    x = A.concat([qq, keys, qq - keys, qq * keys], axis=-1)
    h = mlp(ctx, f"{name}.mlp", x, hidden, activation)
    s = dense_layer(ctx, f"{name}.out", h, 1)  # (n, T, 1)
    s = A.reshape(s, (s.shape[0], tlen))
    if softmax_norm:
        w = A.softmax(s, axis=-1, mask=mask)
    else:
        w = s * mask.astype(np.float64)
    pooled = A.tsum(A.reshape(w, (w.shape[0], tlen, 1)) * keys, axis=1)
    return pooled, w


def multi_head_self_attention(ctx: Ctx, name: str, x: A.T, att_size: int, heads: int, use_res=True, scaling=False,
                              mask: np.ndarray | None = None) -> A.T:
    """Per head softmax(Q K^T) V over the second axis, concatenated, plus a residual projection, relu."""
    d = x.shape[-1]
    y = x @ heads_weights(ctx, name, d, att_size, heads)
    m = None if mask is None else mask[:, None, None, :]
    out = A.self_attention(y, heads, 1.0 / np.sqrt(att_size) if scaling else 1.0, m)
    if use_res:
        out = out + x @ ctx.p(f"{name}.res", (d, att_size * heads))
    return A.relu(out)


def heads_weights(ctx: Ctx, name: str, width: int, size: int, heads: int) -> A.T:
    """The projections to queries, keys and values of all heads, side by side as `self_attention` takes them."""
    return A.concat([ctx.p(f"{name}.{kind}{h}", (width, size)) for kind in "qkv" for h in range(heads)], axis=-1)
