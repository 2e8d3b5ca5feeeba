"""Reverse-mode gradients over NumPy arrays for the training tasks.

A private helper of the partition functions that train and score models: it
covers only the operations the model families need. Every task works on its
own batch; nothing here is distributed.
"""

from __future__ import annotations

from contextlib import contextmanager

import numpy as np

DTYPE = np.float64
# Attention weights that are worked on at a time.
ATTENTION_VALUES = 1 << 17


@contextmanager
def precision(dtype):
    """Compute with values of this type."""
    global DTYPE
    before, DTYPE = DTYPE, dtype
    try:
        yield
    finally:
        DTYPE = before


def _sum_last(x: np.ndarray) -> np.ndarray:
    """Sums over the last axis, which is short: a product with ones is faster than a reduction."""
    return x @ np.ones(x.shape[-1], dtype=x.dtype)


def _unbroadcast(g: np.ndarray, shape: tuple) -> np.ndarray:
    if g.shape == shape:
        return g
    if g.ndim > 1 and len(shape) == 1 and g.shape[-1] == shape[0]:
        rows = g.reshape(-1, shape[0])
        return np.ones(len(rows), dtype=g.dtype) @ rows
    while g.ndim > len(shape):
        g = g.sum(axis=0)
    for i, n in enumerate(shape):
        if n == 1 and g.shape[i] != 1:
            g = _sum_last(g)[..., None] if i == g.ndim - 1 else g.sum(axis=i, keepdims=True)
    return g


class T:
    """A value with an optional gradient and the rule to push gradients to its inputs."""

    __slots__ = ("v", "g", "parents", "back", "need")
    # Make NumPy arrays defer to these operators when they are on the left.
    __array_ufunc__ = None

    def __init__(self, v, parents=(), back=None, need=None):
        self.v = np.asarray(v, dtype=DTYPE)
        self.g = None
        self.parents = parents
        self.back = back
        self.need = any(p.need for p in parents) if need is None else need

    @property
    def shape(self):
        return self.v.shape

    def __add__(self, o):
        return add(self, o)

    __radd__ = __add__

    def __sub__(self, o):
        return add(self, neg(wrap(o)))

    def __rsub__(self, o):
        return add(wrap(o), neg(self))

    def __mul__(self, o):
        return mul(self, o)

    __rmul__ = __mul__

    def __truediv__(self, o):
        return mul(self, reciprocal(wrap(o)))

    def __rtruediv__(self, o):
        return mul(wrap(o), reciprocal(self))

    def __neg__(self):
        return neg(self)

    def __matmul__(self, o):
        return matmul(self, o)

    def __getitem__(self, idx):
        return getitem(self, idx)


def wrap(x) -> T:
    return x if isinstance(x, T) else T(x, need=False)


def param(v) -> T:
    return T(v, need=True)


def _node(v, parents, back):
    parents = tuple(parents)
    t = T(v, parents, back)
    if not t.need:
        t.parents, t.back = (), None
    return t


def add(a, b):
    a, b = wrap(a), wrap(b)
    return _node(a.v + b.v, (a, b), lambda g: (_unbroadcast(g, a.shape), _unbroadcast(g, b.shape)))


def neg(a):
    return _node(-a.v, (a,), lambda g: (-g,))


def mul(a, b):
    a, b = wrap(a), wrap(b)

    def back(g):
        return a.need and _unbroadcast(g * b.v, a.shape), b.need and _unbroadcast(g * a.v, b.shape)

    return _node(a.v * b.v, (a, b), back)


def reciprocal(a):
    r = 1.0 / a.v
    return _node(r, (a,), lambda g: (-g * r * r,))


def matmul(a, b):
    a, b = wrap(a), wrap(b)
    if a.v.ndim > 2 and b.v.ndim == 2:
        # one product of all rows
        return reshape(matmul(reshape(a, (-1, a.shape[-1])), b), (*a.shape[:-1], b.shape[-1]))

    def back(g):
        ga = a.need and _unbroadcast(g @ np.swapaxes(b.v, -1, -2), a.shape)
        gb = b.need and _unbroadcast(np.swapaxes(a.v, -1, -2) @ g, b.shape)
        return ga, gb

    return _node(a.v @ b.v, (a, b), back)


def tsum(a, axis=None, keepdims=False):
    def back(g):
        if axis is None:
            return (np.broadcast_to(g, a.shape).copy(),)
        gg = g if keepdims else np.expand_dims(g, axis)
        return (np.broadcast_to(gg, a.shape),)

    if axis is not None and axis in (-1, a.v.ndim - 1):
        total = _sum_last(a.v)
        return _node(total[..., None] if keepdims else total, (a,), back)
    return _node(a.v.sum(axis=axis, keepdims=keepdims), (a,), back)


def mean(a, axis=None, keepdims=False):
    n = a.v.size if axis is None else np.prod([a.shape[i] for i in np.atleast_1d(axis)])
    return tsum(a, axis, keepdims) * (1.0 / n)


def reshape(a, shape):
    return _node(a.v.reshape(shape), (a,), lambda g: (g.reshape(a.shape),))


def transpose(a, axes):
    inv = np.argsort(axes)
    return _node(np.transpose(a.v, axes), (a,), lambda g: (np.transpose(g, inv),))


def concat(ts, axis=-1):
    ts = [wrap(t) for t in ts]
    sizes = [t.shape[axis] for t in ts]
    splits = np.cumsum(sizes)[:-1]
    return _node(np.concatenate([t.v for t in ts], axis=axis), ts, lambda g: tuple(np.split(g, splits, axis=axis)))


def stack(ts, axis=1):
    ts = [wrap(t) for t in ts]
    return _node(
        np.stack([t.v for t in ts], axis=axis), ts, lambda g: tuple(np.take(g, i, axis=axis) for i in range(len(ts)))
    )


def getitem(a, idx):
    parts = idx if isinstance(idx, tuple) else (idx,)
    chosen = [p for p in parts if not isinstance(p, (int, slice, type(Ellipsis)))]

    def back(g):
        if not chosen:
            return (Part(idx, g),)
        out = np.zeros_like(a.v)
        if len(parts) > 1 and chosen[0] is parts[1] and all(isinstance(p, slice) and p == slice(None) for p in (parts[0], *parts[2:])):
            # members of the second axis may repeat: a product with their 0/1 matrix sums them
            members = np.zeros((a.shape[1], g.shape[1]), dtype=g.dtype)
            members[chosen[0], np.arange(g.shape[1])] = 1
            out[:] = np.moveaxis(np.tensordot(members, g, (1, 1)), 0, 1)
        else:
            np.add.at(out, idx, g)
        return (out,)

    return _node(a.v[idx], (a,), back)


def pair_products(a):
    """Products of the vectors of each two members of the second axis, in the order (0, 1), (0, 2), ..., (1, 2), ..."""
    n, members, width = a.shape
    ends = np.cumsum(np.arange(members - 1, -1, -1))
    out = np.empty((n, ends[-1], width), dtype=a.v.dtype)
    pairs = [(k, slice(end - (members - 1 - k), end)) for k, end in enumerate(ends[:-1])]
    for k, at in pairs:
        np.multiply(a.v[:, k : k + 1], a.v[:, k + 1 :], out=out[:, at])

    def back(g):
        total = np.zeros_like(a.v)
        for k, at in pairs:
            total[:, k] += (g[:, at] * a.v[:, k + 1 :]).sum(axis=1)
            total[:, k + 1 :] += g[:, at] * a.v[:, k : k + 1]
        return (total,)

    return _node(out, (a,), back)


def pair_dots(a):
    """Inner products of the vectors of each two members of the second axis, in the order of `pair_products`."""
    upper = np.flatnonzero(np.triu(np.ones((a.shape[1], a.shape[1])), 1))

    def back(g):
        both = np.zeros((len(g), a.shape[1] ** 2), dtype=g.dtype)
        both[:, upper] = g
        both = both.reshape(len(g), a.shape[1], a.shape[1])
        return (both @ a.v + np.swapaxes(both, 1, 2) @ a.v,)

    dots = a.v @ np.swapaxes(a.v, 1, 2)
    return _node(dots.reshape(len(dots), -1)[:, upper], (a,), back)


def _pairs(members: int) -> list:
    """Each member but the last, with the places of its pairs in the order of `pair_products`."""
    ends = np.cumsum(np.arange(members - 1, 0, -1))
    return [(k, slice(end - (members - 1 - k), end)) for k, end in enumerate(ends)]


def pair_forms(a, w):
    """x W y for the vectors x, y of each two members of the second axis; `w` has a matrix for each pair: (n, pairs)."""
    x = np.ascontiguousarray(np.transpose(a.v, (1, 2, 0)))  # (members, width, n)
    members, width, n = x.shape
    pairs = _pairs(members)
    turned = np.ascontiguousarray(np.swapaxes(w.v, 1, 2))
    left = np.empty((len(turned), width, n), dtype=x.dtype)
    for k, at in pairs:
        np.matmul(turned[at].reshape(-1, width), x[k], out=left[at].reshape(-1, n))
    out = np.empty((len(turned), n), dtype=x.dtype)
    for k, at in pairs:
        np.einsum("pdn,pdn->pn", left[at], x[k + 1 :], out=out[at])

    def back(g):
        g = np.ascontiguousarray(g.T)[:, None]
        total, of_w = np.zeros_like(x), np.empty_like(turned)
        for k, at in pairs:
            of_left = (g[at] * x[k + 1 :]).reshape(-1, n)
            total[k] += turned[at].reshape(-1, width).T @ of_left
            total[k + 1 :] += g[at] * left[at]
            of_w[at] = (of_left @ x[k].T).reshape(-1, width, width)
        return np.transpose(total, (2, 0, 1)), np.swapaxes(of_w, 1, 2)

    return _node(out.T, (a, w), back)


def attended_pairs(a, w, b, h):
    """Sum of `pair_products(a)` weighted by softmax(relu(products w + b) h) over the pairs: (n, width), and the weights."""
    x = np.ascontiguousarray(np.transpose(a.v, (2, 1, 0)))  # (width, members, n)
    width, members, n = x.shape
    pairs = _pairs(members)
    products = np.empty((width, members * (members - 1) // 2, n), dtype=x.dtype)
    for k, at in pairs:
        np.multiply(x[:, k : k + 1], x[:, k + 1 :], out=products[:, at])
    flat = products.reshape(width, -1)
    hidden = w.v.T @ flat
    hidden += b.v[:, None]
    np.maximum(hidden, 0, out=hidden)
    weights = (h.v[:, 0] @ hidden).reshape(-1, n)
    weights -= weights.max(axis=0)
    np.exp(weights, out=weights)
    weights /= weights.sum(axis=0)

    def back(g):
        g = np.ascontiguousarray(g.T)[:, None]
        score = np.einsum("dpn,dn->pn", products, g[:, 0])
        score -= (score * weights).sum(axis=0)
        score *= weights
        score = score.reshape(-1)
        of_hidden = h.v * score
        of_hidden *= hidden > 0
        of_products = (w.v @ of_hidden).reshape(products.shape)
        of_products += weights * g
        total = np.zeros_like(x)
        for k, at in pairs:
            total[:, k] += np.einsum("dpn,dpn->dn", of_products[:, at], x[:, k + 1 :])
            total[:, k + 1 :] += of_products[:, at] * x[:, k : k + 1]
        ones = np.ones(len(score), dtype=x.dtype)
        return np.transpose(total, (2, 1, 0)), flat @ of_hidden.T, of_hidden @ ones, (hidden @ score)[:, None]

    return _node(np.einsum("dpn,pn->nd", products, weights), (a, w, b, h), back), weights.T


def self_attention(a, heads, scale=1.0, mask=None):
    """softmax(scale Q K') V for each head, side by side: (n, T, heads * size).

    `a` (n, T, 3 * heads * size) has the queries of all heads, then their keys, then their values. `mask` tells which keys a
    position may see, and broadcasts to (n, heads, T, T). Few rows go through at a time, so that their weights stay in cache.
    """
    n, length, size = a.shape[0], a.shape[1], a.shape[2] // (3 * heads)
    q, k, v = np.ascontiguousarray(np.transpose(a.v.reshape(n, length, 3, heads, size), (2, 0, 3, 1, 4)))
    scale = a.v.dtype.type(scale)
    q *= scale
    few = max(1, ATTENTION_VALUES // (heads * length * length))
    parts = [slice(start, start + few) for start in range(0, n, few)]
    weights, out = [], np.empty_like(v)
    for at in parts:
        seen = None if mask is None else mask[at] if len(mask) == n else mask
        e = q[at] @ np.swapaxes(k[at], 2, 3)
        top = e.max(initial=0)
        if top - e.min(initial=0) > 60:
            # far apart: one maximum for all rows would let some of them vanish
            e = e if seen is None else np.where(seen, e, -1e9)
            top = e.max(axis=-1, keepdims=True)
        e -= top
        np.exp(e, out=e)
        if seen is not None:
            e *= seen
        e /= np.maximum(_sum_last(e), 1e-30)[..., None]
        np.matmul(e, v[at], out=out[at])
        weights.append(e)

    def back(g):
        g = np.ascontiguousarray(np.transpose(g.reshape(n, length, heads, size), (0, 2, 1, 3)))
        total = np.empty((3, n, heads, length, size), dtype=a.v.dtype)
        of_q, of_k, of_v = total
        shift = _sum_last(g * out)[..., None]
        for at, e in zip(parts, weights):
            np.matmul(np.swapaxes(e, 2, 3), g[at], out=of_v[at])
            of_e = g[at] @ np.swapaxes(v[at], 2, 3)
            of_e -= shift[at]
            of_e *= e
            np.matmul(of_e, k[at], out=of_q[at])
            np.matmul(np.swapaxes(of_e, 2, 3), q[at], out=of_k[at])
        of_q *= scale
        return (np.transpose(total, (1, 3, 0, 2, 4)).reshape(a.shape),)

    return _node(np.transpose(out, (0, 2, 1, 3)).reshape(n, length, -1), (a,), back)


def banded(w, members):
    """The matrix of a 'same' convolution over `members` places: (channels * members, filters * members).

    `w` (width, channels, filters) has the weights of each place in the window.
    """
    width, channels, filters = w.shape
    out = np.zeros((channels, members, filters, members), dtype=w.v.dtype)
    places = []
    for k in range(width):
        to = np.arange(members)
        seen = to + k - (width - 1) // 2
        inside = (seen >= 0) & (seen < members)
        places.append((slice(None), seen[inside], slice(None), to[inside]))
        out[places[-1]] = w.v[k]

    def back(g):
        g = g.reshape(out.shape)
        return (np.stack([g[at].sum(axis=0) for at in places]),)

    return _node(out.reshape(channels * members, -1), (w,), back)


def gru(x, gates_w, gates_b, cand_w, cand_b, mask, att=None, mode="GRU"):
    """States of a gated recurrent unit after each step, and its last state as one more: (n, T + 1, units).

    Steps outside of `mask` leave the state as it is and have a state of zeros. With `att` (n, T), each step counts by its
    attention: in "AUGRU" it scales the update gate, in "AGRU" it takes that gate's place.
    """
    n, length, width = x.shape
    units = cand_w.shape[1]
    steps = np.ascontiguousarray(np.swapaxes(x.v, 0, 1))
    valid = np.ascontiguousarray(mask.T)[..., None].astype(x.v.dtype)
    share = None if att is None else np.ascontiguousarray(att.v.T)[..., None]
    gates, cand = steps @ gates_w.v[:width] + gates_b.v, steps @ cand_w.v[:width] + cand_b.v
    before, reset = np.zeros((length + 1, n, units), dtype=x.v.dtype), np.empty((length, n, units), dtype=x.v.dtype)
    out = np.empty((length + 1, n, units), dtype=x.v.dtype)
    for s in range(length):
        h, ru, c = before[s], gates[s], cand[s]
        ru += h @ gates_w.v[width:]
        np.clip(ru, -60, 60, out=ru)
        np.negative(ru, out=ru)
        np.exp(ru, out=ru)
        ru += 1
        np.reciprocal(ru, out=ru)
        np.multiply(ru[:, :units], h, out=reset[s])
        c += reset[s] @ cand_w.v[width:]
        np.tanh(c, out=c)
        new = c + _kept(ru[:, units:], None if share is None else share[s], mode) * (h - c)
        np.multiply(new, valid[s], out=out[s])
        before[s + 1] = out[s] + (1 - valid[s]) * h
    out[length] = before[length]

    def back(g):
        g = np.swapaxes(g, 0, 1)
        of_gates, of_cand = np.zeros_like(gates), np.empty_like(cand)
        of_att = None if share is None else np.empty_like(share)
        of_h = g[length]
        for s in range(length - 1, -1, -1):
            h, ru, c = before[s], gates[s], cand[s]
            r, u = ru[:, :units], ru[:, units:]
            of_new = (of_h + g[s]) * valid[s]
            kept = _kept(u, None if share is None else share[s], mode)
            of_kept = of_new * (h - c)
            of_h = of_h * (1 - valid[s]) + of_new * kept
            if share is None:
                of_gates[s, :, units:] = of_kept
            elif mode == "AUGRU":
                of_gates[s, :, units:] = of_kept * (1 - share[s])
                of_att[s] = -_sum_last(of_kept * u)[:, None]
            else:
                of_att[s] = -_sum_last(of_kept)[:, None]
            np.multiply(of_new * (1 - kept), 1 - c * c, out=of_cand[s])
            of_reset = of_cand[s] @ cand_w.v[width:].T
            of_gates[s, :, :units] = of_reset * h
            of_gates[s] *= ru * (1 - ru)
            of_h += of_reset * r + of_gates[s] @ gates_w.v[width:].T
        of_x = of_gates @ gates_w.v[:width].T + of_cand @ cand_w.v[:width].T
        rows, by_gate, by_cand = steps.reshape(-1, width), of_gates.reshape(-1, 2 * units), of_cand.reshape(-1, units)
        grads = [
            np.swapaxes(of_x, 0, 1),
            np.concatenate([rows.T @ by_gate, before[:length].reshape(-1, units).T @ by_gate]), by_gate.sum(axis=0),
            np.concatenate([rows.T @ by_cand, reset.reshape(-1, units).T @ by_cand]), by_cand.sum(axis=0),
        ]
        return grads if share is None else [*grads, of_att[..., 0].T]

    return _node(np.swapaxes(out, 0, 1), (x, gates_w, gates_b, cand_w, cand_b, *([] if att is None else [att])), back)


def _kept(update, share, mode):
    """How much of the state before a step of `gru` stays."""
    if share is None:
        return update
    return (1 - share) * update if mode == "AUGRU" else 1 - share


def dice(a, alpha, eps):
    """p a + alpha (1 - p) a with p = sigmoid(normalised a), and the mean and variance of `normalize`."""
    centred, mean, var = normalize(T(a.v, need=True), eps)
    p = np.clip(centred.v, -60, 60)
    np.negative(p, out=p)
    np.exp(p, out=p)
    p += 1
    np.reciprocal(p, out=p)
    factor = p * (1 - alpha.v) + alpha.v

    def back(g):
        of_factor = g * a.v
        rest = 1 - p
        of_alpha = _unbroadcast(of_factor * rest, alpha.shape)
        of_factor *= 1 - alpha.v
        of_factor *= p
        of_factor *= rest
        total = centred.back(of_factor)[0]
        total += g * factor
        return total, of_alpha

    return _node(a.v * factor, (a, alpha), back), mean, var


def normalize(a, eps):
    """Values centred and scaled by their mean and variance over all axes but the last, which are returned too."""
    rows = a.v.reshape(-1, a.shape[-1])
    ones = np.full(len(rows), 1.0 / len(rows), dtype=rows.dtype)
    mean = ones @ rows
    centred = rows - mean
    var = ones @ (centred * centred)
    scale = 1.0 / np.sqrt(var + eps)
    y = centred * scale

    def back(g):
        g = g.reshape(rows.shape)
        return ((scale * (g - ones @ g - y * (ones @ (g * y)))).reshape(a.shape),)

    return _node(y.reshape(a.shape), (a,), back), mean, var


def exp(a):
    e = np.exp(np.clip(a.v, -60, 60))
    return _node(e, (a,), lambda g: (g * e,))


def log(a):
    return _node(np.log(a.v), (a,), lambda g: (g / a.v,))


def sqrt(a):
    s = np.sqrt(a.v)
    return _node(s, (a,), lambda g: (g * 0.5 / s,))


def sigmoid(a):
    s = 1.0 / (1.0 + np.exp(-np.clip(a.v, -60, 60)))
    return _node(s, (a,), lambda g: (g * s * (1 - s),))


def tanh(a):
    t = np.tanh(a.v)
    return _node(t, (a,), lambda g: (g * (1 - t * t),))


def relu(a):
    m = a.v > 0
    return _node(a.v * m, (a,), lambda g: (g * m,))


def softmax(a, axis=-1, mask=None):
    x = a.v if mask is None else np.where(mask, a.v, -1e9)
    e = np.exp(x - x.max(axis=axis, keepdims=True))
    if mask is not None:
        e = e * mask
    last = axis in (-1, x.ndim - 1)

    def total(x):
        return _sum_last(x)[..., None] if last else x.sum(axis=axis, keepdims=True)

    s = e / np.maximum(total(e), 1e-30)

    def back(g):
        return (s * (g - total(g * s)),)

    return _node(s, (a,), back)


def square(a):
    return a * a


def where(mask, a, b):
    a, b = wrap(a), wrap(b)
    m = np.asarray(mask)
    return _node(
        np.where(m, a.v, b.v), (a, b), lambda g: (_unbroadcast(g * m, a.shape), _unbroadcast(g * ~m, b.shape))
    )


def maximum_along(a, axis):
    """Max over one axis (gradient to the first maximum)."""
    idx = np.argmax(a.v, axis=axis)
    out = np.take_along_axis(a.v, np.expand_dims(idx, axis), axis=axis).squeeze(axis)

    def back(g):
        z = np.zeros_like(a.v)
        np.put_along_axis(z, np.expand_dims(idx, axis), np.expand_dims(g, axis), axis=axis)
        return (z,)

    return _node(out, (a,), back)


def top_k_along(a, axis, k):
    """The k largest values along an axis, in descending order."""
    idx = np.argsort(-a.v, axis=axis, kind="stable")
    idx = np.take(idx, np.arange(k), axis=axis)
    out = np.take_along_axis(a.v, idx, axis=axis)

    def back(g):
        z = np.zeros_like(a.v)
        np.put_along_axis(z, idx, g, axis=axis)
        return (z,)

    return _node(out, (a,), back)


class Part:
    """The gradient of a part of a value; that of the rest is 0."""

    __slots__ = ("at", "g")

    def __init__(self, at, g):
        self.at, self.g = at, g


def backward(loss: T) -> None:
    """Accumulate d(loss)/d(x) into x.g for every input that needs it."""
    order, seen = [], set()
    stack_ = [(loss, False)]
    while stack_:
        node, done = stack_.pop()
        if done:
            order.append(node)
            continue
        if id(node) in seen:
            continue
        seen.add(id(node))
        stack_.append((node, True))
        for p in node.parents:
            if p.need and id(p) not in seen:
                stack_.append((p, False))
    loss.g = np.ones_like(loss.v)
    # inputs whose gradient is an array of their own, which may be added to in place
    own = set()
    for node in reversed(order):
        if node.back is None or node.g is None:
            continue
        grads = node.back(node.g)
        for p, gp in zip(node.parents, grads):
            if not p.need:
                continue
            if isinstance(gp, Part):
                if id(p) not in own:
                    p.g = np.zeros_like(p.v) if p.g is None else np.array(p.g)
                    own.add(id(p))
                p.g[gp.at] += gp.g
            elif p.g is None:
                p.g = gp
            elif id(p) in own:
                p.g += gp
            else:
                p.g = p.g + gp
                own.add(id(p))
