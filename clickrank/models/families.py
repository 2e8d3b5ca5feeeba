"""Forward passes of the model families over one batch.

Each family maps a `Ctx` (field vectors, sequences, numeric inputs, dense
parameters) to one output per task: a logit, or a probability for families
whose output is a mixture of probabilities. Formulas follow the published
models; parameter names are stable so trained weights can be saved and
reloaded.
"""

from __future__ import annotations

import numpy as np

from clickrank.models import autodiff as A
from clickrank.models.layers import (
    Ctx,
    attention_unit,
    batch_norm,
    bi_interaction,
    dense_layer,
    flatten,
    fm,
    head,
    heads_weights,
    linear_logit,
    mlp,
    multi_head_self_attention,
    pair_index,
    pool,
)


def _fields(spec):
    return spec.hp["fields"]


def _E(spec, ctx: Ctx, prefix="e:") -> A.T:
    return ctx.fields(prefix + f for f in _fields(spec))


def _lin(spec, ctx: Ctx, use_dense=True) -> A.T:
    return linear_logit(ctx, ["l:" + f for f in _fields(spec)], use_dense=use_dense)


def _X(spec, ctx: Ctx, e: A.T | None = None, use_dense=True) -> A.T:
    e = _E(spec, ctx) if e is None else e
    parts = [flatten(e)] + ([ctx.dense] if (use_dense and ctx.dense is not None) else [])
    parts += _pooled_sequences(spec, ctx)
    return A.concat(parts, axis=-1) if len(parts) > 1 else parts[0]


def _pooled_sequences(spec, ctx: Ctx) -> list:
    out = []
    for name, mode in spec.hp.get("pooled", []):
        out.append(pool(ctx.emb(name), ctx.masks[name], mode))
    return out


def _hidden(spec):
    return tuple(spec.hp.get("hidden", (256, 128, 64)))


def _dnn_logit(spec, ctx, x, name="dnn"):
    h = _hidden(spec)
    if not h:
        return None
    return head(ctx, f"{name}.head", mlp(ctx, name, x, h, spec.hp.get("activation", "relu"), spec.hp.get("use_bn", False)))


def _bias(ctx, z, name="out.bias"):
    return z + ctx.p(name, (1,), "zeros")


def _sum(parts):
    z = None
    for p in parts:
        if p is not None:
            z = p if z is None else z + p
    return z


def wdl(spec, ctx):
    return _bias(ctx, _sum([_lin(spec, ctx), _dnn_logit(spec, ctx, _X(spec, ctx))]))


def deepfm(spec, ctx):
    e = _E(spec, ctx)
    seqs = [A.reshape(p, (p.shape[0], 1, p.shape[1])) for p in _pooled_sequences(spec, ctx)]
    e_fm = A.concat([e, *seqs], axis=1) if seqs else e
    return _bias(ctx, _sum([_lin(spec, ctx), fm(e_fm), _dnn_logit(spec, ctx, _X(spec, ctx, e))]))


def nfm(spec, ctx):
    e = _E(spec, ctx)
    parts = [bi_interaction(e)] + ([ctx.dense] if ctx.dense is not None else [])
    x = A.concat(parts, axis=-1) if len(parts) > 1 else parts[0]
    return _bias(ctx, _sum([_lin(spec, ctx), _dnn_logit(spec, ctx, x)]))


def afm(spec, ctx):
    e = _E(spec, ctx)
    k = spec.hp.get("attention_factor", 8)
    d = e.shape[-1]
    pooled, a = A.attended_pairs(e, ctx.p("afm.att.w", (d, k)), ctx.p("afm.att.b", (k,), "zeros"), ctx.p("afm.att.h", (k, 1)))
    ctx.record("pair_weights", a)
    z = pooled @ ctx.p("afm.proj", (d, 1))
    if spec.hp.get("l2_att"):
        w = ctx.p("afm.att.w", (d, k))
        ctx.aux_loss = _sum([ctx.aux_loss, spec.hp["l2_att"] * A.tsum(w * w)])
    return _bias(ctx, _sum([_lin(spec, ctx, use_dense=False), z]))


def mlr(spec, ctx):
    r = spec.hp.get("regions", 4)
    region = A.tsum(ctx.fields("r:" + f for f in _fields(spec)), axis=1)
    base = A.tsum(ctx.fields("b:" + f for f in _fields(spec)), axis=1)
    if ctx.dense is not None:
        region = region + ctx.dense @ ctx.p("mlr.region.dense", (ctx.dense.shape[-1], r), "zeros")
        base = base + ctx.dense @ ctx.p("mlr.base.dense", (ctx.dense.shape[-1], r), "zeros")
    region = region + ctx.p("mlr.region.b", (r,), "zeros")
    base = base + ctx.p("mlr.base.b", (r,), "zeros")
    g = A.softmax(region, axis=-1)
    ctx.record("region_gates", g)
    p = A.tsum(g * A.sigmoid(base), axis=1, keepdims=True)
    return p


def fwfm(spec, ctx):
    e = _E(spec, ctx)
    dots = A.pair_dots(e)  # (n, P)
    r = ctx.p("fwfm.r", (dots.shape[1], 1), ("const", 1.0))
    return _bias(ctx, _sum([_lin(spec, ctx), dots @ r, _dnn_logit(spec, ctx, _X(spec, ctx, e))]))


def deepfefm(spec, ctx):
    e = _E(spec, ctx)
    members, d = e.shape[1:]
    w = ctx.p("fefm.w", (members * (members - 1) // 2, d, d))
    f = A.pair_forms(e, w + A.transpose(w, (0, 2, 1)))
    x = A.concat([_X(spec, ctx, e), f], axis=-1)
    return _bias(ctx, _sum([_lin(spec, ctx), A.tsum(f, axis=1, keepdims=True), _dnn_logit(spec, ctx, x)]))


def pnn(spec, ctx):
    e = _E(spec, ctx)
    inner = A.pair_dots(e)
    parts = [flatten(e), inner] + ([ctx.dense] if ctx.dense is not None else [])
    return _bias(ctx, _dnn_logit(spec, ctx, A.concat(parts, axis=-1)))


def onn(spec, ctx):
    fs = _fields(spec)
    prods = []
    for a in range(len(fs)):
        for b in range(a + 1, len(fs)):
            prods.append(ctx.emb(f"o:{fs[a]}@{fs[b]}") * ctx.emb(f"o:{fs[b]}@{fs[a]}"))
    x = A.concat(prods, axis=-1)
    x = batch_norm(ctx, "onn.bn", x)
    if ctx.dense is not None:
        x = A.concat([x, ctx.dense], axis=-1)
    return _bias(ctx, _sum([_lin(spec, ctx), _dnn_logit(spec, ctx, x)]))


def _cross_vector(ctx, name, x0, layers):
    x = x0
    d = x0.shape[-1]
    for l in range(layers):
        s = x @ ctx.p(f"{name}.{l}.w", (d, 1))
        x = x0 * s + ctx.p(f"{name}.{l}.b", (d,), "zeros") + x
    return x


def dcn(spec, ctx):
    x = _X(spec, ctx)
    c = _cross_vector(ctx, "cross", x, spec.hp.get("cross_num", 2))
    h = mlp(ctx, "dnn", x, _hidden(spec))
    return _bias(ctx, _sum([_lin(spec, ctx), head(ctx, "final", A.concat([c, h], axis=-1))]))


def dcnmix(spec, ctx):
    x0 = _X(spec, ctx)
    d = x0.shape[-1]
    r = spec.hp.get("low_rank", 32)
    k = spec.hp.get("num_experts", 4)
    x = x0
    for l in range(spec.hp.get("cross_num", 2)):
        gates = A.softmax(x @ A.concat([ctx.p(f"mix.gate.{e}", (d, 1)) for e in range(k)], axis=-1), axis=-1)
        v = A.tanh(x @ A.concat([ctx.p(f"mix.{l}.V{e}", (d, r)) for e in range(k)], axis=-1))
        c = A.concat([A.tanh(v[:, e * r : (e + 1) * r] @ ctx.p(f"mix.{l}.C{e}", (r, r))) * gates[:, e : e + 1] for e in range(k)], axis=-1)
        # the gates sum to 1, so the experts' shares are added up within one product, and the bias counts once
        u = c @ A.concat([ctx.p(f"mix.{l}.U{e}", (r, d)) for e in range(k)], axis=0) + ctx.p(f"mix.{l}.b", (d,), "zeros")
        mix = x0 * u
        x = mix + x
    h = mlp(ctx, "dnn", x0, _hidden(spec))
    return _bias(ctx, _sum([_lin(spec, ctx), head(ctx, "final", A.concat([x, h], axis=-1))]))


def edcn(spec, ctx):
    e = _E(spec, ctx)
    n, f, d = e.shape
    x0 = flatten(e)
    c, h = x0, x0
    tau = spec.hp.get("tau", 1.0)
    for l in range(spec.hp.get("cross_num", 2)):
        gc = A.softmax(ctx.p(f"edcn.{l}.gate_c", (1, f), "zeros") * (1.0 / tau), axis=-1)
        gh = A.softmax(ctx.p(f"edcn.{l}.gate_h", (1, f), "zeros") * (1.0 / tau), axis=-1)
        cin = A.reshape(A.reshape(c, (n, f, d)) * A.reshape(gc, (1, f, 1)) * float(f), (n, f * d))
        hin = A.reshape(A.reshape(h, (n, f, d)) * A.reshape(gh, (1, f, 1)) * float(f), (n, f * d))
        s = cin @ ctx.p(f"edcn.{l}.cross.w", (f * d, 1))
        c = x0 * s + ctx.p(f"edcn.{l}.cross.b", (f * d,), "zeros") + cin
        h = dense_layer(ctx, f"edcn.{l}.deep", hin, f * d, "relu")
        b = dense_layer(ctx, f"edcn.{l}.bridge", A.concat([c, h], axis=-1), f * d, "relu")
        c, h = b, b
    return _bias(ctx, _sum([_lin(spec, ctx, use_dense=False), head(ctx, "final", A.concat([c, h], axis=-1))]))


def _cin(ctx, e, sizes, split_half=True):
    n, f, d = e.shape
    x0 = e
    hk = e
    outs = []
    for l, size in enumerate(sizes):
        m = hk.shape[1]
        z = A.reshape(x0, (n, f, 1, d)) * A.reshape(hk, (n, 1, m, d))  # (n, F, m, D)
        z = A.reshape(A.transpose(z, (0, 3, 1, 2)), (n, d, f * m))
        y = A.relu(z @ ctx.p(f"cin.{l}.w", (f * m, size)) + ctx.p(f"cin.{l}.b", (size,), "zeros"))  # (n, D, size)
        y = A.transpose(y, (0, 2, 1))  # (n, size, D)
        if split_half and l != len(sizes) - 1:
            half = size // 2
            hk, out = y[:, :half, :], y[:, half:, :]
        else:
            hk, out = y, y
        outs.append(out)
    return A.tsum(A.concat(outs, axis=1), axis=-1)


def xdeepfm(spec, ctx):
    e = _E(spec, ctx)
    cin = _cin(ctx, e, spec.hp.get("cin", (128, 128)), spec.hp.get("split_half", True))
    return _bias(ctx, _sum([_lin(spec, ctx), _dnn_logit(spec, ctx, _X(spec, ctx, e)), head(ctx, "cin.head", cin)]))


def autoint(spec, ctx):
    e = _E(spec, ctx)
    x = e
    for l in range(spec.hp.get("att_layers", 3)):
        x = multi_head_self_attention(ctx, f"int.{l}", x, spec.hp.get("att_size", 8), spec.hp.get("heads", 2), True)
    h = mlp(ctx, "dnn", _X(spec, ctx, e), _hidden(spec))
    return _bias(ctx, _sum([_lin(spec, ctx), head(ctx, "final", A.concat([flatten(x), h], axis=-1))]))


def _bilinear(ctx, name, e):
    n, f, d = e.shape
    i, j = pair_index(f)
    w = ctx.p(f"{name}.w", (len(i), d, d))
    left = A.reshape(e[:, i, :], (n, len(i), 1, d))
    return A.reshape(A.matmul(left, w), (n, len(i), d)) * e[:, j, :]


def fibinet(spec, ctx):
    e = _E(spec, ctx)
    n, f, d = e.shape
    hidden = max(1, f // spec.hp.get("reduction_ratio", 3))
    z = A.mean(e, axis=-1)
    a = A.relu(A.relu(z @ ctx.p("senet.w1", (f, hidden))) @ ctx.p("senet.w2", (hidden, f)))
    ctx.record("field_weights", a)
    se = e * A.reshape(a, (n, f, 1))
    parts = [flatten(_bilinear(ctx, "bil.se", se)), flatten(_bilinear(ctx, "bil.e", e))]
    if ctx.dense is not None:
        parts.append(ctx.dense)
    return _bias(ctx, _sum([_lin(spec, ctx), _dnn_logit(spec, ctx, A.concat(parts, axis=-1))]))


def _refined_fm(spec, ctx, e, m):
    n, f, _ = e.shape
    lin = A.reshape(ctx.fields("l:" + x for x in _fields(spec)), (n, f))
    z_lin = A.tsum(lin * m, axis=1, keepdims=True)
    return z_lin + fm(e * A.reshape(m, (n, f, 1)))


def ifm(spec, ctx):
    e = _E(spec, ctx)
    n, f, _ = e.shape
    h = mlp(ctx, "ifm.dnn", flatten(e), _hidden(spec))
    m = A.softmax(h @ ctx.p("ifm.proj", (h.shape[-1], f)), axis=-1) * float(f)
    ctx.record("field_factors", m)
    return _bias(ctx, _refined_fm(spec, ctx, e, m))


def difm(spec, ctx):
    e = _E(spec, ctx)
    n, f, _ = e.shape
    att = e
    att = multi_head_self_attention(ctx, "difm.att", att, spec.hp.get("att_size", 8), spec.hp.get("heads", 8), True, scaling=True)
    m_vec = flatten(att) @ ctx.p("difm.vec", (att.shape[1] * att.shape[2], f))
    h = mlp(ctx, "difm.dnn", flatten(e), _hidden(spec))
    m_bit = h @ ctx.p("difm.bit", (h.shape[-1], f))
    m = m_vec + m_bit
    ctx.record("field_factors", m)
    return _bias(ctx, _refined_fm(spec, ctx, e, m))


def _conv_fields(ctx, name, x, width, filters, activation="tanh"):
    """'same' convolution along the field axis of (n, F, D, C): (n, F, D, filters)."""
    n, f, d, c = x.shape
    left = (width - 1) // 2
    right = width - 1 - left
    zeros_l = A.wrap(np.zeros((n, left, d, c)))
    zeros_r = A.wrap(np.zeros((n, right, d, c)))
    xp = A.concat([zeros_l, x, zeros_r], axis=1)
    cols = A.concat([xp[:, k : k + f, :, :] for k in range(width)], axis=-1)  # (n, F, D, width*C)
    y = cols @ ctx.p(f"{name}.w", (width * c, filters)) + ctx.p(f"{name}.b", (filters,), "zeros")
    return A.tanh(y) if activation == "tanh" else y


def _pool_sizes(fields, layers):
    """How many of the largest values stay after each convolution: a share that shrinks layer by layer, then three."""
    depth = np.arange(1, layers)
    share = 1 - (depth / layers) ** (layers - depth)
    sizes = np.append(np.floor(share * fields).clip(1), 3)
    return np.minimum.accumulate(np.append(fields, sizes))[1:].astype(int).tolist()


def ccpm(spec, ctx):
    vectors = A.transpose(_E(spec, ctx), (0, 2, 1))
    rows, dim, fields = vectors.shape
    maps, channels, left = vectors, 1, fields  # (n, D, channels * fields)
    widths, filters = spec.hp.get("conv_widths", (6, 5)), spec.hp.get("conv_filters", (4, 4))
    for layer, (width, count, kept) in enumerate(zip(widths, filters, _pool_sizes(fields, len(widths))), start=1):
        w = A.reshape(ctx.p(f"ccpm.{layer}.w", (width * channels, count)), (width, channels, count))
        y = A.reshape(maps @ A.banded(w, left), (rows, dim, count, left))
        y = A.tanh(y + A.reshape(ctx.p(f"ccpm.{layer}.b", (count,), "zeros"), (count, 1)))
        maps, channels, left = A.reshape(A.top_k_along(y, axis=3, k=kept), (rows, dim, count * kept)), count, kept
    maps = A.transpose(A.reshape(maps, (rows, dim, channels, left)), (0, 3, 1, 2))
    hidden = mlp(ctx, "dnn", A.reshape(maps, (rows, -1)), spec.hp.get("hidden", (128, 64)))
    return _bias(ctx, _sum([_lin(spec, ctx, use_dense=False), head(ctx, "dnn.head", hidden)]))


def fgcnn(spec, ctx):
    e = _E(spec, ctx)
    e2 = _E(spec, ctx, prefix="g:")
    n, f, d = e.shape
    x = A.reshape(e2, (n, f, d, 1))
    new = []
    height = f
    for s, (w, flt, nm, pw) in enumerate(zip(spec.hp["conv_widths"], spec.hp["conv_filters"], spec.hp["new_maps"], spec.hp["pooling"])):
        x = _conv_fields(ctx, f"fg.{s}", x, w, flt)
        ph = height // pw
        x = A.reshape(x[:, : ph * pw], (n, ph, pw, d, flt))
        x = A.maximum_along(x, axis=2)  # (n, ph, D, flt)
        height = ph
        flat = A.reshape(x, (n, ph * d * flt))
        g = A.tanh(flat @ ctx.p(f"fg.{s}.recomb.w", (ph * d * flt, ph * nm * d)) + ctx.p(f"fg.{s}.recomb.b", (ph * nm * d,), "zeros"))
        new.append(A.reshape(g, (n, ph * nm, d)))
    c = A.concat([e, *new], axis=1)
    inner = A.pair_dots(c)
    x_in = A.concat([flatten(c), inner], axis=-1)
    return _bias(ctx, _sum([_lin(spec, ctx, use_dense=False), _dnn_logit(spec, ctx, x_in)]))


def _members(fields, group):
    """Where the fields of a group lie: a slice if they follow each other."""
    at = [fields.index(f) for f in group]
    return slice(at[0], at[0] + len(at)) if at == list(range(at[0], at[0] + len(at))) else np.array(at)


def flen(spec, ctx):
    groups = spec.hp["groups"]  # list of lists of field names
    e = _E(spec, ctx)
    members = [_members(_fields(spec), g) for g in groups]
    sums = [A.tsum(e[:, at], axis=1) for at in members]
    d = sums[0].shape[-1]
    parts = []
    gi = len(groups)
    k = 0
    for a in range(gi):
        for b in range(a + 1, gi):
            parts.append(sums[a] * sums[b] * ctx.p(f"flen.mf.{k}", (1,), "ones"))
            k += 1
    squares = e * e
    for a, at in enumerate(members):
        sq = A.tsum(squares[:, at], axis=1)
        parts.append((sums[a] * sums[a] - sq) * ctx.p(f"flen.fm.{a}", (1,), ("const", 0.5)))
    fwbi = _sum(parts) + ctx.p("flen.bias", (d,), "zeros")
    h = mlp(ctx, "dnn", _X(spec, ctx, e), _hidden(spec))
    return _bias(ctx, _sum([_lin(spec, ctx), head(ctx, "final", A.concat([fwbi, h], axis=-1))]))


def _mt_input(spec, ctx):
    return _X(spec, ctx)


def shared_bottom(spec, ctx):
    x = mlp(ctx, "bottom", _mt_input(spec, ctx), spec.hp.get("bottom", (256, 128)))
    outs = []
    for t in range(len(spec.tasks)):
        tw = mlp(ctx, f"tower.{t}", x, spec.hp.get("tower", (64,)))
        outs.append(_bias(ctx, head(ctx, f"tower.{t}.head", tw), f"tower.{t}.bias"))
    return A.concat(outs, axis=-1)


def esmm(spec, ctx):
    x = _mt_input(spec, ctx)
    towers = spec.hp.get("tower", (256, 128, 64))
    ctr = A.sigmoid(_bias(ctx, head(ctx, "ctr.head", mlp(ctx, "ctr", x, towers)), "ctr.bias"))
    cvr = A.sigmoid(_bias(ctx, head(ctx, "cvr.head", mlp(ctx, "cvr", x, towers)), "cvr.bias"))
    return A.concat([ctr, ctr * cvr], axis=-1)


def _gate(ctx, name, x, n_experts, hidden=()):
    g = mlp(ctx, f"{name}.dnn", x, hidden) if hidden else x
    return A.softmax(g @ ctx.p(f"{name}.w", (g.shape[-1], n_experts)), axis=-1)


def _mix(gate, experts):
    n = gate.shape[0]
    return _sum([A.reshape(gate[:, k], (n, 1)) * experts[k] for k in range(len(experts))])


def mmoe(spec, ctx):
    x = _mt_input(spec, ctx)
    ne = spec.hp.get("num_experts", 3)
    experts = [mlp(ctx, f"expert.{k}", x, spec.hp.get("expert", (256, 128))) for k in range(ne)]
    outs = []
    for t in range(len(spec.tasks)):
        g = _gate(ctx, f"gate.{t}", x, ne, spec.hp.get("gate_hidden", ()))
        ctx.record(f"gate_{t}", g)
        tw = mlp(ctx, f"tower.{t}", _mix(g, experts), spec.hp.get("tower", (64,)))
        outs.append(_bias(ctx, head(ctx, f"tower.{t}.head", tw), f"tower.{t}.bias"))
    return A.concat(outs, axis=-1)


def ple(spec, ctx):
    x = _mt_input(spec, ctx)
    nt = len(spec.tasks)
    ns, nsp = spec.hp.get("shared_experts", 1), spec.hp.get("specific_experts", 1)
    levels = spec.hp.get("levels", 2)
    units = spec.hp.get("expert", (256,))
    inputs = [x] * nt + [x]
    for lv in range(levels):
        spec_out = [[mlp(ctx, f"ple.{lv}.t{t}.e{k}", inputs[t], units) for k in range(nsp)] for t in range(nt)]
        shared = [mlp(ctx, f"ple.{lv}.s.e{k}", inputs[nt], units) for k in range(ns)]
        new_inputs = []
        for t in range(nt):
            ex = spec_out[t] + shared
            g = _gate(ctx, f"ple.{lv}.gate.{t}", inputs[t], len(ex))
            new_inputs.append(_mix(g, ex))
        if lv < levels - 1:
            ex = [e for t in range(nt) for e in spec_out[t]] + shared
            g = _gate(ctx, f"ple.{lv}.gate.s", inputs[nt], len(ex))
            new_inputs.append(_mix(g, ex))
        else:
            new_inputs.append(inputs[nt])
        inputs = new_inputs
    outs = []
    for t in range(nt):
        tw = mlp(ctx, f"tower.{t}", inputs[t], spec.hp.get("tower", (64,)))
        outs.append(_bias(ctx, head(ctx, f"tower.{t}.head", tw), f"tower.{t}.bias"))
    return A.concat(outs, axis=-1)


def _candidate_and_history(spec, ctx):
    """Candidate query (n, K*D) and history keys (n, T, K*D) over the history feature list."""
    feats = spec.hp["history_features"]
    q = A.concat([ctx.emb("e:" + f) for f in feats], axis=-1)
    keys = A.concat([ctx.emb("h:" + f) for f in feats], axis=-1)
    mask = ctx.masks["h:" + feats[0]]
    return q, keys, mask


def din(spec, ctx):
    q, keys, mask = _candidate_and_history(spec, ctx)
    pooled, w = attention_unit(ctx, "din.att", q, keys, mask, spec.hp.get("att_hidden", (80, 40)), spec.hp.get("att_activation", "dice"), False)
    ctx.record("attention", w)
    ctx.record("interest", pooled)
    x = A.concat([_X(spec, ctx), pooled], axis=-1)
    return _bias(ctx, head(ctx, "dnn.head", mlp(ctx, "dnn", x, _hidden(spec), "relu")))


def _gru(ctx, name, x, mask, units, att=None, mode="GRU"):
    t, d = x.shape[1:]
    gates = ctx.p(f"{name}.gates.w", (d + units, 2 * units)), ctx.p(f"{name}.gates.b", (2 * units,), "ones")
    cand = ctx.p(f"{name}.cand.w", (d + units, units)), ctx.p(f"{name}.cand.b", (units,), "zeros")
    states = A.gru(x, *gates, *cand, mask, att if mode != "GRU" else None, mode)
    return states[:, :t], states[:, t]


def dien(spec, ctx):
    q, keys, mask = _candidate_and_history(spec, ctx)
    units = keys.shape[-1]
    interest, _ = _gru(ctx, "dien.gru1", keys, mask, units)
    if spec.hp.get("use_negsampling") and ctx.train:
        feats = spec.hp["history_features"]
        neg = A.concat([ctx.emb("n:" + f) for f in feats], axis=-1)
        hs = interest[:, :-1, :]
        pos_next = keys[:, 1:, :]
        neg_next = neg[:, 1:, :]
        m = mask[:, 1:].astype(np.float64)

        def aux_prob(other):
            x = A.concat([hs, other], axis=-1)
            hh = mlp(ctx, "dien.aux", x, (100, 50), "sigmoid")
            return A.sigmoid(dense_layer(ctx, "dien.aux.out", hh, 1))

        pp = aux_prob(pos_next)
        pn = aux_prob(neg_next)
        eps = 1e-8
        lp = A.log(pp + eps)
        ln_ = A.log(1.0 - pn + eps)
        mm = m[..., None]
        aux = -(A.tsum((lp + ln_) * mm)) * (1.0 / (m.shape[0] * max(1, m.shape[1])))
        ctx.aux_loss = aux * spec.hp.get("alpha", 1.0)
    _, scores = attention_unit(ctx, "dien.att", q, interest, mask, spec.hp.get("att_hidden", (64, 16)), spec.hp.get("att_activation", "dice"), True)
    ctx.record("attention", scores)
    _, final = _gru(ctx, "dien.gru2", interest, mask, units, scores, spec.hp.get("gru_type", "AUGRU"))
    x = A.concat([_X(spec, ctx), final], axis=-1)
    return _bias(ctx, head(ctx, "dnn.head", mlp(ctx, "dnn", x, _hidden(spec), "relu")))


def _transformer(ctx, name, x, mask, heads, use_pos=True, blinding=False, layer_norm=False):
    n, t, d = x.shape
    if use_pos:
        pos = ctx.p(f"{name}.pos", (t, d), ("normal", 0.05))
        x = x + A.reshape(pos, (1, t, d))
    size = max(1, d // heads)
    m = mask[:, None, None, :]
    if blinding:
        m = m & ~np.eye(t, dtype=bool)
    att = A.self_attention(x @ heads_weights(ctx, name, d, size, heads), heads, 1.0 / np.sqrt(size), m)
    att = att * mask[..., None].astype(np.float64)
    y = att + x
    ff = A.relu(y @ ctx.p(f"{name}.ff1", (y.shape[-1], 4 * y.shape[-1]))) @ ctx.p(f"{name}.ff2", (4 * y.shape[-1], y.shape[-1]))
    return y + ff


def bst(spec, ctx):
    q, keys, mask = _candidate_and_history(spec, ctx)
    seq = keys
    for l in range(spec.hp.get("transformer_num", 1)):
        seq = _transformer(ctx, f"bst.{l}", seq, mask, spec.hp.get("heads", 8))
    pooled, w = attention_unit(ctx, "bst.att", q, seq, mask, (64, 16), "sigmoid", True)
    ctx.record("attention", w)
    x = A.concat([_X(spec, ctx), pooled], axis=-1)
    return _bias(ctx, head(ctx, "dnn.head", mlp(ctx, "dnn", x, _hidden(spec), "relu")))


def dsin(spec, ctx):
    feats = spec.hp["history_features"]
    q = A.concat([ctx.emb("e:" + f) for f in feats], axis=-1)
    k = spec.hp.get("sess_max_count", 5)
    # all sessions share one layer, which they go through as one batch
    seq = A.concat([A.concat([ctx.emb(f"s{s}:" + f) for f in feats], axis=-1) for s in range(k)], axis=0)
    m = np.concatenate([ctx.masks[f"s{s}:" + feats[0]] for s in range(k)])
    out = _transformer(ctx, "dsin.tr", seq, m, spec.hp.get("heads", 8), use_pos=False, blinding=True)
    means = A.tsum(out * m[..., None].astype(np.float64), axis=1) * (1.0 / np.maximum(m.sum(axis=1, keepdims=True), 1))
    sess = A.transpose(A.reshape(means, (k, -1, means.shape[-1])), (1, 0, 2))
    smask = m.any(axis=1).reshape(k, -1).T
    p1, w1 = attention_unit(ctx, "dsin.att1", q, sess, smask, (64, 16), "sigmoid", True)
    fw, _ = _gru(ctx, "dsin.lstm_fw", sess, smask, sess.shape[-1])
    p2, _ = attention_unit(ctx, "dsin.att2", q, fw, smask, (64, 16), "sigmoid", True)
    ctx.record("session_attention", w1)
    x = A.concat([_X(spec, ctx), p1, p2], axis=-1)
    return _bias(ctx, head(ctx, "dnn.head", mlp(ctx, "dnn", x, _hidden(spec), "relu")))


FAMILIES = {
    "wdl": wdl,
    "fnn": wdl,
    "deepfm": deepfm,
    "nfm": nfm,
    "afm": afm,
    "mlr": mlr,
    "fwfm": fwfm,
    "deepfefm": deepfefm,
    "pnn": pnn,
    "onn": onn,
    "dcn": dcn,
    "dcnmix": dcnmix,
    "edcn": edcn,
    "xdeepfm": xdeepfm,
    "autoint": autoint,
    "fibinet": fibinet,
    "ifm": ifm,
    "difm": difm,
    "ccpm": ccpm,
    "fgcnn": fgcnn,
    "flen": flen,
    "shared_bottom": shared_bottom,
    "esmm": esmm,
    "mmoe": mmoe,
    "ple": ple,
    "din": din,
    "dien": dien,
    "dsin": dsin,
    "bst": bst,
}
