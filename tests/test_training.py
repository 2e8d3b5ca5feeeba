import pickle

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickrank.models import autodiff as A
from clickrank.models import trainer
from clickrank.models.layers import Ctx
from clickrank.models.trainer import ModelSpec, View
from clickrank.operators import metrics


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(5, 3, 4))
    w = rng.normal(size=(4, 2))

    def loss_of(xv, wv):
        xt, wt = A.param(xv), A.param(wv)
        h = A.tanh(A.matmul(xt, wt))
        s = A.softmax(h, axis=1)
        return A.tsum(s * h) + A.tsum(A.top_k_along(xt, 1, 2)), xt, wt

    loss, xt, wt = loss_of(x, w)
    A.backward(loss)
    eps = 1e-6
    for arr, grad in ((x, xt.g), (w, wt.g)):
        idx = tuple(rng.integers(0, n) for n in arr.shape)
        plus, minus = arr.copy(), arr.copy()
        plus[idx] += eps
        minus[idx] -= eps
        num = (loss_of(plus if arr is x else x, plus if arr is w else w)[0].v - loss_of(minus if arr is x else x, minus if arr is w else w)[0].v) / (2 * eps)
        assert grad[idx] == pytest.approx(num, rel=1e-4, abs=1e-6)


def _planted(spark, n=3000):
    # Made-up examples with a planted signal: the label depends on the two ids.
    rng = np.random.default_rng(1)
    a = rng.integers(0, 20, n)
    b = rng.integers(0, 20, n)
    z = np.where(a % 2 == 0, 1.5, -1.5) + np.where(b < 5, 1.0, -0.5)
    y = (rng.random(n) < 1 / (1 + np.exp(-z))).astype(float)
    rows = [(int(i), int(a[i]), int(b[i]), float(rng.random()), float(y[i]), float(z[i])) for i in range(n)]
    return spark.createDataFrame(rows, "k long, a long, b long, x double, label double, z double")


def test_scoring_groups_do_not_grow_with_the_input(spark, monkeypatch):
    make = trainer.make_score_fn

    def group_sizes(*args):
        score = make(*args)
        return lambda key, ex, par: score(key, ex, par).assign(prediction=float(len(ex)))

    monkeypatch.setattr(trainer, "make_score_fn", group_sizes)
    monkeypatch.setattr(trainer, "ROWS_PER_SCORING_GROUP", 100, raising=False)
    views = [View("e:a", "a", "a", 4), View("e:b", "b", "b", 4), View("l:a", "a", "lin:a", 1), View("l:b", "b", "lin:b", 1)]
    spec = ModelSpec("deepfm", views, dense=["x"], labels=["label"], hp={"fields": ["a", "b"], "hidden": (16,)})
    df = _planted(spark)
    state = trainer.train(spec, df, ["k"], 1)
    rows = trainer.score(spec, state, df, ["k"], ["k"], ["prediction"]).collect()
    assert len(rows) == 3000 and max(r["prediction"] for r in rows) < 200


def test_scoring_joins_no_row_for_each_weight(spark, capsys):
    df = _planted(spark, 200).withColumn("far", F.when(F.col("k") > 0, F.col("k") + 2**60))
    views = [View("e:a", "a", "a", 4), View("l:a", "a", "lin:a", 1)]
    spec = ModelSpec("deepfm", views, labels=["label"], hp={"fields": ["a"], "hidden": ()})
    state = trainer.train(spec, df.where("a < 15"), ["k"], 1)
    scored = trainer.score(spec, state, df, ["k"], ["far", "a"], ["prediction"])
    scored.explain()
    assert "Join" not in capsys.readouterr().out
    # passed values stay exact, and ids that were never trained have their initial weights
    rows = scored.collect()
    assert sorted(r["far"] or 0 for r in rows) == [0, *range(2**60 + 1, 2**60 + 200)]
    w = {r["table"]: r["w"] for r in state.params.where("id = 3 and d = 0").collect()}
    bias = state.dense["params"]["out.bias"]["w"][0]
    for a, z in ((3, w["lin:a"] + bias), (17, bias)):
        assert [r["prediction"] for r in rows if r["a"] == a] == pytest.approx([1 / (1 + np.exp(-z))] * df.where(F.col("a") == a).count())


def test_pairs_equal_their_plain_products():
    rng = np.random.default_rng(6)
    x, up = rng.normal(size=(3, 5, 2)), rng.normal(size=(3, 10, 2))
    i, j = np.triu_indices(5, 1)
    plain, fast, dots = A.param(x), A.param(x), A.param(x)
    expected = plain[:, i, :] * plain[:, j, :]
    A.backward(A.tsum(expected * up))
    A.backward(A.tsum(A.pair_products(fast) * up))
    assert np.allclose(A.pair_products(fast).v, expected.v) and np.allclose(plain.g, fast.g)
    assert np.allclose(A.pair_dots(dots).v, expected.v.sum(-1))
    A.backward(A.tsum(A.pair_dots(dots) * up[..., 0]))
    plain = A.param(x)
    A.backward(A.tsum(A.tsum(plain[:, i, :] * plain[:, j, :], axis=-1) * up[..., 0]))
    assert np.allclose(plain.g, dots.g)


def test_normalised_values_have_exact_gradients():
    rng = np.random.default_rng(7)
    x, up = rng.normal(size=(4, 3, 2)), rng.normal(size=(4, 3, 2))
    leaf = A.param(x)
    A.backward(A.tsum(A.normalize(leaf, 1e-3)[0] * up))
    step = np.zeros_like(x)
    step[1, 2, 0] = 1e-6
    ends = [(A.normalize(A.param(x + sign * step), 1e-3)[0].v * up).sum() for sign in (1, -1)]
    assert leaf.g[1, 2, 0] == pytest.approx((ends[0] - ends[1]) / 2e-6, rel=1e-4)


def test_every_family_runs_forward_on_a_tiny_batch():
    from clickrank.models.families import FAMILIES

    n, f, d = 6, 4, 4
    rng = np.random.default_rng(3)
    fields = [f"c{i}" for i in range(f)]
    for name, fn in FAMILIES.items():
        hp = {"fields": fields, "hidden": (8,), "groups": [fields[:2], fields[2:]], "history_features": ["c0", "c1"],
              "conv_widths": (3, 3), "conv_filters": (2, 2), "new_maps": (1, 1), "pooling": (2, 1), "cin": (4, 4),
              "att_layers": 1, "heads": 2, "sess_max_count": 2, "expert": (8,), "bottom": (8,), "tower": (4,)}
        tasks = ["binary", "binary"] if name in ("shared_bottom", "esmm", "mmoe", "ple") else ["binary"]
        spec = ModelSpec(name, [], labels=["y"] * len(tasks), tasks=tasks, hp=hp)
        ctx = Ctx({}, 1, True, n)
        for c in fields:
            for p in ("e:", "g:", "r:", "b:"):
                ctx.views[p + c] = A.param(rng.normal(size=(n, d)))
            ctx.views["l:" + c] = A.param(rng.normal(size=(n, 1)))
            for o in fields:
                ctx.views[f"o:{c}@{o}"] = A.param(rng.normal(size=(n, d)))
            for p in ("h:", "n:", "s0:", "s1:"):
                ctx.views[p + c] = A.param(rng.normal(size=(n, 3, d)))
                ctx.masks[p + c] = np.array([[1, 1, 0]] * (n - 1) + [[0, 0, 0]], dtype=bool)
        ctx.dense = A.wrap(rng.normal(size=(n, 2)))
        out = fn(spec, ctx)
        assert out.shape == (n, len(tasks)), name
        assert np.isfinite(out.v).all(), name


def test_several_shards_learn_together_and_resume(spark, monkeypatch):
    monkeypatch.setattr(trainer, "ROWS_PER_SHARD", 800)
    df = _planted(spark)
    views = [View("e:a", "a", "a", 4), View("e:b", "b", "b", 4), View("l:a", "a", "lin:a", 1), View("l:b", "b", "lin:b", 1)]
    spec = ModelSpec("deepfm", views, dense=["x"], labels=["label"], hp={"fields": ["a", "b"], "hidden": (16,)}, lr=0.01)
    first = trainer.train(spec, df.where("a < 15"), ["k"], 3)
    assert first.params.groupBy("table", "id", "d").count().where("count > 1").isEmpty()
    state = trainer.train(spec, df.where("a > 4"), ["k"], 3, state=first)
    assert state.params.select("table", "id", "d").distinct().count() == state.params.count() == 40 * 5
    old = {(r.table, r.id, r.d): r.w for r in first.params.where("table = 'a' and id < 5").collect()}
    assert old and old == {(r.table, r.id, r.d): r.w for r in state.params.where("table = 'a' and id < 5").collect()}
    scored = trainer.score(spec, state, df, ["k"], ["k", "label"], ["prediction"])
    best = metrics.roc_auc(df, "label", "z").collect()[0]["auc"]
    assert metrics.roc_auc(scored, "label", "prediction").collect()[0]["auc"] > best - 0.03


def test_repeated_members_of_an_axis_share_their_gradient():
    x = A.param(np.arange(12.0).reshape(2, 3, 2))
    A.backward(A.tsum(x[:, np.array([0, 0, 2]), :] * np.array([[[1.0], [2.0], [4.0]]])))
    assert x.g.tolist() == [[[3.0, 3.0], [0.0, 0.0], [4.0, 4.0]]] * 2


def test_fields_are_looked_up_as_one_value():
    views = [View(p + c, c, t + c, d) for p, t, d in (("e:", "", 3), ("l:", "lin:", 1)) for c in ("b", "a")]
    spec = ModelSpec("deepfm", views)
    layout = trainer._Layout(spec)
    ids = {"a": np.array([5, 7]), "b": np.array([1, 1])}
    ex = trainer._index_columns(layout, ids, np.float64)
    w = np.random.default_rng(2).normal(size=(len(ex["ids"]), layout.width))
    ctx = Ctx({}, 1, True, 2)
    trainer._look_up(spec, layout, ex, np.arange(2), w, ctx)
    together = ctx.fields(["e:b", "e:a"])
    assert not together.parents and np.array_equal(together.v[:, 1], ctx.emb("e:a").v)
    assert np.array_equal(together.v[0, 0], together.v[1, 0]) and not np.array_equal(together.v[0, 1], together.v[1, 1])


def _same_gradients(fast, plain, *arrays):
    """Two functions of arrays agree in their values and in the gradients of each array."""
    leaves = [[A.param(x) for x in arrays] for _ in range(2)]
    values = [f(*xs) for f, xs in zip((fast, plain), leaves)]
    assert np.allclose(values[0].v, values[1].v)
    up = np.random.default_rng(8).normal(size=values[0].shape)
    for value in values:
        A.backward(A.tsum(value * up))
    for one, other in zip(*leaves):
        assert np.allclose(one.g, other.g)


def test_attended_pairs_equal_their_plain_formula():
    rng = np.random.default_rng(9)

    def plain(x, w, b, h):
        pairs = A.pair_products(x)
        return A.tsum(A.softmax(A.relu(pairs @ w + b) @ h, axis=1) * pairs, axis=1)

    arrays = [rng.normal(size=shape) for shape in ((3, 5, 2), (2, 4), (4,), (4, 1))]
    _same_gradients(lambda *a: A.attended_pairs(*a)[0], plain, *arrays)


def test_pair_forms_equal_their_plain_formula():
    rng = np.random.default_rng(10)
    i, j = np.triu_indices(4, 1)

    def plain(x, w):
        left = A.reshape(x[:, i, :], (3, 6, 1, 2))
        return A.tsum(A.reshape(A.matmul(left, w), (3, 6, 2)) * x[:, j, :], axis=-1)

    _same_gradients(A.pair_forms, plain, rng.normal(size=(3, 4, 2)), rng.normal(size=(6, 2, 2)))


def test_banded_matrix_convolves_along_fields():
    from clickrank.models.families import _conv_fields

    rng = np.random.default_rng(11)

    def plain(x, w):
        ctx = Ctx({}, 1, True, 2)
        ctx.leaves = {"c.w": A.reshape(w, (6, 4)), "c.b": A.wrap(np.zeros(4))}
        return _conv_fields(ctx, "c", x, 3, 4, None)

    def fast(x, w):
        y = A.reshape(A.transpose(x, (0, 2, 3, 1)), (2, 3, 10)) @ A.banded(w, 5)
        return A.transpose(A.reshape(y, (2, 3, 4, 5)), (0, 3, 1, 2))

    _same_gradients(fast, plain, rng.normal(size=(2, 5, 3, 2)), rng.normal(size=(3, 2, 4)))


def test_cross_layer_adds_up_gated_experts():
    from clickrank.models.families import FAMILIES

    rng = np.random.default_rng(12)
    spec = ModelSpec("dcnmix", [], hp={"fields": ["c"], "hidden": (2,), "cross_num": 1, "low_rank": 2, "num_experts": 3})
    ctx = Ctx({}, 1, True, 4)
    x = rng.normal(size=(4, 3))
    ctx.views |= {"e:c": A.param(x), "l:c": A.param(np.zeros((4, 1)))}
    out = FAMILIES["dcnmix"](spec, ctx)
    p = ctx.params
    gates = np.exp(np.concatenate([x @ p[f"mix.gate.{e}"] for e in range(3)], axis=1))
    experts = [x * (np.tanh(np.tanh(x @ p[f"mix.0.V{e}"]) @ p[f"mix.0.C{e}"]) @ p[f"mix.0.U{e}"] + p["mix.0.b"]) for e in range(3)]
    crossed = x + sum(gates[:, [e]] / gates.sum(axis=1, keepdims=True) * experts[e] for e in range(3))
    deep = np.maximum(x @ p["dnn.0.w"] + p["dnn.0.b"], 0)
    assert np.allclose(out.v, np.concatenate([crossed, deep], axis=1) @ p["final.w"])


@pytest.mark.parametrize("size", [1.0, 30.0])
def test_heads_attend_as_by_their_plain_formula(size):
    rng = np.random.default_rng(13)
    mask = np.array([[True, True, False, True], [False] * 4, [True] * 4])

    def plain(y):
        heads = []
        for h in range(2):
            q, k, v = (y[:, :, 6 * kind + 3 * h : 6 * kind + 3 * h + 3] for kind in range(3))
            scores = A.matmul(q, A.transpose(k, (0, 2, 1))) * 0.5
            heads.append(A.matmul(A.softmax(scores, mask=np.broadcast_to(mask[:, None], scores.shape)), v))
        return A.concat(heads)

    _same_gradients(lambda y: A.self_attention(y, 2, 0.5, mask[:, None, None]), plain, size * rng.normal(size=(3, 4, 18)))


@pytest.mark.parametrize("mode", ["GRU", "AUGRU", "AGRU"])
def test_recurrent_states_have_exact_gradients(mode):
    rng = np.random.default_rng(14)
    mask = np.array([[True, True, False], [False] * 3, [True] * 3])

    def plain(x, gw, gb, cw, cb, att):
        h, outs = A.wrap(np.zeros((3, 2))), []
        for s in range(3):
            ru = A.sigmoid(A.concat([x[:, s], h]) @ gw + gb)
            r, u, a = ru[:, :2], ru[:, 2:], att[:, s : s + 1]
            c = A.tanh(A.concat([x[:, s], r * h]) @ cw + cb)
            u = {"GRU": u + 0.0 * a, "AUGRU": (1.0 - a) * u, "AGRU": 1.0 - a + 0.0 * u}[mode]
            new = u * h + (1.0 - u) * c
            valid = np.broadcast_to(mask[:, s : s + 1], new.shape)
            h = A.where(valid, new, h)
            outs.append(A.where(valid, new, 0.0))
        return A.stack([*outs, h], axis=1)

    def fast(x, gw, gb, cw, cb, att):
        return A.gru(x, gw, gb, cw, cb, mask, None if mode == "GRU" else att, mode) + 0.0 * A.tsum(att)

    _same_gradients(fast, plain, *[rng.normal(size=shape) for shape in ((3, 3, 4), (6, 4), (4,), (6, 2), (2,), (3, 3))])


def test_dice_equals_its_plain_formula():
    rng = np.random.default_rng(15)

    def plain(x, alpha):
        p = A.sigmoid(A.normalize(x, 1e-9)[0])
        return p * x + alpha * (1.0 - p) * x

    _same_gradients(lambda x, alpha: A.dice(x, alpha, 1e-9)[0], plain, rng.normal(size=(4, 3, 2)), rng.normal(size=2))


def test_sessions_go_through_their_layer_together(monkeypatch):
    from clickrank.models import families

    calls, layer = [], families._transformer
    monkeypatch.setattr(families, "_transformer", lambda ctx, name, x, *a, **b: calls.append(x.shape) or layer(ctx, name, x, *a, **b))
    rng = np.random.default_rng(16)
    spec = ModelSpec("dsin", [], hp={"fields": ["c"], "history_features": ["c"], "hidden": (2,), "heads": 2, "sess_max_count": 3})
    ctx = Ctx({}, 1, False, 2)
    ctx.views |= {"e:c": A.param(rng.normal(size=(2, 4))), "l:c": A.param(np.zeros((2, 1)))}
    for s in range(3):
        ctx.views[f"s{s}:c"] = A.param(rng.normal(size=(2, 5, 4)))
        ctx.masks[f"s{s}:c"] = np.array([[s < 2] * 5, [s < 1] * 5])
    families.FAMILIES["dsin"](spec, ctx)
    assert calls == [(6, 5, 4)]
    assert (ctx.outputs["session_attention"] > 0).tolist() == [[True, True, False], [True, False, False]]


def test_attention_by_few_rows_equals_that_of_all(monkeypatch):
    rng = np.random.default_rng(21)
    mask = rng.random((7, 1, 1, 5)) < 0.7

    def by(values):
        def attend(y):
            monkeypatch.setattr(A, "ATTENTION_VALUES", values)
            return A.self_attention(y, 2, 0.5, mask)

        return attend

    _same_gradients(by(100), by(10_000), rng.normal(size=(7, 5, 18)))


def test_shards_keep_small_ids_in_little_memory_and_sorted_by_owner():
    spec = ModelSpec("deepfm", [View("a", "a", "a", 2), View("h", "h", "a", 2, "seq", 3, "n"), View("z", "z", "z", 2, "seq", 2)])
    layout, rng = trainer._Layout(spec), np.random.default_rng(4)
    cols = {"a": rng.integers(0, 50, 40), "h": rng.integers(0, 2**40, (40, 3)), "z": rng.integers(0, 9, (40, 2)), "n": np.full(40, 3)}
    kept = {c: trainer._narrow(a) for c, a in cols.items()}
    assert {c: a.dtype.itemsize for c, a in kept.items()} == {"a": 4, "h": 8, "z": 4, "n": 4}
    ((_, ex),) = trainer._index_shard(layout, 3)([(0, pickle.dumps({**kept, "__order": np.arange(40)}))])
    assert list(ex["masks"]) == ["z"]
    for part in range(3):
        rows = slice(ex["ends"][part], ex["ends"][part + 1])
        assert (trainer._owner(ex["space"][rows], ex["ids"][rows], 3) == part).all()
    found = {column: ex["ids"][rows] for (_, column), rows in ex["lists"].items()}
    assert np.array_equal(found["h"], cols["h"]) and np.array_equal(found["z"], cols["z"])
    assert np.array_equal(ex["ids"][ex["single"][:, 0]], cols["a"])
