import numpy as np
import pytest
from pyspark.sql import functions as F

from clickrank.operators import factors
from clickrank.operators.factors import best_unrated, fit_factors


def loss(rows, users, movies):
    return sum((r - users[u] @ movies[m]) ** 2 + 0.1 * (users[u] @ users[u] + movies[m] @ movies[m]) for u, m, r in rows)


def best_side(rows, other, side):
    """The vectors of one side that minimise the loss while the other side's stay."""
    found = {}
    for one in {r[side] for r in rows}:
        own = [(other[r[1 - side]], r[2]) for r in rows if r[side] == one]
        x = np.array([v for v, _ in own])
        found[one] = np.linalg.solve(x.T @ x + 0.1 * len(own) * np.eye(4), x.T @ np.array([y for _, y in own]))
    return found


def test_factors_reach_an_optimum_and_predict_held_out_ratings(spark):
    draw = np.random.default_rng(0)
    taste, kind = draw.normal(1, 0.6, (60, 3)), draw.normal(1, 0.6, (40, 3))
    taste = dict(zip(range(5 * 10**9, 5 * 10**9 + 60), taste))  # ids beyond an int
    rows = [(5 * 10**9 + int(u), int(m), float(taste[5 * 10**9 + u] @ kind[m])) for u, m in zip(draw.integers(0, 60, 1800), draw.integers(0, 40, 1800))]
    fitted, held_out = rows[:1500] + rows[:30], rows[1500:]
    users, movies = fit_factors(spark.createDataFrame(fitted + [(1, None, 3.0)], "u long, m long, r double"), "u", "m", "r")
    counts = {r["id"]: r["n_ratings"] for r in users.collect()}
    assert counts == {u: sum(r[0] == u for r in fitted) for u in {r[0] for r in fitted}}
    users, movies = ({r["id"]: np.array(r["vector"]) for r in side.collect()} for side in (users, movies))
    reached = loss(fitted, users, movies)
    assert loss(fitted, best_side(fitted, movies, 0), movies) > 0.99 * reached
    assert loss(fitted, users, best_side(fitted, users, 1)) > 0.99 * reached
    errors = [(r - users[u] @ movies[m]) ** 2 for u, m, r in held_out if u in users and m in movies]
    assert np.mean(errors) < 0.3 * np.var([r for _, _, r in held_out])


def test_no_ratings_no_vectors(spark):
    assert [side.count() for side in fit_factors(spark.createDataFrame([], "u long, m long, r int"), "u", "m", "r")] == [0, 0]


@pytest.mark.parametrize("block", [7, 1000])
def test_best_unrated_items_equal_those_of_all_pairs(spark, block):
    draw = np.random.default_rng(1)
    users, items = draw.integers(-3, 4, (50, 2)).astype(float), draw.integers(-3, 4, (60, 2)).astype(float)  # many ties
    users[0] = 0
    rated = {(int(u), int(i)) for u, i in zip(draw.integers(0, 50, 900), draw.integers(0, 60, 900))} | {(5, i) for i in range(55)} | {(6, i) for i in range(60)}
    tables = [spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id int, vector array<double>") for vectors in (users, items)]
    pairs = spark.createDataFrame([*rated, (7, 99), (7, 99)], "user long, item long")
    found = best_unrated(*tables, pairs, 10, block).orderBy("user", "rank").select("user", "rank", "item", F.round("score", 6)).collect()
    expected = []
    for u in range(50):
        best = sorted((-(users[u] @ items[i]), i) for i in range(60) if (u, i) not in rated)[:10]
        expected += [(u, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert [tuple(r) for r in found] == expected


def test_search_ends_when_no_user_can_find_better_items(monkeypatch):
    monkeypatch.setattr(factors, "SCORES", 2)
    lengths = np.array([4.0, 3.0, 2.0, 1.0])
    best = factors.Best([[]], [[]], 1)
    factors.search_block(best, np.array([[1.0]]), [None], np.arange(4), lengths[:, None])
    assert best.items.tolist() == [[0]] and best.scores.tolist() == [[4.0]]
