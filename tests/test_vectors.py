import math
import os
import random

import pytest

from clickrank.operators.vectors import look_up_vectors, split_usable, sums_before
from clickrank.plans.movie_taste import content_affinity

NAN, INF = float("nan"), float("inf")


def test_unusable_vectors_are_set_aside(spark):
    vectors = [[1.0, 2.0], None, [], [1.0], [1.0, None], [NAN, 1.0], [1.0, -INF], [3.0, 4.0]]
    usable, rest = split_usable(spark.createDataFrame(list(enumerate(vectors)), "id int, vec array<float>"), "vec", 2)
    assert [r["id"] for r in usable.collect()] == [0, 7] and [r["id"] for r in rest.collect()] == [1, 2, 3, 4, 5, 6]


def test_lookup_keeps_every_row_once(spark):
    table = spark.createDataFrame([(1, [2.0]), (1, [1.0]), (2, [5.0]), (None, [9.0])], "id int, vec array<float>")
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (3, "b"), (None, "c")], "id int, vec string")
    found = look_up_vectors(rows, "id", table, "id", "vec", "out").collect()
    expected = [(1, "a", [1.0]), (1, "a", [1.0]), (3, "b", None), (None, "c", None)]
    assert sorted((tuple(r) for r in found), key=str) == expected


@pytest.fixture
def folder(spark, tmp_path):
    """Made-up ratings with tied times, movies that are rated twice, repeated rows and unusable vectors."""
    draw = random.Random(2)
    vectors = [(m, [draw.uniform(-1, 1) for _ in range(16)]) for m in range(30)]
    vectors[3], vectors[4], vectors[5] = (3, [1.0] * 15), (4, [NAN] * 16), (5, None)
    ratings = [(draw.randrange(4), draw.randrange(35), draw.choice([0, 5, 86_399, 86_400, 200_000, 10**9]) + draw.randrange(3)) for _ in range(300)]
    spark.createDataFrame(ratings + ratings[:40], "user_id long, movie_id long, timestamp long").write.parquet(str(tmp_path / "ratings.parquet"))
    spark.createDataFrame(vectors, "movie_id long, vec array<float>").write.parquet(str(tmp_path / "movie_vectors.parquet"))
    return str(tmp_path)


def test_affinity_equals_a_plain_loop_over_earlier_ratings(spark, folder):
    vectors = {r["movie_id"]: r["vec"] for r in spark.read.parquet(os.path.join(folder, "movie_vectors.parquet")).collect()}
    usable = {m: v for m, v in vectors.items() if v and len(v) == 16 and all(map(math.isfinite, v))}
    assert len(usable) == 27
    rows = content_affinity(spark, folder).collect()
    assert len(rows) == 340
    for r in rows:
        earlier = [usable[o["movie_id"]] for o in rows if o["user_id"] == r["user_id"] and o["timestamp"] < r["timestamp"] and o["movie_id"] in usable]
        mean = [sum(v[d] for v in earlier) / max(len(earlier), 1) for d in range(16)]
        own = usable.get(r["movie_id"])
        assert r["movie_vec"] == own and r["n_history"] == len(earlier) and r["history_vec"] == pytest.approx(mean, abs=1e-12)
        assert r["affinity"] == (own and pytest.approx(sum(a * b for a, b in zip(own, mean)), abs=1e-12))


def test_sums_of_a_busy_group_are_spread_over_spans(spark):
    events = spark.range(5000).selectExpr("null as who", "id * 60 as at", "array(1D, cast(id as double)) as v")
    rows = {r["at"] // 60: r for r in sums_before(events, "who", "at", "v", 2, span=3600).collect()}
    assert all(rows[i]["n_before"] == i and rows[i]["sum_before"] == [i, i * (i - 1) / 2] for i in range(5000))
