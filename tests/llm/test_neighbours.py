import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickrank.llm import neighbours
from clickrank.llm.neighbours import nearest

SCHEMA = "vec_id long, vector array<float>"


def exact(vectors, query, k):
    unit = {i: np.asarray(v, np.float32).astype(float) for i, v in vectors.items()}
    q = unit[query]
    score = {i: float((q * v).sum() / (math.sqrt((q * q).sum()) * math.sqrt((v * v).sum()))) for i, v in unit.items() if i != query}
    return sorted(score.items(), key=lambda x: (-x[1], x[0]))[:k]


@pytest.mark.parametrize("shard_values", [neighbours.SHARD_VALUES, 24 * 1000])
def test_recall_against_all_vectors(spark, monkeypatch, shard_values):
    monkeypatch.setattr(neighbours, "SHARD_VALUES", shard_values)
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 24))
    vectors = {i: (centres[i % 12] * 0.8 + draw.normal(size=24)).tolist() for i in range(5000)}
    vectors |= {5000 + i: vectors[7] for i in range(300)}
    found = nearest(spark.createDataFrame(list(vectors.items()), SCHEMA), F.col("vec_id") % 50 == 0).collect()
    by_query = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        by_query.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    hits = 0
    for query in range(0, 5300, 50):
        right = exact(vectors, query, 5)
        assert len(by_query[query]) == 5
        hits += len({i for i, _ in right} & {i for i, _ in by_query[query]})
    assert hits >= 0.95 * 5 * 106
    # equal vectors tie, and the smaller ids win
    assert [i for i, _ in by_query[5050]] == [7, 5000, 5001, 5002, 5003]


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [1.0, math.nan]), (6, [math.inf, 1.0]), (None, [1.0, 1.0])]
    rows += [(7, [1.0, 1.0]), (8, [-1.0, 0.0]), (8, [-1.0, 0.0]), (9, [1.0, 1.0, 1.0])]
    table = spark.createDataFrame(rows, SCHEMA)
    found = nearest(table, F.col("vec_id") % 3 == 0).sort("query_id", "rank").collect()
    assert [(r["query_id"], r["rank"], r["vec_id"], round(r["score"], 6)) for r in found] == [(0, 1, 7, 0.707107), (0, 2, 8, -1.0)]
    assert nearest(table.limit(0), F.col("vec_id") % 3 == 0).count() == 0
