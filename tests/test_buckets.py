import math
import random

from clickrank.operators.buckets import apply_buckets, fit_buckets


def by_counting(values, most):
    known = [v for v in values if v is not None and not math.isnan(v)]
    return [0 if v is None or math.isnan(v) else 1 + most * sum(x < v for x in known) // len(known) for v in values]


def test_buckets_equal_counts_of_smaller_values(spark):
    draw = random.Random(4)
    tail = [float(int(draw.paretovariate(0.6))) for _ in range(400)] + [None, math.nan, -3.0, 0.0, -0.0, math.inf]
    few = [draw.choice([None, 1.0, 1.0, 1.0, 7.0]) for _ in tail]
    rows = spark.createDataFrame([(i, a, b, None) for i, (a, b) in enumerate(zip(tail, few))], "value long, a double, b double, c double")
    found = apply_buckets(rows, fit_buckets(rows.repartition(5), ["a", "b", "c"]), ["a", "b", "c"]).sort("value").collect()
    assert [r["a"] for r in found] == by_counting(tail, 10)
    assert [r["b"] for r in found] == by_counting(few, 10)
    assert {r["c"] for r in found} == {0}


def test_later_values_go_to_the_bucket_below_them(spark):
    buckets = fit_buckets(spark.createDataFrame([(float(i),) for i in range(10)], "a double"), ["a"], 5)
    later = spark.createDataFrame([(-9.0,), (3.5,), (99.0,)], "a double")
    assert [r["a"] for r in apply_buckets(later, buckets, ["a"]).collect()] == [1, 2, 5]
    assert apply_buckets(later.limit(0), buckets, ["a"]).count() == 0
