import pytest
from pyspark.sql import functions as F

from clickrank.functions import crosses as X
from clickrank.operators import encode
from clickrank.plans import display_features as dfj
from clickrank.plans import display_prep as dp


def test_fm_equals_sum_of_inner_products_and_of_bi_interaction(spark, data_dir):
    fm = dfj.fm_cross_job(spark, data_dir)
    inner = dfj.inner_products_job(spark, data_dir)
    bi = dfj.bi_interaction_job(spark, data_dir)
    j = fm.join(inner, "impression_id").join(bi, "impression_id")
    j = j.select("fm", F.aggregate("inner", F.lit(0.0), lambda a, x: a + x).alias("s1"), F.aggregate("bi", F.lit(0.0), lambda a, x: a + x).alias("s2"))
    for r in j.limit(500).collect():
        assert r["fm"] == pytest.approx(r["s1"], abs=1e-9) == pytest.approx(r["s2"], abs=1e-9)


def test_label_encode_sorts_as_text_and_numbers_densely(spark):
    # Made-up values: numbers that sort as text, a missing value, a repeat and non-ASCII text.
    df = spark.createDataFrame([("9",), ("10",), (None,), ("10",), ("ä",), ("-1",), ("a",)], "c string")
    filled = encode.fill_missing(df, ["c"], [])
    d = {r["key"]: r["id"] for r in encode.label_encode(filled, ["c"]).collect()}
    assert d == {"-1": 0, "10": 1, "9": 2, "a": 3, "ä": 4}


def test_label_encode_deals_keys_with_one_prefix_to_many_ranges(spark):
    urls = spark.range(5000).selectExpr("concat('https://shop.example/', id) as c", "cast(id % 3 as string) as d")
    rows = encode.label_encode(urls, ["c", "d"]).collect()
    for field, keys in (("c", [f"https://shop.example/{i}" for i in range(5000)]), ("d", "012")):
        assert {r["key"]: r["id"] for r in rows if r["field"] == field} == {k: i for i, k in enumerate(sorted(keys))}


def test_dictionaries_are_broadcast_while_they_fit_together(spark, monkeypatch):
    rows = [("a", "x", 1), ("b", "y" * 50, 1), ("c", "z" * 900, 1)]
    dictionary = spark.createDataFrame(rows, "field string, key string, id bigint")
    assert encode.broadcast_fields(dictionary) == {"a", "b", "c"}
    monkeypatch.setattr(encode, "BROADCAST_DICTIONARY_BYTES", 500)
    assert encode.broadcast_fields(dictionary) == {"a", "b"}
    df = spark.createDataFrame([("x", "no", "z" * 900)], "a string, b string, c string")
    assert [*encode.apply_dictionary(df, dictionary, ["a", "b", "c"], default=0).first()] == [1, 0, 1]


def test_apply_dictionary_misses_default(spark):
    d = spark.createDataFrame([("age", "18", 2), ("age", "25", 1)], "field string, key string, id bigint")
    df = spark.createDataFrame([(18,), (56,), (None,)], "age int")
    out = sorted(r["age"] for r in encode.apply_dictionary(df, d, ["age"], default=0).collect())
    assert out == [0, 0, 2]


def test_hash_bucket_is_stable_and_masks_zero(spark):
    df = spark.createDataFrame([("0",), ("abc",), ("abc",), ("1",)], "v string")
    a = [r[0] for r in df.select(dfj.hash_bucket(F.col("v"), 1000)).collect()]
    b = [r[0] for r in df.repartition(3).select(dfj.hash_bucket(F.col("v"), 1000)).collect()]
    assert a[1] == a[2] and sorted(a) == sorted(b)
    m = [r[0] for r in df.select(dfj.hash_bucket(F.col("v"), 100, mask_zero=True)).collect()]
    assert m[0] == 0 and all(1 <= x < 100 for x in m[1:])


def test_train_test_split_fraction_and_partition_independence(spark, data_dir):
    a = dp.train_test_split_job(spark, data_dir)
    frac = a.agg(F.avg(F.col("is_test").cast("double"))).collect()[0][0]
    assert abs(frac - 0.2) < 0.05
    ids = a.select("impression_id")
    again = ids.repartition(5).withColumn("t2", dp.is_test(F.col("impression_id")))
    assert again.join(a, "impression_id").where(F.col("t2") != F.col("is_test")).count() == 0


def test_kmax_and_gate_shapes(spark):
    df = spark.createDataFrame([([1.0, 5.0], [3.0, 2.0], [2.0, 2.0])], "a array<double>, b array<double>, c array<double>")
    e = [F.col("a"), F.col("b"), F.col("c")]
    r = df.select(X.kmax_pool(e, 2, 2).alias("k"), X.field_gate(e, 2, [0.0, 0.0, 0.0]).alias("g")).collect()[0]
    assert r["k"] == [[3.0, 2.0], [5.0, 2.0]]
    assert r["g"] == pytest.approx([1 / 3, 5 / 3, 1.0, 2 / 3, 2 / 3, 2 / 3])
    with pytest.raises(ValueError):
        X.field_gate(e, 2, [0.0] * 3, tau=0)
