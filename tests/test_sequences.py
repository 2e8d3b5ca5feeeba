"""Sequence, label, time and scaling expressions on made-up rows, against plain Python."""

import math

import pytest
from pyspark.sql import functions as F

from clickrank.functions import sequences
from clickrank.functions.times import utc_date, utc_hour
from clickrank.operators import encode


def test_padding_and_masks(spark):
    rows = spark.createDataFrame([([1, 2, 3, 4], 2), ([5], 1), ([], 0), ([0, 6, 0], 3)], "ids array<int>, n int")
    padded = sequences.pad_sequence(F.col("ids"), 3)
    found = rows.select(padded, sequences.mask_by_length(F.col("ids"), F.col("n")), sequences.mask_by_id(F.col("ids"))).collect()
    assert [tuple(r) for r in found] == [([2, 3, 4], [1, 2], [1, 2, 3, 4]), ([5, 0, 0], [5], [5]), ([0, 0, 0], [], []), ([0, 6, 0], [0, 6, 0], [6])]


def test_pooling_and_weights(spark):
    rows = spark.createDataFrame([([[1.0, -2.0], [3.0, 5.0]], [2.0, 1.0]), ([], [])], "v array<array<double>>, w array<double>")
    pooled = [sequences.pool_sequence(F.col("v"), 2, mode) for mode in ("sum", "mean", "max")]
    weighted = [sequences.weighted_sum(F.col("v"), F.col("w"), 2, softmax) for softmax in (False, True)]
    first, empty = rows.select(*(c.alias(str(i)) for i, c in enumerate([*pooled, *weighted]))).collect()
    share = math.exp(2) / (math.exp(2) + math.exp(1))
    expected = [[4, 3], [2, 1.5], [3, 5], [5, 1], [share + 3 * (1 - share), -2 * share + 5 * (1 - share)]]
    assert all(found == pytest.approx(value, abs=1e-7) for found, value in zip(first, expected))
    assert all(found == [0, 0] for found in empty[:4])


def test_position_codes(spark):
    rows = spark.createDataFrame([([[0.5] * 4, [1.0] * 4, [2.0] * 4],)], "v array<array<double>>")
    found = rows.select(sequences.position_encode(F.col("v"), 4)).first()[0]
    for t, base in enumerate((0.5, 1.0, 2.0)):
        codes = [f(t / 10000 ** (2 * (d // 2) / 4)) for d, f in enumerate((math.sin, math.cos) * 2)]
        assert found[t] == pytest.approx([base + 2 * code for code in codes])


def test_tokens_and_their_first_appearance(spark):
    rows = spark.createDataFrame([(2, "b|a"), (1, "c|a.b"), (3, "a|d")], "at int, tokens string")
    tokens, count = encode.split_multivalue(F.col("tokens"))
    split = rows.select("at", tokens.alias("list"), count.alias("n"))
    assert {r["at"]: (r["list"], r["n"]) for r in split.collect()} == {2: (["b", "a"], 2), 1: (["c", "a.b"], 2), 3: (["a", "d"], 2)}
    ids = {r["token"]: r["id"] for r in encode.token_vocabulary(split, "list", ["at"]).collect()}
    assert ids == {"c": 1, "a.b": 2, "b": 3, "a": 4, "d": 5}


def test_selection_labels_and_scaling(spark):
    rows = spark.createDataFrame([(1, "5", 2.0), (2, "7", 6.0), (3, None, None)], "id int, x string, y double")
    chosen = encode.select_features(rows, [("x", "int"), ("y", "double"), ("x", "int")])
    assert chosen.dtypes == [("x", "int"), ("y", "double")] and [r["x"] for r in chosen.collect()] == [5, 7, None]
    with pytest.raises(ValueError, match="z"):
        encode.select_features(rows, [("z", "int")])
    labelled = encode.derive_labels(rows, {"label": F.col("x") == "7"}, drop=["x"])
    assert labelled.columns == ["id", "y", "label"] and [r["label"] for r in labelled.collect()] == [False, True, None]
    bounds = encode.minmax_fit(rows.withColumn("same", F.lit(4)), ["y", "same"])
    scaled = encode.minmax_apply(rows.withColumn("same", F.lit(4)), bounds).collect()
    assert [(r["y"], r["same"]) for r in scaled] == [(0, 0), (1, 0), (None, 0)]


def test_times_do_not_depend_on_the_session(spark):
    rows = spark.createDataFrame([(14102113, 1_700_000_000), (1, -1)], "code int, seconds long")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        ts = F.timestamp_seconds("seconds")
        found = rows.select(*encode.time_parts(F.col("code")), utc_hour(ts), utc_date(ts).cast("string")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(r) for r in found] == [("21", "13", 22, "2023-11-14"), ("00", "01", 23, "1969-12-31")]
