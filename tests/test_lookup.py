from clickrank.operators.lookup import map_list_ids


def test_lists_keep_order_repeats_nulls_and_empties(spark):
    rows = [(1, ["b", "a", "b"]), (1, ["b", "a", "b"]), (2, []), (3, None), (4, ["x", None, "a"])]
    lists = spark.createDataFrame(rows, "n int, tokens array<string>")
    dictionary = spark.createDataFrame([("a", 1), ("b", 2), ("b", 5)], "key string, id long")
    found = map_list_ids(lists, "tokens", dictionary, "ids", 9)
    assert found.columns == ["n", "tokens", "ids"]
    assert sorted((r["n"], r["ids"]) for r in found.collect()) == [(1, [2, 1, 2]), (1, [2, 1, 2]), (2, []), (3, None), (4, [9, 9, 1])]
