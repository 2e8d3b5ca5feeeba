import hashlib

import numpy as np
import pandas as pd

from clickrank.llm.copies import exact_copies, merge_runs


def test_groups_equal_those_of_a_dictionary(corpus):
    texts = ["Same", "same", "SAME", None, "", "É", "é", "x" * 200_000, "X" * 200_000, "other"] + ["common"] * 50
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault("".join(c.lower() if c.isascii() else c for c in text or ""), []).append(i)
    expected = {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    assert {r[0]: tuple(r[1:]) for r in exact_copies(corpus(texts)).collect()} == expected


def test_empty_tables_and_null_ids(spark, corpus):
    assert exact_copies(corpus([]).limit(0)).count() == 0
    found = exact_copies(spark.createDataFrame([(None, "a"), (None, "a"), (3, "b")], "doc_id long, text string")).collect()
    assert sorted((str(r["keep_id"]), r["group_size"], r["kept"]) for r in found) == [("3", 1, True), ("None", 2, True), ("None", 2, True)]


def test_filters_merge_without_loss():
    draw = np.random.default_rng(0)
    parts = [draw.integers(0, 50, 80) for _ in range(3)]
    runs = [np.unique(p, return_counts=True) for p in parts]
    merged = merge_runs(pd.DataFrame({"quotient": 7, "remainders": [r for r, _ in runs], "counts": [c for _, c in runs]})).iloc[0]
    names, counts = np.unique(np.concatenate(parts), return_counts=True)
    assert (merged["remainders"] == names).all() and (merged["counts"] == counts).all()
