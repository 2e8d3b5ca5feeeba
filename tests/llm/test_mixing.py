import re

from pyspark.sql import functions as F

from clickrank.llm.mixing import count_words, mix_sources, repeat_to_targets


def targets_of(sizes):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, limit, target, left = {s: i % 3 + 1 for i, s in enumerate(names)}, {s: 3 * sizes[s] for s in names}, {}, sum(sizes.values())
    while open_ := [s for s in names if s not in target]:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = [s for s in open_ if share[s] > limit[s]]
        target |= {s: limit[s] for s in over} if over else share
        left -= sum(limit[s] for s in over)
    return target


def test_sources_meet_their_targets(corpus, prose):
    texts = [(prose(n % 40), "en", s) for n, s in enumerate(["hot"] * 200 + ["a"] * 7 + ["b"] * 50 + ["Z"] + [None] * 30 + ["é"] * 3)]
    texts += [(None, "en", "a"), (" \t\x0b ", "en", "none"), (prose(20_000), "en", "b"), (prose(30), "en", "hot")]
    docs = corpus(texts).drop("size").withColumn("size", count_words("text"))
    rows = mix_sources(docs).collect()
    words = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, (t, _, _) in enumerate(texts)}
    assert {r["doc_id"]: r["size"] for r in rows} == words and len(rows) == len(texts)
    sizes, taken = {}, {}
    for r in rows:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
    target = targets_of(sizes)
    for r in rows:
        assert r["source_size"] == sizes[r["source"]] and abs(r["target"] - target[r["source"]]) < 1e-6
        assert 0 <= r["taken"] <= 3 * r["size"]
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in target)
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs.repartition(7)).collect()))


def test_budget_is_cut_at_one_key(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 2000, "a").otherwise("b").alias("source"), F.lit(10).alias("size"))
    rows = mix_sources(docs, 5).where("source = 'a'").withColumn("key", F.xxhash64("doc_id", F.lit(5))).collect()
    taken = [r["taken"] for r in sorted(rows, key=lambda r: r["key"] % 2**64)]
    assert taken == sorted(taken, reverse=True) and taken[0] > taken[-1]


def test_mixed_documents_repeat_whole(corpus, prose):
    docs = corpus([(prose(10), "en", "a")] * 30 + [(prose(10), "en", "b")] * 5 + [("", "en", "b")])
    mixed = repeat_to_targets(docs)
    assert mixed.columns == docs.columns
    counts = {r["source"]: r["count"] for r in mixed.where("text <> ''").groupBy("source").count().collect()}
    assert counts == {"a": 20, "b": 15} and mixed.where("text = ''").count() == 1
    assert repeat_to_targets(docs.limit(0)).count() == 0


def test_rows_with_null_or_repeated_ids_keep_to_the_budget(corpus, prose):
    docs = corpus([(prose(10), "en", "a")] * 30 + [(prose(10), "en", "b")] * 5)
    for ids in ("null", "doc_id div 10", "if(doc_id < 20, null, 7)"):
        mixed = repeat_to_targets(docs.selectExpr(f"cast({ids} as long) as doc_id", "text", "source"))
        assert {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()} == {"a": 20, "b": 15}
