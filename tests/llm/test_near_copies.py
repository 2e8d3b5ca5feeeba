import random
import re

import numpy as np

from clickrank.llm import near_copies
from clickrank.llm.components import connected_components
from clickrank.llm.near_copies import keep_one_of_each, pack_numbers, similar_groups, unpack_numbers


def shingle_set(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def by_brute_force(texts):
    sets, label = [shingle_set(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    return [(i, len(s), label[i]) for i, s in enumerate(sets)]


def texts_with_copies(prose):
    draw, texts = random.Random(1), [None, "", " \t\n", "One two", "one TWO", "one", "Ä b", "ä b", "a b c d e", "A b\x0bc d  e", "a b c d", prose(30000)]
    passage = prose(60)
    for _ in range(12):
        words = prose(draw.choice([8, 20, 60, 200])).split()
        for _ in range(draw.choice([1, 2, 12])):
            copy = [w if draw.random() > draw.choice([0, 0.01, 0.03, 0.06]) else "new" + str(draw.random()) for w in words]
            texts += [" ".join(copy), " ".join(copy) + " " + passage]
    texts += [texts[-1]] * 40 + [passage + " " + w for w in "abcdefgh"]
    return texts


def test_groups_equal_those_of_all_pairs(corpus, prose):
    texts = texts_with_copies(prose)
    found = similar_groups(corpus(texts)).collect()
    assert sorted(map(tuple, found)) == by_brute_force(texts)


def test_shingles_counted_in_two_steps(corpus, prose, monkeypatch):
    monkeypatch.setattr(near_copies, "MOST_RANGES", 4)
    monkeypatch.setattr(near_copies, "COUNTED_BYTES", 5000)
    monkeypatch.setattr(near_copies, "BLOCK_BYTES", 10000)
    texts = texts_with_copies(prose)
    found = similar_groups(corpus(texts).repartition(7)).collect()
    assert sorted(map(tuple, found)) == by_brute_force(texts)


def test_one_of_each_group_stays_with_its_columns(corpus, prose):
    texts = [prose(50)] * 3 + [prose(50), None, ""]
    docs = corpus(texts)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 3, 4, 5]


def test_rows_with_repeated_or_null_ids_are_documents_of_their_own(spark, prose):
    a, b, c, d = (prose(50) for _ in range(4))
    rows = [(None, a), (None, a), (None, d), *[(4, b)] * 20, (4, c), (7, b), (9, c), (-3, d), (None, None), (None, None)]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(None, a), (4, b), (4, c), (-3, d), (None, None), (None, None)]))


def test_odd_tables(spark, corpus):
    assert similar_groups(corpus([]).limit(0)).count() == 0
    rows = [(None, "a b c"), (None, "a b c"), (4, "a b c"), (4, "a b c"), (4, "x")]
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, (r["component_id"] for r in found))) == ["4"] * 5


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(900, 901), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == dict.fromkeys(range(201), 0) | {900: 900, 901: 900}


def test_numbers_survive_packing():
    for numbers in (np.array([], np.int64), np.array([0, 3, 3, 1 << 50]), np.arange(1000)):
        assert (unpack_numbers(pack_numbers(numbers)) == numbers).all() and (unpack_numbers(pack_numbers(numbers, True), True) == numbers).all()
