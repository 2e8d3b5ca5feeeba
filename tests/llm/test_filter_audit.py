import re
from itertools import permutations

from clickrank.llm.filter_audit import audit_orders, failure_sets


def fails(i, rows):
    text = rows[i][1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    earlier = any(d is not None and rows[i][0] is not None and d < rows[i][0] and (t or "") == text for d, t, _ in rows)
    found = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), re.search(r"[#$%&*|]", text), earlier]
    return {f for f, failed in zip("ABCDE", found) if failed}


def by_hand(rows, labels):
    result = {}
    for part in {s or "" for _, _, s in rows}:
        docs = [(d, fails(i, rows)) for i, (d, _, s) in enumerate(rows) if (s or "") == part]
        good, toxic = ({d for d, *marks in labels if marks[m] == 1} for m in (0, 1))
        shapley = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, f in enumerate(order, 1):
                gone, left = [x for x in left if f in x[1]], [x for x in left if f not in x[1]]
                shapley[f] += len(gone)
                failing = sum(f in x[1] for x in docs)
                result[part, order, step] = [len(left), len(gone), failing - len(gone), sum(x[1] == {f} for x in docs), *(sum(d in marked for d, _ in gone) for marked in (good, toxic))]
        for (p, order, step), row in result.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return result


def test_every_order_against_filters_run_one_by_one(spark, prose):
    long, caps = prose(300), prose(250).upper()
    texts = [long, caps, "word " * 400, prose(260) + " #", None, "", "a | B", prose(20), "X" * 30_000, prose(220), "é" * 200 + " Z" * 3]
    rows = [(i, t, ["web", "books", None, ""][i % 4]) for i, t in enumerate(texts * 2)]
    rows += [(None, long, "web"), (None, None, "web"), (3, long, "books"), (5, texts[5], "web"), (5, texts[5], "web")] + [(2**40 + i, caps, "hot") for i in range(2500)]
    labels = [(i, i % 2, i % 3 == 0) for i in range(12)] + [(1, 0, 1), (None, 1, 1), (2**40, None, 1)]
    docs = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], "doc_id long, text string, source string, hash string, n int, fails int")
    marks = spark.createDataFrame([(d, q, int(t)) for d, q, t in labels], "doc_id long, quality int, toxic int")
    found = audit_orders(failure_sets(docs, marks)).collect()
    small = [r for r in rows if r[2] != "hot"]
    expected = by_hand(small, [label for label in labels if label[0] is not None])
    assert {(r["part"], r["filter_order"], r["step"]): list(r)[3:] for r in found if r["part"] != "hot"} == expected
    assert len(found) == len(expected) + 600
    hot = next(r for r in found if (r["part"], r["filter_order"], r["step"]) == ("hot", "ABDEC", 4))
    assert (hot["kept"], hot["removed"], hot["shapley"], hot["unique_fails"], hot["toxic_lost"]) == (0, 2500, 2500 * 60, 0, 1)


def test_no_documents_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert audit_orders(failure_sets(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))).count() == 0
