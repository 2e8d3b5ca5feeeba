from clickrank.llm.lines import clean_texts, remove_boilerplate


def by_brute_force(rows, least):
    sites, first = {}, {}
    for i, (text, _, site) in enumerate(rows):
        for at, line in enumerate((text or "").split("\n")):
            if key := line.strip():
                sites.setdefault(key, set()).add(site)
                first.setdefault(key, (i, at))
    out = []
    for i, (text, _, _) in enumerate(rows):
        keep = [l for at, l in enumerate((text or "").split("\n")) if len(sites.get(l.strip(), ())) < least or first[l.strip()] == (i, at)]
        out.append(None if text is None else "\n".join(keep))
    return out


def test_lines_on_many_sites_stay_once(corpus):
    rows = [(f"own {i}\n all rights \nnear {i % 9 // 8}\n\nown again {i}", "en", f"s{i % 30}") for i in range(300)]
    # lines on one site fewer than the threshold, and on just as many; a null source is a site, too
    rows += [("nine", "en", f"s{i}") for i in range(9)] + [("ten\nten", "en", f"s{i}") for i in range(9)] + [("ten", "en", None)]
    rows += [(None, None, None), ("", "en", "s1"), ("\n\n", "en", "s1"), ("all rights\n" * 5000 + "end", "en", "s2")]
    found = clean_texts(corpus(rows)).sort("doc.doc_id").collect()
    assert [r["clean"] for r in found] == by_brute_force(rows, 10)
    assert found[5]["removed"] == 2 and found[0]["removed"] == 0


def test_documents_of_boilerplate_alone_go(corpus):
    docs = corpus([("terms", "en", f"s{i}") for i in range(12)] + [(None, None, None), ("", "en", "a"), ("text\nterms", "en", "a")])
    kept = remove_boilerplate(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"]: (r["text"], r["n_chars"]) for r in kept.collect()} == {0: ("terms", 5), 12: (None, None), 13: ("", 0), 14: ("text", 4)}
    assert remove_boilerplate(docs.limit(0)).count() == 0
