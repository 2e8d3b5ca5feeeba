import random

import numpy as np

from clickrank.llm.language import ORDER, best_languages, build_trees, byte_strings, code_lengths, fit_languages, identify_languages, joined_bytes, keep_known_languages


def texts_of(letters, n, seed):
    draw = random.Random(seed)
    words = ["".join(draw.choice(letters) for _ in range(draw.randint(2, 7))) for _ in range(60)]
    return [" ".join(draw.choice(words) for _ in range(40)) for _ in range(n)]


def trees_of(samples):
    parts = [(lang, *np.unique(byte_strings(*joined_bytes(texts)), return_counts=True)) for lang, texts in samples.items()]
    return build_trees(np.concatenate([[l] * len(s) for l, s, _ in parts]), np.concatenate([s for _, s, _ in parts]), np.concatenate([n for *_, n in parts]))


def cost_of(samples, text):
    """Bits of a text by the definition: escape from the longest known context until the byte was seen after it."""
    counts = {}
    for sample in samples:
        data = b"\n" * ORDER + sample.lower().encode()
        for end in range(ORDER, len(data)):
            for length in range(ORDER + 1):
                after = counts.setdefault(data[end - length : end], {})
                after[data[end]] = after.get(data[end], 0) + 1
    data, bits = b"\n" * ORDER + text.lower().encode(), 0.0
    for end in range(ORDER, len(data)):
        for length in range(ORDER, -1, -1):
            after = counts.get(data[end - length : end], {})
            total = sum(after.values()) + len(after)
            if data[end] in after:
                bits += np.log2(total / after[data[end]])
                break
            bits += np.log2(total / len(after)) if after else 0
        else:
            bits += 8
    return bits


def test_code_lengths_follow_the_definition():
    samples = {"a": ["the cat and the hat", "then there"], "b": ["der hut und die katze", "Ünder"]}
    texts = ["the hat", "katze!", "zzz", "Über 9", "a" * 50]
    bits = code_lengths(trees_of(samples), texts)
    # contexts that only begin a text are known to the definition alone, so first bytes may differ a little
    expected = np.array([[cost_of(samples[k], t) for k in "ab"] for t in texts])
    assert np.abs(bits[:, :2] - expected).max() < 12 and (bits[:, :2].argmin(1) == expected.argmin(1)).all()
    inner = code_lengths(trees_of(samples), [t + " " + t for t in texts])[:, :2] - bits[:, :2]
    outer = np.array([[cost_of(samples[k], t + " " + t) for k in "ab"] for t in texts]) - expected
    assert np.abs(inner - outer).max() < 1e-3


def test_held_out_accuracy_and_odd_texts(corpus):
    languages = {"xx": "abcdefgh", "yy": "ghijklmnop", "zz": "äöüabcst"}
    rows = [(t, lang, "s") for lang, letters in languages.items() for t in texts_of(letters, 40, lang)]
    trees = fit_languages(corpus(rows))
    texts = [t for lang, letters in languages.items() for t in texts_of(letters, 40, lang)[:5]] + [None, "", "12 34!", texts_of("ghijklmnop", 1, "yy")[0] * 4000]
    found = identify_languages(corpus(texts), trees).sort("doc_id").collect()
    assert [r["lang_pred"] for r in found] == ["xx"] * 5 + ["yy"] * 5 + ["zz"] * 5 + ["und"] * 3 + ["yy"]
    assert all(0 <= r["score"] <= 1 for r in found)


def test_without_labels_nothing_is_known(corpus):
    docs = corpus([("some text", None, "s"), (None, "en", "s")])
    assert fit_languages(docs) is None and keep_known_languages(docs).count() == 2
    assert [r["lang_pred"] for r in identify_languages(docs, None).collect()] == ["und", "und"]
    assert identify_languages(docs.limit(0), None).count() == 0


def test_texts_in_no_language_go(corpus):
    rows = [(t, "xx", "s") for t in texts_of("abcdefgh", 50, 1)] + [("12345", "xx", "s"), (None, "xx", "s"), ("ΨΩЖ" * 30, None, "s")]
    docs = corpus(rows)
    kept = keep_known_languages(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == list(range(50))


def test_ties_go_to_the_first_name():
    trees = trees_of({"b": ["same text"], "a": ["same text"]})
    assert best_languages(trees, ["same"])[0][0] == "a"
