import re

from clickrank.llm.credentials import find_secrets, token_checksum

# all secrets here are made up for the test
KEY = "AKIA" + "Q1" * 8
BODY = "a1B2" * 7 + "zZ"


def base_spans(text):
    patterns = {
        "assign": r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+",
    }
    ends = {"assign": lambda m: len(m[2]) >= 8, "access": lambda m: len(m[0]) >= 16, "hex": lambda m: len(m[0]) >= 32}
    found = [(m.start(), i, k, m.end()) for i, (k, p) in enumerate(patterns.items()) for m in re.finditer(p, text) if ends[k](m)]
    return [(k, s, e) for s, _, k, e in sorted(found)]


def test_spans_equal_those_of_plain_searches(corpus):
    texts = [
        None, "", "nothing", f"é {KEY} and {KEY}x", "Password = 'abc' secret:12345678", "token=token=12345678", "api_key: \"" + "f0" * 20 + '"',
        "ffff" * 7 + "fff", "ffff" * 8, "xffff" + "0123456789abcdef" * 2, "API_KEY:apikey=longenough secret" + " " * 5000 + "=x1234567",
        "AKIAAKIA" + "B" * 9, "tokentoken  =  'passwd:abcdefgh", "toKen=12345678 ſecret=12345678", "de ad be ef cafe " * 30_000 + "secret=abcdefghij",
    ]
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in find_secrets(corpus(texts)).collect()}
    assert found == {i: base_spans(t or "") for i, t in enumerate(texts)}


def test_tokens_count_only_with_their_checksum(corpus):
    good, bad = BODY + token_checksum(BODY), BODY + "000000"
    rows = find_secrets(corpus([f"x ghp_{good} npm_{good}", f"ghp_{bad} npm_{bad}", f"ghp_{good}0"])).sort("doc_id").collect()
    assert [[tuple(s) for s in r["spans"]] for r in rows] == [[("github", 2, 42), ("npm", 43, 83)], [], []]


def test_empty_table(corpus):
    assert find_secrets(corpus([]).limit(0)).count() == 0
