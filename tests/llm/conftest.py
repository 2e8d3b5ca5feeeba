import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, _row string, size string"


@pytest.fixture(scope="session")
def corpus(spark):
    """Makes a table like `documents` from texts or (text, lang, source), with columns whose names operators use inside."""

    def make(rows, first=0):
        rows = [(r, "en", f"s{i % 3}") if r is None or isinstance(r, str) else r for i, r in enumerate(rows)]
        return spark.createDataFrame([(first + i, t, l, s, len(t or ""), "x", "y") for i, (t, l, s) in enumerate(rows)], COLUMNS)

    return make


@pytest.fixture
def prose():
    """Made-up sentences from a small vocabulary, the same on each run."""
    draw = random.Random(3)
    words = ["".join(draw.choice("aeioubdklmnrst") for _ in range(draw.randint(2, 8))) for _ in range(4000)]
    return lambda n: " ".join(draw.choice(words) for _ in range(n))
