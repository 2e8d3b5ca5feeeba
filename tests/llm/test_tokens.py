import os
import random

import pytest
from tokenizers import Tokenizer

from clickrank.llm.tokens import cut_text, decode_documents, default_vocabulary, encode_documents, encode_text

ALPHABETS = ["ab", "aAbB", "the rain in Spain ", "0123456789", "=-_#", " \n\t", "日本語の文", "é€😀a", "' re'll've x"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def odd_texts(draw, count, longest):
    """Made-up texts that mix prose with long runs of letters, digits, signs and white space."""
    for _ in range(count):
        runs = [draw.choice(ALPHABETS) for _ in range(draw.randint(1, 6))]
        yield draw.choice(["", "<|endoftext|>"]).join("".join(draw.choice(a) for _ in range(draw.randint(1, longest))) for a in runs)


def test_leaves_of_any_size_join_to_the_encoding_of_the_whole(tokenizer):
    draw = random.Random(5)
    for text in odd_texts(draw, 1500, 90):
        size = draw.choice([3, 10, 30])
        assert "".join(leaf for leaf, _, _ in cut_text(text, size)) == text
        assert encode_text(default_vocabulary(), text, size).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, (text, size)


def test_documents_are_encoded_as_by_the_tokenizer_and_decoded_again(corpus, prose, tokenizer):
    texts = [None, "", " ", "a <|endoftext|>", prose(3000), "x" * 9000, " " * 5000 + "y", prose(20), prose(20), *odd_texts(random.Random(6), 40, 2000)]
    docs = corpus(texts)
    rows = decode_documents(encode_documents(docs, size=1000)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert row["ids"] == ids and row["text"] == text == tokenizer.decode(ids, skip_special_tokens=False)
    assert encode_documents(docs.limit(0)).count() == 0


def test_rows_with_equal_and_null_ids_are_encoded_each(corpus, spark):
    docs = corpus(["same " * 50, "same " * 50, "other"]).selectExpr("if(doc_id < 2, null, 9007199254740993) as doc_id", "text", "text as ids")
    rows = encode_documents(docs.union(docs), size=100).collect()
    assert sorted((r["doc_id"] or 0, len(r["ids"])) for r in rows) == [(0, 51)] * 4 + [(9007199254740993, 1)] * 2


def test_a_long_run_of_spaces_is_no_obstacle():
    ids = encode_text(default_vocabulary(), " " * 3_000_000 + "x")
    assert len(ids) > 1000
