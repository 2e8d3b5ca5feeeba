import math
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickrank.llm.packing import best_fit, empty_bins, pack_documents


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_sequences_hold_every_token_once(corpus, prose, tokenizer):
    texts = [None, "", " ", "é" * 3, "<|endoftext|> text", prose(5000), "a" * 5000, "x\x1c y\x85 z  \n\n w", "it's  we'll\t9½", prose(1), *(prose(n) for n in range(40, 400, 9)), *["same"] * 60]
    rows = pack_documents(corpus(texts)).collect()
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t in enumerate(texts)}
    pieces = {(r["doc_id"], r["piece"]): r for r in rows}
    assert len(pieces) == len(rows)
    for i, tokens in ids.items():
        own = [pieces[i, p] for p in range(math.ceil(len(tokens) / 2048))]
        assert [r["length"] for r in own[1:]] == [2048] * (len(own) - 1) and sum(r["length"] for r in own) == len(tokens)
        assert all(zlib.crc32(tokens[r["start"] : r["start"] + r["length"]].tobytes()) == r["ids_crc32"] for r in own)
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        ends = np.cumsum([0] + [length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 2048
    assert len(sequences) <= math.ceil(sum(map(len, ids.values())) / 2048) + 1


def test_local_search_empties_bins_that_best_fit_leaves():
    # twelve bins can be filled exactly, which best fit seldom finds
    draw, saved = np.random.default_rng(0), 0
    for _ in range(60):
        lengths = np.concatenate([np.diff(np.sort(draw.choice(np.arange(1, 100), draw.integers(2, 5), replace=False)), prepend=0, append=100) for _ in range(12)])
        first = best_fit(lengths, 100)
        bins = empty_bins([list(b) for b in first], lengths, 100)
        assert sorted(sum(bins, [])) == list(range(len(lengths))) and all(lengths[b].sum() <= 100 for b in bins)
        assert 12 <= len(bins) <= len(first)
        saved += len(first) - len(bins)
    assert saved > 0


def test_search_fills_sequences_that_best_fit_leaves_open():
    # 1500 sequences can be filled exactly by three pieces each; best fit alone takes 1593
    draw, lengths = np.random.default_rng(0), []
    while len(lengths) < 4500:
        a, b = draw.integers(400, 901, 2).tolist()
        if 400 <= 2048 - a - b <= 900:
            lengths += [a, b, 2048 - a - b]
    lengths = np.array(lengths)
    bins = empty_bins(best_fit(lengths, 2048), lengths, 2048)
    assert sorted(sum(bins, [])) == list(range(4500)) and all(lengths[b].sum() <= 2048 for b in bins)
    assert len(bins) <= 1563


def test_ids_stay_exact_beside_null_and_repeated_ones(spark):
    rows = [(None, "a b"), (2**53 + 1, "c"), (2**53 + 3, "d e"), (2**53 + 3, "d e"), (None, None)] * 3
    found = pack_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, (r["doc_id"] for r in found))) == sorted(str(i) for i, _ in rows)


def test_many_tiny_pieces_and_empty_tables(corpus):
    lengths = np.array([1] * 5000 + [1500] * 3)
    assert len(empty_bins(best_fit(lengths, 2048), lengths, 2048)) == 5
    assert pack_documents(corpus([]).limit(0)).count() == 0
