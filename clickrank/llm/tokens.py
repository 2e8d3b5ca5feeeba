"""Encode texts with a byte-pair vocabulary, and decode them again.

The vocabulary's tokenizer splits a text into words and merges bytes within each. A word is rarely long, but text without
spaces (base64, unsegmented scripts, rows of one character) can be one word of megabytes. Long texts are therefore cut
into leaves that executors encode in parallel:

- between words, where both sides are encoded as in the whole text, and
- by halves within a word that is longer than a leaf.

Halves of a word are joined in a tree. The text around a join is encoded anew, in windows that grow until the first and
the last token of the window are those that both sides have there. A sequence of tokens is the encoding of its text just
when every two neighbours are the encoding of theirs, so the joined sequence is exactly that of the whole word.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickrank.session import cut_lineage, read_table

#: How the vocabulary's tokenizer splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The vocabulary's one special token follows its last rank. Where a text spells it, it becomes that token.
SPECIAL = "<|endoftext|>"
#: Texts of more characters are cut into leaves of about so many.
LEAF = 1 << 16
#: The first window around a join takes so many tokens from either side.
FIRST_WINDOW = 8


@lru_cache(maxsize=4)
def load_encoding(path: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """A byte-pair encoding from a file of base64 tokens and their ranks; kept for the life of the Python worker."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})


def default_vocabulary() -> str:
    """`byte_bpe_50k.tiktoken` in the folder that the environment variable TOKENIZER_DIR names on every node."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def cut_text(text: str, size: int = LEAF) -> Iterator[tuple[str, bool, bool]]:
    """Leaves of a text: (text, whether it is part of one word, whether it continues the word of the leaf before it)."""
    for i, part in enumerate(text.split(SPECIAL)):
        if i:
            yield SPECIAL, False, False
        start = before = 0
        for word in regex.finditer(SPLIT_PATTERN, part) if len(part) > size else ():
            at, end = word.span()
            if end - at > size:
                # white space that stands alone before a word would join the space ahead of it if the leaf ended there
                before = max(before, start)
                space = before if part[before:at].isspace() else at
                yield from ((piece, whole, False) for piece, whole in ((part[start:space], False), (part[space:at], True)) if piece)
                pieces = 1 << ((end - at - 1) // size).bit_length()
                cuts = [at + (end - at) * n // pieces for n in range(pieces + 1)]
                yield from ((part[a:b], True, a > at) for a, b in zip(cuts, cuts[1:]))
                start = end
            elif at - start >= size and part[at] == " " and not part[at - 1].isspace():
                yield part[start:at], False, False
                start = at
            before = at
        if start < len(part):
            yield part[start:], False, False


def encode_leaf(vocabulary: str, text: str, one_word: bool) -> np.ndarray:
    if one_word:
        return load_encoding(vocabulary, r"[\s\S]+").encode_to_numpy(text, disallowed_special=())
    return load_encoding(vocabulary).encode_to_numpy(text, allowed_special="all")


def join_halves(vocabulary: str, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The tokens of a word from those of its two halves."""
    encoding = load_encoding(vocabulary)

    def within_character(token: int) -> bool:
        return encoding.decode_single_token_bytes(int(token))[0] & 0xC0 == 0x80

    reach = FIRST_WINDOW
    while True:
        start, end = max(len(left) - reach, 0), min(reach, len(right))
        while within_character(left[start]):
            start -= 1
        while end < len(right) and within_character(right[end]):
            end += 1
        text = encoding.decode_bytes([*left[start:].tolist(), *right[:end].tolist()]).decode()
        window = encode_leaf(vocabulary, text, True)
        if (not start or window[0] == left[start]) and (end == len(right) or window[-1] == right[end - 1]):
            return np.concatenate([left[:start], window, right[end:]])
        reach *= 2


def join_leaves(vocabulary: str, leaves: list[np.ndarray], continues: list[bool]) -> np.ndarray:
    """The tokens of a text from those of its leaves in order."""
    words: list[list[np.ndarray]] = []
    for leaf, same_word in zip(leaves, continues):
        if same_word:
            words[-1].append(leaf)
        else:
            words.append([leaf])
    for word in words:
        while len(word) > 1:
            word[:] = [join_halves(vocabulary, *word[i : i + 2]) if i + 1 < len(word) else word[i] for i in range(0, len(word), 2)]
    return np.concatenate([np.empty(0, np.uint32), *(word[0] for word in words)])


def encode_text(vocabulary: str, text: str, size: int = LEAF) -> np.ndarray:
    """The tokens of one text, encoded where it is."""
    leaves = [*cut_text(text, size)]
    return join_leaves(vocabulary, [encode_leaf(vocabulary, t, one_word) for t, one_word, _ in leaves], [c for _, _, c in leaves])


def token_lists(found: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *found]).astype(np.int32))


def encode_documents(docs: DataFrame, vocabulary: str | None = None, size: int = LEAF) -> DataFrame:
    """(doc_id, ids) of every row: the tokens of its whole text.

    A null text is empty and has no tokens. Repeated rows and rows with equal or null ids are encoded each for itself;
    other columns are not read. Texts of more than `size` characters are encoded in parallel, leaf by leaf. `vocabulary`
    is a file that every executor can open.
    """
    vocabulary = vocabulary or default_vocabulary()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    schema = T.StructType([texts.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [encode_leaf(vocabulary, text.as_py(), False) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], token_lists(found)], names=schema.names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                leaves = [*cut_text(batch["text"][i].as_py(), size)]
                same = pa.array([0] * len(leaves), pa.int32())
                text, one_word, continues = zip(*leaves)
                columns = [batch["row"].slice(i, 1).take(same), batch["doc_id"].slice(i, 1).take(same), pa.array(range(len(leaves)), pa.int32())]
                yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, (text, one_word, continues))], names=leaf_schema.names)

    def encode_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [encode_leaf(vocabulary, t.as_py(), w.as_py()) for t, w in zip(batch["text"], batch["one_word"])]
            kept = [batch[c] for c in ("row", "doc_id", "leaf", "continues")]
            yield pa.RecordBatch.from_arrays([*kept, token_lists(found)], names=["row", "doc_id", "leaf", "continues", "ids"])

    def join(leaves: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("leaf")
        found = [np.asarray(ids.values, np.uint32) for ids in leaves["ids"]]
        ids = join_leaves(vocabulary, found, leaves["continues"].to_pylist())
        return pa.table([leaves["doc_id"].slice(0, 1), token_lists([ids])], names=schema.names)

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    leaf_schema = T.StructType.fromDDL(f"row long, doc_id {doc_id}, leaf int, text string, one_word boolean, continues boolean")
    numbered = texts.where(F.length("text") > size).withColumn("row", F.monotonically_increasing_id())
    # the numbers of rows that were read again could differ, so they are stored with the leaves
    leaves = cut_lineage(numbered.mapInArrow(cut, leaf_schema)).repartition("row", "leaf")
    encoded = leaves.mapInArrow(encode_leaves, f"row long, doc_id {doc_id}, leaf int, continues boolean, ids array<int>")
    return texts.where(F.length("text") <= size).mapInArrow(encode, schema).unionByName(encoded.groupBy("row").applyInArrow(join, schema))


def decode_documents(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, ids, text) of rows of (doc_id, ids): the text that the tokens spell; bytes that form no character become U+FFFD."""
    vocabulary = vocabulary or default_vocabulary()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(vocabulary)
        for batch in batches:
            texts = [encoding.decode_bytes(np.asarray(ids.values).tolist()).decode(errors="replace") for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    kept = encoded.select("doc_id", "ids")
    return kept.mapInArrow(decode, T.StructType([*kept.schema.fields, T.StructField("text", T.StringType())]))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text decoded from them."""
    decoded = decode_documents(encode_documents(read_table(spark, folder, "documents")))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
