"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts up to `ORDER` bytes long, with the counts of the bytes that followed. A byte
costs -log2 of its share among what followed the longest context that the language knows; where that context never saw
the byte, the cost of an escape is added and the next shorter context is asked, down to 8 bits for a byte never seen.
The statistics are frozen: scoring a text does not change them. A text's language is the one that codes it shortest.

The trees are fitted on a bounded sample of labelled documents and scored with array lookups: all languages share one
numbering of the known byte strings, so one walk over a text yields its code length in every language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickrank.session import read_table

ORDER = 3
#: About so many labelled documents of each language are read whole to fit its tree.
SAMPLE_PER_LANGUAGE = 3000
#: What is returned for texts without a letter.
UNDETERMINED = "und"

_CHUNK = 1 << 20


@dataclass
class ContextTrees:
    """Numbered byte strings of length 1 to ORDER + 1 and their code lengths in each language.

    `child[k][s * width + b]` is the number of the string that byte code b makes of string s of length k, or 0 where no
    language knows it. `bits[k][s]` has what the last byte of string s of length k costs after the bytes before it, in
    each language, and `escape[k][s]` what it costs to leave s as a context.
    """

    languages: list[str]
    code: np.ndarray
    width: int
    child: list[np.ndarray]
    bits: list[np.ndarray]
    escape: list[np.ndarray]


def joined_bytes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased UTF-8 of all texts, each after ORDER line feeds as its first context, and where each text begins."""
    parts = [text.lower().encode() for text in texts]
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    pad = b"\n" * ORDER
    starts = np.cumsum(lengths + ORDER) - lengths
    return np.frombuffer(pad + pad.join(parts), np.uint8), starts


def byte_strings(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The ORDER + 1 bytes that end at each byte of each text, packed into one number."""
    packed = data[ORDER:].astype(np.int64)
    for back in range(1, ORDER + 1):
        packed |= data[ORDER - back : len(data) - back].astype(np.int64) << (8 * back)
    inside = np.ones(len(data), bool)
    inside[: ORDER] = False
    for back in range(1, ORDER + 1):
        inside[starts[1:] - back] = False
    return packed[inside[ORDER:]]


def count_strings(labelled: DataFrame) -> DataFrame:
    """(lang, string, n): how often each packed byte string occurs in each language of (lang, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for lang in sorted(set(langs)):
                strings, n = np.unique(byte_strings(*joined_bytes([t for l, t in zip(langs, texts) if l == lang])), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n)), pa.array(strings), pa.array(n)], names=["lang", "string", "n"])

    counted = labelled.select("lang", "text").mapInArrow(count, "lang string, string long, n long")
    return counted.groupBy("lang", "string").agg(F.sum("n").alias("n"))


def build_trees(langs: np.ndarray, strings: np.ndarray, n: np.ndarray) -> ContextTrees:
    """Context trees from the counts of the longest strings; counts of shorter ones are their sums."""
    languages = sorted(set(langs))
    which = np.searchsorted(languages, langs)
    known = np.unique(strings & 0xFF)
    code = np.zeros(256, np.int32)
    code[known] = np.arange(1, len(known) + 1)
    width, size = len(known) + 1, len(languages)
    child, bits, escape = [], [np.full((1, size), 8.0)], []
    for length in range(1, ORDER + 2):
        tail = strings & ((1 << 8 * length) - 1)
        names, number = np.unique(tail, return_inverse=True)
        counts = np.zeros((len(names), size))
        np.add.at(counts, (number, which), n)
        contexts, context = (np.zeros(1, np.int64), np.zeros(len(names), np.int64)) if length == 1 else np.unique(names >> 8, return_inverse=True)
        total, kinds = np.zeros((len(contexts), size)), np.zeros((len(contexts), size))
        np.add.at(total, context, counts)
        np.add.at(kinds, context, counts > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            leave = np.where(total > 0, np.log2((total + kinds) / kinds), 0.0)
            here = np.log2((total + kinds)[context] / counts)
        shorter = bits[-1][0] if length == 1 else bits[-1][1 + np.searchsorted(previous, names & ((1 << 8 * (length - 1)) - 1))]
        cost = np.where(counts > 0, here, leave[context] + shorter)
        # contexts of this length are strings of the level before; those that nothing follows cost no escape
        table = np.zeros((1 if length == 1 else len(previous) + 1, size))
        parent = np.zeros(len(contexts), np.int64) if length == 1 else 1 + np.searchsorted(previous, contexts)
        found = np.ones(len(contexts), bool) if length == 1 else np.isin(contexts, previous)
        table[parent[found]] = leave[found]
        step = np.zeros(len(table) * width, np.int32)
        ok = found[context]
        step[parent[context[ok]] * width + code[names[ok] & 0xFF]] = 1 + np.flatnonzero(ok)
        child.append(step)
        escape.append(table.astype(np.float32))
        bits.append(np.vstack([np.zeros((1, size)), cost]))
        previous = names
    return ContextTrees(languages, code, width, child, [b.astype(np.float32) for b in bits], escape)


def code_lengths(trees: ContextTrees, texts: list[str]) -> np.ndarray:
    """Bits that each text takes in each language, and in a last column its bytes."""
    data, starts = joined_bytes(texts)
    ends = np.append(starts[1:] - ORDER, len(data))
    total = np.zeros((len(texts), len(trees.languages) + 1))
    total[:, -1] = ends - starts
    for low in range(ORDER, len(data), _CHUNK):
        high = min(low + _CHUNK, len(data))
        cost = _byte_costs(trees, trees.code[data[low - ORDER : high]])
        # texts with bytes in this stretch; what lies between texts counts for none
        first, last = np.searchsorted(ends, low, "right"), np.searchsorted(starts, high, "left")
        begin, end = np.clip(starts[first:last], low, high) - low, np.clip(ends[first:last], low, high) - low
        some = np.flatnonzero(end > begin)
        if len(some):
            edges = np.column_stack([begin[some], end[some]]).ravel()
            padded = np.vstack([cost, np.zeros((1, cost.shape[1]), np.float32)])
            total[first + some, :-1] += np.add.reduceat(padded, edges, axis=0, dtype=np.float64)[::2]
    return total


def _byte_costs(trees: ContextTrees, symbols: np.ndarray) -> np.ndarray:
    """Bits of each byte after the first ORDER, in each language."""
    strings, contexts = [np.zeros(len(symbols), np.int32)], []
    for children in trees.child:
        context = np.append(np.int32(0), strings[-1][:-1])
        contexts.append(context)
        strings.append(children[context * trees.width + symbols])
    length = ORDER + 1
    now = strings[length][ORDER:]
    cost, left = trees.bits[length][now], np.flatnonzero(now == 0)
    while len(left):
        length -= 1
        cost[left] += trees.escape[length][contexts[length][ORDER + left]]
        now = strings[length][ORDER + left]
        known = (now > 0) | (length == 0)
        cost[left[known]] += trees.bits[length][now[known]]
        left = left[~known]
    return cost


def labelled_sample(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """About `per_language` documents of each language, chosen by a hash of their ids."""
    sizes = {row["lang"]: row["n"] for row in docs.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return docs
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, per_language / n)])
    return docs.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))


def fit_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> ContextTrees | None:
    """Trees of the languages in (doc_id, lang, text); None if no labelled text has a byte."""
    rows = labelled.select("doc_id", "lang", "text").where("lang is not null and text <> ''")
    counts = count_strings(labelled_sample(rows, per_language)).toPandas()
    return build_trees(counts["lang"].to_numpy(str), counts["string"].to_numpy(), counts["n"].to_numpy()) if len(counts) else None


def best_languages(trees: ContextTrees | None, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: the language that codes it shortest, its probability among all, and its bits per byte."""
    rows = [i for i, text in enumerate(texts) if trees and text and any(map(str.isalpha, text))]
    lang, sure, per_byte = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts)), np.full(len(texts), np.nan)
    if rows:
        bits = code_lengths(trees, [texts[i] for i in rows])
        size, bits = bits[:, -1], bits[:, :-1]
        least = bits.min(axis=1)
        lang[rows] = np.array(trees.languages, object)[bits.argmin(axis=1)]
        sure[rows] = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(axis=1)
        per_byte[rows] = least / size
    return lang, sure, per_byte


def identify_languages(docs: DataFrame, trees: ContextTrees | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, `lang_pred`, `score` (its probability among the known languages) and `bits_per_byte`.

    Texts that are null or have no letter, and all texts where no language is known, get `und`, score 0 and null bits.
    Ties go to the first language by name. Repeated rows are scored alike; other columns are not read.
    """
    kinds = {"lang_pred": T.StringType(), "score": T.DoubleType(), "bits_per_byte": T.DoubleType()}
    schema = T.StructType([docs.schema[id_column], *(T.StructField(name, kind) for name, kind in kinds.items())])
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, sure, per_byte = best_languages(shared.value, batch.column(1).to_pylist())
            columns = [batch.column(0), pa.array(lang, pa.string()), pa.array(sure), pa.array(per_byte, from_pandas=True)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(id_column, text_column).mapInArrow(score, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones; `held_out` marks the last third."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    trees = fit_languages(docs.where(~held_out))
    return identify_languages(docs, trees).withColumn("held_out", F.coalesce(held_out, F.lit(False)))


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """Drop documents that are in no language: without a letter, or coded no shorter than as plain bytes.

    The trees are learned from the labelled documents in `docs`; without any, all rows stay. Rows keep their columns.
    """
    trees = fit_languages(docs)
    if trees is None:
        return docs
    shared, text = docs.sparkSession.sparkContext.broadcast(trees), docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, _, per_byte = best_languages(shared.value, batch.column(text).to_pylist())
            yield batch.filter(pa.array((lang != UNDETERMINED) & (per_byte < 8)))

    return docs.mapInArrow(keep, docs.schema)
