"""Exact similarity join of documents by the Jaccard similarity of their word shingles.

Two documents link when they share at least 75 % of their distinct five-word shingles. The join returns groups, not
pairs, and skips work by the relations between sets:

1. Documents are hashed to shingles in blocks. A link needs three quarters of a document's shingles to occur in some
   other document as well, so shingles are counted over the whole corpus, and only documents that pass are compared.
2. Equal sets become one set. Each remaining set is compared with the first set that has the same min-hash. A set that
   links to it takes over its answers: both are in one group, and what one links to is not looked up for the other.
3. What could still link two groups is found with an index of each set's rarest shingles, which two linked sets must
   share. Lists within one group are skipped as a whole. In the others each set is first compared with a few sets drawn
   for the list, which joins most groups that belong together and closes their lists. What is left is joined in
   blocks by set size, and a set skips the blocks that it can't link to from its position in the list.

Every pair that is not skipped is verified by its shingles, so the groups are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.llm.components import connected_components
from clickrank.llm.tables import numbered_documents
from clickrank.session import cut_lineage, read_table

WORDS = 5
#: A block holds up to so many documents (which take DOC_BITS bits) and about so many bytes of text.
DOC_BITS, BLOCK_BYTES = 12, 6 << 20
#: Bytes of text whose shingles are counted by one task.
COUNTED_BYTES = 8 << 20
#: A block's shingles are sent to so many ranges at most; larger corpora send them in two steps.
MOST_RANGES = 4096
MIN_HASHES = 2
#: So many sets are drawn from each list of the index, to compare the others with before any two of them.
DRAWN = 16
#: Sizes of sets in one block of a list differ by this factor at most.
BLOCK_STEP = 1.06

_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_RANDOM = np.random.default_rng(5)
_BYTE_VALUES = _RANDOM.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_WORD_FACTORS = _RANDOM.integers(0, 1 << 63, WORDS, np.uint64) * np.uint64(2) + np.uint64(1)

_ROWS = "block long, first long, at binary, items binary, counts binary, docs binary, ids array<long>"
_SETS = "doc_id long, n_shingles long, shingles array<long>"


def pack_numbers(numbers: np.ndarray, rising: bool = False) -> bytes:
    """Whole numbers as compressed bytes, those of one significance together; rising ones as differences."""
    numbers = np.diff(numbers, prepend=0) if rising else numbers
    return zstandard.compress(np.ascontiguousarray(numbers.astype("<u8").view("u1").reshape(-1, 8).T).tobytes(), 1)


def unpack_numbers(data: bytes, rising: bool = False) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), "u1").reshape(8, -1)
    numbers = np.ascontiguousarray(planes.T).view("<u8").ravel().astype(np.int64)
    return np.cumsum(numbers) if rising else numbers


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word of the texts, and the number of words in each text."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    space = _SPACE[data]
    letters = np.flatnonzero(~space)
    if not len(letters):
        return np.array([], np.uint64), np.zeros(len(texts), np.int64)
    starts = np.flatnonzero(np.append(True, np.diff(letters) > 1))
    offset = np.arange(len(letters)) - np.repeat(starts, np.diff(starts, append=len(letters)))
    factors = np.cumprod(np.full(int(offset.max()) + 1, _WORD_FACTORS[0], np.uint64), dtype=np.uint64)
    hashes = _mix(np.add.reduceat(_BYTE_VALUES[data[letters]] * factors[offset], starts))
    ends = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.diff(np.searchsorted(letters[starts], ends), prepend=0)


def text_shingles(texts: list[bytes]) -> np.ndarray:
    """Distinct (shingle << DOC_BITS | text number) of lower-cased texts, in order.

    A text with fewer words than a shingle has one, of all its words; one without words has none.
    """
    hashes, words = word_hashes(texts)
    text, ends = np.repeat(np.arange(len(texts)), words), np.cumsum(words)
    padded, left = np.append(hashes, np.zeros(WORDS, np.uint64)), ends[text] - np.arange(len(hashes))
    total = np.zeros(len(hashes), np.uint64)
    for i in range(WORDS):
        total += np.where(left > i, padded[i : i + len(hashes)] * _WORD_FACTORS[i], np.uint64(i + 1))
    whole = (left >= WORDS) | (left == words[text])
    shingles = _mix(total[whole]) >> np.uint64(DOC_BITS + 1)
    return np.unique(shingles << np.uint64(DOC_BITS) | text[whole].astype(np.uint64)).astype(np.int64)


def range_rows(block: int, shingles: np.ndarray, counts: np.ndarray, places: int) -> list[dict]:
    """A block's distinct shingles, in order, and their counts: one row for each of `places` ranges that holds any."""
    width = -(-(1 << (63 - DOC_BITS)) // places)
    edges = np.flatnonzero(np.diff(shingles // width, prepend=-1, append=places))
    return [
        {"place": int(shingles[a]) // width, "block": block, "first": int(a), "items": pack_numbers(shingles[a:b], True), "counts": pack_numbers(counts[a:b])}
        for a, b in zip(edges, edges[1:])
    ]


def shingle_blocks(docs: DataFrame, places: int) -> DataFrame:
    """Blocks of documents (doc_id, text): one row each with who holds each distinct shingle (`docs` and `ids`), and one
    row with the shingles themselves for each of `places` ranges. Rows of the first kind have a place of their own."""

    def rows(block: int, ids: list[int], texts: list[bytes]) -> pa.RecordBatch:
        held = text_shingles(texts)
        shingles, counts = np.unique(held >> DOC_BITS, return_counts=True)
        out = range_rows(block, shingles, counts, places)
        out.append({"place": -1 - block, "block": block, "counts": pack_numbers(counts), "docs": pack_numbers(held & ((1 << DOC_BITS) - 1)), "ids": ids})
        return pa.RecordBatch.from_pylist(out, schema)

    number, binary = pa.int64(), pa.binary()
    schema = pa.schema([("place", number), ("block", number), ("first", number), ("at", binary), ("items", binary), ("counts", binary), ("docs", binary), ("ids", pa.list_(number))])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(binary)):
                ids.append(doc_id)
                texts.append((text.as_py() or b"").lower())
                size += len(texts[-1])
                if len(ids) == 1 << DOC_BITS or size >= BLOCK_BYTES:
                    yield rows(block, ids, texts)
                    block, ids, texts, size = block + 1, [], [], 0
        if ids:
            yield rows(block, ids, texts)

    return docs.select("doc_id", "text").mapInArrow(blocks, f"place long, {_ROWS}")


def shared_shingles(counted: pd.DataFrame) -> pd.DataFrame:
    """For each block, which of its shingles in one range more than one document holds, and how many do.

    Rows that say who holds a block's shingles pass unchanged, as they are needed with the answers.
    """
    if counted["place"].iloc[0] < 0:
        return counted.drop(columns="place")
    items = [unpack_numbers(x, True) for x in counted["items"]]
    names, place = np.unique(np.concatenate(items), return_inverse=True)
    total = np.bincount(place, np.concatenate([unpack_numbers(x) for x in counted["counts"]]), len(names)).astype(np.int64)[place]
    out, end = [], 0
    for block, first, own in zip(counted["block"], counted["first"], items):
        held, end = total[end : end + len(own)], end + len(own)
        shared = np.flatnonzero(held > 1)
        if len(shared):
            out.append((block, first, pack_numbers(shared, True), pack_numbers(own[shared], True), pack_numbers(held[shared])))
    return pd.DataFrame(out, columns=["block", "first", "at", "items", "counts"]).assign(docs=None, ids=None)


def gathered_slices(slices: pd.DataFrame, places: int) -> pd.DataFrame:
    """One block made of the slices that several blocks have in one range, in rows like those of shingle_blocks.

    The blocks take the part of documents: `docs` and `ids` say who holds each shingle, and where each slice starts.
    """
    block, items = int(slices["place"].iloc[0]), [unpack_numbers(x, True) for x in slices["items"]]
    names, place = np.unique(np.concatenate(items), return_inverse=True)
    counts = np.bincount(place, np.concatenate([unpack_numbers(x) for x in slices["counts"]]), len(names)).astype(np.int64)
    order = np.argsort(place, kind="stable")
    holders = np.repeat(np.arange(len(items)), [len(x) for x in items])[order]
    rows = range_rows(block, names, counts, places)
    rows.append({"place": -1 - block, "block": block, "counts": pack_numbers(np.bincount(place)), "docs": pack_numbers(holders), "ids": [*slices["block"], *slices["first"]]})
    table = pd.DataFrame(rows, columns=["place", "block", "first", "at", "items", "counts", "docs", "ids"]).astype(object)
    return table.where(table.notna(), None)


def _totals(size: int, shared: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How many documents hold each of a block's shingles, and the names of those that several hold."""
    total, names = np.ones(size, np.int64), np.zeros(size, np.int64)
    for first, at, items, held in zip(shared["first"].astype(int), shared["at"], shared["items"], shared["counts"]):
        at = unpack_numbers(at, True) + int(first)
        total[at], names[at] = unpack_numbers(held), unpack_numbers(items, True)
    return total, names


def scattered_answers(gathered: pd.DataFrame) -> pd.DataFrame:
    """The answers of shared_shingles for a gathered block, given back to each of the blocks that it was made of."""
    own, out = gathered["docs"].notna(), []
    made = gathered[own].iloc[0]
    counts, holders, (blocks, firsts) = unpack_numbers(made["counts"]), unpack_numbers(made["docs"]), np.reshape(made["ids"], (2, -1))
    total, names = _totals(len(counts), gathered[~own])
    order = np.argsort(holders, kind="stable")
    slices = np.split(np.repeat(np.arange(len(counts)), counts)[order], np.cumsum(np.bincount(holders))[:-1])
    for block, first, item in zip(blocks, firsts, slices):
        shared = np.flatnonzero(total[item] > 1)
        if len(shared):
            out.append((block, first, pack_numbers(shared, True), pack_numbers(names[item[shared]], True), pack_numbers(total[item[shared]])))
    return pd.DataFrame(out, columns=["block", "first", "at", "items", "counts"]).assign(docs=None, ids=None)


def counted_blocks(docs: DataFrame, size: int) -> DataFrame:
    """For each block of documents (`size` bytes in all) who holds its shingles, and which of them several documents hold.

    With blocks and ranges both growing with the corpus, a row for each block and range would make their number grow with
    its square. Where there are many ranges, blocks are therefore cut into the square root of their number only. The
    slices of as many blocks are gathered into one, which is cut into the final ranges, and the answers go back likewise.
    """
    places = size // COUNTED_BYTES + 1
    if places <= MOST_RANGES:
        return shingle_blocks(docs, places).groupBy("place").applyInPandas(shared_shingles, _ROWS)
    wide = math.isqrt(places) + 1
    parts = size // (BLOCK_BYTES * wide) + 1
    blocks = cut_lineage(shingle_blocks(docs, wide))
    slices = blocks.where("place >= 0").withColumn("place", F.col("place") * parts + F.pmod(F.xxhash64("block"), F.lit(parts)))
    gathered = slices.groupBy("place").applyInPandas(lambda rows: gathered_slices(rows, places), f"place long, {_ROWS}")
    answers = gathered.groupBy("place").applyInPandas(shared_shingles, _ROWS).groupBy("block").applyInPandas(scattered_answers, _ROWS)
    return answers.union(blocks.where("place < 0").drop("place"))


def comparable_sets(block: pd.DataFrame) -> pd.DataFrame:
    """The set size of each document of a block and, where three quarters of its shingles are shared, those, rarest first."""
    out, own = [], block["docs"].notna()
    blocks, shared = block[own], block[~own]
    for counts, docs, ids in zip(blocks["counts"], blocks["docs"], blocks["ids"]):
        counts, docs, ids = unpack_numbers(counts), unpack_numbers(docs), np.asarray(ids, np.int64)
        total, names = _totals(len(counts), shared)
        size = np.bincount(docs, minlength=len(ids))
        item = np.repeat(np.arange(len(counts)), counts)
        many = total[item] > 1
        enough = (4 * np.bincount(docs[many], minlength=len(ids)) >= 3 * size) & (size > 0)
        many &= enough[docs]
        docs, item = docs[many], item[many]
        order = np.lexsort((names[item], total[item], docs))
        sets = np.split(names[item[order]], np.cumsum(np.bincount(docs, minlength=len(ids)))[:-1])
        out.append(pd.DataFrame({"doc_id": ids, "n_shingles": size, "shingles": [s if e else None for s, e in zip(sets, enough)]}))
    return pd.concat(out)


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) of documents whose sets are similar enough."""
    one, other = (sets.select(F.col("doc_id").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("shingles").alias(f"s_{c}")) for c in "ab")
    common = F.size(F.array_intersect("s_a", "s_b"))
    # 100 * common >= 75 * (n_a + n_b - common)
    return pairs.join(one, "a").join(other, "b").where(7 * common >= 3 * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def _hash_with(seed: int):
    return lambda shingle: F.xxhash64(shingle, F.lit(seed))


def _first_of(rows: DataFrame, key: str) -> DataFrame:
    """(a, b) for each row's document and the first document with the same key."""
    first = rows.groupBy(key).agg(F.min("doc_id").alias("b"))
    return rows.select(key, F.col("doc_id").alias("a")).join(first, key).where("a <> b").select("a", "b").distinct()


def _rarest_shingles(sets: DataFrame) -> DataFrame:
    """An index of the shingles by which a set can be found: two linked sets share at least one of them."""
    alone = F.col("n_shingles") - F.size("shingles")
    # linked sets share one of their n - ceil(3 n / 4) + 1 rarest shingles; those that nobody shares come first
    prefix = F.greatest(F.lit(0), F.floor(F.col("n_shingles") / 4).cast("int") + 1 - alone.cast("int"))
    rows = sets.select(
        "doc_id", F.col("n_shingles").alias("n"), alone.alias("alone"),
        # sizes of linked sets differ by a factor of 4/3 at most, so they are in one block or in two next to each other
        F.floor(F.log(F.col("n_shingles")) / F.log(F.lit(1.34))).alias("sizes"), F.posexplode(F.slice("shingles", F.lit(1), prefix)).alias("at", "shingle"),
    )
    return rows.withColumn("left", F.col("n") - F.col("alone") - F.col("at")).drop("at")


def _open_lists(index: DataFrame, groups: DataFrame) -> DataFrame:
    """The lists of the index that hold documents of several groups (`part`)."""
    rows = index.join(groups, F.col("doc_id") == F.col("node"), "left").withColumn("part", F.coalesce("component", "doc_id")).drop("node", "component")
    lists = rows.groupBy("shingle").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    return rows.join(lists.select("shingle"), "shingle", "left_semi")


def _can_link() -> Column:
    """Whether two entries of a list, the other's columns ending in _b, leave enough shingles for a link of two groups."""
    return (
        (F.col("part") != F.col("part_b")) & (7 * F.least("left", "left_b") >= 3 * (F.col("n") + F.col("n_b")))
        & (F.least(F.col("n") - F.col("alone"), F.col("n_b") - F.col("alone_b")) >= 3 * (F.col("alone") + F.col("alone_b")))
    )


def _with_some_of_list(index: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of each document with up to DRAWN documents of its size in each of its lists, drawn anew for each list."""
    rows = _open_lists(index, groups)
    entry = F.struct(F.xxhash64("doc_id", "shingle").alias("draw"), *(F.col(c).alias(f"{c}_b") for c in ("doc_id", "part", "n", "alone", "left")))
    drawn = rows.groupBy("shingle", "sizes", F.pmod(F.xxhash64("shingle", "doc_id"), F.lit(DRAWN))).agg(F.min(entry).alias("one")).select("shingle", "sizes", "one.*")
    pairs = rows.join(drawn, ["shingle", "sizes"]).where(_can_link())
    return pairs.select(F.least("doc_id", "doc_id_b").alias("a"), F.greatest("doc_id", "doc_id_b").alias("b")).distinct()


def _size_block(size: Column) -> Column:
    return F.floor(F.log(size) / F.log(F.lit(BLOCK_STEP))).cast("int")


def _within_lists(index: DataFrame, groups: DataFrame) -> DataFrame:
    """All pairs of documents in different groups that can still link.

    Each list lies in blocks of sets of about one size. The further back a shingle stands in a set, the fewer are left to
    share, and the smaller a larger set must be to link: a set visits only the blocks that its position still allows.
    """
    rows = _open_lists(index, groups).select("shingle", "doc_id", "part", "n", "alone", "left")
    larger = rows.select("shingle", _size_block(F.col("n")).alias("block"), *(F.col(c).alias(f"{c}_b") for c in rows.columns[1:]))
    # from 7 * left >= 3 * (n + n_b)
    largest = F.floor(7 * F.col("left") / 3) - F.col("n")
    visits = rows.where(largest >= F.col("n")).withColumn("block", F.explode(F.sequence(_size_block(F.col("n")), _size_block(largest))))
    once = (F.col("n") < F.col("n_b")) | (F.col("n") == F.col("n_b")) & (F.col("doc_id") < F.col("doc_id_b"))
    return visits.join(larger, ["shingle", "block"]).where(once & _can_link()).select(F.col("doc_id").alias("a"), F.col("doc_id_b").alias("b")).distinct()


def similar_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of (doc_id, text).

    Documents are in one component when a chain of links connects them, and it is named by its least id. Null and empty
    texts and texts of white space have no shingles and link with nothing. Rows that share an id are one document; null
    ids form no component. An empty table gives an empty result.
    """
    nobody = F.lit((1 << 63) - 1)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), nobody).alias("doc_id"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    compared = cut_lineage(counted_blocks(docs, size).groupBy("block").applyInPandas(comparable_sets, _SETS))

    sets = compared.where("shingles is not null")
    whole = F.struct(F.xxhash64("shingles"), F.xxhash64(F.lit(1), "shingles"))
    sets = sets.withColumn("whole", F.when(F.size("shingles") == F.col("n_shingles"), whole))
    # of equal sets the first stands for all; an id with several texts can have several firsts, which belong together
    first = sets.groupBy("whole").agg(F.min("doc_id").alias("first"))
    copies = cut_lineage(sets.select("doc_id", "whole").join(first, "whole").where("doc_id <> first"))
    stands_for = copies.groupBy("doc_id").agg(F.min("first").alias("first"), F.max("first").alias("last"))
    sets = cut_lineage(sets.join(copies, ["doc_id", "whole"], "left_anti").drop("whole"))
    hashes = [F.struct(F.lit(i), F.array_min(F.transform("shingles", _hash_with(i)))) for i in range(MIN_HASHES)]
    hashed = sets.select("doc_id", F.explode(F.array(*hashes)).alias("hash"))
    same = copies.join(stands_for.where("first < last").drop("last").withColumnRenamed("first", "b"), "doc_id")
    same = same.select(F.explode(F.array("first", "doc_id")).alias("a"), "b")
    groups = connected_components(same.union(_links(_first_of(hashed, "hash"), sets)))
    index = cut_lineage(_rarest_shingles(sets))
    for candidates in (_with_some_of_list, _within_lists):
        links = cut_lineage(_links(candidates(index, groups), sets))
        if not links.isEmpty():
            groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))
    found = compared.select("doc_id", "n_shingles").join(stands_for.select("doc_id", "first"), "doc_id", "left")
    found = found.withColumn("set", F.coalesce("first", "doc_id")).join(groups, F.col("set") == F.col("node"), "left")
    return found.select(F.nullif("doc_id", nobody).alias("doc_id"), "n_shingles", F.nullif(F.coalesce("component", "set"), nobody).alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return similar_groups(read_table(spark, folder, "documents"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """`docs` without near copies: of each group one row with the least id stays. Rows keep their columns.

    Each row is a document of its own, also if its id is null or that of other rows.
    """
    rows = numbered_documents(docs)
    groups = similar_groups(rows.select(F.col("number").alias("doc_id"), "doc.text"))
    others = groups.where("component_id < doc_id").select("doc_id")
    return rows.join(others, F.col("number") == F.col("doc_id"), "left_anti").select("doc.*")
