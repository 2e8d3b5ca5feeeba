"""Pack tokenised documents into sequences of fixed length.

A document's tokens end with a separator. Documents longer than a sequence are cut into whole sequences behind a first
piece that takes the rest. Pieces are dealt into groups, and each group is packed by best fit, longest first.
A local search then works on the bins that are not full: it moves a piece, exchanges one for one or two for one, so that
the fuller bin grows. Each step raises the sum of squared fills, until bins run empty or no exchange raises it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickrank.llm.tokens import default_vocabulary, encode_text
from clickrank.session import cut_lineage, read_table

CAPACITY = 2048
SEPARATOR = 0
#: About so many pieces are packed together.
GROUP_PIECES = 1 << 14


def tokenised_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of every piece of every document; a null text is empty.

    `vocabulary` is a file that every executor can open. Where a text spells a special token, it becomes that token.
    """
    kinds = {"piece": T.IntegerType(), "start": T.LongType(), "length": T.LongType(), "ids_crc32": T.LongType()}
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(name, kind) for name, kind in kinds.items())])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column(1)):
                ids = np.append(encode_text(vocabulary, text.as_py() or ""), SEPARATOR).astype("<u4")
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row)
                    found.append((piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            columns = np.array(found, np.int64).reshape(-1, 4).T
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *arrays], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(pieces, schema)


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of piece numbers: longest first, each into the fullest bin that still holds it."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set where a bin has room r
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, number = capacity, len(bins)
            bins.append([])
        bins[number].append(piece)
        if room > length:
            with_room[room - length].append(number)
            rooms |= 1 << (room - length)
    return bins


class OpenBins:
    """The pieces of the bins that are not full, as arrays that one look at can search for exchanges.

    Behind the pieces lies an empty place for each bin: what comes back when a piece moves without return.
    """

    def __init__(self, size: np.ndarray, owner: np.ndarray, fill: np.ndarray, capacity: int):
        self.places = np.flatnonzero((fill[owner] > 0) & (fill[owner] < capacity))
        self.size, self.owner, self.fill, self.capacity = size[self.places], owner[self.places], fill, capacity
        self.fills = fill[self.owner]

    def by_fill(self) -> list[int]:
        bins = np.unique(self.owner)
        return bins[np.argsort(self.fill[bins], kind="stable")].tolist()

    def best_exchange(self, donor: int) -> tuple[list[int], int] | None:
        """One or two places of `donor` and the place elsewhere whose exchange raises the sum of squared fills most."""
        own = np.flatnonzero((self.owner == donor) & (self.size > 0))
        first, second = np.triu_indices(len(own), 1)
        room = np.where(self.owner == donor, 0, self.capacity - self.fills)
        ahead = self.fills - self.fill[donor]
        best, found = 0, None
        for given, partners in ((own[:, None], room), (np.stack([own[first], own[second]], 1), np.where(self.size > 0, room, 0))):
            sizes, chosen = np.unique(self.size[given].sum(1), return_index=True)
            for size, places in zip(sizes.tolist(), given[chosen].tolist()):
                gain = size - self.size
                rise = np.where((gain > 0) & (gain <= partners), gain * (ahead + gain), 0)
                place = int(rise.argmax())
                if rise[place] > best:
                    best, found = int(rise[place]), (places, place)
        return found

    def exchange(self, places: list[int], place: int) -> None:
        donor, target = int(self.owner[places[0]]), int(self.owner[place])
        gain = int(self.size[places].sum() - self.size[place])
        self.owner[places] = target
        if self.size[place]:
            self.owner[place] = donor
        self.fill[donor] -= gain
        self.fill[target] += gain
        for changed in (donor, target):
            self.fills[self.owner == changed] = self.fill[changed]


def empty_bins(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Local search among the bins that are not full, which hands the pieces of the emptiest to fuller ones.

    Partners are looked up among all bins. The search ends at the least possible number of bins, or when no exchange of
    any two bins raises the sum of squared fills.
    """
    pieces = np.array([piece for b in bins for piece in b], int)
    size = np.append(lengths[pieces], np.zeros(len(bins), int))
    owner = np.append(np.repeat(np.arange(len(bins)), [len(b) for b in bins]), np.arange(len(bins)))
    fill = np.bincount(owner, size, len(bins)).astype(int)
    least, improved = -(-int(lengths.sum()) // capacity), True
    while improved and np.count_nonzero(fill) > least:
        improved, open_bins = False, OpenBins(size, owner, fill, capacity)
        for donor in open_bins.by_fill():
            while fill[donor] and (step := open_bins.best_exchange(donor)):
                open_bins.exchange(*step)
                improved = True
            if np.count_nonzero(fill) == least:
                break
        owner[open_bins.places] = open_bins.owner
    packed: list[list[int]] = [[] for _ in bins]
    for piece, number in zip(pieces.tolist(), owner.tolist()):
        packed[number].append(piece)
    return [b for b in packed if b]


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add `sequence_id` and `offset` to rows of (doc_id, piece, start, length, ids_crc32).

    No sequence holds more than `capacity` tokens, and its pieces lie without gaps from offset 0. Repeated rows and rows
    with null ids are as many pieces. They are dealt by their place in the stored table, so that they don't meet in one
    group. An empty table has no sequences.
    """
    pieces = cut_lineage(pieces)
    groups = pieces.count() // GROUP_PIECES + 1
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by([(c, "ascending") for c in ("doc_id", "piece", "ids_crc32")])
        lengths = group["length"].to_numpy()
        bins = empty_bins(best_fit(lengths, capacity), lengths, capacity)
        sizes = [len(b) for b in bins]
        packed = group.take(np.concatenate(bins))
        before = np.append(0, packed["length"].to_numpy().cumsum()[:-1])
        number = np.repeat(np.arange(len(bins)), sizes)
        columns = [(packed["group"].to_numpy() << 32) + number, before - before[np.cumsum([0, *sizes[:-1]])][number]]
        return pa.table([*(packed[c] for c in schema.names[:-2]), *map(pa.array, columns)], names=schema.names)

    grouped = pieces.withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    return grouped.groupBy("group").applyInArrow(pack, schema)


def pack_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Tokenise and pack `docs`: a row for each piece of each row's text; ids may be null or repeat."""
    return pack_pieces(tokenised_pieces(docs, vocabulary or default_vocabulary()))


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))
