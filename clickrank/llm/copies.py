"""Exact copies of texts, found with counting quotient filters.

A text's 64-bit fingerprint is split into a quotient (its leading bits) and a remainder. Each partition builds a filter:
for each quotient, the run of its sorted remainders, each with a counter. Filters merge without loss, as runs of one
quotient are merged by remainder and their counters added, so a fingerprint shared by many rows travels once per
partition. Only documents whose fingerprint counts more than one are compared byte for byte.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickrank.session import cut_lineage, read_table

#: About so many fingerprints meet under one quotient.
RUN_LENGTH = 1 << 13
LEAST_QUOTIENT_BITS = 9

_RUNS = "quotient long, remainders array<long>, counts array<long>"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def fingerprint_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(id, fingerprint, text_sha256) of every text after lower-casing A-Z; null counts as empty."""
    schema = T.StructType([docs.schema[id_column], T.StructField("fingerprint", T.LongType()), T.StructField("text_sha256", T.StringType())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # bytes.lower() changes ASCII letters only
            digests = [hashlib.sha256((text.as_py() or b"").lower()) for text in batch.column(1).cast(pa.binary())]
            prints = np.frombuffer(b"".join(d.digest()[:8] for d in digests), ">i8").astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints), pa.array([d.hexdigest() for d in digests], pa.string())], names=schema.names)

    return docs.select(id_column, text_column).mapInArrow(hashed, schema)


def build_filters(fingerprints: DataFrame, quotient_bits: int) -> DataFrame:
    """A counting quotient filter per partition of a column `fingerprint`: one row for each quotient's run."""
    low = 64 - quotient_bits

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        seen = [batch.column(0).to_numpy() for batch in batches]
        if seen:
            prints, counts = np.unique(np.concatenate(seen), return_counts=True)
            quotients, starts = np.unique(prints >> low, return_index=True)
            remainders = prints & ((1 << low) - 1)
            offsets = pa.array(np.append(starts, len(prints)), pa.int32())
            runs = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int64))) for x in (remainders, counts)]
            yield pa.RecordBatch.from_arrays([pa.array(quotients), *runs], names=["quotient", "remainders", "counts"])

    return fingerprints.select("fingerprint").mapInArrow(build, _RUNS)


def merge_runs(runs: pd.DataFrame) -> pd.DataFrame:
    """One run from all runs of a quotient: sorted remainders with the sums of their counters."""
    remainders, place = np.unique(np.concatenate(runs["remainders"].to_numpy()), return_inverse=True)
    counts = np.zeros(len(remainders), np.int64)
    np.add.at(counts, place, np.concatenate(runs["counts"].to_numpy()))
    return pd.DataFrame({"quotient": runs["quotient"].iloc[:1].to_numpy(), "remainders": [remainders], "counts": [counts]})


def repeated_fingerprints(fingerprints: DataFrame, n_rows: int) -> DataFrame:
    """Fingerprints that more than one row has, by merging the partitions' filters."""
    bits = max(LEAST_QUOTIENT_BITS, math.ceil(math.log2(max(n_rows, 1) / RUN_LENGTH)))
    merged = build_filters(fingerprints, bits).groupBy("quotient").applyInPandas(merge_runs, _RUNS)
    slot = merged.select("quotient", F.explode(F.arrays_zip("remainders", "counts")).alias("slot")).where("slot.counts > 1")
    return slot.select((F.shiftleft("quotient", 64 - bits).bitwiseOR(F.col("slot.remainders"))).alias("fingerprint"))


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, `keep_id`, `group_size`, `kept` and `text_sha256`.

    Texts are equal when they are identical after lower-casing A-Z; null counts as empty. The largest id of a group
    stays. Rows with one id cannot be told apart and are kept or dropped together; a group of null ids keeps them all.
    """
    named = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
    hashed = cut_lineage(fingerprint_texts(named, "_id", "_text"))
    repeated = repeated_fingerprints(hashed, hashed.count())
    suspects = hashed.join(repeated, "fingerprint", "left_semi").select(F.col("_id").alias("_suspect")).distinct()
    texts = named.join(suspects, F.col("_id").eqNullSafe(F.col("_suspect")), "left_semi")
    # grouped by the text itself, so equal means equal bytes
    groups = texts.groupBy(F.translate(F.coalesce("_text", F.lit("")), _UPPER, _LOWER).alias("_same")).agg(
        F.max("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    groups = groups.where("group_size > 1").select(F.sha2("_same", 256).alias("text_sha256"), "keep_id", "group_size")
    found = hashed.join(groups, "text_sha256", "left").withColumn("keep_id", F.coalesce("keep_id", "_id"))
    return found.select(
        F.col("_id").alias(id_column), "keep_id", F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256",
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal document texts and which document of each stays."""
    return exact_copies(read_table(spark, folder, "documents"))
