"""Prepare a corpus for training: from raw documents to packed sequences.

Each stage gets the documents that the stage before it kept. Its result is written as Parquet and read again, so a lost
executor costs one stage at most and each stage plans with the true size of its input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickrank.llm import language, lines, mixing, near_copies, packing
from clickrank.session import output_folder, read_table


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are in one of the corpus's languages."""
    return language.keep_known_languages(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that recur on many sources."""
    return lines.remove_boilerplate(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.keep_one_of_each(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.repeat_to_targets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", drop_unknown_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_copies", drop_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the table `documents` through all stages; returns the packed pieces."""
    docs, target = read_table(spark, folder, "documents"), output_folder(spark, "corpus")
    for name, stage in STAGES:
        path = os.path.join(target, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
