"""Mix sources to target weights.

Documents get hash-random keys. Within each source they are ordered by key, and a distributed prefix sum of their sizes
says where the source's budget is used up: everything before the cut is taken, and the document that the cut runs
through gives the rest. A budget beyond the source's size first takes whole epochs.

Keys are spread evenly, so their leading `SLICE_BITS` bits deal a source into equal ranges in key order. Range totals are
summed first and each range orders its own rows, so a source that holds a third of all rows is sorted by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickrank.llm.tables import numbered_documents
from clickrank.session import read_table

SLICE_BITS = 12
MOST_EPOCHS = 3
WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: str | Column) -> Column:
    """Number of words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """`target` of each row of (source, source_size): a share by weight of all sizes, at most MOST_EPOCHS times its own.

    Sources by code point, null last, weigh 1, 2, 3, 1, ... What a source cannot take is shared among the others by
    weight until none is above its limit. Sources that reach their limit first are those with the least limit per weight,
    so in that order one pass finds where sharing stops.
    """
    limit = F.col("source_size") * MOST_EPOCHS
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn("weight", F.lit(1) + (F.row_number().over(by_name) - 1) % 3)
    weighed = weighed.withColumn("place", F.row_number().over(Window.orderBy(F.col("source_size") / F.col("weight"), "weight")))
    order = Window.orderBy("place")
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    taken = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    others = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumn("level", (F.sum("source_size").over(everything) - taken) / others)
    levels = levels.withColumn("full", F.col("level") * F.col("weight") > limit)
    level = F.min(F.when(~F.col("full"), F.struct("place", "level"))).over(everything)["level"]
    return levels.select(
        "source", "source_size", F.when(F.col("full"), limit.cast("double")).otherwise(level * F.col("weight")).alias("target")
    )


def mix_sources(docs: DataFrame, seed: int = 0) -> DataFrame:
    """What the mix takes of each row of (doc_id, source, size).

    Adds `source_size`, `target` and `taken`: whole epochs of the document and what the last, cut one has of it. The sum
    of `taken` over a source is its target, rounded. Null sources are one source. The order depends on the ids and the
    seed only, so reruns agree; repeated rows are as many documents.
    """
    rows = docs.select("doc_id", "source", "size", F.xxhash64("doc_id", F.lit(seed)).alias("key"))
    rows = rows.withColumn("slice", F.shiftrightunsigned("key", 64 - SLICE_BITS))
    slices = rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    # sums of few numbers: one of each slice for each source
    ahead = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")))
    slices = slices.withColumn("ahead", F.coalesce(F.sum("slice_size").over(ahead), F.lit(0)))
    named = [F.col(c).alias(f"_{c}") for c in ("source", "slice", "ahead")]
    budgets = slices.join(targets.withColumnRenamed("source", "_name"), F.col("source").eqNullSafe(F.col("_name"))).select(
        *named, "source_size", "target"
    )
    within = Window.partitionBy("source", "slice").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
    rows = rows.join(budgets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("slice") == F.col("_slice")))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(F.lit(0))
    rest = budget - epochs * F.col("source_size") - F.col("_ahead") - F.col("inside")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))
    return rows.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources at weights 1, 2 and 3 takes of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", count_words("text").alias("size"))
    return mix_sources(docs).drop("source")


def repeat_to_targets(docs: DataFrame) -> DataFrame:
    """The mixed corpus itself: each document as often as the mix takes it, whole, and none that it does not take.

    The one document of a source through which its budget cuts stays whole. Rows keep their columns; documents without
    words stay once, as they use up no budget. Each row is a document of its own, also if its id is null or repeated.
    """
    rows = numbered_documents(docs)
    sizes = rows.select(F.col("number").alias("doc_id"), "doc.source", count_words("doc.text").alias("size"))
    copies = F.when(F.col("size") == 0, 1).otherwise(F.ceil(F.col("taken") / F.col("size"))).cast("int")
    times = mix_sources(sizes).select(F.col("doc_id").alias("id"), copies.alias("copies")).where("copies > 0")
    rows = rows.join(times, F.col("number") == F.col("id"))
    return rows.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
