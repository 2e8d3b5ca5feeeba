"""Global row numbers without a single-task window.

A window with no partition runs in one task. Instead, rows get an ordered
bucket (any expression that never decreases along the sort order), bucket
sizes are totalled in a small table, and each row's number is its bucket's
offset plus its number inside the bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickrank.session import cut_lineage


def global_row_number(
    df: DataFrame, bucket: Column, order: Sequence[Column], partition_cols: Sequence[str] = (), name: str = "row_number"
) -> DataFrame:
    """Add `name`: 1-based position of each row in `order` (within `partition_cols`).

    `bucket` must be monotone in `order`; ties in `order` are broken arbitrarily.
    """
    b = df.withColumn("_bucket", bucket)
    sizes = b.groupBy(*partition_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*partition_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    inside = Window.partitionBy(*partition_cols, "_bucket").orderBy(*order)
    numbered = b.withColumn("_r", F.row_number().over(inside))
    return numbered.join(offsets, [*partition_cols, "_bucket"]).withColumn(
        name, (F.col("_off") + F.col("_r")).cast("bigint")
    ).drop("_bucket", "_off", "_r")


def number_in_order(df: DataFrame, order: Sequence[Column], partition_cols: Sequence[str] = (), name: str = "row_number") -> DataFrame:
    """Like `global_row_number`, for orders without a natural bucket: ranges are cut at sampled rows and sorted.

    Keys that all start alike, such as URLs, are therefore dealt as evenly as any others. The ranges are stored once sorted,
    as their cuts differ from run to run; a row's number then follows from its place in its range.
    """
    keys = [*map(F.col, partition_cols), *order]
    placed = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_place", F.monotonically_increasing_id())
    placed = cut_lineage(placed.withColumn("_range", F.shiftright("_place", 33)))
    ranges = placed.groupBy(*partition_cols, "_range").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*partition_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    # no more rows than there are ranges and partitions together
    numbered = placed.join(F.broadcast(ranges), [*partition_cols, "_range"])
    return numbered.withColumn(name, F.col("_before") + F.col("_place") - F.col("_first") + 1).select(*df.columns, name)


def minute_bucket(ts: Column) -> Column:
    """Minutes since the epoch: an ordered bucket for timestamps."""
    return F.floor(F.unix_micros(ts.cast("timestamp")) / F.lit(60_000_000)).cast("bigint")
