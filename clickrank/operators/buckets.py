"""Buckets by rank for numbers with heavy tails, so that models can treat them as categories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickrank.session import cut_lineage


def fit_buckets(df: DataFrame, columns: Sequence[str], most: int = 10) -> DataFrame:
    """(field, bucket, low): the smallest value of each bucket in use, at most `most` for each column.

    Of a column's n values, those with s smaller ones go to bucket 1 + floor(most * s / n), so equal values share one. Null
    and NaN don't count; a column without values has no buckets. Values are counted before they are sorted, in ranges cut
    at sampled values, and only the ranges' totals are summed across them.
    """
    entries = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("double").alias("value")) for c in columns])
    values = df.select(F.inline(entries)).where("value is not null and not isnan(value)").groupBy("field", "value").agg(F.count(F.lit(1)).alias("rows"))
    # cuts differ from run to run, so the ranges are stored
    values = cut_lineage(values.repartitionByRange("field", "value").withColumn("part", F.spark_partition_id()))
    totals = values.groupBy("field", "part").agg(F.sum("rows").alias("held"))
    earlier = Window.partitionBy("field").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumns({"before": F.coalesce(F.sum("held").over(earlier), F.lit(0)), "n": F.sum("held").over(Window.partitionBy("field"))})
    smaller = Window.partitionBy("field", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    ranked = values.withColumn("inside", F.coalesce(F.sum("rows").over(smaller), F.lit(0))).join(totals, ["field", "part"])
    bucket = F.expr(f"cast(1 + ({most} * (before + inside)) div n as int)")
    return ranked.groupBy("field", bucket.alias("bucket")).agg(F.min("value").alias("low"))


def apply_buckets(df: DataFrame, buckets: DataFrame, columns: Sequence[str]) -> DataFrame:
    """`df` with the bucket of each value in `columns`; 0 for null and NaN.

    Values that were not there when the buckets were fitted go to the bucket below them, the smallest to the first.
    """
    lows = {c: [] for c in columns}
    # a few rows for each column, whatever the size of the table
    for row in buckets.where(F.col("field").isin(*columns)).sort("field", F.desc("bucket")).collect():
        lows[row["field"]].append((row["bucket"], row["low"]))

    def bucket_of(column: str):
        value = F.col(column).cast("double")
        found = F.when(value.isNull() | F.isnan(value), 0)
        for bucket, low in lows[column]:
            found = found.when(value >= F.lit(low), bucket)
        return found.otherwise(1)

    return df.withColumns({c: bucket_of(c) for c in columns})
