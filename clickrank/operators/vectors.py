"""Vector tables: supplied vectors are checked once, looked up by key and summed up along histories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Running sums are taken within spans of so many seconds, and carried from span to span.
SPAN_SECONDS = 86_400


def split_usable(table: DataFrame, vector: str, width: int) -> tuple[DataFrame, DataFrame]:
    """(usable, quarantined) rows of a vector table: a usable vector has `width` values, none of them null or non-finite."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    usable = F.coalesce((F.size(vector) == width) & finite, F.lit(False))
    return table.where(usable), table.where(~usable)


def look_up_vectors(df: DataFrame, key: str, table: DataFrame, table_key: str, vector: str, out_col: str) -> DataFrame:
    """Add `out_col`: the vector (in doubles) of each row's key, null where the table has none.

    Every row of `df` stays once: a key that the table repeats has its least vector, and null keys have none.
    """
    found = table.groupBy(F.col(table_key).alias("_key")).agg(F.min(F.col(vector).cast("array<double>")).alias("_vector"))
    rows = df.join(found, df[key] == F.col("_key"), "left")
    return rows.select(*(df[c] for c in df.columns if c != out_col), F.col("_vector").alias(out_col))


def sums_before(events: DataFrame, group: str, seconds: str, vector: str, width: int, span: int = SPAN_SECONDS) -> DataFrame:
    """(group, seconds, n_before, sum_before): count and element-wise sum of the vectors that each moment of a group has behind it.

    One row for each distinct (group, seconds) of `events`; events of the same second don't see each other, and null
    vectors count nowhere. Events of one second are added up first. Within a span sums run along the seconds, and a pass
    over the totals of the spans carries them on, so that no task holds all events of a busy group.
    """
    parts = [f"_s{d}" for d in range(width)]

    def totals(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.sum("_n").alias("_n"), *(F.sum(p).alias(p) for p in parts))

    def running(keys: Sequence[str], order: str, suffix: str) -> list[Column]:
        before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return [F.coalesce(F.sum(p).over(before), F.lit(0)).alias(p + suffix) for p in ("_n", *parts)]

    counted = F.when(F.col(vector).isNull(), 0).otherwise(1).alias("_n")
    values = (F.coalesce(F.get(vector, F.lit(d)), F.lit(0.0)).alias(p) for d, p in enumerate(parts))
    moments = totals(events.select(group, seconds, counted, *values), group, seconds)
    moments = moments.withColumn("_span", F.floor(F.col(seconds) / span))
    inside = moments.select(group, seconds, "_span", *running([group, "_span"], seconds, "in"))
    carried = totals(moments, group, "_span").select(F.col(group).alias("_group"), F.col("_span").alias("_at"), *running([group], "_span", "up"))
    joined = inside.join(carried, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_span") == F.col("_at")))
    sums = [F.col(p + "in") + F.col(p + "up") for p in parts]
    return joined.select(group, seconds, (F.col("_nin") + F.col("_nup")).cast("long").alias("n_before"), F.array(*sums).alias("sum_before"))


def dot(a: str | Column, b: str | Column) -> Column:
    """The dot product of two arrays of doubles; null if either is null."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
