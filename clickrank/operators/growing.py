"""Dictionaries and distinct counts that grow by day, without reading earlier days of the log again.

Both keep small tables in a folder, with one partition for each day. Adding a day writes that day's partition only. A day
that is there already stays as it is, so a job that runs again changes nothing.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickrank.operators.encode import MISSING_CATEGORY
from clickrank.operators.ranking import number_in_order

ENTRIES = "field string, key string, id bigint, n_rows bigint, first_day date"
SKETCHES = "field string, sketch binary, day date"
#: Sketches of 2**SKETCH_BITS registers: a standard error of about 1.1 %, and exact counts of a few hundred.
SKETCH_BITS = 13


class DayStore:
    """A table in a folder with a partition for each day."""

    def __init__(self, spark: SparkSession, folder: str, schema: str, day: str):
        self.spark, self.folder, self.schema, self.day = spark, folder, schema, day
        # a table without rows, which can be read before the first day is there
        spark.createDataFrame([], schema).write.mode("append").parquet(folder)

    def rows(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.folder).where(F.col(self.day).isNotNull())

    def append(self, rows: DataFrame) -> None:
        """Add the rows of days that the table lacks."""
        days = self.rows().select(self.day).distinct()
        rows.join(F.broadcast(days), self.day, "left_anti").write.mode("append").partitionBy(self.day).parquet(self.folder)


def _category(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(MISSING_CATEGORY))


def daily_values(log: DataFrame, fields: Sequence[str], day: str) -> DataFrame:
    """(day, field, key, n_rows) of a log: the values of each day and how many rows hold them. Nulls are the value '-1'."""
    pairs = F.array(*(F.struct(F.lit(c).alias("field"), _category(c).alias("key")) for c in fields))
    return log.select(F.col(day).alias("day"), F.inline(pairs)).groupBy("day", "field", "key").agg(F.count(F.lit(1)).alias("n_rows"))


class GrowingDictionary:
    """Ids of the values of several fields, which never change once given.

    A day's new values follow the highest id of their field in binary order. The first id is 1; 0 stands for values that
    the dictionary lacks. Days are added in order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.store = DayStore(spark, os.path.join(folder, "entries"), ENTRIES, "first_day")

    def entries(self, until=None) -> DataFrame:
        """(field, key, id, n_rows, first_day), as the dictionary stood after the day `until`; the whole one by default.

        `n_rows` says how many rows of the first day held the value.
        """
        found = self.store.rows()
        return found if until is None else found.where(F.col("first_day") <= F.lit(until))

    def add_day(self, values: DataFrame, day) -> None:
        """Append what is new among (field, key, n_rows) rows of `day`."""
        known = self.entries().where(F.col("first_day") < F.lit(day))
        new = values.join(known, ["field", "key"], "left_anti").groupBy("field", "key").agg(F.sum("n_rows").alias("n_rows"))
        last = known.groupBy("field").agg(F.max("id").alias("last"))
        numbered = number_in_order(new, [F.col("key")], ["field"], "number").join(F.broadcast(last), "field", "left")
        ids = numbered.select("field", "key", (F.coalesce("last", F.lit(0)) + F.col("number")).alias("id"), "n_rows", F.lit(day).cast("date").alias("first_day"))
        self.store.append(ids)

    def new_rows(self) -> DataFrame:
        """(first_day, field, n_values, n_rows): the values that were new on each day, and the rows that held them."""
        return self.entries().groupBy("first_day", "field").agg(F.count(F.lit(1)).alias("n_values"), F.sum("n_rows").alias("n_rows"))


class DailySketches:
    """Distinct counts of the values of several fields over any range of days, from one small sketch for each day."""

    def __init__(self, spark: SparkSession, folder: str):
        self.store = DayStore(spark, os.path.join(folder, "sketches"), SKETCHES, "day")

    def add_days(self, log: DataFrame, fields: Sequence[str], day: str) -> None:
        """Store the sketches of the days in `log`, which must hold them whole. Nulls are the value '-1'."""
        sketches = log.groupBy(F.col(day).alias("day")).agg(*(F.hll_sketch_agg(_category(c), SKETCH_BITS).alias(c) for c in fields))
        each = F.inline(F.array(*(F.struct(F.lit(c).alias("field"), F.col(c).alias("sketch")) for c in fields)))
        self.store.append(sketches.select("day", each))

    def sizes(self) -> DataFrame:
        """(field, first_day, last_day, approx_distinct) of every pair of days, the same day included.

        Each period extends the one that ends a day earlier, so it merges one more sketch.
        """
        sketches = self.store.rows()
        starts = sketches.select(F.col("day").alias("first_day")).distinct()
        periods = sketches.join(F.broadcast(starts), F.col("first_day") <= F.col("day"))
        longer = Window.partitionBy("field", "first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
        merged = F.hll_sketch_estimate(F.hll_union_agg("sketch").over(longer))
        return periods.select("field", "first_day", F.col("day").alias("last_day"), merged.alias("approx_distinct"))
