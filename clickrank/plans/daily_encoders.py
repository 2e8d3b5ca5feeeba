"""Encoders of the display-ad log that are kept up day by day."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.functions.times import utc_date
from clickrank.operators.growing import DailySketches, GrowingDictionary, daily_values
from clickrank.plans.display_prep import SPARSE
from clickrank.session import output_folder, read_table

#: A field's hash space is so many times its distinct values, which keeps most of them apart.
HASH_FACTOR = 5


def _log_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "display_log").select(utc_date("ts").alias("day"), *SPARSE)


def grown_dictionaries(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionaries of all categories, extended one day at a time, so that models of earlier days keep their ids.

    The log is read once; each day then reads its own values. How many rows held new values is written by day and field.
    """
    out = output_folder(spark, "dictionaries")
    by_day = os.path.join(out, "values")
    daily_values(_log_by_day(spark, folder), SPARSE, "day").write.partitionBy("day").parquet(by_day)
    values, dictionary = spark.read.parquet(by_day), GrowingDictionary(spark, out)
    for (day,) in values.select("day").distinct().orderBy("day").collect():
        dictionary.add_day(values.where(F.col("day") == F.lit(day)).drop("day"), day)
    dictionary.new_rows().write.parquet(os.path.join(out, "new_rows"))
    return dictionary.entries().select("field", "key", "id", "first_day")


def field_sizes_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct values and hash sizes of all categories in every period of whole days, from stored daily sketches."""
    sketches = DailySketches(spark, output_folder(spark, "field-sizes"))
    sketches.add_days(_log_by_day(spark, folder), SPARSE, "day")
    return sketches.sizes().withColumn("hash_size", F.col("approx_distinct") * HASH_FACTOR)
