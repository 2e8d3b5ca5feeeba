"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickrank.session import output_folder

#: Rows of a group are numbered in so many parts, by as many tasks.
PARTS = 512


def literal_table(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    """A table of a few given rows that travels as one literal of the plan."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def number_rows(df: DataFrame, group: str, spread: Column, order: list[str], name: str) -> DataFrame:
    """Add `name`: gapless numbers from 0 within each `group`, which no single task has to sort.

    `spread` is a hash that deals a group's rows into PARTS; each part is numbered from where the parts before it end.
    """
    rows = df.withColumn("_part", F.pmod(spread, F.lit(PARTS)))
    ahead = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_rows"))
    parts = parts.select(F.col(group).alias("_group"), F.col("_part").alias("_number"), F.coalesce(F.sum("_rows").over(ahead), F.lit(0)).alias("_ahead"))
    numbered = rows.withColumn("_place", F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order)) - 1)
    joined = numbered.join(parts, (F.col(group) == F.col("_group")) & (F.col("_part") == F.col("_number")))
    return joined.withColumn(name, (F.col("_ahead") + F.col("_place")).cast("long")).select(*df.columns, name)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """`rows`, written as a table under the shared checkpoint folder and read again.

    Unlike a checkpoint it is planned by its true size. In a loop of joins the estimates would otherwise multiply from
    round to round, until planning takes longer than the work.
    """
    path = output_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def numbered_documents(docs: DataFrame) -> DataFrame:
    """(doc, number) of every row, with different numbers that rise with the ids; null ids come last.

    Ids that are all different are the numbers. Otherwise rows are sorted and stored with new ones; a hash of the text and
    a random number deal the rows of one id to many tasks.
    """
    number = F.col("doc_id").cast("long")
    rows = docs.select(F.struct("*").alias("doc"), number.alias("number"))
    if docs.groupBy(number.alias("number")).count().where("number is null or count > 1").isEmpty():
        return rows
    ordered = rows.orderBy(F.col("number").asc_nulls_last(), F.xxhash64("doc.text"), F.rand(0))
    return stored(ordered.select("doc", F.monotonically_increasing_id().alias("number")), "numbered")
