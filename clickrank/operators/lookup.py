"""Dictionary and vector lookups for scalar and list-valued columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def map_list_ids(df: DataFrame, tokens: str, dictionary: DataFrame, out_col: str, default: int = 0) -> DataFrame:
    """Map every element of a list column through a (key, id) dictionary; misses and null elements give `default`.

    Each distinct list is looked up once, by a join of its elements, whatever the size of the dictionary. Null lists stay
    null and empty ones empty. A key that the dictionary repeats has its least id.
    """
    ids = dictionary.groupBy(F.col("key").alias("_token")).agg(F.min("id").cast("bigint").alias("_id"))
    elements = df.select(F.col(tokens).alias("_list")).distinct().select("_list", F.posexplode("_list").alias("_at", "_token"))
    found = elements.join(ids, "_token", "left").select("_list", F.struct("_at", F.coalesce("_id", F.lit(default).cast("bigint")).alias("_id")).alias("_found"))
    lists = found.groupBy("_list").agg(F.array_sort(F.collect_list("_found"))["_id"].alias("_ids"))
    mapped = F.when(F.col(tokens).isNotNull(), F.coalesce("_ids", F.array().cast("array<bigint>")))
    return df.join(lists, F.col(tokens) == F.col("_list"), "left").withColumn(out_col, mapped).drop("_list", "_ids")


def vector_of(name: Column, dim: int, prefix: str) -> Column:
    from clickrank.functions.weights import named_vector

    return named_vector(prefix, name, dim)
