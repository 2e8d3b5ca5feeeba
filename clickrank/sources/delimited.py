"""Delimited text logs and headerless dictionary files under declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VOCABULARY_SCHEMA = "id bigint, key string"


def write_delimited(df: DataFrame, path: str, header: bool = True, sep: str = ",") -> None:
    """Write rows as delimited text with an optional header line (one file per partition)."""
    df.write.mode("overwrite").option("header", header).option("sep", sep).option("quoteAll", False).csv(path)


def read_examples(
    spark: SparkSession, path: str, schema: T.StructType | str, header: bool = True, sep: str = ","
) -> tuple[DataFrame, DataFrame]:
    """Read delimited examples under a declared schema; returns (good rows, malformed lines).

    Lines with the wrong field count or values that do not parse are set
    aside with their raw text. Every line is parsed as a whole, so counting
    rows or selecting a few columns finds the same lines malformed. A record
    is one line; with `header`, lines that repeat the column names are no data.
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    checked = T.StructType([*schema.fields, T.StructField("_corrupt_record", T.StringType())])
    lines = spark.read.text(path).where(F.length("value") > 0)
    if header:
        lines = lines.where(F.col("value") != sep.join(schema.names))
    options = {"sep": sep, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}
    rows = lines.select("value", F.from_csv("value", checked.simpleString(), options).alias("row"))
    malformed = F.col("row._corrupt_record").isNotNull()
    good = rows.where(~malformed).select(*(F.col(f"row.{c}") for c in schema.names))
    return good, rows.where(malformed).select(F.col("value").alias("line"))


def write_vocabulary(df: DataFrame, path: str) -> None:
    """Write a dictionary as headerless `id,key` lines."""
    df.select("id", "key").write.mode("overwrite").option("header", False).csv(path)


def read_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless dictionary file: the id comes first, the key second; keys stay text."""
    return spark.read.schema(VOCABULARY_SCHEMA).option("header", False).csv(path)
