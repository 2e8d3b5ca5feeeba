from pyspark.sql import functions as F

from clickrank.llm.sharding import kd_shards
from clickrank.llm.tables import number_rows


def test_shards_have_near_equal_bytes_with_one_hot_source(spark):
    rows = spark.range(6000).select(
        "id", F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 17)).alias("source"),
        F.lit(None).cast("string").alias("lang"), F.when(F.col("id") % 5 > 0, F.col("id") % 7).alias("n"), (F.pmod(F.xxhash64("id"), F.lit(900)) + 8).alias("size"),
    )
    placed = kd_shards(rows, ["source", "lang", "n", "id"], 24)
    sizes = {r["shard"]: r["bytes"] for r in placed.groupBy("shard").agg(F.sum("size").alias("bytes")).collect()}
    assert sorted(sizes) == list(range(24)) and placed.count() == 6000
    assert max(sizes.values()) - min(sizes.values()) < 4 * 908


def test_small_and_empty_tables(spark):
    rows = spark.createDataFrame([("a", 9), ("a", 9), (None, 8)], "k string, size long")
    assert kd_shards(rows, ["k"], 24).where("shard between 0 and 23").count() == 3
    assert kd_shards(rows.limit(0), ["k"], 24).count() == 0


def test_rows_are_numbered_without_gaps(spark):
    rows = spark.range(3000).select("id", F.when(F.col("id") < 2500, 1).otherwise(F.col("id") % 3).alias("g"))
    found = number_rows(rows, "g", F.xxhash64("id"), ["id"], "slot").groupBy("g").agg(F.sort_array(F.collect_list("slot")).alias("s")).collect()
    assert all(r["s"] == list(range(len(r["s"]))) for r in found) and sum(len(r["s"]) for r in found) == 3000
