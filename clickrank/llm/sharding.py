"""Shards of near-equal bytes by k-d tree partitioning.

The tree splits the corpus along its widest metadata dimension, at the weighted median of bytes, until each leaf holds
one shard's share; a node with an odd number of shards is cut in proportion. All nodes of a level are cut together: a
histogram of bytes over equal ranges of the dimension is refined around each cut until the range that holds it weighs
next to nothing. So no task sorts a node, and only one row for each node reaches the driver.

Rows with equal values, such as all of one large source, are told apart by a hash in the low bits of each coordinate, so
a cut can run through them. Only rows that are equal in every column always share a shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickrank.llm.tables import literal_table, number_rows
from clickrank.session import cut_lineage, read_table

#: A coordinate has so many bits of value above so many bits of hash.
VALUE_BITS, HASH_BITS = 24, 24
#: Ranges of a node's histogram in each round, and the share of a shard that the range of a cut may weigh.
RANGES = 1 << 11
TOLERANCE = 1e-4

_NODE = "node long, leaves long, dim int, low long, high long, wanted double, before double"


def _coordinates(rows: DataFrame, dimensions: list[str], row_hash: Column) -> Column:
    """Each dimension's value, scaled between its least and largest, above a hash of the row.

    Numbers keep their order, anything else is placed by its hash, and nulls come first.
    """
    numbers = [c for c in dimensions if isinstance(rows.schema[c].dataType, T.NumericType)]
    edges = rows.agg(*(f(F.col(c).cast("double")).alias(f"{f.__name__}_{c}") for c in numbers for f in (F.min, F.max))).first() if numbers else {}
    most, places = (1 << VALUE_BITS) - 1, []
    for c in dimensions:
        if c in numbers:
            least, width = edges[f"min_{c}"] or 0.0, (edges[f"max_{c}"] or 0.0) - (edges[f"min_{c}"] or 0.0)
            place = (F.col(c).cast("double") - least) / (width or 1.0) * most
        else:
            place = F.when(F.col(c).isNotNull(), F.pmod(F.xxhash64(c), F.lit(most)))
        places.append(F.coalesce(place.cast("long"), F.lit(0).cast("long")) * (1 << HASH_BITS) + F.pmod(row_hash, F.lit(1 << HASH_BITS)))
    return F.array(*places)


def _find_cuts(rows: DataFrame, nodes: list[dict], share: float) -> dict[int, int]:
    """For each node the coordinate below which it has the bytes `wanted`, near enough."""
    spark, cuts = rows.sparkSession, {}
    while nodes:
        held = rows.join(F.broadcast(literal_table(spark, _NODE, nodes)), "node").withColumn("at", F.get("place", F.col("dim")))
        step = F.greatest(F.lit(1), F.ceil((F.col("high") - F.col("low")) / RANGES))
        ranges = held.where("at >= low and at < high").withColumn("range", F.floor((F.col("at") - F.col("low")) / step))
        ranges = ranges.groupBy("node", "range").agg(F.sum("size").alias("bytes"), F.first("before").alias("before"), F.first("wanted").alias("wanted"))
        up_to = F.col("before") + F.sum("bytes").over(Window.partitionBy("node").orderBy("range"))
        holding = ranges.withColumn("up_to", up_to).where("up_to >= wanted").groupBy("node")
        found = {r["node"]: r for r in holding.agg(F.min_by(F.struct("range", "bytes", "up_to"), "range").alias("r")).select("node", "r.*").collect()}
        finer = []
        for node in nodes:
            width = max(1, -(-(node["high"] - node["low"]) // RANGES))
            r = found[node["node"]]
            low, before = node["low"] + r["range"] * width, r["up_to"] - r["bytes"]
            if width == 1 or r["bytes"] <= TOLERANCE * share:
                cuts[node["node"]] = low if node["wanted"] - before < r["up_to"] - node["wanted"] else low + width
            else:
                finer.append(node | {"low": low, "high": low + width, "before": float(before)})
        nodes = finer
    return cuts


def kd_shards(rows: DataFrame, dimensions: list[str], shards: int) -> DataFrame:
    """Add `shard` (0 to shards - 1) to rows that have their bytes in `size`, so that shards have near-equal bytes.

    `rows` should be small rows of metadata: they are read a few times for each level of the tree. The tables sent to
    all tasks have one row for each node. Null values of a dimension are one value; an empty table stays empty.
    """
    spark, row_hash = rows.sparkSession, F.xxhash64(*rows.columns)
    placed = cut_lineage(rows.withColumns({"place": _coordinates(rows, dimensions, row_hash), "node": F.lit(0).cast("long")}))
    leaves = {0: shards}
    while any(n > 1 for n in leaves.values()):
        # nodes are numbered by their first shard
        extremes = [f(F.get("place", F.lit(i))).alias(f"{f.__name__}{i}") for i in range(len(dimensions)) for f in (F.min, F.max)]
        facts = placed.groupBy("node").agg(F.sum("size").alias("bytes"), *extremes).collect()
        nodes = []
        for fact in (f for f in facts if leaves[f["node"]] > 1):
            n = leaves[fact["node"]]
            dim = max(range(len(dimensions)), key=lambda i: fact[f"max{i}"] - fact[f"min{i}"])
            nodes.append({"node": fact["node"], "leaves": n, "dim": dim, "low": fact[f"min{dim}"], "high": fact[f"max{dim}"] + 1, "wanted": fact["bytes"] * (n // 2) / n, "before": 0.0})
        if not nodes:
            break
        cuts = _find_cuts(placed, nodes, sum(f["bytes"] for f in facts) / shards)
        table = literal_table(spark, "node long, dim int, cut long, half long", [{"node": n["node"], "dim": n["dim"], "cut": cuts[n["node"]], "half": n["leaves"] // 2} for n in nodes])
        right = F.when(F.get("place", F.col("dim")) >= F.col("cut"), F.col("half")).otherwise(F.lit(0))
        # written at each level, so that no plan holds the joins of all levels
        placed = cut_lineage(placed.join(F.broadcast(table), "node", "left").select(*rows.columns, "place", (F.col("node") + right).alias("node")))
        leaves = {k: v for node, n in leaves.items() for k, v in (((node, n // 2), (node + n // 2, n - n // 2)) if n > 1 else ((node, n),))}
    return placed.select(*rows.columns, F.col("node").cast("int").alias("shard"))


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Deal all documents into shards of near-equal bytes by source, language, length and id, and number their rows."""
    text = F.col("text")
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.coalesce(F.crc32(text), F.lit(0)).cast("long").alias("text_crc32"), "source", "lang", "n_chars",
    )
    placed = kd_shards(docs, ["source", "lang", "n_chars", "doc_id"], shards)
    numbered = number_rows(placed, "shard", F.xxhash64("doc_id", "text_crc32"), ["doc_id", "text_crc32"], "slot")
    return numbered.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
