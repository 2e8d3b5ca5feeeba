"""Judge URLs by a list of canonical host and path prefixes.

A rule such as `example.org/es/` fits the host `example.org` and its subdomains where the path starts with `/es/`. For
each URL the prefixes that a rule could equal are spelled out, one for each shape (host labels, path length) in the
list. A blocked Bloom filter of the listed prefixes passes possible hits on to an exact hash join, which removes the
false positives. The longest rule that fits decides; other URLs get the default verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.llm.tables import literal_table
from clickrank.session import read_table

#: Each rule sets so many bits of one 64-bit block, and there is a block for so many rules.
BITS_PER_RULE = 4
RULES_PER_BLOCK = 4
#: Filters of up to so many blocks (16 bytes each) are sent whole to every task; larger ones are joined by shuffle.
BROADCAST_BLOCKS = 1 << 20

WEB_RULES = [
    {"host": "org", "path": "/", "verdict": "allow"},
    {"host": "example.org", "path": "/es/", "verdict": "block"},
    {"host": "example.org", "path": "/en/1", "verdict": "block"},
    {"host": "com", "path": "/fr/", "verdict": "allow"},
    {"host": "com", "path": "/de/", "verdict": "block"},
]


def split_url(url: str | Column) -> tuple[Column, Column]:
    """Canonical host (A-Z lower-cased) and path of a URL; both empty where it is null or has no `://`."""
    url = F.col(url) if isinstance(url, str) else url
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _bits(key: Column) -> Column:
    """The bits of a key within its block, from another hash than the block's."""
    spread, mask = F.xxhash64(key, F.lit("bits")), F.lit(0).cast("long")
    for i in range(BITS_PER_RULE):
        position = F.shiftrightunsigned(spread, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), position))
    return mask


def bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """(block, mask): the blocked Bloom filter of a column `key`."""
    return keys.groupBy(_block(F.col("key"), blocks).alias("block")).agg(F.bit_or(_bits(F.col("key"))).alias("mask"))


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """(url, rule, verdict) of the distinct values of a column `url` that a rule of (host, path, verdict) fits.

    The longest host wins, then the longest path; of a rule listed twice, the first verdict by name. An empty list fits
    nothing.
    """
    listed = rules.where("host is not null and path is not null").groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
    listed = listed.withColumn("key", F.concat("host", "path"))
    size = F.size(F.split("host", r"\."))
    shapes = listed.groupBy(size.alias("labels"), F.length("path").alias("length")).count().collect()
    if not shapes:
        return urls.select("url", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict")).limit(0)
    blocks = max(1, sum(shape["count"] for shape in shapes) // RULES_PER_BLOCK)
    host, path = split_url("url")
    known = urls.select("url", host.alias("host"), path.alias("path")).where("host <> ''").withColumn("labels", size)
    prefixes = F.array(*[
        F.when(
            (F.col("labels") >= s["labels"]) & (F.length("path") >= s["length"]),
            F.struct(F.substring_index("host", ".", -s["labels"]).alias("host"), F.left("path", F.lit(s["length"])).alias("path")),
        )
        for s in shapes
    ])
    candidates = known.select("url", F.inline(F.array_compact(prefixes))).withColumn("key", F.concat("host", "path"))
    candidates = candidates.withColumns({"block": _block(F.col("key"), blocks), "bits": _bits(F.col("key"))})
    passed = bloom_filter(listed, blocks)
    passed = F.broadcast(passed) if blocks <= BROADCAST_BLOCKS else passed
    possible = candidates.join(passed, "block").where(F.col("mask").bitwiseAND(F.col("bits")) == F.col("bits"))
    hits = possible.select("url", "host", "path").join(listed, ["host", "path"])
    longest = F.struct(F.length("host"), F.length("path"))
    return hits.groupBy("url").agg(F.max_by(F.struct(F.col("key").alias("rule"), "verdict"), longest).alias("hit")).select("url", "hit.*")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL of every page is allowed or blocked, and by which rule."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    rules = literal_table(spark, "host string, path string, verdict string", WEB_RULES)
    host, path = split_url("url")
    judged = pages.join(judge_urls(pages.select("url"), rules), "url", "left")
    return judged.select("page_id", host.alias("host"), path.alias("path"), "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"))
