"""Remove boilerplate: lines that recur on many sites.

Every line is hashed, and a HyperLogLog sketch per hash counts the distinct sites it occurs on; sketches merge during
aggregation, so a line that a large share of all documents holds costs one small sketch per task. Where the estimate is
near the threshold, the sites are counted exactly. A boilerplate line is removed everywhere but at its first occurrence,
so a text that was copied to many sites survives once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.session import cut_lineage, read_table

#: Sites from which on a line is boilerplate.
MIN_SITES = 10
#: log2 of a sketch's buckets, and the relative error (over three standard deviations) within which sites are recounted.
SKETCH_BITS, NEAR = 8, 0.25
#: The occurrences of one line are looked up in so many parts, for which the short list of lines is repeated.
PARTS = 16


def hashed_lines(docs: DataFrame) -> DataFrame:
    """(row, doc, at, line, site) of every line of (doc_id, text, source) that has more than white space.

    `row` and `line` are pairs of hashes; lines are compared without surrounding white space.
    """
    lines = docs.select(
        _row_key().alias("row"), F.col("doc_id").alias("doc"), F.xxhash64("source").alias("site"),
        F.posexplode(F.split("text", "\n")).alias("at", "words"),
    )
    lines = lines.withColumn("words", F.regexp_replace("words", r"^\s+|\s+$", "")).where("words <> ''")
    return lines.select("row", "doc", "at", F.struct(F.xxhash64("words"), F.crc32("words")).alias("line"), "site")


def _listed(lines: DataFrame, listed: DataFrame) -> DataFrame:
    """The lines that are in the short table `listed`, with its columns."""
    parts = listed.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return lines.withColumn("part", F.pmod(F.xxhash64("row", "at"), F.lit(PARTS)).cast("int")).join(parts, ["line", "part"]).drop("part")


def boilerplate_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """(line, first): hashes of lines on `min_sites` sites or more, and where each occurs first. Null is a site, too."""
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"), F.min(F.struct("doc", "row", "at")).alias("first")
    )
    spread = cut_lineage(spread.where(F.col("sites") >= min_sites * (1 - NEAR)))
    sure = F.col("sites") > min_sites * (1 + NEAR)
    exact = _listed(lines, spread.where(~sure).select("line")).groupBy("line").agg(F.countDistinct("site").alias("counted"))
    return spread.where(sure).select("line", "first").union(
        spread.join(exact.where(F.col("counted") >= min_sites), "line", "left_semi").select("line", "first")
    )


def _row_key() -> Column:
    return F.struct(F.xxhash64("doc_id", "text"), F.crc32("text"))


def clean_texts(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """(doc, clean, removed): each row of `docs` as a struct, its text without boilerplate lines, and their number.

    Needs columns doc_id, text and source. Null and empty texts stay; rows that repeat in id and text are treated alike.
    """
    lines = cut_lineage(hashed_lines(docs))
    marked = _listed(lines, boilerplate_lines(lines, min_sites)).where(F.col("first") != F.struct("doc", "row", "at"))
    places = marked.groupBy("row").agg(F.sort_array(F.collect_set("at")).alias("places"))
    # one byte for each line up to the last that goes, so that each line finds its own in one step
    marks = F.zip_with("places", F.concat(F.array(F.lit(-1)), "places"), lambda at, before: F.concat(F.repeat(F.lit("0"), at - before - 1), F.lit("1")))
    gone = places.select("row", F.array_join(marks, "").cast("binary").alias("gone"), F.size("places").alias("count"))
    joined = docs.select(F.struct("*").alias("doc"), _row_key().alias("row")).join(gone, "row", "left")
    kept = F.filter(F.split("doc.text", "\n"), lambda line, at: F.substring("gone", at + 1, F.lit(1)) != F.lit(bytearray(b"1")))
    clean = F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n"))
    return joined.select("doc", clean.alias("clean"), F.coalesce("count", F.lit(0)).alias("removed"))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that recur on many sources, and how many lines went."""
    cleaned = clean_texts(read_table(spark, folder, "documents"))
    return cleaned.select("doc.doc_id", F.col("removed").alias("lines_removed"), F.col("clean").alias("text"))


def remove_boilerplate(docs: DataFrame) -> DataFrame:
    """`docs` with cleaned texts and their new `n_chars`; documents of nothing but repeated boilerplate go."""
    cleaned = clean_texts(docs).where("removed = 0 or clean rlike '[^ \\t-\\r]'")
    doc = F.col("doc").withField("text", F.col("clean")).withField("n_chars", F.length("clean").cast("long"))
    return cleaned.select(doc.alias("doc")).select("doc.*").select(*docs.columns)
