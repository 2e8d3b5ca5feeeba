"""Show what each filter of a corpus really removes, in every order in which the filters could run.

Filters overlap: short texts tend to repeat words, and copies of a short text fail twice. What a filter removes therefore
depends on the filters before it. Each document is reduced to the set of filters that it fails. Only the number of
documents with each set matters for any order, so one pass over the corpus answers all orders.

Copies are found by a semi-join of the corpus with itself: a document fails if another has the same hash, the same text
and a smaller id. Only hashes that occur more than once take part, with one row for each text, and a text with very many
copies is dealt to as many tasks as it needs.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.llm.mixing import WORD
from clickrank.session import cut_lineage, read_table

#: The filters: few words, repeated words, capitals, symbols, copies.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
ORDERS = ["".join(order) for order in permutations(FILTERS)]
#: A text with more copies is compared with its first one in several tasks.
COPIES_PER_TASK = 1000
#: Texts meet the list of repeated hashes in so many parts of each hash.
HASH_PARTS = 16


def text_failures(text: Column, words: Column) -> Column:
    """Bits of the filters that a text fails by itself, from the text and the list of its words.

    A: under 200 words. B: fewer distinct words than half of all. C: capitals make up over 2 % of its characters.
    D: it holds one of #$%&*|.
    """
    fails = [
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
        text.rlike(r"[#$%&*|]"),
    ]
    return sum((F.when(fail, F.lit(1 << bit)).otherwise(F.lit(0)) for bit, fail in enumerate(fails)), F.lit(0))


def later_copies(texts: DataFrame) -> DataFrame:
    """Rows of (doc_id, hash, text) whose text another row with a smaller doc_id has too.

    Rows with equal ids are no copies of each other, and a null id is neither smaller nor larger than any.
    """
    repeated = texts.groupBy("hash").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    repeated = repeated.select("hash", F.ceil(F.col("rows") / COPIES_PER_TASK).cast("int").alias("tasks"))
    # the list of hashes is short beside the texts, so it is repeated to spread the rows of one hash
    repeated = repeated.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HASH_PARTS - 1))))
    spread = texts.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(HASH_PARTS)).cast("int"))
    candidates = cut_lineage(spread.join(repeated, ["hash", "part"]).drop("part"))
    first = candidates.groupBy("hash", "text", "tasks").agg(F.min("doc_id").alias("first_id"))
    first = first.withColumn("task", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)))
    rows = candidates.withColumn("task", F.pmod(F.xxhash64("doc_id"), F.col("tasks")).cast("int"))
    same = [rows[c] == first[c] for c in ("hash", "task", "text")]
    return rows.join(first, [*same, first["first_id"] < rows["doc_id"]], "left_semi").select("doc_id", "hash")


def failure_sets(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, fails, n, good, toxic): how many documents of each part fail exactly the filters whose bits `fails` holds.

    `good` and `toxic` count those that `labels` (doc_id, quality, toxic) marks so; a document with several labels is what
    any of them says. A part is a source; documents without one have the part ''. A null text is empty. Repeated rows count
    each. Other columns are not read.
    """
    texts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("hash", F.xxhash64("text"))
    words = texts.withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    alone = words.select("doc_id", "hash", "part", text_failures(F.col("text"), F.col("words")).alias("fails"))
    alone = alone.groupBy("doc_id", "hash", "part", "fails").agg(F.count(F.lit(1)).alias("n"))
    copies = later_copies(texts.select("doc_id", "hash", "text")).distinct().withColumn("fails", F.lit(COPY))
    # rows with the same id and text fail the same filters, whatever their part
    sets = alone.unionByName(copies, allowMissingColumns=True).groupBy("doc_id", "hash").agg(
        F.bit_or("fails").alias("fails"), F.collect_list(F.when(F.col("n") > 0, F.struct("part", "n"))).alias("parts")
    )
    marks = labels.groupBy("doc_id").agg(*(F.max((F.col(c) == 1).cast("int")).alias(c) for c in ("quality", "toxic")))
    rows = sets.select("doc_id", "fails", F.inline("parts")).join(marks, "doc_id", "left")
    good, toxic = (F.sum(F.when(F.col(c) == 1, F.col("n")).otherwise(0)) for c in ("quality", "toxic"))
    return rows.groupBy("part", "fails").agg(F.sum("n").alias("n"), good.alias("good"), toxic.alias("toxic"))


def audit_orders(sets: DataFrame) -> DataFrame:
    """What each filter does at each step of each order, for every part of a table of `failure_sets`.

    `filter_order` names the filters from first to last, `step` counts from 1. At its step a filter keeps `kept` of the
    documents that reach it and removes `removed`; `redundant` others fail it but were removed before, and `unique_fails`
    fail no other filter. `good_lost` and `toxic_lost` count the removed documents by label. `shapley` is what the filter
    removes in all orders together. An empty table has no parts and gives no rows.
    """
    parts = sets.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("sets"))
    steps = [(order, step + 1, sum(1 << FILTERS.index(f) for f in order[:step]), 1 << FILTERS.index(f)) for order in ORDERS for step, f in enumerate(order)]
    literal = F.array(*(F.struct(*map(F.lit, step)) for step in steps)).cast("array<struct<filter_order:string,step:int,before:int,own:int>>")
    rows = parts.select("part", "sets", F.inline(literal))

    def total(count: str, condition) -> Column:
        chosen = F.filter("sets", lambda s: condition(s["fails"]))
        return F.aggregate(chosen, F.lit(0).cast("long"), lambda sum_, s: sum_ + s[count])

    before, own = F.col("before"), F.col("own")

    def removed(fails: Column) -> Column:
        return (fails.bitwiseAND(own) != 0) & (fails.bitwiseAND(before) == 0)

    # of a set of k filters, each comes first in 120 / k of the orders
    share = F.aggregate(
        F.filter("sets", lambda s: s["fails"].bitwiseAND(own) != 0),
        F.lit(0).cast("long"),
        lambda sum_, s: sum_ + s["n"] * (F.lit(len(ORDERS)) / F.bit_count(s["fails"])).cast("long"),
    )
    return rows.select(
        "part",
        "filter_order",
        "step",
        total("n", lambda fails: fails.bitwiseAND(before.bitwiseOR(own)) == 0).alias("kept"),
        total("n", removed).alias("removed"),
        total("n", lambda fails: (fails.bitwiseAND(own) != 0) & (fails.bitwiseAND(before) != 0)).alias("redundant"),
        total("n", lambda fails: fails == own).alias("unique_fails"),
        total("good", removed).alias("good_lost"),
        total("toxic", removed).alias("toxic_lost"),
        share.alias("shapley"),
    )


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Effects of five text filters on every source of the table `documents`, in all 120 orders."""
    return audit_orders(failure_sets(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")))
