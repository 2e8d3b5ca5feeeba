"""Preparation jobs for the display-ad log: cleaning, encoders, splits and losses."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.functions.weights import name_weight, weight_name
from clickrank.operators import encode
from clickrank.operators.buckets import apply_buckets, fit_buckets
from clickrank.operators.metrics import cross_entropy_from_logit
from clickrank.operators.ranking import global_row_number, minute_bucket
from clickrank.plans.display_features import DENSE, SPARSE, impressions
from clickrank.session import output_folder, read_table

SPLIT_SEED = 2020


def fill_missing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every log row with null categories as '-1' and null numbers as 0."""
    dl = read_table(spark, folder, "display_log").select("impression_id", "label", *DENSE, *SPARSE)
    return encode.fill_missing(dl, SPARSE, DENSE)


def select_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly the declared feature columns c1..c26, i1..i13 and label, typed and in order."""
    dl = read_table(spark, folder, "display_log")
    declared = [(c, "string") for c in SPARSE] + [(c, "double") for c in DENSE] + [("label", "double")]
    return encode.select_features(dl, declared)


def label_encode_job(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionaries numbering each field's distinct filled values from 0 in binary order, written as a table."""
    dl = encode.fill_missing(read_table(spark, folder, "display_log").select(*SPARSE), SPARSE, [])
    path = os.path.join(output_folder(spark, "dictionary"), "dictionary")
    encode.label_encode(dl, SPARSE).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("field", "key", "id")


def minmax_scale_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts scaled to [0, 1] by column min and max; the bounds are stored for scoring."""
    dl = encode.fill_missing(impressions(spark, folder, DENSE), [], DENSE)
    bounds = encode.minmax_fit(dl, DENSE)
    path = os.path.join(output_folder(spark, "minmax"), "bounds")
    encode.bounds_frame(spark, bounds).write.mode("overwrite").parquet(path)
    return encode.minmax_apply(dl, bounds).select("impression_id", *DENSE)


def discretize_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts as up to ten buckets by rank, one row per impression; the bounds are stored so that later rows are encoded alike."""
    counts = impressions(spark, folder, ["label", *DENSE])
    path = os.path.join(output_folder(spark, "buckets"), "bounds")
    fit_buckets(counts, DENSE).write.parquet(path)
    return apply_buckets(counts, spark.read.parquet(path), DENSE)


def prepare_display_log(spark: SparkSession, folder: str):
    """Filled, label-encoded and min-max scaled log rows (repeats kept), with the fitted encoders.

    Returns (rows, dictionary, bounds); encoders are fitted over the whole table.
    """
    dl = read_table(spark, folder, "display_log").select("impression_id", "ts", "label", *DENSE, *SPARSE)
    filled = encode.fill_missing(dl, SPARSE, DENSE)
    dictionary = encode.label_encode(filled, SPARSE)
    path = os.path.join(output_folder(spark, "display-dictionary"), "dictionary")
    dictionary.write.mode("overwrite").parquet(path)
    dictionary = spark.read.parquet(path)
    bounds = encode.minmax_fit(filled, DENSE)
    sizes = encode.dictionary_sizes(dictionary)
    rows = encode.apply_dictionary(filled, dictionary, SPARSE)
    rows = encode.minmax_apply(rows, bounds)
    return rows, dictionary, bounds, sizes


def display_log_encode_job(spark: SparkSession, folder: str) -> DataFrame:
    """The model-ready table (one row per impression), written with its dictionaries and bounds."""
    rows, dictionary, bounds, _ = prepare_display_log(spark, folder)
    out = output_folder(spark, "display-encoded")
    table = rows.dropDuplicates(["impression_id"]).select(
        "impression_id", "label", *DENSE, *[F.col(c).cast("bigint").alias(c) for c in SPARSE]
    )
    table.write.mode("overwrite").parquet(os.path.join(out, "examples"))
    dictionary.write.mode("overwrite").parquet(os.path.join(out, "dictionary"))
    encode.bounds_frame(spark, bounds).write.mode("overwrite").parquet(os.path.join(out, "bounds"))
    return spark.read.parquet(os.path.join(out, "examples"))


def is_test(key, seed: int = SPLIT_SEED, test_size: float = 0.2):
    """Deterministic holdout flag from (key, seed) alone, so it survives any repartitioning."""
    return F.pmod(F.xxhash64(key.cast("string"), F.lit(seed)), F.lit(1_000_000)) < F.lit(int(test_size * 1_000_000))


def train_test_split_job(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded disjoint split of distinct impressions (20% test); writes the train and test tables."""
    ids = read_table(spark, folder, "display_log").select("impression_id").distinct()
    flagged = ids.withColumn("is_test", is_test(F.col("impression_id")))
    out = output_folder(spark, "split")
    flagged.write.mode("overwrite").partitionBy("is_test").parquet(out)
    return spark.read.parquet(out).select("impression_id", F.col("is_test").cast("boolean"))


def validation_split_job(spark: SparkSession, folder: str) -> DataFrame:
    """The last fifth of log rows in (ts, impression_id) order, flagged as validation."""
    dl = read_table(spark, folder, "display_log").select("impression_id", "ts")
    numbered = global_row_number(dl, minute_bucket(F.col("ts")), [F.col("ts"), F.col("impression_id")])
    n = dl.agg(F.count(F.lit(1)).alias("_n")).withColumn("_one", F.lit(1))
    return (
        numbered.withColumn("_one", F.lit(1))
        .join(F.broadcast(n), "_one")
        .select("impression_id", "ts", (F.col("row_number") > F.floor(F.col("_n") * 0.8)).alias("is_validation"))
    )


def training_loss_job(spark: SparkSession, folder: str) -> DataFrame:
    """Class-weighted cross-entropy of a fixed linear model plus L2 over every present weight."""
    dl = encode.fill_missing(read_table(spark, folder, "display_log").select("label", *SPARSE), SPARSE, [])
    z = None
    for f in SPARSE:
        t = name_weight(weight_name(f"lin:{f}:", F.col(f)))
        z = t if z is None else z + t
    y = F.col("label").cast("double")
    cw = F.when(y == 1.0, 3.0).otherwise(1.0)
    data = dl.select((cw * cross_entropy_from_logit(z, y)).alias("l")).agg(F.avg("l").alias("data_loss"))
    weights = encode._long_values(dl, SPARSE).distinct()
    l2 = weights.agg(
        (F.lit(1e-5) * F.coalesce(F.sum(F.pow(name_weight(weight_name("lin:", F.col("field"), ":", F.col("key"))), 2)), F.lit(0.0))).alias(
            "l2_penalty"
        )
    )
    one = F.lit(1).alias("_one")
    return (
        data.select("*", one)
        .join(l2.select("*", one), "_one")
        .select("data_loss", "l2_penalty", (F.col("data_loss") + F.col("l2_penalty")).alias("total_loss"))
    )


def approx_vocabulary_sizes_job(spark: SparkSession, folder: str, rsd: float = 0.02, exact_below: int = 1000) -> DataFrame:
    """One-pass distinct estimates per field (exact for small fields) and hash sizes of 5x.

    Pass one is a single aggregate of HyperLogLog sketches. Fields whose
    estimate is small are then counted exactly; their distinct sets are small
    by construction, so the exact pass is cheap.
    """
    dl = encode.fill_missing(read_table(spark, folder, "display_log").select(*SPARSE), SPARSE, [])
    est = dl.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in SPARSE]).collect()[0].asDict()
    small = [c for c in SPARSE if est[c] <= exact_below]
    exact = {}
    if small:
        counts = encode._long_values(dl, small).distinct().groupBy("field").count().collect()
        exact = {r["field"]: r["count"] for r in counts}
    rows = [(c, int(exact.get(c, est[c]))) for c in SPARSE]
    df = spark.createDataFrame(rows, "field string, approx_distinct bigint")
    return df.withColumn("hash_size", F.col("approx_distinct") * 5)


def _auto_dim(v):
    f = F.floor(F.pow(v.cast("double"), F.lit(0.25)))
    f = f + F.when(F.pow(f + 1, 4) <= v, 1).otherwise(0) - F.when(F.pow(f, 4) > v, 1).otherwise(0)
    return (F.lit(6) * f).cast("int")


def infer_feature_specs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary size, hash space, automatic width and sequence length per feature, from data."""
    dl = encode.fill_missing(read_table(spark, folder, "display_log").select(*SPARSE), SPARSE, [])
    counts = encode._long_values(dl, SPARSE).distinct().groupBy("field").agg(F.count(F.lit(1)).alias("n"))
    cat = counts.select(
        F.col("field").alias("feature"),
        F.lit("categorical").alias("kind"),
        F.col("n").cast("bigint").alias("vocabulary_size"),
        (F.col("n") * 5).cast("bigint").alias("hash_size"),
        _auto_dim(F.col("n")).alias("auto_dim"),
        F.lit(None).cast("int").alias("maxlen"),
    )
    num = spark.createDataFrame([(c,) for c in DENSE], "feature string").select(
        "feature",
        F.lit("numeric").alias("kind"),
        F.lit(None).cast("bigint").alias("vocabulary_size"),
        F.lit(None).cast("bigint").alias("hash_size"),
        F.lit(None).cast("int").alias("auto_dim"),
        F.lit(None).cast("int").alias("maxlen"),
    )
    r = read_table(spark, folder, "ratings").select("genres")
    tokens, n_tokens = encode.split_multivalue(F.col("genres"))
    toks = r.select(tokens.alias("t"), n_tokens.alias("n"))
    distinct_tokens = toks.select(F.explode("t").alias("tok")).distinct().agg(F.count(F.lit(1)).alias("d"))
    maxlen = toks.agg(F.max("n").alias("m"))
    one = F.lit(1).alias("_one")
    seq = distinct_tokens.select("*", one).join(maxlen.select("*", one), "_one").select(
        F.lit("genres").alias("feature"),
        F.lit("sequence").alias("kind"),
        (F.col("d") + 1).cast("bigint").alias("vocabulary_size"),
        (F.col("d") * 5).cast("bigint").alias("hash_size"),
        _auto_dim(F.col("d") + 1).alias("auto_dim"),
        F.col("m").cast("int").alias("maxlen"),
    )
    return cat.unionByName(num).unionByName(seq)


