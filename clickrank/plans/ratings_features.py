"""Multi-valued, dictionary and vector-table jobs over movie ratings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.functions import sequences as S
from clickrank.functions.weights import named_vector
from clickrank.operators import encode
from clickrank.operators.history import top_k_per_group
from clickrank.operators.lookup import map_list_ids
from clickrank.session import output_folder, read_table

KEY = ["user_id", "movie_id", "timestamp"]


def _ratings(spark, folder, *cols) -> DataFrame:
    return read_table(spark, folder, "ratings").select(*KEY, *cols)


def _tokens(spark, folder) -> DataFrame:
    r = _ratings(spark, folder, "genres")
    tokens, n = encode.split_multivalue(F.col("genres"))
    return r.select(*KEY, tokens.alias("tokens"), n.alias("n_tokens"))


def split_multivalue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Genre tokens of each rating (split on a literal '|') and their count."""
    return _tokens(spark, folder)


def genre_dictionary(spark, folder) -> DataFrame:
    return read_table(spark, folder, "vocabularies").where(F.col("field") == "genre").select("key", "id").distinct()


def padded_genres(spark, folder, maxlen: int = 3) -> DataFrame:
    t = map_list_ids(_tokens(spark, folder), "tokens", genre_dictionary(spark, folder), "ids", 0)
    return t.select(*KEY, S.pad_sequence(F.col("ids"), maxlen).alias("padded"), F.least(F.col("n_tokens"), F.lit(maxlen)).cast("int").alias("length"))


def pad_sequence_job(spark: SparkSession, folder: str) -> DataFrame:
    """Genre ids from the stored dictionary (misses 0), padded at the end or cut to the last 3."""
    return padded_genres(spark, folder)


def mask_sequence_job(spark: SparkSession, folder: str) -> DataFrame:
    """Valid positions of padded genre ids, by explicit length and by dropping padding ids."""
    p = padded_genres(spark, folder)
    return p.select(
        *KEY, S.mask_by_length(F.col("padded"), F.col("length")).alias("by_length"), S.mask_by_id(F.col("padded")).alias("by_id")
    )


def token_vocabulary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Genre tokens numbered from 1 by first appearance over (timestamp, user, movie, rating) order."""
    r = read_table(spark, folder, "ratings").select("timestamp", "user_id", "movie_id", "rating", "genres")
    r = r.withColumn("tokens", encode.split_multivalue(F.col("genres"))[0])
    v = encode.token_vocabulary(r, "tokens", ["timestamp", "user_id", "movie_id", "rating"])
    return v.select("token", "id", F.col("first.timestamp").alias("first_timestamp"))


def vocabulary_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Age, occupation and zip mapped to stored dictionary ids, 0 for unknown keys."""
    r = _ratings(spark, folder, "age", "occupation", "zip")
    voc = read_table(spark, folder, "vocabularies").select("field", "key", "id").distinct()
    out = encode.apply_dictionary(r, voc, ["age", "occupation", "zip"], default=0, suffix="_id")
    return out.select(*KEY, "age_id", "occupation_id", "zip_id")


def read_vocabulary_file_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the zip dictionary as a headerless id,key file and read it back with a declared schema."""
    from clickrank.sources.delimited import read_vocabulary, write_vocabulary

    voc = read_table(spark, folder, "vocabularies").where(F.col("field") == "zip").select("id", "key")
    path = os.path.join(output_folder(spark, "vocabulary-file"), "zip.csv")
    write_vocabulary(voc, path)
    return read_vocabulary(spark, path)


def _genre_vectors(spark, folder) -> DataFrame:
    t = _tokens(spark, folder)
    return t.select(*KEY, F.transform("tokens", lambda tok: named_vector("genre", tok, 4)).alias("vectors"))


def sequence_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each rating's genre tokens as the ordered list of their vectors."""
    return _genre_vectors(spark, folder)


def pool_sequence_job(spark: SparkSession, folder: str) -> DataFrame:
    """Genre vectors pooled by sum, mean and max (empty lists give zero vectors)."""
    v = _genre_vectors(spark, folder)
    return v.select(
        *KEY,
        S.pool_sequence(F.col("vectors"), 4, "sum").alias("pooled_sum"),
        S.pool_sequence(F.col("vectors"), 4, "mean").alias("pooled_mean"),
        S.pool_sequence(F.col("vectors"), 4, "max").alias("pooled_max"),
    )


def position_encode_job(spark: SparkSession, folder: str) -> DataFrame:
    """Genre vectors plus scaled sinusoidal position codes."""
    v = _genre_vectors(spark, folder)
    return v.select(*KEY, S.position_encode(F.col("vectors"), 4, scale=True).alias("encoded"))


def weight_sequence_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, the last 10 rated movies' vectors weighted by rating, raw and softmax-normalised."""
    r = read_table(spark, folder, "ratings").select("user_id", "movie_id", "rating", "timestamp")
    order = [F.col("timestamp").desc(), F.col("movie_id").desc(), F.col("rating").desc()]
    last = top_k_per_group(r, ["user_id"], order, 10, split_col=F.pmod(F.xxhash64("movie_id", "timestamp"), F.lit(16)))
    g = last.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("timestamp", "movie_id", "rating"))).alias("_h")
    )
    vecs = F.transform("_h", lambda e: named_vector("movie", e["movie_id"], 4))
    ratings = F.transform("_h", lambda e: e["rating"].cast("double"))
    return g.select(
        "user_id",
        F.size("_h").cast("int").alias("n"),
        S.weighted_sum(vecs, ratings, 4).alias("weighted_raw"),
        S.weighted_sum(vecs, ratings, 4, softmax=True).alias("weighted_softmax"),
    )


def init_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """The movie vector table: valid pretrained vectors (frozen), seeded random ones elsewhere.

    Pretrained rows of the wrong width are written to a quarantine table.
    """
    from clickrank.models.tables import init_vectors

    movies = read_table(spark, folder, "ratings").select("movie_id").distinct()
    pre = read_table(spark, folder, "movie_vectors").select("movie_id", "vec")
    out = output_folder(spark, "movie-vectors")
    bad = pre.where(F.size("vec") != 16)
    bad.write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    good = pre.where(F.size("vec") == 16).select("movie_id", F.col("vec").cast("array<double>").alias("_pre"))
    table = movies.join(good, "movie_id", "left").select(
        "movie_id",
        F.coalesce(F.col("_pre"), init_vectors(F.lit("movie_id"), F.col("movie_id"), 16, 1024)).alias("vec"),
        F.col("_pre").isNotNull().alias("pretrained"),
    )
    table.write.mode("overwrite").parquet(os.path.join(out, "vectors"))
    return spark.read.parquet(os.path.join(out, "vectors"))
