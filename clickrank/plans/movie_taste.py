"""What users like, as vectors: from supplied movie vectors or factored from the ratings themselves."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.operators.factors import best_unrated, fit_factors
from clickrank.operators.metrics import regression_metrics
from clickrank.operators.vectors import dot, look_up_vectors, split_usable, sums_before
from clickrank.session import output_folder, read_table

VECTOR_WIDTH = 16
#: Ratings from this moment on (Unix seconds) are held out to measure predictions.
LATER_RATINGS = 1_750_000_000


def content_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """How close each rated movie is to what its user rated before, by supplied movie vectors.

    Unusable vectors are written to a quarantine table, and their movies count as having none. A user's taste is the mean
    vector of all movies rated strictly earlier, so later ratings never change a row.
    """
    usable, quarantined = split_usable(read_table(spark, folder, "movie_vectors"), "vec", VECTOR_WIDTH)
    quarantined.write.parquet(os.path.join(output_folder(spark, "movie-vectors"), "quarantine"))
    ratings = read_table(spark, folder, "ratings").select("user_id", "movie_id", "timestamp")
    rated = look_up_vectors(ratings, "movie_id", usable, "movie_id", "vec", "movie_vec")
    before = sums_before(rated, "user_id", "timestamp", "movie_vec", VECTOR_WIDTH)
    rows = rated.join(before, ["user_id", "timestamp"]).withColumn(
        "history_vec", F.transform("sum_before", lambda s: s / F.greatest(F.col("n_before"), F.lit(1)))
    )
    return rows.select(
        "user_id", "movie_id", "timestamp", "movie_vec", F.col("n_before").alias("n_history"), "history_vec",
        dot("movie_vec", "history_vec").alias("affinity"),
    )


def later_errors(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean squared and absolute error of u * m over the ratings whose user and movie both have a vector."""
    known = ratings.join(users.select(F.col("id").alias("user_id"), F.col("vector").alias("u")), "user_id")
    known = known.join(movies.select(F.col("id").alias("movie_id"), F.col("vector").alias("m")), "movie_id")
    return regression_metrics(known.withColumn("predicted", dot("u", "m")), "rating", "predicted")


def rating_vectors(spark: SparkSession, folder: str, later: int = LATER_RATINGS) -> DataFrame:
    """One taste vector for each user and movie rated before `later`; their dot product predicts a rating.

    Writes the vectors of users and of movies, and the errors over the later ratings, as tables of their own.
    """
    ratings = read_table(spark, folder, "ratings").select("user_id", "movie_id", "rating", "timestamp")
    fitted = fit_factors(ratings.where(F.col("timestamp") < later), "user_id", "movie_id", "rating")
    out = output_folder(spark, "rating-vectors")
    for side, vectors in zip(("user", "movie"), fitted):
        vectors.withColumn("side", F.lit(side)).write.parquet(os.path.join(out, side))
    users, movies = (spark.read.parquet(os.path.join(out, side)) for side in ("user", "movie"))
    later_errors(ratings.where(F.col("timestamp") >= later), users, movies).write.parquet(os.path.join(out, "errors"))
    return users.union(movies).select("side", "id", "n_ratings", "vector")


def best_unrated_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The ten movies that each user has not rated and would rate highest, by vectors factored from all ratings."""
    ratings = read_table(spark, folder, "ratings").select("user_id", "movie_id", "rating")
    users, movies = fit_factors(ratings, "user_id", "movie_id", "rating")
    best = best_unrated(users, movies, ratings.select(F.col("user_id").alias("user"), F.col("movie_id").alias("item")))
    return best.select(F.col("user").alias("user_id"), "rank", F.col("item").alias("movie_id"), F.col("score").alias("prediction"))
