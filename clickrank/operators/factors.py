"""Taste vectors factored from ratings, and the best unrated items that they predict."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.operators.ranking import number_in_order
from clickrank.session import cut_lineage, ensure_checkpoint_dir

#: Items are searched in blocks of so many, longest vectors first; a block is what is sent to all tasks at once.
BLOCK_ITEMS = 1 << 18
#: So many scores are held by a task at a time.
SCORES = 1 << 22


def fit_factors(
    ratings: DataFrame, user: str, item: str, rating: str, rank: int = 4, penalty: float = 0.1, rounds: int = 30, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """(id, n_ratings, vector) of all users and of all items, by alternating least squares.

    Minimises (rating - u * m)**2 + penalty * (|u|**2 + |m|**2), summed over the rows: repeated and changed ratings count
    each. Rows with a null take no part.
    """
    ensure_checkpoint_dir(ratings.sparkSession)
    rows = ratings.select(F.col(user).alias("user_id"), F.col(item).alias("item_id"), F.col(rating).cast("float").alias("rating")).dropna()
    numbers = {}
    for side in ("user", "item"):
        # the solver takes ints as ids, so each side is numbered
        counted = rows.groupBy(F.col(f"{side}_id").alias("id")).agg(F.count(F.lit(1)).alias("n_ratings"))
        numbers[side] = cut_lineage(number_in_order(counted, [F.col("id")], name=side))
        rows = rows.join(numbers[side].select(F.col("id").alias(f"{side}_id"), F.col(side).cast("int").alias(side)), f"{side}_id")
    rows = cut_lineage(rows.select("user", "item", "rating"))
    if rows.isEmpty():
        none = (n.select("id", "n_ratings", F.array().cast("array<double>").alias("vector")) for n in numbers.values())
        return tuple(none)
    solver = ALS(rank=rank, regParam=penalty, maxIter=rounds, seed=seed, userCol="user", itemCol="item", ratingCol="rating", checkpointInterval=5)
    model = solver.fit(rows)
    return tuple(
        numbers[side].join(factors.withColumnRenamed("id", side), side).select("id", "n_ratings", F.col("features").cast("array<double>").alias("vector"))
        for side, factors in (("user", model.userFactors), ("item", model.itemFactors))
    )


class Best:
    """The k highest scores of each user so far and their items, best first; unused places have the score -inf."""

    def __init__(self, scores: list[list[float]], items: list[list[int]], k: int):
        self.k, self.scores = k, np.full((len(scores), k), -np.inf)
        self.items = np.full(self.scores.shape, np.iinfo(np.int64).max)
        for row, (s, i) in enumerate(zip(scores, items)):
            self.scores[row, : len(s)], self.items[row, : len(i)] = s, i

    def offer(self, rows: np.ndarray, scores: np.ndarray, items: np.ndarray) -> None:
        """Let `items`, with `scores` for the users `rows`, compete for their places; ties go to the smaller item."""
        scores = np.concatenate([self.scores[rows], scores], 1)
        items = np.concatenate([self.items[rows], np.broadcast_to(items, (len(rows), len(items)))], 1)
        # no item below the k-th score can stay, and those that equal it are settled by their ids
        level = np.partition(scores, -self.k, axis=1)[:, -self.k, None]
        width = int((scores >= level).sum(1).max())
        chosen = np.argpartition(scores, -width, axis=1)[:, -width:]
        scores, items = np.take_along_axis(scores, chosen, 1), np.take_along_axis(items, chosen, 1)
        order = np.lexsort([items, -scores], axis=1)[:, : self.k]
        self.scores[rows], self.items[rows] = np.take_along_axis(scores, order, 1), np.take_along_axis(items, order, 1)

    def lists(self) -> list[pa.Array]:
        used = np.isfinite(self.scores)
        ends = np.cumsum([0, *used.sum(1)], dtype=np.int32)
        return [pa.ListArray.from_arrays(ends, values[used]) for values in (self.scores, self.items)]


def search_block(best: Best, users: np.ndarray, seen: list[list[int] | None], items: np.ndarray, vectors: np.ndarray) -> None:
    """Offer the users all items of a block, longest vectors first, that they have not seen."""
    places = {item: place for place, item in enumerate(items.tolist())}
    pairs = sorted((places[item], row) for row, known in enumerate(seen) for item in known or ())
    seen_places, seen_rows = np.array(pairs, int).reshape(-1, 2).T
    reach, lengths = np.linalg.norm(users, axis=1), np.linalg.norm(vectors, axis=1)
    step = max(best.k, SCORES // len(users))
    for start in range(0, len(items), step):
        # rounding may lift a product above the bound, so it gets some room
        rows = np.flatnonzero(reach * lengths[start] * (1 + 1e-9) >= best.scores[:, -1])
        if not len(rows):
            break
        scores = np.full((len(users), len(items[start : start + step])), -np.inf)
        scores[rows] = users[rows] @ vectors[start : start + step].T
        known = slice(*np.searchsorted(seen_places, [start, start + step]))
        scores[seen_rows[known], seen_places[known] - start] = -np.inf
        best.offer(rows, scores[rows], items[start : start + step])


def best_unrated(users: DataFrame, items: DataFrame, rated: DataFrame, k: int = 10, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """(user, rank, item, score): for each user the k items with the highest dot product that the user has not rated.

    `users` and `items` hold (id, vector), `rated` holds (user, item) pairs, which may repeat. Ties go to the smaller item;
    users with fewer unrated items get all of them. Items are visited in blocks from the longest vector down. A user is
    done once no later vector is long enough to beat the k-th best score, so few pairs are scored, and none is stored.
    """
    spark = users.sparkSession
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, v: total + v * v))
    ranked = items.select(F.col("id").cast("long").alias("item"), "vector", length.alias("length"))
    ranked = cut_lineage(number_in_order(ranked, [F.desc("length"), F.col("item")], name="place"))
    rated = rated.select(F.col("user").cast("long").alias("_user"), F.col("item").cast("long").alias("item"))
    empty = (F.array().cast(f"array<{t}>").alias(name) for t, name in (("double", "scores"), ("long", "items")))
    state = users.select(F.col("id").cast("long").alias("user"), "vector", *empty)
    for first in range(0, ranked.count(), block_items):
        block = ranked.where((F.col("place") > first) & (F.col("place") <= first + block_items))
        table = block.orderBy("place").toArrow()
        vectors = np.array(table["vector"].to_pylist(), float)
        shared = spark.sparkContext.broadcast((table["item"].to_numpy(), vectors))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    best = Best(batch["scores"].to_pylist(), batch["items"].to_pylist(), k)
                    users = np.array(batch["vector"].to_pylist(), float)
                    search_block(best, users, batch["seen"].to_pylist(), *shared.value)
                    yield pa.RecordBatch.from_arrays([batch["user"], batch["vector"], *best.lists()], names=["user", "vector", "scores", "items"])

        seen = rated.join(block.select("item"), "item").groupBy("_user").agg(F.collect_set("item").alias("seen"))
        rows = state.join(seen, F.col("user") == F.col("_user"), "left").select(*state.columns, "seen")
        state = cut_lineage(rows.mapInArrow(search, state.schema))
    each = state.select("user", F.posexplode(F.arrays_zip("items", "scores")).alias("place", "hit"))
    return each.select("user", (F.col("place") + 1).alias("rank"), F.col("hit.items").alias("item"), F.col("hit.scores").alias("score"))
