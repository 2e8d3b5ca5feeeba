"""Approximate nearest neighbours by cosine, with a hierarchical navigable small-world graph for each shard.

Vectors are dealt into shards of about SHARD_VALUES numbers. In a shard each vector searches the graph of those before it
and links to near and mutually distant ones, which link back, so early vectors get the long links and late ones the
short. A few vectors also appear in sparser layers above. The graph is stored as flat arrays: for each layer its members
and their padded neighbour lists. Queries meet every shard in large groups; each descends from the top layer and keeps a
beam in the lowest one. The shards' results are merged by score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickrank.session import cut_lineage, read_table

#: Numbers in the vectors of one shard, and in those of one group of queries: 16,384 vectors of 64.
SHARD_VALUES = 1 << 20
#: So many vectors are searched for, or added to a graph, at once.
TOGETHER = 1024
#: Links of a vector in upper layers (twice as many in the lowest), candidates for them, and the width of the beam.
LINKS, CANDIDATES, BEAM = 16, 64, 128

_GRAPH = "width int, shard long, ids array<long>, vectors array<double>, links array<int>, sizes array<int>"


def _diverse(vectors: np.ndarray, near: np.ndarray, score: np.ndarray, most: int) -> np.ndarray:
    """Of each row's candidates (nearest first, -1 for none), up to `most` that are nearer to it than to each other.

    Rows with room left also take the nearest of the rest.
    """
    between = vectors[near] @ vectors[near].transpose(0, 2, 1)
    chosen = np.zeros(near.shape, bool)
    for i in range(near.shape[1]):
        closer = (chosen & (between[:, i] >= score[:, i, None])).any(axis=1)
        chosen[:, i] = ~closer & (near[:, i] >= 0) & (chosen.sum(axis=1) < most)
    rank = np.argsort(~chosen, axis=1, kind="stable")[:, :most]
    return np.take_along_axis(near, rank, axis=1)


def _nearest_first(near: np.ndarray, score: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's `most` best candidates by score, best first; -1 where the score is not finite."""
    order = np.argsort(-score, axis=1, kind="stable")[:, :most]
    score = np.take_along_axis(score, order, 1)
    return np.where(np.isfinite(score), np.take_along_axis(near, order, 1), -1), score


def _link_back(unit: np.ndarray, links: np.ndarray, head: np.ndarray, tail: np.ndarray) -> None:
    """Add `tail` to the neighbours of `head`, both places in `unit`. Full lists keep the diverse ones."""
    most = links.shape[1]
    order = np.lexsort((-np.einsum("id,id->i", unit[head], unit[tail]), head))
    head, tail = head[order], tail[order]
    place = np.arange(len(head)) - np.searchsorted(head, head)
    head, tail, place = head[place < most], tail[place < most], place[place < most]
    targets, row = np.unique(head, return_inverse=True)
    for low in range(0, len(targets), TOGETHER):
        rows, own = targets[low : low + TOGETHER], slice(*np.searchsorted(row, [low, low + TOGETHER]))
        new = np.full((len(rows), place[own].max() + 1), -1)
        new[row[own] - low, place[own]] = tail[own]
        near = np.hstack([links[rows], new])
        score = np.where(near >= 0, np.einsum("id,ijd->ij", unit[rows], unit[near]), -np.inf)
        near, score = _nearest_first(near, score, near.shape[1])
        full = near[:, most] >= 0
        links[rows[~full]] = near[~full, :most]
        links[rows[full]] = _diverse(unit, near[full], score[full], most)


def _insert(unit: np.ndarray, links: np.ndarray, low: int, high: int, upper: list[np.ndarray]) -> None:
    """Link the vectors from `low` to `high` to near ones before them, which a search of the graph so far finds.

    The vectors of one call, which the graph doesn't hold yet, are compared with each other.
    """
    added, rows = unit[low:high], np.arange(low, high)
    near, score = np.broadcast_to(rows, (len(rows), len(rows))), np.where(rows[None, :] < rows[:, None], added @ added.T, -np.inf)
    if low:
        found = search_graph(unit[:low], [links[:low], *upper], added, CANDIDATES)
        value = np.where(found >= 0, np.einsum("id,ijd->ij", added, unit[found]), -np.inf)
        near, score = np.hstack([found, near]), np.hstack([value, score])
    picked = _diverse(unit, *_nearest_first(near, score, CANDIDATES), LINKS)
    links[low:high, : picked.shape[1]] = picked
    row, column = np.nonzero(picked >= 0)
    if len(row):
        _link_back(unit, links, picked[row, column], row + low)


def graph_layers(unit: np.ndarray) -> list[np.ndarray]:
    """Neighbour lists, padded with -1, of every layer over vectors of length 1, the lowest first.

    The k-th layer holds the first n / LINKS**k vectors. Each starts as a copy of the one above it.
    """
    sizes = [len(unit)]
    while sizes[-1] > LINKS:
        sizes.append(-(-sizes[-1] // LINKS))
    layers = []
    for size in reversed(sizes):
        links = np.full((size, LINKS * (2 if size == len(unit) else 1)), -1, np.int32)
        low = len(layers[0]) if layers else 0
        if layers:
            links[:low, :LINKS] = layers[0]
        while low < size:
            high = min(size, low + min(TOGETHER, max(low, LINKS)))
            _insert(unit, links, low, high, layers)
            low = high
        layers.insert(0, links)
    return layers


def build_graph(rows: pd.DataFrame) -> pd.DataFrame:
    """The graph of one shard of (width, shard, vec_id, vector), as one row of flat arrays."""
    rows = rows.sort_values("vec_id", ignore_index=True).sample(frac=1, random_state=0)
    vectors = np.stack(rows["vector"].to_numpy()).astype(np.float64)
    unit = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    links = graph_layers(unit)
    sizes, flat = [len(x) for x in links], np.concatenate([x.ravel() for x in links])
    arrays = {"ids": rows["vec_id"].to_numpy(), "vectors": vectors.ravel(), "links": flat, "sizes": np.array(sizes, np.int32)}
    return pd.DataFrame({**{c: rows[c].iloc[:1].to_numpy() for c in ("width", "shard")}, **{c: [a] for c, a in arrays.items()}})


def _descend(unit: np.ndarray, layers: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """The vector nearest to each query that greedy steps reach from the top layer."""
    here = np.zeros(len(queries), np.int64)
    best = queries @ unit[0]
    for links in reversed(layers[1:]):
        moving = np.arange(len(queries))
        while len(moving):
            near = links[here[moving]]
            score = np.where(near >= 0, np.einsum("qd,qnd->qn", queries[moving], unit[near]), -np.inf)
            step = score.argmax(axis=1)
            score = score[np.arange(len(moving)), step]
            better = score > best[moving]
            here[moving[better]], best[moving[better]] = near[better, step[better]], score[better]
            moving = moving[better]
    return here


def search_graph(unit: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
    """For each query the places of the `beam` nearest vectors found, nearest first, padded with -1."""
    entry, n, all_rows = _descend(unit, layers, queries), len(queries), np.arange(len(queries))
    found, score = np.full((n, beam), -1), np.full((n, beam), -np.inf, np.float32)
    done, seen = np.ones((n, beam), bool), np.zeros((n, len(unit)), bool)
    found[:, 0], score[:, 0], done[:, 0] = entry, np.einsum("qd,qd->q", queries, unit[entry]), False
    seen[all_rows, entry] = True
    active = all_rows
    while len(active):
        step = (~done[active]).argmax(axis=1)
        done[active, step] = True
        near = layers[0][found[active, step]]
        fresh = (near >= 0) & ~seen[active[:, None], near]
        rows, columns = np.nonzero(fresh)
        seen[active[rows], near[rows, columns]] = True
        value = np.full(near.shape, -np.inf, np.float32)
        value[rows, columns] = np.einsum("id,id->i", queries[active[rows]], unit[near[rows, columns]])
        scores = np.hstack([score[active], value])
        order = np.argsort(-scores, axis=1, kind="stable")[:, :beam]
        score[active] = np.take_along_axis(scores, order, 1)
        found[active] = np.take_along_axis(np.hstack([found[active], np.where(fresh, near, -1)]), order, 1)
        done[active] = np.take_along_axis(np.hstack([done[active], ~fresh]), order, 1)
        active = active[~done[active].all(axis=1)]
    return found


def search_shard(queries: pd.DataFrame, graph: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k nearest that one shard's graph finds for each of a block of queries, with cosines in double precision."""
    columns = ["query_id", "vec_id", "score"]
    if queries.empty or graph.empty:
        return pd.DataFrame({"query_id": np.array([], np.int64), "vec_id": np.array([], np.int64), "score": np.array([], float)})
    stored = graph.iloc[0]
    ids, width = np.asarray(stored["ids"]), int(stored["width"])
    vectors = np.asarray(stored["vectors"], np.float64).reshape(-1, width)
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    unit, layers, flat, at = (vectors / norms[:, None]).astype(np.float32), [], np.asarray(stored["links"]), 0
    for layer, size in enumerate(stored["sizes"]):
        most = LINKS * (1 if layer else 2)
        layers.append(flat[at : at + size * most].reshape(size, most))
        at += size * most
    asked = np.stack(queries["vector"].to_numpy()).astype(np.float64)
    lengths = np.sqrt((asked * asked).sum(axis=1))
    towards = (asked / lengths[:, None]).astype(np.float32)
    found = np.vstack([search_graph(unit, layers, towards[i : i + TOGETHER])[:, : 4 * k + 1] for i in range(0, len(asked), TOGETHER)])
    rows, places = np.nonzero(found >= 0)
    near = found[rows, places]
    score = (asked[rows] * vectors[near]).sum(axis=1) / (lengths[rows] * norms[near])
    result = pd.DataFrame({"query_id": queries["vec_id"].to_numpy()[rows], "vec_id": ids[near], "score": score})
    result = result[result["query_id"] != result["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return result.groupby("query_id").head(k)[columns]


def usable_vectors(table: DataFrame, k: int) -> DataFrame:
    """(vec_id, vector, width, copy) of the rows that can take part, one for each id.

    Vectors that are null, zero or hold null or non-finite components take no part, nor do null ids. Of rows that share
    an id the least vector counts. `copy` numbers equal vectors by id: from k + 2 on, none can be among the k nearest.
    """
    vector = F.col("vector").cast("array<double>")
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(vector, lambda x: x != 0)
    rows = table.where(sound & F.col("vec_id").isNotNull()).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    copies = rows.withColumn("copy", F.row_number().over(Window.partitionBy("vector").orderBy("vec_id")))
    return copies.select("vec_id", "vector", F.size("vector").alias("width"), "copy")


def _numbers(n: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))


def nearest(table: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest of each query row of (vec_id, vector), ties to the smaller id.

    Only vectors of one width are compared. An empty table or one without queries gives an empty result.
    """
    rows = cut_lineage(usable_vectors(table, k))
    values = rows.agg(F.sum("width").alias("all"), F.sum(F.when(is_query, F.col("width"))).alias("asked")).first()
    shards, blocks = ((n or 0) // SHARD_VALUES + 1 for n in values)
    indexed = rows.where(F.col("copy") <= k + 1).withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
    graphs = cut_lineage(indexed.groupBy("width", "shard").applyInPandas(build_graph, _GRAPH))
    asked = rows.where(is_query).withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(blocks)))
    asked = asked.select("vec_id", "vector", "width", "block", F.explode(_numbers(shards)).alias("shard"))
    graphs = graphs.withColumn("block", F.explode(_numbers(blocks)))
    keys = ["width", "shard", "block"]
    found = asked.groupBy(*keys).cogroup(graphs.groupBy(*keys)).applyInPandas(
        lambda queries, graph: search_shard(queries, graph, k), "query_id long, vec_id long, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    table = read_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(table, F.col("vec_id") % 50 == 0)
