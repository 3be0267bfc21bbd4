"""Approximate nearest neighbours over learned partitions.

On a bounded sample, the graph of nearest neighbours is cut into partitions of equal size
that keep neighbours together, and a small softmax classifier learns which partitions hold
a vector's neighbours. The classifier then places every row of the table in its most
probable partition, and sends each query to its several most probable ones, where exact
distances rank what it finds. How many partitions a query visits is set by the sample: as
many as held-out vectors need to reach the wanted recall.

Distances are Euclidean, in double precision, between vectors of the same length. Missing,
empty, all-zero and non-finite vectors take no part. Small tables get one partition, which
makes the search exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldlens.llm.vectors import best, search_blocks, usable


@dataclass(frozen=True)
class Settings:
    """``sample`` bounds the vectors that the partitions and the classifier are fitted on."""

    sample: int = 6000
    partitions: int = 32
    neighbours: int = 10
    recall: float = 0.96
    seed: int = 11


@dataclass(frozen=True)
class Router:
    """Softmax weights of a classifier over partitions, and how many to visit."""

    weights: np.ndarray  # (length + 1) x partitions
    visits: int

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """Partitions by falling probability, for each vector."""
        return np.argsort(-_scores(vectors, self.weights), axis=1, kind="stable")


def _scores(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    unit = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    return unit @ weights[:-1] + weights[-1]


def _nearest(vectors: np.ndarray, k: int) -> np.ndarray:
    """Row numbers of each vector's ``k`` nearest others."""
    lengths, out = (vectors * vectors).sum(1), []
    for at in range(0, len(vectors), 512):
        part = vectors[at : at + 512]
        square = lengths - 2 * (part @ vectors.T)
        square[np.arange(len(part)), np.arange(at, at + len(part))] = np.inf
        out.append(np.argpartition(square, k, axis=1)[:, :k])
    return np.concatenate(out)


def cut_graph(vectors: np.ndarray, near: np.ndarray, parts: int, sweeps: int = 12) -> np.ndarray:
    """Balanced parts of a neighbour graph with few edges between them.

    Halving along the widest direction gives equal parts; then vertices move to the part
    where most of their neighbours are, best gains first, while sizes stay within a
    twentieth of equal.
    """
    groups = [np.arange(len(vectors))]
    while len(groups) < parts:
        halves = []
        for group in groups:
            centred = vectors[group] - vectors[group].mean(0)
            axis = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            order = group[np.argsort(centred @ axis, kind="stable")]
            halves += [order[: len(order) // 2], order[len(order) // 2 :]]
        groups = halves
    part = np.empty(len(vectors), int)
    for i, group in enumerate(groups):
        part[group] = i
    most, least = int(len(vectors) / len(groups) * 1.05) + 1, int(len(vectors) / len(groups) * 0.95)
    rows = np.arange(len(vectors))
    for _ in range(sweeps):
        ties = np.zeros((len(vectors), len(groups)))
        np.add.at(ties, (rows[:, None], part[near]), 1)
        np.add.at(ties, (near, part[:, None]), 1)
        gain = ties.max(1) - ties[rows, part]
        sizes = np.bincount(part, minlength=len(groups))
        for i in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())]:
            to = ties[i].argmax()
            if sizes[to] < most and sizes[part[i]] > least:
                sizes[part[i]] -= 1
                sizes[to] += 1
                part[i] = to
    return part


def fit_router(vectors: np.ndarray, settings: Settings) -> Router:
    """Partition a sample's neighbour graph and learn to find a vector's neighbours in it."""
    parts = 1 << max(0, int(np.log2(min(settings.partitions, max(len(vectors) // 100, 1)))))
    if parts == 1:
        return Router(np.zeros((vectors.shape[1] + 1, 1)), 1)
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    near = _nearest(vectors, settings.neighbours)
    part = cut_graph(vectors, near, parts)
    wanted = np.zeros((len(vectors), parts))
    np.add.at(wanted, (np.arange(len(vectors))[:, None], part[near]), 1 / (2 * near.shape[1]))
    wanted[np.arange(len(vectors)), part] += 0.5
    held = np.arange(len(vectors)) % 5 == 0
    x, y = np.hstack([vectors, np.ones((len(vectors), 1))]), wanted
    weights, speed = np.zeros((x.shape[1], parts)), np.zeros((x.shape[1], parts))
    for _ in range(300):
        s = x[~held] @ weights
        p = np.exp(s - s.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        speed = 0.9 * speed - 20.0 * (x[~held].T @ (p - y[~held])) / (~held).sum() - 1e-4 * weights
        weights += speed
    # Rows are stored where the classifier puts them, so recall is counted there too.
    order = np.argsort(-(x @ weights), axis=1, kind="stable")
    place = np.argsort(order, axis=1)  # of each partition in a vector's order
    visit = np.take_along_axis(place[held], order[near[held], 0], axis=1)
    recall = np.array([(visit < v).mean() for v in range(1, parts + 1)])
    return Router(weights, int(np.argmax(recall >= settings.recall)) + 1)


def nearest_by_distance(k: int):
    """A block search for the ``k`` smallest exact Euclidean distances."""

    def search(query_ids, queries, ids, vectors):
        lengths, out = (vectors * vectors).sum(1), []
        for query_id, query in zip(query_ids, queries):
            # Estimates choose with a margin; the differences themselves then decide.
            rough = lengths - 2 * (vectors @ query)
            some = np.flatnonzero(ids != query_id)
            if len(some) > k:
                limit = np.partition(rough[some], k - 1)[k - 1]
                some = some[rough[some] <= limit + 1e-9 * (abs(limit) + lengths[some] + query @ query)]
            exact = np.sqrt(((vectors[some] - query) ** 2).sum(1))
            keep = np.lexsort((ids[some], exact))[:k]
            out.append((np.full(len(keep), query_id), ids[some][keep], exact[keep]))
        return tuple(map(np.concatenate, zip(*out)))

    return search


def nearest_neighbours(df: DataFrame, is_query: Column, k: int = 10, settings: Settings = Settings(),
                       key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` nearest that each query finds."""

    def usable_rows(rows: DataFrame) -> DataFrame:
        return usable(rows, key, vector).where(F.exists("vector", lambda x: x != 0))

    rows = usable_rows(df)
    sizes = rows.groupBy(F.size("vector").alias("length")).count().collect()  # one row for each vector length
    if not sizes:
        return df.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length, total = max((r["count"], r["length"]) for r in sizes)[1], max(r["count"] for r in sizes)
    share = int(min(settings.sample / total, 1.0) * (1 << 30))
    chosen = rows.where((F.size("vector") == length) & (F.pmod(F.xxhash64("id", F.lit(settings.seed)), F.lit(1 << 30)) < share))

    def task(sample: pd.DataFrame) -> pd.DataFrame:
        router = fit_router(np.stack(sample.sort_values("id")["vector"]), settings)
        return pd.DataFrame({"weights": [router.weights.tobytes()], "parts": [router.weights.shape[1]], "visits": [router.visits]})

    fitted = chosen.groupBy(F.lit("sample")).applyInPandas(task, "weights binary, parts int, visits int").collect()
    weights = np.frombuffer(fitted[0]["weights"]).reshape(-1, fitted[0]["parts"]) if fitted else np.zeros((length + 1, 1))
    router = df.sparkSession.sparkContext.broadcast(Router(weights, fitted[0]["visits"] if fitted else 1))

    def cells(visits: int):
        @F.pandas_udf(T.ArrayType(T.IntegerType()))
        def route(vectors: pd.Series) -> pd.Series:
            found = pd.Series([[-len(v)] for v in vectors], index=vectors.index, dtype=object)  # other lengths: a cell of their own
            fits = np.array([len(v) == len(router.value.weights) - 1 for v in vectors])
            if fits.any():
                order = router.value.order(np.stack(vectors[fits]))[:, :visits]
                found[fits] = pd.Series(list(order), index=found.index[fits], dtype=object)
            return found

        return route

    def placed(rows: DataFrame, visits: int) -> DataFrame:
        return rows.select("id", "vector", F.explode(cells(visits)("vector")).alias("cell"))

    queries = usable_rows(df.where(is_query)).dropDuplicates(["id"])
    found = search_blocks(placed(queries, router.value.visits), placed(rows, 1), nearest_by_distance(k), "double")
    return best(found, F.asc("score"), k)
