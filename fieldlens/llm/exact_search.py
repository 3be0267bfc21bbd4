"""Exact top-k by inner product over integer vectors, with a pivot table.

Distances from every vector to many pivots are computed once per block. By the triangle
inequality each pivot bounds a candidate's distance to a query from below, and so their
inner product from above. Candidates are evaluated in the order of their best bound until
the next bound cannot beat the k-th best score, so nothing that belongs to the result is
missed. Scores are exact 64-bit integers.

Vectors are compared with those of the same length. Rows without an id or with a missing,
empty or non-finite vector take no part. Repeated rows each count.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.vectors import best, search_blocks, usable

PIVOTS = 48
STEP = 512


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    square = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(square, 0))


def top_products(k: int, scale: float):
    """A block search for the ``k`` highest inner products of floor(scale * x)."""

    def search(query_ids, queries, ids, vectors):
        queries, vectors = np.floor(queries * scale), np.floor(vectors * scale)
        exact_q, exact_v = queries.astype(np.int64), vectors.astype(np.int64)
        pivots = vectors[np.linspace(0, len(vectors) - 1, min(PIVOTS, len(vectors))).astype(int)]
        table, near = _distances(vectors, pivots), _distances(queries, pivots)
        lengths, out = (vectors * vectors).sum(1), []
        for i, query in enumerate(queries):
            apart = np.abs(table - near[i]).max(axis=1)
            size = query @ query
            # Rounding of the distances may not push a bound below the true product.
            slack = 1 + 1e-6 * (size + lengths)
            bound = (size + lengths - apart * apart) / 2 + slack
            order = np.argsort(-bound)
            found, scores = np.zeros(0, int), np.zeros(0, np.int64)
            for at in range(0, len(order), STEP):
                if len(found) >= k and bound[order[at]] < scores[-1]:
                    break
                some = order[at : at + STEP]
                some = some[ids[some] != query_ids[i]]
                found, scores = np.append(found, some), np.append(scores, exact_v[some] @ exact_q[i])
                keep = np.lexsort((ids[found], -scores))[:k]
                found, scores = found[keep], scores[keep]
            out.append((np.full(len(found), query_ids[i]), ids[found], scores))
        return tuple(map(np.concatenate, zip(*out)))

    return search


def top_by_product(df: DataFrame, is_query: Column, k: int = 10, scale: float = 1024.0,
                   key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score) of each query's ``k`` highest integer products."""
    rows = usable(df, key, vector).withColumn("cell", F.size("vector"))
    queries = usable(df.where(is_query), key, vector).withColumn("cell", F.size("vector")).dropDuplicates(["id"])
    return best(search_blocks(queries, rows, top_products(k, scale), "long"), F.desc("score"), k)
