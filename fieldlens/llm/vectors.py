"""Searching a stated set of query vectors against all vectors, block by block.

Queries and candidates that belong to the same cell meet in a grid: a cell's candidates
are dealt to blocks of bounded size, its queries likewise, and one task works on one pair
of blocks. A cell of any size, also one that holds most rows, is so spread over tasks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES_PER_BLOCK, QUERIES_PER_BLOCK = 8192, 2048

Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(df: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vector as doubles) of the rows with an id and only finite components."""
    v = F.col(vector).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return df.select(F.col(key).alias("id"), v.alias("vector")).where(F.col("id").isNotNull() & (F.size("vector") > 0) & finite)


def _dealt(df: DataFrame, other: DataFrame, own: str, theirs: str, size: int, other_size: int) -> DataFrame:
    """``df`` with its own block number, once for each block of the other side's cell."""

    def blocks(side: DataFrame, rows: int, name: str) -> DataFrame:
        return side.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / rows).cast("int").alias(name))

    counted = df.join(blocks(df, size, "n_own"), "cell").join(blocks(other, other_size, "n_theirs"), "cell")
    return counted.select(
        "cell", "id", "vector",
        F.pmod(F.xxhash64("id", F.lit("block")), F.col("n_own")).cast("int").alias(own),
        F.explode(F.sequence(F.lit(0), F.col("n_theirs") - 1)).alias(theirs),
    )


def search_blocks(queries: DataFrame, candidates: DataFrame, search: Search, score_type: str) -> DataFrame:
    """(query_id, vec_id, score) found by ``search`` in every pair of blocks.

    Both sides have the columns cell, id and vector. ``search`` gets query ids and matrix,
    candidate ids and matrix, and returns three arrays of equal length.
    """
    left = _dealt(queries, candidates, "q", "c", QUERIES_PER_BLOCK, CANDIDATES_PER_BLOCK)
    right = _dealt(candidates, queries, "c", "q", CANDIDATES_PER_BLOCK, QUERIES_PER_BLOCK)

    def task(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if not len(a) or not len(b):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        a, b = a.sort_values("id"), b.sort_values("id")
        found = search(a["id"].to_numpy(), np.stack(a["vector"]), b["id"].to_numpy(), np.stack(b["vector"]))
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found)))

    keys = ("cell", "q", "c")
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(task, f"query_id long, vec_id long, score {score_type}")


def best(found: DataFrame, order: Column, k: int) -> DataFrame:
    """The first ``k`` of each query in ``order``, ties to the smaller vec_id, ranked from 1."""
    w = Window.partitionBy("query_id").orderBy(order, "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
