"""A Merkle manifest of a dataset, of which only every tenth level is stored.

Each row has a digest. The rows of one part (a language, a shard, a date) are the leaves of
a tree: while several nodes remain, every two consecutive ones become the digest of both.
The parts' roots, in the order of the parts, make a tree of their own, whose root stands for
the dataset.

Building keeps the leaves and every ``height``-th level above them. A proof needs the nodes
between as well. So each aligned subtree is computed again from its stored lowest nodes, when
these are proven, and dropped after its siblings have been read off. A task holds one subtree
of at most 2 ** height leaves, and no part needs to fit anywhere.

A proof is a list of steps from leaf to root. A step is the text whose digest is the next
node, with ``*`` in the place of the node below.

Rows of one part are ordered by a column, then by digest, missing values first. Equal rows
are leaves of their own. The missing part comes first; the others follow by their bytes.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.repeats import written
from fieldlens.operators.relational import global_row_number

HEIGHT = 10
SMALL_SIDE = 1_000_000  # parts whose figures are sent to every executor; those of more are joined by a shuffle


def record_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of the fields, each with its length in bytes, so that no two records read alike."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def proof_siblings(proof: Column) -> Column:
    """The digests beside the way from a leaf to the root, in order, as one text."""
    return F.replace(F.array_join(proof, ""), F.lit("*"), F.lit(""))


def root_from(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to; another leaf than the proven one leads elsewhere."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.replace(step, F.lit("*"), node), 256))


def subtree(nodes: list[str], levels: int | None) -> list[list[str]]:
    """``nodes`` and the levels above them: so many, or up to a single node."""
    out = [nodes]
    while len(out[-1]) > 1 if levels is None else len(out) <= levels:
        below = out[-1]
        out.append([sha256("".join(below[i : i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return out


def steps(levels: list[list[str]], place: int) -> list[str]:
    """The proof steps of one of the lowest nodes within its subtree."""
    out = []
    for level in levels[:-1]:
        if place % 2:
            out.append(level[place - 1] + "*")
        else:
            out.append("*" + "".join(level[place + 1 : place + 2]))
        place //= 2
    return out


def _subtree(block: pa.Table, height: int) -> list[list[str]]:
    """The levels of one aligned block; a tree that fits one block is followed up to its root."""
    whole = block["n"][0].as_py() <= 1 << height
    return subtree(block["digest"].to_pylist(), None if whole else height)


def stored_levels(leaves: DataFrame, height: int) -> list[DataFrame]:
    """The stored levels of the trees with leaves (tree, place, n, digest), from below.

    ``n`` is the number of nodes that the tree has on the level. The last level has one node
    of each tree, its root.
    """

    def top(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        root = _subtree(table, height)[-1][0]
        return table.slice(0, 1).select(["tree", "block", "n"]).append_column("digest", pa.array([root]))

    stored, most = [leaves], leaves.agg(F.max("n")).first()[0] or 0
    while most > 1:
        nodes = stored[-1].select("tree", F.shiftright("place", height).alias("block"), "place", "n", "digest")
        above = nodes.groupBy("tree", "block").applyInArrow(top, "tree string, block long, n long, digest string")
        fewer = F.shiftright(F.col("n") + ((1 << height) - 1), height)
        stored.append(written(above.select("tree", F.col("block").alias("place"), fewer.alias("n"), "digest"), "manifest-level"))
        most = (most + (1 << height) - 1) >> height
    return stored


def with_proofs(stored: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """The leaves with ``proof``; ``above`` (tree, proof) has the steps from each tree's root on."""
    proven = above.withColumn("place", F.lit(0).cast("long"))
    for nodes in reversed(stored[:-1]):
        schema = nodes.withColumn("proof", F.lit(None).cast("array<string>")).schema

        def extend(block: pa.Table, top: pa.Table) -> pa.Table:
            block = block.sort_by("place")
            levels = _subtree(block, height)
            further = top["proof"][0].as_py()
            proofs = [steps(levels, place) + further for place in range(len(block))]
            return block.drop_columns("block").append_column("proof", pa.array(proofs, pa.list_(pa.string())))

        tops = proven.select("tree", F.col("place").alias("block"), "proof")
        proven = nodes.withColumn("block", F.shiftright("place", height)).groupBy("tree", "block").cogroup(tops.groupBy("tree", "block")).applyInArrow(extend, schema)
    if len(stored) == 1:  # every tree is a single leaf
        proven = stored[0].join(above, "tree")
    return proven


def _beside(rows: DataFrame, trees: DataFrame) -> DataFrame:
    """The rows with the columns that ``trees`` has for their tree, however large a tree is."""
    return rows.join(F.broadcast(trees) if trees.count() <= SMALL_SIDE else trees, "tree")


def _placed(rows: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The rows with their place in their tree, from 0, and the tree's number of rows."""
    numbered = global_row_number(rows, order, partition_by=["tree"], name="place").withColumn("place", F.col("place") - 1)
    numbered = written(numbered, "manifest-leaves")
    return _beside(numbered, numbered.groupBy("tree").agg(F.count(F.lit(1)).alias("n")))


def manifest(rows: DataFrame, part: str, order: str, digest: str, height: int = HEIGHT) -> DataFrame:
    """``rows`` with ``subroot`` (of their part), ``root`` (of all rows) and ``proof``."""
    inside = F.struct(*rows.columns).alias("record")
    tree = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(digest).alias("digest"), inside)
    trees = stored_levels(_placed(leaves, [F.col(f"record.{order}"), F.col("digest")]), height)
    subroots = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("part"), "digest")
    parts = stored_levels(_placed(subroots, [F.col("part")]), height)
    whole = parts[-1].select("tree", F.col("digest").alias("root"))
    ways = with_proofs(parts, whole.select("tree", F.array().cast("array<string>").alias("proof")), height)
    ways = written(ways.join(whole, "tree").select(F.col("part").alias("tree"), F.col("digest").alias("subroot"), "root", "proof"), "manifest-parts")
    proven = with_proofs(trees, ways.select("tree", "proof"), height)
    return _beside(proven, ways.drop("proof")).select("record.*", "subroot", "root", "proof")
