"""The prefix trie of conversations: which openings they share, and what that saves.

A node is a distinct sequence of first turns; the root is the empty one. Conversations are
sorted by their turns and dealt into shards by ranges. Where two shards meet, only the nodes
on the common path of the two conversations at the border can reach into both. These nodes
are the skeleton, a small trie that every task gets. All other nodes lie in one shard, which
finishes them in one pass over its sorted conversations. Skeleton nodes get partial counts
from each shard, which are then combined.

Turns are compared by 128-bit fingerprints of role and text, missing ones counting as empty.
Turns are ordered by number, missing numbers first, then by role and text. Turns without a
conversation are left out. No conversations give no nodes, not even a root. One conversation
must fit a task, as fingerprints: about 40 bytes a turn.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.operators.relational import materialize

MARK = 32  # characters of a turn's fingerprint
SHARD_TURNS = 500_000  # a larger input gets more shards than the session has shuffle partitions
BATCH = 20_000

NODES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
# Of a skeleton node: its number, its own text's length, and the ids that end there, in this shard.
SHARE = "node int, above int, length long, ends string, shard int"
_TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
_SCHEMA = pa.schema([(name, _TYPES[kind]) for name, kind in (f.split() for f in f"{NODES}, {SHARE}".split(", "))])


def conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, turns) from rows (conv_id, turn, role, text): ordered fingerprints and text lengths."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    mark = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    listed = F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), mark.alias("mark"), F.length(text).cast("long").alias("length"))))
    return turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(listed.alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["mark"].alias("mark"), t["length"].alias("length"))).alias("turns")
    )


class Skeleton:
    """The nodes that several shards may share, numbered so that parents come first."""

    def __init__(self, borders: list[tuple[str, str]]):
        self.children: dict[tuple[int, str], int] = {}
        self.parents, self.depths = [-1], [0]
        for left, right in borders:
            node = 0
            for i in range(0, min(len(left), len(right)), MARK):
                mark = left[i : i + MARK]
                if mark != right[i : i + MARK]:
                    break
                if (node, mark) not in self.children:
                    self.children[node, mark] = len(self.parents)
                    self.parents.append(node)
                    self.depths.append(self.depths[node] + 1)
                node = self.children[node, mark]


class _Node:
    __slots__ = ("parent", "depth", "length", "known", "first", "convs", "children", "leaves", "saved", "ends")

    def __init__(self, parent: _Node | None, length: int, known: int | None):
        self.parent, self.length, self.known = parent, length, known
        self.depth = parent.depth + 1 if parent else 0
        self.first, self.convs, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.ends = sha256() if known is None else []


def shard_nodes(rows: Iterator[tuple[str, int, list[int]]], skeleton: Skeleton) -> Iterator[list[tuple]]:
    """Rows (NODES, SHARE without the shard), given a shard's (path, conv_id, lengths) sorted by path and id."""
    stack, marks, done, shared = [_Node(None, 0, 0)], [], [], []

    def close() -> None:
        node = stack.pop()
        up = node.parent
        if up:
            up.convs += node.convs
            up.first = node.first if up.first is None else min(up.first, node.first)
        if node.known is not None:
            shared.append(node)
            return
        node.leaves = node.leaves or 1
        node.saved += (node.convs - 1) * node.length
        up.children, up.leaves, up.saved = up.children + 1, up.leaves + node.leaves, up.saved + node.saved
        done.append(node)

    def finished() -> list[tuple]:
        out = [(n.first, n.depth, None if n.parent.known is not None else n.parent.first, n.convs, n.children, n.leaves, n.saved,
                n.ends.hexdigest(), None, n.parent.known, n.length, None) for n in done]
        done.clear()
        return out

    for path, conv_id, lengths in rows:
        new = [path[i : i + MARK] for i in range(0, len(path), MARK)]
        same = next((i for i, (a, b) in enumerate(zip(marks, new)) if a != b), min(len(marks), len(new)))
        while len(stack) > same + 1:
            close()
        if len(done) >= BATCH and stack[-1].known is not None:  # no open node is a parent of these
            yield finished()
        for mark, length in zip(new[same:], lengths[same:]):
            up = stack[-1]
            stack.append(_Node(up, length, None if up.known is None else skeleton.children.get((up.known, mark))))
        end = stack[-1]
        if end.known is None:
            end.ends.update(f",{conv_id}".encode() if end.convs else str(conv_id).encode())
        else:
            end.ends.append(str(conv_id))
        end.convs += 1
        end.first = conv_id if end.first is None else min(end.first, conv_id)
        marks = new
    while stack:
        close()
    yield finished()
    yield [(n.first, n.depth, None, n.convs, n.children, n.leaves, n.saved, None, n.known, None, n.length, ",".join(n.ends) or None)
           for n in shared if n.convs]


def _ends(shares: DataFrame) -> DataFrame:
    """(node, ends_sha256): the digest of a node's ends, read in the order of the shards, a piece at a time."""

    def digests(batches):
        node, found = None, None
        for batch in batches:
            for number, piece in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()):
                if number != node:
                    if found:
                        yield pa.RecordBatch.from_pydict({"node": pa.array([node], pa.int32()), "ends_sha256": [found.hexdigest()]})
                    node, found = number, sha256(piece.encode())
                else:
                    found.update(f",{piece}".encode())
        if found:
            yield pa.RecordBatch.from_pydict({"node": pa.array([node], pa.int32()), "ends_sha256": [found.hexdigest()]})

    pieces = shares.where("ends IS NOT NULL").select("node", "shard", "ends")
    return pieces.repartition("node").sortWithinPartitions("node", "shard").mapInArrow(digests, "node int, ends_sha256 string")


def _combined(shares: DataFrame, skeleton: Skeleton) -> DataFrame:
    """The finished skeleton nodes (node, NODES)."""
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    found = {r["node"]: r.asDict() for r in shares.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.max("length").alias("length"), *sums).collect()}
    for number in sorted(found, reverse=True):  # children before their parents
        node, up = found[number], found.get(skeleton.parents[number])
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["length"]
        node["parent_conv_id"] = up and up["conv_id"]
        if up:
            up["n_children"] += 1
            up["n_leaves"] += node["n_leaves"]
            up["saved_tokens"] += node["saved_tokens"]
    columns = ["node", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    rows = [(*(found[n][c] for c in columns), skeleton.depths[n]) for n in found]
    nodes = shares.sparkSession.createDataFrame(rows, "node int, " + ", ".join(f"{c} long" for c in [*columns[1:], "depth"]))
    return nodes.join(_ends(shares), "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)))


def prefix_trie(convs: DataFrame) -> DataFrame:
    """All nodes of the trie of ``convs`` (conv_id, turns), as made by ``conversations``.

    Per node: ``conv_id``, its smallest conversation; ``depth``; ``parent_conv_id``; ``n_convs``
    that start with it; ``n_children``; ``n_leaves`` below it or itself; ``saved_tokens``, the
    characters that its subtree saves if each node's last text is kept once; ``ends_sha256``
    of the ids of the conversations that end at it, ascending.
    """
    spark = convs.sparkSession
    turns = convs.agg(F.sum(F.size("turns"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), turns // SHARD_TURNS + 1)
    paths = convs.select(F.array_join("turns.mark", "").alias("path"), "conv_id", F.col("turns.length").alias("lengths"))
    # The checkpoint pins each conversation to its shard.
    ranged = materialize(paths.repartitionByRange(shards, "path", "conv_id").sortWithinPartitions("path", "conv_id").withColumn("shard", F.spark_partition_id()))
    ends = ranged.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).orderBy("shard").collect()
    skeleton = Skeleton([(a["last"], b["first"]) for a, b in pairwise(ends)])
    sent = spark.sparkContext.broadcast(skeleton)

    def task(batches):
        shard = None

        def rows():
            nonlocal shard
            for batch in batches:
                if len(batch):
                    shard = batch["shard"][0].as_py()
                    yield from zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist(), batch["lengths"].to_pylist())

        for some in shard_nodes(rows(), sent.value):
            if some:
                yield pa.RecordBatch.from_pydict(dict(zip(_SCHEMA.names, [*map(list, zip(*some)), [shard] * len(some)])), schema=_SCHEMA)

    found = materialize(ranged.sortWithinPartitions("path", "conv_id").mapInArrow(task, f"{NODES}, {SHARE}"))
    names = [f.split()[0] for f in NODES.split(", ")]
    combined = materialize(_combined(found.where("node IS NOT NULL"), skeleton))
    tops = F.broadcast(combined.select(F.col("node").alias("above"), F.col("conv_id").alias("top")))  # at most (shards x depth) rows
    local = found.where("node IS NULL").join(tops, "above", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "top"))
    return local.select(*names).union(combined.select(*names))
