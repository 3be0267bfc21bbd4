"""Joining documents on the Jaccard similarity of their word n-grams, exactly.

Two sets are linked when they have enough n-grams in common, which is a count: at least T
of the inverted lists of one document's n-grams must hold the other. The search for such
documents (DivideSkip) counts the short lists first, and the long ones only where a document
could still reach T. At most T - 1 lists count as long, so a document that reaches T is in a
short list too.

One index over all documents would not fit a machine, so documents meet in blocks:

1. The range of hashes is cut into more parts than two linked sets of one size can differ
   in. Linked sets then agree in a whole part. Documents that share the fingerprint of a
   part, directly or through others, form a cluster. Parts that hold nothing but n-grams of
   widely shared passages say little, and only count where no other part could agree.
2. Small clusters are dealt into blocks. A large one is cut into pieces. Each piece is
   searched together with the first one, and then the documents that are still outside
   the cluster's largest group ask every piece.

Only documents of one cluster are compared. Those of its largest group leave the asking to
the others, so the work on a large group of edited copies stays near its size.

Missing texts count as empty. Documents without words have an empty set and are linked with
nothing. Rows that repeat an id are one document with several texts. Rows without an id have
no component.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.components import connected_components
from fieldlens.llm.fingerprints import Runs, mix, utf8, word_hashes
from fieldlens.llm.repeats import written

SMALL_SIDE = 2_000_000  # ids that are sent to every executor; more are joined by a shuffle
# What this share of a sample's documents has in common is treated apart, which saves work and changes no result.
SAMPLE, COMMON_SHARE = 0.01, 0.001
PARTS_PER_TASK, DOCUMENTS_AT_ONCE = 500_000, 2_000
FIRST_PARTS = 8  # lowest parts of a document, by which most similar ones meet


@dataclass(frozen=True)
class Settings:
    """``block`` is the number of n-grams that one task holds."""

    words: int = 4
    percent: int = 85
    block: int = 1_000_000


def word_ngrams(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct fingerprints of all runs of ``words`` words; a shorter text is one run."""
    found = word_hashes(utf8(text).lower())
    return np.unique(Runs(found).windows(min(words, len(found)))) if len(found) else found


def set_key(items: np.ndarray) -> str | None:
    """128 bits that tell a set from others; an empty one has none."""
    if not len(items):
        return None
    return f"{int(mix(items).sum(dtype=np.uint64)):x}:{int(np.bitwise_xor.reduce(mix(items + np.uint64(1)))):x}"


def size_classes(percent: int, most: int = 1 << 40) -> np.ndarray:
    """The largest size of each class. Linked sets lie in one class or in neighbouring ones."""
    tops = [1]
    while tops[-1] < most:
        tops.append(max(tops[-1] + 1, tops[-1] * 100 // percent))
    return np.array(tops)


@lru_cache(1024)
def _cuts(parts: int, kind: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the range of hashes is cut into parts, and what tells the parts of one size class from all others."""
    return np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts), mix(np.arange(parts, dtype=np.uint64) + np.uint64(kind << 32))


def part_fingerprints(items: np.ndarray, classes: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """Fingerprints of parts of a sorted set, as of its own size class and of the next.

    Linked sets differ in a bounded number of parts. If each names one part more than that, the
    first ones in an order that is the same for all sets, they name one in common. Parts that
    tell something come first in this order.
    """
    n = len(items)
    largest = n * 100 // percent  # set that can be linked with this one
    if largest <= n:  # too small for any set but an equal one
        return np.zeros(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(items), dtype=np.uint64)])
    telling = np.concatenate([[0], np.cumsum(common[np.searchsorted(common, items).clip(max=len(common) - 1)] != items)])
    own, out = int(np.searchsorted(classes, n)), []
    for kind in (own, own + 1):
        top = int(classes[kind])
        differing = 2 * top * (100 - percent) // (100 + percent)
        edges, salts = _cuts(differing + 4 + differing // 10, kind)
        ends = np.concatenate([[0], np.searchsorted(items, edges), [n]])
        found = mix((sums[ends[1:]] - sums[ends[:-1]]) ^ salts) >> np.uint64(1)
        found |= (telling[ends[1:]] == telling[ends[:-1]]).astype(np.uint64) << np.uint64(63)
        found.sort()
        out.append(found[: (n + min(top, largest)) * (100 - percent) // (100 + percent) + 1])
    return np.concatenate(out)


def _ngrams(settings: Settings):
    """Column function: the set of a text."""

    @F.pandas_udf("array<long>")
    def items(texts: pd.Series) -> pd.Series:
        return pd.Series([word_ngrams(t, settings.words).view(np.int64) for t in texts], dtype=object)

    return items


def _common(some: DataFrame) -> np.ndarray:
    """Sorted n-grams that many documents (id, items) of a sample have; 0 is always among them.

    A document has few n-grams for its size, so there are at most (mean size / COMMON_SHARE).
    """
    least = max(3, int(some.count() * COMMON_SHARE))
    often = some.select(F.explode("items").alias("value")).groupBy("value").count().where(F.col("count") >= least)
    return np.unique(np.array([0, *(r.value for r in often.collect())], np.int64).view(np.uint64))


def _described(source: DataFrame, settings: Settings) -> DataFrame:
    """(id, size, key, parts): each text's set by size, fingerprint and fingerprints of parts (8 bytes each)."""
    classes = size_classes(settings.percent)
    common = _common(source.sample(SAMPLE, seed=1).select(_ngrams(settings)("text").alias("items")))

    @F.pandas_udf("size long, key string, parts binary")
    def describe(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            items = word_ngrams(text, settings.words)
            rows.append((len(items), set_key(items), part_fingerprints(items, classes, settings.percent, common).tobytes()))
        return pd.DataFrame(rows, columns=["size", "key", "parts"])

    return source.select("id", describe("text").alias("set")).select("id", "set.*")


def first_holders(parts: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, pd.DataFrame]:
    """Distinct parts in order, the smallest id that has each, and pairs (a, b) of the other ids with that one."""
    order = np.argsort(parts)
    parts, ids = parts[order], ids[order]
    starts = np.flatnonzero(np.append(True, parts[1:] != parts[:-1])[: len(parts)])
    first = np.minimum.reduceat(ids, starts) if len(ids) else ids
    of_each = np.repeat(first, np.diff(np.append(starts, len(ids))))
    others = ids != of_each
    return parts[starts], first, pd.DataFrame({"a": ids[others], "b": of_each[others]}).drop_duplicates()


def packed(numbers: np.ndarray) -> bytes:
    """The first bytes of all numbers, then the second ones and so on, which compress well for numbers of like size."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()


def lowest_parts(parts: bytes, most: int) -> bytes:
    """The lowest ``most`` parts of a set; similar sets are likely to have one of them in common."""
    every = np.frombuffer(parts, np.uint64)
    return np.partition(every, most)[:most].tobytes() if len(every) > most else parts


def _meetings(described: DataFrame, most: int | None = None) -> DataFrame:
    """(a, b) for documents that share a part, b being the smallest id known to have it.

    With ``most``, only the lowest parts of each document count.

    There are many parts, and few are shared. Documents that are read together meet at once, so a
    part that very many have is sent once for all of them. Parts travel packed, by slices of
    their range, which takes a fraction of the room of a row for each.
    """
    length = F.octet_length("parts") if most is None else F.least(F.octet_length("parts"), F.lit(8 * most))
    slices = (described.agg(F.sum(length)).first()[0] or 0) // (8 * PARTS_PER_TASK) + 1
    edges = np.array([i * (1 << 64) // slices - (1 << 63) for i in range(1, slices)], np.int64)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in (batch[i : i + DOCUMENTS_AT_ONCE] for batch in batches for i in range(0, len(batch), DOCUMENTS_AT_ONCE)):
            held = some["parts"] if most is None else some["parts"].map(lambda parts: lowest_parts(parts, most))
            parts = np.frombuffer(b"".join(held), np.int64)
            parts, first, pairs = first_holders(parts, np.repeat(some["id"].to_numpy(), held.map(len) // 8))
            ends = [0, *np.searchsorted(parts, edges).tolist(), len(parts)]
            rows = [(i, packed(parts[a:b]), packed(first[a:b])) for i, (a, b) in enumerate(pairwise(ends)) if a < b]
            if len(pairs):  # a negative slice holds pairs that have met
                rows.append((-1 - int(pairs["a"].iloc[0]) % slices, packed(pairs["a"].to_numpy()), packed(pairs["b"].to_numpy())))
            yield pd.DataFrame(rows, columns=["slice", "a", "b"])

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = (np.concatenate([unpacked(data) for data in rows[c]]) for c in ("a", "b"))
        return pd.DataFrame({"a": a, "b": b}) if rows["slice"].iloc[0] < 0 else first_holders(a, b)[2]

    sent = described.select("id", "parts").mapInPandas(send, "slice long, a binary, b binary")
    return sent.groupBy("slice").applyInPandas(meet, "a long, b long").distinct()


def _side(small: DataFrame) -> DataFrame:
    """For a join with texts or sets: sent to every executor unless it is large."""
    return F.broadcast(small) if small.count() <= SMALL_SIDE else small


def _under_first_met(known: DataFrame, met: DataFrame) -> DataFrame:
    """(id, parts) of ``known``, with the smallest id that a document has met in place of its own."""
    first = met.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("first"))
    return known.select("id", "parts").join(_side(first), "id", "left").select(F.coalesce("first", "id").alias("id"), "parts")


def _clusters(known: DataFrame) -> DataFrame:
    """(id, cluster) for documents that share a part, directly or through others.

    Similar documents share many parts, which lie in many slices, and would meet in each of
    them. So they meet by a few parts first. Those that have met then go by one id, and
    only what is left to find out comes from the other parts.
    """
    met = written(_meetings(known, FIRST_PARTS), "first-met")
    return connected_components(met.union(_meetings(_under_first_met(known, met)))).withColumnRenamed("component", "cluster")


def inverted_lists(items: list[np.ndarray], rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct items of the sets at ``rows``, where each one's list starts, and the lists: positions of sets.

    A block has millions of items, and a machine works on several blocks, so each array is
    dropped as soon as the next one is made.
    """
    every = np.concatenate([items[i] for i in rows])
    order = np.argsort(every, kind="stable")
    every = every[order]
    owner = np.repeat(rows.astype(np.int32), [len(items[i]) for i in rows])[order]
    del order
    starts = np.flatnonzero(np.append(True, every[1:] != every[:-1])) if len(every) else np.zeros(0, np.int64)
    return every[starts], starts, owner


def linked(items: list[np.ndarray], groups: np.ndarray, asks: np.ndarray, held: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links (by position) that join the groups of similar sets: of those that ask with those that are held.

    Where every set both asks and is held, one of two linked sets need not ask. Sets of the
    largest group then leave it to all others.
    """
    sizes = np.array([len(x) for x in items])
    label = np.unique(groups, return_inverse=True)[1]
    rows = np.flatnonzero(held)
    if not len(rows):
        return
    values, starts, owner = inverted_lists(items, rows)
    ends = np.append(starts[1:], len(owner))
    members, mutual = np.bincount(label), asks.all() and held.all()

    def counted(lists: np.ndarray) -> np.ndarray:
        """How many of the lists hold each set."""
        return np.bincount(np.concatenate([owner[a:b] for a, b in zip(starts[lists].tolist(), ends[lists].tolist())]), minlength=len(items))

    due = asks.astype(bool)
    while len(waiting := np.flatnonzero(due & (label != members.argmax()) if mutual else due)):
        for asking in waiting.tolist():
            if mutual and label[asking] == members.argmax():
                continue
            due[asking] = False
            mine = items[asking]
            at = np.searchsorted(values, mine).clip(max=len(values) - 1)
            at = at[values[at] == mine]
            least = max(-(-len(mine) * percent // 100), 1)
            if len(at) < least:
                continue
            by_length = at[np.argsort(starts[at] - ends[at], kind="stable")]
            long, short = by_length[: least - 1], by_length[least - 1 :]
            needed = -(-percent * (len(mine) + sizes) // (100 + percent))
            common = counted(short)
            near = (common > 0) & (common + len(long) >= needed) & (label != label[asking])
            if not near.any():
                continue
            if len(long):
                common += counted(long)
            for other in np.flatnonzero(near & (common >= needed)).tolist():
                own, joined = label[asking], label[other]
                if own != joined:
                    label[label == joined] = own
                    members[own] += members[joined]
                    members[joined] = 0
                    yield asking, other


def _searched(rows: DataFrame, settings: Settings) -> DataFrame:
    """Links (a, b) found among the rows (task, cluster, id, grp, asks, held, items) of each task, within each cluster."""

    def search(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["cluster", "id"], ignore_index=True)
        ids, groups, asks, held = (block[c].to_numpy() for c in ("id", "grp", "asks", "held"))
        items, clusters, out = block["items"].tolist(), block["cluster"].to_numpy(), []
        edges = [0, *(np.flatnonzero(clusters[1:] != clusters[:-1]) + 1).tolist(), len(items)]
        for start, end in pairwise(edges):
            some = slice(start, end)
            out += [(ids[start + a], ids[start + b]) for a, b in linked(items[some], groups[some], asks[some], held[some], settings.percent)]
        return pd.DataFrame(out, columns=["a", "b"])

    return rows.select("task", "cluster", "id", "grp", "asks", "held", "items").groupBy("task").applyInPandas(search, "a long, b long")


def _with_items(source: DataFrame, wanted: DataFrame, settings: Settings) -> DataFrame:
    """The rows of ``wanted`` with the sets of their texts."""
    return source.join(_side(wanted), "id").withColumn("items", _ngrams(settings)("text")).drop("text")


def _across(pieces: DataFrame, settings: Settings) -> DataFrame:
    """Links within clusters (cluster, cut, piece, id, size, items) that are cut into pieces."""
    both = pieces.withColumns({"grp": F.col("id"), "asks": F.lit(True), "held": F.lit(True)})
    met = F.when(F.col("piece") == 0, F.sequence(F.lit(1), F.col("cut") - 1)).otherwise(F.array("piece"))
    links = written(_searched(both.withColumn("piece", F.explode(met)).withColumn("task", F.struct("cluster", "piece")), settings), "first-links")
    groups = connected_components(links)
    placed = pieces.join(groups, "id", "left").withColumn("grp", F.coalesce("component", "id")).drop("component")
    largest = placed.groupBy("cluster", "grp").count().groupBy("cluster").agg(F.max_by("grp", "count").alias("largest"))
    outside = written(placed.join(F.broadcast(largest), "cluster").where("grp != largest").drop("largest"), "outside")
    turns = outside.groupBy("cluster").agg(F.ceil(F.sum("size") / settings.block).cast("int").alias("turns"))
    asking = outside.join(F.broadcast(turns), "cluster").withColumns({
        "turn": F.pmod(F.xxhash64("id"), "turns").cast("int"), "piece": F.explode(F.sequence(F.lit(0), F.col("cut") - 1)),
        "asks": F.lit(True), "held": F.lit(False),
    })
    answering = placed.join(F.broadcast(turns), "cluster").withColumns({
        "turn": F.explode(F.sequence(F.lit(0), F.col("turns") - 1)), "asks": F.lit(False), "held": F.lit(True),
    })
    met = asking.unionByName(answering).withColumn("task", F.struct("cluster", "piece", "turn"))
    return links.union(_searched(met, settings))


def similar_groups(docs: DataFrame, key: str = "doc_id", text: Column | None = None, settings: Settings = Settings()) -> DataFrame:
    """(key, n_shingles, component_id) for every row; a component is its smallest id."""
    source = docs.select(F.col(key).alias("id"), (F.col("text") if text is None else text).alias("text"))
    return grouped(source, written(_described(source, settings), "sets"), settings).withColumnRenamed("id", key)


def grouped(source: DataFrame, described: DataFrame, settings: Settings) -> DataFrame:
    """(id, n_shingles, component_id) for texts (id, text), of which those that may be linked share a part.

    ``described`` has each text's (id, size, key, parts): the size of its set, a fingerprint of the
    whole set, and those of its parts (8 bytes each).
    """
    known = described.where("id IS NOT NULL AND size > 0")
    sets = known.groupBy("key").agg(F.min("id").alias("first"), F.first("size").alias("size"))
    copies = known.join(sets.select("key", "first"), "key").where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    members = sets.groupBy(F.col("first").alias("id")).agg(F.sum("size").alias("size")).join(_clusters(known), "id")
    totals = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("total")).where("n > 1")
    members = written(members.join(totals.drop("n"), "cluster"), "clusters")
    small, large = members.where(F.col("total") <= settings.block), members.where(F.col("total") > settings.block)
    blocks = 4 * (small.agg(F.sum("size")).first()[0] or 0) // settings.block + 1
    dealt = _with_items(source, small.select("id", "cluster", F.pmod(F.xxhash64("cluster"), F.lit(blocks)).alias("task")), settings)
    links = copies.union(_searched(dealt.withColumns({"grp": F.col("id"), "asks": F.lit(True), "held": F.lit(True)}), settings))
    if not large.isEmpty():
        cut = (F.ceil(F.col("total") / settings.block) + 1).cast("int")
        cut_up = large.withColumn("cut", cut).withColumn("piece", F.pmod(F.xxhash64("id"), "cut").cast("int")).drop("total")
        links = links.union(_across(written(_with_items(source, cut_up, settings), "pieces"), settings))
    groups = connected_components(links)
    return described.join(groups, "id", "left").select(
        "id", F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )
