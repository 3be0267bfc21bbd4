"""Mixing overlapping sources to target weights by min-cost flow.

Documents are added up by membership pattern (the set of sources that they belong to), so
the flow network has one node for each pattern and source, however many documents there
are. A pattern offers its words once at no cost, a second time at cost 1 and a third time
at cost 2; each source takes up to its quota. The cheapest flow that fills the quotas says
how many words each pattern gives. Its documents are then taken in a seeded order: whole
passes over all of them, and for the rest the first ones. Of the last one only some words
count towards the quota; ``mixed`` takes it whole or not at all.

Documents without words give none. A missing source is a source of its own, listed last.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.operators.relational import materialize

MAX_PASSES = 3
SLOTS = 4096  # of the seeded order; only the slot in which a pattern's last words fall is sorted


def word_count(text: Column) -> Column:
    """Number of runs of characters that are not ASCII white space; 0 for missing texts."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: dict[str | None, int], weights: Sequence[float] = (1, 2, 3), passes: int = MAX_PASSES) -> dict[str | None, float]:
    """Each source's share of all words by repeating ``weights``, at most ``passes`` times its size.

    What a source cannot take is shared again among the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full, open_ = float(sum(sizes.values())), {}, set(names)
    while open_:
        unit = (total - sum(full.values())) / sum(weight[s] for s in open_)
        over = {s for s in open_ if unit * weight[s] > passes * sizes[s]}
        if not over:
            return full | {s: unit * weight[s] for s in open_}
        full |= {s: float(passes * sizes[s]) for s in over}
        open_ -= over
    return full


def route(offers: dict[tuple, int], quotas: dict[str | None, int], passes: int = MAX_PASSES) -> dict[tuple, int]:
    """Words that each pattern gives in the cheapest flow that fills the quotas.

    Repetition costs rise with each pass and arise only where words enter, so opening
    the passes one by one and augmenting along shortest paths keeps the flow cheapest.
    """
    given = dict.fromkeys(offers, 0)
    sent = {(p, s): 0 for p in offers for s in p}
    taken = dict.fromkeys(quotas, 0)
    members: dict = {s: [p for p in offers if s in p] for s in quotas}
    for level in range(1, passes + 1):
        for start in offers:
            while (spare := level * offers[start] - given[start]) > 0:
                came, queue, reached = {start: None}, deque([start]), False  # a source may be None
                while queue and not reached:
                    pattern = queue.popleft()
                    for source in pattern:
                        if ("source", source) in came:
                            continue
                        came["source", source] = pattern
                        if taken[source] < quotas[source]:
                            end, reached = source, True
                            break
                        for other in members[source]:
                            if other not in came and sent[other, source] > 0:
                                came[other] = source
                                queue.append(other)
                if not reached:
                    break
                path, source = [], end
                while True:
                    pattern = came["source", source]
                    path.append((pattern, source, came[pattern] if pattern != start else None))
                    if pattern == start:
                        break
                    source = came[pattern]
                amount = min([spare, quotas[end] - taken[end], *(sent[p, back] for p, _, back in path if p != start)])
                for pattern, source, back in path:
                    sent[pattern, source] += amount
                    if pattern != start:
                        sent[pattern, back] -= amount
                given[start] += amount
                taken[end] += amount
    return given


def mix(docs: DataFrame, sources: Column, size: Column, key: str = "doc_id", weights: Sequence[float] = (1, 2, 3),
        seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """What a mix takes of each document, and the sources' plan.

    ``sources`` is the array of a document's sources, ``size`` its words. The first result
    has key, sources, size and taken (repeats counted); the second source, source_size and
    target. The number of distinct patterns must suit one machine; documents may be any
    number.
    """
    spark = docs.sparkSession
    members = F.array_sort(F.array_distinct(sources))
    rows = materialize(docs.select(key, members.alias("sources"), size.alias("size"))).withColumn("pattern", F.to_json("sources"))
    patterns = rows.groupBy("pattern").agg(F.first("sources").alias("sources"), F.sum("size").alias("size")).collect()
    offers = {tuple(p["sources"]): int(p["size"] or 0) for p in patterns}
    names = {tuple(p["sources"]): p["pattern"] for p in patterns}
    sizes: dict[str | None, int] = {}
    for pattern, words in offers.items():
        for source in pattern:
            sizes[source] = sizes.get(source, 0) + words
    wanted = targets(sizes, weights)
    given = route(offers, {s: round(t) for s, t in wanted.items()})
    plan = spark.createDataFrame(
        [(names[p], given[p] // offers[p], given[p] % offers[p]) for p in offers if offers[p]],
        "pattern string, passes long, rest long",
    )
    place = F.xxhash64(key, F.lit(seed))
    dealt = rows.withColumn("place", place).withColumn("slot", F.shiftrightunsigned("place", 52).cast("int"))
    upto = Window.partitionBy("pattern").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = dealt.groupBy("pattern", "slot").agg(F.sum("size").alias("words"))
    slots = slots.withColumn("before", F.coalesce(F.sum("words").over(upto), F.lit(0))).join(plan, "pattern")
    # A slot is taken whole, not at all, or in part; only the last kind is put in order.
    slots = slots.select("pattern", "slot", "passes", "words", F.greatest(F.lit(0), F.col("rest") - F.col("before")).alias("room"))
    placed = dealt.join(slots, ["pattern", "slot"], "left")
    part = (F.col("room") > 0) & (F.col("room") < F.col("words"))
    inside = Window.partitionBy("pattern", "slot").orderBy("place", key, "size").rowsBetween(Window.unboundedPreceding, -1)
    used = F.coalesce(F.sum("size").over(inside), F.lit(0))
    some = placed.where(part).withColumn("extra", F.greatest(F.lit(0), F.least("size", F.col("room") - used)))
    rest = placed.where(~F.coalesce(part, F.lit(False))).withColumn("extra", F.when(F.col("room") > 0, F.col("size")).otherwise(0))
    taken = F.coalesce(F.col("passes") * F.col("size") + F.col("extra"), F.lit(0)).cast("long")
    quotas = spark.createDataFrame([(s, sizes[s], wanted[s]) for s in sizes], "source string, source_size long, target double")
    return some.unionByName(rest).select(key, "sources", "size", taken.alias("taken")), quotas


def mixed(docs: DataFrame, taken: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents of a mix: one row for each pass over a text.

    Texts stay whole. One that a mix takes in part is taken if that is half of it or more.
    """
    passes = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
    amounts = taken.where("taken > 0").dropDuplicates([key]).select(F.col(key).alias("_id"), passes.alias("_passes")).where("_passes > 0")
    rows = docs.join(amounts, docs[key] == amounts["_id"])
    return rows.withColumn("_pass", F.explode(F.sequence(F.lit(1), F.col("_passes")))).select(*docs.columns)
