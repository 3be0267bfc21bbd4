"""Finding every window of a corpus that also occurs elsewhere, in time linear in its size.

1. Texts are cut into stretches (see ``stretches``). Stretches whose anchor occurs once
   cannot hold a repeated window. Where all stretches of an anchor are equal, they repeat
   as a whole. Both are settled by counting hashes.
2. Of the other anchors, each distinct stretch is fetched once. Stretches with one anchor
   meet in one block, and an index over the block finds their common windows.
3. An anchor with more distinct stretches than a block should hold is settled by counting
   the hashes of its windows instead, which spreads over all tasks.

Windows are compared by 64-bit hashes of their whole content. Missing texts have no
windows. Rows may repeat or lack their id: a row is known by a hash of id and text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.fingerprints import Runs
from fieldlens.llm.stretches import stretches
from fieldlens.session import new_run_dir

PIECES_PER_BLOCK = 3000
MOST_PIECES = 6000  # of one anchor in one block
SMALL_SIDE = 1_000_000  # rows that are sent to every executor; more are joined by a shuffle


@dataclass(frozen=True)
class Units:
    """What texts are made of, how long a window is, and how a block finds common windows.

    ``cut`` gives the bytes of ``count`` units from ``first`` on. ``common`` gets a block's
    pieces and returns, for each, which of its windows occur in another piece.
    """

    length: int
    seed: int
    symbols: Callable[[bytes], np.ndarray]
    cut: Callable[[bytes, np.ndarray, np.ndarray], list[bytes]]
    common: Callable[[list[bytes]], list[np.ndarray]]


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read again, which also cuts its lineage."""
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _sent(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= SMALL_SIDE else df


def true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of true values."""
    steps = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    starts = np.flatnonzero(steps == 1)
    return starts, np.flatnonzero(steps == -1) - starts


def _stretch_rows(rows: DataFrame, units: Units) -> DataFrame:
    names = ["anchor", "whole", "first", "count", "row"]

    def task(batches):
        for batch in batches:
            held, size = [], 0
            for row, text in zip(batch["row"], batch["data"]):
                anchor, whole, first, count = stretches(units.symbols(text), units.length, units.seed)
                held.append((anchor.view(np.int64), whole.view(np.int64), first, count, np.full(len(anchor), row)))
                size += len(anchor)
                if size > 100_000:
                    yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*held)))))
                    held, size = [], 0
            if held:
                yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*held)))))

    return rows.mapInPandas(task, "anchor long, whole long, first int, count int, row long")


def _pieces(rows: DataFrame, open_: DataFrame, units: Units) -> DataFrame:
    """(anchor, whole, copies, count, piece): the content of one example of each stretch."""
    wanted = open_.groupBy("row").agg(F.collect_list(F.struct("anchor", "whole", "copies", "first", "count")).alias("wanted"))

    def task(batches):
        for batch in batches:
            out = []
            for text, asked in zip(batch["data"], batch["wanted"]):
                first, count = (np.array([a[name] for a in asked]) for name in ("first", "count"))
                pieces = units.cut(text, first, count + units.length - 1)
                out += [(a["anchor"], a["whole"], a["copies"], a["count"], piece) for a, piece in zip(asked, pieces)]
            yield pd.DataFrame(out, columns=["anchor", "whole", "copies", "count", "piece"])

    some = rows.join(_sent(open_.select("row").distinct()), "row", "left_semi")
    return some.join(wanted, "row").select("data", "wanted").mapInPandas(
        task, "anchor long, whole long, copies long, count int, piece binary"
    )


def _by_blocks(pieces: DataFrame, blocks: int, units: Units) -> DataFrame:
    def task(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates(["anchor", "whole"]).sort_values(["anchor", "whole"])
        flags = units.common(block["piece"].tolist())
        out = []
        for anchor, whole, copies, count, common in zip(block["anchor"], block["whole"], block["copies"], block["count"], flags):
            starts, lengths = ([0], [count]) if copies > 1 else true_runs(common[:count])
            out += [(anchor, whole, a, n) for a, n in zip(starts, lengths)]
        return pd.DataFrame(out, columns=["anchor", "whole", "at", "n"])

    return pieces.groupBy(F.pmod("anchor", F.lit(blocks)).alias("block")).applyInPandas(task, "anchor long, whole long, at int, n int")


def _by_counts(pieces: DataFrame, units: Units) -> DataFrame:
    def task(batches):
        for batch in batches:
            for anchor, whole, copies, piece in zip(batch["anchor"], batch["whole"], batch["copies"], batch["piece"]):
                hashes = Runs(units.symbols(piece)).windows(units.length).view(np.int64)
                yield pd.DataFrame({"anchor": anchor, "whole": whole, "copies": copies, "at": np.arange(len(hashes)), "hash": hashes})

    windows = pieces.mapInPandas(task, "anchor long, whole long, copies long, at int, hash long")
    often = windows.groupBy("anchor", "hash").agg(F.sum("copies").alias("times")).where("times > 1")
    return windows.join(often, ["anchor", "hash"]).select("anchor", "whole", "at", F.lit(1).alias("n"))


def repeated_spans(docs: DataFrame, units: Units) -> DataFrame:
    """(row, spans) of the rows (row, data) that have repeated windows.

    ``spans`` lists (start, end) in units, unsorted and overlapping; it covers exactly the
    units inside windows that also start anywhere else.
    """
    every = _stretch_rows(docs, units)
    anchors = every.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high"))
    repeated = written(anchors.where("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("open")), "anchors")
    found = written(every.join(_sent(repeated), "anchor"), "stretches")
    distinct = found.where("open").groupBy("anchor", "whole").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("row", "first", "count")).alias("at")
    ).select("anchor", "whole", "copies", "at.*")
    distinct = written(distinct, "distinct-stretches")
    crowded = distinct.groupBy("anchor").count().where(F.col("count") > MOST_PIECES).select("anchor")
    pieces = written(_pieces(docs, distinct, units), "pieces")
    blocks = distinct.count() // PIECES_PER_BLOCK + 1
    settled = _by_blocks(pieces.join(_sent(crowded), "anchor", "left_anti"), blocks, units)
    if not crowded.isEmpty():
        settled = settled.union(_by_counts(pieces.join(_sent(crowded), "anchor", "left_semi"), units))
    start = F.col("first") + F.coalesce("at", F.lit(0))
    spans = found.where("not open").select("row", "first", F.lit(0).alias("at"), F.col("count").alias("n")).union(
        found.where("open").join(written(settled, "settled"), ["anchor", "whole"]).select("row", "first", "at", "n")
    )
    return spans.groupBy("row").agg(
        F.collect_list(F.struct(start.alias("start"), (start + F.col("n") + F.lit(units.length - 1)).alias("end"))).alias("spans")
    )


def covered(spans, size: int) -> np.ndarray:
    """Which of ``size`` units lie in one of the spans."""
    steps = np.zeros(size + 1, np.int64)
    if spans is not None and len(spans):
        bounds = np.array([(s["start"], s["end"]) for s in spans])
        np.add.at(steps, bounds[:, 0], 1)
        np.add.at(steps, bounds[:, 1], -1)
    return np.cumsum(steps[:-1]) > 0


def keyed(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(key, row, data): each document with its row hash and UTF-8 bytes."""
    data = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    return docs.select(F.col(key), F.xxhash64(key, text).alias("row"), data.alias("data"))
