"""Removing repeated byte strings with a run-length index.

A block's pieces are joined and their suffixes sorted. The Burrows-Wheeler transform of
repetitive text has few runs, and only at the ends of runs does the longest match of a
suffix with its neighbour in that order have to be measured. Along the text every other
match is one shorter than the one before, so the matching statistics of all positions
stream from the samples. Positions that match for a whole window are repeats.

Only stretches of text whose anchor also occurs in a different stretch are indexed. Stretches
that repeat as a whole, as in exact copies and inside shared passages, are found by counting
their hashes, and so are the windows of anchors with too many stretches for one block (see
``repeats``).

Texts are UTF-8 bytes; missing texts are empty. Windows never cross documents. What is left
of a text may break off inside a character, so it is returned as bytes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from fieldlens.llm.fingerprints import Runs, byte_symbols, mix
from fieldlens.llm.repeats import Units, covered, keyed, repeated_spans, true_runs

WINDOW, SEED = 200, 32


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in order of their first ``depth`` symbols at least, by doubling."""
    n, width = len(symbols), 4
    padded = np.concatenate([symbols.astype(np.uint64), np.zeros(width, np.uint64)])
    keys = sum(padded[i : i + n] << np.uint64(16 * (width - 1 - i)) for i in range(width))
    while True:
        order = np.argsort(keys, kind="stable")
        ranks = np.empty(n, np.uint64)
        ranks[order] = np.cumsum(np.append(1, keys[order][1:] != keys[order][:-1]))
        if width >= depth or ranks[order[-1]] == n:
            return order
        after = np.zeros(n, np.uint64)
        after[: max(n - width, 0)] = ranks[width:]
        keys = ranks << np.uint64(32) | after
        width *= 2


def _common_length(runs: Runs, a: np.ndarray, b: np.ndarray, longest: int) -> np.ndarray:
    """How far the texts from ``a`` and ``b`` on agree, by halving on fingerprints."""
    agreed, end = np.zeros(len(a), np.int64), len(runs.sums) - 1
    step = 1 << int(longest).bit_length()
    while step := step >> 1:
        to = agreed + step
        fits = np.maximum(a, b) + to <= end
        x, y = np.where(fits, a + to, a), np.where(fits, b + to, b)
        agreed = np.where(fits & (runs.of(a, x) == runs.of(b, y)), to, agreed)
    return agreed


def matching_statistics(symbols: np.ndarray, longest: int) -> np.ndarray:
    """For each position, the length of its longest match that starts elsewhere."""
    n = len(symbols)
    order = suffix_order(symbols, longest)
    transform = symbols[order - 1]  # the symbol before each suffix
    borders = np.flatnonzero(transform[1:] != transform[:-1]) + 1  # first rows of the runs
    runs = Runs(mix(symbols.astype(np.uint64) + np.uint64(1)))
    place, best = np.arange(n), np.zeros(n, np.int64)
    lengths = _common_length(runs, order[borders - 1], order[borders], longest)
    for ends, edge in ((order[borders], order[0]), (order[borders - 1], order[-1])):
        sampled = np.zeros(n, np.int64)
        sampled[ends] = lengths
        last = np.zeros(n, np.int64)
        last[ends], last[edge] = ends, edge
        last = np.maximum.accumulate(last)
        best = np.maximum(best, sampled[last] - (place - last))
    return best


def common_windows(pieces: list[bytes], length: int = WINDOW) -> list[np.ndarray]:
    """For each piece, which of its windows occur in another piece or place."""
    out: list[np.ndarray] = []
    for at in range(0, len(pieces), 60_000):  # each piece ends in a symbol of its own
        some = pieces[at : at + 60_000]
        symbols = np.concatenate([np.append(np.frombuffer(p, np.uint8).astype(np.int64) + 1, 300 + i) for i, p in enumerate(some)])
        found = matching_statistics(symbols, max(map(len, some))) >= length
        ends = np.cumsum([len(p) + 1 for p in some])
        out += [found[e - len(p) - 1 : e - length] if len(p) >= length else found[:0] for p, e in zip(some, ends)]
    return out


def _cut(text: bytes, first: np.ndarray, count: np.ndarray) -> list[bytes]:
    return [text[a : a + n] for a, n in zip(first, count)]


BYTES = Units(WINDOW, SEED, byte_symbols, _cut, common_windows)


def without_repeated_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, n_removed, n_spans, kept): each text without its repeated strings."""
    rows = keyed(docs, key, text)

    def task(batches):
        for batch in batches:
            out = []
            for number, data, spans in zip(batch[key], batch["data"], batch["spans"]):
                gone = covered(spans, len(data))
                kept = data if spans is None else np.frombuffer(data, np.uint8)[~gone].tobytes()
                out.append((number, len(data), int(gone.sum()), len(true_runs(gone)[0]), kept))
            yield pd.DataFrame(out, columns=[key, "n_bytes", "n_removed", "n_spans", "kept"])

    joined = rows.join(repeated_spans(rows.select("row", "data"), BYTES), "row", "left").select(key, "data", "spans")
    kind = f"`{key}` {docs.schema[key].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary"
    return joined.mapInPandas(task, kind)
