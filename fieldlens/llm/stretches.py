"""Cutting texts into stretches at which repeated windows must meet.

Every window of ``length`` symbols has one anchor: its run of ``seed`` symbols with the
smallest hash, the first of equals. Neighbouring windows mostly share their anchor, and
together they form a stretch. Equal windows have equal anchors wherever they stand, so a
window can only repeat in stretches with the same anchor.
"""

from __future__ import annotations

import numpy as np

from fieldlens.llm.fingerprints import Runs


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, in time independent of ``width``."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, values.max(), dtype=values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def stretches(symbols: np.ndarray, length: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, fingerprint, first window and number of windows of each stretch."""
    if len(symbols) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    runs = Runs(symbols)
    seeds = runs.windows(seed)
    place = np.arange(len(seeds), dtype=np.uint64)
    anchors = sliding_min((seeds & np.uint64(0xFFFFFFFF00000000)) | place, length - seed + 1)
    first = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    count = np.diff(np.append(first, len(anchors)))
    hashes = seeds[(anchors[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)]
    return hashes, runs.of(first, first + count + length - 1), first, count
