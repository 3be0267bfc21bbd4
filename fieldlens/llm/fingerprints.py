"""Vectorised 64-bit fingerprints of words and of runs of consecutive symbols.

A run's fingerprint is a polynomial in a fixed odd base, modulo 2**64, over randomised
symbols. Prefix sums give the fingerprint of every run of a text in a few numpy passes.
Equal runs have equal fingerprints on every machine, whatever surrounds them.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 1 << 64)
_BYTE_CODES = np.random.RandomState(20240229).randint(1, 2**63 - 1, 256, dtype=np.int64).astype(np.uint64)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(kind: str, n: int) -> np.ndarray:
    """At least ``n`` consecutive powers of the base (or of its inverse)."""
    if len(_powers[kind]) < n:
        table = np.full(max(n, 1 << 16), BASE if kind == "up" else _INVERSE, dtype=np.uint64)
        table[0] = 1
        _powers[kind] = np.multiply.accumulate(table)
    return _powers[kind][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Runs:
    """Fingerprints of runs of one symbol sequence (unsigned 64-bit symbols)."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(symbols * _power_table("up", n), out=self.sums[1:])
        self.down = _power_table("down", n + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Fingerprints of the runs [start, end)."""
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def windows(self, length: int) -> np.ndarray:
        """Fingerprints of all runs of ``length`` symbols, by start."""
        if len(self.sums) <= length:
            return np.zeros(0, np.uint64)
        return mix((self.sums[length:] - self.sums[:-length]) * self.down[: len(self.sums) - length])


def byte_symbols(data: bytes) -> np.ndarray:
    return _BYTE_CODES[np.frombuffer(data, np.uint8)]


def word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the maximal runs of bytes that are not ASCII white space."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_IS_SPACE[np.frombuffer(data, np.uint8)]
    steps = np.diff(inside)
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def word_hashes(data: bytes) -> np.ndarray:
    """One fingerprint per word of ``data``, in order."""
    starts, ends = word_bounds(data)
    return Runs(byte_symbols(data)).of(starts, ends) if len(starts) else np.zeros(0, np.uint64)


def utf8(text: str | None) -> bytes:
    """The text's bytes; a missing text counts as empty."""
    return b"" if text is None else text.encode("utf-8", "surrogatepass")
