"""Byte-level BPE encoding and decoding in linear time.

A token sequence is the one that greedy merging produces exactly when each adjacent pair
of tokens is: merging the pair's joint bytes gives the pair back. So a piece is covered
from left to right by the longest matching tokens, stepping back to a shorter token, or
to the previous position, where a pair does not fit. Pair checks are memoised, and each
position is given up at most once.

A pair fits when, at no moment of its merging, the tokens that then meet at the border
would merge with each other before either merges inwards. Every token's last merge is
known, so the check goes back through these moments without merging anything.

Bytes are read as Latin-1 characters, which is what the matcher's trie takes.
"""

from __future__ import annotations

import base64
import hashlib
import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# What one process remembers: encoded strings of fewer than MAX_LENGTH characters, and pair checks.
MAX_REMEMBERED, MAX_LENGTH, MAX_PAIRS = 300_000, 64, 500_000
DECODED_AT_ONCE, ROWS_AT_ONCE = 65_536, 256
_WIDE_GAP = re.compile(r" \s|\s |^ | \Z")


class Memory:
    """Tokens of strings met lately. When ``recent`` is full it replaces ``older``, so what
    is still in use moves on and the rest is forgotten."""

    def __init__(self):
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def recall(self, text: str, encode) -> bytes:
        """The tokens of a string that is not in ``recent``."""
        ids = self.older.get(text)
        if ids is None:
            ids = encode(text)
        if len(text) < MAX_LENGTH:
            if len(self.recent) >= MAX_REMEMBERED:
                self.older, self.recent = self.recent, {}
            self.recent[text] = ids
        return ids

    def rest(self) -> None:
        """Keep only what was met lately; the process may go on with other work."""
        self.older = {}


class BytePairCodec:
    """Encodes and decodes with the ranks of one vocabulary."""

    def __init__(self, rank_lines: bytes, pattern: str = SPLIT_PATTERN):
        self.ranks = {base64.b64decode(a): int(b) for a, b in (x.split() for x in rank_lines.splitlines() if x.strip())}
        self.vocabulary = [b""] * (max(self.ranks.values()) + 1)
        self.matches = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.vocabulary[rank] = token
            self.matches.add_word(token.decode("latin-1"), (len(token), rank))
        self.matches.make_automaton()
        self.by_text = {token.decode("latin-1"): rank for token, rank in self.ranks.items()}
        self.shorter = [self._shorter(token.decode("latin-1")) for token in self.vocabulary]
        self.split = regex.compile(pattern).findall
        self.parts, self.pieces = Memory(), Memory()
        self.pairs: dict[int, bool] = {}
        self.halves = lru_cache(maxsize=None)(self._halves)

    def _halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two tokens whose merge gives ``token``, found by merging its bytes, lowest rank first."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            at = min(range(len(parts) - 1), key=lambda i: self.ranks.get(parts[i] + parts[i + 1], len(self.vocabulary)))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def fits(self, left: int, right: int) -> bool:
        """Whether two tokens may stand side by side; what was asked lately is remembered."""
        pair = left << 32 | right
        found = self.pairs.get(pair)
        if found is None:
            if len(self.pairs) >= MAX_PAIRS:
                self.pairs.clear()
            found = self.pairs[pair] = self._fits(left, right)
        return found

    def _fits(self, left: int, right: int) -> bool:
        ranks, never = self.ranks, len(self.vocabulary)
        a, b = self.vocabulary[left], self.vocabulary[right]
        until = never  # rank of the merge that ends the moment at which a and b meet
        while ranks.get(a + b, never) >= until:
            if len(a) == len(b) == 1:
                return True
            # Undo the later of the two merges; of equal ones, the right one came later.
            if len(b) > 1 and (len(a) == 1 or ranks[b] >= ranks[a]):
                until = ranks[b]
                b = self.halves(b)[0]
                if ranks.get(a + b, never) == until:  # the same merge, further left, comes first
                    return False
            else:
                until = ranks[a]
                a = self.halves(a)[1]
        return False

    def _shorter(self, token: str) -> tuple[int, int] | None:
        """Length and rank of the longest token that ``token`` starts with, itself excepted."""
        lengths = (n for n in range(len(token) - 1, 0, -1) if token[:n] in self.by_text)
        return next(((n, self.by_text[token[:n]]) for n in lengths), None)

    def encode_piece(self, data: bytes) -> list[int]:
        """Token ids of one match of the split pattern."""
        if data in self.ranks:
            return [self.ranks[data]]
        piece, known, fits, shorter = data.decode("latin-1"), self.pairs.get, self.fits, self.shorter
        longest: list = [None] * (len(piece) + 1)
        for last, match in self.matches.iter(piece):  # of one start, the longest comes last
            longest[last + 1 - match[0]] = match
        tokens: list[int] = []
        dead: set[int] = set()  # positions from which no sequence reaches the end
        at, match = 0, longest[0]
        while at < len(piece):
            while match:
                if at + match[0] not in dead:
                    if not tokens:
                        break
                    fit = known(tokens[-1] << 32 | match[1])
                    if fits(tokens[-1], match[1]) if fit is None else fit:
                        break
                match = shorter[match[1]]
            if match:
                tokens.append(match[1])
                at += match[0]
                match = longest[at]
            else:
                dead.add(at)
                last = tokens.pop()
                at -= len(self.vocabulary[last])
                match = shorter[last]
        return tokens

    def _encode_new(self, piece: str) -> bytes:
        return array("i", self.encode_piece(piece.encode("utf-8", "surrogatepass"))).tobytes()

    def _encode_pieces(self, text: str) -> bytes:
        """Tokens of a text by the split pattern alone."""
        pieces = self.split(text)
        if len(pieces) == 1:
            return self._encode_new(text)
        found = list(map(self.pieces.recent.get, pieces))
        for i, ids in enumerate(found):
            if ids is None:
                found[i] = self.pieces.recall(pieces[i], self._encode_new)
        return b"".join(found)

    def _encode_part(self, part: str) -> bytes:
        return self._encode_pieces(" " + part)

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a text.

        No match of the split pattern runs from a visible character into white space. So
        a text can be cut before each single space, and the parts' tokens remembered.
        """
        if not text:
            return np.zeros(0, dtype=np.int32)
        if _WIDE_GAP.search(text):
            return np.frombuffer(self._encode_pieces(text), dtype=np.int32)
        first, *parts = text.split(" ")
        found = list(map(self.parts.recent.get, parts))
        if None in found:
            for i, ids in enumerate(found):
                if ids is None:
                    found[i] = self.parts.recall(parts[i], self._encode_part)
        return np.frombuffer(self._encode_pieces(first) + b"".join(found), dtype=np.int32)

    def decode(self, ids: np.ndarray | list[int]) -> bytes:
        """The bytes of a token sequence; of a long one, few ids at a time are Python objects."""
        ids = np.asarray(ids)
        slices = (ids[i : i + DECODED_AT_ONCE].tolist() for i in range(0, len(ids), DECODED_AT_ONCE))
        return b"".join(b"".join(map(self.vocabulary.__getitem__, some)) for some in slices)


_codecs: dict[bytes, BytePairCodec] = {}


def codec(rank_lines: bytes) -> BytePairCodec:
    """This process's codec for a rank file's content, built once."""
    key = hashlib.sha256(rank_lines).digest()
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = BytePairCodec(rank_lines)
    return _codecs[key]


class Tokenizer:
    """Column functions for one rank file, which is read here and sent to the executors."""

    def __init__(self, spark: SparkSession, rank_file: str):
        with open(rank_file, "rb") as f:
            self._ranks = spark.sparkContext.broadcast(f.read())

    def encode(self, text: Column) -> Column:
        """Token ids of a text column; a missing or empty text has none."""
        ranks = self._ranks

        @F.pandas_udf("array<int>")
        def ids(texts: pd.Series) -> pd.Series:
            tool = codec(ranks.value)
            return pd.Series([tool.encode(t) for t in texts], dtype=object)

        return ids(text)

    def with_tokens(self, rows: DataFrame, text: str = "text") -> DataFrame:
        """``rows`` with ``token_ids`` in place of ``text``, and ``decoded``, the bytes that these stand for.

        Few rows at a time are tokens and bytes in a task's memory.
        """
        ranks = self._ranks
        kept = [f for f in rows.schema.fields if f.name not in (text, "token_ids", "decoded")]
        names = [f.name for f in kept]
        schema = T.StructType([*kept, T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.BinaryType())])

        def task(batches):
            tool = codec(ranks.value)
            for batch in batches:
                for at in range(0, len(batch), ROWS_AT_ONCE):
                    some = batch.slice(at, ROWS_AT_ONCE)
                    ids = [tool.encode(t) for t in some[text].to_pylist()]
                    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                    decoded = pa.array([tool.decode(i) for i in ids], pa.binary())
                    yield pa.RecordBatch.from_arrays([*(some[c] for c in names), lists, decoded], names=[*names, "token_ids", "decoded"])
            tool.parts.rest()
            tool.pieces.rest()

        return rows.select(*names, text).mapInArrow(task, schema)

    def decode(self, ids: Column) -> Column:
        """The bytes that token ids stand for; missing ids give empty bytes."""
        ranks = self._ranks

        @F.pandas_udf("binary")
        def data(tokens: pd.Series) -> pd.Series:
            tool = codec(ranks.value)
            return pd.Series([b"" if t is None else tool.decode(t) for t in tokens], dtype=object)

        return data(ids)
