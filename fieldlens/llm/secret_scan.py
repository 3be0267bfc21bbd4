"""Secret scanning: keyword automaton first, anchored patterns near its hits, checksums last.

One Aho-Corasick pass over a text finds the few places where a secret can start. Only
there an anchored pattern runs. Token formats that embed a checksum (service tokens whose
last six characters are the base-62 CRC-32 of the ones before) must also verify it.

Kinds, in their order of listing:

``assign``  a credential keyword, then ``:`` or ``=`` and a value of 6 or more characters
``access``  an access key id, ``AKIA`` and 16 or more capitals and digits
``hex``     24 or more lower-case hexadecimal digits in a row
``token``   a prefixed service token with a valid embedded checksum

Missing and empty texts have no spans.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("assign", "access", "hex", "token")
SPANS_TYPE = T.ArrayType(
    T.StructType().add("kind", T.StringType()).add("start", T.IntegerType()).add("end", T.IntegerType())
)

ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
TOKEN_PREFIXES = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")
MIN_VALUE, MIN_ACCESS, MIN_HEX = 6, 20, 24
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_TOKEN = re.compile(r"(?:gh[pousr]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
_LOWER = {c: c + 32 for c in range(65, 91)}
# Every hexadecimal digit becomes "0", every other ASCII character "!": a run of hex
# digits is then a plain keyword.
_HEX_CLASS = bytes(48 if chr(c) in "0123456789abcdef" else 33 for c in range(256))


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word in ASSIGN_WORDS:
        found.add_word(word, ("assign", len(word)))
    found.add_word("akia", ("access", 4))
    for prefix in TOKEN_PREFIXES:
        found.add_word(prefix, ("token", len(prefix)))
    found.make_automaton()
    return found


def checksum_holds(body: str, check: str) -> bool:
    """Whether ``check`` is the CRC-32 of ``body`` in base 62, padded to six digits."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits == check


def _hex_spans(text: str) -> Iterator[tuple[str, int, int]]:
    classes = text.encode("latin-1", "replace").translate(_HEX_CLASS)
    run = b"0" * MIN_HEX
    at = classes.find(run)
    while at >= 0:
        end = _HEX.match(text, at).end()
        yield "hex", at, end
        at = classes.find(run, end)


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, by start, then kind as listed.

    Within a kind, matches are leftmost and do not overlap. A match that is too short
    is dropped, yet still hides what begins inside it.
    """
    if not text:
        return []
    lowered = text.lower()
    if len(lowered) != len(text):  # a few letters grow when lowered, which would shift offsets
        lowered = text.translate(_LOWER)
    spans, free = list(_hex_spans(text)), dict.fromkeys(KINDS, 0)
    for last, (kind, length) in _automaton().iter(lowered):
        start = last - length + 1
        if start < free[kind]:
            continue
        match = {"assign": _ASSIGN, "access": _ACCESS, "token": _TOKEN}[kind].match(text, start)
        if match is None:
            continue
        free[kind] = match.end()
        if (
            kind == "assign" and len(match[1]) >= MIN_VALUE
            or kind == "access" and match.end() - start >= MIN_ACCESS
            or kind == "token" and checksum_holds(match[1], match[2])
        ):
            spans.append((kind, start, match.end()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


@F.pandas_udf(SPANS_TYPE)
def spans_of(texts: pd.Series) -> pd.Series:
    return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(t)] for t in texts], dtype=object)


def redacted(text: str, spans: list) -> str:
    """``text`` with every span replaced by its kind in angle brackets; overlaps merge."""
    out, at = [], 0
    for span in spans:
        if span["start"] >= at:
            out += [text[at : span["start"]], f"<{span['kind']}>"]
        at = max(at, span["end"])
    return "".join([*out, text[at:]])


@F.pandas_udf(T.StructType().add("spans", SPANS_TYPE).add("masked", T.StringType()))
def spans_and_masked(texts: pd.Series) -> pd.DataFrame:
    """Each text's spans, and the text without its secrets; missing texts stay missing."""
    found = [[{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(t)] for t in texts]
    masked = [redacted(t, s) if s else t for t, s in zip(texts, found)]
    return pd.DataFrame({"spans": pd.Series(found, dtype=object), "masked": pd.Series(masked, dtype=object)})


def find_secrets(docs: DataFrame, text: str = "text", output: str = "secret_spans", masked: str | None = None) -> DataFrame:
    """``docs`` with the column ``output``: each text's secret spans. Other columns stay.

    ``masked`` names a further column for the texts with every secret replaced by its kind.
    One function finds and replaces, so that each task needs one Python process, not two.
    """
    if masked is None:
        return docs.withColumn(output, spans_of(F.col(text)))
    found = docs.select("*", spans_and_masked(F.col(text)).alias("_found"))
    return found.withColumns({output: F.col("_found.spans"), masked: F.col("_found.masked")}).drop("_found")


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
