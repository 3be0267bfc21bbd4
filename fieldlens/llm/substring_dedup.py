"""Removing repeated passages of words by relative Lempel-Ziv parsing.

Each block of the corpus keeps a reference and an index of its windows. A text is parsed
against it greedily: where a window matches the reference, the match is extended as far as
it goes and becomes one factor. Parsing goes on with the windows that cross the factor's
end, so that a passage cut by a factor boundary is found as well. Both the factor and the
part of the reference that it copies are marked; then the text joins the reference.

Only stretches of text whose anchor also occurs in a different stretch are parsed. Stretches
that repeat as a whole, as in exact copies and inside shared passages, are found by counting
their hashes, and so are the windows of anchors with too many stretches for one block (see
``repeats``).

Words are runs of characters that are not ASCII white space, compared unchanged. Texts of
fewer words than a window, and missing texts, lose nothing.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.fingerprints import Runs, word_bounds, word_hashes
from fieldlens.llm.repeats import Units, covered, keyed, repeated_spans

WINDOW, SEED = 35, 6


def _cut(text: bytes, first: np.ndarray, count: np.ndarray) -> list[bytes]:
    starts, ends = word_bounds(text)
    return [text[a:b] for a, b in zip(starts[first], ends[first + count - 1])]


def parse(pieces: list[bytes], length: int = WINDOW) -> list[np.ndarray]:
    """For each piece, which of its windows occur in another piece."""
    index: dict[int, tuple[int, int]] = {}
    words = [word_hashes(p) for p in pieces]
    marks = [np.zeros(max(len(w) - length + 1, 0), dtype=bool) for w in words]
    for number, text in enumerate(words):
        windows = Runs(text).windows(length).tolist()
        at = 0
        while at < len(windows):
            match = index.get(windows[at])
            if match is None:
                at += 1
                continue
            source, begin = match
            left, right = text[at + length :], words[source][begin + length :]
            size = min(len(left), len(right))
            differ = np.flatnonzero(left[:size] != right[:size])
            further = int(differ[0]) if len(differ) else size
            marks[number][at : at + further + 1] = True
            marks[source][begin : begin + further + 1] = True
            at += further + 1
        for at, window in enumerate(windows):
            index.setdefault(window, (number, at))
    return marks


WORDS = Units(WINDOW, SEED, word_hashes, _cut, parse)


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_words, n_removed, kept): each text without its repeated passages.

    ``kept`` has the remaining words joined by single spaces.
    """
    rows = keyed(docs, key, text)

    def task(batches):
        for batch in batches:
            out = []
            for number, data, spans in zip(batch[key], batch["data"], batch["spans"]):
                words = data.split()
                gone = covered(spans, len(words))
                kept = words if spans is None else [w for w, g in zip(words, gone) if not g]
                out.append((number, len(words), int(gone.sum()), b" ".join(kept)))
            yield pd.DataFrame(out, columns=[key, "n_words", "n_removed", "kept"])

    joined = rows.join(repeated_spans(rows.select("row", "data"), WORDS), "row", "left").select(key, "data", "spans")
    kind = f"`{key}` {docs.schema[key].dataType.simpleString()}, n_words long, n_removed long, kept binary"
    return joined.mapInPandas(task, kind).withColumn("kept", F.col("kept").cast("string"))
