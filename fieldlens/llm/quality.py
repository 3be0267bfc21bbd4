"""Text quality: a hashed word n-gram logistic regression trained on labelled texts.

N-grams are taken over the words and over their outlines (first and last characters by
class, and whether a word repeats the one before), which tell shouting, symbol noise,
flattened tables and stuck words from prose in any language.

Empty and missing texts get the score of a text without words.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame

from fieldlens.llm import linear
from fieldlens.llm.fingerprints import BASE, Runs, byte_symbols, mix, utf8, word_bounds

SETTINGS = linear.Settings(alpha=1.0, l1=0.1)

# Letters and digits stand for their class, other characters for themselves.
_CLASS = np.arange(256, dtype=np.uint64)
_CLASS[48:58], _CLASS[65:91], _CLASS[97:123], _CLASS[128:] = ord("0"), ord("A"), ord("a"), ord("a")


def features(text: str | None, settings: linear.Settings = SETTINGS) -> linear.Rows:
    """Word and outline 1- and 2-grams by frequency, scaled to length 1, and the constant."""
    data = utf8(text)
    starts, ends = word_bounds(data)
    if not len(starts):
        return np.zeros(1, np.int32), np.ones(1)
    words = Runs(byte_symbols(data)).of(starts, ends)
    kinds = _CLASS[np.frombuffer(data, np.uint8)]
    repeats = np.append(False, words[1:] == words[:-1]).astype(np.uint64)
    edges = (kinds[starts], kinds[np.maximum(ends - 2, starts)], kinds[ends - 1], repeats)
    outlines = mix(sum(e * np.uint64(BASE >> (8 * i) | 1) for i, e in enumerate(edges)))
    found = linear.hashed([words, linear.pairs(words), outlines, linear.pairs(outlines)], settings.bits)
    at, counts = np.unique(found, return_counts=True)
    return np.append(at, 0), np.append(counts / np.sqrt(float(counts @ counts)), 1.0)


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column, label: str = "quality",
                settings: linear.Settings = SETTINGS) -> np.ndarray:
    """Weights learnt from the labelled texts whose ids are ``usable``."""

    def learn(rows: pd.DataFrame) -> np.ndarray:
        return linear.train([features(t, settings) for t in rows["text"]], rows[label].to_numpy(float), settings)

    return linear.fit(linear.training_sample(docs, labels, label, usable, settings.max_rows), label, learn)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is good."""
    return linear.scored(docs, weights, features)
