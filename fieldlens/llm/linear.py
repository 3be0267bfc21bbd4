"""A sparse linear classifier over hashed word n-grams.

Texts become sorted arrays of feature numbers; weights are learnt by follow-the-
regularised-leader updates, which keep rare features at exactly zero; a score is the
sigmoid of a sparse dot product. Nothing but the text enters a score.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldlens.llm.fingerprints import BASE, mix


Rows = tuple[np.ndarray, np.ndarray]  # distinct feature numbers and their values


@dataclass(frozen=True)
class Settings:
    """Size of the model and of its training.

    ``max_rows`` bounds the labelled rows that it learns from: beyond it, a share of them
    chosen by a hash of their id. ``alpha``, ``beta``, ``l1`` and ``l2`` are the usual
    parameters of the updates.
    """

    bits: int = 18
    max_rows: int = 12_000
    passes: int = 3
    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 0.3
    l2: float = 1.0


def hashed(grams: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Feature numbers from 1 on; 0 is kept for the constant term."""
    return (np.concatenate(grams) % np.uint64((1 << bits) - 1)).astype(np.int32) + 1


def pairs(words: np.ndarray) -> np.ndarray:
    """Fingerprints of adjacent pairs."""
    return mix(words[:-1] * np.uint64(BASE) + words[1:])


def sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35, 35)))


def train(examples: Sequence[Rows], targets: np.ndarray, settings: Settings) -> np.ndarray:
    """Weights fitted to ``targets`` (0 to 1, so that uncertain labels count in part)."""
    s, z, n = settings, np.zeros(1 << settings.bits), np.zeros(1 << settings.bits)

    def weights(z, n):
        return np.where(np.abs(z) <= s.l1, 0.0, -(z - np.sign(z) * s.l1) / ((s.beta + np.sqrt(n)) / s.alpha + s.l2))

    order = np.random.RandomState(7)
    for _ in range(s.passes):
        for i in order.permutation(len(examples)):
            at, x = examples[i]
            zi, ni = z[at], n[at]
            w = weights(zi, ni)
            g = (sigmoid(w @ x) - targets[i]) * x
            z[at] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / s.alpha * w
            n[at] = ni + g * g
    return weights(z, n)


def training_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, max_rows: int,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """About ``max_rows`` labelled texts at most, as (key, text, label).

    ``usable`` says which ids may be learnt from. Labels other than 0 and 1 are left out.
    """
    known = labels.where(usable & F.col(label).isin(0, 1)).groupBy(key).agg(F.max(label).cast("int").alias(label))
    share = max_rows / max(known.count(), 1)
    part = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) < int(min(share, 1.0) * (1 << 30))
    return docs.select(key, text).join(known.where(part), key)


def fit(sample: DataFrame, label: str, learn: Callable[[pd.DataFrame], np.ndarray]) -> np.ndarray:
    """Run ``learn`` over a bounded sample in one task; the weights come back."""

    def task(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"weights": [learn(rows.sort_values("doc_id", ignore_index=True)).astype(np.float32).tobytes()]})

    out = T.StructType().add("weights", T.BinaryType())
    found = sample.select(F.col(sample.columns[0]).alias("doc_id"), *sample.columns[1:]).groupBy(F.lit("sample")).applyInPandas(task, out).collect()
    return np.frombuffer(found[0]["weights"], np.float32) if found else np.zeros(0, np.float32)


def scored(docs: DataFrame, weights: np.ndarray, features: Callable[[str | None], Rows], text: str = "text",
           output: str = "score") -> DataFrame:
    """``docs`` with each text's probability of label 1; without a model it is 0.5."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf(T.DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        w = shared.value
        if not len(w):
            return pd.Series(0.5, index=texts.index)
        return pd.Series([float(sigmoid(w[at] @ x)) for at, x in map(features, texts)], dtype=float)

    return docs.withColumn(output, score(F.col(text)))


def fold(key: Column, folds: int) -> Column:
    """The fold of an id: the CRC-32 of its decimal text, modulo ``folds``."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(folds))
