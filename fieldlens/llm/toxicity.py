"""Toxicity by weak supervision: voters, a generative label model, a linear classifier.

Many simple voters look at each training text: fixed insult lists, writing patterns, and
lexicons of words and word beginnings found more in texts that annotators call toxic. A
lexicon votes only on texts whose annotation it was not built from, and the annotation has
no vote of its own. A generative model estimates how often each voter fires on toxic and on
clean texts, and how far voters that see the same thing repeat each other. Its posterior
labels, not the annotation, train a linear classifier, which alone scores texts.

Empty and missing texts get the score of a text without words.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame

from fieldlens.llm import linear
from fieldlens.llm.fingerprints import Runs, byte_symbols, utf8, word_bounds

SETTINGS = linear.Settings(alpha=0.3, l1=4.0)
STEM_LENGTHS = (4, 5, 6, 7, 8)  # in bytes, for the classifier
VOTER_STEM_LENGTHS = (7, 8, 9, 10, 12)

INSULT_LISTS = (
    "idiot moron stupid dumb imbecile fool clown loser brainless",
    "scum trash garbage filth vermin pig rat worthless pathetic disgusting",
    "shut up|get lost|go to hell|drop dead|kill yourself|nobody likes you|hate you".replace(" ", "\\s+"),
)
PATTERNS = (
    *(re.compile(r"\b(?:%s)\b" % words.replace(" ", "|")) for words in INSULT_LISTS),
    re.compile(r"\b(?:you|you're|you are|such)\s+an?\s+\w+"),
    re.compile(r"[!?]{3,}|[@#$%&*]{4,}"),
)


def families(text: str | None, stem_lengths: Sequence[int] = STEM_LENGTHS) -> list[np.ndarray]:
    """Fingerprints of the lower-cased words, then of their beginnings by length."""
    data = utf8(text).lower()
    starts, ends = word_bounds(data)
    runs = Runs(byte_symbols(data))
    found = [runs.of(starts, ends)]
    for n in stem_lengths:
        long = starts[ends - starts >= n]
        found.append(runs.of(long, long + n) * np.uint64(2) + np.uint64(1))
    return found


@lru_cache(1)
def _ones(size: int) -> np.ndarray:
    """The values of all texts' features are pieces of this one array."""
    return np.ones(size)


def features(text: str | None, settings: linear.Settings = SETTINGS) -> linear.Rows:
    """Which words and word beginnings occur at all, and the constant."""
    at = np.append(np.unique(linear.hashed(families(text), settings.bits)), np.int32(0))
    return at, _ones(1 << settings.bits)[: len(at)]


def lexicon_votes(numbers: list[list[np.ndarray]], toxic: np.ndarray, bits: int, precision: float = 0.7,
                  share: float = 0.003, folds: int = 5) -> np.ndarray:
    """One voter for each family: fires on terms that mostly occur in texts called toxic.

    ``numbers`` has the distinct hashed terms of each text by family. The texts are dealt into folds, and each fold is judged by the lexicon of the others. A
    voter fires when such terms are at least ``share`` of a text's, so that one rare word does
    not decide on a long text.
    """
    fold, votes = np.arange(len(toxic)) % folds, []
    for family in zip(*numbers):
        bad, seen = np.zeros((folds, 1 << bits)), np.zeros((folds, 1 << bits))
        for at, y, f in zip(family, toxic, fold):
            seen[f, at] += 1
            bad[f, at] += y
        bad, seen = bad.sum(axis=0) - bad, seen.sum(axis=0) - seen
        lexicon = (bad >= 3) & (bad / (seen + 1) >= precision)
        votes.append([lexicon[f, at].sum() >= max(1, share * len(at)) for at, f in zip(family, fold)])
    return np.array(votes, dtype=float).T


def label_model(votes: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Posterior probabilities of toxicity from 0/1 votes (texts by voters).

    It starts from the texts on which two voters or more fire. Expectation maximisation over each voter's firing rates in both classes. A voter
    whose errors correlate with those of others counts for less, so that a crowd of
    near-copies weighs like one voice.
    """
    posterior = np.where(votes.sum(axis=1) >= 2, 0.95, 0.05)
    for _ in range(rounds):
        mass = np.array([(1 - posterior).sum(), posterior.sum()])
        rates = (np.stack([(1 - posterior) @ votes, posterior @ votes]) + 0.5) / (mass[:, None] + 1)
        rest = votes - np.outer(1 - posterior, rates[0]) - np.outer(posterior, rates[1])
        spread = np.sqrt((rest * rest).mean(axis=0)) + 1e-9
        alike = np.clip((rest / spread).T @ (rest / spread) / len(votes), 0, 1)
        np.fill_diagonal(alike, 1.0)
        odds = votes @ (np.log(rates[1] / rates[0]) / alike.sum(axis=0))
        odds += (1 - votes) @ (np.log((1 - rates[1]) / (1 - rates[0])) / alike.sum(axis=0))
        posterior = linear.sigmoid(odds + np.log((mass[1] + 1) / (mass[0] + 1)))
    return posterior


def posterior_labels(texts: list[str | None], toxic: np.ndarray, bits: int = SETTINGS.bits) -> np.ndarray:
    """How likely each annotated text is toxic, by the votes on it."""
    lowered = ((t or "").lower() for t in texts)
    patterns = np.array([[bool(p.search(t)) for p in PATTERNS] for t in lowered], dtype=float)
    numbers = [[np.unique(linear.hashed([f], bits)) for f in families(t, VOTER_STEM_LENGTHS)] for t in texts]
    return label_model(np.hstack([lexicon_votes(numbers, toxic, bits), patterns]))


def learn(texts: list[str | None], toxic: np.ndarray, settings: linear.Settings = SETTINGS) -> np.ndarray:
    """Classifier weights from annotated texts, by way of posterior labels."""
    return linear.train([features(t, settings) for t in texts], posterior_labels(texts, toxic, settings.bits), settings)


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, label: str = "toxic",
                 settings: linear.Settings = SETTINGS) -> np.ndarray:
    """Weights learnt from the labelled texts whose ids are ``usable``."""

    def task(rows: pd.DataFrame) -> np.ndarray:
        return learn(rows["text"].tolist(), rows[label].to_numpy(float), settings)

    return linear.fit(linear.training_sample(docs, labels, label, usable, settings.max_rows), label, task)


def score_toxicity(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is toxic."""
    return linear.scored(docs, weights, features)
