"""Near-duplicate documents: fast similarity sketches, banding, exact verification.

A document stands for its set of word shingles. The sketch throws all shingles into its
bins in rounds of fresh hash functions until every bin is filled; late rounds aim at one
bin each, so filling is certain. Two sketches agree in a bin with a probability equal to
the Jaccard similarity of the sets. Sets that agree in a whole band of bins become
candidates, and full sets decide.

Candidates that meet directly or through others form clusters. In bounded blocks, every
document of a cluster is compared with all those outside its own group, by full sets, so the
work on a large group of edited copies stays near its size. With the standard bands two sets
of similarity 0.75 miss each other with a probability of about 2 in 100,000.

Documents without words have an empty set and are linked with nothing. Rows that repeat an
id are one document with several texts. Rows without an id have no component and are kept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlens.llm import jaccard_join
from fieldlens.llm.fingerprints import mix
from fieldlens.llm.repeats import written


@dataclass(frozen=True)
class Settings(jaccard_join.Settings):
    words: int = 5
    percent: int = 75
    block: int = 4_000_000
    bands: int = 40
    rows: int = 5


def similarity_sketch(items: np.ndarray, bins: int) -> np.ndarray:
    """The smallest (round, hash) that falls into each bin."""
    out = np.full(bins, np.iinfo(np.uint64).max, dtype=np.uint64)
    low = np.uint64((1 << 48) - 1)
    likely = min(bins, int(np.ceil(bins * (np.log(bins) + 4) / len(items))))
    for first, last in ((0, likely), (likely, 2 * bins)):
        rounds = np.arange(first, last, dtype=np.uint64)[:, None]
        h = mix(items[None, :] ^ mix(rounds + np.uint64(1)))
        aimed = np.where(rounds < bins, mix(h) % np.uint64(bins), rounds % np.uint64(bins))
        np.minimum.at(out, aimed.ravel().astype(np.int64), ((rounds << np.uint64(48)) | (h & low)).ravel())
        if (out >> np.uint64(48) < likely).all():
            break
    return out


def banded(settings: Settings):
    """Column function: a text's set size, set fingerprint and one fingerprint for each band."""

    @F.pandas_udf("size long, key string, parts binary")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            items = jaccard_join.word_ngrams(text, settings.words)
            if not len(items):
                rows.append((0, None, b""))
                continue
            bins = similarity_sketch(items, settings.bands * settings.rows).reshape(settings.bands, settings.rows)
            bands = np.arange(settings.bands, dtype=np.uint64)
            for column in bins.T:
                bands = mix(bands * np.uint64(31) + column)
            rows.append((len(items), jaccard_join.set_key(items), bands.tobytes()))
        return pd.DataFrame(rows, columns=["size", "key", "parts"])

    return sketch


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: Column | None = None, settings: Settings = Settings()) -> DataFrame:
    """(key, n_shingles, component_id, kept) for every row.

    ``component_id`` is the smallest id reachable over links, and that document is kept.
    """
    source = docs.select(F.col(key).alias("id"), (F.col("text") if text is None else text).alias("text"))
    sketched = written(source.select("id", banded(settings)("text").alias("set")).select("id", "set.*"), "sketches")
    groups = jaccard_join.grouped(source, sketched, settings)
    return groups.withColumn("kept", F.col("id").eqNullSafe(F.col("component_id"))).withColumnRenamed("id", key)
