"""Words and word shingles shared by the corpus jobs.

A word is a run of characters other than the six ASCII white-space
characters.  ``bytes.split`` cuts UTF-8 text at exactly these, because every
byte of a longer character is 128 or more.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

_MULTIPLIERS = (np.random.default_rng(11)
                .integers(1 << 62, size=64).astype(np.uint64) | np.uint64(1))


def read_table(spark: SparkSession, folder: str, name: str,
               *columns: str) -> DataFrame:
    """The named columns of one table of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet").select(*columns)


@F.pandas_udf(LongType())
def _count_words(texts):
    return texts.map(lambda t: len(t.encode().split()) if t else 0)


def word_count(text: str) -> Column:
    """Number of words of a text column; 0 for null."""
    return _count_words(F.col(text))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that nearby values land far apart."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64,
                       len(words))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit hash per run of ``width`` consecutive words."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:count] * _MULTIPLIERS[0]
    for k in range(1, width):
        total += hashes[k:k + count] * _MULTIPLIERS[k]
    return mix(total)


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of a text's ``width``-word shingles, with A-Z in
    lower case.  A text of fewer words is one shingle; one without words has
    none."""
    words = text.encode().lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(window_hashes(word_hashes(words),
                                   min(width, len(words))))
