"""Text quality scores from supervised subword embeddings.

Every word has a hashed vector of its own and one for each of its character
n-grams, and so has a word pair that says the same twice; a text is the average
of its words, and a softmax layer turns the average into the probability of
each label.  Vectors and layer are learned
together by stochastic gradient descent in NumPy.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seam.llm.words import read_table

BUCKETS = 1 << 18
DIMENSIONS = 8
SHORTEST, LONGEST = 3, 4
TRAINING_ROWS = 4_000
EPOCHS = 5
PRIOR_WORDS = 5
LEARNING_RATE = 20.0
ACCEPTED_FROM = 0.3
CACHE_ENTRIES = 500_000
CACHE_BYTES = 64
# The bucket of every word pair that says the same twice.
REPEAT = 0


def word_features(word: bytes, buckets: int = BUCKETS) -> list[int]:
    """Hashed buckets of a word and its character n-grams, marked at both
    ends."""
    marked = b"<" + word + b">"
    size = len(marked)
    return [crc32(marked) % buckets] + [
        crc32(marked[i:i + n], n) % buckets
        for n in range(SHORTEST, LONGEST + 1) for i in range(size - n + 1)]


def repeats(words: list[bytes]) -> int:
    """Number of words equal to the word before them."""
    return sum(map(eq, words, words[1:]))


def text_features(text: str | None, buckets: int = BUCKETS,
                  known: dict | None = None
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a whole text and their share of its average, in
    which ``PRIOR_WORDS`` blank words keep very short texts near the middle."""
    words = text.encode().split() if text else []
    if not words:
        return np.empty(0, np.int32), np.empty(0, np.float32)
    known = {} if known is None else known
    size = len(words) + PRIOR_WORDS
    share: Counter = Counter({REPEAT: repeats(words) / size})
    for word, times in Counter(words).items():
        features = known.get(word)
        if features is None:
            features = known[word] = word_features(word, buckets)
        part = times / len(features) / size
        for f in features:
            share[f] += part
    return (np.fromiter(share.keys(), np.int32, len(share)),
            np.fromiter(share.values(), np.float32, len(share)))


def train(texts: list[str | None], labels: list[int], seed: int = 5,
          buckets: int = BUCKETS) -> tuple[np.ndarray, float]:
    """Fit the vectors and the softmax layer on labels 0 and 1.

    Returns what scoring needs: for each bucket its vector's pull towards
    label 1, and the offset.  Without texts every score is 0.5.
    """
    draw = np.random.default_rng(seed)
    vectors = draw.normal(0, 0.1, (buckets, DIMENSIONS)).astype(np.float32)
    layer = draw.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    offset = np.zeros(2, np.float32)
    known: dict[bytes, list[int]] = {}
    rows = [text_features(t, buckets, known) for t in texts]
    steps, done = EPOCHS * len(rows), 0
    for _ in range(EPOCHS):
        for i in draw.permutation(len(rows)):
            rate = LEARNING_RATE * (1 - done / steps)
            done += 1
            ids, share = rows[i]
            mean = share @ vectors[ids]
            odds = mean @ layer + offset
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[labels[i]] -= 1
            pull = layer @ error
            layer -= 0.02 * rate * np.outer(mean, error)
            offset -= 0.002 * rate * error
            vectors[ids] -= rate * np.outer(share, pull)
    towards = layer[:, 1] - layer[:, 0]
    return vectors @ towards, float(offset[1] - offset[0])


class Scorer(dict):
    """Scores whole texts; remembers the pull of words it has met, up to a
    fixed number."""

    def __init__(self, pull: np.ndarray, offset: float):
        super().__init__()
        self.pull, self.offset = pull, offset

    def __missing__(self, word: bytes) -> float:
        value = float(self.pull[word_features(word, len(self.pull))].mean())
        if len(word) <= CACHE_BYTES:
            if len(self) >= CACHE_ENTRIES:
                self.clear()
            self[word] = value
        return value

    def score(self, text: str | None) -> float:
        """Probability of label 1; a text without words has the offset's."""
        words = text.encode().split() if text else []
        mean = (sum(map(self.__getitem__, words))
                + repeats(words) * float(self.pull[REPEAT])
                ) / (len(words) + PRIOR_WORDS)
        return float(1 / (1 + np.exp(-np.clip(mean + self.offset, -50, 50))))


def sample_labelled(docs: DataFrame, labels: DataFrame, most: int
                    ) -> pd.DataFrame:
    """At most about ``most`` labelled texts, chosen by a hash of doc_id: the
    columns ``text`` and ``label``.  Labels other than 0 and 1 are left out."""
    known = labels.where("label in (0, 1) and doc_id is not null")
    share = min(1.0, most / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit(3)),
                                F.lit(1 << 30)) < int(share * (1 << 30)))
    return (docs.join(F.broadcast(chosen.dropDuplicates(["doc_id"])), "doc_id")
            .select("doc_id", "text", F.col("label").cast("int"))
            .toPandas().sort_values("doc_id", ignore_index=True))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Every fifth document by checksum, kept from training to measure
    accuracy."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def score_quality(docs: DataFrame, labelled: DataFrame, labels: DataFrame,
                  name: str = "score", most: int = TRAINING_ROWS) -> DataFrame:
    """Add the probability that a text has label 1, replacing a column of that
    name.

    The model is fitted on ``labelled`` (doc_id, text) with ``labels``
    (doc_id, label).  Rows of ``docs`` all get a score, null and empty texts
    too.  ``most`` bounds the texts used for fitting, whatever the input size;
    the fitted table has a fixed size, so it can be sent to every task.
    """
    sample = sample_labelled(labelled, labels, most)
    model = docs.sparkSession.sparkContext.broadcast(
        train(sample["text"].tolist(), sample["label"].tolist()))

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(*model.value)
        for texts in batches:
            yield texts.map(scorer.score).astype("float64")

    # A deterministic function would run again for each filter on the score.
    return docs.withColumn(name, scored.asNondeterministic()(F.col("text")))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled documents
    that are not held out."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    labels = read_table(spark, folder, "labels", "doc_id", "quality").select(
        "doc_id", F.col("quality").alias("label")).where(~is_held_out())
    return score_quality(docs, docs, labels).select(
        "doc_id", is_held_out().alias("held_out"), "score",
        (F.col("score") >= ACCEPTED_FROM).cast("int").alias("predicted"))
