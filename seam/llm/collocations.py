"""Phrases whose words occur together more often than chance.

Every word of the corpus starts a run of up to five words, and every phrase is
the beginning of some runs.  Runs go to shards by their leading words, so that
all runs which begin with a phrase meet.  Each shard sorts pointers to its runs
word by word, splitting them three ways around a middle one: the equal part is
a phrase, its size is the phrase's count, and only that part is looked at one
word deeper.  Parts below the least count are given up at once.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seam.llm.groups import sorted_groups
from seam.llm.words import mix, read_table, word_hashes
from seam.operators.ranking import top_k_per_group
from seam.operators.stats import join_small
from seam.session import run_dir

LONGEST = 5
LEAST = 100
PER_LANG = 2_000
SLICE_WORDS = 1 << 21
SHARD_WORDS = 1 << 22
CROWDED = 50_000
BUCKETS = 1 << 22
UNKNOWN = "und"

_BREAKS = bytes.maketrans(b".,;:!?\x0b\x0c\r", b"\n" * 9)
_MULTIPLIERS = (np.random.default_rng(13).integers(
    1 << 62, size=LONGEST).astype(np.uint64) | np.uint64(1))
_CODE = 21
_CODEC = "zstd"


def pieces(text: str | None) -> Iterator[list[bytes]]:
    """Words of each stretch between punctuation marks and line ends, with
    A-Z in lower case."""
    if text:
        for piece in text.encode().lower().translate(_BREAKS).split(b"\n"):
            yield piece.split()


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, Counter] = defaultdict(Counter)

    def counted() -> pd.DataFrame:
        rows = [(lang, word.decode(), n) for lang, words in counts.items()
                for word, n in words.items()]
        counts.clear()
        return pd.DataFrame(rows, columns=["lang", "phrase", "n"])

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            for words in pieces(text):
                counts[lang].update(words)
            if len(counts[lang]) > SLICE_WORDS:
                yield counted()
    yield counted()


class Vocabulary(dict):
    """Numbers the common words of a slice; rare words are 0."""

    def __init__(self, lang: str, ranks: np.ndarray):
        super().__init__()
        self.start, self.ranks = crc32(f"{lang}\0".encode()), ranks
        self.words, self.crowded = [b""], [False]

    def __missing__(self, word: bytes) -> int:
        rank = self.ranks[crc32(word, self.start) % len(self.ranks)]
        self[word] = code = len(self.words) if rank else 0
        if code:
            self.words.append(word)
            self.crowded.append(rank > 1)
        return code


def _distinct(runs: np.ndarray, times: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray]:
    """Equal runs as one, with the sum of their counts."""
    if not len(runs):
        return runs, times
    packed = [runs[:, 0] << _CODE * 2 | runs[:, 1] << _CODE | runs[:, 2],
              runs[:, 3] << _CODE | runs[:, 4]]
    order = np.lexsort(packed[::-1])
    new = np.zeros(len(runs), bool)
    new[0] = True
    for part in packed:
        part = part[order]
        new[1:] |= part[1:] != part[:-1]
    first = np.flatnonzero(new)
    return runs[order[first]], np.add.reduceat(times[order], first)


def cut_runs(codes: np.ndarray, crowded: np.ndarray
             ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct runs of common words in a slice, how often they occur, and the
    number of leading words that pick their shard.

    A run goes by its first two words, or by more if those are crowded, up to
    the first word that isn't.  Phrases shorter than that would be scattered,
    so they come as runs of their own; a run counts only for phrases of at
    least its leading words.
    """
    line = np.append(codes, np.zeros(LONGEST, np.int64))
    at = np.flatnonzero((line[:-1] > 0) & (line[1:] > 0))
    runs = line[at[:, None] + np.arange(LONGEST)]
    runs *= np.logical_and.accumulate(runs > 0, axis=1)
    runs, times = _distinct(runs, np.ones(len(runs), np.int64))
    full = crowded[runs] & (runs > 0)
    leading = np.minimum(np.logical_and.accumulate(full, axis=1).sum(axis=1)
                         + 1, (runs > 0).sum(axis=1))
    leading = np.maximum(leading, 2)
    yield runs, times, leading
    for size in range(2, LONGEST):
        longer = leading > size
        short = runs[longer]
        short[:, size:] = 0
        short, sums = _distinct(short, times[longer])
        yield short, sums, np.full(len(short), size)


def _pack(runs: np.ndarray, times: np.ndarray, leading: np.ndarray) -> bytes:
    """Runs column by column, which compresses well as they are sorted."""
    table = np.vstack([runs.T, times, leading]).astype(np.int32)
    return pa.compress(table.tobytes(), _CODEC, asbytes=True)


def _unpack(size: int, packed: bytes) -> np.ndarray:
    rows = LONGEST + 2
    return np.frombuffer(pa.decompress(packed, 4 * rows * size, _CODEC),
                         np.int32).reshape(rows, size)


def _deal_runs(ranks, shards: dict[str, int]):
    """Send the runs of each slice of the texts to their shards, one row per
    shard."""

    def dealt(lang: str, words: Vocabulary, codes: list[int]) -> pd.DataFrame:
        parts = [np.concatenate(p) for p in zip(*cut_runs(
            np.array(codes, np.int64), np.array(words.crowded)))]
        runs, times, leading = parts
        hashes = word_hashes(words.words)[runs] * _MULTIPLIERS
        hashes[np.arange(LONGEST) >= leading[:, None]] = 0
        shard = (mix(hashes.sum(axis=1)) % np.uint64(shards[lang])).astype(int)
        order = np.argsort(shard, kind="stable")
        cuts = np.flatnonzero(np.diff(shard[order], prepend=-1))
        rows = []
        for a, b in zip(cuts, np.append(cuts[1:], len(order))):
            own = order[a:b]
            used, place = np.unique(runs[own], return_inverse=True)
            rows.append((
                lang, shard[own[0]],
                b" ".join(words.words[u] for u in used if u).decode(), b - a,
                _pack(place.reshape(-1, LONGEST) + (used[0] > 0), times[own],
                      leading[own])))
        return pd.DataFrame(rows, columns=["lang", "shard", "words", "size",
                                           "runs"])

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, tuple[Vocabulary, list[int]]] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                if lang not in held:
                    held[lang] = Vocabulary(lang, ranks.value), []
                words, codes = held[lang]
                for piece in pieces(text):
                    codes.extend(map(words.__getitem__, piece))
                    codes.append(0)
                    if len(codes) >= SLICE_WORDS:
                        yield dealt(lang, words, codes)
                        words, codes = held[lang] = Vocabulary(
                            lang, ranks.value), []
        for lang, (words, codes) in held.items():
            if codes:
                yield dealt(lang, words, codes)
    return deal


def frequent_beginnings(runs: np.ndarray, times: np.ndarray,
                        leading: np.ndarray, least: int
                        ) -> Iterator[tuple[np.ndarray, int]]:
    """Every beginning of two words or more that occurs ``least`` times, with
    its count, by sorting pointers to the runs (one per column) word by word.
    """
    parts = [(np.arange(len(times)), 0)]
    while parts:
        pointers, depth = parts.pop()
        word = runs[depth, pointers]
        middle = word[len(word) // 2]
        equal = pointers[word == middle]
        for side in (pointers[word < middle], pointers[word > middle]):
            if times[side].sum() >= least:
                parts.append((side, depth))
        if middle and times[equal].sum() >= least:
            size = depth + 1
            count = int(times[equal[leading[equal] <= size]].sum())
            if size > 1 and count >= least:
                yield runs[:size, equal[0]], count
            if size < LONGEST:
                parts.append((equal, size))


def _count_shards(least: int):

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in sorted_groups(batches, ["lang", "shard"]):
            codes: dict[str, int] = {"": 0}
            parts = []
            for words, size, packed in zip(group["words"], group["size"],
                                           group["runs"]):
                own = np.array([codes.setdefault(w, len(codes))
                                for w in ["", *words.split(" ")]], np.int32)
                part = _unpack(size, packed)
                parts.append(np.vstack([own[part[:LONGEST]], part[LONGEST:]]))
            names = list(codes)
            table = np.hstack(parts)
            found = frequent_beginnings(table[:LONGEST], table[LONGEST],
                                        table[LONGEST + 1], least)
            lang = group["lang"].iloc[0]
            yield pd.DataFrame(
                [(lang, " ".join(names[w] for w in phrase), len(phrase), n)
                 for phrase, n in found], columns=["lang", "phrase", "size", "n"])
    return count


def _word_ranks(words: DataFrame, least: int) -> np.ndarray:
    """A table of fixed size that tells by a word's checksum whether it may be
    common (1) or crowded (2).  Checksums that coincide only let more through.
    """
    bucket = F.crc32(F.concat("lang", F.lit("\0"), "phrase")) % BUCKETS
    common = words.where(F.col("n") >= least).groupBy(
        bucket.cast("int").alias("bucket")).agg(
        F.max(F.when(F.col("n") > CROWDED, 2).otherwise(1)).alias("rank")
    ).toPandas()
    ranks = np.zeros(BUCKETS, np.uint8)
    ranks[common["bucket"]] = common["rank"]
    return ranks


def count_phrases(docs: DataFrame, least: int = LEAST
                  ) -> tuple[DataFrame, DataFrame]:
    """Count every phrase of up to ``LONGEST`` words within the pieces of the
    texts of each language: all single words (lang, phrase, n), and the longer
    phrases that occur ``least`` times (lang, phrase, size, n)."""
    spark = docs.sparkSession
    folder = run_dir(spark, "collocations")
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN))
                        .alias("lang"), "text").where("text is not null")
    (texts.mapInPandas(_count_words, "lang string, phrase string, n long")
     .groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
     .write.parquet(f"{folder}/words"))
    words = spark.read.parquet(f"{folder}/words")
    shards = {r.lang: -(-r.n // SHARD_WORDS) for r in
              words.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    ranks = spark.sparkContext.broadcast(_word_ranks(words, least))
    (texts.mapInPandas(_deal_runs(ranks, shards),
                       "lang string, shard long, words string, size int, "
                       "runs binary")
     .repartition(max(1, sum(shards.values())), "lang", "shard")
     .sortWithinPartitions("lang", "shard")
     .mapInPandas(_count_shards(least),
                  "lang string, phrase string, size int, n long")
     .write.parquet(f"{folder}/phrases"))
    return words, spark.read.parquet(f"{folder}/phrases")


def collocations(docs: DataFrame, least: int = LEAST,
                 per_lang: int = PER_LANG) -> DataFrame:
    """The best phrases of two to five words in each language, by how much
    more often their parts meet than they would by chance.

    ``docs`` has text and lang; null lang is ``und``, null texts have no words.
    With ``n`` words in the language, a phrase found ``a`` times whose parts
    occur ``l`` and ``r`` times scores the whole part of 1000 a n / (l r) at the
    cut where that is lowest, the first of equals.  A phrase is left out if one
    that contains it occurs as often.  Returns ``lang``, ``rank``, ``phrase``,
    ``a``, ``l``, ``r``, ``n`` and ``score``, at most ``per_lang`` rows per
    language: highest score first, then the highest count, then by bytes.
    """
    words, phrases = count_phrases(docs, least)
    counts = words.where(F.col("n") >= least).unionByName(
        phrases.drop("size")).withColumnRenamed("n", "times")
    parts = F.split("phrase", " ")
    cuts = phrases.withColumn("k", F.explode(F.sequence(
        F.lit(1), F.col("size") - 1))).withColumns({
            "left": F.array_join(F.slice(parts, F.lit(1), F.col("k")), " "),
            "right": F.array_join(F.slice(parts, F.col("k") + 1, F.col("size")),
                                  " ")})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side),
                                       F.col("times").alias(name)),
                         ["lang", side])
    totals = words.groupBy("lang").agg(F.sum("n").alias("words"))
    # Products of three counts may pass 64 bits.
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("n", "words", "l", "r")}
    score = F.call_function("div", exact["n"] * exact["words"] * 1000,
                            exact["l"] * exact["r"])
    scored = join_small(cuts, totals, "lang").groupBy("lang", "phrase").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"),
        F.first("n").alias("a"), F.first("words").alias("n"))

    inner = F.explode(F.array(
        F.array_join(F.slice(parts, F.lit(1), F.col("size") - 1), " "),
        F.array_join(F.slice(parts, F.lit(2), F.col("size") - 1), " ")))
    around = phrases.where("size > 2").select(
        "lang", inner.alias("phrase"), F.col("n").alias("longer")).groupBy(
        "lang", "phrase").agg(F.max("longer").alias("longer"))
    best = scored.join(around, ["lang", "phrase"], "left").where(
        "longer is null or longer < a").select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    return top_k_per_group(
        best, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")],
        per_lang).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of each language over all documents."""
    return collocations(read_table(spark, folder, "documents", "text", "lang"))
