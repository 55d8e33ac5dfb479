"""Removing passages that an earlier document already has.

A passage repeats if 13 consecutive words of it also start in another
document.  Equal windows have equal anchors (the window's five words with the
smallest hash), so text around an anchor that only one document has needs no
further look.  The rest goes to shards by anchor: each shard confirms which
windows recur, compiles them into an Aho-Corasick automaton and streams
all its text through it to find every occurrence.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seam.llm.words import mix, read_table, window_hashes, word_hashes

WINDOW = 13
ANCHOR = 5
CROWDED = 5_000
SHARD_PHRASES = 20_000
SALTS = 64


def anchors(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each window of the text, the place and hash of its anchor."""
    grams = window_hashes(word_hashes(words), ANCHOR)
    span = WINDOW - ANCHOR + 1
    if len(grams) < span:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(grams, span)
    place = np.arange(len(views)) + views.argmin(axis=1)
    return place, grams[place].view(np.int64)


def _list_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        keys, found = [], []
        for key, text in zip(batch["doc_id"], batch["text"]):
            values = np.unique(anchors(text.encode().split())[1])
            keys.append(np.full(len(values), key, np.int64))
            found.append(values)
        yield pd.DataFrame({"doc_id": np.concatenate(keys or [[]]).astype(
            "int64"), "anchor": np.concatenate(found or [[]]).astype("int64")})


def _cut_phrases(only_crowded: bool = False):
    """Cut out the stretch of windows around each repeated anchor, as text.

    An anchor of very many documents, such as one in a common line, would
    gather their varying surroundings in one shard.  Its windows go out one
    by one under their own hash instead, so only equal ones meet, and those
    are dealt over ``SALTS`` shards.  A phrase that a document repeats is one
    row with all its places.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows: dict[tuple, list[int]] = {}
            for key, text, version, shared, crowded in zip(
                    batch["doc_id"], batch["text"], batch["version"],
                    batch["shared"], batch["crowded"]):
                words = text.encode().split()
                place, anchor = anchors(words)
                alone = np.isin(anchor, np.asarray(crowded, np.int64))
                wanted = alone if only_crowded else np.isin(
                    anchor, np.asarray(shared, np.int64))
                cuts = np.flatnonzero(np.diff(place, prepend=-1) | alone)
                for a, b in zip(cuts, np.append(cuts[1:], len(place))):
                    if not wanted[a]:
                        continue
                    phrase = words[a:b + WINDOW - 1]
                    shard, salt = int(anchor[a]), 0
                    if alone[a]:
                        shard = int(mix(window_hashes(
                            word_hashes(phrase), WINDOW)).view(np.int64)[0])
                        salt = key % SALTS
                    rows.setdefault((shard, salt, key, version,
                                     b" ".join(phrase)), []).append(a)
            yield pd.DataFrame(
                [(*row, phrase.decode(), places)
                 for (*row, phrase), places in rows.items()],
                columns=["shard", "salt", "doc_id", "version", "phrase",
                         "places"])
    return cut


class Letters(dict):
    """Gives each word of a shard a character of its own, so a window is a
    string of 13 characters."""

    def __missing__(self, word: str) -> str:
        code = len(self) + 1
        self[word] = letter = chr(code if code < 0xD800 else code + 0x800)
        return letter


def _merged(places, ranges: list[tuple[int, int]]
            ) -> Iterator[tuple[int, int]]:
    """Ranges of a phrase moved to each of its places, joined where they
    touch."""
    a = b = -1
    for begin, end in sorted((int(p) + r[0], int(p) + r[1])
                             for p in places for r in ranges):
        if begin > b:
            if b >= 0:
                yield a, b
            a = begin
        b = max(b, end)
    yield a, b


def _covered(rows: pd.DataFrame, first: dict[str, int], letters: Letters
             ) -> pd.DataFrame:
    """Stretches of the phrases in ``rows`` (sorted by doc_id) whose windows
    an earlier document has.

    ``first`` keeps the first document of each window.  Phrases and windows
    that another document has as well go into the automaton, which then finds
    all their places in every phrase; equal phrases are read once.
    """
    automaton = ahocorasick.Automaton()
    phrases: dict[str, str] = {}
    owners: dict[str, int | None] = {}
    for key, text in zip(rows["doc_id"].tolist(), rows["phrase"]):
        if text not in phrases:
            phrases[text] = "".join(map(letters.__getitem__, text.split(" ")))
            owners[text] = key
        elif owners[text] in (key, None):
            continue
        else:
            phrase, owner, owners[text] = phrases[text], owners[text], None
            automaton.add_word(phrase, (first.get(phrase, owner), len(phrase)))
            continue
        phrase = phrases[text]
        for i in range(len(phrase) - WINDOW + 1):
            window = phrase[i:i + WINDOW]
            if first.setdefault(window, key) < key:
                automaton.add_word(window, (first[window], WINDOW))
    out = []
    if len(automaton):
        automaton.make_automaton()
        found = {text: [(end + 1 - size, end + 1, owner)
                        for end, (owner, size) in automaton.iter(phrase)]
                 for text, phrase in phrases.items()}
        for key, version, text, places in zip(
                rows["doc_id"].tolist(), rows["version"].tolist(),
                rows["phrase"], rows["places"]):
            earlier = [(a, b) for a, b, owner in found[text] if owner < key]
            if earlier and len(places):
                out += [(key, version, a, b)
                        for a, b in _merged(places, earlier)]
    return pd.DataFrame(out, columns=["doc_id", "version", "a", "b"])


def _search_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Search whole shards together, about ``SHARD_PHRASES`` phrases at a time;
    a larger one is searched in slices that share what came first."""
    rows, first, letters = None, {}, Letters()
    for batch in batches:
        rows = batch if rows is None else pd.concat([rows, batch])
        if len(rows) < SHARD_PHRASES:
            continue
        shard = rows["shard"].to_numpy()
        cut = np.searchsorted(shard, shard[-1])
        if cut:
            yield _covered(rows[:cut].sort_values("doc_id", kind="stable"),
                           first, letters)
            rows, first, letters = rows[cut:], {}, Letters()
        else:
            yield _covered(rows, first, letters)
            rows = None
    if rows is not None:
        yield _covered(rows.sort_values("doc_id", kind="stable"), first, letters)


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for key, text, version, ranges in zip(
                batch["doc_id"], batch["text"], batch["version"],
                batch["ranges"]):
            words = text.encode().split() if text else []
            kept, at = [], 0
            if ranges is not None and len(words) >= WINDOW:
                for r in sorted((r["a"], r["b"]) for r in ranges
                                if r["version"] == version):
                    kept += words[at:max(at, r[0])]
                    at = max(at, r[1])
            kept += words[at:]
            rows.append((key, len(words), len(words) - len(kept),
                         b" ".join(kept).decode()))
        yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed",
                                          "kept_text"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Take out of each text every word covered by a 13-word window that also
    starts in a document with a smaller doc_id.

    ``docs`` has doc_id and text.  Returns ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept_text`` (the remaining words, one space between
    them), one row per row of ``docs``.  Windows are judged on the input, not
    on what is left.  Null texts count as empty; a row without doc_id keeps
    its text, and rows that share a doc_id do not count as repeats of each
    other.
    """
    # Rows that share a doc_id are told apart by a checksum of their text.
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
    known = "doc_id is not null and text is not null"
    texts = rows.where(known)
    shared = _with_counts(texts.mapInPandas(
        _list_anchors, "doc_id long, anchor long")).groupBy("doc_id").agg(
            F.collect_set("anchor").alias("shared"),
            F.collect_set(F.when(F.col("n") > CROWDED, F.col("anchor")))
            .alias("crowded"))
    columns = ("shard long, salt int, doc_id long, version long, "
               "phrase string, places array<int>")
    phrases = texts.join(shared, "doc_id").mapInPandas(_cut_phrases(), columns)
    # Each salted part of a crowded window also gets the window's first
    # document, found before the rows are dealt.
    first = (texts.join(shared.where("size(crowded) > 0"), "doc_id")
             .mapInPandas(_cut_phrases(True), columns)
             .groupBy("shard", "phrase")
             .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n"))
             .where("n > 1").select(
                 "shard", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
                 .alias("salt"), "doc_id",
                 F.lit(0).cast("long").alias("version"), "phrase",
                 F.array().cast("array<int>").alias("places")))
    ranges = (phrases.unionByName(first).repartition("shard", "salt")
              .sortWithinPartitions("shard", "salt", "doc_id")
              .mapInPandas(_search_shards,
                           "doc_id long, version long, a int, b int")
              .groupBy("doc_id")
              .agg(F.collect_list(F.struct("version", "a", "b"))
                   .alias("ranges")))
    result = "doc_id long, n_words long, n_removed long, kept_text string"
    return texts.join(ranges, "doc_id", "left").mapInPandas(
        _remove, result).unionByName(
        rows.where(f"not ({known})").withColumn("ranges", F.lit(None).cast(
            "array<struct<version:long,a:int,b:int>>")).mapInPandas(
            _remove, result))


def _with_counts(listed: DataFrame) -> DataFrame:
    """Anchors of two documents or more, with the number of documents.

    One shuffle brings equal anchors side by side; a task only ever holds the
    rows of one anchor, two numbers each.
    """
    return listed.withColumn("n", F.count(F.lit(1)).over(
        Window.partitionBy("anchor"))).where("n > 1")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a checksum of the
    rest."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed",
        F.sha2("kept_text", 256).alias("kept_sha256"))
