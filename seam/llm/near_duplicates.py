"""Classes of near-duplicate documents.

Each document's set of word shingles is summed up by a MinHash signature, and
documents are posted under each coordinate and value of it.  Two similar
documents collide in many coordinates, so only a prefix of each document's
rarest postings has to be searched, and crowded posting lists, such as those of
a common phrase, are skipped.  Documents that collide often enough are then
compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seam.llm.components import connected_components
from seam.llm.groups import sorted_groups
from seam.llm.words import read_table, shingles
from seam.session import run_dir

WIDTH = 5
COORDINATES = 24
MISSED = 1e-6
TILE_ROWS = 2_000
TILE_SHINGLES = 1_000_000

_seeds = np.random.default_rng(7).integers(
    1 << 62, size=(COORDINATES, 1)).astype(np.uint64)
_spread = np.uint64(0x9E3779B97F4A7C15)


def signature(values: np.ndarray) -> np.ndarray:
    """Smallest scrambled value of a shingle set under each coordinate."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(values), 4096):
        part = (values[None, start:start + 4096] ^ _seeds) * _spread
        np.minimum(least, (part ^ (part >> np.uint64(32))).min(axis=1),
                   out=least)
    return (least >> np.uint64(33)).astype("int32")


def match_threshold(percent: int, missed: float = MISSED) -> int:
    """Most equal coordinates that can be asked for while a pair at the
    similarity threshold falls short with a chance under ``missed``."""
    p, tail = percent / 100, 0.0
    for matches in range(COORDINATES + 1):
        tail += comb(COORDINATES, matches) * p**matches * (
            1 - p)**(COORDINATES - matches)
        if tail > missed:
            return max(1, matches)
    return COORDINATES


def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for key, text in zip(batch["doc_id"], batch["text"]):
            values = shingles(text, WIDTH)
            rows.append((key, len(values),
                         int(np.bitwise_xor.reduce(values * _spread)
                             >> np.uint64(1)) if len(values) else 0,
                         signature(values) if len(values) else None))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_hash",
                                          "signature"])


def _stars(links: list[tuple[int, np.ndarray]], ids: np.ndarray
           ) -> pd.DataFrame:
    a = [ids[i] for i, found in links for _ in found]
    b = [ids[j] for _, found in links for j in found]
    return pd.DataFrame({"a": np.array(a, "int64"), "b": np.array(b, "int64")})


def _spanning_links(size: int, linked) -> list[tuple[int, np.ndarray]]:
    """Links that connect what ``linked(i, rest)`` connects.  Every row is
    compared with all rows that no link has reached yet, so a group of alike
    rows costs one comparison each, and no list of pairs is made."""
    rest = np.arange(size)
    links = []
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            i = queue.pop()
            hit = linked(i, rest)
            if hit.any():
                links.append((i, rest[hit]))
                queue.extend(rest[hit])
                rest = rest[~hit]
    return links


def _colliding(threshold: int):
    """Link documents of a posting list that share ``threshold`` coordinates
    or more."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in sorted_groups(batches, ["key", "i", "j"]):
            if len(group) < 2:
                continue
            marks = np.vstack(group["signature"].tolist())
            links = _spanning_links(len(group), lambda i, rest: (
                marks[rest] == marks[i]).sum(axis=1) >= threshold)
            if links:
                yield _stars(links, group["doc_id"].to_numpy())
    return compare


def _similar(percent: int):
    """Link documents of a tile whose full shingle sets are similar enough."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in sorted_groups(batches, ["component", "i", "j"]):
            if len(group) < 2:
                continue
            sets = [shingles(t, WIDTH) for t in group["text"]]
            sizes = np.array([len(s) for s in sets])
            owner = np.repeat(np.arange(len(sets)), sizes)
            _, place, times = np.unique(np.concatenate(sets),
                                        return_inverse=True,
                                        return_counts=True)
            # Shingles of one document alone are in no intersection.
            shared = times[place] > 1
            place, owner = place[shared], owner[shared]
            ends = np.searchsorted(owner, np.arange(len(sets) + 1))
            mark = np.zeros(len(times), bool)

            def linked(i, rest, place=place, owner=owner, ends=ends,
                       mark=mark, sizes=sizes):
                own = place[ends[i]:ends[i + 1]]
                mark[own] = True
                if len(rest) < 16:
                    common = np.array([np.count_nonzero(
                        mark[place[ends[r]:ends[r + 1]]]) for r in rest])
                else:
                    common = np.bincount(owner[mark[place]],
                                         minlength=len(sizes))[rest]
                mark[own] = False
                return 100 * common >= percent * (
                    sizes[i] + sizes[rest] - common)

            links = _spanning_links(len(sets), linked)
            if links:
                yield _stars(links, group["doc_id"].to_numpy())
    return compare


def _tiles(rows: DataFrame, keys: list[str], blocks: str) -> DataFrame:
    """Deal each group into blocks by document and repeat a row for each pair
    of blocks it is part of, so that large groups spread over many tasks."""
    own = F.pmod(F.xxhash64("doc_id", F.lit(9)), F.col(blocks))
    return (rows.withColumn("_own", own)
            .withColumn("_other", F.explode(F.sequence(
                F.lit(0).cast("long"), F.col(blocks) - 1)))
            .withColumn("i", F.least("_own", "_other"))
            .withColumn("j", F.greatest("_own", "_other"))
            .drop("_own", "_other", blocks)
            .repartition(*keys, "i", "j")
            .sortWithinPartitions(*keys, "i", "j"))


def near_duplicate_classes(docs: DataFrame, percent: int) -> DataFrame:
    """The class of each document under links between shingle sets whose
    intersection is at least ``percent`` per cent of their union.

    ``docs`` has doc_id and text.  Returns one row per row of ``docs``:
    ``doc_id``, ``n_shingles`` (distinct shingles of five words),
    ``component_id`` (smallest doc_id reachable over links) and ``kept`` (is
    it this document).  Texts without words, null ones included, have no
    shingles and no links; a row without doc_id is kept and linked to nothing.
    Rows that repeat a doc_id are in one class only if their texts are.

    Documents with equal sets are taken as one from the start.  A pair exactly
    at the threshold is missed with a chance under ``MISSED``.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "near-duplicates")
    (docs.where("doc_id is not null").select("doc_id", "text").mapInPandas(
        _describe, "doc_id long, n_shingles long, set_hash long, "
                   "signature array<int>")
     .write.parquet(f"{folder}/sets"))
    described = spark.read.parquet(f"{folder}/sets")
    same = ["set_hash", "n_shingles"]
    (described.where("n_shingles > 0").groupBy(*same)
     .agg(F.min("doc_id").alias("doc_id"),
          F.first("signature").alias("signature"))
     .write.parquet(f"{folder}/distinct"))
    distinct = spark.read.parquet(f"{folder}/distinct")

    # Postings; a value of one document alone collides with nothing.
    threshold = match_threshold(percent)
    posted = distinct.select("doc_id", F.posexplode("signature")).select(
        "doc_id", F.xxhash64("pos", "col").alias("key"))
    crowded = posted.groupBy("key").count().where("count > 1")
    # A pair with enough matches shares one of the rarest postings of both.
    lonely = F.lit(COORDINATES) - F.size("postings")
    prefix = F.greatest(F.lit(0), F.lit(COORDINATES - threshold + 1) - lonely)
    searched = (posted.join(crowded, "key").groupBy("doc_id")
                .agg(F.array_sort(F.collect_list(F.struct("count", "key")))
                     .alias("postings"))
                .select("doc_id", F.explode(F.slice("postings", F.lit(1),
                                                    prefix)).alias("p"))
                .select("doc_id", "p.key", F.ceil(F.col("p.count") / TILE_ROWS)
                        .alias("blocks")))
    candidates = _tiles(searched.join(distinct.select("doc_id", "signature"),
                                      "doc_id"), ["key"], "blocks")
    likely = connected_components(candidates.mapInPandas(
        _colliding(threshold), "a long, b long"))

    # Full sets are compared within each group of likely duplicates.
    members = likely.withColumnRenamed("node", "doc_id").join(
        distinct.select("doc_id", "n_shingles"), "doc_id")
    blocks = members.groupBy("component").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / TILE_ROWS),
        F.ceil(F.sum("n_shingles") / TILE_SHINGLES)).alias("blocks"))
    texts = docs.select("doc_id", "text").join(
        members.join(blocks, "component").drop("n_shingles"), "doc_id")
    found = connected_components(
        _tiles(texts, ["component"], "blocks").mapInPandas(
            _similar(percent), "a long, b long"))
    classes = distinct.join(
        found.select(F.col("node").alias("doc_id"), "component"), "doc_id",
        "left").select(*same, F.coalesce("component", "doc_id")
                       .alias("component"))
    whole = described.select("doc_id", *same).join(classes, same, "left")
    nameless = docs.where("doc_id is null").select(
        "doc_id", F.lit(0).cast("long").alias("n_shingles"),
        F.lit(None).cast("long").alias("component_id"))
    return (whole.select("doc_id", "n_shingles",
                         F.coalesce("component", "doc_id")
                         .alias("component_id"))
            .union(nameless)
            .withColumn("kept", F.col("doc_id").eqNullSafe(
                F.col("component_id"))))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document at a similarity of 0.85."""
    return near_duplicate_classes(
        read_table(spark, folder, "documents", "doc_id", "text"), 85)
