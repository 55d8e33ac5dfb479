"""Exact nearest vectors by narrowing score histograms.

All scores are computed, but none is stored: first coarse and then exact
histograms, added up over the whole table, locate each query's k-th best
score, and one more scan keeps what reaches it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seam.llm.words import read_table

QUERY_ROWS = 4_096
CANDIDATE_ROWS = 1_024
BIN_BITS = (10, 0)
LOWEST = -(1 << 62)
SCALE = 256


def whole_numbers(vector: str, scale: int = SCALE) -> Column:
    """``floor(scale * x)`` for each component; null for a vector that is null
    or holds a null or non-finite component."""
    values = F.transform(F.col(vector), lambda x: x.cast("double"))
    bad = F.exists(values, lambda x: x.isNull() | F.isnan(x)
                   | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(
        values, lambda x: F.floor(x * scale).cast("long")))


def _matrix(vectors, width: int) -> np.ndarray:
    """Rows padded with zeros, or cut, to ``width``: what one side lacks adds
    nothing to a product."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        v = v[:width]
        out[i, :len(v)] = v
    return out


def _scores(batches: Iterator[pd.DataFrame], ids: np.ndarray,
            queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Candidate ids and their scores (query by candidate), block by block;
    a query's own row scores ``LOWEST``.  Sums of whole numbers are exact in
    doubles up to 2**53."""
    for batch in batches:
        for start in range(0, len(batch), CANDIDATE_ROWS):
            part = batch.iloc[start:start + CANDIDATE_ROWS]
            own = part["id"].to_numpy()
            scores = (queries @ _matrix(part["v"].tolist(),
                                        queries.shape[1]).T).astype("int64")
            scores[ids[:, None] == own[None, :]] = LOWEST
            yield own, scores


def _histogram(ids, queries, floors, bits: int, k: int) -> Callable:
    """A scan that counts scores by query and bin, of those in the query's
    known bin or above it.  A block's bins below its own k-th score cannot
    hold the overall one and are left out."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, scores in _scores(batches, ids, queries):
            most = min(k, scores.shape[1])
            best = np.partition(scores, scores.shape[1] - most, axis=1)[
                :, -most:]
            row, column = np.nonzero((best >= floors[:, None])
                                     & (best > LOWEST))
            yield pd.DataFrame({"q": row.astype("int64"),
                                "bin": best[row, column] >> bits})
    return count


def _reaching(ids, queries, floors, k: int) -> Callable:
    """A scan that keeps scores above the k-th one, and of those equal to it
    the ``k`` smallest ids of each block."""

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for own, scores in _scores(batches, ids, queries):
            order = np.argsort(own, kind="stable")
            own, scores = own[order], scores[:, order]
            equal = scores == floors[:, None]
            equal &= np.cumsum(equal, axis=1) <= k
            row, column = np.nonzero(((scores > floors[:, None]) | equal)
                                     & (scores > LOWEST))
            yield pd.DataFrame({"query_id": ids[row], "id": own[column],
                                "score": scores[row, column]})
    return keep


def top_matches(queries: DataFrame, candidates: DataFrame, k: int
                ) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query, all
    where there are fewer: ``query_id``, ``rank``, ``id``, ``score``.

    Both tables have ``id`` (long) and ``v`` (array of whole numbers).  Equal
    scores go to smaller ids; a candidate with the query's own id is left out.
    Rows with a null id or vector take no part.  Queries are sent to the tasks
    in blocks of ``QUERY_ROWS``, each with its own scans of the candidates, so
    what a task holds does not grow with either table.
    """
    spark = queries.sparkSession
    candidates = candidates.where("id is not null and v is not null").select(
        "id", "v")
    queries = queries.where("id is not null and v is not null").select(
        "id", "v").dropDuplicates(["id"])
    blocks = max(1, math.ceil(queries.count() / QUERY_ROWS))
    asked = iter(queries.repartition(blocks).toLocalIterator())
    found = None
    while block := list(islice(asked, QUERY_ROWS)):
        ids = np.array([r["id"] for r in block], "int64")
        width = max(len(r["v"]) for r in block)
        matrix = _matrix([r["v"] for r in block], width)
        floors = np.full(len(ids), LOWEST, "int64")
        for bits in BIN_BITS:
            counts = candidates.mapInPandas(
                _histogram(ids, matrix, floors, bits, k),
                "q long, bin long").groupBy("q", "bin").count()
            down = Window.partitionBy("q").orderBy(F.desc("bin"))
            kth = (counts.withColumn("n", F.sum("count").over(down))
                   .where(F.col("n") >= k).groupBy("q")
                   .agg(F.max("bin").alias("bin")).collect())
            for row in kth:
                floors[row["q"]] = row["bin"] << bits
        kept = candidates.mapInPandas(
            _reaching(ids, matrix, floors, k),
            "query_id long, id long, score long")
        found = kept if found is None else found.union(kept)
    if found is None:
        return spark.createDataFrame(
            [], "query_id long, rank int, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read_table(spark, folder, "embeddings", "vec_id",
                         "embedding").select(
        F.col("vec_id").alias("id"), whole_numbers("embedding").alias("v"))
    return top_matches(vectors.where("id % 50 = 0"), vectors, 5
                       ).withColumnRenamed("id", "vec_id")
