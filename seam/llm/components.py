"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seam.session import run_dir


def _stored(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (columns ``a``, ``b``, both long) with
    the smallest node it can reach: columns ``node``, ``component``.

    Each round points every node's larger neighbours at its smallest one,
    then every node and its smaller neighbours at their smallest (large star
    and small star), until a round changes nothing.  Minima are combined
    before the shuffle and joins on a crowded node can be split, so no
    component has to fit in one task.  Each round is written to the shared
    folder, which keeps plans short and survives lost executors.
    """
    spark = links.sparkSession
    folder = run_dir(spark, "components")
    stars = _stored(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(), f"{folder}/0")
    before = None
    for step in count(1):
        # Large star: v > u goes to the smallest of u and its neighbours.
        both = stars.select("a", "b").union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(
            "a", F.least("a", "m").alias("m"))
        large = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct())
        # Small star: smaller neighbours of u, and u, go to the smallest.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", F.col("m").alias("b")))
                 .where("a <> b").distinct())
        stars = _stored(small, f"{folder}/{step}")
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast(
            "decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(stars.select("b", "b").distinct()))
