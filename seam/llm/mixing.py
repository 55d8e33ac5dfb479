"""Mixing sources to target weights by dependent rounding.

Every document of a source should appear ``target / source size`` times.  The
whole part of that rate is certain; the fractional parts are rounded two at a
time.  A pair of documents trades probability, weighted by size, until one of
them is in or out, so the words taken from a source stay within one document
of its target instead of drifting as independent draws would.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seam.llm.words import read_table, word_count
from seam.session import run_dir

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
ROWS_PER_GROUP = 4_000
FAN_IN = 1_000
MAX_SOURCES = 100_000


def share_targets(sizes: dict[str | None, int], weights: tuple = WEIGHTS,
                  most: int = MAX_COPIES) -> dict[str | None, float]:
    """Share the total size over the sources, in code point order with null
    last, by the repeating ``weights``.  A source stops at ``most`` times its
    size; what it leaves is shared again among the others."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    open_sources, left = list(order), float(sum(sizes.values()))
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if unit * weight[s] > most * sizes[s]]
        if not full:
            targets |= {s: unit * weight[s] for s in open_sources}
            break
        for s in full:
            targets[s] = float(most * sizes[s])
            left -= targets[s]
            open_sources.remove(s)
    return targets


def _chance(*parts) -> float:
    """A number from 0 to 1 that depends on nothing but its arguments."""
    return xxhash.xxh3_64_intdigest(repr(parts).encode()) / 2.0**64


def _round_pairs(rows: Iterator[tuple], seed: int, last: bool
                 ) -> Iterator[tuple]:
    """Round ``(row, size, probability)`` in order; yields ``(row, size,
    probability)`` with 0 or 1 for settled rows.  The one row left over keeps
    its fraction, or is drawn by it when ``last``."""
    held = None
    for row, size, p in rows:
        if held is None:
            held = (row, size, p)
            continue
        other, other_size, q = held
        # Words that can move from the held row to this one, and back.
        there = min(q * other_size, (1 - p) * size)
        back = min((1 - q) * other_size, p * size)
        if _chance(seed, other, row) * (there + back) < back:
            q, p = q - there / other_size, p + there / size
        else:
            q, p = q + back / other_size, p - back / size
        settled, held = (((other, other_size, q), (row, size, p))
                         if min(q, 1 - q) <= min(p, 1 - p)
                         else ((row, size, p), (other, other_size, q)))
        yield settled[0], settled[1], float(round(settled[2]))
        if min(held[2], 1 - held[2]) < 1e-12:
            yield held[0], held[1], float(round(held[2]))
            held = None
    if held is not None:
        row, size, p = held
        yield row, size, float(_chance(seed, row) < p) if last else p


def _round_groups(rows: DataFrame, seed: int, last: bool) -> DataFrame:
    """Round within each (source, group); ``rows`` has ``row``, ``source``,
    ``group``, ``size`` and ``p``."""

    def settle(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("row")
        done = list(_round_pairs(zip(group["row"].tolist(),
                                     group["size"].tolist(),
                                     group["p"].tolist()), seed, last))
        out = pd.DataFrame(done, columns=["row", "size", "p"])
        out["source"], out["group"] = group["source"].iloc[0], group[
            "group"].iloc[0]
        return out[["row", "source", "group", "size", "p"]]

    return rows.groupBy("source", "group").applyInPandas(
        settle, "row long, source long, `group` long, size long, p double")


def copies_for_targets(docs: DataFrame, key: str, source: str, size: str,
                       weights: tuple = WEIGHTS, most: int = MAX_COPIES,
                       seed: int = 17) -> DataFrame:
    """How often each document goes into the mix.

    Returns ``key``, ``size``, ``source_size``, ``target`` and ``copies`` (0
    to ``most``), one row per row of ``docs``.  A null size counts as 0, and
    rows of size 0 are never taken.  Rows that share key and source (nulls
    included) are drawn as one and get the same number of copies.

    A source's rows are dealt by hash into groups of about
    ``ROWS_PER_GROUP``; each group leaves one undecided row at most, and up to
    ``FAN_IN`` of these meet in the next round, until one per source is left.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "mixing")
    # Whole numbers with nulls would reach pandas as floats.
    no_key = F.lit(-1 << 63).cast("long")
    slim = docs.select(F.coalesce(F.col(key).cast("long"), no_key)
                       .alias("key"), F.col(source).alias("name"),
                       F.coalesce(F.col(size), F.lit(0)).cast("long")
                       .alias("size"))
    slim.write.parquet(f"{folder}/sizes")
    slim = spark.read.parquet(f"{folder}/sizes")
    totals = (slim.groupBy("name").agg(F.sum("size").alias("size"),
                                       F.count(F.lit(1)).alias("rows"))
              .limit(MAX_SOURCES + 1).collect())
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources: weights are meant "
                         "for a list of sources, not a free-text column")
    sizes = {r["name"]: r["size"] for r in totals}
    targets = share_targets(sizes, weights, most)
    table = spark.createDataFrame(
        [(i, r["name"], r["size"], targets[r["name"]],
          min(float(most), targets[r["name"]] / r["size"]) if r["size"]
          else 0.0, math.ceil(r["rows"] / ROWS_PER_GROUP))
         for i, r in enumerate(totals)],
        "source long, name string, source_size long, target double, "
        "rate double, groups long")
    rows = (slim.join(F.broadcast(table),
                      slim["name"].eqNullSafe(table["name"]))
            .select("key", "source", "size", "source_size", "target", "rate",
                    "groups"))
    whole = F.floor("rate")
    part = F.col("rate") - whole
    open_rows = rows.where((F.col("size") > 0) & (part > 0)).groupBy(
        F.col("key").alias("row"), "source",
        F.pmod(F.xxhash64("key", F.lit(seed)), F.col("groups"))
        .alias("group"), part.alias("p")).agg(F.sum("size").alias("size"))
    groups = max([math.ceil(r["rows"] / ROWS_PER_GROUP) for r in totals],
                 default=1)
    drawn = None
    step = 0
    while True:
        last = groups == 1
        _round_groups(open_rows, seed + step, last).write.parquet(
            f"{folder}/round-{step}")
        done = spark.read.parquet(f"{folder}/round-{step}")
        settled = done.where("p in (0, 1)").select("row", "source", "p")
        drawn = settled if drawn is None else drawn.union(settled)
        if last:
            break
        open_rows = done.where("p not in (0, 1)").withColumn(
            "group", F.floor(F.col("group") / FAN_IN))
        groups, step = math.ceil(groups / FAN_IN), step + 1
    extra = drawn.where("p = 1").select(F.col("row").alias("key"), "source",
                                        F.lit(1).alias("extra"))
    return (rows.join(extra, ["key", "source"], "left")
            .select(F.when(F.col("key") != no_key, F.col("key")).alias(key),
                    "size", "source_size", "target",
                    F.when(F.col("size") > 0, whole + F.coalesce(
                        "extra", F.lit(0))).otherwise(0).cast("int")
                    .alias("copies")))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words each document gives to a mix in which sources weigh 5, 2 and 1 in
    turn and none is repeated more than three times."""
    docs = read_table(spark, folder, "documents", "doc_id", "source", "text")
    copies = copies_for_targets(
        docs.select("doc_id", "source", word_count("text").alias("size")),
        "doc_id", "source", "size")
    return copies.withColumn(
        "taken", (F.col("copies") * F.col("size")).cast("long"))
