"""Shards that follow a Hilbert curve through document metadata.

Rows that are alike in several metadata columns at once land in the same
shard, so a reader that filters on any of those columns can skip most files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seam.llm.words import read_table
from seam.operators.ranking import ranks_within

BITS = 5
SHARDS = 40


def hilbert_index(df: DataFrame, axes: list[str], bits: int,
                  name: str) -> DataFrame:
    """Add the position on the Hilbert curve of integer columns ``axes``,
    each from 0 to 2**bits - 1; the axes are used up.

    The rotation of each level is undone from the top bit down, then the
    coordinates are Gray-coded and their bits interleaved.
    """
    first, last = axes[0], axes[-1]
    for level in range(bits - 1, 0, -1):
        bit, below = F.lit(1 << level), F.lit((1 << level) - 1)
        for axis in axes:
            is_set = F.col(axis).bitwiseAND(bit) != 0
            flipped = F.col(first).bitwiseXOR(below)
            if axis == first:
                df = df.withColumn(first, F.when(is_set, flipped)
                                   .otherwise(F.col(first)))
                continue
            swap = F.col(first).bitwiseXOR(F.col(axis)).bitwiseAND(below)
            df = df.withColumns({
                first: F.when(is_set, flipped)
                .otherwise(F.col(first).bitwiseXOR(swap)),
                axis: F.when(is_set, F.col(axis))
                .otherwise(F.col(axis).bitwiseXOR(swap))})
    for before, axis in zip(axes, axes[1:]):
        df = df.withColumn(axis, F.col(axis).bitwiseXOR(F.col(before)))
    turn = reduce(Column.bitwiseXOR, [
        F.when(F.col(last).bitwiseAND(F.lit(1 << level)) != 0,
               F.lit((1 << level) - 1)).otherwise(F.lit(0))
        for level in range(bits - 1, 0, -1)], F.lit(0))
    df = df.withColumn("_turn", turn)
    place = F.lit(0).cast("long")
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            bit = F.shiftright(F.col(axis).bitwiseXOR(F.col("_turn")),
                               level).bitwiseAND(F.lit(1))
            place = F.shiftleft(place, 1) + bit
    return df.withColumn(name, place).drop("_turn", *axes)


def _category_levels(df: DataFrame, columns: list[str],
                     bits: int) -> DataFrame:
    """Spread the sorted distinct values of each column over the levels:
    columns ``_column``, ``_value``, ``_level``."""
    values = reduce(DataFrame.union, [
        df.select(F.lit(c).alias("_column"), F.col(c).cast("string")
                  .alias("_value")).where("_value is not null").distinct()
        for c in columns])
    ranked = ranks_within(values, ["_column"], ["_value"], "_rank")
    totals = values.groupBy("_column").agg(F.count(F.lit(1)).alias("_n"))
    return ranked.join(totals, "_column").select(
        "_column", "_value",
        F.floor((F.col("_rank") - 1) * (1 << bits) / F.col("_n"))
        .cast("int").alias("_level"))


def hilbert_shards(df: DataFrame, key: str, categories: list[str],
                   measure: str, shards: int = SHARDS,
                   bits: int = BITS) -> DataFrame:
    """Add ``hilbert`` (curve position), ``shard`` and ``slot`` to every row;
    columns of these names are replaced.

    Category columns are quantised by the rank of their value, the whole
    number ``measure`` by its size in powers of two.  Rows are ordered by
    curve position, then ``key``, and cut into ``shards`` runs whose row
    counts differ by one at most.  Nulls take the lowest level, and repeated
    rows take places side by side.  A table with fewer rows than shards leaves
    some shards empty.
    """
    top = (1 << bits) - 1
    size = F.greatest(F.coalesce(F.col(measure), F.lit(0)), F.lit(0))
    renamed = [f"_c{i}" for i in range(len(categories))]
    rows = df.select(
        F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("_row"),
        F.col(key).alias("_key"),
        *[F.col(c).cast("string").alias(r)
          for c, r in zip(categories, renamed)],
        F.least(F.lit(top), F.floor(F.log2(size + 1))).cast("int")
        .alias("_m"))
    levels = _category_levels(rows, renamed, bits)
    for column in renamed:
        own = levels.where(F.col("_column") == column).select(
            F.col("_value").alias(column), F.col("_level").alias(f"{column}_l"))
        rows = rows.join(own, column, "left").drop(column).withColumn(
            f"{column}_l", F.coalesce(f"{column}_l", F.lit(0)))
    placed = hilbert_index(rows, [*[f"{c}_l" for c in renamed], "_m"], bits,
                           "_place")
    ranked = ranks_within(placed, [], ["_place", "_key"], "_rank")
    total = ranked.agg(F.count(F.lit(1)).alias("_n"))
    before = F.col("_rank") - 1
    added = ("hilbert", "shard", "slot")
    return (ranked.crossJoin(F.broadcast(total))
            .withColumn("_shard", F.floor(before * shards / F.col("_n"))
                        .cast("int"))
            .select(*[F.col(f"_row.`{c}`") for c in df.columns
                      if c not in added],
                    F.col("_place").alias("hilbert"),
                    F.col("_shard").alias("shard"),
                    (before - F.ceil(F.col("_shard") * F.col("_n") / shards))
                    .cast("long").alias("slot")))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its shard of 40 and its place there; source,
    language and size are the curve's dimensions."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents", "doc_id", "text", "lang",
                      "source").select(
        "doc_id", "lang", "source",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return hilbert_shards(docs, "doc_id", ["source", "lang"], "size").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
        "slot", F.lit(None).cast("int").alias("grown_shard"), "hilbert")
