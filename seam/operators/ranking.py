"""Ranking operators: per-group top-k, category-capped top-k, global ranks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seam.session import cut_lineage

# Rows of one join key that a single task may read.
ROWS_PER_PART = 100_000
# Largest table of crowded keys that is broadcast.
CROWDED_KEYS = 100_000


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column],
                    k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (which must end in a
    unique key), numbered from 1.  Catalyst plans this as a window group
    limit, so each task keeps only k rows per group before the sort."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k))


def diversified_top_k(df: DataFrame, group: list[str], category: str,
                      order: list[Column], per_category: int, k: int,
                      rank_col: str = "rank") -> DataFrame:
    """Walk each group's ranking keeping a row unless its category already
    has ``per_category`` kept rows; stop after ``k`` rows.

    Equivalent to capping each (group, category) at ``per_category`` and then
    taking the first ``k`` of what is left, which is two bounded windows.
    """
    capped = top_k_per_group(df, [*group, category], order, per_category,
                             rank_col="_cat_rank").drop("_cat_rank")
    return top_k_per_group(capped, group, order, k, rank_col=rank_col)


def salted_join(small: DataFrame, big: DataFrame, on: list[str],
                salt_of_big: Column, buckets: int,
                how: str = "inner") -> DataFrame:
    """Join on a low-cardinality key without sending a whole key to one task.

    Rows of ``big`` are spread over ``buckets`` salts by ``salt_of_big``
    (a hash of a unique column); each row of ``small`` is repeated once per
    salt.  Output partitions stay balanced even when one key holds most rows.
    """
    big_s = big.withColumn("_salt", F.pmod(salt_of_big, F.lit(buckets)))
    small_s = small.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return small_s.join(big_s, [*on, "_salt"], how).drop("_salt")


def spread_join(big: DataFrame, other: DataFrame, on: list[str],
                how: str = "inner", counts: DataFrame | None = None,
                rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Join in which no task reads all rows of a crowded key of ``big``.

    Keys with more than ``rows_per_part`` rows are found by counting (or taken
    from ``counts``: the key columns and ``n``).  Their rows are spread over as
    many parts as needed, and the rows of ``other`` with that key are repeated
    in each part.  ``how`` is "inner" or "left".
    """
    if counts is None:
        counts = big.groupBy(*on).agg(F.count(F.lit(1)).alias("n"))
    crowded = cut_lineage(counts.where(F.col("n") > rows_per_part).select(
        *on, F.ceil(F.col("n") / rows_per_part).alias("_parts")))
    keys = crowded.count()
    if keys == 0:
        return big.join(other, on, how)
    if keys <= CROWDED_KEYS:
        crowded = F.broadcast(crowded)
    parts = F.coalesce("_parts", F.lit(1))
    # The task's number keeps equal rows from meeting in one part, and stays
    # the same when the task is run again.
    spread = big.join(crowded, on, "left").withColumn("_part", F.pmod(
        F.xxhash64(F.spark_partition_id(), *big.columns), parts)).drop("_parts")
    repeated = other.join(crowded, on, "left").withColumn(
        "_part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop(
        "_parts")
    return spread.join(repeated, [*on, "_part"], how).drop("_part")


def ranks_within(df: DataFrame, group: list[str], order: list[str],
                 rank_col: str = "rank", partitions: int | None = None
                 ) -> DataFrame:
    """Exact 1-based ranks in ascending ``order`` (last column unique) within
    each group, without funnelling a large group into one task.

    A window partitioned by a low-cardinality key (two segments, or the
    whole table) would run on one task per key.  Instead rows are
    range-partitioned on (group, order) and sorted within partitions; each
    row's position inside its partition comes from
    ``monotonically_increasing_id``; a small table of per-(partition, group)
    counts gives each partition's offset.  The partitioned data is written
    to the shared checkpoint folder first, so both passes see the same
    partitioning even after an executor loss.  A hot group spans several
    range partitions, so skew never lands on one task.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group, *order]
    # A NULL-safe text key for the group, so rows whose group columns are
    # NULL form their own group instead of being lost in the equi-join.
    gk = F.to_json(F.struct(*group)) if group else F.lit("")
    part = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
            .withColumn("_gk", gk)
            .withColumn("_pid", F.spark_partition_id())
            .withColumn("_pos", F.monotonically_increasing_id()
                        - F.shiftleft(F.spark_partition_id().cast("long"),
                                      33)))
    part = cut_lineage(part)
    counts = part.groupBy("_pid", "_gk").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    w = (Window.partitionBy("_gk").orderBy("_pid")
         .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(
        "_pid", "_gk", "_first",
        F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    # One offset row per (partition, group): broadcast when that is small
    # (few groups), otherwise a shuffle join keeps memory bounded.
    small = offsets.count() <= 100_000
    joined = part.join(F.broadcast(offsets) if small else offsets,
                       ["_pid", "_gk"])
    return joined.withColumn(
        rank_col, F.col("_offset") + F.col("_pos") - F.col("_first") + 1
    ).drop("_pid", "_pos", "_first", "_offset", "_gk")


def split_by_rank(df: DataFrame, group: list[str], order: list[str],
                  parts: dict[str, Column], rest: str) -> DataFrame:
    """Add ``split``: the name of the first of ``parts`` whose last rank is not
    below the row's rank in its group, or ``rest``.

    ``parts`` gives last ranks in terms of ``n``, the group's size, in rising
    order; ``order`` is unique within a group.  Only the keys are ranked, to
    find the last one of each part.  Whole rows, however wide, are compared
    with those and never sorted.
    """
    from seam.operators.stats import join_small
    keys = df.select(F.struct(F.lit(0).alias("_all"), *group).alias("_g"),
                     *order)
    ranked = ranks_within(keys, ["_g"], order, "_rank")
    sizes = ranked.groupBy("_g").agg(F.count(F.lit(1)).alias("n"))
    at = F.struct(*order)
    cuts = join_small(ranked, sizes, "_g").groupBy("_g").agg(*[
        F.max(F.when(F.col("_rank") == last, at)).alias(f"_last_{i}")
        for i, last in enumerate(parts.values())])
    split = F.lit(rest)
    for i, name in reversed(list(enumerate(parts))):
        split = F.when(at <= F.col(f"_last_{i}"), name).otherwise(split)
    return join_small(
        df.withColumn("_g", F.struct(F.lit(0).alias("_all"), *group)), cuts,
        "_g", "left").select(*df.columns, split.alias("split"))


def seeded_order(df: DataFrame, key: str, seed: int,
                 name: str = "shuffle_key") -> DataFrame:
    """A reproducible pseudo-random order: a hash of (seed, key).  Used as
    the tie-break that varies between requests instead of a global random
    sort; the same seed always gives the same order on any partitioning."""
    return df.withColumn(name, F.xxhash64(F.lit(seed), F.col(key)))
