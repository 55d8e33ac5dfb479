"""Statistics operators over long-form (group..., measure, value) tables.

Exact order statistics never use Spark's holistic ``percentile`` aggregate,
which buffers every value of a group in one task, and never sort the rows.
Quantiles come from histograms that close in on the wanted values; ranks come
from running counts of distinct values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seam.operators.ranking import spread_join
from seam.session import cut_lineage

# Largest small-side row count broadcast without asking the planner.
BROADCAST_ROWS = 100_000
# Bins of one histogram, so also the rows it adds per group to a shuffle.
BINS = 4_096


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               limit_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join ``small`` by broadcast after checking that it really is small;
    beyond ``limit_rows`` rows fall back to a shuffle join that splits the
    crowded keys of ``big``."""
    if small.count() <= limit_rows:
        return big.join(F.broadcast(small), on, how)
    return spread_join(big, small, [on] if isinstance(on, str) else on, how)


def unpivot(df: DataFrame, ids: list[str], columns: list[str],
            name: str = "measure", value: str = "value") -> DataFrame:
    """Wide to long: one row per id and listed column (values as double)."""
    return df.select(*ids, F.explode(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value))
        for c in columns])).alias("_kv")).select(*ids, f"_kv.{name}",
                                                 f"_kv.{value}")


def exact_quantiles(long: DataFrame, group: list[str], value: str,
                    probs: dict[str, float]) -> DataFrame:
    """Interpolated quantiles (position p * (n - 1) from 0) per group over the
    non-null values, one column per entry of ``probs``.  Groups without any
    value are left out; null is a group like any other.

    Each pass over the values counts them in equal bins between the smallest
    and largest value that a wanted rank can still have, and keeps the bin that
    holds the rank.  The two ends have bins of their own, so every pass narrows
    the range, however unevenly values lie in it.  Only bin counts are
    shuffled.  ``long`` is read once per pass, usually two to four times.
    """
    values = long.select(F.struct(F.lit(0).alias("_all"), *group).alias("_g"),
                         F.col(value).cast("double").alias("_v")).where(
        "_v is not null and not isnan(_v)")
    spots = {name: F.lit(p) * (F.col("_n") - 1) + 1
             for name, p in probs.items()}
    # Ranges still to search: they hold ``_ranks``, of which ``_below`` values
    # lie below the range.
    ranges = cut_lineage(values.groupBy("_g").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_lo"),
        F.max("_v").alias("_hi")).select(
        "_g", "_n", "_lo", "_hi", F.lit(0).cast("long").alias("_below"),
        F.array_distinct(F.flatten(F.array(*[
            F.array(F.floor(spot), F.ceil(spot)) for spot in spots.values()])))
        .alias("_ranks")))
    found = ranges.where("_lo = _hi")
    wide = ranges.where("_lo < _hi")
    # Halves, so that the width of a range can't overflow.
    share = (F.col("_v") / 2 - F.col("_lo") / 2) / (
        F.col("_hi") / 2 - F.col("_lo") / 2)
    place = F.when(F.col("_v") == F.col("_lo"), -1).when(
        F.col("_v") == F.col("_hi"), BINS).otherwise(
        F.least(F.floor(F.nanvl(share, F.lit(0.0)) * BINS), F.lit(BINS - 1)))
    same_range = ["_g", "_n", "_lo", "_hi", "_below", "_ranks"]
    before = F.col("_below") + F.coalesce(F.sum("_count").over(
        Window.partitionBy("_g", "_lo").orderBy("_bin").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))
    while not wide.isEmpty():
        bins = join_small(values, wide, "_g").where(
            "_v between _lo and _hi").groupBy(
            *same_range, place.cast("int").alias("_bin")).agg(
            F.count(F.lit(1)).alias("_count"), F.min("_v").alias("_first"),
            F.max("_v").alias("_last"))
        ranges = cut_lineage(bins.withColumn("_before", before).select(
            "_g", "_n", F.col("_first").alias("_lo"),
            F.col("_last").alias("_hi"), F.col("_before").alias("_below"),
            F.filter("_ranks", lambda r: (r > F.col("_before")) & (
                r <= F.col("_before") + F.col("_count"))).alias("_ranks"))
            .where(F.size("_ranks") > 0))
        found = found.unionByName(ranges.where("_lo = _hi"))
        wide = ranges.where("_lo < _hi")
    at = found.select("_g", "_n", F.explode("_ranks").alias("_r"),
                      F.col("_lo").alias("_v"))

    def between(spot: Column) -> Column:
        low = F.max(F.when(F.col("_r") == F.floor(spot), F.col("_v")))
        high = F.max(F.when(F.col("_r") == F.ceil(spot), F.col("_v")))
        part = F.max(spot - F.floor(spot))
        return F.when(low == high, low).otherwise(
            low * (1 - part) + high * part)

    return at.groupBy("_g").agg(*[
        between(spot).alias(name) for name, spot in spots.items()]).select(
        *[F.col("_g")[c].alias(c) for c in group], *probs)


def average_ranks(long: DataFrame, group: list[str], value: str,
                  out: str = "avg_rank") -> DataFrame:
    """1-based rank of each distinct non-null ``value`` within its group, as
    the mean over the rows that share it: one row per group and value.

    Rows are counted per value first, so a value that most rows share costs as
    much as a rare one.  The values are spread over tasks in order, and each
    task adds the counts of those before it.
    """
    spark = long.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = cut_lineage(
        long.where(F.col(value).isNotNull())
        .groupBy(F.struct(F.lit(0).alias("_all"), *group).alias("_g"), value)
        .agg(F.count(F.lit(1)).alias("_n"))
        .repartitionByRange(tasks, "_g", value)
        .withColumn("_task", F.spark_partition_id()))
    earlier = Window.partitionBy("_g").orderBy("_task").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = counts.groupBy("_g", "_task").agg(F.sum("_n").alias("_all")) \
        .select("_g", "_task", F.coalesce(F.sum("_all").over(earlier),
                                          F.lit(0)).alias("_start"))
    upto = F.sum("_n").over(Window.partitionBy("_g", "_task").orderBy(value))
    return join_small(counts.withColumn("_upto", upto), starts,
                      ["_g", "_task"]).select(
        *[F.col("_g")[c].alias(c) for c in group], value,
        (F.col("_start") + F.col("_upto") - (F.col("_n") - 1) / 2).alias(out))


def rank_correlation(long: DataFrame, group: list[str], x: str, y: str
                     ) -> DataFrame:
    """Spearman's rho of two non-null columns per group, and the rows ``n``.

    Rows are counted per pair of values, and only distinct values get ranks.
    rho is null if either column has one value only.
    """
    pairs = cut_lineage(long.groupBy(F.struct(
        F.lit(0).alias("_all"), *group).alias("_g"), x, y).agg(
        F.count(F.lit(1)).alias("_n")))
    sizes = pairs.groupBy("_g").agg(F.sum("_n").alias("n"))
    ranked = pairs
    for column in (x, y):
        ranked = join_small(ranked, average_ranks(
            long, group, column, f"_rank_{column}").select(
            F.struct(F.lit(0).alias("_all"), *group).alias("_g"), column,
            f"_rank_{column}"), ["_g", column])
    # Ranks lie around (n + 1) / 2, so sums of products need no correction.
    dx, dy = [F.col(f"_rank_{c}") - (F.col("n") + 1) / 2 for c in (x, y)]
    n = F.col("_n")
    spread = F.sum(n * dx * dx) * F.sum(n * dy * dy)
    return join_small(ranked, sizes, "_g").groupBy("_g", "n").agg(
        F.when(spread > 0, F.sum(n * dx * dy) / F.sqrt(spread)).alias("rho")
    ).select(*[F.col("_g")[c].alias(c) for c in group], "n", "rho")


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson r over rows where both are non-null; NULL when fewer than two
    such rows or either side is constant."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    both = x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)
    xm, ym = F.when(both, x), F.when(both, y)
    n = F.count_if(both)
    return F.when((n >= 2) & (F.var_pop(xm) > 0) & (F.var_pop(ym) > 0),
                  F.corr(xm, ym))


def gaussian_kde_grid(long: DataFrame, group: list[str], value: str,
                      points: int = 1000, pad: float = 0.5) -> DataFrame:
    """Gaussian kernel density per group on an evenly spaced grid.

    Bandwidth h = s * n^(-1/5) (Scott's rule, s the sample std).  The grid
    spans [min - pad*range, max + pad*range].  Values are first reduced to
    (value, multiplicity); each distinct value then adds to the grid points
    within 39 bandwidths, beyond which the kernel underflows to exactly 0 in
    double precision, so the result equals the full sum.  Partial sums are
    combined per task before the shuffle.
    """
    vals = long.where(F.col(value).isNotNull() & ~F.isnan(value))
    stats = vals.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp(value).alias("s"),
        F.min(value).alias("lo"), F.max(value).alias("hi"))
    stats = stats.where((F.col("n") >= 2) & (F.col("s") > 0)).select(
        *group, "n",
        (F.col("s") * F.pow(F.col("n").cast("double"), -0.2)).alias("h"),
        (F.col("lo") - pad * (F.col("hi") - F.col("lo"))).alias("x0"),
        ((1 + 2 * pad) * (F.col("hi") - F.col("lo")) / (points - 1))
        .alias("step"))
    distinct = vals.groupBy(*group, value).agg(F.count(F.lit(1)).alias("m"))
    reach = 39.0
    joined = distinct.join(F.broadcast(stats), group)
    first = F.greatest(F.lit(0), F.ceil(
        (F.col(value) - reach * F.col("h") - F.col("x0")) / F.col("step")))
    last = F.least(F.lit(points - 1), F.floor(
        (F.col(value) + reach * F.col("h") - F.col("x0")) / F.col("step")))
    spread = joined.where(F.col("step") > 0).select(
        *group, value, "m", "n", "h", "x0", "step",
        F.explode(F.sequence(first.cast("int"), last.cast("int")))
        .alias("point_index"))
    x = F.col("x0") + F.col("point_index") * F.col("step")
    u = (x - F.col(value)) / F.col("h")
    contrib = F.col("m") * F.exp(-u * u / 2) / (
        F.col("h") * F.lit(math.sqrt(2 * math.pi)) * F.col("n"))
    dens = spread.groupBy(*group, "point_index").agg(
        F.sum(contrib).alias("density"))
    grid = stats.select(*group, "x0", "step", F.explode(
        F.sequence(F.lit(0), F.lit(points - 1))).alias("point_index"))
    return grid.join(dens, [*group, "point_index"], "left").select(
        *group, "point_index",
        (F.col("x0") + F.col("point_index") * F.col("step")).alias("x"),
        F.coalesce("density", F.lit(0.0)).alias("density"))
