"""As-of join: give each left row the latest right row of the same key at or
before its time.

Spark has no native as-of join.  A window over the whole key would put a hot
key (one camera with a third of the traffic) in one task, and a range join
would compare every pair.  Time is therefore cut into buckets:

1. Within each (key, bucket), left and right rows are unioned and a running
   ``last(ignorenulls)`` picks the latest right row; the window partition is
   bounded by the bucket length, not by the key's volume.
2. Left rows whose bucket has no earlier right row take the last right row
   of the nearest earlier bucket, from a small table with one row per
   (key, bucket) that holds data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000


def asof_join(left: DataFrame, right: DataFrame, key: str, time: str,
              order: str, payload: list[str],
              bucket_us: int = HOUR_US) -> DataFrame:
    """Left rows with ``match``: a struct of the right row's time, order
    column and ``payload`` columns, for the right row of the same key with
    the greatest (time, order) among those with time <= the left time.
    Left rows without one are dropped.  Right rows sort before left rows at
    equal times."""
    bucket = F.floor(F.unix_micros(time) / bucket_us)
    m = F.struct(F.col(time).alias("ts"), F.col(order).alias("seq"),
                 *[F.col(c) for c in payload])
    r = right.select(F.col(key).alias("_k"), bucket.alias("_b"),
                     F.col(time).alias("_t"), F.lit(0).alias("_kind"),
                     F.col(order).alias("_o"), m.alias("_m"),
                     F.lit(None).alias("_left"))
    lcols = left.columns
    l_ = left.select(F.col(key).alias("_k"), bucket.alias("_b"),
                     F.col(time).alias("_t"), F.lit(1).alias("_kind"),
                     F.lit(None).cast(right.schema[order].dataType)
                     .alias("_o"),
                     F.lit(None).cast(r.schema["_m"].dataType).alias("_m"),
                     F.struct(*[F.col(c) for c in lcols]).alias("_left"))
    w = (Window.partitionBy("_k", "_b").orderBy("_t", "_kind", "_o")
         .rowsBetween(Window.unboundedPreceding, 0))
    inside = r.unionByName(l_).withColumn(
        "_in", F.last("_m", ignorenulls=True).over(w)).where("_kind = 1")
    last_in_bucket = r.groupBy("_k", "_b").agg(
        F.max_by("_m", F.struct("_t", "_o")).alias("_m"))
    buckets = last_in_bucket.unionByName(
        l_.select("_k", "_b").distinct().withColumn(
            "_m", F.lit(None).cast(r.schema["_m"].dataType)))
    prior = buckets.withColumn("_prev", F.last("_m", ignorenulls=True).over(
        Window.partitionBy("_k").orderBy("_b")
        .rangeBetween(Window.unboundedPreceding, -1))).groupBy("_k", "_b") \
        .agg(F.first("_prev", ignorenulls=True).alias("_prev"))
    joined = inside.join(prior, ["_k", "_b"], "left")
    match = F.coalesce("_in", "_prev")
    return joined.where(match.isNotNull()).select(
        *[F.col(f"_left.{c}").alias(c) for c in lcols], match.alias("match"))
