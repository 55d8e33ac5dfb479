"""Streams whose results depend on what came shortly before in time.

Events are filed by key and hour as they arrive.  An hour that starts
independently of the past, for instance after a silence, begins a new stretch.
Each micro-batch works out the stretches it touched from all their events, so
a late event corrects what was written, may join two stretches into one, and
counts as if it had come in time.  Nothing depends on how events are spread
over files.  Other stretches stay as they are, and those of one busy key are
worked out side by side.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seam.operators.stats import BROADCAST_ROWS

HOUR_US = 3_600_000_000


def _counted(df: DataFrame) -> DataFrame:
    """``df`` for a join with all events: sent to them if it has few rows, else
    both are sorted.  Spark would go by the size of files, which hold hours so
    densely that it would send very many rows to every executor."""
    few = df.count() <= BROADCAST_ROWS
    return F.broadcast(df) if few else df.hint("merge")


def run_timelines(events: DataFrame, out: str, keys: list[str],
                  order: list[str], starts: Column,
                  revise: Callable[[DataFrame], DataFrame]) -> None:
    """Process every file available now, then stop.

    ``order`` starts with the event time, a timestamp.  ``starts`` says whether
    an hour is independent of the past, from ``first``, a struct of the order
    columns of its first event, and ``before``, that of the last event of the
    hour before.  ``revise`` gets the events of whole stretches, with their
    ``stretch``, and returns results with the keys and ``hour``; they go to
    ``<out>/table``.  A batch that is replayed after a restart replaces its own
    files.
    """
    hour = F.floor(F.unix_micros(order[0]) / HOUR_US)
    filed = events.where(F.col(order[0]).isNotNull()).select(
        "*", hour.alias("hour"), F.floor(hour / 24).cast("int").alias("day"))
    stored = T.StructType([*filed.schema.fields,
                           T.StructField("batch", T.LongType())])
    at = F.struct(*order)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").partitionBy("day").parquet(
            f"{out}/events/batch={batch_id}")
        so_far = spark.read.schema(stored).parquet(f"{out}/events").where(
            F.col("batch") <= batch_id)
        hours = so_far.where(F.col("batch") == batch_id).groupBy(
            *keys, "day", "hour").agg(F.min(at).alias("first"),
                                      F.max(at).alias("last"))
        hours.write.mode("overwrite").parquet(f"{out}/hours/batch={batch_id}")
        new = spark.read.schema(hours.schema).parquet(
            f"{out}/hours/batch={batch_id}")
        if new.isEmpty():
            return

        line = Window.partitionBy(*keys).orderBy("hour")
        before = F.lag("last").over(line)
        marked = (spark.read.schema(
            T.StructType([*hours.schema.fields, stored["batch"]]))
            .parquet(f"{out}/hours").where(F.col("batch") <= batch_id)
            .join(new.select(*keys).distinct(), keys, "left_semi")
            .groupBy(*keys, "day", "hour")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .withColumn("before", before)
            .withColumn("stretch", F.max(F.when(
                F.col("before").isNull() | starts, F.col("hour"))).over(line)))
        touched = marked.join(new.select(*keys, "hour"), [*keys, "hour"]) \
            .select(*keys, "stretch").distinct()
        marked.join(touched, [*keys, "stretch"], "left_semi").select(
            *keys, "day", "hour", "stretch").write.mode("overwrite").parquet(
                f"{out}/revised/batch={batch_id}")
        revised = spark.read.parquet(f"{out}/revised/batch={batch_id}")
        revise(so_far.drop("batch").join(
            _counted(revised), [*keys, "day", "hour"])) \
            .write.mode("overwrite").parquet(f"{out}/table/batch={batch_id}")

    query = (filed.writeStream.foreachBatch(write)
             .option("checkpointLocation", f"{out}/checkpoint")
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()


def read_timelines(spark: SparkSession, out: str, keys: list[str],
                   schema: str) -> DataFrame:
    """Results as they stand: those of the last batch that revised an hour."""
    latest = spark.read.parquet(f"{out}/revised").groupBy(*keys, "hour").agg(
        F.max("batch").cast("long").alias("batch"))
    rows = spark.read.schema(f"{schema}, hour long, batch long").parquet(
        f"{out}/table")
    columns = [c for c in rows.columns if c not in ("hour", "batch")]
    return rows.join(_counted(latest), [*keys, "hour", "batch"],
                     "left_semi").select(*columns)
