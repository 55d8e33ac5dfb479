"""Keyed streams whose results do not depend on when rows arrive.

Spark's state store gathers each key's events of one arrival day and releases
them once that day is over.  Every micro-batch also files the gathered events
of the keys it touched, so a key that comes back after its release is completed
from the files.  Results of touched keys are then worked out from their whole
history: an event that is late by a month counts as if it had come in time, and
one that is delivered again changes nothing.

The watermark lies on the time of arrival, which never runs backwards, so no
event is ever dropped as late.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PERIOD = "1 day"
RELEASE_AFTER = "1 hour"


def gather_histories(events: DataFrame, keys: list[str]) -> DataFrame:
    """Per key and arrival period, the distinct events so far, each with the
    time it ``arrived``."""
    columns = [c for c in events.columns if c not in keys]
    return (events.withColumn("arrived", F.current_timestamp())
            .withWatermark("arrived", RELEASE_AFTER)
            .groupBy(*keys, F.window("arrived", PERIOD).alias("period"))
            .agg(F.collect_set(F.struct(*columns, "arrived")).alias("events"))
            .select(*keys, F.col("period.start").alias("period"), "events"))


def run_histories(events: DataFrame, out: str, keys: list[str],
                  revise: Callable[[DataFrame], DataFrame],
                  publish: bool = False) -> None:
    """Process every file available now, then stop.

    ``revise`` gets one row per touched key, with all its ``events``, and
    returns the result rows that are new or may have changed.  They go to
    ``<out>/table`` and, with ``publish``, to ``<out>/messages`` as JSON.  A
    batch that is replayed after a restart replaces its own files.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{out}/state/batch={batch_id}")
        touched = spark.read.schema(batch.schema).parquet(
            f"{out}/state/batch={batch_id}")
        first = touched.select("period").first()
        if first is None:
            return
        # All rows of a batch arrive at one time, so in one period.
        numbered = T.StructType([*batch.schema.fields,
                                 T.StructField("batch", T.LongType())])
        released = (spark.read.schema(numbered).parquet(f"{out}/state")
                    .where((F.col("period") < first["period"])
                           & (F.col("batch") < batch_id))
                    .join(touched.select(*keys), keys, "left_semi")
                    .groupBy(*keys, "period")
                    .agg(F.max_by("events", "batch").alias("events")))
        whole = touched.unionByName(released).groupBy(*keys).agg(
            F.flatten(F.collect_list("events")).alias("events"))
        table = f"{out}/table/batch={batch_id}"
        revise(whole).write.mode("overwrite").parquet(table)
        if publish:
            rows = spark.read.parquet(table)
            rows.select(F.to_json(F.struct(*rows.columns)).alias("value")) \
                .write.mode("overwrite").text(f"{out}/messages/batch={batch_id}")

    query = (gather_histories(events, keys).writeStream.foreachBatch(write)
             .option("checkpointLocation", f"{out}/checkpoint")
             .outputMode("update").trigger(availableNow=True).start())
    query.awaitTermination()


def read_latest(spark: SparkSession, out: str, keys: list[str],
                schema: str) -> DataFrame:
    """The latest result of each key."""
    rows = spark.read.schema(f"{schema}, batch long").parquet(f"{out}/table")
    columns = [c for c in rows.columns if c != "batch"]
    return rows.groupBy(*keys).agg(
        F.max_by(F.struct(*columns), "batch").alias("r")).select("r.*")
