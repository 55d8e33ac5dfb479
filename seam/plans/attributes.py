"""Attribute-result jobs: the batch form of attribute gathering, the daily
event log in Korea time, completion latency, and the end-to-end garment
attribute job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seam.operators.stats import exact_quantiles
from seam.plans.detections import select_primary
from seam.plans.requests import parse_requests
from seam.session import cut_lineage, run_dir
from seam.sources.sinks import write_json, write_table
from seam.sources.tables import read_table

LOCAL_ZONE = "Asia/Seoul"
ATTRIBUTES = ["style", "texture", "detail"]
DELIVERY = ["request_id", "slot", "ts", "attribute", "value"]


def _utc_day(ts) -> F.Column:
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def gather_attributes(events: DataFrame) -> DataFrame:
    """Batch twin of the attribute gather stream: per request slot, the first
    event (by ts, seq) after which style, texture and detail all hold a
    non-empty current value.  A slot's events are few, so the window per
    slot is small."""
    e = events.groupBy(*DELIVERY).agg(F.min("seq").alias("seq"))
    w = (Window.partitionBy("request_id", "slot").orderBy("ts", "seq")
         .rowsBetween(Window.unboundedPreceding, 0))
    cur = {a: F.last(F.when(F.col("attribute") == a, F.col("value")),
                     ignorenulls=True).over(w) for a in ATTRIBUTES}
    e = e.select("request_id", "slot", "ts", "seq",
                 *[c.alias(a) for a, c in cur.items()])
    done = e.where(" AND ".join(f"coalesce({a} <> '', false)"
                                for a in ATTRIBUTES))
    first = done.groupBy("request_id", "slot").agg(
        F.min(F.struct("ts", "seq", *ATTRIBUTES)).alias("f"))
    return first.select("request_id", "slot",
                        F.col("f.ts").alias("completed_at"),
                        *[F.col(f"f.{a}").alias(a) for a in ATTRIBUTES])


def attribute_gather_stream(spark: SparkSession, data_dir: str
                            ) -> DataFrame:
    """Batch form of the attribute gather stream (same records)."""
    return gather_attributes(read_table(spark, data_dir, "attribute_events"))


def attribute_gather(spark: SparkSession, data_dir: str) -> DataFrame:
    return gather_attributes(read_table(spark, data_dir, "attribute_events"))


def event_log(events: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Distinct deliveries (smallest seq kept) with local time text and
    local day."""
    first = events.groupBy(*DELIVERY).agg(F.min("seq").alias("seq"))
    local = F.from_utc_timestamp("ts", zone)
    return first.select(
        "seq", "request_id", "slot", "ts", "attribute", "value",
        F.date_format(local, "yyyy-MM-dd HH:mm:ss").alias("local_time"),
        F.to_date(local).alias("local_day"))


def daily_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the event log by local day and return it."""
    log = event_log(read_table(spark, data_dir, "attribute_events"))
    path = write_event_log(log, run_dir(spark, "event-log"))
    return spark.read.schema(log.schema).parquet(path).select(log.columns)


def write_event_log(log: DataFrame, path: str) -> str:
    """File the log by local day."""
    return write_table(log, path, partition_by=["local_day"])


def completion_latency(profiles: DataFrame, records: DataFrame
                       ) -> DataFrame:
    """Per UTC request day: slots, completed slots, share and median
    completion latency in seconds (interpolated)."""
    slots = profiles.select("request_id", "slot", "requested_at")
    j = slots.join(records.select("request_id", "slot", "completed_at"),
                   ["request_id", "slot"], "left")
    timed = cut_lineage(j.select(
        _utc_day("requested_at").alias("day"), "completed_at",
        ((F.unix_micros("completed_at") - F.unix_micros("requested_at"))
         / 1e6).alias("latency")))
    medians = exact_quantiles(timed, ["day"], "latency",
                              {"median_latency": 0.5})
    days = timed.groupBy("day").agg(F.count(F.lit(1)).alias("slots"),
                                    F.count("completed_at").alias("completed"))
    return days.join(medians, "day", "left").select(
        "day", "slots", "completed",
        (F.col("completed") / F.col("slots")).alias("share"),
        "median_latency")


def attribute_completion_latency(spark: SparkSession, data_dir: str
                                 ) -> DataFrame:
    profiles = parse_requests(read_table(spark, data_dir, "outfit_requests"))
    records = gather_attributes(read_table(spark, data_dir,
                                           "attribute_events"))
    return completion_latency(profiles, records)


# Defaults for a slot whose attributes never completed.
SLOT_DEFAULTS = {"style": "casual", "texture": "면", "detail": "none"}


def garment_attribute_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end for uploaded images: the primary top and bottom detection of
    each image with the gathered attributes of the matching request slot
    (image id = request id)."""
    return garment_records(
        read_table(spark, data_dir, "garment_detections").distinct(),
        gather_attributes(read_table(spark, data_dir, "attribute_events")))


def garment_records(dets: DataFrame, attrs: DataFrame) -> DataFrame:
    """One record per image and slot.  A slot without a detection has the
    default attributes and no detection columns; one whose attributes never
    completed has the defaults too."""
    slots = dets.select("image_id").distinct().withColumn(
        "slot", F.explode(F.array(F.lit("top"), F.lit("bottom"))))
    found = select_primary(dets).join(
        attrs.withColumnRenamed("request_id", "image_id"),
        ["image_id", "slot"], "left")
    return slots.join(found, ["image_id", "slot"], "left").select(
        "image_id", "slot", "det_idx", "class_name", "score",
        *[F.coalesce(F.col(a), F.lit(d)).alias(a)
          for a, d in SLOT_DEFAULTS.items()],
        F.col("completed_at").isNotNull().alias("classified"))


def detection_responses(dets: DataFrame, attrs: DataFrame) -> DataFrame:
    """One row per image with a record for its top and one for its bottom:
    category, centre and gathered attributes.  An unfilled slot has the centre
    (0,0) and empty text elsewhere; no field is null."""
    found = select_primary(dets).join(
        attrs.withColumnRenamed("request_id", "image_id"),
        ["image_id", "slot"], "left").select(
        "image_id", "slot", F.struct(
            F.when(F.col("slot") == "top", "상의").otherwise("하의")
            .alias("category"),
            F.format_string("(%d, %d)", "centre_x", "centre_y")
            .alias("coordinate"),
            *[F.coalesce(a, F.lit("")).alias(a) for a in ATTRIBUTES])
        .alias("record"))
    empty = F.struct(F.lit("").alias("category"),
                     F.lit("(0,0)").alias("coordinate"),
                     *[F.lit("").alias(a) for a in ATTRIBUTES])
    per_image = dets.select("image_id").distinct().join(
        found, "image_id", "left").groupBy("image_id")
    return per_image.agg(*[F.coalesce(F.max(F.when(
        F.col("slot") == s, F.col("record"))), empty).alias(s)
        for s in ("top", "bottom")])


def detection_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each uploaded image with its top and bottom garment, also stored
    as one JSON text per image."""
    answers = detection_responses(
        read_table(spark, data_dir, "garment_detections").distinct(),
        gather_attributes(read_table(spark, data_dir, "attribute_events")))
    write_json(answers, run_dir(spark, "detection-responses"))
    return answers
