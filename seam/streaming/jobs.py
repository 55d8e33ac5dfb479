"""Stream operators over camera and attribute events, and the jobs that run
them.

Votes and attribute events are worked out from each key's whole history (see
``histories``); throttled frames, visits and latest messages from the stretches
of time that an event can affect (see ``timelines``).  Nothing is dropped as
late, and results do not depend on the order of arrival.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seam.functions.votes import age_estimate, mode_first
from seam.plans.attributes import gather_attributes
from seam.plans.camera import VOTE_WINDOW
from seam.session import run_dir
from seam.sources.tables import stream_table
from seam.streaming.histories import read_latest, run_histories
from seam.streaming.runner import read_results, run_available
from seam.streaming.timelines import read_timelines, run_timelines

FRAME_FPS = 90


# ---------------------------------------------------------------- throttle

def _silent(gap_us: float) -> Column:
    """Does an hour start more than ``gap_us`` after the last event before?"""
    return (F.unix_micros("first.ts") - F.unix_micros("before.ts")) > gap_us


def _throttle(gap_us: float):
    """Keep frames of sorted stretches; only the last kept time is held."""

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stretch, last = None, 0
        for batch in batches:
            kept = []
            for key, ts in zip(zip(batch["camera"], batch["stretch"]),
                               batch["ts_us"].tolist()):
                passes = key != stretch or ts - last > gap_us
                kept.append(passes)
                if passes:
                    stretch, last = key, ts
            yield batch.loc[kept, ["camera", "seq", "ts", "hour"]]
    return keep


def throttle_stream(frames: DataFrame, out: str, fps: int = FRAME_FPS
                    ) -> DataFrame:
    """Per camera, pass a frame only when more than 1/fps s has passed since
    the last passed frame.

    A frame after a longer silence always passes, so what follows it up to the
    next silence is worked out alone, and again when a late frame joins it.
    """
    gap_us = 1_000_000 / fps

    def revise(rows: DataFrame) -> DataFrame:
        return (rows.dropDuplicates(["camera", "seq"])
                .withColumn("ts_us", F.unix_micros("ts"))
                .repartition("camera", "stretch")
                .sortWithinPartitions("camera", "stretch", "ts", "seq")
                .mapInPandas(_throttle(gap_us), "camera string, seq long, "
                                                "ts timestamp, hour long"))

    run_timelines(frames.select("camera", "ts", "seq"), out, ["camera"],
                  ["ts", "seq"], _silent(gap_us), revise)
    return read_timelines(frames.sparkSession, out, ["camera"],
                          "camera string, seq long, ts timestamp")


def frame_throttle_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttled camera frames, run as a stream to completion."""
    return throttle_stream(stream_table(spark, data_dir, "camera_frames"),
                           run_dir(spark, "frame_throttle_stream"))


# ---------------------------------------------------------------- visits

VISIT_GAP_US = 30 * 60 * 1_000_000


def visit_stream(messages: DataFrame, out: str) -> DataFrame:
    """Visits of tracked people per camera: sightings of one track with at
    most 30 minutes between them, however late they arrive."""
    key = ["camera", "track_id"]
    sightings = messages.select("camera", "ts", "seq", F.explode(
        F.array_distinct(F.transform("tracks", lambda t: t["id"])))
        .alias("track_id")).where("track_id is not null")

    def revise(rows: DataFrame) -> DataFrame:
        line = Window.partitionBy(*key, "stretch").orderBy("ts", "seq")
        pause = F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(line))
        return (rows.dropDuplicates([*key, "seq"])
                .withColumn("new", (pause > VISIT_GAP_US).cast("int"))
                .withColumn("visit", F.coalesce(F.sum("new").over(line),
                                                F.lit(0)))
                .groupBy(*key, "stretch", "visit").agg(
                    F.min("ts").alias("started_at"),
                    F.max("ts").alias("ended_at"),
                    F.count("*").alias("sightings"),
                    F.min("hour").alias("hour"))
                .select(*key, "started_at", "ended_at", "sightings",
                        ((F.unix_micros("ended_at") - F.unix_micros(
                            "started_at")) / 1e6).alias("seconds"), "hour"))

    run_timelines(sightings, out, key, ["ts", "seq"], _silent(VISIT_GAP_US),
                  revise)
    return read_timelines(
        messages.sparkSession, out, key,
        "camera string, track_id long, started_at timestamp, "
        "ended_at timestamp, sightings long, seconds double")


def person_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of all tracked people, run as a stream to completion."""
    return visit_stream(stream_table(spark, data_dir, "track_messages"),
                        run_dir(spark, "person_visits"))


# ---------------------------------------------------------------- attributes

SLOT = ["request_id", "slot"]


def _slot_records(slots: DataFrame) -> DataFrame:
    """The record of each slot, empty where the slot is not complete: it
    withdraws what may have been written before."""
    records = gather_attributes(slots.select(*SLOT, F.inline("events")))
    return slots.select(*SLOT).join(records, SLOT, "left")


def gather_stream(events: DataFrame, out: str) -> DataFrame:
    """One record per request slot once style, texture and detail are all
    known and non-empty.  Late events correct or withdraw a written record."""
    run_histories(events, out, SLOT, _slot_records)
    return read_latest(
        events.sparkSession, out, SLOT,
        "request_id long, slot string, completed_at timestamp, style string, "
        "texture string, detail string").where("completed_at is not null")


def attribute_gather_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute records of all request slots, run as a stream to
    completion."""
    return gather_stream(stream_table(spark, data_dir, "attribute_events"),
                         run_dir(spark, "attribute_gather_stream"))


# ---------------------------------------------------------------- votes

def _new_estimates(tracks: DataFrame) -> DataFrame:
    """Estimates from each track's first new vote on; those before it stand.

    Votes are rows here, and each one meets only those of its own window."""
    line = Window.partitionBy("track_id").orderBy("ts", "seq", "age", "gender",
                                                  "arrived")
    so_far = line.rowsBetween(Window.unboundedPreceding, 0)
    # The latest arrival is a column first, so it isn't looked up per vote.
    votes = tracks.withColumn("now", F.array_max("events.arrived")).select(
        "track_id", "now", F.inline("events"))
    # A vote delivered again stands right behind its first delivery.
    votes = votes.withColumn("before", F.lag("seq").over(line)).where(
        "before is null or seq != before")
    i = F.row_number().over(line) - 1
    n = F.col("i") % VOTE_WINDOW + 1
    return (votes.select(
        "track_id", "seq", i.alias("i"),
        F.max(F.col("arrived") == F.col("now")).over(so_far).alias("new"),
        F.collect_list(F.struct("age", "gender")).over(
            line.rowsBetween(1 - VOTE_WINDOW, 0)).alias("last"))
        .where("new")
        .select("track_id", "seq",
                F.floor(F.col("i") / VOTE_WINDOW).cast("int").alias("window"),
                n.cast("int").alias("n"), F.slice("last", -n, n).alias("v"))
        .select("track_id", "seq", "window", "n",
                mode_first(F.col("v.gender")).alias("gender"),
                age_estimate(F.col("v.age")).alias("age_estimate")))


def vote_stream(votes: DataFrame, out: str) -> DataFrame:
    """Per track, a gender and age estimate after every vote, restarting
    after each fifth vote.  Each estimate is published as a JSON message, again
    only if a late vote may have changed it."""
    usable = votes.where("age is not null and gender is not null").select(
        "track_id", "ts", "seq", "age", "gender")
    run_histories(usable, out, ["track_id"], _new_estimates, publish=True)
    return read_latest(
        votes.sparkSession, out, ["track_id", "seq"],
        "track_id long, seq long, window int, n int, gender string, "
        "age_estimate double")


def track_vote_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimates after all votes, run as a stream to completion."""
    return vote_stream(stream_table(spark, data_dir, "face_votes"),
                       run_dir(spark, "track_vote_stream"))


# ---------------------------------------------------------------- messages

def explode_tracks(messages: DataFrame) -> DataFrame:
    """One row per message and tracked person with its bounding box."""
    return messages.select(
        "camera", "seq", "ts",
        F.posexplode("tracks").alias("pos", "t")).select(
        "camera", "seq", "ts", F.col("pos").cast("int"),
        F.col("t.id").alias("track_id"),
        *[F.get(F.col("t.bndbox"), i).alias(c)
          for i, c in enumerate(["x1", "y1", "x2", "y2"])])


def track_message_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track messages read as a stream with a declared schema; repeated
    (camera, seq) messages count once, however late."""
    out = run_dir(spark, "track_message_ingest")
    msgs = (stream_table(spark, data_dir, "track_messages")
            .dropDuplicates(["camera", "seq"]))
    run_available(explode_tracks(msgs), out)
    return read_results(spark, out, ["camera", "seq", "ts", "pos",
                                     "track_id", "x1", "y1", "x2", "y2"])


# ---------------------------------------------------------------- frames

def transform_frames(frames: DataFrame, crop: tuple[int, int, int, int],
                     size: tuple[int, int]) -> DataFrame:
    """Crop every frame to (x, y, w, h) and resize to (width, height); face
    boxes move with the frame and faces leaving the crop are dropped."""
    x0, y0, cw, ch = crop
    tw, th = size
    sx, sy = tw / cw, th / ch

    def moved(f):
        return F.struct(
            ((F.greatest(f["x1"], F.lit(x0)) - x0) * sx).cast("int")
            .alias("x1"),
            ((F.greatest(f["y1"], F.lit(y0)) - y0) * sy).cast("int")
            .alias("y1"),
            ((F.least(f["x2"], F.lit(x0 + cw)) - x0) * sx).cast("int")
            .alias("x2"),
            ((F.least(f["y2"], F.lit(y0 + ch)) - y0) * sy).cast("int")
            .alias("y2"))

    inside = F.filter("faces", lambda f: (f["x2"] > x0) & (f["x1"] < x0 + cw)
                      & (f["y2"] > y0) & (f["y1"] < y0 + ch))
    return frames.select("camera", "seq", "ts",
                         F.lit(tw).alias("width"), F.lit(th).alias("height"),
                         F.transform(inside, moved).alias("faces"))


def stream_frame_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every camera frame cropped to its central 400x300 region and resized
    to 224x168, as a stream."""
    out = run_dir(spark, "stream_frame_transform")
    frames = stream_table(spark, data_dir, "camera_frames")
    run_available(transform_frames(frames, (40, 30, 400, 300), (224, 168)),
                  out)
    return read_results(spark, out, ["camera", "seq", "ts", "width",
                                     "height", "faces"])


# ---------------------------------------------------------------- as-of

def latest_tracks_stream(frames: DataFrame, messages: DataFrame, out: str
                         ) -> DataFrame:
    """Each frame with the latest track message of its camera at or before it.

    Frames and messages are one tagged stream; messages sort before frames at
    equal times.  An hour that starts with a message needs no earlier one.  A
    late message corrects the frames after it.
    """
    m = messages.select(
        "camera", "ts", F.lit(0).alias("kind"), "seq",
        F.transform("tracks", lambda t: t["id"]).alias("track_ids"))
    f = frames.select(
        "camera", "ts", F.lit(1).alias("kind"), "seq",
        F.lit(None).cast("array<bigint>").alias("track_ids"))

    def revise(rows: DataFrame) -> DataFrame:
        line = (Window.partitionBy("camera", "stretch")
                .orderBy("ts", "kind", "seq")
                .rowsBetween(Window.unboundedPreceding, 0))
        message = F.last(F.when(F.col("kind") == 0, F.struct(
            "seq", "ts", "track_ids")), ignorenulls=True).over(line)
        return (rows.dropDuplicates(["camera", "kind", "seq"])
                .withColumn("m", message).where("kind = 1 and m is not null")
                .select("camera", F.col("seq").alias("frame_seq"),
                        F.col("ts").alias("frame_ts"),
                        F.col("m.seq").alias("message_seq"),
                        F.col("m.ts").alias("message_ts"),
                        F.size("m.track_ids").alias("n_tracks"),
                        "m.track_ids", "hour"))

    run_timelines(m.unionByName(f), out, ["camera"], ["ts", "kind", "seq"],
                  F.col("first.kind") == 0, revise)
    return read_timelines(
        frames.sparkSession, out, ["camera"],
        "camera string, frame_seq long, frame_ts timestamp, "
        "message_seq long, message_ts timestamp, n_tracks int, "
        "track_ids array<bigint>")


def stream_latest_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames paired with their latest track message, run as two streams."""
    return latest_tracks_stream(
        stream_table(spark, data_dir, "camera_frames"),
        stream_table(spark, data_dir, "track_messages"),
        run_dir(spark, "stream_latest_tracks"))
