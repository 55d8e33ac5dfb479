"""Streams against their batch twins, including a stop and resume from the
checkpoint between two arriving files."""

import datetime as dt
import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from seam.plans import attributes, camera
from seam.session import shared_dir
from seam.sources.tables import SCHEMAS, read_table
from seam.streaming import histories, jobs
from seam.streaming.timelines import read_timelines


def _split_table(spark, name, folder, cut_col="ts"):
    """Write the earlier half of the table into a fresh arrival folder and
    return (folder, a function that writes the later half there)."""
    df = read_table(spark, data_dir(folder), name)
    cut = df.selectExpr(f"percentile_approx(unix_micros({cut_col}), 0.5)") \
        .first()[0]
    src = tempfile.mkdtemp(prefix="arrive-")
    df.where(F.unix_micros(cut_col) <= cut).coalesce(1).write.mode(
        "overwrite").parquet(f"{src}/a")

    def arrive_later():
        df.where(F.unix_micros(cut_col) > cut).coalesce(1).write.mode(
            "overwrite").parquet(f"{src}/b")
    return src, arrive_later


def _stream(spark, path, name):
    return (spark.readStream.schema(SCHEMAS[name])
            .option("maxFilesPerTrigger", 1).option("recursiveFileLookup",
                                                    True)
            .parquet(path))


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


VOTE = ["track_id", "seq", "window", "n", "gender", "age_estimate"]


def test_vote_stream_resumes_without_repeats(spark, work_dir):
    src, arrive_later = _split_table(spark, "face_votes", "sf0.001")
    out = f"{work_dir}/votes"

    def run():
        return _rows(jobs.vote_stream(_stream(spark, src, "face_votes"), out),
                     VOTE)
    first = run()
    arrive_later()
    got = run()
    want = _rows(camera.track_vote_estimates(spark, data_dir("sf0.001")),
                 VOTE)
    assert 0 < len(first) < len(got)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:5] == w[:5] and g[5] == pytest.approx(w[5])
    assert spark.read.text(f"{out}/messages").count() == len(want)


def _arrive(spark, src, name, rows):
    """Write each list of rows as a file of its own, in that order."""
    for i, part in enumerate(rows):
        spark.createDataFrame(part, SCHEMAS[name]).coalesce(1).write.parquet(
            f"{src}/{i}")


def test_late_and_repeated_votes(spark, work_dir, monkeypatch):
    """A vote a month late is counted in its place, one sent again is not
    counted, tracks may share a seq, and released state changes nothing."""
    def vote(track, day, seq, age):
        return (track, "cam", dt.datetime(2024, 3, day), seq, age, "f")
    src, out = tempfile.mkdtemp(prefix="late-"), f"{work_dir}/late-votes"
    monkeypatch.setattr(histories, "PERIOD", "1 second")
    monkeypatch.setattr(histories, "RELEASE_AFTER", "0 seconds")
    _arrive(spark, src, "face_votes", [
        [vote(1, 31, 5, 30), vote(2, 31, 5, 40)],
        [vote(1, 31, 5, 30)],
        [vote(1, 1, 2, 20), vote(3, 1, 5, 50)]])
    for _ in range(2):
        got = _rows(jobs.vote_stream(_stream(spark, src, "face_votes"), out),
                    VOTE)
        assert got == [(1, 2, 0, 1, "f", 20.0), (1, 5, 0, 2, "f", 20.0),
                       (2, 5, 0, 1, "f", 40.0), (3, 5, 0, 1, "f", 50.0)]


def test_long_track_restarts_after_each_fifth_vote(spark):
    tracks = spark.range(1).select(
        F.lit(1).cast("long").alias("track_id"),
        F.transform(F.sequence(F.lit(1), F.lit(30_000)), lambda i: F.struct(
            F.timestamp_seconds(i).alias("ts"), i.cast("long").alias("seq"),
            F.lit(30).alias("age"), F.lit("f").alias("gender"),
            F.timestamp_seconds(F.lit(0)).alias("arrived"))).alias("events"))
    got = jobs._new_estimates(tracks).agg(
        F.count("*"), F.max("window"), F.sum("n"), F.min("age_estimate")).first()
    assert tuple(got) == (30_000, 5_999, 90_000, 30.0)


def test_late_events_correct_and_withdraw_records(spark, work_dir):
    def event(request, second, attribute, value):
        return (request, "top", dt.datetime(2024, 3, 1, 0, 0, second),
                attribute, value, second)
    src, out = tempfile.mkdtemp(prefix="late-"), f"{work_dir}/late-events"
    whole = [event(r, s, a, a) for r in (1, 2, 3)
             for s, a in [(10, "style"), (20, "texture"), (30, "detail")]]
    _arrive(spark, src, "attribute_events", [
        whole, [event(1, 25, "style", "late"), event(2, 25, "style", "")],
        [event(3, 40, "style", "after"), whole[0]]])
    got = jobs.gather_stream(_stream(spark, src, "attribute_events"), out)
    assert _rows(got, ["request_id", "style"]) == [(1, "late"), (3, "style")]


def test_late_frames_pass(spark, work_dir):
    def frame(day, ms, seq):
        return ("cam", dt.datetime(2024, 3, day)
                + dt.timedelta(milliseconds=ms), seq, 480, 360, [])
    src, out = tempfile.mkdtemp(prefix="late-"), f"{work_dir}/late-frames"
    _arrive(spark, src, "camera_frames", [
        [frame(31, 0, 10)], [frame(1, 0, 1), frame(1, 5, 2), frame(31, 0, 10),
                             frame(31, 5, 11), frame(31, 20, 12)]])
    got = jobs.throttle_stream(_stream(spark, src, "camera_frames"), out)
    assert _rows(got, ["seq"]) == [(1,), (10,), (12,)]


def _deal_rows(spark, name, folder, parts):
    """The table as files that hold its rows in no order of time, arriving
    one by one."""
    src = tempfile.mkdtemp(prefix="dealt-")
    df = read_table(spark, data_dir(folder), name)
    for i in range(parts):
        df.where(F.pmod(F.xxhash64("seq"), F.lit(parts)) == i).coalesce(1) \
            .write.parquet(f"{src}/{i}")
    return _stream(spark, src, name)


def test_files_out_of_order_change_nothing(spark, work_dir):
    """Frames, messages and visits from one file or four are the same."""
    frames = _deal_rows(spark, "camera_frames", "odd", 4)
    got = jobs.throttle_stream(frames, f"{work_dir}/dealt-frames")
    want = jobs.frame_throttle_stream(spark, data_dir("odd"))
    assert _rows(got, ["camera", "seq"]) == _rows(want, ["camera", "seq"])
    messages = _deal_rows(spark, "track_messages", "odd", 4)
    got = jobs.latest_tracks_stream(frames, messages, f"{work_dir}/dealt-pairs")
    want = camera.frame_track_asof(spark, data_dir("odd"))
    columns = ["camera", "frame_seq", "message_seq", "n_tracks"]
    assert _rows(got, columns) == _rows(want, columns)
    got = jobs.visit_stream(messages, f"{work_dir}/dealt-visits")
    assert _rows(got, got.columns) == _plain_visits(spark, "odd")


def _plain_visits(spark, folder):
    seen = {}
    for r in read_table(spark, data_dir(folder), "track_messages") \
            .dropDuplicates(["camera", "seq"]).collect():
        for track in {t["id"] for t in r["tracks"]} - {None}:
            seen.setdefault((r["camera"], track), []).append(r["ts"])
    visits = []
    for key, times in seen.items():
        run = []
        for ts in [*sorted(times), None]:
            if run and (ts is None or ts - run[-1] > dt.timedelta(minutes=30)):
                visits.append((*key, run[0], run[-1], len(run),
                               (run[-1] - run[0]).total_seconds()))
                run = []
            run.append(ts)
    return sorted(visits)


def test_a_late_sighting_joins_two_visits(spark, work_dir):
    def message(minute, seq):
        return ("cam", dt.datetime(2024, 3, 1, 9) + dt.timedelta(
            minutes=minute), seq, [(7, [0, 0, 1, 1]), (7, [2, 2, 3, 3])])
    src, out = tempfile.mkdtemp(prefix="late-"), f"{work_dir}/late-visits"
    stream = _stream(spark, src, "track_messages")
    _arrive(spark, src, "track_messages", [[message(50, 1), message(110, 2)]])
    got = jobs.visit_stream(stream, out)
    assert _rows(got, ["sightings", "seconds"]) == [(1, 0.0), (1, 0.0)]
    spark.createDataFrame([message(80, 3)], SCHEMAS["track_messages"]) \
        .coalesce(1).write.parquet(f"{src}/late")
    assert _rows(jobs.visit_stream(stream, out), ["sightings", "seconds"]) == [
        (3, 3600.0)]


def test_gather_stream_equals_batch(spark):
    cols = ["request_id", "slot", "completed_at", "style", "texture",
            "detail"]
    for folder in ["sf0.001", "odd"]:
        got = _rows(jobs.attribute_gather_stream(spark, data_dir(folder)),
                    cols)
        want = _rows(attributes.attribute_gather_stream(
            spark, data_dir(folder)), cols)
        assert got == want


def test_throttle_matches_sequential_scan(spark):
    frames = read_table(spark, data_dir("odd"), "camera_frames")
    got = {(r["camera"], r["seq"]) for r in
           jobs.frame_throttle_stream(spark, data_dir("odd")).collect()}
    rows = {}
    for r in frames.dropDuplicates(["camera", "seq"]).collect():
        rows.setdefault(r["camera"], []).append(r)
    want = set()
    gap = 1_000_000 / 90
    for cam, rs in rows.items():
        last = None
        for r in sorted(rs, key=lambda r: (r["ts"], r["seq"])):
            us = r["ts"].timestamp() * 1e6
            if last is None or us - last > gap:
                want.add((cam, r["seq"]))
                last = us
    assert got == want


def test_throttle_example(spark, work_dir):
    t0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [("cam", t0 + dt.timedelta(milliseconds=ms), i, 480, 360, [])
            for i, ms in enumerate([0, 60, 120, 180, 240])]
    src = tempfile.mkdtemp(prefix="frames-")
    spark.createDataFrame(rows, SCHEMAS["camera_frames"]).coalesce(1) \
        .write.mode("overwrite").parquet(f"{src}/f")
    out = f"{work_dir}/throttle"
    got = jobs.throttle_stream(_stream(spark, src, "camera_frames"), out, 10)
    assert sorted(r["seq"] for r in got.collect()) == [0, 2, 4]


def test_latest_tracks_stream_equals_batch_asof(spark):
    cols = ["camera", "frame_seq", "frame_ts", "message_seq", "message_ts",
            "n_tracks", "track_ids"]

    def norm(df):
        return sorted((r["camera"], r["frame_seq"], r["frame_ts"],
                       r["message_seq"], r["message_ts"], r["n_tracks"],
                       tuple(r["track_ids"])) for r in df.collect())
    for folder in ["sf0.001", "odd"]:
        got = norm(jobs.stream_latest_tracks(spark, data_dir(folder)))
        want = norm(camera.frame_track_asof(spark, data_dir(folder))
                    .select(*cols))
        assert got == want


@pytest.mark.parametrize("job, tables", [
    ("attribute_gather_stream", ["attribute_events"]),
    ("track_vote_stream", ["face_votes"]),
    ("track_message_ingest", ["track_messages"]),
    ("stream_latest_tracks", ["camera_frames", "track_messages"]),
    ("person_visits", ["track_messages"]),
    ("frame_throttle_stream", ["camera_frames"]),
])
def test_small_files_share_a_batch(spark, job, tables):
    folder = tempfile.mkdtemp(prefix="small-files-")
    for name in tables:
        read_table(spark, data_dir("odd"), name).repartition(3).write.parquet(
            f"{folder}/{name}.parquet")
    before = set(glob.glob(f"{shared_dir(spark)}/{job}/*"))
    getattr(jobs, job)(spark, folder)
    run, = set(glob.glob(f"{shared_dir(spark)}/{job}/*")) - before
    for i in range(len(tables)):
        assert len(glob.glob(f"{run}/checkpoint/sources/{i}/[0-9]*")) == 1


def test_very_many_hours_are_not_broadcast(spark, work_dir):
    """A small file can hold very many hours; they are not sent to every task."""
    hours = spark.range(150_000).selectExpr(
        "'cam' AS camera", "id AS hour", "id AS seq")
    for part in ("revised", "table"):
        hours.write.parquet(f"{work_dir}/{part}/batch=0")
    rows = read_timelines(spark, str(work_dir), ["camera"],
                          "camera string, seq long")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan
    assert rows.count() == 150_000
