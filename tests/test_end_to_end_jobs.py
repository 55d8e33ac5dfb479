"""The jobs that join several steps, on small rows made up for the tests."""

import datetime as dt

from seam.plans import attributes, camera
from seam.sources.tables import SCHEMAS

DAY = dt.datetime(2024, 3, 1)


def _table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def test_frames_show_the_estimate_of_their_time(spark):
    def at(second):
        return DAY + dt.timedelta(seconds=second)
    frames = _table(spark, "camera_frames", [
        ("cam", at(s), s, 480, 360, [(10, 10, 50, 50)]) for s in (5, 15, 25)])
    messages = _table(spark, "track_messages", [
        ("cam", at(1), 1, [(7, [10, 10, 50, 50])])])
    votes = _table(spark, "face_votes", [
        (7, "cam", at(10), 1, 30, "f"), (7, "cam", at(20), 2, 40, "m"),
        (7, "cam", at(21), 3, 40, "m"), (7, "cam", at(22), 4, 40, "m")])
    got = camera.live_audience(frames, messages, votes).collect()
    assert sorted((r["frame_seq"], r["gender"], r["age_estimate"])
                  for r in got) == [(5, None, None), (15, "f", 30.0),
                                    (25, "m", 40.0)]


def test_slots_without_detection_have_defaults(spark):
    dets = _table(spark, "garment_detections", [
        (1, 0, 1, 0.1, 900.0, 0.0, 1000.0, 300.0, 1920, 1080, [])])
    attrs = attributes.gather_attributes(_table(spark, "attribute_events", []))
    got = attributes.garment_records(dets, attrs).collect()
    assert sorted((r["slot"], r["det_idx"], r["style"], r["classified"])
                  for r in got) == [("bottom", None, "casual", False),
                                    ("top", None, "casual", False)]
