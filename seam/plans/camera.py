"""Camera jobs: face and body regions, frames paired with track messages,
face-to-track association, per-track vote estimates and daily audience."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seam.functions.votes import age_estimate, mode_first
from seam.operators.asof import asof_join
from seam.operators.ranking import ranks_within
from seam.sources.tables import read_table

FACE_PAD = 10
BODY_WIDE = 1.5
BODY_TALL = 4
MIN_BODY_HEIGHT = 200
VOTE_WINDOW = 5
TRACK_FRAME_WIDTH = 800
FACE_FRAME_WIDTH = 480
LEVEL_GAP = 10


def _frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "camera_frames").dropDuplicates(
        ["camera", "seq"])


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "track_messages").dropDuplicates(
        ["camera", "seq"])


def derive_regions(frames: DataFrame) -> DataFrame:
    """Padded face crop and derived body box per face, clipped to the
    frame; bodies shorter than MIN_BODY_HEIGHT are not scored."""
    f = frames.select("camera", "seq", "width", "height",
                      F.posexplode("faces").alias("face_idx", "f"))
    x1, y1, x2, y2 = (F.col(f"f.{c}") for c in ["x1", "y1", "x2", "y2"])
    W, H = F.col("width"), F.col("height")
    fw, fh = x2 - x1, y2 - y1
    spread = (F.lit(BODY_WIDE) * fw).cast("int")
    by1 = y2
    by2 = F.least(y2 + BODY_TALL * fh, H)
    return f.select(
        "camera", "seq", F.col("face_idx").cast("int"),
        F.greatest(x1 - FACE_PAD, F.lit(0)).alias("fx1"),
        F.greatest(y1 - FACE_PAD, F.lit(0)).alias("fy1"),
        F.least(x2 + FACE_PAD, W).alias("fx2"),
        F.least(y2 + FACE_PAD, H).alias("fy2"),
        F.greatest(x1 - spread, F.lit(0)).alias("bx1"),
        by1.alias("by1"),
        F.least(x2 + spread, W).alias("bx2"),
        by2.alias("by2"),
        ((by2 - by1) >= MIN_BODY_HEIGHT).alias("scored"))


def body_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive_regions(_frames(spark, data_dir))


def frames_with_tracks(frames: DataFrame, messages: DataFrame) -> DataFrame:
    """Each frame with the latest track message of its camera at or before
    the frame time (``match``)."""
    return asof_join(frames, messages, "camera", "ts", "seq", ["tracks"])


def frame_track_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    j = frames_with_tracks(_frames(spark, data_dir),
                           _messages(spark, data_dir))
    return j.select(
        "camera", F.col("seq").alias("frame_seq"),
        F.col("ts").alias("frame_ts"), F.col("match.seq").alias("message_seq"),
        F.col("match.ts").alias("message_ts"),
        F.size("match.tracks").cast("int").alias("n_tracks"),
        F.transform("match.tracks", lambda t: t["id"]).alias("track_ids"))


def associate(paired: DataFrame) -> DataFrame:
    """Match each frame's faces to the tracks of its paired message.

    A frame is level when it has two or more tracks and the two largest
    track y2 differ by less than LEVEL_GAP.  With as many faces as tracks,
    tracks by y2 descending pair with faces by width descending (level: both
    by x1); with fewer faces, only the first such pair (level: pairs by x1
    up to the face count); with more faces, each track takes the face whose
    relative x1 is nearest.  All per-frame work is array expressions.
    """
    tracks = F.col("match.tracks")
    faces = F.col("faces")
    nt, nf = F.size(tracks), F.size(faces)
    by_y2 = F.sort_array(F.transform(tracks, lambda t, i: F.struct(
        (-F.get(t["bndbox"], 3)).alias("k"), i.alias("i"), t["id"].alias("id"),
        F.get(t["bndbox"], 0).alias("x1"))))
    t_x1 = F.sort_array(F.transform(tracks, lambda t, i: F.struct(
        F.get(t["bndbox"], 0).alias("k"), i.alias("i"), t["id"].alias("id"),
        F.get(t["bndbox"], 0).alias("x1"))))
    by_w = F.sort_array(F.transform(faces, lambda f, i: F.struct(
        (f["x1"] - f["x2"]).alias("k"), i.alias("i"))))
    f_x1 = F.sort_array(F.transform(faces, lambda f, i: F.struct(
        f["x1"].alias("k"), i.alias("i"))))
    level = (nt >= 2) & (F.abs(F.get(by_y2, 0)["k"] - F.get(by_y2, 1)["k"])
                         < LEVEL_GAP)

    def zipped(ts, fs, count):
        return F.transform(F.sequence(F.lit(0), count - 1), lambda k: F.struct(
            F.get(ts, k)["id"].alias("track_id"),
            F.get(fs, k)["i"].alias("face_idx")))

    nearest = F.transform(tracks, lambda t: F.struct(
        t["id"].alias("track_id"),
        F.array_min(F.transform(faces, lambda f, i: F.struct(
            F.abs(F.get(t["bndbox"], 0) / TRACK_FRAME_WIDTH
                  - f["x1"] / FACE_FRAME_WIDTH).alias("d"),
            i.alias("face_idx"))))["face_idx"].alias("face_idx")))
    none = F.filter(nearest, lambda x: F.lit(False))
    pairs = (F.when((nt == 0) | (nf == 0), none)
             .when(nf > nt, nearest)
             .when(level, zipped(t_x1, f_x1, F.least(nt, nf)))
             .when(nf == nt, zipped(by_y2, by_w, nt))
             .otherwise(zipped(by_y2, by_w, F.lit(1))))
    rule = (F.when(nf > nt, "nearest").when(level, "level")
            .when(nf == nt, "rank").otherwise("first_pair"))
    return paired.select(
        "camera", F.col("seq").alias("frame_seq"),
        F.col("match.seq").alias("message_seq"), rule.alias("rule"),
        F.explode(pairs).alias("p")).select(
        "camera", "frame_seq", "message_seq", "p.track_id",
        F.col("p.face_idx").cast("int").alias("face_idx"), "rule")


def track_face_association(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = _frames(spark, data_dir)
    return associate(frames_with_tracks(frames, _messages(spark, data_dir)))


def ordered_votes(votes: DataFrame) -> DataFrame:
    """Distinct usable votes with p (1-based position per track by
    (ts, seq)), window = (p - 1) div 5 and n = p - 5 * window.  Positions
    come from range-partitioned ranks, so a track holding a large share of
    votes is spread over several tasks."""
    v = votes.dropDuplicates(["track_id", "seq"]).where(
        F.col("age").isNotNull() & F.col("gender").isNotNull())
    ranked = ranks_within(v, ["track_id"], ["ts", "seq"], "p")
    w = F.floor((F.col("p") - 1) / VOTE_WINDOW).cast("int")
    return ranked.withColumn("window", w).withColumn(
        "n", (F.col("p") - VOTE_WINDOW * F.col("window")).cast("int"))


def vote_estimates(votes: DataFrame, final_only: bool = False) -> DataFrame:
    """Gender and age estimate after every vote (or only the last vote of
    each window).  A window holds at most five votes, so gathering one
    window is bounded work."""
    o = ordered_votes(votes)
    win = o.groupBy("track_id", "window").agg(F.sort_array(F.collect_list(
        F.struct("n", "seq", "age", "gender", "camera", "ts"))).alias("v"))
    if final_only:
        win = win.select("track_id", "window", F.size("v").alias("upto"), "v")
    else:
        win = win.select("track_id", "window", "v", F.explode(
            F.sequence(F.lit(1), F.size("v"))).alias("upto"))
    pre = F.slice("v", 1, F.col("upto"))
    last = F.get("v", F.col("upto") - 1)
    return win.select(
        "track_id", last["seq"].alias("seq"), "window",
        F.col("upto").cast("int").alias("n"),
        mode_first(F.transform(pre, lambda e: e["gender"])).alias("gender"),
        age_estimate(F.transform(pre, lambda e: e["age"])).alias(
            "age_estimate"),
        F.get("v", 0)["camera"].alias("first_camera"),
        F.get("v", 0)["ts"].alias("first_ts"), last["ts"].alias("ts"))


def track_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final gender and age per track and window of five votes."""
    est = vote_estimates(read_table(spark, data_dir, "face_votes"), True)
    return est.select("track_id", "window", F.col("n").alias("votes"),
                      "gender", "age_estimate")


def track_vote_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the per-vote estimate stream."""
    est = vote_estimates(read_table(spark, data_dir, "face_votes"))
    return est.select("track_id", "seq", "window", "n", "gender",
                      "age_estimate")


def daily_audience(votes: DataFrame) -> DataFrame:
    """Tracks per camera, UTC day, gender and age band of their first
    five-vote window."""
    est = vote_estimates(votes, True).where(F.col("window") == 0)
    day = F.date_from_unix_date(
        F.floor(F.unix_micros("first_ts") / 86_400_000_000).cast("int"))
    band = (F.floor(F.col("age_estimate") / 10) * 10).cast("int")
    return est.groupBy(F.col("first_camera").alias("camera"),
                       day.alias("day"), "gender", band.alias("age_band")
                       ).agg(F.count(F.lit(1)).alias("tracks"))


def camera_daily_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_audience(read_table(spark, data_dir, "face_votes"))


def live_audience_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: frames paired with track messages, faces matched to
    tracks, and the estimate each matched track had at the time of the frame,
    as the message a publisher would send per (camera, frame, track)."""
    return live_audience(_frames(spark, data_dir), _messages(spark, data_dir),
                         read_table(spark, data_dir, "face_votes"))


def live_audience(frames: DataFrame, messages: DataFrame, votes: DataFrame
                  ) -> DataFrame:
    """Matched faces with the track's estimate after its latest vote at or
    before the frame; both are null for a track without votes by then."""
    matched = associate(frames_with_tracks(frames, messages))
    face = ["camera", "frame_seq", "track_id", "face_idx"]
    timed = matched.select(*face).join(
        frames.select("camera", F.col("seq").alias("frame_seq"), "ts"),
        ["camera", "frame_seq"])
    known = asof_join(timed, vote_estimates(votes), "track_id", "ts", "seq",
                      ["gender", "age_estimate"])
    out = matched.join(known.select(*face, F.col("match").alias("e")), face,
                       "left")
    return out.select(
        "camera", "frame_seq", "track_id", "face_idx", "rule",
        F.col("e.gender").alias("gender"),
        F.col("e.age_estimate").alias("age_estimate"),
        F.to_json(F.struct("camera", "track_id", F.col("e.gender"),
                           F.col("e.age_estimate"))).alias("message"))
