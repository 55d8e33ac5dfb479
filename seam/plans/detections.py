"""Detector label and detection jobs: label validation, class quotas,
per-class summaries, the camera recommender's primary detections and greedy
non-maximum suppression."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seam.functions.garments import BOTTOM_CLASSES, class_name
from seam.functions.geometry import iou
from seam.operators.ranking import top_k_per_group
from seam.session import run_dir
from seam.sources.sinks import write_table
from seam.sources.tables import read_table

LABEL_W = 640
LABEL_H = 640
EPS = 1e-9
# Instances taken per class for a training sample; class 3
# (long_sleeved_outwear) has a smaller quota.
DEFAULT_QUOTA = 1000
CLASS_QUOTAS = {3: 543}


def validate_box_labels(lines: DataFrame, width: int = LABEL_W,
                        height: int = LABEL_H
                        ) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantine) over distinct label lines.  Valid lines gain
    normalised corners and truncated pixel boxes; invalid ones get the first
    failing reason."""
    d = lines.distinct()
    x1 = F.col("cx") - F.col("w") / 2
    y1 = F.col("cy") - F.col("h") / 2
    x2 = F.col("cx") + F.col("w") / 2
    y2 = F.col("cy") + F.col("h") / 2
    d = d.select("*", x1.alias("x1"), y1.alias("y1"), x2.alias("x2"),
                 y2.alias("y2"))

    def unit(c):
        return F.col(c).between(0.0, 1.0)

    def corner(c):
        return F.col(c).between(-EPS, 1.0 + EPS)

    reason = (F.when(~F.col("class_id").between(0, 12), "class_out_of_range")
              .when(~(unit("cx") & unit("cy") & unit("w") & unit("h")),
                    "value_out_of_range")
              .when((F.col("w") <= 0) | (F.col("h") <= 0), "empty_box")
              .when(~(corner("x1") & corner("y1") & corner("x2")
                      & corner("y2")), "corner_out_of_range"))
    d = d.withColumn("reason", reason)
    valid = d.where(F.col("reason").isNull()).select(
        "image_id", "folder", "class_id", "cx", "cy", "w", "h",
        "x1", "y1", "x2", "y2",
        (F.col("x1") * width).cast("int").alias("px"),
        (F.col("y1") * height).cast("int").alias("py"),
        (F.col("w") * width).cast("int").alias("pw"),
        (F.col("h") * height).cast("int").alias("ph"))
    quarantine = d.where(F.col("reason").isNotNull()).select(
        "image_id", "folder", "class_id", "cx", "cy", "w", "h", "reason")
    return valid, quarantine


def _valid_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_box_labels(read_table(spark, data_dir, "box_labels"))[0]


def box_label_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid, distinct detector label lines with corner and pixel boxes
    and, apart, invalid lines with the reason; return the valid ones."""
    path = run_dir(spark, "box-labels")
    write_box_labels(*validate_box_labels(
        read_table(spark, data_dir, "box_labels")), path)
    return spark.read.parquet(f"{path}/boxes")


def write_box_labels(valid: DataFrame, quarantine: DataFrame, path: str
                     ) -> None:
    write_table(valid, f"{path}/boxes")
    write_table(quarantine, f"{path}/quarantine")


def quota_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Images chosen by per-class instance quotas, with the instances each
    contributes.  The quota window is a window group limit, so no more than
    a quota of rows per class leaves any task."""
    inst = _valid_labels(spark, data_dir)
    quota = F.coalesce(F.element_at(F.create_map(*[
        x for k, v in CLASS_QUOTAS.items() for x in (F.lit(k), F.lit(v))]),
        F.col("class_id")), F.lit(DEFAULT_QUOTA))
    order = [F.col(c) for c in ["image_id", "cx", "cy", "w", "h", "folder"]]
    ranked = top_k_per_group(inst, ["class_id"], order,
                             max(DEFAULT_QUOTA, *CLASS_QUOTAS.values()),
                             rank_col="_r")
    taken = ranked.where(F.col("_r") <= quota)
    return taken.groupBy("image_id", "folder").agg(
        F.count(F.lit(1)).alias("taken"))


def class_instance_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instances and distinct images per folder and class."""
    inst = _valid_labels(spark, data_dir)
    return inst.groupBy("folder", "class_id").agg(
        F.count(F.lit(1)).alias("instances"),
        F.count_distinct("image_id").alias("images")).select(
        "folder", "class_id", class_name("class_id").alias("class_name"),
        "instances", "images")


def _detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "garment_detections").distinct()


def detection_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, images, mean score, share over 0.8 and polygons per class."""
    d = _detections(spark, data_dir)
    return d.groupBy("class_id").agg(
        F.count(F.lit(1)).alias("detections"),
        F.count_distinct("image_id").alias("images"),
        F.avg("score").alias("mean_score"),
        F.avg((F.col("score") > 0.8).cast("double")).alias("share_confident"),
        F.count_if(F.coalesce(F.size("polygon") >= 3, F.lit(False)))
        .alias("with_polygon")).select(
        "class_id", class_name("class_id").alias("class_name"), "detections",
        "images", "mean_score", "share_confident", "with_polygon")


def select_primary(dets: DataFrame, min_score: float = 0.8,
                   centre_x: int = 960, min_bottom_y: int = 600
                   ) -> DataFrame:
    """Per image and slot ('top', 'bottom') the detection whose integer
    centre is nearest the centre line; bottoms must lie below min_bottom_y.
    A grouped min over (distance, det_idx) keeps map-side aggregation."""
    d = dets.where(F.col("score") > min_score)
    ix = {c: F.col(c).cast("int") for c in ["x1", "y1", "x2", "y2"]}
    cx = F.floor((ix["x1"] + ix["x2"]) / 2).cast("int")
    cy = F.floor((ix["y1"] + ix["y2"]) / 2).cast("int")
    d = d.select("image_id", "det_idx", "class_id", "score",
                 F.when(F.col("class_id").isin(*BOTTOM_CLASSES), "bottom")
                 .otherwise("top").alias("slot"),
                 cx.alias("centre_x"), cy.alias("centre_y"))
    d = d.withColumn("distance", F.abs(F.col("centre_x") - centre_x))
    d = d.where((F.col("slot") == "top") | (F.col("centre_y") > min_bottom_y))
    best = d.groupBy("image_id", "slot").agg(F.min(F.struct(
        "distance", "det_idx", "class_id", "score", "centre_x", "centre_y"))
        .alias("b"))
    return best.select(
        "image_id", "slot", "b.det_idx", "b.class_id",
        class_name("b.class_id").alias("class_name"), "b.score",
        "b.centre_x", "b.centre_y", "b.distance")


def primary_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_primary(_detections(spark, data_dir))


def suppress_overlaps(dets: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Greedy non-maximum suppression per (image_id, class_id).

    Detections of one image and class (a detector emits a bounded number per
    image) are gathered in visiting order and folded with a JVM-side
    ``aggregate``: a box is kept when its IoU with every kept box is at most
    the threshold.  No Python runs per row.
    """
    box = F.struct("det_idx", "score", "x1", "y1", "x2", "y2")
    grouped = dets.groupBy("image_id", "class_id").agg(
        F.sort_array(F.collect_list(F.struct(
            (-F.col("score")).alias("neg_score"), F.col("det_idx"),
            box.alias("b"))))
        .alias("cands"))
    empty = F.array().cast("array<struct<det_idx:int,score:double,x1:double,"
                           "y1:double,x2:double,y2:double>>")
    kept = F.aggregate(
        "cands", empty,
        lambda acc, c: F.when(
            F.forall(acc, lambda k: iou(k, c["b"]) <= threshold),
            F.concat(acc, F.array(c["b"]))).otherwise(acc))
    return grouped.select("image_id", "class_id",
                          F.posexplode(kept).alias("pos", "k")).select(
        "image_id", "class_id", "k.det_idx", "k.score",
        (F.col("pos") + 1).cast("int").alias("keep_rank"))


def overlap_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    return suppress_overlaps(_detections(spark, data_dir))
