"""Assigning attributes quoted in classifier log lines to detections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Kinds in the order a quoted token is classed: texture, else style, else
# detail.
KIND_ORDER = ["texture", "style", "detail"]


def attribute_vocabulary(events: DataFrame) -> DataFrame:
    """(value, kind) for every non-empty attribute value seen; a value seen
    under several kinds takes the first kind in KIND_ORDER."""
    pri = F.array_position(F.array(*[F.lit(k) for k in KIND_ORDER]),
                           F.col("attribute"))
    v = events.where((F.col("value") != "") & (pri > 0)).select(
        F.col("value"), F.col("attribute").alias("kind"), pri.alias("pri"))
    return v.groupBy("value").agg(F.min(F.struct("pri", "kind")).alias("k")) \
        .select("value", "k.kind")


def assign_log_attributes(logs: DataFrame, detections: DataFrame,
                          vocabulary: DataFrame) -> DataFrame:
    """For each log line (image_id, line), extract the quoted tokens in
    order, class each through the vocabulary, and give the k-th token of
    each kind to the image's k-th detection (by det_idx).  The vocabulary
    is an aggregate bounded by the attribute value set; AQE broadcasts it
    when small."""
    toks = logs.select("image_id", F.posexplode(F.regexp_extract_all(
        "line", F.lit(r"'([^']*)'"), 1)).alias("pos", "value"))
    classed = toks.join(vocabulary, "value")
    k = F.row_number().over(Window.partitionBy("image_id", "kind")
                            .orderBy("pos"))
    classed = classed.withColumn("k", k)
    dets = detections.select("image_id", "det_idx").distinct().withColumn(
        "k", F.row_number().over(Window.partitionBy("image_id")
                                 .orderBy("det_idx")))
    j = classed.join(dets, ["image_id", "k"])
    return j.groupBy("image_id", "det_idx").pivot("kind", KIND_ORDER).agg(
        F.first("value"))
