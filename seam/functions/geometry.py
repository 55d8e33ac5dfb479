"""Box and polygon expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def shoelace_area(vertices: Column) -> Column:
    """Absolute shoelace area of the closed ring through an array of
    struct<x, y>; 0 with fewer than 3 vertices."""
    n = F.size(vertices)
    idx = F.sequence(F.lit(0), n - 1)
    twice = F.aggregate(
        idx, F.lit(0.0),
        lambda acc, i: acc
        + F.get(vertices, i)["x"] * F.get(vertices, (i + 1) % n)["y"]
        - F.get(vertices, (i + 1) % n)["x"] * F.get(vertices, i)["y"])
    return F.when(n >= 3, F.abs(twice) / 2).otherwise(F.lit(0.0))


def iou(a: dict[str, Column], b: dict[str, Column]) -> Column:
    """Intersection over union of two corner boxes; 0 when the union is 0."""
    iw = F.greatest(F.least(a["x2"], b["x2"]) - F.greatest(a["x1"], b["x1"]),
                    F.lit(0.0))
    ih = F.greatest(F.least(a["y2"], b["y2"]) - F.greatest(a["y1"], b["y1"]),
                    F.lit(0.0))
    inter = iw * ih
    area_a = (a["x2"] - a["x1"]) * (a["y2"] - a["y1"])
    area_b = (b["x2"] - b["x1"]) * (b["y2"] - b["y1"])
    union = area_a + area_b - inter
    return F.when(union > 0, inter / union).otherwise(F.lit(0.0))
