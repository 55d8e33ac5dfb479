"""Hand-worked cases for the recommender, statistics, splits, detections,
early stopping, vote estimates and box conversion.  Inputs are small frames
built here; names and values are made up for the tests."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from helpers import py_age_estimate
from seam.functions.votes import age_estimate
from seam.plans import detections, wine
from seam.plans.catalog import clean_catalog
from seam.sources.tables import SCHEMAS

GARMENTS = SCHEMAS["garments"]


def _catalog(spark, rows):
    """rows: (id, category, style, tokens, has_label)."""
    data = [(i, "women", f"/img/{i}.jpg", "street", None, None, style, cat,
             toks, lab) for i, cat, style, toks, lab in rows]
    return clean_catalog(spark.createDataFrame(data, GARMENTS))


def _profiles(spark, rows):
    """rows: (request_id, slot, style, texture)."""
    return spark.createDataFrame(
        [(r, s, "women", st, tx, None, None) for r, s, st, tx in rows],
        "request_id long, slot string, gender string, style string, "
        "texture string, detail string, category string")


def _wine_rows(spark, values):
    cols = ["row_id", "segment", "quality", *wine.WINE_MEASURES]
    rows = [(i, "red", 5, *([v] * len(wine.WINE_MEASURES)))
            for i, v in enumerate(values, 1)]
    return spark.createDataFrame(rows, SCHEMAS["wine_samples"]).select(*cols)


def test_iqr_fences_drop_the_outlier(spark):
    df = _wine_rows(spark, [1.0, 2.0, 3.0, 10.0])
    f = {r["measure"]: r for r in
         wine.iqr_fences(df, ["alcohol"]).collect()}["alcohol"]
    assert f["lower"] == pytest.approx(-2.75)
    assert f["upper"] == pytest.approx(9.25)
    kept = wine.filter_outliers_iqr(df, wine.WINE_MEASURES).collect()
    assert sorted(r["row_id"] for r in kept) == [1, 2, 3]


def test_population_standardisation(spark):
    df = _wine_rows(spark, [1.0, 2.0, 3.0])
    stats = wine.fit_standardizer(df, ["alcohol"]).collect()[0]
    assert stats["mean"] == pytest.approx(2.0)
    assert stats["std"] == pytest.approx(0.816497, abs=1e-6)
    z = sorted(r["alcohol"] for r in wine.apply_standardizer(
        df, wine.fit_standardizer(df, wine.WINE_MEASURES),
        wine.WINE_MEASURES).collect())
    assert z == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)


def test_rounded_accuracy_half_to_even(spark):
    scored = spark.createDataFrame(
        [("red", 4, 4.5), ("red", 5, 5.5)],
        "segment string, quality int, prediction double").withColumn(
        "grade", F.bround("prediction", 0).cast("int"))
    total = [r for r in wine.rounded_accuracy(scored).collect()
             if r["quality"] is None][0]
    assert total["accuracy"] == pytest.approx(0.5)


def test_shuffled_split_exact_size(spark):
    df = _wine_rows(spark, [float(i) for i in range(10)])
    out = wine.split_shuffled(df, test_size=0.15).collect()
    assert sum(r["split"] == "test" for r in out) == 1
    again = wine.split_shuffled(df.repartition(3), test_size=0.15).collect()
    assert {r["row_id"] for r in out if r["split"] == "test"} == \
        {r["row_id"] for r in again if r["split"] == "test"}


def test_folds_balanced(spark):
    df = _wine_rows(spark, [float(i) for i in range(23)])
    sizes = {r["fold"]: r["count"] for r in
             wine.assign_folds(df).groupBy("fold").count().collect()}
    # 23 rows over 5 folds: the three lowest-numbered folds take one extra.
    assert sizes == {0: 5, 1: 5, 2: 5, 3: 4, 4: 4}


def test_primary_detection_centre_rules(spark):
    rows = [(1, 0, 0, 0.9, 850.0, 100.0, 950.0, 300.0),    # centre x 900
            (1, 1, 1, 0.9, 970.0, 100.0, 1070.0, 300.0),   # centre x 1020
            (1, 2, 7, 0.9, 900.0, 500.0, 1000.0, 700.0)]   # centre y 600
    dets = spark.createDataFrame(
        rows, "image_id long, det_idx int, class_id int, score double, "
        "x1 double, y1 double, x2 double, y2 double")
    out = detections.select_primary(dets).collect()
    assert [(r["slot"], r["det_idx"]) for r in out] == [("top", 0)]


def test_box_conversion(spark):
    lines = spark.createDataFrame(
        [("img", "train", 1, 0.5, 0.5, 0.2, 0.4)],
        "image_id string, folder string, class_id int, cx double, "
        "cy double, w double, h double")
    r = detections.validate_box_labels(lines, 600, 400)[0].collect()[0]
    assert (r["px"], r["py"], r["pw"], r["ph"]) == (240, 120, 120, 160)


@pytest.mark.parametrize("ages,expected", [
    ([20, 20, 30], 22.333333), ([10, 20, 30], 18.666667),
    ([20, 20, 30, 30, 40], 28.0), ([10, 20, 30, 40, 50], 26.4),
    ([30], 30.0), ([20, 30], 20.0), ([20, 30, 30, 20], 20.0)])
def test_vote_estimate(spark, ages, expected):
    df = spark.createDataFrame([(ages,)], "ages array<int>")
    got = df.select(age_estimate(F.col("ages")).alias("a")).first()["a"]
    assert got == pytest.approx(expected, abs=1e-6)
    assert py_age_estimate(ages) == pytest.approx(expected, abs=1e-6)


def test_utc_day_boundaries(spark):
    from seam.plans.attributes import event_log
    ev = spark.createDataFrame(
        [(1, "top", dt.datetime(2024, 3, 1, 15, 30, tzinfo=dt.timezone.utc),
          "style", "x", 1)],
        SCHEMAS["attribute_events"])
    r = event_log(ev).first()
    assert r["local_time"] == "2024-03-02 00:30:00"
    assert r["local_day"] == dt.date(2024, 3, 2)
