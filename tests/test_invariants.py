"""Jobs whose result SQL cannot state directly, checked against brute-force
Python versions, exact round trips or their defining laws."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from seam.functions.geometry import iou
from seam.operators.ranking import ranks_within
from seam.operators.stats import exact_quantiles
from seam.plans import (camera, detections,
                        registry, wine)
from seam.sources.tables import read_table


def _py_iou(a, b):
    iw = max(min(a[2], b[2]) - max(a[0], b[0]), 0.0)
    ih = max(min(a[3], b[3]) - max(a[1], b[1]), 0.0)
    inter = iw * ih
    union = ((a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1])
             - inter)
    return inter / union if union > 0 else 0.0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_nms_matches_greedy_python(spark, folder):
    dets = read_table(spark, data_dir(folder), "garment_detections") \
        .distinct()
    got = {(r["image_id"], r["class_id"], r["det_idx"]): r["keep_rank"]
           for r in detections.suppress_overlaps(dets).collect()}
    groups = {}
    for r in dets.collect():
        groups.setdefault((r["image_id"], r["class_id"]), []).append(r)
    want = {}
    for (img, cls), rows in groups.items():
        kept = []
        for r in sorted(rows, key=lambda r: (-r["score"], r["det_idx"])):
            box = (r["x1"], r["y1"], r["x2"], r["y2"])
            if all(_py_iou(k, box) <= 0.3 for k in kept):
                kept.append(box)
                want[(img, cls, r["det_idx"])] = len(kept)
    assert got == want


def test_iou_expression(spark):
    df = spark.createDataFrame([(0.0, 0.0, 2.0, 2.0, 1.0, 1.0, 3.0, 3.0)],
                               "a1 double, b1 double, a2 double, b2 double,"
                               " c1 double, d1 double, c2 double, d2 double")
    v = df.select(iou({"x1": F.col("a1"), "y1": F.col("b1"),
                       "x2": F.col("a2"), "y2": F.col("b2")},
                      {"x1": F.col("c1"), "y1": F.col("d1"),
                       "x2": F.col("c2"), "y2": F.col("d2")})).first()[0]
    assert v == pytest.approx(1 / 7)


def test_ranks_within_skewed_groups(spark):
    # One group holds most rows; ranks must still be exact and gap-free.
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 10 < 7, F.lit(1)).otherwise(F.col("id") % 10)
        .alias("g"), (F.col("id") * 7919 % 5000).alias("v"),
        F.col("id").alias("k"))
    got = ranks_within(df, ["g"], ["v", "k"], "r").collect()
    by = {}
    for r in got:
        by.setdefault(r["g"], []).append((r["v"], r["k"], r["r"]))
    for rows in by.values():
        rows.sort()
        assert [r for _, _, r in rows] == list(range(1, len(rows) + 1))


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(1)
    vals = rng.normal(size=1001).round(3)
    df = spark.createDataFrame([(int(i), "a", float(v)) for i, v in
                                enumerate(vals)], "k long, g string, v double")
    q = exact_quantiles(df, ["g"], "v", {"q1": .25, "m": .5, "q3": .75})
    r = q.first()
    assert r["q1"] == pytest.approx(np.quantile(vals, .25))
    assert r["m"] == pytest.approx(np.quantile(vals, .5))
    assert r["q3"] == pytest.approx(np.quantile(vals, .75))


def test_linear_fit_matches_lstsq(spark):
    d = data_dir("sf0.001")
    w = read_table(spark, d, "wine_samples")
    model = wine.fit_linear_models(w, wine.SERVING_FEATURES).collect()
    pdf = w.toPandas()
    for seg, feats in wine.SERVING_FEATURES.items():
        s = pdf[pdf.segment == seg].dropna(subset=[*feats, "quality"])
        x = np.column_stack([np.ones(len(s))] + [s[f] for f in feats])
        beta = np.linalg.lstsq(x, s["quality"].astype(float), rcond=None)[0]
        got = {r["term"]: r["coefficient"] for r in model
               if r["segment"] == seg}
        for t, b in zip(["intercept", *feats], beta):
            assert got[t] == pytest.approx(b, rel=1e-6, abs=1e-8)


def test_model_quality_thresholds(spark):
    d = data_dir("sf0.01")
    ev = {(r["segment"], r["split"]): r
          for r in wine.wine_train_evaluate(spark, d).collect()}
    for seg in wine.SERVING_FEATURES:
        assert ev[(seg, "test")]["r2"] >= 0.15
        assert ev[(seg, "test")]["accuracy"] >= 0.40
    cv = wine.wine_cross_validation(spark, d).collect()
    assert all(r["r2"] >= 0.10 for r in cv if r["fold"] is not None)
    search = wine.wine_param_search(spark, d).collect()
    for seg in wine.SERVING_FEATURES:
        rows = [r for r in search if r["segment"] == seg]
        assert sum(r["chosen"] for r in rows) == 1
        best = [r for r in rows if r["chosen"]][0]
        assert best["mean_r2"] >= max(r["mean_r2"] for r in rows) - 1e-12


def test_unique_codes_are_fresh(spark):
    users = read_table(spark, data_dir("odd"), "registry_users")
    out = registry.assign_unique_codes(users).collect()
    held = {(r["user_id"] or "").strip() for r in users.collect()}
    new = [r["new_user_id"] for r in out]
    assert len(new) == len(set(new))
    assert all(len(c) == 6 and c.isdigit() and c not in held for c in new)


def test_append_ids_continue(spark, work_dir):
    users = read_table(spark, data_dir("sf0.001"), "registry_users")
    existing = users.where("id <= 100")
    batch = users.where("id > 100")
    out = registry.append_batch(existing, batch).collect()
    top = existing.agg(F.max("id")).first()[0]
    assert sorted(r["new_id"] for r in out) == \
        list(range(top + 1, top + 1 + len(out)))
    stored = registry.append_to_registry(
        registry.append_batch(existing, batch), f"{work_dir}/reg",
        f"{work_dir}/mirror")
    mirror = spark.read.option("header", True).option("sep", "\t") \
        .csv(f"{work_dir}/mirror")
    assert mirror.count() == stored.count() == len(out)


def test_track_consensus_equals_python(spark):
    from helpers import py_age_estimate, py_mode_first
    votes = read_table(spark, data_dir("odd"), "face_votes")
    got = {(r["track_id"], r["window"]): r for r in
           camera.track_consensus(spark, data_dir("odd")).collect()}
    seen, by_track = set(), {}
    for r in sorted(votes.collect(), key=lambda r: (r["ts"], r["seq"])):
        if (r["track_id"], r["seq"]) in seen or r["age"] is None or r["gender"] is None:
            continue
        seen.add((r["track_id"], r["seq"]))
        by_track.setdefault(r["track_id"], []).append(r)
    assert len(got) == sum((len(v) + 4) // 5 for v in by_track.values())
    for t, rows in by_track.items():
        for w in range(0, len(rows), 5):
            win = rows[w:w + 5]
            g = got[(t, w // 5)]
            assert g["votes"] == len(win)
            assert g["gender"] == py_mode_first([x["gender"] for x in win])
            assert g["age_estimate"] == pytest.approx(
                py_age_estimate([x["age"] for x in win]))
