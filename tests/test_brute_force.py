"""Jobs without a result statement in SQL, each checked against a direct
Python computation over the same rows, or against the law that defines
it."""

import hashlib
import json
import math

import numpy as np
import pytest

from helpers import data_dir
from seam.plans import (camera, catalog,
                        wine)
from seam.sources.tables import read_table

SLOTS = ["아우터", "하의", "원피스", "상의"]


def _docs_py(spark, folder):
    out = {}
    for r in read_table(spark, data_dir(folder), "annotation_docs").collect():
        body = r["body"][1:] if r["body"].startswith("\ufeff") else r["body"]
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if isinstance(doc, dict):
            out[r["doc_id"]] = doc
    return out


def _vertices(poly):
    if "좌표" in poly:
        return [(float(p[0]), float(p[1])) for p in poly["좌표"]]
    ks = sorted({int(k[3:]) for k in poly if k[:3] in ("X좌표", "Y좌표")
                 and k[3:].isdigit()})
    return [(float(poly[f"X좌표{k}"]), float(poly[f"Y좌표{k}"])) for k in ks
            if f"X좌표{k}" in poly and f"Y좌표{k}" in poly]


def _area(v):
    if len(v) < 3:
        return 0.0
    s = sum(v[i][0] * v[(i + 1) % len(v)][1]
            - v[(i + 1) % len(v)][0] * v[i][1] for i in range(len(v)))
    return abs(s) / 2


def test_approx_quartiles_rank_error(spark):
    d = data_dir("sf0.01")
    pdf = read_table(spark, d, "wine_samples").toPandas()
    for r in wine.wine_approx_quartiles(spark, d).collect():
        vals = np.sort(pdf[pdf.segment == r["segment"]][r["measure"]]
                       .dropna().to_numpy(dtype=float))
        assert r["count"] == len(vals)
        for p, q in [(0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])]:
            target = math.ceil(p * len(vals))
            ranks = np.nonzero(vals == q)[0] + 1
            assert len(ranks) and min(abs(ranks - target)) <= \
                0.01 * len(vals) + 1


def test_scores_and_metrics_match_numpy(spark):
    d = data_dir("sf0.01")
    w = read_table(spark, d, "wine_samples")
    model = {(r["segment"], r["term"]): r["coefficient"] for r in
             wine.fit_linear_models(w, wine.SERVING_FEATURES).collect()}
    scored = {r["row_id"]: r for r in wine.wine_score(spark, d).collect()}
    metrics = {r["segment"]: r for r in
               wine.wine_regression_metrics(spark, d).collect()}
    for seg, feats in wine.SERVING_FEATURES.items():
        rows = [r for r in w.collect() if r["segment"] == seg]
        preds, ys = [], []
        for r in rows:
            if any(r[f] is None for f in feats):
                assert scored[r["row_id"]]["prediction"] is None
                continue
            p = model[(seg, "intercept")] + sum(model[(seg, f)] * r[f]
                                                for f in feats)
            assert scored[r["row_id"]]["prediction"] == pytest.approx(p)
            assert scored[r["row_id"]]["grade"] == round(p)
            preds.append(p)
            ys.append(r["quality"])
        y, p = np.array(ys, float), np.array(preds)
        assert metrics[seg]["mse"] == pytest.approx(np.mean((y - p) ** 2))
        assert metrics[seg]["r2"] == pytest.approx(
            1 - np.sum((y - p) ** 2) / np.sum((y - y.mean()) ** 2))


def test_one_hot_round_trip(spark):
    d = data_dir("odd")
    out = catalog.one_hot_attributes(spark, d)
    clean = {r["id"]: r for r in catalog.cleaned_catalog(spark, d).collect()}
    rows = out.collect()
    assert sorted(r["id"] for r in rows) == sorted(clean)
    for name in ("category", "texture"):
        own = [c for c in out.columns if c.startswith(f"{name}=")]
        assert all(c == c.strip() and c != f"{name}=" for c in own)
        for r in rows:
            value = clean[r["id"]][name]
            assert [c.split("=", 1)[1] for c in own if r[c] == 1] == (
                [] if value is None else [value])


def test_forest_hold_out_quality(spark):
    ev = {(r["segment"], r["split"]): r for r in
          wine.wine_forest(spark, data_dir("sf0.01")).collect()}
    assert all(ev[(s, "test")]["r2"] >= 0.15 for s in wine.SERVING_FEATURES)


def test_daily_audience_from_consensus(spark):
    d = data_dir("sf0.001")
    cons = {(r["track_id"]): r for r in
            camera.track_consensus(spark, d).collect() if r["window"] == 0}
    got = {(r["camera"], r["day"], r["gender"], r["age_band"]): r["tracks"]
           for r in camera.camera_daily_audience(spark, d).collect()}
    assert sum(got.values()) == len(cons)
    bands = {}
    for t, r in cons.items():
        key = (r["gender"], int(r["age_estimate"] // 10 * 10))
        bands[key] = bands.get(key, 0) + 1
    got_bands = {}
    for (_, _, g, b), n in got.items():
        got_bands[(g, b)] = got_bands.get((g, b), 0) + n
    assert got_bands == bands

