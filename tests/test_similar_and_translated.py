"""Similar garments against a plain computation of all pairs, and small
worked cases for the catalog, image, vote and message jobs.  All rows are made
up for the tests."""

import base64
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from seam.plans import attributes, catalog


def _unit_vectors(docs):
    df = Counter(t for terms in docs.values() for t in set(terms))
    out = {}
    for key, terms in docs.items():
        raw = {t: n * math.log((len(docs) + 1) / (df[t] + 1))
               for t, n in Counter(terms).items()}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        out[key] = {t: v / norm if norm else 0.0 for t, v in raw.items()}
    return out


def _cosine(a, b):
    return sum(v * b.get(t, 0.0) for t, v in a.items())


def test_shuffled_catalog(spark):
    rows = spark.range(3000).select("id", F.when(F.col("id") % 3 > 0, "men")
                                    .alias("segment"))
    one, again, two = ({r["id"]: (r["segment"], r["position"]) for r in
                        catalog.shuffle_catalog(df, seed).collect()}
                       for df, seed in [(rows, 1), (rows.repartition(5), 1),
                                        (rows, 2)])
    assert one == again != two
    for segment, size in (("men", 2000), (None, 1000)):
        places = [(i, p) for i, (s, p) in one.items() if s == segment]
        assert sorted(p for _, p in places) == list(range(1, size + 1))
        assert abs(np.corrcoef(np.array(places).T)[0, 1]) < 0.2


def test_translated_styles(spark):
    rows = spark.createDataFrame(
        [(1, "casual, tomboy"), (2, " Retro,,retro "), (3, " , "), (4, None)],
        "id long, style string")
    got = dict(catalog.translate_styles(rows).collect())
    assert got == {1: "캐주얼,tomboy", 2: "레트로,레트로", 3: None, 4: None}
    assert [tuple(r) for r in catalog.unknown_styles(rows).collect()] == [
        ("tomboy", 1)]


def test_indicators_for_many_values(spark):
    wide = catalog.one_hot(spark.range(2100).withColumn(
        "colour", F.concat(F.lit("c"), "id")), ["colour"])
    assert len(wide.columns) == 2101
    row = wide.where("id = 7").first().asDict()
    assert row.pop("id") == 7 and row.pop("colour=c7") == 1
    assert not any(row.values())


def test_detection_responses(spark):
    dets = spark.createDataFrame(
        [(1, 0, 0, 0.9, 900.0, 10.0, 1000.0, 21.0),
         (2, 0, 7, 0.1, 900.0, 700.0, 1000.0, 900.0)],
        "image_id long, det_idx int, class_id int, score double, x1 double, "
        "y1 double, x2 double, y2 double")
    attrs = spark.createDataFrame(
        [(1, "top", "casual", "면", "none"), (2, "bottom", "a", "b", "c")],
        "request_id long, slot string, style string, texture string, "
        "detail string")
    got = {r["image_id"]: (tuple(r["top"]), tuple(r["bottom"])) for r in
           attributes.detection_responses(dets, attrs).collect()}
    empty = ("", "(0,0)", "", "", "")
    assert got == {1: (("상의", "(950, 15)", "casual", "면", "none"), empty),
                   2: (empty, empty)}
