"""Round trips for the file sources, payload ingest, message parsing and
writers.  All inputs are made up for the tests and written to fresh
temporary folders."""

import base64
import json
import tempfile

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seam.operators.ranking import seeded_order
from seam.sources.files import (ingest_payloads, scan_delimited,
                                scan_file_inventory, scan_tensor_batches,
                                stem_collisions)
from seam.sources.records import parse_record_lines
from seam.sources.sinks import write_delimited, write_json


def test_delimited_with_list_cells(spark):
    folder = tempfile.mkdtemp(prefix="delim-")
    with open(f"{folder}/users.tsv", "w", encoding="utf-8") as fh:
        fh.write("id\tname\ttags\n1\t가람\t['a', 'b']\n2\tNone\t[]\n")
    schema = T.StructType([T.StructField("id", T.LongType()),
                           T.StructField("name", T.StringType()),
                           T.StructField("tags", T.StringType())])
    df = scan_delimited(spark, folder, schema, sep="\t",
                        list_columns={"tags": T.ArrayType(T.StringType())})
    rows = sorted(df.collect())
    assert rows[0]["tags"] == ["a", "b"] and rows[0]["name"] == "가람"
    assert rows[1]["name"] is None and rows[1]["tags"] == []


def test_list_cells_may_hold_apostrophes(spark):
    folder = tempfile.mkdtemp(prefix="delim-")
    with open(f"{folder}/users.tsv", "w", encoding="utf-8") as fh:
        fh.write("tags\n[\"it's\", 'b']\n['it\\'s', 'say \"c\"']\n")
    df = scan_delimited(
        spark, folder, T.StructType([T.StructField("tags", T.StringType())]),
        sep="\t", list_columns={"tags": T.ArrayType(T.StringType())})
    assert sorted(r["tags"] for r in df.collect()) == [
        ["it's", "b"], ["it's", 'say "c"']]


def test_delimited_and_json_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="sink-")
    df = spark.createDataFrame([(1, "니트웨어"), (2, "셔츠")],
                               "id long, category string")
    write_delimited(df, f"{folder}/csv", sep=";")
    back = spark.read.option("header", True).option("sep", ";") \
        .schema("id long, category string").csv(f"{folder}/csv")
    assert sorted(back.collect()) == sorted(df.collect())
    write_json(df, f"{folder}/json")
    assert sorted(spark.read.schema("id long, category string")
                  .json(f"{folder}/json").collect()) == sorted(df.collect())


def test_file_inventory(spark):
    root = tempfile.mkdtemp(prefix="inv-")
    import os
    for split, cls, name, head in [("train", "cat", "a.jpg", b"\xff\xd8\xff"),
                                   ("valid", "dog", "a.png",
                                    b"\x89PNG\r\n\x1a\n"),
                                   ("train", "dog", "b.txt", b"hello")]:
        os.makedirs(f"{root}/{split}/{cls}", exist_ok=True)
        with open(f"{root}/{split}/{cls}/{name}", "wb") as fh:
            fh.write(head + b"rest")
    inv = scan_file_inventory(spark, root)
    got = {r["stem"] + "." + (r["image_kind"] or "-"): (r["split"],
                                                        r["class_folder"])
           for r in inv.collect()}
    assert got["a.jpeg"] == ("train", "cat")
    assert got["a.png"] == ("valid", "dog")
    assert got["b.-"] == ("train", "dog")
    assert [r["stem"] for r in stem_collisions(inv).collect()] == ["a"]


def test_tensor_batches_to_hwc(spark):
    chw = np.arange(3 * 2 * 2, dtype=np.uint8).reshape(3, 2, 2)
    df = spark.createDataFrame(
        [("b1", [bytearray(chw.tobytes())], [7], ["x.png"])],
        "batch string, rows array<binary>, labels array<int>, "
        "names array<string>")
    r = scan_tensor_batches(df, 3, 2, 2).first()
    hwc = np.frombuffer(r["data"], dtype=np.uint8).reshape(2, 2, 3)
    assert (hwc == chw.transpose(1, 2, 0)).all() and r["label"] == 7


def test_payload_round_trip(spark):
    raw = b"\x00\x01pixels"
    df = spark.createDataFrame(
        [(1, base64.b64encode(raw).decode()), (2, "not base64!!")],
        "id long, payload string")
    good, bad = ingest_payloads(df)
    g = good.first()
    assert bytes(g["data"]) == raw and g["reencoded"] == \
        base64.b64encode(raw).decode()
    assert [r["id"] for r in bad.collect()] == [2]


def test_record_lines(spark):
    lines = spark.createDataFrame(
        [("1, 가람, 30, /img/a.jpg",), ("",), ("2, 나래",),
         ("x, 다온, 20, /img/",)], "value string")
    recs, rejects = parse_record_lines(lines)
    assert [r["id"] for r in recs.collect()] == [1]
    assert sorted(r["reason"] for r in rejects.collect()) == \
        ["bad_id", "field_count"]


def test_seeded_order_is_stable(spark):
    a = seeded_order(spark.range(100).repartition(7), "id", 5)
    b = seeded_order(spark.range(100), "id", 5)
    key = F.col("shuffle_key")
    assert [r["id"] for r in a.orderBy(key).collect()] == \
        [r["id"] for r in b.orderBy(key).collect()]
