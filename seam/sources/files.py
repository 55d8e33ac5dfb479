"""File sources: delimited text with list-literal cells, recursive file
inventories, flat tensor batches, and base64 payload tables."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Image files kept by content: JPEG and PNG magic numbers.
JPEG_MAGIC = bytes([0xFF, 0xD8, 0xFF])
PNG_MAGIC = bytes([0x89, 0x50, 0x4E, 0x47, 0x0D, 0x0A, 0x1A, 0x0A])


def scan_delimited(spark: SparkSession, path: str, schema: T.StructType,
                   sep: str = ",", list_columns: dict[str, T.DataType]
                   | None = None, null_value: str = "None") -> DataFrame:
    """Read headed delimited text (space, semicolon, comma or tab) with a
    declared schema.  Columns named in ``list_columns`` hold list literals
    such as ``['a', 'b']`` and are parsed into arrays; ``null_value``
    spells a missing cell."""
    list_columns = list_columns or {}
    text_schema = T.StructType([
        T.StructField(f.name, T.StringType() if f.name in list_columns
                      else f.dataType, True) for f in schema.fields])
    df = (spark.read.option("header", True).option("sep", sep)
          .option("nullValue", null_value).option("mode", "PERMISSIVE")
          .schema(text_schema).csv(path))
    quotes = {"allowSingleQuotes": "true",
              "allowBackslashEscapingAnyCharacter": "true"}
    for name, dtype in list_columns.items():
        df = df.withColumn(name, F.from_json(F.col(name), dtype, quotes))
    return df


def scan_file_inventory(spark: SparkSession, root: str,
                        pattern: str = "*") -> DataFrame:
    """Every file under ``root``: path, file stem, split and class folders,
    size, and whether its bytes start like a JPEG or PNG.  Only the first
    bytes of each file are kept, so the inventory stays narrow."""
    files = (spark.read.format("binaryFile")
             .option("recursiveFileLookup", True)
             .option("pathGlobFilter", pattern).load(root))
    head = F.substring("content", 1, 8)
    kind = (F.when(F.substring(head, 1, 3) == F.lit(JPEG_MAGIC), "jpeg")
            .when(head == F.lit(PNG_MAGIC), "png"))
    rel = F.regexp_extract("path", re.escape(root.rstrip("/")) + "/(.*)$", 1)
    parts = F.split(rel, "/")
    return files.select(
        "path", "length",
        F.regexp_extract("path", r"([^/]+?)(\.[^./]*)?$", 1).alias("stem"),
        F.when(F.size(parts) >= 3, F.get(parts, 0)).alias("split"),
        F.when(F.size(parts) >= 2, F.get(parts, F.size(parts) - 2))
        .alias("class_folder"),
        kind.alias("image_kind"))


def stem_collisions(inventory: DataFrame) -> DataFrame:
    """File stems that occur more than once, with their paths."""
    return inventory.groupBy("stem").agg(
        F.count(F.lit(1)).alias("files"),
        F.sort_array(F.collect_list("path")).alias("paths")).where(
        F.col("files") > 1)


def scan_tensor_batches(batches: DataFrame, channels: int = 3,
                        height: int = 32, width: int = 32) -> DataFrame:
    """Rows of (batch, rows array<binary>, labels array<int>, names
    array<string>) holding flat channel-first images become one row per
    image with channel-interleaved (HWC) RGB bytes.  Batches are exploded
    with their positions; the transpose runs per Arrow batch in NumPy."""
    exploded = batches.select(
        "batch", F.posexplode(F.arrays_zip("rows", "labels", "names"))
        .alias("pos", "r")).select(
        "batch", "pos", F.col("r.rows").alias("chw"),
        F.col("r.labels").alias("label"), F.col("r.names").alias("file_name"))

    def run(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in it:
            out = pdf[["batch", "pos", "label", "file_name"]].copy()
            out["data"] = [np.frombuffer(b, dtype=np.uint8)
                           .reshape(channels, height, width)
                           .transpose(1, 2, 0).tobytes() for b in pdf["chw"]]
            out["height"], out["width"], out["channels"] = \
                height, width, channels
            yield out
    schema = ("batch string, pos int, label int, file_name string, "
              "data binary, height int, width int, channels int")
    return exploded.mapInPandas(run, schema)


def ingest_payloads(df: DataFrame, payload: str = "payload",
                    key: str = "id") -> tuple[DataFrame, DataFrame]:
    """(decoded, rejects): base64 text becomes binary with a SHA-256 asset
    key; rows whose text is not valid base64 are set aside.  ``reencoded``
    turns the bytes back into base64 for a round trip."""
    raw = F.try_to_binary(F.col(payload), F.lit("base64"))
    d = df.select(key, payload, raw.alias("data"))
    good = d.where(F.col("data").isNotNull()).select(
        key, "data", F.sha2("data", 256).alias("asset_key"),
        F.base64("data").alias("reencoded"))
    bad = d.where(F.col("data").isNull()).select(
        key, payload, F.lit("not_base64").alias("reason"))
    return good, bad
