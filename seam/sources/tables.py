"""Declared schemas of the raw tables and a reader that applies them.

Every job reads through :func:`read_table`, so a file whose columns drift from
the declared types fails at the scan instead of deep inside a plan, and
Catalyst prunes columns and pushes filters into the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WINE_MEASURES = [
    "fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar",
    "chlorides", "free_sulfur_dioxide", "total_sulfur_dioxide", "density",
    "ph", "sulphates", "alcohol",
]

_S, _L, _I, _D, _B = (T.StringType(), T.LongType(), T.IntegerType(),
                      T.DoubleType(), T.BooleanType())
_TS = T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "garments": _schema(
        ("id", _L), ("segment", _S), ("file_path", _S), ("style_folder", _S),
        ("detail", _S), ("texture", _S), ("style", _S), ("category", _S),
        ("tokens", T.ArrayType(_S)), ("has_label", _B)),
    "outfit_requests": _schema(
        ("request_id", _L), ("requested_at", _TS), ("gender", _S),
        ("top", _S), ("bottom", _S)),
    "attribute_events": _schema(
        ("request_id", _L), ("slot", _S), ("ts", _TS), ("attribute", _S),
        ("value", _S), ("seq", _L)),
    "annotation_docs": _schema(
        ("doc_id", _L), ("file_name", _S), ("style_folder", _S), ("body", _S)),
    "garment_detections": _schema(
        ("image_id", _L), ("det_idx", _I), ("class_id", _I), ("score", _D),
        ("x1", _D), ("y1", _D), ("x2", _D), ("y2", _D),
        ("image_width", _I), ("image_height", _I),
        ("polygon", T.ArrayType(_schema(("x", _I), ("y", _I))))),
    "box_labels": _schema(
        ("image_id", _S), ("folder", _S), ("class_id", _I),
        ("cx", _D), ("cy", _D), ("w", _D), ("h", _D)),
    "track_messages": _schema(
        ("camera", _S), ("ts", _TS), ("seq", _L),
        ("tracks", T.ArrayType(_schema(("id", _L),
                                       ("bndbox", T.ArrayType(_I)))))),
    "camera_frames": _schema(
        ("camera", _S), ("ts", _TS), ("seq", _L), ("width", _I),
        ("height", _I),
        ("faces", T.ArrayType(_schema(("x1", _I), ("y1", _I), ("x2", _I),
                                      ("y2", _I))))),
    "face_votes": _schema(
        ("track_id", _L), ("camera", _S), ("ts", _TS), ("seq", _L),
        ("age", _I), ("gender", _S)),
    "wine_samples": _schema(
        ("row_id", _L), ("segment", _S), ("quality", _I),
        *[(m, _D) for m in WINE_MEASURES]),
    "image_samples": _schema(
        ("image_id", _L), ("source", _S), ("file_name", _S), ("label", _I),
        ("height", _I), ("width", _I), ("channels", _I),
        ("data", T.BinaryType())),
    "registry_users": _schema(
        ("id", _L), ("user_id", _S), ("username", _S), ("age", _S),
        ("image_path", _S), ("created_at", _TS)),
    "embeddings": _schema(
        ("vec_id", _L), ("embedding", T.ArrayType(T.FloatType())),
        ("label", _I)),
    "events": _schema(
        ("event_id", _L), ("ts", T.TimestampNTZType()), ("user_id", _L),
        ("event_type", _S), ("value", _D), ("props", _S)),
}


# Compressed bytes of the files that one micro-batch takes together.
BATCH_BYTES = 128 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Read one raw table as a stream of parquet files with its declared
    schema (streaming sources never infer schemas).

    A micro-batch takes files up to ``batch_bytes`` together, at least one, so
    that many small files don't each pay for a batch of their own.  The last
    letter is a pattern because a stream takes a table stored as one file only
    by pattern; it matches a folder of part files just as well."""
    return (spark.readStream.schema(SCHEMAS[name])
            .option("maxBytesPerTrigger", batch_bytes)
            .parquet(f"{table_path(data_dir, name)[:-1]}[t]"))
