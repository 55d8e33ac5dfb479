"""Writers: parquet tables, delimited text and JSON, all distributed (no
``coalesce(1)``), with explicit save modes."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` as parquet; ``overwrite`` makes reruns idempotent."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_delimited(df: DataFrame, path: str, sep: str = ",",
                    mode: str = "overwrite", header: bool = True) -> str:
    """Write delimited text with a header; strings stay UTF-8 so non-ASCII
    text is kept as written."""
    (df.write.mode(mode).option("header", header).option("sep", sep)
     .option("encoding", "UTF-8").csv(path))
    return path


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write JSON lines; Spark writes non-ASCII characters unescaped."""
    df.write.mode(mode).json(path)
    return path


def write_text(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write a single string column as text lines."""
    df.write.mode(mode).text(path)
    return path
