"""The registry's free-text mirror: lines of 'id, name, age, path'."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FIELD_SEP = ", "


def scan_record_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the mirror as one row per line (column ``value``)."""
    return spark.read.text(path)


def parse_record_lines(lines: DataFrame, line: str = "value"
                       ) -> tuple[DataFrame, DataFrame]:
    """(records, rejects).  Blank lines are skipped; each other line is
    parsed on its own, so a bad line never shifts later records.  A line
    needs exactly four ', '-separated fields and an integer id; an age that
    is not an integer becomes NULL; the text 'None' means missing."""
    text = F.col(line)
    kept = lines.where(F.trim(text) != "")
    parts = F.split(text, FIELD_SEP)
    p = kept.select(text.alias("line"), parts.alias("f"))

    def field(i):
        v = F.trim(F.get(F.col("f"), i))
        return F.when(v == "None", F.lit(None)).otherwise(v)

    rid = field(0).try_cast("long")
    reason = (F.when(F.size("f") != 4, F.lit("field_count"))
              .when(rid.isNull(), F.lit("bad_id")))
    checked = p.withColumn("reason", reason)
    records = checked.where(F.col("reason").isNull()).select(
        rid.alias("id"), field(1).alias("name"),
        field(2).try_cast("int").alias("age"), field(3).alias("path"))
    rejects = checked.where(F.col("reason").isNotNull()).select("line",
                                                                "reason")
    return records, rejects
