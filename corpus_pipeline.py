"""The corpus pipeline: from raw documents to training shards.

Each stage takes the documents its predecessor kept.  ``run`` stores what a
stage returns in the shared folder before the next one starts, so a lost
executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seam.llm.decontamination import find_test_items
from seam.llm.mixing import copies_for_targets
from seam.llm.near_duplicates import near_duplicate_classes
from seam.llm.quality import ACCEPTED_FROM, is_held_out, score_quality
from seam.llm.sharding import hilbert_shards
from seam.llm.words import read_table, word_count
from seam.session import run_dir

SIMILAR_PERCENT = 80


def _without(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    return docs.join(doc_ids.select("doc_id").distinct(), "doc_id",
                     "left_anti").select(docs.columns)


def keep_good_text(spark: SparkSession, docs: DataFrame,
                   folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.  It learns from the
    labels that aren't held out for measuring it."""
    labelled = read_table(spark, folder, "documents", "doc_id", "text")
    labels = read_table(spark, folder, "labels", "doc_id", "quality").select(
        "doc_id", F.col("quality").alias("label")).where(~is_held_out())
    rows = docs.select(F.struct("*").alias("row"), "text")
    return (score_quality(rows, labelled, labels)
            .where(F.col("score") >= ACCEPTED_FROM).select("row.*"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame,
                     folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, and one row
    of those that repeat both doc_id and text."""
    return _without(docs, near_duplicate_classes(docs, SIMILAR_PERCENT)
                    .where("not kept")).dropDuplicates(["doc_id", "text"])


def drop_test_items(spark: SparkSession, docs: DataFrame,
                    folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark.

    Texts are searched under their hash, since doc_id may be null or repeated.
    """
    keyed = docs.select(F.struct("*").alias("row"),
                        F.xxhash64("text").alias("doc_id"), "text")
    found = find_test_items(
        keyed, read_table(spark, folder, "benchmark", "item_id", "text"))
    return keyed.join(found.select("doc_id").distinct(), "doc_id",
                      "left_anti").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame,
                folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights.

    Documents are drawn under a hash of their row, since doc_id may be null or
    repeated.
    """
    keyed = docs.select(
        F.struct("*").alias("row"), "source", word_count("text").alias("size"),
        F.xxhash64("source", "doc_id", "text").alias("key"))
    copies = copies_for_targets(
        keyed.drop("row"), "key", "source", "size").where(
        "copies > 0").groupBy("key").agg(F.max("copies").alias("copies"))
    return (keyed.join(copies, "key")
            .select("row", F.explode(F.sequence(F.lit(1), "copies")))
            .select("row.*"))


def assign_shards(spark: SparkSession, docs: DataFrame,
                  folder: str) -> DataFrame:
    """Add the shard of each row and its place in it."""
    return hilbert_shards(docs, "doc_id", ["source", "lang"], "n_chars")


STAGES = [
    ("quality classifier", keep_good_text),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_test_items),
    ("source mix", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table."""
    out = run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
