"""Garment catalog jobs: cleaning, missing-value profile, category shares,
one-hot attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seam.functions.text import null_if_missing, strip_ws, trim_spaces
from seam.operators.ranking import ranks_within, seeded_order
from seam.operators.tfidf import hashed_counts
from seam.session import run_dir
from seam.sources.sinks import write_table
from seam.sources.tables import read_table

CATALOG_TEXT_COLUMNS = ["segment", "file_path", "style_folder", "detail",
                        "texture", "style", "category"]
CATALOG_COLUMNS = ["id", *CATALOG_TEXT_COLUMNS, "tokens", "has_label"]


def clean_catalog(garments: DataFrame) -> DataFrame:
    """One row per item id with every missing spelling turned into NULL.

    Text columns are trimmed of outer spaces and '' / '-1' become NULL; token
    elements that are blank after trimming are dropped.  Where an id repeats,
    the row that sorts first column by column (NULLs last) is kept.  The
    choice is a ``min`` over a struct, so each task pre-aggregates before the
    shuffle on ``id``.
    """
    cleaned = garments.select(
        "id",
        *[null_if_missing(c).alias(c) for c in CATALOG_TEXT_COLUMNS],
        F.filter("tokens", lambda t: t.isNull() | (trim_spaces(t) != ""))
        .alias("tokens"),
        "has_label")
    order_key = []
    for c in [*CATALOG_TEXT_COLUMNS, "tokens", "has_label"]:
        order_key += [F.col(c).isNull().alias(f"{c}__null"), F.col(c)]
    best = cleaned.groupBy("id").agg(F.min(F.struct(*order_key)).alias("b"))
    return best.select("id", *[F.col(f"b.{c}").alias(c)
                               for c in [*CATALOG_TEXT_COLUMNS, "tokens",
                                         "has_label"]])


def catalog_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the cleaned catalog, one row per id with missing spellings as
    NULL, partitioned by segment, and return it."""
    catalog = cleaned_catalog(spark, data_dir)
    path = write_catalog(catalog, run_dir(spark, "catalog"))
    return spark.read.schema(catalog.schema).parquet(path).select(
        catalog.columns)


def cleaned_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_catalog(read_table(spark, data_dir, "garments"))


def catalog_hashed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each catalog item's search tokens in hash buckets."""
    return hashed_counts(cleaned_catalog(spark, data_dir), "id")


def write_catalog(catalog: DataFrame, path: str) -> str:
    """Write the cleaned catalog partitioned by segment; reruns overwrite."""
    return write_table(catalog, path, mode="overwrite",
                       partition_by=["segment"])


def profile_catalog_missing(garments: DataFrame) -> DataFrame:
    """Row count plus true NULLs and sentinel spellings per catalog column,
    in one aggregation pass."""
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for c in CATALOG_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        if c in CATALOG_TEXT_COLUMNS:
            sentinel = F.count_if(trim_spaces(c).isin("", "-1"))
        elif c == "tokens":
            sentinel = F.count_if(F.size("tokens") == 0)
        else:
            sentinel = F.lit(0).cast("long")
        aggs.append(sentinel.alias(f"{c}__sentinels"))
    wide = garments.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__nulls`, `{c}__sentinels`"
                      for c in CATALOG_COLUMNS)
    long = wide.selectExpr(
        "total_rows",
        f"stack({len(CATALOG_COLUMNS)}, {stack}) "
        "as (column_name, null_count, sentinel_count)")
    return long.select(
        "column_name", "total_rows",
        F.col("null_count").cast("long").alias("null_count"),
        F.col("sentinel_count").cast("long").alias("sentinel_count"),
        F.try_divide(F.col("null_count") + F.col("sentinel_count"),
                     F.col("total_rows")).cast("double").alias("missing_share"))


def catalog_profile_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-value profile of the raw garment catalog."""
    return profile_catalog_missing(read_table(spark, data_dir, "garments"))


def category_shares(catalog: DataFrame) -> DataFrame:
    """Items per (segment, category) and their share of the segment.  The
    window runs over the already aggregated (small) result."""
    from pyspark.sql import Window
    counts = catalog.groupBy("segment", "category").agg(
        F.count(F.lit(1)).alias("items"))
    seg_total = F.sum("items").over(Window.partitionBy("segment"))
    return counts.select("segment", "category", "items",
                         (F.col("items") / seg_total).alias("share"))


def category_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category shares within each segment of the cleaned catalog."""
    return category_shares(cleaned_catalog(spark, data_dir))


def one_hot(df: DataFrame, columns: list[str], key: str = "id",
            skip: tuple[str, ...] = ("-1",)) -> DataFrame:
    """One 0/1 column per distinct value of each attribute column.

    The result has as many columns as there are values, so the vocabulary is
    brought to the Spark driver to name them.  All of them come from one
    ``select``.
    """
    vocab_rows = (df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("attr"), F.col(c).cast("string").alias("val"))
        for c in columns])).alias("e"))
        .select("e.attr", "e.val")
        .where(F.col("val").isNotNull() & ~F.col("val").isin(*skip))
        .distinct())
    vocab = sorted((r["attr"], r["val"]) for r in vocab_rows.collect())
    return df.select(key, *[
        (F.col(a).cast("string") == F.lit(v)).cast("int").alias(f"{a}={v}")
        for a, v in vocab]).fillna(0)


def one_hot_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot category, texture and style folder of the cleaned catalog."""
    return one_hot(cleaned_catalog(spark, data_dir),
                   ["category", "texture", "style_folder"])


def shuffle_catalog(catalog: DataFrame, seed: int = 1) -> DataFrame:
    """Give the items of each segment the positions 1, 2, ... in an order that
    only the seed and the ids decide, so equally good items can take turns."""
    return ranks_within(
        seeded_order(catalog.select("id", "segment"), "id", seed),
        ["segment"], ["shuffle_key", "id"], "position").select(
        "id", "segment", "position")


def catalog_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned catalog in a seeded random order per segment."""
    return shuffle_catalog(cleaned_catalog(spark, data_dir))


# English style words of the catalog and their Korean spelling.
STYLE_WORDS = {
    "retro": "레트로", "romantic": "로맨틱", "resort": "리조트",
    "modern": "모던", "military": "밀리터리", "sexy": "섹시",
    "sophisticated": "소피스티케이티드", "street": "스트리트",
    "avangard": "아방가르드", "oriental": "오리엔탈", "classic": "클래식",
    "kichi": "키치", "punk": "펑크", "prep": "프레피", "hippie": "히피",
    "hiphop": "힙합", "traditional": "트래디셔널", "manish": "매니쉬",
    "feminine": "페미닌", "ethnic": "에스닉", "contemporary": "컨템포러리",
    "natural": "내츄럴", "genderless": "젠더리스", "sporty": "스포티",
    "subculture": "서브컬쳐", "casual": "캐주얼"}


def _style_words(style: str):
    return F.filter(F.transform(F.split(style, ","), strip_ws),
                    lambda w: w != "")


def translate_styles(catalog: DataFrame, words: dict[str, str] = STYLE_WORDS
                     ) -> DataFrame:
    """``id`` and the comma-joined styles in the other vocabulary, in their
    order and with repeats.  Unknown words stay as written; an item without
    styles has null."""
    known = F.create_map(*[F.lit(x) for pair in words.items() for x in pair])
    translated = F.transform(_style_words("style"), lambda w: F.coalesce(
        F.try_element_at(known, F.lower(w)), w))
    return catalog.select("id", F.when(
        F.size(translated) > 0, F.array_join(translated, ","))
        .alias("style_korean"))


def unknown_styles(catalog: DataFrame, words: dict[str, str] = STYLE_WORDS
                   ) -> DataFrame:
    """Style words that the vocabulary lacks, with the number of times they
    are used."""
    return (catalog.select(F.explode(_style_words("style")).alias("word"))
            .where(~F.lower("word").isin(*words)).groupBy("word")
            .agg(F.count(F.lit(1)).alias("times")))


def style_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate the catalog's styles, and store the words that have no
    translation yet."""
    catalog = cleaned_catalog(spark, data_dir)
    write_table(unknown_styles(catalog), run_dir(spark, "unknown-styles"))
    return translate_styles(catalog)
