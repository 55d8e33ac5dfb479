"""Stages of the corpus pipeline on small made-up documents."""

from collections import Counter

import corpus_pipeline
from seam.llm.mixing import share_targets

DOCS = "doc_id long, text string, source string"


def test_mix_shrinks_and_grows_sources_to_their_targets(spark):
    rows = [(i, f"{i} " + "word " * 9, f"s{i % 6}") for i in range(240)]
    empty = [(900, "", "s0"), (901, None, "s1"), (902, " \n", "s2")]
    mixed = corpus_pipeline.mix_sources(
        spark, spark.createDataFrame(rows + empty, DOCS), "").collect()
    words = Counter()
    for r in mixed:
        assert r.text and r.text.strip()
        words[r.source] += len(r.text.split())
    for source, target in share_targets(
            {f"s{i}": 400 for i in range(6)}).items():
        assert abs(words[source] - target) <= 10


def test_mix_takes_rows_with_null_and_repeated_ids(spark):
    # One source has its own size as target, so each row comes out once.
    rows = [(None, f"nameless {i}", "a") for i in range(5)]
    rows += [(1, "one text", "a"), (1, "another text", "a"),
             (2, "same row", "a"), (2, "same row", "a")]
    rows += [(3, "no source", None), (None, "neither one", None)]
    for source in ("a", None):
        own = [r for r in rows if r[2] == source]
        mixed = corpus_pipeline.mix_sources(
            spark, spark.createDataFrame(own, DOCS), "").collect()
        assert Counter(map(tuple, mixed)) == Counter(own)


def test_repeated_rows_are_kept_once(spark):
    text = " ".join(f"word{i}" for i in range(30))
    rows = [(1, text, "a"), (1, text, "a"), (2, text, "a"), (3, "other", "a"),
            (None, "nameless", "a"), (None, "nameless", "a")]
    kept = corpus_pipeline.keep_one_of_each(
        spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert Counter(map(tuple, kept)) == Counter([rows[0], rows[3], rows[4]])


def test_test_items_are_dropped_without_an_id(spark, work_dir):
    item = "which of these seven made up rivers runs north in spring"
    spark.createDataFrame([(1, item)], "item_id long, text string"
                          ).write.parquet(f"{work_dir}/items/benchmark.parquet")
    rows = [(None, f"He asked {item}?", "a"), (None, "nameless", "a"),
            (1, f"{item} again", "a"), (1, "clean", "a"), (2, None, "a")]
    kept = corpus_pipeline.drop_test_items(
        spark, spark.createDataFrame(rows, DOCS), f"{work_dir}/items").collect()
    assert Counter(map(tuple, kept)) == Counter([rows[1], rows[3], rows[4]])


def test_stages_keep_columns_named_like_their_own(spark, work_dir):
    """Made-up good and bad texts with columns that a stage might use itself."""
    folder = f"{work_dir}/clashing"
    good, bad = "the tree stands here ", "buy$$$ now!!! win "
    rows = [(i, f"{(good if i % 2 else bad) * 8}{i}", "a") for i in range(60)]
    docs = spark.createDataFrame(rows, DOCS)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(60)],
                          "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, "an item that no document holds at all")],
                          "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    names = ["row", "key", "score", "size", "copies", "col", "_score", "_text",
             "_row", "_copy", "_copies"]
    docs = docs.selectExpr("*", *[f"'{n} of its own' as {n}" for n in names])
    want = Counter(tuple(r) for r in docs.collect() if r.doc_id % 2)
    for stage in (corpus_pipeline.keep_good_text,
                  corpus_pipeline.drop_test_items, corpus_pipeline.mix_sources):
        columns = docs.columns
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        assert Counter(map(tuple, docs.collect())) == want
