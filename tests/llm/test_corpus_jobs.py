"""Corpus jobs against plain re-computations, on small made-up rows that
include nulls, empty and long texts, copies and clashing column names."""

import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seam.llm import (decontamination, extraction, mixing, near_duplicates,
                      nearest, quality, repeated_passages, sharding,
                      token_counts, token_files)
from seam.llm.components import connected_components

DOCS = "doc_id long, text string, source string, lang string"


def _texts(seed=1):
    """Made-up texts: plain ones, exact and near copies, a shared passage, a
    repeated word, short, empty, null and long ones, odd white space."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdeéßñ", k=draw.randint(1, 7)))
             for _ in range(400)]
    plain = [" ".join(draw.choices(words, k=draw.randint(20, 120)))
             for _ in range(40)]
    near = []
    for text in plain[:8]:
        for _ in range(3):
            own = text.split(" ")
            own[draw.randrange(len(own))] = "changed"
            near.append(" ".join(own))
    passage = " ".join(draw.choices(words, k=30))
    mixed = [f"{t}\n{passage}. {t[:40]}" for t in plain[8:16]]
    odd = ["", None, "one", "two words", " \t\n ", "so " * 200, "a  b\n\n c\t d",
           "  lead", "tail \n", "x" * 3000, "it's, 's. <|endoftext|> </s> ▁",
           "zero\u0000 nbsp  wide　x \x1c", "👍🏽 é. ,.", passage,
           " ".join(draw.choices(words, k=6000))]
    texts = plain + near + mixed + odd + plain[:5] + [plain[3].upper()]
    draw.shuffle(texts)
    return texts


@pytest.fixture(scope="module")
def rows():
    sources = ["a", "b", "B", None, "é"]
    return [(i * 3 + 1, t, "a" if i % 3 else sources[i % 5], ["en", None][i % 2])
            for i, t in enumerate(_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def _words(text):
    return (text or "").encode().split()


def test_components_reach_the_smallest_node(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (95, 100), (7, 7)]
    found = {r.node: r.component for r in connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90}


def test_mix_reaches_targets_and_repeats_itself(docs, rows, no_docs):
    sized = docs.withColumn("size", F.length("text"))
    found = mixing.copies_for_targets(sized, "doc_id", "source", "size")
    again = mixing.copies_for_targets(sized.repartition(2), "doc_id",
                                      "source", "size")
    got = {r.doc_id: r for r in found.collect()}
    assert {k: r.copies for k, r in got.items()} == {
        r.doc_id: r.copies for r in again.collect()}
    assert len(got) == len(rows)
    taken, target, largest = Counter(), {}, Counter()
    for key, _, source, _ in rows:
        r = got[key]
        assert 0 <= r.copies <= 3
        taken[source] += r.copies * r.size
        target[source] = r.target
        largest[source] = max(largest[source], r.size)
    for source, words in taken.items():
        assert abs(words - target[source]) <= largest[source]
    assert mixing.copies_for_targets(
        no_docs.withColumn("size", F.lit(1)), "doc_id", "source",
        "size").count() == 0


def test_targets_stop_at_three_times_a_source():
    targets = mixing.share_targets({"a": 10, "b": 500, None: 490})
    assert targets == {"a": 30.0, "b": 970 * 2 / 3, None: 970 / 3}


def test_main_text_of_made_up_pages(spark):
    page = ("<html><head><title>No</title></head><body><div class='top-menu'>"
            "<div>Home</div></div><script>var a='</p>';</script><article>"
            "<h1>Head &amp; line</h1><p>First\n  part<br>of <b>it</b></p><p>End."
            "</p><div id=comments><p>Nice!</p></div></article>"
            "<footer>&copy; me</footer></body></html>")
    assert extraction.main_text(page) == (
        "Head & line\nFirst part of it\nEnd.")
    # Without an article element the dense lines win.
    long = "word " * 60
    page = f"<p>Home</p><p>x</p><p>y</p><p>{long}</p><p>{long}</p>"
    assert extraction.main_text(page).endswith(f"{long.strip()}\n{long.strip()}")
    for empty in (None, "", "<p> </p>", "<nav>only</nav>"):
        assert extraction.main_text(empty) == ""
    table = spark.createDataFrame([(None,), ("<p>a",)], "html string")
    assert sorted(r[0] for r in table.select(
        extraction.extract_main_text("html")).collect()) == ["", "a"]


def test_main_text_goes_on_after_short_lines():
    long = ("word " * 60).strip()
    short = [f"Item {i}" for i in range(5)]
    items = "".join(f"<li>{t}</li>" for t in short)
    page = f"<p>{long}</p><ul>{items}</ul><h2>More</h2><p>{long}</p>"
    assert extraction.main_text(page).split("\n") == [
        long, *short, "More", long]
    page = (f"<p>Home</p><article><p>{long}</p></article><p>Next</p>"
            "<article><h2>Second</h2><p>Short.</p></article>")
    assert extraction.main_text(page).split("\n") == [long, "Second", "Short."]


def test_main_text_inside_parts_named_like_others():
    long = ("word " * 60).strip()
    menu = "<div>Home</div><div>News</div>"
    for opening in ("<div class='content has-sidebar'>", "<form id=page>",
                    "<div class='social-layout'>", "<div class='comments-on'>"):
        end = "</form>" if "form" in opening else "</div>"
        for inner in (f"<article><p>{long}</p></article>", f"<p>{long}</p>"):
            assert long in extraction.main_text(
                f"{menu}{opening}{inner}{end}"), (opening, inner)
    # A card in a side bar and long comments do not replace the main text.
    assert extraction.main_text(
        f"<p>{long}</p><div class=sidebar><article>Card</article></div>"
        f"<div id=comments><p>{long} yes</p></div>") == long
    assert extraction.main_text(
        "<p>Left <span class=ad>buy <span>it</span> now</span> right</p>"
        "<p>More of it</p>") == "Left right\nMore of it"


def test_left_out_end_tags_end_an_aside():
    assert extraction.main_text(
        "<article><p class='ad'>Buy<p>One text</p><ul><li class=promo>Buy"
        "<li>Two texts</ul><table><tr><td class=ad>Buy<td>Three texts<tr>"
        "<td>Four texts</table><p>End</p></article>").split("\n") == [
            "One text", "Two texts", "Three texts", "Four texts", "End"]


def test_main_text_of_broken_pages():
    article = "<article><p>One text</p></article>"
    for before in ("<div><nav>Home</div>", "<div><header>Home</div>",
                   "<head><meta charset=x><body>", "<form>" * 300):
        assert extraction.main_text(before + article) == "One text", before
    assert extraction.main_text(
        "<article><p title=it's>Say <math><mi>x</mi><annotation>\\x"
        "</annotation></math> it's</p></article>") == "Say x it's"
    for tag in ("<a ", "<div>", "<form>", "<nav>", "<p", "<!x ", "<a b=\">\" ",
                "<p>", "<li>", "<td>", "</b>", "<b class=ad>"):
        start = time.perf_counter()
        extraction.main_text(article + tag * (1_000_000 // len(tag)))
        assert time.perf_counter() - start < 10, tag


def test_quality_learns_from_labels(spark):
    draw = random.Random(2)
    good, bad = ["the", "tree", "stands", "here"], ["buy$$$", "now!!!", "win"]
    made = [(i, " ".join(draw.choices(good if i % 2 else bad, k=30)), i % 2)
            for i in range(200)]
    texts = spark.createDataFrame(made, "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, y) for i, _, y in made[:120]],
                                   "doc_id long, label int")
    more = texts.union(spark.createDataFrame(
        [(900, None, 0), (901, "", 0)], texts.schema))
    found = {r.doc_id: r.score for r in quality.score_quality(
        more, texts, labels).collect()}
    assert len(found) == 202 and all(0 <= s <= 1 for s in found.values())
    assert all((found[i] >= 0.5) == y for i, _, y in made[120:])


def test_edited_test_items_are_found(spark, docs):
    item = ("The quick brown fox jumps over the lazy dog while seven wizards "
            "quietly mix liquid oxygen in a jar.")
    edited = item.replace("quick", "quiek").replace("jar", "jbr").upper()
    made = docs.select("doc_id", "text").union(spark.createDataFrame(
        [(9001, f"Before it. {item} After."), (9002, f"x {edited}\ny"),
         (9003, item[:50]), (None, item)], "doc_id long, text string"))
    items = spark.createDataFrame([(1, item), (2, "too short"), (3, None)],
                                  "item_id long, text string")
    found = decontamination.find_test_items(made, items).collect()
    assert {(r.doc_id, r.item_id, r.distance) for r in found} == {
        (9001, 1, 0), (9002, 1, 2)}
    assert decontamination.find_test_items(made, items.limit(0)).count() == 0


def test_short_items_are_found_as_whole_words(spark):
    made = spark.createDataFrame(
        [(1, "So: who is Ann?"), (2, "who is Anna"), (3, "who is Bnn"),
         (4, "他问日本的首都是哪里呢"), (5, "日本的首都"),
         (6, "who is Anna, who is Ann")], "doc_id long, text string")
    items = spark.createDataFrame(
        [(1, "Who is Ann?"), (2, "日本的首都是哪里？"), (3, "?!")],
        "item_id long, text string")
    found = decontamination.find_test_items(made, items).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 0, 10), (4, 2, 0, 8),
                                         (6, 1, 0, 10)]


def test_edit_distance_matches_the_plain_table():
    draw = random.Random(4)
    for _ in range(60):
        item = "".join(draw.choices("abc", k=draw.randint(1, 12)))
        text = "".join(draw.choices("abc", k=draw.randint(0, 20)))
        column = list(range(len(item) + 1))
        best = column[-1]
        for char in text:
            before, column = column, [0]
            for i, own in enumerate(item, 1):
                column.append(min(before[i - 1] + (own != char),
                                  before[i] + 1, column[i - 1] + 1))
            best = min(best, column[-1])
        masks = {c: sum(1 << i for i, o in enumerate(item) if o == c)
                 for c in set(item)}
        assert decontamination.best_match(item, masks, text)[0] == best


def test_nearest_vectors_match_a_full_sort(spark):
    draw = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in draw.integers(-3, 4, 4) / 7])
               for i in range(300)]
    vectors += [(300 + i, [0.5, 0.5, 0.5, 0.5]) for i in range(30)]
    bad = [(400, None), (450, [0.1, None, 0.1, 0.1]),
           (500, [float("nan")] * 4), (550, [float("inf")] * 4)]
    table = spark.createDataFrame(vectors + bad,
                                  "id long, e array<double>").select(
        "id", nearest.whole_numbers("e").alias("v")).repartition(7)
    got = [tuple(r) for r in nearest.top_matches(
        table.where("id % 50 = 0"), table, 5).orderBy("query_id", "rank")
        .collect()]
    whole = {i: np.floor(np.array(v) * 256).astype(int) for i, v in vectors}
    expected = []
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items()
                      if i != q)[:5]
        expected += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert got == sorted(expected)
    few = table.where("id < 3")
    assert nearest.top_matches(few, few, 5).count() == 6


def test_near_duplicate_classes_match_all_pairs(docs, rows, no_docs):
    def shingle_set(text):
        words = [w.lower() for w in _words(text)]
        width = min(5, len(words))
        return {tuple(words[i:i + width])
                for i in range(len(words) - width + 1)} if words else set()

    sets = {key: shingle_set(text) for key, text, *_ in rows}
    label = {key: key for key in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(
                    sets[a] | sets[b]):
                old, new = sorted((label[a], label[b]), reverse=True)
                label = {k: new if v == old else v for k, v in label.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
           for r in near_duplicates.near_duplicate_classes(docs, 85).collect()}
    assert got == {k: (len(sets[k]), label[k], label[k] == k) for k in sets}
    assert near_duplicates.near_duplicate_classes(no_docs, 85).count() == 0


@pytest.mark.parametrize("crowded", [5_000, 2])
def test_repeated_passages_match_all_windows(docs, rows, no_docs, monkeypatch,
                                             crowded):
    monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
    first = {}
    for key, text, *_ in sorted(rows):
        words = _words(text)
        for i in range(len(words) - 12):
            first.setdefault(tuple(words[i:i + 13]), key)
    expected = {}
    for key, text, *_ in rows:
        words = _words(text)
        gone = set()
        for i in range(len(words) - 12):
            if first[tuple(words[i:i + 13])] < key:
                gone |= set(range(i, i + 13))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        expected[key] = (len(words), len(gone), kept.decode())
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in
           repeated_passages.remove_repeated_passages(docs).collect()}
    assert got == expected
    assert repeated_passages.remove_repeated_passages(no_docs).count() == 0


def test_repeats_are_told_apart_where_ids_are_shared(spark):
    one, two = ("".join(f"{w}{i} " for i in range(20)).strip() for w in "ab")
    rows = [(1, one), (2, one), (2, two), (2, None), (None, one), (None, None)]
    got = repeated_passages.remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, got)) == Counter([
        (1, 20, 0, one), (2, 20, 20, ""), (2, 20, 0, two), (2, 0, 0, ""),
        (None, 20, 0, one), (None, 0, 0, "")])


def test_hilbert_steps_move_to_a_neighbour(spark):
    grid = spark.range(512).selectExpr(
        "cast(id as int) i", "cast(id % 8 as int) x",
        "cast(id div 8 % 8 as int) y", "cast(id div 64 as int) z")
    walk = [((r.i % 8, r.i // 8 % 8, r.i // 64), r.h) for r in
            sharding.hilbert_index(grid, ["x", "y", "z"], 3, "h").collect()]
    walk.sort(key=lambda w: w[1])
    assert [h for _, h in walk] == list(range(512))
    assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1
               for (p, _), (q, _) in zip(walk, walk[1:]))


def test_shards_hold_every_row_evenly(docs, rows, no_docs):
    clash = docs.withColumn("shard", F.lit("x")).withColumn(
        "size", F.length("text"))
    got = sharding.hilbert_shards(clash.union(clash), "doc_id",
                                  ["source", "lang"], "size", 7).collect()
    places = Counter(r.shard for r in got)
    assert len(got) == 2 * len(rows) and sorted(places) == list(range(7))
    assert max(places.values()) - min(places.values()) <= 1
    assert sorted((r.shard, r.slot) for r in got) == [
        (s, i) for s in range(7) for i in range(places[s])]
    assert Counter(r.text for r in got) == Counter(
        text for _, text, *_ in rows * 2)
    assert sharding.hilbert_shards(no_docs.withColumn("size", F.lit(1)),
                                   "doc_id", ["lang"], "size").count() == 0


def test_token_counts_match_the_library(docs, rows):
    model = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    exact = sentencepiece.SentencePieceProcessor(model_file=model)
    got = {r.doc_id: r.n_tokens for r in
           token_counts.count_tokens(docs, "text", model).collect()}
    assert got == {key: len(exact.encode(text or ""))
                   for key, text, *_ in rows}


def test_token_files_hold_the_ids_in_order(spark, docs, rows, no_docs,
                                           work_dir):
    model = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    exact = Tokenizer.from_file(model)
    token_files.write_token_files(docs, "doc_id", "text", model,
                                  f"{work_dir}/tokens")
    got = token_files.read_token_files(spark, f"{work_dir}/tokens").orderBy(
        "key").collect()
    start, expected = 0, []
    for key, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = exact.encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((key, start, len(ids),
                         zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [tuple(r) for r in got] == expected
    token_files.write_token_files(no_docs, "doc_id", "text", model,
                                  f"{work_dir}/no-tokens")
    assert token_files.read_token_files(
        spark, f"{work_dir}/no-tokens").count() == 0


