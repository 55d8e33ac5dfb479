"""Finding test items in documents, tolerating small edits.

An item with at most ``k`` edits leaves one of any ``k + 1`` pieces of it
untouched.  All pieces are searched at once; only where one is found is the
item compared with the text around it, by Myers' bit-parallel edit distance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seam.llm.words import read_table

ERROR_SHARE = 0.05
SHORTEST_ITEM = 24
BLOCK_CHARS = 1_000_000

_outside = re.compile(r"[\W_]+").sub
# Thai to Khmer, kana and Han: scripts that put no spaces between words.
_unspaced = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff"
                       "\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]").match


def plain(text: str | None) -> str:
    """Lower-case letters and digits, with single spaces between words."""
    return _outside(" ", text.lower()).strip() if text else ""


def _word_ends(text: str, at: int) -> bool:
    """May a word end before ``text[at]``?"""
    return at in (0, len(text)) or any(
        c == " " or _unspaced(c) for c in text[at - 1:at + 1])


def best_match(item: str, masks: dict[str, int], text: str
               ) -> tuple[int, int]:
    """Smallest edit distance of ``item`` to any stretch of ``text``, and
    where the first such stretch ends.  Each bit of the two vectors is one row
    of the distance table, so a column costs a few operations."""
    size = len(item)
    ones, top = (1 << size) - 1, 1 << (size - 1)
    up, down, distance = ones, 0, size
    best, end = size, 0
    for i, char in enumerate(text, 1):
        equal = masks.get(char, 0)
        across = (((equal & up) + up) ^ up) | equal | down
        plus = down | (ones & ~(across | up))
        minus = up & across
        if plus & top:
            distance += 1
        elif minus & top:
            distance -= 1
        plus, minus = plus << 1, minus << 1
        rows = equal | down
        up = (minus | ~(rows | plus)) & ones
        down = plus & rows & ones
        if distance < best:
            best, end = distance, i
    return best, end


class ItemSearch:
    """All items of one block of the test set, ready to be searched for.
    Those under ``shortest`` characters must occur exactly, as whole words."""

    def __init__(self, items: list[tuple[int, str]], error_share: float,
                 shortest: int = SHORTEST_ITEM):
        self.shortest = shortest
        self.items, pieces = [], {}
        for item_id, text in items:
            budget = (int(len(text) * error_share) if len(text) >= shortest
                      else 0)
            masks: dict[str, int] = {}
            for i, char in enumerate(text):
                masks[char] = masks.get(char, 0) | 1 << i
            n = len(self.items)
            self.items.append((item_id, text, budget, masks))
            cuts = [i * len(text) // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(text[a:b], []).append((n, a))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def find(self, text: str | None) -> dict[int, tuple[int, int]]:
        """Items within their error budget: the distance and the item's length
        in plain characters, by item id."""
        text = plain(text)
        found: dict[int, tuple[int, int]] = {}
        tried: set[tuple[int, int]] = set()
        for end, (size, places) in self.automaton.iter(text):
            for n, offset in places:
                item_id, item, budget, masks = self.items[n]
                if found.get(item_id, (1, 0))[0] == 0:
                    continue
                start = end + 1 - size - offset
                if len(item) < self.shortest:
                    if _word_ends(text, start) and _word_ends(text, end + 1):
                        found[item_id] = (0, len(item))
                    continue
                # Pieces of one occurrence point at about the same start.
                if (n, start // (budget + 1)) in tried:
                    continue
                tried.add((n, start // (budget + 1)))
                near = text[max(0, start - 2 * budget):
                            start + len(item) + 4 * budget + 1]
                distance, _ = best_match(item, masks, near)
                if distance <= budget and distance < found.get(
                        item_id, (budget + 1, 0))[0]:
                    found[item_id] = (distance, len(item))
        return found


def _blocks(items: DataFrame) -> Iterator[list]:
    """The test set in blocks of bounded size, smallest id first."""
    block, size = [], 0
    for row in items.orderBy("item_id", "text").toLocalIterator():
        text = plain(row["text"])
        if not text:
            continue
        block.append((row["item_id"], text))
        size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_test_items(docs: DataFrame, items: DataFrame,
                    error_share: float = ERROR_SHARE,
                    shortest: int = SHORTEST_ITEM) -> DataFrame:
    """Every (document, test item) pair where the document's text holds the
    item with at most ``error_share`` of its characters edited.

    ``docs`` has doc_id and text, ``items`` item_id and text; case,
    punctuation and line breaks do not count.  Returns ``doc_id``,
    ``item_id``, ``distance`` and ``item_chars``.  Null and empty texts and rows
    without doc_id match nothing.  Items under ``shortest`` plain characters
    count only where they occur unedited and as whole words, since ordinary
    text holds similar phrases by chance.  Repeated rows report once each.  The test set is sent to the tasks in blocks of about a
    million characters, one scan of the documents for each.
    """
    spark = docs.sparkSession
    hits = None
    for block in _blocks(items):
        sent = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pd.DataFrame], sent=sent
                   ) -> Iterator[pd.DataFrame]:
            finder = ItemSearch(sent.value, error_share, shortest)
            for batch in batches:
                rows = [(k, item_id, *match)
                        for k, t in zip(batch["doc_id"], batch["text"])
                        for item_id, match in finder.find(t).items()]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id",
                                                  "distance", "item_chars"])

        found = docs.select("doc_id", "text").where(
            "doc_id is not null").mapInPandas(
            search, "doc_id long, item_id long, distance int, item_chars int")
        hits = found if hits is None else hits.union(found)
    if hits is None:
        return spark.createDataFrame(
            [], "doc_id long, item_id long, distance int, item_chars int")
    return hits


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, exactly or with small edits."""
    return find_test_items(
        read_table(spark, folder, "documents", "doc_id", "text"),
        read_table(spark, folder, "benchmark", "item_id", "text"))
