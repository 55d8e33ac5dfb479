"""Token counts by byte-pair merging, without producing token ids.

The pieces and their ranks come from a SentencePiece BPE model.  A symbol list
starts with one symbol per character; the adjacent pair with the best rank
merges until none is left, so the count is the number of first symbols less
the number of merges.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seam.llm.words import read_table

SPACE = "▁"
LIMIT = 4096
CACHE_ENTRIES = 500_000
CACHE_CHARS = 64


class PieceCounter:
    """Counts the tokens a SentencePiece BPE model with byte fallback and no
    text normalisation gives for a text."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.rank = {
            model.id_to_piece(i): -model.get_score(i)
            for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_byte(i)
                    or model.is_unknown(i))}
        joined = [p for p in self.rank if len(p) > 1]
        if any(SPACE in p.lstrip(SPACE) for p in joined):
            raise ValueError("pieces with a space after a letter are not "
                             "supported")
        # No merge crosses a letter followed by a space, nor touches a control
        # character that is in no piece; texts are cut there.
        inside = set("".join(joined))
        alone = "".join(c for c in "\t\n\r" if c not in inside)
        cut = f"[{re.escape(alone)}]|" if alone else ""
        self.parts = re.compile(
            f"{cut}{SPACE}*[^{SPACE}{re.escape(alone)}]+|{SPACE}+").findall
        self.known: dict[str, int] = {}

    def merged(self, part: str) -> int:
        """Tokens of one part: pop the best adjacent pair from a heap and
        join it in a linked list of symbols until no pair is a piece."""
        rank, n = self.rank, len(part)
        symbols, left, right = list(part), list(range(-1, n - 1)), list(
            range(1, n + 1))
        heap = [(rank[part[i:i + 2]], i, part[i:i + 2])
                for i in range(n - 1) if part[i:i + 2] in rank]
        heapq.heapify(heap)
        merges = 0
        while heap:
            _, i, piece = heapq.heappop(heap)
            j = right[i]
            if not symbols[i] or j >= n or symbols[i] + symbols[j] != piece:
                continue
            symbols[i], symbols[j] = piece, ""
            merges += 1
            right[i] = after = right[j]
            if after < n:
                left[after] = i
                if (pair := piece + symbols[after]) in rank:
                    heapq.heappush(heap, (rank[pair], i, pair))
            if (before := left[i]) >= 0 and (
                    pair := symbols[before] + piece) in rank:
                heapq.heappush(heap, (rank[pair], before, pair))
        # A character that is no piece is written as its bytes.
        return n - merges + sum(len(c.encode()) - 1 for c in symbols
                                if len(c) == 1 and c not in rank)

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; 0 for an empty or null one."""
        if not text:
            return 0
        known, total = self.known, 0
        for part in self.parts(SPACE + text.replace(" ", SPACE)):
            n = known.get(part)
            if n is None:
                n = self.merged(part)
                if len(part) <= CACHE_CHARS:
                    if len(known) >= CACHE_ENTRIES:
                        known.clear()
                    known[part] = n
            total += n
        return total


_counters: dict[str, PieceCounter] = {}


def count_tokens(docs: DataFrame, text: str, model_file: str,
                 name: str = "n_tokens") -> DataFrame:
    """Add the token count of column ``text`` as ``name``, replacing a column
    of that name.  Each worker reads the model once and remembers the counts of
    the words it has met, up to a fixed number."""

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if model_file not in _counters:
            _counters[model_file] = PieceCounter(model_file)
        for texts in batches:
            yield texts.map(_counters[model_file].count).astype("int64")

    return docs.withColumn(name, counted(F.col(text)))


def count_document_tokens(spark: SparkSession, folder: str,
                          tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a
    4,096-token context."""
    folder_of_models = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    return count_tokens(docs, "text",
                        f"{folder_of_models}/piece_bpe_32k.model").select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
        .alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > LIMIT).alias("over_limit"))
