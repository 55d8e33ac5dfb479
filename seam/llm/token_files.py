"""Token ids in flat binary files for training, with an index of offsets.

A data set is a folder of parts.  Part ``k`` has three files of plain
little-endian numbers: ``<k>.tokens`` (16-bit ids where the vocabulary fits,
else 32-bit), ``<k>.offsets`` (64-bit, where each document starts in the part,
and the end) and ``<k>.keys`` (64-bit document keys).  ``manifest`` lists the
parts in key order with the number of ids before each.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seam.llm.storage import (create_folder, open_output, read_array,
                              write_array)
from seam.llm.words import read_table
from seam.session import run_dir

CACHE_ENTRIES = 700_000
CACHE_CHARS = 64
END_ID = 2


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: printable
    ones stand for themselves, and the others take what follows letter 255."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {b: chr(256 + i) for i, b in enumerate(others)}


class UnevenSpace(Exception):
    """A text with white space that does not separate just two words."""


class Pieces(dict):
    """Ids, as bytes, of what stands between two spaces, with ``lead`` put
    before it; remembers what it has met, up to a fixed number."""

    def __init__(self, encode, lead: str, follow: dict | None = None):
        super().__init__()
        self.encode, self.lead = encode, lead
        self.follow = self if follow is None else follow

    def __missing__(self, piece: str) -> bytes:
        if piece.isalpha():
            ids = self.encode(self.lead + piece)
        elif not piece or piece[0].isspace() or piece[-1].isspace():
            raise UnevenSpace
        elif "\n" in piece:
            line, _, rest = piece.partition("\n")
            if line[-1].isspace() or rest[0].isspace():
                raise UnevenSpace
            ids = self[line] + self.encode("\n") + self.follow[rest]
        elif piece[-1] in ".," and "a" <= piece[-2:-1] <= "z":
            ids = self[piece[:-1]] + self.follow[piece[-1]]
        else:
            ids = self.encode(self.lead + piece)
        if len(piece) <= CACHE_CHARS:
            if len(self) >= CACHE_ENTRIES:
                self.clear()
            self[piece] = ids
        return ids


class Encoder:
    """Encodes whole texts to the bytes of their ids.

    Byte-level pre-tokenisation always starts a new token at a single space or
    line break between two other characters, after such a line break, and
    between a letter and a comma or full stop.  A text may be cut there, and a
    piece met before need not be encoded again.  Texts with other white space
    are encoded in one go.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.dtype = id_type(self.tokenizer)
        self.letters = _byte_letters()
        self.merge = self.tokenizer.model.tokenize
        self.id_bytes = [np.array(i, self.dtype).tobytes() for i in range(
            self.tokenizer.get_vocab_size())]
        self.first = Pieces(self.piece, "")
        self.later = Pieces(self.piece, " ", self.first)

    def piece(self, text: str) -> bytes:
        """Ids of a piece.  Letters, after a space or not, are one word to the
        pre-tokeniser, so its merges can be asked for at once."""
        if not text.lstrip(" ").isalpha():
            return self.whole(text)
        word = (text.replace(" ", self.letters[32]) if text.isascii() else
                text.encode().decode("latin-1").translate(self.letters))
        return b"".join([self.id_bytes[t.id] for t in self.merge(word)])

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(
            text, add_special_tokens=False).ids, self.dtype).tobytes()

    def encode(self, text: str) -> bytes:
        head, *rest = text.split(" ")
        try:
            return self.first[head] + b"".join(
                map(self.later.__getitem__, rest))
        except UnevenSpace:
            return self.whole(text)


def id_type(tokenizer: Tokenizer) -> str:
    return "<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4"


_encoders: dict[str, Encoder] = {}


def write_token_files(docs: DataFrame, key: str, text: str,
                      tokenizer_file: str, out: str,
                      end_id: int = END_ID) -> DataFrame:
    """Encode ``text`` of every row into a new data set at ``out``, in
    ascending order of the whole number ``key``, and return its manifest.

    Null texts count as empty, so a row has its end id at least.  Null keys
    come first and are stored as the smallest 64-bit number.  Each part is one
    range of keys.  A repeated task writes new files, and the manifest names
    only those of the attempt that counted.
    """
    spark = docs.sparkSession
    create_folder(out)

    def write_part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if tokenizer_file not in _encoders:
            _encoders[tokenizer_file] = Encoder(tokenizer_file)
        encoder = _encoders[tokenizer_file]
        end = np.array([end_id], encoder.dtype).tobytes()
        width = len(end)
        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex}"
        keys, sizes, tokens = [], [], None
        for batch in batches:
            tokens = tokens or open_output(f"{out}/{name}.tokens")
            for k, t in zip(batch["key"], batch["text"]):
                ids = encoder.encode(t) + end if t else end
                tokens.write(ids)
                keys.append(k)
                sizes.append(len(ids) // width)
        if tokens is None:
            return
        tokens.close()
        write_array(f"{out}/{name}.offsets",
                    np.cumsum([0, *sizes], dtype="<i8"))
        write_array(f"{out}/{name}.keys", np.array(keys, "<i8"))
        yield pd.DataFrame({"part": [part], "name": [name],
                            "dtype": [encoder.dtype], "docs": [len(keys)],
                            "tokens": [sum(sizes)]})

    lowest = F.lit(-1 << 63).cast("long")
    parts = (docs.select(F.coalesce(F.col(key).cast("long"), lowest)
                         .alias("key"), F.col(text).alias("text"))
             .repartitionByRange("key").sortWithinPartitions("key")
             .mapInPandas(write_part, "part int, name string, dtype string, "
                                      "docs long, tokens long"))
    parts.write.parquet(f"{out}/parts")
    # One row per file: running totals give every part its base.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    (spark.read.parquet(f"{out}/parts")
     .withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
     .write.parquet(f"{out}/manifest"))
    return spark.read.parquet(f"{out}/manifest")


def read_token_files(spark: SparkSession, out: str) -> DataFrame:
    """Documents of a data set from its files: ``key``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids_crc32`` (of the ids as 32-bit
    little-endian numbers)."""

    def read_part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                place = f"{out}/{row.name}"
                keys = read_array(f"{place}.keys", "<i8")
                offsets = read_array(f"{place}.offsets", "<i8")
                ids = read_array(f"{place}.tokens", row.dtype)
                yield pd.DataFrame({
                    "key": np.array(keys),
                    "start": row.start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids_crc32": [zlib.crc32(ids[a:b].astype("<u4").tobytes())
                                  for a, b in zip(offsets, offsets[1:])]})

    manifest = spark.read.parquet(f"{out}/manifest")
    tasks = max(1, manifest.count())
    return manifest.repartition(tasks, "name").mapInPandas(
        read_part, "key long, start long, n_tokens long, ids_crc32 long")


def token_files(spark: SparkSession, folder: str,
                tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files in the shared folder and list what
    the files hold."""
    tokenizers = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    out = run_dir(spark, "token-files")
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    write_token_files(docs, "doc_id", "text",
                      f"{tokenizers}/byte_bpe_50k.json", out)
    return read_token_files(spark, out).withColumnRenamed("key", "doc_id")
