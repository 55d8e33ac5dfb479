"""The trie of conversation beginnings.

Conversations that start alike share a node for each common beginning.  They
are sorted by their turns, so that all that share a node are neighbours, and
each neighbouring pair is an edge as deep as what the two have in common.
Joining along the edges, deepest first, builds the trie from its leaves: every
join is a branching node.

A block of sorted conversations finishes the nodes that cannot reach beyond it.
What is left, a few stems along its first and last conversation, is joined with
the stems of its neighbours in the next pass, until one block holds the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b, sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seam.operators.ranking import salted_join
from seam.session import run_dir

MARK = 16
ROOT = bytes(MARK)
BLOCK_STEPS = 200_000
SALTS = 16
NO_ENDS = sha256(b"").hexdigest()

_TYPES = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(),
          "string": pa.string(), "array<int>": pa.list_(pa.int32())}
_STEMS = ("seq long, shared int, path binary, words array<int>, id binary, "
          "depth int, conv_id long, parent_id binary, parent_conv_id long, "
          "n_convs long, n_children long, n_leaves long, saved_tokens long, "
          "ends string")
_ARROW = pa.schema([(name, _TYPES[kind]) for name, kind in map(
    str.split, _STEMS.split(", "))])


@dataclass(slots=True)
class Stem:
    """Neighbouring conversations whose deepest common node is at ``depth``.

    ``path`` and ``words`` hold a mark and the word count of each node on the
    way, from the one at depth ``shared`` on, which the stem before also has.
    ``left`` and ``right`` are the depths down to which neighbours may have
    the same nodes but cannot be joined yet.
    """

    seq: int
    shared: int
    path: bytes
    words: list[int]
    depth: int
    conv_id: int
    convs: int = 1
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: list[int] | None = None
    left: int = -1
    right: int = -1
    waiting: list[dict] = field(default_factory=list)

    def mark(self, depth: int) -> bytes:
        at = MARK * (depth - self.shared)
        return self.path[at:at + MARK]

    def close(self, depth: int, nodes: list[dict]) -> None:
        """Finish the stem's nodes that lie deeper than ``depth``."""
        while self.depth > depth:
            self.saved += (self.convs - 1) * self.words[
                self.depth - self.shared]
            self.leaves = self.leaves or 1
            for child in self.waiting:
                child["parent_conv_id"] = self.conv_id
            node = {"id": self.mark(self.depth), "depth": self.depth,
                    "conv_id": self.conv_id, "n_convs": self.convs,
                    "n_children": self.children, "n_leaves": self.leaves,
                    "saved_tokens": self.saved}
            if self.ends is not None:
                node["ends"] = sha256(_listed(self.ends)).hexdigest()
                self.ends = []
            nodes.append(node)
            self.waiting, self.children = [node], 1
            self.depth -= 1

    def join(self, other: Stem) -> None:
        """Take in the next stem, whose deepest node is the same."""
        self.conv_id = min(self.conv_id, other.conv_id)
        self.convs += other.convs
        self.children += other.children
        self.leaves += other.leaves
        self.saved += other.saved
        self.waiting += other.waiting
        self.right = other.right
        if self.ends is not None:
            self.ends += other.ends

    def row(self) -> dict:
        """The stem as input of the next pass."""
        steps = self.depth - self.shared + 1
        return {"seq": self.seq, "shared": self.shared,
                "path": self.path[:MARK * steps], "words": self.words[:steps],
                "id": self.mark(self.depth), "depth": self.depth,
                "conv_id": self.conv_id, "n_convs": self.convs,
                "n_children": self.children, "n_leaves": self.leaves,
                "saved_tokens": self.saved,
                "ends": _listed(self.ends).decode() if self.ends else None}


def _listed(conv_ids: list[int]) -> bytes:
    return ",".join(map(str, conv_ids)).encode()


def join_stems(stems: list[Stem], whole: bool) -> list[dict]:
    """Join neighbouring stems along their common nodes, deepest first.

    Returns the finished nodes and, unless the stems are the ``whole`` table,
    the stems that the neighbours of this block may continue.
    """
    if not whole:
        stems[0].left = stems[0].depth
        stems[-1].right = stems[-1].depth
    nodes: list[dict] = []
    head = list(range(len(stems)))

    def first_of(i: int) -> int:
        while head[i] != i:
            head[i] = i = head[head[i]]
        return i

    shared = np.array([s.shared for s in stems[1:]], int)
    for edge in (np.argsort(-shared, kind="stable") + 1).tolist():
        before = first_of(edge - 1)
        a, b = stems[before], stems[edge]
        if a.left > b.shared or b.right > b.shared:
            a.right = b.left = b.shared
            continue
        a.close(b.shared, nodes)
        b.close(b.shared, nodes)
        a.join(b)
        head[edge] = before
    for i, stem in enumerate(stems):
        if head[i] == i:
            stem.close(max(stem.left, stem.right), nodes)
            if not whole:
                for child in stem.waiting:
                    child["parent_id"] = stem.mark(stem.depth)
                nodes.append(stem.row())
    return nodes


def _pass(most: int, whole: bool):
    """Join sorted rows block by block; a block ends at ``most`` steps."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stems, steps = [], 0
        path, words = bytearray(), []
        for batch in batches:
            for row in batch.to_pylist():
                own, own_words = row["path"], row["words"]
                depth, at = row["shared"], 0
                if path:
                    # Marks stand for whole beginnings, so equal ones agree
                    # on all that comes before.
                    while own[MARK * (at + 1):MARK * (at + 2)] and own[
                            MARK * (at + 1):MARK * (at + 2)] == path[
                            MARK * (depth + 1):MARK * (depth + 2)]:
                        depth, at = depth + 1, at + 1
                del path[MARK * depth:], words[depth:]
                path += own[MARK * at:]
                words += own_words[at:]
                if not stems:
                    depth = 0
                stem = Stem(row["seq"], depth, bytes(path[MARK * depth:]),
                            words[depth:], len(words) - 1, row["conv_id"])
                if row["n_convs"]:
                    stem.convs, stem.children = row["n_convs"], row["n_children"]
                    stem.leaves, stem.saved = row["n_leaves"], row["saved_tokens"]
                else:
                    stem.ends = [stem.conv_id]
                stems.append(stem)
                steps += len(stem.words)
                if steps >= most and not whole:
                    yield pa.RecordBatch.from_pylist(
                        join_stems(stems, whole), _ARROW)
                    stems, steps = [], 0
        if stems:
            yield pa.RecordBatch.from_pylist(join_stems(stems, whole), _ARROW)
    return run


def _mark_turns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        marks, words = [], []
        for role, text in zip(batch["role"], batch["text"]):
            role, text = (role or "").encode(), (text or "").encode()
            marks.append(blake2b(b"%d:%b%b" % (len(role), role, text),
                                 digest_size=MARK).digest())
            words.append(len(text.split()))
        yield pd.DataFrame({"conv_id": batch["conv_id"], "turn": batch["turn"],
                            "mark": marks, "words": words})


def _build_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        paths = []
        for marks in batch["marks"]:
            path = [ROOT]
            for mark in marks:
                path.append(blake2b(path[-1] + mark, digest_size=MARK).digest())
            paths.append(b"".join(path))
        yield pd.DataFrame({"conv_id": batch["conv_id"], "path": paths,
                            "words": [[0, *w] for w in batch["words"]]})


def _hash_in_order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Checksum of each node's list, fed piece by piece."""
    node, state = None, None
    for batch in batches:
        done = []
        for key, ends in zip(batch["id"], batch["ends"]):
            if key != node:
                if node is not None:
                    done.append((node, state.hexdigest()))
                node, state = key, sha256(ends.encode())
            else:
                state.update(b"," + ends.encode())
        yield pd.DataFrame(done, columns=["id", "ends"])
    if node is not None:
        yield pd.DataFrame([(node, state.hexdigest())], columns=["id", "ends"])


def _sorted_paths(turns: DataFrame, conv_ids: DataFrame | None,
                  folder: str) -> DataFrame:
    """One row per conversation in trie order, numbered by ``seq``."""
    spark = turns.sparkSession
    marked = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        F.col("role").cast("string"), F.col("text").cast("string")
    ).mapInPandas(_mark_turns, "conv_id long, turn long, mark binary, words int")
    listed = marked.select("conv_id", F.struct("turn", "mark", "words")
                           .alias("t"))
    if conv_ids is not None:
        listed = listed.unionByName(conv_ids.where("conv_id is not null").select(
            F.col("conv_id").cast("long"), F.lit(None).alias("t")))
    (listed.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
     .select("conv_id", F.col("t.mark").alias("marks"),
             F.col("t.words").alias("words"))
     .mapInPandas(_build_paths, "conv_id long, path binary, words array<int>")
     .write.parquet(f"{folder}/paths"))
    paths = spark.read.parquet(f"{folder}/paths")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (paths.repartitionByRange(parts, "path", "conv_id")
            .sortWithinPartitions("path", "conv_id")
            .select(F.monotonically_increasing_id().alias("seq"),
                    F.lit(0).alias("shared"), "path", "words", "conv_id",
                    *(F.lit(0).cast("long").alias(c) for c in (
                        "n_convs", "n_children", "n_leaves", "saved_tokens"))))


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None
                ) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns``, from the
    root, which all share, to whole conversations.

    ``turns`` has conv_id, turn, role and text.  Turns count in the order of
    ``turn``, null first, equal numbers by a checksum of role and text; null
    role or text is empty.  Rows without conv_id are left out.  ``conv_ids``
    can name conversations that may have no turns: they end at the root.
    Without any conversation there are no nodes.

    Returns one row per node: ``conv_id`` (smallest of those that start with
    it), ``depth`` in turns, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes from here on), ``saved_tokens`` (words that
    need no second reading if each node from here on is read once) and
    ``ends_sha256`` (checksum of the comma-joined ids of conversations that
    end here).  Any number of conversations may be equal or start alike; the
    turns of one conversation, 20 bytes each, have to fit in one task.
    """
    spark = turns.sparkSession
    folder = run_dir(spark, "prefix-tries")
    rows, level, whole = _sorted_paths(turns, conv_ids, folder), 0, False
    longest = spark.read.parquet(f"{folder}/paths").agg(
        F.max(F.size("words"))).first()[0] or 0
    # Blocks far longer than any conversation leave few stems behind.
    most = max(BLOCK_STEPS, 16 * longest)
    while True:
        rows.mapInArrow(_pass(most, whole), _STEMS).write.parquet(
            f"{folder}/{level}")
        if whole:
            break
        stems = spark.read.parquet(f"{folder}/{level}").where(
            "seq is not null").drop("id", "depth", "parent_id",
                                    "parent_conv_id", "ends")
        left = stems.agg(F.sum(F.size("words"))).first()[0] or 0
        parts = -(-left // most) or 1
        whole, level = parts == 1, level + 1
        rows = stems.repartitionByRange(parts, "seq").sortWithinPartitions(
            "seq")

    early = spark.read.parquet(f"{folder}/0")
    late = spark.read.parquet(*(f"{folder}/{i}" for i in range(1, level + 1)))
    ends = (early.where("seq is not null and ends is not null")
            .select("id", "seq", "ends").repartition("id")
            .sortWithinPartitions("id", "seq")
            .mapInPandas(_hash_in_order, "id binary, ends string"))
    late = late.where("seq is null").drop("ends").join(ends, "id", "left")
    nodes = early.where("seq is null").unionByName(late)
    found = nodes.where("parent_id is null")
    parents = late.select(F.col("id").alias("parent_id"),
                          F.col("conv_id").alias("parent_conv_id"))
    joined = salted_join(
        parents, nodes.where("parent_id is not null").drop("parent_conv_id"),
        ["parent_id"], F.xxhash64("id"), SALTS)
    return found.unionByName(joined).select(
        "conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs",
        "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends", F.lit(NO_ENDS)).alias("ends_sha256"))
