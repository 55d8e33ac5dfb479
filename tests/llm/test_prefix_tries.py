"""The conversation trie against a plain one built from Python sets."""

import hashlib
import random
from collections import defaultdict

import pytest

from seam.llm import prefix_tries

TURNS = "conv_id long, turn long, role string, text string"


def _plain_trie(talks):
    members, ends = defaultdict(list), defaultdict(list)
    for key, turns in sorted(talks.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(key)
        ends[tuple(turns)].append(key)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        rows.append((
            convs[0], len(node), members[node[:-1]][0] if node else None,
            len(convs), sum(len(n) == len(node) + 1 for n in below),
            sum(not any(m[:-1] == n for m in below if m) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].split())
                for n in below if n),
            hashlib.sha256(",".join(map(str, ends[node])).encode())
            .hexdigest()))
    return sorted(rows, key=str)


def _made_up_talks(seed, size):
    """Made-up conversations that often start alike, with many copies, some
    without turns and one long one."""
    draw = random.Random(seed)
    talks = {}
    for key in draw.sample(range(10 * size), size):
        talks[key] = [(draw.choice(["user", ""]), draw.choice(["", "a b", "c"]))
                      for _ in range(draw.choice([0, 1, 2, 2, 3, 5]))]
    copies = sorted(talks)[::3]
    for key in copies:
        talks[key] = [("user", "a b"), ("user", "same  for\tall")]
    talks[max(talks) + 1] = [("user", "a b")] * 60
    return talks


@pytest.mark.parametrize("steps", [1, 40, 200_000])
def test_trie_matches_a_plain_one(spark, monkeypatch, steps):
    monkeypatch.setattr(prefix_tries, "BLOCK_STEPS", steps)
    talks = _made_up_talks(steps, 150)
    rows = [(key, i if i else None, role or None, text or None)
            for key, turns in talks.items()
            for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 0, "user", "x")], TURNS)
    ids = spark.createDataFrame([(key,) for key in talks], "conv_id long")
    found = prefix_tries.prefix_trie(turns.repartition(5), ids).collect()
    assert sorted(map(tuple, found), key=str) == _plain_trie(talks)


def test_trie_of_nothing_has_no_nodes(spark):
    assert prefix_tries.prefix_trie(
        spark.createDataFrame([], TURNS)).count() == 0


