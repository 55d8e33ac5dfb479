"""Phrase counts and scores against plain ones over all phrases."""

import random
import re
from collections import Counter, defaultdict

import pytest

from seam.llm import collocations

TEXTS = "text string, lang string"


def _plain(rows, least, per_lang):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i:i + size])] += 1
    result = []
    for lang, found in counts.items():
        kept = []
        common = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        for p, a in common.items():
            if any(b >= a and len(q) > len(p) and any(
                    q[i:i + len(p)] == p for i in range(len(q)))
                    for q, b in common.items()):
                continue
            score, _, l, r = min(
                (1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k,
                 found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), l, r))
        result += [(lang, i, p.decode(), -a, l, r, totals[lang], -s)
                   for i, (s, a, p, l, r) in enumerate(
                       sorted(kept)[:per_lang], 1)]
    return sorted(result)


def _made_up_texts():
    """Made-up texts with a few very common words, repeated passages, odd
    white space, upper case and nulls."""
    draw = random.Random(8)
    words = ["The", "of", "x", "é", "É", "zu", "a b", *(
        f"w{i}" for i in range(20))]
    weights = [30, 20, 10, 5, 5, 5, 5, *[1] * 20]
    rows = []
    for i in range(200):
        text = " ".join(draw.choices(words, weights, k=draw.randint(1, 60)))
        if i % 4 == 0:
            text += ". the same five words again\tand again"
        rows.append((text.replace("w3", "w3,").replace("w4 ", "w4\r\n"),
                     draw.choice(["en", "de", None])))
    return rows + [(None, "en"), ("", "fr"), (" . , ", "de")]


@pytest.mark.parametrize("crowded,cut", [(50_000, 1 << 20), (60, 100)])
def test_collocations_match_plain_counts(spark, monkeypatch, crowded, cut):
    monkeypatch.setattr(collocations, "CROWDED", crowded)
    monkeypatch.setattr(collocations, "SLICE_WORDS", cut)
    monkeypatch.setattr(collocations, "SHARD_WORDS", 8 * cut)
    rows = _made_up_texts()
    docs = spark.createDataFrame(rows, TEXTS).repartition(3)
    got = sorted(map(tuple, collocations.collocations(docs, 10, 40).collect()))
    expected = _plain(rows, 10, 40)
    assert got == expected and len(got) > 60


def test_no_texts_have_no_phrases(spark):
    assert collocations.collocations(
        spark.createDataFrame([], TEXTS)).count() == 0
    assert collocations.collocations(spark.createDataFrame(
        [("a b c", "en"), (None, None)], TEXTS)).count() == 0
